"""Enrichment: sentiment and themes for cleaned reviews, plus the parts shown alone."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.functions import sentiment as S
from reviewlens.functions import themes as theme_fns
from reviewlens.operators import sentiment as sentiment_ops
from reviewlens.operators import themes as theme_ops
from reviewlens.operators import thresholds
from reviewlens.operators.dictionaries import Weights
from reviewlens.operators.joins import even_tasks
from reviewlens.operators.keywords import theme_summary
from reviewlens.plans import inputs
from reviewlens.session import work_dir
from reviewlens.sources.tables import write_stage

ANALYZED_COLUMNS = [f.name for f in schemas.ANALYZED_REVIEWS.fields]


def analyze(cleaned: DataFrame, weights: Weights | None = None,
            model: PipelineModel | None = None) -> DataFrame:
    """Add label, score, signed score, class and themes to cleaned reviews.

    With ``model`` the label and score come from that classifier, otherwise
    from the word weights.
    """
    cleaned = even_tasks(cleaned, "review_id")
    if model is not None:
        scored = sentiment_ops.model_sentiment(cleaned, model, "review")
    else:
        scored = sentiment_ops.lexicon_sentiment(cleaned, {} if weights is None else weights, "review").drop("z")
    out = sentiment_ops.add_sentiment_columns(scored).withColumn("identified_theme", theme_fns.tag_themes("review"))
    return out.select(*ANALYZED_COLUMNS)


def analyzed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analyzed reviews as a written table.

    Checks on the computed columns would otherwise repeat the text work for each condition.
    """
    return write_stage(analyze(inputs.cleaned(spark, tables_dir), inputs.weights(spark, tables_dir)), "analyzed-reviews")


def analyze_reviews(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Enrichment job: write the analyzed table and its theme summary."""
    out_dir = work_dir(spark, "enrich")
    rows = analyze(inputs.cleaned(spark, tables_dir), inputs.weights(spark, tables_dir), model)
    rows.write.mode("overwrite").parquet(f"{out_dir}/analyzed_reviews")
    stored = spark.read.schema(schemas.ANALYZED_REVIEWS).parquet(f"{out_dir}/analyzed_reviews")
    summary = theme_summary(stored, inputs.stop_words(spark, tables_dir), inputs.lemmas(spark, tables_dir),
                            text_col="review")
    summary.write.mode("overwrite").parquet(f"{out_dir}/themes_summary")
    return stored


def score_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on the labelled stored reviews, save it, and score every stored review."""
    stored = inputs.stored(spark, tables_dir)
    path = work_dir(spark, "sentiment-model") + "/model"
    model = sentiment_ops.train_sentiment_model(stored)
    if model is None:
        raise ValueError("the stored reviews lack one of the two sentiment labels")
    model.write().save(path)
    model = PipelineModel.load(path)
    return sentiment_ops.model_sentiment(stored.select("review_id", "review_text"), model, "review_text").select(
        "review_id", "sentiment_label", "sentiment_score")


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the sentiment classifier, prove it on reviews it hasn't seen, and score every stored review.

    The saved copy of the final model scores the reviews without a label; accuracy,
    precision and recall on the unseen folds are written beside it.
    """
    folder = work_dir(spark, "sentiment-training")
    stored = inputs.stored(spark, tables_dir).select("review_id", F.coalesce("review_text", F.lit("")).alias("review_text"), "sentiment_label")
    stored = sentiment_ops.with_folds(stored)
    final = sentiment_ops.train_sentiment_model(stored)
    if final is not None:
        final.write().save(f"{folder}/model")
        final = PipelineModel.load(f"{folder}/model")
    truth = stored.withColumn("truth", F.when(F.col("fold").isNotNull(), F.col("sentiment_label")))
    sentiment_ops.cross_fitted_sentiment(truth, final).drop("review_text").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    sentiment_ops.label_measures(scores, "truth").write.parquet(f"{folder}/measures")
    return scores.select("review_id", "fold", "sentiment_label", "sentiment_score")


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = inputs.stored(spark, tables_dir).select("review_id", "review_text")
    return sentiment_ops.lexicon_sentiment(stored, inputs.weights(spark, tables_dir), "review_text").select(
        "review_id", "z", "sentiment_label", "sentiment_score")


def signed_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = inputs.stored(spark, tables_dir)
    return stored.select("review_id", S.signed_sentiment("sentiment_label", "sentiment_score").alias("normalized"))


def sentiment_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = inputs.stored(spark, tables_dir)
    return stored.select("review_id", S.sentiment_class("normalized_sentiment").alias("final"))


def tag_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = inputs.stored(spark, tables_dir)
    return stored.select("review_id", theme_fns.tag_themes("review_text").alias("identified_theme"))


def explode_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = inputs.stored(spark, tables_dir)
    return theme_ops.explode_themes(stored).select(
        "review_id", F.col("pos").cast("int").alias("pos"), "theme")


def tune_neutral_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which neutral threshold makes the sentiment classes of the stored reviews agree best with their stars."""
    return thresholds.tune_neutral_threshold(inputs.table(spark, tables_dir, "stored_reviews"))
