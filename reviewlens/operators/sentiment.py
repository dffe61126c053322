"""Sentiment scoring: a lexicon scorer and a trained text classifier.

Both return ``sentiment_label`` (POSITIVE/NEGATIVE) and ``sentiment_score``
(the winning label's probability, 0.5..1), and both run inside Spark's own
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import sentiment as S
from reviewlens.functions.text import lexicon_tokens
from reviewlens.operators.dictionaries import Weights, with_lexicon_z


def lexicon_sentiment(df: DataFrame, weights: Weights, text_col: str = "review") -> DataFrame:
    """Add z, sentiment_label and sentiment_score from summed word weights.

    p = 1 / (1 + exp(-z)); POSITIVE when p >= 0.5; the score is max(p, 1 - p).
    Null text gives a null label and score (z is 0: it has no tokens).
    """
    p = S.logistic(F.col("z"))
    has = F.col(text_col).isNotNull()
    return (with_lexicon_z(df, text_col, weights)
              .withColumn("sentiment_label", F.when(has, S.label_from_probability(p)))
              .withColumn("sentiment_score", F.when(has, S.score_from_probability(p))))


def add_sentiment_columns(df: DataFrame) -> DataFrame:
    """Signed score and three-way class from an existing label and score."""
    return (df.withColumn("normalized_sentiment", S.signed_sentiment("sentiment_label", "sentiment_score"))
              .withColumn("final_sentiment", S.sentiment_class("normalized_sentiment")))


FOLDS = 5


def labelled() -> F.Column:
    return F.col("sentiment_label").isin(S.POSITIVE_LABEL, S.NEGATIVE_LABEL)


def train_sentiment_model(stored: DataFrame, text_col: str = "review_text") -> PipelineModel | None:
    """Fit a binary text classifier on all stored reviews labelled POSITIVE or NEGATIVE.

    Words are hashed into a fixed number of features, so the vocabulary may grow without
    limit. None if one of the labels is missing.
    """
    known = stored.where(labelled() & F.col(text_col).isNotNull())
    rows = known.select(lexicon_tokens(text_col).alias("tokens"), (F.col("sentiment_label") == S.POSITIVE_LABEL).cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    stages = [HashingTF(inputCol="tokens", outputCol="counts", numFeatures=1 << 16, binary=True),
              LogisticRegression(featuresCol="counts", labelCol="label", probabilityCol="chances", regParam=0.01, maxIter=30)]
    return Pipeline(stages=stages).fit(rows)


def with_folds(stored: DataFrame, text_col: str = "review_text", folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` to labelled reviews, the same for equal texts, and null to the others."""
    return stored.withColumn("fold", F.when(labelled(), F.pmod(F.xxhash64(text_col), F.lit(folds))).cast("int"))


def cross_fitted_sentiment(stored: DataFrame, final: PipelineModel | None, text_col: str = "review_text", folds: int = FOLDS) -> DataFrame:
    """Score each labelled review by a model that never saw its text, and the others by ``final``.

    ``stored`` comes from :func:`with_folds`. Label and score are null where the
    model's training reviews lack one of the labels.
    """
    parts = []
    for fold in [*range(folds), None]:
        rows = stored.where(F.col("fold").eqNullSafe(F.lit(fold)))
        model = final if fold is None else train_sentiment_model(stored.where(F.col("fold") != fold), text_col)
        unscored = rows.drop("sentiment_label", "sentiment_score")
        parts.append(model_sentiment(unscored, model, text_col) if model else unscored.withColumns(
            {"sentiment_label": F.lit(None).cast("string"), "sentiment_score": F.lit(None).cast("double")}))
    return reduce(DataFrame.unionByName, parts)


def label_measures(scored: DataFrame, truth: str) -> DataFrame:
    """Precision and recall per label, and the accuracy over all, of labels that were scored unseen."""
    counts = scored.where(F.col(truth).isNotNull()).groupBy(F.col(truth).alias("truth"), F.col("sentiment_label").alias("found")).count()
    label = F.explode(F.array(F.lit(S.POSITIVE_LABEL), F.lit(S.NEGATIVE_LABEL)))
    both = F.sum(F.when((F.col("truth") == F.col("label")) & (F.col("found") == F.col("label")), F.col("count")).otherwise(0))
    return counts.withColumn("label", label).groupBy("label").agg(
        F.sum(F.when(F.col("truth") == F.col("label"), F.col("count")).otherwise(0)).alias("reviews"),
        F.try_divide(both, F.sum(F.when(F.col("found") == F.col("label"), F.col("count")))).alias("precision"),
        F.try_divide(both, F.sum(F.when(F.col("truth") == F.col("label"), F.col("count")))).alias("recall"),
        F.try_divide(F.sum(F.when(F.col("truth") == F.col("found"), F.col("count")).otherwise(0)), F.sum("count")).alias("accuracy"))


def model_sentiment(df: DataFrame, model: PipelineModel, text_col: str = "review") -> DataFrame:
    """Add sentiment_label and sentiment_score from a fitted classifier.

    Texts of any length are scored whole; a null text gives a null label and score.
    """
    scored = model.transform(df.withColumn("tokens", lexicon_tokens(text_col)))
    positive, has = vector_to_array("chances")[1], F.col(text_col).isNotNull()
    return scored.select(*df.columns, F.when(has, S.label_from_probability(positive)).alias("sentiment_label"),
                         F.when(has, S.score_from_probability(positive)).alias("sentiment_score"))
