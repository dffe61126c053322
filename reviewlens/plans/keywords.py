"""Keyword queries: TF-IDF vocabulary, weights, per-bank scores and top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.functions.themes import theme_array
from reviewlens.operators import clusters, drivers
from reviewlens.operators import keywords as K
from reviewlens.operators import theme_terms
from reviewlens.operators.joins import spread
from reviewlens.plans import enrich, inputs
from reviewlens.session import work_dir
from reviewlens.sources.tables import write_stage


def _fit(spark: SparkSession, tables_dir: str):
    return K.fit_and_rank(inputs.banked(spark, tables_dir), inputs.stop_words(spark, tables_dir),
                          inputs.lemmas(spark, tables_dir), text_col="review_text")


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir)[1]


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir)[2].select("review_id", "term", "weight")


def keyword_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir)[3]


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir)[4]


def satisfaction_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a bank's happier and unhappier customers write about: the terms that move its mean rating most."""
    rows = inputs.banked(spark, tables_dir)
    docs = K.corpus(rows, inputs.stop_words(spark, tables_dir), inputs.lemmas(spark, tables_dir), "review_text", keep=["rating"])
    return drivers.satisfaction_drivers(write_stage(docs, "rated-terms"))


def complaint_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group negative reviews by what they say, to find the complaints that one answer would serve.

    Writes a summary of the clusters: size, leading terms and the most frequent theme.
    """
    docs = K.corpus(inputs.banked(spark, tables_dir), inputs.stop_words(spark, tables_dir), inputs.lemmas(spark, tables_dir),
                    "review_text", keep=["final_sentiment", "identified_theme"])
    docs = write_stage(docs, "term-counts")
    vocab = write_stage(K.vocabulary(docs), "vocabulary")
    negative = K.with_vectors(docs.where("final_sentiment = 'Negative'"), vocab).where(F.size(F.unwrap_udt("vector")["indices"]) > 0)
    complaints = write_stage(negative.select("review_id", "identified_theme", "vector"), "complaint-vectors")
    found = write_stage(clusters.cluster_vectors(complaints), "complaint-clusters")
    write_stage(clusters.describe_clusters(found, vocab), "cluster-summary")
    return found.select("review_id", "cluster", "distance")


def suggest_theme_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that would extend each theme's keyword rules, so that fewer reviews are left without a theme."""
    rows = inputs.stored(spark, tables_dir).withColumn("themes", theme_array("review_text"))
    docs = K.corpus(rows, inputs.stop_words(spark, tables_dir), inputs.lemmas(spark, tables_dir), "review_text",
                    group_col="bank_id", keep=["themes"])
    return theme_terms.suggest_theme_keywords(write_stage(docs, "themed-terms"))


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary (Parquet keeps the map and list types) and read it back."""
    summary.write.mode("overwrite").parquet(path)
    return summary.sparkSession.read.schema(schemas.THEME_SUMMARY).parquet(path)


def theme_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme mix and top keywords per bank of the stored reviews; writes the table."""
    summary = K.theme_summary(inputs.banked(spark, tables_dir), inputs.stop_words(spark, tables_dir),
                              inputs.lemmas(spark, tables_dir), text_col="review_text")
    return write_summary(summary, work_dir(spark, "themes_summary"))


def theme_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary branch of the enrichment job, over freshly analyzed reviews."""
    summary = K.theme_summary(enrich.analyzed(spark, tables_dir), inputs.stop_words(spark, tables_dir), inputs.lemmas(spark, tables_dir),
                              text_col="review")
    return write_summary(summary, work_dir(spark, "themes_summary"))


def documents_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top TF-IDF terms per source over the shared multilingual documents."""
    docs = spread(inputs.table(spark, tables_dir, "documents")).select(
        F.col("doc_id").alias("review_id"), F.col("text").alias("review"), F.col("source").alias("bank"))
    *_, top = K.fit_and_rank(docs, inputs.stop_words(spark, tables_dir), inputs.lemmas(spark, tables_dir))
    return top.select(F.col("bank").alias("source"), "rank", "term", "score")
