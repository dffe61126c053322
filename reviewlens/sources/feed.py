"""The landed review feed and the app registry it is collected for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.operators.sequence import assign_gap_free_ids

RAW_COLUMNS = ["ingest_seq", "review_text", "rating", "date", "source", "bank"]


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed feed files with the declared feed schema (no inference)."""
    return spark.read.schema(schemas.FEED_REVIEWS).format(fmt).load(path)


def scan_review_feed(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed rows of registered apps, in any locale, with the app's bank name."""
    apps = broadcast_if_small(registry.select("app_id", F.col("bank_name").alias("bank")))
    return feed.join(apps, "app_id", "inner").select(
        "ingest_seq", "app_id", "bank", "lang", "country", "content", "score", "at")


def project_reviews(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed fields as raw review columns, plus the app's store and bank (any locale)."""
    apps = broadcast_if_small(registry.select(
        "app_id", F.col("store").alias("source"), F.col("bank_name").alias("bank")))
    return feed.join(apps, "app_id", "inner").select(
        "ingest_seq",
        F.col("content").alias("review_text"),
        F.col("score").alias("rating"),
        F.col("at").alias("date"),
        "source", "bank")


def in_registry_locale(feed: DataFrame, registry: DataFrame, *extra: str) -> DataFrame:
    """Feed rows whose app is registered and whose locale is the app's registry locale."""
    apps = broadcast_if_small(registry.select(
        "app_id", "lang", "country",
        F.col("store").alias("source"), F.col("bank_name").alias("bank"), *extra))
    return feed.join(apps, ["app_id", "lang", "country"], "inner")


def raw_reviews(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """The raw review table: registered apps in their registry locale, every row kept."""
    return in_registry_locale(feed, registry).select(
        "ingest_seq",
        F.col("content").alias("review_text"),
        F.col("score").alias("rating"),
        F.col("at").alias("date"),
        "source", "bank")


def newest_per_app(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Each app's newest ``target_count`` rows in its registry locale.

    Ranked by review time, newest first and missing times last, ties by landing
    order. The cut uses the largest target as a literal first, so Spark keeps
    only that many rows per app in each task before the shuffle by app: a hot
    app never sends all of its rows to one task.
    """
    largest = registry.agg(F.max("target_count")).first()[0] or 0
    rows = in_registry_locale(feed, registry, "target_count")
    w = Window.partitionBy("app_id").orderBy(F.col("at").desc_nulls_last(), F.col("ingest_seq").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(int(largest)))
    return ranked.where(F.col("rank") <= F.col("target_count")).select(
        "ingest_seq", "app_id", F.col("rank").cast("int").alias("rank"), "at", "score", "content")


def union_sources(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Bag union of every app's rows, numbered in registry order then landing order."""
    rows = in_registry_locale(feed, registry, "position").select(
        "position", "ingest_seq", "bank",
        F.col("content").alias("review_text"), F.col("score").alias("rating"),
        F.col("at").alias("date"), "source")
    numbered = assign_gap_free_ids(rows, ["position", "ingest_seq"], "union_seq")
    return numbered.select("union_seq", "ingest_seq", "bank", "review_text", "rating", "date", "source")
