"""Collection queries: registry scans, newest per app, union, CSV stages, resumable ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas
from reviewlens.operators import ingest
from reviewlens.plans import inputs
from reviewlens.session import work_dir
from reviewlens.sources import csv, feed
from reviewlens.sources.empty import scan_or_empty as read_or_empty
from reviewlens.sources.tables import table_path


def _feed_and_registry(spark: SparkSession, tables_dir: str):
    return inputs.table(spark, tables_dir, "feed_reviews"), inputs.table(spark, tables_dir, "app_registry")


def collect_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection job: every landed row of registered apps in their locale; writes the raw snapshot."""
    path = work_dir(spark, "raw_reviews")
    inputs.raw(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.RAW_REVIEWS).parquet(path)


def scan_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.scan_review_feed(*_feed_and_registry(spark, tables_dir))


def project_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.project_reviews(*_feed_and_registry(spark, tables_dir))


def newest_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.newest_per_app(*_feed_and_registry(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.union_sources(*_feed_and_registry(spark, tables_dir))


# Rows per app and locale, and failed runs per app: all that is needed of each source.
LANDED_COUNTS = T.StructType([T.StructField("app_id", T.StringType()), T.StructField("lang", T.StringType()),
                              T.StructField("country", T.StringType()), T.StructField("rows", T.LongType())])
FAILED_RUNS = T.StructType([T.StructField("app_id", T.StringType()), T.StructField("failed_runs", T.LongType())])


def scan_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry app: rows landed in its locale and failed runs; missing or unreadable sources give zeros."""
    def landed() -> DataFrame:
        rows = feed.read_feed(spark, table_path(tables_dir, "feed_reviews"))
        return rows.groupBy("app_id", "lang", "country").agg(F.count(F.lit(1)).alias("rows"))

    def failed() -> DataFrame:
        runs = inputs.table(spark, tables_dir, "fetch_runs").where(F.col("status") == "error")
        return runs.groupBy("app_id").agg(F.count(F.lit(1)).alias("failed_runs"))

    apps = inputs.table(spark, tables_dir, "app_registry").select("app_id", F.col("bank_name").alias("bank"), "lang", "country")
    out = apps.join(read_or_empty(spark, landed, LANDED_COUNTS, "feed_reviews"), ["app_id", "lang", "country"], "left").join(
        read_or_empty(spark, failed, FAILED_RUNS, "fetch_runs"), "app_id", "left")
    return out.select("app_id", "bank", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("failed_runs", F.lit(0)).cast("long").alias("failed_runs"))


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table as header CSV (overwriting) and read it back."""
    path = work_dir(spark, "cleaned_csv")
    csv.write_csv(inputs.cleaned(spark, tables_dir), path)
    return csv.read_csv(spark, path, schemas.CLEANED_REVIEWS)


def resume_feed_ingest(spark: SparkSession, tables_dir: str, batches: int = 8) -> DataFrame:
    """Run-by-run collection into a fresh raw table, resumable from its checkpoint.

    The runs' start-time range is cut into ``batches`` equal spans; a batch
    holds every run that started in its span.
    """
    base = work_dir(spark, "ingest")
    landed, registry = _feed_and_registry(spark, tables_dir)
    runs = inputs.table(spark, tables_dir, "fetch_runs")
    span, origin = ingest.span_for(runs, batches)
    ingest.ingest_runs(spark, landed, runs, registry, f"{base}/raw", f"{base}/checkpoint", span,
                       origin_seconds=origin)
    return ingest.read_raw(spark, f"{base}/raw")
