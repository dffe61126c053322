"""Collection and cleaning queries over the landed feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reviewlens import schemas
from reviewlens.operators import cleaning, quality
from reviewlens.plans import inputs
from reviewlens.session import work_dir

log = logging.getLogger(__name__)


def write_cleaned(cleaned: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table (overwriting) and return it read back."""
    cleaned.write.mode("overwrite").parquet(path)
    return cleaned.sparkSession.read.schema(schemas.CLEANED_REVIEWS).parquet(path)


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning job: write the cleaned table and report the yield."""
    raw = inputs.raw(spark, tables_dir)
    out = write_cleaned(cleaning.clean_reviews(raw), work_dir(spark, "cleaned_reviews"))
    report = cleaning.cleaning_yield(raw, inputs.table(spark, tables_dir, "app_registry")).first()
    log.info("cleaning yield: %s", report.asDict() if report else {})
    return out


def dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_reviews(inputs.raw(spark, tables_dir))


def drop_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing_text(inputs.raw(spark, tables_dir))


def drop_blank_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_blank_text(inputs.raw(spark, tables_dir))


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_date(inputs.raw(spark, tables_dir)).select("ingest_seq", "date")


def assign_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = cleaning.survivors(inputs.raw(spark, tables_dir))
    return cleaning.assign_review_ids(kept).select("ingest_seq", "review_id")


def cleaning_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_yield(inputs.raw(spark, tables_dir), inputs.table(spark, tables_dir, "app_registry"))


def collection_yield_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = inputs.raw(spark, tables_dir)
    return cleaning.collection_yield_by_bank(
        raw, cleaning.clean_reviews(raw), inputs.table(spark, tables_dir, "app_registry"))


def check_min_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fails the run (raises) when the cleaned table is too small."""
    return quality.enforce(quality.check_min_rows(inputs.cleaned(spark, tables_dir)))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(inputs.cleaned(spark, tables_dir))


def check_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_rating_range(inputs.cleaned(spark, tables_dir))


def distinct_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.distinct_banks(inputs.cleaned(spark, tables_dir))
