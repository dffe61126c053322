"""Report queries over the stored (analyzed) reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import reports as R
from reviewlens.operators import themes as TH
from reviewlens.plans import inputs
from reviewlens.session import work_dir


def filter_multi_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.filter_multi_theme(inputs.banked(spark, tables_dir)).select(
        "review_id", "bank", "identified_theme", "final_sentiment")


def filter_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.filter_negative(inputs.banked(spark, tables_dir)).select("review_id", "bank", "final_sentiment")


def theme_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_mentions(inputs.banked(spark, tables_dir))


def top_pain_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.top_pain_themes(inputs.banked(spark, tables_dir))


def pain_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.pain_points(inputs.banked(spark, tables_dir))


def pain_points_any_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.pain_points_any_theme(inputs.banked(spark, tables_dir))


def theme_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.theme_distribution(inputs.banked(spark, tables_dir)).select(
        "bank", "identified_theme", "reviews", "pct")


def filter_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.filter_complaints(inputs.banked(spark, tables_dir)).select("review_id", "bank", "rating")


def complaint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.complaint_counts(inputs.banked(spark, tables_dir))


def complaints_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed to complaint counts: collect, clean, count."""
    return R.complaint_counts(inputs.cleaned(spark, tables_dir), text_col="review")


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_distribution(inputs.banked(spark, tables_dir))


def sentiment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_crosstab(inputs.banked(spark, tables_dir))


def sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_share(inputs.banked(spark, tables_dir))


def sentiment_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sentiment_box_stats(inputs.stored(spark, tables_dir))


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_box_stats(inputs.stored(spark, tables_dir))


def bank_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.bank_scorecard(inputs.banked(spark, tables_dir))


def bank_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a bank's app gets better or worse, month by month."""
    return R.bank_monthly_trend(inputs.banked(spark, tables_dir))


def report_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every report table of the stored reviews, by name (nothing computed yet)."""
    banked = inputs.banked(spark, tables_dir).cache()
    stored = inputs.stored(spark, tables_dir)
    return {
        "rating_distribution": R.rating_distribution(banked),
        "sentiment_crosstab": R.sentiment_crosstab(banked),
        "sentiment_share": R.sentiment_share(banked),
        "sentiment_box_stats": R.sentiment_box_stats(stored),
        "pain_points": TH.pain_points(banked),
        "complaint_counts": R.complaint_counts(banked),
    }


def report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report job: write every report table; returns a row count per table."""
    out_dir = work_dir(spark, "report")
    counts = []
    for name, df in report_tables(spark, tables_dir).items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, path string, rows long")
