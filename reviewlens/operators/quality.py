"""Data checks on the cleaned table: each gives (check, column, observed, passed)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_ROWS = 1200
CRITICAL_COLUMNS = ("review_id", "review", "rating", "date", "bank")


class DataQualityError(AssertionError):
    """Raised when a check that must hold does not."""


def _shape(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("check").cast("string"), F.col("column").cast("string"),
        F.col("observed").cast("long"), F.col("passed").cast("boolean"))


def check_min_rows(df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """At least ``min_rows`` rows; an empty table fails."""
    n = F.count(F.lit(1))
    return _shape(df.agg(F.lit("min_rows").alias("check"), F.lit(None).alias("column"),
                         n.alias("observed"), (n >= min_rows).alias("passed")))


def check_not_null(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Nulls per critical column, one row per column in the given order."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(c).alias("column"), F.col(f"n{i}").alias("observed"))
        for i, c in enumerate(columns)]))
    out = counts.select(rows.alias("r")).select("r.*")
    return _shape(out.select(F.lit("not_null").alias("check"), "column", "observed",
                             (F.col("observed") == 0).alias("passed")))


def check_rating_range(df: DataFrame, low: int = 1, high: int = 5, column: str = "rating") -> DataFrame:
    """Ratings null or outside low..high; an empty table passes."""
    bad = F.count_if(~F.coalesce(F.col(column).between(low, high), F.lit(False)))
    return _shape(df.agg(F.lit("rating_range").alias("check"), F.lit(column).alias("column"),
                         bad.alias("observed"), (bad == 0).alias("passed")))


def allow_faulty(checks: DataFrame, rows: int) -> DataFrame:
    """The checks, of which those that count faulty rows also pass with up to ``rows`` of them."""
    return checks.withColumn("passed", F.col("passed") | ((F.col("check") != "min_rows") & (F.col("observed") <= rows)))


def enforce(checks: DataFrame) -> DataFrame:
    """Raise when any check failed; otherwise return the (tiny) result unchanged."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['check']}({r['column']})={r['observed']}" for r in failed)
        raise DataQualityError(f"data checks failed: {names}")
    return checks.sparkSession.createDataFrame(rows, checks.schema)
