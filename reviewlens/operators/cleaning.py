"""Cleaning of raw reviews: dedup, missing and blank text, day dates, ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import has_text
from reviewlens.operators.sequence import assign_gap_free_ids

# Rows equal in these columns are repeats; the full timestamp is compared.
DEDUP_KEY = ("review_text", "bank", "rating", "date")
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def content_key() -> Column:
    """SHA-256 of the dedup key (text, bank, rating, full timestamp to the microsecond).

    Used where repeats must be recognised across separate runs, so the key
    is stored instead of the rows; nulls are encoded by the JSON form.
    """
    parts = [F.col(c) if c != "date" else F.unix_micros("date").alias("date") for c in DEDUP_KEY]
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def dedup_reviews(raw: DataFrame, key: Sequence[str] = DEDUP_KEY, order_col: str = "ingest_seq") -> DataFrame:
    """Keep the row with the lowest ``order_col`` of each group equal in ``key``.

    Nulls compare equal. ``min`` of a struct led by the order column is a
    partial aggregate, so repeats collapse inside each task before the
    shuffle; a key repeated in a third of all rows costs no more than any
    other key.
    """
    cols = raw.columns
    rest = [c for c in cols if c not in key and c != order_col]
    first = raw.groupBy(*key).agg(F.min(F.struct(order_col, *rest)).alias("__first"))
    return first.select(*[F.col(f"__first.{c}").alias(c) if c not in key else F.col(c) for c in cols])


def drop_missing_text(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Drop rows with null text; empty and blank strings stay."""
    return df.where(F.col(text_col).isNotNull())


def drop_blank_text(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Drop rows whose text is null or whitespace only; other text stays untrimmed."""
    return df.where(has_text(text_col))


def normalize_date(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Replace the timestamp column by its UTC calendar day (null stays null)."""
    return df.withColumn(date_col, utc_day(date_col))


def survivors(raw: DataFrame) -> DataFrame:
    """Rows that survive dedup, the missing-text drop and the blank-text drop."""
    return drop_blank_text(drop_missing_text(dedup_reviews(raw)))


def assign_review_ids(df: DataFrame, order_col: str = "ingest_seq", id_col: str = "review_id",
                      start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number rows from ``start`` without gaps in ``order_col`` order."""
    return assign_gap_free_ids(df, [order_col], id_col, start=start, partitions=partitions)


def clean_reviews(raw: DataFrame, start_id: int = 0, keep_order_col: bool = False) -> DataFrame:
    """Dedup -> drop missing -> drop blank -> UTC day -> rename -> gap-free ids."""
    kept = normalize_date(survivors(raw)).withColumnRenamed("review_text", "review")
    numbered = assign_review_ids(kept, start=start_id)
    cols = ["review_id", "review", "rating", "date", "source", "bank"]
    return numbered.select(*cols, *(["ingest_seq"] if keep_order_col else []))


def cleaning_yield(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """One row: target, raw, losses by cause, clean count and loss rate.

    One pass over the dedup groups gives every count: a group of n rows
    loses n - 1 repeats, and its text decides whether the survivor is
    dropped as missing, dropped as blank or kept.
    """
    groups = raw.groupBy(*DEDUP_KEY).agg(F.count(F.lit(1)).alias("n"))
    text = F.col("review_text")
    per_group = groups.select(
        F.lit(None).cast("long").alias("target_count"),
        F.col("n").cast("long").alias("n"),
        text.isNull().alias("is_null"),
        (text.isNotNull() & ~has_text(text)).alias("is_blank"),
    )
    targets = registry.select(
        F.col("target_count").cast("long").alias("target_count"),
        F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("boolean").alias("is_null"),
        F.lit(None).cast("boolean").alias("is_blank"),
    )
    both = per_group.unionByName(targets)
    counted = F.col("n").isNotNull()
    out = both.agg(
        F.coalesce(F.sum("target_count"), F.lit(0)).cast("long").alias("target"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicates"),
        F.count_if(counted & F.col("is_null")).cast("long").alias("null_text"),
        F.count_if(counted & F.col("is_blank")).cast("long").alias("blank_text"),
        F.count_if(counted & ~F.col("is_null") & ~F.col("is_blank")).cast("long").alias("clean"),
    )
    return out.withColumn(
        "loss_rate",
        F.lit(1.0) - F.col("clean").cast("double") / F.greatest(F.col("raw"), F.lit(1)).cast("double"))


def collection_yield_by_bank(raw: DataFrame, cleaned: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry bank: apps, requested reviews, raw and clean counts, shortfall."""
    banks = registry.groupBy(F.col("bank_name").alias("bank")).agg(
        F.count(F.lit(1)).cast("long").alias("apps"),
        F.coalesce(F.sum("target_count"), F.lit(0)).cast("long").alias("target"))
    raw_n = raw.groupBy("bank").agg(F.count(F.lit(1)).cast("long").alias("raw"))
    clean_n = cleaned.groupBy("bank").agg(F.count(F.lit(1)).cast("long").alias("clean"))
    out = banks.join(raw_n, "bank", "left").join(clean_n, "bank", "left")
    return out.select(
        "bank", "apps", "target",
        F.coalesce("raw", F.lit(0)).cast("long").alias("raw"),
        F.coalesce("clean", F.lit(0)).cast("long").alias("clean"),
        F.greatest(F.col("target") - F.coalesce("clean", F.lit(0)), F.lit(0)).cast("long").alias("shortfall"),
    )


def distinct_banks(cleaned: DataFrame) -> DataFrame:
    """Distinct non-null banks in first-seen order (smallest review id)."""
    firsts = cleaned.where(F.col("bank").isNotNull()).groupBy("bank").agg(
        F.min("review_id").alias("first_review_id"))
    w = Window.orderBy("first_review_id")
    return firsts.withColumn("position", F.row_number().over(w).cast("int"))
