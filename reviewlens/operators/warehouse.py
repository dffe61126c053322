"""Star-schema load: bank dimension, fact rows, row checks and idempotent inserts.

Parquet tables have no primary key, so the load itself enforces it: rows whose key
is already stored, or repeated earlier in the batch, are skipped with an anti-join.
Re-running a load inserts nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators import warehouse_tables
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.operators.reports import mean_half_away

FACT_COLUMNS = [f.name for f in schemas.FACT_REVIEWS.fields]
MAX_LABEL_LENGTH = 50
SCORE_TYPE = "decimal(5,4)"
OUTCOMES = ("unmatched_bank", "rejected", "skipped", "inserted")


def seed_banks(registry: DataFrame) -> DataFrame:
    """One row per registry bank name, numbered from 1 by its first registry position."""
    firsts = registry.groupBy("bank_name").agg(F.min(F.struct("position", "app_id")).alias("f"))
    w = Window.orderBy(F.col("f.position"), F.col("bank_name"))
    return firsts.select(
        F.row_number().over(w).cast("int").alias("bank_id"), "bank_name", F.col("f.app_id").alias("app_name"))


def lookup_bank_id(df: DataFrame, banks: DataFrame, bank_col: str = "bank") -> DataFrame:
    """Attach bank_id by exact name; rows without a match are dropped."""
    dim = broadcast_if_small(banks.select(F.col("bank_name").alias(bank_col), "bank_id"))
    return df.join(dim, bank_col, "inner")


def round_score(c) -> F.Column:
    """Round to 4 places, halves away from zero, into DECIMAL(5,4) (null if it does not fit)."""
    return F.round(c.cast("double"), 4).try_cast(SCORE_TYPE)


def project_fact_rows(analyzed: DataFrame, banks: DataFrame) -> DataFrame:
    """Analyzed rows matched to a bank, renamed and cast to the fact columns."""
    matched = lookup_bank_id(analyzed, banks)
    return matched.select(
        F.col("review_id").cast("long"), F.col("bank_id").cast("int"),
        F.col("review").alias("review_text"), F.col("rating").cast("int"),
        F.col("date").alias("review_date"), "sentiment_label",
        round_score(F.col("sentiment_score")).alias("sentiment_score"),
        round_score(F.col("normalized_sentiment")).alias("normalized_sentiment"),
        "final_sentiment", "identified_theme", "source")


def _reject_reasons(analyzed: DataFrame) -> F.Column:
    """Codes of every fact constraint a row breaks, in a fixed order."""
    def too_big(c: str):
        return F.abs(F.round(F.col(c).cast("double"), 4)) >= 10

    checks = [
        ("null_review_text", F.col("review").isNull()),
        ("null_rating", F.col("rating").isNull()),
        ("null_review_date", F.col("date").isNull()),
        ("null_source", F.col("source").isNull()),
        ("long_source", F.length("source") > MAX_LABEL_LENGTH),
        ("long_sentiment_label", F.length("sentiment_label") > MAX_LABEL_LENGTH),
        ("long_final_sentiment", F.length("final_sentiment") > MAX_LABEL_LENGTH),
        ("score_out_of_range", too_big("sentiment_score") | too_big("normalized_sentiment")),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]))


def classify_rows(analyzed: DataFrame, banks: DataFrame) -> DataFrame:
    """Each analyzed row with its bank id (null if unmatched) and reject reasons."""
    dim = broadcast_if_small(banks.select(F.col("bank_name").alias("bank"), "bank_id"))
    return analyzed.join(dim, "bank", "left").withColumn("reasons", _reject_reasons(analyzed))


def check_constraints(analyzed: DataFrame, banks: DataFrame) -> DataFrame:
    """Matched rows that break a fact constraint, with their reasons."""
    rows = classify_rows(analyzed, banks).where(F.col("bank_id").isNotNull() & (F.size("reasons") > 0))
    return rows.select("review_id", "reasons")


def check_foreign_key(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """Fact rows whose non-null bank id has no bank."""
    keys = broadcast_if_small(banks.select("bank_id"))
    return facts.where(F.col("bank_id").isNotNull()).join(keys, "bank_id", "left_anti").select("review_id", "bank_id")


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the first row of each key in ``order_col`` order (first write wins)."""
    rest = [c for c in df.columns if c != key]
    firsts = df.groupBy(key).agg(F.min(F.struct(order_col, *[c for c in rest if c != order_col])).alias("f"))
    return firsts.select(key, *[F.col(f"f.{c}").alias(c) for c in rest])


def insert_if_absent(accepted: DataFrame, stored_keys: DataFrame, key: str = "review_id",
                     order_col: str = "__order") -> DataFrame:
    """Rows whose key is neither stored nor repeated earlier in the batch."""
    batch = accepted.withColumn(order_col, F.col(key)) if order_col not in accepted.columns else accepted
    firsts = first_per_key(batch, key, order_col)
    return firsts.join(stored_keys.select(key), key, "left_anti").drop(order_col)


def new_reviews(fact_rows: DataFrame) -> DataFrame:
    """Fact rows that the warehouse lacks, dealt to its buckets.

    The batch is shuffled once, to the buckets. The search for repeats, the comparison
    with the stored ids and the append all use that; the stored reviews stay in place.
    """
    placed = warehouse_tables.to_buckets(fact_rows)
    return insert_if_absent(placed, warehouse_tables.stored_reviews(fact_rows.sparkSession)).select(*FACT_COLUMNS)


def open_warehouse(banks: DataFrame, stored: DataFrame, folder: str) -> None:
    """Create the typed tables below ``folder`` and fill them with the banks and reviews known so far."""
    spark = banks.sparkSession
    warehouse_tables.create_tables(spark, folder, banks, warehouse_tables.buckets_for(stored.count()))
    warehouse_tables.append_reviews(warehouse_tables.to_buckets(stored))


def load_reviews(analyzed: DataFrame, banks: DataFrame, quarantine_dir: str, batch_name: str = "batch") -> DataFrame:
    """Load analyzed reviews into the warehouse's typed table; returns outcome counts.

    Every row ends in exactly one outcome: unmatched_bank, rejected (quarantined with
    reasons), skipped (id already stored or repeated in the batch) or inserted. A load
    that stopped halfway is repaired by running it again: it inserts what is missing.
    ``RuntimeError`` if an id is stored twice afterwards.

    ``analyzed`` is read several times, so it should be a written table.
    """
    spark = analyzed.sparkSession
    if banks.limit(1).count() == 0:
        raise ValueError("bank dimension is empty; nothing was loaded")
    rows = classify_rows(analyzed, banks)
    accepted = rows.where(F.col("bank_id").isNotNull() & (F.size("reasons") == 0)).drop("bank_id", "reasons")
    before = warehouse_tables.stored_reviews(spark).count()
    warehouse_tables.append_reviews(new_reviews(project_fact_rows(accepted, banks)))
    inserted = warehouse_tables.stored_reviews(spark).count() - before
    rows.where(F.col("bank_id").isNotNull() & (F.size("reasons") > 0)).select("review_id", "reasons").write.parquet(
        f"{quarantine_dir.rstrip('/')}/run={batch_name}-{uuid.uuid4().hex[:12]}")
    counts = rows.agg(
        F.count_if(F.col("bank_id").isNull()).alias("unmatched_bank"),
        F.count_if(F.col("bank_id").isNotNull() & (F.size("reasons") > 0)).alias("rejected"),
        F.count_if(F.col("bank_id").isNotNull() & (F.size("reasons") == 0)).alias("accepted")).first()
    if repeated := warehouse_tables.repeated_ids(spark):
        raise RuntimeError(f"{repeated} review ids are stored more than once")
    result = [("unmatched_bank", counts["unmatched_bank"]), ("rejected", counts["rejected"]),
              ("skipped", counts["accepted"] - inserted), ("inserted", inserted)]
    return spark.createDataFrame(result, "outcome string, rows long")


def reenrich(stored: DataFrame, analyze: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fact rows with sentiment and themes computed anew from their text; everything else stays.

    ``analyze`` adds the five enrichment columns to cleaned reviews.
    """
    kept = stored.select("review_id", F.col("review_text").alias("review"), "rating", F.col("review_date").alias("date"), "source",
                         F.col("bank_id").cast("string").alias("bank"))
    return analyze(kept).select(
        "review_id", F.col("bank").cast("int").alias("bank_id"), F.col("review").alias("review_text"), "rating",
        F.col("date").alias("review_date"), "sentiment_label", round_score(F.col("sentiment_score")).alias("sentiment_score"),
        round_score(F.col("normalized_sentiment")).alias("normalized_sentiment"), "final_sentiment", "identified_theme", "source")


def lookup_names(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """Fact rows with the name of their bank; rows without a known bank are dropped."""
    return facts.join(broadcast_if_small(banks.select("bank_id", "bank_name")), "bank_id", "inner")


def join_reviews_banks(facts: DataFrame, banks: DataFrame) -> DataFrame:
    dim = broadcast_if_small(banks.select("bank_id", "bank_name"))
    return facts.join(dim, "bank_id", "inner").select("review_id", "bank_id", "bank_name", "rating")


def review_count_by_bank(joined: DataFrame) -> DataFrame:
    return joined.groupBy("bank_name").agg(F.count("review_id").cast("long").alias("review_count"))


def avg_rating_by_bank(joined: DataFrame) -> DataFrame:
    return joined.groupBy("bank_name").agg(mean_half_away(F.sum("rating"), F.count("rating")).alias("avg_rating"))


def warehouse_summary(joined: DataFrame) -> DataFrame:
    return joined.groupBy("bank_name").agg(
        F.count("review_id").cast("long").alias("review_count"),
        mean_half_away(F.sum("rating"), F.count("rating")).alias("avg_rating"))
