"""Warehouse queries: bank dimension, fact load, verification, full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators import reconcile, warehouse_tables
from reviewlens.operators import warehouse as W
from reviewlens.operators.cleaning import clean_reviews, survivors, utc_day
from reviewlens.operators.ingest import run_batches, span_for
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.plans import enrich, inputs
from reviewlens.session import work_dir
from reviewlens.sources.feed import raw_reviews
from reviewlens.sources.tables import write_stage


def _banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.table(spark, tables_dir, "bank_dim")


def seed_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the bank dimension from the registry and write it."""
    path = work_dir(spark, "banks")
    W.seed_banks(inputs.table(spark, tables_dir, "app_registry")).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.BANK_DIM).parquet(path)


def create_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the typed warehouse tables, fill the banks, and describe what was created."""
    banks = W.seed_banks(inputs.table(spark, tables_dir, "app_registry"))
    warehouse_tables.create_tables(spark, work_dir(spark, "warehouse"), banks)
    return warehouse_tables.describe_tables(spark)


def reconcile_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the fact table with the cleaned feed per bank; reviews that never arrived go to a table."""
    folder, banks = work_dir(spark, "reconcile"), _banks(spark, tables_dir)
    reconcile.count_contents(inputs.cleaned(spark, tables_dir), inputs.table(spark, tables_dir, "stored_reviews"), banks).write.parquet(
        f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    reconcile.missing_reviews(contents).write.parquet(f"{folder}/missing_reviews")
    return reconcile.reconcile(contents, banks)


def lookup_bank_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.lookup_bank_id(inputs.cleaned(spark, tables_dir), _banks(spark, tables_dir)).select(
        "review_id", "bank", "bank_id")


def project_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.project_fact_rows(enrich.analyzed(spark, tables_dir), _banks(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected fact rows with reasons; also written to a quarantine table."""
    rejected = W.check_constraints(enrich.analyzed(spark, tables_dir), _banks(spark, tables_dir))
    path = work_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema("review_id long, reasons array<string>").parquet(path)


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.check_foreign_key(inputs.table(spark, tables_dir, "stored_reviews"), _banks(spark, tables_dir))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = W.classify_rows(enrich.analyzed(spark, tables_dir), _banks(spark, tables_dir))
    accepted = rows.where(F.col("bank_id").isNotNull() & (F.size("reasons") == 0)).drop("bank_id", "reasons")
    facts = W.project_fact_rows(accepted, _banks(spark, tables_dir))
    stored = inputs.table(spark, tables_dir, "stored_reviews").select("review_id")
    return W.insert_if_absent(facts, stored).select(*W.FACT_COLUMNS)


def _open_warehouse(spark: SparkSession, tables_dir: str) -> None:
    """The typed warehouse tables, holding the banks and reviews of earlier loads."""
    W.open_warehouse(_banks(spark, tables_dir), inputs.table(spark, tables_dir, "stored_reviews"), work_dir(spark, "warehouse"))


def sink_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the analyzed batch into the warehouse; one row per outcome."""
    _open_warehouse(spark, tables_dir)
    return W.load_reviews(enrich.analyzed(spark, tables_dir), _banks(spark, tables_dir), work_dir(spark, "quarantine"))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load job: insert new reviews idempotently, verify, return the fact table.

    The outcome counts and the reviews and mean rating per bank are written as the
    job's report.
    """
    _open_warehouse(spark, tables_dir)
    banks, report = _banks(spark, tables_dir), work_dir(spark, "load-report")
    W.load_reviews(enrich.analyzed(spark, tables_dir), banks, work_dir(spark, "quarantine")).write.parquet(f"{report}/outcomes")
    table = warehouse_tables.stored_reviews(spark)
    W.warehouse_summary(W.join_reviews_banks(table, banks)).write.parquet(f"{report}/banks")
    return table


def rebuild_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse from the landed feed: typed tables, banks of the registry, every sound review.

    The raw, cleaned and analyzed reviews are kept as tables for later jobs. The new
    warehouse doesn't build on an earlier one, so a run after a stop starts afresh.
    """
    folder = work_dir(spark, "rebuild")

    def stage(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    raw = stage("raw_reviews", inputs.raw(spark, tables_dir))
    cleaned = stage("cleaned_reviews", clean_reviews(raw))
    analyzed = stage("analyzed_reviews", enrich.analyze(cleaned, inputs.weights(spark, tables_dir)))
    banks = W.seed_banks(inputs.table(spark, tables_dir, "app_registry"))
    warehouse_tables.create_tables(spark, folder, banks, warehouse_tables.buckets_for(analyzed.count()))
    banks = warehouse_tables.stored_banks(spark)
    W.load_reviews(analyzed, banks, f"{folder}/quarantine").write.parquet(f"{folder}/outcomes")
    table = warehouse_tables.stored_reviews(spark)
    W.warehouse_summary(W.join_reviews_banks(table, banks)).write.parquet(f"{folder}/bank_summary")
    return table


def reenrich_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and tag all stored reviews by the current rules, and replace the fact table by the result."""
    _open_warehouse(spark, tables_dir)
    rows = W.reenrich(warehouse_tables.stored_reviews(spark), lambda df: enrich.analyze(df, inputs.weights(spark, tables_dir)))
    warehouse_tables.replace_reviews(rows, work_dir(spark, "reenriched"))
    return warehouse_tables.stored_reviews(spark)


def skip_stored_content(raw: DataFrame, stored: DataFrame, banks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw reviews that are new, and those whose text, bank, rating and UTC day are stored already."""
    def key(text: str, bank: str, rating: str, day: F.Column) -> F.Column:
        parts = [F.col(text).alias("t"), F.col(bank).alias("b"), F.col(rating).alias("r"), day.cast("string").alias("d")]
        return F.sha2(F.to_json(F.struct(*parts)), 256).alias("content_key")

    known = W.lookup_names(stored, banks).select(key("review_text", "bank_name", "rating", F.col("review_date"))).distinct()
    keyed = raw.withColumn("content_key", key("review_text", "bank", "rating", utc_day("date")))
    return (keyed.join(known, "content_key", "left_anti").drop("content_key"),
            keyed.join(known, "content_key", "left_semi").drop("content_key"))


def incremental_load(spark: SparkSession, tables_dir: str, collections: int = 3) -> DataFrame:
    """Successive collections (equal spans of fetch-run start times) loaded one after another.

    Reviews whose text, bank, rating and day the fact table already holds are
    skipped; the others are numbered after the largest stored id, enriched and
    loaded. The fact table itself is the only record of what is stored, so a stop
    at any point neither repeats nor loses a review, and one whose bank is added
    later is loaded then. Returns one row per collection with its outcome counts.
    """
    _open_warehouse(spark, tables_dir)
    banks = _banks(spark, tables_dir)
    registry = inputs.table(spark, tables_dir, "app_registry")
    runs = inputs.table(spark, tables_dir, "fetch_runs")
    span, origin = span_for(runs, collections)
    batches = run_batches(runs, span, origin_seconds=origin)
    landed = inputs.table(spark, tables_dir, "feed_reviews")
    weights = inputs.weights(spark, tables_dir)
    report = []
    for b in range(collections):
        ids = batches.where(F.col("batch") == b).select("run_id")
        feed_part = landed.join(broadcast_if_small(ids), "run_id", "left_semi")
        raw = raw_reviews(feed_part, registry)
        stored = warehouse_tables.stored_reviews(spark)
        fresh, repeated = skip_stored_content(raw, stored, banks)
        last = stored.agg(F.max("review_id")).first()[0]
        start = 0 if last is None else last + 1
        analyzed = write_stage(enrich.analyze(clean_reviews(fresh, start_id=start), weights), "analyzed-reviews")
        outcome = {r[0]: r[1] for r in W.load_reviews(analyzed, banks, work_dir(spark, "quarantine"),
                                                      batch_name=f"collection{b}").collect()}
        outcome["skipped"] += survivors(repeated).count()
        report.append((b, start, *[int(outcome[o]) for o in W.OUTCOMES]))
    return spark.createDataFrame(report, "collection int, first_review_id long, unmatched_bank long, "
                                         "rejected long, skipped long, inserted long")


def join_reviews_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.join_reviews_banks(inputs.table(spark, tables_dir, "stored_reviews"), _banks(spark, tables_dir))


def review_count_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.review_count_by_bank(join_reviews_banks(spark, tables_dir))


def avg_rating_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.avg_rating_by_bank(join_reviews_banks(spark, tables_dir))


def warehouse_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.warehouse_summary(join_reviews_banks(spark, tables_dir))


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed to report tables in one run; returns one row per written table."""
    from reviewlens.plans import refresh

    return refresh.run(spark, tables_dir)
