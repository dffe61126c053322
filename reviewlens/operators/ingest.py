"""Restartable collection: fetch runs are appended to the raw table batch by batch.

A run's batch is the number of the ``batch_span`` window its ``started_at``
falls in, counted from a fixed origin, so batches follow start order and the
cut is a pure function of each run: a restart recomputes exactly the same
batches, and no window or sort over the runs table is needed. Each batch's
rows are written to their own folder (overwritten on a retry) and only then is
the batch recorded in the checkpoint table. A stop at any point therefore loses
nothing and repeats nothing: an unrecorded batch is simply written again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.session import is_missing_path
from reviewlens.sources.feed import raw_reviews

UNDELIVERED = ("error", "empty")  # runs that brought no rows
RAW_COLUMNS = [f.name for f in schemas.RAW_REVIEWS.fields]
DAY_SECONDS = 86_400


def run_batches(runs: DataFrame, batch_span_seconds: int = DAY_SECONDS, origin_seconds: int = 0) -> DataFrame:
    """(run_id, status, batch): batch = index of the span that holds the run's start."""
    micros = F.unix_micros("started_at") - F.lit(origin_seconds * 1_000_000)
    span = F.lit(batch_span_seconds * 1_000_000)
    batch = ((micros - F.pmod(micros, span)) / span).cast("long")
    return runs.select("run_id", "status", batch.alias("batch"))


def span_for(runs: DataFrame, batches: int) -> tuple[int, int]:
    """(span seconds, origin seconds) cutting the runs' start-time range into ``batches`` spans."""
    lo, hi = runs.agg(F.min(F.unix_seconds("started_at")), F.max(F.unix_seconds("started_at"))).first()
    lo, hi = int(lo or 0), int(hi or 0)
    return max(1, -(-(hi - lo + 1) // max(1, batches))), lo


def _done(spark: SparkSession, checkpoint_dir: str) -> set[int]:
    try:
        return {r[0] for r in spark.read.schema("batch long").parquet(checkpoint_dir).collect()}
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return set()


def ingest_runs(spark: SparkSession, feed: DataFrame, runs: DataFrame, registry: DataFrame, raw_dir: str,
                checkpoint_dir: str, batch_span_seconds: int = DAY_SECONDS, max_batches: int | None = None,
                origin_seconds: int = 0) -> int:
    """Append pending batches of runs to ``raw_dir``; return how many were processed.

    ``max_batches`` stops early (as a scheduler slot or a failure would);
    calling again resumes after the last recorded batch. Only the list of
    batch numbers (one per span) reaches the driver.
    """
    batches = run_batches(runs, batch_span_seconds, origin_seconds)
    done = _done(spark, checkpoint_dir)
    pending = [r[0] for r in batches.select("batch").distinct().orderBy("batch").collect() if r[0] not in done]
    processed = 0
    for b in pending:
        if max_batches is not None and processed >= max_batches:
            break
        ids = batches.where((F.col("batch") == b) & ~F.coalesce(F.col("status").isin(*UNDELIVERED), F.lit(False))).select("run_id")
        rows = raw_reviews(feed.join(broadcast_if_small(ids), "run_id", "left_semi"), registry)
        rows.select(*RAW_COLUMNS).write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/batch={b}")
        spark.createDataFrame([(int(b),)], "batch long").write.mode("append").parquet(checkpoint_dir)
        processed += 1
    return processed


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table written by :func:`ingest_runs` (all batches)."""
    return spark.read.schema(schemas.RAW_REVIEWS).parquet(raw_dir).select(*RAW_COLUMNS)
