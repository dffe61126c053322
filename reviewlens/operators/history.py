"""Versions of store reviews: reviewers edit texts and change stars, and every state is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVIEW = ("app_id", "review_uid")
VERSION_COLUMNS = [*REVIEW, "at", "ingest_seq", "content", "score"]


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per review and edit time: the delivery that landed last.

    Versions that are stored already can be passed in together with new feed rows:
    the outcome doesn't depend on how the feed was cut into batches, or on their order.
    """
    last = rows.groupBy(*REVIEW, "at").agg(F.max(F.struct("ingest_seq", "content", "score")).alias("last"))
    return last.select(*REVIEW, "at", "last.*")


def review_history(versions: DataFrame) -> DataFrame:
    """Versions numbered from 1 by edit time (none first), with the span in which each was valid."""
    edits = Window.partitionBy(*REVIEW).orderBy(F.col("at").asc_nulls_first())
    return versions.select(
        *REVIEW, F.row_number().over(edits).cast("int").alias("version"), "content", "score",
        (F.col("score") - F.lag("score").over(edits)).alias("score_change"),
        F.col("at").alias("valid_from"), F.lead("at").over(edits).alias("valid_to"),
        F.lead(F.lit(True)).over(edits).isNull().alias("is_current"))


def current_reviews(rows: DataFrame, *keep: str) -> DataFrame:
    """The current version of each review, with ``keep``: further columns of the delivery it comes from."""
    fields = ["at", "ingest_seq", "content", "score", *keep]
    # Times missing count as earliest, in a maximum as in the history.
    return rows.groupBy(*REVIEW).agg(F.max(F.struct(*fields)).alias("last")).select(*REVIEW, "last.*")
