"""Feed-level report tables: bank replies, ratings per app version, collection lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import has_text
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.operators.reports import mean_half_away

LATE_DAYS = 30
LOW_RATING = 2


def reply_stats_by_bank(rows: DataFrame) -> DataFrame:
    """Per bank: reviews, replied reviews, reply rate and mean hours from review to reply.

    ``rows`` carries bank, at, reply_content and replied_at. A reply counts when
    its text is not blank; the delay uses replies that have both times and do
    not precede the review.
    """
    replied = has_text("reply_content")
    hours = (F.unix_micros("replied_at") - F.unix_micros("at")).cast("double") / F.lit(3.6e9)
    timed = replied & F.col("at").isNotNull() & F.col("replied_at").isNotNull() & (F.col("replied_at") >= F.col("at"))
    n = F.count(F.lit(1))
    return rows.groupBy("bank").agg(
        n.cast("long").alias("reviews"),
        F.count_if(replied).cast("long").alias("replied"),
        (F.count_if(replied).cast("double") / n.cast("double")).alias("reply_rate"),
        F.avg(F.when(timed, hours)).alias("avg_reply_hours"))


def reply_delay_percentiles(rows: DataFrame) -> DataFrame:
    """Per bank: replies, and the median and 90th percentile of the hours from review to reply.

    Deliveries of one reply count once. A reply older than the review answers an
    earlier version of it and is left out. The percentiles are approximate, to a
    ten-thousandth of the replies in rank, so memory doesn't grow with their number.
    """
    timed = rows.where(F.col("replied_at") >= F.col("at"))
    once = timed.select("bank", "app_id", "review_uid", "at", "replied_at").distinct()
    hours = (F.unix_micros("replied_at") - F.unix_micros("at")).cast("double") / F.lit(3.6e9)
    found = once.groupBy("bank").agg(F.count(F.lit(1)).alias("replies"), F.percentile_approx(hours, [0.5, 0.9], 10_000).alias("q"))
    return found.select("bank", "replies", F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"))


def rating_by_app_version(rows: DataFrame) -> DataFrame:
    """Per app and version: reviews, mean star rating (2 places, halves away from zero), low ratings."""
    return rows.groupBy("app_id", "app_version").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        mean_half_away(F.sum("score"), F.count("score")).alias("avg_rating"),
        F.count_if(F.col("score") <= LOW_RATING).cast("long").alias("low_ratings"))


def collection_lag_by_run(feed: DataFrame, runs: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per fetch run that delivered rows: rows, rows reviewed more than ``late_days`` before the
    run started, rows without a review time, and the oldest review time.

    The runs table (one row per collection request) is broadcast only after
    its size is checked; one aggregation per run follows.
    """
    info = broadcast_if_small(runs.select("run_id", "app_id", "status", "started_at"))
    rows = feed.select("run_id", "at").join(info, "run_id", "left")
    cutoff = F.col("started_at") - F.make_interval(days=F.lit(late_days))
    out = rows.groupBy("run_id", "app_id", "status", "started_at").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("at") < cutoff).cast("long").alias("late_rows"),
        F.count_if(F.col("at").isNull()).cast("long").alias("missing_time"),
        F.min("at").alias("oldest_at"))
    return out.select("run_id", "app_id", "status", "started_at", "rows", "late_rows", "missing_time", "oldest_at")
