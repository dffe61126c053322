"""Feed-level report queries: replies and what they change, incidents, app versions, collection lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import has_text
from reviewlens.operators import feed_insights as FI
from reviewlens.operators import history, incidents, replies
from reviewlens.operators.cleaning import normalize_date, survivors
from reviewlens.operators.dictionaries import with_keyword_tokens
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.plans import inputs
from reviewlens.session import work_dir
from reviewlens.sources.feed import in_registry_locale
from reviewlens.sources.tables import write_stage


def _registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_registry_locale(inputs.table(spark, tables_dir, "feed_reviews"),
                              inputs.table(spark, tables_dir, "app_registry"))


def reply_stats_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how fast each bank answers reviews (raw rows in registry locale)."""
    return FI.reply_stats_by_bank(_registered(spark, tables_dir))


def reply_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long reviewers wait for an answer: typical and slow replies per bank, in any locale."""
    banks = inputs.table(spark, tables_dir, "app_registry").select("app_id", F.col("bank_name").alias("bank"))
    feed = inputs.table(spark, tables_dir, "feed_reviews").select("app_id", "review_uid", "at", "replied_at")
    return FI.reply_delay_percentiles(feed.join(broadcast_if_small(banks), "app_id"))


def rating_by_app_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per app release, to spot versions that hurt ratings."""
    return FI.rating_by_app_version(_registered(spark, tables_dir))


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each review: take in the older half of the feed, then merge the newer half into it."""
    rows = _registered(spark, tables_dir).select(*history.VERSION_COLUMNS)
    middle = F.lit(rows.agg(((F.min("ingest_seq") + F.max("ingest_seq")) / 2).cast("long")).first()[0])
    folder = work_dir(spark, "review-history")
    history.latest_deliveries(rows.where(F.col("ingest_seq") <= middle)).write.parquet(f"{folder}/older")
    merged = spark.read.parquet(f"{folder}/older").unionByName(rows.where(F.col("ingest_seq") > middle))
    history.latest_deliveries(merged).write.parquet(f"{folder}/versions")
    return history.review_history(spark.read.parquet(f"{folder}/versions"))


def collection_lag_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and time-less rows per fetch run, to measure collection lag."""
    return FI.collection_lag_by_run(inputs.table(spark, tables_dir, "feed_reviews"),
                                    inputs.table(spark, tables_dir, "fetch_runs"))


def detect_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely outages per bank: runs of days with far more low ratings than usual, and what they are about."""
    reviews = normalize_date(survivors(inputs.raw(spark, tables_dir)))
    return incidents.detect_incidents(incidents.daily_low_ratings(reviews))


def rating_after_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether replies win customers back: how stars change in edits made after a reply, and in others."""
    rows = _registered(spark, tables_dir)
    versions = history.review_history(history.latest_deliveries(rows))
    banks = inputs.table(spark, tables_dir, "app_registry").select("app_id", F.col("bank_name").alias("bank"))
    edits = replies.edits_with_replies(versions, rows.select(*history.REVIEW, "replied_at"))
    return replies.rating_after_reply(edits.join(broadcast_if_small(banks), "app_id"))


def suggest_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reply for each unanswered review of up to three stars, as the bank gave it to a similar review."""
    current = history.current_reviews(_registered(spark, tables_dir), "bank", "reply_content")
    answered = has_text("reply_content")
    asked = current.withColumn("answered", F.coalesce(answered, F.lit(False))).where("answered OR score <= 3")
    tokens = with_keyword_tokens(asked, "content", inputs.stop_words(spark, tables_dir), inputs.lemmas(spark, tables_dir))
    # Written once, since open and answered reviews are each read more than once.
    sets = write_stage(replies.with_word_sets(tokens).select("ingest_seq", "bank", "answered", "reply_content", "words", "set_id"), "review-words")
    return replies.suggest_replies(sets.where("NOT answered"), sets.where("answered"))
