"""Audit of the warehouse against the cleaned feed, by content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import broadcast_if_small

CONTENT = ("review_text", "rating", "review_date", "bank_id")


def count_contents(cleaned: DataFrame, stored: DataFrame, banks: DataFrame) -> DataFrame:
    """Rows of each content in the cleaned feed (``feed``) and in the fact table (``stored``).

    Content is text, rating, day and bank; ids differ between collections. A bank
    that the dimension lacks counts as null, and nulls are equal. Both sides are
    counted before they meet, so copies of a review never multiply.
    """
    ids = broadcast_if_small(banks.groupBy(F.col("bank_name").alias("bank")).agg(F.min("bank_id").alias("bank_id")))
    known = broadcast_if_small(banks.select("bank_id", F.col("bank_id").alias("known_id")).distinct())
    feed = cleaned.join(ids, "bank", "left").select(
        F.col("review").alias("review_text"), "rating", F.col("date").alias("review_date"), "bank_id",
        F.lit(1).alias("feed"), F.lit(0).alias("stored"))
    facts = stored.join(known, "bank_id", "left").select(
        "review_text", "rating", "review_date", F.col("known_id").alias("bank_id"), F.lit(0).alias("feed"), F.lit(1).alias("stored"))
    return feed.unionByName(facts).groupBy(*CONTENT).agg(F.sum("feed").alias("feed"), F.sum("stored").alias("stored"))


def missing_reviews(contents: DataFrame) -> DataFrame:
    """Feed reviews that the fact table lacks, one row each."""
    lacking = contents.where("feed > stored")
    return lacking.select(*CONTENT, F.explode(F.sequence(F.lit(1), F.col("feed") - F.col("stored"))).alias("copy")).drop("copy")


def reconcile(contents: DataFrame, banks: DataFrame) -> DataFrame:
    """Per bank: rows on either side, matches, feed rows never stored, and stored rows the feed lacks."""
    totals = contents.groupBy("bank_id").agg(
        F.sum("feed").alias("feed"), F.sum("stored").alias("stored"), F.sum(F.least("feed", "stored")).alias("matched"))
    names = broadcast_if_small(banks.select("bank_id", F.col("bank_name").alias("bank")))
    return totals.join(names, "bank_id", "left").select(
        "bank_id", "bank", "feed", "stored", "matched",
        (F.col("feed") - F.col("matched")).alias("missing"), (F.col("stored") - F.col("matched")).alias("extra"))
