"""Theme tables: tagging, mentions, combination mix and pain points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.themes import DEFAULT_THEME, THEME_RULES, is_multi_theme, split_themes, tag_themes

NEGATIVE = "Negative"
TOP_PAIN_THEMES = 8


def add_themes(df: DataFrame, text_col: str = "review", rules=THEME_RULES) -> DataFrame:
    return df.withColumn("identified_theme", tag_themes(text_col, rules))


def explode_themes(df: DataFrame, theme_col: str = "identified_theme", *keep: str) -> DataFrame:
    """One row per piece of the theme list, with its 0-based position."""
    return df.where(F.col(theme_col).isNotNull()).select(
        "review_id", *keep, F.posexplode(split_themes(theme_col)).alias("pos", "theme"))


def filter_multi_theme(df: DataFrame, theme_col: str = "identified_theme") -> DataFrame:
    return df.where(is_multi_theme(theme_col))


def filter_negative(df: DataFrame, col: str = "final_sentiment") -> DataFrame:
    return df.where(F.col(col) == NEGATIVE)


def theme_mentions(banked: DataFrame) -> DataFrame:
    """Theme pieces of multi-theme reviews with their bank and sentiment."""
    rows = filter_multi_theme(banked)
    return explode_themes(rows, "identified_theme", "bank", "final_sentiment").select(
        "review_id", F.col("pos").cast("int").alias("pos"), "bank", "final_sentiment", "theme")


def _top_themes(mentions: DataFrame, k: int) -> DataFrame:
    counts = mentions.groupBy("theme").agg(F.count(F.lit(1)).alias("mentions"))
    top = counts.orderBy(F.desc("mentions"), F.asc("theme")).limit(k)
    w = Window.orderBy(F.desc("mentions"), F.asc("theme"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_pain_themes(banked: DataFrame, k: int = TOP_PAIN_THEMES) -> DataFrame:
    """The k themes mentioned most in negative multi-theme reviews."""
    mentions = filter_negative(theme_mentions(banked))
    return _top_themes(mentions, k).select("theme", F.col("mentions").cast("long"), "rank")


def _per_bank(mentions: DataFrame, top: DataFrame) -> DataFrame:
    # ``top`` holds at most k rows by construction, so broadcasting it is bounded.
    kept = mentions.join(F.broadcast(top.select("theme")), "theme", "left_semi")
    return kept.groupBy("theme", "bank").agg(F.count(F.lit(1)).cast("long").alias("mentions"))


def pain_points(banked: DataFrame, k: int = TOP_PAIN_THEMES) -> DataFrame:
    """Negative multi-theme mentions per theme and bank, for the top k themes."""
    mentions = filter_negative(theme_mentions(banked))
    return _per_bank(mentions, _top_themes(mentions, k))


def pain_points_any_theme(banked: DataFrame, k: int = TOP_PAIN_THEMES) -> DataFrame:
    """As pain_points, counting single-theme reviews too, never the default theme."""
    rows = filter_negative(banked)
    mentions = explode_themes(rows, "identified_theme", "bank").where(F.col("theme") != DEFAULT_THEME)
    return _per_bank(mentions, _top_themes(mentions, k))


def theme_distribution(df: DataFrame, group_col: str = "bank") -> DataFrame:
    """Percent of each group's reviews per theme combination, one decimal.

    Rounds like NumPy: the nearest integer to x * 10 with halves to even,
    then divided by 10, all in double (85.25 -> 85.2).
    """
    counts = df.where(F.col("identified_theme").isNotNull()).groupBy(group_col, "identified_theme").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy(group_col))
    x = F.col("reviews").cast("double") / total.cast("double") * F.lit(100.0)
    return counts.withColumn("pct", F.rint(x * F.lit(10.0)) / F.lit(10.0))
