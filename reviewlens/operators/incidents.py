"""Likely outages: runs of days on which a bank gets far more low ratings than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.themes import THEME_RULES, contains_any

LOW_RATING = 3
USUAL_DAYS = 28
SPREADS = 3.0


def daily_low_ratings(reviews: DataFrame) -> DataFrame:
    """Per bank and day with reviews: how many are low, and how many of these have each theme.

    ``themes`` holds one count per theme rule, in rule order. Reviews without a
    date are left out. The result has a row per bank and day, however many reviews there are.
    """
    low = F.col("rating") <= LOW_RATING
    text = F.lower("review_text")
    counts = [F.count_if(low & contains_any(text, words)) for _, words in THEME_RULES]
    return reviews.where(F.col("date").isNotNull()).groupBy("bank", "date").agg(
        F.count_if(low).alias("low"), F.array(*counts).alias("themes"))


def detect_incidents(daily: DataFrame) -> DataFrame:
    """Consecutive days with more low ratings than chance explains, as one incident each.

    A day stands out if its low ratings exceed the mean of the ``USUAL_DAYS`` days before it
    by ``SPREADS`` times the spread expected of such counts. A bank's first days are never
    judged, since too little is known of what is usual. The incident is named for
    the theme of most of its low reviews, the first in rule order if several tie.
    """
    day = F.unix_date("date")
    by_bank = Window.partitionBy("bank")
    before = by_bank.orderBy(day).rangeBetween(-USUAL_DAYS, -1)
    usual = F.coalesce(F.sum("low").over(before), F.lit(0)) / F.lit(USUAL_DAYS)
    judged = daily.withColumn("usual", usual).withColumn("first", F.min("date").over(by_bank))
    alerts = judged.where((F.col("low") > F.col("usual") + SPREADS * F.sqrt(F.col("usual") + 1))
                          & (F.date_diff("date", "first") >= USUAL_DAYS))
    # Day number minus place is the same for all days of an unbroken run.
    runs = alerts.withColumn("run", day - F.row_number().over(by_bank.orderBy("date")))
    totals = [F.sum(F.col("themes")[i]) for i in range(len(THEME_RULES))]
    ranked = [F.struct(total.alias("n"), F.lit(-i).alias("order"), F.lit(name).alias("theme"))
              for i, (total, (name, _)) in enumerate(zip(totals, THEME_RULES))]
    found = runs.groupBy("bank", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.sum("low").alias("low_reviews"),
        F.min_by("usual", "date").alias("expected"), F.array_max(F.array(*ranked)).alias("top"))
    return found.select("bank", "first_day", "last_day", "low_reviews", "expected",
                        F.when(F.col("top.n") > 0, F.col("top.theme")).alias("top_theme"))
