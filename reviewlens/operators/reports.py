"""Report tables: ratings, sentiment mix and shares, box statistics, complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.complaints import is_complaint
from reviewlens.functions.sentiment import CLASSES
from reviewlens.functions.themes import is_multi_theme

QUARTILES = (0.25, 0.5, 0.75)
WHISKER = 1.5


def mean_half_away(total, count, places: int = 2):
    """Exact mean total / count rounded to ``places`` decimals, halves away from zero.

    Integer arithmetic only: round(|t| * 10^k / n) = floor((2 |t| 10^k + n) / (2 n)),
    so no intermediate rounding can move a result across a half.
    """
    scale = 10 ** places
    t = total.cast("long")
    n = count.cast("long")
    mag = F.floor((F.abs(t) * F.lit(2 * scale) + n) / (n * F.lit(2)))
    units = F.when(t < 0, -mag).otherwise(mag)
    value = units.cast("decimal(20,0)") / F.lit(scale).cast("decimal(20,0)")
    return F.when(n > 0, value.cast(f"decimal(10,{places})"))


def rating_distribution(df: DataFrame, group_col: str = "bank") -> DataFrame:
    return df.groupBy(group_col, "rating").agg(F.count(F.lit(1)).cast("long").alias("reviews"))


def sentiment_crosstab(df: DataFrame, group_col: str = "bank", col: str = "final_sentiment") -> DataFrame:
    """Per group, counts of the three classes (exact match), zero-filled."""
    classed = df.where(F.col(col).isin(list(CLASSES)))
    return classed.groupBy(group_col).agg(
        *[F.count_if(F.col(col) == c).cast("long").alias(c.lower()) for c in CLASSES])


def sentiment_share(df: DataFrame, group_col: str = "bank", col: str = "final_sentiment") -> DataFrame:
    """Each class as an unrounded percent of the group's classed reviews."""
    wide = sentiment_crosstab(df, group_col, col)
    long = wide.select(group_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("sentiment"), F.col(c.lower()).alias("n")) for c in CLASSES])).alias("s"))
    long = long.select(group_col, "s.sentiment", F.col("s.n").cast("long").alias("n"))
    total = F.sum("n").over(Window.partitionBy(group_col))
    pct = F.coalesce(F.try_divide(F.col("n").cast("double"), total.cast("double")) * F.lit(100.0), F.lit(0.0))
    return long.withColumn("pct", pct)


def _whiskers(values: DataFrame, quartiles: DataFrame, key: str) -> DataFrame:
    """Whiskers and outlier counts from the counted values and each group's quartiles.

    The lower whisker is the smallest value inside the lower fence, so the
    values below it are exactly those below the fence (likewise above). The
    quartile table has one row per group; the planner broadcasts it when it
    is small and shuffles otherwise.
    """
    j = values.join(quartiles, key, "inner")
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(WHISKER) * iqr
    hi_fence = F.col("q3") + F.lit(WHISKER) * iqr
    v = F.col("v")
    return j.groupBy(key, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("c")).otherwise(0)).cast("long").alias("outliers"))


def _box_values(df: DataFrame, key: str, value_col: str) -> DataFrame:
    return df.where(F.col(key).isNotNull() & F.col(value_col).isNotNull()).select(
        key, F.col(value_col).cast("double").alias("v"))


def _counted(values: DataFrame, key: str) -> DataFrame:
    """Distinct values per group with their counts, so few rows are shuffled however many there are."""
    return values.groupBy(key, "v").agg(F.count(F.lit(1)).alias("c"))


def sentiment_box_stats(df: DataFrame, key: str = "rating", value_col: str = "normalized_sentiment") -> DataFrame:
    """Exact box-plot statistics per group (linear-interpolation quartiles).

    Rows are first counted per group and value; stored scores are DECIMAL(5,4),
    so a group never holds more than 20,001 of them.
    Use :func:`approx_box_stats` for unbounded value domains.
    """
    values = _counted(_box_values(df, key, value_col), key)
    q = values.groupBy(key).agg(
        F.sum("c").cast("long").alias("n"),
        F.percentile(F.col("v"), F.array(*[F.lit(p) for p in QUARTILES]), F.col("c")).alias("qs"))
    q = q.select(key, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    return _box_order(_whiskers(values, q, key), key)


def approx_box_stats(df: DataFrame, key: str = "rating", value_col: str = "normalized_sentiment",
                     accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics from approximate quartiles (rank error <= n / accuracy)."""
    values = _box_values(df, key, value_col)
    q = values.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("qs"))
    q = q.select(key, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    return _box_order(_whiskers(_counted(values, key), q, key), key)


def _box_order(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def filter_complaints(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    return df.where(is_complaint(text_col, "rating"))


def complaint_counts(df: DataFrame, text_col: str = "review_text", group_col: str = "bank") -> DataFrame:
    """Complaints per group (0 when none) plus one total row; empty input, no rows.

    Each text is tested once; the rollup runs over the groups' counts.
    """
    counts = df.groupBy(group_col).agg(F.count_if(is_complaint(text_col, "rating")).alias("n"))
    out = counts.rollup(group_col).agg(
        F.sum("n").cast("long").alias("complaints"),
        F.grouping(group_col).alias("g"))
    return out.select(
        F.when(F.col("g") == 1, F.lit(None).cast("string")).otherwise(F.col(group_col)).alias(group_col),
        (F.col("g") == 1).alias("is_total"), "complaints")


def bank_monthly_trend(df: DataFrame, text_col: str = "review_text", group_col: str = "bank") -> DataFrame:
    """Per group and month: reviews, mean rating (also over three months), negative share, complaints.

    Reviews are counted per month first; months without any are then filled in
    between a group's first and last one. Rows without a date are left out.
    """
    monthly = df.where(F.col("review_date").isNotNull()).groupBy(group_col, F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("stars"), F.count("rating").alias("rated"),
        F.count_if(F.col("final_sentiment") == "Negative").alias("negative"),
        F.count_if(is_complaint(text_col, "rating")).alias("complaints"))
    spans = monthly.groupBy(group_col).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = spans.select(group_col, F.explode(F.sequence("first", "last", F.make_ym_interval(months=F.lit(1)))).alias("month"))
    filled = months.join(monthly, [group_col, "month"], "left").na.fill(0)
    quarter = Window.partitionBy(group_col).orderBy("month").rowsBetween(-2, 0)
    return filled.withColumn("stars_3m", F.sum("stars").over(quarter)).withColumn("rated_3m", F.sum("rated").over(quarter)).select(
        group_col, "month", "reviews",
        mean_half_away(F.col("stars"), F.col("rated")).alias("avg_rating"),
        mean_half_away(F.col("stars_3m"), F.col("rated_3m")).alias("avg_rating_3m"),
        (F.try_divide(F.col("negative").cast("double"), F.col("reviews").cast("double")) * 100.0).alias("negative_pct"),
        "complaints")


def bank_scorecard(df: DataFrame, text_col: str = "review_text", group_col: str = "bank") -> DataFrame:
    """One row per group: reviews, mean rating, negative share, complaints, multi-theme."""
    n = F.count(F.lit(1))
    return df.groupBy(group_col).agg(
        n.cast("long").alias("reviews"),
        mean_half_away(F.sum("rating"), F.count("rating")).alias("avg_rating"),
        (F.count_if(F.col("final_sentiment") == "Negative").cast("double") / n.cast("double") * F.lit(100.0))
        .alias("negative_pct"),
        F.count_if(is_complaint(text_col, "rating")).cast("long").alias("complaints"),
        F.count_if(is_multi_theme("identified_theme")).cast("long").alias("multi_theme"))
