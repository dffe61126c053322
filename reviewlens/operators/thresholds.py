"""How well sentiment classes agree with the stars, for each neutral threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.sentiment import CLASSES

DECIMALS = 6


def tune_neutral_threshold(reviews: DataFrame, lowest: int = 50, highest: int = 100) -> DataFrame:
    """Class sizes, accuracy and mean F1 per threshold, given in hundredths; the best one is marked.

    ``reviews`` has a rating and a decimal normalized_sentiment; rows without either, or with other
    ratings than 1 to 5, don't count. One or two stars mean Negative, three Neutral and more Positive.
    Only the hundredth that a score reaches matters to a threshold, so the reviews are
    counted by it once, and every threshold is judged from these few counts.
    """
    score = F.col("normalized_sentiment")
    expected = F.when(F.col("rating") <= 2, "Negative").when(F.col("rating") == 3, "Neutral").otherwise("Positive")
    # A score exceeds a threshold of t hundredths just if its size rounded up to hundredths does.
    counts = reviews.where(F.col("rating").between(1, 5) & score.isNotNull()).groupBy(
        expected.alias("expected"), F.signum(score).cast("int").alias("sign"), F.ceil(F.abs(score) * 100).cast("int").alias("size")
    ).agg(F.count(F.lit(1)).alias("n"))
    each = counts.withColumn("t", F.explode(F.sequence(F.lit(lowest), F.lit(highest))))
    given = F.when(F.col("size") <= F.col("t"), "Neutral").when(F.col("sign") > 0, "Positive").otherwise("Negative")

    def total(condition=F.lit(True)):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    def f1(name):
        right = total((F.col("given") == name) & (F.col("expected") == name))
        return F.coalesce(F.try_divide(2 * right, total(F.col("given") == name) + total(F.col("expected") == name)), F.lit(0.0))

    judged = each.withColumn("given", given).groupBy("t").agg(
        *[total(F.col("given") == name).alias(name.lower()) for name in CLASSES],
        (total(F.col("given") == F.col("expected")) / total()).alias("accuracy"),
        ((f1(CLASSES[0]) + f1(CLASSES[1]) + f1(CLASSES[2])) / 3).alias("macro_f1"))
    # One row per threshold, so the window is tiny.
    best = F.row_number().over(Window.orderBy(F.desc(F.round("macro_f1", DECIMALS)), "t")) == 1
    return judged.select((F.col("t") / 100).cast("decimal(3,2)").alias("threshold"), *[name.lower() for name in CLASSES],
                         "accuracy", "macro_f1", best.alias("is_best"))
