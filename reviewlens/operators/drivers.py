"""Which words go with better and which with worse ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.joins import broadcast_if_small

TOP_TERMS = 10
DECIMALS = 6


def satisfaction_drivers(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per bank, the ``top`` terms that lift and that lower its mean rating most.

    ``docs`` has a bank, a rating and the review's term counts, one entry per different
    term. A term's impact is the bank's mean rating minus that of the reviews without
    the term. The latter follows from the bank's totals and those of the reviews with
    the term, so no review is compared with any term it lacks. Terms that all of a
    bank's rated reviews hold have no impact, nor have those where it rounds to zero.
    """
    rated = [F.count("rating").alias("n"), F.sum("rating").alias("total")]
    banks = docs.groupBy("bank").agg(*rated)
    terms = docs.select("bank", "rating", F.explode("counts.term").alias("term")).groupBy("bank", "term").agg(
        F.count(F.lit(1)).alias("mentions"), F.count("rating").alias("with_n"), F.sum("rating").alias("with_total"))
    both = terms.join(broadcast_if_small(banks.where("n > 0")), "bank")
    without = F.try_divide(F.col("total") - F.coalesce("with_total", F.lit(0)), F.col("n") - F.col("with_n"))
    scored = both.withColumn("impact", F.col("total") / F.col("n") - without).withColumn("size", F.round("impact", DECIMALS)).where("size <> 0")
    role = F.when(F.col("size") > 0, "driver").otherwise("pain_point")
    best = Window.partitionBy("bank", "role").orderBy(F.desc(F.abs("size")), "term")
    ranked = scored.withColumn("role", role).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("bank", "role", "rank", "term", "mentions", (F.col("with_total") / F.col("with_n")).alias("avg_rating"), "impact")
