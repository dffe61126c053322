"""Terms that go with a theme but are missing from its keyword rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.themes import THEME_RULES, contains_any

TOP_TERMS = 20
DECIMALS = 6


def _log_likelihood(both: Column, theme: Column, term: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio of theme and term occurring together."""
    groups = [(both, theme, term), (theme - both, theme, n - term), (term - both, n - theme, term),
              (n - theme - term + both, n - theme, n - term)]
    total = F.lit(0.0)
    for seen, row, column in groups:
        # Divided before multiplying, so that counts of any size fit.
        expected = row.cast("double") / n * column
        total = total + F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    return 2 * total


def suggest_theme_keywords(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per theme, the ``top`` terms most typical of its reviews that no rule covers yet.

    ``docs`` has each review's themes and its term counts, one entry per different term. Only terms
    that some review without a theme holds are proposed, as only they can give such reviews one.
    Terms are counted for all themes at once, so the reviews are shuffled once.
    """
    names = [name for name, _ in THEME_RULES]
    tagged = F.size("themes") > 0
    has = [F.array_contains("themes", name) for name in names]
    totals = docs.agg(F.count_if(tagged).alias("n"), F.array(*[F.count_if(h) for h in has]).alias("sizes"))
    terms = docs.select("themes", F.explode("counts.term").alias("term"))
    keywords = [word for _, words in THEME_RULES for word in words]
    found = terms.where(~contains_any(F.col("term"), keywords)).groupBy("term").agg(
        F.count_if(tagged).alias("mentions"), F.count_if(~tagged).alias("untagged"),
        F.array(*[F.count_if(h) for h in has]).alias("shared")).where("untagged > 0 AND mentions > 0")
    # ``totals`` is a single row.
    pairs = found.join(F.broadcast(totals)).select("*", F.explode(F.arrays_zip(
        F.array(*map(F.lit, names)).alias("theme"), F.col("sizes").alias("size"), F.col("shared").alias("with_theme"))).alias("p"))
    pairs = pairs.select("term", "mentions", "untagged", "n", "p.*").where(
        F.col("with_theme").cast("double") * F.col("n") > F.col("mentions").cast("double") * F.col("size"))
    scored = pairs.withColumn("association", _log_likelihood(F.col("with_theme"), F.col("size"), F.col("mentions"), F.col("n")))
    best = Window.partitionBy("theme").orderBy(F.desc(F.round("association", DECIMALS)), "term")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("theme", "rank", "term", "mentions", "with_theme", "untagged", "association")
