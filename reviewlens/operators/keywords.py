"""TF-IDF keyword ranking: vocabulary, weights, per-group scores, top terms.

Layout for scale:

* term counts are computed inside each review's row (:func:`run_counts`),
  so no shuffle by review is needed for tf;
* the vocabulary is one word-count aggregation (partial per task, so a hot
  term is pre-aggregated before the shuffle) followed by a top-k;
* the fitted vocabulary holds at most ``max_features`` terms by construction, so
  every task has it whole, and a review's weights are one sparse vector in its own
  row: neither weighting nor normalising needs a shuffle;
* groups add these vectors up, in each task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import ngrams, run_counts, run_starts
from reviewlens.operators.dictionaries import Lemmas, StopWords, with_keyword_tokens
from reviewlens.operators.themes import theme_distribution
from reviewlens.sources.tables import write_stage

MAX_FEATURES = 1000
TOP_K = 15
RANK_DECIMALS = 6

_COUNTS = "array<struct<term:string,tf:int>>"


def corpus(df: DataFrame, stop_words: StopWords, lemmas: Lemmas, text_col: str = "review",
           id_col: str = "review_id", group_col: str = "bank", keep: Sequence[str] = ()) -> DataFrame:
    """Reviews with the counts of their terms, none if no token is left, and the columns to ``keep``."""
    texts = df.select(F.col(id_col).alias("review_id"), F.col(group_col).alias("bank"), F.col(text_col).alias("text"), *keep)
    rows = with_keyword_tokens(texts, "text", stop_words, lemmas).select("review_id", "bank", *keep, "tokens")
    # Steps of their own, so that each review's terms are sorted and measured once.
    terms = rows.select("review_id", "bank", *keep, F.array_sort(ngrams(F.col("tokens"))).alias("terms"))
    runs = terms.withColumn("starts", run_starts("terms"))
    # Reviews left without tokens keep an empty array instead of being filtered
    # out here: a filter would be pushed below and recompute the normalisation.
    return runs.select("review_id", "bank", *keep, run_counts("terms", "starts").alias("counts"))


def vocabulary(docs: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms with the highest total tf, with df and idf.

    Each review also contributes one row with a null term, so the same
    aggregation yields the corpus size n (the df of the null term).
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(1).alias("tf")))
    counts = F.col("counts").cast(_COUNTS)
    items = docs.select(F.explode(F.when(F.size(counts) > 0, F.concat(marker, counts))).alias("c"))
    stats = items.groupBy(F.col("c.term").alias("term")).agg(
        F.sum("c.tf").cast("long").alias("total_tf"), F.count(F.lit(1)).cast("long").alias("df"))
    top = stats.orderBy(F.col("term").isNotNull(), F.desc("total_tf"), F.asc("term")).limit(max_features + 1)
    # ``top`` has at most max_features + 1 rows, so these windows are tiny.
    n = F.max(F.when(F.col("term").isNull(), F.col("df"))).over(Window.partitionBy(F.lit(0)))
    with_n = top.withColumn("n", n).where(F.col("term").isNotNull())
    idf = F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    ranked = with_n.withColumn("idf", idf).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_tf"), F.asc("term"))).cast("int"))
    return ranked.select("term", "total_tf", "df", "idf", "rank")


def with_vectors(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``docs`` with the L2-normalised tf x idf of their vocabulary terms as a sparse vector.

    Place i of a vector belongs to the term of rank i + 1. ``vocab`` has at most as many
    rows as there are places, and is collected.
    """
    fitted = sorted(vocab.select("rank", "term", "idf").collect())
    terms, idf = [r["term"] for r in fitted] or [""], Vectors.dense([r["idf"] for r in fitted] or [0.0])
    each = F.flatten(F.transform(F.col("counts").cast(_COUNTS), lambda c: F.array_repeat(c["term"], c["tf"])))
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="__terms", outputCol="__tf").transform(docs.withColumn("__terms", each))
    weighted = ElementwiseProduct(scalingVec=idf, inputCol="__tf", outputCol="__weights").transform(counted)
    return Normalizer(inputCol="__weights", outputCol="vector").transform(weighted).drop("__terms", "__tf", "__weights")


def _named(places: DataFrame, vocab: DataFrame) -> DataFrame:
    """Vector places with their terms."""
    return places.join(F.broadcast(vocab.select((F.col("rank") - 1).alias("place"), "term")), "place")


def weights(vectors: DataFrame, vocab: DataFrame) -> DataFrame:
    """The weight of every vocabulary term in every review that has one."""
    parts = F.unwrap_udt("vector")
    items = vectors.select("review_id", "bank", F.explode(F.arrays_zip(parts["indices"].alias("place"), parts["values"].alias("weight"))).alias("i"))
    return _named(items.select("review_id", "bank", "i.place", "i.weight"), vocab).select("review_id", "bank", "term", "weight")


def keyword_scores(vectors: DataFrame, vocab: DataFrame) -> DataFrame:
    """Sum of the weights per group and term, without a row per review and term."""
    sums = vectors.groupBy("bank").agg(vector_to_array(Summarizer.sum(F.col("vector"))).alias("sums"))
    places = sums.select("bank", F.posexplode("sums").alias("place", "score")).where("score > 0")
    return _named(places, vocab).select("bank", "term", "score")


def top_keywords(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best terms per group by score (rounded to 6 places), ties by term."""
    w = Window.partitionBy("bank").orderBy(F.desc(F.round("score", RANK_DECIMALS)), F.asc("term"))
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("bank", F.col("rank").cast("int").alias("rank"), "term", "score")


def fit_and_rank(df: DataFrame, stop_words: StopWords, lemmas: Lemmas, text_col: str = "review",
                 group_col: str = "bank", max_features: int = MAX_FEATURES, k: int = TOP_K):
    """Corpus, vocabulary, weights, scores and top terms of one table."""
    # Written once, since both the vocabulary and the weights read it.
    docs = write_stage(corpus(df, stop_words, lemmas, text_col=text_col, group_col=group_col), "term-counts")
    vocab = write_stage(vocabulary(docs, max_features), "vocabulary")
    vectors = with_vectors(docs, vocab)
    scores = keyword_scores(vectors, vocab)
    return docs, vocab, weights(vectors, vocab), scores, top_keywords(scores, k)


def theme_summary(df: DataFrame, stop_words: StopWords, lemmas: Lemmas, text_col: str = "review",
                  group_col: str = "bank") -> DataFrame:
    """One row per group: theme-combination percentages and ranked keywords."""
    *_, top = fit_and_rank(df, stop_words, lemmas, text_col=text_col, group_col=group_col)
    groups = df.select(F.col(group_col).alias("bank")).distinct()
    dist = theme_distribution(df.withColumnRenamed(group_col, "bank")).groupBy("bank").agg(
        F.map_from_entries(F.collect_list(F.struct("identified_theme", "pct"))).alias("theme_distribution"))
    kws = top.groupBy("bank").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("k"))
    kws = kws.select("bank", F.transform("k", lambda x: x["term"]).alias("top_keywords"))
    out = groups.join(dist, "bank", "left").join(kws, "bank", "left")
    empty_map = F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    return out.select(
        "bank",
        F.coalesce("theme_distribution", empty_map).alias("theme_distribution"),
        F.coalesce("top_keywords", F.array().cast("array<string>")).alias("top_keywords"))
