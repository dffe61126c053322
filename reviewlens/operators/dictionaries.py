"""Word lists (stop words, lemmas, word weights) of any size, looked up for tokens.

A short list is inlined into the expressions, which keeps every lookup inside the
row. A longer one stays a table and is joined to the tokens; both ways give equal
rows. The functions below take either form.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import sentiment as S
from reviewlens.functions import text as T

# Lookups in an inlined map scan its keys, so longer lists are joined.
INLINE_ENTRIES = 2_000

StopWords = Set[str] | DataFrame
Lemmas = Mapping[str, str] | DataFrame
Weights = Mapping[str, float] | DataFrame


def _inline(entries: DataFrame, most: int, convert: Callable) -> object:
    """``entries`` converted from its rows if there are at most ``most``, else the table itself."""
    rows = entries.limit(most + 1).collect()
    return convert(rows) if len(rows) <= most else entries


def stop_word_set(stop_terms: DataFrame, inline: int = INLINE_ENTRIES) -> StopWords:
    words = stop_terms.where("term IS NOT NULL").select(F.col("term").alias("word")).distinct()
    return _inline(words, inline, lambda rows: frozenset(r[0] for r in rows))


def lemma_map(lemma_forms: DataFrame, inline: int = INLINE_ENTRIES) -> Lemmas:
    """Lemma of each form; of several lemmas, the last in order."""
    known = lemma_forms.where("form IS NOT NULL AND lemma IS NOT NULL")
    return _inline(known.groupBy(F.col("form").alias("word")).agg(F.max("lemma").alias("value")), inline, dict)


def weight_map(lexicon: DataFrame, inline: int = INLINE_ENTRIES) -> Weights:
    """Weight of each lower-case term; of several weights, the largest."""
    known = lexicon.where("term IS NOT NULL AND weight IS NOT NULL")
    weights = known.groupBy(F.lower("term").alias("word")).agg(F.max(F.col("weight").cast("double")).alias("value"))
    return _inline(weights, inline, dict)


def look_up(df: DataFrame, tokens: Column, entries: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name``: per token, in order, a struct of pos, word and its ``value`` in ``entries``.

    ``entries`` (word, value) has each word once; ``value`` is null for other words.
    ``tokens`` may be empty but not null. Equal token lists are looked up once, so
    copies of a text cost no more than one, and rows need no key of their own.
    """
    # Tokens hold no white space, so joining them by spaces keeps different lists apart.
    keyed = df.withColumn("_tokens", tokens).withColumn("_list", F.sha2(F.array_join("_tokens", " "), 256))
    words = keyed.select("_list", "_tokens").dropDuplicates(["_list"]).select("_list", F.posexplode_outer("_tokens").alias("pos", "word"))
    found = words.join(entries, "word", "left").groupBy("_list").agg(
        F.sort_array(F.collect_list(F.struct("pos", "word", "value"))).alias(name))
    whole = keyed.join(found, "_list").drop("_list", "_tokens")
    return whole.withColumn(name, F.filter(name, lambda x: x["word"].isNotNull()))


def with_kept_words(df: DataFrame, tokens: Column, stop_words: StopWords, name: str = "tokens") -> DataFrame:
    """``df`` with ``name``: the tokens that are neither short nor stop words."""
    if not isinstance(stop_words, DataFrame):
        return df.withColumn(name, T.remove_stopwords(tokens, stop_words))
    found = look_up(df, T.remove_stopwords(tokens, ()), stop_words.withColumn("value", F.lit(True)), name)
    return found.withColumn(name, F.transform(F.filter(name, lambda x: x["value"].isNull()), lambda x: x["word"]))


def with_keyword_tokens(df: DataFrame, text_col: str, stop_words: StopWords, lemmas: Lemmas, name: str = "tokens") -> DataFrame:
    """``df`` with ``name``: the fully normalised tokens of a text column."""
    kept = with_kept_words(df, T.lexicon_tokens(text_col), stop_words, name)
    if not isinstance(lemmas, DataFrame):
        return kept.withColumn(name, T.lemmatize(name, lemmas))
    found = look_up(kept, F.col(name), lemmas, "_found")
    return found.withColumn(name, F.transform("_found", lambda x: F.coalesce(x["value"], x["word"]))).drop("_found")


def with_lexicon_z(df: DataFrame, text_col: str, weights: Weights) -> DataFrame:
    """``df`` with ``z``: the summed weights of a text's words, each occurrence counted."""
    tokens = T.lexicon_tokens(text_col)
    if not isinstance(weights, DataFrame):
        return df.withColumn("z", S.lexicon_z(tokens, weights))
    add = lambda total, x: total + F.coalesce(x["value"], F.lit(0.0))
    return look_up(df, tokens, weights, "_found").withColumn("z", F.aggregate("_found", F.lit(0.0), add)).drop("_found")
