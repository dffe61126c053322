"""Text normalisation for keyword work, as native Column expressions.

The character classes are spelled out instead of using ``\\s`` and ``\\w``:
Java's and RE2's shorthand classes are ASCII-only, which would delete accented,
Greek, Cyrillic or Ethiopic letters. The explicit classes give the Unicode
meaning in both Spark and DuckDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: U+0009-U+000D, U+001C-U+0020, U+0085 and every Unicode space,
# line or paragraph separator.
WS = r"\t-\r\x1c-\x20\x85\p{Z}"
NON_BLANK = f"[^{WS}]"
# A run starting with http, www, @ or # plus the non-whitespace after it.
LINKS = f"(?:http|www|@|#)[^{WS}]+"
# Anything that is not a letter, number, underscore or whitespace.
PUNCT = f"[^\\p{{L}}\\p{{N}}_{WS}]"
TOKEN = f"[^{WS}]+"

# Words the tokenizer splits in two, with their halves.
SPLIT_WORDS = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def has_text(c: Column | str) -> Column:
    """True when the text holds a non-whitespace character; null is false."""
    return F.coalesce(_col(c).rlike(NON_BLANK), F.lit(False))


def strip_links(c: Column | str) -> Column:
    """Lower-case (null -> '') and delete URLs, mentions and hashtags."""
    return F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), LINKS, "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character that is not a letter, number, underscore or space."""
    return F.regexp_replace(_col(c), PUNCT, "")


def tokenize(c: Column | str) -> Column:
    """Split at whitespace runs; split the fused forms such as cannot in two."""
    words = F.regexp_extract_all(_col(c), F.lit(TOKEN), 0)

    def split_one(t: Column) -> Column:
        expr = None
        for word, halves in SPLIT_WORDS.items():
            value = F.array(*[F.lit(h) for h in halves])
            expr = F.when(t == word, value) if expr is None else expr.when(t == word, value)
        return expr.otherwise(F.array(t))
    return F.flatten(F.transform(words, split_one))


def lexicon_tokens(c: Column | str) -> Column:
    """Tokens used for lexicon scoring: links and punctuation gone, then split."""
    return tokenize(strip_punctuation(strip_links(c)))


def remove_stopwords(tokens: Column | str, stop_words: Iterable[str], min_length: int = 3) -> Column:
    """Drop stop words and short tokens; order and repeats are kept.

    ``isin`` over literals becomes a hash-set lookup (InSet) in the optimiser,
    so the cost per token does not grow with the stop list.
    """
    stop = sorted(set(stop_words))
    def keep(t: Column) -> Column:
        cond = F.length(t) >= min_length
        if stop:
            cond = cond & ~t.isin(stop)
        return cond
    return F.filter(_col(tokens), keep)


def lemmatize(tokens: Column | str, lemmas: Mapping[str, str]) -> Column:
    """Replace each token by its listed lemma; other tokens stay."""
    if not lemmas:
        return _col(tokens)
    items = sorted(lemmas.items())
    lemma_map = F.create_map(*[F.lit(x) for kv in items for x in kv])
    return F.transform(_col(tokens), lambda t: F.coalesce(F.try_element_at(lemma_map, t), t))


def keyword_tokens(c: Column | str, stop_words: Iterable[str], lemmas: Mapping[str, str]) -> Column:
    """The full normalisation, as a token array."""
    return lemmatize(remove_stopwords(lexicon_tokens(c), stop_words), lemmas)


def normalize_text(c: Column | str, stop_words: Iterable[str], lemmas: Mapping[str, str]) -> Column:
    """The full normalisation joined by single spaces ('' when nothing is left)."""
    return F.array_join(keyword_tokens(c, stop_words, lemmas), " ")


def ngrams(tokens: Column | str) -> Column:
    """Unigrams followed by each adjacent pair joined by one space."""
    t = _col(tokens)
    n = F.size(t)
    pairs = F.when(
        n >= 2,
        F.zip_with(F.slice(t, 1, n - 1), F.slice(t, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(t, pairs)


def run_starts(terms: Column | str) -> Column:
    """Positions (from 1) in a sorted array where a new term begins."""
    s = _col(terms)
    n = F.size(s)
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(s, 1, F.greatest(n - 1, F.lit(0))))
    marks = F.zip_with(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.zip_with(s, prev, lambda a, b: a.eqNullSafe(b)),
                       lambda i, same: F.when(~same, i))
    return F.filter(marks, lambda i: i.isNotNull())


def run_counts(terms: Column | str, starts: Column | str) -> Column:
    """Distinct terms of a sorted array with their counts, as array<struct<term, tf>>.

    ``starts`` are its :func:`run_starts`. Measuring runs keeps the count inside
    the row: no explode and no shuffle by review is needed to get term frequencies.
    Give both as stored columns, since each is used more than once.
    """
    s, at = _col(terms), _col(starts)
    n = F.size(s)
    ends = F.concat(F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))), F.array(n + 1))
    counts = F.zip_with(at, ends, lambda a, b: (b - a).cast("int"))
    pairs = F.zip_with(F.array_distinct(s), counts, lambda t, c: F.struct(t.alias("term"), c.alias("tf")))
    return F.when(n > 0, pairs).otherwise(F.array().cast("array<struct<term:string,tf:int>>"))
