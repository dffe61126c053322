"""Sentiment columns derived from a model's label and probability."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three classes, in report order.
CLASSES = ("Negative", "Neutral", "Positive")
POSITIVE_LABEL = "POSITIVE"
NEGATIVE_LABEL = "NEGATIVE"
NEUTRAL_THRESHOLD = 0.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_sentiment(label: Column | str, score: Column | str) -> Column:
    """+score for POSITIVE, -score for NEGATIVE, 0 for any other or null label."""
    lab, sc = _col(label), _col(score).cast("double")
    return (F.when(lab == POSITIVE_LABEL, sc)
            .when(lab == NEGATIVE_LABEL, -sc)
            .otherwise(F.lit(0.0)))


def sentiment_class(signed: Column | str, threshold: float = NEUTRAL_THRESHOLD) -> Column:
    """Positive above the threshold, Negative below its negative, else Neutral."""
    s = _col(signed).cast("double")
    return (F.when(s > threshold, F.lit("Positive"))
            .when(s < -threshold, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def lexicon_z(tokens: Column | str, weights: Mapping[str, float]) -> Column:
    """Sum of word weights over the tokens, each occurrence counted."""
    t = _col(tokens)
    if not weights:
        return F.lit(0.0)
    items = sorted(weights.items())
    wmap = F.create_map(*[F.lit(x) for k, v in items for x in (k, float(v))])
    # Finding a word in a map scans its keys, so only words that have a weight are looked up.
    return F.aggregate(F.filter(t, lambda w: w.isin(list(weights))), F.lit(0.0),
                       lambda acc, w: acc + F.coalesce(F.try_element_at(wmap, w), F.lit(0.0)))


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def label_from_probability(p: Column) -> Column:
    return F.when(p >= 0.5, F.lit(POSITIVE_LABEL)).otherwise(F.lit(NEGATIVE_LABEL))


def score_from_probability(p: Column) -> Column:
    return F.greatest(p, F.lit(1.0) - p)
