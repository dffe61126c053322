"""Document quality learned from preference pairs.

A Bradley-Terry model gives each document a strength that is linear in features
of its text: the chance that one document is preferred to another is the
logistic function of their difference. It is fitted on pairs of a good and a
poor labelled document, and the cut between the two is a quantile of the
strengths of the labelled documents. Every labelled document takes part in both.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import materialise

GROUP = 5_000  # labelled documents among which pairs are formed
PARTNERS = 20  # pairs that each labelled document is in, at least
CUT = 0.7  # score of a document right at the strength that splits good from poor

_BYTES = np.full(256, 6)  # letters outside ASCII
_BYTES[:128] = 5  # other ASCII characters: symbols
for _kind, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \n\t\r", ".,;:'\"-()")):
    _BYTES[[ord(c) for c in _chars]] = _kind
KINDS = 7
FEATURES = KINDS + 4


def features(text: str | None) -> np.ndarray:
    """Shares of character kinds and repetition measures of a whole text.

    None depends on the text's length alone; a null or empty text has all zero.
    """
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_BYTES, weights=counts, minlength=KINDS) / len(data)
    n, distinct = len(words), len(set(words))
    # Adjacent repeats are few in prose of any length; one chance repeat in a short text is no sign.
    repeats = sum(a == b for a, b in zip(words, words[1:])) / (n + 10)
    variety = np.log(distinct + 1) / np.log(n + 1)
    return np.array([*np.sqrt(kinds), repeats, np.sqrt(repeats), variety, len(data) / n / 10])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the strength, and the strength that maps to a score of ``CUT``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.mean) / self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        shift = np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.threshold + shift, -30, 30)))


def _sums(groups: DataFrame, size: int, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all groups of ``of(good, poor)``, an array of ``size`` numbers."""
    @F.pandas_udf("array<double>")
    def parts(good: pd.Series, poor: pd.Series) -> pd.Series:
        return pd.Series([of(*(np.asarray(x, float).reshape(-1, FEATURES) for x in pair)) for pair in zip(good, poor)])

    found = groups.select(F.posexplode(parts("good", "poor")).alias("at", "part")).groupBy("at").agg(F.sum("part").alias("part")).collect()
    sums = np.zeros(size)
    sums[[r["at"] for r in found]] = [r["part"] for r in found]
    return sums


def pair_groups(rows: DataFrame, good: int, poor: int) -> DataFrame:
    """``rows`` (doc_id, quality, features) dealt to groups of about ``GROUP``, one row each, with both kinds in all of them.

    Where one kind is rare, its rows join several groups.
    """
    count = -(-(good + poor) // GROUP)
    copies = [min(count, -(-PARTNERS * count // kind)) for kind in (poor, good)]
    times = F.when(F.col("quality") == 1, copies[1]).otherwise(copies[0])
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), times))).withColumn("group", (F.pmod(F.xxhash64("doc_id"), F.lit(count)) + F.col("copy")) % count)

    def of_kind(quality: int):
        kept = F.sort_array(F.collect_list(F.when(F.col("quality") == quality, F.struct("doc_id", "features"))))
        return F.flatten(F.transform(kept, lambda r: r["features"]))

    return dealt.groupBy("group").agg(of_kind(1).alias("good"), of_kind(0).alias("poor"))


def fit_pairs(groups: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Weights of the strength, fitted on pairs of a good and a poor row of each group."""
    weights = np.zeros(FEATURES)
    for _ in range(25):  # Newton steps of the penalised logistic loss
        def slopes(good: np.ndarray, poor: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            total = np.zeros(1 + FEATURES + FEATURES ** 2)
            longer = np.arange(max(len(good), len(poor)) if len(good) and len(poor) else 0)
            for shift in range(PARTNERS if len(longer) else 0):
                gap = (good[longer % len(good)] - poor[(longer + shift) % len(poor)]) / scale
                p = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
                total += np.concatenate([[len(gap)], gap.T @ (p - 1), ((gap * (p * (1 - p))[:, None]).T @ gap).ravel()])
            return total

        total = _sums(groups, 1 + FEATURES + FEATURES ** 2, slopes)
        slope = total[1:FEATURES + 1] / total[0] + 1e-3 * weights
        step = np.linalg.solve(total[FEATURES + 1:].reshape(FEATURES, FEATURES) / total[0] + 1e-3 * np.eye(FEATURES), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def middle_after(values: DataFrame, rank: int) -> float:
    """The middle between the ``rank``-th smallest ``value`` and the next, exactly, by counting ever narrower bins."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while True:
        place = F.floor((F.col("value") - low) / ((high - low) or 1.0) * 1000)
        bins = values.where(F.col("value").between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy("bin").collect()
        for at, found in enumerate(bins):
            if rank <= found["n"]:
                break
            rank -= found["n"]
        if rank == found["n"]:
            # The next value opens the next bin; the last value of all has none after it.
            return (found["high"] + bins[min(at + 1, len(bins) - 1)]["low" if at + 1 < len(bins) else "high"]) / 2
        if found["low"] == found["high"]:
            return found["low"]
        low, high = found["low"], found["high"]


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``docs`` (doc_id, text) whose ``labels`` (doc_id, quality) are 0 or 1.

    Other labels and nulls are ignored. Without documents of both kinds there are no
    pairs: all texts then score ``CUT`` and count as good. Only sums reach the driver.
    """
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    # Features are taken before the join, so that no text is shuffled.
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = materialise(docs.select("doc_id", of("text").alias("features")).join(known, "doc_id"), "labelled-features")
    one = [F.col("features")[i] for i in range(FEATURES)]
    n, good, *moments = rows.agg(F.count("*"), F.sum("quality"), *map(F.avg, one), *map(F.stddev_pop, one)).first()
    if not n or good in (0, n):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    mean, scale = np.array(moments[:FEATURES]), np.array(moments[FEATURES:]) + 1e-3
    weights = fit_pairs(materialise(pair_groups(rows, good, n - good), "quality-pairs"), scale)
    model = QualityModel(mean, scale, weights, 0.0)

    @F.pandas_udf("double")
    def strength(found: pd.Series) -> pd.Series:
        return pd.Series(model.strength(np.stack(found)) if len(found) else [], dtype="float64")

    strengths = materialise(rows.select(strength("features").alias("value")), "strengths")
    return replace(model, threshold=middle_after(strengths, n - good))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text from 0 to 1; a document of at least ``CUT`` counts as good."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack([features(t) for t in texts])))

    return of.asNondeterministic()(text)  # else a filter and a projection may each run it


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``CUT``, in all their columns."""
    scored = docs.select(F.struct("*").alias("row"), quality_score(F.col("text"), model).alias("score"))
    return scored.where(F.col("score") >= CUT).select("row.*")
