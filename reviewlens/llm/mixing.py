"""Mixing documents so that expected tokens per domain meet target weights.

A classifier learned from a labelled table gives every document a probability
for each domain. Least squares over all documents then fits a rate to each, the
number of times it should appear, so that the expected tokens of every domain
match its target.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import materialise

STEM = 5  # leading letters of a word that stand for its forms
TERMS = 300
MIN_DOCUMENTS = 5
MAX_LABELLED = 20_000
STEPS = 20
TOLERANCE = 1e-3
SNAP = 0.01  # a rate this close to 1 is 1

WORD = re.compile(r"[^\W\d_]{3,}")


def stems(text: str | None) -> set[str]:
    """The distinct word stems of a whole text."""
    return {w[:STEM] for w in set(WORD.findall((text or "").lower()))}


class TargetsMissed(UserWarning):
    """The fitted rates leave some domain away from its target."""


@dataclass(frozen=True)
class DomainModel:
    """Softmax over the telling stems that a text has; ``weights`` has a row per stem and a last one for all texts."""

    domains: tuple[str, ...]
    stems: dict[str, int]
    weights: np.ndarray

    def posterior(self, text: str | None) -> np.ndarray:
        rows = sorted(self.stems[s] for s in self.stems.keys() & stems(text))
        logits = self.weights[[*rows, -1]].sum(axis=0)
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def fit_softmax(present: np.ndarray, domain: np.ndarray, count: int, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a softmax regression by accelerated gradient descent."""
    rows = np.hstack([present, np.ones((len(present), 1))])
    truth = np.eye(count)[domain]
    rate = 2 / (np.linalg.eigvalsh(rows.T @ rows / len(rows))[-1] + penalty)
    weights = ahead = np.zeros((rows.shape[1], count))
    for step in range(600):
        logits = rows @ ahead
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = rows.T @ (odds / odds.sum(axis=1, keepdims=True) - truth) / len(rows) + penalty * ahead
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def train_domains(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Learn domains from ``docs`` (doc_id, text) and ``labelled`` (doc_id, domain).

    At most ``max_labelled`` labelled documents are used, the first in a random
    but fixed order; the driver gets which of at most ``TERMS`` telling stems each
    of them has. Null domains are ignored. Without labels there is one domain,
    named "all".
    """
    @F.pandas_udf("array<string>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(stems(t)))

    known = labelled.where("domain IS NOT NULL").select(F.col("doc_id").alias("labelled_id"), "domain")
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "domain").limit(max_labelled)
    # The chosen labels are bounded by max_labelled, so they fit a broadcast.
    texts = materialise(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select(
        "doc_id", "domain", of("text").alias("stems")), "labelled-stems")
    totals = {r["domain"]: r["n"] for r in texts.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return DomainModel(("all",), {}, np.zeros((1, 1)))
    domains = tuple(sorted(totals))
    counted = texts.select("domain", F.explode("stems").alias("stem")).groupBy("stem").agg(
        *(F.sum((F.col("domain") == d).cast("long")).alias(f"n{i}") for i, d in enumerate(domains)))
    # How far the stem's share in a domain lies from its share elsewhere, in standard errors.
    every, n = sum(F.col(f"n{i}") for i in range(len(domains))), sum(totals.values())
    share = (every + 1) / F.lit(n + 2)
    apart = [F.abs(F.col(f"n{i}") - share * float(totals[d])) / F.sqrt(share * (1 - share) * float(totals[d]) + 1) for i, d in enumerate(domains)]
    telling = counted.where(every >= MIN_DOCUMENTS).orderBy(F.desc(F.greatest(*apart, F.lit(0.0))), "stem").limit(TERMS)
    place = {r["stem"]: i for i, r in enumerate(telling.select("stem").collect())}
    wanted = F.array(*map(F.lit, place)).cast("array<string>")
    rows = texts.select("doc_id", "domain", F.array_intersect("stems", wanted).alias("stems")).toPandas().sort_values(["doc_id", "domain"], kind="stable")
    present = np.zeros((len(rows), len(place)))
    for i, found in enumerate(rows["stems"]):
        present[i, [place[s] for s in found]] = 1
    return DomainModel(domains, place, fit_softmax(present, rows["domain"].map(domains.index).to_numpy(), len(domains)))


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a byte-level vocabulary of 50,000 entries makes of a text; null counts as empty.

    Each character is 3/8 of a token and each further byte of it 7/8, as fitted to texts in nine languages. So
    scripts that put no spaces between words get their due, which a count of words would not give them.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.ceil((3 * F.char_length(whole) + 7 * (F.octet_length(whole) - F.char_length(whole))) / 8)


def posteriors(text: Column, model: DomainModel) -> Column:
    """A text's probability for each domain of the model."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.posterior(t) for t in texts], dtype=object)

    return of.asNondeterministic()(text)


def _rate(steps: list[np.ndarray], highest: float) -> Column:
    """A document's rate after gradient steps, each projected onto 0 to ``highest``.

    A rate within ``SNAP`` of 1 is 1, so residue of the fit doesn't thin out or repeat what is to be kept as it is.
    """
    taken = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
    move = lambda step: F.aggregate(F.zip_with("p", step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x)
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.least(F.lit(highest), F.greatest(F.lit(0.0), rate - move(step))),
                       lambda rate: F.when(F.abs(rate - 1) <= SNAP, 1.0).otherwise(rate))


def fit_rates(scored: DataFrame, domains: tuple[str, ...], weights: Mapping[str, float], highest: float = 4.0) -> Column:
    """Rate column for ``scored`` (tokens, p) under which domain tokens match ``weights``.

    The domain with the largest weight keeps the tokens it has, and the others
    follow in proportion. Projected gradient descent starts from one copy of each
    document; a step is a sum over all rows, and only that sum reaches the driver.
    The squares are weighted by the inverse of the domains' overlap, so few steps
    are needed. Without a weight for any known domain all rates are 1. Where no
    rates up to ``highest`` meet the targets, the steps end at ``STEPS``, and a
    :class:`TargetsMissed` warning names each domain's tokens and target.
    """
    size = len(domains)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def state(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of the domains, and their overlap in documents whose rate can still move."""
        rated = scored.select("tokens", "p", rate.alias("rate")).withColumn("free", F.col("tokens") * F.col("rate").between(1e-9, highest - 1e-9).cast("int"))
        row = rated.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("p")[i]) for i in range(size)),
                        *(F.sum(F.col("free") * F.col("p")[i] * F.col("p")[j]) for i, j in pairs)).first()
        overlap = np.zeros((size, size))
        for (i, j), value in zip(pairs, row[size:]):
            overlap[i, j] = overlap[j, i] = value or 0.0
        return np.array([x or 0.0 for x in row[:size]]), overlap

    have, overlap = state(F.lit(1.0))
    if have.sum() == 0:
        return F.lit(1.0)
    share = np.array([max(float(weights.get(d, 0.0)), 0.0) for d in domains])
    if not share.sum():
        return F.lit(1.0)
    lead = int(share.argmax())
    target = share / share[lead] * have[lead]
    steps = []
    while len(steps) < STEPS and np.abs(have - target).max() > TOLERANCE * target.sum():
        steps.append(np.linalg.solve(overlap + 1e-6 * target.sum() * np.eye(size), have - target))
        have, overlap = state(_rate(steps, highest))
    if np.abs(have - target).max() > TOLERANCE * target.sum():
        found = ", ".join(f"{d}: {h:.0f} tokens, target {t:.0f}" for d, h, t in zip(domains, have, target))
        warnings.warn(f"no rates up to {highest} found that meet the targets ({found})", TargetsMissed, stacklevel=2)
    return _rate(steps, highest) if steps else F.lit(1.0)


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Estimated tokens, domain probabilities, rate and copies of each row of ``docs`` (doc_id, text).

    ``copies`` is the rate rounded up or down at random, so that it is met on
    average; the draw depends on doc_id alone. Null text counts as empty. Returns a
    struct ``row`` with the row itself beside these columns. An empty table gives no
    rows.
    """
    model = train_domains(docs, labelled)
    scored = materialise(docs.select(
        F.struct("*").alias("row"), estimated_tokens(F.col("text")).alias("tokens"), posteriors(F.col("text"), model).alias("p")), "domain-posteriors")
    rated = scored.withColumn("rate", fit_rates(scored.select("tokens", "p"), model.domains, weights))
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") + draw).cast("int")
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)), F.col("p"))
    return rated.select("row", "tokens", named.alias("domains"), "rate", copies.alias("copies"))


def apply_mix(mixed: DataFrame) -> DataFrame:
    """The documents as often as their copies say, in all their own columns."""
    repeated = mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select("row.*")
