"""What replies do: whether stars rise after them, and which one would suit another review."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.history import REVIEW
from reviewlens.operators.joins import broadcast_if_small

LEAST_SIMILARITY = 0.5
BLOCK_WORDS = 500_000  # words of the sets on either side that one task compares


def edits_with_replies(history: DataFrame, replies: DataFrame) -> DataFrame:
    """Edits that changed or kept a known rating, and whether a reply came between the edit and the version before.

    ``history`` holds numbered versions, ``replies`` the reply time of every delivery. Versions and replies of
    a review are put in one order of time, so that each edit only looks back and no pairs are built.
    """
    versions = history.select(*REVIEW, F.col("valid_from").alias("time"), F.lit(False).alias("is_reply"), "score_change")
    answers = replies.where(F.col("replied_at").isNotNull()).select(
        *REVIEW, F.col("replied_at").alias("time"), F.lit(True).alias("is_reply"), F.lit(None).cast("int").alias("score_change")).distinct()
    earlier = Window.partitionBy(*REVIEW).orderBy(F.col("time").asc_nulls_first(), "is_reply").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(F.when(~F.col("is_reply"), F.col("time"))).over(earlier)
    answered = F.max(F.when(F.col("is_reply"), F.col("time"))).over(earlier)
    events = versions.unionByName(answers).withColumn("before", before).withColumn("answered", answered)
    return events.where(~F.col("is_reply") & F.col("score_change").isNotNull() & F.col("before").isNotNull()).select(
        *REVIEW, "score_change", F.coalesce(F.col("answered") >= F.col("before"), F.lit(False)).alias("replied"))


def rating_after_reply(edits: DataFrame) -> DataFrame:
    """Per bank, with and without a reply: how many edits raised, kept and lowered the stars, and by how much on average."""
    change = F.col("score_change")
    return edits.groupBy("bank", "replied").agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(change > 0).alias("raised"), F.count_if(change == 0).alias("kept"),
        F.count_if(change < 0).alias("lowered"), F.avg(change).alias("avg_change"))


def _flat(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists in a row, and the length of each list."""
    return np.concatenate(lists.to_list()), np.fromiter(map(len, lists), np.int64, len(lists))


def _nearest_of_block(open_sets: pd.DataFrame, answered_sets: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each open set of a block the most similar answered set of a block, of equally similar ones the largest id."""
    found = []
    if len(open_sets) and len(answered_sets):
        answered_sets = answered_sets.sort_values("set_id", ascending=False)
        words, sizes = _flat(answered_sets["words"])
        order = np.argsort(words, kind="stable")
        holders = np.repeat(np.arange(len(sizes)), sizes)[order]  # sets that hold a word, word by word
        asked, asked_sizes = _flat(open_sets["words"])
        first, last = (np.searchsorted(words[order], asked, side) for side in ("left", "right"))
        ids, end = answered_sets["set_id"].to_numpy(), 0
        for set_id, size in zip(open_sets["set_id"], asked_sizes):
            start, end = end, end + size
            common = np.bincount(np.concatenate([holders[a:b] for a, b in zip(first[start:end], last[start:end])]), minlength=len(sizes))
            near = np.flatnonzero(common >= least * size - 1e-9)  # fewer common words can't reach ``least``
            if len(near):
                similarity = common[near] / (size + sizes[near] - common[near])
                best = similarity.argmax()
                if similarity[best] >= least:
                    found.append((set_id, similarity[best], ids[near[best]]))
    return pd.DataFrame(found, columns=["set_id", "similarity", "other_id"])


def most_similar_sets(open_sets: DataFrame, answered_sets: DataFrame, least: float = LEAST_SIMILARITY,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each open word set the most similar answered set of its bank, if any shares enough words.

    Both have bank, set_id and words, one row per different set, none empty. The sets of a bank
    are dealt to blocks of about ``block_words`` words, and each open block meets each answered one
    in a task of its own. Every set is compared, but only the best of each block leaves its task.
    """
    def blocks(sets: DataFrame, name: str) -> DataFrame:
        return sets.groupBy("bank").agg(F.ceil(F.sum(F.size("words")) / block_words).cast("int").alias(name))

    counts = broadcast_if_small(blocks(open_sets, "open_blocks").join(blocks(answered_sets, "answered_blocks"), "bank"))

    def dealt(sets: DataFrame, own: str, other: str) -> DataFrame:
        hashed = sets.select("bank", "set_id", F.transform("words", lambda word: F.xxhash64(word)).alias("words")).join(counts, "bank")
        # Columns named anew, since both sides may come from one table.
        return hashed.select(*(F.col(c).alias(c) for c in ("bank", "set_id", "words")), F.pmod(F.xxhash64("set_id"), f"{own}_blocks").cast("int").alias(own),
                             F.explode(F.sequence(F.lit(1), f"{other}_blocks")).alias(other)).withColumn(other, F.col(other) - 1)

    def nearest(key: tuple, asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return _nearest_of_block(asked, known, least).assign(bank=key[0])

    meeting = ["bank", "open", "answered"]
    rated = dealt(open_sets, "open", "answered").groupBy(*meeting).cogroup(dealt(answered_sets, "answered", "open").groupBy(*meeting)).applyInPandas(
        nearest, "set_id binary, similarity double, other_id binary, bank string")
    return rated.groupBy("bank", "set_id").agg(F.max(F.struct("similarity", "other_id")).alias("best")).select("bank", "set_id", "best.*")


def with_word_sets(reviews: DataFrame) -> DataFrame:
    """``reviews`` with tokens as sorted different words, and an id that equal sets share."""
    words = reviews.withColumn("words", F.array_sort(F.array_distinct("tokens"))).drop("tokens")
    # Words hold no white space, so joining them by spaces keeps different sets apart.
    return words.withColumn("set_id", F.unhex(F.sha2(F.array_join("words", " "), 256)))


def suggest_replies(unanswered: DataFrame, answered: DataFrame) -> DataFrame:
    """For each unanswered review the reply to the bank's most similar answered one; nulls if none is similar.

    Both have ingest_seq, bank, words and set_id, ``answered`` also reply_content. Reviews with the same words
    are compared once, however many there are. Reviews without words are similar to none.
    """
    has_words = F.size("words") > 0
    examples = answered.where(has_words).groupBy("bank", "set_id").agg(
        F.first("words").alias("words"), F.max(F.struct("ingest_seq", "reply_content")).alias("example"))
    open_sets = unanswered.where(has_words).select("bank", "set_id", "words").dropDuplicates(["bank", "set_id"])
    best = most_similar_sets(open_sets, examples.select("bank", "set_id", "words"))
    replies = best.join(examples.select("bank", F.col("set_id").alias("other_id"), "example"), ["bank", "other_id"])
    return unanswered.join(replies, ["bank", "set_id"], "left").select(
        "ingest_seq", "bank", F.col("example.ingest_seq").alias("similar_seq"), "similarity",
        F.col("example.reply_content").alias("suggested_reply"))
