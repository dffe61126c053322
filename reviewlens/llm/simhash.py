"""Near-duplicates by SimHash.

A fingerprint has 64 bits. Two that differ in at most d bits agree on at least
k - d of any k blocks they are cut into, so joining on every choice of k - d
blocks finds all of them; the Hamming distance then decides. Equal fingerprints
are joined as one from the start.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.storage import materialise

SEED = 42
BITS = 64
# Fingerprints in a shared block beyond which they are grouped by masked bits, not compared in pairs.
PAIRWISE = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Letters A-Z are lower-cased and words are split at ASCII white space. Repeated
    shingles count each time. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # the bits of a very long text in parts
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint column of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of.asNondeterministic()(text)  # else filters and projections may each run it again


def _block_keys(distance: int) -> list[tuple[int, int]]:
    """(choice, mask) of every way to leave out ``distance`` of the blocks."""
    blocks = distance + 3
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = []
    for out in combinations(range(blocks), distance):
        mask = sum(1 << b for i in range(blocks) if i not in out for b in range(edges[i], edges[i + 1]))
        masks.append(mask)
    return list(enumerate(masks))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of ``distinct`` (fp) within ``distance`` bits.

    Fingerprints of a sparsely shared block are compared in pairs. In a crowded
    one, each is keyed by its value with every ``distance`` of the open bits
    cleared: those with one such key differ in no other bits, so all link to the
    smallest of them. Either way no link between groups is lost, and the rows
    stay in proportion to the fingerprints.
    """
    choices = F.array(*(F.struct(F.lit(i).alias("choice"), F.lit(_signed(m)).alias("mask")) for i, m in _block_keys(distance)))
    keyed = distinct.select("fp", F.explode(choices).alias("c")).select(
        "fp", F.col("c.choice").alias("choice"), F.col("c.mask").alias("mask"), F.col("fp").bitwiseAND(F.col("c.mask")).alias("block"))
    shared = keyed.groupBy("choice", "block").agg(F.count("*").alias("size")).where("size > 1")
    found = materialise(keyed.join(shared, ["choice", "block"]), "shared-blocks")

    few = found.where(F.col("size") <= PAIRWISE)
    left, right = few.select("choice", "block", F.col("fp").alias("a")), few.select("choice", "block", F.col("fp").alias("b"))
    near = left.join(right, ["choice", "block"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")

    # Bits outside the shared blocks, then every combination of `distance` of them.
    open_masks = {i: [sum(1 << b for b in bits) for bits in combinations([b for b in range(BITS) if not m >> b & 1], distance)]
                  for i, m in _block_keys(distance)}
    per_choice = found.sparkSession.createDataFrame(
        [(i, [_signed(~m & ((1 << BITS) - 1)) for m in masks]) for i, masks in open_masks.items()], "choice int, masks array<long>")
    crowded = found.where(F.col("size") > PAIRWISE).join(F.broadcast(per_choice), "choice")
    cleared = crowded.select("fp", "choice", F.posexplode("masks").alias("which", "keep")).select(
        "fp", "choice", "which", F.col("fp").bitwiseAND(F.col("keep")).alias("rest"))
    stars = cleared.groupBy("choice", "which", "rest").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    grouped = cleared.join(stars, ["choice", "which", "rest"]).where("fp <> a").select("a", F.col("fp").alias("b"))
    return near.union(grouped).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Component of ``docs`` (doc_id, text) linked by near-equal fingerprints.

    Returns, per row: doc_id, fp (signed 64-bit), and component_id, the smallest
    doc_id that can be reached over links of at most ``distance`` differing bits.
    Null text counts as empty; texts without words share fingerprint zero. Rows
    with a null doc_id take part in links, and get a null component_id if it
    holds no other. Other columns are ignored; an empty table gives no rows.
    """
    marked = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints(F.col("text"), shingle).alias("fp")),
                         "fingerprints")
    groups = fingerprint_groups(marked.withColumn("rank", F.col("doc_id")), distance)
    return marked.join(groups, "fp").select("doc_id", "fp", F.col("least").alias("component_id"))


def fingerprint_groups(marked: DataFrame, distance: int) -> DataFrame:
    """fp, least: for each fingerprint of ``marked`` (fp, rank), the least rank in its component."""
    distinct = materialise(marked.groupBy("fp").agg(F.min("rank").alias("first")), "distinct-fingerprints")
    groups = connected_components(links(distinct.select("fp"), distance)).select(F.col("node").alias("fp"), "root")
    member = distinct.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = member.groupBy("root").agg(F.min("first").alias("least"))
    return member.join(least, "root").select("fp", "least")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, in all its columns.

    The row with the smallest doc_id stays; of rows that repeat that id, or of a
    group without ids, one stays.
    """
    # Row keys tell repeated ids apart; the table is written once so that they stay the same.
    keyed = materialise(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key"),
                                    fingerprints(F.col("text"), shingle).alias("fp")), "fingerprinted")
    rank = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), F.col("key"))
    marked = keyed.select("fp", "key", rank.alias("rank"))
    groups = fingerprint_groups(marked, distance)
    dropped = marked.join(groups, "fp").where(F.col("key") != F.col("least.key")).select("key")
    return keyed.join(dropped, "key", "left_anti").select("row.*")
