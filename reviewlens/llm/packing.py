"""Packing tokenised documents into fixed-length training sequences.

Documents are dealt at random over the partitions. Each partition cuts its
stream into groups and packs every group on its own by first-fit decreasing: a
tournament tree over the free room of the open sequences finds the first one
that takes a piece in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tokens import word_encoder

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "token_ids binary")
BATCH_TEXTS = 500
# Groups end at this many ids, so a task holds about 16 MB of ids at a time.
GROUP_TOKENS = 4_000_000
# A gap this small stays padding; cutting a document to fill it isn't worth it.
MIN_CUT = 16


class RoomTree:
    """Free room of up to ``bins`` bins; each inner node holds its children's maximum."""

    def __init__(self, bins: int, room: int):
        self._leaves = 1 << max(bins - 1, 0).bit_length()
        self._room = [room] * (2 * self._leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it; returns that bin."""
        room, at = self._room, 1
        while at < self._leaves:
            at *= 2
            if room[at] < size:
                at += 1
        found = at - self._leaves
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return found


def pack(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every id of every document once.

    Whole multiples of ``capacity`` become full sequences. The remainders go by
    first-fit decreasing. Sequences that are then still open by ``MIN_CUT`` or
    more are closed up: the emptiest ones are cut to fill the others, so at most
    one sequence stays largely open.
    """
    bins: list[list[tuple[int, int, int]]] = []
    rest = []
    for doc, n in enumerate(lengths):
        full = n - n % capacity
        bins.extend([(doc, at, capacity)] for at in range(0, full, capacity))
        if n > full:
            rest.append((n - full, doc, full))
    rest.sort(key=lambda r: (-r[0], r[1]))
    tree, opened = RoomTree(len(rest), capacity), []
    for size, doc, start in rest:
        at = tree.take(size)
        if at == len(opened):
            opened.append([])
        opened[at].append((doc, start, size))

    fill = [sum(p[2] for p in b) for b in opened]
    loose = sorted((i for i, f in enumerate(fill) if capacity - f >= MIN_CUT), key=lambda i: (fill[i], i))
    donor, taker = 0, len(loose) - 1
    while donor < taker:
        source, target = opened[loose[donor]], opened[loose[taker]]
        room = capacity - fill[loose[taker]]
        doc, start, size = source.pop()
        moved = min(size, room)
        target.append((doc, start, moved))
        if moved < size:
            source.append((doc, start + moved, size - moved))
        fill[loose[donor]] -= moved
        fill[loose[taker]] += moved
        donor += not source
        taker -= fill[loose[taker]] == capacity
    return bins + [b for b in opened if b]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, seed: int = 42) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their place in the packed sequences.

    Returns one row per piece: doc_id, start and length within the document,
    doc_tokens (with the end id), sequence_id, offset in the sequence, and
    token_ids (little-endian unsigned 32-bit). Null text counts as empty and
    still has its end id; rows with a null or repeated doc_id are packed like
    any other; other columns are ignored; an empty table gives no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        encoder, ids, keys, held = None, [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for pieces in pack([len(x) for x in ids], capacity):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((keys[doc], start, length, len(ids[doc]), sequence, offset,
                                 ids[doc][start:start + length].astype("<u4").tobytes()))
                    offset += length
                sequence += 1
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

        for batch in batches:
            encoder = encoder or word_encoder(tokenizer_file)
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                keys += part.column(0).to_pylist()
                new = encoder.encode(part.column(1), end_id)
                ids += new
                held += sum(map(len, new))
                if held >= GROUP_TOKENS:
                    yield from flush()
                    ids, keys, held = [], [], 0
        if ids:
            yield from flush()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # The text takes part in the draw so that repeated ids spread as well.
    drawn = rows.withColumn("draw", F.xxhash64("doc_id", "text", F.lit(seed)))
    dealt = drawn.repartition("draw").sortWithinPartitions("draw", "doc_id").select("doc_id", "text")
    return dealt.mapInArrow(run, PIECE_SCHEMA)
