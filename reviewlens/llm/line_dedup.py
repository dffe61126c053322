"""Lines that repeat across documents, found with two Bloom filters.

Most lines of a corpus occur in one document only. Every task marks the bits of
its documents' lines; a bit is *once seen* after its first mark and *twice seen*
after any other. A line found in two documents has all its bits in the second
filter, so every other line is settled without leaving its task. Only the
suspected repeats are shuffled, as SHA-256 digests, to confirm them exactly and to
choose the first document of each.

The filters are built in slices, each merged from all tasks' marks by one task.
They get about a byte a line, up to ``max_bits``: a larger corpus has more false
suspects, which the exact step clears, and equal results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import filesystem, materialise
from reviewlens.session import work_dir

MIN_CHARS = 10
SLICE_BITS = 1 << 20
MAX_BITS = 1 << 30  # 128 MB, read by every Python worker
MARKS_AT_ONCE = 4_000_000
BATCH_TEXTS = 500
COMMON_LINES = 1000

MARKS_SCHEMA = "slice int, once binary, twice binary"
KEPT_SCHEMA = "doc_id long, text binary, n_lines long, n_dropped long"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What makes two lines equal: ASCII case and outer white space don't count. None for short lines."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return key


def _distinct_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    keys = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
    keys.discard(None)
    return keys


def _bits(keys: list[bytes], bits: int) -> np.ndarray:
    """The two bits of each key; ``bits`` is a power of two."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) & np.uint64(bits - 1)])


def _mark(batches: Iterator[pa.RecordBatch], bits: int, min_chars: int) -> Iterator[pa.RecordBatch]:
    """Bits that this task's documents set, by slice of the filter."""
    marks: list[np.ndarray] = []

    def flush() -> Iterator[pa.RecordBatch]:
        at, count = np.unique(np.concatenate(marks), return_counts=True)
        marks.clear()
        edges = np.searchsorted(at, np.arange(0, bits + SLICE_BITS, SLICE_BITS, np.uint64))
        for number, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
            if start < end:
                here = (at[start:end] % np.uint64(SLICE_BITS)).astype(np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([number], pa.int32()), "once": pa.array([here.tobytes()], pa.binary()),
                    "twice": pa.array([here[count[start:end] > 1].tobytes()], pa.binary())})

    held = 0
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            for text in batch.column("text").slice(at, BATCH_TEXTS).to_pylist():
                # A document marks each bit once, so its own repeats don't count.
                marks.append(np.unique(_bits(list(_distinct_keys(text, min_chars)), bits)))
                held += len(marks[-1])
            if held > MARKS_AT_ONCE:
                held = 0
                yield from flush()
    if held:
        yield from flush()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Twice-seen bits of each slice, from its marks in sorted order."""
    number, once, twice = None, None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()),
                                           "twice": pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())})

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("slice", "once", "twice"))):
            if row[0] != number:
                if number is not None:
                    yield done()
                number, once, twice = row[0], np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
            marked = np.frombuffer(row[1], np.uint32)
            twice[np.frombuffer(row[2], np.uint32)] = True
            twice[marked[once[marked]]] = True
            once[marked] = True
    if number is not None:
        yield done()


@lru_cache(maxsize=1)
def _load(path: str, bits: int) -> np.ndarray:
    """The twice-seen filter, kept by the Python worker for its next tasks."""
    store, folder = filesystem(path)
    out = np.zeros(bits // 8, np.uint8)
    for info in store.get_file_info(fs.FileSelector(folder)):
        if info.path.endswith(".parquet"):
            with store.open_input_file(info.path) as file:
                for batch in pq.ParquetFile(file).iter_batches(batch_size=16):
                    for number, twice in zip(batch.column("slice").to_pylist(), batch.column("twice").to_pylist()):
                        at = number * SLICE_BITS // 8
                        out[at:at + SLICE_BITS // 8] = np.frombuffer(twice, np.uint8)[:len(out)]
    return out


def _suspects(batches: Iterator[pa.RecordBatch], path: str, bits: int, min_chars: int) -> Iterator[pa.RecordBatch]:
    """Digest and document of every line whose bits were all seen twice."""
    twice = _load(path, bits)
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            part = batch.slice(at, BATCH_TEXTS)
            keys, owners = [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                found = _distinct_keys(text, min_chars)
                keys += found
                owners += [doc_id] * len(found)
            places = _bits(keys, bits)
            seen = (twice[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)
            hits = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({
                "line": pa.array([hashlib.sha256(keys[i]).digest() for i in hits], pa.binary()),
                "doc_id": pa.array([owners[i] for i in hits], pa.int64())})


def _strip(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Texts without the lines that their document must drop."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            part = batch.slice(at, BATCH_TEXTS)
            texts, n_lines, n_dropped = [], [], []
            for text, drops in zip(part.column("text").to_pylist(), part.column("drops").to_pylist()):
                lines = (text or b"").split(b"\n")
                kept = lines
                if drops:
                    gone, keys = set(drops), (line_key(line, min_chars) for line in lines)
                    kept = [line for line, key in zip(lines, keys) if key is None or hashlib.sha256(key).digest() not in gone]
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "text": pa.array(texts, pa.binary()),
                "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` (doc_id, text) without lines that an earlier document already holds.

    A line counts by its text without outer ASCII white space and with A-Z in lower
    case. One of at least ``min_chars`` characters that several documents hold stays
    in the smallest doc_id of them, there with all its repeats, and leaves the others.
    Returns doc_id, text, n_lines (before dropping) and n_dropped, one row per row of
    ``docs``. Null text is one empty line. Rows without a doc_id keep all their lines
    and take none from others; rows that share a doc_id count as one document. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = rows.where("doc_id IS NOT NULL AND text IS NOT NULL")
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    lines = docs.where("doc_id IS NOT NULL").agg(F.sum(breaks)).first()[0] or 0
    bits = min(max_bits, max(SLICE_BITS, 1 << (8 * int(lines) - 1).bit_length() if lines else 0))

    marks = known.select("text").mapInArrow(lambda b: _mark(b, bits, min_chars), MARKS_SCHEMA)
    slices = marks.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice int, twice binary")
    folder = work_dir(spark, "repeated-lines")
    slices.write.parquet(f"{folder}/twice-seen")

    suspects = known.mapInArrow(lambda b: _suspects(b, f"{folder}/twice-seen", bits, min_chars), "line binary, doc_id long")
    suspects.write.parquet(f"{folder}/suspects")
    suspects = spark.read.schema("line binary, doc_id long").parquet(f"{folder}/suspects")
    # Two documents hold a line if its smallest and largest doc_id differ: partial sums keep common lines small.
    first = suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("holders"))
    first = materialise(first.where("first < last").select("line", "first", "holders"), "first-holders")
    # At most COMMON_LINES lines hold that share of all suspects each: they travel to the suspects, not to one task.
    common = F.col("holders") * COMMON_LINES >= suspects.count()
    near = suspects.join(F.broadcast(first.where(common).select("line", "first")), "line", "left")
    far = near.where("first IS NULL").select("line", "doc_id").join(first.where(~common).select("line", "first"), "line")
    later = near.select("line", "doc_id", "first").union(far.select("line", "doc_id", "first")).where("doc_id > first")
    drops = later.groupBy("doc_id").agg(F.collect_set("line").alias("drops"))
    kept = rows.join(drops, "doc_id", "left").select("doc_id", "text", "drops").mapInArrow(lambda b: _strip(b, min_chars), KEPT_SCHEMA)
    return kept.withColumn("text", F.col("text").cast("string"))
