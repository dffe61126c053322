"""Tokenised documents as length-delimited binary records with an offset index.

A shard file is a sequence of records::

    length   uint64  bytes of the payload
    check    uint32  masked CRC-32 of the length field
    payload  ids, little-endian, 2 bytes each if the vocabulary fits, else 4
    check    uint32  masked CRC-32 of the payload

all little-endian. The mask rotates the checksum and adds a constant, so that a
payload which itself holds checksums is not mistaken for a frame. The index is a
Parquet table with one row per record; any subset of it, in any order, can be
read without scanning the shards.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.storage import filesystem, unique_name
from reviewlens.llm.tokens import word_encoder

INDEX_SCHEMA = "doc_id long, shard int, file string, width int, offset long, length long, shard_start long, n_tokens long"
RECORD_SCHEMA = "doc_id long, shard int, shard_start long, token_ids binary"
MASK_DELTA = 0xA282EAD8
FRAME = 16  # bytes around a payload
BATCH_TEXTS = 500


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of a record; ``ValueError`` if any part of it is damaged."""
    if len(record) < FRAME or struct.unpack_from("<I", record, 8)[0] != masked_crc(record[:8]):
        raise ValueError("damaged record length")
    payload = record[12:-4]
    if struct.unpack_from("<Q", record)[0] != len(payload) or struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record payload")
    return payload


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards below ``folder``; returns the index.

    Records lie in ascending doc_id order, within shards and across them. A null
    text counts as empty and yields the end id alone; a null doc_id sorts first;
    repeated doc_ids keep a record each. Other columns are ignored. An empty
    table gives an empty index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = None, TaskContext.get().partitionId()
        name, out, offset, start = unique_name("tokens", shard, "rec"), None, 0, 0
        try:
            for batch in batches:
                if out is None:
                    encoder = word_encoder(tokenizer_file)
                    width = 2 if max(encoder.vocabulary - 1, end_id) < 1 << 16 else 4
                    target, path = filesystem(folder)
                    out = target.open_output_stream(f"{path}/{name}")
                for at in range(0, batch.num_rows, BATCH_TEXTS):
                    part = batch.slice(at, BATCH_TEXTS)
                    rows = []
                    for ids in encoder.encode(part.column(1), end_id):
                        record = frame(ids.astype(f"<u{width}").tobytes())
                        out.write(record)
                        rows.append((offset, len(record), start, len(ids)))
                        offset, start = offset + len(record), start + len(ids)
                    n = len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([shard] * n, pa.int32()), pa.array([name] * n), pa.array([width] * n, pa.int32()),
                         *(pa.array(c, pa.int64()) for c in zip(*rows))],
                        ["doc_id", "shard", "file", "width", "offset", "length", "shard_start", "n_tokens"])
        finally:
            if out is not None:
                out.close()

    spark = docs.sparkSession
    target, path = filesystem(folder)
    target.create_dir(path, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names and check them.

    Returns doc_id, shard, shard_start (ids before it in its shard) and
    token_ids (little-endian unsigned 32-bit ids).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = filesystem(folder)
        name = stream = None
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part, ids = batch.slice(at, BATCH_TEXTS), []
                for file, width, offset, length in zip(*(part.column(c).to_pylist() for c in ("file", "width", "offset", "length"))):
                    if file != name:
                        if stream is not None:
                            stream.close()
                        name, stream = file, source.open_input_file(f"{path}/{file}")
                    payload = unframe(stream.read_at(length, offset))
                    ids.append(np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("shard"), part.column("shard_start"), pa.array(ids, pa.binary())],
                    ["doc_id", "shard", "shard_start", "token_ids"])
        if stream is not None:
            stream.close()

    return index.mapInArrow(read, RECORD_SCHEMA)


def shard_bases(index: DataFrame) -> DataFrame:
    """shard, base: ids in all shards before it. One row per shard file."""
    from pyspark.sql import Window

    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))


def token_stream(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` and read them back with their place in the whole id stream."""
    index = write_token_records(docs, folder, tokenizer_file, end_id)
    records = read_token_records(index, folder)
    return records.join(F.broadcast(shard_bases(index)), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "token_ids")
