"""Exact duplicates by sorting whole texts.

Rows are range-partitioned by content with sampled splitters and sorted within
each partition, so equal texts are neighbours. One pass over the sorted rows
compares each text with the one before it in full. A group that reaches a
partition's edge may go on in the next partition; only such groups, a few per
partition, are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlens.llm.storage import materialise

GROUP_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("keep_id", T.LongType()), T.StructField("group_size", T.LongType()),
    T.StructField("kept", T.BooleanType()), T.StructField("text_sha256", T.StringType()), T.StructField("part", T.IntegerType()),
    T.StructField("edge", T.StringType()), T.StructField("edge_text", T.StringType())])
PREFIX = 32  # characters of a text that lead the sort; the sampled splitters hold no more of it
BATCH_ROWS = 1000


class _Run:
    """Neighbouring rows with one text; the sort puts the row that stays first."""

    def __init__(self, key: tuple, text: str):
        self.key, self.text, self.rows = key, text, []

    def emit(self, part: int, edge: str | None) -> Iterator[dict]:
        digest = hashlib.sha256(self.text.encode()).hexdigest()
        for i, (doc_id, row) in enumerate(self.rows):
            yield {"doc_id": doc_id, "keep_id": self.rows[0][0], "group_size": len(self.rows), "kept": i == 0,
                   "text_sha256": digest, "part": part, "edge": edge, "edge_text": self.text if edge and i == 0 else None,
                   "row": row if i == 0 else None, "text": self.text if i == 0 else None}


def _runs(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[dict]:
    """Rows of a sorted partition with the run of equal texts that each is in.

    ``edge`` names a run that may go on in a neighbouring partition: one with
    the partition's first or last sort key.
    """
    first, count = None, 0
    latest: list[_Run] = []  # runs that share the latest sort key

    def close(last: bool) -> Iterator[dict]:
        nonlocal count
        for run in latest:
            count += 1
            yield from run.emit(part, f"{part}-{count}" if last or run.key == first else None)
        latest.clear()

    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            for prefix, mark, text, doc_id, row in zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns)):
                key = (prefix, mark)
                first = first or key
                if latest and latest[-1].key != key:
                    yield from close(last=False)
                if not latest or latest[-1].text != text:
                    latest.append(_Run(key, text))
                latest[-1].rows.append((doc_id, row))
    yield from close(last=True)


def _grouped(docs: DataFrame, keep: str, with_rows: bool) -> DataFrame:
    order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("doc_id")
    row = F.struct("*") if with_rows else F.lit(None).cast("boolean")
    if with_rows:  # the text travels on its own; here only whether it was null
        row = F.struct(*(F.col(f"`{c}`").isNull().alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.substring(text, 1, PREFIX).alias("prefix"), F.xxhash64(text).alias("mark"), text.alias("text"),
                       F.col("doc_id").cast("long").alias("doc_id"), row.alias("row"))
    # The id takes part in the ranges, so a text with very many copies spans several partitions.
    ordered = rows.repartitionByRange("prefix", "mark", order).sortWithinPartitions("prefix", "mark", "text", order)
    schema = T.StructType(GROUP_SCHEMA.fields + ([rows.schema["row"], rows.schema["text"]] if with_rows else []))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _runs(batches, TaskContext.get().partitionId())
        while out := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    local = materialise(ordered.mapInArrow(run, schema), "equal-texts")

    # Two or so runs a partition reach its edge; those with one text are one group.
    ends = local.where("edge_text IS NOT NULL")
    best = F.min("keep_id") if keep == "smallest" else F.max("keep_id")
    whole = ends.groupBy("edge_text").agg(
        best.alias("all_keep"), F.sum("group_size").alias("all_size"), F.min("part").alias("all_part"), F.collect_list("edge").alias("edges"))
    whole = whole.where(F.size("edges") > 1).select(F.explode("edges").alias("edge"), "all_keep", "all_size", "all_part")
    joined = local.join(F.broadcast(whole), "edge", "left")
    return joined.select(
        "doc_id", F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_keep")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("kept") & (F.coalesce("all_part", "part") == F.col("part"))).alias("kept"), "text_sha256",
        *(["row", "text"] if with_rows else []))


def group_equal_texts(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The group of equal texts that each row of ``docs`` (doc_id, text) is in.

    Returns, per row: doc_id, keep_id (doc_id of the row that stays), group_size,
    kept, and text_sha256. ``keep`` names the doc_id that stays, "smallest" or
    "largest". Null text counts as empty. A null doc_id stays only in a group
    without any other. Where rows repeat the id that stays, one of them is kept.
    Other columns are ignored; an empty table gives no rows.
    """
    return _grouped(docs, keep, with_rows=False)


def drop_equal_texts(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, in all its columns."""
    kept = _grouped(docs, keep, with_rows=True).where("kept")
    return kept.select(*(
        F.when(~F.col("row.text"), F.col("text")).alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
