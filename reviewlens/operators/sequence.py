"""Gap-free row numbers in a global order, without a single-task window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead the rows are range-partitioned by the order columns and sorted within each
partition, so a row's number is the number of rows in all earlier partitions plus
its place in its own. The running sum has one row per partition, however the order
values are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import write_stage

PLACE_BITS = 33  # Spark's increasing ids hold the row's place within its partition in the low bits


def partition_offsets(placed: DataFrame) -> DataFrame:
    """part, offset: rows in all earlier partitions, one row per partition that has any."""
    sizes = placed.groupBy(F.shiftright("__place", PLACE_BITS).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))


def place_rows(df: DataFrame, order_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned in ``order_cols`` order, with each row's partition and place.

    It is written to the shared work folder: sampled ranges may differ from one run
    to the next, so the sizes and the places must come from the same one.
    """
    order = [F.asc_nulls_first(c) for c in order_cols]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return write_stage(ranged.sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id()), "numbered")


def assign_gap_free_ids(df: DataFrame, order_cols: Sequence[str], id_col: str,
                        start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 0-based rank of each row in ``order_cols`` order, nulls first.

    Rows that are equal in all order columns get neighbouring numbers in any order.
    """
    placed = place_rows(df, order_cols, partitions)
    place = F.col("__place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    numbered = placed.withColumn("part", F.shiftright("__place", PLACE_BITS)).join(F.broadcast(partition_offsets(placed)), "part")
    return numbered.withColumn(id_col, (F.col("offset") + place + F.lit(start)).cast("long")).select(*df.columns, id_col)
