"""Connected components of a link table, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import materialise


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node to the least of the node and its neighbours.

    A large-star step moves the larger neighbours of each node, a small-star
    step the smaller ones; both keep the components as they are.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if large else both.where("b < a")
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = sides.join(least, "a")
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, root: the smallest node of the component, for every node of ``edges`` (a, b).

    Each step is written to the shared folder, so the plan stays short and a lost
    executor costs one step. The steps end when no link moves any more.
    """
    now, before = materialise(edges.where("a <> b").select("a", "b"), "links"), None
    while True:
        now = materialise(_stars(_stars(now, large=True), large=False), "stars")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
