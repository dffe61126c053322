"""Groups of similar reviews, by k-means on their sparse term vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLUSTERS = 20
LEADING_TERMS = 10
ITERATIONS = 100


def _fill(assigned: DataFrame, k: int) -> DataFrame:
    """``assigned`` with every cluster number in use.

    K-means may leave a cluster empty, mostly where many vectors are equal. Each such
    number goes to one of the vectors farthest from their centres, with all its copies;
    a cluster never gives away its nearest vector.
    """
    used = {r[0] for r in assigned.select("cluster").distinct().collect()}
    free = [c for c in range(k) if c not in used]
    if not free:
        return assigned
    nearest_first = Window.partitionBy("cluster").orderBy("off", "key")
    far = with_distance(assigned).withColumnRenamed("distance", "off").select("cluster", "key", "off").distinct().withColumn(
        "place", F.row_number().over(nearest_first)).where("place > 1").orderBy(F.desc("off"), "key").limit(len(free)).collect()
    moved = assigned.sparkSession.createDataFrame([(r["key"], c) for r, c in zip(far, free)], "key binary, moved int")
    return assigned.join(F.broadcast(moved), "key", "left").withColumn("cluster", F.coalesce("moved", "cluster")).drop("moved")


def centres(assigned: DataFrame) -> DataFrame:
    """cluster, size and centre, the mean vector of its members."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), vector_to_array(Summarizer.mean(F.col("vector"))).alias("centre"))


def with_distance(assigned: DataFrame) -> DataFrame:
    """``assigned`` with each vector's Euclidean distance from the mean of its cluster."""
    parts = F.unwrap_udt("vector")
    means = centres(assigned).select("cluster", "centre", F.aggregate("centre", F.lit(0.0), lambda s, c: s + c * c).alias("norm"))
    # Only the vector's own places are visited; the centre's other places add the rest of its norm.
    pairs = F.zip_with(parts["indices"], parts["values"], lambda i, v: (v - F.element_at("centre", i + 1)) ** 2 - F.element_at("centre", i + 1) ** 2)
    squared = F.aggregate(pairs, F.col("norm"), lambda s, x: s + x)
    return assigned.join(F.broadcast(means), "cluster").withColumn("distance", F.sqrt(F.greatest(squared, F.lit(0.0)))).drop("centre", "norm")


def cluster_vectors(rows: DataFrame, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """``rows`` (with a sparse ``vector``) split into ``k`` clusters: adds cluster, from 0, and distance.

    Equal vectors share a cluster. With fewer than ``k`` different vectors each has its
    own. ``rows`` is read several times, so pass a written table. An empty one gives no rows.
    """
    parts = F.unwrap_udt("vector")
    keyed = rows.withColumn("key", F.sha2(F.to_json(F.struct(parts["indices"], parts["values"])), 256).cast("binary"))
    different = keyed.select("key").distinct().limit(k + 1).collect()
    if len(different) <= k:
        numbers = rows.sparkSession.createDataFrame([(r["key"], i) for i, r in enumerate(sorted(different))], "key binary, cluster int")
        assigned = keyed.join(F.broadcast(numbers), "key")
    else:
        model = KMeans(k=k, seed=seed, maxIter=ITERATIONS, tol=1e-6, featuresCol="vector", predictionCol="cluster").fit(rows)
        assigned = _fill(model.transform(keyed), k)
    return with_distance(assigned).drop("key")


def describe_clusters(assigned: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per cluster: size, leading terms by mean weight, and the most frequent theme."""
    means = centres(assigned)
    places = means.select("cluster", F.posexplode("centre").alias("place", "weight")).where("weight > 0")
    terms = places.join(F.broadcast(vocab.select((F.col("rank") - 1).alias("place"), "term")), "place")
    best = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    leading = terms.withColumn("nr", F.row_number().over(best)).where(F.col("nr") <= LEADING_TERMS).groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("nr", "term"))).getField("term").alias("terms"))
    themes = assigned.groupBy("cluster", "identified_theme").agg(F.count(F.lit(1)).alias("n")).groupBy("cluster").agg(
        F.max_by("identified_theme", F.struct("n", "identified_theme")).alias("theme"))
    return means.select("cluster", "size").join(leading, "cluster", "left").join(themes, "cluster", "left")
