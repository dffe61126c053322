"""Approximate nearest neighbours by inner product.

The vectors are dealt over shards. Each shard builds a hierarchical navigable
small-world graph in flat neighbour arrays, answers every query, and the shards'
answers are merged. Vectors with equal components are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT_SCHEMA = "query_id long, vec_id long, score double"
LINKS = 16  # neighbours a node keeps on the upper levels; twice as many on the lowest
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
NODES_PER_WIDTH = 60  # larger graphs are searched wider: one place for every so many nodes
SHARD_ROWS = 20_000  # bounds a task's memory and the width; larger inputs get more shards
MIN_SHARDS = 12
QUERY_BATCH = 512


class Graph:
    """A navigable small-world graph over the rows of ``vectors``.

    ``neighbours[level]`` is one flat integer array with a fixed number of places
    per node, -1 where a place is free. Nodes enter in batches that double in
    size, and searches advance many queries at once.
    """

    def __init__(self, vectors: np.ndarray, links: int = LINKS, width: int = BUILD_WIDTH, seed: int = 42):
        self.vectors = vectors
        n = len(vectors)
        draw = np.random.default_rng(seed)
        self.levels = np.minimum((-np.log(1 - draw.random(n)) / np.log(links)).astype(int), 8)
        self.levels[:1] = self.levels.max(initial=0)  # the first node is the entry and stands on every level
        self.neighbours = [np.full((n, links * (1 if level else 2)), -1, np.int32) for level in range(self.levels.max(initial=0) + 1)]
        done = 1
        while done < n:
            upto = min(n, 2 * done, done + 1024)
            self._insert(np.arange(done, upto), width)
            done = upto

    def _insert(self, nodes: np.ndarray, width: int) -> None:
        entry = np.zeros(len(nodes), np.int64)
        for level in range(len(self.neighbours) - 1, -1, -1):
            here = self.levels[nodes] >= level
            found, score = self._beam(self.vectors[nodes], entry, level, width if here.any() else 1)
            entry = found[:, 0]
            # Nodes of one batch don't see each other in the graph, so they are compared directly.
            fresh = nodes[here]
            if not len(fresh):
                continue
            among = self.vectors[fresh] @ self.vectors[fresh].T
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, axis=1, kind="stable")[:, :LINKS]
            near_score = np.take_along_axis(among, near, axis=1)
            near = np.where(np.isfinite(near_score), fresh[near], -1)
            options = np.concatenate([found[here], near], axis=1)
            scores = np.concatenate([score[here], near_score], axis=1)
            chosen = self._diverse(fresh, options, scores, LINKS)
            self.neighbours[level][fresh, :chosen.shape[1]] = chosen
            self._link_back(fresh, chosen, level)

    def _diverse(self, nodes: np.ndarray, options: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` options per node, preferring those nearer to it than to one already chosen."""
        order = np.argsort(-scores, axis=1, kind="stable")
        options, scores = np.take_along_axis(options, order, 1), np.take_along_axis(scores, order, 1)
        vectors = self.vectors[options]
        between = vectors @ vectors.transpose(0, 2, 1)
        shadowed = np.zeros(options.shape, bool)
        taken = np.zeros(len(nodes), int)
        picked = np.zeros(options.shape, bool)
        for i in range(options.shape[1]):
            pick = ~shadowed[:, i] & (options[:, i] >= 0) & (taken < most)
            picked[:, i] = pick
            taken += pick
            shadowed |= pick[:, None] & (between[:, i] > scores)
        # Chosen ones first, then the nearest of the others, to fill the places.
        rank = np.argsort(np.where(picked, 0, np.where(options >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(options, rank, 1)

    def _link_back(self, nodes: np.ndarray, chosen: np.ndarray, level: int) -> None:
        """Add the reverse of new links; a full node keeps a diverse choice of all its links."""
        table = self.neighbours[level]
        places = table.shape[1]
        target, source = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        unique, start, count = np.unique(target, return_index=True, return_counts=True)
        extra = np.full((len(unique), min(count.max(initial=0), 4 * places)), -1, np.int64)
        place = np.arange(len(target)) - np.repeat(start, count)
        fits = place < extra.shape[1]
        extra[np.repeat(np.arange(len(unique)), count)[fits], place[fits]] = source[fits]
        for at in range(0, len(unique), 256):
            part, new = unique[at:at + 256], extra[at:at + 256]
            options = np.concatenate([table[part], new], axis=1)
            scores = np.einsum("ij,ikj->ik", self.vectors[part], self.vectors[options])
            order = np.argsort(options, axis=1, kind="stable")  # a link both ways counts once
            ranked = np.take_along_axis(options, order, 1)
            ranked[:, 1:][ranked[:, 1:] == ranked[:, :-1]] = -1
            np.put_along_axis(options, order, ranked, 1)
            scores[options < 0] = -np.inf
            kept = self._diverse(part, options, scores, places)
            table[part] = kept

    def _beam(self, queries: np.ndarray, entry: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes found for each query, best first; -1 where there are fewer."""
        n, table = len(queries), self.neighbours[level]
        found = np.full((n, width), -1, np.int64)
        score = np.full((n, width), -np.inf, np.float32)
        opened = np.ones((n, width), bool)
        found[:, 0], score[:, 0], opened[:, 0] = entry, np.einsum("ij,ij->i", queries, self.vectors[entry]), False
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[np.arange(n), entry] = True
        active = np.arange(n)
        while len(active):
            at = opened[active].argmin(axis=1)  # the best node not yet opened
            alive = ~opened[active, at]
            active, at = active[alive], at[alive]
            if not len(active):
                break
            opened[active, at] = True
            near = table[found[active, at]].astype(np.int64)
            near[seen[active[:, None], near]] = -1
            rows, columns = np.nonzero(near >= 0)
            seen[active[rows], near[rows, columns]] = True
            fresh = np.full(near.shape, -np.inf, np.float32)
            fresh[rows, columns] = np.einsum("ij,ij->i", queries[active[rows]], self.vectors[near[rows, columns]])
            all_score = np.concatenate([score[active], fresh], axis=1)
            order = np.argsort(-all_score, axis=1, kind="stable")[:, :width]
            score[active] = np.take_along_axis(all_score, order, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], near], axis=1), order, 1)
            new = np.concatenate([opened[active], near < 0], axis=1)
            opened[active] = np.take_along_axis(new, order, 1)
        return found, score

    def search(self, queries: np.ndarray, width: int | None = None) -> np.ndarray:
        """Nodes found for each query, -1 where there are fewer than ``width``."""
        width = width or max(SEARCH_WIDTH, len(self.vectors) // NODES_PER_WIDTH)
        entry = np.zeros(len(queries), np.int64)
        for level in range(len(self.neighbours) - 1, 0, -1):
            entry = self._beam(queries, entry, level, 1)[0][:, 0]
        return self._beam(queries, entry, 0, width)[0]


def _compare_all(vectors: np.ndarray, queries: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each query the vectors that may be among its ``k`` nearest, ties included."""
    for scores in queries @ vectors.T:
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        yield np.flatnonzero(scores >= least - 1e-12 * abs(least))


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, exact: bool) -> Iterator[pa.RecordBatch]:
    """Sorted rows of shards: each shard's vectors, then the queries."""
    shard, ids, vectors, graph = None, [], [], None

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def build() -> tuple[Graph | None, np.ndarray, np.ndarray, np.ndarray]:
        all_ids, rows = np.concatenate(ids), np.concatenate(vectors)
        distinct, node = np.unique(rows, axis=0, return_inverse=True)
        order = np.lexsort((all_ids, node.ravel()))
        starts = np.searchsorted(node.ravel()[order], np.arange(len(distinct) + 1))
        mixed = np.random.default_rng(42).permutation(len(distinct))  # sorted input would make a poor graph
        return None if exact else Graph(distinct[mixed].astype(np.float32)), distinct[mixed], all_ids[order], np.stack([starts[:-1], starts[1:]], 1)[mixed]

    def answer(query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        net, rows, members, spans = graph
        out = []
        for at in range(0, len(queries), QUERY_BATCH):
            part = queries[at:at + QUERY_BATCH]
            for query_id, query, nodes in zip(
                    query_ids[at:at + QUERY_BATCH], part, _compare_all(rows, part, k + 1) if exact else net.search(part.astype(np.float32))):
                nodes = nodes[nodes >= 0]
                scores = rows[nodes] @ query
                best = np.argsort(-scores, kind="stable")[:None if exact else k + 1]
                pairs = [(-s, int(i)) for s, node in zip(scores[best], nodes[best]) for i in members[slice(*spans[node])] if i != query_id]
                out += [(int(query_id), i, -s) for s, i in sorted(pairs)[:k]]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                                          ["query_id", "vec_id", "score"])

    for batch in batches:
        shards, kinds = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (kinds[1:] != kinds[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(shards)]):
            if shards[start] != shard:
                shard, ids, vectors, graph = shards[start], [], [], None
            part = batch.slice(start, end - start)
            part_ids, rows = part.column("vec_id").to_numpy(), matrix(part.column("vector"))
            if not kinds[start]:
                ids.append(part_ids)
                vectors.append(rows)
            elif ids:
                graph = graph or build()
                yield answer(part_ids, rows)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS,
                       exact: bool = False) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id. A query doesn't find its own id.
    Rows without an id, and vectors that are null, empty, zero or hold a null or
    non-finite component, take no part; nor do those whose length is not the
    commonest. Repeated rows of one id count once. Other columns are ignored.

    With ``exact`` every query is compared with every vector instead of walking the
    graphs: slower, and nothing is missed.
    """
    def valid(df: DataFrame) -> DataFrame:
        vector = F.col("vector")
        bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & vector.isNotNull()).where(~bad & F.exists(vector, lambda x: x != 0)).dropDuplicates(["vec_id", "vector"])

    every = valid(vectors)
    sizes = every.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size, count = (sizes[0]["size"], sizes[0]["count"]) if sizes else (0, 0)
    shards = max(MIN_SHARDS, -(-count // shard_rows))
    # Of equal vectors, those with the k + 1 smallest ids come before all others in any answer.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    kept = every.where(F.size("vector") == size).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    stored = kept.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector")
    asked = valid(queries).where(F.size("vector") == size).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "vec_id", "vector")
    dealt = stored.union(asked).repartitionByRange(shards, "shard").sortWithinPartitions("shard", "is_query", "vec_id")
    found = dealt.mapInArrow(lambda batches: _search_shards(batches, k, exact), RESULT_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
