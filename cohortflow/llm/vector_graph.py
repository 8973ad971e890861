"""Find nearest vectors by cosine in pruned graphs, one for each shard.

Vectors are dealt at random into shards that a task can hold. In each shard a
directed graph grows batch by batch: a greedy search from a central vector
proposes neighbours for each new vector, and pruning keeps an edge only if no
kept neighbour is clearly closer to its end, so the few edges of a vector point
in different directions. A query walks every shard's graph with a beam of the
best vectors seen so far; the best of all shards are ranked by exact cosine.

Equal vectors are indexed once, with the smallest ids that hold them: as many as
an answer can take, so none that belongs in it is lost, and a vector shared by
any number of rows stays small.

Defined results: vectors that are null, empty or zero, or have null, infinite or
undefined components, take no part; only vectors of equal length are compared;
equal scores are ranked by id; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.sources.storage import reliable

#: Edges of a vector.
DEGREE = 32
#: Vectors that a search keeps while it proposes neighbours.
BEAM = 64
#: How much closer (as a factor of squared distance) a kept neighbour must be to an end to make the edge to it needless.
SLACK = 1.3
#: Nodes whose edges one step of a search follows.
STEP = 4
#: Most vectors of a shard.
SHARD_ROWS = 250_000
_QUERIES = 512


def _gap(vectors: np.ndarray, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distance of each point to its row of ``nodes``, infinite where a node is -1."""
    apart = vectors[nodes] - points[:, None, :]
    return np.where(nodes < 0, np.float32(np.inf), np.einsum("ijk,ijk->ij", apart, apart))


def search(vectors: np.ndarray, edges: np.ndarray, start: int, points: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per point: the nearest nodes met, their distances, and all nodes whose edges were followed (-1: none)."""
    n = len(points)
    best = np.full((n, beam), -1, dtype=np.int32)
    best[:, 0] = start
    gaps, done, visited, rows = _gap(vectors, best, points), np.zeros((n, beam), dtype=bool), [], np.arange(n)
    while len(rows):
        open_gaps = np.where(done[rows], np.inf, gaps[rows])
        pick = np.argsort(open_gaps, axis=1)[:, :STEP]
        usable = np.isfinite(np.take_along_axis(open_gaps, pick, 1))
        going = usable[:, 0]
        rows, pick, usable = rows[going], pick[going], usable[going]
        if not len(rows):
            break
        nodes = np.where(usable, np.take_along_axis(best[rows], pick, 1), -1)
        done[rows[:, None], pick] = True
        step = np.full((n, STEP), -1, dtype=np.int32)
        step[rows] = nodes
        visited.append(step)
        new = np.where(nodes[:, :, None] < 0, -1, edges[nodes]).reshape(len(rows), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[(new[:, :, None] == best[rows][:, None, :]).any(axis=2)] = -1
        every = np.concatenate([best[rows], new], axis=1)
        far = np.concatenate([gaps[rows], _gap(vectors, new, points[rows])], axis=1)
        seen = np.concatenate([done[rows], np.zeros(new.shape, dtype=bool)], axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        best[rows], gaps[rows], done[rows] = (np.take_along_axis(x, order, 1) for x in (every, far, seen))
    return best, gaps, np.concatenate(visited, axis=1)


def pruned(vectors: np.ndarray, own: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` of the candidate ``nodes`` of each vector of ``own``: near ones that no other kept one stands for."""
    gaps = _gap(vectors, nodes, vectors[own])
    gaps[nodes == own[:, None]] = np.inf
    order = np.argsort(gaps, axis=1, kind="stable")
    nodes, gaps = np.take_along_axis(nodes, order, 1), np.take_along_axis(gaps, order, 1)
    near = vectors[nodes] - vectors[own][:, None, :]  # from the vector's own place, near copies stay apart in 32 bits
    squares = np.einsum("ijk,ijk->ij", near, near)
    between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(near, near.transpose(0, 2, 1))
    alive, rows = np.isfinite(gaps), np.arange(len(own))
    kept = np.full((len(own), DEGREE), -1, dtype=np.int32)
    for i in range(DEGREE):
        pick = alive.argmax(axis=1)
        some = alive[rows, pick]
        if not some.any():
            break
        kept[some, i] = nodes[rows, pick][some]
        alive &= (SLACK * between[rows, pick] > gaps) | ~some[:, None]
        alive[rows, pick] = False
    return kept


def build(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """Edges of the graph over unit ``vectors``, -1 where a vector has fewer. The search starts at :func:`centre`."""
    n = len(vectors)
    edges = np.full((n, DEGREE), -1, dtype=np.int32)
    start = centre(vectors)
    order = np.random.default_rng(seed).permutation(n).astype(np.int32)
    order = np.concatenate([[start], order[order != start]]).astype(np.int32)
    at = 1
    while at < n:
        batch = order[at : at + min(at, _QUERIES)]
        at += len(batch)
        best, _, visited = search(vectors, edges, start, vectors[batch])
        visited.sort(axis=1)
        visited[:, 1:][visited[:, 1:] == visited[:, :-1]] = -1
        edges[batch] = pruned(vectors, batch, visited)
        source, target = np.repeat(batch, DEGREE), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        link_back(vectors, edges, source, target)
    return np.concatenate([edges, adopted(edges, start)], axis=1)


def adopted(edges: np.ndarray, start: int) -> np.ndarray:
    """Two more edges for each vector, so that those which pruning left without an edge to them are found again.

    The nearest neighbour of such a vector leads to it. Where several share that
    neighbour, it leads to the first and each of them to the next.
    """
    lost = np.bincount(edges[edges >= 0], minlength=len(edges)) == 0
    lost[start] = False
    lost = np.flatnonzero(lost)
    parent = edges[lost, 0]
    order = np.argsort(parent, kind="stable")
    lost, parent = lost[order], parent[order]
    first = np.append(True, parent[1:] != parent[:-1])[: len(lost)]
    more = np.full((len(edges), 2), -1, dtype=np.int32)
    more[parent[first], 0] = lost[first]
    next_to = np.flatnonzero(~first)
    more[lost[next_to - 1], 1] = lost[next_to]
    return more


def link_back(vectors: np.ndarray, edges: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
    """Give each ``target`` an edge to its ``source``, pruning where a vector then has too many."""
    by_target = np.argsort(target, kind="stable")
    source, target = source[by_target], target[by_target]
    while len(target):
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        now = place < DEGREE  # what a vector cannot weigh at once waits for the next pass
        more = np.full((len(ends), DEGREE), -1, dtype=np.int32)
        more[np.repeat(np.arange(len(ends)), count)[now], place[now]] = source[now]
        nodes = np.concatenate([edges[ends], more], axis=1)
        nodes = np.take_along_axis(nodes, np.argsort(nodes < 0, axis=1, kind="stable"), 1)
        full = nodes[:, DEGREE] >= 0
        edges[ends[~full]] = nodes[~full, :DEGREE]
        if full.any():
            edges[ends[full]] = pruned(vectors, ends[full].astype(np.int32), nodes[full])
        source, target = source[~now], target[~now]


def centre(vectors: np.ndarray) -> int:
    """The vector nearest to the mean, where searches start."""
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` scaled to length one, as 32-bit numbers."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest  # keeps the squares of very large and very small components in range
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared by cosine."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, ids: int, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The graph of each shard, a row per distinct vector: ``shard``, ``length``, ``slot``, ``vector``, its smallest ``ids`` and ``edges`` to other slots.

    ``ids`` is how many ids a vector keeps; it must exceed the number of
    neighbours that a search asks for. Write the result to a table to keep it.
    """
    own = Window.partitionBy("vector").orderBy(F.asc_nulls_last("id"))
    distinct = reliable(
        vectors.select(F.col(id).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("vector"))
        .where(usable(F.col("vector"))).withColumn("n", F.row_number().over(own)).where(F.col("n") <= ids)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    n = distinct.count()
    shards = max(1, math.ceil(n / SHARD_ROWS), math.isqrt(n) // 32)
    schema = "shard int, length int, slot int, vector array<double>, ids array<long>, edges array<int>"

    def connect(table: pa.Table) -> pa.Table:
        table = table.sort_by("order").combine_chunks()
        values = table.column("vector").combine_chunks()
        own = unit(values.flatten().to_numpy().reshape(len(values), -1))
        edges = build(own)
        ends = np.arange(0, edges.size + 1, edges.shape[1], dtype=np.int32)
        return pa.table({
            "shard": table.column("shard"), "length": table.column("length"), "slot": pa.array(np.arange(len(own), dtype=np.int32)),
            "vector": values, "ids": table.column("ids").cast(pa.list_(pa.int64())), "edges": pa.ListArray.from_arrays(ends, edges.ravel()),
        })

    return (
        distinct.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("length"),
                        F.xxhash64(F.lit(1), "vector").alias("order"), "vector", "ids")
        .groupBy("shard", "length").applyInArrow(connect, schema)
    )


class _Shard:
    """The index rows of one shard, gathered from successive batches, and the answers to its queries."""

    def __init__(self) -> None:
        self.parts: list[pa.RecordBatch] = []

    def _gather(self) -> None:
        table = pa.Table.from_batches(self.parts)
        self.ids = table.column("ids").to_pylist()
        self.vectors, edges = (table.column(c).combine_chunks().flatten().to_numpy().reshape(len(table), -1) for c in ("vector", "edges"))
        self.own, self.edges, self.parts = unit(self.vectors), edges, []
        self.norms, self.start = np.sqrt((self.vectors * self.vectors).sum(axis=1)), centre(self.own)

    def answers(self, queries: pa.RecordBatch, nearest: int, beam: int) -> Iterator[tuple[int, int, float]]:
        """Query id, neighbour id and cosine of at least the ``nearest`` rows found for each query."""
        if self.parts:
            self._gather()
        points = queries.column("vector").flatten().to_numpy().reshape(queries.num_rows, -1)
        best, _, _ = search(self.own, self.edges, self.start, unit(points), beam)
        for query, point, nodes in zip(queries.column("query").to_pylist(), points, best[:, : 2 * nearest + 2]):
            nodes = nodes[nodes >= 0]
            cosines = (self.vectors[nodes] * point).sum(axis=1) / (self.norms[nodes] * np.sqrt((point * point).sum()))
            found = sorted((-score, id) for score, node in zip(cosines.tolist(), nodes.tolist()) for id in self.ids[node] if id != query)
            yield from ((query, id, -score) for score, id in found[:nearest])


def nearest_vectors(index: DataFrame, queries: DataFrame, nearest: int = 5, beam: int = 128, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``nearest`` rows by cosine for each row of ``queries`` but itself: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each task reads the graph of a shard once and answers the queries that
    follow it, so neither side is ever held whole.
    """
    shards = index.select("shard", "length").distinct()
    asked = (
        queries.select(F.col(id).cast("long").alias("query"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("vector"))
        .where(F.col("query").isNotNull() & usable(F.col("vector"))).withColumn("length", F.size("vector")).join(shards, "length")
    )
    both = index.withColumn("query", F.lit(None).cast("long")).unionByName(asked, allowMissingColumns=True)
    both = both.repartition("shard", "length").sortWithinPartitions("shard", "length", F.asc_nulls_last("slot"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, shard = None, _Shard()
        for batch in batches:
            places = np.column_stack([batch.column(c).to_numpy() for c in ("shard", "length")])
            asks = batch.column("slot").is_null().to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((places[1:] != places[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1
            cuts = [0, *changes.tolist(), len(asks)]
            for low, high in zip(cuts, cuts[1:]):
                if high > low and tuple(places[low]) != key:
                    key, shard = tuple(places[low]), _Shard()
                if high > low and not asks[low]:
                    shard.parts.append(batch.slice(low, high - low))
                for at in range(low, high if asks[low:high].any() else low, _QUERIES):
                    found = list(shard.answers(batch.slice(at, min(_QUERIES, high - at)), nearest, beam))
                    if found:
                        yield pa.record_batch([pa.array(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        both.mapInArrow(answer, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
    )
