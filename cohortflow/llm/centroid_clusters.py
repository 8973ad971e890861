"""Cluster integer vectors around centroids and keep an exact distance matrix up to date.

Each row carries the dot product of its vector with every centroid. When the
centroids move, a dot product changes only by the components that moved, so a
round adds those few products instead of comparing whole vectors again, and the
nearest centroid follows from |v|^2 - 2 v.c + |c|^2. All numbers are integers,
so the distances are exact and every run gives the same clusters.

The matrix stays with the vectors, in Spark's cache. A lost part of it is
computed again from the table and the moves so far, which are small; after many
rounds a checkpoint cuts that history. Per round the driver sees one row of
component sums for each cluster.

Defined results: vectors of another length, or with null, infinite or undefined
components, take no part; a table with fewer vectors than clusters gives as many
clusters as it has vectors; equal distances go to the smaller cluster; a cluster
without vectors keeps its centroid; an empty table gives an empty result.
Components whose scaled value is 2^27 or more in size are an error, as sums of
their squares would not fit 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.storage import reliable

#: Rounds after which a checkpoint replaces the history of the matrix.
HISTORY = 20
_LIMIT = 1 << 27
_STATE = "struct<dots:array<bigint>,cluster:int,distance:bigint>"


def whole_components(vector: Column, length: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that takes no part."""
    fit = (F.size(vector) == length) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    small = F.forall(whole, lambda x: F.abs(x) < _LIMIT)
    return F.when(F.coalesce(fit, F.lit(False)), F.when(small, whole.cast("array<int>")).otherwise(
        F.raise_error(F.lit("a vector component is too large for exact distances")).cast("array<int>")
    ))


def moved(vectors: np.ndarray, dots: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The matrix ``dots`` of ``vectors`` and centroids after each centroid moved by its row of ``change``."""
    dots = dots.copy()
    for c in np.flatnonzero(change.any(axis=1)).tolist():
        at = np.flatnonzero(change[c])
        dots[:, c] += vectors[:, at] @ change[c, at]
    return dots


def assigned(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """``state`` with its dot products brought up to ``centroids`` and the nearest one chosen again."""
    squares = (centroids * centroids).sum(axis=1)
    k, length = centroids.shape

    @F.arrow_udf(_STATE)
    def update(vectors: pa.Array, dots: pa.Array) -> pa.Array:
        v = vectors.flatten().to_numpy().astype(np.int64).reshape(-1, length)
        now = moved(v, dots.flatten().to_numpy().reshape(-1, k), change)
        distances = (v * v).sum(axis=1)[:, None] - 2 * now + squares
        nearest = distances.argmin(axis=1)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(np.arange(0, now.size + 1, k, dtype=np.int32), now.ravel()),
             pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(v)), nearest])],
            names=["dots", "cluster", "distance"],
        )

    return state.select("__id", "__vector", update("__vector", "__now.dots").alias("__now"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, seed: int = 3,
    id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Per vector: ``id``, ``cluster``, ``distance`` (squared), ``centroid`` and the summed distances.

    ``cluster_inertia`` sums ``distance`` over the cluster, ``inertia`` over all
    vectors. The first centroids are the vectors whose id hashes lowest with ``seed``.
    """
    whole = vectors.select(F.col(id).alias("__id"), whole_components(F.col(vector), length, scale).alias("__vector")).where("__vector is not null")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("__id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "__vector").limit(clusters).collect()
    centroids = np.array([r["__vector"] for r in first], dtype=np.int64).reshape(-1, length)
    k = max(1, len(centroids))
    centroids = centroids if len(first) else np.zeros((1, length), dtype=np.int64)

    nothing = F.struct(F.array_repeat(F.lit(0).cast("long"), k).alias("dots"))
    state = assigned(whole.withColumn("__now", nothing), centroids, centroids).persist()
    held = [state]
    for number in range(1, rounds + 1):
        sums = state.groupBy("__now.cluster").agg(F.count("*"), *(F.sum(F.col("__vector")[i]) for i in range(length))).collect()
        while len(held) > 1:  # the newest matrix is computed now and needs the one before no more
            held.pop(0).unpersist()
        moved_to = centroids.copy()
        for cluster, count, *totals in sums:
            moved_to[cluster] = np.array(totals, dtype=np.int64) // count
        change, centroids = moved_to - centroids, moved_to
        if not change.any():
            break
        state = assigned(state, centroids, change)
        state = reliable(state) if number % HISTORY == 0 else state.persist()
        held.append(state)

    found = reliable(state.select(F.col("__id").alias(id), "__now.cluster", "__now.distance"))
    for matrix in held:
        matrix.unpersist()
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())

    def of_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1).cast(kind)

    return found.select(
        "*", of_cluster([inertia.get(c, 0) for c in range(k)], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.element_at(F.array(*(F.array(*map(F.lit, row)) for row in centroids.tolist())), F.col("cluster") + 1).cast("array<long>").alias("centroid"),
    )
