"""Cluster embeddings around centroids in exact integer arithmetic.

Each vector keeps its dot product with every centroid.  A new round does not
compute distances anew: it adds to these products what the changed components of
each centroid contribute, and picks the nearest centroid again.  All numbers are
integers, so the clusters do not depend on how the vectors are spread over tasks.

The vectors with their products are written to the shared checkpoint folder after
each round.  Only sums per cluster, one row for each, reach Spark's driver.

Defined results: vectors that are null, of another length, or hold null or
non-finite components are left out.  Components are whole 64ths, rounded down; those
beyond two million are held there, so that every distance fits in 64 bits.  Of
equally near centroids the first counts, and equal vectors share a cluster.  A
table with fewer vectors than centroids has one centroid for each vector.  A row
without id is clustered, and starts a centroid only where ids run out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import discard, saved

DIMENSIONS = 64
CENTROIDS, ROUNDS = 16, 3
#: Units in one: components are kept as whole 64ths.
UNITS = 64
_STATE = "vec_id bigint, units array<int>, products array<bigint>, cluster int, distance bigint"


def whole_units(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """``(vec_id, units)`` of the vectors that can be clustered."""
    vector = F.col(vector_col).cast("array<double>")
    limit = 1 << (60 - (dimensions - 1).bit_length()) // 2
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(vector, lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(x * UNITS))).cast("int"))
    return vectors.filter((F.size(vector) == dimensions) & finite).select(F.col(id_col).cast("bigint").alias("vec_id"), units.alias("units"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of their ids, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "units").limit(count).select("units").collect()
    return np.array([r.units for r in first], np.int64)


def _reassigned(centroids: np.ndarray, change: np.ndarray):
    """Bring each vector's products up to date after ``change`` and find its nearest centroid."""
    changed = [(k, at, change[k, at]) for k in range(len(change)) if len(at := np.flatnonzero(change[k]))]
    squares = (centroids**2).sum(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.int64)
            products = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).copy()
            for k, at, by in changed:
                products[:, k] += units[:, at] @ by
            gaps = squares - 2 * products
            cluster = gaps.argmin(1)
            distance = gaps[np.arange(len(gaps)), cluster] + (units**2).sum(1)
            offsets = pa.array(np.arange(0, products.size + 1, products.shape[1], dtype=np.int32))
            columns = [
                batch.column(0),
                batch.column(1),
                pa.ListArray.from_arrays(offsets, pa.array(products.ravel())),
                pa.array(cluster, pa.int32()),
                pa.array(distance),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "units", "products", "cluster", "distance"])

    return run


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of its vectors, rounded down; one without vectors stays."""
    totals = [F.sum(F.col("units")[i]).alias(f"_{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *sums in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *totals).collect():
        moved[cluster] = [s // n for s in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    seed: int = 1,
    dimensions: int = DIMENSIONS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, units, products, cluster, distance)`` of each vector, and the final centroids.

    ``distance`` is the squared distance to the vector's centroid, in squared units.
    """
    points = whole_units(vectors, id_col, vector_col, dimensions)
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], _STATE), centroids
    state = points.withColumn("products", F.array_repeat(F.lit(0).cast("bigint"), len(centroids)))
    change = centroids
    for left in range(rounds, -1, -1):
        before = state
        state = saved(before.select("vec_id", "units", "products").mapInArrow(_reassigned(centroids, change), _STATE))
        discard(before)
        moved = moved_centroids(state, centroids) if left else centroids
        change, centroids = moved - centroids, moved
        if not change.any():
            break
    return state, centroids


def with_cluster_figures(clustered: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector with the summed distances of its cluster and of all, and a digest of its centroid."""
    spark = clustered.sparkSession
    sums = {r.cluster: r.total for r in clustered.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: int(total) if total < 1 << 63 else None
    rows = [
        (k, fits(total), fits(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
        for k, total in sums.items()
    ]
    figures = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return clustered.select("vec_id", "cluster", "distance").join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
