"""Near-duplicate embeddings: every pair with a cosine of at least 0.95, by a subspace pigeonhole join.

For unit vectors a cosine of ``c`` is a squared distance of ``2 - 2c``.  The vectors
are rotated at random and cut into blocks of a few dimensions.  If two vectors are
that close, then in at least one block their squared distance is within the
block's share of the total, in proportion to its dimensions.  So each block is a
range join in few dimensions: vectors are dealt into slabs of the block's first
coordinate, with copies where a neighbouring slab is within reach.  The candidates
of all blocks are verified exactly, in double precision, where they meet.

A pair counts once: in its first block within budget, in the slab of the vector
with the smaller id.  No pairs are written, only each vector's number of links and
the component it has in its group.  Equal vectors are joined as one.

Vectors that are null, zero, or hold null or non-finite components link with
nothing; nor do vectors without an id, or of different length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import connected_components, find_root, saved, sorted_groups, tiled

MIN_COSINE = 0.95
BLOCK_DIMENSIONS = 8
#: Vectors compared in one task; larger slabs are dealt in tiles.
TILE_VECTORS = 40_000
#: Rows compared at once inside a task, and candidates verified at once.
ROWS, CANDIDATES = 512, 50_000


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(3).normal(size=(dimensions, dimensions)))[0]


def block_starts(dimensions: int) -> np.ndarray:
    return np.arange(0, dimensions, BLOCK_DIMENSIONS)


def _unit(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # keeps squares in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotated_column(vectors: pa.ChunkedArray, dimensions: int, column: int) -> np.ndarray:
    return _unit(vectors, dimensions) @ rotation(dimensions)[:, column]


def _slabs(budget: float):
    """A row for each block and slab that a vector reaches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for dimensions in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == dimensions))
                rotated = _unit(rows.column("vector"), int(dimensions)) @ rotation(int(dimensions))
                for block, start in enumerate(block_starts(int(dimensions))):
                    share = min(BLOCK_DIMENSIONS, int(dimensions) - start) / dimensions
                    reach = np.sqrt(budget * share) * (1 + 1e-9) + 1e-9
                    lead, width = rotated[:, start], 2.5 * reach
                    home = np.floor(lead / width).astype(np.int32)
                    for slab in (home, np.floor((lead - reach) / width).astype(np.int32), np.floor((lead + reach) / width).astype(np.int32)):
                        there = np.flatnonzero((slab != home) | (slab is home))
                        if len(there):
                            found = rows.take(pa.array(there))
                            keys = [pa.array(np.full(len(there), k, np.int32)) for k in (dimensions, block)]
                            yield pa.RecordBatch.from_arrays(
                                [*keys, pa.array(slab[there]), pa.array(np.full(len(there), slab is home)), found.column("rep"), found.column("copies"), found.column("vector")],
                                ["size", "block", "slab", "home", "rep", "copies", "vector"],
                            )

    return run


def _compare(min_cosine: float):
    """Links of each group: for every vector, how many others it links with here and a linked representative."""

    def group_links(dimensions: int, block: int, split: bool, group: pa.Table) -> pa.RecordBatch | None:
        # In the order of the block's second coordinate, whatever is in reach of a row lies just behind it.
        second = rotated_column(group["vector"], dimensions, min(block_starts(dimensions)[block] + 1, dimensions - 1))
        group, second = group.take(pa.array(np.argsort(second, kind="stable"))), np.sort(second)
        ids, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
        home, tile = group["home"].to_numpy(zero_copy_only=False), group["tile"].to_numpy()
        unit = _unit(group["vector"], dimensions)
        rotated, starts = unit @ rotation(dimensions), block_starts(dimensions)
        budgets = (2 - 2 * min_cosine) * np.diff(np.append(starts, dimensions)) / dimensions
        part = rotated[:, starts[block] : starts[block] + BLOCK_DIMENSIONS].astype(np.float32)
        # Squared distance within budget: a.b - a.a / 2 - b.b / 2 >= -budget / 2, as one product.
        half, one = (part * part).sum(1, keepdims=True) / 2, np.ones((len(ids), 1), np.float32)
        left, right = np.hstack((part, half, one)), np.hstack((part, -one, -half)).T
        reach = np.sqrt(budgets[block]) + 1e-6 if starts[block] + 1 < min(starts[block] + BLOCK_DIMENSIONS, dimensions) else 3.0
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        top = parent.copy()
        for lo in range(0, len(ids), ROWS):
            to = np.searchsorted(second, second[min(lo + ROWS, len(ids)) - 1] + reach, "right")
            flat = np.flatnonzero(left[lo : lo + ROWS] @ right[:, lo:to] >= np.float32(-budgets[block] / 2 - 1e-5))
            for at in range(0, len(flat), CANDIDATES):
                a, b = np.divmod(flat[at : at + CANDIDATES], to - lo)
                a, b = a[a < b] + lo, b[a < b] + lo
                # The vector with the smaller id must be at home in this slab.
                own = np.where(ids[a] < ids[b], home[a], home[b])
                if split:
                    own &= tile[a] != tile[b]
                a, b = a[own], b[own]
                linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
                a, b = a[linked], b[linked]
                if not len(a):
                    continue
                within = np.add.reduceat((rotated[a] - rotated[b]) ** 2, starts, axis=1) <= budgets * (1 + 1e-9)
                first = within.argmax(1) == block
                a, b = a[first], b[first]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                apart = top[a] != top[b]
                if apart.any():
                    for i, j in np.unique(np.stack((top[a[apart]], top[b[apart]]), 1), axis=0):
                        i, j = find_root(parent, i), find_root(parent, j)
                        parent[max(i, j)] = min(i, j)
                    top = np.array([find_root(parent, i) for i in range(len(ids))])
        found = np.flatnonzero(links)
        if not len(found):
            return None
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[top[found]])], ["rep", "links", "with"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (dimensions, block, _, tile_a, tile_b), group in sorted_groups(batches, 5):
            found = group_links(dimensions, block, tile_a != tile_b, group)
            if found is not None:
                yield found

    return run


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
    classes = saved(
        rows.filter(usable).groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    )
    slabs = classes.select(F.size("vector").alias("size"), "rep", "copies", "vector").mapInArrow(
        _slabs(2 - 2 * min_cosine),
        f"size int, block int, slab int, home boolean, rep bigint, copies bigint, vector {classes.schema['vector'].dataType.simpleString()}",
    )
    keys = ["size", "block", "slab", "tile_a", "tile_b"]
    groups = tiled(slabs, keys[:3], "rep", TILE_VECTORS).select(*keys, "tile", "home", "rep", "copies", "vector")
    found = saved(
        groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(min_cosine), "rep bigint, links bigint, with bigint")
    )
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("with").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = classes.join(links, "rep", "left").join(components.withColumnRenamed("id", "rep"), "rep", "left")
    known = known.filter("copies > 1 or links is not null").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id")
    )
    linked = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).join(known.withColumn("usable", F.lit(True)), ["usable", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
