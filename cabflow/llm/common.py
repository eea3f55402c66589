"""Helpers shared by the corpus operators: saved tables, samples, groups and components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.sinks.tables import checkpoint_root

#: Text handled at once inside a task; a longer text is handled alone.
CHUNK_CHARS = 1 << 20


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs no work done before this point.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    vars(written)["saved_in"] = path
    return written


def discard(df: DataFrame) -> None:
    """Remove the folder that :func:`saved` wrote for ``df``, once nothing reads it any more.

    Frames that did not come from :func:`saved` have no such folder and are left alone.
    """
    path = vars(df).get("saved_in")
    if path:
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def bounded_sample(rows: DataFrame, limit: int, *keys: str, prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """At most ``limit`` rows, those with the smallest hash of ``keys``.

    A share of the hash range is cut first, so that only about ``limit`` rows
    are ever sorted, however large the table is.  ``prepare`` changes the rows
    of that share before they are gathered, for instance from texts to features.
    """
    total = rows.count()
    share = min(1.0, (1.2 * limit + 50) / max(total, 1))
    order = F.xxhash64(*keys)
    near = rows if share == 1.0 else rows.filter(F.pmod(order, F.lit(1 << 30)) < int(share * (1 << 30)))
    near = prepare(near) if prepare else near
    return near.orderBy(F.pmod(order, F.lit(1 << 30)), *keys).limit(limit)


def crc_slot(column: str, modulus: int) -> Column:
    """``crc32`` of the column's decimal text, modulo ``modulus``; null for null."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(modulus))


def text_chunks(texts: Sequence[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of at most about ``limit`` characters together, with the first one's position; null is empty."""
    start, size, part = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if part and size + len(text) > limit:
            yield start, part
            start, size, part = i, 0, []
        part.append(text)
        size += len(text)
    if part:
        yield start, part


def map_texts(
    df: DataFrame, column: str, keep: Sequence[str | Column], schema: str, score: Callable[[list[str | None]], dict]
) -> DataFrame:
    """Run ``score`` over batches of whole texts; its columns follow the ``keep`` columns.

    ``schema`` describes all output columns.  Only the kept columns and the
    text reach Python; the text does not return.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema.fields
    names = [field.name for field in fields]
    types = {f.name: pa.int32() for f in fields if f.dataType.simpleString() == "int"}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start in range(0, max(batch.num_rows, 1), 1000):
                rows = batch.slice(start, 1000)
                if rows.num_rows:
                    found = score(texts.slice(start, 1000).to_pylist())
                    kept = [rows.column(i) for i in range(batch.num_columns - 1)]
                    yield pa.RecordBatch.from_arrays([*kept, *(pa.array(found[n], types.get(n)) for n in names[len(kept) :])], names)

    return df.select(*keep, F.col(column).cast("string").alias("_text")).mapInArrow(run, schema)


def with_texts(df: DataFrame, column: str, change: Callable[[list[str | None]], list[str | None]]) -> DataFrame:
    """All columns of ``df`` with its texts replaced."""
    at = df.columns.index(column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                columns = rows.columns
                columns[at] = pa.array(change(rows.column(at).to_pylist()), rows.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=rows.schema)

    return df.mapInArrow(run, df.schema)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Rows of each distinct value of the first ``keys`` columns, from batches sorted by them.

    A group is held whole; callers bound its size with :func:`tiled`.
    """
    held: list[pa.RecordBatch] = []
    current: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        bounds = [0, *np.flatnonzero(change), batch.num_rows]
        for lo, hi in zip(bounds, bounds[1:], strict=False):
            if hi == lo:
                continue
            key = tuple(c[lo].item() for c in columns)
            if held and key != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield current, pa.Table.from_batches(held)


def tiled(members: DataFrame, keys: Sequence[str], member: str, size: int) -> DataFrame:
    """Split groups of more than about ``size`` members into pairs of tiles.

    Adds ``tile_a <= tile_b`` and ``tile`` (the member's own).  Any two members
    of a group meet in exactly one pair of tiles, or in one tile's own pair, so
    no task has to hold a large group, and no pair of members is lost.
    """
    tiles = members.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("_tiles"))
    own = F.pmod(F.xxhash64(member), F.col("_tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_other")
    spread = members.join(tiles, list(keys)).withColumn("tile", own).select("*", other)
    return (
        spread.withColumn("tile_a", F.least("tile", "_other"))
        .withColumn("tile_b", F.greatest("tile", "_other"))
        .drop("_tiles", "_other")
    )


def find_root(parent: list[int] | np.ndarray, i: int) -> int:
    """Root of ``i`` in a union-find forest, halving the path on the way."""
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every endpoint of ``edges(a, b)``: the smallest reachable id.

    Alternates two steps until nothing changes: hang every larger neighbour
    of a node on its smallest neighbour, then every smaller one.  Each step is
    a minimum per node and a join, so links stay distributed and a node with
    very many links is aggregated before the shuffle.
    """

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
