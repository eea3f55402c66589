"""Rows that two versions of a partitioned table do not share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_COL = "change"


def fingerprints(table: DataFrame, partitions: Sequence[str], name: str) -> DataFrame:
    """One number for each partition, equal for equal rows in any order."""
    columns = [F.col(c) for c in table.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return table.groupBy(*partitions).agg(F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).alias(name))


def changed_rows(before: DataFrame, after: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Rows that only one of the two tables holds, with ``change`` ``removed`` or ``added``.

    Only partitions whose fingerprints differ are compared row by row.  NULL equals
    NULL, and NaN equals NaN.  Each table holds a row at most once.
    """
    spark = before.sparkSession
    marks = fingerprints(before, partitions, "_before").join(fingerprints(after.select(before.columns), partitions, "_after"), list(partitions), "full")
    differing = marks.filter(~F.col("_before").eqNullSafe(F.col("_after"))).select(*partitions).collect()  # one row for each partition
    changed = spark.createDataFrame(differing, before.select(*partitions).schema)
    sides = [
        side.select(before.columns).join(F.broadcast(changed), list(partitions), "left_semi").withColumn("_side", F.lit(sign))
        for side, sign in ((before, -1), (after, 1))
    ]
    compared = sides[0].unionByName(sides[1]).groupBy(*before.columns).agg(F.sum("_side").alias("_side")).filter("_side <> 0")
    return compared.select(*before.columns, F.when(F.col("_side") > 0, "added").otherwise("removed").alias(CHANGE_COL))
