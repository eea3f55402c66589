"""Whole-row deduplication and its report.

Both run as hash aggregates: Spark collapses equal rows inside each map task
before the shuffle, so a row repeated millions of times sends at most one
copy per task across the network.  NULLs are equal to NULLs and NaN to NaN,
as in any Spark grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns."""
    return df.dropDuplicates()


def duplicate_report(df: DataFrame) -> DataFrame:
    """How often rows repeat: per group size ``copies`` >= 2, the number of such
    groups and the rows deduplication removes from them."""
    sizes = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    return sizes.groupBy(F.col("n").cast("int").alias("copies")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"),
    )
