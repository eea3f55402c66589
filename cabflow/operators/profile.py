"""What the columns of a table hold, group by group: gaps, different values, ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType


def column_profile(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row for each group of ``keys`` and column.

    Returns ``(*keys, column_name, row_count, null_count, distinct_count, min_number,
    max_number, min_time, max_time)``, all exact.  NaN is a value above all numbers.

    All columns are profiled in one pass: every task counts its own values, so a
    value that fills half a column crosses the shuffle once for each task.
    """

    def entry(name: str):
        kind, value = rows.schema[name].dataType, F.col(name)
        number, time = isinstance(kind, NumericType), isinstance(kind, TimestampNTZType)
        return F.struct(
            F.lit(name).alias("column_name"),
            (value if number else F.lit(None)).cast("double").alias("number"),
            (value if time else F.lit(None)).cast("timestamp_ntz").alias("time"),
            # Whole numbers beyond the doubles' precision stay apart as text.
            (F.lit(None) if time or kind.typeName() in ("double", "float") else value).cast("string").alias("text"),
        )

    values = ["number", "time", "text"]
    counted = rows.select(*keys, F.inline(F.array(*map(entry, columns)))).groupBy(*keys, "column_name", *values).agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("number").isNull() & F.col("time").isNull() & F.col("text").isNull()
    return counted.groupBy(*keys, "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("null_count"),
        F.count_if(~missing).alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )
