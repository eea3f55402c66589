"""Grouped counts and means.

Every aggregate here is algebraic (count, sum, avg), so Spark runs a partial
aggregate in each map task and shuffles one row per group per task: the
shuffle is bounded by the number of groups, not the number of trips, and a
hot group costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.rules import Rule
from cabflow.functions.stats import exact_mean


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def grouped_counts(df: DataFrame, keys: Sequence[str], name: str = "qtd") -> DataFrame:
    """Rows per key, ordered by key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).orderBy(*keys)


def mean_and_count(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    mean_name: str,
    value_decimals: int,
    count_name: str | None = "qtd_corridas",
    digits: int = 2,
) -> DataFrame:
    """Per key: ``value``'s mean rounded half up to ``digits``, and the row count.

    The one grouped-mean operator behind both questions and their variants.
    ``value_decimals`` is the precision of the values (2 for money, 0 for
    counts), at which the mean is computed exactly (see
    :mod:`cabflow.functions.stats`).  Ordered by key; pass ``count_name=None``
    to leave out the count.
    """
    aggs: list[Column] = [exact_mean(value, value_decimals, digits).alias(mean_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs).orderBy(*keys)


def rule_outcomes(df: DataFrame, rules: Sequence[Rule], combined: Sequence[tuple[str, Sequence[Rule]]] = ()) -> DataFrame:
    """Failed and passed row counts per rule, in one pass over ``df``.

    ``combined`` adds named conjunctions (for instance all rules together).
    The result has one row per rule: ``rule``, ``failed``, ``passed``.
    """
    checks: list[tuple[str, Column]] = [(r.name, r.passes()) for r in rules]
    for name, group in combined:
        cond = F.lit(True)
        for r in group:
            cond = cond & r.passes()
        checks.append((name, cond))
    total = F.count(F.lit(1)).alias("_total")
    sums = [F.sum(F.when(c, 0).otherwise(1)).alias(f"_f{i}") for i, (_, c) in enumerate(checks)]
    wide = df.agg(total, *sums)
    stack_args = ", ".join(f"'{name}', CAST(coalesce(_f{i}, 0) AS BIGINT)" for i, (name, _) in enumerate(checks))
    long = wide.selectExpr("_total", f"stack({len(checks)}, {stack_args}) AS (rule, failed)")
    return long.select("rule", "failed", (F.col("_total") - F.col("failed")).alias("passed"))


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending global sort on ``keys``, with the other columns as tie-breakers.

    A global sort range-partitions on its sort key.  On a few coarse keys
    (months, hours) a key holding a large share of the rows would land in one
    task; with every column in the key the rows of a hot key are split
    across tasks too.  The order on ``keys`` is the same.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.orderBy(*keys, *rest)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows of ``df``, whichever are read first.

    Over a written table Spark reads only as many files as it takes.
    """
    return df.limit(n)
