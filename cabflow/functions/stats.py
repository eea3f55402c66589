"""Aggregate expressions of the answer tables.

Means are rounded half up (away from zero) to two decimals *exactly*: the
values are summed as decimals (amounts) or integers (counts), and only their
quotient is rounded.  A floating-point ``round(avg(x), 2)``
depends on the order in which partial sums are merged, which changes with
the partitioning, so a mean close to a tie could round differently from one
run to the next; exact sums do not.  Where a value is NaN,
infinite or beyond twenty digits, the mean is what ``avg`` gives.  Every part is an algebraic
aggregate, so Spark still aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean_sql(col: str, value_decimals: int, digits: int = 2) -> str:
    """Spark SQL expression: the mean of ``col`` rounded half up to ``digits`` decimals.

    ``value_decimals`` is 0 for counts, which are summed as integers.  Amounts
    (2 for money) are summed with eight decimals, so finer ones keep their part.
    """
    if value_decimals:
        exact = f"TRY_CAST({col} AS DECIMAL(28, 8))"
        return (
            f"CASE WHEN count({exact}) < count({col}) THEN round(avg({col}), {digits}) "
            f"ELSE CAST(round(sum({exact}) / count({col}), {digits}) AS DOUBLE) END"
        )
    up = 10**digits
    total, n = f"sum(CAST({col} AS BIGINT))", f"count({col})"
    quotient = f"((2 * abs({total}) * {up} + {n}) div (2 * {n}))"
    return (
        f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN bool_or(isnan({col}) OR abs({col}) = double('inf')) THEN round(avg({col}), {digits}) "
        f"ELSE CAST(sign({total}) * {quotient} AS DOUBLE) / {10 ** digits} END"
    )


def exact_mean(col: str, value_decimals: int, digits: int = 2) -> Column:
    """Column form of :func:`exact_mean_sql`, for ``DataFrame.agg``."""
    return F.expr(exact_mean_sql(col, value_decimals, digits))


def rounded_mean(col: str, digits: int = 2) -> Column:
    """``round(avg(col), digits)`` on doubles, as Spark computes it."""
    return F.round(F.avg(F.col(col)), digits)
