"""Exact percentiles of groups of any size, without sorting them.

A percentile is the smallest value that the wanted share of a group's rows does not
exceed.  It is found by counting.  As long as a group has too many different
values, a bounded quantile sketch proposes a narrow range around the percentile, and
the next pass counts the rows below and inside it.  The sketch only speeds this up:
the counts decide.  Once few values are left in range, their rows are counted value
by value, and the wanted one is picked.

A group with few different values, such as amounts in cents, takes a single pass of
counting, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Different values of one group that may be counted one by one.
FEW_VALUES = 200_000
#: Parts that a sketch cuts a range into, and its accuracy, finer than a part.
PARTS, ACCURACY = 100, 1_000


def _sketches(value) -> list:
    shares = [i / PARTS for i in range(PARTS + 1)]
    return [F.approx_count_distinct(value).alias("_values"), F.percentile_approx(value, shares, ACCURACY).alias("_cuts")]


def _around(cuts: list, rank: int, rows: int) -> tuple:
    """Bounds that lie a part or more on either side of the row with this rank; None where the range ends."""
    part = rank * PARTS / rows
    low, high = int(part) - 2, int(part) + 3
    return cuts[low] if low > 0 else None, cuts[high] if high < PARTS else None


def _ranges(rows: DataFrame, wanted: list[dict], keys: Sequence[str], value: str) -> DataFrame:
    """Each row once for every percentile whose range it lies in or below."""
    types = ", ".join(f"{k} {t}" for k, t in rows.dtypes if k in keys)
    bounds = rows.sparkSession.createDataFrame(
        [tuple(w[c] for c in [*(k for k, _ in rows.dtypes if k in keys), "percent", "rank", "low", "high"]) for w in wanted],
        f"{types}, _percent int, _rank bigint, _low double, _high double",
    )
    same = [F.col(f"_v.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys]
    not_above = F.col("_high").isNull() | (F.col(value) <= F.col("_high"))
    columns = [*(F.col(f"_v.{c}").alias(c) for c in rows.columns), "_percent", "_rank", "_low", "_high"]
    return rows.alias("_v").join(F.broadcast(bounds).alias("_b"), same, "inner").filter(not_above).select(*columns)


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int], count_name: str, few_values: int = FEW_VALUES
) -> DataFrame:
    """``(*keys, p<percent>..., count_name)`` for each group: values that occur, nothing interpolated.

    Rows without a ``value`` do not count.  NaN lies above all numbers.  The number of groups must be small (months, say).
    """
    rows = rows.select(*keys, F.col(value).cast("double").alias(value)).filter(F.col(value).isNotNull())
    first = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *_sketches(value)).collect()
    sizes = {tuple(r[k] for k in keys): r["_rows"] for r in first}

    def narrowed(r: Row, percent: int, rank: int, before: int, inside: int, low: float | None, high: float | None) -> dict:
        settled = r["_values"] <= few_values
        if not settled:
            low, high = (new if new is not None else old for new, old in zip(_around(r["_cuts"], rank - before, inside), (low, high), strict=True))
        return {**{k: r[k] for k in keys}, "percent": percent, "rank": rank, "low": low, "high": high, "settled": settled}

    wanted = [narrowed(r, p, -(-r["_rows"] * p // 100), 0, r["_rows"], None, None) for r in first for p in percents]
    while open_ones := [w for w in wanted if not w["settled"]]:
        near = _ranges(rows, open_ones, keys, value)
        inside = F.col("_low").isNull() | (F.col(value) >= F.col("_low"))
        counts = [F.count_if(~inside).alias("_before"), F.count_if(inside).alias("_inside")]
        found = near.groupBy(*keys, "_percent", "_rank", "_low", "_high").agg(*counts, *_sketches(F.when(inside, F.col(value)))).collect()
        wanted = [w for w in wanted if w["settled"]]
        for r in found:
            if r["_before"] < r["_rank"] <= r["_before"] + r["_inside"]:
                wanted.append(narrowed(r, r["_percent"], r["_rank"], r["_before"], r["_inside"], r["_low"], r["_high"]))
            else:  # a sketch was too coarse: count all values of this group
                wanted.append({**{k: r[k] for k in keys}, "percent": r["_percent"], "rank": r["_rank"], "low": None, "high": None, "settled": True})

    counted = rows.withColumn("_n", F.lit(1))
    if all(w["low"] is None and w["high"] is None for w in wanted):  # then one count serves all percentiles
        counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # Everything below the range is one entry, NULL, which comes first.
    entry = F.when(F.col("_low").isNull() | (F.col(value) >= F.col("_low")), F.col(value)).alias("_value")
    values = _ranges(counted, wanted, keys, value).groupBy(*keys, "_percent", "_rank", entry).agg(F.sum("_n").alias("_n"))
    order = Window.partitionBy(*keys, "_percent").orderBy(F.asc_nulls_first("_value"))
    reached = values.withColumn("_upto", F.sum("_n").over(order)).filter("_upto >= _rank")
    results = [F.min(F.when(F.col("_percent") == p, F.col("_value"))).alias(f"p{p}") for p in percents]
    size = F.create_map(*[x for k, n in sizes.items() for x in (F.array(*map(F.lit, k)), F.lit(n))]) if sizes else F.lit(None)
    count = size[F.array(*keys)] if sizes else size
    return reached.groupBy(*keys).agg(*results).withColumn(count_name, count.cast("bigint"))
