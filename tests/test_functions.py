"""Column functions: truncating casts, exact rounded means, rule predicates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cabflow.functions.casts import truncating_int
from cabflow.functions.stats import exact_mean
from cabflow.operators.aggregates import mean_and_count


def test_truncating_int(spark):
    df = spark.createDataFrame(
        [(0.9,), (1.9,), (-0.9,), (float("nan"),), (float("inf"),), (3e10,), (None,)], "x double"
    )
    got = [r.y for r in df.select(truncating_int("x").alias("y")).collect()]
    assert got == [0, 1, 0, None, None, None, None]


def test_exact_mean_rounds_a_true_tie_up(spark):
    # 56.10 and 56.19 average to exactly 56.145; as doubles their sum is 112.28999999999999.
    df = spark.createDataFrame([(56.10,), (56.19,)], "x double")
    assert df.agg(F.round(F.avg("x"), 2)).first()[0] == 56.14
    assert df.agg(exact_mean("x", 2)).first()[0] == 56.15


def test_exact_mean_of_counts(spark):
    values = [1, 1, 2] + [1] * 197 + [2]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    expected = ((200 * sum(values) + len(values)) // (2 * len(values))) / 100
    assert df.agg(exact_mean("x", 0)).first()[0] == expected


def test_exact_mean_keeps_nan_and_empty_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", None)], "k string, x double")
    got = {r.k: r.m for r in mean_and_count(df, ["k"], "x", "m", 2).collect()}
    assert math.isnan(got["a"]) and got["b"] is None


def test_exact_mean_does_not_depend_on_partitioning(spark):
    values = [(round(0.01 * (i * 7919 % 10007), 2),) for i in range(5000)]
    df = spark.createDataFrame(values, "x double")
    one = df.coalesce(1).agg(exact_mean("x", 2)).first()[0]
    many = df.repartition(16).agg(exact_mean("x", 2)).first()[0]
    cents = [round(v[0] * 100) for v in values]
    assert one == many == ((2 * sum(cents) + len(cents)) // (2 * len(cents))) / 100


def test_exact_mean_keeps_amounts_finer_than_a_cent_and_very_large_ones(spark):
    # Made-up amounts; the expected means are computed by hand.
    fine = spark.createDataFrame([(10.004,), (10.004,), (10.014,)], "x double")
    assert fine.agg(exact_mean("x", 2)).first()[0] == 10.01
    large = spark.createDataFrame([(10.0,), (1e17,)], "x double")
    assert large.agg(exact_mean("x", 2)).first()[0] == 50000000000000005.0
    huge = spark.createDataFrame([(10.0,), (1e30,)], "x double")
    assert huge.agg(exact_mean("x", 2)).first()[0] == 5e29
