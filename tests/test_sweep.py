"""Sweeps over time against plain loops over every pair, on small made-up events cut into short slots."""

from __future__ import annotations

import random

import pytest

from cabflow.operators.sweep import running_levels, with_next_after, with_total_before

KEYS = [1, 1, 1, 2, 3, None]


@pytest.fixture(params=[1, 7, 1000])
def width(request) -> int:
    return request.param


def events(seed: int, n: int = 60, until: int = 50) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice(KEYS), rng.randrange(until)) for _ in range(n)]


def test_levels_hold_between_events(spark, width):
    spans = [(key, start, start + random.Random(start).randrange(30)) for key, start in events(1)]
    steps = [x for key, start, end in spans for x in ((key, start, 1), (key, min(end, 50), -1))]
    found = running_levels(spark.createDataFrame(steps, "key int, at bigint, amount int"), "key", "at", "amount", width, 50)
    expected = {(k, t): n for k in set(KEYS) for t in range(50) if (n := sum(key == k and start <= t < end for key, start, end in spans))}
    rows = found.collect()
    assert {(r.key, r["at"]): r.amount for r in rows} == expected and len(rows) == len(expected)


def test_total_before_counts_only_earlier_events(spark, width):
    steps, probes = [(k, t, 1 + t % 3) for k, t in events(2)], events(3)
    found = with_total_before(
        spark.createDataFrame([(*p, f"p{i}") for i, p in enumerate(probes)], "key int, at bigint, name string"),
        spark.createDataFrame(steps, "key int, at bigint, amount bigint"), "key", "at", "amount", width, "total",
    )
    assert found.columns == ["key", "at", "name", "total"]
    rows = {r.name: r.total for r in found.collect()}
    assert rows == {f"p{i}": sum(n for k, t, n in steps if k == key and t < at) for i, (key, at) in enumerate(probes)}


def test_next_after_is_later_and_the_earliest(spark, width):
    marks, probes = events(4, 25), events(5)
    found = with_next_after(
        spark.createDataFrame([(i, *p) for i, p in enumerate(probes)], "number int, key int, at bigint"),
        spark.createDataFrame(marks, "key int, at bigint"), "key", "at", width, "following",
    )
    rows = {r.number: r.following for r in found.collect()}
    assert rows == {i: min((t for k, t in marks if k == key and t > at), default=None) for i, (key, at) in enumerate(probes)}


def test_nothing_to_sweep(spark):
    none = spark.createDataFrame([], "key int, at bigint, amount bigint")
    assert running_levels(none, "key", "at", "amount", 5, 50).isEmpty()
    assert with_total_before(none, none, "key", "at", "amount", 5, "total").isEmpty()
    probes = spark.createDataFrame([(1, 3)], "key int, at bigint")
    assert [r.total for r in with_total_before(probes, none, "key", "at", "amount", 5, "total").collect()] == [0]
    assert [r.mark for r in with_next_after(probes, none.select("key", "at"), "key", "at", 5, "mark").collect()] == [None]
