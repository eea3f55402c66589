"""Properties of the cleaning on generated deliveries, checked against a plain-Python version."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

from edge_rows import YELLOW_SCHEMA, yellow_row
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabflow.plans.bronze import bronze_frame
from cabflow.plans.gold import monthly_mean_total
from cabflow.plans.silver import silver_frame

BASE = datetime(2022, 12, 30)

passengers = st.one_of(
    st.none(),
    st.sampled_from([0.0, 0.5, 0.9, 1.0, 1.5, 2.7, 3.0, -1.0, float("nan"), float("inf"), 3e10]),
)
totals = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 10.0, 10.5, 20.01, float("nan")]))
offsets = st.one_of(st.none(), st.integers(min_value=0, max_value=200 * 24))
durations = st.one_of(st.none(), st.integers(min_value=-30, max_value=120))
vendors = st.one_of(st.none(), st.sampled_from([1, 2, 6]))
# A generated delivery row: made-up values chosen at the edges of every rule.
trip = st.tuples(vendors, passengers, totals, offsets, durations, st.integers(min_value=1, max_value=5))


def _build(rows):
    out = []
    for vendor, pax, total, hours, minutes, file_month in rows:
        pickup = None if hours is None else BASE + timedelta(hours=hours)
        dropoff = None if pickup is None or minutes is None else pickup + timedelta(minutes=minutes)
        out.append(
            yellow_row(
                vendor,
                pax,
                total,
                pickup.strftime("%Y-%m-%d %H:%M:%S") if pickup else None,
                dropoff.strftime("%Y-%m-%d %H:%M:%S") if dropoff else None,
                file_month=file_month,
            )
        )
    return out


def _truncate(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    t = math.trunc(x)
    return t if -(2**31) <= t < 2**31 else None


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def brute_force_silver(rows) -> Counter:
    kept = set()
    for r in rows:
        vendor, pickup, dropoff, pax, total = r[0], r[1], r[2], r[3], r[16]
        t_pax, t_vendor = _truncate(pax), _truncate(None if vendor is None else float(vendor))
        if t_pax is None or t_pax <= 0:
            continue
        if total is None or (not math.isnan(total) and total < 0):
            continue
        if pickup is None or dropoff is None or dropoff < pickup:
            continue
        if not (pickup.year == 2023 and 1 <= pickup.month <= 5):
            continue
        kept.add((t_vendor, t_pax, _key(total), pickup, dropoff, pickup.year, pickup.month, pickup.hour))
    return Counter(kept)


def _spark_rows(df) -> Counter:
    return Counter(tuple(_key(v) for v in r) for r in df.collect())


common = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@common
@given(st.lists(trip, min_size=0, max_size=40))
def test_silver_equals_brute_force(spark, generated):
    rows = _build(generated)
    rows = rows + rows[: len(rows) // 3]
    df = spark.createDataFrame(rows, YELLOW_SCHEMA)
    assert _spark_rows(silver_frame(bronze_frame({"d": df}))) == brute_force_silver(rows)


@common
@given(st.lists(trip, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_cleaning_is_order_independent_and_idempotent(spark, generated, rnd):
    rows = _build(generated)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    once = silver_frame(bronze_frame({"d": spark.createDataFrame(rows, YELLOW_SCHEMA)}))
    other = silver_frame(bronze_frame({"d": spark.createDataFrame(shuffled, YELLOW_SCHEMA)}))
    assert _spark_rows(once) == _spark_rows(other)
    assert _spark_rows(silver_frame(once)) == _spark_rows(once)


@common
@given(st.lists(trip, min_size=1, max_size=40))
def test_monthly_counts_add_up_to_silver(spark, generated):
    df = spark.createDataFrame(_build(generated), YELLOW_SCHEMA)
    silver = silver_frame(bronze_frame({"d": df}))
    answers = monthly_mean_total(silver).collect()
    assert sum(r.qtd_corridas for r in answers) == silver.count()
    assert [(r.trip_year, r.trip_month) for r in answers] == sorted((r.trip_year, r.trip_month) for r in answers)


# Generated keyed rows: small key domains with NULLs, so keys repeat and NULL keys occur.
keyed = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 9))


@common
@given(st.lists(keyed, max_size=30), st.lists(st.tuples(keyed, st.integers(0, 5)), max_size=20))
def test_upsert_equals_brute_force(spark, target_rows, generated_updates):
    from cabflow.operators.merge import upsert_latest

    # Correction ids are unique, as in real correction batches; times may repeat.
    update_rows = [(row, t, i) for i, (row, t) in enumerate(generated_updates)]
    target = spark.createDataFrame(target_rows, "a int, b int, v int")
    updates = spark.createDataFrame(
        [(a, b, v, t, i) for (a, b, v), t, i in update_rows], "a int, b int, v int, t int, i int"
    )
    got = Counter(tuple(r) for r in upsert_latest(target, updates, ["a", "b"], ["t", "i"]).collect())
    best = {}
    for (a, b, v), t, i in update_rows:
        if (a, b) not in best or (t, i) > best[(a, b)][0]:
            best[(a, b)] = ((t, i), v)
    expected = Counter(r for r in target_rows if (r[0], r[1]) not in best)
    expected.update((a, b, v) for (a, b), (_, v) in best.items())
    assert got == expected


@common
@given(st.lists(keyed, max_size=30), st.lists(keyed, max_size=30))
def test_insert_absent_equals_set_difference(spark, incoming_rows, existing_rows):
    from cabflow.operators.merge import insert_absent

    incoming = spark.createDataFrame(incoming_rows, "a int, b int, v int")
    existing = spark.createDataFrame(existing_rows, "a int, b int, v int")
    got = sorted((tuple(r) for r in insert_absent(incoming, existing).collect()), key=str)
    assert got == sorted(set(incoming_rows) - set(existing_rows), key=str)


@common
@given(st.lists(st.integers(min_value=0, max_value=200_000), min_size=1, max_size=60), st.integers(min_value=1, max_value=8))
def test_exact_mean_equals_decimal_half_up(spark, cents, partitions):
    from decimal import ROUND_HALF_UP, Decimal

    from cabflow.functions.stats import exact_mean

    # Made-up amounts in whole cents, spread over a random number of partitions.
    df = spark.createDataFrame([(c / 100.0,) for c in cents], "x double").repartition(partitions)
    exact = (Decimal(sum(cents)) / Decimal(len(cents)) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert df.agg(exact_mean("x", 2)).first()[0] == float(exact)
