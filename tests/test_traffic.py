"""Jobs on trips with their zones: percentiles, changes between builds, the clustered table, sessions and time zones."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest
from edge_rows import YELLOW_SCHEMA, yellow_row
from oracle import compare, expected_rows

from cabflow.jobs import inputs
from cabflow.jobs import traffic as jobs
from cabflow.operators.changes import changed_rows
from cabflow.operators.percentiles import exact_percentiles
from cabflow.plans import clustering, demand, silver, traffic
from cabflow.plans.bronze import bronze_frame


@pytest.mark.parametrize("few_values", [3, 1000])
def test_percentiles_are_exact_however_often_ranges_narrow(spark, few_values):
    rng = random.Random(1)
    groups = {
        1: [rng.random() for _ in range(3000)],
        2: [rng.choice([10.0, 10.5, 11.0, 1e300, math.inf]) for _ in range(500)] + [rng.random() for _ in range(40)],
        3: [7.0],
        None: [1.0, 2.0, 3.0, 4.0],
        5: [math.nan] * 3 + [float(i) for i in range(97)],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [(3, None), (6, None)]
    rng.shuffle(rows)
    percents = (1, 25, 50, 75, 99, 100)
    found = exact_percentiles(spark.createDataFrame(rows, "key int, value double"), ["key"], "value", percents, "n", few_values).collect()
    order = lambda v: (math.isnan(v), v)
    for r in found:
        values = sorted(groups[r.key], key=order)
        expected = [values[-(-len(values) * p // 100) - 1] for p in percents]
        assert [repr(r[f"p{p}"]) for p in percents] == [repr(v) for v in expected] and r.n == len(values)
    assert {r.key for r in found} == set(groups)


def test_percentiles_of_nothing(spark):
    assert exact_percentiles(spark.createDataFrame([], "key int, value double"), ["key"], "value", (50,), "n").isEmpty()


def test_changed_rows_compare_only_months_that_differ(spark):
    schema = "vendor int, total double, month int"
    before = spark.createDataFrame([(1, 1.0, 1), (None, math.nan, 1), (2, 2.0, 2), (3, None, 3)], schema)
    after = spark.createDataFrame([(None, math.nan, 1), (1, 1.0, 1), (None, 2.0, 2), (3, None, 3), (4, 4.0, 4)], schema)
    found = {tuple(r) for r in changed_rows(before, after, ["month"]).collect()}
    assert found == {(2, 2.0, 2, "removed"), (None, 2.0, 2, "added"), (4, 4.0, 4, "added")}
    assert {(*r[:3], {"added": "removed", "removed": "added"}[r[3]]) for r in found} == {tuple(r) for r in changed_rows(after, before, ["month"]).collect()}
    assert changed_rows(before, before, ["month"]).isEmpty()


def trips_at(spark, *times: tuple[str, str, int, int]):
    """Made-up trips, each with its pickup, dropoff and zones."""
    rows = []
    for i, (pickup, dropoff, pu, do) in enumerate(times):
        row = list(yellow_row(1, 1.0, 10.0 + i, f"2023-{pickup}", f"2023-{dropoff}", pu))
        row[8] = do
        rows.append(tuple(row))
    return silver.zoned_silver_frame(bronze_frame({"made_up": spark.createDataFrame(rows, YELLOW_SCHEMA)}), inputs.ZONES)


def test_minutes_on_the_road(spark):
    trips = trips_at(
        spark,
        ("01-01 10:00:00", "01-01 10:02:00", 1, 2),
        ("01-01 10:00:05", "01-01 10:00:50", 1, 2),
        ("05-31 23:58:30", "06-02 10:00:00", 3, 1),
        ("02-01 23:59:00", "02-04 00:01:00", 4, 1),
    )
    found = [(r.PULocationID, str(r.minute)[5:16], r.taxis) for r in traffic.taxis_on_road(trips).orderBy("PULocationID", "minute").collect()]
    assert found[:3] == [(1, "01-01 10:00", 1), (1, "01-01 10:01", 1), (3, "05-31 23:59", 1)]
    assert len(found) == 3 + 2 * 24 * 60 + 2 and {n for *_, n in found} == {1}


def test_wall_clock_does_not_depend_on_the_session_time_zone(spark):
    """Summer time begins in New York on 12 March 2023 at two o'clock."""
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    trips = (("03-12 01:58:00", "03-12 03:01:00", 1, 2), ("03-12 02:30:00", "03-12 03:30:00", 1, 2), ("03-12 03:05:00", "03-12 03:10:00", 2, 1))
    jobs_of = (traffic.taxis_on_road, traffic.next_pickup_in_zone, traffic.pickup_supply)
    try:
        found = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set(key, zone)
            found.append([sorted(map(str, job(trips_at(spark, *trips)).collect())) for job in jobs_of])
        assert found[0] == found[1] and len(found[0][0]) == 92 + 5
    finally:
        spark.conf.set(key, before)


def test_bursts_end_after_ten_quiet_minutes(spark):
    times = ["10:00:00", "10:09:59", "10:19:59", "10:29:58"]
    trips = trips_at(spark, *((f"01-01 {t}", "01-01 11:00:00", 1, 2) for t in times))
    found = sorted((str(r.burst_start)[11:], str(r.burst_end)[11:], r.qtd_corridas) for r in traffic.zone_bursts(trips).collect())
    assert found == [("10:00:00", "10:09:59", 2), ("10:19:59", "10:29:58", 2)]


def rows_read(query) -> int:
    """Rows that the scan of a query without shuffles hands on."""
    query._jdf.collectToPython()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_zone_or_a_day_reads_little_of_the_clustered_table(spark, sf01):
    # Small pages stand in for a large month.
    clustering.write_clustered(jobs.zoned_trips(spark, sf01), "silver.clustered_test", page_rows=50)
    trips = jobs.zoned_trips(spark, sf01).filter("trip_month = 5").cache()
    day, total = date(2023, 5, 10), trips.count()
    on_day = "date(tpep_pickup_datetime) = date'2023-05-10'"
    for zone, first, last, condition in ((132, None, None, "PULocationID = 132"), (10, None, None, "PULocationID = 10"), (None, day, day, on_day), (132, day, day, f"PULocationID = 132 and {on_day}")):
        chosen = clustering.read_clustered(spark, "silver.clustered_test", zone, first, last).filter("trip_month = 5")
        assert rows_read(chosen) <= total * 0.3
        expected = trips.filter(condition)
        assert chosen.exceptAll(expected).isEmpty() and expected.exceptAll(chosen).isEmpty()
    trips.unpersist()


def test_curve_takes_bits_in_turn(spark):
    at = lambda zone, hour: spark.sql(f"select {zone}L as PULocationID, timestamp_ntz'2023-05-01 {hour}:10:00' as tpep_pickup_datetime").select(clustering.curve_position()).first()[0]
    assert at(1, "00") == 0b1010 and at(0, "02") == 0b100 and at(1, "02") == 0b1110
    assert at(9999, "00") < 1 << 20


def test_route_summaries_are_close_and_answer_every_range(spark, odd):
    names, expected = expected_rows(odd, jobs.DISTINCT_ROUTES_BY_RANGE_SQL)
    found = {(r.first_month, r.last_month): r.distinct_routes for r in jobs.distinct_routes_by_range(spark, odd).collect()}
    assert len(found) == len(expected) == 15
    for first, last, routes in expected:
        assert abs(found[first, last] - routes) <= 0.02 * routes


@pytest.mark.parametrize("name", ["taxis_on_road", "next_pickup_in_zone", "pickup_supply", "total_percentiles", "revenue_cube", "busiest_routes", "cluster_silver"])
def test_job_matches_expected_sql(spark, odd, name):
    ok, message = compare(getattr(jobs, name)(spark, odd), odd, getattr(jobs, f"{name.upper()}_SQL"))
    assert ok, message


def test_forecast_beats_last_week_and_knows_nothing_of_the_week_ahead(spark, sf01):
    trips = jobs.zoned_trips(spark, sf01)
    hour = "(dayofmonth(tpep_pickup_datetime) * 24 + hour(tpep_pickup_datetime))"
    counted = trips.filter("trip_month = 5").selectExpr("PULocationID", f"{hour} as hour").groupBy("PULocationID", "hour").count()
    last_week = {(r.PULocationID, r.hour + 7 * 24): r["count"] for r in counted.collect()}
    rows = demand.forecast_zone_demand(trips, jobs.FORECAST_FROM).collect()
    plain = sum((last_week.get((r.PULocationID, r.pickup_hour.day * 24 + r.pickup_hour.hour), 0) - r.actual_trips) ** 2 for r in rows)
    assert sum((r.expected_trips - r.actual_trips) ** 2 for r in rows) <= 0.6 * plain
    assert len(rows) == len({(r.PULocationID, r.pickup_hour) for r in rows}) and len(rows) % 168 == 0
    earlier = demand.forecast_zone_demand(trips.filter("tpep_pickup_datetime < timestamp_ntz'2023-05-25'"), jobs.FORECAST_FROM).collect()
    key = lambda r: (r.PULocationID, r.pickup_hour)
    assert {key(r): round(r.expected_trips, 12) for r in rows} == {key(r): round(r.expected_trips, 12) for r in earlier}
    assert not any(r.actual_trips for r in earlier)
