"""Cleaning rules, deduplication and the two questions on hand-built boundary rows."""

from __future__ import annotations

import contextlib
import io
import math

from edge_rows import EDGE_ROWS, edge_deliveries
from pyspark.sql import Observation

from cabflow.config import DEFAULT_LAKE
from cabflow.operators.filters import require_own_period
from cabflow.plans.bronze import bronze_frame
from cabflow.plans.gold import (
    HOURLY_MEAN_PASSENGERS_SPARK_SQL,
    MONTHLY_MEAN_TOTAL_SPARK_SQL,
    hourly_mean_passengers,
    monthly_mean_total,
    same_answer,
    sql_over_frame,
)
from cabflow.plans.silver import rejected_rows, rule_failure_counts, silver_frame


def _bronze(spark):
    return bronze_frame({"edge": edge_deliveries(spark)})


def test_silver_keeps_exactly_the_boundary_rows(spark):
    before, after = Observation("b"), Observation("a")
    rows = silver_frame(_bronze(spark), before=before, after=after).collect()
    assert len(rows) == 9
    assert before.get["rows"] == 22 and after.get["rows"] == 9
    kept_pickups = sorted(str(r.tpep_pickup_datetime) for r in rows)
    expected = sorted(
        str(bronze_row[5]).replace("T", " ") for bronze_row in EDGE_ROWS if bronze_row[8] == "keep"
    )
    assert kept_pickups == expected


def test_truncation_happens_before_deduplication(spark):
    rows = silver_frame(_bronze(spark)).filter("tpep_pickup_datetime = '2023-01-01 00:00:00'").collect()
    # Rows 1-4 differ only in a dropped column or before the cast: one survivor.
    assert len(rows) == 1 and rows[0].passenger_count == 1


def test_null_vendor_and_nan_total_stay(spark):
    rows = silver_frame(_bronze(spark)).collect()
    assert any(r.VendorID is None for r in rows)
    assert any(r.total_amount is not None and math.isnan(r.total_amount) for r in rows)


def test_wall_clock_hour_has_no_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = silver_frame(_bronze(spark)).filter("VendorID IS NULL").collect()[0]
        assert row.trip_hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_own_period_rule_drops_the_january_trip_of_the_february_file(spark):
    rows = silver_frame(require_own_period(_bronze(spark))).collect()
    assert len(rows) == 8
    assert all(str(r.tpep_pickup_datetime) != "2023-01-31 23:50:00" for r in rows)


def test_question_one(spark):
    got = [(r.trip_month, r.media_total_amount, r.qtd_corridas) for r in monthly_mean_total(silver_frame(_bronze(spark))).collect()]
    assert [g[0] for g in got] == [1, 3, 4, 5]
    assert got[0][1:] == (10.0, 3)
    assert got[1][1:] == (30.0, 1)
    assert math.isnan(got[2][1]) and got[2][2] == 1
    assert got[3][1:] == (25.0, 4)


def test_question_two(spark):
    got = [tuple(r) for r in hourly_mean_passengers(silver_frame(_bronze(spark))).collect()]
    assert got == [(8, 1.67, 3), (23, 4.0, 1)]


def test_dataframe_and_sql_answers_agree(spark):
    silver = silver_frame(_bronze(spark))
    assert same_answer(monthly_mean_total(silver), sql_over_frame(spark, silver, "edge_silver", MONTHLY_MEAN_TOTAL_SPARK_SQL))
    assert same_answer(
        hourly_mean_passengers(silver), sql_over_frame(spark, silver, "edge_silver", HOURLY_MEAN_PASSENGERS_SPARK_SQL)
    )


def test_reject_reasons_name_the_first_failed_rule(spark):
    got = sorted((str(r.tpep_pickup_datetime), r.reject_reason) for r in rejected_rows(_bronze(spark)).collect())
    want = sorted(
        (str(row[5]) if row[5] else "None", row[8])
        for row in EDGE_ROWS
        if row[8] not in ("keep", "dedupe")
    )
    assert got == want


def test_rule_failure_counts_add_up(spark):
    counts = {r.rule: (r.failed, r.passed) for r in rule_failure_counts(_bronze(spark)).collect()}
    assert set(counts) == {"passengers", "amount", "chronology", "period", "own_period", "all_four"}
    assert all(f + p == 22 for f, p in counts.values())
    assert counts["passengers"][0] == 3
    assert counts["amount"][0] == 2
    assert counts["chronology"][0] == 3
    assert counts["period"][0] == 3
    # Rows 1-5, 16-22 pass all four; duplicates count here (no dedup yet).
    assert counts["all_four"][1] == 12


def test_lake_names():
    assert DEFAULT_LAKE.bronze() == "bronze.yellow_tripdata"
    assert DEFAULT_LAKE.silver() == "silver.yellow_tripdata"
    assert DEFAULT_LAKE.gold("monthly_mean_total") == "gold.media_total_amount_por_mes"
    assert DEFAULT_LAKE.gold("hourly_mean_passengers") == "gold.media_passageiros_por_hora_maio"


def test_silver_build_filters_before_the_shuffle_and_counts_exactly(spark, fresh_dir):
    from cabflow.plans.silver import build_silver

    _bronze(spark).write.parquet(f"{fresh_dir}/rows")
    bronze = spark.read.parquet(f"{fresh_dir}/rows")
    build = build_silver(spark, source=bronze, table_name="silver.filtered_first")
    assert (build.rows_before, build.rows_after, build.rows_removed) == (22, 9, 13)
    assert build.table.count() == 9
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        silver_frame(bronze, after=Observation("plan")).explain("formatted")
    pushed = next(line for line in out.getvalue().splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed and "LessThan(tpep_pickup_datetime" in pushed
