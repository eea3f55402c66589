"""Physical plans: pushdown, pruning, one shuffle per layer, no Python on trip rows."""

from __future__ import annotations

import contextlib
import io

from cabflow.config import DEFAULT_LAKE, QUESTION_MONTH
from cabflow.jobs import deliveries, layers, questions
from cabflow.operators.merge import insert_absent
from cabflow.plans import gold


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_silver_rules_reach_the_parquet_scan(spark, sf001):
    plan = _plan(deliveries.clean_trips(spark, sf001))
    assert "PushedFilters: [IsNotNull(passenger_count), IsNotNull(total_amount), GreaterThanOrEqual(total_amount,0.0)" in plan
    assert "LessThan(tpep_pickup_datetime,2023-06-01T00:00)" in plan


def test_silver_reads_only_the_five_serving_columns(spark, sf001):
    plan = _plan(deliveries.clean_trips(spark, sf001))
    assert "ReadSchema: struct<VendorID:bigint,tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,passenger_count:double,total_amount:double>" in plan


def test_silver_has_one_shuffle_with_a_partial_aggregate(spark, sf001):
    df = deliveries.clean_trips(spark, sf001)
    tree = _plan(df).split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert tree.count("HashAggregate") == 2


def test_question_two_sql_reads_only_may(spark, sf001):
    layers.build_silver(spark, sf001)
    df = gold.sql_over(spark, DEFAULT_LAKE.silver(), gold.HOURLY_AVG_PASSENGERS_SPARK_SQL, QUESTION_MONTH)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(trip_year" in plan and "= 5)" in plan
    assert "ReadSchema: struct<passenger_count:int,trip_hour:int>" in plan
    scanned = spark.table(DEFAULT_LAKE.silver()).filter("trip_year = 2023 AND trip_month = 5").inputFiles()
    assert scanned and all("trip_month=5/" in f for f in scanned)


def test_layer_builds_run_no_python(spark, sf001):
    for df in (
        deliveries.clean_trips(spark, sf001),
        questions.monthly_mean_total(spark, sf001),
        questions.hourly_mean_passengers(spark, sf001),
        deliveries.rule_failure_counts(spark, sf001),
        deliveries.duplicate_report(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_question_answers_are_algebraic_partial_aggregates(spark, sf001):
    plan = _plan(questions.monthly_mean_total(spark, sf001))
    assert "partial_avg" in plan and "partial_count" in plan


def test_gold_check_needs_no_data(spark, sf001):
    layers.build_silver(spark, sf001)
    silver = spark.table(DEFAULT_LAKE.silver())
    q1_sql = gold.sql_over_frame(spark, silver, "plan_silver", gold.MONTHLY_MEAN_TOTAL_SPARK_SQL)
    q2_sql = gold.sql_over(spark, "plan_silver", gold.HOURLY_MEAN_PASSENGERS_SPARK_SQL, QUESTION_MONTH)
    assert gold.monthly_mean_total(silver).sameSemantics(q1_sql)
    assert gold.hourly_mean_passengers(silver, QUESTION_MONTH, pickup_range=False).sameSemantics(q2_sql)


def test_may_reaches_the_scan_as_a_pickup_range(spark, sf001):
    plan = _plan(questions.hourly_mean_passengers(spark, sf001))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-05-01T00:00)" in plan


def test_small_batch_is_sent_to_silver(spark, sf001):
    silver = deliveries.clean_trips(spark, sf001)
    tree = _plan(insert_absent(silver.limit(10), layers.build_silver(spark, sf001), small=True)).split("\n\n")[0]
    # Silver, the side that is scanned for the batch, meets it without a shuffle or sort of its own.
    semi = tree[tree.index("LeftSemi") :]
    scan = semi[: semi.index("Scan parquet")]
    assert "BroadcastHashJoin LeftSemi" in tree and "Exchange" not in scan
