"""Reruns, merges, upserts and reprocessing leave the layers exactly as a fresh build would."""

from __future__ import annotations

from datetime import datetime

import pytest
from edge_rows import YELLOW_SCHEMA, edge_deliveries, yellow_row
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_LAKE, Lake, Period
from cabflow.jobs import deliveries, layers, maintenance
from cabflow.operators.merge import insert_absent, upsert_latest
from cabflow.plans import bronze, gold, silver
from cabflow.plans import maintenance as plans
from cabflow.sinks import tables


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merge_into_silver_inserts_only_absent_rows_and_is_idempotent(spark, sf001):
    merged = maintenance.merge_into_silver(spark, sf001)
    expected = deliveries.clean_trips(spark, sf001)
    assert _same_rows(merged, expected)
    assert merged.count() == expected.count()
    again = plans.merge_into_silver(spark, bronze.bronze_frame(deliveries.inputs.yellow_layouts(spark, sf001)))
    assert again == 0
    assert spark.table(DEFAULT_LAKE.silver()).count() == expected.count()


def test_insert_absent_treats_nulls_as_equal(spark):
    existing = spark.createDataFrame([(None, 1), (2, None)], "a int, b int")
    incoming = spark.createDataFrame([(None, 1), (2, None), (None, None), (None, None), (3, 3)], "a int, b int")
    got = sorted((tuple(r) for r in insert_absent(incoming, existing).collect()), key=str)
    assert got == sorted([(None, None), (3, 3)], key=str)


def test_upsert_latest_correction_wins_and_rerun_changes_nothing(spark, scratch):
    t0 = datetime(2023, 6, 1, 10, 0, 0)
    # Made-up trips and corrections for the test.
    target = spark.createDataFrame(
        [
            (1, t0, 10, 5.0),
            (1, t0, 10, 5.0),
            (None, t0, 11, 6.0),
            (2, t0, 12, 7.0),
        ],
        "VendorID bigint, pickup timestamp_ntz, PULocationID bigint, total_amount double",
    )
    updates = spark.createDataFrame(
        [
            (1, datetime(2023, 7, 1), 1, t0, 10, 8.0),
            (2, datetime(2023, 7, 2), 1, t0, 10, 9.0),
            (3, datetime(2023, 7, 2), None, t0, 11, 4.0),
            (4, datetime(2023, 7, 2), None, t0, 11, 3.0),
            (5, datetime(2023, 7, 3), 3, t0, 13, 1.0),
        ],
        "update_id bigint, updated_at timestamp_ntz, VendorID bigint, pickup timestamp_ntz, PULocationID bigint, "
        "total_amount double",
    )
    keys, order = ["VendorID", "pickup", "PULocationID"], ["updated_at", "update_id"]
    once = upsert_latest(target, updates, keys, order)
    got = sorted((r.VendorID or 0, r.PULocationID, r.total_amount) for r in once.collect())
    assert got == [(0, 11, 3.0), (1, 10, 9.0), (2, 12, 7.0), (3, 13, 1.0)]
    twice = upsert_latest(once, updates, keys, order)
    assert _same_rows(once, twice)


def test_upsert_job_stages_and_is_idempotent(spark, sf001):
    first = maintenance.upsert_trip_updates(spark, sf001).cache()
    updates = deliveries.inputs.table(spark, sf001, "trip_updates")
    second = plans.upsert_trip_updates(spark, maintenance.TRIP_RECORDS_TABLE, updates)
    assert _same_rows(first, second)
    assert not tables.table_exists(spark, f"{maintenance.TRIP_RECORDS_TABLE}__staged")
    first.unpersist()


def test_reprocess_clears_a_month_left_without_rows(spark, fresh_dir):
    # Made-up deliveries: the March file carries one stray February trip.
    rows = [
        yellow_row(1, 1.0, 10.0, "2023-02-10 08:00:00", "2023-02-10 08:05:00", file_month=2),
        yellow_row(1, 1.0, 12.0, "2023-02-28 23:00:00", "2023-02-28 23:10:00", file_month=3),
        yellow_row(1, 2.0, 14.0, "2023-03-05 08:00:00", "2023-03-05 08:05:00", file_month=3),
        yellow_row(1, 2.0, 16.0, "2023-04-05 08:00:00", "2023-04-05 08:05:00", file_month=4),
    ]
    first = {"d": spark.createDataFrame(rows, YELLOW_SCHEMA)}
    plans.replay_from_landing(spark, first)
    assert spark.table(DEFAULT_LAKE.silver()).filter("trip_month = 3").count() == 1
    april_files = spark.table(DEFAULT_LAKE.silver()).filter("trip_month = 4").inputFiles()
    # The March file is re-delivered without its March trip.
    second = {"d": spark.createDataFrame([rows[0], rows[1], rows[3]], YELLOW_SCHEMA)}
    result = plans.reprocess_file_period(spark, second, Period(2023, 3))
    months = sorted((r.trip_month, r.c) for r in result.groupBy("trip_month").agg(F.count("*").alias("c")).collect())
    assert months == [(2, 2), (4, 1)]
    assert spark.table(DEFAULT_LAKE.silver()).filter("trip_month = 4").inputFiles() == april_files
    gold_months = [r.trip_month for r in spark.table(DEFAULT_LAKE.gold("monthly_mean_total")).collect()]
    assert sorted(gold_months) == [2, 4]


def test_reprocess_month_job_equals_a_fresh_build(spark, sf001):
    assert _same_rows(maintenance.reprocess_month(spark, sf001), deliveries.clean_trips(spark, sf001))


def test_gold_build_replaces_tables(spark, sf001):
    summary = {r.table_name: r.row_count for r in layers.build_gold(spark, sf001).collect()}
    q1 = DEFAULT_LAKE.gold("monthly_mean_total")
    q2 = DEFAULT_LAKE.gold("hourly_mean_passengers")
    assert summary == {q1: spark.table(q1).count(), q2: spark.table(q2).count()}
    assert dict(spark.table(q1).dtypes) == {
        "trip_year": "int",
        "trip_month": "int",
        "media_total_amount": "double",
        "qtd_corridas": "bigint",
    }
    assert dict(spark.table(q2).dtypes) == {"trip_hour": "int", "media_passenger_count": "double", "qtd_corridas": "bigint"}
    silver_rows = spark.table(DEFAULT_LAKE.silver())
    assert _same_rows(spark.table(q1), gold.monthly_mean_total(silver_rows))


def test_replay_twice_gives_the_same_tables(spark, sf001):
    first = {r.table_name: r.row_count for r in maintenance.replay_from_landing(spark, sf001).collect()}
    names = [DEFAULT_LAKE.silver(), DEFAULT_LAKE.gold("monthly_mean_total"), DEFAULT_LAKE.gold("hourly_mean_passengers")]
    before = {n: spark.createDataFrame(spark.table(n).collect(), spark.table(n).schema) for n in names}
    bronze_before = spark.table(DEFAULT_LAKE.bronze()).drop("_ingestion_timestamp").collect()
    second = {r.table_name: r.row_count for r in maintenance.replay_from_landing(spark, sf001).collect()}
    assert first == second
    for n in names:
        assert _same_rows(before[n], spark.table(n)), n
    bronze_after = spark.table(DEFAULT_LAKE.bronze()).drop("_ingestion_timestamp").collect()
    assert sorted(map(str, bronze_before)) == sorted(map(str, bronze_after))


def test_cleaning_audit_adds_up(spark, sf001):
    row = layers.cleaning_audit(spark, sf001).collect()[0]
    assert row.rows_before == row.rows_after + row.rows_removed
    assert row.rows_after == spark.table(DEFAULT_LAKE.silver()).count()


def test_external_silver_lives_at_its_location(spark, sf001):
    table = layers.overwrite_external(spark, sf001)
    location = f"{tables.application_root(spark)}/external/silver/yellow_tripdata"
    from_path = spark.read.parquet(location).select(*table.columns)
    assert _same_rows(table, from_path)
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {DEFAULT_LAKE.silver()}").collect()}
    assert detail["Type"] == "EXTERNAL"
    assert detail["Location"].rstrip("/").endswith("external/silver/yellow_tripdata")


def test_silver_is_partitioned_by_pickup_month(spark, sf001):
    layers.build_silver(spark, sf001)
    parts = [r.partition for r in spark.sql(f"SHOW PARTITIONS {DEFAULT_LAKE.silver()}").collect()]
    assert parts == [f"trip_year=2023/trip_month={m}" for m in range(1, 6)]


def test_quarantine_table_is_written_beside_silver(spark, sf001):
    rejects = layers.reject_reasons(spark, sf001)
    assert tables.table_exists(spark, DEFAULT_LAKE.quarantine())
    assert set(r[0] for r in rejects.select("reject_reason").distinct().collect()) <= {
        "passengers",
        "amount",
        "chronology",
        "period",
    }


def test_silver_frame_is_idempotent(spark, sf001):
    once = silver.silver_frame(bronze.bronze_frame(deliveries.inputs.yellow_layouts(spark, sf001)))
    twice = silver.clean(once, silver.cleaning_rules())
    assert _same_rows(once, twice)


def test_upsert_rewrites_only_the_months_it_corrects(spark, sf001):
    maintenance.upsert_trip_updates(spark, sf001)
    name = maintenance.TRIP_RECORDS_TABLE
    updates = deliveries.inputs.table(spark, sf001, "trip_updates")
    months = {
        (r.y, r.m)
        for r in updates.select(F.year("tpep_pickup_datetime").alias("y"), F.month("tpep_pickup_datetime").alias("m"))
        .distinct()
        .collect()
    }
    table = spark.table(name)
    untouched = [
        (r.trip_year, r.trip_month)
        for r in table.select("trip_year", "trip_month").distinct().collect()
        if (r.trip_year, r.trip_month) not in months
    ]
    assert untouched, "the sample should hold months without corrections"
    before = {k: sorted(table.filter((F.col("trip_year") == k[0]) & (F.col("trip_month") == k[1])).inputFiles()) for k in untouched}
    plans.upsert_trip_updates(spark, name, updates)
    after = spark.table(name)
    for k, files in before.items():
        assert sorted(after.filter((F.col("trip_year") == k[0]) & (F.col("trip_month") == k[1])).inputFiles()) == files


def test_partition_overwrite_leaves_the_session_setting_alone(spark):
    name = "sink_checks.by_part"
    rows = spark.range(9).select(F.col("id"), (F.col("id") % 3).cast("int").alias("p"))
    tables.overwrite_table(rows, name, ["p"])
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    seen = []
    original_set = spark.conf.set
    try:
        spark.conf.set = lambda k, v: (seen.append(k), original_set(k, v))
        tables.overwrite_partitions(spark.range(100, 102).select(F.col("id"), F.lit(1).alias("p")), name)
    finally:
        spark.conf.set = original_set
    assert "spark.sql.sources.partitionOverwriteMode" not in seen
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 2, 3, 5, 6, 8, 100, 101]


def test_reload_keeps_a_column_that_only_the_new_delivery_has(spark):
    from cabflow.plans import bronze

    lake = Lake(bronze_db="bronze_new_column")
    rows = edge_deliveries(spark)
    bronze.build_bronze(spark, {"yellow": rows}, lake)
    year, month = rows.select("file_year", "file_month").first()
    again = {"yellow": rows.withColumn("meter_model", F.lit("made up"))}
    bronze.reload_file_period(spark, again, Period(year, month), lake)
    table = spark.table(lake.bronze())
    inside = (F.col("_year") == year) & (F.col("_month") == month)
    assert table.filter(inside & F.col("meter_model").isNull()).count() == 0
    assert table.filter(~inside & F.col("meter_model").isNotNull()).count() == 0
    assert table.count() == rows.count()


def test_upsert_completes_a_replacement_that_failed(spark, monkeypatch):
    from cabflow.plans import maintenance

    # Made-up trips and one correction.
    trips = "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, tip_amount double"
    at = datetime(2023, 1, 5, 8), datetime(2023, 1, 5, 9)
    maintenance.write_trip_records(spark.createDataFrame([(1, *at, 7, 1.0), (2, *at, 7, 2.0)], trips), "trip_failures")
    updates = spark.createDataFrame([(1, *at, 7, 5.0, 1, at[1])], trips + ", update_id bigint, updated_at timestamp_ntz")

    def broken(*args):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "overwrite_partitions", broken)
        with pytest.raises(OSError):
            maintenance.upsert_trip_updates(spark, "trip_failures", updates)
    assert spark.table("trip_failures__staged").count() == 2
    result = maintenance.upsert_trip_updates(spark, "trip_failures", updates)
    assert sorted(r.tip_amount for r in result.collect()) == [2.0, 5.0]
    assert not spark.catalog.tableExists("trip_failures__staged")


def test_history_as_of_now_equals_the_corrected_trips(spark, sf001):
    history = maintenance.trip_history(spark, sf001)
    corrected = maintenance.upsert_trip_updates(spark, sf001)
    now = plans.trips_as_of(history, datetime(2030, 1, 1)).select(*corrected.columns)
    assert now.exceptAll(corrected).isEmpty() and corrected.exceptAll(now).isEmpty()
    assert plans.trips_as_of(history, datetime(2000, 1, 1)).filter("update_id is not null").isEmpty()


def test_silver_months_are_stored_in_few_files(spark, sf001):
    layers.build_silver(spark, sf001)
    assert len(spark.table(DEFAULT_LAKE.silver()).inputFiles()) == 5


def test_restating_again_changes_no_figure(spark, sf001):
    first = maintenance.restate_gold(spark, sf001).collect()
    updates, lake = deliveries.inputs.table(spark, sf001, "trip_updates"), maintenance.RESTATED_LAKE
    again = plans.restate_gold(spark, updates, lake).collect()
    after = {(r.trip_year, r.trip_month): (r.trips_after, round(r.mean_after, 6)) for r in first}
    assert {(r.trip_year, r.trip_month): (r.trips_before, round(r.mean_before, 6)) for r in again} == after
    assert {(r.trip_year, r.trip_month): (r.trips_after, round(r.mean_after, 6)) for r in again} == after
    gold = spark.table(lake.gold("monthly_mean_total"))
    assert {(r.trip_year, r.trip_month): r.qtd_corridas for r in gold.collect()} == {k: v[0] for k, v in after.items()}


def test_corrections_outlast_a_reload_and_a_replay(spark, sf001):
    maintenance.restate_gold(spark, sf001)
    lake, layouts = maintenance.RESTATED_LAKE, deliveries.inputs.yellow_layouts(spark, sf001)
    corrected = sorted(map(str, silver.read_silver(spark, lake.silver()).collect()))
    assert corrected != sorted(map(str, deliveries.inputs.yellow_silver(spark, sf001).collect()))
    for again in (lambda: plans.reprocess_file_period(spark, layouts, Period(2023, 3), lake), lambda: plans.replay_from_landing(spark, layouts, lake)):
        again()
        assert sorted(map(str, silver.read_silver(spark, lake.silver()).collect())) == corrected


def test_partitioned_writes_do_not_sort_their_rows(spark, monkeypatch):
    name = "sink_checks.unsorted"
    rows = spark.range(40).select(F.col("id"), (F.col("id") % 20).cast("int").alias("p"))
    tables.overwrite_table(rows, name, ["p"])
    before, plans_seen, insert = spark.conf.get(tables.OPEN_FILES_KEY, None), [], DataFrameWriter.insertInto

    def explained(writer, table, overwrite=None):
        plans_seen.append(spark.sql(f"EXPLAIN INSERT INTO {table} SELECT id, CAST(id % 20 AS INT) FROM range(40)").first()[0])
        insert(writer, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explained)
    tables.append_rows(rows, name)
    tables.overwrite_partitions(rows.filter("p = 3"), name)
    assert len(plans_seen) == 2 and not any("Sort" in plan for plan in plans_seen)
    assert spark.conf.get(tables.OPEN_FILES_KEY, None) == before
    # More partitions than files kept open: every row arrives all the same.
    assert sorted(r.id for r in spark.table(name).collect()) == sorted([*range(40), *(i for i in range(40) if i % 20 != 3)])
