"""Reports whose shape a row hash cannot check: order, sampling, schemas, layout drift."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.jobs import deliveries, layers


def test_order_by_keys_is_ascending_on_year_month_hour(spark, sf001):
    rows = layers.order_by_keys(spark, sf001).collect()
    keys = [(r.trip_year, r.trip_month, r.trip_hour) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == deliveries.clean_trips(spark, sf001).count()


def test_preview_is_ten_distinct_silver_rows(spark, sf001):
    preview = layers.preview_rows(spark, sf001)
    rows = preview.collect()
    assert len(rows) == 10 and len(set(rows)) == 10
    assert preview.exceptAll(deliveries.clean_trips(spark, sf001)).isEmpty()
    assert layers.preview_rows(spark, sf001).collect() == rows


def test_schema_report_types(spark, sf001):
    report = {(r.layer, r.column_name): r.data_type for r in layers.schema_report(spark, sf001).collect()}
    bronze = {c: t for (layer, c), t in report.items() if layer == "bronze"}
    silver = {c: t for (layer, c), t in report.items() if layer == "silver"}
    for c in ("VendorID", "PULocationID", "DOLocationID", "payment_type"):
        assert bronze[c] == "bigint"
    for c in ("passenger_count", "RatecodeID", "trip_distance", "airport_fee", "total_amount", "tip_amount"):
        assert bronze[c] == "double"
    assert bronze["tpep_pickup_datetime"] == "timestamp_ntz"
    assert bronze["extra_note"] == bronze["_source_file"] == "string"
    assert bronze["_ingestion_timestamp"] == "timestamp"
    assert bronze["_year"] == bronze["_month"] == "int"
    assert len(bronze) == 24
    assert silver == {
        "VendorID": "int",
        "passenger_count": "int",
        "total_amount": "double",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "trip_year": "int",
        "trip_month": "int",
        "trip_hour": "int",
    }


def test_schema_drift_flags_both_airport_fee_spellings(spark, sf001):
    rows = {r.column_name: r for r in deliveries.landing_schema_drift(spark, sf001).collect()}
    assert rows["Airport_fee"].drifted and rows["airport_fee"].drifted
    assert rows["Airport_fee"].yellow_trips_type is None and rows["Airport_fee"].yellow_trips_alt_type == "double"
    assert rows["VendorID"].drifted and rows["VendorID"].yellow_trips_alt_type == "int"
    assert not rows["total_amount"].drifted


def test_required_columns_found_under_their_older_spelling(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in deliveries.check_required_columns(spark, sf001).collect()}
    assert rows[("yellow_trips_alt", "airport_fee")].found_as == "Airport_fee"
    assert rows[("yellow_trips", "airport_fee")].found_as == "airport_fee"
    assert all(r.found_as is not None for r in rows.values())
    assert len(rows) == 20


def test_builds_report_rows_per_partition(spark, sf001):
    from cabflow.jobs import inputs
    from cabflow.plans import bronze, silver

    b = bronze.build_bronze(spark, inputs.yellow_layouts(spark, sf001))
    counts = {(r._year, r._month): r.qtd for r in b.partition_counts.collect()}
    assert sum(counts.values()) == b.rows
    s = silver.build_silver(spark)
    assert sum(r.qtd for r in s.partition_counts.collect()) == s.rows_after


def test_checkpoint_root_is_the_configured_folder(spark, scratch):
    from cabflow.sinks.tables import checkpoint_root

    assert checkpoint_root(spark) == str(scratch / "checkpoints")


def test_trip_duration_profile_is_close_to_exact_quantiles(spark, sf001):
    from cabflow.jobs import questions

    profile = {(r.trip_year, r.trip_month): r for r in questions.trip_duration_profile(spark, sf001).collect()}
    silver = deliveries.clean_trips(spark, sf001).collect()
    by_month = {}
    for r in silver:
        minutes = (r.tpep_dropoff_datetime - r.tpep_pickup_datetime).total_seconds() / 60.0
        by_month.setdefault((r.trip_year, r.trip_month), []).append(minutes)
    assert set(profile) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        row = profile[month]
        assert row.trips == len(values)
        for q, got in ((0.5, row.median_minutes), (0.95, row.p95_minutes)):
            # The sketch returns a value whose rank is within 1/10000 of the requested one;
            # a value repeated several times covers a range of ranks.
            below = sum(1 for v in values if v < got) / len(values)
            upto = sum(1 for v in values if v <= got) / len(values)
            slack = 1.0 / len(values) + 1e-4
            assert below - slack <= q <= upto + slack


def test_rejects_and_passes_partition_the_typed_rows(spark, odd):
    from cabflow.jobs import inputs
    from cabflow.operators.projections import typed_trips
    from cabflow.plans.silver import rejected_rows, rule_failure_counts

    bronze = inputs.yellow_bronze(spark, odd)
    typed = typed_trips(bronze).count()
    reasons = {r.reject_reason: r.n for r in rejected_rows(bronze).groupBy("reject_reason").agg(F.count("*").alias("n")).collect()}
    counts = {r.rule: (r.failed, r.passed) for r in rule_failure_counts(bronze).collect()}
    assert sum(reasons.values()) + counts["all_four"][1] == typed
    assert reasons["passengers"] == counts["passengers"][0]
    assert set(reasons) <= {"passengers", "amount", "chronology", "period"}


def test_view_and_qualified_name_give_the_same_rows(spark, sf001):
    through_view = layers.sql_over_view(spark, sf001)
    by_name = spark.sql("SELECT * FROM silver.yellow_tripdata").select(*through_view.columns)
    assert through_view.exceptAll(by_name).isEmpty() and by_name.exceptAll(through_view).isEmpty()
    assert through_view.count() == deliveries.clean_trips(spark, sf001).count()
