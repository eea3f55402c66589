"""Landing to bronze: drifted layouts on real Parquet files, lineage, reloads and appends."""

from __future__ import annotations

import time
from datetime import datetime

import pytest
from edge_rows import EDGE_ROWS, YELLOW_SCHEMA, edge_deliveries
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cabflow.config import DEFAULT_LAKE, Period
from cabflow.jobs import deliveries, layers, maintenance
from cabflow.operators.projections import (
    MissingColumnsError,
    normalize_types,
    rename_drifted_columns,
    tag_period,
    tag_source_file,
)
from cabflow.plans import bronze
from cabflow.sinks.tables import overwrite_table
from cabflow.sources.landing import (
    PeriodNotDeliveredError,
    RequiredColumnsError,
    check_required_columns,
    scan_period,
    scan_period_files,
)

BRONZE_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "extra_note", "_source_file", "_ingestion_timestamp", "_year", "_month",
]


def _older_layout(df):
    """The current layout rewritten in the older physical layout (drifted names and types)."""
    return (
        df.withColumnRenamed("airport_fee", "Airport_fee")
        .withColumns(
            {
                "VendorID": F.col("VendorID").cast("int"),
                "PULocationID": F.col("PULocationID").cast("int"),
                "DOLocationID": F.col("DOLocationID").cast("int"),
                "payment_type": F.col("payment_type").cast("int"),
                "passenger_count": F.col("passenger_count").cast("bigint"),
                "RatecodeID": F.col("RatecodeID").cast("bigint"),
            }
        )
    )


@pytest.fixture()
def drifted_landing(spark, fresh_dir):
    """A landing folder year=2023/month=MM/ holding one layout variant per month."""
    rows = edge_deliveries(spark)
    by_month = {m: rows.filter(F.col("file_month") == m).drop("file_name", "file_year", "file_month") for m in range(1, 6)}
    root = fresh_dir / "landing"

    def folder(m):
        return f"{root}/yellow_tripdata/year=2023/month={m:02d}"

    by_month[1].coalesce(1).write.parquet(folder(1))
    _older_layout(by_month[2]).coalesce(1).write.parquet(folder(2))
    old3 = _older_layout(by_month[3])
    old3.select(*reversed(old3.columns)).coalesce(1).write.parquet(folder(3))
    _older_layout(by_month[4]).withColumn("extra_note", F.lit(" Note ")).coalesce(1).write.parquet(folder(4))
    _older_layout(by_month[5]).repartition(2).write.parquet(folder(5))
    return str(root)


def test_drifted_months_load_into_one_schema_with_lineage(spark, drifted_landing):
    frames = []
    for m in range(1, 6):
        month = scan_period_files(spark, drifted_landing, "yellow_tripdata", 2023, m)
        assert "year" not in month.columns and "month" not in month.columns
        frames.append(bronze.normalize_layout(_tag(month, m)))
    rows = bronze.order_bronze_columns(bronze.tag_ingestion_time(bronze.union_drifted(frames)))
    assert rows.count() == len(EDGE_ROWS)
    types = dict(rows.dtypes)
    assert types["VendorID"] == "bigint" and types["passenger_count"] == "double" and types["airport_fee"] == "double"
    assert rows.filter(F.col("_month") != 4).filter(F.col("extra_note").isNotNull()).count() == 0
    files = {r[0] for r in rows.select("_source_file").distinct().collect()}
    assert len([f for f in files if "month=05" in f]) == 2
    assert all(f.startswith("file:") and f.endswith(".parquet") for f in files)
    assert rows.select("_ingestion_timestamp").distinct().count() == 1


def _tag(month_df, m):
    return tag_period(tag_source_file(month_df), 2023, m)


def test_a_missing_month_is_an_error(spark, drifted_landing):
    with pytest.raises(AnalysisException):
        scan_period_files(spark, drifted_landing, "yellow_tripdata", 2023, 7).schema


def test_a_layout_without_a_cast_column_fails(spark):
    df = edge_deliveries(spark).drop("RatecodeID")
    with pytest.raises(MissingColumnsError):
        normalize_types(df)
    with pytest.raises(RequiredColumnsError, match="RatecodeID"):
        check_required_columns({"broken": df})


def test_rename_only_when_current_name_absent(spark):
    current = edge_deliveries(spark)
    both = current.select(*current.columns, F.lit(1.0).alias("Airport_fee"))
    assert rename_drifted_columns(both).columns == both.columns
    older = _older_layout(edge_deliveries(spark))
    renamed = rename_drifted_columns(older)
    assert "airport_fee" in renamed.columns and "Airport_fee" not in renamed.columns
    assert renamed.columns.index("airport_fee") == older.columns.index("Airport_fee")


def test_build_bronze_schema_order_and_lineage(spark, sf001):
    start = datetime.now()
    table = layers.build_bronze(spark, sf001)
    end = datetime.now()
    assert table.columns == BRONZE_COLUMNS
    assert dict(table.dtypes)["_ingestion_timestamp"] == "timestamp"
    stamps = table.select("_ingestion_timestamp").distinct().collect()
    assert len(stamps) == 1
    assert start.replace(microsecond=0) <= stamps[0][0].replace(tzinfo=None) <= end
    landing = spark.read.parquet(f"{sf001}/yellow_trips.parquet").count() + spark.read.parquet(
        f"{sf001}/yellow_trips_alt.parquet"
    ).count()
    assert table.count() == landing
    mismatched = table.filter(~F.col("_source_file").endswith(F.format_string("%04d-%02d.parquet", "_year", "_month")))
    assert mismatched.count() == 0


def test_bronze_equals_its_frame_apart_from_ingestion_time(spark, sf001):
    table = layers.build_bronze(spark, sf001).drop("_ingestion_timestamp")
    frame = bronze.bronze_frame(deliveries.inputs.yellow_layouts(spark, sf001)).drop("_ingestion_timestamp")
    assert table.exceptAll(frame).isEmpty() and frame.exceptAll(table).isEmpty()


def test_overwrite_replaces_partitions_and_columns(spark, sf001):
    name = DEFAULT_LAKE.bronze()
    stale = spark.range(3).select(F.col("id").alias("stale"), F.lit(1999).alias("_year"), F.lit(1).alias("_month"))
    overwrite_table(stale, name, ["_year", "_month"])
    assert spark.table(name).count() == 3
    layers.build_bronze(spark, sf001)
    table = spark.table(name)
    assert table.filter(F.col("_year") == 1999).isEmpty()
    assert "stale" not in table.columns


def test_reload_one_month_leaves_other_partitions_untouched(spark, sf001):
    first = maintenance.reload_month_partitions(spark, sf001)
    stamps = {(r._year, r._month): r.t for r in first.groupBy("_year", "_month").agg(F.max("_ingestion_timestamp").alias("t")).collect()}
    time.sleep(1.1)
    layouts = deliveries.inputs.yellow_layouts(spark, sf001)
    bronze.reload_file_period(spark, layouts, Period(2023, 3))
    again = bronze.read_bronze(spark, DEFAULT_LAKE.bronze())
    after = {(r._year, r._month): r.t for r in again.groupBy("_year", "_month").agg(F.max("_ingestion_timestamp").alias("t")).collect()}
    assert set(after) == set(stamps)
    for key, value in after.items():
        if key == (2023, 3):
            assert value > stamps[key]
        else:
            assert value == stamps[key]
    full = bronze.bronze_frame(layouts).drop("_ingestion_timestamp")
    got = again.drop("_ingestion_timestamp")
    assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()


def test_ingest_new_files_appends_once(spark, sf001):
    table = maintenance.ingest_new_files(spark, sf001)
    total = table.count()
    layouts = deliveries.inputs.yellow_layouts(spark, sf001)
    assert total == sum(df.count() for df in layouts.values())
    assert table.columns == BRONZE_COLUMNS
    assert bronze.ingest_new_files(spark, layouts) == []
    assert spark.table(DEFAULT_LAKE.bronze()).count() == total


def test_scan_period_picks_the_layout_holding_it(spark, sf001):
    layouts = deliveries.inputs.yellow_layouts(spark, sf001)
    may = scan_period(layouts, 2023, 5)
    assert may.columns == layouts["yellow_trips_alt"].columns
    jan = scan_period(layouts, 2023, 1)
    assert jan.columns == layouts["yellow_trips"].columns
    with pytest.raises(PeriodNotDeliveredError):
        scan_period(layouts, 2023, 9)


def test_edge_schema_is_the_current_layout(spark):
    assert edge_deliveries(spark).schema.simpleString().replace("struct<", "").startswith("VendorID:bigint")
    assert len(YELLOW_SCHEMA.split(",")) == 22


def test_own_period_job_equals_a_plain_python_filter(spark, sf001):
    got = deliveries.require_own_period(spark, sf001)
    assert got.columns == BRONZE_COLUMNS
    frame = bronze.bronze_frame(deliveries.inputs.yellow_layouts(spark, sf001))
    kept = [
        r
        for r in frame.collect()
        if r.tpep_pickup_datetime is not None
        and (r.tpep_pickup_datetime.year, r.tpep_pickup_datetime.month) == (r._year, r._month)
    ]
    assert got.count() == len(kept)
    assert got.drop("_ingestion_timestamp").exceptAll(
        spark.createDataFrame(kept, frame.schema).drop("_ingestion_timestamp")
    ).isEmpty()


def test_tag_ingestion_time_is_one_value_between_start_and_end(spark, sf001):
    start = datetime.now()
    tagged = deliveries.tag_ingestion_time(spark, sf001)
    rows = tagged.select("_ingestion_timestamp").distinct().collect()
    end = datetime.now()
    assert len(rows) == 1
    assert start.replace(microsecond=0) <= rows[0][0].replace(tzinfo=None) <= end
    source = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    assert tagged.columns == [*source.columns, "_ingestion_timestamp"]
    assert tagged.drop("_ingestion_timestamp").exceptAll(source).isEmpty()


def test_green_bronze_keeps_the_delivery_as_it_is(spark, sf001):
    delivered = spark.read.parquet(f"{sf001}/green_trips.parquet")
    bronze = layers.green_bronze(spark, sf001)
    trip = [c for c in delivered.columns if not c.startswith("file_")]
    assert bronze.columns == [*trip, "_source_file", "_ingestion_timestamp", "_year", "_month"]
    assert [bronze.schema[c].dataType for c in trip] == [delivered.schema[c].dataType for c in trip]
    landed = bronze.drop("_ingestion_timestamp")
    expected = delivered.select(*trip, "file_name", "file_year", "file_month")
    assert landed.exceptAll(expected).isEmpty() and expected.exceptAll(landed).isEmpty()
