"""Hand-built delivery rows at the boundary of every cleaning rule.

The trips are made up for the tests.  Each row names the first rule that
removes it (``keep`` when it reaches silver).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# n, file_month, VendorID, passenger_count, total_amount, pickup, dropoff, PULocationID, outcome
EDGE_ROWS = [
    (1, 1, 1, 1.0, 10.0, "2023-01-01 00:00:00", "2023-01-01 00:10:00", 10, "keep"),
    (2, 1, 1, 1.0, 10.0, "2023-01-01 00:00:00", "2023-01-01 00:10:00", 10, "dedupe"),
    (3, 1, 1, 1.0, 10.0, "2023-01-01 00:00:00", "2023-01-01 00:10:00", 99, "dedupe"),
    (4, 1, 1, 1.9, 10.0, "2023-01-01 00:00:00", "2023-01-01 00:10:00", 10, "dedupe"),
    (5, 1, 2, 2.0, 0.0, "2023-01-15 12:00:00", "2023-01-15 12:00:00", 10, "keep"),
    (6, 1, 2, None, 20.0, "2023-01-16 09:00:00", "2023-01-16 09:10:00", 10, "passengers"),
    (7, 1, 2, 0.0, 20.0, "2023-01-17 09:00:00", "2023-01-17 09:10:00", 10, "passengers"),
    (8, 1, 2, 0.9, 20.0, "2023-01-18 09:00:00", "2023-01-18 09:10:00", 10, "passengers"),
    (9, 2, 1, 1.0, -5.0, "2023-02-01 09:00:00", "2023-02-01 09:10:00", 10, "amount"),
    (10, 2, 1, 1.0, None, "2023-02-02 09:00:00", "2023-02-02 09:10:00", 10, "amount"),
    (11, 2, 1, 1.0, 15.0, "2023-02-03 09:00:00", "2023-02-03 08:59:59", 10, "chronology"),
    (12, 2, 1, 1.0, 15.0, None, "2023-02-04 09:10:00", 10, "chronology"),
    (13, 2, 1, 1.0, 15.0, "2023-02-05 09:00:00", None, 10, "chronology"),
    (14, 1, 1, 1.0, 15.0, "2022-12-31 23:59:59", "2023-01-01 00:10:00", 10, "period"),
    (15, 5, 1, 1.0, 15.0, "2023-06-01 00:00:00", "2023-06-01 00:10:00", 10, "period"),
    (16, 2, 1, 3.0, 20.0, "2023-01-31 23:50:00", "2023-02-01 00:05:00", 10, "keep"),
    (17, 3, None, 1.0, 30.0, "2023-03-12 02:30:00", "2023-03-12 03:45:00", 10, "keep"),
    (18, 4, 1, 1.0, float("nan"), "2023-04-10 10:00:00", "2023-04-10 10:10:00", 10, "keep"),
    (19, 5, 1, 1.0, 10.0, "2023-05-10 08:00:00", "2023-05-10 08:10:00", 10, "keep"),
    (20, 5, 2, 2.0, 20.0, "2023-05-11 08:30:00", "2023-05-11 08:40:00", 10, "keep"),
    (21, 5, 2, 2.0, 20.01, "2023-05-12 08:59:59", "2023-05-12 09:10:00", 10, "keep"),
    (22, 5, 1, 4.0, 50.0, "2023-05-31 23:59:59", "2023-06-01 00:20:00", 10, "keep"),
]

YELLOW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, "
    "file_name string, file_year int, file_month int"
)


def _ts(text: str | None) -> datetime | None:
    return None if text is None else datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def yellow_row(vendor, passengers, total, pickup, dropoff, pu=10, file_month=1, file_year=2023):
    """One delivery row in the current yellow layout; columns not under test are constants."""
    return (
        vendor, _ts(pickup), _ts(dropoff), passengers, 1.5, 1.0, "N", pu, 20, 1,
        10.0, 0.5, 0.5, 1.0, 0.0, 0.3, total, 2.5, 0.0,
        f"yellow_tripdata_{file_year:04d}-{file_month:02d}.parquet", file_year, file_month,
    )


def edge_deliveries(spark: SparkSession) -> DataFrame:
    rows = [yellow_row(v, p, t, pu_, do_, pu, fm) for (_, fm, v, p, t, pu_, do_, pu, _) in EDGE_ROWS]
    return spark.createDataFrame(rows, YELLOW_SCHEMA)
