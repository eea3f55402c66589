"""Where the jobs find their inputs inside a source folder.

A source folder holds one Parquet table per delivered layout and the file
listings: ``yellow_trips`` (current yellow layout), ``yellow_trips_alt``
(older yellow layout), ``yellow_trips_2022`` (yellow deliveries of late 2022),
``green_trips``, ``trip_updates`` (re-delivered corrections), ``taxi_zones``
(the borough of each zone), ``remote_files`` (what the trip-data source publishes) and
``landed_files`` (what the landing zone holds).  Every delivery row carries
``file_name``, ``file_year`` and ``file_month``: the file that delivered it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import YELLOW, Fleet
from cabflow.plans.bronze import bronze_frame
from cabflow.plans.silver import silver_frame, zoned_silver_frame
from cabflow.sources.landing import read_layouts

YELLOW_LAYOUTS = ("yellow_trips", "yellow_trips_alt")
CURRENT_YELLOW_LAYOUT = "yellow_trips"
OLDER_YELLOW_LAYOUT = "yellow_trips_alt"
GREEN_LAYOUT = "green_trips"
TRIP_UPDATES = "trip_updates"
EARLIER_YELLOW_LAYOUT = "yellow_trips_2022"
TAXI_ZONES = "taxi_zones"
ZONES = ("PULocationID", "DOLocationID")
REMOTE_FILES = "remote_files"
LANDED_FILES = "landed_files"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def yellow_layouts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Both yellow layouts, each with its own physical schema."""
    return read_layouts(spark, source_dir, YELLOW_LAYOUTS)


def yellow_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows of all yellow deliveries, computed without writing."""
    return bronze_frame(yellow_layouts(spark, source_dir))


def yellow_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows of all yellow deliveries, computed without writing."""
    return silver_frame(yellow_bronze(spark, source_dir))


def zoned_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows of all yellow deliveries that keep both zones, computed without writing."""
    return zoned_silver_frame(yellow_bronze(spark, source_dir), ZONES)


def green_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, GREEN_LAYOUT)


def fleet_silver(spark: SparkSession, source_dir: str, fleet: Fleet) -> DataFrame:
    """Silver rows of one fleet's deliveries, computed without writing.

    The green layout is cleaned straight from its delivery: it has a single
    layout and no bronze table of its own.
    """
    if fleet == YELLOW:
        return yellow_silver(spark, source_dir)
    return silver_frame(green_delivery(spark, source_dir), fleet)


# Expected-rows SQL (DuckDB dialect) over the source tables registered as views
# under their names.  The fragments below are common table expressions the
# per-job expected-rows queries are built from; tests compare each job with
# its query.

# Both yellow layouts in bronze types, matched by name, file columns kept.
LANDING_ROWS_SQL = """
landing AS (
  SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
         CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
         CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
         CAST(airport_fee AS DOUBLE) AS airport_fee, CAST(NULL AS VARCHAR) AS extra_note,
         file_name, file_year, file_month
  FROM yellow_trips
  UNION ALL
  SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE), store_and_fwd_flag,
         CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), CAST(payment_type AS BIGINT),
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, CAST("Airport_fee" AS DOUBLE), extra_note, file_name, file_year, file_month
  FROM yellow_trips_alt
)"""

# The eight typed serving columns plus the file columns; counts truncate toward zero.
TYPED_ROWS_SQL = """
typed AS (
  SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS VendorID,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         CAST(total_amount AS DOUBLE) AS total_amount,
         tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
         file_name, file_year, file_month
  FROM landing
)"""

# The four silver rules as one predicate over typed rows (NULL fails).
SILVER_RULES_SQL = """
  coalesce(passenger_count > 0, false)
  AND coalesce(total_amount >= 0, false)
  AND coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
               AND tpep_dropoff_datetime >= tpep_pickup_datetime, false)
  AND coalesce(trip_year = 2023 AND trip_month BETWEEN 1 AND 5, false)"""

SILVER_ROWS_SQL = f"""
silver AS (
  SELECT DISTINCT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         trip_year, trip_month, trip_hour
  FROM typed
  WHERE {SILVER_RULES_SQL}
)"""

WITH_SILVER_SQL = f"WITH {LANDING_ROWS_SQL},{TYPED_ROWS_SQL},{SILVER_ROWS_SQL}"


def rounded_mean_sql(col: str, money: bool) -> str:
    """Mean rounded half up to 2 decimals, exactly, for non-negative inputs.

    Money is summed in whole cents and counts as integers, so the rounding
    is done on an exact rational rather than on a floating-point mean.  Any
    NaN makes the mean NaN.
    """
    if money:
        cents = f"TRY_CAST(round({col} * 100) AS BIGINT)"
        exact = f"((2 * sum({cents}) + count(*)) // (2 * count(*))) / 100.0"
        return f"CASE WHEN bool_or(isnan({col})) THEN CAST('NaN' AS DOUBLE) ELSE CAST({exact} AS DOUBLE) END"
    return f"CAST(((200 * sum({col}) + count(*)) // (2 * count(*))) / 100.0 AS DOUBLE)"
