"""Jobs answering the two questions and their variants, without writing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import (
    GREEN,
    QUESTION_MONTH,
    TRIP_HOUR_COL,
    TRIP_MONTH_COL,
    TRIP_YEAR_COL,
    YELLOW,
)
from cabflow.jobs import inputs
from cabflow.plans import gold, silver


def monthly_mean_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 1: mean total per trip and trip count for each pickup month."""
    return gold.monthly_mean_total(inputs.yellow_silver(spark, source_dir))


def hourly_mean_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 2: mean passengers and trip count per pickup hour of May 2023."""
    return gold.hourly_mean_passengers(inputs.yellow_silver(spark, source_dir), QUESTION_MONTH)


def hourly_mean_passengers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 2 for every pickup month."""
    return gold.hourly_mean_passengers_by_month(inputs.yellow_silver(spark, source_dir))


def monthly_mean_total_own_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 1 over trips delivered in the file of their own pickup month."""
    return gold.monthly_mean_total(silver.own_period_silver_frame(inputs.yellow_bronze(spark, source_dir)))


def monthly_mean_total_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 1 split by technology provider (a NULL vendor is its own group)."""
    return gold.monthly_mean_total_by_vendor(inputs.yellow_silver(spark, source_dir))


def trips_by_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean total per pickup month and pickup zone, over cleaned trips that keep their zone."""
    return gold.zone_monthly_totals(silver.zoned_silver_frame(inputs.yellow_bronze(spark, source_dir)))


def borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean total and mean passengers per pickup month between pickup and dropoff boroughs."""
    trips = silver.zoned_silver_frame(inputs.yellow_bronze(spark, source_dir), ("PULocationID", "DOLocationID"))
    return gold.borough_flows(trips, inputs.table(spark, source_dir, inputs.TAXI_ZONES))


def hourly_mean_passengers_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 2 per weekday (1 Sunday to 7 Saturday) in every pickup month."""
    return gold.hourly_mean_passengers_by_weekday(inputs.yellow_silver(spark, source_dir))


def trip_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup month: trips, approximate median and 95th-percentile trip minutes of silver trips."""
    return gold.trip_duration_profile(inputs.yellow_silver(spark, source_dir))


def _pooled(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    frames = [inputs.fleet_silver(spark, source_dir, fleet) for fleet in (YELLOW, GREEN)]
    return gold.pooled(frames, columns)


def monthly_mean_total_all_fleets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 1 over yellow and green silver rows pooled."""
    return gold.monthly_mean_total(_pooled(spark, source_dir, [TRIP_YEAR_COL, TRIP_MONTH_COL, "total_amount"]))


def hourly_mean_passengers_all_fleets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 2 over yellow and green May 2023 silver rows pooled."""
    cols = [TRIP_YEAR_COL, TRIP_MONTH_COL, TRIP_HOUR_COL, "passenger_count"]
    return gold.hourly_mean_passengers(_pooled(spark, source_dir, cols), QUESTION_MONTH)


# Expected-rows SQL (DuckDB) of the jobs above, over the source tables as views.

_Q1_BODY = f"""
SELECT trip_year, trip_month, {inputs.rounded_mean_sql('total_amount', money=True)} AS media_total_amount,
       count(*) AS qtd_corridas
FROM {{rows}} GROUP BY trip_year, trip_month ORDER BY trip_year, trip_month
"""

_Q2_BODY = f"""
SELECT trip_hour, {inputs.rounded_mean_sql('passenger_count', money=False)} AS media_passenger_count,
       count(*) AS qtd_corridas
FROM {{rows}} WHERE trip_year = 2023 AND trip_month = 5 GROUP BY trip_hour ORDER BY trip_hour
"""

MONTHLY_MEAN_TOTAL_SQL = inputs.WITH_SILVER_SQL + _Q1_BODY.format(rows="silver")

HOURLY_MEAN_PASSENGERS_SQL = inputs.WITH_SILVER_SQL + _Q2_BODY.format(rows="silver")

HOURLY_MEAN_PASSENGERS_BY_MONTH_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT trip_year, trip_month, trip_hour,
       {inputs.rounded_mean_sql('passenger_count', money=False)} AS media_passenger_count,
       count(*) AS qtd_corridas
FROM silver GROUP BY trip_year, trip_month, trip_hour ORDER BY trip_year, trip_month, trip_hour
"""

OWN_PERIOD_SILVER_ROWS_SQL = f"""
own_silver AS (
  SELECT DISTINCT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         trip_year, trip_month, trip_hour
  FROM typed
  WHERE coalesce(trip_year = file_year AND trip_month = file_month, false) AND {inputs.SILVER_RULES_SQL}
)"""

MONTHLY_MEAN_TOTAL_OWN_PERIOD_SQL = (
    f"WITH {inputs.LANDING_ROWS_SQL},{inputs.TYPED_ROWS_SQL},{OWN_PERIOD_SILVER_ROWS_SQL}"
    + _Q1_BODY.format(rows="own_silver")
)

GREEN_SILVER_ROWS_SQL = f"""
green_typed AS (
  SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS VendorID,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         CAST(total_amount AS DOUBLE) AS total_amount,
         lpep_pickup_datetime, lpep_dropoff_datetime,
         CAST(year(lpep_pickup_datetime) AS INTEGER) AS trip_year,
         CAST(month(lpep_pickup_datetime) AS INTEGER) AS trip_month,
         CAST(hour(lpep_pickup_datetime) AS INTEGER) AS trip_hour
  FROM green_trips
),
green_silver AS (
  SELECT DISTINCT * FROM green_typed
  WHERE coalesce(passenger_count > 0, false) AND coalesce(total_amount >= 0, false)
    AND coalesce(lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
                 AND lpep_dropoff_datetime >= lpep_pickup_datetime, false)
    AND coalesce(trip_year = 2023 AND trip_month BETWEEN 1 AND 5, false)
)"""

_POOLED_SQL = """
pooled AS (
  SELECT trip_year, trip_month, trip_hour, passenger_count, total_amount FROM silver
  UNION ALL
  SELECT trip_year, trip_month, trip_hour, passenger_count, total_amount FROM green_silver
)"""

MONTHLY_MEAN_TOTAL_BY_VENDOR_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT trip_year, trip_month, VendorID, {inputs.rounded_mean_sql('total_amount', money=True)} AS media_total_amount,
       count(*) AS qtd_corridas
FROM silver GROUP BY trip_year, trip_month, VendorID ORDER BY trip_year, trip_month, VendorID NULLS FIRST
"""

HOURLY_MEAN_PASSENGERS_BY_WEEKDAY_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT trip_year, trip_month, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_weekday, trip_hour,
       {inputs.rounded_mean_sql('passenger_count', money=False)} AS media_passenger_count, count(*) AS qtd_corridas
FROM silver GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
"""

TRIPS_BY_PICKUP_ZONE_SQL = f"""WITH {inputs.LANDING_ROWS_SQL},
typed AS (
  SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS VendorID,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         CAST(total_amount AS DOUBLE) AS total_amount,
         tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
         PULocationID
  FROM landing
),
zoned AS (SELECT DISTINCT * FROM typed WHERE {inputs.SILVER_RULES_SQL})
SELECT trip_year, trip_month, PULocationID,
       {inputs.rounded_mean_sql('total_amount', money=True)} AS media_total_amount, count(*) AS qtd_corridas
FROM zoned GROUP BY trip_year, trip_month, PULocationID ORDER BY 1, 2, 3
"""

BOROUGH_FLOWS_SQL = f"""WITH {inputs.LANDING_ROWS_SQL},
typed AS (
  SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS VendorID,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
         PULocationID, DOLocationID
  FROM landing
),
zoned AS (SELECT DISTINCT * FROM typed WHERE {inputs.SILVER_RULES_SQL})
SELECT trip_year, trip_month, p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS qtd_corridas,
       avg(total_amount) AS media_total_amount, avg(passenger_count) AS media_passenger_count
FROM zoned
LEFT JOIN taxi_zones p ON p.LocationID = PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = DOLocationID
GROUP BY ALL"""

MONTHLY_MEAN_TOTAL_ALL_FLEETS_SQL = (
    f"{inputs.WITH_SILVER_SQL},{GREEN_SILVER_ROWS_SQL},{_POOLED_SQL}" + _Q1_BODY.format(rows="pooled")
)

HOURLY_MEAN_PASSENGERS_ALL_FLEETS_SQL = (
    f"{inputs.WITH_SILVER_SQL},{GREEN_SILVER_ROWS_SQL},{_POOLED_SQL}" + _Q2_BODY.format(rows="pooled")
)
