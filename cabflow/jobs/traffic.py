"""Jobs on trips with their zones: taxis on the road, waits and supply, routes, revenue, and the clustered trip table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import DEFAULT_LAKE
from cabflow.jobs import inputs
from cabflow.jobs.inputs import zoned_trips
from cabflow.plans import clustering, demand, revenue, routes, traffic
from cabflow.sinks.tables import publish_aggregate, read_table

LAKE = DEFAULT_LAKE
FORECAST_FROM = datetime(2023, 5, 25)
CLUSTERED_TABLE = f"{LAKE.silver()}_by_zone"
REVENUE_CUBE_TABLE = f"{LAKE.gold_db}.revenue_cube"
ROUTE_SUMMARIES_TABLE = f"{LAKE.gold_db}.monthly_routes"


def taxis_on_road(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many taxis are on the road with passengers at any minute, per zone of pickup."""
    return traffic.taxis_on_road(zoned_trips(spark, source_dir))


def next_pickup_in_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each trip, when the next passenger is picked up in the zone where it ended."""
    return traffic.next_pickup_in_zone(zoned_trips(spark, source_dir))


def pickup_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where and at which hours passengers are picked up without a taxi having just become free there."""
    return traffic.pickup_supply(zoned_trips(spark, source_dir))


def total_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and percentiles of the total amount per trip for each month."""
    return revenue.total_percentiles(inputs.yellow_silver(spark, source_dir))


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and trips by every combination of month, borough, hour and provider; the gold table read back."""
    cube = revenue.revenue_cube(zoned_trips(spark, source_dir), inputs.table(spark, source_dir, inputs.TAXI_ZONES))
    publish_aggregate(cube, REVENUE_CUBE_TABLE, LAKE.table_format)
    return read_table(spark, REVENUE_CUBE_TABLE)


def busiest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest routes of each month."""
    return routes.busiest_routes(zoned_trips(spark, source_dir))


def distinct_routes_by_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many different routes any range of months has, from one written summary a month."""
    routes.write_route_summaries(zoned_trips(spark, source_dir), ROUTE_SUMMARIES_TABLE, LAKE.table_format)
    return routes.distinct_routes_by_range(spark, ROUTE_SUMMARIES_TABLE)


def cluster_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips with their zones in a table laid out for queries by zone and time; read back."""
    clustering.write_clustered(zoned_trips(spark, source_dir), CLUSTERED_TABLE, table_format=LAKE.table_format)
    return clustering.read_clustered(spark, CLUSTERED_TABLE)


def forecast_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups of each zone forecast for every hour of 25 to 31 May 2023, beside what happened."""
    return demand.forecast_zone_demand(zoned_trips(spark, source_dir), FORECAST_FROM)


# Expected-rows SQL (DuckDB) of the jobs above, over the source tables as views.

WITH_ZONED_TRIPS_SQL = f"""WITH {inputs.LANDING_ROWS_SQL},
typed AS (
  SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS VendorID, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour, PULocationID, DOLocationID
  FROM landing
),
trips AS (SELECT DISTINCT * FROM typed WHERE {inputs.SILVER_RULES_SQL})"""

TAXIS_ON_ROAD_SQL = f"""{WITH_ZONED_TRIPS_SQL},
minutes AS (
  SELECT PULocationID, unnest(generate_series(
           date_trunc('minute', tpep_pickup_datetime + INTERVAL '59.999999 seconds'),
           least(tpep_dropoff_datetime - INTERVAL '1 microsecond', TIMESTAMP '2023-05-31 23:59:00'), INTERVAL '1 minute')) AS minute
  FROM trips
)
SELECT PULocationID, minute, count(*) AS taxis FROM minutes GROUP BY ALL"""

NEXT_PICKUP_IN_ZONE_SQL = f"""{WITH_ZONED_TRIPS_SQL},
pickups AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS next_pickup_datetime FROM trips)
SELECT trips.*, next_pickup_datetime
FROM trips ASOF LEFT JOIN pickups ON DOLocationID = zone AND tpep_dropoff_datetime < next_pickup_datetime"""

PICKUP_SUPPLY_SQL = f"""{WITH_ZONED_TRIPS_SQL},
numbered AS (SELECT row_number() OVER () AS trip, * FROM trips),
supplied AS (
  SELECT b.trip, b.PULocationID, b.trip_hour, count(a.trip) AS suppliers
  FROM numbered b LEFT JOIN numbered a ON a.DOLocationID = b.PULocationID AND a.tpep_dropoff_datetime < b.tpep_pickup_datetime
    AND a.tpep_dropoff_datetime >= b.tpep_pickup_datetime - INTERVAL '5 minutes'
  GROUP BY ALL
)
SELECT PULocationID, trip_hour, count(*) AS qtd_corridas, CAST(sum(suppliers) AS BIGINT) AS supplying_pairs,
       count(*) FILTER (suppliers = 0) AS unsupplied
FROM supplied GROUP BY ALL"""


TOTAL_PERCENTILES_SQL = f"""{inputs.WITH_SILVER_SQL},
ranked AS (
  SELECT trip_year, trip_month, total_amount, count(*) OVER (PARTITION BY trip_year, trip_month) AS n,
         row_number() OVER (PARTITION BY trip_year, trip_month ORDER BY total_amount) AS position
  FROM silver
)
SELECT trip_year, trip_month,
       {", ".join(f"min(total_amount) FILTER (100 * position >= {p} * n) AS p{p}" for p in revenue.PERCENTS)}, count(*) AS qtd_corridas
FROM ranked GROUP BY ALL"""

REVENUE_CUBE_SQL = f"""{WITH_ZONED_TRIPS_SQL},
placed AS (
  SELECT {{'y': trip_year, 'm': trip_month}} AS month, borough AS pickup_borough, trip_hour, VendorID, total_amount
  FROM trips LEFT JOIN taxi_zones ON LocationID = PULocationID
)
SELECT grouping(month) = 0 AS by_month, grouping(pickup_borough) = 0 AS by_borough, grouping(trip_hour) = 0 AS by_hour,
       grouping(VendorID) = 0 AS by_vendor, month.y AS trip_year, month.m AS trip_month, pickup_borough, trip_hour, VendorID,
       count(*) AS qtd_corridas, sum(total_amount) AS soma_total_amount
FROM placed GROUP BY CUBE (month, pickup_borough, trip_hour, VendorID)"""

BUSIEST_ROUTES_SQL = f"""{WITH_ZONED_TRIPS_SQL},
counted AS (
  SELECT trip_year, trip_month, PULocationID, DOLocationID, count(*) AS qtd_corridas, avg(total_amount) AS media_total_amount
  FROM trips GROUP BY ALL
)
SELECT trip_year, trip_month, CAST(rank() OVER (PARTITION BY trip_year, trip_month ORDER BY qtd_corridas DESC) AS INTEGER) AS position,
       PULocationID, DOLocationID, qtd_corridas, media_total_amount
FROM counted QUALIFY position <= 10"""

# Exact numbers; the job's may differ by its summaries' error.
DISTINCT_ROUTES_BY_RANGE_SQL = f"""{WITH_ZONED_TRIPS_SQL},
ranges AS (SELECT CAST(f AS INTEGER) AS first_month, CAST(l AS INTEGER) AS last_month FROM range(1, 6) a(f), range(1, 6) b(l) WHERE f <= l)
SELECT first_month, last_month, CAST(count(DISTINCT (PULocationID, DOLocationID)) FILTER (PULocationID IS NOT NULL) AS DOUBLE) AS distinct_routes
FROM ranges LEFT JOIN trips ON trip_month BETWEEN first_month AND last_month GROUP BY ALL"""

CLUSTER_SILVER_SQL = f"{WITH_ZONED_TRIPS_SQL} SELECT * FROM trips"
