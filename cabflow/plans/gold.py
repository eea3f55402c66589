"""Silver to gold: the two questions, as DataFrames and as Spark SQL.

Question 1: the mean total amount per trip, and the trip count, for each
pickup month.  Question 2: the mean passenger count, and the trip count, for
each pickup hour of day in May 2023, all days pooled.  Both are tiny grouped
aggregates; Spark reads only the columns they use and, on the silver table,
only the partitions they filter on.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.config import (
    DEFAULT_LAKE,
    QUESTION_MONTH,
    SERVING_RANGE,
    TRIP_HOUR_COL,
    TRIP_MONTH_COL,
    TRIP_YEAR_COL,
    YELLOW,
    Fleet,
    Lake,
    Period,
)
from cabflow.functions.calendar import micros_since
from cabflow.functions.stats import exact_mean_sql
from cabflow.operators.aggregates import mean_and_count
from cabflow.operators.filters import select_period
from cabflow.sinks.tables import ensure_namespace, publish_aggregate

MONTH_KEYS = (TRIP_YEAR_COL, TRIP_MONTH_COL)

# Means as one SQL expression, shared by the DataFrame and SQL forms: money
# is averaged exactly in cents, passenger counts as integers.
MONEY_MEAN_SQL = exact_mean_sql("total_amount", value_decimals=2)
PASSENGER_MEAN_SQL = exact_mean_sql("passenger_count", value_decimals=0)

# Spark SQL forms of the two questions over a table or view named {source}.
MONTHLY_MEAN_TOTAL_SPARK_SQL = f"""
SELECT trip_year, trip_month,
       {MONEY_MEAN_SQL} AS media_total_amount,
       COUNT(*) AS qtd_corridas
FROM {{source}}
GROUP BY trip_year, trip_month
ORDER BY trip_year, trip_month
"""

HOURLY_MEAN_PASSENGERS_SPARK_SQL = f"""
SELECT trip_hour,
       {PASSENGER_MEAN_SQL} AS media_passenger_count,
       COUNT(*) AS qtd_corridas
FROM {{source}}
WHERE trip_year = {{year}} AND trip_month = {{month}}
GROUP BY trip_hour
ORDER BY trip_hour
"""

# The same questions without the trip count, as analysts query the silver table.
MONTHLY_AVG_TOTAL_SPARK_SQL = f"""
SELECT trip_year, trip_month, {MONEY_MEAN_SQL} AS avg_total_amount
FROM {{source}}
GROUP BY trip_year, trip_month
ORDER BY trip_year, trip_month
"""

HOURLY_AVG_PASSENGERS_SPARK_SQL = f"""
SELECT trip_hour, {PASSENGER_MEAN_SQL} AS avg_passenger_count
FROM {{source}}
WHERE trip_year = {{year}} AND trip_month = {{month}}
GROUP BY trip_hour
ORDER BY trip_hour
"""


def monthly_mean_total(silver: DataFrame) -> DataFrame:
    """Question 1 as a DataFrame: ``trip_year, trip_month, media_total_amount, qtd_corridas``."""
    return mean_and_count(silver, MONTH_KEYS, "total_amount", "media_total_amount", 2)


def hourly_mean_passengers(silver: DataFrame, period: Period = QUESTION_MONTH, pickup_range: bool = True) -> DataFrame:
    """Question 2 as a DataFrame: ``trip_hour, media_passenger_count, qtd_corridas``.

    ``pickup_range`` restates the month as a pickup range for scans of
    deliveries; over the partitioned silver table the month columns suffice.
    """
    rows = select_period(silver, period, pickup_range=pickup_range)
    return mean_and_count(rows, [TRIP_HOUR_COL], "passenger_count", "media_passenger_count", 0)


def hourly_mean_passengers_by_month(silver: DataFrame) -> DataFrame:
    """Question 2 for every pickup month at once."""
    return mean_and_count(silver, [*MONTH_KEYS, TRIP_HOUR_COL], "passenger_count", "media_passenger_count", 0)


def monthly_mean_total_by_vendor(silver: DataFrame) -> DataFrame:
    """Question 1 per technology provider: mean total and trips per pickup month and ``VendorID``."""
    return mean_and_count(silver, [*MONTH_KEYS, "VendorID"], "total_amount", "media_total_amount", 2)


def zone_monthly_totals(zoned_silver: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """Trips and mean total per pickup month and pickup zone.

    Zones are heavily skewed (an airport zone holds about a tenth of all
    trips); the mean and count are algebraic, so every map task sends one
    partial row per zone and month, and the hot zone costs no more than any
    other.
    """
    return mean_and_count(zoned_silver, [*MONTH_KEYS, zone], "total_amount", "media_total_amount", 2)


def borough_flows(zoned_silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean total and mean passengers per pickup month, pickup borough and dropoff borough.

    ``zones`` has one row per ``LocationID`` with its ``borough``; a zone without
    one counts as borough NULL, a group of its own.  Trips are summed per pair
    of zones before the lookup, so the joins see a few rows per pair, not trips.
    """
    pairs = zoned_silver.groupBy(*MONTH_KEYS, "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total"), F.sum("passenger_count").alias("passengers")
    )
    for zone, borough in (("PULocationID", "pickup_borough"), ("DOLocationID", "dropoff_borough")):
        pairs = pairs.join(zones.select(F.col("LocationID").alias(zone), F.col("borough").alias(borough)), zone, "left")
    trips = F.sum("trips")
    return pairs.groupBy(*MONTH_KEYS, "pickup_borough", "dropoff_borough").agg(
        trips.alias("qtd_corridas"),
        (F.sum("total") / trips).alias("media_total_amount"),
        (F.sum("passengers") / trips).alias("media_passenger_count"),
    )


WEEKDAY_COL = "pickup_weekday"


def hourly_mean_passengers_by_weekday(silver: DataFrame, fleet: Fleet = YELLOW) -> DataFrame:
    """Question 2 per weekday: mean passengers and trips per pickup month, weekday and hour.

    ``pickup_weekday`` is Spark's ``dayofweek`` of the pickup: 1 Sunday to 7 Saturday.
    """
    with_day = silver.withColumn(WEEKDAY_COL, F.dayofweek(fleet.pickup))
    keys = [*MONTH_KEYS, WEEKDAY_COL, TRIP_HOUR_COL]
    return mean_and_count(with_day, keys, "passenger_count", "media_passenger_count", 0)


def trip_duration_profile(silver: DataFrame, fleet: Fleet = YELLOW, accuracy: int = 10000) -> DataFrame:
    """Per pickup month: trips and the approximate median and 95th percentile of trip minutes.

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges sketches across tasks, so a month of any size costs a fixed
    amount of memory; an exact percentile would hold every value of the
    month in one task.  The rank error is at most ``1 / accuracy`` of the
    month's trips.
    """
    start, end = (micros_since(SERVING_RANGE.start(), time) for time in (fleet.pickup, fleet.dropoff))
    minutes = F.floor((end - start) / 1_000_000) / 60.0
    quantiles = F.percentile_approx(minutes, [0.5, 0.95], accuracy)
    return (
        silver.groupBy(*MONTH_KEYS)
        .agg(F.count(F.lit(1)).alias("trips"), quantiles.alias("_q"))
        .select(
            *MONTH_KEYS,
            "trips",
            F.col("_q")[0].alias("median_minutes"),
            F.col("_q")[1].alias("p95_minutes"),
        )
        .orderBy(*MONTH_KEYS)
    )


def pooled(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Rows of several fleets' silver tables together (each deduplicated on its own)."""
    result = frames[0].select(*columns)
    for f in frames[1:]:
        result = result.unionByName(f.select(*columns))
    return result


def sql_over(spark: SparkSession, source: str, template: str, period: Period = QUESTION_MONTH) -> DataFrame:
    """Run a question template over a table or view name."""
    return spark.sql(template.format(source=source, year=period.year, month=period.month))


def sql_over_frame(spark: SparkSession, df: DataFrame, view: str, template: str, period: Period = QUESTION_MONTH) -> DataFrame:
    """Expose ``df`` as session view ``view`` and run a question template over it."""
    df.createOrReplaceTempView(view)
    return sql_over(spark, view, template, period)


def same_answer(a: DataFrame, b: DataFrame) -> bool:
    """True when two answers hold the same rows.

    First compares the optimized plans, which needs no data; when they differ
    the (small) answers are compared row by row.
    """
    if a.sameSemantics(b):
        return True
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@dataclass
class GoldBuild:
    tables: dict[str, int]

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = list(self.tables.items())
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


class AnswerMismatchError(AssertionError):
    """The DataFrame and SQL forms of a question disagree."""


def build_gold(
    spark: SparkSession,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    period: Period = QUESTION_MONTH,
) -> GoldBuild:
    """Answer both questions from the silver table and replace the two gold tables.

    Each question is computed through the DataFrame form and checked against
    the SQL form over a session view of silver.  The rows written to each
    table are counted while it is written.
    """
    silver = spark.table(lake.silver(fleet))
    view = f"_cabflow_silver_{uuid.uuid4().hex}"
    q1 = monthly_mean_total(silver)
    q2 = hourly_mean_passengers(silver, period, pickup_range=False)
    try:
        q1_sql = sql_over_frame(spark, silver, view, MONTHLY_MEAN_TOTAL_SPARK_SQL, period)
        q2_sql = sql_over(spark, view, HOURLY_MEAN_PASSENGERS_SPARK_SQL, period)
        for name, a, b in (("question 1", q1, q1_sql), ("question 2", q2, q2_sql)):
            if not same_answer(a, b):
                raise AnswerMismatchError(f"{name}: DataFrame and SQL answers differ")
    finally:
        spark.catalog.dropTempView(view)
    ensure_namespace(spark, lake.gold_db)
    counts = {}
    for key, frame in (("monthly_mean_total", q1), ("hourly_mean_passengers", q2)):
        name = lake.gold(key)
        written = Observation(f"gold_{key}")
        publish_aggregate(frame.observe(written, F.count(F.lit(1)).alias("rows")), name, lake.table_format)
        counts[name] = int(written.get["rows"])
    return GoldBuild(counts)
