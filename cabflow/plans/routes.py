"""Silver to gold: the busiest routes, and how many different ones any range of months has.

A route is a pair of pickup and dropoff zone; its direction matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.config import SERVING_RANGE, TRIP_MONTH_COL, TRIP_YEAR_COL, PeriodRange
from cabflow.sinks.tables import publish_aggregate

ROUTE = ("PULocationID", "DOLocationID")
#: Size of a month's summary: 2 ** 16 counters, a standard error of 0.4 percent.
SKETCH_BITS = 16


def busiest_routes(zoned_trips: DataFrame, most: int = 10) -> DataFrame:
    """Routes in the first ``most`` positions of each month, ties included, with their trips and mean total.

    Every task sums its own trips per route before anything is shuffled.  Ranking
    then keeps only each task's own candidates for the first positions.
    """
    counted = zoned_trips.groupBy(TRIP_YEAR_COL, TRIP_MONTH_COL, *ROUTE).agg(
        F.count(F.lit(1)).alias("qtd_corridas"), F.avg("total_amount").alias("media_total_amount")
    )
    order = Window.partitionBy(TRIP_YEAR_COL, TRIP_MONTH_COL).orderBy(F.desc("qtd_corridas"))
    ranked = counted.withColumn("position", F.rank().over(order)).filter(F.col("position") <= most)
    return ranked.select(TRIP_YEAR_COL, TRIP_MONTH_COL, "position", *ROUTE, "qtd_corridas", "media_total_amount")


def write_route_summaries(zoned_trips: DataFrame, table_name: str, table_format: str = "parquet") -> None:
    """One small summary of its routes for each pickup month, which can be merged with those of other months."""
    route = F.xxhash64(*ROUTE)
    summaries = zoned_trips.groupBy(TRIP_YEAR_COL, TRIP_MONTH_COL).agg(F.hll_sketch_agg(route, SKETCH_BITS).alias("routes"))
    publish_aggregate(summaries, table_name, table_format)


def distinct_routes_by_range(spark: SparkSession, table_name: str, served: PeriodRange = SERVING_RANGE) -> DataFrame:
    """``(first_month, last_month, distinct_routes)`` for every range of consecutive served months, from the summaries alone."""
    periods = served.periods()
    inside = [
        (periods[first].month, periods[last].month, p.year, p.month)
        for first in range(len(periods))
        for last in range(first, len(periods))
        for p in periods[first : last + 1]
    ]
    ranges = spark.createDataFrame(inside, f"first_month int, last_month int, {TRIP_YEAR_COL} int, {TRIP_MONTH_COL} int")
    merged = ranges.join(spark.table(table_name), [TRIP_YEAR_COL, TRIP_MONTH_COL], "left").groupBy("first_month", "last_month")
    routes = F.hll_sketch_estimate(F.hll_union_agg("routes"))
    return merged.agg(F.coalesce(routes, F.lit(0)).cast("double").alias("distinct_routes"))
