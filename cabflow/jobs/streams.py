"""Streaming jobs: each drains the deliveries available now and returns the table it keeps.

Run again, a job resumes from its checkpoint: rows already processed are not
read again, so its table holds every delivered row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import DEFAULT_LAKE, TRIP_HOUR_COL, TRIP_MONTH_COL, TRIP_YEAR_COL
from cabflow.jobs import inputs, layers as layer_jobs, questions, traffic
from cabflow.plans.bronze import read_bronze
from cabflow.plans.silver import read_silver
from cabflow.streaming import layers

LAKE = DEFAULT_LAKE
# Streamed layers have tables of their own beside the batch-built ones.
STREAMED_BRONZE_TABLE = f"{LAKE.bronze()}_stream"
STREAMED_SILVER_TABLE = f"{LAKE.silver()}_stream"
STREAMED_ZONED_TABLE = f"{LAKE.silver()}_by_zone_stream"
ZONE_BURSTS_TABLE = f"{LAKE.gold_db}.zone_bursts_stream"
MONTHLY_ANSWER_TABLE = f"{LAKE.gold('monthly_mean_total')}_stream"
HOURLY_ANSWER_TABLE = f"{LAKE.gold('hourly_mean_passengers')}_stream"


def _delivery_streams(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Both yellow layouts as streams; like any table, each is one file or a folder of files."""
    return {name: layers.file_stream(spark, inputs.table_path(source_dir, name), "*") for name in inputs.YELLOW_LAYOUTS}


def stream_landing_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both yellow layouts into bronze; bronze read back."""
    layers.start_landing_to_bronze(spark, _delivery_streams(spark, source_dir), STREAMED_BRONZE_TABLE, source_dir, LAKE)
    return read_bronze(spark, STREAMED_BRONZE_TABLE)


def _stream_silver(spark: SparkSession, source_dir: str) -> None:
    layers.start_landing_to_bronze(spark, _delivery_streams(spark, source_dir), STREAMED_BRONZE_TABLE, source_dir, LAKE)
    layers.start_bronze_to_silver(spark, STREAMED_BRONZE_TABLE, STREAMED_SILVER_TABLE, LAKE, source_id=source_dir)


def stream_bronze_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the deliveries into bronze, then merge bronze into silver batch by batch; silver read back."""
    _stream_silver(spark, source_dir)
    return read_silver(spark, STREAMED_SILVER_TABLE)


def stream_monthly_mean_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 1 kept current over the streamed silver rows; the answer table read back."""
    _stream_silver(spark, source_dir)
    layers.start_question(spark, STREAMED_SILVER_TABLE, "monthly_mean_total", MONTHLY_ANSWER_TABLE, LAKE, source_id=source_dir)
    return layers.answer_table(spark, MONTHLY_ANSWER_TABLE, [TRIP_YEAR_COL, TRIP_MONTH_COL])


def stream_hourly_mean_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 2 kept current over the streamed silver rows; the answer table read back."""
    _stream_silver(spark, source_dir)
    layers.start_question(
        spark, STREAMED_SILVER_TABLE, "hourly_mean_passengers", HOURLY_ANSWER_TABLE, LAKE, source_id=source_dir
    )
    return layers.answer_table(spark, HOURLY_ANSWER_TABLE, [TRIP_HOUR_COL])


def stream_zone_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bursts of pickups per zone, kept current while deliveries arrive; the answer table read back."""
    layers.start_landing_to_bronze(spark, _delivery_streams(spark, source_dir), STREAMED_BRONZE_TABLE, source_dir, LAKE)
    layers.start_bronze_to_silver(
        spark, STREAMED_BRONZE_TABLE, STREAMED_ZONED_TABLE, LAKE, query_name="bronze_to_zoned_silver", source_id=source_dir, zones=inputs.ZONES
    )
    layers.start_question(spark, STREAMED_ZONED_TABLE, "zone_bursts", ZONE_BURSTS_TABLE, LAKE, source_id=source_dir)
    return layers.answer_table(spark, ZONE_BURSTS_TABLE, ["PULocationID", "burst_start"])


# Expected-rows SQL (DuckDB): a drained stream holds what the batch jobs compute.
STREAMED_SILVER_ROWS_SQL = layer_jobs.SILVER_ROWS_SQL
STREAMED_MONTHLY_MEAN_TOTAL_SQL = questions.MONTHLY_MEAN_TOTAL_SQL
STREAMED_HOURLY_MEAN_PASSENGERS_SQL = questions.HOURLY_MEAN_PASSENGERS_SQL

STREAM_ZONE_BURSTS_SQL = f"""{traffic.WITH_ZONED_TRIPS_SQL},
starts AS (
  SELECT PULocationID, tpep_pickup_datetime AS pickup,
         coalesce(pickup - lag(pickup) OVER (PARTITION BY PULocationID ORDER BY pickup) >= INTERVAL '10 minutes', true) AS begins
  FROM trips
),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY PULocationID ORDER BY pickup, begins DESC ROWS UNBOUNDED PRECEDING) AS burst FROM starts
)
SELECT PULocationID, min(pickup) AS burst_start, max(pickup) AS burst_end, count(*) AS qtd_corridas
FROM numbered GROUP BY PULocationID, burst"""
