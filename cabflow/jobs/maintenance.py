"""Jobs that change layers after a first load: replays, reloads, merges, upserts, landing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import DEFAULT_LAKE, SILVER_PARTITIONS, Lake, Period, PeriodRange
from cabflow.jobs import inputs
from cabflow.operators.changes import changed_rows
from cabflow.operators.merge import upsert_latest
from cabflow.plans import bronze as bronze_plan
from cabflow.plans import maintenance
from cabflow.plans import silver as silver_plan
from cabflow.sinks import tables
from cabflow.sources import manifest

LAKE = DEFAULT_LAKE
# Layers that hold corrections beside the deliveries.
RESTATED_LAKE = Lake("bronze_restated", "silver_restated", "gold_restated")
RELOADED_MONTH = Period(2023, 3)
# November 2022 to May 2023.
EXTENDED_RANGE = PeriodRange(2022, 11, 5, last_year=2023)
# Table of trip records the corrections are merged into.
TRIP_RECORDS_TABLE = f"{LAKE.bronze_db}.yellow_trip_records"
TRIP_HISTORY_TABLE = f"{LAKE.bronze_db}.yellow_trip_history"


def replay_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold in order from the retained deliveries."""
    return maintenance.replay_from_landing(spark, inputs.yellow_layouts(spark, source_dir), LAKE)


def reload_month_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build bronze, then reload file month 2023-03 alone; bronze read back."""
    layouts = inputs.yellow_layouts(spark, source_dir)
    build = bronze_plan.build_bronze(spark, layouts, LAKE)
    bronze_plan.reload_file_period(spark, layouts, RELOADED_MONTH, LAKE)
    return bronze_plan.read_bronze(spark, build.table_name)


def reprocess_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all layers, then reprocess file month 2023-03 through silver and gold; silver read back."""
    layouts = inputs.yellow_layouts(spark, source_dir)
    maintenance.replay_from_landing(spark, layouts, LAKE)
    return maintenance.reprocess_file_period(spark, layouts, RELOADED_MONTH, LAKE)


def ingest_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze from the current layout only, then append the files it lacks; bronze read back."""
    layouts = inputs.yellow_layouts(spark, source_dir)
    first = {inputs.CURRENT_YELLOW_LAYOUT: layouts[inputs.CURRENT_YELLOW_LAYOUT]}
    build = bronze_plan.build_bronze(spark, first, LAKE)
    bronze_plan.ingest_new_files(spark, layouts, LAKE)
    return bronze_plan.read_bronze(spark, build.table_name)


def backfill_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the layers for January to May 2023, then extend them back to November 2022; silver read back."""
    layouts = inputs.yellow_layouts(spark, source_dir)
    maintenance.replay_from_landing(spark, layouts, LAKE)
    earlier = {inputs.EARLIER_YELLOW_LAYOUT: inputs.table(spark, source_dir, inputs.EARLIER_YELLOW_LAYOUT)}
    return maintenance.backfill_periods(spark, layouts | earlier, EXTENDED_RANGE, LAKE)


def merge_into_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver from the current layout only, then merge both layouts' cleaned rows; silver read back."""
    layouts = inputs.yellow_layouts(spark, source_dir)
    first = bronze_plan.bronze_frame({inputs.CURRENT_YELLOW_LAYOUT: layouts[inputs.CURRENT_YELLOW_LAYOUT]})
    silver_plan.build_silver(spark, LAKE, source=first)
    maintenance.merge_into_silver(spark, bronze_plan.bronze_frame(layouts), LAKE)
    return silver_plan.read_silver(spark, LAKE.silver())


def upsert_trip_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivered trip records by pickup month, then merge the corrections by trip key.

    Returns the trip table read back (its partition columns left out).
    """
    updates = inputs.table(spark, source_dir, inputs.TRIP_UPDATES)
    columns = [c for c in updates.columns if c not in maintenance.CORRECTION_ORDER]
    records = maintenance.trip_records(inputs.yellow_layouts(spark, source_dir), columns)
    maintenance.write_trip_records(records, TRIP_RECORDS_TABLE, LAKE.table_format)
    return maintenance.upsert_trip_updates(spark, TRIP_RECORDS_TABLE, updates)


def restate_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the layers, then carry the corrections through bronze, silver and gold; change per month.

    These layers have namespaces of their own, so that the others stay as delivered.
    """
    updates = inputs.table(spark, source_dir, inputs.TRIP_UPDATES)
    bronze_plan.build_bronze(spark, inputs.yellow_layouts(spark, source_dir), RESTATED_LAKE)
    tables.overwrite_table(updates.limit(0), maintenance.corrections_table(RESTATED_LAKE), table_format=RESTATED_LAKE.table_format)
    silver_plan.build_silver(spark, RESTATED_LAKE)
    return maintenance.restate_gold(spark, updates, RESTATED_LAKE)


def silver_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver before and after the corrections as two tables, and return the rows only one of them holds."""
    layouts, updates = inputs.yellow_layouts(spark, source_dir), inputs.table(spark, source_dir, inputs.TRIP_UPDATES)
    records = maintenance.trip_records(layouts, [c for c in updates.columns if c not in maintenance.CORRECTION_ORDER])
    corrected = upsert_latest(records, updates, maintenance.TRIP_KEY, maintenance.CORRECTION_ORDER)
    before = silver_plan.build_silver(spark, LAKE, source=bronze_plan.bronze_frame(layouts), table_name=f"{LAKE.silver()}_delivered")
    after = silver_plan.build_silver(spark, LAKE, source=corrected, table_name=f"{LAKE.silver()}_corrected")
    return changed_rows(before.table, after.table, SILVER_PARTITIONS)


def trip_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each trip with its validity interval, written as a table and read back."""
    updates = inputs.table(spark, source_dir, inputs.TRIP_UPDATES)
    columns = [c for c in updates.columns if c not in maintenance.CORRECTION_ORDER]
    records = maintenance.trip_records(inputs.yellow_layouts(spark, source_dir), columns)
    tables.overwrite_table(maintenance.trip_history(records, updates), TRIP_HISTORY_TABLE, table_format=LAKE.table_format)
    return spark.table(TRIP_HISTORY_TABLE)


def land_missing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of each expected yellow file of January-May 2023 against the landing listing.

    This is the plan of a landing run: which files are complete, which must
    be fetched and which the source does not offer.
    :func:`cabflow.plans.landing.land_missing_files` performs the copies.
    """
    return manifest.plan_landing(
        manifest.source_manifest(spark),
        inputs.table(spark, source_dir, inputs.REMOTE_FILES),
        inputs.table(spark, source_dir, inputs.LANDED_FILES),
    )


# Expected-rows SQL (DuckDB) of the jobs above, over the source tables as views.

SILVER_ROWS_SQL = f"{inputs.WITH_SILVER_SQL} SELECT * FROM silver"

_SERVING_COLUMNS = "VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime"

BACKFILL_PERIODS_SQL = f"""
WITH delivered AS (
  SELECT {_SERVING_COLUMNS} FROM yellow_trips
  UNION ALL SELECT {_SERVING_COLUMNS} FROM yellow_trips_alt
  UNION ALL SELECT {_SERVING_COLUMNS} FROM yellow_trips_2022
),
typed AS (
  SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour
  FROM delivered
)
SELECT DISTINCT * FROM typed
WHERE passenger_count > 0 AND total_amount >= 0 AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND tpep_pickup_datetime >= TIMESTAMP '2022-11-01' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01'"""

REPLAY_FROM_LANDING_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT 'bronze.yellow_tripdata' AS table_name, (SELECT count(*) FROM landing) AS row_count
UNION ALL SELECT 'silver.yellow_tripdata', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold.media_total_amount_por_mes', (SELECT count(DISTINCT (trip_year, trip_month)) FROM silver)
UNION ALL SELECT 'gold.media_passageiros_por_hora_maio',
                 (SELECT count(DISTINCT trip_hour) FROM silver WHERE trip_year = 2023 AND trip_month = 5)"""

_TRIP_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee"
)

UPSERT_TRIP_UPDATES_SQL = f"""WITH {inputs.LANDING_ROWS_SQL},
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID
      ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM trip_updates
),
winners AS (SELECT {_TRIP_COLUMNS} FROM ranked WHERE rn = 1)
SELECT {_TRIP_COLUMNS} FROM landing t
WHERE NOT EXISTS (
  SELECT 1 FROM winners w
  WHERE w.VendorID IS NOT DISTINCT FROM t.VendorID
    AND w.tpep_pickup_datetime IS NOT DISTINCT FROM t.tpep_pickup_datetime
    AND w.tpep_dropoff_datetime IS NOT DISTINCT FROM t.tpep_dropoff_datetime
    AND w.PULocationID IS NOT DISTINCT FROM t.PULocationID)
UNION ALL
SELECT {_TRIP_COLUMNS} FROM winners"""

_WITH_CORRECTED_SILVER_SQL = f"""{inputs.WITH_SILVER_SQL},
corrected AS (SELECT * FROM ({UPSERT_TRIP_UPDATES_SQL})),
corrected_typed AS (
  SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS VendorID, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS trip_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS trip_month,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour
  FROM corrected
),
corrected_silver AS (SELECT DISTINCT * FROM corrected_typed WHERE {inputs.SILVER_RULES_SQL})"""

RESTATE_GOLD_SQL = f"""{_WITH_CORRECTED_SILVER_SQL},
before AS (SELECT trip_year, trip_month, count(*) AS trips, avg(total_amount) AS mean FROM silver GROUP BY ALL),
after AS (SELECT trip_year, trip_month, count(*) AS trips, avg(total_amount) AS mean FROM corrected_silver GROUP BY ALL)
SELECT trip_year, trip_month, coalesce(before.trips, 0) AS trips_before, coalesce(after.trips, 0) AS trips_after,
       before.mean AS mean_before, after.mean AS mean_after
FROM before FULL JOIN after USING (trip_year, trip_month)"""

SILVER_CHANGES_SQL = f"""{_WITH_CORRECTED_SILVER_SQL}
SELECT *, 'removed' AS change FROM (SELECT * FROM silver EXCEPT SELECT * FROM corrected_silver)
UNION ALL SELECT *, 'added' AS change FROM (SELECT * FROM corrected_silver EXCEPT SELECT * FROM silver)"""

TRIP_HISTORY_SQL = f"""WITH {inputs.LANDING_ROWS_SQL},
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, updated_at
      ORDER BY update_id DESC) AS rn
  FROM trip_updates
),
versions AS (
  SELECT {_TRIP_COLUMNS}, update_id, updated_at AS valid_from, lead(updated_at) OVER (
      PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID ORDER BY updated_at) AS valid_to
  FROM ranked WHERE rn = 1
)
SELECT {_TRIP_COLUMNS}, CAST(NULL AS BIGINT) AS update_id, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(valid_from) FROM versions v
        WHERE v.VendorID IS NOT DISTINCT FROM t.VendorID
          AND v.tpep_pickup_datetime IS NOT DISTINCT FROM t.tpep_pickup_datetime
          AND v.tpep_dropoff_datetime IS NOT DISTINCT FROM t.tpep_dropoff_datetime
          AND v.PULocationID IS NOT DISTINCT FROM t.PULocationID) AS valid_to
FROM landing t
UNION ALL
SELECT * FROM versions"""

LAND_MISSING_FILES_SQL = """
WITH wanted AS (
  SELECT printf('yellow_tripdata_2023-%02d.parquet', m) AS file_name,
         printf('landing/yellow_tripdata/year=2023/month=%02d/yellow_tripdata_2023-%02d.parquet', m, m) AS landing_path
  FROM range(1, 6) AS months(m)
)
SELECT w.file_name, r.source_uri, w.landing_path, r.content_length AS source_length, l.length AS landed_length,
       CASE WHEN l.length = r.content_length THEN 'skipped'
            WHEN r.file_name IS NOT NULL THEN 'copied'
            ELSE 'unavailable' END AS status
FROM wanted w
LEFT JOIN remote_files r ON r.file_name = w.file_name
LEFT JOIN landed_files l ON l.path = w.landing_path"""
