"""Jobs that write the layers and read them back.

Each job builds what it needs from the deliveries in ``source_dir`` into the
session catalog (``bronze``, ``silver``, ``gold`` namespaces) and returns the
rows it reports.  Running a job again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import (
    BRONZE_MONTH_COL,
    BRONZE_PARTITIONS,
    BRONZE_YEAR_COL,
    DEFAULT_LAKE,
    GREEN,
    QUESTION_MONTH,
    SILVER_PARTITIONS,
    TRIP_HOUR_COL,
    TRIP_MONTH_COL,
    TRIP_YEAR_COL,
    YELLOW,
    silver_columns,
)
from cabflow.jobs import inputs
from cabflow.operators.aggregates import preview, sort_by_keys
from cabflow.operators.filters import require_own_period
from cabflow.operators.filters import select_period as month_of
from cabflow.plans import bronze as bronze_plan
from cabflow.plans import gold as gold_plan
from cabflow.plans import silver as silver_plan
from cabflow.sinks import tables

LAKE = DEFAULT_LAKE
SILVER_VIEW = "yellow_tripdata"


def _bronze(spark: SparkSession, source_dir: str) -> bronze_plan.LayerBuild:
    return bronze_plan.build_bronze(spark, inputs.yellow_layouts(spark, source_dir), LAKE)


def _silver(spark: SparkSession, source_dir: str, path: str | None = None) -> silver_plan.SilverBuild:
    """Silver straight from the deliveries, for jobs that need no bronze table."""
    return silver_plan.build_silver(spark, LAKE, path=path, source=inputs.yellow_bronze(spark, source_dir))


def build_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all yellow deliveries into ``bronze.yellow_tripdata`` and read it back."""
    return _bronze(spark, source_dir).table


def overwrite_managed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the managed bronze table (data, partitions, schema) and read it back."""
    return _bronze(spark, source_dir).table


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build bronze, then read it back by catalog name."""
    build = _bronze(spark, source_dir)
    return bronze_plan.read_bronze(spark, build.table_name)


def bronze_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows per file period."""
    return bronze_plan.bronze_partition_counts(inputs.yellow_bronze(spark, source_dir))


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build bronze, clean it into ``silver.yellow_tripdata`` and read silver back."""
    _bronze(spark, source_dir)
    return silver_plan.build_silver(spark, LAKE).table


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the silver build received, kept and removed, as observed during its write."""
    return _silver(spark, source_dir).audit(spark)


def silver_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per pickup period of the written silver table."""
    return silver_plan.silver_partition_counts(_silver(spark, source_dir).table)


def overwrite_external(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver as an external table at a chosen location and read it back by name.

    The location is this application's folder under the warehouse.
    """
    location = f"{tables.application_root(spark)}/external/{LAKE.silver_db}/{YELLOW.dataset}"
    return _silver(spark, source_dir, path=location).table


def schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of the bronze and silver tables; writes nothing."""
    bronze = inputs.yellow_bronze(spark, source_dir)
    return tables.schema_rows(spark, {"bronze": bronze.schema, "silver": inputs.yellow_silver(spark, source_dir).schema})


def sql_over_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver exposed as session view ``yellow_tripdata`` and queried with plain SQL.

    The view is over the silver table, so the same query by qualified name
    (``silver.yellow_tripdata``) returns the same rows.
    """
    silver = _silver(spark, source_dir).table
    silver.createOrReplaceTempView(SILVER_VIEW)
    return spark.sql(f"SELECT * FROM {SILVER_VIEW}")


def monthly_mean_total_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 1 as plain SQL over the silver catalog table."""
    name = _silver(spark, source_dir).table_name
    return gold_plan.sql_over(spark, name, gold_plan.MONTHLY_AVG_TOTAL_SPARK_SQL)


def hourly_mean_passengers_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 2 as plain SQL over the silver catalog table; reads only the May partition."""
    name = _silver(spark, source_dir).table_name
    return gold_plan.sql_over(spark, name, gold_plan.HOURLY_AVG_PASSENGERS_SPARK_SQL, QUESTION_MONTH)


def select_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The May 2023 partition of the silver table."""
    return month_of(_silver(spark, source_dir).table, QUESTION_MONTH)


def order_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows sorted by pickup year, month and hour."""
    return sort_by_keys(inputs.yellow_silver(spark, source_dir), [TRIP_YEAR_COL, TRIP_MONTH_COL, TRIP_HOUR_COL])


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten rows of the silver table, whichever are read first."""
    return preview(_silver(spark, source_dir).table, 10)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver from the deliveries, answer both questions and publish them as gold tables."""
    _silver(spark, source_dir)
    return gold_plan.build_gold(spark, LAKE).summary(spark)


def publish_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question 1 over the silver rows, published as ``gold.media_total_amount_por_mes``."""
    name = LAKE.gold("monthly_mean_total")
    tables.publish_aggregate(gold_plan.monthly_mean_total(inputs.yellow_silver(spark, source_dir)), name)
    return spark.table(name)


def build_silver_own_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver restricted to trips picked up in the month of the file that delivered them.

    Written as ``silver.yellow_tripdata_own_period`` beside the standard silver.
    """
    own = require_own_period(inputs.yellow_bronze(spark, source_dir))
    name = f"{LAKE.silver()}_own_period"
    return silver_plan.build_silver(spark, LAKE, source=own, table_name=name).table


def green_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the green deliveries as they are, with lineage, into ``bronze.green_tripdata`` and read it back."""
    return bronze_plan.build_bronze(spark, {inputs.GREEN_LAYOUT: inputs.green_delivery(spark, source_dir)}, LAKE, GREEN).table


def build_green_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the green deliveries into ``silver.green_tripdata`` with the yellow rules."""
    name = LAKE.silver(GREEN)
    frame = silver_plan.silver_frame(inputs.green_delivery(spark, source_dir), GREEN)
    tables.overwrite_table(frame, name, SILVER_PARTITIONS, None, LAKE.table_format)
    return tables.read_table(spark, name, silver_columns(GREEN))


def reject_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine every typed row failing a rule, with its file and first failed rule."""
    return silver_plan.quarantine_rejects(spark, inputs.yellow_bronze(spark, source_dir), LAKE)


def rows_per_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows loaded from each delivered file."""
    return bronze_plan.rows_per_source_file(inputs.yellow_bronze(spark, source_dir))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per period, bronze rows by file period beside silver rows by pickup period."""
    b = (
        inputs.yellow_bronze(spark, source_dir)
        .groupBy(*BRONZE_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("bronze_rows"))
        .select(F.col(BRONZE_YEAR_COL).alias("period_year"), F.col(BRONZE_MONTH_COL).alias("period_month"), "bronze_rows")
    )
    s = (
        inputs.yellow_silver(spark, source_dir)
        .groupBy(*SILVER_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("silver_rows"))
        .select(F.col(TRIP_YEAR_COL).alias("period_year"), F.col(TRIP_MONTH_COL).alias("period_month"), "silver_rows")
    )
    joined = b.join(s, ["period_year", "period_month"], "full_outer")
    return joined.select(
        "period_year",
        "period_month",
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
    ).orderBy("period_year", "period_month")


# Expected-rows SQL (DuckDB) of the jobs above, over the source tables as views.

SILVER_ROWS_SQL = f"{inputs.WITH_SILVER_SQL} SELECT * FROM silver"

BRONZE_PARTITION_COUNTS_SQL = f"""WITH {inputs.LANDING_ROWS_SQL}
SELECT file_year AS _year, file_month AS _month, count(*) AS qtd
FROM landing GROUP BY file_year, file_month ORDER BY 1, 2"""

CLEANING_AUDIT_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT (SELECT count(*) FROM typed) AS rows_before, (SELECT count(*) FROM silver) AS rows_after,
       (SELECT count(*) FROM typed) - (SELECT count(*) FROM silver) AS rows_removed"""

SILVER_PARTITION_COUNTS_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT trip_year, trip_month, count(*) AS qtd FROM silver GROUP BY trip_year, trip_month ORDER BY 1, 2"""

MONTHLY_MEAN_TOTAL_SQL_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT trip_year, trip_month, {inputs.rounded_mean_sql('total_amount', money=True)} AS avg_total_amount
FROM silver GROUP BY trip_year, trip_month ORDER BY 1, 2"""

HOURLY_MEAN_PASSENGERS_SQL_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT trip_hour, {inputs.rounded_mean_sql('passenger_count', money=False)} AS avg_passenger_count
FROM silver WHERE trip_year = 2023 AND trip_month = 5 GROUP BY trip_hour ORDER BY 1"""

SELECT_PERIOD_SQL = f"{inputs.WITH_SILVER_SQL} SELECT * FROM silver WHERE trip_year = 2023 AND trip_month = 5"

BUILD_GOLD_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT 'gold.media_total_amount_por_mes' AS table_name,
       (SELECT count(DISTINCT (trip_year, trip_month)) FROM silver) AS row_count
UNION ALL
SELECT 'gold.media_passageiros_por_hora_maio',
       (SELECT count(DISTINCT trip_hour) FROM silver WHERE trip_year = 2023 AND trip_month = 5)"""

BUILD_SILVER_OWN_PERIOD_SQL = f"""WITH {inputs.LANDING_ROWS_SQL},{inputs.TYPED_ROWS_SQL},
own_silver AS (
  SELECT DISTINCT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         trip_year, trip_month, trip_hour
  FROM typed
  WHERE coalesce(trip_year = file_year AND trip_month = file_month, false) AND {inputs.SILVER_RULES_SQL}
)
SELECT * FROM own_silver"""

BUILD_GREEN_SILVER_SQL = """
WITH green_typed AS (
  SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS VendorID,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         CAST(total_amount AS DOUBLE) AS total_amount,
         lpep_pickup_datetime, lpep_dropoff_datetime,
         CAST(year(lpep_pickup_datetime) AS INTEGER) AS trip_year,
         CAST(month(lpep_pickup_datetime) AS INTEGER) AS trip_month,
         CAST(hour(lpep_pickup_datetime) AS INTEGER) AS trip_hour
  FROM green_trips
)
SELECT DISTINCT * FROM green_typed
WHERE coalesce(passenger_count > 0, false) AND coalesce(total_amount >= 0, false)
  AND coalesce(lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
               AND lpep_dropoff_datetime >= lpep_pickup_datetime, false)
  AND coalesce(trip_year = 2023 AND trip_month BETWEEN 1 AND 5, false)
"""

REJECT_REASONS_SQL = f"""WITH {inputs.LANDING_ROWS_SQL},{inputs.TYPED_ROWS_SQL},
attributed AS (
  SELECT *, CASE
      WHEN NOT coalesce(passenger_count > 0, false) THEN 'passengers'
      WHEN NOT coalesce(total_amount >= 0, false) THEN 'amount'
      WHEN NOT coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                        AND tpep_dropoff_datetime >= tpep_pickup_datetime, false) THEN 'chronology'
      WHEN NOT coalesce(trip_year = 2023 AND trip_month BETWEEN 1 AND 5, false) THEN 'period'
    END AS reject_reason
  FROM typed
)
SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
       trip_year, trip_month, trip_hour, file_name AS _source_file, file_year AS _year, file_month AS _month,
       reject_reason
FROM attributed WHERE reject_reason IS NOT NULL"""

ROWS_PER_SOURCE_FILE_SQL = f"""WITH {inputs.LANDING_ROWS_SQL},
per_file AS (SELECT file_name, min(file_year * 100 + file_month) AS p, count(*) AS rows FROM landing GROUP BY file_name)
SELECT file_name AS _source_file, CAST(p // 100 AS INTEGER) AS _year, CAST(p % 100 AS INTEGER) AS _month, rows
FROM per_file"""

LAYER_RECONCILIATION_SQL = f"""{inputs.WITH_SILVER_SQL},
b AS (SELECT file_year AS y, file_month AS m, count(*) AS n FROM landing GROUP BY 1, 2),
s AS (SELECT trip_year AS y, trip_month AS m, count(*) AS n FROM silver GROUP BY 1, 2)
SELECT coalesce(b.y, s.y) AS period_year, coalesce(b.m, s.m) AS period_month,
       coalesce(b.n, 0) AS bronze_rows, coalesce(s.n, 0) AS silver_rows
FROM b FULL OUTER JOIN s ON b.y = s.y AND b.m = s.m
ORDER BY 1, 2"""
