"""Jobs over the delivered rows themselves: reading, reconciling, typing, checking.

None of them writes a table; each returns the rows it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import (
    BRONZE_MONTH_COL,
    BRONZE_YEAR_COL,
    FILE_COLUMNS,
    FILE_MONTH_COL,
    FILE_YEAR_COL,
    QUESTION_MONTH,
    TRIP_MONTH_COL,
    TRIP_YEAR_COL,
    YELLOW,
)
from cabflow.jobs import inputs
from cabflow.operators import aggregates, dedupe, filters, projections, union
from cabflow.operators.profile import column_profile
from cabflow.plans import silver
from cabflow.sources import landing


def scan_period_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered rows of file period 2023-05, in the physical schema of the layout holding them."""
    return landing.scan_period(inputs.yellow_layouts(spark, source_dir), QUESTION_MONTH.year, QUESTION_MONTH.month)


def landing_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column by column, the type in each yellow layout and whether it drifts."""
    return landing.schema_drift(spark, inputs.yellow_layouts(spark, source_dir))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each column the load needs is found in each layout; fails if one is missing."""
    layouts = inputs.yellow_layouts(spark, source_dir)
    report = landing.required_columns_report(spark, layouts)
    landing.check_required_columns(layouts)
    return report


def rename_drifted_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older layout with ``Airport_fee`` given its current name."""
    return projections.rename_drifted_columns(inputs.table(spark, source_dir, inputs.OLDER_YELLOW_LAYOUT))


def normalize_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older layout, renamed, with the seven drifting columns cast to their bronze types."""
    older = inputs.table(spark, source_dir, inputs.OLDER_YELLOW_LAYOUT)
    return projections.normalize_types(projections.rename_drifted_columns(older))


def tag_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current layout with ``_source_file``, the delivered file of each row."""
    return projections.tag_source_file(inputs.table(spark, source_dir, inputs.CURRENT_YELLOW_LAYOUT))


def tag_ingestion_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current layout with ``_ingestion_timestamp``, one value for the run."""
    return projections.tag_ingestion_time(inputs.table(spark, source_dir, inputs.CURRENT_YELLOW_LAYOUT))


def tag_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current layout with ``_year`` and ``_month``, the period of each row's file."""
    return projections.tag_period(inputs.table(spark, source_dir, inputs.CURRENT_YELLOW_LAYOUT))


def union_drifted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both layouts renamed and cast, combined by column name; file columns last."""
    layouts = inputs.yellow_layouts(spark, source_dir)
    combined = union.union_drifted(
        [projections.normalize_types(projections.rename_drifted_columns(df)) for df in layouts.values()]
    )
    data = [c for c in combined.columns if c not in FILE_COLUMNS]
    return combined.select(*data, *FILE_COLUMNS)


def select_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five serving columns of every delivered row, in bronze types."""
    return projections.select_required(inputs.yellow_bronze(spark, source_dir))


def cast_serving_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five serving columns cast to their silver types, counts truncated toward zero."""
    return projections.cast_serving_types(projections.select_required(inputs.yellow_bronze(spark, source_dir)))


def derive_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows: the serving columns cast, plus pickup year, month and hour."""
    return projections.typed_trips(inputs.yellow_bronze(spark, source_dir))


def require_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows with a known passenger count above zero."""
    return filters.require_passengers(projections.typed_trips(inputs.yellow_bronze(spark, source_dir)))


def require_nonnegative_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows with a known total of zero or more (NaN passes)."""
    return filters.require_nonnegative_amount(projections.typed_trips(inputs.yellow_bronze(spark, source_dir)))


def require_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows with both times known and the dropoff not before the pickup."""
    return filters.require_chronology(projections.typed_trips(inputs.yellow_bronze(spark, source_dir)))


def restrict_period_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows picked up in January to May 2023."""
    return filters.restrict_period_range(projections.typed_trips(inputs.yellow_bronze(spark, source_dir)))


def require_own_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows whose pickup month is the month of their own file."""
    return filters.require_own_period(inputs.yellow_bronze(spark, source_dir))


def dedupe_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows, one per distinct row over all eight columns."""
    return dedupe.dedupe_rows(projections.typed_trips(inputs.yellow_bronze(spark, source_dir)))


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver rows, computed without writing anything."""
    return inputs.yellow_silver(spark, source_dir)


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often typed rows repeat: groups and removable rows per number of copies."""
    return dedupe.duplicate_report(projections.typed_trips(inputs.yellow_bronze(spark, source_dir)))


def rule_failure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows failing and passing each rule on its own, and all four together."""
    return silver.rule_failure_counts(inputs.yellow_bronze(spark, source_dir))


def cross_period_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered trips picked up outside their file's month, per file month and pickup month."""
    bronze = inputs.yellow_bronze(spark, source_dir)
    pickup = F.col(YELLOW.pickup)
    rows = bronze.select(
        F.col(BRONZE_YEAR_COL).alias(FILE_YEAR_COL),
        F.col(BRONZE_MONTH_COL).alias(FILE_MONTH_COL),
        F.year(pickup).alias(TRIP_YEAR_COL),
        F.month(pickup).alias(TRIP_MONTH_COL),
    ).filter(
        pickup.isNotNull()
        & ~((F.col(TRIP_YEAR_COL) == F.col(FILE_YEAR_COL)) & (F.col(TRIP_MONTH_COL) == F.col(FILE_MONTH_COL)))
    )
    keys = [FILE_YEAR_COL, FILE_MONTH_COL, TRIP_YEAR_COL, TRIP_MONTH_COL]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).orderBy(*keys)


def profile_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, different values and ranges of every delivered column, per file period."""
    rows = inputs.yellow_bronze(spark, source_dir)
    return column_profile(rows, [BRONZE_YEAR_COL, BRONZE_MONTH_COL], [c for c in rows.columns if not c.startswith("_")])


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the landing data, of bronze and of silver."""
    layouts = inputs.yellow_layouts(spark, source_dir)
    delivered = None
    for df in layouts.values():
        part = aggregates.row_count(df.select(F.lit(1).alias("one")))
        delivered = part if delivered is None else delivered.unionByName(part)
    delivered = delivered.agg(F.sum("rows").cast("bigint").alias("rows"))
    bronze = aggregates.row_count(inputs.yellow_bronze(spark, source_dir))
    silver_rows = aggregates.row_count(inputs.yellow_silver(spark, source_dir))
    return (
        delivered.select(F.lit("landing").alias("layer"), "rows")
        .unionByName(bronze.select(F.lit("bronze").alias("layer"), "rows"))
        .unionByName(silver_rows.select(F.lit("silver").alias("layer"), "rows"))
    )


# Expected-rows SQL (DuckDB) of the jobs above, over the source tables as views.

_TYPES_SQL = """
cols AS (
  SELECT table_name, column_name, ordinal_position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean'
                        ELSE lower(data_type) END AS t
  FROM information_schema.columns
  WHERE table_name IN ('yellow_trips', 'yellow_trips_alt')
)"""

SCAN_PERIOD_FILES_SQL = "SELECT * FROM yellow_trips_alt WHERE file_year = 2023 AND file_month = 5"

LANDING_SCHEMA_DRIFT_SQL = f"""
WITH {_TYPES_SQL}
SELECT column_name,
       max(t) FILTER (WHERE table_name = 'yellow_trips') AS yellow_trips_type,
       max(t) FILTER (WHERE table_name = 'yellow_trips_alt') AS yellow_trips_alt_type,
       (count(*) < 2 OR min(t) <> max(t)) AS drifted
FROM cols GROUP BY column_name
"""

_REQUIRED = (
    ("VendorID", None), ("passenger_count", None), ("RatecodeID", None), ("PULocationID", None),
    ("DOLocationID", None), ("payment_type", None), ("airport_fee", "Airport_fee"), ("total_amount", None),
    ("tpep_pickup_datetime", None), ("tpep_dropoff_datetime", None),
)
_REQUIRED_VALUES = ",\n  ".join(
    "('{}', '{}', {})".format(t, c, "'" + a + "'" if a else "NULL")
    for t in ("yellow_trips", "yellow_trips_alt")
    for c, a in _REQUIRED
)

CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH {_TYPES_SQL},
req(table_name, column_name, alias) AS (VALUES
  {_REQUIRED_VALUES})
SELECT req.table_name, req.column_name,
       coalesce(e.column_name, a.column_name) AS found_as, coalesce(e.t, a.t) AS data_type
FROM req
LEFT JOIN cols e ON e.table_name = req.table_name AND e.column_name = req.column_name
LEFT JOIN cols a ON a.table_name = req.table_name AND a.column_name = req.alias
"""

_OLDER_LAYOUT_COLUMNS = (
    "congestion_surcharge, total_amount, improvement_surcharge, tolls_amount, tip_amount, mta_tax, extra, "
    "fare_amount, payment_type, DOLocationID, PULocationID, store_and_fwd_flag, RatecodeID, trip_distance, "
    "passenger_count, tpep_dropoff_datetime, tpep_pickup_datetime, VendorID, extra_note, file_name, file_year, file_month"
)

RENAME_DRIFTED_COLUMNS_SQL = f'SELECT "Airport_fee" AS airport_fee, {_OLDER_LAYOUT_COLUMNS} FROM yellow_trips_alt'

NORMALIZE_TYPES_SQL = """
SELECT CAST("Airport_fee" AS DOUBLE) AS airport_fee, congestion_surcharge, total_amount, improvement_surcharge,
       tolls_amount, tip_amount, mta_tax, extra, fare_amount, CAST(payment_type AS BIGINT) AS payment_type,
       CAST(DOLocationID AS BIGINT) AS DOLocationID, CAST(PULocationID AS BIGINT) AS PULocationID,
       store_and_fwd_flag, CAST(RatecodeID AS DOUBLE) AS RatecodeID, trip_distance,
       CAST(passenger_count AS DOUBLE) AS passenger_count, tpep_dropoff_datetime, tpep_pickup_datetime,
       CAST(VendorID AS BIGINT) AS VendorID, extra_note, file_name, file_year, file_month
FROM yellow_trips_alt
"""

TAG_SOURCE_FILE_SQL = "SELECT *, file_name AS _source_file FROM yellow_trips"

TAG_PERIOD_SQL = "SELECT *, file_year AS _year, file_month AS _month FROM yellow_trips"

UNION_DRIFTED_SQL = f"WITH {inputs.LANDING_ROWS_SQL} SELECT * FROM landing"

SELECT_REQUIRED_SQL = f"""WITH {inputs.LANDING_ROWS_SQL}
SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime FROM landing"""

_WITH_TYPED = f"WITH {inputs.LANDING_ROWS_SQL},{inputs.TYPED_ROWS_SQL}"
_TYPED8 = (
    "VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, "
    "trip_year, trip_month, trip_hour"
)

CAST_SERVING_TYPES_SQL = f"""{_WITH_TYPED}
SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime FROM typed"""

DERIVE_CALENDAR_SQL = f"{_WITH_TYPED} SELECT {_TYPED8} FROM typed"

REQUIRE_PASSENGERS_SQL = f"{_WITH_TYPED} SELECT {_TYPED8} FROM typed WHERE passenger_count > 0"

REQUIRE_NONNEGATIVE_AMOUNT_SQL = f"{_WITH_TYPED} SELECT {_TYPED8} FROM typed WHERE total_amount >= 0"

REQUIRE_CHRONOLOGY_SQL = f"""{_WITH_TYPED} SELECT {_TYPED8} FROM typed
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_dropoff_datetime >= tpep_pickup_datetime"""

RESTRICT_PERIOD_RANGE_SQL = f"""{_WITH_TYPED} SELECT {_TYPED8} FROM typed
WHERE trip_year = 2023 AND trip_month BETWEEN 1 AND 5"""

DEDUPE_ROWS_SQL = f"{_WITH_TYPED} SELECT DISTINCT {_TYPED8} FROM typed"

CLEAN_TRIPS_SQL = f"{inputs.WITH_SILVER_SQL} SELECT * FROM silver"

DUPLICATE_REPORT_SQL = f"""{_WITH_TYPED},
groups AS (SELECT count(*) AS n FROM typed GROUP BY {_TYPED8} HAVING count(*) >= 2)
SELECT CAST(n AS INTEGER) AS copies, count(*) AS groups, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM groups GROUP BY n
"""

_RULES = {
    "passengers": "coalesce(passenger_count > 0, false)",
    "amount": "coalesce(total_amount >= 0, false)",
    "chronology": (
        "coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
        "AND tpep_dropoff_datetime >= tpep_pickup_datetime, false)"
    ),
    "period": "coalesce(trip_year = 2023 AND trip_month BETWEEN 1 AND 5, false)",
    "own_period": "coalesce(trip_year = file_year AND trip_month = file_month, false)",
    "all_four": f"({inputs.SILVER_RULES_SQL})",
}

RULE_FAILURE_COUNTS_SQL = f"""{_WITH_TYPED}
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE NOT {cond}) AS failed, count(*) FILTER (WHERE {cond}) AS passed FROM typed"
    for name, cond in _RULES.items()
)

CROSS_PERIOD_ROWS_SQL = f"""{_WITH_TYPED}
SELECT file_year, file_month, trip_year, trip_month, count(*) AS rows
FROM typed
WHERE tpep_pickup_datetime IS NOT NULL AND NOT (trip_year = file_year AND trip_month = file_month)
GROUP BY file_year, file_month, trip_year, trip_month
"""

ROW_COUNT_SQL = f"""{inputs.WITH_SILVER_SQL}
SELECT 'landing' AS layer, (SELECT count(*) FROM yellow_trips) + (SELECT count(*) FROM yellow_trips_alt) AS rows
UNION ALL SELECT 'bronze', (SELECT count(*) FROM landing)
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
"""

_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
_TEXTS = ("store_and_fwd_flag", "extra_note")
_NUMBERS = (
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)

PROFILE_DELIVERIES_SQL = f"WITH {inputs.LANDING_ROWS_SQL}\n" + "\nUNION ALL ".join(
    f"""SELECT file_year AS _year, file_month AS _month, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
  count(DISTINCT {c}) AS distinct_count,
  CAST({f"min({c})" if c in _NUMBERS else "NULL"} AS DOUBLE) AS min_number, CAST({f"max({c})" if c in _NUMBERS else "NULL"} AS DOUBLE) AS max_number,
  CAST({f"min({c})" if c in _TIMES else "NULL"} AS TIMESTAMP) AS min_time, CAST({f"max({c})" if c in _TIMES else "NULL"} AS TIMESTAMP) AS max_time
FROM landing GROUP BY ALL"""
    for c in (*_NUMBERS, *_TIMES, *_TEXTS)
)
