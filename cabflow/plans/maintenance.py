"""Rebuilding, reprocessing and merging the layers after the first load.

* :func:`replay_from_landing` rebuilds all layers from the retained landing
  data, with no fetch.
* :func:`reprocess_file_period` reloads one delivery month and rebuilds just
  the silver months it touches, then gold.
* :func:`merge_into_silver` inserts cleaned rows of new or re-delivered files
  that silver does not hold yet.
* :func:`upsert_trip_updates` applies a batch of corrected trips by key, and
  :func:`restate_gold` carries them on into silver and gold.

Every write here replaces or appends only what it must; each is safe to run
again with the same input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.config import (
    BRONZE_MONTH_COL,
    BRONZE_YEAR_COL,
    DEFAULT_LAKE,
    FILE_MONTH_COL,
    FILE_YEAR_COL,
    SERVING_RANGE,
    TRIP_MONTH_COL,
    TRIP_YEAR_COL,
    YELLOW,
    Fleet,
    Lake,
    Period,
    PeriodRange,
    silver_columns,
)
from cabflow.functions.calendar import in_period_range
from cabflow.operators.merge import insert_absent, latest_per_key, null_safe_match, upsert_latest
from cabflow.plans.bronze import bronze_frame, build_bronze, ingest_new_files, reload_file_period
from cabflow.plans.gold import MONTH_KEYS, build_gold
from cabflow.plans.silver import build_silver, read_silver, silver_frame, zoned_silver_frame
from cabflow.sinks.tables import (
    append_rows,
    clear_partitions,
    drop_staged,
    staged_table,
    overwrite_partitions,
    overwrite_table,
    read_table,
    stage,
    table_exists,
)


def replay_from_landing(
    spark: SparkSession,
    layouts: Mapping[str, DataFrame],
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    ingestion_time: datetime | None = None,
) -> DataFrame:
    """Build bronze, silver and gold in order; one row per table written with its row count.

    Corrections recorded for this lake are applied again.
    """
    bronze = build_bronze(spark, layouts, lake, fleet, ingestion_time)
    silver = build_silver(spark, lake, fleet, source=corrected_bronze(spark, lake, fleet))
    gold = build_gold(spark, lake, fleet)
    rows = [(bronze.table_name, bronze.rows), (silver.table_name, silver.rows_after), *gold.tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _pickup_months(rows: DataFrame, fleet: Fleet, served_range: PeriodRange) -> set[tuple[int, int]]:
    """Distinct pickup months of ``rows`` inside the served range (at most a handful)."""
    served = rows.filter(in_period_range(fleet.pickup, served_range))
    months = served.select(F.year(fleet.pickup).alias("y"), F.month(fleet.pickup).alias("m")).distinct().collect()
    return {(int(r.y), int(r.m)) for r in months}


def _in_months(months: Iterable[tuple[int, int]]) -> Column:
    """True in the pickup-month partitions ``months`` of a table."""
    return reduce(or_, [(F.col(TRIP_YEAR_COL) == y) & (F.col(TRIP_MONTH_COL) == m) for y, m in sorted(months)], F.lit(False))


def _rebuild_silver_months(
    spark: SparkSession, trips: DataFrame, touched: set[tuple[int, int]], lake: Lake, fleet: Fleet, served: PeriodRange
) -> None:
    """Replace the silver months ``touched`` by the cleaned rows that ``trips`` has for them.

    One dynamic partition overwrite replaces the months that receive rows; a
    touched month left without rows is then emptied.
    """
    if not touched:
        return
    # Pickup ranges of the touched months: pushed to the scan.
    ranges = [in_period_range(fleet.pickup, PeriodRange(y, m, m)) for y, m in sorted(touched)]
    rebuilt = silver_frame(trips.filter(reduce(or_, ranges)), fleet, served)
    filled = Observation("silver_months")
    month = F.struct(F.col(TRIP_YEAR_COL).alias("y"), F.col(TRIP_MONTH_COL).alias("m"))
    overwrite_partitions(rebuilt.observe(filled, F.collect_set(month).alias("months")), lake.silver(fleet))
    with_rows = {(r["y"], r["m"]) for r in filled.get["months"]}
    emptied = [{TRIP_YEAR_COL: y, TRIP_MONTH_COL: m} for y, m in sorted(touched - with_rows)]
    clear_partitions(spark, lake.silver(fleet), emptied)


def reprocess_file_period(
    spark: SparkSession,
    layouts: Mapping[str, DataFrame],
    period: Period,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    ingestion_time: datetime | None = None,
    months: PeriodRange = SERVING_RANGE,
) -> DataFrame:
    """Reload one delivery month end to end and return silver read back.

    1. The pickup months that the file period's bronze rows fall in, before
       and after the reload, are the silver months it can touch.
    2. Bronze partition ``period`` is replaced; other partitions stay.
    3. The touched silver months are rebuilt from all of bronze, with its
       recorded corrections, in one
       dynamic partition overwrite, which replaces exactly the months that
       receive rows; a touched month left without rows is then emptied.
       Other months stay as they are.
    4. Both gold tables are rewritten from the new silver.
    """
    bronze_name = lake.bronze(fleet)
    in_period = (F.col(BRONZE_YEAR_COL) == period.year) & (F.col(BRONZE_MONTH_COL) == period.month)
    touched = _pickup_months(spark.table(bronze_name).filter(in_period), fleet, months)
    reload_file_period(spark, layouts, period, lake, fleet, ingestion_time)
    touched |= _pickup_months(spark.table(bronze_name).filter(in_period), fleet, months)
    _rebuild_silver_months(spark, corrected_bronze(spark, lake, fleet), touched, lake, fleet, months)
    build_gold(spark, lake, fleet)
    return read_silver(spark, lake.silver(fleet), fleet)


# A batch of at most this many silver rows is broadcast in a merge: under 10 MB in memory.
BROADCAST_ROWS = 100_000


def merge_into_silver(
    spark: SparkSession,
    incoming: DataFrame,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    table_name: str | None = None,
    served: PeriodRange = SERVING_RANGE,
    zones: Sequence[str] = (),
) -> int:
    """Insert the cleaned rows of ``incoming`` deliveries that silver lacks; returns rows inserted.

    ``incoming`` is bronze-shaped (see :func:`bronze_frame`).  Its cleaned
    rows are compared, all eight columns null-safe, only with the silver
    rows in their months and range of pickup times, and appended there: other
    partitions are neither read nor written, and merging the same files again
    inserts nothing.  A batch counted at :data:`BROADCAST_ROWS` or fewer is
    broadcast, so silver is not shuffled for it.  ``table_name`` names another
    silver table than the lake's, and ``zones`` the zone columns that it keeps.

    The batch is cleaned once, into a staging table of its own beside silver,
    which is dropped at the end; one left by an interrupted merge is overwritten.
    """
    name = table_name or lake.silver(fleet)
    batch_name = f"{name}__incoming"
    batch = stage(zoned_silver_frame(incoming, zones, fleet, served), batch_name, (), lake.table_format)
    try:
        return _insert_batch(batch, name, fleet, zones)
    finally:
        drop_staged(spark, batch_name)


def _insert_batch(batch: DataFrame, name: str, fleet: Fleet, zones: Sequence[str]) -> int:
    """Append the rows of ``batch``, clean and distinct, that the silver table ``name`` lacks."""
    pickup = F.col(fleet.pickup)
    extent = batch.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.min(pickup).alias("first"), F.max(pickup).alias("last")
    )
    months = extent.collect()  # one row per pickup month
    if not months:
        return 0
    first, last = min(r["first"] for r in months), max(r["last"] for r in months)
    in_reach = (pickup >= F.lit(first.isoformat()).cast("timestamp_ntz")) & (pickup <= F.lit(last.isoformat()).cast("timestamp_ntz"))
    existing = batch.sparkSession.table(name).filter(_in_months((r[TRIP_YEAR_COL], r[TRIP_MONTH_COL]) for r in months) & in_reach)
    small = sum(r["rows"] for r in months) <= BROADCAST_ROWS
    inserted = Observation("silver_merge")
    columns = [*silver_columns(fleet), *zones]
    fresh = insert_absent(batch.select(*columns), existing.select(*columns), small=small, distinct=True)
    append_rows(fresh.observe(inserted, F.count(F.lit(1)).alias("rows")), name)
    return int(inserted.get["rows"])


def backfill_periods(
    spark: SparkSession,
    layouts: Mapping[str, DataFrame],
    served: PeriodRange,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    previous: PeriodRange = SERVING_RANGE,
) -> DataFrame:
    """Extend existing layers from the ``previous`` range of months to ``served``; silver read back.

    Bronze receives the added months' files that it lacks, and silver the
    cleaned rows that it lacks: those of these files, and those delivered before whose pickups were out
    of range until now.  Both gold tables are then rewritten.  Silver is merged
    on every call, so a run that broke off after bronze is completed by the next.
    """
    added = [100 * p.year + p.month for p in served.periods() if p not in previous.periods()]
    delivered = (100 * F.col(FILE_YEAR_COL) + F.col(FILE_MONTH_COL)).isin(added)
    ingest_new_files(spark, {name: rows.filter(delivered) for name, rows in layouts.items()}, lake, fleet)
    bronze = spark.table(lake.bronze(fleet))
    new_file = (100 * F.col(BRONZE_YEAR_COL) + F.col(BRONZE_MONTH_COL)).isin(added)
    new_pickup = in_period_range(fleet.pickup, served) & ~in_period_range(fleet.pickup, previous)
    merge_into_silver(spark, bronze.filter(new_file | new_pickup), lake, fleet, served=served)
    build_gold(spark, lake, fleet)
    return read_silver(spark, lake.silver(fleet), fleet)


# Trip key of a correction: the trip's vendor, times and pickup zone.
TRIP_KEY = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID")
# A later correction wins; among corrections issued at the same time, the larger id.
CORRECTION_ORDER = ("updated_at", "update_id")


def trip_records(layouts: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """The given trip columns of all deliveries, with bronze types (no lineage, no layout extras)."""
    return bronze_frame(layouts).select(*columns)


def upsert_trip_updates(
    spark: SparkSession,
    table_name: str,
    updates: DataFrame,
    keys: Sequence[str] = TRIP_KEY,
    order: Sequence[str] = CORRECTION_ORDER,
    table_format: str = "parquet",
) -> DataFrame:
    """Merge corrections into a trip table by key and return it read back.

    Per key the latest correction wins, and it replaces every row with that
    key.  When the table is partitioned by columns the key determines (see
    :func:`write_trip_records`), only the partitions the corrections fall in
    are read, merged and replaced; the rest of the table is not touched.
    The merged partitions are staged before they replace the table (Spark
    cannot overwrite a table the same query reads), then the stage is
    dropped.  If the replacement fails, the stage stays, and the next run
    completes it before it merges anything.  Applying the same corrections
    again changes nothing.
    """

    def replace(staged: DataFrame, partitioned: bool) -> None:
        if partitioned:
            overwrite_partitions(staged, table_name)
        else:
            overwrite_table(staged, table_name, (), None, table_format)
        drop_staged(spark, table_name)

    left = staged_table(spark, table_name)
    if left is not None:
        replace(left, any(c in TRIP_PARTITIONS for c in left.columns))
    target = spark.table(table_name)
    parts = [c for c in target.columns if c in TRIP_PARTITIONS]
    trip_cols = [c for c in target.columns if c not in parts]
    winners = latest_per_key(updates, keys, order, trip_cols)
    if parts:
        winners = winners.withColumns({c: e for c, e in trip_partition_columns().items() if c in parts})
        touched = [r.asDict() for r in winners.select(*parts).distinct().collect()]
        if not touched:
            return read_table(spark, table_name, trip_cols)
        in_touched = F.lit(False)
        for spec in touched:
            one = F.lit(True)
            for c, v in spec.items():
                one = one & F.col(c).eqNullSafe(F.lit(v))
            in_touched = in_touched | one
        target = target.filter(in_touched)
    merged = upsert_latest(target.select(*target.columns), updates, keys, order, winners=winners)
    staged = stage(merged.select(*spark.table(table_name).columns), table_name, parts, table_format)
    replace(staged, bool(parts))
    return read_table(spark, table_name, trip_cols)


def monthly_figures(silver: DataFrame, suffix: str) -> DataFrame:
    """Trips and unrounded mean total per pickup month, in columns ``trips_<suffix>`` and ``mean_<suffix>``."""
    return silver.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias(f"trips_{suffix}"), F.avg("total_amount").alias(f"mean_{suffix}")
    )


def corrections_table(lake: Lake = DEFAULT_LAKE, fleet: Fleet = YELLOW) -> str:
    """The bronze table of all corrections received, beside the deliveries they correct."""
    return f"{lake.bronze(fleet)}_corrections"


def record_corrections(spark: SparkSession, updates: DataFrame, lake: Lake = DEFAULT_LAKE, fleet: Fleet = YELLOW) -> None:
    """Add the corrections that bronze does not hold yet; recording the same ones again adds nothing."""
    name = corrections_table(lake, fleet)
    if not table_exists(spark, name):
        overwrite_table(updates.limit(0), name, (), None, lake.table_format)
    append_rows(insert_absent(updates, spark.table(name).select(*updates.columns), ["update_id"]), name)


def corrected_bronze(spark: SparkSession, lake: Lake = DEFAULT_LAKE, fleet: Fleet = YELLOW) -> DataFrame:
    """The trips of the bronze table as they stand after all recorded corrections.

    Deliveries stay as they came, so reloading one loses no correction: silver is
    always built from the two together.  Lineage columns are left out
    once there are corrections.
    """
    bronze, name = spark.table(lake.bronze(fleet)), corrections_table(lake, fleet)
    if not table_exists(spark, name):
        return bronze
    corrections = spark.table(name)
    trips = bronze.select(*[c for c in corrections.columns if c not in CORRECTION_ORDER])
    return upsert_latest(trips, corrections, TRIP_KEY, CORRECTION_ORDER)


def restate_gold(
    spark: SparkSession,
    updates: DataFrame,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    served: PeriodRange = SERVING_RANGE,
) -> DataFrame:
    """Carry corrections through bronze, silver and gold; returns how each month changed.

    A correction keeps its trip's pickup time, so only the silver months the
    corrections fall in are rebuilt.  One row per
    pickup month with silver rows before or after: trips (0 if none) and
    unrounded mean total (NULL if none).  A run that broke off is completed by
    the next, and applying the same corrections again changes nothing.
    """
    figures = monthly_figures(spark.table(lake.silver(fleet)), "before")
    # One row per month, taken before silver is replaced.
    before = spark.createDataFrame(figures.collect(), figures.schema)
    record_corrections(spark, updates, lake, fleet)
    touched = _pickup_months(updates, fleet, served)
    _rebuild_silver_months(spark, corrected_bronze(spark, lake, fleet), touched, lake, fleet, served)
    build_gold(spark, lake, fleet)
    after = monthly_figures(spark.table(lake.silver(fleet)), "after")
    trips = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("trips_before", "trips_after")]
    return before.join(after, list(MONTH_KEYS), "full").select(*MONTH_KEYS, *trips, "mean_before", "mean_after")


def trip_history(records: DataFrame, updates: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Every version of each trip with the interval it holds in: from ``valid_from`` up to but excluding ``valid_to``.

    A delivered record holds from the start (NULL) to its key's first
    correction.  Each correction holds from its ``updated_at`` to the key's next
    one; of those issued at the same time the largest ``update_id`` counts.
    """
    columns = [*records.columns, "update_id"]
    issued = [*keys, "updated_at"]
    versions = latest_per_key(updates, issued, ["update_id"], [*columns, "updated_at"])
    next_one = F.lead("updated_at").over(Window.partitionBy(*keys).orderBy("updated_at"))
    corrected = versions.select(*columns, F.col("updated_at").alias("valid_from"), next_one.alias("valid_to"))
    first = updates.groupBy(*keys).agg(F.min("updated_at").alias("valid_to"))
    delivered = records.alias("_l").join(first.alias("_r"), null_safe_match(keys), "left").select(
        "_l.*", F.lit(None).cast("bigint").alias("update_id"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), "_r.valid_to"
    )
    return delivered.unionByName(corrected)


def trips_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """The trips of a history as they stood at the wall-clock time ``at``."""
    time = F.lit(at.isoformat()).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= time)
    return history.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


# Partitions of a trip-records table: the pickup month, which the trip key determines.
TRIP_PARTITIONS = ("trip_year", "trip_month")


def trip_partition_columns(pickup: str = "tpep_pickup_datetime") -> dict:
    return {"trip_year": F.year(F.col(pickup)), "trip_month": F.month(F.col(pickup))}


def write_trip_records(records: DataFrame, table_name: str, table_format: str = "parquet") -> None:
    """Write trip records partitioned by pickup month, so corrections rewrite only their months."""
    overwrite_table(records.withColumns(trip_partition_columns()), table_name, TRIP_PARTITIONS, None, table_format)


