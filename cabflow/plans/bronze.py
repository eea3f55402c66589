"""Landing to bronze: every delivered row once, reconciled by name, with lineage.

The plan is narrow: each layout is scanned with its own schema, renamed and
cast, tagged with lineage, and the layouts are unioned by name.  No shuffle
happens before the partitioned write; each scan task writes the file periods
it holds.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.config import (
    BRONZE_MONTH_COL,
    BRONZE_PARTITIONS,
    BRONZE_YEAR_COL,
    DEFAULT_LAKE,
    FILE_COLUMNS,
    FILE_MONTH_COL,
    FILE_NAME_COL,
    FILE_YEAR_COL,
    LINEAGE_COLUMNS,
    SOURCE_FILE_COL,
    YELLOW,
    Fleet,
    Lake,
    Period,
)
from cabflow.operators.aggregates import grouped_counts
from cabflow.operators.projections import (
    normalize_types,
    rename_drifted_columns,
    tag_ingestion_time,
    tag_period,
    tag_source_file,
)
from cabflow.operators.union import union_drifted
from cabflow.sinks.tables import (
    add_missing_columns,
    append_rows,
    overwrite_table,
    read_table,
)
from cabflow.sources.landing import check_required_columns

log = logging.getLogger(__name__)


@dataclass
class LayerBuild:
    """Result of a layer build: the table read back and the figures observed while writing."""

    table_name: str
    table: DataFrame
    rows: int

    @property
    def partition_counts(self) -> DataFrame:
        """Rows per file period of the written table (computed when used)."""
        return bronze_partition_counts(self.table)


def _frames(layouts: Mapping[str, DataFrame] | Sequence[DataFrame]) -> list[DataFrame]:
    return list(layouts.values()) if isinstance(layouts, Mapping) else list(layouts)


def normalize_layout(df: DataFrame, fleet: Fleet = YELLOW) -> DataFrame:
    """Rename drifted columns, cast the drifting ones, tag file and period, drop file columns."""
    df = normalize_types(rename_drifted_columns(df), fleet.bronze_types)
    if SOURCE_FILE_COL not in df.columns:
        df = tag_source_file(df)
    if BRONZE_YEAR_COL not in df.columns:
        df = tag_period(df)
    return df.drop(*[c for c in FILE_COLUMNS if c in df.columns])


def order_bronze_columns(df: DataFrame) -> DataFrame:
    """Trip columns first, lineage last (partition columns at the very end)."""
    data = [c for c in df.columns if c not in LINEAGE_COLUMNS]
    return df.select(*data, *[c for c in LINEAGE_COLUMNS if c in df.columns])


def bronze_frame(
    layouts: Mapping[str, DataFrame] | Sequence[DataFrame], ingestion_time: datetime | None = None, fleet: Fleet = YELLOW
) -> DataFrame:
    """The bronze rows of the given deliveries, without writing them.

    One value of ``_ingestion_timestamp`` for the whole query, whatever the
    number of layouts.
    """
    unioned = union_drifted([normalize_layout(df, fleet) for df in _frames(layouts)])
    return order_bronze_columns(tag_ingestion_time(unioned, ingestion_time))


def bronze_partition_counts(bronze: DataFrame) -> DataFrame:
    """Rows per file period ``(_year, _month, qtd)``, ordered by period."""
    return grouped_counts(bronze, BRONZE_PARTITIONS, "qtd")


def rows_per_source_file(bronze: DataFrame) -> DataFrame:
    """Rows loaded from each delivered file, with that file's period.

    One row per file; should a file name ever carry rows of several periods,
    the earliest is reported.
    """
    period = F.struct(F.col(BRONZE_YEAR_COL).alias("y"), F.col(BRONZE_MONTH_COL).alias("m"))
    per_file = bronze.groupBy(SOURCE_FILE_COL).agg(F.min(period).alias("_p"), F.count(F.lit(1)).alias("rows"))
    return per_file.select(
        SOURCE_FILE_COL,
        F.col("_p.y").alias(BRONZE_YEAR_COL),
        F.col("_p.m").alias(BRONZE_MONTH_COL),
        "rows",
    )


def build_bronze(
    spark: SparkSession,
    layouts: Mapping[str, DataFrame],
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    ingestion_time: datetime | None = None,
) -> LayerBuild:
    """Write bronze from all deliveries, replacing all its data, partitions and schema.

    Fails before reading any row when a layout lacks a required column.  The
    row count is observed during the write instead of by a second scan.
    """
    check_required_columns(layouts, fleet)
    name = lake.bronze(fleet)
    metrics = Observation("bronze_load")
    frame = bronze_frame(layouts, ingestion_time, fleet).observe(metrics, F.count(F.lit(1)).alias("rows"))
    overwrite_table(frame, name, BRONZE_PARTITIONS, None, lake.table_format)
    rows = int(metrics.get["rows"])
    table = read_bronze(spark, name)
    build = LayerBuild(name, table, rows)
    if log.isEnabledFor(logging.INFO):
        log.info("bronze %s: %d rows; schema %s", name, rows, table.schema.simpleString())
        log.info("bronze %s rows per partition: %s", name, [tuple(r) for r in build.partition_counts.collect()])
    return build


def read_bronze(spark: SparkSession, name: str) -> DataFrame:
    return order_bronze_columns(read_table(spark, name))


def filter_file_period(layouts: Mapping[str, DataFrame], period: Period) -> dict[str, DataFrame]:
    """The rows of each layout delivered in the file of ``period`` (pushed to the scan)."""
    cond = (F.col(FILE_YEAR_COL) == period.year) & (F.col(FILE_MONTH_COL) == period.month)
    return {name: df.filter(cond) for name, df in layouts.items()}


def conform(df: DataFrame, target: DataFrame) -> DataFrame:
    """Put ``df`` in the columns and types of ``target``; a column ``df`` lacks is NULL."""
    cols = []
    for f in target.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def reload_file_period(
    spark: SparkSession,
    layouts: Mapping[str, DataFrame],
    period: Period,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    ingestion_time: datetime | None = None,
) -> None:
    """Replace bronze partition ``(_year, _month) = period`` with that period's deliveries.

    A static ``INSERT OVERWRITE ... PARTITION``: only that partition is
    replaced (emptied if nothing is delivered for it any more); every other
    partition keeps its files and ingestion time.  A column the period brings
    is added to the table first (older rows read it as NULL).
    """
    name = lake.bronze(fleet)
    fresh = bronze_frame(filter_file_period(layouts, period), ingestion_time, fleet)
    add_missing_columns(spark, name, fresh)
    target = spark.table(name)
    data_cols = [c for c in target.columns if c not in BRONZE_PARTITIONS]
    rows = conform(fresh, target).select(*data_cols)
    view = f"_cabflow_reload_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION ({BRONZE_YEAR_COL} = {period.year}, "
            f"{BRONZE_MONTH_COL} = {period.month}) SELECT * FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def delivered_files_missing(bronze: DataFrame, layouts: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """Per layout, the delivered file names bronze holds no row of.

    Only the names of missing files reach the driver, which pushes them back
    into the scans as filters.
    """
    known = bronze.select(F.col(SOURCE_FILE_COL).alias(FILE_NAME_COL)).distinct()
    delivered = [df.select(F.lit(name).alias("layout"), FILE_NAME_COL).distinct() for name, df in layouts.items()]
    missing: dict[str, list[str]] = {}
    for r in union_drifted(delivered).join(known, FILE_NAME_COL, "left_anti").orderBy("layout", FILE_NAME_COL).collect():
        missing.setdefault(r["layout"], []).append(r[FILE_NAME_COL])
    return missing


def ingest_new_files(
    spark: SparkSession,
    layouts: Mapping[str, DataFrame],
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    ingestion_time: datetime | None = None,
) -> list[str]:
    """Append to bronze the delivered files it does not hold yet; returns their names.

    Files already in bronze are filtered out at the scan, so they are not
    read again, and a rerun appends nothing.  A column the new files bring
    is added to the table first (older rows read it as NULL).
    """
    name = lake.bronze(fleet)
    missing = delivered_files_missing(spark.table(name), layouts)
    if not missing:
        return []
    frames = {k: layouts[k].filter(F.col(FILE_NAME_COL).isin(v)) for k, v in missing.items()}
    fresh = bronze_frame(frames, ingestion_time, fleet)
    add_missing_columns(spark, name, fresh)
    append_rows(conform(fresh, spark.table(name)), name)
    return sorted(f for names in missing.values() for f in names)
