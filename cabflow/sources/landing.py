"""Reading deliveries from the landing zone, one physical layout at a time.

Monthly deliveries drift: a column is renamed, an integer becomes a long, a
new column appears.  One Parquet read over mixed layouts fails (even with
``mergeSchema``), so every layout is read with its own footer schema and the
layouts are reconciled afterwards, by name.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cabflow.config import (
    BRONZE_MONTH_COL,
    BRONZE_YEAR_COL,
    DRIFTED_NAMES,
    FILE_MONTH_COL,
    FILE_YEAR_COL,
    SOURCE_FILE_COL,
    YELLOW,
    Fleet,
    PeriodRange,
    required_landing_columns,
)
from cabflow.sources.manifest import list_landing, visible_files
from cabflow.sources.transfer import arrow_uri, qualified_location


class PeriodNotDeliveredError(LookupError):
    """No delivery holds the requested period."""


class RequiredColumnsError(ValueError):
    """A landing layout lacks columns the load casts or selects."""


def read_layouts(spark: SparkSession, source_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read each named layout ``<source_dir>/<name>.parquet`` with its own schema."""
    return {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in names}


def scan_period_files(spark: SparkSession, landing_root: str, dataset: str, year: int, month: int) -> DataFrame:
    """Read the files of one period from a Hive-style landing folder.

    The path is ``<root>/<dataset>/year=YYYY/month=MM/*.parquet``; the glob
    yields no ``year``/``month`` columns, and a missing month is an error.
    """
    path = f"{landing_root.rstrip('/')}/{dataset}/year={year:04d}/month={month:02d}/*.parquet"
    return spark.read.parquet(path)


def _with_layouts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each file its column names and types, read from the Parquet footer."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        layouts = []
        for uri in batch["uri"]:
            fs, path = pafs.FileSystem.from_uri(arrow_uri(uri))
            layouts.append(str(pq.read_schema(path, filesystem=fs).remove_metadata()))
        yield batch.assign(layout=layouts)


def _folder_period(path: Column) -> list[Column]:
    """Year and month of the landing folder in a file's path."""
    names = {"year": BRONZE_YEAR_COL, "month": BRONZE_MONTH_COL}
    return [F.regexp_extract(path, rf".*/{part}=(\d+)/", 1).cast("int").alias(name) for part, name in names.items()]


def landed_layouts(
    spark: SparkSession, landing_root: str, months: PeriodRange, fleet: Fleet = YELLOW, prefix: str = "landing"
) -> dict[str, DataFrame]:
    """The landed files of ``months``, one DataFrame for all files of equal columns and types.

    Rows are tagged with their file's full path and their folder's month.
    Hidden, temporary and marker files are left out.  Raises
    :class:`PeriodNotDeliveredError` when a month has no file.  Footers are
    read on the executors; the driver sees one row per file of these months.
    """
    folder = f"{qualified_location(spark, landing_root).rstrip('/')}/{prefix}/{fleet.dataset}"
    uri = F.concat(F.lit(f"{folder}/"), F.col("path")).alias("uri")
    wanted = {(p.year, p.month) for p in months.periods()}
    in_months = (100 * F.col(BRONZE_YEAR_COL) + F.col(BRONZE_MONTH_COL)).isin([100 * y + m for y, m in wanted])
    files = visible_files(list_landing(spark, folder)).select(uri, *_folder_period(F.concat(F.lit("/"), F.col("path"))))
    found = files.filter(in_months).collect()
    absent = wanted - {(r[BRONZE_YEAR_COL], r[BRONZE_MONTH_COL]) for r in found}
    if absent:
        names = ", ".join(f"{y:04d}-{m:02d}" for y, m in sorted(absent))
        raise PeriodNotDeliveredError(f"no landed file of {fleet.dataset} for {names}")
    uris = spark.createDataFrame([(r["uri"],) for r in found], "uri string")
    groups: dict[str, list[str]] = {}
    for r in sorted(uris.mapInPandas(_with_layouts, "uri string, layout string").collect()):
        groups.setdefault(r["layout"], []).append(r["uri"])
    path = F.col("_metadata.file_path")
    return {
        f"{same[0]} and {len(same) - 1} more": spark.read.parquet(*same).select("*", path.alias(SOURCE_FILE_COL), *_folder_period(path))
        for same in groups.values()
    }


def scan_period(
    layouts: Mapping[str, DataFrame],
    year: int,
    month: int,
    year_col: str = FILE_YEAR_COL,
    month_col: str = FILE_MONTH_COL,
) -> DataFrame:
    """Delivered rows of one file period, with the physical schema of the layout holding it.

    The period filter reaches the Parquet scan, so probing a layout reads
    only row groups whose statistics admit the period.  Raises
    :class:`PeriodNotDeliveredError` when no layout holds the period.  When
    several layouts with the same schema hold it, their rows are combined;
    layouts with different schemas cannot be returned as one physical schema.
    """
    hits = []
    for name, df in layouts.items():
        rows = df.filter((F.col(year_col) == year) & (F.col(month_col) == month))
        if not rows.isEmpty():
            hits.append((name, rows))
    if not hits:
        raise PeriodNotDeliveredError(f"no delivery holds period {year:04d}-{month:02d}")
    first_name, result = hits[0]
    for name, rows in hits[1:]:
        if rows.schema != result.schema:
            raise PeriodNotDeliveredError(
                f"period {year:04d}-{month:02d} is delivered in layouts {first_name} and {name} with different schemas"
            )
        result = result.unionAll(rows)
    return result


def _type_of(schema: StructType, name: str) -> str | None:
    for f in schema.fields:
        if f.name == name:
            return f.dataType.simpleString()
    return None


def schema_drift(spark: SparkSession, layouts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per exact (case-sensitive) column name found in any layout.

    Columns ``column_name``, one ``<layout>_type`` per layout (NULL where
    absent) and ``drifted``: absent from some layout, or typed differently.
    Built from the Parquet footers only; no trip row is read.
    """
    names: list[str] = []
    for df in layouts.values():
        for c in df.columns:
            if c not in names:
                names.append(c)
    rows = []
    for c in names:
        types = [_type_of(df.schema, c) for df in layouts.values()]
        drifted = any(t is None for t in types) or len(set(types)) > 1
        rows.append((c, *types, drifted))
    fields = [StructField("column_name", StringType(), False)]
    fields += [StructField(f"{name}_type", StringType(), True) for name in layouts]
    fields.append(StructField("drifted", BooleanType(), False))
    return spark.createDataFrame(rows, StructType(fields))


def required_columns_report(
    spark: SparkSession,
    layouts: Mapping[str, DataFrame],
    required: Sequence[str] | None = None,
    aliases: Mapping[str, str] = DRIFTED_NAMES,
) -> DataFrame:
    """Where each required column is found in each layout.

    Rows ``(table_name, column_name, found_as, data_type)``: ``found_as`` is the
    exact physical name present (the column itself, or an older spelling from
    ``aliases``), NULL when neither exists.
    """
    required = list(required or required_landing_columns())
    old_names: dict[str, list[str]] = {}
    for old, new in aliases.items():
        old_names.setdefault(new, []).append(old)
    rows = []
    for table, df in layouts.items():
        for col in required:
            found = None
            for candidate in [col, *old_names.get(col, [])]:
                if candidate in df.columns:
                    found = candidate
                    break
            rows.append((table, col, found, _type_of(df.schema, found) if found else None))
    schema = "table_name string, column_name string, found_as string, data_type string"
    return spark.createDataFrame(rows, schema)


def check_required_columns(
    layouts: Mapping[str, DataFrame],
    fleet: Fleet = YELLOW,
    aliases: Mapping[str, str] = DRIFTED_NAMES,
) -> None:
    """Fail, naming layout and columns, when a layout lacks a required column."""
    old_names: dict[str, list[str]] = {}
    for old, new in aliases.items():
        old_names.setdefault(new, []).append(old)
    problems = []
    for table, df in layouts.items():
        present = set(df.columns)
        missing = [
            c for c in required_landing_columns(fleet) if not ({c, *old_names.get(c, [])} & present)
        ]
        if missing:
            problems.append(f"{table}: {', '.join(missing)}")
    if problems:
        raise RequiredColumnsError("landing layouts lack required columns - " + "; ".join(problems))
