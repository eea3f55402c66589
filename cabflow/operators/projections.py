"""Column-level transformations of deliveries and typed trips.

All of them are narrow (no shuffle) and collapse into one projection under
Catalyst, so chaining them costs nothing at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.config import (
    BRONZE_MONTH_COL,
    BRONZE_TYPES,
    BRONZE_YEAR_COL,
    DRIFTED_NAMES,
    FILE_MONTH_COL,
    FILE_NAME_COL,
    FILE_YEAR_COL,
    INGESTION_TIME_COL,
    SOURCE_FILE_COL,
    YELLOW,
    Fleet,
    serving_columns,
)
from cabflow.functions.calendar import calendar_parts
from cabflow.functions.casts import truncating_int, widen


class MissingColumnsError(ValueError):
    """A delivery lacks columns the load needs."""


def rename_drifted_columns(df: DataFrame, renames: Mapping[str, str] = DRIFTED_NAMES) -> DataFrame:
    """Rename ``old`` to ``new`` where ``old`` exists and ``new`` does not.

    The test is exact and case-sensitive, so a layout that already carries the
    current name is left as it is.  Column order and values are unchanged.
    """
    present = set(df.columns)
    todo = {old: new for old, new in renames.items() if old in present and new not in present}
    return df.withColumnsRenamed(todo) if todo else df


def normalize_types(df: DataFrame, types: Mapping[str, str] = BRONZE_TYPES) -> DataFrame:
    """Cast the drifting columns to their bronze types, in place.

    Fails when any of them is missing; other columns and the column order are
    untouched.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"delivery lacks columns {missing}")
    return df.withColumns({c: widen(c, t) for c, t in types.items()})


def tag_source_file(df: DataFrame, source_col: str = FILE_NAME_COL) -> DataFrame:
    """Add ``_source_file``, the delivered file each row came from.

    Taken from ``source_col`` when the delivery carries it, otherwise from
    the scan's hidden ``_metadata.file_path``.  Apply it before a union:
    ``_metadata`` only resolves directly on a file scan.
    """
    if source_col in df.columns:
        return df.withColumn(SOURCE_FILE_COL, F.col(source_col))
    return df.withColumn(SOURCE_FILE_COL, F.col("_metadata.file_path"))


def tag_ingestion_time(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``_ingestion_timestamp``.

    ``current_timestamp()`` is fixed once per query, so every row written by
    one query, whatever branch of a union it comes from, shares the value.
    ``at`` pins the value instead (for replays and tests).
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(INGESTION_TIME_COL, value)


def tag_period(
    df: DataFrame,
    year: int | None = None,
    month: int | None = None,
    year_col: str = FILE_YEAR_COL,
    month_col: str = FILE_MONTH_COL,
) -> DataFrame:
    """Add ``_year`` and ``_month``, the period of the file being loaded.

    Literal ``year``/``month`` tag a single-period load; otherwise the
    delivery's own file-period columns are used.  Never derived from the trip.
    """
    y = F.lit(year) if year is not None else F.col(year_col)
    m = F.lit(month) if month is not None else F.col(month_col)
    return df.withColumns({BRONZE_YEAR_COL: y.cast("int"), BRONZE_MONTH_COL: m.cast("int")})


def select_required(df: DataFrame, fleet: Fleet = YELLOW) -> DataFrame:
    """Keep vendor, passengers, total, pickup and dropoff, in that order."""
    return df.select(*serving_columns(fleet))


def cast_serving_types(df: DataFrame, fleet: Fleet = YELLOW) -> DataFrame:
    """Cast the serving columns to their silver types.

    Vendor and passengers become int truncated toward zero (NULL when not
    representable), the total double, and both times ``timestamp_ntz`` with
    the same wall-clock value.
    """
    return df.withColumns(
        {
            "VendorID": truncating_int("VendorID"),
            "passenger_count": truncating_int("passenger_count"),
            "total_amount": F.col("total_amount").try_cast("double"),
            fleet.pickup: F.col(fleet.pickup).try_cast("timestamp_ntz"),
            fleet.dropoff: F.col(fleet.dropoff).try_cast("timestamp_ntz"),
        }
    )


def derive_calendar(df: DataFrame, fleet: Fleet = YELLOW) -> DataFrame:
    """Append ``trip_year``, ``trip_month`` and ``trip_hour`` of the pickup."""
    return df.withColumns(calendar_parts(fleet.pickup))


def typed_trips(df: DataFrame, fleet: Fleet = YELLOW, keep: Sequence[str] = ()) -> DataFrame:
    """Project, cast and add calendar parts: the eight typed silver columns.

    ``keep`` carries extra columns (such as lineage) through, after the eight.
    """
    extra = [F.col(c) for c in keep]
    projected = df.select(*serving_columns(fleet), *extra)
    return derive_calendar(cast_serving_types(projected, fleet), fleet).select(
        *serving_columns(fleet), *calendar_parts(fleet.pickup).keys(), *keep
    )
