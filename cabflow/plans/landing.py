"""Source to landing to bronze: fetch the expected monthly files that are missing or incomplete, then load them.

The run compares the expected files (a manifest) with the landing listing
and the source's catalogue, copies on the executors every file that is not
complete, and reports one status per file.  It fails after the report when a
file is unavailable at the source or a copy failed, so the next run (which
re-lists the landing zone) retries exactly those files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import DEFAULT_LAKE, SERVING_RANGE, YELLOW, Fleet, Lake, PeriodRange
from cabflow.plans.bronze import LayerBuild, build_bronze
from cabflow.sources.landing import landed_layouts
from cabflow.sources.manifest import FAILED, UNAVAILABLE, list_landing, plan_landing, source_manifest
from cabflow.sinks.tables import publish_aggregate
from cabflow.sources.transfer import copy_files


class LandingRunError(RuntimeError):
    """Some expected files could not be landed; ``report`` holds the status of every file."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


@dataclass
class LandingRun:
    report: DataFrame


def land_missing_files(
    spark: SparkSession,
    remote: DataFrame,
    landing_root: str,
    fleet: Fleet = YELLOW,
    months: PeriodRange = SERVING_RANGE,
    listing: DataFrame | None = None,
    status_table: str | None = None,
) -> LandingRun:
    """Copy every expected file that is missing or incomplete under ``landing_root``.

    ``remote`` is the source's catalogue (``file_name``, ``source_uri``,
    ``content_length``); with ``dataset``, ``file_year`` and ``file_month`` it
    also says which files make up a month.  ``listing`` defaults to listing ``landing_root``.
    Returns the status per file (``skipped``, ``copied``, ``unavailable`` or
    ``failed``); raises :class:`LandingRunError` after the copies when any file
    is not landed.  ``status_table`` also saves the report as a table, before
    any failure is raised, so a failed run leaves its record.
    """
    listed = listing if listing is not None else list_landing(spark, landing_root)
    published = remote if {"dataset", "file_year", "file_month"} <= set(remote.columns) else None
    plan = plan_landing(source_manifest(spark, fleet, months, published=published), remote, listed)
    # One row per expected file (the manifest's periods), so the plan is small.
    planned = plan.collect()
    plan_rows = spark.createDataFrame(planned, plan.schema)
    results = {r.file_name: r for r in copy_files(plan_rows, landing_root).collect()}
    final = []
    for r in planned:
        status = r.status
        got = results.get(r.file_name)
        if got is not None and got.error is not None:
            status = FAILED
        final.append((r.file_name, r.source_uri, r.landing_path, r.source_length, r.landed_length, status))
    report = spark.createDataFrame(final, plan.schema)
    if status_table:
        publish_aggregate(report, status_table)
    bad = [row for row in final if row[5] in (UNAVAILABLE, FAILED)]
    if bad:
        names = ", ".join(f"{row[0]} ({row[5]})" for row in bad)
        raise LandingRunError(f"files not landed: {names}", final)
    return LandingRun(report.orderBy(F.col("file_name")))


def load_landing_zone(
    spark: SparkSession,
    landing_root: str,
    months: PeriodRange = SERVING_RANGE,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    ingestion_time: datetime | None = None,
) -> LayerBuild:
    """Write bronze from the landed files of a range of months, whatever their layouts.

    Each row carries the full path of its file and the month of its folder.
    Fails before it reads a row when a month has no file or a file lacks a
    required column.  Bronze is replaced whole, so loading again gives the same
    rows; ``partition_counts`` of the result has the rows per file period.
    """
    return build_bronze(spark, landed_layouts(spark, landing_root, months, fleet), lake, fleet, ingestion_time)
