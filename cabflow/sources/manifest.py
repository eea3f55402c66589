"""Which monthly files should be in the landing zone, and which are.

The manifest names the expected files; a listing says what the landing zone
holds; the published catalogue of the source says what can be fetched and
how large each file is.  Joining the three decides, per file, whether it is
complete (``skipped``), must be fetched (``copied``) or cannot be
(``unavailable``).  All three inputs are file-level metadata, one row per
file, so the joins are small whatever the size of the trips inside.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import SERVING_RANGE, YELLOW, Fleet, PeriodRange

SKIPPED = "skipped"
COPIED = "copied"
UNAVAILABLE = "unavailable"
FAILED = "failed"

LISTING_SCHEMA = "path string, file_name string, length bigint, modification_time timestamp"


def source_manifest(
    spark: SparkSession,
    fleet: Fleet = YELLOW,
    months: PeriodRange = SERVING_RANGE,
    landing_prefix: str = "landing",
    published: DataFrame | None = None,
) -> DataFrame:
    """One row per expected file: period, ``file_name`` and ``landing_path``.

    ``landing_path`` is ``<prefix>/<dataset>/year=YYYY/month=MM/<file_name>``,
    relative to the landing root.  A month is one file unless ``published``,
    the source's catalogue with ``dataset``, ``file_year`` and ``file_month``,
    lists several or names it otherwise.
    """
    y, m = F.col("file_year"), F.col("file_month")
    file_name = F.format_string(f"{fleet.dataset}_%04d-%02d.parquet", y, m)
    path = F.format_string(f"{landing_prefix}/{fleet.dataset}/year=%04d/month=%02d/%s", y, m, file_name)
    periods = spark.createDataFrame([(p.year, p.month) for p in months.periods()], "file_year int, file_month int")
    if published is not None:
        listed = published.filter(F.col("dataset") == fleet.dataset).select("file_year", "file_month", F.col("file_name").alias("listed"))
        periods = periods.join(listed, ["file_year", "file_month"], "left")
        file_name = F.coalesce("listed", file_name)
        path = F.format_string(f"{landing_prefix}/{fleet.dataset}/year=%04d/month=%02d/%s", y, m, file_name)
    return periods.select(
        F.lit(fleet.dataset).alias("dataset"), y, m, file_name.alias("file_name"), path.alias("landing_path")
    )


def list_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """List the files under ``landing_root``: ``path`` (relative), ``file_name``,
    ``length``, ``modification_time``.

    Uses the ``binaryFile`` source without its ``content`` column, so only
    file metadata is read.  Spark skips hidden (``.``) and marker (``_``) files.
    """
    root = landing_root.rstrip("/")
    try:
        listed = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length", "modificationTime")
        )
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LISTING_SCHEMA)
    root_path = urlparse(root).path.rstrip("/") or root
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(root_path) + "/", "")
    return listed.select(
        rel.alias("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length"),
        F.col("modificationTime").alias("modification_time"),
    )


def visible_files(listing: DataFrame) -> DataFrame:
    """Drop hidden, temporary and marker files: they never count as landed."""
    name = F.col("file_name")
    return listing.filter(~name.startswith(".") & ~name.startswith("_") & ~name.endswith(".tmp"))


def plan_landing(manifest: DataFrame, remote: DataFrame, listing: DataFrame) -> DataFrame:
    """Status per expected file.

    ``source_uri`` and ``source_length`` come from the source catalogue row
    with the same ``file_name``; ``landed_length`` from the listed file whose
    path is exactly ``landing_path``.  ``skipped`` when both lengths are equal,
    else ``copied`` when the source has the file, else ``unavailable``.
    """
    src = remote.select("file_name", "source_uri", F.col("content_length").alias("source_length"))
    landed = visible_files(listing).select(F.col("path").alias("landing_path"), F.col("length").alias("landed_length"))
    joined = manifest.select("file_name", "landing_path").join(src, "file_name", "left").join(landed, "landing_path", "left")
    status = (
        F.when(F.col("landed_length") == F.col("source_length"), F.lit(SKIPPED))
        .when(F.col("source_uri").isNotNull(), F.lit(COPIED))
        .otherwise(F.lit(UNAVAILABLE))
    )
    return joined.select(
        "file_name",
        "source_uri",
        "landing_path",
        F.col("source_length").cast("bigint").alias("source_length"),
        F.col("landed_length").cast("bigint").alias("landed_length"),
        status.alias("status"),
    )
