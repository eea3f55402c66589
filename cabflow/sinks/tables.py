"""Catalog namespaces and table writes.

Every layer is a catalog table written with the DataFrame writer, Parquet by
default (``table_format`` switches it, for instance to ``delta`` where that
format is installed).  Parquet overwrites are not atomic: a reader running
during the write may see a partial table.

Where tables live
-----------------
Tables are managed by the session catalog under ``spark.sql.warehouse.dir``.
An in-memory catalog forgets its tables when the application ends, but their
folders stay, and Spark refuses to create a managed table over a non-empty
folder.  So when the catalog is in-memory, each namespace is placed in a
folder named after the application id inside the warehouse: a new
application never collides with the folders of an earlier one.  With a
persistent catalog (Hive metastore) namespaces keep their usual location.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _catalog_is_ephemeral(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory"


def application_root(spark: SparkSession) -> str:
    """Shared folder for this application's namespaces, external tables and scratch data.

    Inside the warehouse, so it lies on the cluster's shared storage.
    """
    if _catalog_is_ephemeral(spark):
        return f"{warehouse_dir(spark)}/{spark.conf.get('spark.app.id')}"
    return warehouse_dir(spark)


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``; see the module notes for the location."""
    if location is None and _catalog_is_ephemeral(spark):
        location = f"{application_root(spark)}/{name}.db"
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def _namespace_of(name: str) -> str | None:
    parts = name.split(".")
    return parts[-2] if len(parts) >= 2 else None


def _prepare(spark: SparkSession, name: str) -> None:
    ns = _namespace_of(name)
    if ns:
        ensure_namespace(spark, ns)


OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions that a task keeps a file open for; only a task that meets more sorts the rest of its rows.
OPEN_FILES = 16


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Let each task of a partitioned write keep one open file per partition.

    Spark otherwise sorts all rows of a task by partition first, which takes
    memory for whole rows, growing with the task's input.  Deliveries fall in a
    few months.  A number that the session already names is left alone.
    """
    current = spark.conf.get(OPEN_FILES_KEY, None)
    if current not in (None, "0"):
        yield
        return
    spark.conf.set(OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(OPEN_FILES_KEY)
        else:
            spark.conf.set(OPEN_FILES_KEY, current)


def overwrite_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    path: str | None = None,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace all data, partitions and the schema of table ``name``; ``options`` go to the writer.

    Managed when ``path`` is None, otherwise external at ``path`` (the data
    files live there and the catalog points at it).  A partition or column
    present before and absent now is gone afterwards.  Spark refuses to
    overwrite a table the same query reads from; stage such results first
    (:func:`stage`).
    """
    spark = df.sparkSession
    _prepare(spark, name)
    writer = df.write.format(table_format).mode("overwrite").option("overwriteSchema", "true").options(**(options or {}))
    if partition_by:
        # Recorded with the table: later partition overwrites into it replace only the
        # partitions they write, without any session setting.
        writer = writer.partitionBy(*partition_by).option(PARTITION_OVERWRITE_MODE, "dynamic")
    if path:
        writer = writer.option("path", path)
    with files_kept_open(spark):
        writer.saveAsTable(name)


def publish_aggregate(df: DataFrame, name: str, table_format: str = "parquet") -> None:
    """Overwrite an unpartitioned (gold) table with a query result."""
    overwrite_table(df, name, (), None, table_format)


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


PARTITION_OVERWRITE_MODE = "partitionOverwriteMode"


def _overwrites_dynamically(spark: SparkSession, name: str) -> bool:
    """True when the table records dynamic partition overwrite among its storage options."""
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if r.col_name == "Storage Properties":
            return f"{PARTITION_OVERWRITE_MODE}=dynamic" in (r.data_type or "")
    return False


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions of ``name`` that ``df`` has rows for.

    Tables written by :func:`overwrite_table` record dynamic partition
    overwrite among their options, and ``insertInto`` honours it.  For other
    tables Spark applies it to ``insertInto`` only through the session
    setting, which is set for the write and restored afterwards.
    ``insertInto`` matches columns by position, so ``df`` is first put in the
    table's column order.
    """
    spark = df.sparkSession
    ordered = df.select(*table_columns(spark, name))
    if _overwrites_dynamically(spark, name):
        with files_kept_open(spark):
            ordered.write.mode("overwrite").insertInto(name)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        with files_kept_open(spark):
            ordered.write.mode("overwrite").insertInto(name)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def clear_partitions(spark: SparkSession, name: str, specs: Sequence[Mapping[str, object]]) -> None:
    """Empty the given partitions of ``name`` (a static ``INSERT OVERWRITE`` of no rows)."""
    if not specs:
        return
    table = spark.table(name)
    part_cols = list(specs[0].keys())
    data_cols = [f for f in table.schema.fields if f.name not in part_cols]
    empty = spark.createDataFrame([], StructType(data_cols))
    view = f"_cabflow_empty_{uuid.uuid4().hex}"
    empty.createOrReplaceTempView(view)
    try:
        for spec in specs:
            clause = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items())
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({clause}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _sql_literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "\\'") + "'"
    return str(value)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table; only the partitions receiving rows get new files."""
    spark = df.sparkSession
    with files_kept_open(spark):
        df.select(*table_columns(spark, name)).write.mode("append").insertInto(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def add_missing_columns(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Add to table ``name`` the columns that only ``df`` has; rows already there read them as NULL."""
    current = set(table_columns(spark, name))
    extra = [f for f in df.schema.fields if f.name not in current]
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")


def stage(df: DataFrame, name: str, partition_by: Sequence[str] = (), table_format: str = "parquet") -> DataFrame:
    """Write ``df`` to a staging table beside ``name`` and return it read back.

    Cuts the lineage of ``df``, so the result can replace tables ``df`` was
    computed from.  Drop it with :func:`drop_staged` once used.
    """
    staged = f"{name}__staged"
    overwrite_table(df, staged, partition_by, None, table_format)
    return df.sparkSession.table(staged)


def staged_table(spark: SparkSession, name: str) -> DataFrame | None:
    """What an interrupted replacement of ``name`` left staged, complete, or ``None``."""
    staged = f"{name}__staged"
    return spark.table(staged) if spark.catalog.tableExists(staged) else None


def drop_staged(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}__staged")


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a layer by catalog name, optionally in a fixed column order.

    Reading a partitioned table puts the partition columns last; ``columns``
    restores the published order.
    """
    df = spark.table(name)
    return df.select(*columns) if columns else df


def schema_rows(spark: SparkSession, layers: Mapping[str, StructType]) -> DataFrame:
    """One row per column of each layer: ``layer``, ``column_name``, ``data_type``."""
    rows = [(layer, f.name, f.dataType.simpleString()) for layer, schema in layers.items() for f in schema.fields]
    return spark.createDataFrame(rows, "layer string, column_name string, data_type string")


def partition_values(df: DataFrame, columns: Sequence[str]) -> list[dict]:
    """Distinct values of partition columns in ``df``.

    Returns at most one row per partition (a handful of months), so it is
    safe to bring to the driver; it decides which partitions a write touches.
    """
    return [r.asDict() for r in df.select(*columns).distinct().orderBy(*columns).collect()]


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, stable across applications.

    The session's ``spark.checkpoint.dir`` setting when it has one.  Otherwise
    the folder given to ``SparkContext.setCheckpointDir`` (Spark adds one
    sub-folder per application below it, which would not survive a restart).
    When neither is set, a folder inside this application's warehouse folder
    is used, unless that may be a machine's own disk on a cluster.  Stream checkpoints name their folder explicitly, so nothing
    needs to be set on the context.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except (AttributeError, NotImplementedError):
        # A Spark Connect session has no SparkContext.
        current = None
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    root = application_root(spark)
    if root.startswith(("file:", "/")) and not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share; {root} may be a disk of this one")
    return f"{root}/_checkpoints"
