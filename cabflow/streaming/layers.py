"""Incremental forms of the layer builds and of the two questions.

The streaming plans reuse the batch operators unchanged; only the edges
differ:

* sources are file streams over the landing folders, one per physical
  layout, each with the schema read from its Parquet footers, or over a
  streamed table's folder with the table's schema;
* bronze is appended through Spark's file sink into the catalog table's
  folder.  The sink's metadata log lists exactly the files of committed
  batches, and readers of the table go through it, so a batch replayed after
  a failure is never seen twice;
* silver is merged batch by batch: each micro-batch of bronze rows is
  cleaned and deduplicated as an ordinary batch plan (so copies of a row
  collapse inside each task before the shuffle, however many there are),
  and only the rows the silver table does not hold yet are appended.  The
  silver table is the deduplication state; a replayed batch finds its rows
  already there and inserts nothing, so replays are harmless;
* the two answers are streaming aggregations, in complete mode, of the rows
  appended to silver; the aggregate state (sums and counts, one row per
  month or hour) lives in the checkpoint, partial aggregates are merged
  before the state shuffle, and each batch rewrites the small answer table
  whole.

Checkpoints live under the session's checkpoint folder (see
:func:`cabflow.sinks.tables.checkpoint_root`), one per query, sources and
sink table, so a restart resumes where the previous run stopped.

A stream owns its sink table, and the table records which checkpoint owns it
(:func:`claim_sink`).  A stream started for other sources, or after its
upstream table started over, begins a new generation: a fresh checkpoint and
an empty table.  Afterwards only the stream writes to it.  Streamed layers
get tables of their own, apart from the batch-built ones.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabflow.config import (
    BRONZE_PARTITIONS,
    DEFAULT_LAKE,
    QUESTION_MONTH,
    SILVER_PARTITIONS,
    YELLOW,
    Fleet,
    Lake,
    Period,
)
from cabflow.plans.bronze import bronze_frame
from cabflow.plans.gold import hourly_mean_passengers, monthly_mean_total
from cabflow.plans.maintenance import merge_into_silver
from cabflow.plans.silver import zoned_silver_frame
from cabflow.plans.traffic import zone_bursts
from cabflow.sinks.tables import (
    add_missing_columns,
    application_root,
    checkpoint_root,
    ensure_namespace,
    files_kept_open,
    overwrite_table,
)

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def use_rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Keep streaming state in RocksDB for the stateful queries started inside the block.

    The default provider holds all state on the executors' heap; RocksDB keeps
    it off-heap, backed by local disk and checkpointed incrementally.  A
    provider the session already names other than the default is left alone.
    The provider, like the number of state partitions
    (``spark.sql.shuffle.partitions``), is fixed in the checkpoint when a
    query first starts.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is not None and not current.endswith("HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(STATE_PROVIDER_KEY)
        else:
            spark.conf.set(STATE_PROVIDER_KEY, current)


SESSION_MERGE_KEY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


@contextmanager
def merge_sessions_in_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task merge its own rows into sessions before the shuffle, so that a busy key sends few rows."""
    current = spark.conf.get(SESSION_MERGE_KEY, None)
    spark.conf.set(SESSION_MERGE_KEY, "true")
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(SESSION_MERGE_KEY)
        else:
            spark.conf.set(SESSION_MERGE_KEY, current)


def stream_checkpoint(spark: SparkSession, query_name: str, *scope: str) -> str:
    """Checkpoint folder of a query, tied to its sources, its sink and the folder tables live in."""
    key = "\x1f".join([application_root(spark), *scope])
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/cabflow-streams/{query_name}-{digest}"


OWNER_PROPERTY = "cabflow.stream.checkpoint"


def _table_property(spark: SparkSession, table: str, key: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if r.key == key:
            return r.value
    return None


def _holds_rows(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` has any row in the files it has now."""
    spark.catalog.refreshTable(table)
    return not spark.table(table).isEmpty()


def claim_sink(spark: SparkSession, schema_of: DataFrame, table: str, partitions, base: str, fmt: str) -> str:
    """The checkpoint of the stream writing ``table``.

    A stream table records the checkpoint that owns it.  When that owner was
    started under ``base`` (same query, sources and sink), the stream resumes
    from it, with any column its files have since gained added to the table.
    Otherwise this is a new generation: the table is replaced by an
    empty one with the stream's schema, and a fresh checkpoint below ``base``
    is recorded as its owner.  So is a table without rows: if its files were
    removed, the old checkpoint would never deliver their rows again.
    """
    ensure_namespace(spark, table.split(".")[0])
    owner = _table_property(spark, table, OWNER_PROPERTY)
    if owner and owner.startswith(base + "/") and _holds_rows(spark, table):
        add_missing_columns(spark, table, schema_of)
        return owner
    checkpoint = f"{base}/{uuid.uuid4().hex}"
    overwrite_table(spark.createDataFrame([], schema_of.schema), table, partitions, None, fmt)
    _record_owner(spark, table, checkpoint)
    return checkpoint


def _record_owner(spark: SparkSession, table: str, checkpoint: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{OWNER_PROPERTY}' = '{checkpoint}')")


def stream_owner(spark: SparkSession, table: str) -> str:
    """The checkpoint owning a stream table (its generation), or an empty string."""
    return _table_property(spark, table, OWNER_PROPERTY) or ""


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file on the filesystem that Spark reads it from."""
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    found = location.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(location)
    return found is not None and len(found) == 1 and found[0].isFile()


def file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``, with their own schema.

    A file source needs its schema up front; it is read once from the footers
    of the files present now.  It also needs a folder: where ``folder`` is a
    single file, its own folder is watched for that name.
    """
    if _is_file(spark, folder):
        folder, _, file_glob = folder.rpartition("/")
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files appended to catalog table ``name`` (partition columns included)."""
    reader = spark.readStream.schema(spark.table(name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_folder(spark, name))


def table_folder(spark: SparkSession, name: str) -> str:
    """Folder holding the data files of catalog table ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise LookupError(f"table {name} has no location")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _run(query: StreamingQuery, wait: bool, spark: SparkSession, sink: str) -> StreamingQuery:
    """Wait for a drained query, then refresh its sink in the caller's session.

    A streaming query runs on its own copy of the session, with its own cache
    of table file listings; the caller's session would otherwise keep
    listing the sink's files as they were before the stream wrote them.
    """
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        spark.catalog.refreshTable(sink)
    return query


def start_landing_to_bronze(
    spark: SparkSession,
    streams: Mapping[str, DataFrame],
    table_name: str,
    source_id: str,
    lake: Lake = DEFAULT_LAKE,
    query_name: str = "landing_to_bronze",
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Append every delivered row to bronze table ``table_name``, with lineage, as deliveries arrive.

    ``source_id`` names the deliveries (for instance their folder); with the
    table it identifies the checkpoint.  ``_ingestion_timestamp`` is the time
    of the micro-batch that wrote the row.  With ``available_now`` the query
    drains what is there and stops; otherwise it runs until stopped.
    """
    rows = bronze_frame(streams)
    base = stream_checkpoint(spark, query_name, source_id, table_name)
    checkpoint = claim_sink(spark, rows, table_name, BRONZE_PARTITIONS, base, lake.table_format)
    writer = (
        rows.writeStream.format(lake.table_format)
        .partitionBy(*BRONZE_PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    # A started query keeps the settings its session had at that moment.
    with files_kept_open(spark):
        query = _trigger(writer, available_now).toTable(table_name)
    return _run(query, wait and available_now, spark, table_name)


def _merge_batches(silver_table: str, lake: Lake, fleet: Fleet, zones: Sequence[str]):
    """Each micro-batch is read once: cleaned into a staging table, then merged from there."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_silver(batch.sparkSession, batch, lake, fleet, table_name=silver_table, zones=zones)

    return merge


def start_bronze_to_silver(
    spark: SparkSession,
    bronze_table: str,
    silver_table: str,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    query_name: str = "bronze_to_silver",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
    source_id: str = "",
    zones: Sequence[str] = (),
) -> StreamingQuery:
    """Merge the rows committed to a streamed bronze table into silver table ``silver_table``.

    The source reads the bronze folder through the bronze sink's log, so it
    sees exactly the committed batches.  Each micro-batch is merged with
    :func:`cabflow.plans.maintenance.merge_into_silver`: cleaned,
    deduplicated, compared with the silver partitions it falls in, and
    appended where absent.  ``source_id`` names the deliveries feeding bronze:
    when they change, bronze starts over, and so must silver.  ``zones`` are the
    zone columns that the silver table keeps.
    """
    bronze_rows = table_stream(spark, bronze_table, max_files_per_trigger)
    base = stream_checkpoint(spark, query_name, source_id, stream_owner(spark, bronze_table), silver_table)
    schema_of = zoned_silver_frame(spark.table(bronze_table), zones, fleet)
    checkpoint = claim_sink(spark, schema_of, silver_table, SILVER_PARTITIONS, base, lake.table_format)
    writer = (
        bronze_rows.writeStream.foreachBatch(_merge_batches(silver_table, lake, fleet, zones))
        .option("checkpointLocation", checkpoint)
    )
    return _run(_trigger(writer, available_now).start(), wait and available_now, spark, silver_table)


def _replace_answer(name: str, table_format: str, checkpoint: str):
    """Each batch replaces the whole table, and with it the record of its owner."""

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, name, (), None, table_format)
        _record_owner(batch.sparkSession, name, checkpoint)

    return write


def start_question(
    spark: SparkSession,
    silver_table: str,
    question: str,
    table_name: str,
    lake: Lake = DEFAULT_LAKE,
    period: Period = QUESTION_MONTH,
    query_name: str | None = None,
    available_now: bool = True,
    wait: bool = True,
    source_id: str = "",
) -> StreamingQuery:
    """Keep one question's answer table current while rows are appended to a streamed silver table.

    ``question`` is ``"monthly_mean_total"``, ``"hourly_mean_passengers"`` or, where
    silver keeps the pickup zone, ``"zone_bursts"``.
    The silver table only receives rows it did not hold, so the aggregate
    needs no deduplication of its own; its state (integer sums and counts per
    month or hour) lives in the checkpoint, so a restart resumes without
    counting a row twice.  The answer table is there, empty, before silver has
    any row.  ``source_id`` names the deliveries upstream, as in
    :func:`start_bronze_to_silver`.
    """
    rows = table_stream(spark, silver_table)
    if question == "monthly_mean_total":
        answer = monthly_mean_total(rows)
    elif question == "hourly_mean_passengers":
        answer = hourly_mean_passengers(rows, period)
    elif question == "zone_bursts":
        answer = zone_bursts(rows)
    else:
        raise ValueError(f"unknown question {question!r}")
    base = stream_checkpoint(spark, query_name or question, source_id, stream_owner(spark, silver_table), table_name)
    checkpoint = claim_sink(spark, answer, table_name, (), base, lake.table_format)
    writer = (
        answer.writeStream.outputMode("complete")
        .foreachBatch(_replace_answer(table_name, lake.table_format, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    # A started query keeps the settings its session had at that moment.
    with use_rocksdb_state(spark), merge_sessions_in_tasks(spark):
        query = _trigger(writer, available_now).start()
    return _run(query, wait and available_now, spark, table_name)


def answer_table(spark: SparkSession, name: str, keys: list[str]) -> DataFrame:
    """An answer table read back in key order, with its current files."""
    spark.catalog.refreshTable(name)
    return spark.table(name).orderBy(*keys)


__all__ = [
    "answer_table",
    "claim_sink",
    "file_stream",
    "start_bronze_to_silver",
    "start_landing_to_bronze",
    "start_question",
    "stream_checkpoint",
    "stream_owner",
    "table_folder",
    "table_stream",
    "use_rocksdb_state",
]
