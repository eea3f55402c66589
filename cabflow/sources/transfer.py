"""Copying delivery files into the landing zone on the executors.

Each file is copied by one task, so a landing run fetches as many files in
parallel as it has tasks.  A copy is written under a hidden temporary name
of its own in the target folder and renamed once complete: a listing never
shows a half-written file, an interrupted copy is simply fetched again by
the next run, and a task retried after a lost executor starts a fresh copy.
Filesystems are opened through ``pyarrow.fs`` (local, HDFS, S3, GCS);
``http(s)`` sources are streamed with the standard library.
"""

from __future__ import annotations

import time
import urllib.request
import uuid
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.manifest import COPIED

CHUNK_BYTES = 8 * 1024 * 1024
TIMEOUT_SECONDS = 120
ATTEMPTS = 3

COPY_RESULT_SCHEMA = "file_name string, landing_path string, copied_bytes bigint, error string"


def qualified_location(spark: SparkSession, path: str) -> str:
    """``path`` as a full address on the filesystem that Spark reads it from.

    Without a scheme, ``/lake`` means the cluster's default filesystem to Spark
    but the machine's own disk to other libraries.
    """
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(location).toUri().toString()


def arrow_uri(uri: str) -> str:
    """The same location in the spelling ``pyarrow.fs`` understands (Hadoop writes ``s3a://``)."""
    for hadoop in ("s3a://", "s3n://"):
        if uri.startswith(hadoop):
            return "s3://" + uri[len(hadoop):]
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    return uri


def _open_source(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith(("http://", "https://")):
        return urllib.request.urlopen(uri, timeout=TIMEOUT_SECONDS)
    fs, path = pafs.FileSystem.from_uri(arrow_uri(uri))
    return fs.open_input_stream(path)


def _copy_one(source_uri: str, target_uri: str, expected: int | None) -> int:
    import pyarrow.fs as pafs

    fs, target = pafs.FileSystem.from_uri(arrow_uri(target_uri))
    folder, _, name = target.rpartition("/")
    fs.create_dir(folder, recursive=True)
    # One hidden name per attempt: a retried or speculative attempt never writes into another's copy.
    temp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    copied = 0
    with _open_source(source_uri) as src:
        try:
            with fs.open_output_stream(temp) as out:
                while chunk := src.read(CHUNK_BYTES):
                    out.write(chunk)
                    copied += len(chunk)
            if expected is not None and copied != expected:
                raise OSError(f"copied {copied} bytes of {source_uri}, expected {expected}")
            fs.move(temp, target)
        except BaseException:
            # A copy that breaks off leaves nothing behind in the landing zone.
            if fs.get_file_info(temp).type != pafs.FileType.NotFound:
                fs.delete_file(temp)
            raise
    return copied


def _copy_batches(batches: Iterator[pd.DataFrame], landing_root: str) -> Iterator[pd.DataFrame]:
    root = landing_root.rstrip("/")
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            expected = None if pd.isna(row.source_length) else int(row.source_length)
            error, copied = None, None
            for attempt in range(ATTEMPTS):
                try:
                    copied = _copy_one(row.source_uri, f"{root}/{row.landing_path}", expected)
                    error = None
                    break
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                    time.sleep(min(2**attempt, 10))
            out.append((row.file_name, row.landing_path, copied, error))
        yield pd.DataFrame(out, columns=["file_name", "landing_path", "copied_bytes", "error"])


def copy_files(plan: DataFrame, landing_root: str) -> DataFrame:
    """Copy every ``copied`` file of a landing plan to ``<landing_root>/<landing_path>``.

    Returns one row per attempted file with the bytes copied or the error.
    The plan has one row per file, so counting its copies is a metadata-sized
    action; a range of one file name per partition then gives each task one file.
    """
    todo = plan.filter(F.col("status") == COPIED).select("file_name", "source_uri", "landing_path", "source_length")
    n = todo.count()
    if n == 0:
        return plan.sparkSession.createDataFrame([], COPY_RESULT_SCHEMA)
    copy = partial(_copy_batches, landing_root=qualified_location(plan.sparkSession, landing_root))
    return todo.repartitionByRange(n, "file_name").mapInPandas(copy, COPY_RESULT_SCHEMA)
