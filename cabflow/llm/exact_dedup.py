"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are equal when they are identical without their ASCII white space.

1. *Segments.*  Each task writes a row for every text (its id, length and
   digest) and one index entry for every different text it saw, with the text's
   bytes, its number of copies and the copy to keep.  Copies within a task meet
   here, so a text repeated a billion times costs one entry for each task.
2. *Directory.*  Entries are counted by the leading bits of their hash.  Starting
   from one bucket, an overfull bucket is split in two by its next bit, and the
   directory doubles when a bucket needs more bits than it has.  It stops at a
   fixed size; beyond it every bucket is divided alike by the hash bits that follow.
3. *Owners.*  The entries go to the task that owns their bucket.  It reads them in
   hash order and chains those with equal hashes; two entries are one text only
   if their bytes are the same.

Of equal texts the one with the most characters stays, then the one with the
smallest id.  A null text is empty, and empty texts are equal.  Of rows that are
equal in id and text, one counts as kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.llm.common import saved

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Entries in a bucket before it is split; fewer where that gives every task a few buckets.
BUCKET_ENTRIES = 50_000
#: Hash bits that the directory looks up at most, which bounds what is collected and broadcast.
DIRECTORY_BITS = 16
#: Compressed bytes of entries a task holds before it writes them.
HELD_BYTES = 48 << 20
#: Characters of kept texts a task gathers before it returns them.
HELD_CHARS = 16 << 20

_SEGMENT = (
    "doc_id bigint, row_id bigint, n_chars bigint, hash bigint, digest binary, copies bigint, keep_row bigint, body binary"
)


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, and an entry (with ``body``) for each different one."""
    names = [part.split()[0] for part in _SEGMENT.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.int64(), pa.binary()]
    pack = zstandard.ZstdCompressor(level=1).compress
    row_id, held, entries = TaskContext.get().partitionId() << 33, 0, {}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def flush() -> Iterator[pa.RecordBatch]:
        rows = [(i, r, n, h, d, c, r, b) for (h, d), [_, i, r, n, c, b] in entries.items()]
        for lo in range(0, len(rows), 2000):
            yield batch_of(rows[lo : lo + 2000])
        entries.clear()

    for batch in batches:
        for lo in range(0, batch.num_rows, 1000):
            rows = []
            for doc, text in zip(*(batch.column(i).slice(lo, 1000).to_pylist() for i in (0, 1)), strict=True):
                body = (text or "").encode().translate(None, WHITE_SPACE)
                size, digest = len(text or ""), hashlib.sha256(body).digest()
                key = (xxhash.xxh3_64_intdigest(body) - (1 << 63), digest)
                rows.append((doc, row_id, size, *key, None, None, None))
                rank = (-size, doc is None, doc or 0, row_id)
                entry = entries.get(key)
                if entry is None:
                    entries[key] = [rank, doc, row_id, size, 1, pack(body)]
                    held += len(entries[key][-1]) + 300
                else:
                    entry[4] += 1
                    if rank < entry[0]:
                        entry[:4] = [rank, doc, row_id, size]
                row_id += 1
            yield batch_of(rows)
            if held > HELD_BYTES:
                yield from flush()
                held = 0
    yield from flush()


def build_directory(counts: dict[int, int], bits: int, capacity: int) -> np.ndarray:
    """Bucket of each of the ``2 ** bits`` hash prefixes.

    ``counts`` has the entries by prefix.  The directory doubles once for each
    bit, and an overfull bucket is split in two with it, until none holds more than
    ``capacity`` entries or a bucket is a single prefix.
    """
    held = np.zeros(1 << bits, np.int64)
    held[list(counts)] = list(counts.values())
    directory, whole = np.zeros(1, np.int64), held.sum()
    inside = np.array([whole])  # entries of the bucket that each directory slot points to
    for depth in range(1, bits + 1):
        if inside.max() <= capacity:
            return np.repeat(directory, 1 << (bits - depth + 1))
        halves = held.reshape(1 << depth, -1).sum(1)
        split = np.repeat(inside > capacity, 2)
        upper = split & (np.arange(1 << depth) % 2 == 1)
        buckets = directory.max() + 1
        directory = np.repeat(directory, 2)
        directory[upper] = buckets + np.arange(upper.sum())
        inside = np.where(split, halves, np.repeat(inside, 2))
    return directory


def _owners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain entries of equal hash, compare their bytes and sum up each text's copies."""
    unpack = zstandard.ZstdDecompressor().decompress
    names = ["hash", "digest", "keep_id", "keep_row", "group_size"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    current, chain, done = None, [], []

    def finished() -> None:
        done.extend((current, digest, best[2], best[3], size) for digest, _, best, size in chain if size > 1)

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("hash", "digest", "doc_id", "row_id", "n_chars", "copies", "body")]
        for h, digest, doc, row, chars, copies, packed in zip(*columns, strict=True):
            if h != current:
                finished()
                current, chain = h, []
            best = (-chars, (doc is None, doc or 0), doc, row)
            # Bytes are unpacked only when a second entry has the same hash.
            body = unpack(packed) if chain else packed
            if len(chain) == 1 and isinstance(chain[0][1], tuple):
                chain[0][1] = unpack(chain[0][1][0])
            for link in chain:
                if link[1] == body:
                    link[2] = min(link[2], best, key=lambda b: (b[0], b[1], b[3]))
                    link[3] += copies
                    break
            else:
                chain.append([digest, body if chain else (packed,), best, copies])
        if len(done) > 2000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
            done = []
    finished()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)


def _owned(entries: DataFrame, capacity: int, most_bits: int = DIRECTORY_BITS) -> DataFrame:
    """The entries in the tasks that own their buckets, in hash order.

    The directory has at most ``2 ** most_bits`` prefixes, however many texts there are.
    """
    spark = entries.sparkSession
    total = entries.count()
    capacity = max(1, min(capacity, total // (8 * int(spark.conf.get("spark.sql.shuffle.partitions")))))
    # Four to eight prefixes for each bucket needed: the directory stays small beside the data.
    needed = max(4, (4 * total // capacity).bit_length())
    bits = min(needed, most_bits)
    finer = needed - bits  # doublings left to the bits after the prefix
    prefix = F.shiftrightunsigned("hash", 64 - bits).cast("int")
    counts = {r[0]: r[1] for r in entries.groupBy(prefix).count().collect()}
    directory = build_directory(counts, bits, capacity << finer)
    buckets = spark.createDataFrame(list(enumerate(directory.tolist())), "prefix int, bucket int")
    placed = entries.withColumn("prefix", prefix).join(F.broadcast(buckets), "prefix")
    if finer:
        following = F.shiftrightunsigned(F.shiftleft("hash", bits), 64 - finer)
        placed = placed.withColumn("bucket", F.shiftleft(F.col("bucket").cast("bigint"), finer) + following)
    return placed.drop("prefix").repartition("bucket").sortWithinPartitions("hash")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``."""
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    segments = saved(texts.mapInArrow(_segments, _SEGMENT))
    groups = _owned(segments.filter("body is not null"), capacity).mapInArrow(
        _owners, "hash bigint, digest binary, keep_id bigint, keep_row bigint, group_size bigint"
    )
    rows = segments.filter("body is null").select("doc_id", "row_id", "hash", "digest")
    return rows.join(groups, ["hash", "digest"], "left").select(
        "doc_id",
        F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row_id") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _first_copies(id_col: str, text_col: str):
    """Map side of :func:`distinct_rows`: of each different text a task sees, the row to keep, its text packed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        row_id, held, entries, fields = TaskContext.get().partitionId() << 33, 0, {}, None

        def flush() -> Iterator[pa.RecordBatch]:
            rows = [(key[0], -rank[0], rank[3], body, row) for key, (rank, body, row) in entries.items()]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.struct(fields or [])]
            for lo in range(0, len(rows), 2000):
                columns = zip(*rows[lo : lo + 2000], strict=True)
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["hash", "n_chars", "row_id", "body", "row"])
            entries.clear()

        for batch in batches:
            fields = list(batch.schema)
            for lo in range(0, batch.num_rows, 1000):
                for row in batch.slice(lo, 1000).to_pylist():
                    text, doc = row[text_col] or "", row[id_col]
                    body = text.encode()
                    bare = body.translate(None, WHITE_SPACE)
                    key = (xxhash.xxh3_64_intdigest(bare) - (1 << 63), hashlib.sha256(bare).digest())
                    rank = (-len(text), doc is None, doc or 0, row_id)
                    row_id += 1
                    if key not in entries or rank < entries[key][0]:
                        row[text_col] = row[text_col] and ""  # the text itself travels packed; null stays null
                        entries[key] = (rank, pack(body), row)
                        held += len(entries[key][1]) + 600
                if held > HELD_BYTES:
                    yield from flush()
                    held = 0
        yield from flush()

    return run


def _one_of_each(id_col: str, text_col: str):
    """Owner side of :func:`distinct_rows`: compare the bytes of entries with equal hashes, return the best row of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        current, chain, done, held, fields = None, {}, [], 0, []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(done, schema=pa.schema(fields))

        for batch in batches:
            fields = list(batch.schema.field("row").type)
            for lo in range(0, batch.num_rows, 500):
                columns = [batch.column(name).slice(lo, 500).to_pylist() for name in ("hash", "n_chars", "row_id", "body", "row")]
                for h, chars, row_id, packed, row in zip(*columns, strict=True):
                    if h != current:
                        done += [kept for _, kept in chain.values()]
                        current, chain = h, {}
                    body = unpack(packed)
                    doc, bare = row[id_col], body.translate(None, WHITE_SPACE)
                    rank = (-chars, doc is None, doc or 0, row_id)
                    held += chars
                    if bare not in chain or rank < chain[bare][0]:
                        if row[text_col] is not None:
                            row[text_col] = body.decode()
                        chain[bare] = (rank, row)
                    if held > HELD_CHARS and done:
                        yield rows()
                        done, held = [], 0
        done += [kept for _, kept in chain.values()]
        if done:
            yield rows()

    return run


def distinct_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The rows of ``docs`` that stay, one of each text, with all their columns.

    The index entries carry the rows themselves, so the texts cross one shuffle,
    packed, and are not joined with the decisions afterwards.  ``id_col`` is an
    integer column.
    """
    entry = StructType.fromDDL("hash bigint, n_chars bigint, row_id bigint, body binary").add("row", docs.schema)
    entries = saved(docs.mapInArrow(_first_copies(id_col, text_col), entry))
    return _owned(entries, capacity).mapInArrow(_one_of_each(id_col, text_col), docs.schema)
