"""Near-duplicate texts by exact Jaccard similarity of word n-grams.

Rare-first prefix filtering.  Every text becomes its set of distinct 5-word
shingles.  A shuffle by shingle finds in how many texts each one occurs, and
only the shared ones travel back to their texts: a shingle of one text can
match nothing, and rare-first order puts it first.  A text whose prefix (the
``n - ceil(t * n) + 1`` rarest shingles) is all its own therefore has no
partner and drops out at once.  The others are joined on their prefix
shingles.  Each pair that meets there passes the length, positional and suffix
filters and is then counted exactly, once.

Shingles travel as packed arrays, one row for each block of texts and shingle
bucket, so the shuffle costs about seven bytes a shingle.  A shingle that several
texts of a block have is sent once, with their number: one found in every text
costs its bucket an entry for each block, not for each text.  They are compared by
48-bit hashes; for a pair of texts of 1,000 shingles, the chance that a
collision changes the count is below one in a hundred million.

Defined results: words are separated by ASCII white space and compared with
A-Z in lower case.  A text of one to four words is one shingle.  A null or
blank text has no shingles and no links.  A row without id keeps its count and
has no component.  Rows that share an id are linked each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import connected_components, find_root, saved, sorted_groups, text_chunks, tiled

#: Percentage of the union that two texts must share.
MIN_PERCENT = 80
WORDS = 5
#: Shingles gathered before a task sends them on, and characters of text cut into shingles at once.
BLOCK_SHINGLES = 500_000
CUT_CHARS = 1 << 17
#: Characters of text for each shingle bucket at most; about a sixth as many shingles meet there.
BUCKET_CHARS = 48_000_000
#: Texts of one candidate group compared in one task; larger groups are dealt in tiles.
TILE_TEXTS = 4_000
#: Hash ranges in which the suffix filter bounds the overlap.
SUFFIX_RANGES = 16

_MASK = np.uint64((1 << 48) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``size``; grows with the longest text seen."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 4 * CUT_CHARS), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, 48-bit shingle)`` of each text's distinct shingles, sorted; up to 65,536 texts."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    gap = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gap)).astype(np.int8)))
    begin, end = edge[0::2], edge[1::2]
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _power_table(_BASE, len(data))[: len(data)], dtype=np.uint64)))
    word = _mix((sums[end] - sums[begin]) * _power_table(_INVERSE, len(data))[begin] + np.uint64(1))
    first = np.searchsorted(begin, starts)  # the first word of each text, then of none
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(texts)), counts)
    left = first[1:][text_of] - np.arange(len(word))  # words from here to the text's end
    total = np.zeros(len(word), np.uint64)
    padded = np.concatenate((word, np.zeros(words, np.uint64)))
    for k in range(words):
        total += np.where(left > k, padded[k : k + len(word)], np.uint64(0)) * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    whole = (left >= words) | ((counts[text_of] < words) & (left == counts[text_of]))
    key = (text_of[whole].astype(np.uint64) << np.uint64(48)) | (_mix(total[whole] + np.minimum(left, words)[whole].astype(np.uint64)) & _MASK)
    key.sort()
    key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    return (key >> np.uint64(48)).astype(np.int64), key & _MASK


_BLOCK_SCHEMA = "bucket int, block bigint, texts binary, low binary, high binary, counts binary, ids binary, sizes binary, signs binary"
_BLOCK_COLUMNS = [part.split()[0] for part in _BLOCK_SCHEMA.split(", ")]


def repeats(shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, counts)``: where the values that occur more than once stand, in order of value, and how often each occurs."""
    order = np.argsort(shingle, kind="stable")
    ordered = shingle[order]
    start = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(start, len(ordered)))
    return order[np.repeat(counts > 1, counts)], counts[counts > 1]


def _blocks(buckets: int):
    """Map side: pack the shingles of blocks of texts by bucket, after a header row with the block's texts.

    In a bucket's row the shingles that one text of the block has come first, with
    that text, then those that several have, with their number.  Which texts these
    are stays in the header (``texts`` and ``counts``, in order of shingle).
    """

    def send(number: int, ids: list, sizes: list, signs: list, texts: list, shingles: list) -> pa.RecordBatch:
        block = ((TaskContext.get().partitionId() + 1) << 24) | number
        text, shingle = np.concatenate(texts), np.concatenate(shingles)
        again, counts = repeats(shingle)
        head = (np.array(ids, np.int64), np.concatenate(sizes).astype(np.int64), np.concatenate(signs))
        rows: list[tuple] = [
            (block % buckets, block, text[again].astype(np.uint16).tobytes(), None, None, counts.astype(np.uint32).tobytes(), *(x.tobytes() for x in head))
        ]
        single = np.ones(len(shingle), bool)
        single[again] = False
        common = shingle[again[np.cumsum(counts) - 1]]
        text, shingle = text[single], np.concatenate((shingle[single], common))
        bucket = (shingle % np.uint64(buckets)).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        shingle, bounds = shingle[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[b], bounds[b + 1])
            at = order[part]
            alone = np.searchsorted(at, len(text))
            steps = np.diff(text[at[:alone]], prepend=0).astype(np.uint16)
            high = (shingle[part] >> np.uint64(32)).astype(np.uint16)
            several = counts[at[alone:] - len(text)].astype(np.uint32)
            rows.append((int(b), block, steps.tobytes(), shingle[part].astype(np.uint32).tobytes(), high.tobytes(), several.tobytes(), None, None, None))
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 7]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], _BLOCK_COLUMNS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, gathered, held = 0, 0, ([], [], [], [], [])
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                ids = batch.column(0).slice(lo, 1000).to_pylist()
                for start, texts in text_chunks(batch.column(1).slice(lo, 1000).to_pylist(), CUT_CHARS):
                    text, shingle = shingle_sets(texts)
                    sizes = np.bincount(text, minlength=len(texts))
                    signs = np.zeros((len(texts), 2), np.uint64)
                    np.add.at(signs[:, 0], text, _mix(shingle))
                    np.add.at(signs[:, 1], text, _mix(shingle ^ np.uint64(0x5555555555555555)))
                    for part, value in zip(held[1:], (sizes, signs, text + len(held[0]), shingle), strict=True):
                        part.append(value)
                    held[0].extend(-(1 << 63) if i is None else i for i in ids[start : start + len(texts)])
                    gathered += len(shingle)
                    if gathered >= BLOCK_SHINGLES or len(held[0]) > 60_000:
                        yield send(number, *held)
                        number, gathered, held = number + 1, 0, ([], [], [], [], [])
        if held[0]:
            yield send(number, *held)

    return run


def _unpacked(packed: Iterable[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in packed])


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket: for every block, its shingles that occur in two texts or more, with their number of texts."""
    head = rows[rows["ids"].notna()]
    rows = rows[rows["low"].notna()]
    out = head[_BLOCK_COLUMNS[1:]]
    if not len(rows):
        return out
    low = [np.frombuffer(x, np.uint32) for x in rows["low"]]
    shingle = np.concatenate(low).astype(np.uint64)
    shingle |= np.concatenate([np.frombuffer(x, np.uint16) for x in rows["high"]]).astype(np.uint64) << np.uint64(32)
    ordered = np.sort(shingle)
    start = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    count, different = np.diff(np.append(start, len(ordered))), ordered[start]
    lo = 0
    for part, several in zip(low, rows["counts"], strict=True):
        lo += len(part)
        more = np.frombuffer(several, np.uint32)  # each counted once so far
        count[np.searchsorted(different, shingle[lo - len(more) : lo])] += more - 1
    common, texts_with = different[count > 1], count[count > 1]
    if not len(common):
        return out
    at = np.minimum(np.searchsorted(common, shingle), len(common) - 1)
    hit = common[at] == shingle
    found, lo = [], 0
    for block, steps, part in zip(rows["block"], rows["texts"], low, strict=True):
        mine = hit[lo : lo + len(part)]
        if mine.any():
            text = np.cumsum(np.frombuffer(steps, np.uint16), dtype=np.uint16)
            text = text[mine[: len(text)]]
            s, n = shingle[lo : lo + len(part)][mine], texts_with[at[lo : lo + len(part)][mine]]
            found.append((block, text.tobytes(), s.astype(np.uint32).tobytes(), (s >> np.uint64(32)).astype(np.uint16).tobytes(), n.astype(np.uint32).tobytes(), None, None, None))
        lo += len(part)
    return pd.concat([out, pd.DataFrame(found, columns=out.columns)]) if found else out


def _profiles(percent: int):
    """Reduce side: one row for each text of a block; ``shared`` holds its shared shingles rare-first if it may have partners."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["ids"].notna()].iloc[0]
        ids, sizes = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["sizes"], np.int64)
        signs = np.frombuffer(head["signs"], np.int64).reshape(-1, 2)
        prefixes: list = [None] * len(ids)
        shared: list = [None] * len(ids)
        rows = rows[rows["low"].notna()]
        if len(rows):
            text, count = _unpacked(rows["texts"], np.uint16), _unpacked(rows["counts"], np.uint32)
            shingle = _unpacked(rows["low"], np.uint32).astype(np.int64)
            shingle |= _unpacked(rows["high"], np.uint16).astype(np.int64) << 32
            # The shingles of several texts, at the end of each row, take their texts from the header.
            alone = np.concatenate([np.arange(len(x) // 4) < len(t) // 2 for x, t in zip(rows["low"], rows["texts"], strict=True)])
            common = np.flatnonzero(~alone)
            common = np.repeat(common[np.argsort(shingle[common])], np.frombuffer(head["counts"], np.uint32))
            text = np.concatenate((text, np.frombuffer(head["texts"], np.uint16)))
            shingle, count = (np.concatenate((x[alone], x[common])) for x in (shingle, count))
            held = np.bincount(text, minlength=len(ids))
            prefix = sizes + (-percent * sizes // 100) + 1 - (sizes - held)  # what the text's own shingles leave of it
            some = prefix[text] > 0
            text, count, shingle = text[some], count[some], shingle[some]
            order = np.lexsort((shingle, count, text))
            text, shingle = text[order], shingle[order]
            for i, lo in zip(*np.unique(text, return_index=True), strict=True):
                prefixes[i] = shingle[lo : lo + prefix[i]]
                shared[i] = shingle[lo : lo + held[i]].tobytes()
        return pd.DataFrame(
            {"doc_id": pd.array(ids, "Int64"), "n_shingles": sizes, "sign_a": signs[:, 0], "sign_b": signs[:, 1], "prefix": prefixes, "shared": shared}
        ).assign(doc_id=lambda d: d["doc_id"].mask(d["doc_id"] == -(1 << 63)))

    return run


def _links(percent: int):
    """Verify the pairs of each candidate group; emits links that join the group's components."""

    def compare(lead: int, split: bool, group: pa.Table) -> Iterator[tuple[int, int]]:
        ids, sizes = group["doc_id"].to_numpy(), group["n_shingles"].to_numpy()
        tile, leads = group["tile"].to_numpy(), [frozenset(x) for x in group["leads"].to_pylist()]
        prefix = group["in_prefix"].to_numpy()
        shared = [np.frombuffer(x.as_py(), np.int64) for x in group["shared"]]
        lengths = np.array([len(x) for x in shared])
        flat = np.concatenate(shared)
        owner = np.repeat(np.arange(len(ids)), lengths)
        ranges = np.zeros((len(ids), SUFFIX_RANGES), np.int32)
        np.add.at(ranges, (owner, (flat % SUFFIX_RANGES)), 1)
        parts = [np.sort(x) for x in shared]
        parent = np.arange(len(ids))
        top = parent.copy()
        for i in range(1, len(ids)):
            need = -(-percent * (sizes[i] + sizes[:i]) // (100 + percent))
            fits = (top[:i] != top[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
            fits &= np.minimum(ranges[:i], ranges[i]).sum(1) >= need
            if split:
                fits &= tile[:i] != tile[i]
            for j in np.flatnonzero(fits):
                if top[i] == top[j] or min(leads[i] & leads[j]) != lead:
                    continue
                # Positional filter: nothing before the first common prefix shingle is shared.
                both, at_i, at_j = np.intersect1d(shared[i][: prefix[i]], shared[j][: prefix[j]], assume_unique=True, return_indices=True)
                if not len(both) or min(lengths[i] - at_i.min(), lengths[j] - at_j.min()) < need[j]:
                    continue
                if len(np.intersect1d(parts[i], parts[j], assume_unique=True)) >= need[j]:
                    a, b = find_root(parent, i), find_root(parent, int(j))
                    parent[max(a, b)] = min(a, b)
                    top[(top == top[i]) | (top == top[j])] = min(a, b)
                    yield int(ids[i]), int(ids[j])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lead, tile_a, tile_b), group in sorted_groups(batches, 3):
            if group.num_rows > 1 and (found := list(compare(lead, tile_a != tile_b, group))):
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable through links, its own included.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16 * int(spark.conf.get("spark.sql.shuffle.partitions")), chars // BUCKET_CHARS)
    blocks = texts.mapInArrow(_blocks(buckets), _BLOCK_SCHEMA)
    back = blocks.groupBy("bucket").applyInPandas(_shared, _BLOCK_SCHEMA.partition(", ")[2])
    profiles = saved(
        back.groupBy("block").applyInPandas(
            _profiles(percent),
            "doc_id bigint, n_shingles bigint, sign_a bigint, sign_b bigint, prefix array<bigint>, shared binary",
        )
    )
    # Texts with the same set are one class; its smallest id stands for all.
    sign = ["sign_a", "sign_b"]
    known = profiles.filter("doc_id is not null and prefix is not null")
    classes = known.groupBy(*sign).agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    first = classes.select(*sign, F.col("rep").alias("doc_id"))
    reps = known.join(first, [*sign, "doc_id"], "left_semi").dropDuplicates(sign)
    entries = reps.select(*sign, "doc_id", F.explode("prefix").alias("shingle"))
    leads = entries.groupBy("shingle").agg(F.min("doc_id").alias("lead"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = entries.join(leads, "shingle").groupBy(*sign).agg(F.collect_set("lead").alias("leads"))
    members = tiled(groups.select(*sign, "leads", F.explode("leads").alias("lead")), ["lead"], "sign_a", TILE_TEXTS)
    sets = reps.select(*sign, "doc_id", "n_shingles", F.size("prefix").alias("in_prefix"), "shared")
    pairs = members.join(sets, sign).select(
        "lead", "tile_a", "tile_b", "tile", "doc_id", "leads", "n_shingles", "in_prefix", "shared"
    )
    keys = ["lead", "tile_a", "tile_b"]
    links = pairs.repartition(*keys).sortWithinPartitions(*keys, "doc_id").mapInArrow(_links(percent), "a bigint, b bigint")
    components = connected_components(links).withColumnRenamed("id", "rep")
    linked = classes.join(components, "rep", "left").filter("copies > 1 or component_id is not null")
    linked = linked.select(*sign, F.coalesce("component_id", "rep").alias("component_id"))
    return profiles.join(linked, sign, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
