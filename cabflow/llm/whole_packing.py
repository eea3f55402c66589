"""Pack texts into training sequences of fixed size without cutting those that fit.

Only a text longer than a sequence is cut, into full sequences and one shorter
piece.  The shorter pieces are placed by the sum of squares: of the open sequences
with enough room, a piece goes where the squared numbers of open sequences per
remaining gap add up to the least.  That keeps gaps of every size at hand, so later
pieces find one that fits them exactly.  A new sequence opens when none has room,
and long pieces come before short ones.

The texts stay where they are read: only the pieces' ids, lengths and checksums are
dealt out, evenly, in groups of a fixed size, and each group is packed on its own.

A null or empty text consists of its end token alone.  Repeated rows are packed each
on their own, and a row without id keeps its place without one.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabflow.llm.bpe import SPLIT, byte_letters
from cabflow.llm.common import saved, sorted_groups

SEQUENCE = 1024
END_TOKEN = 2
#: Pieces packed together.  Of a group's sequences, about one is not full.
GROUP_PIECES = 8_000


class ByteEncoder:
    """Token ids of whole texts as the ``tokenizers`` library gives them for a byte-level vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, special = byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.quick = tiktoken.Encoding(path, pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.path = path

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # runs of white space too long for its patterns
            return np.array(library(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """The vocabulary at ``path``, read once by each process."""
    return ByteEncoder(path)


def place(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its offset there.

    ``lengths`` are at least 1 and at most ``size``.
    """
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(size + 1, np.int64)  # open sequences by gap; full ones are closed
    open_ones: list[list[int]] = [[] for _ in range(size + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        room = count[length:size]
        fits = np.flatnonzero(room)
        if len(fits):
            # Moving a sequence from gap g to g - length changes the sum of squares by 2 * (count[g - length] - count[g]) + 2.
            growth = 2 * (count[fits] - room[fits]) + 2
            if fits[0] == 0:
                growth[0] = 1 - 2 * room[0]  # it is full then, and counts no more
            gap = int(fits[growth.argmin()]) + length
            count[gap] -= 1
            at = open_ones[gap].pop()
        else:
            gap, at, opened = size, opened, opened + 1
        where[i], offset[i] = at, size - gap
        if gap > length:
            count[gap - length] += 1
            open_ones[gap - length].append(at)
    return where, offset


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Start and length of a text's pieces; only the first may be shorter than ``size``."""
    first = len(ids) % size
    return [(0, first)] * (first > 0) + [(at, size) for at in range(first, len(ids), size)]


_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, number bigint"


def _pieces(vocabulary: str, size: int, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(vocabulary), TaskContext.get().partitionId() << 32
        names = [part.split()[0] for part in _PIECE.split(", ")] + ["ids"] * with_ids
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int32())]
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = []
                for doc, text in zip(*(batch.column(i).slice(lo, 500).to_pylist() for i in (0, 1)), strict=True):
                    ids = np.append(encode(text or ""), END_TOKEN).astype("<u4")
                    for k, (start, length) in enumerate(cut(ids, size)):
                        part = ids[start : start + length]
                        rows.append((doc, k, start, length, zlib.crc32(part.tobytes()), number, *[part.astype(np.int32)] * with_ids))
                        number += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)], names)

    return run


def pack_whole(
    docs: DataFrame,
    vocabulary: str,
    with_ids: bool = False,
    size: int = SEQUENCE,
    group_pieces: int = GROUP_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece of each text.

    ``with_ids`` adds the piece's token ids.  ``vocabulary`` is a byte-level
    ``tokenizers`` file, readable on every executor.
    """
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    ids = ", ids array<int>" * with_ids
    pieces = saved(texts.mapInArrow(_pieces(vocabulary, size, with_ids), _PIECE + ids))
    short = pieces.filter(F.col("length") < size)
    groups = -(-short.count() // group_pieces) or 1
    # Neighbours go to different groups, so all groups are equally large whatever the ids are.
    dealt = short.select(F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"), "*").repartition("group").sortWithinPartitions("group")
    result = [*(c for c in pieces.columns if c not in ("number", "ids")), "sequence_id", "offset", *["ids"] * with_ids]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group,), rows in sorted_groups(batches, 1):
            where, offset = place(rows["length"].to_numpy(), size)
            # Odd numbers here, even ones for full pieces.
            placed = rows.append_column("sequence_id", pa.array(((group << 32) + where) * 2 + 1)).append_column("offset", pa.array(offset))
            yield from placed.select(result).to_batches(max_chunksize=10_000)

    full = pieces.filter(F.col("length") == size).withColumns({"sequence_id": F.col("number") * 2, "offset": F.lit(0).cast("bigint")})
    schema = _PIECE.replace("number bigint", "sequence_id bigint, offset bigint") + ids
    return full.select(result).unionByName(dealt.mapInArrow(run, schema))
