"""Rearrange texts for fill-in-the-middle training, and put them back together.

A text is cut into prefix, middle and suffix at two points drawn from a hash of
its id, and written with a mark before each part: either prefix, suffix, middle
(``psm``) or suffix, prefix, middle (``spm``).  Some texts stay plain.

The texts of a batch are moved together, byte by byte, without slicing strings.
A difference array takes the change of displacement at each cut, its running sum
tells every byte how far it moves, and one scatter writes the outputs.  Restoring
finds the marks in an output and gathers the bytes from where they went.

Defined results: a null text is empty.  Empty texts and texts that hold a mark of
their own stay plain, so that the marks in an output are never in doubt.  Equal
rows are cut alike.  A row without id is cut by the hash of an empty id.  Columns
other than the id and the text are not carried on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The letters inside the marks ``<P>``, ``<S>`` and ``<M>``, in this order, and the length of a mark.
MARKS, MARK_BYTES = b"PSM", 3
FORMS = ("plain", "psm", "spm")
#: Percentage of texts left plain, and of the others those written suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Bytes of text moved together; a longer text is moved alone, in windows of this size.
BATCH_BYTES = 4 << 20


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins, with the end of the last."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about :data:`BATCH_BYTES` together, as ranges of rows."""
    _, starts = _joined(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + BATCH_BYTES, "right")) - 1)
        yield lo, hi
        lo = hi


def _marks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, number (in :data:`MARKS`) and text of every mark that lies inside one text."""
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")))
    number = np.full(256, -1)
    number[list(MARKS)] = range(len(MARKS))
    owner = np.searchsorted(starts, at, "right") - 1
    inside = (number[data[at + 1]] >= 0) & (at + MARK_BYTES <= starts[owner + 1])
    at = at[inside]
    return at, number[data[at + 1]], owner[inside]


def _moved(begins: np.ndarray, displaced: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Window by window, the new position of each of ``size`` bytes.

    The segment that begins at ``begins[i]`` moves by ``displaced[i]``.
    """
    for lo in range(0, size, BATCH_BYTES):
        hi = min(size, lo + BATCH_BYTES)
        i, j = np.searchsorted(begins, (lo, hi))
        before = displaced[i - 1] if i else 0
        step = np.ones(hi - lo, np.int64)
        step[0] = lo + before
        np.add.at(step, begins[i:j] - lo, np.diff(displaced[i:j], prepend=before))
        yield slice(lo, hi), np.cumsum(step)


def draws(ids: Iterable, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id, the same on every run."""
    texts = (f"{seed}:{'' if i is None else i}".encode() for i in ids)
    return np.frombuffer(b"".join(hashlib.sha256(t).digest()[:16] for t in texts), ">u4").reshape(-1, 4).astype(np.int64)


def rearrange(ids: list, texts: pa.Array, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Code points, form, prefix and middle length and output of each text."""
    data, starts = _joined(texts)
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(points, starts)
    n = np.diff(first)
    h = draws(ids, seed)
    cut = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    form = np.where(h[:, 3] % 100 < SUFFIX_FIRST_PERCENT, 2, 1)
    form[(n == 0) | (h[:, 2] % 100 >= 100 - PLAIN_PERCENT)] = 0
    form[_marks(data, starts)[2]] = 0
    cut[form == 0] = 0  # a plain text is all suffix

    begin, end = starts[:-1], starts[1:]
    middle, suffix = points[first[:-1] + cut[:, 0]], points[first[:-1] + cut[:, 1]]
    sizes = (middle - begin, end - suffix)
    out = np.cumsum(np.append(0, end - begin + len(MARKS) * MARK_BYTES * (form > 0)))
    base = out[:-1]
    to_prefix = base + np.choose(form, (0, MARK_BYTES, 2 * MARK_BYTES + sizes[1]))
    to_suffix = base + np.choose(form, (0, 2 * MARK_BYTES + sizes[0], MARK_BYTES))
    to_middle = base + np.where(form > 0, 3 * MARK_BYTES + sizes[0] + sizes[1], 0)

    result = np.empty(out[-1], np.uint8)
    begins = np.stack((begin, middle, suffix), 1)
    displaced = np.stack((to_prefix, to_middle, to_suffix), 1) - begins
    for part, to in _moved(begins.ravel(), displaced.ravel(), len(data)):
        result[to] = data[part]
    for letter, to in zip(MARKS, (to_prefix, to_suffix, to_middle), strict=True):
        at = to[form > 0]
        result[at - 3], result[at - 2], result[at - 1] = ord("<"), letter, ord(">")
    return n, form, cut[:, 0], cut[:, 1] - cut[:, 0], _texts(result, out)


def restore(outputs: pa.Array, framed: np.ndarray) -> pa.Array:
    """The texts that :func:`rearrange` gave ``outputs`` for; ``framed`` marks those that are not plain."""
    data, starts = _joined(outputs)
    at, number, owner = _marks(data, starts)
    mark = np.zeros((len(framed), len(MARKS)), np.int64)
    mark[owner, number] = at
    p, s, m = mark.T
    end = starts[1:]
    prefix = np.where(framed, np.where(p < s, s, m) - p - MARK_BYTES, 0)
    middle = np.where(framed, end - m - MARK_BYTES, 0)
    whole = np.cumsum(np.append(0, end - starts[:-1] - len(MARKS) * MARK_BYTES * framed))
    begins = whole[:-1, None] + np.stack((np.zeros_like(prefix), prefix, prefix + middle), 1)
    sources = np.where(framed[:, None], np.stack((p, m, s), 1) + MARK_BYTES, starts[:-1, None])
    result = np.empty(whole[-1], np.uint8)
    for part, source in _moved(begins.ravel(), (sources - begins).ravel(), len(result)):
        result[part] = data[source]
    return _texts(result, whole)


def fill_in_middle(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row; lengths are in code points."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in _runs(batch.column(1)):
                ids = batch.column(0).slice(lo, hi - lo)
                n, form, prefix, middle, output = rearrange(ids.to_pylist(), batch.column(1).slice(lo, hi - lo), seed)
                lengths = [pa.array(x, pa.int64(), mask=form == 0) for x in (prefix, middle)]
                columns = [ids, pa.array(n, pa.int64()), pa.array([FORMS[f] for f in form]), *lengths, output]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def with_restored(outputs: DataFrame) -> DataFrame:
    """All columns of :func:`fill_in_middle` and the text ``restored`` from output and form alone."""
    form, output = outputs.columns.index("form"), outputs.columns.index("output")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in _runs(batch.column(output)):
                rows = batch.slice(lo, hi - lo)
                framed = np.array([f != FORMS[0] for f in rows.column(form).to_pylist()], bool)
                yield pa.RecordBatch.from_arrays([*rows.columns, restore(rows.column(output), framed)], [*rows.schema.names, "restored"])

    return outputs.mapInArrow(run, outputs.withColumn("restored", F.lit("")).schema)
