"""Language identification by a convolutional network over bytes.

A text is cut into windows of a fixed number of bytes.  Filters two, three and
four bytes wide slide over each window, the strongest response of each filter is
kept, and a linear layer turns these into a score for each language.  The text's
answer is the average of its windows' probabilities, weighted by length.

The network is trained here in numpy.  Every window of every labelled text may be drawn
for that; the number drawn is bounded, and only they leave their tasks.  A
filter over bytes is a sum of table look-ups, so whole texts are scored with two
look-ups for each filter width.

A null text, or one without any letter, is ``und`` with score 0, and so is every
text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import map_texts, text_chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled windows to learn from at most.
SAMPLE = 9_000
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z count as a-z


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, padded with spaces; each one's text, and its bytes of text."""
    encoded = [t.encode() for t in texts]
    sizes = np.array([len(e) for e in encoded])
    counts = np.maximum(1, -(-sizes // WINDOW))
    data = b"".join(e.ljust(n * WINDOW) for e, n in zip(encoded, counts.tolist(), strict=True))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    used = np.clip(sizes[owner] - place * WINDOW, 1, WINDOW)
    return _FOLD[np.frombuffer(data, np.uint8)].reshape(-1, WINDOW), owner, used


class ByteNetwork:
    """Filters as tables ``(byte position, byte value, filter)`` for each width, then a linear layer."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)
        self.paired: list | None = None

    def fit(self, data: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.02) -> None:
        """Adam on the cross-entropy; only each filter's strongest position gets a gradient."""
        params = [*self.tables, self.out, self.bias]
        means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        rng, step = np.random.default_rng(5), 0
        for epoch in range(epochs):
            order = rng.permutation(len(data))
            for lo in range(0, len(order), batch):
                x, y = data[order[lo : lo + batch]], labels[order[lo : lo + batch]]
                tops, pooled = [], []
                for w, table in zip(WIDTHS, self.tables, strict=True):
                    response = sum(table[k].take(x.T[k : WINDOW - w + 1 + k], 0) for k in range(w))
                    tops.append(response.argmax(0))
                    pooled.append(response.max(0))
                hidden = np.concatenate(pooled, 1)
                active = np.maximum(hidden, 0)
                share = _softmax(active @ self.out + self.bias)
                share[np.arange(len(y)), y] -= 1
                share /= len(y)
                back = (share @ self.out.T) * (hidden > 0)
                grads = []
                for i, (w, table) in enumerate(zip(WIDTHS, self.tables, strict=True)):
                    grad = np.zeros_like(table)
                    for k in range(w):
                        value = np.take_along_axis(x, tops[i] + k, 1)
                        np.add.at(grad[k], (value, np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
                    grads.append(grad)
                grads += [active.T @ share, share.sum(0)]
                step += 1
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for p, g, m, s in zip(params, grads, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= pace * m / (np.sqrt(s) + 1e-7)

    def scores(self, data: np.ndarray) -> np.ndarray:
        """A score for each window and language.  Neighbouring bytes are looked up together."""
        if self.paired is None:
            both = lambda a, b: (b[:, None, :] + a[None, :, :]).reshape(-1, FILTERS)  # little-endian pairs
            two, three, four = self.tables
            self.paired = [both(two[0], two[1]), both(three[0], three[1]), three[2], both(four[0], four[1]), both(four[2], four[3])]
        two, three, last, four, five = self.paired
        parts = []
        for lo in range(0, len(data), 256):
            x = np.ascontiguousarray(data[lo : lo + 256].T)  # positions first: the maximum then runs over whole rows
            pairs = x[:-1].astype(np.uint16) | (x[1:].astype(np.uint16) << 8)
            responses = (
                two.take(pairs, 0),
                three.take(pairs[:-1], 0) + last.take(x[2:], 0),
                four.take(pairs[:-2], 0) + five.take(pairs[2:], 0),
            )
            parts.append(np.concatenate([r.max(0) for r in responses], 1))
        return np.maximum(np.concatenate(parts), 0) @ self.out + self.bias

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and probability of each text."""
        known = [bool(self.languages) and LETTER.search(text) is not None for text in texts]
        if not any(known):
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        data, owner, used = windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, owner, _softmax(self.scores(data)) * used[:, None])
        share = total / np.bincount(owner, used)[:, None]
        names = [self.languages[i] if k else UNKNOWN for i, k in zip(share.argmax(1), known, strict=True)]
        return names, [min(1.0, float(v)) if k else 0.0 for v, k in zip(share.max(1), known, strict=True)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def labelled_windows(rows: DataFrame, share: float) -> DataFrame:
    """``(draw, lang, data)`` of about this ``share`` of the windows with letters, drawn by a hash of what they hold and where."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                langs, texts = (batch.column(i).slice(lo, 1000).to_pylist() for i in (0, 1))
                for start, part in text_chunks(texts):
                    data, owner, _ = windows(part)
                    mixed = (data.view(np.uint64) * np.arange(3, 2 * WINDOW // 8 + 3, 2, dtype=np.uint64)).sum(1, dtype=np.uint64)
                    mixed = (mixed + np.arange(len(data), dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    draw = (mixed >> np.uint64(33)).astype(np.int64)
                    chosen = [i for i in np.flatnonzero(draw < share * (1 << 31)) if LETTER.search(data[i].tobytes().decode(errors="ignore"))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(draw[chosen]), pa.array([langs[start + owner[i]] for i in chosen], pa.string()), pa.array([data[i].tobytes() for i in chosen], pa.binary())],
                        ["draw", "lang", "data"],
                    )

    return rows.mapInArrow(run, "draw bigint, lang string, data binary")


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> ByteNetwork:
    """Fit the network on at most ``sample`` windows of the texts in ``labelled`` that have a language."""
    rows = labelled.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    total = rows.agg(F.sum(F.ceil(F.octet_length(text_col) / WINDOW))).first()[0] or 1
    drawn = labelled_windows(rows, min(1.0, (1.2 * sample + 50) / total)).orderBy("draw", "lang", "data").limit(sample).collect()
    network = ByteNetwork(sorted({r.lang for r in drawn}))
    if drawn:
        data = np.frombuffer(b"".join(r.data for r in drawn), np.uint8).reshape(-1, WINDOW)
        network.fit(data, np.searchsorted(network.languages, [r.lang for r in drawn]))
    return network


def identify(docs: DataFrame, network: ByteNetwork, keep: list[str | Column], kept_schema: str, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` (the language's probability) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(texts: list[str | None]) -> dict:
        found = [shared.value.predict(part) for _, part in text_chunks(texts)]
        return {"lang_pred": [n for names, _ in found for n in names], "score": [v for _, values in found for v in values]}

    return map_texts(docs, text_col, keep, f"{kept_schema}, lang_pred string, score double", score)
