"""Toxicity by a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

A text is the set of the n-grams inside its words, in lower case and with the word's
start and end marked.  Each n-gram is known by a hash of its characters, so a
text becomes a set of numbers without any look-up, and every n-gram takes part.
The ratio of an n-gram says how much likelier it is in toxic texts than in
others.  Present n-grams carry their ratio as value, and a logistic regression
learns how far to trust each.  Labelled texts kept from that turn its totals into
probabilities.

The labelled texts are turned into numbers where they are read; only those reach
Spark's driver.

Null and empty texts get the score of a text without any known n-gram.  Equal texts
score alike.  Without labelled rows of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import bounded_sample, map_texts

SIZES = (3, 4, 5)
#: Numbers that n-grams are hashed to, as a power of two.
TABLE_BITS = 21
#: Labelled texts to learn from at most.
SAMPLE = 3_000
#: How strongly the learned weights are held small.
HELD = 1.0
#: One in so many labelled texts is kept from the fit, to turn its totals into probabilities.
CALIBRATING = 4
#: Every n-gram counts as if seen this many times more, alike in both classes, so that a rare one says little.
ALIKE = 10

_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, max(SIZES), dtype=np.uint64) | np.uint64(1)


def text_ngrams(text: str) -> np.ndarray:
    """The hashed n-grams of a text, each once."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    gap, codes = codes == ord(" "), codes.astype(np.uint64)
    found = []
    for size in SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            break
        inside = np.zeros(n, bool)  # a word's end inside the n-gram
        total = np.full(n, size, np.uint64)
        for k in range(size):
            total = (total ^ codes[k : k + n]) * _FACTORS[k]
            total ^= total >> np.uint64(29)
            if 0 < k < size - 1:
                inside |= gap[k : k + n]
        found.append((total >> np.uint64(64 - TABLE_BITS))[~inside])
    grams = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
    last = _last_seen()
    last[grams] = np.arange(len(grams), dtype=np.int32)
    return grams[last[grams] == np.arange(len(grams))]


_held: list[np.ndarray] = []


def _last_seen() -> np.ndarray:
    """Scratch space of a process: where each number was seen last."""
    if not _held:
        _held.append(np.zeros(1 << TABLE_BITS, np.int32))
    return _held[0]


@dataclass
class NgramClassifier:
    """``weights`` holds, for each hashed n-gram, its ratio times its learned weight."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << TABLE_BITS, np.float32))
    bias: float = -50.0

    def score(self, text: str) -> float:
        grams = text_ngrams(text)
        total = self.bias + float(self.weights[grams].sum(dtype=np.float64)) / max(1, len(grams)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


@dataclass
class Presence:
    """A matrix with ``scale[j]`` where row ``i`` has column ``j``, else 0, divided by the root of the row's size.

    So a short text's n-grams weigh as much together as a long one's.  The last
    column is one in all rows and not stored.
    """

    column: np.ndarray
    size: np.ndarray
    scale: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.size))
        filled = self.size > 0
        starts = (np.cumsum(self.size) - self.size)[filled]
        if len(starts):
            sums[filled] = np.add.reduceat((self.scale[:-1] * vector[:-1])[self.column], starts)
        return sums / np.sqrt(np.maximum(1, self.size)) + vector[-1]

    def transposed_times(self, vector: np.ndarray, power: int = 1) -> np.ndarray:
        even = vector / np.maximum(1, self.size) ** (power / 2)
        sums = np.bincount(self.column, np.repeat(even, self.size), len(self.scale))
        sums[-1] = vector.sum()
        return self.scale**power * sums

    def only(self, chosen: np.ndarray) -> Presence:
        """The rows where ``chosen`` is true."""
        return Presence(self.column[np.repeat(chosen, self.size)], self.size[chosen], self.scale)


def logistic_weights(rows: Presence, labels: np.ndarray, held: float = HELD, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with conjugate gradients; the last column is not held small.

    Both classes count alike, however rare one is.
    """
    hold = np.full(len(rows.scale), held)
    hold[-1] = 1e-6
    counted = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    def loss(weight: np.ndarray) -> float:
        return (counted * np.logaddexp(0, rows.times(weight) * (1 - 2 * labels))).sum() + (hold * weight**2).sum() / 2

    weight, current = np.zeros(len(hold)), np.inf
    for _ in range(steps):
        share = 1 / (1 + np.exp(-np.clip(rows.times(weight), -50, 50)))
        curve = counted * share * (1 - share)
        scale = 1 / (hold + rows.transposed_times(curve, power=2))
        move, rest = np.zeros_like(weight), -rows.transposed_times(counted * (share - labels)) - hold * weight
        along = scale * rest
        size = first = rest @ along
        for _ in range(30):
            if size <= 1e-2 * first:
                break
            bent = rows.transposed_times(curve * rows.times(along)) + hold * along
            pace = size / (along @ bent)
            move, rest = move + pace * along, rest - pace * bent
            before, size = size, rest @ (scale * rest)
            along = scale * rest + size / before * along
        pace, before = 1.0, current
        while (current := loss(weight + pace * move)) > before and pace > 1e-6:
            pace /= 2
        weight = weight + pace * move
        if before - current < 1e-3 * current:
            break
    return weight


def probability_line(totals: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn totals into log-odds, both classes counting alike; held near a slope of one."""
    data = np.column_stack((totals, np.ones(len(totals))))
    counted = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    line, hold = np.array([1.0, 0.0]), np.array([0.1, 0.1])
    for _ in range(steps):
        share = 1 / (1 + np.exp(-np.clip(data @ line, -50, 50)))
        slope = data.T @ (counted * (share - labels)) + hold * (line - [1.0, 0.0])
        line = line - np.linalg.solve((data.T * (counted * share * (1 - share))) @ data + np.diag(hold), slope)
    return max(float(line[0]), 0.1), float(line[1])


def fit(grams: Sequence[np.ndarray], labels: np.ndarray) -> NgramClassifier:
    """Learn from the n-grams of texts and their labels (1 toxic, 0 not)."""
    if len(set(labels.tolist())) < 2:
        return NgramClassifier()
    # What says nothing is not toxic: for the fit, and again for the probabilities.
    grams, labels = [*grams, *[np.zeros(0, np.int32)] * CALIBRATING], np.append(labels, [0] * CALIBRATING)
    size, column = np.array([len(g) for g in grams]), np.concatenate(grams)
    toxic = np.bincount(column[np.repeat(labels == 1, size)], minlength=1 << TABLE_BITS)
    other = np.bincount(column[np.repeat(labels == 0, size)], minlength=1 << TABLE_BITS)
    used = np.flatnonzero(toxic + other)
    toxic, other = toxic[used], other[used]
    more = ALIKE / max(1, toxic.sum() + other.sum())
    ratio = np.log(toxic / max(1, toxic.sum()) + more) - np.log(other / max(1, other.sum()) + more)
    place = np.zeros(1 << TABLE_BITS, np.int32)
    place[used] = np.arange(len(used))
    rows, labels = Presence(place[column], size, np.append(ratio, 1.0)), labels.astype(np.float64)
    kept_back = np.zeros(len(labels), bool)
    for label in (0, 1):
        kept_back[np.flatnonzero(labels == label)[CALIBRATING - 1 :: CALIBRATING]] = True
    weight = logistic_weights(rows.only(~kept_back), labels[~kept_back])
    slope, shift = 1.0, 0.0
    if len(set(labels[kept_back].tolist())) == 2:
        slope, shift = probability_line(rows.only(kept_back).times(weight), labels[kept_back])
    model = NgramClassifier(bias=float(slope * weight[-1] + shift))
    model.weights[used] = slope * weight[:-1] * ratio
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> NgramClassifier:
    """Fit on at most ``sample`` labelled texts."""
    chosen = bounded_sample(labels.select(id_col, label_col).filter(F.col(label_col).isin(0, 1)).distinct(), sample, id_col)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    found = map_texts(rows, text_col, [F.col(label_col).cast("int")], "label int, grams binary", lambda texts: {"grams": [text_ngrams(t or "").tobytes() for t in texts]}).collect()
    return fit([np.frombuffer(r.grams, np.int32) for r in found], np.array([r.label for r in found], dtype=np.int64))


def score_texts(docs: DataFrame, model: NgramClassifier, keep: list[str | Column], kept_schema: str, threshold: float, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score`` and ``predicted`` (1 from ``threshold`` on) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str | None]) -> dict:
        values = [shared.value.score(t or "") for t in texts]
        return {"score": values, "predicted": [int(v >= threshold) for v in values]}

    return map_texts(docs, text_col, keep, f"{kept_schema}, score double, predicted int", score)
