"""Text quality learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: no example of a bad text is given.  The unlabelled
texts are a mixture of good and bad ones; with the share of good ones (the class
prior) known, the risk on bad texts is the risk on the mixture less the good
texts' part of it.  That difference is kept from falling below zero, which is
where a flexible model would begin to overfit.

The prior is estimated from the data: a first classifier tells trusted texts from
the mixture, and the smallest ratio between the shares of mixture and of held-back
trusted texts above any of its scores bounds the part of the mixture that is good.

Features are how often each pair of neighbouring character classes occurs, and how
long and how repetitive the text is.  Null and empty texts are scored like any
other, from empty features.  Without trusted texts every score is 0.5.

Features for learning are made where the texts are read, so the fit holds rows of
a fixed size, however long the texts are.  Ids that repeat count with each of their texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import bounded_sample, map_texts, text_chunks

#: Trusted and unlabelled texts to learn from at most.
TRUSTED = 4_000
UNLABELLED = 8_000


def _classes() -> np.ndarray:
    """Class of each byte: letters, digits, white space and control characters in groups, other ASCII characters singly."""
    table = np.zeros(256, np.int64)
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    table[marks] = np.arange(len(marks)) + 6
    for number, group in enumerate((range(32, 33), range(97, 123), range(65, 91), range(48, 58), range(128, 256), range(10, 11))):
        table[list(group)] = number
    table[[*range(10), *range(11, 32), 127]] = len(marks) + 6
    return table


CLASSES = _classes()
N_CLASSES = int(CLASSES.max()) + 1
N_FEATURES = N_CLASSES**2 + 3


def features(texts: list[str]) -> np.ndarray:
    """One row of features for each text."""
    encoded = [t.encode() for t in texts]
    sizes = np.array([len(e) for e in encoded])
    found = np.zeros((len(texts), N_FEATURES), np.float32)
    if sizes.sum():
        kind = CLASSES.take(np.frombuffer(b"".join(encoded), np.uint8))
        owner = np.repeat(np.arange(len(texts)) * N_CLASSES**2, sizes)
        pairs = kind[:-1] * N_CLASSES + kind[1:] + owner[:-1]
        pairs = pairs[owner[:-1] == owner[1:]]
        counts = np.bincount(pairs, minlength=len(texts) * N_CLASSES**2).reshape(len(texts), -1)
        found[:, :-3] = np.sqrt(counts / np.maximum(sizes - 1, 1)[:, None])
    for row, text in zip(found, texts, strict=True):
        words = text.split()
        row[-3:] = np.log1p(len(words)) / 10, len(set(words)) / max(len(words), 1), not words
    return found


@dataclass
class QualityModel:
    weight: np.ndarray
    bias: float
    prior: float

    def scores(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(features(texts) @ self.weight + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 600, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk; without a prior, tell trusted texts from the mixture."""
    data, n = np.concatenate((good, mixed)), len(good)
    weight, bias = np.zeros(data.shape[1]), 0.0
    mean, square = np.zeros(len(weight) + 1), np.zeros(len(weight) + 1)
    for step in range(1, steps + 1):
        raw = data @ weight.astype(np.float32) + bias
        share = _sigmoid(raw)
        slope = np.zeros(len(data))
        if prior is None:
            slope[:n], slope[n:] = (share[:n] - 1) / n, share[n:] / len(mixed)
        else:
            # Logistic losses: log(1 + e^-x) as good, log(1 + e^x) as bad.
            bad_risk = np.logaddexp(0, raw[n:]).mean() - prior * np.logaddexp(0, raw[:n]).mean()
            if bad_risk >= 0:
                slope[:n] = prior * (share[:n] - 1) / n - prior * share[:n] / n
                slope[n:] = share[n:] / len(mixed)
            else:
                slope[:n], slope[n:] = prior * share[:n] / n, -share[n:] / len(mixed)
        grad = np.append(data.T @ slope.astype(np.float32) + 1e-5 * weight, slope.sum())
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return weight.astype(np.float32), float(bias)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in the mixture: the least ratio of the two groups' shares above a score, with its margin of error."""
    half_good, half_mixed = len(good) // 2, len(mixed) // 2
    weight, bias = _fit(good[:half_good], mixed[:half_mixed], None, steps=200)
    kept, rest = np.sort(good[half_good:] @ weight + bias), np.sort(mixed[half_mixed:] @ weight + bias)
    above_good = 1 - np.searchsorted(kept, kept) / len(kept)
    above_mixed = 1 - np.searchsorted(rest, kept) / len(rest)
    margin = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(kept)) + 1 / np.sqrt(len(rest)))
    bound = (above_mixed + margin) / above_good
    at = int(np.argmin(bound))
    return float(np.clip(above_mixed[at] / above_good[at], 0.05, 0.98))


def fit(trusted: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Learn from the :func:`features` of trusted good texts and of a mixture of unlabelled ones."""
    if len(trusted) < 4 or len(unlabelled) < 4:
        return QualityModel(np.zeros(N_FEATURES, np.float32), 0.0, 0.5)
    prior = estimate_prior(trusted, unlabelled)
    return QualityModel(*_fit(trusted, unlabelled, prior), prior)


def _described(texts: DataFrame, id_col: str) -> DataFrame:
    """The id and the packed features of every text."""

    def describe(part: list[str | None]) -> dict:
        return {"data": [row.tobytes() for _, chunk in text_chunks(part) for row in features(chunk)]}

    kind = texts.schema[id_col].dataType.simpleString()
    return map_texts(texts, "text", [id_col], f"`{id_col}` {kind}, data binary", describe)


def _matrix(described: DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(r[0] for r in described.select("data").collect()), np.float32).reshape(-1, N_FEATURES)


def train(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on at most :data:`TRUSTED` texts whose ids are in ``trusted`` and :data:`UNLABELLED` of all texts."""
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    chosen = bounded_sample(trusted.select(id_col).distinct(), TRUSTED, id_col)
    good = _described(texts.join(F.broadcast(chosen), id_col), id_col).orderBy(F.xxhash64(id_col), "data").limit(TRUSTED)
    return fit(_matrix(good), _matrix(bounded_sample(texts, UNLABELLED, id_col, prepare=lambda rows: _described(rows, id_col))))


def score_texts(docs: DataFrame, model: QualityModel, keep: list[str | Column], kept_schema: str, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score`` and ``predicted`` (1 from 0.5 on) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str | None]) -> dict:
        values = [float(v) for _, part in text_chunks(texts) for v in shared.value.scores(part)]
        return {"score": values, "predicted": [int(v >= 0.5) for v in values]}

    return map_texts(docs, text_col, keep, f"{kept_schema}, score double, predicted int", score)
