"""Personal data in texts: fixed patterns, and a skip-chain random field that carries labels to repeats.

The patterns find e-mail addresses, IP addresses, card numbers and telephone
numbers.  A conditional random field then labels the text's suspicious tokens:
those with a digit or an at sign, and words that repeat an address's name (unless
it has only letters: ``support`` or ``press`` is an ordinary word elsewhere).
Neighbouring tokens are tied in a chain.  Tokens that are the same or similar are
also tied, however far apart: each to the first of them that a pattern found, else
to the first.  Numbers are compared by their digits, over neighbouring tokens, from
the end.  Loopy
message passing settles all labels of a document together, so a number that is
recognised in one place is recognised where it is written in another way or without
its context.

The field is trained here on a bounded sample, with what the patterns find and its
repeats as labels, by pseudo-likelihood.  Its spans are added to those of the patterns and
never overlap them.  Spans count characters, and their end is exclusive.  A null or
empty text has none.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import bounded_sample, map_texts, with_texts

KINDS = ("email", "ip", "card", "phone")
#: Texts to learn from at most.
SAMPLE = 3_000
#: Rounds of message passing, and the probability from which a token gets a label.
ROUNDS = 6
CERTAIN = 0.9
#: Log potential of equal labels for repeats, where the sample has none to learn it from, and of what a pattern found.
ALIKE, FOUND = 8.0, 1e6
#: Digits from the end that make two numbers the same.
SAME_DIGITS = 7

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SUSPICIOUS = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
EDGE = ".,;:!?()[]{}<>\"'"

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    cursor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > cursor and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            cursor = domain.end()
            yield 0, start, cursor
        at = text.find("@", max(at + 1, cursor))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by place."""
    found = list(_emails(text))
    if SUSPICIOUS.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
                found.append((1, *m.span()))
        for m in CARD.finditer(text):
            if 16 <= m.end() - m.start() <= 38:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


@dataclass
class Tokens:
    """Suspicious tokens of several texts as one graph."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    chain: np.ndarray  # pairs of neighbours
    skip: np.ndarray  # pairs of distant tokens that are the same or similar


def _shape(token: str) -> tuple:
    digits = sum("0" <= c <= "9" for c in token)
    letters = sum(c.isalpha() for c in token)
    name, _, host = token.partition("@")
    return (
        1, digits == 0, 0 < digits < 4, 4 <= digits < 8, 8 <= digits < 13, 13 <= digits < 16, 16 <= digits < 20, digits >= 20,
        bool(host), bool(host) and "." in host, token.count(".") == 3 and not letters, token[:1] == "+", "-" in token, letters > 0, len(name) > 30,
    )


def _likeness(token: str) -> str:
    """What similar tokens have in common: the digits of a number, the name of an address, else the token itself."""
    digits = _digits(token)
    return digits if len(digits) > 5 and len(digits) * 2 > len(token) else token.partition("@")[0].lower()


def _digits(token: str) -> str:
    return "".join(c for c in token if "0" <= c <= "9")


def _number_ties(runs: list[list[tuple[int, str]]]) -> Iterator[tuple[int, int]]:
    """Ties of each number to the first that is equal, or equal at the end; a run holds ``(token, digits)``."""
    firsts: dict[str, list] = {}
    for run in runs:
        number = "".join(digits for _, digits in run)
        if len(number) < SAME_DIGITS:
            continue
        heads = firsts.setdefault(number[-SAME_DIGITS:], [])
        for other, before in heads:
            size = min(len(number), len(other))
            if number[-size:] == other[-size:]:
                a, b = _ending(before, size), _ending(run, size)
                yield from ((a[min(k, len(a) - 1)], b[min(k, len(b) - 1)]) for k in range(max(len(a), len(b))))
                break
        else:
            heads.append((number, run))


def _ending(run: list[tuple[int, str]], size: int) -> list[int]:
    """The tokens that hold the run's last ``size`` digits, from the end."""
    tokens = []
    for token, digits in reversed(run):
        if size <= 0:
            break
        tokens.append(token)
        size -= len(digits)
    return tokens


def tokens_of(texts: list[str], spans: list[list[Span]]) -> Tokens:
    rows, shapes, chain, skip = [], [], [], []
    for number, (text, found) in enumerate(zip(texts, spans, strict=True)):
        if not SUSPICIOUS.search(text):
            continue
        names = {text[s:e].partition("@")[0].lower() for kind, s, e in found if kind == 0}
        names = {n for n in names if len(n) > 4 and not n.isalpha()}
        alike: dict[str, list[int]] = {}
        recognised: set[int] = set()
        starts = sorted(s for _, s, _ in found)
        ends = [0, *accumulate((e for _, e in sorted(span[1:] for span in found)), max)]  # the furthest end so far
        runs: list[list[tuple[int, str]]] = []
        open_run = False
        before = -9
        for m in TOKEN.finditer(text):
            if not SUSPICIOUS.search(m[0]) and not (names and m[0].strip(EDGE).lower() in names):
                continue
            token = m[0].strip(EDGE)
            if not token:
                continue
            start = m.start() + m[0].index(token)
            here = len(rows)
            if m.start() - before <= 2:
                chain.append((here - 1, here))
            digits = _digits(token)
            if digits and "@" not in token and not any(c.isalpha() for c in token):
                if not open_run or m.start() - before > 2 or token[0] == "+":
                    runs.append([])
                runs[-1].append((here, digits))
                open_run = m[0][-1] not in ".,;:!?"
            else:
                open_run = False
            likeness = _likeness(token)
            if len(likeness) > 4:
                alike.setdefault(likeness, []).append(here)
            if ends[bisect_left(starts, start + len(token))] > start:
                recognised.add(here)
            before = m.end()
            rows.append((number, start, start + len(token)))
            shapes.append(_shape(token))
        for same in alike.values():
            hub = next((i for i in same if i in recognised), same[0])
            skip += [(hub, i) for i in same if i != hub]
        skip += _number_ties(sorted(runs, key=lambda run: all(i not in recognised for i, _ in run)))
    skip = sorted({(min(pair), max(pair)) for pair in skip})
    table = np.array(rows, np.int64).reshape(-1, 3)
    pairs = [np.array(p, np.int64).reshape(-1, 2) for p in (chain, skip)]
    return Tokens(*table.T, np.array(shapes, np.float64).reshape(-1, len(_shape(""))), *pairs)


def labels_of(tokens: Tokens, spans: list[list[Span]]) -> np.ndarray:
    """0 for none, else one more than the kind of the pattern span that a token overlaps."""
    labels = np.zeros(len(tokens.text), np.int64)
    bounds = np.searchsorted(tokens.text, np.arange(len(spans) + 1))
    for number in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[number], bounds[number + 1])
        starts, ends = tokens.start[part], tokens.end[part]
        for kind, start, end in spans[number]:
            labels[part][np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = kind + 1
    return labels


def _log_normal(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


@dataclass
class SkipChainField:
    """Log potentials: of a label given a token's shape, of neighbours' labels, of repeats' labels."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, tokens: Tokens, known: np.ndarray) -> np.ndarray:
        """Probability of each label for each token, by loopy sum-product in parallel rounds; ``known`` has the patterns' labels."""
        own = tokens.shape @ self.shape
        own[known > 0, known[known > 0]] += FOUND
        edges = np.concatenate((tokens.chain, tokens.skip))
        if not len(edges):
            return np.exp(_log_normal(own))
        ties = np.concatenate((np.repeat(self.chain[None], len(tokens.chain), 0), np.repeat(self.skip[None], len(tokens.skip), 0)))
        source, target = np.concatenate((edges, edges[:, ::-1])).T
        ties = np.concatenate((ties, ties.transpose(0, 2, 1)))
        reverse = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[reverse])[:, :, None] + ties
            top = sent.max(1, keepdims=True)
            new = _log_normal(np.log(np.exp(sent - top).sum(1)) + top[:, 0])
            messages = 0.5 * messages + 0.5 * new
        belief = own.copy()
        np.add.at(belief, target, messages)
        return np.exp(_log_normal(belief))


def fit(texts: list[str], steps: int = 300) -> SkipChainField:
    """Pseudo-likelihood: each label given its token and the labels it is tied to."""
    spans = [pattern_spans(t) for t in texts]
    tokens = tokens_of(texts, spans)
    labels = labels_of(tokens, spans)
    for a, b in (*tokens.skip, *tokens.skip[:, ::-1]):  # the same number is the same thing without its context
        labels[b] = labels[b] or labels[a]
    kinds, n = len(KINDS) + 1, len(labels)
    if not n:
        return SkipChainField(np.eye(tokens.shape.shape[1], kinds) * [1, 0, 0, 0, 0], np.zeros((kinds, kinds)), ALIKE * np.eye(kinds))
    one_hot = np.eye(kinds)[labels]
    before, after, alike = np.zeros((n, kinds)), np.zeros((n, kinds)), np.zeros((n, kinds))
    before[tokens.chain[:, 1]] = one_hot[tokens.chain[:, 0]]
    after[tokens.chain[:, 0]] = one_hot[tokens.chain[:, 1]]
    np.add.at(alike, tokens.skip[:, 0], one_hot[tokens.skip[:, 1]])
    np.add.at(alike, tokens.skip[:, 1], one_hot[tokens.skip[:, 0]])
    data = np.concatenate((tokens.shape, before, after, alike), 1)
    prior, mean, square = (np.zeros((data.shape[1], kinds)) for _ in range(3))
    prior[-kinds:] = ALIKE * np.eye(kinds)
    weight = prior.copy()
    for step in range(1, steps + 1):
        grad = data.T @ (np.exp(_log_normal(data @ weight)) - one_hot) / n + 1e-4 * (weight - prior)
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        weight -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    shape, before_w, after_w, alike_w = np.split(weight, np.cumsum([tokens.shape.shape[1], kinds, kinds]))
    return SkipChainField(shape, (before_w + after_w.T) / 2, (alike_w + alike_w.T) / 2)


def find(texts: list[str], field: SkipChainField) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns and those the field adds."""
    spans = [pattern_spans(t) for t in texts]
    tokens = tokens_of(texts, spans)
    added: list[list[Span]] = [[] for _ in texts]
    if len(tokens.text):
        known = labels_of(tokens, spans)
        share = field.marginals(tokens, known)
        label = np.where(share.max(1) >= CERTAIN, share.argmax(1), 0)
        label[known > 0] = 0
        follows = set(map(tuple, tokens.chain.tolist()))
        for i in np.flatnonzero(label):
            here, text = added[tokens.text[i]], texts[tokens.text[i]]
            kind, start, end = int(label[i]) - 1, int(tokens.start[i]), int(tokens.end[i])
            if (i - 1, i) in follows and label[i - 1] == label[i]:
                start = here.pop()[1]
            if text[start - 1 : start] == "(" and ")" in text[start:end]:
                start -= 1
            here.append((kind, start, end))
    return list(zip(spans, added, strict=True))


def as_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by kind and then by place, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> SkipChainField:
    """Fit on at most ``sample`` texts."""
    rows = docs.select(id_col, text_col).filter(F.length(text_col) > 0)
    return fit([r[1] for r in bounded_sample(rows, sample, id_col).collect()])


def find_personal_data(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and a digest of the patterns' spans, and all spans, for every row."""

    def score(texts: list[str | None]) -> dict:
        found = find([t or "" for t in texts], field)
        counts = {f"n_{name}": [sum(s[0] == kind for s in base) for base, _ in found] for kind, name in enumerate(KINDS)}
        digests = [hashlib.sha256(as_text(base).encode()).hexdigest() for base, _ in found]
        return counts | {"base_sha256": digests, "spans": [as_text(base + more) for base, more in found]}

    schema = f"{id_col} bigint, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string"
    return map_texts(docs, text_col, [id_col], schema, score)


def redact(docs: DataFrame, field: SkipChainField, text_col: str = "text") -> DataFrame:
    """All columns, with every span in the texts replaced by its kind, as in ``[EMAIL]``; a null text stays null."""

    def change(texts: list[str | None]) -> list[str | None]:
        new = []
        for text, (base, more) in zip(texts, find([t or "" for t in texts], field), strict=True):
            parts, at = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e in base + more):
                if end > at:  # spans of two kinds may overlap
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"] if start >= at else []
                    at = end
            new.append(text if text is None else "".join([*parts, text[at:]]))
        return new

    return with_texts(docs, text_col, change)
