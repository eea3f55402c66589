"""Fill-in-the-middle against plain string slicing, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from cabflow.llm import infill

SCHEMA = "doc_id bigint, text string, form string, output string"


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    parts = ["a", "é", "中", "😀", "<", ">", "<P", "S>", "M", " ", "\n", "plain words "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    texts += [None, "", "<P>", "x<S>y", "<M", "<P>" * 5, "long é " * 300_000, "z"]
    return list(enumerate(texts))


def test_outputs_equal_string_slicing(spark):
    rows = made_up_texts()
    table = spark.createDataFrame([(i, t, "other", "other") for i, t in [*rows, rows[0], (None, "no id")]], SCHEMA)
    found = infill.with_restored(infill.fill_in_middle(table)).collect()
    assert len(found) == len(rows) + 2
    texts = dict([*rows, (None, "no id")])
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in found} == set(infill.FORMS)


def test_long_texts_move_in_windows(monkeypatch):
    monkeypatch.setattr(infill, "BATCH_BYTES", 7)
    for doc_id, text in made_up_texts()[:300]:
        n, form, prefix, middle, output = infill.rearrange([doc_id], pa.array([text]), 1)
        assert (n[0], infill.FORMS[form[0]], output[0].as_py()) == tuple(expected(doc_id, text)[i] for i in (0, 1, 4))
        assert infill.restore(output, form > 0)[0].as_py() == text


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert infill.with_restored(infill.fill_in_middle(nothing)).select(F.sha2("output", 256)).isEmpty()
