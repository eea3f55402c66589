"""Packing of whole texts: token ids as the tokenizers library gives them, every piece placed once, little left open."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabflow.llm import whole_packing

SCHEMA = "doc_id bigint, text string, piece string, sequence_id double"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library(vocabulary):
    rng = random.Random(5)
    parts = ["the ", "word", "é", "İ", "½", "中文", "😀", " ", "  ", "\n", "\t", "'s", "12", "<|endoftext|>", " ", "　", "\x1c", "ǅ", "_", "."]
    encode, library = whole_packing.encoder(vocabulary), Tokenizer.from_file(vocabulary)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)] + [" " * 1_000_000 + "x"]
    for text in texts:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def squares_by_hand(lengths: list[int], size: int) -> list[int]:
    """Numbers of the sequences the pieces go to, trying every open sequence for each."""
    gaps: list[int] = []
    placed = {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        options = []
        for at, gap in enumerate(gaps):
            if gap >= lengths[i]:
                after = [g for k, g in enumerate(gaps) if k != at and g] + [gap - lengths[i]] * (gap > lengths[i])
                options.append((sum(after.count(g) ** 2 for g in set(after)), gap))
        if options:
            at = gaps.index(min(options)[1])
        else:
            gaps.append(size)
            at = len(gaps) - 1
        gaps[at] -= lengths[i]
        placed[i] = at
    return sorted(gaps)


def test_placement_follows_the_sum_of_squares():
    rng = np.random.default_rng(6)
    for size in (7, 20):
        for _ in range(60):
            lengths = rng.integers(1, size + 1, rng.integers(0, 40))
            where, offset = whole_packing.place(lengths, size)
            ends = defaultdict(int)
            for at, start, length in sorted(zip(where.tolist(), offset.tolist(), lengths.tolist(), strict=True)):
                assert start == ends[at]
                ends[at] += length
            assert sorted(size - used for used in ends.values()) == squares_by_hand(lengths.tolist(), size)


@pytest.mark.parametrize("group_pieces", [8000, 50])
def test_every_token_is_placed_once(spark, vocabulary, group_pieces):
    rng = random.Random(7)
    texts = {i: "word and more " * rng.randrange(500) for i in range(300)} | {300: None, 301: "", 302: "end " * 1023, 303: "end " * 5000}
    rows = [(i, t, "other", 0.5) for i, t in texts.items()]
    found = whole_packing.pack_whole(spark.createDataFrame(rows, SCHEMA), vocabulary, with_ids=True, group_pieces=group_pieces).collect()
    library = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    total = 0
    for i, text in texts.items():
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, whole_packing.END_TOKEN]
        assert [t for r in own for t in r.ids] == ids and all(r.length == 1024 for r in own[1:])
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        total += len(ids)
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 1024
    assert len(sequences) <= -(-total // 1024) + 2 * -(-len(texts) // group_pieces)


def test_empty_table(spark, vocabulary):
    assert whole_packing.pack_whole(spark.createDataFrame([], SCHEMA), vocabulary).isEmpty()
