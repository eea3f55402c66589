"""Byte-pair encoding and decoding with a published vocabulary, exact and in linear time.

A greedy encoder with backtracking: an Aho-Corasick automaton over all tokens
finds the longest token at each position, and a pair-compatibility table says
whether two neighbours could stand side by side after the merges.  When they
could not, the next shorter token is tried, and when none is left, the last
token is taken back.  A sequence whose neighbours are all compatible is the one
that merging by rank gives.  Decoding gathers the bytes of each id through an
offset table.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library.  Texts
are cut before encoding as that library cuts them, and the names of special
tokens in a text become their ids.  A null text is empty and has no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from cabflow.llm.common import map_texts

#: How the byte-level pre-tokenizer cuts a text.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded words, and judged pairs, kept by a process.
CACHED = 700_000
#: A space after one of these belongs to a longer run of white space, which is cut as a whole.
SPACES = [c for c in map(chr, range(0x3001)) if regex.match(r"\s", c)]
_NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1 as itself, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab, merges = byte_letters(), spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for word, i in vocab.items():
            pieces[i] = word.encode() if word in self.special else bytes(letters[c] for c in word)
        for word, i in self.special.items():
            pieces[i] = word.encode()
        self.pieces = pieces
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.blob = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.rank[left, right] = r
            self.parts.setdefault(whole, (left, right, r))
        self.automaton = ahocorasick.Automaton()
        ids = {}
        for i, piece in enumerate(pieces):
            if piece and pieces[i].decode("latin-1") not in ids and i not in self.special.values():
                ids[piece.decode("latin-1")] = i
                self.automaton.add_word(piece.decode("latin-1"), (len(piece), i))
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        self.parts_known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.decimal = [str(i) for i in range(len(pieces))]
        self.between_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The token's outermost parts on one side, smallest first, each with the rank of the merge that absorbs it."""
        edge, absorbed = [(token, _NEVER)], _NEVER
        while token in self.parts:
            left, right, absorbed = self.parts[token]
            token = right if side else left
            edge.append((token, absorbed))
        return edge[::-1]

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` together gives ``a, b`` again.

        Follows the parts that touch at the seam.  They stay apart if each is
        absorbed by its own token before the two could merge; of equal merges
        the left one comes first.
        """
        known = self.pairs.get((a, b))
        if known is None:
            left, right = self._edge(a, 1), self._edge(b, 0)
            i = j = 0
            while True:
                across = self.rank.get((left[i][0], right[j][0]), _NEVER)
                if across < left[i][1] and across <= right[j][1]:
                    known = False
                elif left[i][1] == right[j][1] == _NEVER:
                    known = True
                if known is not None:
                    break
                if left[i][1] <= right[j][1]:
                    i += 1
                else:
                    j += 1
            if len(self.pairs) >= CACHED:
                self.pairs.clear()
            self.pairs[a, b] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of text that :data:`SPLIT` does not cut further."""
        text = piece.encode().decode("latin-1")
        matches = list(self.automaton.iter(text))
        longest = {end + 1 - match[0]: match for end, match in matches}  # by end, so the longest comes last
        at, ids = 0, []
        while at < len(text):
            size, token = longest[at]
            if ids and not self.compatible(ids[-1], token):
                return self._backtrack(text, matches)
            ids.append(token)
            at += size
        return ids

    def _backtrack(self, text: str, matches: list[tuple[int, tuple[int, int]]]) -> list[int]:
        """The search in full, for pieces where the longest tokens do not fit together."""
        starting: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, (size, token) in matches:
            starting[end + 1 - size].append((size, token))
        ids: list[int] = []
        ends = [0]
        tried = [len(s) for s in starting]
        dead = bytearray(len(text) + 1)
        while ends[-1] < len(text):
            at = ends[-1]
            while tried[at]:
                tried[at] -= 1
                size, token = starting[at][tried[at]]
                if not dead[at + size] and (not ids or self.compatible(ids[-1], token)):
                    ids.append(token)
                    ends.append(at + size)
                    if at + size < len(text):
                        tried[at + size] = len(starting[at + size])
                    break
            else:
                dead[at] = 1
                ids.pop()
                ends.pop()
        return ids

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in SPLIT.findall(word):
            known = self.parts_known.get(piece)
            if known is None:
                if len(self.parts_known) >= CACHED // 2:
                    self.parts_known.clear()
                known = self.parts_known[piece] = tuple(self.encode_piece(piece))
            ids += known
        if len(self.words) >= CACHED:
            self.words.clear()
        packed = self.words[word] = np.array(ids, np.uint32).tobytes()
        return packed

    def _plain(self, text: str) -> list[bytes]:
        if any(s + " " in text for s in SPACES):
            words = SPLIT.findall(text)
        else:  # every space then begins a piece
            head, *rest = text.split(" ")
            words = [head, *[" " + w for w in rest]]
        known = self.words.get
        return [known(w) or self._word(w) for w in words if w]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if not self.between_special or not any(s in text for s in self.special):
            return np.frombuffer(b"".join(self._plain(text)), np.uint32)
        packed: list[bytes] = []
        for part in self.between_special.split(text):
            packed += [np.uint32(self.special[part]).tobytes()] if part in self.special else self._plain(part)
        return np.frombuffer(b"".join(packed), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no UTF-8 become U+FFFD."""
        parts = []
        for lo in range(0, len(ids), 1 << 18):
            part = ids[lo : lo + (1 << 18)]
            start = self.offsets[part]
            size = self.offsets[part + 1] - start
            parts.append(self.blob[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())].tobytes())
        return b"".join(parts).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    """The vocabulary at ``path``, read once by each process."""
    return BytePairs(path)


def default_vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def round_trips(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    The digests are of the ids in decimal, joined by commas, and of the
    decoded text in UTF-8.  ``vocabulary`` must be readable on every executor.
    """

    def score(texts: list[str | None]) -> dict:
        model = load(vocabulary)
        counts, coded, decoded = [], [], []
        for text in texts:
            ids = model.encode(text or "")
            counts.append(len(ids))
            coded.append(hashlib.sha256(",".join(map(model.decimal.__getitem__, ids.tolist())).encode()).hexdigest())
            decoded.append(hashlib.sha256(model.decode(ids).encode()).hexdigest())
        return {"n_tokens": counts, "ids_sha256": coded, "decoded_sha256": decoded}

    return map_texts(docs, text_col, [id_col], f"{id_col} bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", score)
