"""Pack tokenized texts into training sequences of fixed size with next to no padding.

A text longer than the window fills whole windows; what is left of it, and every
shorter text, is a piece to place.  Pieces are placed by minimum bin slack: each
window starts from the longest piece left, a bitset subset-sum over the
remaining lengths finds the sum closest to the capacity, and walking back through
the bitsets tells how many pieces of each length make it up.

Every task packs the texts it reads, so nothing is shuffled and sequence ids need
no coordination.  It holds a bounded pool of pieces; what fills no window at the
end is cut into sequences of a power of two, which need no padding.

A null or empty text consists of its end token alone.  Repeated rows are packed
each on their own.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabflow.llm.bpe import byte_letters

WINDOW = 4096
END_TOKEN = 2
#: Tokens a task gathers before it packs, and those it then keeps back for a better fit.
POOL_TOKENS = 6_000_000
KEPT_BACK = 64 * WINDOW
#: Encoded words kept by a process.
CACHED = 400_000
#: How the vocabulary cuts a word in lower case.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of visible Latin characters, whose lower case is one character for each.
LATIN = regex.compile("[!-~\u00a1-\u012f\u0131-\u017f]+")
WORD_END = "</w>"


class WordEncoder:
    """Encodes whole texts word by word with a vocabulary that never joins tokens across white space.

    Latin words go to ``tiktoken``, which takes a fraction of the time for a
    single word.  There a space stands for the end of a word.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, self.special = byte_letters(), [t["content"] for t in spec["added_tokens"]]
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                stem = token.removesuffix(WORD_END)
                ranks[bytes(letters[c] for c in stem) + b" " * (stem != token)] = i
        self.latin = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, word: str) -> bytes:
        if LATIN.fullmatch(word) and not any(s in word for s in self.special):
            low = word.lower()
            ids = self.latin.encode_ordinary((low if low.isalpha() else " ".join(PIECES.findall(low))) + " ")
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > CACHED:
            known.clear()
            known[""] = b""
        for word in set(words).difference(known):
            known[word] = self._ids(word)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The vocabulary at ``path``, read once by each process."""
    return WordEncoder(path)


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to ``capacity`` as it can be.

    Bit ``s`` of ``sums`` says that the sum ``s`` can be reached.  Copies of a
    length enter in groups of 1, 2, 4 and so on.
    """
    sums, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left and not sums >> capacity & 1:
            group = min(group, left)
            steps.append((length, group, sums))
            sums |= (sums << group * length) & mask
            left, group = left - group, group * 2
        if sums >> capacity & 1:
            break
    at, taken = sums.bit_length() - 1, defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> at & 1:
            taken[length] += group
            at -= group * length
    return taken


def pack(pieces: dict[int, list], window: int, keep_back: int) -> Iterator[list]:
    """Take pieces, held by length, out of ``pieces`` window by window until ``keep_back`` tokens are left."""
    counts = {n: len(p) for n, p in pieces.items() if p}
    total = sum(n * c for n, c in counts.items())
    while total > keep_back:
        first = max(counts)
        counts[first] -= 1
        taken = fill({n: c for n, c in counts.items() if c}, window - first)
        counts[first] += 1
        taken[first] += 1
        sequence = []
        for n, c in taken.items():
            sequence += [pieces[n].pop() for _ in range(c)]
            total -= n * c
            counts[n] -= c
            if not counts[n]:
                del counts[n]
        yield sequence


def cut_tail(sequence: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Cut a sequence that does not fill its window into sequences of a power of two."""
    left = sum(p[2] for p in sequence)
    if left == window:
        yield sequence
        return
    while left:
        room, part = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            row, start, length = sequence.pop()
            use = min(room, length)
            part.append((row, start, use))
            if use < length:
                sequence.append((row, start + use, length - use))
            room -= use
        yield part


def pack_documents(
    docs: DataFrame, vocabulary: str, with_ids: bool = False, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each piece: where it lies in its text and in its sequence.

    ``with_ids`` adds the piece's token ids.  ``vocabulary`` must be readable on
    every executor.
    """
    schema = (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
        + ", ids array<int>" * with_ids
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        pieces: dict[int, list] = defaultdict(list)
        next_id, held, full, out = TaskContext.get().partitionId() << 32, 0, [], []

        def place(sequence: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for (doc, ids), start, length in sequence:
                part = ids[4 * start : 4 * (start + length)]
                out.append((doc, start, length, zlib.crc32(part), len(ids) // 4, next_id, offset, part))
                offset += length
            next_id += 1

        def rows() -> Iterator[pa.RecordBatch]:
            for lo in range(0, len(out), 2000):
                columns = list(zip(*out[lo : lo + 2000], strict=True))
                arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                if with_ids:
                    arrays.append(pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in columns[7]], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)
            out.clear()

        end = np.uint32(END_TOKEN).tobytes()
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                for doc, text in zip(*(batch.column(i).slice(lo, 1000).to_pylist() for i in (0, 1)), strict=True):
                    ids = encode(text or "") + end
                    whole, rest = divmod(len(ids) // 4, window)
                    row = (doc, ids)
                    for k in range(whole):
                        place([(row, k * window, window)])
                    if rest:
                        pieces[rest].append((row, whole * window, rest))
                        held += len(ids) // 4
                if held > POOL_TOKENS:
                    for full in pack(pieces, window, KEPT_BACK):
                        place(full)
                    held = sum(len(p[0][1]) // 4 for same in pieces.values() for p in same)
                yield from rows()
        for full in pack(pieces, window, 0):
            for part in cut_tail(full, window):
                place(part)
        yield from rows()

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return texts.mapInArrow(run, schema)
