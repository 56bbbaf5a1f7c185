"""Packing tokenized documents into training sequences with little padding.

Whatever the size of the corpus, the pieces to pack have at most as many
different lengths as a sequence has tokens.  So a plan is made from the number
of pieces of each length, and each piece finds its place in it by its rank among
the pieces of its length.

The plan comes from bin completion: take the longest piece left, look for the
best way to fill up its sequence, and repeat that sequence as often as pieces
last.  Branches are cut when their waste can't beat the best plan so far, which
at first is the best-fit-decreasing one.
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trajframe.llm.storage import numbered, staged, with_columns

#: Words whose token ids a worker remembers.
REMEMBERED_WORDS = 600_000
#: Steps of the search for one sequence's filling, and of the search for a whole plan.
FILLING_STEPS, PLAN_STEPS = 300, 8_000
SEPARATOR = np.array([0], "<u4").tobytes()

#: How often a sequence with pieces of the given lengths, longest first, is made.
Plan = list[tuple[tuple[int, ...], int]]

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word, and each word only once, where that gives the same ids."""

    MARK = "\x00"
    #: Byte-level tokenizers write bytes that can't be printed as characters from 256 on.
    BYTES = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.repeated: set[str] = set()
        one, two, both = (self._ids([t])[0] for t in (self.MARK, "Of", f"{self.MARK} Of\n {self.MARK}"))
        self.by_word = len(one) == 4 and both == one + two + one
        self.lowers = self._ids(["Of"]) == self._ids(["of"])
        self.mark = int(np.frombuffer(one, "<u4")[0])
        tried = ["of", "\xe9t\xe9", "stra\xdfe"]
        self.plain = self.lowers and [self._letters(w) for w in tried] == self._ids(tried) and self._letters("of") + self._ids([".,"])[0] == self._ids(["of.,"])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes:
        """The ids of a word of lower-case Latin letters, straight from the tokenizer's model."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.BYTES)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        """Encode new words: plain ones by the model alone, others in one go with a mark between each two."""
        known, others, ends = self.known, [], {}
        for word in words:
            stem = word.rstrip(string.punctuation)
            if self.plain and stem.isalpha() and (stem.isascii() or (stem := stem.lower()).isalpha() and max(stem) < "\u0250") and stem.islower():
                end = word[len(stem) :]
                if end not in ends:
                    ends[end] = self._ids([end])[0]
                known[word] = (known.get(stem) or self._letters(stem)) + ends[end]
            elif self.MARK in word:
                known[word] = self._ids([word])[0]
            else:
                others.append(word)
        ids = self._ids([f" {self.MARK} ".join(others)])[0]
        cuts = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark)).tolist()
        if others:
            known.update((w, ids[a:b]) for w, a, b in zip(others, [0, *(c + 4 for c in cuts)], [*cuts, len(ids)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._ids(texts)
        if self.lowers:  # a special token's name must keep its case
            texts = [t if "<" in t else t.encode().lower().decode() for t in texts]
        words = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        distinct = set().union(*words)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in self.repeated | distinct if w in self.known} if len(self.repeated) < REMEMBERED_WORDS // 2 else {}
            self.repeated = set()
            new = distinct.difference(self.known)
        self.repeated |= distinct - new
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def token_ids(texts: list[str | None], tokenizer_file: str) -> list[bytes]:
    """The ids of each text, and the separator's after them, as little-endian 32-bit numbers."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return [ids + SEPARATOR for ids in _encoders[tokenizer_file].encode([t or "" for t in texts])]


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Tokenize documents and cut those that are longer than ``max_tokens``.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (its
    document's tokens before it), ``length``, ``ids_crc32`` and, if asked for,
    the ``ids``.  A document ends with id 0, so null and empty texts have one token.
    """
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), token_ids(part.column(1).to_pylist(), tokenizer_file), strict=True):
                    for piece, first in enumerate(range(0, len(ids), 4 * max_tokens)):
                        own = ids[first : first + 4 * max_tokens]
                        rows.append((doc, piece, first // 4, len(own) // 4, zlib.crc32(own), np.frombuffer(own, "<i4") if keep_ids else None))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())])]
                yield pa.RecordBatch.from_arrays(columns[: 5 + keep_ids], ["id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids])

    slim = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return slim.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def best_fit(lengths: Counter, capacity: int) -> Plan:
    """Put pieces, longest first, into the fullest sequences that still have room."""
    open_: dict[int, list[list]] = {}
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                each = capacity // length
                fillings = [((length,) * each, left // each), ((length,) * (left % each), 1)]
                left = 0
            else:
                filling, times = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                each = min(room // length, left)
                whole = min(times, left // each)
                if times > whole:
                    open_.setdefault(room, []).append([filling, times - whole])
                fillings, left = [(filling + (length,) * each, whole)], left - each * whole
            for filling, times in fillings:
                if filling and times:
                    open_.setdefault(capacity - sum(filling), []).append([filling, times])
    return [(tuple(filling), times) for group in open_.values() for filling, times in group]


def fillings(longest: int, left: dict[int, int], capacity: int, most: int = 2) -> list[tuple[int, ...]]:
    """The ``most`` ways to fill a sequence around its longest piece that waste least.

    Fillings are tried with long pieces first.  One is dominated, and left out,
    if a longer piece that is still there could take the place of one of its pieces.
    """
    sizes = sorted((s for s, n in left.items() if n > (s == longest)), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, capacity - longest, (longest,))]
    for _ in range(FILLING_STEPS):
        if not stack or len(found) >= most and found[most - 1][0] == 0:
            break
        at, room, filling = stack.pop()
        while at < len(sizes) and sizes[at] > room:
            at += 1
        if at == len(sizes):
            used = Counter(filling)
            dominated = any(left.get(s + more, 0) > used[s + more] for s in used if s != longest for more in range(1, room + 1)) if room < 64 else False
            if not dominated and (room, filling) not in found:
                found = sorted([*found, (room, filling)])[:most]
            continue
        stack.append((at + 1, room, filling))
        if filling.count(sizes[at]) < left[sizes[at]]:
            stack.append((at, room - sizes[at], (*filling, sizes[at])))
    return [filling for _, filling in found] or [(longest,)]


def plan_sequences(lengths: Counter, capacity: int) -> Plan:
    """As few sequences as the search finds for pieces of the given lengths."""
    best = best_fit(lengths, capacity)
    fewest = sum(times for _, times in best)
    total = sum(length * n for length, n in lengths.items())
    least = -(-total // capacity)
    stack: list[tuple[dict[int, int], int, int, tuple | None]] = [(dict(lengths), 0, total, None)]
    for _ in range(PLAN_STEPS):
        if not stack or fewest == least:
            break
        left, made, rest, steps = stack.pop()
        if made + -(-rest // capacity) >= fewest:
            continue
        if not left:
            fewest, best = made, []
            while steps:
                filling, times, steps = steps
                best.append((filling, times))
            continue
        for filling in reversed(fillings(max(left), left, capacity)):
            used = Counter(filling)
            times = min(left[length] // n for length, n in used.items())
            after = {length: n - used[length] * times for length, n in left.items()}
            stack.append(({length: n for length, n in after.items() if n}, made + times, rest - times * sum(filling), (filling, times, steps)))
    return best


def pack(pieces: DataFrame, max_tokens: int, order: list[str], length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of each piece in its sequence.

    ``order`` names columns that tell pieces apart.  No piece may be longer
    than ``max_tokens``.  An empty table gives an empty result.
    """
    counts = pieces.groupBy(length_column).agg(F.count(F.lit(1))).collect()
    ranges: dict[int, list[tuple[int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for filling, times in plan_sequences(Counter({length: n for length, n in counts}), max_tokens):
        offset = 0
        for length in filling:
            ranges.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows = np.array([(length << 44 | first, sequence - first, offset) for length in sorted(ranges) for first, sequence, offset in ranges[length]], np.int64).reshape(-1, 3)
    shared = pieces.sparkSession.sparkContext.broadcast(rows)

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        length, rank = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
        own = shared.value[np.searchsorted(shared.value[:, 0], length << 44 | rank, "right") - 1]
        return [pa.array(own[:, 1] + rank), pa.array(own[:, 2])]

    ranked = numbered(pieces, "rank", [length_column], order)
    return with_columns(ranked, [length_column, "rank"], "sequence_id long, offset long", place).drop("rank")


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``max_tokens``."""
    pieces = staged(token_pieces(docs, tokenizer_file, max_tokens, id_column, text_column, keep_ids), "pieces")
    return pack(pieces, max_tokens, [id_column, "piece", "ids_crc32"])
