"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

Every window of consecutive words of a benchmark item is a pattern.  A table of
shifts, indexed by the two words at the end of the current window, tells how far
the search may jump without missing a pattern; where it may not jump, the same
two words select a bucket of patterns, and these are compared with the text
word by word.  Many places of many documents are searched at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm import words as W
from trajframe.llm.storage import staged, with_columns

WINDOW = 13
#: Benchmark text searched for in one pass over the documents; a larger benchmark takes more passes.
PASS_BYTES = 8 << 20
#: Places that one lane of the search goes through.
LANE = 256

SPANS = "array<struct<first:int,last:int>>"


class PatternTable:
    """Shift table and buckets of all patterns of one length, each a place in the benchmark's words."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, length: int) -> None:
        """``hashes`` of all words of the benchmark, and where the patterns start, which all differ."""
        self.length, self.block = length, min(2, length)
        blocks = _blocks(hashes, self.block)
        places = length - self.block + 1
        covered = np.zeros(len(hashes), bool)
        for k in range(places):
            covered[starts + k + self.block - 1] = True
        self.bits = max(12, int(np.ceil(np.log2(16 * np.count_nonzero(covered)))))
        self.shifts = np.full(1 << self.bits, places, np.min_scalar_type(places))
        # Later places allow smaller shifts, so what is written last is the smallest.
        for k in range(places):
            self.shifts[self.cells(blocks[starts + k + self.block - 1])] = places - 1 - k
        suffixes = blocks[starts + length - 1]
        self.order = np.argsort(suffixes, kind="stable").astype(np.int32)
        self.suffixes, self.starts = suffixes[self.order], starts[self.order]

    def cells(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, words: W.Words, hashes: np.ndarray, benchmark: W.Words, benchmark_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last word, pattern) of each occurrence; patterns are numbered as they were given."""
        blocks = _blocks(hashes, self.block)
        first, stop = words.bounds[:-1] + self.length - 1, words.bounds[1:]
        lanes = np.maximum(-(-(stop - first) // LANE), 0)
        at = np.repeat(first, lanes) + LANE * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + LANE, np.repeat(stop, lanes))
        halts = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shifts[self.cells(blocks[at])]
            halts.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        at = np.concatenate(halts)
        low, high = (np.searchsorted(self.suffixes, blocks[at], side) for side in ("left", "right"))
        at, low, n = np.repeat(at, high - low), np.repeat(low, high - low), high - low
        pattern = low + np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        for back in range(self.length):
            same = hashes[at - back] == benchmark_hashes[self.starts[pattern] + self.length - 1 - back]
            at, pattern = at[same], pattern[same]
        starts = self.starts[pattern]
        same = [words.text(a - self.length + 1, a + 1) == benchmark.text(p, p + self.length) for a, p in zip(at, starts, strict=True)]
        same = np.array(same, bool)
        return at[same], self.order[pattern[same]]


def _blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each word and, for ``size`` 2, the one before it."""
    out = W.mix(hashes, 3)
    if size == 2:
        out[1:] = W.mix(hashes[1:] + W.mix(hashes[:-1], 5), 3)
    return out


def _codes(words: W.Words) -> np.ndarray:
    """A number of each word; equal words, and no others, have equal numbers."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths)
    letters = words.data[np.repeat(words.starts - ends + lengths, lengths) + np.arange(lengths.sum())]
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A number of each run of ``size`` codes, by its start; equal runs, and no others, have equal numbers."""
    length = 1
    while length < size:
        step = min(length, size - length)
        codes = np.unique(codes[:-step] * (codes.max() + 1) + codes[step:], return_inverse=True)[1]
        length += step
    return codes


class BenchmarkIndex:
    """The patterns of benchmark items, by length, with the items that each belongs to.

    All words are kept once, and patterns as places among them.
    """

    def __init__(self, items: pa.Table, window: int = WINDOW) -> None:
        """``items`` has the string columns ``item`` and ``text``, without nulls."""
        names = items["item"].combine_chunks().dictionary_encode()
        self.names, item_of = names.dictionary.to_pylist(), names.indices.to_numpy()
        parts, hashes, size = [], [np.zeros(0, np.uint64)], 0
        for part in W.split(items["text"].combine_chunks(), W.ALPHANUMERIC):
            hashes.append(part.hashes())
            parts.append((part.data, part.starts + size, part.ends + size, part.counts))
            size += len(part.data)
        self.hashes = np.concatenate(hashes)
        data, starts, ends, counts = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 3)
        self.words = W.Words(0, data, starts, ends, np.concatenate([[0], np.cumsum(counts)]))
        codes, lengths = _codes(self.words), np.minimum(counts, window)
        self.tables, self.owners = [], []
        for length in np.unique(lengths[lengths > 0]).tolist():
            texts = np.flatnonzero(lengths == length)
            n = counts[texts] - length + 1
            at = np.repeat(self.words.bounds[texts] - np.cumsum(n) + n, n) + np.arange(n.sum())
            _, first, pattern = np.unique(_runs(codes, length)[at], return_index=True, return_inverse=True)
            self.tables.append(PatternTable(self.hashes, at[first], length))
            pairs = np.unique(pattern * len(self.names) + np.repeat(item_of[texts], n))
            bounds = np.searchsorted(pairs, np.arange(len(first) + 1) * len(self.names))
            self.owners.append((bounds, (pairs % len(self.names)).astype(np.int32)))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """(number of words, spans inside an occurrence, items that occur) of each text."""
        for words in W.split(texts, W.ALPHANUMERIC):
            hashes = words.hashes()
            inside = np.zeros(len(hashes) + 1, np.int64)
            items: dict[int, set[int]] = defaultdict(set)
            for table, (bounds, owners) in zip(self.tables, self.owners, strict=True):
                last, pattern = table.find(words, hashes, self.words, self.hashes)
                np.add.at(inside, last - table.length + 1, 1)
                np.add.at(inside, last + 1, -1)
                rows = np.searchsorted(words.bounds, last, "right") - 1
                for row, p in np.unique(np.stack([rows, pattern]), axis=1).T.tolist():
                    items[row].update(owners[bounds[p] : bounds[p + 1]].tolist())
            hit = np.concatenate([[False], np.cumsum(inside)[:-1] > 0, [False]])
            for row, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                spans = []
                if row in items:
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[first + 1 : last + 1], [False]])))
                    spans = [(int(a), int(b)) for a, b in edges.reshape(-1, 2)]
                yield int(last - first), spans, sorted(self.names[i] for i in items[row]) if spans else []


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Add to each document what it shares with a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  An item's patterns are its windows of ``window`` consecutive
    words; an item of fewer words is one pattern.  The new columns are
    ``n_words``, ``benchmark_spans`` (words inside an occurrence, from
    ``first`` up to but without ``last``), ``n_hit`` (how many words that is)
    and ``benchmark_items`` (the ids, as sorted strings, of the items with
    a pattern that occurs).

    A null or empty text has no words and no hits; items without words or
    id are never found, and rows that repeat an item's id add to that item.
    The benchmark is searched for in parts of bounded size, so it may have any size.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    parts = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(own.toArrow(), window))

        def search(batch: pa.RecordBatch, index=index) -> list[pa.Array]:
            counts, spans, found = zip(*index.value.search(batch.column(0)), strict=True) if batch.num_rows else ((), (), ())
            if batch.num_columns > 1:
                before = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), spans, found, strict=True)
                spans, found = zip(*((_union([(s["first"], s["last"]) for s in old] + new), sorted({*ids, *more})) for old, ids, new, more in before), strict=True)
            hits = [sum(last - first for first, last in s) for s in spans]
            spans = [[{"first": first, "last": last} for first, last in s] for s in spans]
            return [pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), pa.array(found, pa.list_(pa.string()))]

        inputs = [text_column, *(["benchmark_spans", "benchmark_items"] if part else [])]
        docs = with_columns(docs, inputs, f"n_words long, n_hit long, benchmark_spans {SPANS}, benchmark_items array<string>", search)
        if part < parts - 1:
            docs = staged(docs, "searched")
    return docs
