"""Words and word n-grams of whole Arrow text columns, as NumPy arrays.

Texts are handled as UTF-8 bytes: A-Z is folded to lower case and runs of word
bytes are words, so a batch of documents is split and hashed without a Python
loop over its words.  Work goes through slices of about ``SLICE_BYTES``, which
bounds memory whatever a batch holds; a single longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES, SLICE_ROWS = 1 << 20, 1 << 10
ROW_BITS = 14
TOKEN_BITS = 64 - ROW_BITS
TOKEN_MASK = np.uint64((1 << TOKEN_BITS) - 1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything but ASCII white space belongs to a word.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values; each seed gives another permutation."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(way: str, n: int) -> np.ndarray:
    """The first n powers, modulo 2**64, of the hash's base or of its inverse."""
    if len(_powers[way]) < n:
        base = _BASE if way == "up" else pow(_BASE, -1, 1 << 64)
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[way] = np.cumprod(table, dtype=np.uint64)
    return _powers[way][:n]


@dataclass
class Words:
    """The words of consecutive texts: ``bounds[r]:bounds[r + 1]`` are those of text ``first + r``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        """Sums of bytes times powers of the hash's base, up to each place."""
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power("up", len(self.data)), out=total[1:])
        return total

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        return self._hash(self.starts, self.ends)

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(word, hash of its first ``size`` bytes) of each longer word."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        return longer, self._hash(self.starts[longer], self.starts[longer] + size)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _power("down", len(self.data) + 1)[starts])

    def text(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive), one space between each two."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first:last], self.ends[first:last], strict=True))


def split(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Cut each text of a string column into words; a null text has none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), n, first + SLICE_ROWS)
        cuts = offsets[first : last + 1] - offsets[first]
        own = LOWER[data[offsets[first] : offsets[last]]]
        inside = np.zeros(len(own) + 1, bool)
        inside[:-1] = word_bytes[own]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cuts] = inside[cuts]
        closes[:-1] &= ~inside[1:]
        inner = cuts[cuts > 0] - 1
        closes[inner] = inside[inner]
        starts = np.flatnonzero(begins)
        yield Words(first, own, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, cuts))
        first = last


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, as (row, token) sorted by both.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    hashes, counts = words.hashes(), words.counts
    n = len(hashes)
    weights = [np.uint64(int(x) | 1) for x in mix(np.arange(size, dtype=np.uint64), 7)]
    whole = max(n - size + 1, 0)
    sums = np.zeros(whole, np.uint64)
    for k, weight in enumerate(weights):
        sums += hashes[k : k + whole] * weight
    rows = words.rows
    full = rows[:whole] == rows[size - 1 :] if whole else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.zeros(len(short), np.uint64)
    for k, weight in enumerate(weights[:-1]):
        has = counts[short] > k
        extra[has] += hashes[words.bounds[short[has]] + k] * weight
    extra += counts[short].astype(np.uint64)
    at = np.concatenate([rows[:whole][full], short]).astype(np.uint64)
    keys = at << np.uint64(TOKEN_BITS) | mix(np.concatenate([sums[full], extra])) & TOKEN_MASK
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(TOKEN_BITS)).astype(np.int64), keys & TOKEN_MASK
