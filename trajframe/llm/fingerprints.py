"""Fingerprints of texts whose agreement estimates how alike their weighted words are.

Consistent weighted sampling draws, for each of many samples, one word of a
text: a word of weight w is drawn at random gamma-distributed ages, in such a
way that two texts draw the same word at the same level with probability
sum(min(w, v)) / sum(max(w, v)), the generalised Jaccard similarity of their
words.  A fingerprint is the list of what was drawn, and the share of equal
places in two fingerprints estimates that similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trajframe.llm import words as W
from trajframe.llm.storage import with_columns

SAMPLES = 128
#: Hex digits of a place: unequal draws look equal once in 4096.
DIGITS = 3
#: A draw's 64-bit hash chooses its step, its age and the shift of its levels by 16 bits each, and its code.
QUANTILE_BITS, SHIFT_UNIT = 16, np.float32(2.0**-16)
CODE_MASK = np.uint16((1 << 4 * DIGITS) - 1)
#: Logarithms of ages, from -60 to 5, are compared in steps of 1 / 8192.
AGE_UNIT = np.float32(1 << 13)
#: Scatters the bits of a word's hash, and sets the codes of its levels apart.
HASH_FACTOR, LEVEL_FACTOR = np.uint64(0x9FB21C651E98DF25), np.uint16(1597)
#: Draws made at a time, few enough for a core's cache, and words whose draws are compared at a time.
PORTION_DRAWS, PORTION_WORDS = 1 << 13, 1 << 9
NONE = np.iinfo(np.int32).max
_room: dict[str, np.ndarray] = {}


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, at the middles of equal parts."""
    at = np.concatenate([np.geomspace(1e-6, 1, 20_000), np.linspace(1, 60, 40_000)[1:]])
    return np.interp((np.arange(1 << QUANTILE_BITS) + 0.5) / (1 << QUANTILE_BITS), -np.expm1(-at) - at * np.exp(-at), at)


def _weighted_words(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of each text and how often it has them, as (row, word, times), sorted by row."""
    keys = words.rows.astype(np.uint64) << np.uint64(W.TOKEN_BITS) | words.hashes() >> np.uint64(W.ROW_BITS)
    keys, times = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(W.TOKEN_BITS)).astype(np.int64), keys & W.TOKEN_MASK, times


def _reused(name: str, rows: int, samples: int) -> np.ndarray:
    """Room for ``rows`` of draws, kept from call to call, as fresh memory costs more than the draws."""
    if name not in _room or _room[name].shape[0] < rows or _room[name].shape[1] != samples:
        _room[name] = np.empty((rows + rows // 4, samples), np.int32)
    return _room[name][:rows]


def _distinct(tokens: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of word and weight, by weight, and the place of each pair among them."""
    order = np.lexsort((tokens, times))
    tokens, times = tokens[order], times[order]
    new = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (times[1:] != times[:-1])])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return tokens[new], times[new], which


def _draws(tokens: np.ndarray, times: np.ndarray, steps: np.ndarray, log_ages: np.ndarray, samples: int) -> np.ndarray:
    """For each weighted word and sample, a number that sorts by age and ends with the draw's code."""
    out = _reused("draws", len(tokens), samples)
    factors = W.mix(np.arange(samples, dtype=np.uint64), 11) | np.uint64(1)
    tokens, weights = W.mix(tokens), np.log(times).astype(np.float32)[:, None]
    for i in range(0, len(tokens), PORTION_DRAWS // samples):
        own = slice(i, i + PORTION_DRAWS // samples)
        bits = tokens[own, None] * factors
        bits ^= bits >> np.uint64(29)
        bits *= HASH_FACTOR
        fields = bits.view(np.uint16).reshape(*bits.shape, 4)
        step = steps.take(fields[..., 3])
        rest = fields[..., 1] * SHIFT_UNIT
        code = fields[..., 2] & CODE_MASK
        if weights[own].any():
            level = np.floor(weights[own] / step + rest)
            rest -= level
            code = code + level.astype(np.uint16) * LEVEL_FACTOR & CODE_MASK
        age = log_ages.take(fields[..., 2] ^ fields[..., 0])
        age += step * (rest - np.float32(1))
        age *= AGE_UNIT
        np.left_shift(age.astype(np.int32), 4 * DIGITS, out=out[own])
        out[own] |= code
    return out


def _smallest(words: W.Words, steps: np.ndarray, log_ages: np.ndarray, samples: int) -> np.ndarray:
    """The least draw of each text's words, for every sample; ``NONE`` where a text has no words."""
    rows, tokens, times = _weighted_words(words)
    least = np.full((len(words.counts), samples), NONE, np.int32)
    if len(rows):
        tokens, times, which = _distinct(tokens, times)
        draws = _draws(tokens, times, steps, log_ages, samples)
    for i in range(0, len(rows), PORTION_WORDS):
        own = rows[i : i + PORTION_WORDS]
        taken = np.take(draws, which[i : i + PORTION_WORDS], axis=0, out=_reused("taken", len(own), samples), mode="clip")
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        least[own[starts]] = np.minimum(least[own[starts]], np.minimum.reduceat(taken, starts, axis=0))
    return least


def add_fingerprints(docs: DataFrame, text_column: str = "text", into: str = "fingerprint", samples: int = SAMPLES) -> DataFrame:
    """Add the fingerprint of each whole text: three hex digits for each of ``samples`` draws.

    Words are runs of anything but ASCII white space, with A-Z lower-cased,
    and weigh as much as they are frequent.  Equal texts have equal
    fingerprints, and so have texts with equal word counts.  A null text and
    one without words have the empty fingerprint.  All other columns are kept,
    except one already named ``into``.
    """
    quantiles = _gamma_quantiles()
    tables = docs.sparkSession.sparkContext.broadcast((quantiles.astype(np.float32), np.log(quantiles).astype(np.float32)))
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        out = [""] * batch.num_rows
        for words in W.split(batch.column(0), W.SPACED):
            least = _smallest(words, *tables.value, samples)
            codes = np.stack([digits[least >> 4 * d & 15] for d in range(DIGITS)], axis=2).reshape(len(least), -1)
            for row in np.flatnonzero(least[:, 0] != NONE):
                out[words.first + row] = codes[row].tobytes().decode()
        return [pa.array(out, pa.string())]

    return with_columns(docs, [text_column], f"`{into}` string", compute)


def add_likeness(df: DataFrame, first: str, second: str, into: str) -> DataFrame:
    """Add the share of equal draws in two columns of fingerprints, from 0 to 1.

    Two empty fingerprints are alike by 1, an empty or null one and any other by 0.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        shares = []
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if a and b and len(a) == len(b):
                same = np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)
                shares.append(float(same.reshape(-1, DIGITS).all(axis=1).mean()))
            else:
                shares.append(float(a == b and a is not None))
        return [pa.array(shares, pa.float64())]

    return with_columns(df, [first, second], f"`{into}` double", compute)
