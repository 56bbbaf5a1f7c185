"""Toxicity of documents by a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms.  The factorization
machine also learns a weight for each two terms that occur together, as the
product of two short vectors, so an insult next to a mention of a group can
count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajframe.llm import words as W
from trajframe.llm.storage import staged, summed, with_columns

#: Hash buckets of terms, and length of a term's vector.
BUCKETS, FACTORS = 1 << 18, 4
#: Besides whole words, their first so many bytes are terms, which covers inflected forms.
BEGINNINGS = (4, 5, 6)
#: At most so many labelled documents are learned from.
TRAINING_ROWS = 20_000
#: Only terms whose share in toxic and other documents differs by so many standard errors get a weight.
SIGNIFICANT = 4.5


def _terms(words: W.Words) -> np.ndarray:
    """row * BUCKETS + bucket of the distinct terms of each text."""
    rows = words.rows
    parts = [rows * BUCKETS + (words.hashes() % np.uint64(BUCKETS)).astype(np.int64)]
    for size in BEGINNINGS:
        longer, hashes = words.beginnings(size)
        parts.append(rows[longer] * BUCKETS + (W.mix(hashes, size) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(parts)


@dataclass
class FactorizationMachine:
    """Weights by bucket: ``place`` maps a bucket to its row of ``linear`` and ``factors``, or to -1."""

    place: np.ndarray
    linear: np.ndarray
    factors: np.ndarray
    bias: float

    def margins(self, n: int, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The log-odds of ``n`` texts, given (row, term) of their weighted terms."""
        vectors = self.factors[terms]
        sums = np.stack([np.bincount(rows, v, n) for v in vectors.T], axis=1) if len(self.linear) else np.zeros((n, 1))
        squares = np.bincount(rows, (vectors**2).sum(axis=1), n)
        return self.bias + np.bincount(rows, self.linear[terms], n) + 0.5 * ((sums**2).sum(axis=1) - squares)

    def weighted(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(number of texts, row, term) of the distinct weighted terms, slice by slice."""
        for words in W.split(texts, W.ALPHANUMERIC):
            terms = _terms(words)
            terms = np.unique(terms[self.place[terms % BUCKETS] >= 0])
            yield len(words.counts), terms // BUCKETS, self.place[terms % BUCKETS]

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = [self.margins(*part) for part in self.weighted(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *margins]), -30, 30)))

    def fit(self, rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> None:
        """Minimise the log loss by Adam over all rows at once."""
        n = len(labels)
        values = [np.array([self.bias]), self.linear, self.factors]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            self.bias, self.linear, self.factors = float(values[0][0]), values[1], values[2]
            error = (1 / (1 + np.exp(-np.clip(self.margins(n, rows, terms), -30, 30))) - labels) / n
            vectors, own = self.factors[terms], error[rows]
            sums = np.stack([np.bincount(rows, v, n) for v in vectors.T], axis=1)
            pull = own[:, None] * (sums[rows] - vectors)
            slopes = [
                np.array([error.sum()]),
                np.bincount(terms, own, len(self.linear)) + penalty * self.linear / 10,
                np.stack([np.bincount(terms, p, len(self.linear)) for p in pull.T], axis=1) + penalty * self.factors,
            ]
            for k, slope in enumerate(slopes):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                values[k] = values[k] - 0.05 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
        self.bias, self.linear, self.factors = float(values[0][0]), values[1], values[2]


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", usable: Column | None = None) -> FactorizationMachine:
    """Learn from labelled documents.

    At most ``TRAINING_ROWS`` of the ``labels`` that ``usable`` allows are
    taken, those whose ids hash lowest.  Equal texts count once.  Without
    labels of both kinds, every text gets the share of toxic labels (0.5
    without any) as its score.
    """
    chosen = labels.where(F.lit(True) if usable is None else usable).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    chosen = chosen.where("id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    sample = staged(texts.join(F.broadcast(chosen), "id").dropDuplicates(["text"]).select("label", "text"), "labelled")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total, toxic = np.zeros(2 * BUCKETS + 2, np.int64), batch.column(0).to_numpy()
        for words in W.split(batch.column(1), W.ALPHANUMERIC):
            terms = np.unique(_terms(words))
            kinds = toxic[words.first : words.first + len(words.counts)]
            total[:-2] += np.bincount(kinds[terms // BUCKETS] * BUCKETS + terms % BUCKETS, minlength=2 * BUCKETS)
            total[-2:] += np.bincount(kinds, minlength=2)
        return total

    counts = summed(sample, count, 2 * BUCKETS + 2)
    n, has = counts[-2:].astype(float), counts[:-2].reshape(2, BUCKETS)
    bias = float(np.log((n[1] + 0.5) / (n[0] + 0.5)))
    place = np.full(BUCKETS, -1, np.int32)
    if n.min() > 0:
        share = (has.sum(axis=0) + 0.5) / (n.sum() + 1)
        apart = (has[1] / n[1] - has[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
        terms = np.flatnonzero(np.abs(apart) >= SIGNIFICANT)
        place[terms] = np.arange(len(terms))
    size = int(place.max()) + 1
    model = FactorizationMachine(place, np.zeros(size), np.random.default_rng(7).normal(0, 0.05, (size, FACTORS)), bias)
    if size:
        shared = docs.sparkSession.sparkContext.broadcast(place)

        def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                empty = FactorizationMachine(shared.value, np.zeros(0), np.zeros((0, FACTORS)), 0.0)
                lists = [t.tolist() for n_texts, rows, t in empty.weighted(batch.column(1)) for t in np.split(t, np.searchsorted(rows, np.arange(1, n_texts)))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int32()))], ["label", "terms"])

        found = sample.mapInArrow(used, "label int, terms array<int>").toArrow()
        lengths = found["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        model.fit(np.repeat(np.arange(len(lengths)), lengths), np.concatenate([c.flatten().to_numpy() for c in found["terms"].chunks]), found["label"].to_numpy().astype(float))
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for each whole text; null and empty texts get that of a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast((model.place, model.linear, model.factors, model.bias))

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(FactorizationMachine(*shared.value).scores(batch.column(0)), pa.float64())]

    return with_columns(docs, [text_column], f"`{score_column}` double", score)
