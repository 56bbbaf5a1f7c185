"""Document quality from the text's shape and from the site it comes from.

A classifier judges each document.  Its verdicts, averaged over a site and over
each of the site's sections, say how good that place usually is.  Places with
few documents are shrunk towards their site, and sites towards all documents,
as far as sites differ at all (hierarchical empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajframe.llm import words as W
from trajframe.llm.storage import staged, with_columns

#: At most so many labelled documents are learned from.
TRAINING_ROWS = 40_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[33:48] = _SYMBOL[58:65] = _SYMBOL[91:97] = _SYMBOL[123:127] = True
_SENTENCE = np.isin(np.arange(256), [33, 44, 46, 63])
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) < 58)


def _share(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The share of true flags between each two bounds."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def shapes(texts: pa.Array) -> np.ndarray:
    """What the classifier looks at, one row per text."""
    out = []
    for words in W.split(texts, W.SPACED):
        hashes, rows, counts = words.hashes(), words.rows, words.counts
        first, last, length = words.data[words.starts], words.data[words.ends - 1], words.ends - words.starts
        pairs = np.unique(np.stack([rows.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64) if len(rows) else rows
        repeated = np.zeros(len(hashes), bool)
        repeated[1:] = hashes[1:] == hashes[:-1]
        columns = [
            np.log1p(counts),
            np.bincount(pairs, minlength=len(counts)) / np.maximum(counts, 1),
            _share(repeated, words.bounds),
            _share(length, words.bounds) / 10,
            _share(_SYMBOL[first], words.bounds),
            _share(_SYMBOL[last] & ~_SENTENCE[last], words.bounds),
            _share(_SENTENCE[last], words.bounds),
            _share(_DIGIT[first], words.bounds),
            _share(length == 1, words.bounds),
        ]
        out.append(np.stack(columns, axis=1))
    table = np.concatenate(out) if out else np.zeros((0, 9))
    return np.concatenate([table, np.sqrt(table), np.ones((len(table), 1))], axis=1)


@dataclass
class ShapeClassifier:
    """Logistic regression on the shape of texts."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(shapes(texts) @ self.weights, -12, 12)))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", usable: Column | None = None) -> ShapeClassifier:
    """Learn from at most ``TRAINING_ROWS`` of the labels that ``usable`` allows, those whose ids hash lowest."""
    chosen = labels.where(F.lit(True) if usable is None else usable).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    chosen = chosen.where("id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text")

    def measure(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(list(shapes(batch.column(0))), pa.list_(pa.float64()))]

    found = with_columns(sample, ["text"], "shape array<double>", measure).select("label", "shape").toArrow()
    width = shapes(pa.array([""])).shape[1]
    x = np.array(found["shape"].to_pylist(), float).reshape(-1, width)
    y = found["label"].to_numpy().astype(float)
    weights, penalty = np.zeros(width), np.diag([1e-2] * (width - 1) + [1e-6])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope, bend = x.T @ (p - y) + penalty @ weights, (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights = weights - np.linalg.solve(bend + 1e-6 * np.eye(width), slope)
    return ShapeClassifier(weights)


def _odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(within: float, between: float, size: float) -> float:
    """How many documents the prior counts for: few if places differ more than chance makes them."""
    return min(max(within * size / between, 1.0), 1e6) if between > 0 and size > 0 else 1e6


def _priors(places: DataFrame, sites: DataFrame, overall: float) -> tuple[float, float]:
    """How many documents a site's and a section's prior count for.

    The spread of the scores is split into that inside sections, that of sections
    around their own site, and that of sites around all documents.
    """
    rate, site_rate = F.col("good") / F.col("n"), F.col("site_good") / F.col("site_n")
    n, sections, inside, around_site, squares = places.agg(
        F.sum("n"), F.count(F.lit(1)), F.sum(F.col("squares") - F.col("good") * rate), F.sum(F.col("n") * F.pow(rate - site_rate, 2)), F.sum(F.pow("n", F.lit(2)))
    ).first()
    count, around_all, site_squares, shared = sites.agg(
        F.count(F.lit(1)), F.sum(F.col("site_n") * F.pow(site_rate - overall, 2)), F.sum(F.pow("site_n", F.lit(2))), F.sum(F.col("section_squares") / F.col("site_n"))
    ).first()
    within = inside / (n - sections) if n > sections else overall * (1 - overall)
    of_sections, of_sites = around_site - (sections - count) * within, around_all - (count - 1) * within
    if of_sections > 0 and n > shared:
        of_sites -= (shared - squares / n) * of_sections / (n - shared)
    return _strength(within, of_sites, n - site_squares / n), _strength(within, of_sections, n - shared)


def judge_quality(docs: DataFrame, model: ShapeClassifier, site_column: str, section_column: str, text_column: str = "text") -> DataFrame:
    """Add ``document_quality``, ``site_quality``, ``section_quality`` and ``quality``, each from 0 to 1.

    ``quality`` is the classifier's probability, moved by how much more or less
    often the other documents of the same section are good than documents at
    large.  A document says nothing about its own site and section.

    Null and empty texts are judged like any other by their shape.  Rows
    without a site, or without a section, form a site or section of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(ShapeClassifier(shared.value).scores(batch.column(0)), pa.float64())]

    slim = docs.select(F.col(site_column).alias("site"), F.col(section_column).alias("section"), F.col(text_column).alias("text"))
    scored = with_columns(slim, ["text"], "good double", score)
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum(F.col("good") * F.col("good")).alias("squares"))
    sections = staged(sections, "sections")
    sites = sections.groupBy(F.col("site").alias("of site")).agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"), F.sum(F.pow("n", F.lit(2))).alias("section_squares"))
    places = staged(sections.join(sites, F.col("site").eqNullSafe(F.col("of site"))), "places")
    n, good = sections.agg(F.sum("n"), F.sum("good")).first()
    overall = good / n if n else 0.5
    for_site, for_section = _priors(places, sites, overall) if n else (1.0, 1.0)

    judged = with_columns(docs.drop("site_quality", "section_quality"), [text_column], "document_quality double", score)
    places = places.select("of site", F.col("section").alias("of section"), *[F.col(c).alias(f"of {c}") for c in ("n", "good", "site_n", "site_good")])
    judged = judged.join(places, F.col(site_column).eqNullSafe(F.col("of site")) & F.col(section_column).eqNullSafe(F.col("of section")), "left")

    def others(good: str, n: str, strength: float, prior: Column) -> Column:
        rate = (F.col(good) - F.col("document_quality") + strength * prior) / (F.col(n) - 1 + strength)
        return F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0))

    judged = judged.withColumn("site_quality", others("of site_good", "of site_n", for_site, F.lit(overall)))
    judged = judged.withColumn("section_quality", others("of good", "of n", for_section, F.col("site_quality")))
    odds = _odds(F.col("document_quality")) + _odds(F.col("section_quality")) - _odds(F.lit(overall))
    return judged.drop(*places.columns).withColumn("quality", 1 / (1 + F.exp(-odds)))
