"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Fagin's threshold algorithm finds them without scoring every vector.  Each
dimension has a list of the vectors sorted by their value there.  For an anchor
the lists are read from the end that its own value's sign favours, every vector
met is scored in full, and what no list has shown yet can't score more than the
threshold, the anchor's product with the values next in line.  Reading stops once
the threshold is below what every search still needs.

Vectors are whole numbers, so scores are exact.  They are dealt out in blocks, and
every anchor searches every block; only the few best of a block go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.llm.storage import staged

#: Vectors of a block: as many as give every core work, within these bounds.
LEAST_BLOCK, MOST_BLOCK = 1 << 12, 1 << 16
#: How many vectors of each list are read first; then twice as many each time.
FIRST_DEPTH = 128

HITS = "anchor_id long, window int, vec_id long, score long"


class SortedLists:
    """A block of vectors with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.sort(self.vectors, axis=0).T.copy()
        self._taken = np.empty_like(self.vectors)  # reused, as fresh memory costs more than the products

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, same_label: bool, windows: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(window, row, score) of the first ``k`` rows of each window.

        ``windows`` are (lowest, highest) scores, times 100; only vectors with
        the anchor's label, or only those with others, count.
        """
        used = np.flatnonzero(anchor)
        pull, rising = anchor[used], anchor[used] < 0
        n, depth, step = len(self.ids), 0, FIRST_DEPTH
        met = np.zeros(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        right = (self.labels == label) == same_label
        right[self.ids == anchor_id] = False
        best: list[np.ndarray] = []
        while True:
            last = min(n, depth + step)
            now = np.zeros(n, bool)
            now[self.order[used[rising], depth:last]] = True
            now[self.order[used[~rising], n - last : n - depth]] = True
            if last == n:
                now[:] = True  # also where an anchor of zeros reads no list
            new = np.flatnonzero(now & ~met & right)
            met |= now
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, np.take(self.vectors, new, axis=0, out=self._taken[: len(new)], mode="clip") @ anchor])
            hundredfold = 100 * scores
            depth, step = last, 2 * step
            threshold = -np.inf
            if depth < n:
                threshold = float(pull @ np.where(rising, self.sorted[used, depth], self.sorted[used, n - 1 - depth]))
            best, finished = [], True
            for low, high in windows:
                inside = np.flatnonzero((hundredfold >= low) & (hundredfold <= high))
                if len(inside) > k:
                    kth = -np.partition(-scores[inside], k - 1)[k - 1]
                    inside = inside[scores[inside] >= kth]
                    inside = inside[np.lexsort((rows[inside], -scores[inside]))[:k]]
                best.append(inside)
                needed = 100 * scores[inside].min() if len(inside) == k else low
                finished &= 100 * threshold < needed
            if finished or met.all():
                break
        for window, inside in enumerate(best):
            for at in inside:
                yield window, rows[at], int(scores[at])


def _search_blocks(same_label: bool, k: int):
    """Search the vectors of a block for each of the anchors after them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, lists = None, [], None
        for batch in batches:
            blocks, is_anchor = batch.column("block").to_numpy(), batch.column("is_anchor").to_numpy()
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            out: list[tuple] = []
            for i, j in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if i == j:
                    continue
                part = batch.slice(i, j - i)
                if blocks[i] != block:
                    block, parts, lists = blocks[i], [], None
                ids, labels, vectors = _arrays(part)
                if not is_anchor[i]:
                    parts.append((ids, labels, vectors))
                    continue
                if lists is None and parts:
                    lists, parts = SortedLists(*[np.concatenate(c) for c in zip(*parts, strict=True)]), []
                if lists is None:
                    continue
                for anchor_id, label, vector, windows in zip(ids, labels, vectors, part.column("windows").to_pylist(), strict=True):
                    found = lists.search(anchor_id, label, vector, same_label, np.array(windows, float).reshape(-1, 2), k)
                    out += [(anchor_id, window, lists.ids[row], score) for window, row, score in found]
            columns = list(zip(*out, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor_id", "window", "vec_id", "score"])

    return search


def _arrays(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = part.column("vector")
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return part.column("id").to_numpy(), part.column("label").to_numpy(), flat.reshape(part.num_rows, -1)


def _hits(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of each anchor's windows over all blocks; equal hits count once."""
    stored = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("is_anchor"), "id", "label", "vector", F.lit(None).cast("array<double>").alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("is_anchor"), "id", "label", "vector", "windows")
    dealt = stored.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "is_anchor")
    found = dealt.mapInArrow(_search_blocks(same_label, k), HITS).distinct()
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring vectors of other labels.

    Components become ``floor(scale * x)``, and a score is the inner product
    with the anchor; of equal scores, the smaller id comes first.  Positives are
    the first ``positives`` other vectors of the anchor's label.  Negatives score
    between the two ``percent`` of their positive's score, so a positive with a
    negative score has none.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null id, label or vector, or with null or
    non-finite components, take no part; shorter vectors are filled up with zeros.
    Rows equal in id and vector count once.  Scores are exact up to 2**53.  An
    empty table gives no rows.
    """
    vector = F.col(f"`{vector_column}`")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(f"`{id_column}`").isNotNull() & F.col(f"`{label_column}`").isNotNull() & vector.isNotNull() & ~bad)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("float"))
    rows = rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("asked"))
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0).cast("float"), F.lit(max(width or 0, 1)) - F.size("vector"))))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n // MOST_BLOCK), min(cores, -(-n // LEAST_BLOCK)))

    anchors = rows.where("asked").drop("asked")
    everything = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    near = staged(_hits(rows, anchors.withColumn("windows", everything), blocks, True, positives), "positives")
    low, high = percent
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("ranked"))
    windows = windows.select("id", F.flatten(F.transform("ranked", lambda p: F.array(p["score"] * low, p["score"] * high))).cast("array<double>").alias("windows"))
    found = _hits(rows, anchors.join(windows, "id"), blocks, False, negatives)
    found = found.select("anchor_id", (F.col("window") + 1).alias("of"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", F.col("rank").alias("of"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(found, ["anchor_id", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
