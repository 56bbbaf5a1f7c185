"""Nearest neighbours by inner product through learned partitions.

A neighbour graph over a bounded sample of the vectors is cut into parts of equal
size with few neighbours apart.  A small classifier learns which part a vector's
neighbours are in.  Every vector is stored in its most probable part; a query
goes to its most probable parts, and on to further ones while those hold too few
vectors; all vectors there are then ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajframe.llm.storage import staged, summed, whole_groups

#: Vectors that the partitions are learned from, at most.
SAMPLE = 12_000
#: Vectors in a part, about, and parts at most.
PART_ROWS, MOST_PARTS = 1_500, 256
#: Neighbours of each vector in the graph.
DEGREE = 10
#: Share of true neighbours that queries of the sample must find, which sets how many parts are searched.
WANTED_RECALL = 0.97
#: Stored vectors and queries of a part that are compared at a time, about.
BLOCK_ROWS, BLOCK_QUERIES = 4_096, 16_384


def _nearest(vectors: np.ndarray, of: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` nearest of ``vectors``, nearest first, for the vectors with the indexes ``of``."""
    out = np.empty((len(of), k), np.int64)
    for at in range(0, len(of), 512):
        own = of[at : at + 512]
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        out[at : at + 512] = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1)
    return out


def balanced_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut the neighbour graph into parts of equal size (within a tenth).

    Parts start as cells around random vectors.  Then, round by round, each
    vertex asks for the part that most of its neighbours are in, and the
    parts take those who gain most, as long as they have room.
    """
    n, random = len(neighbours), np.random.default_rng(5)
    room = int(np.ceil(1.1 * n / parts))
    sources, targets = np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()
    sources, targets = np.concatenate([sources, targets]), np.concatenate([targets, sources])
    wish = vectors @ vectors[random.choice(n, parts, replace=False)].T
    part = np.full(n, -1)
    for step in range(rounds):
        if step:
            wish = np.bincount(sources * parts + part[targets], minlength=n * parts).reshape(n, parts) + 0.5 * (np.arange(parts) == part[:, None])
        part, left, free = np.full(n, -1), np.arange(n), np.full(parts, room)
        wish = wish + random.random(wish.shape) * 1e-3
        while len(left):
            open_ = np.where(free > 0, wish[left], -np.inf)
            choice, gain = open_.argmax(axis=1), open_.max(axis=1)
            order = np.lexsort((-gain, choice))
            counts = np.bincount(choice, minlength=parts)
            rank = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
            taken = order[rank < free[choice[order]]]
            part[left[taken]] = choice[taken]
            free -= np.bincount(choice[taken], minlength=parts)
            left = np.delete(left, taken)
    return part


@dataclass
class Router:
    """A classifier with one hidden layer that gives each part's log-probability."""

    layers: list[np.ndarray]
    probes: int = 1

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.layers[0] + self.layers[1], 0)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return self._hidden(vectors) @ self.layers[2] + vectors @ self.layers[4] + self.layers[3]

    def parts(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :n]

    def searched(self, vectors: np.ndarray, held: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(vector, part) of the parts to search: ``probes`` or more, until they hold ``least`` vectors, given how many each holds."""
        order = self.parts(vectors, len(held))
        needed = 1 + (np.cumsum(held[order], axis=1) < least).sum(axis=1)
        rows, places = np.nonzero(np.arange(len(held)) < np.maximum(needed, self.probes)[:, None])
        return rows, order[rows, places]

    @classmethod
    def fit(cls, x: np.ndarray, wanted: np.ndarray, hidden: int = 128, epochs: int = 25) -> Router:
        """Learn the shares ``wanted`` of each part for the vectors ``x``, by Adam on the cross entropy."""
        random, parts = np.random.default_rng(3), wanted.shape[1]
        router = cls([random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros((hidden, parts)), np.zeros(parts), np.zeros((x.shape[1], parts))])
        means, squares, step = [np.zeros_like(v) for v in router.layers], [np.zeros_like(v) for v in router.layers], 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
                step += 1
                h, s = router._hidden(x[rows]), router.scores(x[rows])
                p = np.exp(s - s.max(axis=1, keepdims=True))
                error = (p / p.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
                back = (error @ router.layers[2].T) * (h > 0)
                for k, slope in enumerate((x[rows].T @ back, back.sum(axis=0), h.T @ error, error.sum(axis=0), x[rows].T @ error)):
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                    router.layers[k] -= 0.003 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
        return router


def train_router(vectors: np.ndarray, parts: int, k: int = 20) -> Router:
    """Learn partitions from a sample, and how many a query must search to find its ``k`` nearest."""
    width = vectors.shape[1] if vectors.ndim == 2 else 1
    everywhere = Router([np.zeros((width, 1)), np.zeros(1), np.zeros((1, parts)), np.zeros(parts), np.zeros((width, parts))], parts)
    if parts < 2 or len(vectors) < 4 * max(k, DEGREE):
        return everywhere
    near = _nearest(vectors, np.arange(len(vectors)), DEGREE)
    part = balanced_parts(near, vectors, parts)
    around = np.concatenate([part[:, None], part[near]], axis=1)
    wanted = np.bincount((np.arange(len(part))[:, None] * parts + around).ravel(), minlength=len(part) * parts).reshape(-1, parts) / around.shape[1]
    held = np.arange(len(vectors)) % 10 == 0
    router = Router.fit(vectors[~held], wanted[~held])
    stored, queries = router.parts(vectors, 1)[:, 0], np.flatnonzero(held)
    order = np.argsort(router.parts(vectors[queries], parts), axis=1)
    places = np.take_along_axis(order, stored[_nearest(vectors, queries, k)], 1)
    recall = np.cumsum(np.bincount(places.ravel(), minlength=parts)) / places.size
    router.probes = int(np.searchsorted(recall, WANTED_RECALL)) + 1
    return router


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(c), -1) for c in chunks if len(c)])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query by inner product, in double precision.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``;
    ties go to smaller ids.  The search is approximate: on held-out vectors
    of the sample it is set to find ``WANTED_RECALL`` of the neighbours.  Each
    vector is indexed, and equal ones are compared with a query once.

    Vectors that are null, empty, zero or not finite, or have null
    components or another length than most, take no part, nor do rows without an id.
    Rows that repeat an id and a vector count once.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(_usable(F.col("vector")), F.lit(False)))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (width[0] if width else 0)).withColumn("same", F.xxhash64("vector"))
    # A query needs no more than the k + 1 smallest ids of equal vectors: its own may be one of them.
    first = F.row_number().over(Window.partitionBy("same", "spread").orderBy("id"))
    ids = rows.select("same", "id").distinct().withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(64)))
    ids = ids.withColumn("at", first).where(F.col("at") <= k + 1).groupBy("same").agg(F.slice(F.array_sort(F.collect_list("id")), 1, k + 1).alias("ids"))
    distinct = staged(ids.join(rows.select("same", "vector").dropDuplicates(["same"]), "same"), "vectors")
    n = distinct.count()
    parts = max(1, min(MOST_PARTS, round(n / PART_ROWS)))
    sample = distinct.orderBy(F.xxhash64("same")).limit(SAMPLE).select("vector").toArrow()
    router = train_router(_matrix(sample["vector"]) if n else np.zeros((0, 1)), parts, k)
    shared = vectors.sparkSession.sparkContext.broadcast((router.layers, router.probes))
    queries = staged(rows.where("asks").select(F.array("id").alias("ids"), "vector").dropDuplicates(["ids"]), "queries")
    return _search(distinct.select("ids", "vector"), queries, shared, parts, k, id_column)


def _search(stored: DataFrame, queries: DataFrame, shared, parts: int, k: int, id_column: str) -> DataFrame:
    """Send stored vectors and queries to their parts, rank there, and merge the ranks.

    Parts can be of any size, as near copies all go to the same one.  Each is
    cut into blocks by its own numbers of vectors and queries, and each
    block of vectors meets each block of queries.
    """

    def places(vectors: pa.Array, held: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        router, matrix = Router(*shared.value), _matrix(vectors)
        return (np.arange(len(matrix)), router.parts(matrix, 1)[:, 0]) if held is None else router.searched(matrix, held, k + 1)

    def sizes(rows: DataFrame, held: np.ndarray | None = None) -> np.ndarray:
        def count(batch: pa.RecordBatch) -> np.ndarray:
            return np.bincount(places(batch.column(0), held)[1], minlength=parts) if batch.num_rows else np.zeros(parts, np.int64)

        return summed(rows.select("vector"), count, parts)

    def route(held: np.ndarray | None = None):
        def to_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own, part = places(batch.column(1), held)
                    yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *(c.take(pa.array(own)) for c in batch.columns)], ["part", *batch.schema.names])

        return to_parts

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, cell):
            keys = np.stack([table[c].to_numpy() for c in cell])
            bounds = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, table.num_rows]
            for start, end in zip(bounds[:-1], bounds[1:]):
                group = table.slice(start, end - start)
                asks = group["asks"].to_numpy()
                n = int((~asks).sum())
                if not n or n == len(asks):
                    continue
                matrix, ids = _matrix(group["vector"]), group["ids"].slice(0, n).to_pylist()
                for at in range(n, len(asks), 256):
                    asked = group["ids"].slice(at, 256).to_pylist()
                    scores = np.einsum("ij,kj->ik", matrix[at : at + 256], matrix[:n])
                    keep = min(n, k + 1)
                    limit = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1]
                    near = []
                    for (query,), own, least in zip(asked, scores, limit, strict=True):
                        found = sorted((-own[i], other) for i in np.flatnonzero(own >= least) for other in ids[i] if other != query)[:k]
                        near.append((query, [other for _, other in found], [-score for score, _ in found]))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*near), lists, strict=True)], ["query_id", "ids", "scores"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["query_id"]):
            table = table.combine_chunks().to_batches()[0]
            ids, scores = table.column("ids").flatten().to_numpy(), table.column("scores").flatten().to_numpy()
            query = np.repeat(table.column("query_id").to_numpy(), table.column("ids").value_lengths().to_numpy())
            order = np.lexsort((ids, -scores, query))
            ids, scores, query = ids[order], scores[order], query[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = place < k
            columns = (query[best], place[best].astype(np.int32) + 1, ids[best], scores[best])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", id_column, "score"])

    lists = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
    routed = T.StructType.fromDDL("part int, ids array<bigint>, vector array<double>")
    cell = ["part", "block", "query_block"]
    held = sizes(stored)
    blocks, query_blocks = (
        F.get(F.array(*[F.lit(max(1, -(-int(n) // most))) for n in counts]), F.col("part"))
        for counts, most in ((held, BLOCK_ROWS), (sizes(queries, held), BLOCK_QUERIES))
    )
    own, other = F.xxhash64("ids"), lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    stored = stored.mapInArrow(route(), routed).withColumns({"block": F.pmod(own, blocks).cast("int"), "query_block": other(query_blocks), "asks": F.lit(False)})
    queries = queries.mapInArrow(route(held), routed).withColumns({"block": other(blocks), "query_block": F.pmod(own, query_blocks).cast("int"), "asks": F.lit(True)})
    both = stored.unionByName(queries).repartition(*cell).sortWithinPartitions(*cell, "asks")
    found = both.mapInArrow(rank, "query_id long, ids array<long>, scores array<double>")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge, f"query_id long, rank int, `{id_column}` long, score double")
