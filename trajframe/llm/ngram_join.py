"""Similarity join of documents by the Jaccard similarity of their word n-grams.

Two documents whose sets are similar enough must share a token among the first
few of each set, under any order of the tokens.  The join puts documents into
buckets by those prefix tokens under one order, and keeps a pair only if its
prefixes also meet under further orders and if a bitmap of the sets allows the
similarity.  What is left is verified on the whole sets.

All orders put rare tokens first, by counts over every document, so a passage
that many documents share hardly ever makes a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm import words as W
from trajframe.llm.components import components
from trajframe.llm.storage import discard, staged, summed, whole_groups

#: Cells of the token counts: 2 MB in all, whatever the size of the corpus.
CELLS = 1 << 19
#: Cells of the filter that tells which texts are compared in full: 2 MB.
FILTER_CELLS = 1 << 21
#: Bits for the parity of a set's tokens, and for its prefix under each further order.
SET_BITS, PREFIX_BITS, FURTHER_ORDERS = 1024, 512, 2
#: Bits for the same parity where whole sets are at hand, so that it also tells large sets apart.
FAMILY_BITS = 4096
#: Members of a bucket, or of a family, that one task compares; larger ones are dealt out in blocks.
BUCKET_BLOCK, FAMILY_BLOCK = 4096, 4096
#: Texts whose sets are in memory at a time, apart from larger families, and tokens indexed at a time.
PORTION_ROWS, PORTION_TOKENS = 500, 1 << 19
#: Candidate pairs that are compared at a time.
PORTION_PAIRS = 1 << 21
LEVEL_BITS = 6


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(CELLS - 1)).astype(np.int64)


def token_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common tokens are, by cell: 0 for loads that chance explains, then one more for each doubling of the excess."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.bincount(_cells(W.shingles(words, size)[1]), minlength=CELLS) for words in W.split(batch.column(0), W.SPACED))

    total = summed(texts, count, CELLS)
    usual = max(1.0, float(np.median(total)))
    levels = np.ceil(np.log2(np.maximum((total - usual) / (4 * np.sqrt(usual) + 4), 1.0)))
    return np.minimum(levels, (1 << LEVEL_BITS) - 1).astype(np.uint64)


def _ordered(rows: np.ndarray, tokens: np.ndarray, levels: np.ndarray, order: int) -> np.ndarray:
    """Tokens of each row in one of the orders: a name for each that sorts by level, then at random."""
    bits = np.uint64(W.TOKEN_BITS - LEVEL_BITS)
    names = levels[_cells(tokens)] << bits | W.mix(tokens, order + 1) >> np.uint64(64 - int(bits))
    keys = rows.astype(np.uint64) << np.uint64(W.TOKEN_BITS) | names
    keys.sort()
    return keys & W.TOKEN_MASK


def _bits(rows: np.ndarray, bits: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    """Parity of each of ``width`` bits, by row."""
    counts = np.bincount(rows * width + bits.astype(np.int64), minlength=n_rows * width)
    return counts.reshape(n_rows, width)


def _marks(rows: np.ndarray, tokens: np.ndarray, levels: np.ndarray, n: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """The bitmaps of each row's set and of its prefixes under the further orders."""
    parts = [_bits(rows, W.mix(tokens, 99) % np.uint64(SET_BITS), len(n), SET_BITS) & 1]
    place = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
    early = place < prefix[rows]
    for order in range(1, FURTHER_ORDERS + 1):
        names = _ordered(rows, tokens, levels, order)[early]
        parts.append(_bits(rows[early], W.mix(names) % np.uint64(PREFIX_BITS), len(n), PREFIX_BITS) > 0)
    return np.packbits(np.concatenate([p.astype(bool) for p in parts], axis=1), axis=1)


def document_sets(texts: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """(id, text_id, n, set_id, prefix, marks) of each row of ``texts`` (id, text_id, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.split(batch.column(2), W.SPACED):
                rows, tokens = W.shingles(words, size)
                n = np.bincount(rows, minlength=len(words.counts))
                prefix = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
                bounds = np.concatenate([[0], np.cumsum(n)])
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(tokens, 55), dtype=np.uint64)])
                names = _ordered(rows, tokens, shared.value, 0)
                early = np.arange(len(rows)) - np.repeat(bounds[:-1], n) < prefix[rows]
                marks = _marks(rows, tokens, shared.value, n, prefix)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first, len(n)),
                        batch.column(1).slice(words.first, len(n)),
                        pa.array(n, pa.int32()),
                        pa.array(W.mix(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64)).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32()), pa.array(names[early].view(np.int64))),
                        pa.array([m.tobytes() for m in marks], pa.binary()),
                    ],
                    ["id", "text_id", "n", "set_id", "prefix", "marks"],
                )

    return texts.mapInArrow(build, "id long, text_id long, n int, set_id long, prefix array<long>, marks binary")


def _near(groups: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group whose sizes allow the similarity; rows are sorted by group and size."""
    first = np.arange(len(groups))
    for step in range(1, len(groups)):
        first = first[first + step < len(groups)]
        second = first + step
        first = first[(groups[first] == groups[second]) & (100 * sizes[first] >= percent * sizes[second])]
        if not len(first):
            return
        yield first, first + step


def _maybe(marks: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the filters let pairs pass: never false for a pair that is similar enough."""
    width = SET_BITS // 64
    apart = np.bitwise_count(marks[a, :width] ^ marks[b, :width]).sum(axis=1, dtype=np.int64)
    passed = apart * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)
    a, b = a[passed], b[passed]
    meets = np.ones(len(a), bool)
    for order in range(FURTHER_ORDERS):
        own = slice(width + order * PREFIX_BITS // 64, width + (order + 1) * PREFIX_BITS // 64)
        meets &= (marks[a, own] & marks[b, own]).any(axis=1)
    passed[passed] = meets
    return passed


class _Forest:
    """Joins rows into trees, so that a group of any density gives fewer links than rows."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            differ = ra != rb
            a, b, ra, rb = a[differ], b[differ], ra[differ], rb[differ]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def links(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.flatnonzero(self.root != np.arange(len(self.root)))
        return ids[own], ids[self.root[own]]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _blocks(df: DataFrame, members: str, size: int) -> DataFrame:
    """Deal groups of over ``size`` members out to cells, so that each two blocks of a group meet in one."""
    count = F.ceil(F.col(members) / size).cast("int")
    df = df.withColumn("own", F.pmod(F.xxhash64("id", F.lit(1)), count).cast("int"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    return df.withColumn("cell", F.least("own", "other").cast("long") * (1 << 20) + F.greatest("own", "other"))


def _crossing(table: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a pair belongs to this cell: pairs inside a block only meet in the block's own."""
    own, cell = table["own"].to_numpy(), table["cell"].to_numpy()
    return (own[a] != own[b]) | (cell[a] >> 20 == cell[a] & (1 << 20) - 1)


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that join all sets which may be similar; ``sets`` has id, n, prefix and marks.

    Near copies share most of their prefix, so many buckets hold the same
    sets; of those, one is compared.
    """
    postings = sets.select("id", "n", F.explode(F.array_distinct("prefix")).alias("token"))
    common = postings.groupBy("token").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = postings.join(common, "token")
    held = rows.groupBy("token").agg(F.bit_xor("id").alias("held"), F.bit_xor(F.xxhash64("id")).alias("also_held"))
    chosen = held.groupBy("held", "also_held").agg(F.min("token").alias("token")).select("token")
    rows = _blocks(rows.join(chosen, "token", "left_semi"), "members", BUCKET_BLOCK).drop("members", "other")
    rows = rows.join(sets.select("id", "marks"), "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["token", "cell"]):
            token, cell, sizes = table["token"].to_numpy(), table["cell"].to_numpy(), table["n"].to_numpy().astype(np.int64)
            groups = np.concatenate([[0], np.cumsum((token[1:] != token[:-1]) | (cell[1:] != cell[:-1]))])
            marks, forest = _matrix(table["marks"]), _Forest(len(token))
            for a, b in _near(groups, sizes, percent):
                own = _crossing(table, a, b)
                a, b = a[own], b[own]
                passed = _maybe(marks, sizes, a, b, percent)
                forest.join(a[passed], b[passed])
            a, b = forest.links(table["id"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    rows = rows.repartition("token", "cell").sortWithinPartitions("token", "cell", "n")
    return rows.mapInArrow(link, "a long, b long").distinct()


def verified_links(families: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the whole sets within each family; ``families`` has id, family, members, copies, n and text.

    Returns (a, b, partners): for each id with a similar set, a link towards
    its component and the number of documents with a similar set.
    """
    rows = _blocks(families, "members", FAMILY_BLOCK).drop("members", "other")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (part for whole in whole_groups(batches, ["family", "cell"]) for part in _portions(whole)):
            family, cell, copies = table["family"].to_numpy(), table["cell"].to_numpy(), table["copies"].to_numpy()
            groups = np.concatenate([[0], np.cumsum((family[1:] != family[:-1]) | (cell[1:] != cell[:-1]))])
            sets: list[np.ndarray] = []
            marks = []
            for chunk in table["text"].chunks:
                for words in W.split(chunk, W.SPACED):
                    rows, tokens = W.shingles(words, size)
                    cuts = np.searchsorted(rows, np.arange(len(words.counts) + 1))
                    sets += [tokens[i:j].copy() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
                    parity = _bits(rows, W.mix(tokens, 99) % np.uint64(FAMILY_BITS), len(words.counts), FAMILY_BITS) & 1
                    marks.append(np.packbits(parity.astype(bool), axis=1))
            marks = np.ascontiguousarray(np.concatenate(marks)).view(np.uint64)
            sizes = np.array([len(s) for s in sets], np.int64)
            partners, forest = np.zeros(len(sets), np.int64), _Forest(len(sets))
            pairs = [np.zeros((2, 0), np.int64)]

            def settle() -> None:
                a, b = np.concatenate(pairs, axis=1)
                pairs[:] = pairs[:1]
                shared = _shared_tokens(sets, groups, a, b)
                alike = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
                a, b = a[alike], b[alike]
                np.add.at(partners, a, copies[b])
                np.add.at(partners, b, copies[a])
                forest.join(a, b)

            for a, b in _near(groups, sizes, percent):
                apart = np.bitwise_count(marks[a] ^ marks[b]).sum(axis=1, dtype=np.int64)
                own = _crossing(table, a, b) & (apart * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent))
                pairs.append(np.stack([a[own], b[own]]))
                if sum(p.shape[1] for p in pairs) > PORTION_PAIRS:
                    settle()
            settle()
            ids, has = table["id"].to_numpy(), partners > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(ids[forest.root[has]]), pa.array(partners[has])], ["a", "b", "partners"])

    rows = rows.repartition("family", "cell").sortWithinPartitions("family", "cell", "n")
    return rows.mapInArrow(verify, "a long, b long, partners long")


def _portions(table: pa.Table) -> Iterator[pa.Table]:
    """Cut a table between families, about every PORTION_ROWS rows."""
    family, cell = table["family"].to_numpy(), table["cell"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (family[1:] != family[:-1]) | (cell[1:] != cell[:-1])]))
    cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, starts[-1] + 1, PORTION_ROWS))])
    for first, last in zip(cuts, [*cuts[1:], len(family)], strict=True):
        yield table.slice(first, last - first)


def _shared_tokens(sets: list[np.ndarray], groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many tokens each pair of sets shares; both are of one group, and groups are runs of ``sets``."""
    order = np.argsort(groups[a], kind="stable")
    out = np.zeros(len(a), np.int64)
    for pairs in np.split(order, np.flatnonzero(np.diff(groups[a[order]])) + 1):
        if len(pairs) > 32:
            first, last = np.searchsorted(groups, groups[a[pairs[0]]] + np.arange(2))
            out[pairs] = _shared_in_group(sets[first:last], a[pairs] - first, b[pairs] - first)
        else:
            for k in pairs:
                both = np.concatenate([sets[a[k]], sets[b[k]]])
                both.sort()
                out[k] = (both[1:] == both[:-1]).sum()
    return out


def _shared_in_group(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, columns: int = 1 << 14) -> np.ndarray:
    """The same for many pairs of a group, by a bit for each token that several sets have."""
    out = np.zeros(len(a), np.int64)
    steps = 1 + sum(len(s) for s in sets) // PORTION_TOKENS
    limits = np.linspace(0, int(W.TOKEN_MASK) + 1, steps + 1).astype(np.uint64)
    for low, high in zip(limits[:-1], limits[1:], strict=True):
        parts = [s[np.searchsorted(s, low) : np.searchsorted(s, high)] for s in sets]
        rows = np.repeat(np.arange(len(sets)), [len(p) for p in parts])
        _, token, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        common = times[token] > 1
        rows, token = rows[common], (np.cumsum(times > 1) - 1)[token[common]]
        for start in range(0, int(token.max(initial=-1)) + 1, columns):
            own = (token >= start) & (token < start + columns)
            flags = np.zeros((len(sets), columns), bool)
            flags[rows[own], token[own] - start] = True
            bits = np.packbits(flags, axis=1).view(np.uint64)
            for k in range(0, len(a), 4096):
                out[k : k + 4096] += np.bitwise_count(bits[a[k : k + 4096]] & bits[b[k : k + 4096]]).sum(axis=1, dtype=np.int64)
    return out


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most rows of ``texts`` whose text_id isn't wanted, before their texts are shuffled."""

    def cells(batch: pa.RecordBatch, column: int) -> np.ndarray:
        return W.mix(batch.column(column).to_numpy().view(np.uint64)).astype(np.int64) & (FILTER_CELLS - 1)

    found = summed(wanted, lambda batch: np.bincount(cells(batch, 0), minlength=FILTER_CELLS), FILTER_CELLS) > 0
    shared = texts.sparkSession.sparkContext.broadcast(found)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value[cells(batch, 1)]))

    return texts.mapInArrow(keep, texts.schema)


def ngram_jaccard_join(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds the distinct ``size``-word shingles of its whole
    text, with A-Z lower-cased and words split at ASCII white space.  A text
    of fewer words has its whole sequence as its only shingle.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the least id that links reach, its own included), ``n_links`` (how
    many other documents it is similar to) and ``text_hash`` (``xxhash64`` of
    the text, which tells rows apart that repeat an id).  Copies count as links, but are
    compared once, whatever their number.

    Documents without text or words have no shingles and no links.  Each row
    counts as a document, also where rows repeat an id; a row without an id
    belongs to the component of its text.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("text_id"), "text")
    whole = staged(document_sets(texts, size, percent, token_levels(texts.select("text"), size)), "sets", PORTION_ROWS)
    sets = staged(whole.select("id", "text_id", "n", "set_id"), "set-names")
    linked = sets.where("n > 0")
    first = F.min(F.struct(F.isnull("id"), "id", "text_id"))
    classes = staged(linked.groupBy("set_id").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"), F.min("n").alias("n")), "classes")
    distinct = whole.where("n > 0").select(F.col("set_id").alias("id"), "n", "prefix", "marks").dropDuplicates(["id"])
    alike = components(candidate_links(distinct, percent))
    discard(whole)
    families = alike.select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    stored = staged(families.join(classes, "set_id").select("set_id", "family", "copies", "n", F.col("first.id").alias("of"), "first.text_id"), "families")
    discard(alike)
    chosen = stored
    texts = _likely(texts, chosen.select("text_id"))
    members = chosen.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    chosen = chosen.join(members, "family").withColumn("row", F.xxhash64("of", "text_id")).drop("of", "text_id")
    # One key for the join and for repeated rows, so that texts are moved once for both.
    chosen = chosen.join(texts.select(F.xxhash64("id", "text_id").alias("row"), "text"), "row").dropDuplicates(["row"])
    chosen = chosen.select(F.col("set_id").alias("id"), "family", "members", "copies", "n", "text")
    near = staged(verified_links(chosen, size, percent), "verified", PORTION_ROWS)
    discard(stored)
    joined = components(near.select("a", "b")).select(F.col("node").alias("set_id"), "component")
    partners = near.groupBy(F.col("a").alias("set_id")).agg(F.sum("partners").alias("partners"))
    classes = classes.join(joined, "set_id", "left").join(partners, "set_id", "left")
    classes = classes.select("set_id", F.coalesce("component", "set_id").alias("component"), (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), F.col("first.id").alias("least"))
    named = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(named, "component").select("set_id", "component_id", "n_links")
    return sets.join(classes, "set_id", "left").select(
        F.col("id").alias(id_column),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
        F.col("text_id").alias("text_hash"),
    )
