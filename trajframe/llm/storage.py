"""Shared storage and Arrow plumbing for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajframe.session import shared_folder


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Tables that this process has stored, by the names of their folders.
_stored: dict[str, str] = {}


def staged(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before them.  With ``batch_rows``, Python steps get batches of at most
    so many rows, for steps that hold much for each row.
    """
    path = shared_folder(df.sparkSession, name)
    settings = df.sparkSession.conf
    usual = settings.get(BATCH_ROWS)
    settings.set(BATCH_ROWS, str(batch_rows or usual))
    try:
        df.write.parquet(path)
    finally:
        settings.set(BATCH_ROWS, usual)
    _stored[path.rsplit("/", 1)[1]] = path
    # Spark deletes the shuffle files of finished jobs once the JVM has collected what refers to them.
    df.sparkSession._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the tables from :func:`staged` that ``df`` reads; no later step may need them."""
    for folder in {file.rsplit("/", 2)[1] for file in df.inputFiles()} & _stored.keys():
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_stored.pop(folder))
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``keys`` is cut in two."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        starts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        cut = int(starts[-1]) if len(starts) else 0
        if last is not None and last != tuple(c[0] for c in columns):
            if not cut:
                yield pa.Table.from_batches(kept)
                kept = []
        if cut:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
        last = tuple(c[-1] for c in columns)
    if kept:
        yield pa.Table.from_batches(kept)


def numbered(df: DataFrame, name: str, groups: list[str], order: list[str], rows_per_block: int = 50_000) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each group.

    A group's rows are spread over blocks by a hash of ``order``, so that a
    group of any size is numbered by many tasks; rows are numbered inside
    their block and shifted by the sizes of the blocks before it.  Rows that
    are equal in ``order`` are numbered in any order.
    """
    blocks = max(1, -(-df.count() // rows_per_block))
    df = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = df.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    sizes = sizes.select(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_block").alias("_of_block"), "_before")
    within = F.row_number().over(Window.partitionBy(*groups, "_block").orderBy(*order)) - 1
    same: Column = F.col("_block") == F.col("_of_block")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    out = df.withColumn("_within", within).join(sizes, same)
    return out.withColumn(name, (F.col("_within") + F.col("_before")).cast("long")).drop(
        "_block", "_within", "_before", "_of_block", *[f"_of_{g}" for g in groups]
    )


def with_columns(df: DataFrame, inputs: list[str], schema: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add the columns of ``schema``, computed in Python from the columns ``inputs``.

    ``compute`` gets a batch of the inputs, in their order, and returns an
    array for each new column.  Columns of ``df`` that have a new column's
    name are replaced.
    """
    new = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]
    taken = df.select(*[F.col(f"`{f.name}`") for f in kept], *[F.col(f"`{c}`").alias(f"input {k}") for k, c in enumerate(inputs)])
    out = T.StructType([*kept, *new.fields])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = pa.RecordBatch.from_arrays(batch.columns[len(kept) :], inputs)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *compute(given)], out.names)

    return taken.mapInArrow(add, out)


def summed(df: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int, per_row: int = 1 << 13) -> np.ndarray:
    """The sum over all batches of ``df`` of the ``size`` integers that ``count`` returns.

    Each task sends its own sum in pieces of ``per_row`` numbers, which are
    added up by many tasks; ``size`` alone sets what reaches the driver.
    """
    schema = "part int, counts binary"

    def pack(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch)
        if total.any():
            narrow = total.astype(np.int32) if total.max() < 1 << 31 else total
            yield pack(dict(enumerate(np.split(narrow, range(per_row, size, per_row)))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                length = min(per_row, size - part * per_row)
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32 if len(counts) == 4 * length else np.int64).astype(np.int64)
        yield pack(sums)

    out = np.zeros(size, np.int64)
    for part, counts in df.mapInArrow(add_up, schema).repartition("part").mapInArrow(merge, schema).collect():
        out[part * per_row : (part + 1) * per_row] = np.frombuffer(counts, np.int64)
    return out
