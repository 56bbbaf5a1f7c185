"""Whole frames as arrays, next to what their atoms or residues are.

Geometry that needs many atoms of a frame at once works on one row per frame: the
flat coordinates, and lists that describe the system's atoms or residues.  Rows of
single atoms are neither made nor shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajframe.session import ensure_checkpoint_dir, fits_broadcast

#: Coordinates of all first frames that are sent to every executor at most.
BROADCAST_COORDINATES = 1 << 24
#: Frames that are handed on together.
PORTION_FRAMES = 256


def beside_frames(rows: DataFrame, table: DataFrame, order: str, keep: list[str]) -> DataFrame:
    """``keep`` and ``coordinates`` of each frame with ``items``, its system's rows of ``table`` in ``order``.

    ``table`` has a ``system_id``; frames of systems without rows there are left out.
    """
    columns = [order, *[c for c in table.columns if c not in (order, "system_id")]]
    items = table.groupBy("system_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("items"))
    items = F.broadcast(items) if fits_broadcast(table) else items
    return rows.select(*keep, *[c for c in ("system_id", "coordinates") if c not in keep]).join(items, "system_id")


def beside_first_frame(frames: DataFrame, column: str = "coordinates") -> DataFrame:
    """``frames`` with the array ``onto``, ``column`` in the run's first frame, and ``is_first``.

    The first frames are found in one pass and stored, so that they are read, not
    looked for again, next to the frames.  They are sent to every task if they are few.
    """
    ensure_checkpoint_dir(frames.sparkSession)
    first = frames.groupBy("run_id").agg(F.min_by(F.struct("frame_id", column), "frame_id").alias("first")).checkpoint()
    first = first.select("run_id", F.col("first.frame_id").alias("first_id"), F.col(f"first.{column}").alias("onto"))
    size = first.agg(F.sum(F.size("onto"))).first()[0] or 0
    rows = frames.join(F.broadcast(first) if size <= BROADCAST_COORDINATES else first, "run_id")
    return rows.withColumn("is_first", F.col("frame_id") == F.col("first_id")).drop("first_id")


def position(atom: Column) -> Column:
    """The x, y and z of an atom, by its id, as a struct; nulls without an atom."""
    first = ((atom - 1) * 3).cast("int")
    return F.struct(*[F.col("coordinates")[first + k].cast("double").alias(axis) for k, axis in enumerate("xyz")])


def lists(column: pa.Array) -> list[np.ndarray]:
    """The lists of an Arrow column without nulls, as arrays."""
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy(zero_copy_only=False), ends[:-1])


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few at a time, so that what is made of them never piles up."""
    for batch in batches:
        for first in range(0, batch.num_rows, PORTION_FRAMES):
            yield batch.slice(first, PORTION_FRAMES)


def points(coordinates: np.ndarray, atoms: np.ndarray) -> np.ndarray:
    """Positions of the atoms with the given ids, in double precision."""
    return coordinates.reshape(-1, 3)[atoms - 1].astype(float)


def close_pairs(at: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(i, j) of all points with a distance of at most ``reach``, both ways round.

    Points are sorted by cubes of that size, so each looks only into the cubes around its own.
    """
    cube = np.floor((at - at.min(axis=0)) / reach).astype(np.int64) + 1
    _, wide, high = cube.max(axis=0) + 2
    keys = (cube[:, 0] * wide + cube[:, 1]) * high + cube[:, 2]
    order = np.argsort(keys, kind="stable")
    sorted_keys, first, second = keys[order], [], []
    axes = np.ascontiguousarray(at.T)
    for dx, dy in product((-1, 0, 1), repeat=2):
        row = keys + (dx * wide + dy) * high
        low, end = np.searchsorted(sorted_keys, row - 1, "left"), np.searchsorted(sorted_keys, row + 1, "right")
        n = end - low
        i = np.repeat(np.arange(len(at)), n)
        j = order[np.repeat(low, n) + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)]
        x, y, z = ((axis[i] - axis[j]) ** 2 for axis in axes)
        near = (i != j) & (x + y + z <= reach * reach)
        first.append(i[near])
        second.append(j[near])
    return np.concatenate(first), np.concatenate(second)
