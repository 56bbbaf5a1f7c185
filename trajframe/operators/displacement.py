"""How far atoms move between frames of a run.

A run's frames are cut into blocks of consecutive frame ids, and each frame into
arrays of some thousand atoms.  A block also gets the earlier frames that its own are
compared with, so blocks are worked on by themselves: no task holds a whole
run, and atoms travel as arrays, not as rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.session import bounded_broadcast
from trajframe.sources.frames import cut_chunks

#: Frames of a block and atoms of an array; together they bound what a task holds.
BLOCK_FRAMES, CHUNK_ATOMS = 64, 4096
# Frame lags of the mean squared displacement.
MSD_MAX_LAG = 10


def _block() -> Column:
    return F.floor(F.col("frame_id") / BLOCK_FRAMES)


def _over_blocks(frames: DataFrame, blocks: Column, compare: Callable[[int, np.ndarray, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Run ``compare`` on each block and array of atoms of a run.

    ``blocks`` lists the blocks that a frame is sent to.  ``compare`` gets the number of atoms before
    the array's first, the frame ids in ascending order, which of them are the block's own,
    and the positions as (frame, atom, axis).  ``schema`` describes its columns, without ``run_id``.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def one_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("frame_id").combine_chunks()
        at = table["coordinates"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        found = compare(table["chunk"][0].as_py() * CHUNK_ATOMS, table["frame_id"].to_numpy(), table["own"].to_numpy(), at.reshape(table.num_rows, -1, 3))
        columns = [pa.array(found[name]) for name in names]
        return pa.table([pa.repeat(table["run_id"][0], len(columns[0])), *columns], names=["run_id", *names])

    sent = frames.select("run_id", "frame_id", "coordinates", _block().alias("home"), F.explode(blocks).alias("block"))
    sent = sent.withColumn("own", F.col("home") == F.col("block"))
    arrays = cut_chunks(sent, ["run_id", "frame_id", "block", "own"], CHUNK_ATOMS)
    return arrays.groupBy("run_id", "block", "chunk").applyInArrow(one_block, f"run_id {frames.schema['run_id'].dataType.simpleString()}, {schema}")


def displacement_per_frame(frames: DataFrame) -> DataFrame:
    """Distance each atom moved since its run's previous frame.

    ``frames`` has one row per valid frame: ``run_id``, ``frame_id`` and the flat
    ``coordinates``, equally long in all frames of a run.  However many frames are missing
    in between, a block's last frame is sent on to the run's next block that has any.
    """
    filled = frames.groupBy("run_id", _block().alias("home")).agg(F.max("frame_id").alias("last"))
    onward = filled.withColumn("next", F.lead("home").over(Window.partitionBy("run_id").orderBy("home"))).where("next IS NOT NULL")
    onward = onward.select("run_id", F.col("last").alias("frame_id"), "next")

    def moved(before: int, ids: np.ndarray, own: np.ndarray, at: np.ndarray) -> dict:
        new, atoms = own[1:], at.shape[1]
        distance = np.sqrt(((at[1:] - at[:-1]) ** 2).sum(axis=2))[new]
        return {
            "frame_id": np.repeat(ids[1:][new], atoms),
            "atom_id": np.tile(np.arange(atoms) + before + 1, len(distance)),
            "prev_frame_id": np.repeat(ids[:-1][new], atoms),
            "displacement": distance.ravel(),
        }

    frames = frames.join(bounded_broadcast(onward), ["run_id", "frame_id"], "left")
    return _over_blocks(frames, F.array_compact(F.array(_block(), "next")), moved, "frame_id long, atom_id long, prev_frame_id long, displacement double")


def mean_squared_displacement(frames: DataFrame, max_lag: int = MSD_MAX_LAG) -> DataFrame:
    """Mean squared displacement per run and frame lag 1..``max_lag``, over all atoms and pairs of frames.

    ``frames`` is as for :func:`displacement_per_frame`.
    """

    def squares(before: int, ids: np.ndarray, own: np.ndarray, at: np.ndarray) -> dict:
        found = []
        for lag in range(1, max_lag + 1):
            earlier = np.minimum(np.searchsorted(ids, ids - lag), len(ids) - 1)
            later = np.flatnonzero(own & (ids[earlier] == ids - lag))
            total = sum((float(((at[i] - at[earlier[i]]) ** 2).sum()) for i in later), 0.0)
            found.append((lag, total, len(later) * at.shape[1], len(later) if before == 0 else 0))
        return dict(zip(("lag", "total", "points", "pairs"), map(list, zip(*found)), strict=True))

    reached = F.floor((F.col("frame_id") + max_lag) / BLOCK_FRAMES)
    sums = _over_blocks(frames, F.sequence(_block(), reached), squares, "lag long, total double, points long, pairs long")
    sums = sums.groupBy("run_id", "lag").agg(F.sum("total").alias("total"), F.sum("points").alias("points"), F.sum("pairs").alias("n_pairs"))
    return sums.where("n_pairs > 0").select("run_id", "lag", (F.col("total") / F.col("points")).alias("msd"), "n_pairs")
