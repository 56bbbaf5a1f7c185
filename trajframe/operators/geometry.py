"""Per-frame and per-atom geometry over the atom-frame table.

Most operators here are one or two aggregations over ``atom_frames``.  Sums
are partial-aggregated map-side, so the shuffles carry one row per group per
task, and the group keys (run and frame, or run and atom) spread a hot run
over many tasks.  Coordinates are stored as 32-bit floats and always computed
in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.operators.frame_arrays import lists
from trajframe.session import bounded_broadcast


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _mean_xyz() -> list[Column]:
    return [F.avg(_d(c)).alias(c) for c in "xyz"]


def average_structure(atom_frames: DataFrame) -> DataFrame:
    """Mean position of every atom over its run's valid frames (no alignment)."""
    return atom_frames.groupBy("run_id", "atom_id", "atom_name", "residue_id", "residue_name").agg(
        *_mean_xyz(), F.count(F.lit(1)).alias("n_frames")
    )


ATOM_KEYS = ["run_id", "atom_id", "atom_name", "residue_id", "residue_name"]
_FRAME, _FROM, _TO = 1, 0, 2
#: Atoms whose sums are added up together, and numbers that a task holds before it hands its sums on.
BLOCK_ATOMS, HELD_VALUES = 256, 1 << 22
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def range_segments(frames: DataFrame, ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each run's frames cut into segments at the bounds of its ranges.

    Returns ``run_id, frame_id, seg`` of frames before some bound, and the bounds as
    ``run_id, request_id, seg, kind``, where ``seg`` is the last segment before the bound.
    """
    runs = ranges.select("run_id").distinct()
    frames = frames.join(bounded_broadcast(runs), "run_id").select("run_id", "frame_id").distinct()
    empty_long = F.lit(None).cast("long")
    markers = frames.select(
        "run_id", empty_long.alias("request_id"), F.col("frame_id").alias("pos"), F.lit(_FRAME).alias("kind")
    ).unionByName(
        ranges.select(
            "run_id", "request_id", F.coalesce("frame_from", F.lit(_LONG_MIN)).alias("pos"), F.lit(_FROM).alias("kind")
        )
    ).unionByName(
        ranges.select(
            "run_id", "request_id", F.coalesce("frame_to", F.lit(_LONG_MAX)).alias("pos"), F.lit(_TO).alias("kind")
        )
    )
    by_pos = Window.partitionBy("run_id").orderBy("pos", "kind")
    # A frame's segment is closed by the next bound: the last one seen from the run's end.
    from_end = Window.partitionBy("run_id").orderBy(F.desc("pos"), F.desc("kind"))
    is_frame = F.col("kind") == _FRAME
    # Frames at or before each row: a from-bound sorts before frames at its
    # position and a to-bound after them, so the bounds read off their ranks.
    # One row per frame and bound, read by two size checks and two joins:
    # kept rather than recomputed with the frame numbering beneath it.
    ranked = (
        markers.withColumn(
            "rank", F.sum(is_frame.cast("long")).over(by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        .withColumn(
            "seg",
            F.last(F.when(~is_frame, F.col("rank")), ignorenulls=True).over(
                from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Frames after every bound belong to no range.
    segment_of = ranked.filter(is_frame & F.col("seg").isNotNull()).select(
        "run_id", F.col("pos").alias("frame_id"), "seg"
    )
    bounds = ranked.filter(~is_frame).select(
        "run_id",
        "request_id",
        F.col("rank").alias("seg"),
        "kind",
    )
    return segment_of, bounds


def frame_range_averages(atom_frames: DataFrame, ranges: DataFrame, frames: DataFrame | None = None) -> DataFrame:
    """Per range and atom, the mean position over the range's frames of its run.

    ``ranges`` holds ``request_id, run_id, frame_from, frame_to`` (inclusive,
    null for open).  Returns ``request_id`` and the atom columns of
    ``ATOM_KEYS``, then ``x, y, z`` (double) and ``n_frames``; a range that
    holds no frame of an atom gives no row for it.  ``frames`` lists
    ``run_id, frame_id`` of at least every frame in ``atom_frames`` (extra
    frames change nothing); pass a key-only frame table, since the default
    derives it from ``atom_frames`` at the cost of a second pass over them.

    Many ranges may sit on one run, so rows are not joined to ranges (that
    would repeat a hot run's rows once per range).  Instead:

    1. The range bounds cut each run's frames into consecutive segments.  One
       window per run over its frames and bound markers (frame-sized, not
       atom-sized) gives every bound its frame rank and every frame its
       segment, keyed by the rank of the bound that closes it.
    2. Every atom-frame row is summed into its segment with one map-side
       combined aggregation, so the rows are scanned once.
    3. A running total over the segments of each (run, atom), with the two
       bounds of every range slotted in, gives each range as the difference
       of two totals.  This step is sized by atoms x (segments + ranges).
    """
    empty_long = F.lit(None).cast("long")
    segment_of, bounds = range_segments(atom_frames if frames is None else frames, ranges)
    side = F.when(F.col("kind") == _TO, F.lit(1.0)).otherwise(F.lit(-1.0))
    bounds = bounds.select("run_id", "request_id", "seg", side.alias("side"))
    sums = (
        atom_frames.join(bounded_broadcast(segment_of), ["run_id", "frame_id"])
        .groupBy(*ATOM_KEYS, "seg")
        .agg(*[F.sum(_d(c)).alias(c) for c in "xyz"], F.count(F.lit(1)).cast("double").alias("n"))
    )
    atoms = sums.select(*ATOM_KEYS).distinct()
    lookups = atoms.join(bounded_broadcast(bounds), "run_id")
    totals = ["x", "y", "z", "n"]
    slotted = sums.select(
        *ATOM_KEYS, "seg", F.lit(0).alias("kind"), *totals, empty_long.alias("request_id"), F.lit(None).cast("double").alias("side")
    ).unionByName(
        lookups.select(
            *ATOM_KEYS, "seg", F.lit(1).alias("kind"), *[F.lit(None).cast("double").alias(c) for c in totals], "request_id", "side"
        )
    )
    running = Window.partitionBy("run_id", "atom_id").orderBy("seg", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_bounds = slotted.select(
        *ATOM_KEYS,
        "kind",
        "request_id",
        "side",
        *[F.coalesce(F.sum(c).over(running), F.lit(0.0)).alias(c) for c in totals],
    ).filter(F.col("kind") == 1)
    per_range = at_bounds.groupBy("request_id", *ATOM_KEYS).agg(
        *[F.sum(F.col("side") * F.col(c)).alias(c) for c in totals]
    )
    n = F.round(F.col("n")).cast("long")
    return per_range.filter(n > 0).select(
        "request_id",
        *ATOM_KEYS,
        *[(F.col(c) / F.col("n")).alias(c) for c in "xyz"],
        n.alias("n_frames"),
    )


def frame_range_structures(frames: DataFrame, ranges: DataFrame, topology: DataFrame, keys: DataFrame, block_atoms: int = BLOCK_ATOMS) -> DataFrame:
    """The rows of :func:`frame_range_averages` from whole frames, without rows of single atoms.

    ``frames`` has a row per frame with all of its ``coordinates``, ``ranges`` a
    ``system_id`` too, and ``keys`` lists ``run_id, frame_id`` of at least every frame.

    Each task adds up the arrays of the frames that it reads, by segment. Those sums,
    cut into blocks of ``block_atoms``, are then added up in the order of the segments, and
    each range is the difference of the totals at its two bounds.
    """
    segment_of, bounds = range_segments(keys, ranges)
    rows = frames.select("run_id", "frame_id", "coordinates").join(bounded_broadcast(segment_of), ["run_id", "frame_id"])
    sums = rows.select("run_id", "seg", "coordinates").mapInArrow(lambda batches: _segment_sums(batches, block_atoms), "run_id long, seg long, block long, n long, sums array<double>")
    blocks = topology.select("system_id", F.floor((F.col("atom_id") - 1) / block_atoms).alias("block")).distinct()
    systems = ranges.select("request_id", "system_id").distinct()
    bounds = bounds.join(bounded_broadcast(systems), "request_id").join(bounded_broadcast(blocks), "system_id")
    empty_long = F.lit(None).cast("long")
    columns = ["run_id", "block", "seg", "kind", "request_id", "system_id", "n", "sums"]
    slotted = sums.withColumns({"kind": F.lit(_FROM - 1), "request_id": empty_long, "system_id": empty_long}).select(*columns)
    slotted = slotted.unionByName(bounds.withColumns({"n": F.lit(0).cast("long"), "sums": F.array().cast("array<double>")}).select(*columns))
    means = (
        slotted.repartition("run_id", "block")
        .sortWithinPartitions("run_id", "block", "seg", "kind")
        .mapInArrow(lambda batches: _range_means(batches, block_atoms), "request_id long, run_id long, system_id long, atom_id long, x double, y double, z double, n_frames long")
    )
    return means.join(bounded_broadcast(topology), ["system_id", "atom_id"]).select("request_id", *ATOM_KEYS, *"xyz", "n_frames")


def _segment_sums(batches: Iterator[pa.RecordBatch], block_atoms: int) -> Iterator[pa.RecordBatch]:
    """Sums of a task's frames by run and segment, in blocks of atoms; a few are held at a time."""
    names, width = ["run_id", "seg", "block", "n", "sums"], 3 * block_atoms

    def cut(totals: dict[tuple[int, int], list]) -> pa.RecordBatch:
        rows = [(*key, k // width, n, total[k : k + width]) for key, (n, total) in totals.items() for k in range(0, len(total), width)]
        kinds = [*[pa.int64()] * 4, pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names)

    totals, held = {}, 0
    for batch in batches:
        for *key, xyz in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), lists(batch.column(2)), strict=True):
            so_far = totals.get(tuple(key))
            if so_far:
                so_far[0] += 1
                so_far[1] += xyz
                continue
            if held + len(xyz) > HELD_VALUES and totals:
                yield cut(totals)
                totals, held = {}, 0
            totals[tuple(key)] = [1, xyz.astype(float)]
            held += len(xyz)
    if totals:
        yield cut(totals)


def _range_means(batches: Iterator[pa.RecordBatch], block_atoms: int) -> Iterator[pa.RecordBatch]:
    """Means of every range, from sums and bounds in the order of a run's segments, block by block."""
    names = ["request_id", "run_id", "system_id", "atom_id", "x", "y", "z", "n_frames"]

    def table(found: list[tuple]) -> pa.RecordBatch:
        sizes = [len(at) for *_, at in found]
        request, run, system, n = (np.repeat([row[k] for row in found], sizes) for k in (0, 1, 2, 4))
        atoms = np.concatenate([np.arange(len(at)) + 1 + block * block_atoms for _, _, _, block, _, at in found])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (request, run, system, atoms, *np.concatenate([at for *_, at in found]).T, n)], names)

    place, total, n_frames, before, found = None, 0.0, 0, {}, []
    for batch in batches:
        for run, block, kind, request, system, n, sums in zip(*[batch.column(k).to_pylist() for k in (0, 1, 3, 4, 5, 6)], lists(batch.column(7)), strict=True):
            if (run, block) != place:
                place, total, n_frames, before = (run, block), 0.0, 0, {}
            if kind == _FROM:
                before[request] = total, n_frames
            elif kind == _TO:
                start, n_before = before.pop(request, (0.0, n_frames))
                if n_frames > n_before:
                    n = n_frames - n_before
                    found.append((request, run, system, block, n, ((total - start) / n).reshape(-1, 3)))
                    if len(found) * block_atoms >= HELD_VALUES // 8:
                        yield table(found)
                        found = []
            else:
                total, n_frames = total + sums, n_frames + n
    if found:
        yield table(found)


def residue_centroids(atom_frames: DataFrame) -> DataFrame:
    """Unweighted centre of every residue in every valid frame."""
    return atom_frames.groupBy("run_id", "frame_id", "residue_id", "residue_name").agg(
        *_mean_xyz(), F.count(F.lit(1)).alias("n_atoms")
    )


def residue_average_structure(centroids: DataFrame) -> DataFrame:
    """Mean of each residue's centroid over its run's valid frames."""
    return centroids.groupBy("run_id", "residue_id", "residue_name").agg(
        *[F.avg(c).alias(c) for c in "xyz"], F.count(F.lit(1)).alias("n_frames")
    )


def _spread() -> Column:
    """Root mean square distance of the points from their mean, by stable running variances."""
    return F.sqrt(F.var_pop(_d("x")) + F.var_pop(_d("y")) + F.var_pop(_d("z")))


def rmsf_per_atom(atom_frames: DataFrame) -> DataFrame:
    """Root mean square fluctuation of each atom about its mean position."""
    return atom_frames.groupBy("run_id", "atom_id", "atom_name", "residue_id").agg(
        _spread().alias("rmsf"), F.count(F.lit(1)).alias("n_frames")
    )


def per_residue_rmsf(rmsf: DataFrame, topology_labels: DataFrame) -> DataFrame:
    """Mean of the atoms' fluctuations per residue.

    ``topology_labels`` maps ``run_id, residue_id`` to ``residue_name``.
    """
    per = rmsf.groupBy("run_id", "residue_id").agg(F.avg("rmsf").alias("rmsf"), F.count(F.lit(1)).alias("n_atoms"))
    return per.join(topology_labels, ["run_id", "residue_id"]).select(
        "run_id", "residue_id", "residue_name", "rmsf", "n_atoms"
    )


def radius_of_gyration(atom_frames: DataFrame) -> DataFrame:
    """Spread of each frame's atoms about their unweighted centre."""
    return atom_frames.groupBy("run_id", "frame_id").agg(_spread().alias("rg"), F.count(F.lit(1)).alias("n_atoms"))


def reference_positions(atom_frames: DataFrame) -> DataFrame:
    """Each run's first valid frame: ``run_id, ref_frame, atom_id, rx, ry, rz``."""
    first = atom_frames.groupBy("run_id").agg(F.min("frame_id").alias("ref_frame"))
    return (
        atom_frames.join(F.broadcast(first), "run_id")
        .filter(F.col("frame_id") == F.col("ref_frame"))
        .select("run_id", "ref_frame", "atom_id", *[_d(c).alias(f"r{c}") for c in "xyz"])
    )


def center_of_mass(atom_frames: DataFrame, run_masses: DataFrame) -> DataFrame:
    """Mass-weighted centre per frame; ``run_masses`` is ``run_id, atom_id, mass``."""
    j = atom_frames.join(bounded_broadcast(run_masses), ["run_id", "atom_id"])
    m = j.groupBy("run_id", "frame_id").agg(
        F.sum("mass").alias("total"), *[F.sum(F.col("mass") * _d(c)).alias(f"w{c}") for c in "xyz"]
    )
    return m.select("run_id", "frame_id", *[(F.col(f"w{c}") / F.col("total")).alias(c) for c in "xyz"])


def wrap_into_box(atom_frames: DataFrame) -> DataFrame:
    """Shift every atom into its frame's primary box [0, edge).

    ``atom_frames`` carries ``cell_lengths``; frames without a box give no rows.
    """
    edges = {e: F.get("cell_lengths", i) for i, e in enumerate("abc")}
    boxed = atom_frames.filter(
        F.col("cell_lengths").isNotNull() & edges["a"].isNotNull() & edges["b"].isNotNull() & edges["c"].isNotNull()
    )
    return boxed.select(
        "run_id",
        "frame_id",
        "atom_id",
        *[(_d(c) - edges[e] * F.floor(_d(c) / edges[e])).alias(c) for c, e in zip("xyz", "abc")],
    )


def box_volume_series(frame_checks: DataFrame) -> DataFrame:
    """Box volume and number density of every valid frame with a box."""
    v = frame_checks.filter(
        F.col("valid") & F.col("box_a").isNotNull() & F.col("box_b").isNotNull() & F.col("box_c").isNotNull()
    ).withColumn("volume", F.col("box_a") * F.col("box_b") * F.col("box_c"))
    return v.select("run_id", "frame_id", "volume", (F.col("n_atoms") / F.col("volume")).alias("density"))


def chain_end_to_end_distance(atom_frames: DataFrame, run_ends: DataFrame) -> DataFrame:
    """Distance between each run's first and last CA atom per valid frame.

    ``run_ends`` is ``run_id, atom_a, atom_b`` (smallest and largest CA atom).
    """
    ends = F.broadcast(run_ends)
    pts = atom_frames.join(ends, "run_id").filter(
        (F.col("atom_id") == F.col("atom_a")) | (F.col("atom_id") == F.col("atom_b"))
    )
    g = pts.groupBy("run_id", "frame_id", "atom_a", "atom_b").agg(
        *[F.max(F.when(F.col("atom_id") == F.col("atom_a"), _d(c))).alias(f"a{c}") for c in "xyz"],
        *[F.max(F.when(F.col("atom_id") == F.col("atom_b"), _d(c))).alias(f"b{c}") for c in "xyz"],
    )
    dist = F.sqrt(sum((F.col(f"b{c}") - F.col(f"a{c}")) * (F.col(f"b{c}") - F.col(f"a{c}")) for c in "xyz"))
    return g.select("run_id", "frame_id", "atom_a", "atom_b", dist.alias("distance"))


def ca_chain_ends(run_topology: DataFrame) -> DataFrame:
    """Smallest and largest CA atom id of runs with at least two CA atoms."""
    ca = run_topology.filter(F.col("atom_name") == "CA")
    return (
        ca.groupBy("run_id")
        .agg(F.min("atom_id").alias("atom_a"), F.max("atom_id").alias("atom_b"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .select("run_id", "atom_a", "atom_b")
    )
