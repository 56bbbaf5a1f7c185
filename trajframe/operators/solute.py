"""The solute alone: its accessible surface, and its trajectory without solvent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajframe.operators.alignment import superposed
from trajframe.operators.frame_arrays import beside_first_frame, beside_frames, close_pairs, lists, points, portions
from trajframe.session import ensure_checkpoint_dir

#: Residues of water and ions.
SOLVENT = ("WAT", "Na+", "Cl-", "K+")
#: Radii by the first letter of an atom's name, any other atom's, and a water molecule's, in angstroms.
RADII, OTHER_RADIUS, PROBE = {"H": 1.2, "C": 1.7, "N": 1.55, "O": 1.52}, 1.8, 1.4
#: Points on each sphere, of which the exposed ones are counted.
SPHERE_POINTS = 1000
#: Neighbours of an atom that are tried first, and atoms that are looked at together.
FIRST_NEIGHBOURS, PORTION_ATOMS = 12, 64


def solute_atoms(topology: DataFrame) -> DataFrame:
    """Topology rows of all but water and ions."""
    return topology.where(~F.col("residue_name").isin(*SOLVENT))


def sphere(n: int) -> np.ndarray:
    """``n`` evenly spread directions, along a spiral from pole to pole."""
    z = 1 - (2 * np.arange(n) + 1) / n
    turn = np.pi * (3 - np.sqrt(5)) * np.arange(n)
    flat = np.sqrt(1 - z * z)
    return np.stack([flat * np.cos(turn), flat * np.sin(turn), z], axis=1)


def exposed_area(at: np.ndarray, radii: np.ndarray, directions: np.ndarray) -> float:
    """The surface of spheres that lies in no other sphere.

    A sphere's most covering neighbours are tried first, for many spheres at once and in
    single precision; directions that they may leave open are tried against all, in double.
    """
    i, j = close_pairs(at, 2 * float(radii.max())) if len(at) > 1 else (np.zeros(0, int), np.zeros(0, int))
    away = at[j] - at[i]
    far = np.sqrt(np.einsum("ij,ij->i", away, away))
    # A direction from i enters sphere j if it points towards j by more than this.
    limits = (radii[i] ** 2 + far**2 - radii[j] ** 2) / (2 * radii[i])
    order = np.flatnonzero(limits < far)
    order = order[np.lexsort((limits[order] / np.maximum(far[order], 1e-300), i[order]))]
    i, planes = i[order], np.column_stack([away, limits])[order]
    starts = np.searchsorted(i, np.arange(len(at) + 1))
    place = np.arange(len(i)) - starts[i]
    # Places without a neighbour hold a plane that covers nothing.
    first = np.zeros((FIRST_NEIGHBOURS, len(at), 4), np.float32)
    first[:, :, 3] = 1
    early = place < FIRST_NEIGHBOURS
    first[place[early], i[early]] = planes[early]
    sides = np.vstack([directions.T, np.full(len(directions), -1.0)])
    single, counts = sides.astype(np.float32), np.zeros(len(at), int)
    for begin in range(0, len(at), PORTION_ATOMS):
        deepest = np.full((1, 1), -np.inf, np.float32)
        for part in first[:, begin : begin + PORTION_ATOMS]:
            deepest = np.maximum(deepest, part @ single)
        for k, maybe_open in enumerate(deepest <= 1e-4, begin):
            tried, own = np.flatnonzero(maybe_open), planes[starts[k] : starts[k + 1]]
            if len(tried):
                counts[k] = np.count_nonzero((own @ sides.take(tried, axis=1)).max(axis=0) <= 0) if len(own) else len(tried)
    return float((4 * np.pi * radii**2 * counts).sum() / len(directions))


def accessible_area(frames: DataFrame, topology: DataFrame) -> DataFrame:
    """``run_id, frame_id, n_atoms, area``: the solute's surface that water can reach, in each frame.

    The area is that of the spheres around the solute's atoms, each larger by a
    water molecule's radius, without what lies inside another.  It is found by
    counting points and is right within 2 %.  Boxes are not continued periodically.
    """
    first = F.substring("atom_name", 1, 1)
    radius = F.coalesce(*[F.when(first == letter, r) for letter, r in RADII.items()], F.lit(OTHER_RADIUS)) + PROBE
    atoms = solute_atoms(topology).select("system_id", "atom_id", radius.alias("radius"))
    rows = beside_frames(frames, atoms, "atom_id", ["run_id", "frame_id"]).select("run_id", "frame_id", "coordinates", "items.atom_id", "items.radius")
    directions = sphere(SPHERE_POINTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames = zip(*[lists(batch.column(k)) for k in (2, 3, 4)], strict=True)
            areas = [exposed_area(points(coordinates, ids), radii, directions) for coordinates, ids, radii in frames]
            counts = batch.column(3).value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts, pa.array(areas, pa.float64())], ["run_id", "frame_id", "n_atoms", "area"])

    return rows.mapInArrow(measure, "run_id long, frame_id long, n_atoms long, area double")


def dry_topology(topology: DataFrame) -> DataFrame:
    """The solute's atoms, numbered anew from 1, with their old number as ``source_atom_id``."""
    number = F.row_number().over(Window.partitionBy("system_id").orderBy("atom_id")).cast("long")
    return solute_atoms(topology).select("system_id", number.alias("atom_id"), F.col("atom_id").alias("source_atom_id"), "atom_name", "residue_id", "residue_name")


def dry_frames(frames: DataFrame, topology: DataFrame) -> DataFrame:
    """``run_id, frame_id, system_id, xyz``: the atoms of ``topology`` in each frame, fitted to the run's first frame.

    ``topology`` comes from :func:`dry_topology`.  Frames are moved as whole
    arrays, each by its own task; only each run's first frame is sent around.
    """
    rows = beside_frames(frames, topology.select("system_id", "source_atom_id"), "source_atom_id", ["run_id", "frame_id", "system_id"])
    rows = rows.select("run_id", "frame_id", "system_id", "coordinates", "items.source_atom_id")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            kept = [points(c, ids).ravel() for c, ids in zip(lists(batch.column(3)), lists(batch.column(4)), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(kept, pa.list_(pa.float32()))], ["run_id", "frame_id", "system_id", "xyz"])

    ensure_checkpoint_dir(frames.sparkSession)
    small = rows.mapInArrow(reduce, "run_id long, frame_id long, system_id long, xyz array<float>").checkpoint()
    pairs = beside_first_frame(small, "xyz").select("run_id", "frame_id", "system_id", "is_first", "xyz", "onto")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            moved = []
            for is_first, xyz, onto in zip(batch.column(3).to_pylist(), lists(batch.column(4)), lists(batch.column(5)), strict=True):
                xyz, onto = xyz.reshape(-1, 3).astype(float), onto.reshape(-1, 3).astype(float)
                moved.append((xyz if is_first else superposed(xyz, onto)).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(moved, pa.list_(pa.float64()))], ["run_id", "frame_id", "system_id", "xyz"])

    return pairs.mapInArrow(fit, "run_id long, frame_id long, system_id long, xyz array<double>")


def dry_atoms(frames: DataFrame, topology: DataFrame) -> DataFrame:
    """One row per frame and atom of a dry trajectory."""
    table = topology.select("system_id", "atom_id", "source_atom_id", "atom_name", "residue_id", "residue_name")
    rows = beside_frames(frames.withColumnRenamed("xyz", "coordinates"), table, "atom_id", ["run_id", "frame_id"])
    names = table.columns[1:]

    def atom(item: F.Column) -> F.Column:
        first = ((item["atom_id"] - 1) * 3).cast("int")
        return F.struct(*[item[n].alias(n) for n in names], *[F.col("coordinates")[first + k].alias(axis) for k, axis in enumerate("xyz")])

    return rows.select("run_id", "frame_id", F.inline(F.transform("items", atom)))
