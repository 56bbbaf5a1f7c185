"""Neighbour searches: contacts, coordination shells and radial distributions.

Residue contacts, hydrogen bonds and radial distributions are found on whole frames,
each where it is read, and only counts of pairs are shuffled.

The other searches use a cell list expressed as an equi-join.  Space is cut
into cubic cells at least one cutoff wide; each atom of the left side is
copied into its own and the 26 neighbouring cells, each atom of the right
side stays in its own, and the two sides are joined on ``(run, frame,
cell)``.  Only atoms in adjacent cells meet, so the work grows with the number
of close pairs, never with all pairs of a frame, and the join keys spread a
dense frame over many tasks.

With a periodic box the coordinates are first wrapped into the box, the box
is cut into ``floor(edge / cutoff)`` cells per axis (at least one), neighbour
cells wrap around, and distances use the minimum-image convention.  Frames
without a box use plain cells and straight-line distances.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.operators.frame_arrays import beside_frames, close_pairs, lists, points
from trajframe.session import bounded_broadcast

CONTACT_CUTOFF = 8.0
RESIDUE_CONTACT_CUTOFF = 4.0
ION_SHELL_CUTOFF = 3.5
RDF_BIN_WIDTH = 0.1
RDF_BINS = 100
# Pairs of points, about, whose distances are taken together.
PORTION_PAIRS = 1 << 20
# Atom names of monatomic ions.
ION_NAMES = ["Na+", "Cl-", "K+"]
WATER_RESIDUE = "WAT"
WATER_OXYGEN = "O"

_OFFSETS = [-1, 0, 1]


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def is_ion() -> Column:
    """Atoms that are monatomic ions."""
    return F.col("atom_name").isin(ION_NAMES)


def is_water_oxygen() -> Column:
    """Oxygen atoms of water residues."""
    return (F.col("atom_name") == WATER_OXYGEN) & (F.col("residue_name") == WATER_RESIDUE)


def _with_cells(df: DataFrame, cutoff: float, periodic: bool) -> DataFrame:
    """Add ``cx, cy, cz`` and, when periodic, the cell counts ``nx, ny, nz``."""
    cols = {}
    for c, e in zip("xyz", "abc"):
        if periodic:
            edge = F.col(f"box_{e}")
            n = F.greatest(F.lit(1), F.floor(edge / F.lit(cutoff)).cast("int"))
            wrapped = _d(c) - edge * F.floor(_d(c) / edge)
            boxed = F.least(F.floor(wrapped / (edge / n)).cast("int"), n - 1)
            plain = F.floor(_d(c) / F.lit(cutoff)).cast("long")
            cols[f"n{c}"] = F.when(edge.isNotNull(), n)
            cols[f"c{c}"] = F.when(edge.isNotNull(), boxed.cast("long")).otherwise(plain)
        else:
            cols[f"c{c}"] = F.floor(_d(c) / F.lit(cutoff)).cast("long")
    return df.withColumns(cols)


def _neighbour_cells(c: str, periodic: bool) -> Column:
    offsets = F.array(*[F.lit(o) for o in _OFFSETS])
    cell = F.col(f"c{c}")
    if not periodic:
        return F.transform(offsets, lambda o: cell + o)
    n = F.col(f"n{c}")
    wrapped = F.array_distinct(F.transform(offsets, lambda o: F.pmod(cell + o, n.cast("long"))))
    return F.when(n.isNotNull(), wrapped).otherwise(F.transform(offsets, lambda o: cell + o))


def neighbour_pairs(
    left: DataFrame,
    right: DataFrame,
    cutoff: float,
    keys: list[str],
    periodic: bool = False,
    same_set: bool = False,
    strict: bool = False,
) -> DataFrame:
    """All (left atom, right atom) pairs of the same frame within ``cutoff``.

    Both inputs have ``keys``, ``atom_id``, ``x, y, z`` and any extra columns;
    when ``periodic`` they also carry ``box_a, box_b, box_c`` (null for frames
    without a box).  Output columns are ``keys``, the left columns suffixed
    ``_a``, the right columns suffixed ``_b`` and ``distance``.  With
    ``same_set`` each unordered pair appears once (``atom_id_a < atom_id_b``).
    ``strict`` keeps distances below the cutoff instead of at most it.
    """
    box = ["box_a", "box_b", "box_c"] if periodic else []
    counts = ["nx", "ny", "nz"] if periodic else []
    lsel = _with_cells(left, cutoff, periodic).select(
        *keys,
        *[F.col(c).alias(f"{c}_a") for c in left.columns if c not in keys and c not in box],
        *box,
        "cx",
        "cy",
        "cz",
        *counts,
    )
    for c in "xyz":
        lsel = lsel.withColumn(f"c{c}", F.explode(_neighbour_cells(c, periodic)))
    rsel = _with_cells(right, cutoff, periodic).select(
        *keys,
        *[F.col(c).alias(f"{c}_b") for c in right.columns if c not in keys and c not in box],
        "cx",
        "cy",
        "cz",
    )
    pairs = lsel.join(rsel, [*keys, "cx", "cy", "cz"])
    if same_set:
        pairs = pairs.filter(F.col("atom_id_a") < F.col("atom_id_b"))
    deltas = []
    for c, e in zip("xyz", "abc"):
        delta = _d(f"{c}_b") - _d(f"{c}_a")
        if periodic:
            edge = F.col(f"box_{e}")
            delta = F.when(edge.isNotNull(), delta - edge * F.round(delta / edge)).otherwise(delta)
        deltas.append(delta)
    dist = F.sqrt(deltas[0] * deltas[0] + deltas[1] * deltas[1] + deltas[2] * deltas[2])
    keep = dist < F.lit(cutoff) if strict else dist <= F.lit(cutoff)
    drop = ["cx", "cy", "cz", *counts]
    return pairs.withColumn("distance", dist).filter(keep).drop(*drop)


def _ca(atom_frames: DataFrame) -> DataFrame:
    return atom_frames.filter(F.col("atom_name") == "CA").select(
        "run_id", "frame_id", "atom_id", "residue_id", "x", "y", "z"
    )


def contact_map_ca(atom_frames: DataFrame, cutoff: float = CONTACT_CUTOFF) -> DataFrame:
    """Pairs of CA atoms within ``cutoff`` in every valid frame."""
    ca = _ca(atom_frames).drop("residue_id")
    pairs = neighbour_pairs(ca, ca, cutoff, ["run_id", "frame_id"], same_set=True)
    return pairs.select(
        "run_id", "frame_id", F.col("atom_id_a").alias("atom_a"), F.col("atom_id_b").alias("atom_b"), "distance"
    )


def native_contact_fraction(atom_frames: DataFrame, cutoff: float = CONTACT_CUTOFF, min_separation: int = 3) -> DataFrame:
    """Share of each run's first-frame CA contacts still formed in every frame.

    Native pairs come from a cell-list search of the reference frame alone;
    every frame's distances are then computed for those pairs only, with two
    equi-joins keyed by atom.
    """
    ca = _ca(atom_frames)
    first = ca.groupBy("run_id").agg(F.min("frame_id").alias("ref_frame"))
    ref = ca.join(F.broadcast(first), "run_id").filter(F.col("frame_id") == F.col("ref_frame")).drop("ref_frame")
    native = neighbour_pairs(ref, ref, cutoff, ["run_id", "frame_id"], same_set=True).filter(
        F.abs(F.col("residue_id_a") - F.col("residue_id_b")) >= min_separation
    ).select("run_id", F.col("atom_id_a").alias("atom_a"), F.col("atom_id_b").alias("atom_b"))
    pts = ca.select("run_id", "frame_id", "atom_id", *[_d(c).alias(c) for c in "xyz"])
    a = pts.join(
        bounded_broadcast(native).withColumnRenamed("atom_a", "atom_id"), ["run_id", "atom_id"]
    ).select("run_id", "frame_id", "atom_b", *[F.col(c).alias(f"a{c}") for c in "xyz"])
    b = pts.withColumnRenamed("atom_id", "atom_b")
    ab = a.join(b, ["run_id", "frame_id", "atom_b"])
    dist = F.sqrt(sum((F.col(c) - F.col(f"a{c}")) * (F.col(c) - F.col(f"a{c}")) for c in "xyz"))
    per = ab.groupBy("run_id", "frame_id").agg(
        F.count(F.lit(1)).alias("n_native"), F.count(F.when(dist <= F.lit(cutoff), 1)).alias("n_formed")
    )
    return per.select(
        "run_id", "frame_id", "n_native", "n_formed", (F.col("n_formed") / F.col("n_native")).alias("q")
    )


def _count_pairs(rows: DataFrame, find: Callable[..., tuple[np.ndarray, np.ndarray]], names: tuple[str, str]) -> DataFrame:
    """``run_id``, two ids and ``n_frames``: in how many frames ``find`` gives that pair of ids.

    ``rows`` has a ``run_id`` and lists, which ``find`` gets for each frame.  Pairs are
    counted where their frames are, so only counts are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(list)
            for run, *frame in zip(batch.column(0).to_pylist(), *map(lists, batch.columns[1:]), strict=True):
                first, second = find(*frame)
                found[run].append(np.unique((first << 32) | second))
            for run, pairs in found.items():
                pair, n = np.unique(np.concatenate(pairs), return_counts=True)
                columns = [np.full(len(pair), run), pair >> 32, pair & 0xFFFFFFFF, n]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["run_id", *names, "n_frames"])

    counts = rows.mapInArrow(count, f"run_id long, {names[0]} long, {names[1]} long, n_frames long")
    return counts.groupBy("run_id", *names).agg(F.sum("n_frames").alias("n_frames"))


def _with_share(counts: DataFrame, frames: DataFrame, count: str, share: str) -> DataFrame:
    """``counts`` with their number of frames named ``count``, and its ``share`` of the run's frames."""
    totals = frames.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"))
    rows = counts.withColumnRenamed("n_frames", count).join(F.broadcast(totals), "run_id")
    return rows.withColumn(share, F.col(count) / F.col("total")).drop("total")


def residue_contact_frequency(frames: DataFrame, topology: DataFrame, cutoff: float = RESIDUE_CONTACT_CUTOFF) -> DataFrame:
    """Share of a run's valid frames in which each pair of non-water residues touch."""
    atoms = topology.filter(F.col("residue_name") != WATER_RESIDUE).select("system_id", "atom_id", "residue_id")
    rows = beside_frames(frames, atoms, "atom_id", ["run_id"]).select("run_id", "coordinates", "items.atom_id", "items.residue_id")

    def touching(coordinates: np.ndarray, atom: np.ndarray, residue: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i, j = close_pairs(points(coordinates, atom), cutoff)
        once = residue[i] < residue[j]
        return residue[i[once]], residue[j[once]]

    return _with_share(_count_pairs(rows, touching, ("residue_a", "residue_b")), frames, "frames_in_contact", "fraction")


def _boxed(atom_frames: DataFrame) -> DataFrame:
    """Atom frames with ``box_a/b/c`` from ``cell_lengths`` (null without a box)."""
    return atom_frames.withColumns({f"box_{e}": F.get("cell_lengths", i) for i, e in enumerate("abc")})


def ion_water_coordination(atom_frames: DataFrame, cutoff: float = ION_SHELL_CUTOFF) -> DataFrame:
    """Water oxygens within ``cutoff`` of every ion in every valid frame.

    ``atom_frames`` carries ``cell_lengths``; boxed frames use minimum-image
    distances.
    """
    af = _boxed(atom_frames)
    cols = ["run_id", "frame_id", "atom_id", "x", "y", "z", "box_a", "box_b", "box_c"]
    ions = af.filter(is_ion())
    waters = af.filter(is_water_oxygen())
    pairs = neighbour_pairs(ions.select(*cols), waters.select(*cols), cutoff, ["run_id", "frame_id"], periodic=True)
    counts = pairs.groupBy("run_id", "frame_id", F.col("atom_id_a").alias("atom_id")).agg(
        F.count(F.lit(1)).alias("n_water")
    )
    return ions.select("run_id", "frame_id", "atom_id", "atom_name").join(
        counts, ["run_id", "frame_id", "atom_id"], "left"
    ).select(
        "run_id", "frame_id", "atom_id", "atom_name", F.coalesce("n_water", F.lit(0)).cast("long").alias("n_water")
    )


def periodic_distances(at: np.ndarray, box: np.ndarray, reach: float) -> Iterator[np.ndarray]:
    """Minimum-image distances below ``reach`` of all pairs of points in a periodic box, in portions.

    The box is cut into cells of at least ``reach``, and points only meet those of cells next to their own.
    """
    cells = np.maximum(1, np.floor(box / reach)).astype(np.int64)
    cell = np.minimum(((at - box * np.floor(at / box)) / (box / cells)).astype(np.int64), cells - 1)
    if cells.max() <= 2:  # All cells touch.
        cell, cells = cell * 0, np.ones(3, np.int64)
    key = np.ravel_multi_index(cell.T, cells)
    order = np.argsort(key, kind="stable")
    at, cell, key = at[order], cell[order], key[order]
    for step in product(*[sorted({-1 % n, 0, 1 % n}) for n in cells.tolist()]):
        other = np.ravel_multi_index(((cell + step) % cells).T, cells)
        # Each pair once: a point meets only those that come after it.
        first = np.maximum(np.searchsorted(key, other, "left"), np.arange(1, len(at) + 1))
        n = np.maximum(np.searchsorted(key, other, "right") - first, 0)
        ends = np.cumsum(n)
        for rows in np.split(np.arange(len(at)), np.flatnonzero(np.diff(ends // PORTION_PAIRS)) + 1):
            i = np.repeat(rows, n[rows])
            j = np.arange(len(i)) + np.repeat(first[rows] - np.cumsum(n[rows]) + n[rows], n[rows])
            away = at[j] - at[i]
            away -= box * np.rint(away / box)
            distance = np.sqrt((away * away).sum(axis=1))
            yield distance[distance < reach]


def radial_distribution_water(frames: DataFrame, topology: DataFrame, bin_width: float = RDF_BIN_WIDTH, n_bins: int = RDF_BINS) -> DataFrame:
    """Radial distribution of water-oxygen pairs per run under minimum image.

    ``g`` for bin ``k`` is the mean over the run's boxed valid frames of
    ``count_k / (N (N - 1) / 2 * shell_k / V)``; frames where a bin is empty
    contribute zero, so the mean is a sum over pairs divided by the frame count.
    ``frames`` has a row per valid frame with its ``cell_lengths``.  Pairs are
    counted where their frame is read, and only a run's sums are shuffled.
    """
    edges = [F.get("cell_lengths", i) for i in range(3)]
    boxed = frames.filter(edges[0].isNotNull() & edges[1].isNotNull() & edges[2].isNotNull())
    oxygens = topology.filter(is_water_oxygen()).select("system_id", "atom_id")
    rows = beside_frames(boxed, oxygens, "atom_id", ["run_id", "cell_lengths"]).filter(F.size("items") >= 2)
    rows = rows.select("run_id", "coordinates", "items.atom_id", F.slice("cell_lengths", 1, 3).alias("box"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = {}
            for run, coordinates, atoms, box in zip(batch.column(0).to_pylist(), *map(lists, batch.columns[1:]), strict=True):
                counts = np.zeros(n_bins)
                for distances in periodic_distances(points(coordinates, atoms), box, bin_width * n_bins):
                    counts += np.bincount((distances / bin_width).astype(np.int64), minlength=n_bins + 1)[:n_bins]
                n_frames, total = sums.get((run, len(atoms)), (0, 0.0))
                sums[run, len(atoms)] = n_frames + 1, total + counts * box.prod()
            columns = [[run for run, _ in sums], [n for _, n in sums], [n for n, _ in sums.values()]]
            totals = pa.array([total for _, total in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], totals], ["run_id", "n_water", "n_frames", "sums"])

    counted = rows.mapInArrow(count, "run_id long, n_water long, n_frames long, sums array<double>")
    counted = counted.select("run_id", "n_water", "n_frames", F.posexplode("sums").alias("bin", "count_volume"))
    totals = counted.groupBy("run_id", "bin").agg(*[f(c).alias(c) for f, c in ((F.max, "n_water"), (F.sum, "n_frames"), (F.sum, "count_volume"))])
    shell = F.lit(4.0 / 3.0 * math.pi * bin_width**3) * (F.pow(F.col("bin") + 1, 3) - F.pow(F.col("bin").cast("double"), 3))
    pairs_total = F.col("n_water") * (F.col("n_water") - 1) / 2.0
    return totals.select(
        "run_id",
        "bin",
        (F.col("bin") * F.lit(bin_width) + F.lit(bin_width / 2)).alias("r_mid"),
        (F.col("count_volume") / (F.col("n_frames") * pairs_total * shell)).alias("g"),
    )


# Geometric hydrogen-bond criterion: donor-acceptor distance and the angle at
# the hydrogen (donor-H...acceptor), in angstroms and degrees.
HBOND_DISTANCE = 3.5
HBOND_MIN_ANGLE = 135.0
# Element letters of atoms that can donate (with an attached H) or accept.
POLAR_ELEMENTS = ["N", "O"]


def hydrogen_owners(topology: DataFrame) -> DataFrame:
    """Each hydrogen's heavy atom: the nearest preceding non-H atom of its residue.

    Topologies list a heavy atom's hydrogens right after it, so the owner is
    found per residue on the topology (small), never on frames.
    """
    t = topology.withColumn("is_h", F.col("atom_name").startswith("H"))
    w = (
        Window.partitionBy("system_id", "residue_id")
        .orderBy("atom_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    t = t.withColumn("owner", F.max(F.when(~F.col("is_h"), F.col("atom_id"))).over(w))
    return t.filter(F.col("is_h") & F.col("owner").isNotNull()).select(
        "system_id", "atom_id", "residue_id", F.col("owner").alias("donor")
    )


def hydrogen_bond_occupancy(frames: DataFrame, topology: DataFrame) -> DataFrame:
    """Share of valid frames in which each donor-acceptor pair is hydrogen bonded.

    Donors are N or O atoms carrying a hydrogen; acceptors are N or O atoms of
    another residue.  A pair is bonded in a frame when the donor and acceptor
    are within ``HBOND_DISTANCE`` and, for at least one of the donor's
    hydrogens, the donor-H...acceptor angle is at least ``HBOND_MIN_ANGLE``.
    Returns ``run_id, donor, acceptor, frames_bonded, occupancy``.
    """
    polar = topology.filter(F.substring("atom_name", 1, 1).isin(POLAR_ELEMENTS))
    # An N or O atom has donor 0, a hydrogen the atom that carries it.
    atoms = polar.select("system_id", "atom_id", "residue_id", F.lit(0).cast("long").alias("donor")).unionByName(hydrogen_owners(topology))
    rows = beside_frames(frames, atoms, "atom_id", ["run_id"])
    rows = rows.select("run_id", "coordinates", "items.atom_id", "items.residue_id", "items.donor")

    def bonded(coordinates: np.ndarray, atom: np.ndarray, residue: np.ndarray, donor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heavy, residue = atom[donor == 0], residue[donor == 0]
        hydrogen, owner = atom[donor > 0], donor[donor > 0]
        if not len(heavy) or not len(hydrogen):
            return heavy[:0], heavy[:0]
        order = np.argsort(owner, kind="stable")
        hydrogen, owner = hydrogen[order], owner[order]
        at = points(coordinates, heavy)
        i, j = close_pairs(at, HBOND_DISTANCE)
        other = residue[i] != residue[j]
        i, j = i[other], j[other]
        first = np.searchsorted(owner, heavy[i], "left")
        n = np.searchsorted(owner, heavy[i], "right") - first
        own = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        i, j, h = np.repeat(i, n), np.repeat(j, n), points(coordinates, hydrogen[own])
        u, v = at[i] - h, at[j] - h
        angle = np.degrees(np.arctan2(np.linalg.norm(np.cross(u, v), axis=1), (u * v).sum(axis=1)))
        straight = angle >= HBOND_MIN_ANGLE
        return heavy[i[straight]], heavy[j[straight]]

    return _with_share(_count_pairs(rows, bonded, ("donor", "acceptor")), frames, "frames_bonded", "occupancy")
