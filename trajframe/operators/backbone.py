"""Protein backbones: torsions along the chain and secondary structure.

A backbone residue has exactly one atom each named N, CA and C.  Its neighbours
are the backbone residues numbered just before and after it, in the same molecule
where molecules are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.functions.columns import dihedral_deg_expr
from trajframe.operators.frame_arrays import beside_frames, close_pairs, lists, points, position

#: Hydrogen bonds need CA atoms this close, in angstroms, and an energy below the limit, in kcal/mol.
BOND_REACH, BOND_ENERGY, CHARGES = 9.0, -0.5, 27.888
HELIX, STRAND, COIL = "HEC"


def backbone_residues(topology: DataFrame, molecules: DataFrame, *more_atoms: str) -> DataFrame:
    """One row per backbone residue: its atoms' ids by name, ``before`` and ``after``.

    ``more_atoms`` are names that also have to occur exactly once.  ``before``
    and ``after`` are the neighbours' rows of atom ids, or null.
    """
    names = ["N", "CA", "C", *more_atoms]
    once = [F.when(F.count(F.when(F.col("atom_name") == n, 1)) == 1, F.max(F.when(F.col("atom_name") == n, F.col("atom_id")))).alias(n) for n in [*names, "H"]]
    residues = topology.where(F.col("atom_name").isin(*names, "H")).groupBy("system_id", "residue_id", "residue_name").agg(*once).dropna(subset=names)
    owners = molecules.select("system_id", F.col("atom_id").alias("CA"), "molecule_id")
    residues = residues.join(owners, ["system_id", "CA"], "left")
    order = Window.partitionBy("system_id").orderBy("residue_id")
    this = F.struct("residue_id", "molecule_id", *names)

    def neighbour(row: Column, step: int) -> Column:
        return F.when((row["residue_id"] == F.col("residue_id") + step) & row["molecule_id"].eqNullSafe(F.col("molecule_id")), row)

    return residues.withColumns({"before": neighbour(F.lag(this).over(order), -1), "after": neighbour(F.lead(this).over(order), 1)})


def backbone_torsions(frames: DataFrame, residues: DataFrame) -> DataFrame:
    """``phi`` and ``psi`` of each backbone residue in each frame, in degrees.

    phi turns about N-CA and starts at the C before, psi about CA-C and ends
    at the N after; both are null where that neighbour is missing or a
    torsion isn't defined.  Only the five atoms of each residue are cut from a
    frame, in one pass over the frames.
    """
    atoms = residues.select("system_id", "residue_id", "residue_name", F.col("before.C").alias("c0"), F.col("N").alias("n1"), F.col("CA").alias("a1"), F.col("C").alias("c1"), F.col("after.N").alias("n2"))
    names = ["c0", "n1", "a1", "c1", "n2"]

    def cut(residue: Column) -> Column:
        return F.struct(residue["residue_id"].alias("residue_id"), residue["residue_name"].alias("residue_name"), *[position(residue[n]).alias(n) for n in names])

    rows = beside_frames(frames, atoms, "residue_id", ["run_id", "frame_id"])
    rows = rows.select("run_id", "frame_id", F.inline(F.transform("items", cut)))
    at = {n: tuple(F.col(f"{n}.{axis}") for axis in "xyz") for n in names}
    phi = dihedral_deg_expr(at["c0"], at["n1"], at["a1"], at["c1"])
    psi = dihedral_deg_expr(at["n1"], at["a1"], at["c1"], at["n2"])
    return rows.select("run_id", "frame_id", "residue_id", "residue_name", phi.alias("phi"), psi.alias("psi"))


class Chains:
    """Residues in order, cut into chains of neighbours, with the hydrogen bonds of one frame."""

    def __init__(self, linked: np.ndarray, acceptors: np.ndarray, donors: np.ndarray) -> None:
        """``linked`` tells whether a residue follows the one before it; bonds go from C=O to N-H."""
        self.n = len(linked)
        self.chain = np.cumsum(~linked)
        self.bonds = np.unique(acceptors * self.n + donors)

    def step(self, i: np.ndarray, k: int) -> np.ndarray:
        """The residue ``k`` steps on, or -1 where the chain ends before."""
        to = np.clip(i + k, 0, self.n - 1)
        return np.where((i >= 0) & (to == i + k) & (self.chain[to] == self.chain[i]), to, -1)

    def bonded(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether the C=O of residue i is bonded to the N-H of residue j."""
        return (i >= 0) & (j >= 0) & np.isin(i * self.n + j, self.bonds)

    def states(self) -> np.ndarray:
        """H, E or C for each residue."""
        a, b = self.bonds // self.n, self.bonds % self.n
        out = np.full(self.n, COIL)
        # A residue, its partner, and the second bond that makes them a bridge with the bond from a to b.
        bridges = [
            (self.step(a, 1), b, b, self.step(a, 2)),
            (b, self.step(a, 1), b, self.step(a, 2)),
            (a, b, b, a),
            (self.step(a, 1), self.step(b, -1), self.step(b, -2), self.step(a, 2)),
        ]
        for i, j, c, d in bridges:
            near = (self.chain[i] == self.chain[j]) & (np.abs(i - j) <= 2)
            out[i[(i >= 0) & (j >= 0) & ~near & self.bonded(c, d)]] = STRAND
        first = self.step(a, 1)
        turns = first[(first >= 0) & (self.step(a, 4) == b) & self.bonded(first, self.step(a, 5))]
        for k in range(4):
            out[turns + k] = HELIX
        return out


def hydrogen_bonds(n: np.ndarray, ca: np.ndarray, c: np.ndarray, o: np.ndarray, h: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(acceptor, donor) residues of all bonds; ``h`` is NaN where a residue has no hydrogen to give."""
    i, j = close_pairs(ca, BOND_REACH)
    possible = ~np.isnan(h[j, 0]) & ~((j == i + 1) & linked[j])
    i, j = i[possible], j[possible]
    on, ch, oh, cn = (np.sqrt(((x[i] - y[j]) ** 2).sum(axis=1)) for x, y in ((o, n), (c, h), (o, h), (c, n)))
    apart = (on > 0) & (ch > 0) & (oh > 0) & (cn > 0)
    i, j, on, ch, oh, cn = (x[apart] for x in (i, j, on, ch, oh, cn))
    strong = CHARGES * (1 / on + 1 / ch - 1 / oh - 1 / cn) < BOND_ENERGY
    return i[strong], j[strong]


def secondary_structure(frames: DataFrame, residues: DataFrame) -> DataFrame:
    """Helix (H), strand (E) or coil (C) for each backbone residue with one O atom, in each frame.

    Hydrogen bonds are found by their electrostatic energy.  Two in a row from
    a residue to the fourth after it make a helix of the four between;
    residues with a bridge of bonds to a part of the chain further on, or to
    another chain, are a strand.  ``residues`` come from
    :func:`backbone_residues` with the additional atom O.
    """
    fields = ["N", "CA", "C", "O", "H"]
    table = residues.select("system_id", "residue_id", "residue_name", F.col("before").isNotNull().alias("linked"), *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in fields])
    rows = beside_frames(frames, table, "residue_id", ["run_id", "frame_id"])
    rows = rows.select("run_id", "frame_id", "coordinates", "items.linked", *[F.col(f"items.{f}") for f in fields], "items.residue_id", "items.residue_name")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = []
            for coordinates, linked, *atoms in zip(*[lists(batch.column(k)) for k in range(2, 9)], strict=True):
                at = [points(coordinates, a) for a in atoms]
                at[4][atoms[4] == 0] = np.nan
                linked = linked.astype(bool)
                states.append("".join(Chains(linked, *hydrogen_bonds(*at, linked)).states()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(states, pa.string()), batch.column(9), batch.column(10)], ["run_id", "frame_id", "states", "ids", "names"])

    found = rows.mapInArrow(assign, "run_id long, frame_id long, states string, ids array<long>, names array<string>")
    out = found.select("run_id", "frame_id", F.inline(F.arrays_zip("ids", "names", F.split("states", "").alias("state"))))
    return out.toDF("run_id", "frame_id", "residue_id", "residue_name", "state")
