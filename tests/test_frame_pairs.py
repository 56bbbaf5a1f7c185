"""Pairs of atoms within frames, next to plain loops over all pairs; no plan makes rows of single atoms."""

import math
import random
from collections import Counter
from itertools import combinations

from trajframe.operators import contacts as con

# System 1 has three residues and a water molecule, system 2 water alone.
ATOMS = [(1, "N", 1, "LYS"), (2, "H1", 1, "LYS"), (3, "H2", 1, "LYS"), (4, "O", 2, "GLY"), (5, "CA", 2, "GLY"), (6, "O1", 3, "SER"), (7, "HG", 3, "SER"), (8, "O", 4, "WAT")]
TOPOLOGY = "system_id long, atom_id long, atom_name string, residue_id long, residue_name string"
FRAMES = "run_id long, frame_id long, system_id long, coordinates array<float>"


def made_up_lab(spark, seed: int):
    rng = random.Random(seed)
    topology = [(1, *a) for a in ATOMS] + [(2, 1, "O", 1, "WAT")]
    frames = [(run, f, 1, [float(rng.randint(0, 24)) / 4 for _ in range(3 * len(ATOMS))]) for run in (7, 8) for f in range(40)]
    frames.append((9, 0, 2, [0.0, 0.0, 0.0]))
    return frames, spark.createDataFrame(frames, FRAMES), spark.createDataFrame(topology, TOPOLOGY)


def at(coordinates, atom):
    return coordinates[3 * atom - 3 : 3 * atom]


def makes_atom_rows(df) -> bool:
    return "Generate" in df._jdf.queryExecution().optimizedPlan().toString()


def test_residue_contacts(spark):
    frames, rows, topology = made_up_lab(spark, 1)
    want = Counter()
    for run, _, system, xyz in frames:
        solute = [a for a in ATOMS if a[3] != "WAT"] if system == 1 else []
        near = {(run, a[2], b[2]) for a, b in combinations(solute, 2) if a[2] < b[2] and math.dist(at(xyz, a[0]), at(xyz, b[0])) <= 4}
        want.update(near)
    out = con.residue_contact_frequency(rows, topology)
    assert not makes_atom_rows(out)
    assert {tuple(r) for r in out.collect()} == {(*pair, n, n / 40) for pair, n in want.items()}


def test_hydrogen_bonds(spark):
    frames, rows, topology = made_up_lab(spark, 2)
    want = Counter()
    for run, _, system, xyz in frames:
        bonds = set()
        for donor, hydrogen in [(1, 2), (1, 3), (6, 7)] if system == 1 else []:
            for acceptor in {1, 4, 6, 8} - {donor}:
                d, h, a = at(xyz, donor), at(xyz, hydrogen), at(xyz, acceptor)
                u, v = [p - q for p, q in zip(d, h)], [p - q for p, q in zip(a, h)]
                size = math.hypot(*u) * math.hypot(*v)
                if math.dist(d, a) <= 3.5 and size and sum(p * q for p, q in zip(u, v)) / size < math.cos(math.radians(135)):
                    bonds.add((run, donor, acceptor))
        want.update(bonds)
    out = con.hydrogen_bond_occupancy(rows, topology)
    assert want and not makes_atom_rows(out)
    assert {tuple(r) for r in out.collect()} == {(*pair, n, n / 40) for pair, n in want.items()}
