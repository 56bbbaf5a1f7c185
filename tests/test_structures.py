"""Backbones and solutes against plain-Python versions of their definitions."""

import math

import brute
import numpy as np
from folders import data_dir
from trajframe.operators import backbone, solute
from trajframe.plans import jobs


def torsion(a, b, c, d):
    u, v, w = b - a, c - b, d - c
    n1, n2 = np.cross(u, v), np.cross(v, w)
    if not n1.any() or not n2.any():
        return None
    angle = math.degrees(math.atan2(np.linalg.norm(v) * (u @ n2), n1 @ n2))
    return angle + 360 if angle <= -180 else angle


def peptide(chains):
    """Topology rows of chains of residues (number, names of their atoms), and each atom's molecule."""
    topology, molecules, atom = [], [], 0
    for molecule, residues in enumerate(chains, 1):
        for residue, names in residues:
            for name in names:
                atom += 1
                topology.append((1, atom, name, residue, "GLY"))
                molecules.append((1, atom, molecule))
    return topology, molecules


TOPOLOGY = "system_id long, atom_id long, atom_name string, residue_id long, residue_name string"
FRAMES = "run_id long, frame_id long, system_id long, coordinates array<float>"


def frames_of(spark, rows):
    return spark.createDataFrame([(1, k, 1, np.asarray(at, float).ravel().tolist()) for k, at in enumerate(rows)], FRAMES)


def test_torsions_follow_neighbours_of_the_same_molecule(spark):
    whole = ["N", "CA", "C", "O"]
    # Residue 3 has no N, residue 6 has two CA, and residue 7 begins another molecule.
    chains = [[(1, whole), (2, whole), (3, ["CA", "C"]), (4, whole), (5, whole), (6, ["N", "CA", "CA", "C"])], [(7, whole), (8, whole)]]
    topology, molecules = peptide(chains)
    at = np.random.default_rng(2).normal(size=(3, len(topology), 3)).astype("f")
    residues = backbone.backbone_residues(spark.createDataFrame(topology, TOPOLOGY), spark.createDataFrame(molecules, "system_id long, atom_id long, molecule_id long"))
    found = {(r.frame_id, r.residue_id): (r.phi, r.psi) for r in backbone.backbone_torsions(frames_of(spark, at), residues).collect()}
    place = {(residue, name): k for k, (_, _, name, residue, _) in enumerate(topology)}
    assert {r for _, r in found} == {1, 2, 4, 5, 7, 8}
    for (frame, r), (phi, psi) in found.items():
        p = {key: at[frame, k].astype(float) for key, k in place.items()}
        before, after = r in (2, 5, 8), r in (1, 4, 7)
        expected = (
            torsion(p[r - 1, "C"], p[r, "N"], p[r, "CA"], p[r, "C"]) if before else None,
            torsion(p[r, "N"], p[r, "CA"], p[r, "C"], p[r + 1, "N"]) if after else None,
        )
        for a, b in zip((phi, psi), expected, strict=True):
            assert (a is None) == (b is None) and (a is None or abs(a - b) < 1e-6)


def brute_states(at, atoms, linked):
    """States from the definition, by trying all pairs of residues."""
    n = len(atoms)
    chain = np.cumsum(~np.array(linked))

    def step(i, k):
        return i + k if i is not None and 0 <= i + k < n and chain[i + k] == chain[i] else None

    def bond(i, j):
        if i is None or j is None or i == j or j == step(i, 1) or "H" not in atoms[j]:
            return False
        p, q = ({name: at[k].astype(float) for name, k in atoms[r].items()} for r in (i, j))
        if np.linalg.norm(p["CA"] - q["CA"]) > 9:
            return False
        far = [np.linalg.norm(p[a] - q[b]) for a, b in ("ON", "CH", "OH", "CN")]
        return min(far) > 0 and 27.888 * (1 / far[0] + 1 / far[1] - 1 / far[2] - 1 / far[3]) < -0.5

    bonds = {(i, j) for i in range(n) for j in range(n) if bond(i, j)}
    out = ["C"] * n
    for i in range(n):
        for j in range(n):
            if any(step(i, k) == j for k in range(-2, 3)):
                continue
            up, down = (lambda r, k: step(r, k)), (lambda r: step(r, -1))
            pairs = [((down(i), j), (j, up(i, 1))), ((down(j), i), (i, up(j, 1))), ((i, j), (j, i)), ((down(i), up(j, 1)), (down(j), up(i, 1)))]
            if any(a in bonds and b in bonds for a, b in pairs):
                out[i] = "E"
    for i in range(n):
        if step(i, -1) is not None and (step(i, -1), step(i, 3)) in bonds and (i, step(i, 4)) in bonds:
            out[i : i + 4] = "HHHH"
    return "".join(out)


def helix(n):
    """N, H, CA, C and O of an ideal helix: 100 degrees and 1.5 angstroms a residue."""
    shape = {"N": (1.55, -27.0, -0.9), "H": (1.7, -25.0, -1.9), "CA": (2.3, 0.0, 0.0), "C": (1.65, 26.0, 1.1), "O": (1.9, 21.0, 2.3)}
    turned = [(r, math.radians(100 * k + a), 1.5 * k + z) for k in range(n) for r, a, z in shape.values()]
    return np.array([(r * math.cos(a), r * math.sin(a), z) for r, a, z in turned])


def test_secondary_structure_follows_its_definition(spark):
    names = ["N", "H", "CA", "C", "O"]
    # Residue 9 is missing, and residue 5 has no hydrogen to give.
    numbers = [r for r in range(1, 25) if r != 9]
    topology, molecules = peptide([[(r, [n for n in names if (r, n) != (5, "H")]) for r in numbers]])
    keep = [5 * k + m for k, r in enumerate(numbers) for m, n in enumerate(names) if (r, n) != (5, "H")]
    random = np.random.default_rng(4)
    # In crowded random frames, all patterns of bonds occur.
    crowded = [np.repeat(random.uniform(0, 9, (23, 3)), 5, axis=0) + random.normal(0, 1.2, (115, 3)) for _ in range(12)]
    frames = [np.asarray(at, "f")[keep] for at in [helix(23), *crowded]]
    residues = backbone.backbone_residues(spark.createDataFrame(topology, TOPOLOGY), spark.createDataFrame(molecules, "system_id long, atom_id long, molecule_id long"), "O")
    found = {}
    for r in sorted(backbone.secondary_structure(frames_of(spark, frames), residues).collect(), key=lambda r: r.residue_id):
        found[r.frame_id] = found.get(r.frame_id, "") + r.state
    atoms = [{} for _ in numbers]
    for k, (_, _, name, residue, _) in enumerate(topology):
        atoms[numbers.index(residue)][name] = k
    linked = [k > 0 and numbers[k] == numbers[k - 1] + 1 for k in range(len(numbers))]
    assert found == {k: brute_states(at, atoms, linked) for k, at in enumerate(frames)}
    assert "HHHHHHHH" in found[0] and {"E", "H", "C"} <= set("".join(found.values()))


def test_exposed_area_of_spheres():
    def area(at, radii):
        return solute.exposed_area(np.array(at, float), np.array(radii, float), solute.sphere(solute.SPHERE_POINTS))

    def cap(r, other, apart):
        return 2 * math.pi * r * (r - (apart**2 + r**2 - other**2) / (2 * apart))

    a, b = 3.1, 2.6
    assert abs(area([(5, 5, 5)], [a]) / (4 * math.pi * a * a) - 1) < 1e-9
    for axis in np.eye(3), np.array([[0.6, 0.0, 0.8]]):
        for way in axis:
            two = 4 * math.pi * (a * a + b * b) - cap(a, b, 2.5) - cap(b, a, 2.5)
            assert abs(area([(0, 0, 0), 2.5 * way], [a, b]) / two - 1) < 0.02
            three = 4 * math.pi * (2 * a * a + b * b) - 2 * cap(a, b, 4) - 2 * cap(b, a, 4)
            assert abs(area([-4 * way, (0, 0, 0), 4 * way], [a, b, a]) / three - 1) < 0.02
    assert abs(area([(0, 0, 0), (0.2, 0, 0)], [3, 2]) / (36 * math.pi) - 1) < 1e-9
    # Three that all overlap, against many random directions.
    at, radii = np.array([(0, 0, 0), (2, 0.3, 0), (0.9, 2, 0.4)]), np.array([3.1, 2.9, 2.6])
    ways = np.random.default_rng(1).normal(size=(400_000, 3))
    ways /= np.linalg.norm(ways, axis=1)[:, None]
    expected = 0
    for k in range(3):
        on = at[k] + radii[k] * ways
        free = np.all([((on - at[j]) ** 2).sum(axis=1) >= radii[j] ** 2 for j in range(3) if j != k], axis=0)
        expected += 4 * math.pi * radii[k] ** 2 * free.mean()
    assert abs(area(at, radii) / expected - 1) < 0.02


def test_exposed_area_of_crowded_spheres():
    # Made-up atoms, packed so tightly that many have more neighbours than are tried first.
    random = np.random.default_rng(3)
    at, radii = random.uniform(0, 12, (150, 3)), random.choice([2.6, 2.95, 3.1], 150)
    ways, expected, n_neighbours = solute.sphere(solute.SPHERE_POINTS), 0, []
    for k in range(len(at)):
        others = np.arange(len(at)) != k
        on = at[k] + radii[k] * ways
        free = (((on[:, None] - at[others]) ** 2).sum(axis=2) >= radii[others] ** 2).all(axis=1)
        expected += 4 * math.pi * radii[k] ** 2 * free.mean()
        n_neighbours.append((np.linalg.norm(at[others] - at[k], axis=1) < radii[k] + radii[others]).sum())
    assert max(n_neighbours) > 2 * solute.FIRST_NEIGHBOURS
    assert abs(solute.exposed_area(at, radii, ways) / expected - 1) < 1e-9


def test_dry_trajectory_moves_frames_as_a_whole(spark, tmp_path):
    folder = data_dir("sf0.001")
    dry = jobs.dry_trajectory(spark, folder, str(tmp_path / "dry")).collect()
    kept, old = {}, {}
    for run, frame, atom, name, residue, residue_name, *at in brute.atom_frames(folder):
        if residue_name not in ("WAT", "Na+", "Cl-", "K+"):
            old.setdefault((run, frame), {})[atom] = (name, residue, residue_name, at)
    for r in dry:
        assert old[r.run_id, r.frame_id][r.source_atom_id][:3] == (r.atom_name, r.residue_id, r.residue_name)
        kept.setdefault((r.run_id, r.frame_id), {})[r.atom_id] = (r.source_atom_id, (r.x, r.y, r.z))
    assert kept.keys() == old.keys()
    for (run, frame), atoms in kept.items():
        source = sorted(old[run, frame])
        assert [atoms[k + 1][0] for k in range(len(atoms))] == source
        moved, before = np.array([atoms[k + 1][1] for k in range(len(atoms))]), np.array([old[run, frame][a][3] for a in source])
        start = min(f for r, f in old if r == run)
        goal = np.array([old[run, start][a][3] for a in source])
        if frame == start:
            assert np.array_equal(moved, before)
        assert np.allclose(np.linalg.norm(moved - moved[0], axis=1), np.linalg.norm(before - before[0], axis=1), atol=1e-6)
        # No small turn brings the frame closer to the first one.
        best = ((moved - goal) ** 2).sum()
        for i, j in ((0, 1), (1, 2), (0, 2)):
            for turn in (-0.01, 0.01):
                around = np.eye(3)
                around[[i, i, j, j], [i, j, i, j]] = math.cos(turn), -math.sin(turn), math.sin(turn), math.cos(turn)
                assert ((((moved - goal.mean(axis=0)) @ around + goal.mean(axis=0)) - goal) ** 2).sum() >= best - 1e-6


def test_average_structures_as_text(spark, tmp_path):
    folder = data_dir("sf0.01")
    lines = {}
    for r in jobs.average_structure_pdb(spark, folder, str(tmp_path / "out")).collect():
        lines.setdefault(r.request_id, {})[r.line_no] = r.line
    requests = {r["request_id"]: r for r in brute.load(folder, "analysis_requests")}
    assert lines
    for request, own in lines.items():
        text = [own[k] for k in range(len(own))]
        assert text[-1] == "END" and all(line.startswith("ATOM  ") for line in text[:-1])
        [file] = (tmp_path / "out" / requests[request]["output_path"] / "pdb").rglob("*.txt")
        assert file.read_text().splitlines() == text


def coordinate_scans(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return sum("FileScan" in line and "coordinates" in line.split("ReadSchema:")[-1] for line in plan.splitlines())


def test_requests_and_deviations_read_coordinates_once(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    folder = data_dir("sf0.001")
    for job in (jobs.distance_requests, jobs.angle_requests, jobs.dihedral_requests, jobs.minimum_image_distance_requests):
        assert coordinate_scans(job(spark, folder)) == 1
    # The first frames were found and stored before, in one more pass.
    for job in (jobs.rmsd_to_first_frame, jobs.aligned_rmsd_to_first_frame):
        assert coordinate_scans(job(spark, folder)) == 1
    spark.conf.unset("spark.sql.maxMetadataStringLength")
