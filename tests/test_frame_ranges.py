"""Frame-range averages against a brute-force average over the same rows."""

import random
from collections import defaultdict

from trajframe.operators.geometry import frame_range_averages, frame_range_structures

AF_SCHEMA = (
    "run_id long, frame_id long, atom_id long, atom_name string, residue_id long, residue_name string, "
    "x float, y float, z float"
)
RANGE_SCHEMA = "request_id long, run_id long, frame_from long, frame_to long"


def brute(af_rows, range_rows):
    out = {}
    for req, run, lo, hi in range_rows:
        acc = defaultdict(list)
        for r in af_rows:
            if r[0] != run:
                continue
            if lo is not None and r[1] < lo:
                continue
            if hi is not None and r[1] > hi:
                continue
            acc[r[2]].append(r)
        for atom, rows in acc.items():
            n = len(rows)
            out[(req, atom)] = (
                rows[0][3],
                rows[0][4],
                rows[0][5],
                sum(r[6] for r in rows) / n,
                sum(r[7] for r in rows) / n,
                sum(r[8] for r in rows) / n,
                n,
            )
    return out


def run_case(spark, af_rows, range_rows):
    af = spark.createDataFrame(af_rows, AF_SCHEMA)
    ranges = spark.createDataFrame(range_rows, RANGE_SCHEMA)
    got = {
        (r.request_id, r.atom_id): (r.atom_name, r.residue_id, r.residue_name, r.x, r.y, r.z, r.n_frames)
        for r in frame_range_averages(af, ranges).collect()
    }
    # Values go through float32 in the table, so compare against the stored values.
    f32 = spark.createDataFrame(af_rows, AF_SCHEMA).collect()
    expected = brute([tuple(r) for r in f32], range_rows)
    assert set(got) == set(expected)
    for key, want in expected.items():
        have = got[key]
        assert have[:3] == want[:3]
        assert have[6] == want[6]
        for a, b in zip(have[3:6], want[3:6]):
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_ranges_with_odd_bounds(spark):
    rows = []
    # Made-up run 1: frames with gaps at 3 and 6; atom 3 is missing from frame 5.
    for f in [0, 1, 2, 4, 5, 7, 8, 9]:
        for a in (1, 2, 3):
            if (f, a) == (5, 3):
                continue
            rows.append((1, f, a, f"A{a}", 1 + a // 2, "RES", f * 1.5 + a, -f * 0.25 - a, 1000.0 + f))
    # Run 2 has frames but no requests; run 3 has a request but no frames.
    for f in range(10, 15):
        for a in (1, 2):
            rows.append((2, f, a, "CA", 1, "GLY", float(f), float(a), 0.0))
    ranges = [
        (1, 1, None, None),
        (2, 1, 2, 5),
        (3, 1, 3, 3),  # only a missing frame: no rows
        (4, 1, 0, 0),
        (5, 1, 4, None),
        (6, 1, None, 4),
        (7, 1, 2, 5),  # the same range twice
        (8, 1, 9, 100),
        (9, 1, 100, 200),  # past the last frame: no rows
        (10, 1, 5, 2),  # reversed: no rows
        (11, 1, -5, 1),
        (12, 3, None, None),
        (13, 1, 5, 5),  # atom 3 has no frame here
    ]
    run_case(spark, rows, ranges)


def test_random_overlapping_ranges(spark):
    rng = random.Random(7)
    for _ in range(3):
        rows = []
        ranges = []
        req = 0
        for run in range(1, 4):
            frames = sorted(rng.sample(range(0, 40), rng.randint(1, 15)))
            for f in frames:
                for a in range(1, 5):
                    if rng.random() < 0.1:
                        continue
                    rows.append(
                        (run, f, a, f"N{a}", a, "R", rng.uniform(-50, 50), rng.uniform(-50, 50), rng.uniform(-50, 50))
                    )
            for _ in range(rng.randint(0, 8)):
                lo = rng.choice([None, rng.randint(-2, 42)])
                hi = rng.choice([None, rng.randint(-2, 42)])
                req += 1
                ranges.append((req, run, lo, hi))
        if not ranges:
            continue
        run_case(spark, rows, ranges)


def test_whole_frames_give_the_same_averages(spark):
    rng = random.Random(11)
    topology = [(s, a, f"N{a}", 1 + a // 2, "RES") for s in (1, 2) for a in range(1, 4 + s)]
    rows, frames, ranges = [], [], []
    for run in range(1, 5):
        atoms = [t[1:] for t in topology if t[0] == 1 + run % 2]
        for f in rng.sample(range(30), 12):
            at = [[rng.uniform(-50, 50) for _ in "xyz"] for _ in atoms]
            rows += [(run, f, *atom, *xyz) for atom, xyz in zip(atoms, at, strict=True)]
            frames.append((run, f, [v for xyz in at for v in xyz]))
        for lo, hi in [(None, None), (5, 20), (5, 20), (7, 7), (40, 50), (20, 5), (None, 9), (12, None)]:
            ranges.append((len(ranges) + 1, run, 1 + run % 2, lo, hi))
    whole = spark.createDataFrame(frames, "run_id long, frame_id long, coordinates array<float>").repartition(3)
    asked = spark.createDataFrame(ranges, "request_id long, run_id long, system_id long, frame_from long, frame_to long")
    table = spark.createDataFrame(topology, "system_id long, atom_id long, atom_name string, residue_id long, residue_name string")
    # Small blocks, so that structures are put together from several.
    found = frame_range_structures(whole, asked, table, whole.select("run_id", "frame_id"), block_atoms=2)
    assert not any(word in found._jdf.queryExecution().optimizedPlan().toString() for word in ("Generate", "Window [sum(x"))
    got = {(r.request_id, r.atom_id): r for r in found.collect()}
    expected = brute(rows, [(request, run, lo, hi) for request, run, _, lo, hi in ranges])
    assert got.keys() == expected.keys()
    for key, (*names, x, y, z, n) in expected.items():
        r = got[key]
        assert [r.atom_name, r.residue_id, r.residue_name, r.n_frames] == [*names, n]
        assert max(abs(r.x - x), abs(r.y - y), abs(r.z - z)) < 1e-5
