"""Geometry, request and contact jobs against brute-force Python versions."""

import math
import re
from collections import defaultdict

import brute
import pytest
from folders import data_dir

from trajframe.operators import displacement
from trajframe.plans import jobs

FOLDER = "sf0.01"
MODES = ["Distance", "Angle", "Dihedral", "AverageStructure", "GeneratePDB", "Mask"]


@pytest.fixture(scope="module")
def af():
    rows = brute.atom_frames(data_dir(FOLDER))
    frames = defaultdict(dict)
    for r in rows:
        frames[(r[0], r[1])][r[2]] = r
    return rows, frames


@pytest.fixture(scope="module")
def boxes():
    out = {}
    for k, r in brute.numbered_frames(data_dir(FOLDER)).items():
        out[k] = r["cell_lengths"]
    return out


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def brute_requests(d):
    val = brute.validation(d)
    runs = {r["run_id"]: r for r in brute.load(d, "md_runs")}
    out = {}
    for q in brute.load(d, "analysis_requests"):
        mode = (q["mode"] or "").strip().lower()
        mode_norm = next((m for m in MODES if m.lower() == mode), None)
        reason = None
        run = runs.get(q["run_id"])
        v = val.get(run["system_id"]) if run else None
        ids = None
        target = (q["target"] or "").strip().lower() if q["target"] is not None else None
        n_pts = {"Distance": 2, "Angle": 3, "Dihedral": 4}.get(mode_norm)
        if mode_norm is None:
            reason = "unknown_mode"
        elif v is None or not v[0]:
            reason = "no_topology"
        elif n_pts and target not in ("a", "m"):
            reason = "bad_target"
        elif n_pts:
            toks = [t.strip() for t in q["ids"].split(",")] if q["ids"] is not None else None
            if toks is None or len(toks) != n_pts or not all(re.fullmatch(r"[+-]?[0-9]+", t) for t in toks):
                reason = "bad_ids"
            else:
                ids = [int(t) for t in toks]
                limit = v[2] if target == "a" else v[3]
                if any(i < 1 or i > limit for i in ids):
                    reason = "id_out_of_range"
        if reason is None and mode_norm == "Mask" and (q["mask"] is None or not q["mask"].strip()):
            reason = "missing_mask"
        if reason is None and q["frame_from"] is not None and q["frame_to"] is not None and q["frame_to"] < q["frame_from"]:
            reason = "bad_range"
        out[q["request_id"]] = dict(q, mode_norm=mode_norm, reason=reason, id_list=ids, target_norm=target)
    return out


def test_request_validation(spark):
    d = data_dir(FOLDER)
    expected = {k: (v["mode_norm"], v["reason"] is None, v["reason"]) for k, v in brute_requests(d).items()}
    got = {r.request_id: (r.mode_norm, r.accepted, r.reason) for r in jobs.request_validation(spark, d).collect()}
    assert got == expected


def _points(req, frame_atoms, k):
    ids = req["id_list"]
    pts = []
    for i in ids:
        if req["target_norm"] == "a":
            r = frame_atoms[i]
            pts.append((float(r[6]), float(r[7]), float(r[8])))
        else:
            atoms = [r for r in frame_atoms.values() if r[4] == i]
            pts.append(tuple(sum(float(a[6 + c]) for a in atoms) / len(atoms) for c in range(3)))
    return pts


def _in_range(req, f):
    return (req["frame_from"] is None or f >= req["frame_from"]) and (req["frame_to"] is None or f <= req["frame_to"])


def _sub(a, b):
    return tuple(x - y for x, y in zip(a, b))


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def _norm(a):
    return math.sqrt(_dot(a, a))


def test_geometry_requests(spark, af):
    d = data_dir(FOLDER)
    _, frames = af
    reqs = brute_requests(d)
    exp_d, exp_a, exp_h = {}, {}, {}
    for rid, q in reqs.items():
        if q["reason"] is not None or q["mode_norm"] not in ("Distance", "Angle", "Dihedral"):
            continue
        for (run, f), atoms in frames.items():
            if run != q["run_id"] or not _in_range(q, f):
                continue
            p = _points(q, atoms, len(q["id_list"]))
            if q["mode_norm"] == "Distance":
                exp_d[(rid, f)] = _norm(_sub(p[1], p[0]))
            elif q["mode_norm"] == "Angle":
                u, v = _sub(p[0], p[1]), _sub(p[2], p[1])
                exp_a[(rid, f)] = (
                    math.degrees(math.atan2(_norm(_cross(u, v)), _dot(u, v))) if _norm(u) > 0 and _norm(v) > 0 else None
                )
            else:
                b1, b2, b3 = _sub(p[1], p[0]), _sub(p[2], p[1]), _sub(p[3], p[2])
                n1, n2 = _cross(b1, b2), _cross(b2, b3)
                val = None
                if _norm(n1) > 0 and _norm(n2) > 0:
                    val = math.degrees(math.atan2(_norm(b2) * _dot(b1, n2), _dot(n1, n2)))
                    if val <= -180:
                        val += 360
                exp_h[(rid, f)] = val
    got_d = {(r.request_id, r.frame_id): r.distance for r in jobs.distance_requests(spark, d).collect()}
    got_a = {(r.request_id, r.frame_id): r.angle_deg for r in jobs.angle_requests(spark, d).collect()}
    got_h = {(r.request_id, r.frame_id): r.dihedral_deg for r in jobs.dihedral_requests(spark, d).collect()}
    for got, exp in ((got_d, exp_d), (got_a, exp_a), (got_h, exp_h)):
        assert set(got) == set(exp)
        assert all(close(got[k], exp[k]) for k in exp)


def test_pdb_requests_over_selected_atoms(spark):
    from pyspark.sql import functions as F

    from trajframe.plans import requests as rq
    from trajframe.plans.lab import Lab

    lab = Lab(spark, data_dir(FOLDER))
    masks_as_pdb = rq.accepted(lab.checked_requests, "Mask").withColumn("mode_norm", F.lit("GeneratePDB"))
    blank = masks_as_pdb.limit(1).withColumns(
        {"request_id": F.col("request_id") + 100000, "mask": F.lit("  "), "frame_from": F.lit(None).cast("long")}
    )
    ranged = masks_as_pdb.limit(1).withColumns(
        {"request_id": F.col("request_id") + 200000, "frame_from": F.lit(2).cast("long"), "frame_to": F.lit(4).cast("long")}
    )
    checked = masks_as_pdb.unionByName(blank).unionByName(ranged)
    selected = rq.masked_topology(checked, lab.topology, "GeneratePDB", empty_means_all=True)
    narrow = rq.generate_pdb_requests(lab.atom_frames(topology=selected), lab.frame_validation, checked, lab.topology)
    full = rq.generate_pdb_requests(lab.atom_frames(), lab.frame_validation, checked, lab.topology)
    got = sorted(map(tuple, narrow.collect()))
    assert len({r[0] for r in got}) >= 3
    assert got == sorted(map(tuple, full.collect()))
    assert got == sorted(map(tuple, rq.generate_pdb_from_frames(lab.valid_frames(), checked, lab.topology).collect()))


def test_minimum_image_distances(spark, af, boxes):
    d = data_dir(FOLDER)
    _, frames = af
    expected = {}
    for rid, q in brute_requests(d).items():
        if q["reason"] is not None or q["mode_norm"] != "Distance":
            continue
        for (run, f), atoms in frames.items():
            box = boxes[(run, f)]
            if run != q["run_id"] or not _in_range(q, f) or box is None or any(v is None for v in box):
                continue
            p = _points(q, atoms, 2)
            expected[(rid, f)] = _norm(_min_image(_sub(p[1], p[0]), box))
    got = {(r.request_id, r.frame_id): r.distance for r in jobs.minimum_image_distance_requests(spark, d).collect()}
    assert expected
    assert set(got) == set(expected)
    assert all(close(got[k], expected[k]) for k in expected)


def test_mask_requests(spark, af):
    d = data_dir(FOLDER)
    rows, _ = af
    reqs = brute_requests(d)
    expected = set()
    for rid, q in reqs.items():
        if q["reason"] is not None or q["mode_norm"] != "Mask":
            continue
        mask = q["mask"]
        if "@" in mask:
            res, at = mask.split("@", 1)
            res, at = res.split(), at.split()
        else:
            res, at = None, mask.split()
        for r in rows:
            if r[0] == q["run_id"] and _in_range(q, r[1]) and r[3] in at and (res is None or r[5] in res):
                expected.add((rid, r[1], r[2]))
    got = {(r.request_id, r.frame_id, r.atom_id) for r in jobs.mask_requests(spark, d).collect()}
    assert got == expected


def test_per_atom_statistics(spark, af):
    d = data_dir(FOLDER)
    rows, frames = af
    by_atom = defaultdict(list)
    for r in rows:
        by_atom[(r[0], r[2])].append([float(v) for v in r[6:9]])
    avg = {k: [sum(p[c] for p in v) / len(v) for c in range(3)] for k, v in by_atom.items()}
    rmsf = {
        k: math.sqrt(sum(sum((p[c] - avg[k][c]) ** 2 for c in range(3)) for p in v) / len(v)) for k, v in by_atom.items()
    }
    got_avg = {(r.run_id, r.atom_id): [r.x, r.y, r.z] for r in jobs.average_structure(spark, d).collect()}
    got_rmsf = {(r.run_id, r.atom_id): r.rmsf for r in jobs.rmsf_per_atom(spark, d).collect()}
    assert set(got_avg) == set(avg)
    assert all(close(a, b) for k in avg for a, b in zip(got_avg[k], avg[k]))
    assert all(abs(got_rmsf[k] - rmsf[k]) < 1e-6 for k in rmsf)


def test_per_frame_statistics(spark, af):
    d = data_dir(FOLDER)
    _, frames = af
    first = {}
    for (run, f) in frames:
        first[run] = min(first.get(run, f), f)
    rg, rmsd = {}, {}
    for (run, f), atoms in frames.items():
        pts = [[float(v) for v in r[6:9]] for r in atoms.values()]
        c = [sum(p[i] for p in pts) / len(pts) for i in range(3)]
        rg[(run, f)] = math.sqrt(sum(sum((p[i] - c[i]) ** 2 for i in range(3)) for p in pts) / len(pts))
        ref = frames[(run, first[run])]
        rmsd[(run, f)] = math.sqrt(
            sum(sum((float(atoms[a][6 + i]) - float(ref[a][6 + i])) ** 2 for i in range(3)) for a in atoms) / len(atoms)
        )
    got_rg = {(r.run_id, r.frame_id): r.rg for r in jobs.radius_of_gyration(spark, d).collect()}
    got_rmsd = {(r.run_id, r.frame_id): r.rmsd for r in jobs.rmsd_to_first_frame(spark, d).collect()}
    assert set(got_rg) == set(rg) and set(got_rmsd) == set(rmsd)
    assert all(close(got_rg[k], rg[k]) for k in rg)
    assert all(abs(got_rmsd[k] - rmsd[k]) < 1e-9 for k in rmsd)


def test_msd(spark, af):
    d = data_dir(FOLDER)
    _, frames = af
    acc = defaultdict(lambda: [0.0, 0, set()])
    for (run, f), atoms in frames.items():
        for lag in range(1, 11):
            other = frames.get((run, f + lag))
            if other is None:
                continue
            for a, r in atoms.items():
                o = other[a]
                acc[(run, lag)][0] += sum((float(o[6 + i]) - float(r[6 + i])) ** 2 for i in range(3))
                acc[(run, lag)][1] += 1
                acc[(run, lag)][2].add(f)
    got = {(r.run_id, r.lag): (r.msd, r.n_pairs) for r in jobs.mean_squared_displacement(spark, d).collect()}
    assert set(got) == set(acc)
    for k, (s, n, fs) in acc.items():
        assert close(got[k][0], s / n) and got[k][1] == len(fs)


def moved_since(frames):
    """Each atom's distance from the frame before, which may be many ids away."""
    out = {}
    for run, f in frames:
        before = max((g for r, g in frames if r == run and g < f), default=None)
        if before is not None:
            for a, r in frames[run, f].items():
                out[run, f, a] = (before, math.dist(map(float, r[6:9]), map(float, frames[run, before][a][6:9])))
    return out


def test_displacement(spark, af):
    got = {(r.run_id, r.frame_id, r.atom_id): (r.prev_frame_id, r.displacement) for r in jobs.displacement_per_frame(spark, data_dir(FOLDER)).collect()}
    expected = moved_since(af[1])
    assert set(got) == set(expected)
    assert all(got[k][0] == before and close(got[k][1], d) for k, (before, d) in expected.items())


@pytest.mark.parametrize("ids", [range(12), [1, 2, 9, 10, 11, 40], [5]])
def test_displacement_across_blocks(spark, monkeypatch, ids):
    monkeypatch.setattr(displacement, "BLOCK_FRAMES", 3)
    monkeypatch.setattr(displacement, "CHUNK_ATOMS", 2)

    def place(f, a):
        return [float((f * f * a + k * f) % 17) for k in range(3)]

    rows = [("r", f, [x for a in range(1, 6) for x in place(f, a)]) for f in ids]
    table = spark.createDataFrame(rows, "run_id string, frame_id long, coordinates array<float>")
    frames = {("r", f): {a: [0] * 6 + place(f, a) for a in range(1, 6)} for f in ids}
    got = {(r.run_id, r.frame_id, r.atom_id): (r.prev_frame_id, r.displacement) for r in displacement.displacement_per_frame(table).collect()}
    expected = moved_since(frames)
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    squares = {}
    for lag in range(1, 8):
        pairs = [(f, f - lag) for f in ids if f - lag in ids]
        if pairs:
            squares[lag] = (sum(math.dist(place(f, a), place(g, a)) ** 2 for f, g in pairs for a in range(1, 6)) / len(pairs) / 5, len(pairs))
    got = {r.lag: (r.msd, r.n_pairs) for r in displacement.mean_squared_displacement(table, max_lag=7).collect()}
    assert got.keys() == squares.keys() and all(got[k] == pytest.approx(squares[k]) for k in got)


def _min_image(delta, box):
    return [dl - b * round(dl / b) for dl, b in zip(delta, box)]


def test_contacts(spark, af, boxes):
    d = data_dir(FOLDER)
    _, frames = af
    exp_map, exp_ion = set(), {}
    for (run, f), atoms in frames.items():
        ca = [r for r in atoms.values() if r[3] == "CA"]
        for i, a in enumerate(ca):
            for b in ca[i + 1 :]:
                dist = _norm(_sub([float(v) for v in b[6:9]], [float(v) for v in a[6:9]]))
                if dist <= 8.0:
                    exp_map.add((run, f, min(a[2], b[2]), max(a[2], b[2])))
        box = boxes[(run, f)]
        waters = [r for r in atoms.values() if r[3] == "O" and r[5] == "WAT"]
        for ion in (r for r in atoms.values() if r[3] in ("Na+", "Cl-", "K+")):
            n = 0
            for w in waters:
                delta = _sub([float(v) for v in w[6:9]], [float(v) for v in ion[6:9]])
                if box is not None:
                    delta = _min_image(delta, box)
                if _norm(delta) <= 3.5:
                    n += 1
            exp_ion[(run, f, ion[2])] = n
    got_map = {(r.run_id, r.frame_id, r.atom_a, r.atom_b) for r in jobs.contact_map_ca(spark, d).collect()}
    got_ion = {(r.run_id, r.frame_id, r.atom_id): r.n_water for r in jobs.ion_water_coordination(spark, d).collect()}
    assert got_map == exp_map
    assert got_ion == exp_ion


def test_chain_ends_and_native_contacts(spark, af):
    d = data_dir(FOLDER)
    _, frames = af
    by_run = defaultdict(dict)
    for (run, f), atoms in frames.items():
        by_run[run][f] = {a: r for a, r in atoms.items() if r[3] == "CA"}
    exp_ends, exp_q = {}, {}
    for run, fs in by_run.items():
        ids = sorted({a for atoms in fs.values() for a in atoms})
        if len(ids) >= 2:
            lo, hi = ids[0], ids[-1]
            for f, atoms in fs.items():
                if lo in atoms and hi in atoms:
                    p = [float(v) for v in atoms[lo][6:9]]
                    q = [float(v) for v in atoms[hi][6:9]]
                    exp_ends[(run, f)] = (lo, hi, _norm(_sub(q, p)))
        ref = fs[min(fs)]
        native = []
        for a in sorted(ref):
            for b in sorted(ref):
                if a < b and abs(ref[a][4] - ref[b][4]) >= 3:
                    pa = [float(v) for v in ref[a][6:9]]
                    pb = [float(v) for v in ref[b][6:9]]
                    if _norm(_sub(pb, pa)) <= 8.0:
                        native.append((a, b))
        if not native:
            continue
        for f, atoms in fs.items():
            formed = sum(
                1
                for a, b in native
                if _norm(_sub([float(v) for v in atoms[b][6:9]], [float(v) for v in atoms[a][6:9]])) <= 8.0
            )
            exp_q[(run, f)] = (len(native), formed)
    got_ends = {(r.run_id, r.frame_id): (r.atom_a, r.atom_b, r.distance) for r in jobs.chain_end_to_end_distance(spark, d).collect()}
    got_q = {(r.run_id, r.frame_id): (r.n_native, r.n_formed, r.q) for r in jobs.native_contact_fraction(spark, d).collect()}
    assert set(got_ends) == set(exp_ends)
    for k, (lo, hi, dist) in exp_ends.items():
        assert got_ends[k][:2] == (lo, hi)
        assert close(got_ends[k][2], dist)
    assert set(got_q) == set(exp_q)
    for k, (n, formed) in exp_q.items():
        assert got_q[k] == (n, formed, formed / n)


def test_radial_distribution(spark, af, boxes):
    d = data_dir(FOLDER)
    _, frames = af
    acc = defaultdict(lambda: [0.0] * 100)
    nframes = defaultdict(int)
    nwater = {}
    for (run, f), atoms in frames.items():
        box = boxes[(run, f)]
        if box is None:
            continue
        waters = [r for r in atoms.values() if r[3] == "O" and r[5] == "WAT"]
        nwater[run] = len(waters)
        if len(waters) < 2:
            continue
        nframes[run] += 1
        vol = box[0] * box[1] * box[2]
        for i, a in enumerate(waters):
            for b in waters[i + 1 :]:
                dist = _norm(_min_image(_sub([float(v) for v in b[6:9]], [float(v) for v in a[6:9]]), box))
                if dist < 10:
                    acc[run][int(dist // 0.1)] += vol
    got = {(r.run_id, r.bin): r.g for r in jobs.radial_distribution_water(spark, d).collect()}
    expected = {}
    for run, n in nframes.items():
        npairs = nwater[run] * (nwater[run] - 1) / 2
        for k in range(100):
            shell = 4.0 / 3.0 * math.pi * 0.001 * ((k + 1) ** 3 - k**3)
            expected[(run, k)] = acc[run][k] / (n * npairs * shell)
    assert set(got) == set(expected)
    assert all(close(got[k], expected[k]) for k in expected)


def test_hydrogen_bonds(spark, af):
    d = data_dir(FOLDER)
    _, frames = af
    topo = brute.topology(d)
    runs = {r["run_id"]: r["system_id"] for r in brute.load(d, "md_runs")}
    n_frames = defaultdict(int)
    bonded = defaultdict(int)
    for (run, f), atoms in frames.items():
        n_frames[run] += 1
        owner = {}
        last_heavy = {}
        for a in sorted(topo[runs[run]]):
            name, res, _ = topo[runs[run]][a]
            if name.startswith("H"):
                if res in last_heavy:
                    owner[a] = last_heavy[res]
            else:
                last_heavy[res] = a
        hyd_of = defaultdict(list)
        for h, o in owner.items():
            hyd_of[o].append(h)
        polar = [r for r in atoms.values() if r[3][:1] in ("N", "O")]
        for dn in polar:
            if dn[2] not in hyd_of:
                continue
            for ac in polar:
                if ac[2] == dn[2] or ac[4] == dn[4]:
                    continue
                pd_ = [float(v) for v in dn[6:9]]
                pa = [float(v) for v in ac[6:9]]
                if _norm(_sub(pa, pd_)) > 3.5:
                    continue
                for h in hyd_of[dn[2]]:
                    ph = [float(v) for v in atoms[h][6:9]]
                    u, v = _sub(pd_, ph), _sub(pa, ph)
                    if math.degrees(math.atan2(_norm(_cross(u, v)), _dot(u, v))) >= 135.0:
                        bonded[(run, dn[2], ac[2])] += 1
                        break
    expected = {k: (n, n / n_frames[k[0]]) for k, n in bonded.items()}
    got = {(r.run_id, r.donor, r.acceptor): (r.frames_bonded, r.occupancy) for r in jobs.hydrogen_bond_occupancy(spark, d).collect()}
    assert set(got) == set(expected)
    assert all(got[k][0] == expected[k][0] and close(got[k][1], expected[k][1]) for k in expected)
