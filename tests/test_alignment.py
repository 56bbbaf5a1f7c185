"""Superposition jobs against a direct numpy Kabsch implementation."""

from collections import defaultdict

import brute
import numpy as np
from folders import data_dir

from trajframe.plans import jobs


def kabsch_fit(p, q):
    """Superpose p onto q with the best proper rotation and translation."""
    pc, qc = p.mean(0), q.mean(0)
    u, _, vt = np.linalg.svd((p - pc).T @ (q - qc))
    d = np.sign(np.linalg.det(vt.T @ u.T))
    r = vt.T @ np.diag([1, 1, d]) @ u.T
    return (r @ (p - pc).T).T + qc


def frames_by_run(d):
    fr = defaultdict(dict)
    for r in brute.atom_frames(d):
        fr[(r[0], r[1])][r[2]] = np.array(r[6:9], dtype=float)
    runs = defaultdict(list)
    for run, f in fr:
        runs[run].append(f)
    return fr, {k: sorted(v) for k, v in runs.items()}


def test_aligned_rmsd(spark):
    d = data_dir("sf0.01")
    fr, runs = frames_by_run(d)
    expected = {}
    for run, fs in runs.items():
        ids = sorted(fr[(run, fs[0])])
        q = np.array([fr[(run, fs[0])][i] for i in ids])
        for f in fs:
            p = np.array([fr[(run, f)][i] for i in ids])
            expected[(run, f)] = np.sqrt(((kabsch_fit(p, q) - q) ** 2).sum(1).mean())
    got = {(r.run_id, r.frame_id): r.rmsd for r in jobs.aligned_rmsd_to_first_frame(spark, d).collect()}
    plain = {(r.run_id, r.frame_id): r.rmsd for r in jobs.rmsd_to_first_frame(spark, d).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in expected)
    assert all(got[k] <= plain[k] + 1e-9 for k in got)


def test_iterative_rmsf(spark):
    d = data_dir("sf0.01")
    fr, runs = frames_by_run(d)
    expected = {}
    for run, fs in runs.items():
        ids = sorted(fr[(run, fs[0])])
        ps = [np.array([fr[(run, f)][i] for i in ids]) for f in fs]
        ref = ps[0]
        for _ in range(50):
            new = np.mean([kabsch_fit(p, ref) for p in ps], 0)
            moved = np.sqrt(((kabsch_fit(ref, new) - new) ** 2).sum(1).mean())
            ref = new
            if moved < 1e-4:
                break
        sup = [kabsch_fit(p, ref) for p in ps]
        rm = np.sqrt(np.mean([((s - ref) ** 2).sum(1) for s in sup], 0))
        expected.update({(run, a): rm[i] for i, a in enumerate(ids)})
    got = {(r.run_id, r.atom_id): r.rmsf for r in jobs.iterative_aligned_rmsf(spark, d).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) <= 1e-3 * max(expected[k], 1e-6) for k in expected)
