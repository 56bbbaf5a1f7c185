"""PCA of CA motion against numpy; k-means against its own fixed point."""

from collections import defaultdict

import brute
import numpy as np
from folders import data_dir

from trajframe.operators import motions
from trajframe.plans import jobs


def ca_matrices(d):
    fr = defaultdict(dict)
    for r in brute.atom_frames(d):
        if r[3] == "CA":
            fr[r[0]].setdefault(r[1], {})[r[2]] = [float(v) for v in r[6:9]]
    out = {}
    for run, frames in fr.items():
        fs = sorted(frames)
        atoms = sorted(frames[fs[0]])
        out[run] = (fs, np.array([[c for a in atoms for c in frames[f][a]] for f in fs]))
    return out


def test_pca_matches_numpy(spark):
    d = data_dir("sf0.01")
    expected = {}
    for run, (fs, x) in ca_matrices(d).items():
        if len(fs) < 2:
            continue
        xc = x - x.mean(0)
        cov = xc.T @ xc / len(fs)
        vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
        tr = np.trace(cov)
        for k in range(min(3, cov.shape[0])):
            expected[(run, k + 1)] = (vals[k], vals[k] / tr if tr > 0 else 0.0)
    got = {(r.run_id, r.component): (r.variance, r.fraction) for r in jobs.pca_ca_motions(spark, d).collect()}
    assert set(got) == set(expected)
    for key, (v, f) in expected.items():
        assert abs(got[key][0] - v) <= 1e-6 * max(1.0, v)
        assert abs(got[key][1] - f) <= 1e-6


def test_kmeans_is_a_fixed_point(spark):
    d = data_dir("sf0.01")
    mats = ca_matrices(d)
    rows = jobs.kmeans_conformations(spark, d).collect()
    by_run = defaultdict(dict)
    for r in rows:
        by_run[r.run_id][r.frame_id] = r.cluster
    assert set(by_run) == set(mats)
    for run, (fs, x) in mats.items():
        labels = np.array([by_run[run][f] for f in fs])
        assert set(by_run[run]) == set(fs)
        centres = {c: x[labels == c].mean(0) for c in set(labels)}
        for i in range(len(fs)):
            dist = {c: ((x[i] - m) ** 2).sum() for c, m in centres.items()}
            assert dist[labels[i]] <= min(dist.values()) + 1e-6


def test_components_of_few_and_many_atoms_agree_with_numpy(spark, monkeypatch):
    """Random positions: the run with more atoms is iterated, the other summed over blocks of frames."""
    monkeypatch.setattr(motions, "DENSE_ATOMS", 2)
    monkeypatch.setattr(motions, "DENSE_FRAMES", 7)
    at = {run: np.random.default_rng(run).normal(50, [1, 2, 3], (20, run, 3)) for run in (2, 3)}
    rows = [(run, f, a + 1, "CA", *map(float, xyz)) for run, frames in at.items() for f, frame in enumerate(frames) for a, xyz in enumerate(frame)]
    found = motions.pca_ca_motions(spark.createDataFrame(rows, "run_id long, frame_id long, atom_id long, atom_name string, x double, y double, z double"))
    found = {(r.run_id, r.component): (r.variance, r.fraction) for r in found.collect()}
    assert len(found) == 6
    for run, frames in at.items():
        values = np.linalg.eigvalsh(np.cov(frames.reshape(20, -1).T, bias=True))[::-1]
        for k in range(3):
            assert np.allclose(found[run, k + 1], (values[k], values[k] / values.sum()), rtol=1e-6)
