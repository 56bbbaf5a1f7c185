"""Topology, frame numbering and atom-frame jobs against plain-Python versions."""

import math

import brute
import pytest
from folders import data_dir

from pyspark.sql import functions as F

from trajframe.functions.columns import natural_key
from trajframe.operators import geometry
from trajframe.plans import jobs

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_sections_match(spark, folder):
    d = data_dir(folder)
    expected = {(k[0], k[1], i + 1): v for k, vals in brute.sections(d).items() for i, v in enumerate(vals)}
    got = {(r.system_id, r.section, r.ordinal): r.value for r in jobs.parse_topology_sections(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_match(spark, folder):
    d = data_dir(folder)
    got = {r.system_id: (r.valid, r.reason, r.n_atoms, r.n_residues) for r in jobs.topology_validation(spark, d).collect()}
    assert got == brute.validation(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_topology_match(spark, folder):
    d = data_dir(folder)
    expected = {
        (sid, a): v for sid, atoms in brute.topology(d).items() for a, v in atoms.items()
    }
    rows = jobs.build_topology(spark, d).collect()
    got = {(r.system_id, r.atom_id): (r.atom_name, r.residue_id, r.residue_name) for r in rows}
    assert len(rows) == len(got)
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_number_frames_match(spark, folder):
    d = data_dir(folder)
    expected = {
        k: (r["file_name"], r["frame_in_file"], r["copies"]) for k, r in brute.numbered_frames(d).items()
    }
    got = {
        (r.run_id, r.frame_id): (r.file_name, r.frame_in_file, r.copies)
        for r in jobs.number_frames(spark, d).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_frame_validation_match(spark, folder):
    d = data_dir(folder)
    got = {(r.run_id, r.frame_id): r.reason for r in jobs.frame_validation(spark, d).collect()}
    assert got == brute.frame_reasons(d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_atom_frames_match(spark, folder):
    d = data_dir(folder)
    expected = sorted(brute.atom_frames(d))
    got = sorted(tuple(r) for r in jobs.build_atom_frames(spark, d).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:6] == e[:6]
        assert all(same_float(a, b) for a, b in zip(g[6:], e[6:]))


def test_exploded_join_equals_gathered(spark, monkeypatch):
    from trajframe.operators import atom_frames as af

    d = data_dir("odd")
    gathered = sorted(map(tuple, jobs.build_atom_frames(spark, d).collect()))
    monkeypatch.setattr(af, "fits_broadcast", lambda df, max_rows=0: False)
    exploded = sorted(map(tuple, jobs.build_atom_frames(spark, d).collect()))
    assert exploded == gathered


def test_row_index_dense(spark):
    d = data_dir("sf0.01")
    rows = jobs.frame_row_index(spark, d).collect()
    ordered = sorted(rows, key=lambda r: (r.run_id, r.frame_id, r.atom_id))
    assert [r.row_index for r in ordered] == list(range(len(rows)))


def test_preview_first_rows(spark):
    d = data_dir("sf0.01")
    rows = jobs.coordinate_preview(spark, d).collect()
    allrows = jobs.coords_from_flat(spark, d).collect()
    by_run = {}
    for r in allrows:
        by_run.setdefault(r.run_id, []).append((r.frame_id, r.atom_id))
    expected = {k for run, v in by_run.items() for k in [(run,) + t for t in sorted(v)[:100]]}
    assert {(r.run_id, r.frame_id, r.atom_id) for r in rows} == expected


def test_natural_order_of_long_numbers(spark):
    names = ["f0.nc", "f2.nc", "f010.nc", "f99999999999999999999.nc", "f100000000000000000000.nc", "f1000000000000000000000.nc", "g1.nc"]
    rows = spark.createDataFrame([(n,) for n in reversed(names)], "name string")
    assert [r.name for r in rows.orderBy(natural_key(F.col("name"))).collect()] == names


def test_motionless_far_atoms_do_not_fluctuate(spark):
    frames = spark.range(1001).selectExpr("1L AS run_id", "id AS frame_id", "1L AS atom_id", "'CA' AS atom_name", "1L AS residue_id", "99999.1f AS x", "-99999.3f AS y", "99998.7f AS z")
    assert geometry.rmsf_per_atom(frames).first().rmsf == 0
    assert {r.rg for r in geometry.radius_of_gyration(frames).collect()} == {0.0}
