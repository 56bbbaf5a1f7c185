"""Jobs against the DuckDB SQL that states their results."""

import math

import duckdb
import pytest
from folders import data_dir

from trajframe.operators import catalog, topology
from trajframe.plans import jobs
from trajframe.sources import topology_text

TABLES = ["md_systems", "topology_lines", "md_runs", "trajectory_frames", "analysis_requests"]

CHECKS = {
    "parse_topology_sections": topology_text.TOPOLOGY_SECTIONS_SQL,
    "topology_line_range": topology_text.TOPOLOGY_LINE_RANGE_SQL,
    "topology_atoms": topology.over_sections(topology.TOPOLOGY_ATOMS_SQL),
    "topology_residues": topology.over_sections(topology.TOPOLOGY_RESIDUES_SQL),
    "topology_validation": topology.over_sections(topology.TOPOLOGY_VALIDATION_SQL),
    "stalled_runs": catalog.STALLED_RUNS_SQL,
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    return con


def norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, data_dir(folder))
    cols = df.columns
    got = sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())
    rel = duck(folder).execute(CHECKS[name])
    names = [d[0] for d in rel.description]
    want = sorted(tuple(norm(r[names.index(c)]) for c in cols) for r in rel.fetchall())
    assert got == want
