"""Plain-Python versions of the jobs, written straight from their definitions.

They load whole tables into memory and loop, which is only sensible for the
small test folders; the tests compare the Spark jobs against them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow.parquet as pq


def load(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def int_or_none(text):
    t = (text or "").strip()
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        if -(2**63) <= v < 2**63:
            return v
    return None


def float_or_none(text):
    t = (text or "").strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eEdD][+-]?[0-9]+)?", t):
        return float(t.replace("d", "e").replace("D", "e"))
    return None


def sections(base_dir: str) -> dict:
    """{(system_id, section): [values in ordinal order]}"""
    by_sys = defaultdict(list)
    for r in load(base_dir, "topology_lines"):
        by_sys[r["system_id"]].append((r["line_no"], r["line"]))
    out = {}
    for sid, lines in by_sys.items():
        lines.sort()
        name = None
        width = None
        started = False
        for _, raw in lines:
            line = raw[:-1] if raw.endswith("\r") else raw
            line = line.rstrip(" ")
            if line.startswith("%FLAG"):
                name = line[6:].strip() if line.startswith("%FLAG ") else None
                width = None
                started = True
                continue
            if not started or name is None:
                continue
            if width is None:
                if line.startswith("%FORMAT"):
                    m = re.match(r"%FORMAT\(\s*[0-9]*\s*[A-Za-z]\s*([0-9]+)", line)
                    width = int(m.group(1)) if m else 0
                continue
            if line.startswith("%COMMENT") or width <= 0:
                continue
            vals = out.setdefault((sid, name), [])
            for i in range(0, len(line), width):
                vals.append(line[i : i + width].strip(" "))
    return out


def validation(base_dir: str) -> dict:
    """{system_id: (valid, reason, n_atoms, n_residues)}"""
    sec = sections(base_dir)
    out = {}
    for s in load(base_dir, "md_systems"):
        sid = s["system_id"]
        names = sec.get((sid, "ATOM_NAME"))
        labels = sec.get((sid, "RESIDUE_LABEL"))
        ptrs = sec.get((sid, "RESIDUE_POINTER"))
        n_atoms = len(names) if names else None
        n_res = len(ptrs) if ptrs else None
        reason = None
        if not names or not labels or not ptrs:
            reason = "missing_section"
        else:
            p = [int_or_none(v) for v in ptrs]
            if any(v is None for v in p):
                reason = "bad_pointer"
            elif p[0] != 1 or any(b <= a for a, b in zip(p, p[1:])):
                reason = "pointer_order"
            elif len(labels) != len(p) or p[-1] > n_atoms:
                reason = "count_mismatch"
        out[sid] = (reason is None, reason, n_atoms, n_res)
    return out


def topology(base_dir: str) -> dict:
    """{system_id: {atom_id: (atom_name, residue_id, residue_name)}} of valid systems."""
    sec = sections(base_dir)
    out = {}
    for sid, (ok, _, n_atoms, _) in validation(base_dir).items():
        if not ok:
            continue
        names = sec[(sid, "ATOM_NAME")]
        labels = sec[(sid, "RESIDUE_LABEL")]
        p = [int(v) for v in sec[(sid, "RESIDUE_POINTER")]] + [n_atoms + 1]
        atoms = {}
        for r in range(len(p) - 1):
            for a in range(p[r], p[r + 1]):
                atoms[a] = (names[a - 1], r + 1, labels[r])
        out[sid] = atoms
    return out


def natural(name: str):
    return [(0, int(t), "") if t.isdigit() else (1, 0, t) for t in re.findall(r"\d+|\D+", name)]


def numbered_frames(base_dir: str) -> dict:
    """{(run_id, frame_id): row of the first delivery, plus 'copies'}"""
    rows = load(base_dir, "trajectory_frames")
    distinct = {}
    for r in rows:
        k = (r["run_id"], r["file_name"], r["frame_in_file"])
        if k in distinct:
            distinct[k]["copies"] += 1
            distinct[k]["ingested_at"] = min(distinct[k]["ingested_at"], r["ingested_at"])
        else:
            distinct[k] = dict(r, copies=1)
    by_run = defaultdict(list)
    for k, r in distinct.items():
        by_run[k[0]].append(r)
    out = {}
    for run, rs in by_run.items():
        rs.sort(key=lambda r: (natural(r["file_name"]), r["file_name"], r["frame_in_file"]))
        for i, r in enumerate(rs):
            out[(run, i)] = dict(r, frame_id=i)
    return out


def frame_reasons(base_dir: str) -> dict:
    """{(run_id, frame_id): reason or None}"""
    val = validation(base_dir)
    runs = {r["run_id"]: r for r in load(base_dir, "md_runs")}
    out = {}
    for key, r in numbered_frames(base_dir).items():
        c = r["coordinates"]
        n = r["n_atoms"]
        reason = None
        if len(c) != 3 * n:
            reason = "short"
        elif any(v is not None and (math.isnan(v) or math.isinf(v)) for v in c):
            reason = "non_finite"
        elif any(v is not None and abs(v) > 100000 for v in c):
            reason = "out_of_range"
        else:
            run = runs.get(key[0])
            v = val.get(run["system_id"]) if run else None
            if v is None or not v[0]:
                reason = "no_topology"
            elif n != v[2]:
                reason = "atom_mismatch"
        out[key] = reason
    return out


def atom_frames(base_dir: str) -> list[tuple]:
    """(run_id, frame_id, atom_id, atom_name, residue_id, residue_name, x, y, z)"""
    topo = topology(base_dir)
    runs = {r["run_id"]: r for r in load(base_dir, "md_runs")}
    reasons = frame_reasons(base_dir)
    out = []
    for key, r in numbered_frames(base_dir).items():
        if reasons[key] is not None:
            continue
        atoms = topo[runs[key[0]]["system_id"]]
        c = r["coordinates"]
        for a in range(1, r["n_atoms"] + 1):
            name, rid, rname = atoms[a]
            out.append((key[0], key[1], a, name, rid, rname, c[3 * a - 3], c[3 * a - 2], c[3 * a - 1]))
    return out
