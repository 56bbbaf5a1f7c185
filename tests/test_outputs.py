"""Stored outputs: read-back round trips, refusal to overwrite, restarts."""

import os
import tempfile

import pytest
from folders import data_dir
from trajframe.plans import jobs
from trajframe.sources import sinks


def test_pdb_lines_per_frame(spark):
    d = data_dir("sf0.001")
    lines = jobs.pdb_lines(spark, d)
    rows = lines.collect()
    frames = {}
    for r in rows:
        frames.setdefault((r.run_id, r.frame_id), []).append((r.line_no, r.line))
    for key, ls in frames.items():
        ls.sort()
        assert [n for n, _ in ls] == list(range(len(ls)))
        assert ls[-1][1] == "END"
        assert all(line.startswith("ATOM  ") for _, line in ls[:-1])
    out = os.path.join(tempfile.mkdtemp(prefix="pdb-"), "frames")
    sinks.write_text_per_frame(lines, out, ["run_id", "frame_id"])
    back = spark.read.text(out).select("value", "run_id", "frame_id").collect()
    assert len(back) == len(rows)
    with pytest.raises(FileExistsError):
        sinks.write_text_per_frame(lines, out, ["run_id", "frame_id"])
