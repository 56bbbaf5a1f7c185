"""Stored outputs after a stop, refused folders, and stream copies that come late with an earlier time."""

import datetime as dt
import os
import tempfile

import pytest
from folders import data_dir

from trajframe.plans import jobs
from trajframe.plans.lab import Lab
from trajframe.sources import frames as fr
from trajframe.sources import sinks

TARGETS = {1: "out/a", 2: "out/b", 3: "out/none"}


def _publish(spark, root, targets):
    rows = spark.createDataFrame([(1, 10, 0.5), (1, 11, 1.5), (2, 10, 2.5)], "request_id long, frame_id long, value double")
    text = spark.createDataFrame([(1, 2, "END"), (1, 1, "first"), (2, 1, "END")], "request_id long, line_no long, line string")
    markers = {1: "2", 2: "1", 3: "0"}
    sinks.publish_requests(spark, {"parquet": rows, "csv": rows, "pdb": text}, markers, targets, root, "_DONE")


def test_stop_leaves_requests_whole_or_absent(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="publish-")
    write = sinks.write_marker

    def stop_at_second(spark, path, text):
        if "/whole/2/" in path:
            raise KeyboardInterrupt
        write(spark, path, text)

    monkeypatch.setattr(sinks, "write_marker", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        _publish(spark, root, TARGETS)
    assert os.listdir(f"{root}/out") == ["a"]
    assert sinks.read_marker(spark, f"{root}/out/a/_DONE") == "2"
    monkeypatch.undo()
    _publish(spark, root, {k: v for k, v in TARGETS.items() if k != 1})
    assert sorted(os.listdir(root)) == ["out"]
    for request, n in ((1, 2), (2, 1), (3, 0)):
        out = f"{root}/{TARGETS[request]}"
        assert spark.read.parquet(f"{out}/parquet").count() == n
        assert spark.read.option("header", True).csv(f"{out}/csv").count() == n
        assert sinks.read_marker(spark, f"{out}/_DONE") == str(n)
    assert [r.value for r in spark.read.text(f"{root}/out/a/pdb").collect()] == ["first", "END"]


def test_foreign_output_is_refused(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    os.makedirs(f"{root}/out/b")
    with pytest.raises(FileExistsError):
        _publish(spark, root, TARGETS)
    assert os.listdir(f"{root}/out") == ["b"]
    assert os.listdir(f"{root}/out/b") == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frame_key_plans_equal_whole_tables(spark, folder):
    base = data_dir(folder)
    lab = Lab(spark, base)
    coords = sorted(tuple(r) for r in jobs.ingest_trajectory(spark, base).collect())
    counts = {r.table_name: r.n_rows for r in jobs.table_counts(spark, base).collect()}
    assert counts["coords"] == len(coords)
    assert counts["atom_frames"] == lab.atom_frames().count()
    assert counts["topology"] == lab.topology.count()
    assert len(counts) == 6
    indexed = sorted(jobs.frame_row_index(spark, base).collect(), key=lambda r: r.row_index)
    assert [r.row_index for r in indexed] == list(range(len(coords)))
    assert [tuple(r)[:6] for r in indexed] == coords
    flat: dict = {}
    for r in fr.coords_from_flat(lab.tables.frames).select("run_id", "frame_id", "atom_id").collect():
        flat.setdefault(r.run_id, []).append(tuple(r))
    preview = sorted(tuple(r)[:3] for r in jobs.coordinate_preview(spark, base).collect())
    assert preview == sorted(row for rows in flat.values() for row in sorted(rows)[:100])
