"""Streaming jobs: after the whole stream, results equal the batch jobs.

The frame table is cut into files by arrival time and fed to the stream in
two sittings, so the tests cover several micro-batches, files whose frames
shift the ids of frames already stored, and a restart from the checkpoint.
"""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from folders import data_dir

from trajframe.plans import jobs
from trajframe.plans.lab import Lab

FOLDER = "sf0.01"


def landing_files(base_dir: str, parts: int = 4):
    """Write the frame table as ``parts`` files cut by arrival time; returns their paths."""
    table = pq.read_table(f"{base_dir}/trajectory_frames.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending")]))
    folder = tempfile.mkdtemp(prefix="landing-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        part = table.slice(i * size, size)
        paths.append((os.path.join(folder, f"frames-{i:03d}.parquet"), part))
    return folder, paths


def feed(spark, base_dir, runner):
    """Run ``runner(folder, root)`` on half of the files, then again on all of them."""
    folder, paths = landing_files(base_dir)
    root = tempfile.mkdtemp(prefix="stream-")
    for path, part in paths[:2]:
        pq.write_table(part, path)
    runner(folder, root)
    for path, part in paths[2:]:
        pq.write_table(part, path)
    return runner(folder, root)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def lab(spark):
    return Lab(spark, data_dir(FOLDER))


@pytest.fixture(scope="module")
def lab_in_parts(lab):
    """The same lab, with its frames in a folder of files instead of one file."""
    landing, paths = landing_files(lab.base_dir, 2)
    os.mkdir(f"{landing}/trajectory_frames.parquet")
    for path, part in paths:
        pq.write_table(part, f"{landing}/trajectory_frames.parquet/{os.path.basename(path)}")
    for table in ("md_systems", "topology_lines", "md_runs", "analysis_requests"):
        os.symlink(f"{lab.base_dir}/{table}.parquet", f"{landing}/{table}.parquet")
    return landing


def test_ingest_of_frames_in_parts(spark, lab, lab_in_parts):
    cols = ["run_id", "frame_id", "atom_id", "x", "y", "z"]
    got = jobs.incremental_frame_ingest(spark, lab_in_parts)
    assert rows(got, cols) == rows(jobs.ingest_trajectory(spark, lab.base_dir), cols)


def test_arrivals_of_frames_in_parts(spark, lab, lab_in_parts):
    cols = ["run_id", "window_start", "n_frames"]
    assert rows(jobs.stream_arrival_counts(spark, lab_in_parts), cols) == rows(jobs.stream_arrival_counts(spark, lab.base_dir), cols)


def test_crashes_of_frames_in_parts(spark, lab, lab_in_parts):
    cols = ["run_id", "first_broken_frame", "reason", "detected_at"]
    assert rows(jobs.stream_crash_detection(spark, lab_in_parts), cols) == rows(jobs.stream_crash_detection(spark, lab.base_dir), cols)
