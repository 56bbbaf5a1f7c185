"""Operators on whole frames: distances in a box, clusters in blocks, evenly dealt answers."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trajframe.operators import contacts, motions
from trajframe.operators.frame_arrays import PORTION_FRAMES, portions
from trajframe.plans import requests


@pytest.mark.parametrize("box", [(12.0, 25.0, 19.0), (41.0, 35.0, 52.0), (70.0, 9.0, 30.0)])
def test_periodic_distances_equal_those_of_all_pairs(box, monkeypatch):
    monkeypatch.setattr(contacts, "PORTION_PAIRS", 500)
    box = np.array(box)
    at = np.random.default_rng(3).uniform(-1, 2, (300, 3)) * box
    i, j = np.triu_indices(len(at), 1)
    away = at[j] - at[i]
    expected = np.linalg.norm(away - box * np.rint(away / box), axis=1)
    found = np.concatenate(list(contacts.periodic_distances(at, box, 10.0)))
    assert np.allclose(np.sort(found), np.sort(expected[expected < 10]))


def test_clusters_of_a_run_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(motions, "DENSE_FRAMES", 4)
    places = np.random.default_rng(5).normal(size=(30, 6)) + np.repeat([0, 9, 30], 10)[:, None]
    rows = [(1, frame, 7, at.tolist()) for frame, at in enumerate(places)] + [(2, 5, 7, [0.0] * 6)]
    frames = spark.createDataFrame(rows, "run_id long, frame_id long, system_id long, coordinates array<double>")
    atoms = spark.createDataFrame([(7, 1), (7, 2)], "system_id long, atom_id long")
    got = {(r.run_id, r.frame_id): (r.cluster, r.distance) for r in motions.kmeans_conformations(frames, atoms).collect()}
    assert got.pop((2, 5)) == (0, 0.0)
    for frame, at in enumerate(places):
        group = places[frame // 10 * 10 :][:10]
        cluster, distance = got.pop((1, frame))
        assert cluster == frame // 10
        assert distance == pytest.approx(np.sqrt(((at - group.mean(axis=0)) ** 2).sum() / 2))
    assert not got


def test_portions_hold_every_row_once():
    batch = pa.RecordBatch.from_arrays([pa.array(range(2 * PORTION_FRAMES + 1))], ["n"])
    parts = list(portions(iter([batch, batch[:0]])))
    assert [p.num_rows for p in parts] == [PORTION_FRAMES, PORTION_FRAMES, 1]
    assert [n for p in parts for n in p.column(0).to_pylist()] == list(range(2 * PORTION_FRAMES + 1))


def test_frames_with_requests_are_dealt_over_tasks(spark):
    at = F.array(*[F.lit(float(v)) for v in (0, 0, 0, 3, 4, 0)])
    frames = spark.range(64).coalesce(1).select(F.lit(1).cast("long").alias("run_id"), F.col("id").alias("frame_id"), at.alias("coordinates"))
    asked = spark.createDataFrame([(9, 1, 7, "a", None, None, [1, 2])], "request_id long, run_id long, system_id long, target_norm string, frame_from long, frame_to long, id_list array<long>")
    topology = spark.createDataFrame([], "system_id long, residue_id long, atom_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = requests.gather_points(frames, asked, topology, 2, []).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.frame_id, r.p2x, r.p2y) for r in rows} == {(k, 3.0, 4.0) for k in range(64)}
    assert len({r.task for r in rows}) > 1
