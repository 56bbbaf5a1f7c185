"""Text and files of requests: filled layouts, few files for a request."""

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from trajframe.sources import sinks

ATOMS = [(1, "C%d", 1, "ALA", 1.0625, -0.0001, 3.0), (2, "HH11", 1, "ALA", -999.999, 9999.5, 0.0005)]
SCHEMA = "atom_id long, atom_name string, residue_id long, residue_name string, x float, y float, z float"


def test_request_in_many_partitions_gets_one_file(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    rows = spark.range(40).select((F.col("id") % 2).alias("request_id"), F.col("id").alias("frame_id")).repartition(8)
    sinks.publish_requests(spark, {"parquet": rows}, {0: "20", 1: "20"}, {0: "out/a", 1: "out/b"}, root, "_DONE")
    for name in "ab":
        assert len([f for f in os.listdir(f"{root}/out/{name}/parquet") if f.endswith(".parquet")]) == 1
        assert spark.read.parquet(f"{root}/out/{name}/parquet").count() == 20


def test_frames_are_written_without_a_process_for_each_file(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="frames-"), "text")
    rows = [(run, frame, n, None if n == 1 else f"é {run} {frame} {n}") for run in (1, None) for frame in range(3) for n in range(7)]
    lines = spark.createDataFrame(rows, "run_id long, frame_id long, line_no long, line string").orderBy(F.desc("line_no"))
    records = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        sinks.write_text_per_frame(lines, out, ["run_id", "frame_id"])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)
    for run in (1, None):
        for frame in range(3):
            folder = f"{out}/run_id={run or '__HIVE_DEFAULT_PARTITION__'}/frame_id={frame}"
            # Hadoop, which starts a process for every file, would leave a checksum beside each.
            assert os.listdir(folder) == ["part-00000.txt"]
            with open(f"{folder}/part-00000.txt", encoding="utf-8") as file:
                assert file.read() == "".join("\n" if n == 1 else f"é {run} {frame} {n}\n" for n in range(7))
