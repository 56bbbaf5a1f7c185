"""Stored tables of a lab folder, which later analyses read instead of building them anew.

A store is a folder with a table in each sub-folder and, once all of them are
complete, a manifest that names them.  Each table gets its own note when it is
complete, so a load that was stopped goes on with the first table that has none;
what a stopped write left behind is never read.  Tables appear to readers
together, with the manifest.
"""

from __future__ import annotations

import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajframe.operators import atom_frames as af
from trajframe.plans.lab import Lab
from trajframe.sources import frames as fr
from trajframe.sources import sinks

MANIFEST, COMPLETE = "_MANIFEST", "_COMPLETE"
#: Bytes of coordinates of one run that are written by one task.
FILE_BYTES = 256 << 20


class TableStore:
    """Named tables under one folder, each written at most once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def read(self, name: str) -> DataFrame | None:
        """The complete table of that name, if there is one."""
        for folder in sorted(sinks.list_folder(self.spark, self.root)):
            if folder.startswith(f"{name}."):
                schema = sinks.read_marker(self.spark, f"{self.root}/{folder}/{COMPLETE}")
                if schema is not None:
                    return self._open(folder, schema)
        return None

    def _open(self, folder: str, schema: str) -> DataFrame:
        known = T.StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(known).parquet(f"{self.root}/{folder}").select(known.names)

    def write(self, name: str, table: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Store the table unless it is there, and return it as stored."""
        stored = self.read(name)
        if stored is None:
            folder = f"{name}.{uuid.uuid4().hex[:12]}"
            writer = table.write.partitionBy(partition_by) if partition_by else table.write
            writer.parquet(f"{self.root}/{folder}")
            sinks.write_marker(self.spark, f"{self.root}/{folder}/{COMPLETE}", table.schema.json())
            stored = self._open(folder, table.schema.json())
        return stored


class StoredLab(Lab):
    """A lab whose derived tables are read from a store; the given tables stay where they are."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None) -> None:
        super().__init__(spark, base_dir or json.loads(sinks.read_marker(spark, f"{root}/{MANIFEST}"))["source"])
        self.store = TableStore(spark, root)

    @cached_property
    def validation(self) -> DataFrame:
        return self.store.read("system_validation")

    @cached_property
    def topology(self) -> DataFrame:
        return self.store.read("topology")

    @cached_property
    def checked_requests(self) -> DataFrame:
        return self.store.read("requests")

    @cached_property
    def frame_validation(self) -> DataFrame:
        return self.store.read("frame_validation")

    @cached_property
    def frame_keys(self) -> DataFrame:
        return self.frame_validation.select("run_id", "frame_id")

    def valid_frames(self, frame_columns: list[str] | None = None) -> DataFrame:
        return self.store.read("frames")

    def coords(self) -> DataFrame:
        return self.store.read("coordinates")

    def atom_frames(self, frame_columns: list[str] | None = None, topology: DataFrame | None = None) -> DataFrame:
        if topology is None and not frame_columns:
            return self.store.read("atom_frames")
        return af.label_frames(self.valid_frames(), self.topology if topology is None else topology, list(frame_columns or []))

    def set_aside(self) -> DataFrame:
        """What was kept out: ``kind`` (system, frame or request), ``id``, ``file_name``, ``frame_in_file``, ``reason``."""
        return self.store.read("set_aside")


def open_lab(spark: SparkSession, folder: str) -> Lab:
    """The lab in a folder, which holds either the given tables or a complete store of them."""
    return StoredLab(spark, folder) if sinks.path_exists(spark, f"{folder.rstrip('/')}/{MANIFEST}") else Lab(spark, folder)


def _set_aside(lab: Lab) -> DataFrame:
    none = {"file_name": F.lit(None).cast("string"), "frame_in_file": F.lit(None).cast("int")}
    systems = lab.validation.where("NOT valid").select(F.lit("system").alias("kind"), F.col("system_id").alias("id"), "reason")
    requests = lab.checked_requests.where("NOT accepted").select(F.lit("request").alias("kind"), F.col("request_id").alias("id"), "reason")
    frames = fr.frame_quarantine(lab.frame_validation).select(F.lit("frame").alias("kind"), F.col("run_id").alias("id"), "reason", "file_name", "frame_in_file")
    out = systems.unionByName(requests).withColumns(none).unionByName(frames)
    return out.select("kind", "id", "file_name", "frame_in_file", "reason")


def load_store(spark: SparkSession, base_dir: str, root: str) -> StoredLab:
    """Store the topology, the coordinates, the atom frames and all that was set aside under ``root``.

    Frames are also stored whole, de-duplicated and numbered, which is what
    analyses of a few atoms read.  Coordinates are laid out by run; a run with many
    frames is written by many tasks.  Naming the same ``root`` again goes on after a stop, and
    changes nothing once the store is complete.  A store belongs to one
    lab folder as it was when the load began; new deliveries need a new one.
    """
    store, given = TableStore(spark, root), Lab(spark, base_dir)
    known = sinks.read_marker(spark, f"{store.root}/{MANIFEST}")
    if known is not None:
        if json.loads(known)["source"] != base_dir:
            raise FileExistsError(f"{root} stores another lab folder: {known}")
        return StoredLab(spark, root)
    store.write("system_validation", given.validation)
    store.write("topology", given.topology)
    store.write("requests", given.checked_requests)
    store.write("frame_validation", given.frame_validation)
    lab = StoredLab(spark, store.root, base_dir)
    if store.read("frames") is None:
        rows = fr.valid_frame_rows(given.tables.frames, given.tables.runs, lab.validation, ["time_ps", "cell_lengths"])
        part = F.floor(F.col("frame_id") * F.col("n_atoms") * 12 / FILE_BYTES)
        store.write("frames", rows.repartition("run_id", part), "run_id")
    store.write("coordinates", fr.explode_triples(lab.valid_frames(), ["run_id", "frame_id"]), "run_id")
    store.write("atom_frames", af.label_frames(lab.valid_frames(), lab.topology, []), "run_id")
    store.write("set_aside", _set_aside(lab))
    sinks.publish_marker(spark, f"{store.root}/{MANIFEST}", json.dumps({"source": base_dir}))
    return lab
