"""Shared building blocks of the jobs over one lab folder.

:class:`Lab` wires the tables of a folder to the operators once, so that a
job asks for ``lab.topology`` or ``lab.atom_frames()`` instead of repeating
the plumbing.  Topology-sized tables are persisted (they are small and are
read by several joins of the same job); frame-sized tables are never cached
here, they stream from the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajframe.operators import atom_frames as af
from trajframe.operators import topology as topo
from trajframe.sources import frames as fr
from trajframe.sources.tables import LabTables
from trajframe.sources.topology_text import parse_topology_sections


class Lab:
    """The tables of one folder and the derived tables every job needs."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = LabTables(spark, base_dir)

    # ------------------------------------------------------------ topology
    @cached_property
    def sections(self) -> DataFrame:
        return parse_topology_sections(self.tables.topology_lines).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def validation(self) -> DataFrame:
        return topo.topology_validation(self.tables.systems, self.sections).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def topology(self) -> DataFrame:
        return topo.build_topology(self.validation, self.sections).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def ca_topology(self) -> DataFrame:
        """Topology rows of atoms named CA, for the jobs that read only those."""
        return self.topology.filter(F.col("atom_name") == "CA")

    @cached_property
    def molecules(self) -> DataFrame:
        """The molecule of every atom, for systems whose molecules are known."""
        return topo.atom_molecules(self.validation, self.sections)

    # -------------------------------------------------------------- frames
    @cached_property
    def frame_validation(self) -> DataFrame:
        return fr.frame_validation(self.tables.frames, self.tables.runs, self.validation)

    @cached_property
    def frame_keys(self) -> DataFrame:
        """``run_id, frame_id`` of every delivered frame, from the key columns alone."""
        return fr.frame_ids(self.tables.frames).select("run_id", "frame_id")

    def valid_frames(self, frame_columns: list[str] | None = None) -> DataFrame:
        """Distinct usable frames with their arrays and ``frame_columns``, one row each."""
        return fr.valid_frame_rows(self.tables.frames, self.tables.runs, self.validation, frame_columns)

    def coords(self) -> DataFrame:
        return fr.ingest_trajectory(self.tables.frames, self.tables.runs, self.validation)

    def atom_frames(self, frame_columns: list[str] | None = None, topology: DataFrame | None = None) -> DataFrame:
        """Atom frames of every usable run; ``topology`` narrows the atoms (for example to a mask)."""
        return af.build_atom_frames(
            self.tables.frames, self.tables.runs, self.validation, self.topology if topology is None else topology,
            frame_columns,
        )

    # ------------------------------------------------------------ requests
    @cached_property
    def checked_requests(self) -> DataFrame:
        from trajframe.plans.requests import request_validation

        return request_validation(self.tables.requests, self.tables.runs, self.validation).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    @cached_property
    def run_topology(self) -> DataFrame:
        """Topology rows per run: ``run_id, atom_id, atom_name, residue_id, residue_name``."""
        return self.tables.runs.select("run_id", "system_id").join(self.topology, "system_id").drop("system_id")
