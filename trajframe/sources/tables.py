"""Loading the lab's Parquet tables from a folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LAB_TABLES = (
    "md_systems",
    "topology_lines",
    "md_runs",
    "trajectory_frames",
    "analysis_requests",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class LabTables:
    """Lazy handles on the five tables of a lab folder.

    Each property reads its Parquet file on first use; Spark prunes columns
    and pushes filters into the scan, so handing the whole table around costs
    nothing until a query runs.
    """

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def systems(self) -> DataFrame:
        return self._get("md_systems")

    @property
    def topology_lines(self) -> DataFrame:
        return self._get("topology_lines")

    @property
    def runs(self) -> DataFrame:
        return self._get("md_runs")

    @property
    def frames(self) -> DataFrame:
        return self._get("trajectory_frames")

    @property
    def requests(self) -> DataFrame:
        return self._get("analysis_requests")
