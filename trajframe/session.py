"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a dimension table may have before joins against it fall
# back from a broadcast to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder, ``<name>-<uuid>``, in the folder that all executors share.

    That is the one in ``spark.checkpoint.dir``.  Where the session names none,
    it is a new folder under ``/tmp`` of the default Hadoop file system.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a checkpoint folder and return it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"/tmp/trajframe-{uuid.uuid4().hex}")
        folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    Dimension tables (runs, systems, topology atoms, request points) are small
    at any realistic scale, but their size is checked rather than assumed:
    beyond the bound the plain DataFrame is returned and Spark plans a shuffle
    join (with AQE skew handling) instead.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_or_hashed(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it is small; otherwise make it the hash-built side.

    Used for key tables joined to the frame arrays: beyond the bound the
    arrays are shuffled once by the join keys and probed against an
    in-memory hash of the key table's partition, so the arrays are never
    sorted.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df.hint("shuffle_hash")
