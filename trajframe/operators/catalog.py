"""Run and file bookkeeping: catalogs, summaries, gaps, late and stalled data.

These work on frame *metadata* (keys, times, arrival stamps), never on the
coordinate arrays, so they stay cheap at any scale.  Where consecutive frames
must be compared, a self-join on ``(run_id, frame_id - 1)`` replaces a window
over a whole run, so a run with a third of all frames is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.session import bounded_broadcast

SECONDS_PER_DAY = 86400
STALL_DAYS = 7
# Relative tolerance on the frame interval before a time step counts as a gap.
GAP_TOLERANCE = 0.001


def strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_run_catalog(runs: DataFrame, systems: DataFrame, validation: DataFrame) -> DataFrame:
    """Runs with normalised ensemble and status and their usable atom count."""
    return (
        runs.join(systems.select("system_id", strip(F.col("name")).alias("system_name")), "system_id", "left")
        .join(
            validation.select("system_id", F.when(F.col("valid"), F.col("n_atoms")).alias("topology_atoms")),
            "system_id",
            "left",
        )
        .select(
            "run_id",
            "system_id",
            "system_name",
            F.upper(strip(F.col("ensemble"))).alias("ensemble"),
            F.lower(strip(F.col("status"))).alias("status"),
            "temperature_k",
            "frame_interval_ps",
            F.col("topology_atoms").cast("long"),
        )
    )


def frame_time_gaps(numbered: DataFrame, runs: DataFrame) -> DataFrame:
    """Consecutive frames further apart in simulated time than the run's interval."""
    cur = numbered.select("run_id", "frame_id", "time_ps").filter(F.col("time_ps").isNotNull())
    prev = cur.select(
        "run_id", (F.col("frame_id") + 1).alias("frame_id"), F.col("time_ps").alias("prev_time_ps")
    )
    pairs = cur.join(prev, ["run_id", "frame_id"]).join(
        bounded_broadcast(runs.select("run_id", "frame_interval_ps")), "run_id"
    )
    diff = F.col("time_ps").cast("double") - F.col("prev_time_ps").cast("double")
    interval = F.col("frame_interval_ps")
    gaps = pairs.filter(F.abs(diff - interval) > F.lit(GAP_TOLERANCE) * interval)
    return gaps.select(
        "run_id",
        "frame_id",
        "prev_time_ps",
        "time_ps",
        F.round(diff / interval - 1).cast("long").alias("missing"),
    )


def late_file_arrivals(catalog: DataFrame) -> DataFrame:
    """Files that arrived after a later-numbered file of the same run."""
    later = Window.partitionBy("run_id").orderBy(F.col("file_index").desc()).rowsBetween(Window.unboundedPreceding, -1)
    c = catalog.withColumn("first_later", F.min("arrived_at").over(later))
    late = c.filter(F.col("first_later") < F.col("arrived_at"))
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("first_later")) / F.lit(1_000_000))
    return late.select("run_id", "file_name", "arrived_at", delay.cast("long").alias("delay_s"))


def stalled_runs(runs: DataFrame, frames: DataFrame, stall_days: int = STALL_DAYS) -> DataFrame:
    """Runs marked running whose frames stopped arriving a week before the latest arrival."""
    now = frames.agg(F.max("ingested_at").alias("now")).first()["now"]
    last = frames.groupBy("run_id").agg(F.max("ingested_at").alias("last_arrival"))
    running = runs.filter(F.lower(strip(F.col("status"))) == "running").select("run_id")
    idle_us = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(F.col("last_arrival"))
    j = running.join(last, "run_id", "left")
    stalled = j.filter(F.col("last_arrival").isNull() | (idle_us > F.lit(stall_days * SECONDS_PER_DAY * 1_000_000)))
    return stalled.select(
        "run_id",
        "last_arrival",
        F.floor(idle_us / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("long").alias("idle_days"),
    )


def run_frame_summary(runs: DataFrame, frames: DataFrame, frame_checks: DataFrame) -> DataFrame:
    """Per run: delivered rows, distinct and valid frames, files, time span, last arrival."""
    delivered = frames.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.countDistinct("file_name").alias("n_files"),
        F.max("ingested_at").alias("last_arrival"),
    )
    distinct = frame_checks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.min("time_ps").alias("first_time_ps"),
        F.max("time_ps").alias("last_time_ps"),
    )
    return (
        runs.select("run_id")
        .join(delivered, "run_id", "left")
        .join(distinct, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("delivered_rows", F.lit(0)).cast("long").alias("delivered_rows"),
            F.coalesce("n_frames", F.lit(0)).cast("long").alias("n_frames"),
            F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
            F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
            "first_time_ps",
            "last_time_ps",
            "last_arrival",
        )
    )


def owner_usage(runs: DataFrame, frame_checks: DataFrame, checked_requests: DataFrame) -> DataFrame:
    """Per owner: runs, valid frames, requests and rejected requests."""
    owners = runs.select("run_id", "owner")
    n_runs = owners.groupBy("owner").agg(F.count(F.lit(1)).alias("n_runs"))
    frames = (
        frame_checks.filter("valid")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(owners, "run_id")
        .groupBy("owner")
        .agg(F.sum("n").alias("n_valid_frames"))
    )
    reqs = (
        checked_requests.join(owners, "run_id")
        .groupBy("owner")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected"))
    )
    return (
        n_runs.join(frames, "owner", "left")
        .join(reqs, "owner", "left")
        .select(
            "owner",
            F.col("n_runs").cast("long"),
            F.coalesce("n_valid_frames", F.lit(0)).cast("long").alias("n_valid_frames"),
            F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
            F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
        )
    )


# DuckDB SQL check of :func:`stalled_runs`.
STALLED_RUNS_SQL = """
WITH now AS (SELECT max(ingested_at) AS now FROM trajectory_frames),
last AS (SELECT run_id, max(ingested_at) AS last_arrival FROM trajectory_frames GROUP BY run_id)
SELECT r.run_id, l.last_arrival,
       CAST(floor((epoch_us(n.now) - epoch_us(l.last_arrival)) / 86400000000.0) AS BIGINT) AS idle_days
FROM md_runs r LEFT JOIN last l USING (run_id) CROSS JOIN now n
WHERE lower(trim(r.status)) = 'running'
  AND (l.last_arrival IS NULL OR epoch_us(n.now) - epoch_us(l.last_arrival) > 7 * 86400000000)
"""
