"""The central atom-frame table and the operators that read it directly.

``atom_frames`` has one labelled row per atom per valid frame:
``run_id, frame_id, atom_id, atom_name, residue_id, residue_name, x, y, z``.
It is the coordinates of every valid frame joined to the topology of its
run's system, in chunks of atoms.  The topology is bounded by the systems, not by the
frames, so it is broadcast behind a row-count check; beyond the bound Spark
shuffles chunks, never rows of single atoms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.session import bounded_broadcast, broadcast_or_hashed, fits_broadcast
from trajframe.sources.frames import (
    BLOCK,
    FRAME_KEYS,
    cut_chunks,
    delivery_columns,
    distinct_numbered,
    explode_triples,
    gather_triples,
    intrinsic_reason,
    valid_frame_rows,
)

# Atoms of a system, and their triples in a frame, that are joined as one row.
CHUNK_ATOMS = 4096

ATOM_FRAME_COLUMNS = [
    "run_id",
    "frame_id",
    "atom_id",
    "atom_name",
    "residue_id",
    "residue_name",
    "x",
    "y",
    "z",
]


def build_atom_frames(
    frames: DataFrame,
    runs: DataFrame,
    validation: DataFrame,
    topology: DataFrame,
    frame_columns: list[str] | None = None,
) -> DataFrame:
    """Label every atom of every valid frame with its topology names.

    ``frame_columns`` names extra scalar columns of ``trajectory_frames``
    (for example ``time_ps``) to carry along per frame without a later join.
    """
    extra = list(frame_columns or [])
    return label_frames(valid_frame_rows(frames, runs, validation, extra), topology, extra)


def label_frames(rows: DataFrame, topology: DataFrame, extra: list[str]) -> DataFrame:
    """Give the stored triples of frames their atoms' names; each atom's row is made last.

    Atoms travel as arrays of up to ``CHUNK_ATOMS``, and so do the triples they
    are joined to, so no join moves rows of single atoms and a narrowed
    topology never expands the atoms it leaves out.
    """
    chunks = topology.groupBy("system_id", F.floor((F.col("atom_id") - 1) / CHUNK_ATOMS).cast("int").alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("atom_id", "atom_name", "residue_id", "residue_name"))).alias("atoms")
    )
    chunks = F.broadcast(chunks) if fits_broadcast(topology) else chunks
    keep = ["run_id", "frame_id", *extra]
    cut = cut_chunks(rows, [*keep, "system_id"], CHUNK_ATOMS).join(chunks, ["system_id", "chunk"])
    return gather_triples(cut, "atoms", keep, F.col("chunk") * CHUNK_ATOMS).select(*ATOM_FRAME_COLUMNS, *extra)


def atom_frames_keep_unmatched(
    frames: DataFrame, runs: DataFrame, validation: DataFrame, topology: DataFrame
) -> DataFrame:
    """Atom-frame rows that also keep topology atoms no frame stores.

    Runs of valid systems only.  Frames count when their own array is sound
    (length, finiteness, range), whatever the topology's atom count.  Every
    topology atom gets its stored rows, or one row with null frame and
    coordinates when no frame stores it.  Atoms beyond the topology are
    dropped.

    A frame stores atoms 1 to its count, so a run stores every atom up to the
    count of its largest sound frame.
    """
    valid_runs = runs.select("run_id", "system_id").join(
        validation.filter("valid").select("system_id"), "system_id"
    )
    sound = (
        frames.select(*FRAME_KEYS, "n_atoms", "coordinates", *delivery_columns(frames))
        .filter(intrinsic_reason().isNull())
        .join(bounded_broadcast(valid_runs), "run_id")
    )
    stored = label_frames(distinct_numbered(sound, frames), topology, [])
    largest = sound.groupBy("run_id").agg(F.max("n_atoms").alias("largest"))
    run_atoms = valid_runs.join(largest, "run_id", "left").join(topology, "system_id")
    missing = run_atoms.filter(F.col("largest").isNull() | (F.col("atom_id") > F.col("largest"))).select(
        "run_id",
        F.lit(None).cast("long").alias("frame_id"),
        "atom_id",
        "atom_name",
        "residue_id",
        "residue_name",
        F.lit(None).cast("float").alias("x"),
        F.lit(None).cast("float").alias("y"),
        F.lit(None).cast("float").alias("z"),
    )
    return stored.unionByName(missing)


def _first_per_run(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """Each run's first ``n`` rows; Spark limits them inside every task, before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def coordinate_preview(frames: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` coordinate rows of each run by ``(frame_id, atom_id)``.

    They lie in the first ``n`` atoms of the first ``n`` frames that store any,
    so only those are cut into rows.
    """
    leading = F.slice("coordinates", 1, 3 * n).alias("coordinates")
    rows = distinct_numbered(frames.select(*FRAME_KEYS, leading, *delivery_columns(frames)), frames)
    rows = _first_per_run(rows.filter(F.size("coordinates") >= 3), ["frame_id"], n)
    return _first_per_run(explode_triples(rows, ["run_id", "frame_id"]), ["frame_id", "atom_id"], n)


def frame_row_index(rows: DataFrame) -> DataFrame:
    """Coordinate rows of valid frames with ``row_index``, their rank by run, frame and atom.

    An atom's rank is the number of atoms in all earlier frames plus its place
    in its own frame.  The first is a running sum over runs, over blocks of a
    run's frames and over a block's frames, so only frame keys are ordered.
    """
    before = [Window.unboundedPreceding, -1]

    def earlier(order: str, *within: str) -> Column:
        return F.coalesce(F.sum("n_atoms").over(Window.partitionBy(*within).orderBy(order).rowsBetween(*before)), F.lit(0))

    sizes = rows.select("run_id", "frame_id", F.col("n_atoms").cast("long"), F.floor(F.col("frame_id") / BLOCK).alias("block"))
    blocks = sizes.groupBy("run_id", "block").agg(F.sum("n_atoms").alias("n_atoms"))
    runs = blocks.groupBy("run_id").agg(F.sum("n_atoms").alias("n_atoms"))
    runs = runs.select("run_id", earlier("run_id").alias("in_runs"))
    blocks = blocks.select("run_id", "block", earlier("block", "run_id").alias("in_blocks")).join(runs, "run_id")
    firsts = sizes.withColumn("in_frames", earlier("frame_id", "run_id", "block")).join(blocks, ["run_id", "block"])
    firsts = firsts.select("run_id", "frame_id", (F.col("in_runs") + F.col("in_blocks") + F.col("in_frames")).alias("first_row"))
    atoms = explode_triples(rows.join(broadcast_or_hashed(firsts), ["run_id", "frame_id"]), ["run_id", "frame_id", "first_row"])
    return atoms.withColumn("row_index", F.col("first_row") + F.col("atom_id") - 1).drop("first_row")


def frame_stride_sample(atom_frames: DataFrame, k: int = 10) -> DataFrame:
    """Atom-frame rows of every ``k``-th frame id (0, k, 2k, ...)."""
    return atom_frames.filter(F.col("frame_id") % F.lit(k) == 0)


def pdb_records(atom_frames: DataFrame) -> DataFrame:
    """Append the constant fields of a coordinate-file ATOM record."""
    return atom_frames.withColumns(
        {
            "record": F.lit("ATOM"),
            "occupancy": F.lit("1.00"),
            "temp_factor": F.lit("0.00"),
            "label": F.col("atom_name"),
        }
    )


def table_counts(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Row count of each named table, of ``coords`` and of ``atom_frames``.

    The last two follow from the valid frames in ``rows`` and the atoms of their
    systems in ``topology``, one of the tables, without making a row for each atom.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    frames = rows.groupBy("system_id").agg(F.count(F.lit(1)).alias("n_frames"), F.sum("n_atoms").alias("n_coords"))
    atoms = tables["topology"].groupBy("system_id").agg(F.count(F.lit(1)).alias("n_labelled"))
    totals = frames.join(atoms, "system_id", "left").agg(
        F.coalesce(F.sum("n_coords"), F.lit(0)).alias("coords"),
        F.coalesce(F.sum(F.col("n_frames") * F.col("n_labelled")), F.lit(0)).alias("atom_frames"),
    )
    out = totals.unpivot([], ["coords", "atom_frames"], "table_name", "n_rows")
    for p in parts:
        out = out.unionByName(p)
    return out
