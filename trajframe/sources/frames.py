"""Delivered trajectory frames: numbering, validation and coordinate rows.

``trajectory_frames`` holds one row per frame as delivered: a run, a file name,
the frame's position in the file and a flat ``array<float>`` of coordinates.
Files can arrive late or twice, so a frame's global id is derived here from
its run's files in natural name order.

Scale design.  The frame arrays are the only thing that grows to terabytes;
everything that orders frames works on *keys only*:

* Numbering reads just ``run_id, file_name, frame_in_file`` (plus small scalar
  columns), groups the frames into blocks of at most ``BLOCK`` frames of one
  file, takes a running sum of block sizes per run (a window over blocks, not
  frames) and ranks frames inside their block.  No window ever holds a whole
  run or a whole file, so one run holding a third of all frames is harmless.
* Validation that needs the arrays (length, NaN, range) is a map-side
  expression on the scan.  Frames that fail it are dropped *before* the only
  shuffle of the arrays, the de-duplication of repeated deliveries, whose keys
  spread evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.functions.columns import natural_key
from pyspark.errors import AnalysisException

from trajframe.session import bounded_broadcast, broadcast_or_hashed

FRAME_KEYS = ["run_id", "file_name", "frame_in_file"]
# Frames of one file ranked together; bounds every numbering window.
BLOCK = 4096
# Largest absolute coordinate accepted as physical, in angstroms.
MAX_ABS_COORDINATE = 100000.0

REASON_SHORT = "short"
REASON_NON_FINITE = "non_finite"
REASON_OUT_OF_RANGE = "out_of_range"
REASON_NO_TOPOLOGY = "no_topology"
REASON_ATOM_MISMATCH = "atom_mismatch"


def intrinsic_reason(coordinates: str = "coordinates", n_atoms: str = "n_atoms") -> Column:
    """Why a frame's own array is unusable: short, non-finite or out of range."""
    coordinates, n_atoms = F.col(coordinates), F.col(n_atoms)
    return (
        F.when(F.size(coordinates) != n_atoms * 3, F.lit(REASON_SHORT))
        .when(
            F.exists(coordinates, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf")))),
            F.lit(REASON_NON_FINITE),
        )
        .when(F.exists(coordinates, lambda v: F.abs(v) > F.lit(MAX_ABS_COORDINATE)), F.lit(REASON_OUT_OF_RANGE))
    )


def run_topology(runs: DataFrame, validation: DataFrame) -> DataFrame:
    """``run_id, system_id, topology_atoms`` (null unless the topology is valid)."""
    return runs.select("run_id", "system_id").join(
        validation.select("system_id", F.when(F.col("valid"), F.col("n_atoms")).alias("topology_atoms")),
        "system_id",
        "left",
    )


def topology_reason(run_known: Column, topology_atoms: Column, n_atoms: Column) -> Column:
    """Why a frame cannot be labelled: no usable topology, or a wrong atom count."""
    return F.when(~run_known | topology_atoms.isNull(), F.lit(REASON_NO_TOPOLOGY)).when(
        n_atoms != topology_atoms, F.lit(REASON_ATOM_MISMATCH)
    )


def frame_metadata(frames: DataFrame) -> DataFrame:
    """One row per distinct frame with small scalar columns only.

    ``copies`` counts the delivered rows; ``arrived_at`` is the first
    delivery; ``box_a/b/c`` are the periodic box edges (null without a box).
    """
    return frames.groupBy(*FRAME_KEYS).agg(
        F.max("time_ps").alias("time_ps"),
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("arrived_at"),
        F.max("n_atoms").alias("n_atoms"),
        F.max(F.get("cell_lengths", 0)).alias("box_a"),
        F.max(F.get("cell_lengths", 1)).alias("box_b"),
        F.max(F.get("cell_lengths", 2)).alias("box_c"),
    )


def _blocks(meta: DataFrame) -> DataFrame:
    """Blocks of frames with each block's first frame id within its run."""
    blocks = meta.groupBy("run_id", "file_name", "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("n_atoms").alias("n_atoms"),
        F.min("arrived_at").alias("arrived_at"),
    )
    order = Window.partitionBy("run_id").orderBy("nat", "file_name", "block")
    return blocks.withColumn("nat", natural_key(F.col("file_name"))).withColumn(
        "offset", F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    )


def number_frames(frames: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Give every distinct frame its 0-based frame id in natural file order.

    Returns the columns of :func:`frame_metadata` plus ``frame_id``.  Ids are
    dense per run, count invalid frames too and ignore arrival order.
    """
    meta = frame_metadata(frames) if meta is None else meta
    meta = meta.withColumn("block", F.floor(F.col("frame_in_file") / BLOCK))
    blocks = _blocks(meta).select("run_id", "file_name", "block", "offset")
    rank = F.row_number().over(Window.partitionBy("run_id", "file_name", "block").orderBy("frame_in_file")) - 1
    return (
        meta.withColumn("rank", rank)
        .join(blocks, ["run_id", "file_name", "block"])
        .withColumn("frame_id", (F.col("offset") + F.col("rank")).cast("long"))
        .drop("block", "rank", "offset")
    )


def trajectory_file_catalog(frames: DataFrame) -> DataFrame:
    """One row per (run, file): natural position, size, first frame id, arrival."""
    meta = frame_metadata(frames).withColumn("block", F.floor(F.col("frame_in_file") / BLOCK))
    files = _blocks(meta).groupBy("run_id", "file_name", "nat").agg(
        F.sum("n").alias("n_frames"),
        F.max("n_atoms").alias("n_atoms"),
        F.min("offset").alias("first_frame"),
        F.min("arrived_at").alias("arrived_at"),
    )
    idx = F.row_number().over(Window.partitionBy("run_id").orderBy("nat", "file_name"))
    return files.select(
        "run_id",
        "file_name",
        idx.cast("long").alias("file_index"),
        F.col("n_frames").cast("long"),
        F.col("n_atoms").cast("int"),
        F.col("first_frame").cast("long"),
        "arrived_at",
    )


def frame_validation(frames: DataFrame, runs: DataFrame, validation: DataFrame) -> DataFrame:
    """Per distinct frame: ``run_id, frame_id, file_name, frame_in_file, valid, reason``.

    The array checks run on the scan; only the resulting reason travels to
    the numbering, so the arrays are never shuffled here.
    """
    checked = frames.select(*FRAME_KEYS, intrinsic_reason().alias("intrinsic")).groupBy(*FRAME_KEYS).agg(
        F.max("intrinsic").alias("intrinsic")
    )
    numbered = number_frames(frames)
    rt = bounded_broadcast(run_topology(runs, validation).withColumn("known", F.lit(True)))
    out = numbered.join(checked, FRAME_KEYS).join(rt, "run_id", "left")
    reason = F.coalesce(
        F.col("intrinsic"),
        topology_reason(F.col("known").isNotNull(), F.col("topology_atoms"), F.col("n_atoms")),
    )
    return out.select(
        "run_id",
        "frame_id",
        "file_name",
        "frame_in_file",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "time_ps",
        "n_atoms",
        "box_a",
        "box_b",
        "box_c",
        "arrived_at",
        "copies",
    )


def explode_triples(df: DataFrame, keep: list[str]) -> DataFrame:
    """Cut ``coordinates`` into one ``atom_id, x, y, z`` row per whole triple."""
    n = F.floor(F.size("coordinates") / 3).cast("int")
    return df.filter(F.size("coordinates") >= 3).select(
        *keep,
        F.inline(
            F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda i: F.struct(
                    (i + 1).cast("long").alias("atom_id"),
                    F.col("coordinates")[i * 3].alias("x"),
                    F.col("coordinates")[i * 3 + 1].alias("y"),
                    F.col("coordinates")[i * 3 + 2].alias("z"),
                ),
            )
        ),
    )


def cut_chunks(df: DataFrame, keep: list[str], chunk_atoms: int) -> DataFrame:
    """Cut ``coordinates`` into rows of ``chunk`` (from 0) and the triples of ``chunk_atoms`` atoms."""
    last = F.floor((F.size("coordinates") / 3 - 1) / chunk_atoms).cast("int")
    return df.filter(F.size("coordinates") >= 3).select(
        *keep,
        F.inline(
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.struct(
                    i.alias("chunk"),
                    F.slice("coordinates", i * (3 * chunk_atoms) + 1, F.lit(3 * chunk_atoms)).alias("coordinates"),
                ),
            )
        ),
    )


def gather_triples(df: DataFrame, atoms: str, keep: list[str], skipped: Column) -> DataFrame:
    """Cut only the listed atoms' triples out of ``coordinates``, which begins after ``skipped`` atoms.

    ``atoms`` names an array column of ``struct(atom_id, ...)`` on each row;
    every listed atom whose triple the array holds gives one row of ``keep``,
    the struct's fields and ``x, y, z``.  Atoms past the stored triples are
    skipped, as :func:`explode_triples` followed by an inner join would.
    """
    size = F.size("coordinates")
    fields = [f.name for f in df.schema[atoms].dataType.elementType.fields]

    def triple(a: Column) -> Column:
        first = ((a["atom_id"] - skipped - 1) * 3).cast("int")
        return F.struct(
            *[a[f].alias(f) for f in fields],
            F.col("coordinates")[first].alias("x"),
            F.col("coordinates")[first + 1].alias("y"),
            F.col("coordinates")[first + 2].alias("z"),
        )

    stored = F.filter(atoms, lambda a: (a["atom_id"] > skipped) & ((a["atom_id"] - skipped) * 3 <= size))
    return df.select(*keep, F.inline(F.transform(stored, triple)))


def delivery_id(frames: DataFrame) -> Column | None:
    """A stable identity of each delivered row: its source file and row position.

    File-source DataFrames expose ``_metadata``; the pair is the same every
    time the row is read, so it survives task retries and lost executors.
    Returns None for DataFrames that do not come straight from files.
    """
    try:
        frames.select(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    except AnalysisException:
        return None
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def frame_ids(frames: DataFrame, with_winner: bool = False) -> DataFrame:
    """Frame ids from the key columns alone (a cheap, narrow scan).

    With ``with_winner`` each frame also names the delivered row that stands
    for it (the smallest :func:`delivery_id` among its copies), so the arrays
    can be de-duplicated by a join instead of an aggregation over arrays.
    """
    ident = delivery_id(frames) if with_winner else None
    aggs = [F.count(F.lit(1)).alias("copies")]
    if ident is not None:
        aggs.append(F.min(ident).alias("winner"))
    keys = frames.groupBy(*FRAME_KEYS).agg(*aggs)
    keys = keys.withColumns(
        {
            "n_atoms": F.lit(None).cast("int"),
            "arrived_at": F.lit(None).cast("timestamp"),
        }
    )
    cols = [*FRAME_KEYS, "frame_id"] + (["winner"] if ident is not None else [])
    return number_frames(frames, keys).select(*cols)


def distinct_numbered(rows: DataFrame, frames: DataFrame) -> DataFrame:
    """One row per distinct frame of ``rows`` (a filtered scan of ``frames``) with its frame id.

    When the delivered rows have a stable identity, the copy that stands for
    each frame is chosen on the key table and the arrays are kept by a join:
    one shuffle of the arrays by frame key, probed against a hash of the key
    table (or a broadcast of it), and no sort of the arrays.  Otherwise the
    arrays are de-duplicated by key first.
    """
    ident = delivery_id(frames)
    if ident is None:
        return rows.dropDuplicates(FRAME_KEYS).join(broadcast_or_hashed(frame_ids(frames)), FRAME_KEYS)
    index = broadcast_or_hashed(frame_ids(frames, with_winner=True))
    return rows.join(index, FRAME_KEYS).filter(F.col("delivery") == F.col("winner")).drop("delivery", "winner")


def coords_from_flat(frames: DataFrame) -> DataFrame:
    """Every distinct frame cut into ``run_id, frame_id, atom_id, x, y, z``.

    No validation: NaN and huge values pass through; a trailing partial triple
    is dropped.  Repeated deliveries give their rows once.
    """
    rows = frames.select(*FRAME_KEYS, "coordinates", *delivery_columns(frames))
    return explode_triples(distinct_numbered(rows, frames), ["run_id", "frame_id"])


def delivery_columns(frames: DataFrame) -> list[Column]:
    """``delivery`` (the row identity) when ``frames`` comes straight from files."""
    ident = delivery_id(frames)
    return [] if ident is None else [ident.alias("delivery")]


def valid_frame_rows(
    frames: DataFrame, runs: DataFrame, validation: DataFrame, frame_columns: list[str] | None = None
) -> DataFrame:
    """Distinct, valid delivered frames with their frame id, ``n_atoms`` and arrays.

    Invalid frames are filtered on the scan, before the only shuffle of the
    arrays, so they never travel.
    """
    extra = [c for c in frame_columns or [] if c != "n_atoms"]
    rt = bounded_broadcast(run_topology(runs, validation))
    checked = frames.select(*FRAME_KEYS, "n_atoms", "coordinates", *extra, *delivery_columns(frames)).join(rt, "run_id")
    reason = F.coalesce(intrinsic_reason(), topology_reason(F.lit(True), F.col("topology_atoms"), F.col("n_atoms")))
    good = checked.filter(reason.isNull()).drop("topology_atoms")
    return distinct_numbered(good, frames)


def ingest_trajectory(frames: DataFrame, runs: DataFrame, validation: DataFrame) -> DataFrame:
    """The clean coordinates table: one row per atom per valid frame.

    ``run_id, frame_id, atom_id, x, y, z``; a valid frame holds exactly its
    topology's atom count, so it contributes atoms 1..n.
    """
    return explode_triples(valid_frame_rows(frames, runs, validation), ["run_id", "frame_id"])


def frame_quarantine(validation_rows: DataFrame) -> DataFrame:
    """Frames that fail validation: ``run_id, file_name, frame_in_file, reason``."""
    return validation_rows.filter(~F.col("valid")).select("run_id", "file_name", "frame_in_file", "frame_id", "reason")
