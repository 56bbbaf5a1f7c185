"""Collective motions of CA atoms: principal components and conformational clusters.

A run's trajectory is a matrix with one row per valid frame and one column per
CA coordinate.

* **PCA** of up to ``DENSE_ATOMS`` atoms sums the covariance matrix (columns x columns)
  over blocks of frames, in one pass.  For larger runs, where that
  would pair too many coordinates, it uses block subspace iteration.  Each round multiplies the centred
  data by a thin block ``Q`` (a broadcast-sized table, one row per CA
  coordinate) and back again — two joins and two aggregations over the CA
  rows — and a pandas step per run orthonormalises the thin result and reads
  the Rayleigh-Ritz values.  Rounds stop when the leading values settle.
* **k-means** (Lloyd) assigns each frame to the nearest of ``k`` centroid
  structures in blocks of a run's frames, which stay where they are, then
  recomputes the centroids from the blocks' sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajframe.operators.frame_arrays import beside_frames, position
from trajframe.session import bounded_broadcast, ensure_checkpoint_dir

AXES = "xyz"
N_COMPONENTS = 3
BLOCK = 12
MAX_ROUNDS = 200
TOLERANCE = 1e-10
KMEANS_K = 3
#: CA atoms up to which a run's covariance matrix is formed, and the frames that one task sums.
DENSE_ATOMS, DENSE_FRAMES = 256, 2048
#: Columns of a block's frames, summed by their nearest centroid.
CENTRE_SUMS = [
    ("run_id", pa.int64()),
    ("centres", pa.list_(pa.float64())),
    ("sums", pa.list_(pa.float64())),
    ("sizes", pa.list_(pa.int64())),
    ("changed", pa.int64()),
]


def ca_coordinates(atom_frames: DataFrame) -> DataFrame:
    """CA coordinates in long form: ``run_id, frame_id, atom_id, axis, v`` (double)."""
    ca = atom_frames.filter(F.col("atom_name") == "CA")
    return ca.select(
        "run_id",
        "frame_id",
        "atom_id",
        F.posexplode(F.array(*[F.col(a).cast("double") for a in AXES])).alias("axis", "v"),
    )


def _centred(ca: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Centred coordinates of runs with at least two frames, and frame counts."""
    n = ca.groupBy("run_id").agg(F.countDistinct("frame_id").alias("n_frames")).filter(F.col("n_frames") >= 2)
    means = ca.groupBy("run_id", "atom_id", "axis").agg(F.avg("v").alias("mean"))
    xc = (
        ca.join(F.broadcast(n), "run_id")
        .join(means, ["run_id", "atom_id", "axis"])
        .select("run_id", "frame_id", "atom_id", "axis", (F.col("v") - F.col("mean")).alias("v"), "n_frames")
    )
    return xc, n


def _ritz_step(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per run: Ritz values of Q^T C Q and the next orthonormal block from Y = C Q."""
    pdf = pdf.sort_values(["atom_id", "axis"])
    q = np.stack(pdf["q"].to_numpy())
    y = np.stack(pdf["y"].to_numpy())
    t = q.T @ y
    t = (t + t.T) / 2.0
    values = np.sort(np.linalg.eigvalsh(t))[::-1]
    basis, _ = np.linalg.qr(y)
    return pd.DataFrame(
        {
            "run_id": pdf["run_id"].to_numpy(),
            "atom_id": pdf["atom_id"].to_numpy(),
            "axis": pdf["axis"].to_numpy(),
            "q": list(basis),
            "ritz": [values.tolist()] * len(pdf),
        }
    )


def _block_times(xc: DataFrame, q: DataFrame) -> DataFrame:
    """Y = C Q per run, with C the covariance (divisor n_frames)."""
    z = (
        xc.join(bounded_broadcast(q), ["run_id", "atom_id", "axis"])
        .select("run_id", "frame_id", F.posexplode(F.transform("q", lambda e: e * F.col("v"))).alias("k", "p"))
        .groupBy("run_id", "frame_id", "k")
        .agg(F.sum("p").alias("z"))
    )
    y = (
        xc.join(z, ["run_id", "frame_id"])
        .groupBy("run_id", "atom_id", "axis", "k")
        .agg((F.sum(F.col("v") * F.col("z")) / F.first("n_frames")).alias("y"))
    )
    return y.groupBy("run_id", "atom_id", "axis").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "y"))), lambda s: s["y"]).alias("y")
    )


def _block_covariance(rows: pa.Table) -> pa.Table:
    """Number, mean and summed outer products about that mean of a block of frames."""
    frame, atom = rows["frame_id"].to_numpy(), rows["atom_id"].to_numpy()
    at = np.stack([rows[a].to_numpy() for a in AXES], axis=1)[np.lexsort((atom, frame))]
    n = len(np.unique(frame))
    at = at.reshape(n, -1).astype(float)
    mean = at.mean(axis=0)
    return pa.table({"run_id": rows["run_id"][:1], "n": [n], "mean": [mean], "products": [((at - mean).T @ (at - mean)).ravel()]})


def _dense_components(atom_frames: DataFrame, n_components: int) -> DataFrame:
    """Leading components from each run's covariance matrix, for runs of few atoms."""

    def components(blocks: pa.Table) -> pa.Table:
        n = blocks["n"].to_numpy()
        means = np.stack(blocks["mean"].to_numpy())
        away = means - n @ means / n.sum()
        products = (away * n[:, None]).T @ away
        for block in blocks["products"]:
            products += block.values.to_numpy().reshape(products.shape)
        covariance = products / n.sum()
        values = np.linalg.eigvalsh(covariance)[::-1][: n_components if n.sum() > 1 else 0]
        trace = np.trace(covariance)
        columns = [np.full(len(values), blocks["run_id"][0].as_py()), np.arange(1, len(values) + 1, dtype=np.int32), values]
        return pa.table([*columns, values / trace if trace > 0 else np.zeros(len(values))], names=["run_id", "component", "variance", "fraction"])

    block = F.floor(F.col("frame_id") / DENSE_FRAMES)
    sums = atom_frames.groupBy("run_id", block.alias("block")).applyInArrow(
        _block_covariance, "run_id long, n long, mean array<double>, products array<double>"
    )
    return sums.groupBy("run_id").applyInArrow(components, "run_id long, component int, variance double, fraction double")


def pca_ca_motions(atom_frames: DataFrame, n_components: int = N_COMPONENTS) -> DataFrame:
    """Variance along the leading principal components of CA motion per run."""
    ca = atom_frames.filter(F.col("atom_name") == "CA").select("run_id", "frame_id", "atom_id", "atom_name", *AXES).persist()
    large = ca.groupBy("run_id").agg(F.count_distinct("atom_id").alias("n")).filter(F.col("n") > DENSE_ATOMS).select("run_id")
    if large.isEmpty():
        return _dense_components(ca, n_components)
    few = _dense_components(ca.join(large, "run_id", "left_anti"), n_components)
    return few.unionByName(_iterated_components(ca.join(large, "run_id", "left_semi"), n_components))


def _iterated_components(atom_frames: DataFrame, n_components: int) -> DataFrame:
    """Leading components by block subspace iteration, which forms no covariance matrix."""
    spark = atom_frames.sparkSession
    ensure_checkpoint_dir(spark)
    xc, _ = _centred(ca_coordinates(atom_frames))
    xc = xc.persist()
    dims = xc.select("run_id", "atom_id", "axis").distinct()
    dim_count = dims.groupBy("run_id").agg(F.count(F.lit(1)).alias("d"))
    block = F.least(F.col("d"), F.lit(BLOCK))
    # Deterministic start block from a hash of each coordinate and column.
    q = dims.join(dim_count, "run_id").select(
        "run_id",
        "atom_id",
        "axis",
        F.transform(
            F.sequence(F.lit(0), block - 1),
            lambda k: F.pmod(F.hash("run_id", "atom_id", "axis", k), F.lit(100003)) / F.lit(100003.0) - 0.5,
        ).alias("q"),
    )
    schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("atom_id", T.LongType()),
            T.StructField("axis", T.IntegerType()),
            T.StructField("q", T.ArrayType(T.DoubleType())),
            T.StructField("ritz", T.ArrayType(T.DoubleType())),
        ]
    )
    # Orthonormalise the start block (the Ritz values of this pass are discarded).
    start = q.withColumn("y", F.col("q"))
    state = start.groupBy("run_id").applyInPandas(_ritz_step, schema).checkpoint()
    previous: dict[int, list[float]] = {}
    for _ in range(MAX_ROUNDS):
        y = _block_times(xc, state.select("run_id", "atom_id", "axis", "q"))
        state = (
            state.select("run_id", "atom_id", "axis", "q")
            .join(y, ["run_id", "atom_id", "axis"])
            .groupBy("run_id")
            .applyInPandas(_ritz_step, schema)
            .checkpoint()
        )
        ritz = {r.run_id: r.ritz[:n_components] for r in state.groupBy("run_id").agg(F.first("ritz").alias("ritz")).collect()}
        # Values are compared on the run's spectral scale (its leading value):
        # a run with fewer frames than components has exact zero eigenvalues
        # whose round-off never settles relative to themselves.
        settled = previous and all(
            run in previous
            and all(
                abs(a - b) <= TOLERANCE * max(abs(vals[0]) if vals else 0.0, 1e-300)
                for a, b in zip(vals, previous[run])
            )
            for run, vals in ritz.items()
        )
        previous = ritz
        if settled:
            break
    else:
        raise RuntimeError(f"principal components did not settle in {MAX_ROUNDS} rounds")
    trace = xc.groupBy("run_id", "atom_id", "axis").agg(
        (F.sum(F.col("v") * F.col("v")) / F.first("n_frames")).alias("var")
    ).groupBy("run_id").agg(F.sum("var").alias("trace"))
    rows = [(run, k + 1, float(v)) for run, vals in previous.items() for k, v in enumerate(vals)]
    values = spark.createDataFrame(rows, "run_id long, component int, variance double")
    return values.join(trace, "run_id").select(
        "run_id",
        "component",
        "variance",
        F.when(F.col("trace") > 0, F.col("variance") / F.col("trace")).otherwise(F.lit(0.0)).alias("fraction"),
    )


def _nearest(at: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and the squared distance; a centre without frames holds NaN."""
    squares = np.stack([((at - centre) ** 2).sum(axis=1) for centre in centres], axis=1)
    squares[np.isnan(squares)] = np.inf
    return squares.argmin(axis=1), squares.min(axis=1)


def _matrix(rows: pa.Table, column: str, width: int) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy().reshape(-1, width)


def _move_centres(frames: pa.Table, centres: pa.Table) -> pa.Table:
    """A block's frames summed by their nearest centre, and how many of them had another one before."""
    if not frames.num_rows or not centres.num_rows:
        return pa.table([[]] * 5, pa.schema(CENTRE_SUMS))
    at = _matrix(frames, "xyz", len(frames["xyz"][0]))
    now, before = (_matrix(centres, c, at.shape[1]) for c in ("centres", "before"))
    cluster, _ = _nearest(at, now)
    changed = int((cluster != _nearest(at, before)[0]).sum()) if len(before) else len(at)
    sums = [at[cluster == k].sum(axis=0) for k in range(len(now))]
    columns = [centres["run_id"][:1], centres["centres"][:1], [np.concatenate(sums)], [np.bincount(cluster, minlength=len(now))], [changed]]
    return pa.table([pa.array(c) if isinstance(c, list) else c for c in columns], pa.schema(CENTRE_SUMS))


def _mean_centres(blocks: pa.Table) -> pa.Table:
    """A run's new centres from its blocks' sums."""
    sizes = np.stack(blocks["sizes"].to_numpy()).sum(axis=0)
    sums = np.stack(blocks["sums"].to_numpy()).sum(axis=0).reshape(len(sizes), -1)
    means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], np.nan)
    return pa.table({"run_id": blocks["run_id"][:1], "centres": [means.ravel()], "before": blocks["centres"][:1], "changed": [pc.sum(blocks["changed"]).as_py()]})


def _assigned(frames: pa.Table, centres: pa.Table) -> pa.Table:
    """Each frame's cluster, and its distance from the centre."""
    names = ["run_id", "frame_id", "cluster", "distance"]
    if not frames.num_rows or not centres.num_rows:
        return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.int32(), pa.float64())], names)
    at = _matrix(frames, "xyz", len(frames["xyz"][0]))
    cluster, squares = _nearest(at, _matrix(centres, "before", at.shape[1]))
    return pa.table([frames["run_id"], frames["frame_id"], cluster.astype(np.int32), np.sqrt(squares / (at.shape[1] / 3))], names)


def kmeans_conformations(frames: DataFrame, ca_topology: DataFrame, k: int = KMEANS_K) -> DataFrame:
    """Cluster each run's valid frames into ``k`` conformations by CA coordinates.

    Lloyd's algorithm without alignment.  The first centroids are the frames
    at evenly spaced ranks of the run's frame ids; every round assigns frames
    to the nearest centroid (squared distance summed over CA coordinates) and
    moves each centroid to the mean of its frames.  Returns
    ``run_id, frame_id, cluster, distance`` with the distance to the assigned
    centroid in angstroms RMS over CA atoms.

    ``frames`` has a row per valid frame with its ``coordinates``.  They are dealt out once,
    in blocks of a run's frames; in each round only centroids and sums travel, between tasks.
    """
    ensure_checkpoint_dir(frames.sparkSession)
    block = F.floor(F.col("frame_id") / DENSE_FRAMES)
    rows = beside_frames(frames, ca_topology.select("system_id", "atom_id"), "atom_id", ["run_id", "frame_id"])
    xyz = F.flatten(F.transform("items.atom_id", lambda atom: F.array(*[position(atom)[a] for a in AXES])))
    at = rows.select("run_id", "frame_id", block.alias("block"), xyz.alias("xyz")).repartition("run_id", "block").persist()

    ids = at.select("run_id", "frame_id")
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("frame_id")) - 1
    counts = ids.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.max("frame_id").alias("last"))
    kk = F.least(F.col("n"), F.lit(k))
    seeds = ids.withColumn("r", rank).join(counts, "run_id").withColumn("cluster", F.floor(F.col("r") * kk / F.col("n")).cast("int"))
    seeds = seeds.filter(F.col("r") == F.ceil(F.col("cluster") * F.col("n") / kk)).join(at.select("run_id", "frame_id", "xyz"), ["run_id", "frame_id"])
    first = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("cluster", "xyz"))), lambda seed: seed["xyz"]))
    blocks = F.sequence(F.lit(0).cast("long"), F.floor(F.max("last") / DENSE_FRAMES))
    start = seeds.groupBy("run_id").agg(first.alias("centres"), blocks.alias("blocks")).checkpoint()
    # As columns of their own, so that Spark can tell them from those of the frames.
    blocks = start.select(F.col("run_id").alias("run_id"), F.explode("blocks").alias("block"))

    def beside_blocks(centres: DataFrame) -> GroupedData:
        return blocks.join(centres.hint("shuffle_hash"), "run_id").groupBy("run_id", "block")

    dealt = at.groupBy("run_id", "block")
    centres = start.select("run_id", "centres", F.array().cast("array<double>").alias("before"))
    while True:
        sums = dealt.cogroup(beside_blocks(centres)).applyInArrow(
            _move_centres, "run_id long, centres array<double>, sums array<double>, sizes array<long>, changed long"
        )
        centres = sums.groupBy("run_id").applyInArrow(_mean_centres, "run_id long, centres array<double>, before array<double>, changed long").checkpoint()
        if not centres.agg(F.sum("changed")).first()[0]:
            break
    return dealt.cogroup(beside_blocks(centres)).applyInArrow(_assigned, "run_id long, frame_id long, cluster int, distance double")
