"""Analysis requests: validation and the answer of every mode.

A request names a run and a mode.  Geometry modes (Distance, Angle,
Dihedral) name 2, 3 or 4 points, each an atom (target ``a``) or the unweighted
centroid of a residue (target ``m``); AverageStructure averages positions
over a frame range; Mask and GeneratePDB select atoms with a mask.

All geometry requests of a run are answered in one pass: each frame's row gets
the list of its run's requests, with the atoms of their points, and the
points are taken straight from its coordinates.  Frames are not cut into atoms,
and only those of runs with requests are shuffled, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajframe.functions.columns import (
    INTEGER_PATTERN,
    angle_deg_expr,
    dihedral_deg_expr,
    distance_expr,
    min_image,
    vnorm,
)
from trajframe.functions.masks import mask_atom_names, mask_matches, mask_residue_names
from trajframe.operators.geometry import frame_range_averages, frame_range_structures
from trajframe.operators.pdb import filled_layouts, line_layout
from trajframe.session import bounded_broadcast, fits_broadcast

# The request modes in their canonical spelling.
MODES = ["Distance", "Angle", "Dihedral", "AverageStructure", "GeneratePDB", "Mask"]
# Number of points each geometry mode names.
POINTS_PER_MODE = {"Distance": 2, "Angle": 3, "Dihedral": 4}


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def request_validation(requests: DataFrame, runs: DataFrame, validation: DataFrame) -> DataFrame:
    """Check and normalise every request.

    Returns the request columns plus ``mode_norm``, ``target_norm``,
    ``id_list array<long>``, ``system_id``, ``accepted`` and ``reason``.
    Reasons, first failing wins: ``unknown_mode``, ``no_topology``,
    ``bad_target``, ``bad_ids``, ``id_out_of_range``, ``missing_mask``,
    ``bad_range``.
    """
    mode_l = F.lower(strip(F.col("mode")))
    mode_norm = F.lit(None).cast("string")
    for m in reversed(MODES):
        mode_norm = F.when(mode_l == m.lower(), F.lit(m)).otherwise(mode_norm)
    n_points = F.lit(None).cast("int")
    for m, k in POINTS_PER_MODE.items():
        n_points = F.when(F.col("mode_norm") == m, F.lit(k)).otherwise(n_points)

    rt = runs.select("run_id", "system_id").join(
        validation.select("system_id", "valid", "n_atoms", "n_residues"), "system_id", "left"
    )
    r = requests.join(bounded_broadcast(rt), "run_id", "left").withColumns(
        {
            "mode_norm": mode_norm,
            "target_norm": F.lower(strip(F.col("target"))),
            "tokens": F.transform(F.split(F.col("ids"), ","), strip),
        }
    )
    r = r.withColumns(
        {
            "n_points": n_points,
            "id_list": F.transform(
                F.col("tokens"), lambda t: F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))
            ),
        }
    )
    geometry = F.col("n_points").isNotNull()
    limit = F.when(F.col("target_norm") == "a", F.col("n_atoms")).when(
        F.col("target_norm") == "m", F.col("n_residues")
    )
    bad_ids = (
        F.col("ids").isNull()
        | (F.size("id_list") != F.col("n_points"))
        | F.exists("id_list", lambda v: v.isNull())
    )
    out_of_range = F.exists("id_list", lambda v: (v < 1) | (v > limit))
    blank_mask = F.col("mask").isNull() | F.col("mask").rlike(r"^\s*$")
    reason = (
        F.when(F.col("mode_norm").isNull(), F.lit("unknown_mode"))
        .when(F.coalesce(F.col("valid"), F.lit(False)) == F.lit(False), F.lit("no_topology"))
        .when(geometry & ~F.coalesce(F.col("target_norm").isin("a", "m"), F.lit(False)), F.lit("bad_target"))
        .when(geometry & F.coalesce(bad_ids, F.lit(True)), F.lit("bad_ids"))
        .when(geometry & F.coalesce(out_of_range, F.lit(True)), F.lit("id_out_of_range"))
        .when((F.col("mode_norm") == "Mask") & blank_mask, F.lit("missing_mask"))
        .when(F.col("frame_to") < F.col("frame_from"), F.lit("bad_range"))
    )
    return r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop(
        "tokens", "valid"
    )


def accepted(checked: DataFrame, mode: str) -> DataFrame:
    return checked.filter(F.col("accepted") & (F.col("mode_norm") == mode))


def in_range(frame_column: str = "frame_id") -> Column:
    """The request's optional inclusive frame range."""
    frame_id = F.col(frame_column)
    return (F.col("frame_from").isNull() | (frame_id >= F.col("frame_from"))) & (
        F.col("frame_to").isNull() | (frame_id <= F.col("frame_to"))
    )


# ------------------------------------------------------------------ geometry
def requested_points(requests: DataFrame, topology: DataFrame) -> DataFrame:
    """Per run, its geometry ``requests`` with the atoms of each of their points.

    An atom point has one atom, a residue point every atom of the residue.
    """
    points = requests.select(
        "request_id", "run_id", "system_id", "target_norm", "frame_from", "frame_to", F.posexplode("id_list").alias("slot", "point_id")
    )
    atoms = points.filter(F.col("target_norm") == "a").withColumn("atoms", F.array("point_id"))
    residues = points.filter(F.col("target_norm") == "m").withColumnRenamed("point_id", "residue_id").join(topology, ["system_id", "residue_id"])
    keys = ["request_id", "run_id", "frame_from", "frame_to"]
    residues = residues.groupBy(*keys, "slot").agg(F.array_sort(F.collect_list("atom_id")).alias("atoms"))
    both = atoms.select(*keys, "slot", "atoms").unionByName(residues.select(*keys, "slot", "atoms"))
    asked = both.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("slot", "atoms"))).alias("points"))
    return asked.groupBy("run_id").agg(F.collect_list(F.struct("request_id", "frame_from", "frame_to", "points")).alias("asked"))


def dealt_frames(frames: DataFrame, requests: DataFrame, frame_key: list[str], few: bool) -> DataFrame:
    """Frames of the runs in ``requests``, dealt out evenly over the tasks.

    Those of a run with many requests often lie together, and take far longer than
    their size tells.  ``few`` requests are sent to every task.
    """
    runs = requests.select("run_id").distinct()
    return frames.join(F.broadcast(runs) if few else runs, "run_id", "left_semi").repartition("run_id", *frame_key)


def gather_points(
    frames: DataFrame,
    requests: DataFrame,
    topology: DataFrame,
    n_points: int,
    keep: list[str],
    frame_key: list[str] | None = None,
    apply_range: bool = True,
) -> DataFrame:
    """Positions of each request's points in every frame of its run.

    ``frames`` has a row per frame with its ``coordinates``; ``requests`` are
    accepted geometry requests of one mode.  Returns ``request_id, run_id,
    frame_id, *keep`` and ``p1x .. p<n>z`` in double precision; a residue point
    is the plain mean of its atoms.
    """
    frame_key = frame_key or ["frame_id"]
    few, asked = fits_broadcast(requests), requested_points(requests, topology)

    def mean(atoms: Column, axis: int) -> Column:
        total = F.aggregate(atoms, F.lit(0.0), lambda so_far, atom: so_far + F.get("coordinates", ((atom - 1) * 3 + axis).cast("int")).cast("double"))
        return total / F.size(atoms)

    def answer(request: Column) -> Column:
        at = [mean(request["points"][k]["atoms"], axis).alias(f"p{k + 1}{c}") for k in range(n_points) for axis, c in enumerate("xyz")]
        return F.struct(request["request_id"].alias("request_id"), *at)

    def wanted(request: Column) -> Column:
        after = request["frame_from"].isNull() | (F.col("frame_id") >= request["frame_from"])
        return after & (request["frame_to"].isNull() | (F.col("frame_id") <= request["frame_to"]))

    rows = dealt_frames(frames.select("run_id", *frame_key, "coordinates", *keep), requests, frame_key, few)
    rows = rows.join(F.broadcast(asked) if few else asked, "run_id")
    chosen = F.filter("asked", wanted) if apply_range else F.col("asked")
    return rows.select("run_id", *frame_key, *keep, F.inline(F.transform(chosen, answer)))


def _p(k: int) -> tuple:
    return tuple(F.col(f"p{k}{c}") for c in "xyz")


def distance_requests(frames: DataFrame, topology: DataFrame, checked: DataFrame) -> DataFrame:
    """Distance between the two points of every accepted Distance request."""
    g = gather_points(frames, accepted(checked, "Distance"), topology, 2, ["time_ps"])
    return g.select("request_id", "run_id", "frame_id", "time_ps", distance_expr(_p(1), _p(2)).alias("distance"))


def angle_requests(frames: DataFrame, topology: DataFrame, checked: DataFrame) -> DataFrame:
    """Angle at the middle point of every accepted Angle request, in degrees."""
    g = gather_points(frames, accepted(checked, "Angle"), topology, 3, [])
    return g.select("request_id", "run_id", "frame_id", angle_deg_expr(_p(1), _p(2), _p(3)).alias("angle_deg"))


def dihedral_requests(frames: DataFrame, topology: DataFrame, checked: DataFrame) -> DataFrame:
    """Signed torsion of the four points of every accepted Dihedral request."""
    g = gather_points(frames, accepted(checked, "Dihedral"), topology, 4, [])
    return g.select(
        "request_id", "run_id", "frame_id", dihedral_deg_expr(_p(1), _p(2), _p(3), _p(4)).alias("dihedral_deg")
    )


def minimum_image_distance_requests(frames: DataFrame, topology: DataFrame, checked: DataFrame) -> DataFrame:
    """Distance requests under the periodic minimum-image rule, boxed frames only.

    ``frames`` must carry ``cell_lengths``.
    """
    g = gather_points(frames, accepted(checked, "Distance"), topology, 2, ["cell_lengths"])
    g = g.withColumns({f"box_{e}": F.get("cell_lengths", i) for i, e in enumerate("abc")})
    g = g.filter(F.col("box_a").isNotNull() & F.col("box_b").isNotNull() & F.col("box_c").isNotNull())
    d = tuple(
        min_image(F.col(f"p2{c}") - F.col(f"p1{c}"), F.col(f"box_{e}")) for c, e in zip("xyz", "abc")
    )
    return g.select("request_id", "run_id", "frame_id", vnorm(d).alias("distance"))


def approx_distance_quantiles(distances: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of each request's distances.

    ``percentile_approx`` keeps a mergeable sketch per request, so the
    partial aggregation happens map-side; its rank error is ``1/accuracy``.
    """
    q = distances.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("distance", [0.5, 0.95], accuracy).alias("q")
    )
    return q.select("request_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# --------------------------------------------------------------------- masks
def selected_atoms(checked: DataFrame, topology: DataFrame, mode: str, empty_means_all: bool = False) -> DataFrame:
    """Topology atoms each accepted request's mask selects.

    Returns the request columns and the topology columns, one row per
    (request, atom).  Works on the topology (small), never on frames.
    """
    req = accepted(checked, mode).withColumns(
        {"res_names": mask_residue_names(F.col("mask")), "atom_names": mask_atom_names(F.col("mask"))}
    )
    joined = req.join(topology, "system_id")
    cond = mask_matches(F.col("res_names"), F.col("atom_names"))
    if empty_means_all:
        blank = F.col("mask").isNull() | F.col("mask").rlike(r"^\s*$")
        cond = blank | cond
    return joined.filter(cond)


def masked_topology(checked: DataFrame, topology: DataFrame, mode: str, empty_means_all: bool = False) -> DataFrame:
    """Topology rows that some accepted request of ``mode`` selects, each once.

    Atom frames built over these rows hold only the atoms a request can use.
    """
    keys = selected_atoms(checked, topology, mode, empty_means_all).select("system_id", "atom_id").distinct()
    return topology.join(keys, ["system_id", "atom_id"], "left_semi")


def mask_requests(atom_frames: DataFrame, checked: DataFrame, topology: DataFrame) -> DataFrame:
    """Matching atom-frame rows of every accepted Mask request."""
    sel = selected_atoms(checked, topology, "Mask").select("request_id", "run_id", "atom_id", "frame_from", "frame_to")
    rows = atom_frames.join(bounded_broadcast(sel), ["run_id", "atom_id"]).filter(in_range())
    return rows.select(
        "request_id", "run_id", "frame_id", "atom_id", "atom_name", "residue_id", "residue_name", "x", "y", "z"
    )


def mask_atom_counts(frame_checks: DataFrame, checked: DataFrame, topology: DataFrame) -> DataFrame:
    """Atoms selected and valid frames covered by every accepted Mask request."""
    req = accepted(checked, "Mask").select("request_id", "run_id", "frame_from", "frame_to")
    n_atoms = selected_atoms(checked, topology, "Mask").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_atoms")
    )
    valid = frame_checks.filter("valid").select("run_id", "frame_id")
    n_frames = (
        valid.join(bounded_broadcast(req), "run_id")
        .filter(in_range())
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("n_frames"))
    )
    return (
        req.join(n_atoms, "request_id", "left")
        .join(n_frames, "request_id", "left")
        .select(
            "request_id",
            "run_id",
            F.coalesce("n_atoms", F.lit(0)).cast("long").alias("n_atoms"),
            F.coalesce("n_frames", F.lit(0)).cast("long").alias("n_frames"),
        )
    )


def average_structure_requests(
    atom_frames: DataFrame, checked: DataFrame, frames: DataFrame | None = None
) -> DataFrame:
    """Each atom's mean position over every accepted AverageStructure request's frames."""
    req = accepted(checked, "AverageStructure").select("request_id", "run_id", "frame_from", "frame_to")
    return frame_range_averages(atom_frames, req, frames)


def average_structures_from_frames(frames: DataFrame, checked: DataFrame, topology: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of :func:`average_structure_requests` from whole frames, without rows of single atoms."""
    req = accepted(checked, "AverageStructure").select("request_id", "run_id", "system_id", "frame_from", "frame_to")
    return frame_range_structures(frames, req, topology, keys)


def pdb_line_numbers(selected: DataFrame) -> DataFrame:
    """Number each request's selected atoms 0.. in atom order (topology-sized)."""
    w = Window.partitionBy("request_id").orderBy("atom_id")
    return selected.withColumn("line_no", (F.row_number().over(w) - 1).cast("long"))


def generate_pdb_requests(
    atom_frames: DataFrame, frame_checks: DataFrame, checked: DataFrame, topology: DataFrame
) -> DataFrame:
    """Coordinate-file text of each accepted GeneratePDB request, per frame.

    Atoms are those the mask selects (all atoms for a blank mask), numbered
    in atom order on the topology; each valid frame in range gets their ATOM
    lines and a closing END, or only END when no atom matches.
    """
    from trajframe.functions.pdb import END_LINE, atom_line

    req = accepted(checked, "GeneratePDB").select("request_id", "run_id", "frame_from", "frame_to")
    sel = pdb_line_numbers(
        selected_atoms(checked, topology, "GeneratePDB", empty_means_all=True).select(
            "request_id", "run_id", "atom_id", "frame_from", "frame_to"
        )
    )
    n_sel = sel.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_selected"))
    rows = atom_frames.join(bounded_broadcast(sel), ["run_id", "atom_id"]).filter(in_range())
    lines = rows.select(
        "request_id",
        "frame_id",
        "line_no",
        atom_line(
            F.col("atom_id"), F.col("atom_name"), F.col("residue_id"), F.col("residue_name"), F.col("x"), F.col("y"), F.col("z")
        ).alias("line"),
    )
    valid = frame_checks.filter("valid").select("run_id", "frame_id")
    frames = valid.join(bounded_broadcast(req), "run_id").filter(in_range()).join(n_sel, "request_id", "left")
    ends = frames.select(
        "request_id",
        "frame_id",
        F.coalesce("n_selected", F.lit(0)).cast("long").alias("line_no"),
        F.lit(END_LINE).alias("line"),
    )
    return lines.unionByName(ends)


def generate_pdb_from_frames(frames: DataFrame, checked: DataFrame, topology: DataFrame) -> DataFrame:
    """The lines of :func:`generate_pdb_requests` from whole frames, without rows of single atoms.

    ``frames`` has a row per valid frame with its ``coordinates``.  Atoms are those
    the mask selects (all atoms for a blank mask), in atom order; each frame in
    range gets their ATOM lines and a closing END, or only END when no atom matches.
    All but the positions is the same in every frame, so each request's text
    is laid out once and filled in where a frame is read.
    """
    atoms = selected_atoms(checked, topology, "GeneratePDB", empty_means_all=True)
    layouts = atoms.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("atom_id", line_layout().alias("line")))).alias("items"))
    requests = accepted(checked, "GeneratePDB").select("request_id", "run_id", "frame_from", "frame_to")
    layouts = requests.join(layouts, "request_id", "left").select(
        *requests.columns,
        F.coalesce("items.atom_id", F.array().cast("array<long>")).alias("atoms"),
        F.coalesce(F.array_join("items.line", "\n"), F.lit("")).alias("layout"),
    )
    few = fits_broadcast(atoms)
    rows = dealt_frames(frames.select("run_id", "frame_id", "coordinates"), requests, ["frame_id"], few)
    rows = rows.join(F.broadcast(layouts) if few else layouts, "run_id").filter(in_range())
    return filled_layouts(rows.select("request_id", "frame_id", "coordinates", "atoms", "layout"))
