"""Named jobs over a lab folder: each takes ``(spark, base_dir)``.

``base_dir`` holds ``md_systems``, ``topology_lines``, ``md_runs``,
``trajectory_frames`` and ``analysis_requests`` as Parquet, or is a store of them
made by :func:`load_analysis_store`.  Every job reads
the whole tables and returns a DataFrame; jobs that also write files take the
output folder from the session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajframe.functions import masks
from trajframe.operators import alignment as aln
from trajframe.operators import atom_frames as af
from trajframe.operators import backbone as bb
from trajframe.operators import catalog as cat
from trajframe.operators import contacts as con
from trajframe.operators import displacement as dis
from trajframe.operators import geometry as geo
from trajframe.operators import motions as mot
from trajframe.operators import pdb
from trajframe.operators import solute as sol
from trajframe.operators import topology as topo
from trajframe.plans import dispatch
from trajframe.plans import requests as rq
from trajframe.plans.store import load_store, open_lab
from trajframe.session import shared_folder
from trajframe.sources import frames as fr
from trajframe.sources import sinks
from trajframe.streaming import frames as stream
from trajframe.sources.topology_text import topology_line_range as _line_range

# Parameters of the standing jobs.
LINE_RANGE = (12, 8767)
MASK_ATOM_NAMES = ["CA", "CB"]
MASK_RESIDUE_NAMES = ["ALA", "GLY"]
MAIN_MASK = "ALA GLY@CA CB"
PREVIEW_ROWS = 100
STRIDE = 10


# ------------------------------------------------------------------ topology
def parse_topology_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topology file split into named sections of ordered values."""
    return open_lab(spark, base_dir).sections


def topology_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each system's topology is usable, and why not."""
    return open_lab(spark, base_dir).validation


def topology_atoms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each system's atoms with 1-based ids and names."""
    return topo.topology_atoms(open_lab(spark, base_dir).sections)


def topology_residues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each system's residues with 1-based ids and names."""
    return topo.topology_residues(open_lab(spark, base_dir).sections)


def atom_residue_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The residue of every atom of every valid system."""
    lab = open_lab(spark, base_dir)
    return topo.atom_residue_map(lab.validation, lab.sections)


def build_topology(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled topology table of all usable systems."""
    return open_lab(spark, base_dir).topology


def molecule_last_atoms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each molecule's atom count and last atom id."""
    return topo.molecule_last_atoms(open_lab(spark, base_dir).sections)


def atom_molecules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The molecule of every atom of every valid system."""
    lab = open_lab(spark, base_dir)
    return topo.atom_molecules(lab.validation, lab.sections)


def topology_line_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topology lines cut to the standing inclusive line range."""
    lines = open_lab(spark, base_dir).tables.topology_lines
    return _line_range(lines, *LINE_RANGE).select("system_id", "line_no", "line")


def topology_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-system counts, net charge and total mass."""
    lab = open_lab(spark, base_dir)
    return topo.topology_summary(lab.tables.systems, lab.sections, lab.validation)


def topology_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residues and atoms per residue name in every valid system."""
    return topo.topology_composition(open_lab(spark, base_dir).topology)


# -------------------------------------------------------------------- frames
def number_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct frames with their 0-based frame id in natural file order."""
    frames = open_lab(spark, base_dir).tables.frames
    return fr.number_frames(frames).select(
        "run_id", "file_name", "frame_in_file", "frame_id", "time_ps", "copies"
    )


def frame_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each distinct frame is usable, with the reason if not."""
    return open_lab(spark, base_dir).frame_validation.select("run_id", "frame_id", "valid", "reason")


def trajectory_file_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One entry per trajectory file with its size and first frame id."""
    return fr.trajectory_file_catalog(open_lab(spark, base_dir).tables.frames)


def coords_from_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct frame cut into per-atom coordinate rows."""
    return fr.coords_from_flat(open_lab(spark, base_dir).tables.frames)


def ingest_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean coordinates table of all valid frames."""
    return open_lab(spark, base_dir).coords()


def coordinate_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first coordinate rows of each run."""
    return af.coordinate_preview(open_lab(spark, base_dir).tables.frames, PREVIEW_ROWS)


def frame_row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coordinates table with a dense row index in run, frame, atom order."""
    return af.frame_row_index(open_lab(spark, base_dir).valid_frames())


def load_analysis_store(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store the tables that analyses need under ``root``; list all that was set aside.

    The other jobs take ``root`` in place of ``base_dir`` and then read the
    stored tables.  Name the same ``root`` to go on after a stop.
    """
    return load_store(spark, base_dir, root or shared_folder(spark, "analysis-store")).set_aside()


# ---------------------------------------------------------------- atom frames
def build_atom_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled row per atom per valid frame."""
    return open_lab(spark, base_dir).atom_frames()


def atom_frames_keep_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atom frames plus topology atoms that no frame stores."""
    lab = open_lab(spark, base_dir)
    t = lab.tables
    return af.atom_frames_keep_unmatched(t.frames, t.runs, lab.validation, lab.topology)


def mask_by_atom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atom frames of atoms named CA or CB."""
    lab = open_lab(spark, base_dir)
    return lab.atom_frames(topology=masks.mask_by_atom(lab.topology, MASK_ATOM_NAMES))


def mask_by_residue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atom frames of residues named ALA or GLY."""
    lab = open_lab(spark, base_dir)
    return lab.atom_frames(topology=masks.mask_by_residue(lab.topology, MASK_RESIDUE_NAMES))


def mask_by_residue_atom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atom frames matching ``ALA GLY@CA CB``: the main selection.

    The mask narrows the topology first, so only the selected atoms' triples
    are cut from each frame.
    """
    lab = open_lab(spark, base_dir)
    return lab.atom_frames(topology=masks.mask_by_residue_atom(lab.topology, MAIN_MASK))


def frame_stride_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atom frames of every tenth frame id."""
    return af.frame_stride_sample(open_lab(spark, base_dir).atom_frames(), STRIDE)


def pdb_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atom frames with the constant ATOM record fields appended."""
    return af.pdb_records(open_lab(spark, base_dir).atom_frames())


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the built tables."""
    lab = open_lab(spark, base_dir)
    return af.table_counts(
        lab.valid_frames(),
        atoms=topo.topology_atoms(lab.sections),
        residues=topo.topology_residues(lab.sections),
        atom_residues=topo.atom_residue_map(lab.validation, lab.sections),
        topology=lab.topology,
    )


# ------------------------------------------------------------------ requests
def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request checked and normalised, with a reason for rejections."""
    return open_lab(spark, base_dir).checked_requests.select("request_id", "mode_norm", "accepted", "reason")


def distance_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between the two points of each accepted Distance request per frame."""
    lab = open_lab(spark, base_dir)
    return rq.distance_requests(lab.valid_frames(["time_ps"]), lab.topology, lab.checked_requests)


def angle_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Angle at the middle point of each accepted Angle request per frame."""
    lab = open_lab(spark, base_dir)
    return rq.angle_requests(lab.valid_frames(), lab.topology, lab.checked_requests)


def dihedral_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed torsion of each accepted Dihedral request per frame."""
    lab = open_lab(spark, base_dir)
    return rq.dihedral_requests(lab.valid_frames(), lab.topology, lab.checked_requests)


def minimum_image_distance_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance requests under the minimum-image rule on boxed frames."""
    lab = open_lab(spark, base_dir)
    return rq.minimum_image_distance_requests(lab.valid_frames(["cell_lengths"]), lab.topology, lab.checked_requests)


def approx_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 95th percentile of each Distance request's distances."""
    return rq.approx_distance_quantiles(distance_requests(spark, base_dir))


def mask_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching atom-frame rows of each accepted Mask request."""
    lab = open_lab(spark, base_dir)
    return dispatch.mode_results(lab, "Mask", lab.checked_requests)


def mask_atom_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Atoms selected and frames covered by each accepted Mask request."""
    lab = open_lab(spark, base_dir)
    return rq.mask_atom_counts(lab.frame_validation, lab.checked_requests, lab.topology)


def average_structure_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean atom positions over each accepted AverageStructure request's frames."""
    lab = open_lab(spark, base_dir)
    return rq.average_structures_from_frames(lab.valid_frames(), lab.checked_requests, lab.topology, lab.frame_keys)


# ------------------------------------------------------------------ geometry
def average_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean position of every atom over each run's valid frames."""
    return geo.average_structure(open_lab(spark, base_dir).atom_frames())


def residue_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre of every residue in every valid frame."""
    return geo.residue_centroids(open_lab(spark, base_dir).atom_frames())


def residue_average_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean residue centre over each run's valid frames."""
    return geo.residue_average_structure(residue_centroids(spark, base_dir))


def rmsf_per_atom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fluctuation of each atom about its mean position."""
    return geo.rmsf_per_atom(open_lab(spark, base_dir).atom_frames())


def per_residue_rmsf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean atom fluctuation per residue."""
    lab = open_lab(spark, base_dir)
    labels = lab.run_topology.select("run_id", "residue_id", "residue_name").distinct()
    return geo.per_residue_rmsf(geo.rmsf_per_atom(lab.atom_frames()), labels)


def rmsd_to_first_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMS deviation from each run's first valid frame, without fitting."""
    return aln.rmsd_to_first_frame(open_lab(spark, base_dir).valid_frames(), fitted=False)


def radius_of_gyration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of every frame's atoms about their centre."""
    return geo.radius_of_gyration(open_lab(spark, base_dir).atom_frames())


def center_of_mass_per_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mass-weighted centre of every valid frame."""
    lab = open_lab(spark, base_dir)
    masses = topo.atom_masses(lab.sections, lab.validation)
    run_masses = lab.tables.runs.select("run_id", "system_id").join(masses, "system_id").drop("system_id")
    return geo.center_of_mass(lab.atom_frames(), run_masses)


def displacement_per_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance each atom moved since the previous valid frame."""
    return dis.displacement_per_frame(open_lab(spark, base_dir).valid_frames())


def mean_squared_displacement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared displacement per run and frame lag 1 to 10."""
    return dis.mean_squared_displacement(open_lab(spark, base_dir).valid_frames())


def wrap_into_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every atom moved into its frame's primary periodic box."""
    return geo.wrap_into_box(open_lab(spark, base_dir).atom_frames(["cell_lengths"]))


def box_volume_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box volume and number density of every valid boxed frame."""
    return geo.box_volume_series(open_lab(spark, base_dir).frame_validation)


def chain_end_to_end_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between the first and last CA atom per valid frame."""
    lab = open_lab(spark, base_dir)
    return geo.chain_end_to_end_distance(lab.atom_frames(topology=lab.ca_topology), geo.ca_chain_ends(lab.run_topology))


def backbone_torsions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Torsions phi and psi of every backbone residue in every valid frame."""
    lab = open_lab(spark, base_dir)
    return bb.backbone_torsions(lab.valid_frames(), bb.backbone_residues(lab.topology, lab.molecules))


def secondary_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Helix, strand or coil for every backbone residue in every valid frame."""
    lab = open_lab(spark, base_dir)
    return bb.secondary_structure(lab.valid_frames(), bb.backbone_residues(lab.topology, lab.molecules, "O"))


def solvent_accessible_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """The solute's surface that water can reach, in every valid frame."""
    lab = open_lab(spark, base_dir)
    return sol.accessible_area(lab.valid_frames(), lab.topology)


def dry_trajectory(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every run without water and ions, fitted to its first frame and stored under ``root``.

    ``root`` gets a table ``topology`` with the solute's atoms and a table
    ``frames`` with a row of coordinates per frame; it may not hold them yet.
    """
    lab, root = open_lab(spark, base_dir), root or shared_folder(spark, "dry-trajectory")
    sol.dry_topology(lab.topology).write.parquet(f"{root}/topology")
    topology = spark.read.parquet(f"{root}/topology")
    sol.dry_frames(lab.valid_frames(), topology).write.parquet(f"{root}/frames")
    return sol.dry_atoms(spark.read.parquet(f"{root}/frames"), topology)


# ------------------------------------------------------------------- catalog
def clean_run_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs with normalised ensemble, status and usable atom count."""
    lab = open_lab(spark, base_dir)
    return cat.clean_run_catalog(lab.tables.runs, lab.tables.systems, lab.validation)


def frame_time_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive frames further apart in time than the run's interval."""
    lab = open_lab(spark, base_dir)
    return cat.frame_time_gaps(fr.number_frames(lab.tables.frames), lab.tables.runs)


def late_file_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that arrived after a later-numbered file of their run."""
    return cat.late_file_arrivals(fr.trajectory_file_catalog(open_lab(spark, base_dir).tables.frames))


def stalled_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running runs whose frames stopped arriving over a week ago."""
    t = open_lab(spark, base_dir).tables
    return cat.stalled_runs(t.runs, t.frames)


def run_frame_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: deliveries, distinct and valid frames, files and time span."""
    lab = open_lab(spark, base_dir)
    return cat.run_frame_summary(lab.tables.runs, lab.tables.frames, lab.frame_validation)


def owner_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner: runs, valid frames, requests and rejections."""
    lab = open_lab(spark, base_dir)
    return cat.owner_usage(lab.tables.runs, lab.frame_validation, lab.checked_requests)


# ------------------------------------------------------------------ contacts
def contact_map_ca(spark: SparkSession, base_dir: str) -> DataFrame:
    """CA pairs within 8 angstroms in every valid frame."""
    lab = open_lab(spark, base_dir)
    return con.contact_map_ca(lab.atom_frames(topology=lab.ca_topology))


def native_contact_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of first-frame CA contacts still formed per frame."""
    lab = open_lab(spark, base_dir)
    return con.native_contact_fraction(lab.atom_frames(topology=lab.ca_topology))


def residue_contact_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of frames in which each pair of non-water residues touch."""
    lab = open_lab(spark, base_dir)
    return con.residue_contact_frequency(lab.valid_frames(), lab.topology)


def ion_water_coordination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Water oxygens in the first shell of every ion per frame."""
    lab = open_lab(spark, base_dir)
    shell = lab.topology.filter(con.is_ion() | con.is_water_oxygen())
    return con.ion_water_coordination(lab.atom_frames(["cell_lengths"], topology=shell))


def radial_distribution_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radial distribution of water oxygen pairs per run."""
    lab = open_lab(spark, base_dir)
    return con.radial_distribution_water(lab.valid_frames(["cell_lengths"]), lab.topology)


# -------------------------------------------------------------- text & output
def pdb_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid frame as coordinate-file text lines."""
    return pdb.pdb_lines(open_lab(spark, base_dir).atom_frames(["n_atoms"]))


def export_pdb(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write every valid frame as one coordinate file per frame under ``out_path``."""
    sinks.write_text_per_frame(pdb_lines(spark, base_dir), out_path, ["run_id", "frame_id"])


def generate_pdb_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinate-file text of each accepted GeneratePDB request per frame."""
    lab = open_lab(spark, base_dir)
    return dispatch.mode_results(lab, "GeneratePDB", lab.checked_requests)


def average_structure_pdb(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each accepted AverageStructure request's mean positions as coordinate-file text.

    The averages and a text file are stored at each request's own output path
    under ``root``, as in :func:`write_results`; the lines come from the stored averages.
    """
    lab, root = open_lab(spark, base_dir), root or shared_folder(spark, "average-structures")
    averages = dispatch.stored_results(spark, lab, root, "AverageStructure")
    return pdb.structure_lines(averages)


def write_results(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store each accepted request's result table; report what was written.

    Each request's table lands at its own output path under ``root``, or under
    a fresh folder in the session's shared checkpoint directory.  Name a
    ``root`` to go on after a stop.
    """
    return dispatch.write_results(spark, open_lab(spark, base_dir), root or shared_folder(spark, "results"))


def dispatch_requests(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole request queue end to end and report each request's status.

    Outputs go to ``root`` as in :func:`write_results`.
    """
    return dispatch.dispatch_requests(spark, open_lab(spark, base_dir), root or shared_folder(spark, "dispatch"))


# ----------------------------------------------------------------- alignment
def aligned_rmsd_to_first_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSD from each run's first valid frame after best rigid superposition."""
    return aln.rmsd_to_first_frame(open_lab(spark, base_dir).valid_frames(), fitted=True)


def iterative_aligned_rmsf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-atom fluctuation after iterative superposition onto the average."""
    return aln.iterative_aligned_rmsf(open_lab(spark, base_dir).atom_frames())


# ----------------------------------------------------------------- streaming
FRAME_FILES = "trajectory_frames.parquet"


def _stream_args(spark: SparkSession, base_dir: str, root: str | None, name: str):
    """What every stream job needs; with a ``root`` of an earlier run, the stream goes on where that stopped."""
    lab = open_lab(spark, base_dir)
    rt = fr.run_topology(lab.tables.runs, lab.validation)
    return lab, rt, root or shared_folder(spark, name)


def incremental_frame_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The coordinates table maintained from the frame stream."""
    _, rt, root = _stream_args(spark, base_dir, root, "stream-ingest")
    return stream.incremental_frame_ingest(spark, base_dir, FRAME_FILES, rt, root)


def stream_arrival_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hourly counts of newly arrived distinct frames per run, from the stream."""
    _, rt, root = _stream_args(spark, base_dir, root, "stream-arrivals")
    return stream.stream_arrival_counts(spark, base_dir, FRAME_FILES, rt, root)


def stream_crash_detection(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Runs flagged by their first broken frame, from the stream."""
    _, rt, root = _stream_args(spark, base_dir, root, "stream-crashes")
    return stream.stream_crash_detection(spark, base_dir, FRAME_FILES, rt, root)


def stream_distance_monitor(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Distance request answers maintained from the frame stream."""
    lab, rt, root = _stream_args(spark, base_dir, root, "stream-distances")
    return stream.stream_distance_monitor(
        spark, base_dir, FRAME_FILES, rt, lab.topology, lab.checked_requests, root
    )


# ------------------------------------------------------------------- motions
def pca_ca_motions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance along the three largest collective CA motions per run."""
    lab = open_lab(spark, base_dir)
    return mot.pca_ca_motions(lab.atom_frames(topology=lab.ca_topology))


def kmeans_conformations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's frames grouped into conformational clusters by CA coordinates."""
    lab = open_lab(spark, base_dir)
    return mot.kmeans_conformations(lab.valid_frames(), lab.ca_topology)


def hydrogen_bond_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of frames in which each donor-acceptor pair is hydrogen bonded."""
    lab = open_lab(spark, base_dir)
    return con.hydrogen_bond_occupancy(lab.valid_frames(), lab.topology)
