"""Topology tables: atoms, residues, their mapping, validation and summaries.

All inputs are the long ``sections`` table produced by
:func:`trajframe.sources.topology_text.parse_topology_sections`
(``system_id, section, ordinal, value``).  Every table here is sized by the
topologies, not by the trajectories, so windows partitioned by system stay
small even when one system dominates the frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajframe.functions.columns import as_double, as_long

ATOM_NAME = "ATOM_NAME"
RESIDUE_LABEL = "RESIDUE_LABEL"
RESIDUE_POINTER = "RESIDUE_POINTER"
ATOMS_PER_MOLECULE = "ATOMS_PER_MOLECULE"
REQUIRED_SECTIONS = (ATOM_NAME, RESIDUE_LABEL, RESIDUE_POINTER)


def section(sections: DataFrame, name: str) -> DataFrame:
    return sections.filter(F.col("section") == F.lit(name))


def topology_atoms(sections: DataFrame) -> DataFrame:
    """Each ATOM_NAME value as an atom: ``system_id, atom_id, atom_name``."""
    return section(sections, ATOM_NAME).select(
        "system_id", F.col("ordinal").alias("atom_id"), F.col("value").alias("atom_name")
    )


def topology_residues(sections: DataFrame) -> DataFrame:
    """Each RESIDUE_LABEL value as a residue: ``system_id, residue_id, residue_name``."""
    return section(sections, RESIDUE_LABEL).select(
        "system_id", F.col("ordinal").alias("residue_id"), F.col("value").alias("residue_name")
    )


def _pointer_checks(sections: DataFrame) -> DataFrame:
    """Per system: pointer count, unparsable count, order violations, last pointer."""
    ptr = section(sections, RESIDUE_POINTER).select(
        "system_id", "ordinal", as_long(F.col("value")).alias("p")
    )
    prev = F.lag("p").over(Window.partitionBy("system_id").orderBy("ordinal"))
    ptr = ptr.withColumn("prev", prev)
    out_of_order = F.when(F.col("ordinal") == 1, F.col("p") != 1).otherwise(F.col("p") <= F.col("prev"))
    return ptr.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("n_pointers"),
        F.count(F.when(F.col("p").isNull(), 1)).alias("n_bad_pointers"),
        F.count(F.when(out_of_order, 1)).alias("n_out_of_order"),
        F.max_by("p", "ordinal").alias("last_pointer"),
    )


def topology_validation(systems: DataFrame, sections: DataFrame) -> DataFrame:
    """Decide for every system whether its topology is usable.

    Returns ``system_id, valid, reason, n_atoms, n_residues``.  The checks, in
    order: the three required sections exist (``missing_section``); every
    residue pointer is a base-10 integer (``bad_pointer``); pointers start at 1
    and strictly increase (``pointer_order``); there are as many labels as
    pointers and the last pointer does not exceed the atom count
    (``count_mismatch``).
    """
    counts = sections.filter(F.col("section").isin(*REQUIRED_SECTIONS)).groupBy("system_id").agg(
        *[
            F.count(F.when(F.col("section") == s, 1)).alias(f"n_{s.lower()}")
            for s in REQUIRED_SECTIONS
        ]
    )
    checks = _pointer_checks(sections)
    n_atoms = F.when(F.col("n_atom_name") > 0, F.col("n_atom_name"))
    n_labels = F.when(F.col("n_residue_label") > 0, F.col("n_residue_label"))
    n_ptr = F.when(F.col("n_residue_pointer") > 0, F.col("n_residue_pointer"))
    base = (
        systems.select("system_id")
        .join(counts, "system_id", "left")
        .join(checks, "system_id", "left")
        .select(
            "system_id",
            n_atoms.alias("n_atoms"),
            n_labels.alias("n_labels"),
            n_ptr.alias("n_residues"),
            "n_bad_pointers",
            "n_out_of_order",
            "last_pointer",
        )
    )
    reason = (
        F.when(
            F.col("n_atoms").isNull() | F.col("n_labels").isNull() | F.col("n_residues").isNull(),
            F.lit("missing_section"),
        )
        .when(F.col("n_bad_pointers") > 0, F.lit("bad_pointer"))
        .when(F.col("n_out_of_order") > 0, F.lit("pointer_order"))
        .when(
            (F.col("n_labels") != F.col("n_residues")) | (F.col("last_pointer") > F.col("n_atoms")),
            F.lit("count_mismatch"),
        )
    )
    return base.select(
        "system_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.col("n_atoms").cast("long").alias("n_atoms"),
        F.col("n_residues").cast("long").alias("n_residues"),
    )


def atom_residue_map(validation: DataFrame, sections: DataFrame) -> DataFrame:
    """Expand residue first-atom pointers into the residue of every atom.

    Residue ``r`` owns atoms ``p[r]`` to ``p[r+1] - 1``; the last residue owns
    atoms ``p[R]`` to the atom count, so no atom is left without a residue.
    Only valid systems are expanded.
    """
    valid = validation.filter("valid").select("system_id", "n_atoms")
    ptr = section(sections, RESIDUE_POINTER).join(valid, "system_id").select(
        "system_id", F.col("ordinal").alias("residue_id"), as_long(F.col("value")).alias("p"), "n_atoms"
    )
    nxt = F.lead("p").over(Window.partitionBy("system_id").orderBy("residue_id"))
    ranges = ptr.withColumn("last_atom", F.coalesce(nxt - 1, F.col("n_atoms")))
    return ranges.select(
        "system_id",
        F.explode(F.sequence(F.col("p"), F.col("last_atom"), F.lit(1).cast("long"))).alias("atom_id"),
        "residue_id",
    )


def build_topology(validation: DataFrame, sections: DataFrame) -> DataFrame:
    """The labelled topology of every valid system.

    ``system_id, atom_id, atom_name, residue_id, residue_name``; one row per
    atom, no nulls.  Invalid systems are left out; see
    :func:`topology_quarantine` for them.
    """
    mapping = atom_residue_map(validation, sections)
    return (
        topology_atoms(sections)
        .join(mapping, ["system_id", "atom_id"])
        .join(topology_residues(sections), ["system_id", "residue_id"])
        .select("system_id", "atom_id", "atom_name", "residue_id", "residue_name")
    )


def topology_quarantine(validation: DataFrame) -> DataFrame:
    """Systems whose topology failed validation, with the reason."""
    return validation.filter(~F.col("valid")).select("system_id", "reason")


def molecule_last_atoms(sections: DataFrame) -> DataFrame:
    """Each molecule's atom count and last atom id (running total).

    Systems whose ATOMS_PER_MOLECULE section is missing or holds a
    non-integer give no rows.
    """
    mol = section(sections, ATOMS_PER_MOLECULE).select(
        "system_id", F.col("ordinal").alias("molecule_id"), as_long(F.col("value")).alias("atoms_in_molecule")
    )
    bad = Window.partitionBy("system_id")
    running = Window.partitionBy("system_id").orderBy("molecule_id").rowsBetween(Window.unboundedPreceding, 0)
    mol = mol.withColumn("n_bad", F.count(F.when(F.col("atoms_in_molecule").isNull(), 1)).over(bad))
    return mol.filter(F.col("n_bad") == 0).select(
        "system_id",
        "molecule_id",
        "atoms_in_molecule",
        F.sum("atoms_in_molecule").over(running).alias("last_atom"),
    )


def atom_molecules(validation: DataFrame, sections: DataFrame) -> DataFrame:
    """Assign every atom of a valid system to its molecule.

    Only systems whose molecule counts add up to the atom count are expanded.
    """
    mol = molecule_last_atoms(sections)
    valid = validation.filter("valid").select("system_id", "n_atoms")
    totals = mol.groupBy("system_id").agg(F.max_by("last_atom", "molecule_id").alias("total"))
    ok = valid.join(totals, "system_id").filter(F.col("total") == F.col("n_atoms")).select("system_id")
    mol = mol.join(ok, "system_id").filter(F.col("atoms_in_molecule") > 0)
    first = F.col("last_atom") - F.col("atoms_in_molecule") + 1
    return mol.select(
        "system_id",
        F.explode(F.sequence(first, F.col("last_atom"), F.lit(1).cast("long"))).alias("atom_id"),
        "molecule_id",
    )


def _section_stats(sections: DataFrame, name: str, parse) -> DataFrame:
    s = section(sections, name).select("system_id", "ordinal", parse(F.col("value")).alias("v"))
    return s.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("n_bad"),
        F.sum("v").alias("total"),
        F.max(F.when(F.col("ordinal") == 1, F.col("v"))).alias("first"),
    )


def topology_summary(systems: DataFrame, sections: DataFrame, validation: DataFrame) -> DataFrame:
    """Per-system counts, declared atom count, net charge, total mass, validity.

    A count or sum is null when its section is missing or holds a value that
    does not parse.
    """
    names = section(sections, ATOM_NAME).groupBy("system_id").agg(F.count(F.lit(1)).alias("n_atoms"))
    pointers = _section_stats(sections, "POINTERS", as_long)
    residues = _section_stats(sections, RESIDUE_POINTER, as_long)
    molecules = _section_stats(sections, ATOMS_PER_MOLECULE, as_long)
    charge = _section_stats(sections, "CHARGE", as_double)
    mass = _section_stats(sections, "MASS", as_double)

    def ok(df: DataFrame, value: str, alias: str) -> DataFrame:
        return df.select("system_id", F.when(F.col("n_bad") == 0, F.col(value)).alias(alias))

    return (
        systems.select("system_id")
        .join(names, "system_id", "left")
        .join(pointers.select("system_id", F.col("first").alias("declared_atoms")), "system_id", "left")
        .join(ok(residues, "n", "n_residues"), "system_id", "left")
        .join(ok(molecules, "n", "n_molecules"), "system_id", "left")
        .join(ok(charge, "total", "total_charge"), "system_id", "left")
        .join(ok(mass, "total", "total_mass"), "system_id", "left")
        .join(validation.select("system_id", "valid"), "system_id", "left")
        .select(
            "system_id",
            F.col("n_atoms").cast("long"),
            F.col("declared_atoms").cast("long"),
            F.col("n_residues").cast("long"),
            F.col("n_molecules").cast("long"),
            F.col("total_charge").cast("double"),
            F.col("total_mass").cast("double"),
            F.coalesce(F.col("valid"), F.lit(False)).alias("valid"),
        )
    )


def topology_composition(topology: DataFrame) -> DataFrame:
    """Per system and residue name: how many residues and atoms it contributes."""
    return topology.groupBy("system_id", "residue_name").agg(
        F.countDistinct("residue_id").alias("n_residues"), F.count(F.lit(1)).alias("n_atoms")
    )


def atom_masses(sections: DataFrame, validation: DataFrame) -> DataFrame:
    """``system_id, atom_id, mass`` for systems with one parsable MASS per atom."""
    mass = section(sections, "MASS").select(
        "system_id", F.col("ordinal").alias("atom_id"), as_double(F.col("value")).alias("mass")
    )
    stats = mass.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("mass").isNull(), 1)).alias("n_bad")
    )
    ok = (
        stats.join(validation.filter("valid").select("system_id", "n_atoms"), "system_id")
        .filter((F.col("n_bad") == 0) & (F.col("n") == F.col("n_atoms")))
        .select("system_id")
    )
    return mass.join(ok, "system_id")


# DuckDB SQL checks over the parsed sections (``sections`` is the SQL of the
# parse, inlined as a CTE by the caller).
TOPOLOGY_ATOMS_SQL = """
SELECT system_id, ordinal AS atom_id, value AS atom_name FROM sections WHERE section = 'ATOM_NAME'
"""

TOPOLOGY_RESIDUES_SQL = """
SELECT system_id, ordinal AS residue_id, value AS residue_name FROM sections WHERE section = 'RESIDUE_LABEL'
"""

TOPOLOGY_VALIDATION_SQL = r"""
WITH c AS (
  SELECT system_id,
         count(*) FILTER (WHERE section = 'ATOM_NAME') AS n_atoms,
         count(*) FILTER (WHERE section = 'RESIDUE_LABEL') AS n_labels,
         count(*) FILTER (WHERE section = 'RESIDUE_POINTER') AS n_ptr
  FROM sections GROUP BY system_id
), p AS (
  SELECT system_id, ordinal,
         CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(value) AS BIGINT) END AS p
  FROM sections WHERE section = 'RESIDUE_POINTER'
), q AS (
  SELECT *, lag(p) OVER (PARTITION BY system_id ORDER BY ordinal) AS prev FROM p
), k AS (
  SELECT system_id,
         count(*) FILTER (WHERE p IS NULL) AS n_bad,
         count(*) FILTER (WHERE (ordinal = 1 AND p <> 1) OR (ordinal > 1 AND p <= prev)) AS n_order,
         arg_max(p, ordinal) AS last_p
  FROM q GROUP BY system_id
), j AS (
  SELECT s.system_id,
         CASE WHEN c.n_atoms > 0 THEN c.n_atoms END AS n_atoms,
         CASE WHEN c.n_labels > 0 THEN c.n_labels END AS n_labels,
         CASE WHEN c.n_ptr > 0 THEN c.n_ptr END AS n_residues,
         k.n_bad, k.n_order, k.last_p
  FROM md_systems s LEFT JOIN c USING (system_id) LEFT JOIN k USING (system_id)
), r AS (
  SELECT *, CASE
      WHEN n_atoms IS NULL OR n_labels IS NULL OR n_residues IS NULL THEN 'missing_section'
      WHEN n_bad > 0 THEN 'bad_pointer'
      WHEN n_order > 0 THEN 'pointer_order'
      WHEN n_labels <> n_residues OR last_p > n_atoms THEN 'count_mismatch'
    END AS reason
  FROM j
)
SELECT system_id, reason IS NULL AS valid, reason, CAST(n_atoms AS BIGINT) AS n_atoms,
       CAST(n_residues AS BIGINT) AS n_residues
FROM r
"""


def over_sections(sql: str) -> str:
    """Wrap a query over ``sections`` so it runs on ``topology_lines`` alone."""
    from trajframe.sources.topology_text import TOPOLOGY_SECTIONS_SQL

    return f"WITH sections AS ({TOPOLOGY_SECTIONS_SQL}) SELECT * FROM ({sql})"
