"""Reading AMBER-style topology text into long DataFrames.

A topology file is a ``%VERSION`` line followed by sections.  Each section is a
``%FLAG NAME`` line, optional ``%COMMENT`` lines, a ``%FORMAT(nTw)`` line and
data lines of fixed-width fields; value *k* of a section describes atom,
residue or molecule *k*.

The parse is three Spark windows that share one shuffle (by file key): a
running maximum assigns every line to the ``%FLAG`` line that opens its
section, a per-section minimum finds the section's first format line, and a
running sum of field counts gives each line's first ordinal.  Fields are then
cut with ``substring`` inside a generator, so the whole parse stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FORMAT_WIDTH = r"^%FORMAT\(\s*[0-9]*\s*[A-Za-z]\s*([0-9]+)"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return, then trailing spaces."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r" +\z", "")


def read_topology_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read topology text files as numbered lines.

    Returns ``path string, line_no long, line string`` with ``line_no`` from 0.
    Each file is read whole by one task (topologies are megabytes, not
    terabytes) and split into lines with ``posexplode`` so numbering follows the
    file, never the partitioning.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths), wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value")
    )
    return _numbered_lines(raw, "path")


def read_system_topologies(spark: SparkSession, root: str) -> DataFrame:
    """Read the topology files under ``root``, one in each ``system_id=<id>`` folder, as ``system_id, line_no, line``."""
    raw = spark.read.text(root, wholetext=True)
    if "system_id" not in raw.columns:
        raise ValueError(f"{root} has no system_id=<id> folders")
    return _numbered_lines(raw.select(F.col("system_id").cast("long").alias("system_id"), "value"), "system_id")


def _numbered_lines(raw: DataFrame, key: str) -> DataFrame:
    """The lines of whole texts in ``value``, numbered from 0."""
    lines = raw.select(
        key,
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("line_no", "line"),
    )
    return lines.select(key, F.col("line_no").cast("long"), "line")


def topology_line_range(lines: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Numbered lines cut to the inclusive range ``first <= line_no <= last``.

    Lines are returned exactly as stored.  Either bound may be ``None``.  The
    predicate is a plain range filter, so Spark pushes it into the Parquet scan.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("line_no") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("line_no") <= F.lit(last))
    return lines.filter(cond)


def parse_topology_sections(lines: DataFrame, key: str = "system_id") -> DataFrame:
    """Split topology files into named sections of ordered fixed-width values.

    ``lines`` has ``<key>, line_no, line``.  The result has
    ``<key>, section string, ordinal long, value string`` with ordinals from 1
    counted across the section's data lines in order and values trimmed.
    Lines before the first ``%FLAG``, ``%COMMENT`` lines and sections without a
    ``%FORMAT`` line give no rows; section order in the file does not matter.
    """
    text = F.col("text")
    l = lines.select(F.col(key), F.col("line_no").cast("long").alias("line_no"), clean_line(F.col("line")).alias("text"))
    by_file = Window.partitionBy(key).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    l = l.withColumn(
        "sec_start", F.max(F.when(text.startswith("%FLAG"), F.col("line_no"))).over(by_file)
    ).filter(F.col("sec_start").isNotNull())

    by_section = Window.partitionBy(key, "sec_start")
    is_format = text.startswith("%FORMAT")
    width = F.regexp_extract(text, FORMAT_WIDTH, 1)
    l = l.withColumns(
        {
            "section": F.max(
                F.when(
                    (F.col("line_no") == F.col("sec_start")) & text.startswith("%FLAG "),
                    F.trim(F.substring(text, 7, 1 << 30)),
                )
            ).over(by_section),
            "fmt": F.min(
                F.when(is_format, F.struct(F.col("line_no").alias("at"), width.alias("w")))
            ).over(by_section),
        }
    )
    data = l.filter(
        F.col("section").isNotNull()
        & (F.col("line_no") > F.col("fmt.at"))
        & ~text.startswith("%COMMENT")
        & (F.col("fmt.w") != "")
    ).select(
        key,
        "section",
        "sec_start",
        "line_no",
        "text",
        F.col("fmt.w").cast("int").alias("w"),
    ).filter(F.col("w") > 0)
    data = data.withColumn("n_fields", F.ceil(F.length(text) / F.col("w")).cast("long"))
    before = (
        Window.partitionBy(key, "sec_start")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    data = data.withColumn("first_ordinal", F.coalesce(F.sum("n_fields").over(before), F.lit(0)) + 1)
    fields = data.filter(F.col("n_fields") > 0).select(
        key,
        "section",
        F.inline(
            F.transform(
                F.sequence(F.lit(0).cast("long"), F.col("n_fields") - 1),
                lambda i: F.struct(
                    (F.col("first_ordinal") + i).alias("ordinal"),
                    F.trim(F.substring(text, (i * F.col("w") + 1).cast("int"), F.col("w"))).alias("value"),
                ),
            )
        ),
    )
    return fields.select(F.col(key), "section", F.col("ordinal").cast("long"), "value")


# The same parse in DuckDB SQL over the ``topology_lines`` table, used as an
# independent check of :func:`parse_topology_sections`.
TOPOLOGY_SECTIONS_SQL = r"""
WITH l AS (
  SELECT system_id, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), ' +$', '') AS text
  FROM topology_lines
), s AS (
  SELECT *, max(CASE WHEN starts_with(text, '%FLAG') THEN line_no END)
              OVER (PARTITION BY system_id ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sec_start
  FROM l
), m AS (
  SELECT system_id, sec_start,
         max(CASE WHEN line_no = sec_start AND starts_with(text, '%FLAG ')
                  THEN trim(substr(text, 7)) END) AS section,
         min(CASE WHEN starts_with(text, '%FORMAT') THEN line_no END) AS fmt_line
  FROM s WHERE sec_start IS NOT NULL
  GROUP BY system_id, sec_start
), w AS (
  SELECT m.*, TRY_CAST(regexp_extract(f.text, '^%FORMAT\(\s*[0-9]*\s*[A-Za-z]\s*([0-9]+)', 1) AS INTEGER) AS w
  FROM m JOIN s AS f ON f.system_id = m.system_id AND f.line_no = m.fmt_line
), d AS (
  SELECT s.system_id, w.section, w.sec_start, s.line_no, s.text, w.w,
         CAST(ceil(length(s.text) / w.w) AS BIGINT) AS n
  FROM s JOIN w ON s.system_id = w.system_id AND s.sec_start = w.sec_start
  WHERE s.line_no > w.fmt_line AND NOT starts_with(s.text, '%COMMENT')
    AND w.section IS NOT NULL AND w.w > 0
), o AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY system_id, sec_start ORDER BY line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM d WHERE n > 0
), f AS (
  SELECT system_id, section, before, text, w, unnest(range(n)) AS i FROM o
)
SELECT system_id, section, CAST(before + i + 1 AS BIGINT) AS ordinal,
       trim(substr(text, CAST(i * w + 1 AS BIGINT), w)) AS value
FROM f
"""

# Lines 12 to 8767 of every topology, as stored.
TOPOLOGY_LINE_RANGE_SQL = """
SELECT system_id, line_no, line FROM topology_lines WHERE line_no BETWEEN 12 AND 8767
"""
