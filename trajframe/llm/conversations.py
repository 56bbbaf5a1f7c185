"""Cheapest repair of conversations whose turns are missing, repeated, empty or out of turn.

A sound conversation has an optional system turn, then user and assistant in
turn, and ends with the assistant.  A weighted grammar in Chomsky normal form
describes how a damaged one becomes sound: its nonterminals are (state before,
state after) pairs of the speaking order, a pair may be split at any state in
between, and a single turn is kept, given another role or deleted.  Turns may be
inserted anywhere, so every cell is closed under insertions.  As the grammar has
a nonterminal for every pair of states, each way to split a span of turns gives
the same cell, and spans are combined bottom-up, two equally long neighbours at
a time.  That also holds across tasks: a conversation of any length is parsed in
blocks whose cells are combined in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajframe.llm.storage import staged, whole_groups

ASCII_SPACE = " \t\n\x0b\x0c\r"
#: Turn numbers of a block, and blocks that are combined at a time, as powers of two.
BLOCK_BITS, COMBINED_BITS = 9, 8
#: Cells that a task remembers, and the turns of the longest span among them.
REMEMBERED, REMEMBERED_TURNS = 1 << 15, 16

#: States of the speaking order, and the state after a role's initial; it may end in the first and the last state.
START, OPENED, ASKED, ANSWERED = STATES = range(4)
SPEAKING = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: A cell has the cheapest (cost, edits) from each state to each state; None where there is none.
Cell = tuple[tuple[int, str] | None, ...]


def _cell(entries: dict[tuple[int, int], list[tuple[int, str]]]) -> Cell:
    return tuple(min(entries.get(pair, ()), default=None) for pair in product(STATES, STATES))


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    entries: dict[tuple[int, int], list[tuple[int, str]]] = {}
    for before, between in product(STATES, STATES):
        if first := left[4 * before + between]:
            for after in STATES:
                if second := right[4 * between + after]:
                    entries.setdefault((before, after), []).append((first[0] + second[0], first[1] + second[1]))
    return _cell(entries)


def _insertions() -> Cell:
    """What insertions alone can do: from each state to those after it, or nothing."""
    steps = {(before, after): [(INSERT, "I")] for (before, role), after in SPEAKING.items() if role in "ua"}
    for state in STATES:
        steps.setdefault((state, state), []).append((0, ""))
    cell = _cell(steps)
    for _ in STATES:
        cell = combine(cell, cell)
    return cell


INSERTIONS = _insertions()
_cells: dict[str, Cell] = {}


def turn_cell(kind: str) -> Cell:
    """The cell of one turn: its role's initial, in upper case if truncated, or ``-`` if it has to go."""
    entries = {(state, state): [(DELETE, "D")] for state in STATES}
    extra = TRUNCATED if kind.isupper() else 0
    for (before, role), after in SPEAKING.items():
        if kind != "-" and role == kind.lower():
            entries.setdefault((before, after), []).append((extra, "K"))
        if kind != "-" and role in "ua":
            entries.setdefault((before, after), []).append((RENAME + extra, "R"))
    return combine(combine(INSERTIONS, _cell(entries)), INSERTIONS)


def span_cell(kinds: str) -> Cell:
    """The cell of a span of turns, one letter for each."""
    cell = _cells.get(kinds)
    if cell is None:
        if len(kinds) > 1:
            half = 1 << (len(kinds) - 1).bit_length() - 1
            cell = combine(span_cell(kinds[:half]), span_cell(kinds[half:]))
        else:
            cell = turn_cell(kinds)
        if len(kinds) <= REMEMBERED_TURNS and len(_cells) < REMEMBERED:
            _cells[kinds] = cell
    return cell


def _ordered_turns(turns: DataFrame, id_column: str) -> DataFrame:
    """The turns with what their order and their faults depend on."""
    text = F.coalesce(turns["text"].cast("string"), F.lit(""))
    role = F.coalesce(turns["role"].cast("string"), F.lit(""))
    turn = turns["turn"].cast("long")
    # Blocks in the order of turn numbers, with an own one for turns without a number.
    block = F.when(turn.isNull(), 0).otherwise(F.shiftrightunsigned(turn.bitwiseXOR(F.lit(-(1 << 63))), BLOCK_BITS) + 1)
    bare = F.rtrim(text, F.lit(ASCII_SPACE))
    return turns.select(
        turns[id_column].alias("conversation"),
        block.alias("block"),
        turn.alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.xxhash64(role, text).alias("said"),
        (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )


SORTED = ["conversation", "block", "turn", "role", "said"]
SPANS = "conversation long, block long, n long, blank long, duplicate long, truncated long, first string, last string, illegal long, costs array<int>, edits array<string>"


def _span(n: int, faults: list[int], ends: tuple[str, str], illegal: int, cell: Cell) -> tuple:
    return (n, *faults, *ends, illegal, [e and e[0] for e in cell], [e and e[1] for e in cell])


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One span for each block of turns."""
    for table in whole_groups(batches, ["conversation", "block"]):
        rows = table.to_pydict()
        said = list(zip(rows["turn"], rows["said"], strict=True))
        starts = _starts(table, ["conversation", "block"])
        out = []
        for i, j in zip(starts, [*starts[1:], table.num_rows], strict=True):
            faults, kinds, initials = [0, 0, 0], [], rows["initial"][i:j]
            for k, initial in enumerate(initials, i):
                repeated = rows["later"][k] or k > i and said[k] == said[k - 1]
                fault = 0 if rows["blank"][k] else 1 if repeated else 2 if rows["truncated"][k] else None
                if fault is not None:
                    faults[fault] += 1
                known = initial if initial and initial in "sua" else "x"
                kinds.append("-" if fault in (0, 1) else known.upper() if fault == 2 else known)
            illegal = sum(map(_illegal, initials[:-1], initials[1:]))
            out.append((rows["conversation"][i], rows["block"][i], *_span(j - i, faults, (initials[0], initials[-1]), illegal, span_cell("".join(kinds)))))
        yield _batch(out)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One span for all neighbouring spans with the same ``block``."""
    for table in whole_groups(batches, ["conversation", "block"]):
        rows = table.to_pylist()
        starts = _starts(table, ["conversation", "block"])
        out = []
        for i, j in zip(starts, [*starts[1:], table.num_rows], strict=True):
            spans = rows[i:j]
            cells = [tuple(None if c is None else (c, e) for c, e in zip(s["costs"], s["edits"], strict=True)) for s in spans]
            while len(cells) > 1:
                cells = [combine(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
            faults = [sum(s[name] for s in spans) for name in ("blank", "duplicate", "truncated")]
            illegal = sum(s["illegal"] for s in spans) + sum(_illegal(a["last"], b["first"]) for a, b in zip(spans[:-1], spans[1:], strict=True))
            out.append((spans[0]["conversation"], spans[0]["block"], *_span(sum(s["n"] for s in spans), faults, (spans[0]["first"], spans[-1]["last"]), illegal, cells[0])))
        yield _batch(out)


def _starts(table: pa.Table, keys: list[str]) -> list[int]:
    columns = [table[k].to_numpy() for k in keys]
    return [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1).tolist()]


_SPAN_TYPES = [*[pa.int64()] * 6, pa.string(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string())]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in SPANS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SPAN_TYPES, strict=True)], names)


class Repair:
    """The cheapest repair of every conversation in ``turns``.

    ``turns`` has a conversation id, ``turn`` (null comes first), ``role`` and
    ``text``; null roles and texts count as empty.  Turns with equal numbers are
    taken in the order of their roles.  Turns without a conversation id are
    conversations of no one and left out.  Other columns are ignored.  An empty
    table gives empty tables.

    A turn's first fault counts: *blank* (nothing but ASCII white space),
    *duplicate* (role and text seen earlier), *truncated* (doesn't end with a
    full stop, exclamation or question mark).  Keeping a turn costs 0, another
    role 2, deleting it 3, which blank and duplicate ones have to be, and an
    inserted empty turn 2; a truncated turn that stays costs 1 more.
    """

    def __init__(self, turns: DataFrame, id_column: str = "conv_id") -> None:
        self.id_column = id_column
        self.turns = _ordered_turns(turns, id_column).where("conversation IS NOT NULL")
        keys = self.turns.select("conversation", "block", "turn", "role", "said", "blank", "truncated")
        first = keys.groupBy("conversation", "said").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("block", "turn")).alias("first"))
        first = first.where("times > 1").drop("times")
        later = F.col("first").isNotNull() & ~F.struct("block", "turn").eqNullSafe(F.col("first"))
        keys = keys.join(first, ["conversation", "said"], "left")
        keys = keys.select(*SORTED, F.substring("role", 1, 1).alias("initial"), "blank", later.alias("later"), "truncated")
        keys = keys.repartition("conversation", "block").sortWithinPartitions(*SORTED)
        self.blocks = staged(keys.mapInArrow(_parse, SPANS), "turn-spans")

    def summary(self) -> DataFrame:
        """One row per conversation: id, ``gaps`` in its turn numbers, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``.

        ``illegal`` counts neighbours out of turn.  ``audit`` has a letter for
        each edit in order: Keep, Rename, Delete or Insert.
        """
        spans = self.blocks
        while (spans.groupBy("conversation").count().agg(F.max("count")).first()[0] or 1) > 1:
            wider = spans.withColumns({"place": F.col("block"), "block": F.shiftright("block", COMBINED_BITS)})
            wider = wider.repartition("conversation", "block").sortWithinPartitions("conversation", "block", "place").drop("place")
            spans = staged(wider.mapInArrow(_merge, SPANS), "turn-spans")
        numbers = self.turns.where("turn IS NOT NULL").groupBy("conversation", "turn").agg(F.lit(1).alias("one"))
        gaps = numbers.groupBy("conversation").agg((F.max("turn") - F.min("turn") + 1 - F.count("one")).alias("gaps"))
        ends = [F.struct(F.col("costs")[4 * START + end].alias("cost"), F.col("edits")[4 * START + end].alias("audit")) for end in (START, ANSWERED)]
        least = F.array_min(F.filter(F.array(*ends), lambda end: end["cost"].isNotNull()))
        return spans.join(gaps, "conversation", "left").select(
            F.col("conversation").alias(self.id_column), F.coalesce("gaps", F.lit(0)).alias("gaps"),
            "blank", "duplicate", "truncated", "illegal", least["cost"].cast("long").alias("cost"), least["audit"].alias("audit"),
        )

    def repaired(self, summary: DataFrame) -> DataFrame:
        """The repaired turns: id, ``place`` from 0, ``role``, ``text`` and ``edit``; ``summary`` is that of this repair."""
        audits = summary.select(F.col(self.id_column).alias("conversation"), "audit")
        blocks = self.blocks.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("block", "n"))).alias("blocks"))
        parts = blocks.join(audits, "conversation").mapInArrow(_cut_edits, "conversation long, block long, place long, edits string, asked boolean")
        nothing = {"turn": "long", "role": "string", "said": "long", "text": "string"}
        parts = parts.select("conversation", "block", F.lit(0).alias("is_turn"), *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()], "place", "edits", "asked")
        turns = self.turns.select("conversation", "block", F.lit(1).alias("is_turn"), *nothing, F.lit(None).cast("long").alias("place"), F.lit(None).cast("string").alias("edits"), F.lit(None).cast("boolean").alias("asked"))
        rows = parts.unionByName(turns).repartition("conversation", "block").sortWithinPartitions("conversation", "block", "is_turn", "turn", "role", "said")
        out = rows.mapInArrow(_apply, "conversation long, place long, role string, text string, edit string")
        return out.withColumnRenamed("conversation", self.id_column)


def _cut_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block, the place of its first turn, and whether the assistant is due there."""
    for batch in batches:
        out: list[tuple] = []
        for conversation, blocks, audit in zip(*batch.to_pydict().values(), strict=True):
            letters = np.frombuffer(audit.encode(), np.uint8)
            turn_ends = np.flatnonzero(letters != ord("I")) + 1
            stays = np.concatenate([[0], np.cumsum(letters != ord("D"))])
            opened = stays[-1] % 2
            cuts = [0, *turn_ends[np.cumsum([b["n"] for b in blocks]) - 1].tolist()]
            cuts[-1] = len(letters)
            for block, i, j in zip(blocks, cuts[:-1], cuts[1:], strict=True):
                out.append((conversation, block["block"], int(stays[i]), audit[i:j], bool(stays[i] and (stays[i] - opened) % 2)))
        names = ["conversation", "block", "place", "edits", "asked"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits, which come before the turns of their block."""
    conversation, place, edits, asked = None, 0, "", False
    for batch in batches:
        out: list[tuple] = []
        for row in batch.to_pylist():
            if row["is_turn"]:
                edit, edits = edits[0], edits[1:]
                if edit != "D":
                    role = row["role"] if edit == "K" else "assistant" if asked else "user"
                    out.append((conversation, place, role, row["text"], edit))
                    place, asked = place + 1, role[:1] == "u"
            else:
                conversation, place, edits, asked = row["conversation"], row["place"], row["edits"], row["asked"]
            while edits[:1] == "I":
                out.append((conversation, place, "assistant" if asked else "user", "", "I"))
                place, asked, edits = place + 1, not asked, edits[1:]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        arrays = [pa.array([r[k] for r in out], t) for k, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(arrays, ["conversation", "place", "role", "text", "edit"])
