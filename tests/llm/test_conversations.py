"""Conversation repair against trying all edits; all conversations here are made up for the test."""

import itertools
import re

import numpy as np

from trajframe.llm.conversations import Repair

SPACE = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """The least (cost, edits, turns) over all edits, with up to two insertions around each turn."""
    found = []
    marks = faults(turns)
    for letters in itertools.product("DKR", repeat=len(turns)):
        if any(mark in ("blank", "duplicate") and letter != "D" for mark, letter in zip(marks, letters, strict=True)):
            continue
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            audit = "I" * inserts[0] + "".join(x + "I" * n for x, n in zip(letters, inserts[1:], strict=True))
            cost = 3 * audit.count("D") + 2 * audit.count("R") + 2 * audit.count("I")
            cost += sum(mark == "truncated" and letter != "D" for mark, letter in zip(marks, letters, strict=True))
            if found and cost > min(found)[0]:
                continue
            out, rows = [], iter(turns)
            for letter in audit:
                role, text = (None, "") if letter == "I" else next(rows)
                if letter != "D":
                    due = "assistant" if out and out[-1][0][:1] == "u" else "user"
                    out.append((role if letter == "K" else due, text))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                found.append((cost, audit, out))
    return min(found)


def made_up(seed, n):
    random = np.random.default_rng(seed)
    roles, texts = ["user", "assistant", "system", "tool"], ["Yes.", "No!", "Why", " ", "And?", "So it is."]
    return [[(roles[min(random.integers(0, 5), 3) if random.random() < 0.3 else k % 2], texts[random.integers(len(texts))]) for k in range(random.integers(1, 5))] for _ in range(n)]


def test_repairs_are_the_cheapest(spark):
    conversations = dict(enumerate(made_up(3, 60)))
    rows = [(c, turn, role, text) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    repair = Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5))
    summary = repair.summary()
    repaired = {}
    for r in sorted(repair.repaired(summary).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in summary.collect()}
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        cost, audit, text = cheapest(turns)
        assert (found[c].cost, found[c].audit, repaired.get(c, [])) == (cost, audit, text), turns
        assert [found[c].blank, found[c].duplicate, found[c].truncated] == [faults(turns).count(x) for x in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert found[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_conversations_are_repaired_in_blocks(spark):
    turns = [("user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3000)]
    del turns[1200]
    rows = [(1, 1000 * k, role, text) for k, (role, text) in enumerate(turns)]
    repair = Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    summary = repair.summary()
    [found] = summary.collect()
    # Without that question, its answer has none: the least edits put an empty one in its place.
    assert (found.cost, found.illegal, found.gaps) == (2, 1, 1000 * 2998 + 1 - 2999)
    assert found.audit == "K" * 1200 + "I" + "K" * 1799
    repaired = sorted(repair.repaired(summary).collect(), key=lambda r: r.place)
    assert [r.place for r in repaired] == list(range(3000))
    assert [r.text for r in repaired] == [t for _, t in turns[:1200]] + [""] + [t for _, t in turns[1200:]]
    assert [r.role for r in repaired] == ["user", "assistant"] * 1500


def test_odd_turns(spark):
    rows = [
        (1, None, None, None, 7), (1, None, "user", "Hi.", 7), (1, 5, "user", "Hi.", 7), (1, 5, "assistant", "Yes.", 7), (1, 5, "assistant", "Yes.", 7),
        (None, 1, "user", "Whose?", 7), (2, -3, "", "x" * 100_000, 7), (3, 9, "system", "Be kind.", 7),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block long")
    found = {r.conv_id: r for r in Repair(turns).summary().collect()}
    assert {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) for c, r in found.items()} == {
        1: (0, 1, 2, 0, 9, "DKKDD"), 2: (0, 0, 0, 1, 3, "D"), 3: (0, 0, 0, 0, 3, "D"),
    }
    empty = Repair(turns.limit(0))
    assert empty.summary().count() == 0 and empty.repaired(empty.summary()).count() == 0
