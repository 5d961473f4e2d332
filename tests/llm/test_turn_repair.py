"""Mended conversations against a search of all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from telemark.llm import turn_repair
from telemark.llm.turn_repair import BLANK, DUPLICATE, NO_FAULT, TRUNCATED, cheapest_edits, mended, repaired_conversations

RULE = re.compile("(s?(ua)+)?")


def every_edit(turns):
    """Cheapest edits by trying all of them, with up to two inserted turns in each place."""
    found = []
    for choice in itertools.product("DRK", repeat=len(turns)):
        if any(edit != "D" and fault in (BLANK, DUPLICATE) for edit, (_, fault) in zip(choice, turns)):
            continue
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            audit = "I" * inserts[0] + "".join(edit + "I" * count for edit, count in zip(choice, inserts[1:]))
            slots, at = [], 0
            for edit in audit:
                slots += {"I": ["ua"], "R": ["ua"], "D": []}.get(edit) or ([turns[at][0]] if edit == "K" else [])
                at += edit != "I"
            if any(RULE.fullmatch("".join(roles)) for roles in itertools.product(*slots)):
                cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[edit] for edit in audit) + sum(e != "D" and f == TRUNCATED for e, (_, f) in zip(choice, turns))
                found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(8)
    for _ in range(150):
        turns = [(rng.choice("suuaax"), rng.choice([NO_FAULT, NO_FAULT, BLANK, DUPLICATE, TRUNCATED])) for _ in range(rng.randrange(1, 5))]
        assert cheapest_edits(turns) == every_edit(turns), turns


def plain(rows):
    """One conversation without Spark; the edits come from one search over all of it."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns = set(), []
    for _, role, text in ((n, r or "", t or "") for n, r, t in rows):
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = BLANK if not said else DUPLICATE if (role, text) in seen else TRUNCATED if said[-1] not in ".!?" else NO_FAULT
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit = cheapest_edits(turns)
    numbers = [n for n, _, _ in rows if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    text = "\n".join(mended(audit, [r or "" for _, r, _ in rows], [t or "" for _, _, t in rows]))
    faults = [f for _, f in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("most", [512, 7])
def test_conversations_are_mended_as_if_each_were_searched_whole(spark, monkeypatch, most):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", most)
    rng = random.Random(most)
    said = ["Yes.", "yes", "What?", "", " \n", "Fine! ", "no end", "A.\nB", "é.", None]
    talks = {k: [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]), rng.choice(said)) for _ in range(rng.randrange(1, 9))]
             for k in range(60)}
    talks[None] = [(0, "user", "Who?"), (1, "assistant", "Nobody.")]
    talks[99] = [(k // 2, ("user", "assistant")[k % 2], f"Turn {k}{rng.choice(['.', ''])}") for k in range(150)] + [(3, "user", "again.")] * 40
    rows = [(k, *row, "x") for k, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    found = {row[0]: tuple(row)[1:] for row in repaired_conversations(turns).collect()}
    assert found == {k: plain(talk) for k, talk in talks.items()}


def test_conversations_without_turns_have_a_row(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repaired_conversations(turns).isEmpty()
    ids = spark.createDataFrame([(4,), (4,)], "conv_id long")
    assert [tuple(row) for row in repaired_conversations(turns, conversations=ids).collect()] == [(4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
