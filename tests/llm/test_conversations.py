"""Conversation repair against a search through all edits.  The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush

import pytest

from opsdecide.llm.conversations import Costs, Editor, repair_conversations, repair_reports

CHEAP_INSERTS = Costs(rerole=2, delete=3, insert=1, truncated=2)


def searched(turns: bytes, costs: Costs) -> str:
    """The first of the cheapest edits, from a search over whole edit and role strings."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return letters
        if not re.fullmatch("(s?(ua)*u?)?", roles) or (at, key := (roles[:1] == roles, roles[-1:])) in seen:
            continue
        seen.add((at, key))
        for role in "ua":
            heappush(queue, (cost + costs.insert, letters + "I", at, roles + role))
        if at < len(turns):
            fault, initial = divmod(turns[at], 4)
            heappush(queue, (cost + costs.delete, letters + "D", at + 1, roles))
            if fault < 2:
                stays = cost + fault * costs.truncated
                heappush(queue, (stays, letters + "K", at + 1, roles + "sua-"[initial]))
                for role in "ua":
                    heappush(queue, (stays + costs.rerole, letters + "R", at + 1, roles + role))
    raise AssertionError("no repair")


@pytest.mark.parametrize("costs", [Costs(), CHEAP_INSERTS, Costs(1, 1, 1, 0)])
def test_edits_are_the_first_of_the_cheapest(costs):
    draw, editor = random.Random(3), Editor(costs)
    for length in [0, 1, 2, 3] * 40 + [5, 8, 13] * 60:
        turns = bytes(draw.choice(range(16)) if draw.random() < 0.4 else draw.choice((1, 2)) for _ in range(length))
        assert editor.edits(turns) == searched(turns, costs), list(turns)


def test_a_very_long_conversation():
    assert Editor().edits(bytes([0] + [1, 2] * 50_000 + [1])) == "K" * 100_001 + "D"


SCHEMA = "conv_id long, turn long, role string, text string, fault string, conv long, first long, position int"
ODD = [(1, None, "user", None), (1, 0, "system", "Be kind."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"),
       (1, 5, "user", "Hi?"), (1, 6, "user", "And\t"), (2, 3, None, "Well."), (2, 4, "tool", "ok ."), (3, 0, "user", " \n"),
       (None, 0, "user", "Why?"), (None, 1, "assistant", "x" * 9_000_000 + "!"), (4, 0, "user", "é"), (4, 1, "assistant", "…")]


def test_odd_turns(spark):
    turns = spark.createDataFrame([(*row, "x", 0, 0, 0) for row in ODD], SCHEMA)
    rows = defaultdict(list)
    for r in repair_conversations(turns).collect():
        rows[r.conv_id].append(r)
    assert all([r.position for r in conv] == list(range(1, len(conv) + 1)) for conv in rows.values())
    assert [(r.turn, r.fault, r.edit, r.repaired_role) for r in rows[1]] == [
        (None, "blank", "D", None), (0, None, "R", "user"), (0, "duplicate", "D", None), (1, None, "R", "assistant"),
        (5, "duplicate", "D", None), (6, "truncated", "D", None)]
    assert [(r.role, r.edit, r.repaired_role) for r in rows[2]] == [("", "R", "user"), ("tool", "R", "assistant")]
    assert [r.edit for r in rows[None]] == ["K", "K"] and len(rows[None][1].text) == 9_000_001

    reports = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert tuple(reports[1])[1:8] == (3, 1, 2, 1, 4, 10, "DRDRDD")
    assert reports[1].repaired_sha256 == hashlib.sha256(b"user:Be kind.\nassistant:Hi?").hexdigest()
    assert tuple(reports[3])[1:] == (0, 1, 0, 0, 0, 2, "D", hashlib.sha256(b"").hexdigest())
    assert reports[4].audit == "DD" and reports[4].truncated == 2
    assert repair_reports(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0


def test_inserted_turns(spark):
    turns = spark.createDataFrame([("a", 0, "user", "One."), ("a", 1, "user", "Two.")], "c string, n int, r string, t string")
    names = {"conv_col": "c", "turn_col": "n", "role_col": "r", "text_col": "t"}
    rows = repair_conversations(turns, CHEAP_INSERTS, **names).collect()
    assert [(r.edit, r.turn, r.text, r.repaired_role) for r in rows] == [
        ("K", 0, rows[0].text, "user"), ("I", None, "", "assistant"), ("K", 1, rows[2].text, "user"), ("I", None, "", "assistant")]
    assert repair_reports(turns, CHEAP_INSERTS, **names).first().cost == 2
