"""Repairs of conversations against a search of all edit lists.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from feedlens.llm import turn_repair

SHAPE = re.compile(r"(s?(ua)+)?")


def all_repairs(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The cheapest repair, found by trying every edit list with up to three insertions."""
    found, best = turn_repair.faults(rows), None
    for edits in itertools.product("DKRr", repeat=len(rows)):
        cost, turns, possible = 0, [], True
        for edit, (role, text), fault in zip(edits, rows, found):
            possible &= edit == "D" or fault not in ("blank", "duplicate")
            cost += {"D": 3, "K": 0, "R": 2, "r": 2}[edit] + (edit != "D" and fault == "truncated")
            turns.append(None if edit == "D" else (role if edit == "K" else {"R": "user", "r": "assistant"}[edit], text))
        if not possible or (best and cost > best[0]):
            continue
        for inserted in range(4):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), inserted):
                for roles in itertools.product(["user", "assistant"], repeat=inserted):
                    audit, out = "", []
                    for i in range(len(rows) + 1):
                        new = [(r, "") for p, r in zip(places, roles) if p == i]
                        audit, out = audit + "I" * len(new), out + new
                        if i < len(rows):
                            audit, out = audit + edits[i].upper(), out + ([turns[i]] if turns[i] else [])
                    if SHAPE.fullmatch("".join(role[:1] or "-" for role, _ in out)):
                        text = "\n".join(f"{role}:{text}" for role, text in out)
                        best = min(best or (99, "", ""), (cost + 2 * inserted, audit, text))
    return best


def test_every_repair_is_the_cheapest_and_first_by_letter():
    rng = random.Random(4)
    turns = ["Yes.", "No!", "Why?", "cut off", " \t", "Fine. "]
    for _ in range(60):
        rows = [(rng.choice(["user", "user", "assistant", "assistant", "system", " "]), rng.choice(turns))
                for _ in range(rng.randint(0, 5))]
        got, (cost, audit, text) = turn_repair.describe(rows), all_repairs(rows)
        assert (got["cost"], got["audit"]) == (cost, audit), rows
        assert got["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("lost", [0.05, 0.3])
def test_long_conversations_are_repaired_at_once(lost):
    rng = random.Random(7)
    rows = [("ua"[i % 2], f"Turn {i}.") for i in range(20_000) if rng.random() > lost]
    got = turn_repair.describe([({"u": "user", "a": "assistant"}[role], text) for role, text in rows])
    assert got["illegal"] > 0 and got["cost"] >= got["illegal"]
    assert sum(got["audit"].count(edit) for edit in "DKR") == len(rows)


def test_conversations_with_odd_rows(spark):
    turns = [(1, 3, "assistant", "Hi."), (1, 0, "user", "Hello."), (1, 3, "assistant", "Hi."), (1, None, None, None),
             (2, None, "user", "Late"), (None, 5, "system", ""), (3, 1, "system", "Only rules.")]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, gaps int")
    got = {r.conv_id: tuple(r)[1:-1] for r in turn_repair.repaired(df).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (2, 1, 1, 0, 2, 6, "DKKD"), 2: (0, 0, 0, 1, 0, 3, "D"), None: (0, 1, 0, 0, 0, 3, "D"),
                   3: (0, 0, 0, 0, 0, 3, "D")}
    assert turn_repair.repaired(df.limit(0)).count() == 0
