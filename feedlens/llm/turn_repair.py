"""Repair of conversations whose turns are lost, empty, repeated, cut short or given to the wrong speaker.

A repaired conversation is empty, or a system turn or none and then user and
assistant in turn.  Every row is deleted, kept or given to the other speaker, and
turns may be inserted; the cheapest list of edits wins.

It is found by depth-first branch and bound.  Edits are tried in the order of
their letters, so the first of equally cheap lists is also the first by letter.
A branch ends where its cost and the least cost of the rows that are left exceed
the best list so far, or where an earlier branch came to the same row and speaker
at no higher cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
BLANKS, ENDS = " \t\n\v\f\r", ".!?"
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
#: The last speaker, and what may follow: user and assistant take turns, and a system turn can only come first.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = {"", "a"}
SPEAKERS = {"u": "user", "a": "assistant"}

Row = tuple[str, str]


def faults(rows: list[Row]) -> list[str]:
    """The first fault of each (role, text)."""
    seen: set[Row] = set()
    found = []
    for row in rows:
        text = row[1].rstrip(BLANKS)
        found.append(BLANK if not text else DUPLICATE if row in seen else SOUND if text[-1] in ENDS else TRUNCATED)
        seen.add(row)
    return found


def follows(last: str, role: str) -> bool:
    """Whether a turn of ``role`` may come after ``last``."""
    return role == NEXT[last] or (role == "s" and last == "")


def least_costs(roles: list[str], found: list[str]) -> list[int]:
    """For every row, what it and the rows after it cost at least.

    Rows that must go and rows cut short have their price.  Two neighbours that
    can't follow each other cost an edit, which serves no other such pair as
    long as the pairs share no row.
    """
    costs, pairs = [0] * (len(roles) + 1), [0] * (len(roles) + 1)
    after = len(roles)  # the next row that may stay
    for i in range(len(roles) - 1, -1, -1):
        if found[i] in (BLANK, DUPLICATE):
            costs[i], pairs[i] = costs[i + 1] + DELETE_COST, pairs[i + 1]
            continue
        costs[i] = costs[i + 1] + (TRUNCATED_COST if found[i] == TRUNCATED else 0)
        pairs[i] = pairs[i + 1]
        if after < len(roles) and not follows(roles[i] if roles[i] in NEXT else "", roles[after]):
            pairs[i] = max(pairs[i], 1 + pairs[after + 1])
        after = i
    step = min(INSERT_COST, REROLE_COST, DELETE_COST - TRUNCATED_COST)
    return [cost + step * pair for cost, pair in zip(costs, pairs)]


def plain_repair_cost(roles: list[str], found: list[str]) -> int:
    """Cost of a repair that looks one turn ahead: the first limit of the search.

    A turn of the wrong speaker is given to the one who is due if the next turn
    can then follow, and else a turn is inserted before it.
    """
    staying = [(role, fault) for role, fault in zip(roles, found) if fault not in (BLANK, DUPLICATE)]
    last, cost = "", DELETE_COST * (len(roles) - len(staying))
    for (role, fault), after in zip(staying, [role for role, _ in staying[1:]] + [""]):
        cost += TRUNCATED_COST if fault == TRUNCATED else 0
        if follows(last, role):
            last = role
        elif role in SPEAKERS and not follows(NEXT[last], after):
            last, cost = role, cost + INSERT_COST
        else:
            last, cost = NEXT[last], cost + REROLE_COST
    return cost if last in COMPLETE else cost + INSERT_COST * (2 if last == "s" else 1)


def cheapest_edits(roles: list[str], found: list[str]) -> tuple[int, str]:
    """Least cost of a repair, and the first by letter of the edit lists that have it."""
    n, rest = len(roles), least_costs(roles, found)
    limit, audit = plain_repair_cost(roles, found), None
    reached: dict[tuple[int, str], int] = {}
    edits: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        i, last, cost, depth, edit = stack.pop()
        # once a list is known, a later one must be cheaper
        if cost + rest[i] > limit - (audit is not None) or reached.get((i, last), cost + 1) <= cost:
            continue
        reached[i, last] = cost
        edits[max(0, depth - 1):] = [edit] if depth else []
        if i == n and last in COMPLETE:
            limit, audit = cost, "".join(edits)
            continue
        due, depth = NEXT[last], depth + 1
        if i < n:
            cut = TRUNCATED_COST if found[i] == TRUNCATED else 0
            if found[i] not in (BLANK, DUPLICATE):
                stack.append((i + 1, due, cost + REROLE_COST + cut, depth, REROLE))
                if follows(last, roles[i]):
                    stack.append((i + 1, roles[i], cost + cut, depth, KEEP))
        stack.append((i, due, cost + INSERT_COST, depth, INSERT))
        if i < n:
            stack.append((i + 1, last, cost + DELETE_COST, depth, DELETE))
    return limit, audit


def repair(rows: list[Row], audit: str) -> list[Row]:
    """``rows`` after the edits of ``audit``."""
    repaired, last, left = [], "", iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        last = role[:1] if edit == KEEP else NEXT[last]
        repaired.append((role if edit == KEEP else SPEAKERS[last], text))
    return repaired


def describe(rows: list[Row]) -> dict:
    """What is wrong with a conversation, its cheapest repair and the hash of the repaired text."""
    found, roles = faults(rows), [role[:1] for role, _ in rows]
    cost, audit = cheapest_edits(roles, found)
    text = hashlib.sha256()
    for i, (role, turn) in enumerate(repair(rows, audit)):
        text.update(f"{chr(10) * (i > 0)}{role}:{turn}".encode())
    return {"blank": found.count(BLANK), "duplicate": found.count(DUPLICATE), "truncated": found.count(TRUNCATED),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": text.hexdigest()}


RESULT = T.StructType([
    *[T.StructField(c, T.LongType()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
    T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])


def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The conversations of a task with their repairs."""
    for batch in batches:
        results = [describe([(row["role"], row["text"]) for row in rows.as_py()]) for rows in batch.column("rows")]
        columns = [pa.array([result[name] for result in results]) for name in RESULT.names]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns],
                                         ["conv_id", "gaps", *RESULT.names])


def repaired(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text) with its cheapest repair.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate and truncated (rows by their first fault), illegal
    (neighbours that can't follow each other), cost, audit (the edits' letters
    in order) and repaired_sha256 (of the repaired ``role:text`` lines).

    Rows stand in the order of turn, rows without a number first, and of equal
    numbers by role and text.  A null role or text counts as one blank; roles
    are told apart by their first letter; rows with a null conv_id form one
    conversation; other columns are left out.  A conversation is one training
    example and is held whole by one task.
    """
    row = F.struct("turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), "rows")
    return grouped.mapInArrow(describe_all, T.StructType([
        turns.schema["conv_id"], T.StructField("gaps", T.LongType()), *RESULT.fields]))
