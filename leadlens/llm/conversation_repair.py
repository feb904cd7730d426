"""Repairing the turn structure of conversations with the cheapest edits.

A well-formed conversation is a system turn, if any, and then user and assistant
in turn, ending with the assistant.  Turns can be kept, given another role,
deleted or inserted, each at a price.  The turns are aligned to the role
sequence of every length that can still win: Wagner-Fischer tables, filled only
within the band that the best cost so far leaves open (Ukkonen).  Of equally
cheap repairs, the one whose audit (the edits' initials) sorts first is taken,
so each table is filled from the end and walked from the start.

Only roles and faults matter for that, so conversations with the same pattern
share one result.  Long conversations are aligned in stretches, whose results for
each pair of grammar states are joined from the last stretch to the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3  # for a turn that stays although its text is cut off
STRETCH = 16

_SPACE = " \t\n\v\f\r"
_NEVER = 1 << 40

# States of the role grammar (s?(ua)+)?: nothing yet, after the system turn,
# after a user turn, after an assistant turn.  The first and last are final.
_NEXT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant", ("assistant", "u"): "user"}
_STATES = ("start", "system", "user", "assistant")


def _targets(state: str, least: int, most: int) -> Iterator[tuple[str, str]]:
    """Role sequences of ``least`` to ``most`` turns that may follow a state, and the state after each."""
    for first in ("", "s") if state == "start" else ("",):
        roles, at = first, "system" if first else state
        while len(roles) <= most:
            if len(roles) >= least:
                yield roles, at
            role = "a" if at == "user" else "u"
            roles, at = roles + role, _NEXT[at, role]


def _align(turns: str, roles: str, limit: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest way from turns to exactly these roles, if it costs at most ``limit``.

    ``turns`` has one letter for each: the role's initial, in upper case if the
    text is cut off, and ``-`` if the turn has to go.
    """
    n, m = len(turns), len(roles)
    # a path through cell (i, j) deletes or inserts at least as often as it leaves the diagonals of both corners
    low, high = min(0, m - n) - limit // DELETE, max(0, m - n) + limit // INSERT
    below = [_NEVER] * (m + 2)
    table = [below]
    for i in range(n, -1, -1):
        row = [_NEVER] * (m + 2)
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i == n and j == m:
                row[j] = 0
                continue
            best = row[j + 1] + INSERT if j < m and roles[j] != "s" else _NEVER
            if i < n:
                best = min(best, below[j] + DELETE)
                if j < m:
                    best = min(best, below[j + 1] + _price(turns[i], roles[j]))
            row[j] = best
        table.append(row)
        below = row
    table.reverse()
    if table[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = table[i][j]
        if i < n and table[i + 1][j] + DELETE == left:
            audit.append("D")
            i += 1
        elif j < m and roles[j] != "s" and table[i][j + 1] + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == roles[j] else "R")
            i, j = i + 1, j + 1
    return table[0][0], "".join(audit)


def _price(turn: str, role: str) -> int:
    """What it costs that a turn stays and takes this role."""
    if turn == "-" or (role == "s" and turn.lower() != "s"):
        return _NEVER
    return (KEEP if turn.lower() == role else REROLE) + (TRUNCATED if turn.isupper() else 0)


@lru_cache(1 << 16)
def _stretch(turns: str, state: str) -> dict[str, tuple[int, str]]:
    """The best cost and audit of some turns after a state, for each state that they can lead to."""
    best: dict[str, tuple[int, str]] = {}
    n = len(turns)
    for roles, end in sorted(_targets(state, 0, 2 * n + 3), key=lambda t: abs(len(t[0]) - n)):
        limit = best[end][0] if end in best else DELETE * n + INSERT * (len(roles) + 1)
        apart = len(roles) - n
        if max(apart * INSERT, -apart * DELETE) <= limit and (found := _align(turns, roles, limit)):
            best[end] = min(best.get(end, found), found)
    return best


@lru_cache(1 << 16)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a pattern of turns (see :func:`_align`)."""
    rest = {"start": (0, ""), "assistant": (0, "")}
    cuts = range((max(len(turns), 1) - 1) // STRETCH * STRETCH, -1, -STRETCH)
    for at in cuts:
        joined = {}
        for state in _STATES if at else ("start",):
            ways = [
                (cost + rest[end][0], audit + rest[end][1])
                for end, (cost, audit) in _stretch(turns[at : at + STRETCH], state).items()
                if end in rest
            ]
            if ways:
                joined[state] = min(ways)
        rest = joined
    return rest["start"]


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate (of any turn before), truncated, or none."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def repair_turns(turns: list[tuple[str, str]]) -> tuple[dict[str, int], int, str, list[tuple[str, str]]]:
    """Counts of faults and of illegal neighbours, cost, audit and the repaired turns of one conversation."""
    faults = find_faults(turns)
    initials = [role[:1] for role, _ in turns]
    legal = {("s", "u"), ("u", "a"), ("a", "u")}
    counts = {name: faults.count(name) for name in ("blank", "duplicate", "truncated")}
    counts["illegal"] = sum(pair not in legal for pair in zip(initials, initials[1:]))
    known = [i if i in ("s", "u", "a") else "x" for i in initials]
    pattern = "".join("-" if f in ("blank", "duplicate") else i.upper() if f else i for i, f in zip(known, faults, strict=True))
    cost, audit = cheapest_repair(pattern)
    repaired: list[tuple[str, str]] = []
    left = iter(turns)
    for edit in audit:
        role = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        if edit == "I":
            repaired.append((role, ""))
            continue
        turn = next(left)
        if edit != "D":
            repaired.append(turn if edit == "K" else (role, turn[1]))
    return counts, cost, audit, repaired


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [repair_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
        counts = [pa.array([f[0][name] for f in found], pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal")]
        cost, audit = pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.string())
        turns = pa.array([[{"role": r, "text": t} for r, t in f[3]] for f in found], _TURNS)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["gaps"], *counts, cost, audit, turns],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"],
        )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: what was wrong with its turns, and the cheapest repair.

    ``rows`` hold ``conv_id``, ``turn``, ``role`` and ``text``; turns follow their
    number, null first, and then role and text.  A null role or text counts as
    one space, so such a text is blank.  A row whose ``absent`` is true only says
    that the conversation exists; one without turns needs no repair.

    Returns ``gaps`` (missing turn numbers), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbouring roles that
    may not follow one another), ``cost``, ``audit`` (K keep, R change the role,
    D delete, I insert) and the repaired ``turns``.  One task holds a conversation.
    """
    absent = F.col("absent") if "absent" in rows.columns else F.lit(False)
    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    number = F.when(~absent, F.col("turn"))
    gaps = F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long")
    turns = F.array_sort(F.collect_list(F.when(~absent, F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), *text))))
    whole = rows.groupBy("conv_id").agg(gaps.alias("gaps"), turns.alias("turns"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return whole.select("conv_id", "gaps", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).mapInArrow(
        _repaired,
        f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "turns array<struct<role string, text string>>",
    )
