"""Conversations repaired at the least cost, so that user and assistant take turns.

A legal conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  A turn can be kept (free), given the role of
user or assistant (2) or deleted (3), and an empty turn of either can be
inserted anywhere (2).  Turns without text and repeats of an earlier turn have to
go; a turn that stays although its text breaks off costs 1 more.

The cheapest edits are found by depth-first branch and bound.  Open branches
lie on a stack.  A bound on the cost of the turns still to come, and the lowest
cost at which each (turn, last role) was reached, cut branches that cannot beat
the best repair found so far; what is left once the stack is empty is optimal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# What came last, what a user's or assistant's turn after it leads to, and where to stop.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LEGAL = {(START, "s"): SYSTEM} | {(last, "ua"[now == ASSISTANT]): now for last, now in NEXT.items()}
ENDS = {START, ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

CONVERSATIONS_AT_ONCE = 1000
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role string, text string>>")


class Turn(NamedTuple):
    initial: str
    must_go: bool
    cut_off: bool


def _choices(turn: Turn, last: int) -> Iterator[tuple[str, int, int]]:
    """The edits open to a turn after ``last``: their letter, cost and what comes last then."""
    yield "D", DELETE, last
    if not turn.must_go:
        if (last, turn.initial) in LEGAL:
            yield "K", CUT_OFF * turn.cut_off, LEGAL[last, turn.initial]
        yield "R", RENAME + CUT_OFF * turn.cut_off, NEXT[last]


def cost_bounds(turns: list[Turn]) -> list[list[int]]:
    """For each number of turns dealt with and each last role, the least that the rest can cost."""
    bounds = []
    for i in range(len(turns), -1, -1):
        if i == len(turns):
            least = [0 if last in ENDS else DELETE * 2 for last in NEXT]
        else:
            least = [min(cost + bounds[-1][then] for _, cost, then in _choices(turns[i], last)) for last in NEXT]
        for _ in range(2):  # more than two empty turns in a row are never worth it
            least = [min(least[last], INSERT + least[NEXT[last]]) for last in NEXT]
        bounds.append(least)
    return bounds[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost and its edits in order: K(eep), R(ename), D(elete), I(nsert).

    Of equally cheap repairs the one whose letters come first in the alphabet counts.
    """
    bounds = cost_bounds(turns)
    best_cost, best_edits = float("inf"), ""
    reached: dict[tuple[int, int], int] = {}
    edits: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        edits[depth:] = [letter]
        # Branches are taken cheapest first and then by letter, so one that can only equal the best loses the tie.
        if cost + bounds[at][last] >= best_cost or cost >= reached.get((at, last), float("inf")):
            continue
        reached[at, last] = cost
        if at == len(turns) and last in ENDS:
            best_cost, best_edits = cost, "".join(edits)
            continue
        branches = [(at, NEXT[last], cost + INSERT, depth + 1, "I")]
        if at < len(turns):
            branches += [(at + 1, then, cost + price, depth + 1, letter)
                         for letter, price, then in _choices(turns[at], last)]
        stack += sorted(branches, key=lambda b: (b[2] + bounds[b[0]][b[1]], b[4]), reverse=True)
    return best_cost, best_edits


def _repaired(edits: str, rows: list[tuple[str, str]]) -> list[dict[str, str]]:
    turns, last, left = [], START, iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        last = LEGAL[last, role[:1]] if edit == "K" else NEXT[last]
        turns.append({"role": role if edit == "K" else ROLES[last], "text": text})
    return turns


def repair(numbers: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    """The report on one conversation, given its turn numbers and (role, text) in order."""
    known = {n for n in numbers if n is not None}
    seen, turns, faults = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end not in ".!?" else None)
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    pairs = zip(turns, turns[1:])
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in pairs)
    cost, edits = cheapest_edits(turns)
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return gaps, *faults.values(), illegal, cost, edits, _repaired(edits, rows)


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair and the repaired ``turns``.

    ``gaps``: missing turn numbers; ``blank``, ``duplicate``, ``truncated``: turns
    by their first fault; ``illegal``: neighbours whose roles do not follow each
    other; ``cost`` and ``audit``: the repair and its edits in order.

    Turns count in the order of their number, those without one first, equal ones
    by role and text.  A null role or text counts as one space.  Turns without a
    conversation id form one conversation.  Other columns are not read.

    A conversation is one value of the result, so it has to fit into a task; only
    rows of one conversation are ever held together.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for key, own in groupby(read(batches), key=lambda row: row[0]):
            own = list(own)
            found.append((key, *repair([row[1] for row in own], [row[2:] for row in own])))
            if len(found) == CONVERSATIONS_AT_ONCE:
                yield _batch(found, schema)
                found = []
        if found:
            yield _batch(found, schema)

    rows = turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_column, "role"), (text_column, "text"))))
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    result = f"`{id_column}` {turns.schema[id_column].dataType.simpleString()}, {REPORT}"
    schema = _arrow_schema(turns.sparkSession, result)
    return ordered.mapInArrow(of_task, result)


def _arrow_schema(spark, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
