"""Repair of conversations whose turns are damaged or out of order.

A repaired conversation is an optional system turn and then user and assistant
in turns.  The cheapest edits that give one are found by dynamic programming
over (row, role expected next).  A node's value is a single integer: its high
digits are the cost, its low digits the letters of the edits from there on, so
the ordinary minimum also settles which of equally cheap repairs is taken.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Costs(NamedTuple):
    """What edits cost, and what a cut-off text adds when it stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


# Letters in alphabetical order; a digit is a letter's place here, and 0 is padding.
LETTERS = " DIKR"
DIGIT_BITS = 3
ROLES = {"u": "user", "a": "assistant"}
# What may follow: (state, role initial) -> state.  "end" has no turn yet to answer.
FOLLOWS = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user",
           ("user", "a"): "end", ("end", "u"): "user"}
STATES = ("start", "system", "user", "end")
COMPLETE = ("start", "end")

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")
RESULT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
          "illegal bigint, cost bigint, audit string, turns array<struct<role string, text string>>")


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text), or ""."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].rstrip(WHITE_SPACE)
        faults.append("blank" if not said else "duplicate" if turn in seen
                      else "" if said[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, faults: str, costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and letters of the cheapest repair.

    ``initials`` holds each row's role initial and ``faults`` "x" for a row that
    must go, "t" for a cut-off text, "." for neither.  Of equally cheap repairs, the one
    with the alphabetically first letters is taken.
    """
    # At most one insertion before each row and after the last, and one more.
    width = DIGIT_BITS * (2 * len(initials) + 2)
    letters = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int) -> int:
        """The value with one more edit in front: its letters move down a digit."""
        return (((rest >> width) + cost << width) + (LETTERS.index(letter) << width - DIGIT_BITS)
                + ((rest & letters) >> DIGIT_BITS))

    def with_insertions(values: dict[str, int]) -> dict[str, int]:
        for _ in ROLES:
            for state, role in FOLLOWS:
                onward = values.get(FOLLOWS[state, role])
                if role in ROLES and onward is not None:
                    made = edit("I", costs.insert, onward)
                    values[state] = min(values.get(state, made), made)
        return values

    values = with_insertions({state: 0 for state in COMPLETE})
    for initial, fault in zip(reversed(initials), reversed(faults)):
        before = {}
        for state in STATES:
            choices = [edit("D", costs.delete, values[state])]
            if fault != "x":
                extra = costs.cut_off if fault == "t" else 0
                if (state, initial) in FOLLOWS:
                    choices.append(edit("K", extra, values[FOLLOWS[state, initial]]))
                choices += [edit("R", costs.rerole + extra, values[FOLLOWS[state, role]])
                            for role in ROLES if (state, role) in FOLLOWS]
            before[state] = min(choices)
        values = with_insertions(before)
    best = values["start"]
    digits = ((best & letters) >> at & 7 for at in range(width - DIGIT_BITS, -1, -DIGIT_BITS))
    return best >> width, "".join(LETTERS[d] for d in digits if d)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits; a new role is the one that is expected there."""
    left, state, repaired = iter(turns), "start", []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        initial = role[:1] if letter == "K" else next(r for r in ROLES if (state, r) in FOLLOWS)
        repaired.append((role if letter == "K" else ROLES[initial], text))
        state = FOLLOWS[state, initial]
    return repaired


def _repair(batches):
    for batch in batches:
        made = []
        for rows in batch["rows"]:
            turns = [(row["role"], row["text"]) for row in rows]
            faults = find_faults(turns)
            initials = [role[:1] or " " for role, _ in turns]
            marks = "".join({"": ".", "truncated": "t"}.get(fault, "x") for fault in faults)
            cost, audit = cheapest_edits("".join(initials), marks)
            made.append({**{fault: faults.count(fault) for fault in FAULTS},
                         "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
                         "cost": cost, "audit": audit,
                         "turns": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]})
        made = pd.DataFrame(made, columns=[*FAULTS, "illegal", "cost", "audit", "turns"], index=batch.index)
        yield pd.concat([batch[["conv_id", "gaps"]], made], axis=1)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, its cheapest repair and the turns after it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Rows are taken by
    turn, null first; rows with the same turn by role and text.  A null role or
    text counts as one space.  ``conversations`` names in ``conv_id`` further
    conversations to report, whose turns are all lost.

    A row's first fault counts: blank, duplicate (role and text were there
    before) or truncated (doesn't end with ".", "!" or "?").  Blank and duplicate rows are
    deleted.  Returns one row per conversation, a null ``conv_id`` being one as
    well: ``gaps`` (missing turn numbers), the number of rows with each fault, ``illegal``
    (neighbours whose roles can't follow each other), ``cost`` and ``audit`` of the repair (a letter
    for each edit: Keep, Rerole, Delete, Insert) and ``turns``.  A conversation meets
    in one row, as the repaired one does.  An empty table gives an empty result;
    other columns are ignored.
    """
    said = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
                    *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = turns.select("conv_id", "turn", said.alias("row"))
    if conversations is not None:
        lost = conversations.select("conv_id").distinct()
        rows = rows.unionByName(lost, allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("row")).alias("rows"), F.max("turn").alias("last"), F.min("turn").alias("first"))
    distinct = F.size(F.array_distinct(F.filter(F.col("rows.turn"), lambda t: t.isNotNull())))
    gaps = F.coalesce(F.col("last") - F.col("first") + 1 - distinct, F.lit(0)).cast("bigint")
    return grouped.select("conv_id", gaps.alias("gaps"), "rows").mapInPandas(_repair, RESULT)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What ``repair_conversations`` returns, with a digest in place of the repaired turns."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, conversations).withColumn(
        "repaired_sha256", F.sha2(F.array_join(said, "\n"), 256)).drop("turns")
