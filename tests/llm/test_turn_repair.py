"""Conversation repair against all possible repairs of short conversations."""

import itertools
import random
import re

from lessonscope.llm.turn_repair import Costs, cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, turns string, row string"


def all_repairs(initials, faults, costs=Costs()):
    """Cost and letters of every sequence of edits with at most two insertions at a place."""
    gaps = [("", 0, "")] + [("I" * n, costs.insert * n, "".join(p)) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    options = []
    for initial, fault in zip(initials, faults):
        stays = costs.cut_off * (fault == "t")
        options += [gaps, [("D", costs.delete, "")] + ([] if fault == "x" else [
            ("K", stays, initial), ("R", costs.rerole + stays, "u"), ("R", costs.rerole + stays, "a")])]
    for edits in itertools.product(*options, gaps):
        letters, costs, roles = zip(*edits)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(costs), "".join(letters)


def test_cheapest_of_all_repairs():
    for rows in range(3):
        for initials in itertools.product("suax", repeat=rows):
            for faults in itertools.product(".tx", repeat=rows):
                assert cheapest_edits("".join(initials), "".join(faults)) == min(all_repairs(initials, faults))
    chance = random.Random(3)
    for _ in range(12):
        initials, faults = "".join(chance.choices("suua", k=3)), "".join(chance.choices("..tx", k=3))
        assert cheapest_edits(initials, faults) == min(all_repairs(initials, faults))


def test_insertions_where_they_are_cheap():
    costs = Costs(rerole=4, delete=9, insert=1)
    assert cheapest_edits("uu", "..", costs) == (2, "KIKI")
    for initials in itertools.product("suax", repeat=2):
        for faults in itertools.product(".tx", repeat=2):
            assert cheapest_edits("".join(initials), "".join(faults), costs) == min(
                all_repairs(initials, faults, costs))


def test_long_conversations():
    initials = "sua" + "ua" * 5000
    assert cheapest_edits(initials, "." * len(initials)) == (0, "K" * len(initials))


def test_made_up_conversations(spark):
    """All turns are made up for the test."""
    rows = [(1, 3, "assistant", "Yes."), (1, 1, "system", "Be brief."), (1, 2, "user", "Is it open?"),
            (2, 1, "user", "Hello"), (2, 1, "user", "Hello"), (2, 5, "assistant", "Hi. "), (2, 6, "user", " \t"),
            (3, None, None, None), (None, 2, "assistant", "Nobody asked."), (None, 1, "assistant", "Hello!")]
    turns = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1, "x"), (9, "y"), (9, "z")], "conv_id bigint, turn string")
    found = {r.conv_id: r for r in repair_conversations(turns, ids.select("conv_id")).collect()}
    assert len(found) == 5

    def numbers(conv):
        r = found[conv]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns]
    assert numbers(1) == (0, 0, 0, 0, 0, 0, "KKK", [
        ("system", "Be brief."), ("user", "Is it open?"), ("assistant", "Yes.")])
    # Keeping the cut-off greeting costs 5, deleting all turns 8.
    assert numbers(2) == (3, 1, 1, 1, 1, 8, "DDDD", [])
    assert numbers(3) == (0, 1, 0, 0, 0, 2, "D", [])
    assert numbers(9) == (0, 0, 0, 0, 0, 0, "", [])
    assert numbers(None) == (0, 0, 0, 0, 1, 1, "RK", [("user", "Hello!"), ("assistant", "Nobody asked.")])


def test_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
