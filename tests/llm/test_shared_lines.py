"""Shared lines against a plain version, with odd rows."""

import random

from lessonscope.llm.shared_lines import drop_shared_lines

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, digest string, row string, at string"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(rows, min_documents=2, min_chars=10):
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add((doc is None, doc or 0))
    shared = {k: min(d) for k, d in holders.items() if len(k) >= min_chars and len(d) >= min_documents}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(key(x), (doc is None, doc or 0)) == (doc is None, doc or 0)]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def run(spark, rows, **options):
    table = spark.createDataFrame([(d, t, "x", "y", "z") for d, t in rows], SCHEMA)
    return sorted(map(tuple, drop_shared_lines(table, **options).collect()), key=str)


def test_matches_a_plain_version(spark):
    chance = random.Random(5)
    lines = ["", " ", "short", "All rights reserved.", "  ALL RIGHTS RESERVED.\r", "ÀÉ été à la plage",
             "àé été à la plage", "exactly 10", "only nine", "\tcookies are used here\x0b",
             "cookies are used here", "x" * 5000]
    rows = [(i, "\n".join(chance.choices(lines + [f"line of its own {i}"], k=chance.randint(1, 9))))
            for i in range(60)]
    rows += [(3, "All rights reserved.\nanother row of document 3"), (5, rows[5][1]), (None, "all rights reserved."),
             (None, "an unknown document's line\nan unknown document's line"), (70, None), (71, ""), (72, "\n\n")]
    for options in ({}, {"min_documents": 8}, {"min_chars": 1}):
        assert run(spark, rows, **options) == sorted(plain(rows, **options), key=str)


def test_a_long_text_whose_lines_all_go(spark):
    text = "\n".join(f"a repeated line number {i}" for i in range(30_000))
    rows = run(spark, [(2, text), (1, text)])
    assert [r[:3] for r in rows] == [(1, 30_000, 0), (2, 30_000, 30_000)]
    assert rows[0][3] == text and rows[1][3] == ""


def test_no_rows(spark):
    assert run(spark, []) == []


def test_joins_that_shuffle_give_the_same(spark, monkeypatch):
    import lessonscope.operators.joins as joins
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    rows = [(i, f"the same line everywhere\nline {i} alone") for i in range(40)]
    assert run(spark, rows) == sorted(plain(rows), key=str)
