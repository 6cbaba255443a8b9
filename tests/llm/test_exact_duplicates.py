import hashlib
import re

import pytest

from lessonscope.llm.content_sort import drop_exact_duplicates, exact_duplicates

TEXTS = [None, "", " \t", "a b", "ab", "a  b", "a b", "A B", "long " * 5_000, "long" * 5_000,
         "é è", "éè", *["common text"] * 60, "common  text", "common   text "]


def expected(rows):
    groups = {}
    for i, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(body, []).append((-len(text or ""), i is None, i or 0, i))
    return {(i, min(g)[3], len(g), hashlib.sha256(b.encode()).hexdigest())
            for b, g in groups.items() for *_, i in g}


@pytest.mark.parametrize("common_at", [10, 1_000])
def test_equals_grouping_by_text(spark, common_at):
    rows = [(i * 31 % 997, t) for i, t in enumerate(TEXTS)] + [(None, "alone"), (None, "ab")]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows],
                                 "doc_id bigint, text string, body string, run int")
    found = exact_duplicates(docs, common_at=common_at).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected(rows)
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_repeated_rows_keep_one_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x ")], "doc_id bigint, text string")
    assert sorted(r.kept for r in exact_duplicates(docs).collect()) == [False, False, True]
    assert exact_duplicates(docs.where("false")).count() == 0


def test_one_sort_and_no_python(spark):
    docs = spark.range(1_000).selectExpr("id as doc_id", "cast(id % 7 as string) as text")
    plan = exact_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_one_row_stays_of_each_text_whatever_its_identifier(spark):
    rows = [(None, "x"), (None, "y"), (1, "z"), (1, "z"), (1, "other"), (None, "x ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.text for r in drop_exact_duplicates(docs).collect()) == ["other", "x ", "y", "z"]
