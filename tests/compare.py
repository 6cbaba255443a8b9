"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from lessonscope.sources.dataset import TABLE_NAMES, table_path


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, root: str, sql: str):
    columns, expected = duckdb_rows(root, sql)
    actual = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    a, e = bag(actual), bag(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)}; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
