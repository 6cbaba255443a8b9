"""History jobs against their SQL, also with busy keys cut into slices of time."""

import datetime as dt
import random

import pytest

from lessonscope.operators import joins, timelines
from lessonscope.plans import history, history_sql
from lessonscope.sources.dataset import TABLE_SCHEMAS
from tests.compare import assert_same

CASES = [(history.department_known_at_creation, history_sql.DEPARTMENT_KNOWN_AT_CREATION_SQL),
         (history.peak_open_lessons, history_sql.PEAK_OPEN_LESSONS_SQL)]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_its_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_busy_keys_in_slices(spark, odd, monkeypatch, job, sql, broadcast_rows):
    monkeypatch.setattr(timelines, "SLICE_ROWS", 20)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_rows)
    assert_same(job(spark, odd), odd, sql)


def test_slices_are_even_and_in_order(spark):
    """Made-up events: one key has most, some of them at the same time."""
    chance = random.Random(1)
    rows = [("busy" if n % 10 else None, dt.datetime(2020, 1, 1) + dt.timedelta(hours=chance.randint(0, 900)))
            for n in range(2000)] + [("quiet", dt.datetime(2020, 1, 1))] * 30
    events = spark.createDataFrame(rows, "key string, at timestamp_ntz")
    sliced, busy = timelines.with_slices(events, ["key"], "at", rows=100)
    found = sliced.groupBy("key", "slice").agg({"at": "min", "*": "count"}).collect()
    assert busy and sum(r["count(1)"] for r in found) == len(rows)
    assert {r.slice for r in found if r.key == "quiet"} == {0}
    mine = sorted((r.slice, r["min(at)"], r["count(1)"]) for r in found if r.key == "busy")
    assert len(mine) >= 15 and max(n for *_, n in mine) <= 200
    assert [at for _, at, _ in mine] == sorted(at for _, at, _ in mine)


def test_when_a_lesson_is_open(spark):
    """Made-up lessons, each with the stretches of a day's hours in which it is open."""
    def at(hour):
        return None if hour is None else dt.datetime(2020, 5, 1) + dt.timedelta(hours=hour)
    cases = [  # start, created, deleted, bookings (from, until), open
        (20, 0, None, [], [(0, 20)]), (20, 0, 9, [], [(0, 9)]), (None, 0, 9, [], []), (20, None, None, [], []),
        (20, 0, 30, [(5, None)], [(0, 5)]), (20, 0, None, [(5, 8), (6, 7), (7, 10)], [(0, 5), (10, 20)]),
        (20, 4, None, [(1, 6), (None, 9), (8, 8), (21, 22)], [(6, 20)]), (3, 4, None, [], [])]
    lessons = [(n, n, n, at(start), at(created), at(deleted))
               for n, (start, created, deleted, _, _) in enumerate(cases)] * 2
    bookings = [(n, n, at(a), at(b)) for n, case in enumerate(cases) for a, b in case[3]]
    found = history.open_pieces(spark.createDataFrame(lessons, TABLE_SCHEMAS["lessons"]),
                                spark.createDataFrame(bookings, TABLE_SCHEMAS["bookings"])).collect()
    assert sorted(map(tuple, found)) == [(n, at(a), at(b)) for n, case in enumerate(cases) for a, b in case[4]]


def test_more_events_are_put_in_order_by_more_tasks(spark, monkeypatch):
    """Made-up events of many keys: no task gets much more than its share."""
    monkeypatch.setattr(timelines, "TASK_ROWS", 100)
    events = spark.range(4000).selectExpr(
        "id % 1000 / 8D AS place", "timestamp_ntz '2020-01-01' + make_interval(0, 0, 0, 0, id) AS at",
        "IF(id < 1000, id, NULL) AS value")
    known = timelines.last_known(events, ["place"], ["at"], "value")
    tasks = known.rdd.mapPartitions(lambda rows: [[(r.place, r.value) for r in rows]]).collect()
    assert len(tasks) == 40 and max(map(len, tasks)) <= 250
    assert all(place * 8 == value for rows in tasks for place, value in rows)


def test_more_lessons_are_cut_into_pieces_by_more_tasks(spark, monkeypatch):
    """Made-up lessons that are never booked."""
    monkeypatch.setattr(timelines, "TASK_ROWS", 100)
    created, start = dt.datetime(2020, 5, 1), dt.datetime(2020, 5, 2)
    lessons = spark.createDataFrame([(n, n, n, start, created, None) for n in range(3000)], TABLE_SCHEMAS["lessons"])
    pieces = history.open_pieces(lessons, spark.createDataFrame([], TABLE_SCHEMAS["bookings"]))
    tasks = pieces.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(tasks) == 30 and sum(tasks) == 3000 and max(tasks) <= 200
