"""A dataset built by the test where one instructor and one meeting point each
hold a third of all lessons: answers stay exact with broadcasts off and
adaptive skew splitting forced on."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lessonscope.plans import (departments, departments_sql, geocoding, geocoding_sql,
                               milestones, milestones_sql)
from lessonscope.sources.dataset import table_path
from tests.compare import assert_same


@pytest.fixture(scope="module")
def skewed(tmp_path_factory, sf001):
    root = tmp_path_factory.mktemp("skewed")
    rng = np.random.default_rng(11)
    n = 30_000
    hot = rng.random(n) < 1 / 3
    instructor = np.where(hot, 1, rng.integers(2, 60, n))
    point = np.where(rng.random(n) < 1 / 3, 7, rng.integers(1, 120, n))
    start = dt.datetime(2020, 6, 1)
    starts = [start + dt.timedelta(minutes=int(m)) for m in rng.integers(0, 200_000, n)]
    created = [s - dt.timedelta(days=3) for s in starts]
    deleted = [None if r > 0.1 else s for r, s in zip(rng.random(n), starts)]
    ts = pa.timestamp("us")
    lessons = pa.table({
        "lesson_id": np.arange(n, dtype=np.int64), "instructor_id": instructor.astype(np.int64),
        "meeting_point_id": point.astype(np.int64), "lesson_start_at": pa.array(starts, ts),
        "lesson_created_at": pa.array(created, ts), "lesson_deleted_at": pa.array(deleted, ts)})
    # Several files, so the scan has several map tasks whose outputs a skewed
    # partition can be split along.
    folder = table_path(str(root), "lessons")
    os.makedirs(folder)
    for i in range(8):
        pq.write_table(lessons.slice(i * n // 8, n // 8), f"{folder}/part-{i}.parquet")
    booked = rng.integers(0, n, int(n * 0.9))
    pq.write_table(pa.table({
        "booking_id": np.arange(len(booked), dtype=np.int64), "lesson_id": booked.astype(np.int64),
        "booking_created_at": pa.array([start] * len(booked), ts),
        "booking_deleted_at": pa.array([None] * len(booked), ts)}),
        table_path(str(root), "bookings"))
    types = np.array(["SARL", "SAS", "ME", "EI", "EURL", "SASU", "EIRL"])
    pq.write_table(pa.table({"instructor_id": np.arange(1, 60, dtype=np.int64),
                             "partnership_type": types[np.arange(59) % 7]}),
                   table_path(str(root), "instructors"))
    ids = np.arange(1, 120, dtype=np.int64)
    lat, lon = 43 + (ids % 40) / 8, -1 + (ids % 50) / 7
    pq.write_table(pa.table({"meeting_point_id": ids, "mp_latitude": lat, "mp_longitude": lon}),
                   table_path(str(root), "meeting_points"))
    pq.write_table(pa.table({"meeting_point_id": ids, "mp_latitude": lat, "mp_longitude": lon,
                             "departement": [f"{i % 95 + 1:02d}" for i in ids]}),
                   table_path(str(root), "point_departments"))
    # Replies made up for the test, one per point.
    bodies = ['{"results":[{"components":{"postcode":"%02d000"}}]}' % (i % 95 + 1) for i in ids]
    pq.write_table(pa.table({"reply_id": ids, "mp_latitude": lat, "mp_longitude": lon,
                             "status": pa.array([200] * len(ids), pa.int32()), "body": bodies,
                             "fetched_at": pa.array([start] * len(ids), ts)}),
                   table_path(str(root), "geocoder_replies"))
    pq.write_table(pq.read_table(table_path(sf001, "department_boxes")),
                   table_path(str(root), "department_boxes"))
    pq.write_table(pq.read_table(table_path(sf001, "report_requests")),
                   table_path(str(root), "report_requests"))
    return str(root)


CASES = [
    (milestones.milestone_report, milestones_sql.MILESTONE_REPORT_SQL),
    (milestones.rank_lessons, milestones_sql.RANK_LESSONS_SQL),
    (milestones.nth_lesson, milestones_sql.NTH_LESSON_SQL),
    (departments.department_report_lookup, departments_sql.DEPARTMENT_REPORT_LOOKUP_SQL),
    (departments.department_report_by_type, departments_sql.DEPARTMENT_REPORT_BY_TYPE_SQL),
    (departments.lessons_per_department, departments_sql.LESSONS_PER_DEPARTMENT_SQL),
    (geocoding.reverse_geocode, geocoding_sql.REVERSE_GEOCODE_SQL),
]


# Thresholds scaled down so this small data counts as skewed.
SKEW_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                 "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                 "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                 "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                 "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@pytest.fixture()
def skew_session(spark, monkeypatch):
    import lessonscope.operators.joins as joins
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys_take_the_shuffle_path_exactly(skew_session, skewed, job, sql):
    """Exact answers when hot partitions are split and joined in pieces."""
    assert_same(job(skew_session, skewed), skewed, sql)


def test_the_hot_meeting_point_is_split(skew_session, skewed):
    df = geocoding.reverse_geocode(skew_session, skewed)
    df.collect()
    assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
