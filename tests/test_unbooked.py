"""The stream of unbooked lessons: both tables arrive in order over several runs."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from lessonscope.sources.dataset import TABLE_SCHEMAS, table_path
from lessonscope.streaming import unbooked
from lessonscope.streaming.reports_sql import STREAM_UNBOOKED_LESSONS_SQL
from tests.compare import assert_same


def _start(spark, folder):
    return unbooked.start_unbooked_lessons(
        spark, f"{folder}/lessons", f"{folder}/bookings", f"{folder}/checkpoint", f"{folder}/result",
        available_now=True)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_resumes_and_reports_each_lesson_once(spark, odd, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        parts = {}
        for name, created in (("lessons", "lesson_created_at"), ("bookings", "booking_created_at")):
            (tmp_path / name).mkdir()
            rows = pq.read_table(table_path(odd, name)).sort_by(created)
            size = -(-rows.num_rows // 4)
            parts[name] = [rows.slice(i * size, size) for i in range(4)]
        for run in range(2):
            for name, tables in parts.items():
                for i in (2 * run, 2 * run + 1):
                    pq.write_table(tables[i], tmp_path / name / f"part-{i}.parquet")
            _start(spark, tmp_path).awaitTermination()
        waiting = unbooked.unbooked_lessons_result(spark, f"{tmp_path}/result").count()
        unbooked.end_streams(spark, f"{tmp_path}/lessons", f"{tmp_path}/bookings")
        for _ in range(2):
            _start(spark, tmp_path).awaitTermination()
        found = unbooked.unbooked_lessons_result(spark, f"{tmp_path}/result")
        assert 0 < waiting < found.count()
        assert_same(found, odd, STREAM_UNBOOKED_LESSONS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_booking_may_come_before_its_lesson(spark, tmp_path):
    """Made-up rows: lesson 1 is booked, 2 is cancelled in time, 3 is booked on the last day."""
    start, day = dt.datetime(2020, 6, 10, 9), dt.timedelta(days=1)
    bookings = [(1, 1, start - 5 * day, None), (2, 2, start - 5 * day, start - 2 * day),
                (3, 3, start - day / 2, None), (4, 4, start - 3 * day, start - day)]
    lessons = [(n, None if n == 2 else 7, 8, start, start - 4 * day, None) for n in (1, 2, 3, 4, 4)]
    spark.createDataFrame(bookings, TABLE_SCHEMAS["bookings"]).write.parquet(f"{tmp_path}/bookings")
    spark.createDataFrame([], TABLE_SCHEMAS["lessons"]).write.parquet(f"{tmp_path}/lessons")
    _start(spark, tmp_path).awaitTermination()
    spark.createDataFrame(lessons, TABLE_SCHEMAS["lessons"]).write.mode("append").parquet(f"{tmp_path}/lessons")
    _start(spark, tmp_path).awaitTermination()
    unbooked.end_streams(spark, f"{tmp_path}/lessons", f"{tmp_path}/bookings")
    _start(spark, tmp_path).awaitTermination()
    found = unbooked.unbooked_lessons_result(spark, f"{tmp_path}/result").collect()
    assert sorted(map(tuple, found)) == [(2, None, 8, start), (3, 7, 8, start), (4, 7, 8, start)]


def test_larger_batches_are_shared_by_more_tasks(spark, tmp_path):
    for name in ("lessons", "bookings"):
        (tmp_path / name).mkdir()
    unbooked.end_streams(spark, f"{tmp_path}/lessons", f"{tmp_path}/bookings")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    unbooked.start_unbooked_lessons(
        spark, f"{tmp_path}/lessons", f"{tmp_path}/bookings", f"{tmp_path}/checkpoint", f"{tmp_path}/result",
        tasks=int(before) + 3, available_now=True).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    kept = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(kept) == int(before) + 3
