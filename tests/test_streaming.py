"""Streaming reports: batches arrive over two runs sharing a checkpoint, and
the final result equals the batch answer; a rerun with nothing new changes
nothing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lessonscope.sources.dataset import Dataset, table_path
from lessonscope.streaming import reports
from lessonscope.streaming.reports_sql import (STREAM_DEPARTMENT_COUNTS_SQL,
                                               STREAM_INSTRUCTOR_MILESTONES_SQL,
                                               STREAM_REPORT_REQUESTS_SQL)
from tests.compare import assert_same


def _split(root, name, folder, parts):
    """Copy a table into ``parts`` files, in stored order."""
    table = pq.read_table(table_path(root, name))
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return files


def _two_runs(tmp_path, source_files, start):
    landing = tmp_path / "landing"
    landing.mkdir()
    checkpoint, result = str(tmp_path / "checkpoint"), str(tmp_path / "result")
    half = len(source_files) // 2
    for f in source_files[:half]:
        os.rename(f, landing / os.path.basename(f))
    start(str(landing), checkpoint, result).awaitTermination()
    for f in source_files[half:]:
        os.rename(f, landing / os.path.basename(f))
    start(str(landing), checkpoint, result).awaitTermination()
    start(str(landing), checkpoint, result).awaitTermination()
    return result


def test_department_counts_resume(spark, odd, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(odd, "bookings", str(staged), 4)
    ds = Dataset(spark, odd)
    result = _two_runs(tmp_path, files, lambda src, ck, res: reports.start_department_counts(
        spark, src, ds.lessons, ds.point_departments, ck, res, available_now=True))
    assert_same(reports.department_counts_result(spark, result), odd,
                STREAM_DEPARTMENT_COUNTS_SQL)


def test_instructor_milestones_resume(spark, sf001, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(sf001, "bookings", str(staged), 4)
    ds = Dataset(spark, sf001)
    result = _two_runs(tmp_path, files, lambda src, ck, res: reports.start_instructor_milestones(
        spark, src, ds.lessons, ck, res, available_now=True))
    assert_same(reports.instructor_milestones_result(spark, result), sf001,
                STREAM_INSTRUCTOR_MILESTONES_SQL)


def test_report_requests_answered_once(spark, odd, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(odd, "report_requests", str(staged), 4)
    ds = Dataset(spark, odd)
    result = _two_runs(tmp_path, files, lambda src, ck, res: reports.start_report_requests(
        spark, src, ds, ck, res, available_now=True))
    assert_same(reports.report_answers_result(spark, result), odd, STREAM_REPORT_REQUESTS_SQL)


def test_replayed_batch_is_not_written_twice(spark, tmp_path):
    from lessonscope.streaming.sink import batch_writer, committed_batches, read_all
    path = str(tmp_path / "out")
    write = batch_writer(path)
    batch = spark.createDataFrame(pa.table({"x": [1, 2]}).to_pandas())
    write(batch, 7)
    write(batch, 7)
    assert list(committed_batches(spark, path)) == [7]
    assert read_all(spark, path, "x bigint").count() == 2


def test_milestones_ignore_the_session_time_zone(spark, tmp_path):
    """A lesson starting in a daylight-saving gap keeps its wall-clock start."""
    import datetime as dt

    from lessonscope.sources.dataset import TABLE_SCHEMAS
    start = dt.datetime(2020, 3, 29, 2, 30)  # does not exist in Paris
    lessons = spark.createDataFrame(
        [(i, 1, 1, start, dt.datetime(2020, 1, 1), None) for i in range(3)],
        TABLE_SCHEMAS["lessons"])
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(pa.table({"booking_id": [1, 2, 3], "lesson_id": [0, 1, 2],
                             "booking_created_at": [dt.datetime(2020, 1, 1)] * 3,
                             "booking_deleted_at": pa.array([None] * 3, pa.timestamp("us"))}),
                   str(landing / "part-0.parquet"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        reports.start_instructor_milestones(spark, str(landing), lessons,
                                            str(tmp_path / "ck"), str(tmp_path / "out"), n=3,
                                            available_now=True).awaitTermination()
        rows = reports.instructor_milestones_result(spark, str(tmp_path / "out"), n=3).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.instructor_id, r.lesson_start_at) for r in rows] == [(1, start)]


def test_a_batch_replayed_after_a_crash_is_written_once(spark, tmp_path):
    """The sink commits batch 1, then the query dies before Spark records it;
    the restarted query replays batch 1 and the output holds it once."""
    from lessonscope.streaming.sink import batch_writer, read_all
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        pq.write_table(pa.table({"x": [i * 10 + j for j in range(5)]}),
                       str(landing / f"part-{i}.parquet"))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    write = batch_writer(out)
    crashed = []

    def crash_once_after_writing(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("executor lost")  # made up for the test

    def run(writer):
        return (spark.readStream.schema("x bigint").option("maxFilesPerTrigger", 1)
                .parquet(str(landing)).writeStream.foreachBatch(writer)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    with pytest.raises(Exception):
        run(crash_once_after_writing).awaitTermination()
    run(crash_once_after_writing).awaitTermination()
    rows = read_all(spark, out, "x bigint")
    assert sorted(r.x for r in rows.collect()) == sorted(i * 10 + j for i in range(3)
                                                         for j in range(5))


def test_a_stateful_query_restarts_at_once_after_a_crash(spark, tmp_path):
    """State of a replayed batch is committed although its output exists already."""
    from lessonscope.streaming.sink import batch_writer, read_latest
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        pq.write_table(pa.table({"x": [1, 2, 2]}), str(landing / f"part-{i}.parquet"))
    out, crashed = str(tmp_path / "out"), []
    write = batch_writer(out)

    def crash_once_after_writing(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("executor lost")  # made up for the test

    def run():
        counts = (spark.readStream.schema("x bigint").option("maxFilesPerTrigger", 1)
                  .parquet(str(landing)).groupBy("x").count())
        return (counts.writeStream.outputMode("update").foreachBatch(crash_once_after_writing)
                .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())

    with pytest.raises(Exception):
        run().awaitTermination()
    run().awaitTermination()
    latest = read_latest(spark, out, "x bigint, count bigint", ["x"]).collect()
    assert sorted(map(tuple, latest)) == [(1, 3), (2, 6)]


def test_milestones_are_kept_in_one_bounded_table(spark, tmp_path):
    """Made-up bookings in five batches: the table holds n starts for each instructor, and old tables go."""
    import datetime as dt

    from lessonscope.sources.dataset import TABLE_SCHEMAS
    from lessonscope.streaming.sink import committed_batches
    created = dt.datetime(2020, 1, 1)
    lessons = spark.createDataFrame([(n, n % 2, 1, created + dt.timedelta(days=99 - n), created, None)
                                     for n in range(50)], TABLE_SCHEMAS["lessons"])
    (tmp_path / "landing").mkdir()
    for part in range(5):
        ids = list(range(part * 10, part * 10 + 10))
        pq.write_table(pa.table({"booking_id": ids, "lesson_id": ids, "booking_created_at": [created] * 10,
                                 "booking_deleted_at": pa.array([None] * 10, pa.timestamp("us"))}),
                       tmp_path / "landing" / f"part-{part}.parquet")
    out = str(tmp_path / "out")
    reports.start_instructor_milestones(spark, str(tmp_path / "landing"), lessons, str(tmp_path / "ck"), out,
                                        n=3, available_now=True).awaitTermination()
    tables = committed_batches(spark, out)
    assert list(tables) == [2, 3, 4]
    assert [spark.read.parquet(folder).count() for folder in tables.values()] == [6, 6, 6]
    found = reports.instructor_milestones_result(spark, out, n=3).collect()
    assert sorted(map(tuple, found)) == [(0, created + dt.timedelta(days=55)), (1, created + dt.timedelta(days=54))]
