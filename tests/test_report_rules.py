"""Business rules of the reports, on rows built by the tests."""

import datetime as dt

import pytest

from lessonscope.operators.departments import department_report, report_totals
from lessonscope.operators.geocoding import resolve_with_service
from lessonscope.plans.departments import check_request
from lessonscope.sources.dataset import TABLE_SCHEMAS

T = dt.datetime


@pytest.fixture()
def instructors(spark):
    rows = [(1, "SARL"), (2, "SAS"), (3, "sarl"), (4, "SAS "), (5, None), (6, "ME"), (6, "ME")]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["instructors"])


def requests_df(spark, rows):
    return spark.createDataFrame([(i, t, s, e, T(2021, 1, 1)) for i, t, s, e in rows],
                                 TABLE_SCHEMAS["report_requests"])


def test_direct_report_calls_reject_unusable_requests(spark, instructors):
    with pytest.raises(ValueError):
        check_request(instructors, ["XX", "Sarl"], "2020-01-01 00:00:00", "2020-02-01 00:00:00")
    with pytest.raises(ValueError):
        check_request(instructors, ["SARL"], "2020-02-01 00:00:00", "2020-01-01 00:00:00")
    assert check_request(instructors, ["XX", "ME", "SARL", "ME"], "2020-01-01 00:00:00",
                         "2020-01-01 00:00:00") == ["ME", "SARL", "ME"]


def _report(spark, instructors, lesson_rows, booking_rows, label_rows):
    lessons = spark.createDataFrame(lesson_rows, TABLE_SCHEMAS["lessons"])
    bookings = spark.createDataFrame(booking_rows, TABLE_SCHEMAS["bookings"])
    labels = spark.createDataFrame(label_rows, TABLE_SCHEMAS["point_departments"])
    return department_report(lessons, bookings, instructors, labels, "departement",
                             ["SARL", "ME"], "2020-01-01", "2020-12-31")


def test_zero_and_one_matching_lesson(spark, instructors):
    labels = [(9, 48.0, 2.0, "75")]
    none = _report(spark, instructors, [(1, 2, 9, T(2020, 3, 1), T(2020, 1, 1), None)],
                   [(1, 1, T(2020, 1, 1), None)], labels)
    assert none.collect() == []
    assert report_totals(none).first() == (0, 0)
    one = _report(spark, instructors, [(1, 1, 9, T(2020, 3, 1), T(2020, 1, 1), None)],
                  [(1, 1, T(2020, 1, 1), None)], labels)
    assert [tuple(r) for r in one.collect()] == [("75", 1)]


def test_repeats_multiply_through_every_table(spark, instructors):
    lessons = [(1, 6, 9, T(2020, 3, 1), T(2020, 1, 1), None)] * 2
    bookings = [(1, 1, T(2020, 1, 1), None), (2, 1, T(2020, 1, 1), None)]
    labels = [(9, 48.0, 2.0, "75"), (9, 48.0, 2.0, ""), (9, 48.0, 2.0, None)]
    got = {r.department: r.number_lessons
           for r in _report(spark, instructors, lessons, bookings, labels).collect()}
    # 2 lesson rows x 2 bookings x 2 instructor rows, once per label row
    assert got == {"75": 8, "": 8, None: 8}


def test_unknown_instructor_or_point_drops_the_lesson(spark, instructors):
    lessons = [(1, 99, 9, T(2020, 3, 1), T(2020, 1, 1), None),
               (2, 1, 77, T(2020, 3, 1), T(2020, 1, 1), None),
               (3, None, 9, T(2020, 3, 1), T(2020, 1, 1), None)]
    bookings = [(1, 1, T(2020, 1, 1), None), (2, 2, T(2020, 1, 1), None),
                (3, 3, T(2020, 1, 1), None)]
    assert _report(spark, instructors, lessons, bookings, [(9, 48.0, 2.0, "75")]).count() == 0


def test_a_failing_resolver_fails_the_job(spark):
    pts = spark.createDataFrame([(1, 48.0, 2.0)], TABLE_SCHEMAS["meeting_points"])

    def factory():
        def resolve(lat, lon):
            raise ConnectionError("service down")
        return resolve

    with pytest.raises(Exception, match="service down"):
        resolve_with_service(pts, factory).collect()
