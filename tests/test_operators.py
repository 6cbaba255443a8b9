"""Hand-built rows for the edge cases of each operator."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lessonscope.functions.replies import department_from_reply, postcode_from_reply
from lessonscope.functions.requests import parse_request_time, split_types, valid_date_range
from lessonscope.operators import boxes
from lessonscope.operators.bookings import booked_lessons, lessons_starting_between
from lessonscope.operators.geocoding import geocode_query_text, resolve_with_service
from lessonscope.operators.ranking import count_per, number_within_groups, top_k
from lessonscope.plans.milestones import milestone
from lessonscope.sources.dataset import TABLE_SCHEMAS

T = dt.datetime


def lessons_df(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["lessons"])


def bookings_df(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["bookings"])


BOX = [(1, "01", 47.0, 45.0, 6.0, 4.0), (2, "69", 46.5, 45.5, 5.5, 4.5),
       (3, "2A", 42.0, 41.0, 9.0, 8.0)]


def test_first_box_in_file_order_wins_and_edges_are_outside(spark):
    b = spark.createDataFrame(BOX, TABLE_SCHEMAS["department_boxes"])
    pts = spark.createDataFrame(
        [(1, 46.0, 5.0), (2, 47.0, 5.0), (3, 41.5, 8.5), (4, None, 5.0), (5, float("nan"), 5.0),
         (6, 10.0, 10.0), (7, 45.0, 4.0)], TABLE_SCHEMAS["meeting_points"])
    got = {r.meeting_point_id: r.department
           for r in boxes.assign_department_by_box(pts, b).collect()}
    assert got == {1: "01", 2: None, 3: "2A", 4: None, 5: None, 6: None, 7: None}
    pairs = sorted((r.meeting_point_id, r.line_no) for r in boxes.point_in_box(pts, b).collect())
    assert pairs == [(1, 1), (1, 2), (3, 3)]
    outside = sorted(r.meeting_point_id for r in boxes.points_outside_boxes(pts, b).collect())
    assert outside == [2, 4, 5, 6, 7]


def test_boxes_with_points_gives_empty_text_for_empty_boxes(spark):
    b = spark.createDataFrame(BOX, TABLE_SCHEMAS["department_boxes"])
    pts = spark.createDataFrame([(1, 46.0, 5.0)], TABLE_SCHEMAS["meeting_points"])
    got = dict(boxes.boxes_with_points(pts, b).collect())
    assert got == {1: "01", 2: "69", 3: ""}


def test_bare_end_date_means_midnight(spark):
    rows = [(1, 1, 1, T(2020, 9, 30, 0, 0, 0), T(2020, 1, 1), None),
            (2, 1, 1, T(2020, 9, 30, 0, 0, 1), T(2020, 1, 1), None),
            (3, 1, 1, T(2020, 7, 1), T(2020, 1, 1), None),
            (4, 1, 1, T(2020, 6, 30, 23, 59, 59), T(2020, 1, 1), None),
            (5, 1, 1, None, T(2020, 1, 1), None)]
    got = sorted(r.lesson_id for r in
                 lessons_starting_between(lessons_df(spark, rows), "2020-07-01",
                                          "2020-09-30").collect())
    assert got == [1, 3]


def test_bookings_fan_out_and_repeats_count(spark):
    lessons = lessons_df(spark, [(1, 7, 1, T(2020, 8, 1), T(2020, 1, 1), None),
                                 (1, 7, 1, T(2020, 8, 1), T(2020, 1, 1), None),
                                 (2, 7, 1, T(2020, 8, 1), None, None)])
    bookings = bookings_df(spark, [(10, 1, T(2020, 1, 1), None), (11, 1, T(2020, 1, 1), None),
                                   (12, 1, T(2020, 1, 1), T(2020, 2, 1)),
                                   (13, 2, T(2020, 1, 1), None)])
    assert booked_lessons(lessons, bookings).count() == 4


def test_top_k_ties_go_to_smaller_id_and_null_last(spark):
    counts = spark.createDataFrame([(None, 9), (5, 3), (4, 3), (3, 3), (2, 1)],
                                   "instructor_id bigint, number_lessons bigint")
    got = [r.instructor_id for r in top_k(counts, "instructor_id", k=3).collect()]
    assert got == [None, 3, 4]


def test_milestone_short_instructor_not_replaced(spark):
    lesson_rows, booking_rows = [], []
    for i in range(50):
        lesson_rows.append((i, 1, 1, T(2020, 7, 2) + dt.timedelta(hours=i), T(2020, 1, 1), None))
        booking_rows.append((i, i, T(2020, 1, 1), None))
    for i in range(50, 99):
        lesson_rows.append((i, 2, 1, T(2020, 7, 2) + dt.timedelta(hours=i), T(2020, 1, 1), None))
        booking_rows.append((i, i, T(2020, 1, 1), None))
    lesson_rows.append((200, 3, 1, T(2020, 7, 2), T(2020, 1, 1), None))
    booking_rows.append((200, 200, T(2020, 1, 1), None))
    got = milestone(lessons_df(spark, lesson_rows), bookings_df(spark, booking_rows), k=2,
                    n=50).collect()
    assert [(r.instructor_id, r.lesson_start_at) for r in got] == [(1, T(2020, 7, 4, 1))]


def test_numbering_spreads_a_hot_group_and_matches_row_number(spark):
    from pyspark.sql import Window
    rows = [(1 if i % 3 else 2, i % 17, i) for i in range(3000)]
    rows += [(1, 5, 7)] * 40 + [(None, 1, 1)] * 3  # identical rows and a NULL group
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint")
    got = number_within_groups(df, "k", ["t", "id"], "n", num_partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t", "id"))
                         .cast("int"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_count_per_keeps_null_group(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "k bigint")
    assert dict(count_per(df, "k").collect()) == {None: 2, 1: 1}


# Geocoder replies made up for the test, including cut-off and trailing-text
# bodies that are broken on purpose.
@pytest.mark.parametrize("status,body,postcode,department", [
    (200, '{"results":[{"components":{"postcode":"75001"}}]}', "75001", "75"),
    (200, '{"results":[{"components":{"postcode":"20190"}}]}', "20190", "20"),
    (200, '{"results":[{"components":{"postcode":"97400"}}]}', "97400", "97"),
    (200, '{"results":[{"components":{"postcode":"F-38000"}}]}', "F-38000", "F-"),
    (200, '{"results":[{"components":{"postcode":"7"}}]}', "7", "7"),
    (200, '{"results":[{"components":{"postcode":75001}}]}', None, ""),
    (200, '{"results":[{"components":{"postcode":null}}]}', None, ""),
    (200, '{"results":[{"components":{}}]}', None, ""),
    (200, '{"results":[]}', None, ""),
    (200, '{"results":[{"components":{"postcode":"75001"}}]', None, ""),
    (200, '{"results":[{"components":{"postcode":"75001"}}]} trailing', None, ""),
    (200, '{"results":[{"components":{"postcode":"75001"}}]}}', None, ""),
    (200, '{"results":[{"components":{"postcode":"75001"}}]} {}', None, ""),
    (200, '{"results":[{"components":{"postcode":"75001"}}]}, {}', None, ""),
    (200, ' {"results":[{"components":{"postcode":"75001"}}]} \n', "75001", "75"),
    (200, "", None, ""),
    (200, None, None, ""),
    (404, '{"results":[{"components":{"postcode":"75001"}}]}', None, ""),
])
def test_reply_parsing(spark, status, body, postcode, department):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    row = df.select(postcode_from_reply("status", "body").alias("p"),
                    department_from_reply("status", "body").alias("d")).first()
    assert (row.p, row.d) == (postcode, department)


@pytest.mark.parametrize("text,expected", [
    ("2020-5-1 0:0:0", T(2020, 5, 1)),
    ("2020-07-01  10:00:00", T(2020, 7, 1, 10)),
    ("2020-07-01\t10:00:00", T(2020, 7, 1, 10)),
    ("2020-07-01", None), ("2020-02-30 10:00:00", None), ("2020-13-01 00:00:00", None),
    ("2020-07-01T00:00:00", None), ("2020-07-01 00:00:00 ", None), (" 2020-07-01 00:00:00", None),
    ("2020-07-01 24:00:00", None), ("2020-07-01 10:60:00", None), ("2020-07-01 10:00:60", None),
    ("01/07/2020 00:00:00", None), ("", None), ("soon", None), ("2020-007-01 00:00:00", None),
])
def test_request_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_request_time("t")).first()[0] == expected


def test_range_validity_ignores_times_of_day(spark):
    df = spark.createDataFrame([("2020-07-01 10:00:00", "2020-07-01 08:00:00"),
                                ("2020-07-02 00:00:00", "2020-07-01 23:00:00"),
                                ("bad", "2020-07-01 08:00:00")], "s string, e string")
    assert [r[0] for r in df.select(valid_date_range("s", "e")).collect()] == [True, False, False]


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("SASU  EURL",), (" ME ",), ("",), ("SAS\tME",)], "t string")
    got = [r[0] for r in df.select(split_types("t")).collect()]
    assert got == [["SASU", "", "EURL"], ["", "ME", ""], [""], ["SAS\tME"]]


def test_query_text_is_shortest_plain_decimal(spark):
    pts = spark.createDataFrame([(1, 48.8441032, 0.0), (2, -21.1, 1e-05), (3, float("nan"), 2.5),
                                 (4, None, 1.0)], TABLE_SCHEMAS["meeting_points"])
    got = dict(geocode_query_text(pts).collect())
    assert got == {1: "48.8441032+0.0", 2: "-21.1+0.00001", 3: "nan+2.5", 4: None}


def test_live_resolver_is_asked_once_per_coordinate(spark, tmp_path):
    pts = spark.createDataFrame([(1, 48.0, 2.0), (2, 48.0, 2.0), (3, 45.0, 4.0), (4, None, 1.0)],
                                TABLE_SCHEMAS["meeting_points"])
    log = str(tmp_path / "calls")

    def factory():
        def resolve(lat, lon):
            with open(log, "a") as f:
                f.write(f"{lat},{lon}\n")
            # Replies made up for the test, shaped like the service's.
            code = "75001" if lat > 46 else "69001"
            return 200, '{"results":[{"components":{"postcode":"%s"}}]}' % code
        return resolve

    got = {(r.mp_latitude, r.mp_longitude): r.department
           for r in resolve_with_service(pts, factory, num_partitions=2).collect()}
    assert got == {(48.0, 2.0): "75", (45.0, 4.0): "69"}
    assert sorted(open(log).read().split()) == ["45.0,4.0", "48.0,2.0"]


def test_http_resolver_reads_replies_by_query_text(spark, tmp_path):
    from lessonscope.operators.geocoding import http_resolver
    # Replies made up for the test, served from files named by query text.
    (tmp_path / "48.0+2.5").write_text('{"results":[{"components":{"postcode":"75001"}}]}')
    (tmp_path / "45.1+4.0").write_text('{"results":[]}')
    pts = spark.createDataFrame([(1, 48.0, 2.5), (2, 45.1, 4.0), (3, 48.0, 2.5)],
                                TABLE_SCHEMAS["meeting_points"])
    factory = http_resolver(f"file://{tmp_path}/{{query}}")
    got = {(r.mp_latitude, r.mp_longitude): (r.status, r.department)
           for r in resolve_with_service(pts, factory).collect()}
    assert got == {(48.0, 2.5): (200, "75"), (45.1, 4.0): (200, "")}


def test_latest_reply_wins_and_ties_go_to_the_larger_id(spark):
    from lessonscope.operators.geocoding import coordinate_departments
    # Replies made up for the test.
    body = '{"results":[{"components":{"postcode":"%s"}}]}'
    rows = [(1, 48.0, 2.0, 200, body % "75001", T(2020, 1, 1)),
            (2, 48.0, 2.0, 200, body % "69001", T(2020, 1, 1)),
            (3, 45.0, 4.0, 200, body % "13001", T(2020, 2, 1)),
            (9, 45.0, 4.0, 500, None, T(2020, 1, 1)),
            (4, 46.0, 1.0, 200, body % "33001", T(2020, 3, 1)),
            (5, 46.0, 1.0, 503, "", T(2020, 4, 1))]
    replies = spark.createDataFrame(rows, TABLE_SCHEMAS["geocoder_replies"])
    got = {(r.mp_latitude, r.mp_longitude): r.department
           for r in coordinate_departments(replies).collect()}
    assert got == {(48.0, 2.0): "69", (45.0, 4.0): "13", (46.0, 1.0): ""}


def test_live_geocoding_job_labels_every_point(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from lessonscope.plans.geocoding import geocode_points_live
    from lessonscope.sources.dataset import table_path
    points = pa.table({"meeting_point_id": [1, 2, 3, 4], "mp_latitude": [48.0, 48.0, 45.1, None],
                       "mp_longitude": [2.5, 2.5, 4.0, 1.0]})
    pq.write_table(points, table_path(str(tmp_path), "meeting_points"))
    service = tmp_path / "service"
    service.mkdir()
    # Replies made up for the test, served from files named by query text.
    (service / "48.0+2.5").write_text('{"results":[{"components":{"postcode":"75001"}}]}')
    (service / "45.1+4.0").write_text('{"results":[]}')
    got = {r.meeting_point_id: r.department for r in geocode_points_live(
        spark, str(tmp_path), url_template=f"file://{service}/{{query}}").collect()}
    assert got == {1: "75", 2: "75", 3: "", 4: ""}
