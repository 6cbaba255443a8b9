"""Every job with a stated answer agrees with its expected-answer SQL run in DuckDB,
on the regular tables and on the small copy with nulls, repeats and odd rows."""

import pytest

from lessonscope.plans import (approximate, approximate_sql, capacity, capacity_sql, cleaning,
                               cleaning_sql, places, places_sql)
from lessonscope.plans import (departments, departments_sql, geocoding, geocoding_sql,
                               geography, geography_sql, milestones, milestones_sql, nearest,
                               nearest_sql, requests, requests_sql, tables, tables_sql)
from tests.compare import assert_same

CASES = [
    (milestones.lessons_per_instructor, milestones_sql.LESSONS_PER_INSTRUCTOR_SQL),
    (milestones.top_instructors, milestones_sql.TOP_INSTRUCTORS_SQL),
    (milestones.rank_lessons, milestones_sql.RANK_LESSONS_SQL),
    (milestones.nth_lesson, milestones_sql.NTH_LESSON_SQL),
    (milestones.top_instructor_lessons, milestones_sql.TOP_INSTRUCTOR_LESSONS_SQL),
    (milestones.milestone_report, milestones_sql.MILESTONE_REPORT_SQL),
    (departments.lessons_per_department, departments_sql.LESSONS_PER_DEPARTMENT_SQL),
    (departments.report_totals_lookup, departments_sql.REPORT_TOTALS_SQL),
    (departments.department_report_lookup, departments_sql.DEPARTMENT_REPORT_LOOKUP_SQL),
    (departments.department_report_geocoded, departments_sql.DEPARTMENT_REPORT_GEOCODED_SQL),
    (departments.department_report_box, departments_sql.DEPARTMENT_REPORT_BOX_SQL),
    (departments.department_report_by_month, departments_sql.DEPARTMENT_REPORT_BY_MONTH_SQL),
    (departments.department_report_by_type, departments_sql.DEPARTMENT_REPORT_BY_TYPE_SQL),
    (departments.department_report_subtotals, departments_sql.DEPARTMENT_REPORT_SUBTOTALS_SQL),
    (departments.department_label_comparison,
     departments_sql.DEPARTMENT_LABEL_COMPARISON_SQL),
    (departments.write_single_csv, departments_sql.WRITE_SINGLE_CSV_SQL),
    (geography.point_in_box, geography_sql.POINT_IN_BOX_SQL),
    (geography.boxes_with_points, geography_sql.BOXES_WITH_POINTS_SQL),
    (geography.assign_department_by_box, geography_sql.ASSIGN_DEPARTMENT_BY_BOX_SQL),
    (geography.points_outside_boxes, geography_sql.POINTS_OUTSIDE_BOXES_SQL),
    (geography.box_bounds, geography_sql.BOX_BOUNDS_SQL),
    (geography.rename_box_columns, geography_sql.RENAME_BOX_COLUMNS_SQL),
    (geography.point_coordinates, geography_sql.POINT_COORDINATES_SQL),
    (geography.box_lookup_disagreement, geography_sql.BOX_LOOKUP_DISAGREEMENT_SQL),
    (geography.geocode_box_disagreement, geography_sql.GEOCODE_BOX_DISAGREEMENT_SQL),
    (geocoding.postcode_from_json, geocoding_sql.POSTCODE_FROM_JSON_SQL),
    (geocoding.department_from_postcode, geocoding_sql.DEPARTMENT_FROM_POSTCODE_SQL),
    (geocoding.reverse_geocode, geocoding_sql.REVERSE_GEOCODE_SQL),
    (geocoding.geocode_query_text, geocoding_sql.GEOCODE_QUERY_TEXT_SQL),
    (geocoding.geocoder_reply_health, geocoding_sql.GEOCODER_REPLY_HEALTH_SQL),
    (geocoding.build_department_lookup, geocoding_sql.BUILD_DEPARTMENT_LOOKUP_SQL),
    (tables.scan_table, tables_sql.SCAN_TABLE_SQL),
    (tables.list_tables, tables_sql.LIST_TABLES_SQL),
    (tables.live_lessons, tables_sql.LIVE_LESSONS_SQL),
    (tables.live_bookings, tables_sql.LIVE_BOOKINGS_SQL),
    (tables.time_range_filter, tables_sql.TIME_RANGE_FILTER_SQL),
    (tables.partnership_filter, tables_sql.PARTNERSHIP_FILTER_SQL),
    (tables.booked_lessons, tables_sql.BOOKED_LESSONS_SQL),
    (tables.booked_lessons_distinct, tables_sql.BOOKED_LESSONS_DISTINCT_SQL),
    (tables.join_instructors, tables_sql.JOIN_INSTRUCTORS_SQL),
    (tables.join_meeting_points, tables_sql.JOIN_MEETING_POINTS_SQL),
    (tables.join_department_lookup, tables_sql.JOIN_DEPARTMENT_LOOKUP_SQL),
    (tables.project_columns, tables_sql.PROJECT_COLUMNS_SQL),
    (tables.distinct_partnership_types, tables_sql.DISTINCT_PARTNERSHIP_TYPES_SQL),
    (tables.sql_with_params, tables_sql.SQL_WITH_PARAMS_SQL),
    (tables.write_csv, tables_sql.WRITE_CSV_SQL),
    (tables.export_dataset, tables_sql.EXPORT_DATASET_SQL),
    (tables.dropped_lessons_audit, tables_sql.DROPPED_LESSONS_AUDIT_SQL),
    (requests.split_types, requests_sql.SPLIT_TYPES_SQL),
    (requests.known_types, requests_sql.KNOWN_TYPES_SQL),
    (requests.parse_timestamp, requests_sql.PARSE_TIMESTAMP_SQL),
    (requests.valid_date_range, requests_sql.VALID_DATE_RANGE_SQL),
    (requests.resolve_report_requests, requests_sql.RESOLVE_REPORT_REQUESTS_SQL),
    (requests.report_request_batch, requests_sql.REPORT_REQUEST_BATCH_SQL),
    (nearest.department_knn_fill, nearest_sql.DEPARTMENT_KNN_FILL_SQL),
    (approximate.approx_top_instructors, approximate_sql.APPROX_TOP_INSTRUCTORS_SQL),
    (capacity.lessons_per_department_by_type_and_month,
     capacity_sql.LESSONS_PER_DEPARTMENT_BY_TYPE_AND_MONTH_SQL),
    (capacity.lesson_fill_rate, capacity_sql.LESSON_FILL_RATE_SQL),
    (capacity.instructor_retention, capacity_sql.INSTRUCTOR_RETENTION_SQL),
    (cleaning.clean_dataset, cleaning_sql.CLEAN_DATASET_SQL),
    (places.merge_meeting_points, places_sql.MERGE_MEETING_POINTS_SQL),
    (places.trusted_department_lookup, places_sql.TRUSTED_DEPARTMENT_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_regular_tables(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_heavy_hitters_meet_their_bounds(spark, odd):
    from lessonscope.plans.approximate import approx_top_instructors
    from tests.compare import duckdb_rows
    _, exact = duckdb_rows(odd, """
        SELECT l.instructor_id, count(*) FROM lessons l JOIN bookings b USING (lesson_id)
        WHERE l.lesson_created_at IS NOT NULL AND l.lesson_deleted_at IS NULL
          AND b.booking_created_at IS NOT NULL AND b.booking_deleted_at IS NULL
        GROUP BY l.instructor_id""")
    total = sum(n for _, n in exact)
    got = {r.instructor_id: r.number_lessons for r in approx_top_instructors(spark, odd).collect()}
    for key, n in exact:
        if key is not None and n >= 0.01 * total:
            assert abs(got[key] - n) <= 0.1 * n
        if key is None or n < 0.005 * total:
            assert key not in got


def test_distinct_lessons_within_five_percent(spark, odd):
    from lessonscope.plans.approximate import approx_distinct_lessons_per_department
    from tests.compare import bag, duckdb_rows
    _, exact = duckdb_rows(odd, """
        SELECT pd.departement, count(DISTINCT l.lesson_id) FROM lessons l
        JOIN bookings b USING (lesson_id) JOIN point_departments pd USING (meeting_point_id)
        WHERE l.lesson_created_at IS NOT NULL AND l.lesson_deleted_at IS NULL
          AND b.booking_created_at IS NOT NULL AND b.booking_deleted_at IS NULL
        GROUP BY pd.departement""")
    got = dict(approx_distinct_lessons_per_department(spark, odd).collect())
    assert bag([(k,) for k in got]) == bag([(k,) for k, _ in exact])
    for key, n in exact:
        assert abs(got[key] - n) <= 0.05 * n


SHUFFLED = [c for c in CASES if c[0].__module__.endswith(("departments", "requests", "geography",
                                                          "geocoding", "milestones", "capacity",
                                                          "cleaning", "places"))]


@pytest.mark.parametrize("job,sql", SHUFFLED, ids=[c[0].__name__ for c in SHUFFLED])
def test_without_broadcasts(spark, odd, job, sql, monkeypatch):
    """Sides too large to broadcast take the shuffle-join path with the same answer."""
    import lessonscope.operators.joins as joins
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(job(spark, odd), odd, sql)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


ZONED = [c for c in CASES if c[0].__name__ in (
    "milestone_report", "department_report_by_month", "resolve_report_requests",
    "parse_timestamp", "time_range_filter", "write_csv", "export_dataset", "rank_lessons")]


@pytest.mark.parametrize("job,sql", ZONED, ids=[c[0].__name__ for c in ZONED])
def test_answers_ignore_the_session_time_zone(spark, odd, job, sql):
    """Times are wall-clock times: a session in another zone gives the same rows."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, odd), odd, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_distinct_lessons_with_labels_too_large_to_send(spark, odd, monkeypatch):
    """Sketches for each meeting point, unioned, estimate the same."""
    import lessonscope.operators.joins as joins
    from lessonscope.plans.approximate import approx_distinct_lessons_per_department
    sent = dict(approx_distinct_lessons_per_department(spark, odd).collect())
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    shuffled = dict(approx_distinct_lessons_per_department(spark, odd).collect())
    assert shuffled == pytest.approx(sent, rel=0.02)
