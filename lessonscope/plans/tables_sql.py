"""Expected-answer SQL (DuckDB dialect) stating what the single-table and join jobs return."""

from lessonscope.plans.sql_parts import LIVE_BOOKING, LIVE_LESSON

SCAN_TABLE_SQL = "SELECT * FROM lessons"

LIVE_LESSONS_SQL = f"SELECT * FROM lessons l WHERE {LIVE_LESSON}"

LIVE_BOOKINGS_SQL = f"SELECT * FROM bookings b WHERE {LIVE_BOOKING}"

TIME_RANGE_FILTER_SQL = """
SELECT * FROM lessons
WHERE lesson_start_at BETWEEN TIMESTAMP '2020-07-01 00:00:00' AND TIMESTAMP '2020-09-30 00:00:00'
"""

PARTNERSHIP_FILTER_SQL = """
SELECT * FROM instructors WHERE partnership_type IN ('SARL', 'SAS', 'ME')
"""

BOOKED_LESSONS_SQL = f"""
SELECT l.lesson_id, l.instructor_id, l.meeting_point_id, l.lesson_start_at, b.booking_id
FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
"""

BOOKED_LESSONS_DISTINCT_SQL = f"""
SELECT l.lesson_id, l.instructor_id, l.meeting_point_id, l.lesson_start_at
FROM lessons l
WHERE {LIVE_LESSON}
  AND EXISTS (SELECT 1 FROM bookings b WHERE b.lesson_id = l.lesson_id AND {LIVE_BOOKING})
"""

JOIN_INSTRUCTORS_SQL = """
SELECT l.lesson_id, l.instructor_id, i.partnership_type
FROM lessons l JOIN instructors i ON i.instructor_id = l.instructor_id
WHERE i.partnership_type IN ('SARL', 'SAS', 'ME')
"""

JOIN_MEETING_POINTS_SQL = """
SELECT l.lesson_id, l.meeting_point_id, m.mp_latitude, m.mp_longitude
FROM lessons l JOIN meeting_points m ON m.meeting_point_id = l.meeting_point_id
"""

JOIN_DEPARTMENT_LOOKUP_SQL = """
SELECT l.lesson_id, l.meeting_point_id, pd.departement
FROM lessons l JOIN point_departments pd ON pd.meeting_point_id = l.meeting_point_id
"""

PROJECT_COLUMNS_SQL = "SELECT lesson_id, instructor_id, meeting_point_id FROM lessons"

DISTINCT_PARTNERSHIP_TYPES_SQL = "SELECT DISTINCT partnership_type FROM instructors"

PARTNERSHIP_TYPE_CACHE_SQL = DISTINCT_PARTNERSHIP_TYPES_SQL

SQL_WITH_PARAMS_SQL = f"""
SELECT m.mp_latitude, m.mp_longitude, l.lesson_id
FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
JOIN instructors i ON i.instructor_id = l.instructor_id
JOIN meeting_points m ON m.meeting_point_id = l.meeting_point_id
WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
  AND l.lesson_start_at BETWEEN TIMESTAMP '2020-05-01 00:00:00' AND TIMESTAMP '2020-05-05 00:00:00'
  AND i.partnership_type IN ('SARL', 'SAS', 'ME')
"""

WRITE_CSV_SQL = "SELECT * FROM instructors"

SCAN_CSV_TYPED_SQL = "SELECT * FROM department_boxes"

CAST_COORDINATES_SQL = "SELECT * FROM meeting_points"

EXPORT_DATASET_SQL = """
SELECT 'lessons' AS table_name, count(*) AS row_count FROM lessons
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'instructors', count(*) FROM instructors
UNION ALL SELECT 'meeting_points', count(*) FROM meeting_points
UNION ALL SELECT 'department_boxes', count(*) FROM department_boxes
UNION ALL SELECT 'geocoder_replies', count(*) FROM geocoder_replies
UNION ALL SELECT 'point_departments', count(*) FROM point_departments
UNION ALL SELECT 'report_requests', count(*) FROM report_requests
"""

DROPPED_LESSONS_AUDIT_SQL = f"""
WITH booked AS (
  SELECT DISTINCT l.lesson_id, l.instructor_id, l.meeting_point_id
  FROM lessons l
  WHERE {LIVE_LESSON}
    AND EXISTS (SELECT 1 FROM bookings b WHERE b.lesson_id = l.lesson_id AND {LIVE_BOOKING})),
flags AS (
  SELECT lesson_id,
         NOT EXISTS (SELECT 1 FROM instructors i WHERE i.instructor_id = booked.instructor_id)
           AS instructor_missing,
         NOT EXISTS (SELECT 1 FROM meeting_points m
                     WHERE m.meeting_point_id = booked.meeting_point_id) AS point_missing
  FROM booked)
SELECT * FROM flags WHERE instructor_missing OR point_missing
"""

LIST_TABLES_SQL = """
SELECT DISTINCT table_name FROM information_schema.tables
WHERE table_name IN ('lessons', 'bookings', 'instructors', 'meeting_points', 'department_boxes',
                     'geocoder_replies', 'point_departments', 'report_requests')
"""

# The lessons export read back as text: numbers in plain form, timestamps
# with microseconds, NULL where the field was empty.
SCAN_CSV_STRINGS_SQL = """
SELECT CAST(lesson_id AS VARCHAR) AS lesson_id, CAST(instructor_id AS VARCHAR) AS instructor_id,
       CAST(meeting_point_id AS VARCHAR) AS meeting_point_id,
       strftime(lesson_start_at, '%Y-%m-%d %H:%M:%S.%f') AS lesson_start_at,
       strftime(lesson_created_at, '%Y-%m-%d %H:%M:%S.%f') AS lesson_created_at,
       strftime(lesson_deleted_at, '%Y-%m-%d %H:%M:%S.%f') AS lesson_deleted_at
FROM lessons
"""
