"""Expected-answer SQL (DuckDB dialect) for the final results of the streaming reports."""

from lessonscope.plans.requests_sql import REPORT_REQUEST_BATCH_SQL
from lessonscope.plans.sql_parts import LIVE_BOOKING, LIVE_LESSON

STREAM_DEPARTMENT_COUNTS_SQL = f"""
SELECT pd.departement AS department, count(*) AS number_lessons
FROM bookings b JOIN lessons l ON l.lesson_id = b.lesson_id
JOIN point_departments pd ON pd.meeting_point_id = l.meeting_point_id
WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
GROUP BY pd.departement
"""

STREAM_INSTRUCTOR_MILESTONES_SQL = f"""
WITH booked AS (
  SELECT l.instructor_id, l.lesson_start_at,
         row_number() OVER (PARTITION BY l.instructor_id ORDER BY l.lesson_start_at) AS r
  FROM bookings b JOIN lessons l ON l.lesson_id = b.lesson_id
  WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
    AND l.lesson_start_at IS NOT NULL AND l.instructor_id IS NOT NULL)
SELECT instructor_id, lesson_start_at FROM booked WHERE r = 50
"""

STREAM_REPORT_REQUESTS_SQL = REPORT_REQUEST_BATCH_SQL

STREAM_UNBOOKED_LESSONS_SQL = """
SELECT DISTINCT lesson_id, instructor_id, meeting_point_id, lesson_start_at
FROM (SELECT *, lesson_start_at - INTERVAL 24 HOUR AS deadline FROM lessons) l
WHERE lesson_created_at <= deadline AND (lesson_deleted_at IS NULL OR lesson_deleted_at > deadline)
  AND NOT EXISTS (
    SELECT 1 FROM bookings b WHERE b.lesson_id = l.lesson_id AND b.booking_created_at <= l.deadline
      AND (b.booking_deleted_at IS NULL OR b.booking_deleted_at > l.deadline))
"""
