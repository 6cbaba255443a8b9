"""Expected-answer SQL (DuckDB dialect) for the heavy-hitter instructors.

The job's counts are exact and its share cut is exactly one percent, so this
states its answer; any answer within the job's stated bounds would also do.
"""

from lessonscope.plans.sql_parts import LIVE_BOOKING, LIVE_LESSON

APPROX_TOP_INSTRUCTORS_SQL = f"""
WITH booked AS (
  SELECT l.instructor_id FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
  WHERE {LIVE_LESSON} AND {LIVE_BOOKING}),
counts AS (SELECT instructor_id, count(*) AS n FROM booked WHERE instructor_id IS NOT NULL
           GROUP BY instructor_id)
SELECT instructor_id, CAST(n AS DOUBLE) AS number_lessons FROM counts
WHERE n >= 0.01 * (SELECT count(*) FROM booked)
"""
