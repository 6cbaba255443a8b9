"""Expected-answer SQL (DuckDB dialect) for the instructor jobs."""

from lessonscope.plans.sql_parts import LIVE_BOOKING, LIVE_LESSON

TEACHING_BLOCKS_SQL = f"""
WITH booked AS (
  SELECT DISTINCT l.lesson_id, l.instructor_id, l.lesson_start_at
  FROM lessons l JOIN bookings b USING (lesson_id)
  WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
    AND l.instructor_id IS NOT NULL AND l.lesson_start_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(lesson_start_at - lag(lesson_start_at) OVER w > INTERVAL 2 HOUR, true) AS opens
  FROM booked WINDOW w AS (PARTITION BY instructor_id ORDER BY lesson_start_at, lesson_id)),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (
    PARTITION BY instructor_id ORDER BY lesson_start_at, lesson_id) AS block
  FROM marked)
SELECT instructor_id, min(lesson_start_at) AS block_start, max(lesson_start_at) AS last_start,
       count(*) AS lessons
FROM numbered GROUP BY instructor_id, block
"""

# What each instructor serves, from which the tests choose one after another.
SERVED_POINTS_SQL = f"""
SELECT DISTINCT l.instructor_id, l.meeting_point_id FROM lessons l
WHERE {LIVE_LESSON} AND l.instructor_id IS NOT NULL AND l.meeting_point_id IS NOT NULL
"""
