"""Expected-answer SQL (DuckDB dialect) stating what the milestone jobs return.

Tests run it over the same tables, registered as views under their names.
"""

# Booked rows of the third quarter of 2020: live lesson x live booking.
BOOKED_IN_QUARTER = """
booked AS (
  SELECT l.lesson_id, l.instructor_id, l.lesson_start_at
  FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
  WHERE l.lesson_created_at IS NOT NULL AND l.lesson_deleted_at IS NULL
    AND b.booking_created_at IS NOT NULL AND b.booking_deleted_at IS NULL
    AND l.lesson_start_at BETWEEN TIMESTAMP '2020-07-01 00:00:00'
                              AND TIMESTAMP '2020-09-30 00:00:00'),
counts AS (SELECT instructor_id, count(*) AS number_lessons FROM booked GROUP BY instructor_id),
top5 AS (SELECT instructor_id, number_lessons FROM counts
         ORDER BY number_lessons DESC, instructor_id ASC NULLS LAST LIMIT 5)
"""

LESSONS_PER_INSTRUCTOR_SQL = "WITH" + BOOKED_IN_QUARTER + "SELECT * FROM counts"

TOP_INSTRUCTORS_SQL = "WITH" + BOOKED_IN_QUARTER + "SELECT * FROM top5"

TOP_INSTRUCTOR_LESSONS_SQL = "WITH" + BOOKED_IN_QUARTER + """
SELECT b.lesson_id, b.instructor_id, b.lesson_start_at
FROM booked b WHERE b.instructor_id IN (SELECT instructor_id FROM top5)
"""

RANK_LESSONS_SQL = "WITH" + BOOKED_IN_QUARTER + """
SELECT instructor_id,
       CAST(row_number() OVER (PARTITION BY instructor_id
                               ORDER BY lesson_start_at, lesson_id) AS INTEGER) AS course_rank,
       lesson_id, lesson_start_at
FROM booked WHERE instructor_id IN (SELECT instructor_id FROM top5)
"""

NTH_LESSON_SQL = "WITH" + BOOKED_IN_QUARTER + """
, ranked AS (
  SELECT instructor_id, lesson_start_at,
         row_number() OVER (PARTITION BY instructor_id ORDER BY lesson_start_at, lesson_id) AS r
  FROM booked WHERE instructor_id IS NOT NULL)
SELECT instructor_id, lesson_start_at FROM ranked WHERE r = 50
"""

MILESTONE_REPORT_SQL = "WITH" + BOOKED_IN_QUARTER + """
, ranked AS (
  SELECT instructor_id, lesson_start_at,
         row_number() OVER (PARTITION BY instructor_id ORDER BY lesson_start_at, lesson_id) AS r
  FROM booked WHERE instructor_id IN (SELECT instructor_id FROM top5))
SELECT instructor_id, lesson_start_at FROM ranked WHERE r = 50
"""
