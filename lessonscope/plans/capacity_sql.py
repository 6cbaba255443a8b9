"""Expected-answer SQL (DuckDB dialect) stating what the capacity jobs return."""

from lessonscope.plans.sql_parts import BOX_LABELS, LIVE_BOOKING, LIVE_LESSON

LESSONS_PER_DEPARTMENT_BY_TYPE_AND_MONTH_SQL = f"""
WITH {BOX_LABELS}
SELECT department, partnership_type, CAST(date_trunc('month', lesson_start_at) AS DATE) AS month,
       count(*) AS number_lessons
FROM lessons l JOIN bookings b USING (lesson_id) JOIN instructors i USING (instructor_id)
  JOIN box_labels USING (meeting_point_id)
WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
GROUP BY ALL
"""

LESSON_FILL_RATE_SQL = f"""
WITH {BOX_LABELS},
offers AS (
  SELECT DISTINCT l.lesson_id, l.meeting_point_id,
         CAST(date_trunc('month', l.lesson_start_at) AS DATE) AS month,
         EXISTS (SELECT 1 FROM bookings b WHERE b.lesson_id = l.lesson_id AND {LIVE_BOOKING}) AS taken
  FROM lessons l WHERE {LIVE_LESSON})
SELECT department, month, count(*) AS offered, count(*) FILTER (taken) AS booked,
       count(*) FILTER (taken) / count(*) AS fill_rate
FROM offers LEFT JOIN box_labels USING (meeting_point_id)
GROUP BY department, month
"""

INSTRUCTOR_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT l.instructor_id, CAST(date_trunc('month', l.lesson_start_at) AS DATE) AS month
  FROM lessons l JOIN bookings b USING (lesson_id)
  WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
    AND l.instructor_id IS NOT NULL AND l.lesson_start_at IS NOT NULL),
cohorts AS (SELECT instructor_id, min(month) AS cohort_month FROM active GROUP BY instructor_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, month, cohort_size, count(*) AS active_instructors
FROM active JOIN cohorts USING (instructor_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""
