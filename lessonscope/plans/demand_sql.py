"""Expected-answer SQL (DuckDB dialect) for the demand jobs' exact inputs."""

from lessonscope.plans.sql_parts import BOX_LABELS, LIVE_BOOKING, LIVE_LESSON

# Every lead time in hours, from which the tests rank the job's approximate quantiles.
BOOKING_LEAD_TIMES_SQL = f"""
WITH {BOX_LABELS}
SELECT DISTINCT b.booking_id, x.department,
       epoch_us(l.lesson_start_at - b.booking_created_at) / 3.6e9 AS hours
FROM bookings b JOIN lessons l USING (lesson_id) LEFT JOIN box_labels x USING (meeting_point_id)
WHERE {LIVE_LESSON} AND {LIVE_BOOKING} AND l.lesson_start_at >= b.booking_created_at
"""

WEEKLY_LESSONS_SQL = f"""
WITH {BOX_LABELS}
SELECT x.department, CAST(date_trunc('week', l.lesson_start_at) AS DATE) AS week,
       count(DISTINCT l.lesson_id) AS lessons
FROM lessons l JOIN bookings b USING (lesson_id) LEFT JOIN box_labels x USING (meeting_point_id)
WHERE {LIVE_LESSON} AND {LIVE_BOOKING} AND l.lesson_start_at IS NOT NULL
GROUP BY ALL
"""
