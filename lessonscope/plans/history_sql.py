"""Expected-answer SQL (DuckDB dialect) stating what the history jobs return."""

from lessonscope.plans.sql_parts import BOX_LABELS, REPLY_DEPARTMENT

DEPARTMENT_KNOWN_AT_CREATION_SQL = f"""
WITH created AS (
  SELECT DISTINCT lesson_id, meeting_point_id, lesson_created_at FROM lessons
  WHERE lesson_created_at IS NOT NULL),
replies AS (
  SELECT mp_latitude, mp_longitude, fetched_at, reply_id, {REPLY_DEPARTMENT} AS department
  FROM geocoder_replies)
SELECT lesson_id, arg_max(r.department, (r.fetched_at, r.reply_id)) AS department,
       max(r.fetched_at) AS fetched_at
FROM created c
LEFT JOIN meeting_points p ON p.meeting_point_id = c.meeting_point_id
  AND NOT isnan(p.mp_latitude) AND NOT isnan(p.mp_longitude)
LEFT JOIN replies r ON r.mp_latitude = p.mp_latitude AND r.mp_longitude = p.mp_longitude
  AND r.fetched_at <= c.lesson_created_at AND r.department <> ''
GROUP BY lesson_id
"""

# A lesson can only become open when it is created or when a booking of it is
# cancelled, so the peak is among these moments.
PEAK_OPEN_LESSONS_SQL = f"""
WITH {BOX_LABELS},
offers AS (
  SELECT DISTINCT l.lesson_id, x.department, l.lesson_created_at AS created,
         least(l.lesson_start_at, coalesce(l.lesson_deleted_at, l.lesson_start_at)) AS closed
  FROM lessons l LEFT JOIN box_labels x USING (meeting_point_id)
  WHERE l.lesson_created_at IS NOT NULL AND l.lesson_start_at IS NOT NULL),
holds AS (
  SELECT DISTINCT lesson_id, booking_created_at AS held_from, booking_deleted_at AS held_until
  FROM bookings WHERE booking_created_at IS NOT NULL),
openings AS (
  SELECT lesson_id, created AS moment FROM offers
  UNION SELECT lesson_id, held_until FROM holds WHERE held_until IS NOT NULL),
closings AS (
  SELECT lesson_id, closed AS moment FROM offers
  UNION SELECT lesson_id, held_from FROM holds),
turns AS (
  SELECT o.lesson_id, o.department, t.moment,
         t.moment >= o.created AND t.moment < o.closed AND NOT EXISTS (
           SELECT 1 FROM holds h WHERE h.lesson_id = o.lesson_id AND h.held_from <= t.moment
             AND (h.held_until IS NULL OR h.held_until > t.moment)) AS is_open
  FROM offers o JOIN (SELECT * FROM openings UNION SELECT * FROM closings) t USING (lesson_id)),
steps AS (
  SELECT department, moment, CAST(is_open AS INTEGER) - coalesce(CAST(lag(is_open) OVER (
           PARTITION BY lesson_id ORDER BY moment) AS INTEGER), 0) AS change
  FROM turns),
totals AS (
  SELECT department, moment, sum(sum(change)) OVER (PARTITION BY department ORDER BY moment) AS open
  FROM steps GROUP BY department, moment)
SELECT department, CAST(max(open) AS BIGINT) AS peak_open, arg_min(moment, (-open, moment)) AS peak_at
FROM totals GROUP BY department HAVING max(open) > 0
"""
