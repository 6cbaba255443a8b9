"""Expected-answer SQL (DuckDB dialect) stating what the cleaning job counts."""

CLEAN_DATASET_SQL = """
WITH kept AS (
  SELECT DISTINCT * FROM lessons
  WHERE instructor_id IN (SELECT instructor_id FROM instructors)
    AND meeting_point_id IN (SELECT meeting_point_id FROM meeting_points)),
counts AS (
  SELECT 'lessons' AS table_name, (SELECT count(*) FROM lessons) AS rows_read,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM lessons)) AS once,
         (SELECT count(*) FROM kept) AS rows_written
  UNION ALL
  SELECT 'bookings', (SELECT count(*) FROM bookings),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings
                                WHERE lesson_id IN (SELECT lesson_id FROM kept)))
  UNION ALL
  SELECT 'instructors', (SELECT count(*) FROM instructors), n, n
  FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM instructors))
  UNION ALL
  SELECT 'meeting_points', (SELECT count(*) FROM meeting_points), n, n
  FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM meeting_points)))
SELECT table_name, rows_read, rows_read - once AS repeats_dropped,
       once - rows_written AS rows_quarantined, rows_written
FROM counts
"""
