"""Expected-answer SQL (DuckDB dialect) stating what the request jobs return."""

from lessonscope.plans.sql_parts import (GEO_LABELS, LIVE_BOOKING, LIVE_LESSON, request_date,
                                         request_time)

SPLIT_TYPES_SQL = "SELECT request_id, string_split(types_text, ' ') AS tokens FROM report_requests"

_KNOWN = """
kt AS (SELECT coalesce(list(DISTINCT partnership_type), []) AS types
       FROM instructors WHERE partnership_type IS NOT NULL),
known AS (
  SELECT r.*, list_filter(string_split(r.types_text, ' '),
                          lambda x: list_contains(kt.types, x)) AS known
  FROM report_requests r, kt)
"""

KNOWN_TYPES_SQL = f"WITH {_KNOWN} SELECT request_id, known FROM known"

PARSE_TIMESTAMP_SQL = f"""
SELECT request_id, {request_date('start_text')} AS start_date,
       {request_date('end_text')} AS end_date
FROM report_requests
"""

VALID_DATE_RANGE_SQL = f"""
SELECT request_id, coalesce({request_date('start_text')} <= {request_date('end_text')}, false)
       AS valid
FROM report_requests
"""

_RESOLVED = f"""
{_KNOWN},
checked AS (
  SELECT *, coalesce({request_date('start_text')} <= {request_date('end_text')}, false)
            AND len(known) > 0 AS ok
  FROM known),
resolved AS (
  SELECT request_id,
         CASE WHEN ok THEN known ELSE ['SARL', 'SAS', 'ME'] END AS types,
         CASE WHEN ok THEN {request_time('start_text')}
              ELSE TIMESTAMP '2020-05-01 00:00:00' END AS range_start,
         CASE WHEN ok THEN {request_time('end_text')}
              ELSE TIMESTAMP '2020-05-05 00:00:00' END AS range_end,
         NOT ok AS used_default
  FROM checked)
"""

RESOLVE_REPORT_REQUESTS_SQL = f"WITH {_RESOLVED} SELECT * FROM resolved"

REPORT_REQUEST_BATCH_SQL = f"""
WITH {_RESOLVED}, {GEO_LABELS},
matched AS (
  SELECT l.lesson_start_at, i.partnership_type, g.department
  FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
  JOIN instructors i ON i.instructor_id = l.instructor_id
  JOIN geo_labels g ON g.meeting_point_id = l.meeting_point_id
  WHERE {LIVE_LESSON} AND {LIVE_BOOKING})
SELECT r.request_id, m.department, count(*) AS number_lessons
FROM resolved r JOIN matched m
  ON list_contains(r.types, m.partnership_type)
 AND m.lesson_start_at BETWEEN r.range_start AND r.range_end
GROUP BY r.request_id, m.department
"""
