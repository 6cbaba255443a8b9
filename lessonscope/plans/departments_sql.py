"""Expected-answer SQL (DuckDB dialect) stating what the department jobs return."""

from lessonscope.plans.sql_parts import (ALL_TYPES, BOX_LABELS, GEO_LABELS, LIVE_BOOKING,
                                         LIVE_LESSON, LOOKUP_RANGE)

_LOOKUP_MATCHES = f"""
matched AS (
  SELECT l.lesson_start_at, i.partnership_type, pd.departement AS department
  FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
  JOIN instructors i ON i.instructor_id = l.instructor_id
  JOIN point_departments pd ON pd.meeting_point_id = l.meeting_point_id
  WHERE {LIVE_LESSON} AND {LIVE_BOOKING} AND {LOOKUP_RANGE}
    AND i.partnership_type IN {ALL_TYPES})
"""

DEPARTMENT_REPORT_LOOKUP_SQL = f"""
WITH {_LOOKUP_MATCHES}
SELECT department, count(*) AS number_lessons FROM matched GROUP BY department
"""

REPORT_TOTALS_SQL = f"""
WITH {_LOOKUP_MATCHES}
SELECT CAST(count(*) AS BIGINT) AS total_lessons,
       CAST(count(DISTINCT coalesce(department, '<null>')) AS BIGINT) AS department_groups
FROM matched
"""

WRITE_SINGLE_CSV_SQL = DEPARTMENT_REPORT_LOOKUP_SQL

DEPARTMENT_REPORT_BY_MONTH_SQL = f"""
WITH {_LOOKUP_MATCHES}
SELECT CAST(date_trunc('month', lesson_start_at) AS DATE) AS month, department,
       count(*) AS number_lessons
FROM matched GROUP BY ALL
"""

DEPARTMENT_REPORT_BY_TYPE_SQL = f"""
WITH {_LOOKUP_MATCHES}
SELECT partnership_type, department, count(*) AS number_lessons FROM matched GROUP BY ALL
"""

DEPARTMENT_REPORT_SUBTOTALS_SQL = f"""
WITH {_LOOKUP_MATCHES},
cells AS (
  SELECT department, partnership_type, CAST(date_trunc('month', lesson_start_at) AS DATE) AS month
  FROM matched)
SELECT department, partnership_type, month, grouping(department) = 1 AS all_departments,
       grouping(partnership_type) = 1 AS all_types, grouping(month) = 1 AS all_months,
       count(*) AS number_lessons
FROM cells
GROUP BY GROUPING SETS ((department, partnership_type, month), (department, partnership_type),
                        (department, month), (department), ())
"""

LESSONS_PER_DEPARTMENT_SQL = f"""
WITH {BOX_LABELS}
SELECT bl.department, count(*) AS number_lessons
FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
JOIN box_labels bl ON bl.meeting_point_id = l.meeting_point_id
WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
GROUP BY bl.department
"""

DEPARTMENT_REPORT_GEOCODED_SQL = f"""
WITH {GEO_LABELS}
SELECT g.department, count(*) AS number_lessons
FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
JOIN instructors i ON i.instructor_id = l.instructor_id
JOIN geo_labels g ON g.meeting_point_id = l.meeting_point_id
WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
  AND l.lesson_start_at BETWEEN TIMESTAMP '2020-05-01 00:00:00'
                            AND TIMESTAMP '2020-05-05 00:00:00'
  AND i.partnership_type IN ('SARL', 'SAS', 'ME')
GROUP BY g.department
"""

DEPARTMENT_LABEL_COMPARISON_SQL = f"""
WITH {BOX_LABELS},
base AS (
  SELECT l.meeting_point_id
  FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
  JOIN instructors i ON i.instructor_id = l.instructor_id
  WHERE {LIVE_LESSON} AND {LIVE_BOOKING} AND {LOOKUP_RANGE}
    AND i.partnership_type IN {ALL_TYPES}),
by_box AS (SELECT bl.department, count(*) AS n FROM base JOIN box_labels bl USING (meeting_point_id)
           GROUP BY bl.department),
by_lookup AS (SELECT pd.departement AS department, count(*) AS n
              FROM base JOIN point_departments pd USING (meeting_point_id)
              GROUP BY pd.departement)
SELECT coalesce(x.department, y.department) AS department,
       CAST(coalesce(x.n, 0) AS BIGINT) AS by_box, CAST(coalesce(y.n, 0) AS BIGINT) AS by_lookup
FROM by_box x FULL OUTER JOIN by_lookup y ON x.department IS NOT DISTINCT FROM y.department
"""

DEPARTMENT_REPORT_BOX_SQL = f"""
WITH {BOX_LABELS}
SELECT bl.department, count(*) AS number_lessons
FROM lessons l JOIN bookings b ON b.lesson_id = l.lesson_id
JOIN instructors i ON i.instructor_id = l.instructor_id
JOIN box_labels bl ON bl.meeting_point_id = l.meeting_point_id
WHERE {LIVE_LESSON} AND {LIVE_BOOKING}
  AND l.lesson_start_at BETWEEN TIMESTAMP '2020-05-01 00:00:00'
                            AND TIMESTAMP '2020-05-05 00:00:00'
  AND i.partnership_type IN ('SARL', 'SAS', 'ME')
GROUP BY bl.department
"""
