"""Expected-answer SQL (DuckDB dialect) for the nearest-neighbour department fill.

It compares every failed point with every labelled point, which is fine
for a test oracle over small tables and is exactly what the job avoids.
"""

from lessonscope.plans.sql_parts import GEO_LABELS

DEPARTMENT_KNN_FILL_SQL = f"""
WITH {GEO_LABELS},
pts AS (SELECT * FROM geo_labels
        WHERE mp_latitude IS NOT NULL AND mp_longitude IS NOT NULL
          AND NOT isnan(mp_latitude) AND NOT isnan(mp_longitude)),
q AS (SELECT * FROM pts WHERE department = ''),
l AS (SELECT * FROM pts WHERE department <> ''),
cand AS (
  SELECT q.meeting_point_id AS qid, l.department AS label,
         row_number() OVER (
           PARTITION BY q.meeting_point_id
           ORDER BY (q.mp_latitude - l.mp_latitude) * (q.mp_latitude - l.mp_latitude)
                    + (q.mp_longitude - l.mp_longitude) * (q.mp_longitude - l.mp_longitude),
                    l.meeting_point_id) AS r
  FROM q CROSS JOIN l),
votes AS (SELECT qid, label, count(*) AS n, min(r) AS best FROM cand WHERE r <= 5
          GROUP BY qid, label),
pick AS (SELECT qid, label, row_number() OVER (PARTITION BY qid ORDER BY n DESC, best) AS p
         FROM votes)
SELECT q.meeting_point_id, pick.label AS department
FROM q LEFT JOIN pick ON pick.qid = q.meeting_point_id AND pick.p = 1
"""
