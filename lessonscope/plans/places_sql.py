"""Expected-answer SQL (DuckDB dialect) stating what the place jobs return."""

from lessonscope.plans.sql_parts import BOX_LABELS, GEO_LABELS

MERGE_MEETING_POINTS_SQL = """
WITH RECURSIVE valid AS (
  SELECT meeting_point_id AS id, radians(mp_latitude) AS lat, radians(mp_longitude) AS lon
  FROM meeting_points
  WHERE NOT isnan(mp_latitude) AND NOT isnan(mp_longitude)
    AND abs(mp_latitude) <= 90 AND abs(mp_longitude) <= 180),
links AS (
  SELECT a.id AS a, b.id AS b FROM valid a JOIN valid b
    ON abs(a.lat - b.lat) < 2e-5
   AND 2 * 6371000 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
       + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 100),
reached(id, other) AS (
  SELECT meeting_point_id, meeting_point_id FROM meeting_points
  UNION
  SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT id AS meeting_point_id, min(other) AS place_id FROM reached GROUP BY id
"""

TRUSTED_DEPARTMENT_LOOKUP_SQL = f"""
WITH {BOX_LABELS}, {GEO_LABELS},
stored AS (
  SELECT meeting_point_id, min(departement) AS department FROM point_departments
  WHERE regexp_full_match(departement, '[0-9][0-9]|2A|2B')
  GROUP BY meeting_point_id HAVING min(departement) = max(departement))
SELECT g.meeting_point_id,
       CASE WHEN regexp_full_match(g.department, '[0-9][0-9]|2A|2B') THEN g.department
            ELSE coalesce(s.department, b.department) END AS department,
       CASE WHEN regexp_full_match(g.department, '[0-9][0-9]|2A|2B') THEN 'geocoder'
            WHEN s.department IS NOT NULL THEN 'lookup'
            WHEN b.department IS NOT NULL THEN 'box' END AS source
FROM geo_labels g JOIN box_labels b USING (meeting_point_id) LEFT JOIN stored s USING (meeting_point_id)
"""
