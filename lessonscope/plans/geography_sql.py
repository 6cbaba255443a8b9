"""Expected-answer SQL (DuckDB dialect) stating what the geography jobs return."""

from lessonscope.plans.sql_parts import BOX_LABELS, GEO_LABELS

POINT_IN_BOX_SQL = """
SELECT p.meeting_point_id, d.line_no, d.department_code AS department
FROM meeting_points p JOIN department_boxes d
  ON p.mp_latitude > d.south_latitude AND p.mp_latitude < d.north_latitude
 AND p.mp_longitude > d.west_longitude AND p.mp_longitude < d.east_longitude
WHERE NOT isnan(p.mp_latitude) AND NOT isnan(p.mp_longitude)
"""

BOXES_WITH_POINTS_SQL = """
SELECT d.line_no,
       CASE WHEN EXISTS (SELECT 1 FROM meeting_points p
                         WHERE p.mp_latitude > d.south_latitude AND p.mp_latitude < d.north_latitude
                           AND p.mp_longitude > d.west_longitude
                           AND p.mp_longitude < d.east_longitude
                           AND NOT isnan(p.mp_latitude) AND NOT isnan(p.mp_longitude))
            THEN d.department_code ELSE '' END AS department
FROM department_boxes d
"""

ASSIGN_DEPARTMENT_BY_BOX_SQL = f"WITH {BOX_LABELS} SELECT * FROM box_labels"

POINTS_OUTSIDE_BOXES_SQL = f"""
WITH {BOX_LABELS}
SELECT meeting_point_id, mp_latitude, mp_longitude FROM box_labels WHERE department IS NULL
"""

BOX_BOUNDS_SQL = """
SELECT line_no AS priority, north_latitude AS north, south_latitude AS south,
       east_longitude AS east, west_longitude AS west, department_code AS department
FROM department_boxes
"""

RENAME_BOX_COLUMNS_SQL = """
SELECT line_no, department_code, north_latitude AS Nothernmost_latitude,
       south_latitude AS Southernmost_latitude, east_longitude AS Furthesteast_longitude,
       west_longitude AS Furthestwest_longitude
FROM department_boxes
"""

POINT_COORDINATES_SQL = """
SELECT meeting_point_id, mp_latitude AS latitude, mp_longitude AS longitude FROM meeting_points
"""

BOX_LOOKUP_DISAGREEMENT_SQL = f"""
WITH {BOX_LABELS}
SELECT DISTINCT bl.meeting_point_id, bl.department AS box_department,
       pd.departement AS lookup_department
FROM box_labels bl JOIN point_departments pd USING (meeting_point_id)
WHERE bl.department IS DISTINCT FROM pd.departement
"""

GEOCODE_BOX_DISAGREEMENT_SQL = f"""
WITH {BOX_LABELS}, {GEO_LABELS}
SELECT g.meeting_point_id, b.department AS box_department, g.department AS geocoded_department
FROM geo_labels g JOIN box_labels b USING (meeting_point_id)
WHERE g.department <> '' AND b.department IS DISTINCT FROM g.department
"""
