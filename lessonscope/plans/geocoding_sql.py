"""Expected-answer SQL (DuckDB dialect) stating what the geocoding jobs return."""

from lessonscope.plans.sql_parts import GEO_LABELS, REPLY_DEPARTMENT

POSTCODE_FROM_JSON_SQL = """
SELECT reply_id,
       CASE WHEN status = 200 AND json_valid(body)
             AND json_type(json_extract(CASE WHEN json_valid(body) THEN body END,
                                        '$.results[0].components.postcode')) = 'VARCHAR'
            THEN json_extract_string(CASE WHEN json_valid(body) THEN body END,
                                     '$.results[0].components.postcode') END AS postcode
FROM geocoder_replies
"""

DEPARTMENT_FROM_POSTCODE_SQL = f"""
SELECT reply_id, {REPLY_DEPARTMENT} AS department FROM geocoder_replies
"""

GEOCODER_REPLY_HEALTH_SQL = f"""
SELECT status, count(*) AS replies,
       CAST(sum(CASE WHEN {REPLY_DEPARTMENT} <> '' THEN 1 ELSE 0 END) AS BIGINT) AS usable
FROM geocoder_replies GROUP BY status
"""

BUILD_DEPARTMENT_LOOKUP_SQL = f"WITH {GEO_LABELS} SELECT * FROM geo_labels"

UPSERT_DEPARTMENT_LOOKUP_SQL = BUILD_DEPARTMENT_LOOKUP_SQL

REVERSE_GEOCODE_SQL = f"""
WITH {GEO_LABELS}
SELECT l.lesson_id, l.meeting_point_id, g.department
FROM lessons l JOIN geo_labels g ON g.meeting_point_id = l.meeting_point_id
"""

# DuckDB prints doubles in their shortest round-trip form, as the job does,
# except that it switches to exponent notation below 1e-4 in magnitude.
GEOCODE_QUERY_TEXT_SQL = """
SELECT meeting_point_id,
       CASE WHEN mp_latitude IS NULL OR mp_longitude IS NULL THEN NULL
            ELSE CAST(mp_latitude AS VARCHAR) || '+' || CAST(mp_longitude AS VARCHAR) END
       AS query_text
FROM meeting_points
"""
