"""Shared pieces of the expected-answer SQL (DuckDB dialect) used by the tests."""

LIVE_LESSON = "l.lesson_created_at IS NOT NULL AND l.lesson_deleted_at IS NULL"
LIVE_BOOKING = "b.booking_created_at IS NOT NULL AND b.booking_deleted_at IS NULL"
ALL_TYPES = "('SAS', 'SARL', 'EURL', 'SASU', 'ME', 'EI', 'EIRL')"
LOOKUP_RANGE = ("l.lesson_start_at BETWEEN TIMESTAMP '2020-01-01 00:00:00' "
                "AND TIMESTAMP '2021-12-27 00:00:00'")

# First containing box (strict, smallest line_no) for every meeting point.
BOX_LABELS = """
box_hits AS (
  SELECT p.meeting_point_id, arg_min(d.department_code, d.line_no) AS department
  FROM meeting_points p JOIN department_boxes d
    ON p.mp_latitude > d.south_latitude AND p.mp_latitude < d.north_latitude
   AND p.mp_longitude > d.west_longitude AND p.mp_longitude < d.east_longitude
  WHERE NOT isnan(p.mp_latitude) AND NOT isnan(p.mp_longitude)
  GROUP BY p.meeting_point_id),
box_labels AS (
  SELECT p.meeting_point_id, p.mp_latitude, p.mp_longitude, h.department
  FROM meeting_points p LEFT JOIN box_hits h USING (meeting_point_id))
"""

# Department of each reply, and of each point through its latest reply.
REPLY_DEPARTMENT = """
CASE WHEN status = 200 AND json_valid(body)
      AND json_type(json_extract(CASE WHEN json_valid(body) THEN body END,
                                 '$.results[0].components.postcode')) = 'VARCHAR'
     THEN substr(json_extract_string(CASE WHEN json_valid(body) THEN body END,
                                     '$.results[0].components.postcode'), 1, 2)
     ELSE '' END
"""

GEO_LABELS = f"""
latest_reply AS (
  SELECT mp_latitude, mp_longitude, {REPLY_DEPARTMENT} AS department,
         row_number() OVER (PARTITION BY mp_latitude, mp_longitude
                            ORDER BY fetched_at DESC, reply_id DESC) AS r
  FROM geocoder_replies),
geo_labels AS (
  SELECT p.meeting_point_id, p.mp_latitude, p.mp_longitude,
         CASE WHEN p.mp_latitude IS NULL OR p.mp_longitude IS NULL
                OR isnan(p.mp_latitude) OR isnan(p.mp_longitude) THEN ''
              ELSE coalesce(x.department, '') END AS department
  FROM meeting_points p LEFT JOIN latest_reply x
    ON x.r = 1 AND x.mp_latitude = p.mp_latitude AND x.mp_longitude = p.mp_longitude)
"""

_TIME = (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def request_date(col: str) -> str:
    """Calendar date of request text, NULL unless it is a real date and time."""
    f = [f"CAST(regexp_extract({col}, '{_TIME}', {i}) AS INTEGER)" for i in range(1, 7)]
    return (f"CASE WHEN regexp_full_match({col}, '{_TIME}') AND {f[0]} >= 1 AND {f[3]} <= 23 "
            f"AND {f[4]} <= 59 AND {f[5]} <= 59 THEN try_cast(printf('%04d-%02d-%02d', "
            f"{f[0]}, {f[1]}, {f[2]}) AS DATE) END")


def request_time(col: str) -> str:
    """Request text as a timestamp, NULL unless it is a real time."""
    f = [f"CAST(regexp_extract({col}, '{_TIME}', {i}) AS INTEGER)" for i in range(1, 7)]
    return (f"CASE WHEN {request_date(col)} IS NOT NULL THEN CAST(printf("
            f"'%04d-%02d-%02d %02d:%02d:%02d', {', '.join(f)}) AS TIMESTAMP) END")
