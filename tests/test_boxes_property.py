"""Grid box matching equals a brute-force scan over random boxes and points,
with coordinates on cell edges, degenerate boxes, very large and infinite
values, NaN and NULL."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lessonscope.operators.boxes import assign_department_by_box, point_in_box
from lessonscope.sources.dataset import TABLE_SCHEMAS

quarter = st.integers(-8, 8).map(lambda i: 44 + i / 4)
far = st.sampled_from([-float("inf"), -2e7, 180.0, 181.5, 2e7, float("inf")])
coord = st.one_of(quarter, far, st.just(float("nan")), st.none())
bound = st.one_of(quarter, quarter, quarter, far)
box = st.tuples(bound, quarter, bound, quarter, st.sampled_from(["01", "69", "2A", "75"]))


def inside(lat, lon, n, s, e, w):
    return (lat is not None and lon is not None and lat == lat and lon == lon
            and s < lat < n and w < lon < e)


@settings(max_examples=25, deadline=None)
@given(st.lists(box, min_size=1, max_size=8), st.lists(st.tuples(coord, coord), max_size=15))
def test_grid_matches_brute_force(spark, boxes, points):
    box_rows = [(i + 1, code, n, s, e, w) for i, (n, s, e, w, code) in enumerate(boxes)]
    point_rows = [(i, lat, lon) for i, (lat, lon) in enumerate(points)]
    b = spark.createDataFrame(box_rows, TABLE_SCHEMAS["department_boxes"])
    p = spark.createDataFrame(point_rows, TABLE_SCHEMAS["meeting_points"])
    pairs = sorted((r.meeting_point_id, r.line_no) for r in point_in_box(p, b).collect())
    want_pairs = sorted((pid, line) for pid, lat, lon in point_rows
                        for line, _, n, s, e, w in box_rows if inside(lat, lon, n, s, e, w))
    assert pairs == want_pairs
    first = {r.meeting_point_id: r.department for r in assign_department_by_box(p, b).collect()}
    want_first = {}
    for pid, lat, lon in point_rows:
        hits = [code for line, code, n, s, e, w in box_rows if inside(lat, lon, n, s, e, w)]
        want_first[pid] = hits[0] if hits else None
    assert first == want_first
