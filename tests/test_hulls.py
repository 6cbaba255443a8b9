"""Outlines against a test of every pair of points as an edge."""

import random
from fractions import Fraction

import pytest

from lessonscope.operators.hulls import convex_hull
from lessonscope.plans import geography
from lessonscope.plans.sql_parts import GEO_LABELS
from tests.compare import duckdb_rows

COUNTED_POINTS_SQL = f"""
WITH {GEO_LABELS}
SELECT department, g.mp_longitude, g.mp_latitude FROM geo_labels g
JOIN department_boxes d ON d.department_code = g.department
WHERE g.mp_latitude > south_latitude AND g.mp_latitude < north_latitude
  AND g.mp_longitude > west_longitude AND g.mp_longitude < east_longitude
"""


def edges(points):
    """Every pair of points with no other on its right, and those in line between them."""
    exact = {p: [Fraction(repr(float(v))) for v in p] for p in points}
    for a, (ax, ay) in exact.items():
        for b, (bx, by) in exact.items():
            others = [((bx - ax) * (y - ay) - (by - ay) * (x - ax), (x - ax) * (x - bx) + (y - ay) * (y - by))
                      for p, (x, y) in exact.items() if p not in (a, b)]
            if a != b and all(side > 0 or side == 0 and between < 0 for side, between in others):
                yield a, b


def check(hull, points):
    points = set(points)
    if len(points) > 1:
        assert set(zip(hull, [*hull[1:], hull[0]])) == set(edges(points))
    assert hull[0] == min(points) and len(hull) == len(set(hull))


def test_hulls_of_small_sets():
    chance = random.Random(6)
    for size in [1, 2, 3] * 5 + [5, 9, 20] * 10:
        points = [(chance.randint(0, 6) / 10, chance.randint(0, 6) / 10) for _ in range(size)]
        check(convex_hull(points), points)
    assert convex_hull([(0.1, 0.1), (0.2, 0.2), (0.3, 0.3), (0.7, 0.7)]) == [(0.1, 0.1), (0.7, 0.7)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_department_hulls(spark, request, folder):
    root = request.getfixturevalue(folder)
    points = {}
    for department, x, y in duckdb_rows(root, COUNTED_POINTS_SQL)[1]:
        points.setdefault(department, []).append((x, y))
    rows = sorted(geography.department_hulls(spark, root).collect())
    assert {r.department for r in rows} == set(points)
    for department, expected in points.items():
        mine = [r for r in rows if r.department == department]
        assert [r.vertex_no for r in mine] == list(range(1, len(mine) + 1))
        check([(r.longitude, r.latitude) for r in mine], expected)
