"""Convex outlines of groups of points, merged across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Point = tuple[float, float]


def turn(a: Point, b: Point, c: Point) -> float:
    """Positive if the way from a over b to c turns left, 0 if it is straight.

    Coordinates count as the decimals that they are written as.  Only turns too
    slight for floating point are computed exactly.
    """
    left, right = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    size = max(map(abs, (*a, *b, *c)))
    if abs(left - right) > 1e-14 * size * size:
        return left - right
    (ax, ay), (bx, by), (cx, cy) = ([Fraction(repr(float(v))) for v in p] for p in (a, b, c))
    exact = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (exact > 0) - (exact < 0)


def convex_hull(points: Iterable[Point]) -> list[Point]:
    """Corners counterclockwise from the smallest (x, y); points along an edge are none."""
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def half(line: Iterable[Point]) -> list[Point]:
        corners: list[Point] = []
        for point in line:
            while len(corners) > 1 and turn(corners[-2], corners[-1], point) <= 0:
                corners.pop()
            corners.append(point)
        return corners[:-1]
    return half(points) + half(reversed(points))


def outlines(points: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """(key, vertex_no, x, y): each group's hull, numbered from 1.

    Every task first reduces its own points to their hulls, as no other point can be a
    corner; only these corners are shuffled and merged.
    """
    kinds = dict(points.dtypes)
    corner = f"{key} {kinds[key]}, {x} double, {y} double"

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hulls: dict = {}
        for batch in batches:
            for group, rows in batch.groupby(key, sort=False, dropna=False):
                hulls[group] = convex_hull([*hulls.get(group, []), *zip(rows[x], rows[y])])
        yield pd.DataFrame([(group, *p) for group, hull in hulls.items() for p in hull], columns=[key, x, y])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        hull = pd.DataFrame(convex_hull(zip(rows[x], rows[y])), columns=[x, y])
        hull.insert(0, key, rows[key].iloc[0])
        hull["vertex_no"] = range(1, len(hull) + 1)
        return hull
    numbered = f"{corner}, vertex_no int"
    return (points.select(key, F.col(x).cast("double"), F.col(y).cast("double")).mapInPandas(reduce, corner)
            .groupBy(key).applyInPandas(merge, numbered).select(key, "vertex_no", x, y))
