"""Demand jobs against exact lead times and against all ways to cut a short series."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from lessonscope.operators.levels import level_starts
from lessonscope.plans import demand, demand_sql
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lead_time_quantiles_are_close(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = defaultdict(list)
    for _, department, hours in duckdb_rows(root, demand_sql.BOOKING_LEAD_TIMES_SQL)[1]:
        exact[department].append(hours)
    rows = demand.booking_lead_time_quantiles(spark, root).collect()
    assert {r.department: r.bookings for r in rows} == {d: len(h) for d, h in exact.items()}
    for r in rows:
        hours = np.array(exact[r.department])
        for q, value in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            assert value >= 0 and (hours < value - 1e-9).mean() <= q + 0.01 and (hours <= value + 1e-9).mean() >= q - 0.01


def cheapest_cuts(series):
    """Of all ways to cut the series."""
    n, price = len(series), 3 * np.var(series) * math.log(len(series))
    options = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        runs = np.split(np.array(series, float), cuts)
        options.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + price * len(cuts), 6), len(cuts), cuts))
    return [0, *min(options)[2]]


def test_levels_of_short_series():
    chance = random.Random(4)
    for _ in range(60):
        series = [chance.choice([0, 1, 5, 9]) for _ in range(chance.randint(1, 9))]
        assert level_starts(np.array(series), 3) == cheapest_cuts(series)
    assert level_starts(np.array([0, 0, 9, 9, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]), 0) == [0, 2, 4]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_levels_cover_every_week(spark, request, folder):
    root = request.getfixturevalue(folder)
    counts = defaultdict(dict)
    for department, week, lessons in duckdb_rows(root, demand_sql.WEEKLY_LESSONS_SQL)[1]:
        counts[department][week] = lessons
    runs = defaultdict(list)
    for r in demand.demand_change_points(spark, root).collect():
        runs[r.department].append((r.first_week, r.last_week, r.weekly_lessons))
    assert set(runs) == set(counts)
    week = dt.timedelta(days=7)
    for department, found in runs.items():
        found.sort()
        known = counts[department]
        assert found[0][0] == min(known) and found[-1][1] == max(known)
        assert all(after[0] - before[1] == week for before, after in zip(found, found[1:]))
        for first, last, level in found:
            weeks = [first + week * n for n in range((last - first).days // 7 + 1)]
            assert level == pytest.approx(sum(known.get(w, 0) for w in weeks) / len(weeks))
