"""Rules of the forecast, cleaning and place jobs that one SQL statement can't state."""

import math
import random

import pytest

from lessonscope.operators.places import merge_meeting_points
from lessonscope.plans import capacity, cleaning
from lessonscope.plans.sql_parts import BOX_LABELS, LIVE_BOOKING, LIVE_LESSON
from lessonscope.sources.dataset import Dataset, table_path
from tests.compare import duckdb_rows

LAST_YEAR_SQL = f"""
WITH {BOX_LABELS}
SELECT department, CAST(date_trunc('month', lesson_start_at) AS DATE) AS month, count(*)
FROM lessons l JOIN bookings b USING (lesson_id) JOIN box_labels USING (meeting_point_id)
WHERE {LIVE_LESSON} AND {LIVE_BOOKING} AND lesson_start_at IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_the_same_month_of_last_year(spark, request, folder):
    root = request.getfixturevalue(folder)
    counts = {(d, m): n for d, m, n in duckdb_rows(root, LAST_YEAR_SQL)[1]}
    rows = capacity.forecast_department_demand(spark, root).collect()
    start = capacity.FORECAST_START
    known = {d for d, m in counts if m < start}
    months = [start.replace(month=start.month + i) for i in range(6)]
    assert sorted(map(str, ((r.department, r.month) for r in rows))) == sorted(
        str((d, m)) for d in known for m in months)
    assert all(r.number_lessons == counts.get((r.department, r.month), 0) for r in rows)
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    naive = sum(abs(counts.get((r.department, r.month.replace(year=2020)), 0) - r.number_lessons) for r in rows)
    assert sum(abs(r.forecast - r.number_lessons) for r in rows) <= naive


def test_forecast_ignores_later_lessons(spark, sf001, tmp_path):
    ds = Dataset(spark, sf001)
    for name in ("bookings", "meeting_points", "department_boxes"):
        ds.table(name).write.parquet(table_path(str(tmp_path), name))
    ds.lessons.where("lesson_start_at < '2021-07-01'").write.parquet(table_path(str(tmp_path), "lessons"))

    def forecasts(root):
        rows = capacity.forecast_department_demand(spark, root).collect()
        return {(r.department, r.month): pytest.approx(r.forecast) for r in rows}
    assert forecasts(str(tmp_path)) == {k: v.expected for k, v in forecasts(sf001).items()}


def test_cleaning_again_changes_nothing(spark, odd, tmp_path):
    first = {r.table_name: r for r in cleaning.clean_dataset(spark, odd, f"{tmp_path}/a").collect()}
    assert first["lessons"].rows_quarantined and first["bookings"].repeats_dropped
    aside = spark.read.parquet(f"{tmp_path}/a/quarantine/lessons.parquet")
    assert aside.count() == first["lessons"].rows_quarantined
    assert not aside.where("reason IS NULL").count()
    for row in cleaning.clean_dataset(spark, f"{tmp_path}/a", f"{tmp_path}/b").collect():
        assert (row.repeats_dropped, row.rows_quarantined) == (0, 0)
        assert row.rows_written == row.rows_read == first[row.table_name].rows_written


def metres(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


def test_places_equal_brute_force(spark):
    """Crowded spots, chains, a pole, the date line and impossible coordinates."""
    rng = random.Random(3)
    spots = [(48.85 + rng.uniform(0, .012), 2.35 + rng.uniform(0, .012)) for _ in range(350)]
    # Two crowds whose nearest points are about as far apart as links reach.
    for gap in (0.00085, 0.000905):
        base = 44 + gap * 100
        spots += [(base - rng.uniform(0, .0001), 1 + rng.uniform(0, .0001)) for _ in range(40)]
        spots += [(base + gap + rng.uniform(0, .0001), 1 + rng.uniform(0, .0001)) for _ in range(40)]
    spots += [(89.9999, 10.0), (89.9999, -170.0), (10.0, 179.9999), (10.0, -179.9999), (10.0, 180.0)]
    spots += spots[:5]
    rng.shuffle(spots)
    place = list(range(len(spots)))

    def root(i):
        while place[i] != i:
            i = place[i]
        return i
    for i, a in enumerate(spots):
        for j in range(i):
            if metres(a, spots[j]) <= 100:
                low, high = sorted((root(i), root(j)))
                place[high] = low
    odd = [(None, 2.0), (float("nan"), 2.0), (2.0, float("nan")), (91.0, 0.0), (0.0, 181.0), (None, None)]
    rows = [(i, *spot) for i, spot in enumerate(spots + odd)]
    table = spark.createDataFrame(rows, "meeting_point_id bigint, mp_latitude double, mp_longitude double")
    got = dict(merge_meeting_points(table).collect())
    assert got == {i: root(i) if i < len(spots) else i for i, *_ in rows}
    assert merge_meeting_points(table.limit(0)).count() == 0
