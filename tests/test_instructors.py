"""Instructor jobs against SQL and plain versions."""

import random
from collections import defaultdict

import pytest

from lessonscope.operators.covers import greedy_cover
from lessonscope.operators.similar import similar_groups


def one_after_another(pairs):
    """The plain greedy choice."""
    served = defaultdict(set)
    for group, item in pairs:
        served[group].add(item)
    left, chosen = set().union(*served.values()), {}
    while left:
        new, group = min((-len(items & left), group) for group, items in served.items())
        chosen[group] = -new
        left -= served[group]
    return chosen


def test_cover_with_ties(spark):
    chance = random.Random(8)
    pairs = sorted({(g, chance.randint(1, 30)) for g in range(20) for _ in range(chance.choice([1, 2, 2, 6]))})
    table = spark.createDataFrame(pairs, "g bigint, i bigint")
    assert dict(greedy_cover(table, "g", "i", "n").collect()) == one_after_another(pairs)
    assert greedy_cover(table.where("g < 0"), "g", "i", "n").collect() == []


def check_similar(rows, pairs, recall=0.95, most=5):
    """Every similarity is exact, and the lists are nearly as good as the true ones."""
    served = defaultdict(set)
    for group, item in pairs:
        served[group].add(item)

    def similarity(a, b):
        return len(served[a] & served[b]) / len(served[a] | served[b])
    assert len({(a, b) for a, b, _ in rows}) == len(rows)
    lists = defaultdict(list)
    for a, b, s in rows:
        assert a != b and s == pytest.approx(similarity(a, b)) and s >= 0.5
        lists[a].append(s)
    assert max(map(len, lists.values()), default=0) <= most
    true = sum(sum(sorted((s for b in served if b != a and (s := similarity(a, b)) >= 0.5), reverse=True)[:most])
               for a in served)
    assert sum(map(sum, lists.values())) >= recall * true
    return true


def test_similar_groups_of_all_sizes(spark):
    """Made-up sets: copies, near copies, and small ones that nearly all hold item 0."""
    chance = random.Random(9)
    sets = [set(chance.sample(range(1, 400), size)) for size in [12, 20, 40, 90] * 8]
    sets += [{i for i in s if chance.random() < 0.85} | {500 + n} for n, s in enumerate(sets)]
    sets += [{0}] * 9 + [{0, 1000 + n // 3} for n in range(60)] + [{0, n, n + 1, n + 2} for n in range(2000, 2040)]
    pairs = [(g, i) for g, s in enumerate(sets) for i in s]
    rows = similar_groups(spark.createDataFrame(pairs, "g bigint, i bigint"), "g", "i", "o").collect()
    assert check_similar([tuple(r) for r in rows], pairs) > 200
