"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math
import random

import numpy as np

from lessonscope.llm.vector_codes import compress, nearest_entries

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, code string, error string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks in Python's own integers."""
    kept = [(i, [math.floor(1024 * float(x)) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [nearest(v[p], book)[1] for v in cut]
            groups = [[v[p] for v, n in zip(cut, near) if n == e] for e in range(len(book))]
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    labels = [label for *_, label in kept]
    digest = hashlib.sha256(",".join(str(n) for b in books for e in b for n in e).encode()).hexdigest()
    return [(i, "".join(f"{n:02x}" for _, n in f), error,
             sum(e for e, other in zip(errors, labels) if other == label), digest)
            for (i, _, label), f, error in zip(kept, found, errors)]


def run(spark, rows, **options):
    table = spark.createDataFrame([(i, v, label, "x", "y", "z") for i, v, label in rows], SCHEMA)
    return sorted(map(tuple, compress(table.repartition(3), **options).collect()), key=str)


def test_matches_a_plain_version(spark):
    chance = random.Random(11)
    rows = [(i, [float(np.float32(chance.gauss(i % 3, 1))) for _ in range(8)], chance.choice([1, 2, None]))
            for i in range(150)]
    rows += [(200 + i, rows[i % 4][1], 7) for i in range(60)]
    rows += [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [math.nan] * 8, 2), (-4, [math.inf] * 8, None),
             (-5, [], 1), (None, [0.0] * 8, 3), (9000, [-0.0001] * 8, None)]
    for entries, rounds in ((40, 4), (256, 2), (1, 1)):
        assert run(spark, rows, entries=entries, rounds=rounds) == sorted(
            plain(rows, 4, entries, rounds), key=str)


def test_search_finds_the_nearest_entry_and_the_lower_of_a_tie():
    chance = np.random.default_rng(2)
    for width, spread in ((1, 5), (3, 4), (16, 2000), (4, 2 ** 25)):
        parts = chance.integers(-spread, spread, (500, width))
        entries = chance.integers(-spread, spread, (200, width))
        apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = nearest_entries(parts, entries)
        assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_nothing_to_code(spark):
    assert run(spark, []) == [] and run(spark, [(1, None, 2)]) == []
