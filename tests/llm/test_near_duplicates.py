import random

import numpy as np
import pytest
import xxhash

from lessonscope.operators.components import connected_components
from lessonscope.llm.hamming_tries import drop_near_duplicates, near_duplicates, near_links, simhash


def slow_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, budget):
    """Group of each value, by comparing all pairs."""
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            near = min(group[b] for b in prints if bin(a ^ b).count("1") <= budget)
            if near < group[a]:
                group[a], changed = near, True
    return group


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "É a b c d a b c", "x y " * 70_000])
def test_simhash_equals_its_definition(text):
    assert simhash(text) == signed(slow_simhash(text))


@pytest.mark.parametrize("node_limit", [5, 20_000])
def test_links_connect_what_all_pairs_connect(spark, node_limit):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= 1 << rng.randrange(64)
            if rng.random() < 0.5:
                value ^= 1 << rng.randrange(64)
            if rng.random() < 0.3:
                value ^= 1 << rng.randrange(64)
            prints.add(value)
    prints = sorted(prints)
    rows = spark.createDataFrame([(signed(p),) for p in prints], "print bigint")
    links = near_links(rows, node_limit=node_limit).collect()
    mask = (1 << 64) - 1
    group = {p: p for p in prints}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x
    for a, b in ((x.a & mask, x.b & mask) for x in links):
        a, b = root(a), root(b)
        group[max(a, b)] = min(a, b)
    assert {p: root(p) for p in prints} == slow_groups(prints, 2)


def test_documents_with_odd_rows(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghijk") * rng.randint(1, 5) for _ in range(300)) for _ in range(5)]
    texts = [None, "", "  ", "same", "same", "same", *base]
    texts += [t + " end" for t in base] + [t.upper() for t in base]
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts)] + [(None, "same", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, print string")
    found = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(docs).collect()}
    prints = {i: slow_simhash(t or "") for i, t, _ in rows}
    groups = slow_groups(sorted(set(prints.values())), 2)
    first = {}
    for i, p in prints.items():
        if i is not None:
            first[groups[p]] = min(i, first.get(groups[p], i))
    assert found == {(i, f"{p:016x}"): first[groups[p]] for i, p in prints.items()}
    assert near_duplicates(docs.where("false")).count() == 0


def test_components_of_chains_stars_and_repeats(spark):
    order = np.random.default_rng(1).permutation(40).tolist()
    chain = list(zip(order, order[1:]))
    edges = chain + [(100, x) for x in range(101, 150)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    expected = {x: 0 for x in range(40)} | {x: 100 for x in range(100, 150)} | {200: 200, 201: 200}
    assert dict(found) == expected and len(found) == len(expected)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_one_row_stays_of_each_group_whatever_its_identifier(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(300)) for w in ("one", "two", "three"))
    rows = [(None, first), (None, first), (7, second), (7, second), (7, third), (3, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.text[:3], r.doc_id) for r in drop_near_duplicates(docs).collect())
    assert found == [("one", None), ("thr", 3), ("two", 7)]
