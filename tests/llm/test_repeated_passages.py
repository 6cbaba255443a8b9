import random

import numpy as np

from lessonscope.llm.repeated_passages import drop_repeated_passages, equal_strings


def expected(rows, length=50):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            key = data[s:s + length]
            first[key] = min(first.get(key, np.inf), np.inf if i is None else i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < (np.inf if i is None else i):
                gone[s:s + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((str(i), kept, len(data), sum(gone), len([r for r in gone.split(b"\0") if r])))
    return sorted(out)


def test_equals_comparing_all_strings(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(40)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    passages = [line(n) for n in (9, 15, 30, 200)]
    texts = []
    for _ in range(80):
        texts.append(" ".join(rng.choice([line(rng.randint(1, 30)), rng.choice(passages)]) for _ in range(rng.randint(1, 5))))
    texts += [texts[3], texts[3], None, "", "x" * 49, "y" * 50, "y" * 50, "z" * 400, "z" * 300, "ab" * 900, "ab" * 20_000]
    ids = rng.sample(range(1000), len(texts))
    rows = [*zip(ids, texts), (None, texts[5]), (None, texts[5]), (ids[7], texts[7]), (ids[7], passages[3])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, context string")
    found = sorted((str(r[0]), bytes(r[1]), *r[2:]) for r in drop_repeated_passages(docs).collect())
    assert found == expected(rows)
    assert drop_repeated_passages(docs.where("false")).count() == 0


def test_equal_strings_of_small_texts():
    rng = np.random.default_rng(3)
    for _ in range(60):
        text = np.append(rng.integers(0, 4, rng.integers(1, 60)), 0)
        order, differs = equal_strings(text, 5)
        strings = [tuple(text[i:i + 5]) for i in order]
        whole = [len(s) == 5 and 0 not in s for s in strings]
        group = np.cumsum(differs)
        same = {}
        for s, g, w in zip(strings, group, whole):
            if w:
                assert same.setdefault(s, g) == g
        assert len(set(same.values())) == len(same)
