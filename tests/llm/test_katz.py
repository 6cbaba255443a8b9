import collections
import math
import random

import numpy as np
import pytest

from lessonscope.llm import katz


def corpus(seed, count):
    rng = random.Random(seed)
    follow = {w: rng.choices("abcdefghij", k=3) for w in "abcdefghij"}
    texts = []
    for _ in range(count):
        words = [rng.choice("abcdefghij")]
        for _ in range(rng.randint(0, 60)):
            words.append(rng.choice(follow[words[-1][0].lower()]) + rng.choice(["", "", "", str(rng.randrange(500))]))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("frequent, part", [(1e-6, 1 << 21), (1e-2, 1 << 21), (1e-2, 500)])
def test_scores_against_counting(spark, monkeypatch, frequent, part):
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    monkeypatch.setattr(katz, "PART", part)
    known = corpus(1, 300) + [None, "", "A a\ta"]
    new = corpus(1, 330)[300:] + [None, "", "unheard of", "a " * 50_000]
    schema = "doc_id bigint, text string, word string"
    model, values = katz.train(spark.createDataFrame([(i, t, "x") for i, t in enumerate(known)], schema))
    rows = [(i, t, None) for i, t in enumerate(new)] + [(None, "a b", None), (0, "a b", None)]
    found = katz.score(spark.createDataFrame(rows, schema), model, values).collect()
    count = collections.Counter(w for t in known for w in [*(t or "").lower().split(), None])
    total, distinct = sum(count.values()), len(count)
    assert (model.total, model.distinct) == (total, distinct)
    expected = []
    for i, t, _ in rows:
        words = [*(t or "").lower().split(), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        expected.append((str(i), len(words), sum(w in count for w in words), round(base, 3)))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 3)) for r in found) == sorted(expected)
    drawn = [r for r in found if r.doc_id is not None and 0 < r.doc_id < 30]
    assert sum(r.score for r in drawn) > sum(r.base_score for r in drawn)
    assert katz.score(spark.createDataFrame([], schema), model, values).count() == 0

    chances = backoff([[*(t or "").lower().split(), None] for t in known])
    of_text = {str(i): chances([*(t or "").lower().split(), None]) for i, t, _ in rows if i != 0}
    assert {str(r.doc_id): r.score for r in found if r.doc_id != 0} == pytest.approx(of_text)


def backoff(texts):
    """log10 probability of a text's words, from all words and pairs of ``texts`` counted in memory."""
    count = collections.Counter(w for t in texts for w in t)
    pairs = collections.Counter(p for t in texts for p in zip(["<start>", *t], t))
    total = sum(count.values())

    def kept(counts):
        discount = katz.discounts(collections.Counter(counts.values()))
        return {k: n * discount[n] if n <= katz.DISCOUNTED else n for k, n in counts.items()}
    words = kept(count)
    unseen = max(total - sum(words.values()), 0.5) / total
    alone = {w: n * (1 - unseen) / sum(words.values()) for w, n in words.items()}
    follow = collections.defaultdict(dict)
    for (before, word), n in kept(pairs).items():
        follow[before][word] = n
    weight = {}
    for before, own in follow.items():
        seen = sum(pairs[before, w] for w in own)
        left = max(1 - sum(own.values()) / seen, 0.5 / (seen + 1))
        share = (1 - left) / sum(own.values())
        follow[before] = {w: n * share for w, n in own.items()}
        weight[before] = left / (1 - sum(alone[w] for w in own))
        # After any context, the probabilities of all words and of the unknown one sum to one.
        assert sum(follow[before].get(w, weight[before] * p) for w, p in alone.items()) + (
            weight[before] * unseen) == pytest.approx(1)

    def chances(words):
        return sum(math.log10(follow.get(b, {}).get(w) or weight.get(b, 1) * alone.get(w, unseen))
                   for b, w in zip(["<start>", *words], words))
    return chances


def test_rare_pairs_stay_known_in_large_corpora(spark):
    schema = "doc_id bigint, text string"
    texts = ["a b c d " * 10_000] * 30 + ["rare pair"] * 2 + ["rare", "pair"] * 20
    model, values = katz.train(spark.createDataFrame(list(enumerate(texts)), schema))
    new = spark.createDataFrame([(0, "rare pair"), (1, "pair rare")], schema)
    together, apart = (r.score for r in katz.score(new, model, values).orderBy("doc_id").collect())
    assert together > apart + 2


def test_answers_are_packed_for_many_texts(spark, monkeypatch):
    monkeypatch.setattr(katz, "FREQUENT", 1e-2)
    monkeypatch.setattr(katz, "PART", 500)
    docs = spark.createDataFrame(list(enumerate(corpus(2, 400))), "doc_id bigint, text string").coalesce(1)
    model, values = katz.train(docs)
    assert model.parts > 10
    # One row has the texts' own sums; each part answers once for their words and once for their pairs.
    assert katz.answers(docs, model, values).count() <= 1 + 2 * model.parts


def test_words_are_told_apart_by_all_their_bytes():
    words = ["a", "b", "aa", "a\0", "abcdefgh", "abcdefghi", "abcdefghabcdefgh", "abcdefgiabcdefgh", "é" * 40, "é" * 41]
    hashes, lengths = katz.tokens([" ".join(words).encode(), b"", b"\tABCDEFGHI\n\x0ba ", b" \r"])
    assert lengths.tolist() == [len(words) + 1, 1, 3, 1]
    assert len(set(hashes.tolist())) == len(words) + 1
    assert hashes[[12, 13]].tolist() == hashes[[5, 0]].tolist()


def test_packed_numbers_are_read_back():
    for values in (np.array([], np.int64), np.array([-1 << 63, 0, 7, (1 << 63) - 1]), np.array([0.5, -3], np.float32)):
        assert katz.unpack(katz.pack(values), values.dtype).tolist() == values.tolist()


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    model, values = katz.train(empty)
    row = katz.score(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), model, values).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (2, 0, 0.0, 0.0)
