import random

import numpy as np
import xxhash

from lessonscope.llm.char_models import ORDER, fit, identify, keep_known_languages, packed

SYLLABLES = {"aa": ["la", "ki", "mo", "té"], "bb": ["sch", "ung", "ver", "ö"], "cc": ["да", "не", "ко"]}


def rows(seed, count):
    rng = random.Random(seed)
    made = []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 80))]
        made.append((seed * 10_000 + i, " ".join(words), lang))
    return made


def frame(spark, data):
    return spark.createDataFrame(data, "doc_id bigint, text string, lang string")


def test_held_out_accuracy_and_odd_rows(spark):
    models = fit(frame(spark, rows(1, 300) + [(1, None, "aa"), (2, "x", None), (3, "12 !", "dd")]))
    new = rows(2, 200)
    odd = [(1, None, None), (2, "", None), (3, "12 + 3 = 15!", "aa"), (4, "LAKI MOTÉ " * 9_000, None)]
    found = {r.doc_id: r for r in identify(frame(spark, new + odd), models).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in new)
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_probabilities_sum_to_one(spark):
    models = fit(frame(spark, rows(3, 200)))
    known = np.arange(len(models.alphabet))
    for context in ([1, 1, 1], [1, 5, 6], [0, 0, 0], [3, 3, 3]):
        grams = np.array([packed(np.array([*context, c]))[-1] for c in known])
        total = np.exp(models.log_probabilities(grams, ORDER).astype(float)).sum(axis=0)
        # One share stays for symbols outside the alphabet.
        assert (total <= 1.0001).all() and (total > 0.9).all()


def test_filter_keeps_languages_and_drops_what_fits_none(spark):
    noise = [(5, "∑∫ 123", "aa"), (6, "qxzj wvqx jjzq xqwv zzxq " * 40, None), (7, None, None)]
    data = rows(4, 300)
    kept = keep_known_languages(frame(spark, data + noise)).collect()
    assert {r.doc_id for r in kept} == {i for i, _, _ in data}
    assert keep_known_languages(frame(spark, data).where("false")).count() == 0


def test_filter_keeps_all_without_labels(spark):
    data = [(i, text, None) for i, text, _ in rows(5, 20)]
    assert keep_known_languages(frame(spark, data)).count() == 20


def test_one_mislabelled_text_lets_no_noise_through(spark):
    # Made-up noise; the labelled text is one of those that only calibrate.
    noise = ["qxzj wvqx jjzq xqwv zzxq " * n for n in range(40, 80)]
    signed = lambda text: int(np.uint64(xxhash.xxh64_intdigest(text, 42)).view(np.int64))
    labelled = next(t for t in noise if signed(t) % 5 == 0)
    data = rows(6, 300)
    more = [(1, labelled, "aa"), (2, "zzqj xvwq qjxz wwvx jqzx " * 40, None)]
    assert {r.doc_id for r in keep_known_languages(frame(spark, data + more)).collect()} == {i for i, _, _ in data}
