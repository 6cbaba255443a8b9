import json
import os
import random

import pytest
from tokenizers import Tokenizer as Reference

from lessonscope.llm.byte_pairs import Tokenizer, decode, encode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "the", "  ", "\n", "!", "'s", " é", "日本", "=", "-", "0", "\t", "re", "<|endoftext|>",
         "--------", " ", "\x1c", "🙂", "ㅤ", "²"]


@pytest.fixture(scope="module")
def own():
    with open(FILE, encoding="utf-8") as file:
        return Tokenizer(file.read())


def texts():
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(200)] + [
        "word " * 30_000, "x" * 5_000, " " * 3_000]


def test_equals_the_tokenizers_library(own):
    reference = Reference.from_file(FILE)
    for text in texts():
        ids = reference.encode(text, add_special_tokens=False).ids
        assert list(own.encode(text)) == ids
        assert own.decode(ids) == reference.decode(ids, skip_special_tokens=False) == text


def test_undecodable_bytes_become_replacement_characters(own):
    reference = Reference.from_file(FILE)
    rng = random.Random(2)
    for _ in range(100):
        ids = [rng.randrange(50_257) for _ in range(20)]
        assert own.decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_streaming_equals_merging_at_once(own):
    rng = random.Random(4)
    for _ in range(20):
        data = "".join(rng.choices(["=", "-", "re", "in", "t", "h", "e", "é"], k=700)).encode()
        assert list(own.stream(data, step=50)) == own.merge(data)


def test_lookahead_of_a_chain():
    # "c" can merge with b, "bc" with a: a new "c" reaches back two bytes.
    letters = {c: i for i, c in enumerate("abc")}
    spec = {"model": {"vocab": letters | {"bc": 3, "abc": 4}, "merges": [["b", "c"], ["a", "bc"]]}}
    assert Tokenizer(json.dumps(spec)).lookahead == 2


def test_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (2, None), (None, ""), (3, "é" * 100)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, token_ids int")
    made = encode(docs, FILE)
    back = [tuple(r) for r in decode(made, FILE).collect()]
    assert sorted(back, key=str) == sorted([(i, t or "") for i, t in rows], key=str)
    assert encode(docs.where("false"), FILE, decoded=True).count() == 0
