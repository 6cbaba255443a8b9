"""Language-model scores of documents with Katz backoff.

The counts of all words and of all pairs of neighbours stay in partitioned
tables.  Frequent words and pairs, whose number a minimum share of all tokens
bounds, are also sent to the executors.  A document's rarer ones meet their
values in a join, where no key can be hot; both sides travel there in packed
blocks, since corpora have about as many pairs as words.  Counts are discounted by
Good-Turing, and what a context's known pairs leave over goes to the other
words by exactly normalised weights.

A text's score is a sum over single words and pairs: every word adds its own
probability and its weight as a context, and a known pair adds what it differs
from those two.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonscope.llm.tables import stored, whole_text
from lessonscope.session import work_dir
from lessonscope.sources.files import remove_own

# The least share of all training tokens for a word or pair to be sent to every executor.
FREQUENT = 1e-6
# Good-Turing discounts counts up to this one.
DISCOUNTED = 5
# Bytes of text that are cut into words at once, and rows of the model that are packed at once.
TEXT = 4 << 20
PACKED = 1 << 20
# Training tokens for each part of the table that scores are joined with.
PART = 1 << 21
# Frequent words have numbers of so many bits, which leaves room for 1 / FREQUENT of them.
BITS = 21
START = (1 << BITS) - 1
RARE = np.uint64(1 << 63)


# White space is in no word, so no word has this hash but by chance.
END = 0x2545F4914F6CDD1D
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, A-Z in lower case, with an end after each text; and each text's number of them."""
    text = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).lower(), np.uint8)
    gap = (text == 32) | (text - np.uint8(9) < 5)
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, left = edges[::2], edges[1::2] - edges[::2]
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    hashes = left.view(np.uint64) * _FIRST
    # Eight bytes of all words at a time, as long as words have any left.
    eights = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    chosen, at = np.arange(len(starts)), starts
    while len(chosen):
        mixed = (hashes[chosen] ^ eights[at] & _BYTES[np.minimum(left, 8)]) * _FIRST
        mixed = (mixed ^ mixed >> np.uint64(32)) * _SECOND
        hashes[chosen] = mixed ^ mixed >> np.uint64(29)
        longer = np.flatnonzero(left > 8)
        chosen, at, left = chosen[longer], at[longer] + 8, left[longer] - 8
    return np.insert(hashes, ends, np.uint64(END)), np.diff(ends, prepend=0) + 1


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with what ``tokens`` finds in the texts of their last column."""
    for batch in batches:
        start, held, size = 0, [], 0
        for i, text in enumerate(batch.column(batch.num_columns - 1).cast(pa.binary()), 1):
            held.append(text.as_py())
            size += len(held[-1])
            if size > TEXT or i == batch.num_rows:
                yield batch.slice(start, i - start), *tokens(held)
                start, held, size = i, [], 0


def ascending(keys: np.ndarray) -> np.ndarray:
    """Places of the keys in ascending order of all but their last bits.

    Places stand in those bits meanwhile, as numbers are sorted several times as fast as places.
    Keys that differ in nothing else may mix.
    """
    places = np.uint64((1 << len(keys).bit_length()) - 1)
    return (np.sort(keys.view(np.uint64) & ~places | np.arange(len(keys), dtype=np.uint64)) & places).view(np.int64)


def numbers(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Numbers of words: from 1 in the order of ``frequent``, whose last entry is no word; rare ones are negative."""
    order = ascending(words)  # neighbours are found fastest
    at = np.empty(len(words), np.int64)
    at[order] = np.searchsorted(frequent[:-1], words[order])
    return np.where(frequent[at] == words, at + 1, (words | RARE).view(np.int64))


def pair_keys(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key of each numbered word with the one before it in its text, and the one before it."""
    before = np.append(START, words[:-1])
    before[np.cumsum(lengths)[:-1]] = START
    turned = before.view(np.uint64)
    keys = (turned << np.uint64(BITS) | turned >> np.uint64(64 - BITS)) ^ words.view(np.uint64)
    return np.where((before < 0) | (words < 0), keys | RARE, keys).view(np.int64), before


def spread(keys: np.ndarray) -> np.ndarray:
    """Keys of words and pairs in the same order, with the small ones of frequent pairs spread over all bits."""
    return np.where(keys < 0, keys, keys << BITS)


def _pair_key() -> Column:
    """The same key of the columns ``before`` and ``word``."""
    before, word = F.col("before"), F.col("word")
    key = F.shiftleft(before, BITS).bitwiseXOR(F.shiftrightunsigned(before, 64 - BITS)).bitwiseXOR(word)
    return F.when((before < 0) | (word < 0), key.bitwiseOR(F.lit(-(1 << 63)))).otherwise(key)


def _counted(docs: DataFrame, keys_of, names: list[str]) -> DataFrame:
    """How often each key occurs in all texts, summed in each task first.

    ``keys_of`` gives, from what ``tokens`` found, the keys of words and the named columns, which follow from the key.
    """
    def count(batches):
        for _, words, lengths in _texts(batches):
            keys, *columns = keys_of(words, lengths)
            order = ascending(keys)
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[order[first]].view(np.int64)) for c in columns),
                 pa.array(np.diff(np.append(first, len(keys))))], [*names, "n"])
    return (docs.select(whole_text()).mapInArrow(count, ", ".join(f"{c} bigint" for c in [*names, "n"]))
            .groupBy(*names).agg(F.sum("n").alias("n")))


def discounts(kinds: dict[int, int]) -> np.ndarray:
    """Katz's Good-Turing discount of each count from 0 to DISCOUNTED.

    ``kinds`` says how many keys have each count.  Where the corpus is too
    small or odd for a valid discount, half an occurrence is taken off.
    """
    out = np.ones(DISCOUNTED + 1)
    common = (DISCOUNTED + 1) * kinds.get(DISCOUNTED + 1, 0) / max(1, kinds.get(1, 0))
    for r in range(1, DISCOUNTED + 1):
        own = (r + 1) * kinds.get(r + 1, 0) / (r * max(1, kinds.get(r, 0)))
        value = (own - common) / (1 - common) if common < 1 else 0
        out[r] = value if 0 < value < 1 else (r - 0.5) / r
    return out


def _kinds(counts: DataFrame) -> dict[int, int]:
    return dict(counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect())


@dataclass
class Model:
    """The part of the model that every executor holds.

    Probabilities of single words follow from their counts: ``discount`` for
    small ones, ``scale`` to sum to one, ``unseen`` for all unknown words together.
    """

    total: int
    distinct: int
    discount: np.ndarray
    scale: float
    unseen: float
    words: np.ndarray
    counts: np.ndarray
    word_values: np.ndarray
    pairs: np.ndarray
    pair_values: np.ndarray

    def base_log(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of single words with half an occurrence added to each."""
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    @property
    def parts(self) -> int:
        """In how many parts rarer words and pairs are looked up."""
        return 1 + self.total // PART


def _held(table: DataFrame, key: str, *columns: str) -> list[np.ndarray]:
    """Columns of a small table in the order of its keys."""
    rows = table.select(key, *columns).toArrow()
    keys = rows[key].to_numpy()
    order = np.argsort(keys)
    return [keys[order], *(rows[c].to_numpy()[order] for c in columns)]


def _looked_up(table: DataFrame, key: str, frequent: DataFrame, rare: DataFrame) -> DataFrame:
    """The table with the columns of the entry for ``key``.

    Half the table or more meets the frequent words, which are few, without a shuffle.
    """
    return table.where(F.col(key) >= 0).join(F.broadcast(frequent), key).unionByName(
        table.where(F.col(key) < 0).join(rare, key))


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all texts in ``docs``, and the values of all its rarer words and all pairs.

    The table has the columns ``key``, ``n`` (the count, negative for a pair)
    and ``value``, what an occurrence adds to a text's score.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/katz-{uuid.uuid4().hex}"
    counts = stored(_counted(docs, lambda words, _: (words, words), ["word"]), f"{folder}/words")
    size = counts.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    kinds = _kinds(counts)
    discount = discounts(kinds)
    lost = sum(n * r * (1 - discount[r]) for r, n in kinds.items() if r <= DISCOUNTED)
    unseen = max(lost, 0.5) / max(size.total, 1) if size.total else 1.0
    scale = (1 - unseen) / max(1e-300, 1 - lost / max(size.total, 1))
    model = Model(size.total, size.distinct, discount, scale, unseen, *[np.zeros(0)] * 5)

    often = F.col("n") >= FREQUENT * size.total
    hashes, times = _held(counts.where(often), "word", "n")
    order = np.argsort(hashes.view(np.uint64))
    model.words, model.counts = np.append(hashes.view(np.uint64)[order], ~np.uint64(0)), times[order]
    rare = counts.where(~often).select(F.col("word").bitwiseOR(F.lit(-(1 << 63))).alias("word"),
                                       F.col("n").alias("of_word"))
    frequent = spark.createDataFrame(pa.table({"word": np.arange(1, len(times) + 1), "of_word": model.counts}))
    words_held = spark.sparkContext.broadcast(model.words)

    def numbered_pairs(words, lengths):
        words = numbers(words, words_held.value)
        keys, before = pair_keys(words, lengths)
        return spread(keys), before, words
    counted = stored(_counted(docs, numbered_pairs, ["before", "word"]), f"{folder}/counted")
    pairs = stored(_looked_up(counted, "word", frequent, rare), f"{folder}/pairs")
    remove_own(spark, f"{folder}/counted")
    kept, alone = _kept(F.col("n"), discounts(_kinds(pairs))), _word_log(F.col("of_word"), model)
    # Something must be left for words that never followed.
    left = F.greatest(1 - F.col("kept") / F.col("seen"), 0.5 / (F.col("seen") + 1))
    contexts = stored(pairs.groupBy("before").agg(
        F.sum("n").alias("seen"), F.sum(kept).alias("kept"), F.sum(F.pow(F.lit(10.0), alone)).alias("known"))
        .select("before", F.log10((1 - left) / F.col("kept")).alias("share"),
                F.log10(left / F.greatest(1 - F.col("known"), F.lit(unseen))).alias("weight")), f"{folder}/contexts")
    # Every text has one start and one end, so the end carries the weight of the start.
    end = int(numbers(np.array([END], np.uint64), model.words)[0])
    weights = contexts.select(F.when(F.col("before") == START, end).otherwise(F.col("before")).alias("word"), "weight")
    value = _word_log(F.col("of_word"), model) + F.col("weight")
    _, model.word_values = _held(weights.where("word >= 0").join(F.broadcast(frequent), "word")
                                 .select("word", value.alias("value")), "word", "value")
    values = stored(
        _looked_up(pairs, "before", contexts.where("before >= 0"), contexts.where("before < 0")).select(
            _pair_key().alias("key"), (-F.col("n")).alias("n"),
            (F.log10(kept) + F.col("share") - F.col("weight") - alone).cast("float").alias("value"))
        .unionByName(rare.join(weights.where("word < 0"), "word").select(
            F.col("word").alias("key"), F.col("of_word").alias("n"), value.cast("float").alias("value"))),
        f"{folder}/values")
    model.pairs, model.pair_values = _held(values.where(-F.col("n") >= FREQUENT * size.total), "key", "value")
    for name in ("words", "pairs", "contexts"):
        remove_own(spark, f"{folder}/{name}")
    return model, values


def pack(values: np.ndarray) -> bytes:
    """Numbers in few bytes: equal bytes of neighbours stand together and are compressed."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(block: bytes, kind: type) -> np.ndarray:
    """The numbers of a packed block."""
    planes = np.frombuffer(zstandard.decompress(block), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


# What a block holds: values of the model, pairs or words of texts, or the texts' own columns and sums so far.
VALUES, PAIRS, WORDS, TEXTS = range(4)
SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
ROW = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                 ("base_score", pa.float64()), ("score", pa.float64())])
BLOCKS = f"part int, kind int, keys binary, first binary, second binary, row bigint, texts array<struct<{SCORES}>>"
BLOCK = pa.schema([("part", pa.int32()), ("kind", pa.int32()), *((c, pa.binary()) for c in ("keys", "first", "second")),
                   ("row", pa.int64()), ("texts", pa.list_(ROW))])
# What is found for the texts of a block, or their own columns; ``row`` is the first text's.
ANSWERS = f"row bigint, places binary, n_known binary, base_score binary, score binary, texts array<struct<{SCORES}>>"
ANSWER = pa.schema([("row", pa.int64()), *((c, pa.binary()) for c in ("places", "n_known", "base_score", "score")),
                    ("texts", pa.list_(ROW))])


def _dealt(kind: int, parts: int, keys: np.ndarray, first: np.ndarray, second: np.ndarray | None = None,
           row: int | None = None) -> Iterator[dict]:
    """One block of sorted keys with their columns for each part of the table."""
    part = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
    order = ascending(spread(keys))
    # Few parts have small numbers, which are sorted fastest.
    order = order[np.argsort(part.astype(np.min_scalar_type(parts))[order], kind="stable")]
    part = part[order]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
    for own in np.split(order, starts[1:]) if len(part) else []:
        yield {"part": int(part[starts[0]]), "kind": kind, "keys": pack(np.diff(keys[own], prepend=0)),
               "first": pack(first[own]), "second": None if second is None else pack(second[own]), "row": row}
        starts = starts[1:]


def answers(docs: DataFrame, model: Model, values: DataFrame) -> DataFrame:
    """What each part of the model adds to the sums of all texts, packed for many texts at once."""
    shared, parts = docs.sparkSession.sparkContext.broadcast(model), model.parts

    def of_model(batches):
        held, size = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append([c.to_numpy() for c in batch.columns])
                size += batch.num_rows
            if held and (batch is None or size >= PACKED):
                yield pa.RecordBatch.from_pylist([*_dealt(VALUES, parts, *map(np.concatenate, zip(*held)))], BLOCK)
                held, size = [], 0

    def of_texts(batches):
        known = shared.value
        for part, words, lengths in _texts(batches):
            words = numbers(words, known.words)
            keys, _ = pair_keys(words, lengths)
            text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
            often, at = words > 0, np.maximum(words, 1) - 1
            order = ascending(spread(keys))
            keys, of_pair = keys[order], text[order]
            place = np.minimum(np.searchsorted(known.pairs, keys), max(0, len(known.pairs) - 1))
            paired = known.pairs[place] == keys if len(known.pairs) else np.zeros(len(keys), bool)

            def summed(texts, what=None):
                return np.bincount(texts, what, len(lengths)).astype(np.int64 if what is None else float)
            row, at = part.column(0)[0].as_py(), at[often]
            own = pa.StructArray.from_arrays([
                part.column(1), pa.array(lengths), pa.array(summed(text[often])),
                pa.array(summed(text[often], known.base_log(known.counts[at]))),
                pa.array(summed(text[often], known.word_values[at])
                         + summed(of_pair[paired], known.pair_values[place[paired]]))], fields=[*ROW])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row % parts], pa.int32()), pa.array([TEXTS], pa.int32()), *[pa.nulls(1, pa.binary())] * 3,
                 pa.array([row]), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)], schema=BLOCK)
            yield pa.RecordBatch.from_pylist([*_dealt(PAIRS, parts, keys[~paired], of_pair[~paired], row=row),
                                              *_dealt(WORDS, parts, words[~often], text[~often], row=row)], BLOCK)

    def answered(batches):
        known, part, table, held = shared.value, None, None, []
        for batch in batches:
            own = batch.filter(batch.column("texts").is_valid())
            yield pa.RecordBatch.from_arrays([own.column("row"), *[pa.nulls(len(own), pa.binary())] * 4,
                                              own.column("texts")], schema=ANSWER)
            for block in batch.filter(batch.column("keys").is_valid()).select(
                    ["part", "kind", "keys", "first", "second", "row"]).to_pylist():
                if block["part"] != part:
                    part, table, held = block["part"], None, []
                keys = np.cumsum(unpack(block["keys"], np.int64))
                if block["kind"] == VALUES:
                    held.append((keys, unpack(block["first"], np.int64), unpack(block["second"], np.float32)))
                    continue
                if table is None:
                    # The last entry stands for whatever has no value.
                    table = [np.concatenate(c) for c in zip(*held, [np.zeros(0, t) for t in "qqf"])]
                    order = np.argsort(table[0], kind="stable")  # the blocks are nearly in order
                    table, held = [np.append(c[order], c.dtype.type(0)) for c in table], []
                at = np.searchsorted(table[0][:-1], keys)
                at[table[0][at] != keys] = len(table[0]) - 1
                found, text = at < len(table[0]) - 1, unpack(block["first"], np.int32)
                times, value = np.bincount(text), table[2][at].astype(float)
                places, answer = np.flatnonzero(times), {}
                if block["kind"] == WORDS:
                    value[~found] = np.log10(known.unseen)
                    answer = {"n_known": pack(np.bincount(text, found)[places].astype(np.int64)),
                              "base_score": pack(np.bincount(text, known.base_log(table[1][at]))[places])}
                answer["score"] = pack(np.bincount(text, value)[places])
                yield pa.RecordBatch.from_pylist([{"row": block["row"], "places": pack(places), **answer}], ANSWER)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), whole_text())
    blocks = values.select("key", "n", "value").mapInArrow(of_model, BLOCKS).unionByName(
        rows.mapInArrow(of_texts, BLOCKS)).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "kind")
    return blocks.mapInArrow(answered, ANSWERS)


def score(docs: DataFrame, model: Model, values: DataFrame) -> DataFrame:
    """log10 probability of every whole text under the model and under single words.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (the end counts as
    one), ``n_known``, ``base_score`` and ``score``.  Null and empty texts are one
    token, the end.  Repeated and null identifiers keep their own rows; other
    columns are ignored.
    """
    def added(found: pa.Table) -> pa.Table:
        own = pa.Table.from_struct_array(found["texts"].drop_null().combine_chunks().flatten())
        sums = {c: own[c].to_numpy().copy() for c in ("n_known", "base_score", "score")}
        for answer in found.filter(pc.is_valid(found["places"])).drop_columns("texts").to_pylist():
            places = unpack(answer["places"], np.int64)
            for name, column in sums.items():
                if answer[name] is not None:
                    column[places] += unpack(answer[name], column.dtype)
        return pa.table({"doc_id": own["doc_id"], "n_tokens": own["n_tokens"], **sums})

    return answers(docs, model, values).groupBy("row").applyInArrow(added, SCORES)


def _kept(seen: Column, discount: np.ndarray) -> Column:
    """Counts after their discount."""
    small = F.element_at(F.array(*(F.lit(float(d)) for d in discount)),
                         (F.least(seen, F.lit(DISCOUNTED)) + 1).cast("int"))
    return F.when(seen <= DISCOUNTED, small).otherwise(1.0) * seen


def _word_log(seen: Column, model: Model) -> Column:
    """log10 probability of single words with these training counts, which aren't 0."""
    return F.log10(_kept(seen, model.discount) * (model.scale / max(1, model.total)))
