"""Language identification with Kneser-Ney character models.

Every language has an interpolated Kneser-Ney model of character 4-grams.  All
models share one sorted array of packed n-grams per order, with a column of
log-probabilities for each language, so one binary search scores a character
in all languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonscope.llm.tables import whole_text

ORDER = 4
# Rows per language, in expectation, that models are fitted on.
ROWS_PER_LANGUAGE = 1_000
UNDETERMINED = "und"
# A text is foreign when it fits its language so many times worse than this
# share of the language's texts do; the others may be noise or mislabelled.
FOREIGN = 1.5
TYPICAL = 0.9
BITS = np.uint64(16)
EDGE = 1  # what stands for anything between words
STEP = 1 << 19


def _letter_table() -> np.ndarray:
    """For every code point, its lower-case letter's code point, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if not 0xD800 <= c < 0xE000 and (ch := chr(c)).isalpha():
            low = ch.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


_LETTERS: list[np.ndarray] = []


def letters(text: str) -> np.ndarray:
    """A text's letters in lower case, with one EDGE for each stretch of others."""
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    found = _LETTERS[0][np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    if not found.any():
        return found[:0]
    found = np.concatenate([found, [0]]).astype(np.uint32)
    keep = (found != 0) | np.concatenate([[False], found[:-1] != 0])
    found = found[keep]
    found[found == 0] = EDGE
    return found


def packed(symbols: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each symbol; before the text stand EDGEs."""
    padded = np.concatenate([np.full(order - 1, EDGE, np.uint64), symbols.astype(np.uint64)])
    grams = np.zeros(len(symbols), np.uint64)
    for i in range(order):
        grams = (grams << BITS) | padded[i:i + len(symbols)]
    return grams


@dataclass
class CharModels:
    """Models of all languages; ``slack`` says for each when a text is not in it."""

    languages: list[str]
    alphabet: np.ndarray
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    slack: np.ndarray | None = None

    def symbols(self, text: str) -> np.ndarray:
        """Positions in the alphabet: 0 for an unknown letter, 1 for an edge."""
        found = letters(text)
        at = np.minimum(np.searchsorted(self.alphabet, found), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == found, at, 0)

    def log_probabilities(self, grams: np.ndarray, level: int = ORDER) -> np.ndarray:
        """Natural log-probability of each n-gram's last symbol, by language."""
        if level == 0:
            return np.full((len(grams), len(self.languages)), -np.log(len(self.alphabet) + 1.0),
                           np.float32)
        table = self.grams[level - 1]
        at = np.minimum(np.searchsorted(table, grams), len(table) - 1)
        out = self.logs[level - 1][at]
        missing = np.flatnonzero(table[at] != grams)
        if len(missing):
            rest = grams[missing]
            lower = rest & np.uint64((1 << 16 * (level - 1)) - 1)
            out[missing] = self.log_probabilities(lower, level - 1) + self._weight(rest >> BITS, level)
        return out

    def _weight(self, context: np.ndarray, level: int) -> np.ndarray:
        table = self.contexts[level - 1]
        at = np.minimum(np.searchsorted(table, context), len(table) - 1)
        return np.where((table[at] == context)[:, None], self.backoff[level - 1][at], np.float32(0))

    def entropy(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per symbol in each language, and the number of symbols."""
        symbols = self.symbols(text)
        total = np.zeros(len(self.languages))
        grams = packed(symbols)
        for start in range(0, len(grams), STEP):
            total -= self.log_probabilities(grams[start:start + STEP]).sum(axis=0, dtype=np.float64)
        return total / max(1, len(symbols)), len(symbols)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language of the lowest cross-entropy, its share of belief, and whether it fits.

        The share is a softmax over the languages' log-likelihoods, tempered by
        the square root of the length since neighbouring characters depend on
        each other.  A text without letters is undetermined and doesn't fit.
        """
        entropy, length = self.entropy(text or "") if self.languages else (None, 0)
        if not length:
            return UNDETERMINED, 0.0, False
        best = int(entropy.argmin())
        score = 1 / np.exp((entropy[best] - entropy) * np.sqrt(length)).sum()
        return self.languages[best], float(score), bool(
            self.slack is None or entropy[best] <= self.slack[best] * (1 + 10 / np.sqrt(length)))


def build_models(counts: pd.DataFrame, alphabet: np.ndarray) -> CharModels:
    """Interpolated Kneser-Ney models from counted 4-grams of each language.

    ``counts`` has ``lang``, ``gram`` (packed) and ``n``.  Lower orders count the
    distinct symbols seen before an n-gram, as the method asks.  Each order's
    discount follows from how many n-grams were counted once and twice.
    """
    languages = sorted(counts["lang"].unique())
    column = np.searchsorted(languages, counts["lang"].to_numpy())
    grams, at = np.unique(counts["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    seen = np.zeros((len(grams), len(languages)))
    np.add.at(seen, (at, column), counts["n"].to_numpy())
    levels = [(grams, seen)]
    for level in range(ORDER - 1, 0, -1):
        lower, at = np.unique(levels[0][0] & np.uint64((1 << 16 * level) - 1), return_inverse=True)
        seen = np.zeros((len(lower), len(languages)))
        np.add.at(seen, at, levels[0][1] > 0)
        levels.insert(0, (lower, seen))
    models = CharModels(list(map(str, languages)), alphabet, [], [], [], [])
    for level, (grams, seen) in enumerate(levels, 1):
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, first, at = np.unique(grams >> BITS, return_index=True, return_inverse=True)
        total = np.add.reduceat(seen, first)
        kinds = np.add.reduceat((seen > 0).astype(float), first)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(models.log_probabilities(grams & np.uint64((1 << 16 * (level - 1)) - 1),
                                                level - 1).astype(np.float64))
        own = np.maximum(seen - discount, 0) / np.maximum(total, 1)[at]
        models.grams.append(grams)
        models.logs.append(np.log(own + weight[at] * lower).astype(np.float32))
        models.contexts.append(contexts)
        models.backoff.append(np.log(weight).astype(np.float32))
    return models


def _sampled(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """About so many rows of each language, chosen by a hash of the text."""
    sizes = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(float(rows_per_language)) / F.col("count"))
    return (labelled.join(F.broadcast(sizes), "lang")
            .where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_003)) < share * 1_000_003))


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> CharModels:
    """Models of the languages in ``lang``, from whole texts.

    Uses about ``rows_per_language`` rows of each language, which bounds what
    reaches the driver.  Rows with a null text or language, or no letters, teach
    nothing.  One row in five only calibrates: ``slack`` is set so that a text
    counts as foreign when it fits its best model much worse than most of those
    that fit the same model best.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = _sampled(rows, rows_per_language).select("text", "lang").checkpoint()

    def alphabet_of(batches):
        found = [np.zeros(0, np.uint32)]
        for batch in batches:
            found += [np.unique(letters(t.as_py())) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.unique(np.concatenate(found)).astype(np.int32))], ["letter"])

    seen = sample.select("text").mapInArrow(alphabet_of, "letter int").distinct().toPandas()["letter"]
    known = np.sort(seen[seen > EDGE].to_numpy(np.uint32))[:(1 << 16) - 2]
    alphabet = np.concatenate([[0, EDGE], known]).astype(np.uint32)
    blank = CharModels([], alphabet, [], [], [], [])

    def count(batches):
        for batch in batches:
            for lang, part in batch.to_pandas().groupby("lang"):
                grams, n = np.unique(np.concatenate(
                    [packed(blank.symbols(t)) for t in part["text"]]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(grams.view(np.int64)),
                     pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = (sample.where(~aside).select("text", "lang")
              .mapInArrow(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return blank
    models = build_models(counts, alphabet)
    shared = _on_executors(labelled, models)

    def fitted(batches):
        for batch in batches:
            made = [shared.value.entropy(t.as_py()) for t in batch.column(0)]
            best = [(int(e.argmin()), float(e.min()) / (1 + 10 / np.sqrt(n))) for e, n in made if n]
            yield pa.RecordBatch.from_arrays([pa.array([b[0] for b in best], pa.int32()),
                                              pa.array([b[1] for b in best], pa.float64())], ["best", "entropy"])

    typical = (sample.where(aside).select("text").mapInArrow(fitted, "best int, entropy double")
               .groupBy("best").agg(F.percentile("entropy", F.lit(TYPICAL)).alias("entropy")).collect())
    if typical:
        # A language without texts to calibrate it is as lenient as the most lenient one.
        models.slack = np.full(len(models.languages), FOREIGN * max(r.entropy for r in typical))
        for row in typical:
            models.slack[row.best] = FOREIGN * row.entropy
    return models


def _on_executors(docs: DataFrame, value):
    """The fitted models on every executor; their size is bounded by the sample."""
    return docs.sparkSession.sparkContext.broadcast(value)


def identify(docs: DataFrame, models: CharModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``fits`` for every whole text.

    Texts that are null or have no letter are ``und`` with score 0.  ``fits`` is
    false for them and for texts unlike every language the models know.
    """
    shared = _on_executors(docs, models)

    def predict(batches):
        for batch in batches:
            made = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([m[0] for m in made], pa.string()),
                 pa.array([m[1] for m in made], pa.float64()),
                 pa.array([m[2] for m in made], pa.bool_())],
                ["doc_id", "lang_pred", "score", "fits"])

    return docs.select(F.col("doc_id").cast("bigint"), whole_text()).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, fits boolean")




def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents written in a language that the labelled ones among them teach.

    All of them stay if none teaches a language.
    """
    models = fit(docs)
    if not models.languages:
        return docs
    shared = _on_executors(docs, models)
    place = docs.columns.index("text")

    def kept(batches):
        for batch in batches:
            yield batch.filter(pa.array([shared.value.predict(t.as_py())[2]
                                         for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
