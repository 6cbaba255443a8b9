"""Benchmark questions inside documents, also with changed numbers and names.

Numbers, names and units become typed placeholders, so a question keeps its
template when only they change.  Windows of templates are hash-joined; a match
counts when its slots were filled consistently: equal values in the question
stand for equal values in the document.  Unchanged questions are also found
in other capitals and when they are too short to have a telling template.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.llm.tables import whole_text

WINDOW = 8
# Words in a row that must follow a question's template, or all but one of a
# shorter question, and how many of them must be words rather than slots.
LEAST_WORDS = 13
LEAST_PLAIN = 5
# Questions that are sent to the executors at once; more take several passes.
BLOCK_ITEMS = 20_000
REMEMBERED = 400_000

# Letters of scripts that put no space between words: Thai to Burmese, Khmer,
# kana and Chinese characters.  About two of them say as much as a word.
SPACELESS = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff])")
LETTERS_PER_WORD = 2
ENDS = ".!?:。！？："
NUMBER = re.compile(r"[+-]?\d[\d.,:/]*\w{0,2}")
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons lb lbs "
    "pound pounds ounce ounces ml l liter liters litre litres gallon gallons second seconds minute "
    "minutes hour hours day days week weeks month months year years percent dollar dollars cent "
    "cents euro euros degree degrees".split())
UNIT_SIGNS = frozenset("%$€£°")
PLAIN, NAME, SLOT = 0, 1, 2
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(dict):
    """For each word seen lately its hash with and without placeholder, kind and whether a sentence ends after it.

    A capital at the start of a sentence may begin a name, so every capitalised
    word has a placeholder, wherever it stands.
    """

    def __missing__(self, word: str) -> tuple[int, int, int, bool]:
        core = word.strip("\"'()[]{}<>.,;:!?*#&|-_$%€£°。，、；：！？「」『』（）《》“”‘’")
        kind, form = PLAIN, core.lower()
        own = form or word
        if NUMBER.fullmatch(core):
            kind, form = SLOT, "\0number"
        elif form in UNITS or (not core and UNIT_SIGNS & set(word)):
            kind, form = SLOT, "\0unit"
        elif core[:1].isupper() and core[1:].islower():
            kind, form = NAME, "\0name"
        entry = (xxhash.xxh64_intdigest(form) if form else 0, xxhash.xxh64_intdigest(own), kind, word[-1] in ENDS)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = entry
        return entry


_WORDS = Words()


@dataclass
class Template:
    """A text's words as hashes, with placeholders where ``slots`` is true.

    ``first`` marks the capitalised words at the start of a sentence: unless
    they are changed, they are words like others.  ``own`` has the hashes of
    the words themselves, and ``letters`` says that some are single letters of a
    script without spaces.
    """

    hashes: np.ndarray
    own: np.ndarray
    slots: np.ndarray
    first: np.ndarray
    places: np.ndarray
    words: list[str]
    letters: bool

    @classmethod
    def of(cls, text: str) -> Template:
        letters = not text.isascii() and SPACELESS.search(text) is not None
        words = (SPACELESS.sub(r" \1 ", text) if letters else text).split()
        if not words:
            return cls(*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, bool)] * 2, np.zeros(0, int), words, letters)
        hashes, own, kinds, ends = zip(*map(_WORDS.__getitem__, words))
        hashes, own, kinds = np.array(hashes, np.uint64), np.array(own, np.uint64), np.array(kinds, np.int8)
        first = (kinds == NAME) & np.array((True, *ends[:-1]))
        places = np.flatnonzero(hashes)
        return cls(hashes[places], own[places], (kinds != PLAIN)[places], first[places], places, words, letters)

    def least(self, words: int) -> int:
        """How many of a question's parts say as much as so many words."""
        return words * LETTERS_PER_WORD if self.letters else words

    def telling(self) -> bool:
        """Whether enough words stay when numbers, names and units are replaced."""
        return (~self.slots | self.first).sum() >= self.least(LEAST_PLAIN)

    def alone(self, start: int, length: int) -> bool:
        """Whether a run of words is a sentence or a text by itself."""
        end = start + length
        after = self.places[end] if end < len(self.places) else len(self.words)
        before = self.places[start]
        return bool((before == 0 or self.words[before - 1][-1] in ENDS)
                    and (after == len(self.words) or self.words[after - 1][-1] in ENDS))

    def filling(self, start: int, length: int) -> list[str]:
        """The values in the slots of a run of words."""
        at = start + np.flatnonzero(self.slots[start:start + length])
        return [self.words[i].strip(".,;:!?\"'()").lower() for i in self.places[at]]


def windows(hashes: np.ndarray, widths: set[int]):
    """For each width, a hash of each run of so many words."""
    out = np.zeros(len(hashes), np.uint64)
    for width in range(1, min(max(widths, default=0), len(hashes)) + 1):
        out = (out[:len(hashes) - width + 1] ^ hashes[width - 1:]) * MIX
        out ^= out >> np.uint64(29)
        if width in widths:
            yield width, out


@dataclass
class Questions:
    """Benchmark questions, indexed by the hashes of windows of their templates and of their words."""

    ids: list[int]
    templates: list[Template]
    tables: dict[bool, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]] = field(default_factory=dict)

    def __post_init__(self):
        for exact in (False, True):
            found: dict[int, list] = {}
            for i, template in enumerate(self.templates):
                size = len(template.hashes)
                if template.telling():
                    # All but one word of a short question are enough.
                    width = min(WINDOW, max(LEAST_PLAIN, size - 1))
                elif exact and (~template.slots | template.first).any():
                    width = min(WINDOW, size)
                else:
                    continue
                for _, hashes in windows(template.own if exact else template.hashes, {width}):
                    found.setdefault(width, []).append(
                        (hashes, np.full(len(hashes), i), np.arange(len(hashes))))
            self.tables[exact] = {}
            for width, parts in found.items():
                hashes, items, starts = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(hashes, kind="stable")
                self.tables[exact][width] = hashes[order], items[order], starts[order]

    def leaks(self, text: str) -> list[tuple[int, int, int, bool]]:
        """Questions found in a text: id, first word, number of words, same values."""
        template, out = Template.of(text), {}
        for exact, tables in self.tables.items():
            self._search(template, exact, tables, out)
        return sorted(out.values())

    def _search(self, template: Template, exact: bool, tables: dict, out: dict) -> None:
        for width, own in windows(template.own if exact else template.hashes, set(tables)):
            hashes, items, starts = tables[width]
            low = np.searchsorted(hashes, own)
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == own)
            if not len(hit):
                continue
            sizes = np.searchsorted(hashes, own[hit], "right") - low[hit]
            here = np.repeat(hit, sizes)
            there = np.repeat(low[hit] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(here))
            item, shift = items[there], here - starts[there]
            order = np.lexsort((here, shift, item))
            item, shift, here = item[order], shift[order], here[order]
            new = np.flatnonzero(np.append(True, (np.diff(item) != 0) | (np.diff(shift) != 0)
                                           | (np.diff(here) != 1)))
            for first, last in zip(new, np.append(new[1:], len(here)) - 1):
                found = self._checked(template, int(item[first]), int(here[first]),
                                      int(here[last] - here[first]) + width, int(shift[first]), exact)
                if found:
                    out.setdefault(found[0], found)

    def _checked(self, doc: Template, item: int, start: int, length: int, shift: int, exact: bool):
        question = self.templates[item]
        if not question.telling():
            whole = exact and length == len(question.hashes) and (
                length >= question.least(LEAST_PLAIN) or doc.alone(start, length))
            return (self.ids[item], int(doc.places[start]), length, True) if whole else None
        if length < min(question.least(LEAST_WORDS), len(question.hashes) - 1):
            return None
        run = slice(start - shift, start - shift + length)
        if exact:
            enough = (~question.slots | question.first)[run].sum() >= question.least(LEAST_PLAIN)
            return (self.ids[item], int(doc.places[start]), length, True) if enough else None
        asked, given = question.filling(start - shift, length), doc.filling(start, length)
        unchanged = np.array([a == g for a, g in zip(asked, given)], bool)
        plain = (~question.slots[run]).sum() + (question.first[run][question.slots[run]] & unchanged).sum()
        if plain < question.least(LEAST_PLAIN):
            return None
        if len(set(zip(asked, given))) > len(set(asked)):
            return None
        return self.ids[item], int(doc.places[start]), length, asked == given


def _questions(benchmark: DataFrame):
    """The benchmark in blocks of bounded size, each on every executor."""
    rows = (benchmark.where("text is not null and item_id is not null")
            .select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("text")))
    items, templates = [], []
    send = benchmark.sparkSession.sparkContext.broadcast
    for row in rows.toLocalIterator():
        items.append(row["item_id"])
        templates.append(Template.of(row["text"]))
        if len(items) == BLOCK_ITEMS:
            yield send(Questions(items, templates))
            items, templates = [], []
    yield send(Questions(items, templates))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark question found in each whole document.

    Returns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``verbatim``
    (false if numbers, names or units were changed), once for each pair of
    document row and question.  Null and empty texts hold no questions.  Questions with
    fewer than LEAST_PLAIN plain words are found where they stand unchanged, and
    those of fewer words in all where they are a sentence by themselves; numbers
    alone are no question.  Empty tables give an empty result; other columns are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text())
    names = ["doc_id", "item_id", "first_word", "n_words", "verbatim"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]

    def search(questions):
        def found(batches):
            for batch in batches:
                made = [(i, *leak) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))
                        for leak in questions.value.leaks(t.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([m[k] for m in made], kind) for k, kind in enumerate(kinds)], names)
        return rows.mapInArrow(found, "doc_id bigint, item_id bigint, first_word bigint, "
                                      "n_words bigint, verbatim boolean")

    first, *more = (search(q) for q in _questions(benchmark))
    for other in more:
        first = first.unionByName(other)
    return first


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark questions, with all their columns."""
    place = docs.columns.index("text")

    def without(questions):
        def clean(batches):
            for batch in batches:
                yield batch.filter(pa.array([not questions.value.leaks(t.as_py() or "")
                                             for t in batch.column(place)], pa.bool_()))
        return clean

    for questions in _questions(benchmark):
        docs = docs.mapInArrow(without(questions), docs.schema)
    return docs
