"""Byte-pair encoding as a bounded-lookahead transducer, and its inverse.

A merge can change tokens to its left only through a chain of later merges, so
the merge list itself limits how far new text reaches back.  That reach is
computed once; while a long piece streams through, tokens that lie further
back than it are final and leave the buffer.
"""

from __future__ import annotations

import codecs
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.llm.tables import whole_text

# How byte-level tokenizers cut text before merging: contractions, words,
# numbers and symbol runs with one leading space, then white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+|"
    r" ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A single space between two visible characters always starts a new piece.
SAFE_CUT = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
BLOCK = 1 << 16
# Pieces whose tokens a worker remembers (about 250 bytes each).
REMEMBERED = 1_000_000
NEVER = 1 << 60


class Pieces(dict):
    """Tokens of the pieces seen lately; others are worked out when asked for."""

    def __init__(self, tokens_of):
        super().__init__()
        self.tokens_of = tokens_of

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.tokens_of(piece.encode()))
        if len(piece) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take,
    in order, the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Merges and vocabulary of a byte-level BPE file in the JSON format."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = byte_letters()
        vocabulary = model["model"]["vocab"]
        as_bytes = {t: bytes(letters[c] for c in t) for t in vocabulary}
        added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.bytes_of = {i: as_bytes[t] for t, i in vocabulary.items()}
        self.bytes_of |= {i: t.encode() for t, i in added.items()}
        self.added = added
        self.added_pattern = regex.compile(
            "|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.byte_ids = [0] * 256
        for token, i in vocabulary.items():
            if len(token) == 1:
                self.byte_ids[letters[token]] = i
        # Rank of each merge, by its left token shifted by 32 bits and its right one.
        self.merges: dict[int, int] = {}
        self.merged = []
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.lookahead = self._lookahead()
        self.pieces = Pieces(self.stream)

    def _lookahead(self) -> int:
        """How many bytes back from its end a text's tokens can still change.

        New text can merge with the last token; what that yields, or leaves
        undone, can start the right half of a later merge, and so on.  The
        longest such chain, in bytes, is the lookahead.
        """
        left_part: dict[int, int] = {}
        reach: dict[int, int] = defaultdict(int)
        longest = 0
        for pair, whole in zip(self.merges, self.merged):
            left, right = pair >> 32, pair & 0xFFFFFFFF
            start, before = right, reach[right]
            while start in left_part:
                start = left_part[start]
                before = max(before, reach[start])
            span = len(self.bytes_of[left]) + before
            reach[left] = max(reach[left], span)
            left_part.setdefault(whole, left)
            longest = max(longest, span)
        return longest

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a short byte string: always the earliest merge in the list."""
        rank, merged = self.merges.get, self.merged
        ids = [self.byte_ids[b] for b in data]
        ranks = [rank(a << 32 | b, NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            ids[at] = merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(ids[at - 1] << 32 | ids[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(ids[at] << 32 | ids[at + 1], NEVER)
        return ids

    def stream(self, data: bytes, step: int = 1024) -> Iterator[int]:
        """Tokens of a byte string of any length, each as soon as it is final."""
        if len(data) <= step + self.lookahead:
            yield from self.merge(data)
            return
        start, end = 0, 0
        while end < len(data):
            end = min(len(data), max(end, start + self.lookahead) + step)
            stable = end - self.lookahead if end < len(data) else end
            for token in self.merge(data[start:end]):
                size = len(self.bytes_of[token])
                if start + size > stable:
                    break
                start += size
                yield token

    def encode(self, text: str) -> Iterator[int]:
        """Tokens of a text, block by block; added tokens in it stand for themselves."""
        start = 0
        for found in self.added_pattern.finditer(text) if self.added_pattern else ():
            yield from self._plain(text, start, found.start())
            yield self.added[found[0]]
            start = found.end()
        yield from self._plain(text, start, len(text))

    def _plain(self, text: str, start: int, end: int) -> Iterator[int]:
        while start < end:
            cut = SAFE_CUT.search(text, start + BLOCK, end) if end - start > BLOCK else None
            stop = cut.start() if cut else end
            yield from chain.from_iterable(
                map(self.pieces.__getitem__, PIECES.findall(text[start:stop])))
            start = stop

    def decode(self, ids: Iterable[int]) -> str:
        """Text of a token sequence, by a byte-to-text state machine.

        A character whose bytes are spread over tokens appears once its last
        byte is there; bytes that are no UTF-8 become U+FFFD.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids, out = iter(ids), []
        while block := b"".join(map(self.bytes_of.__getitem__, islice(ids, BLOCK))):
            out.append(state.decode(block))
        return "".join([*out, state.decode(b"", final=True)])


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    return Tokenizer(spec)


def _in_blocks(batches, spec, columns, values_of):
    """Passes the first column through and adds what ``values_of`` makes of the
    second, in small batches so that a worker holds few token lists."""
    tokenizer = _tokenizer(spec.value)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            made = [values_of(tokenizer, v) for v in part.column(1).to_pylist()]
            arrays = [pa.array([m[i] for m in made], kind) for i, (_, kind) in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays],
                                             ["doc_id", *(name for name, _ in columns)])


def _spec(docs: DataFrame, tokenizer_file: str):
    """The vocabulary file, read once and sent to the executors (a few MB)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text, null counting as empty.

    With ``decoded`` the column ``text`` holds the tokens' text again.  An empty
    text has no tokens.  Rows with equal or null identifiers are kept apart;
    other columns are ignored.
    """
    spec = _spec(docs, tokenizer_file)
    columns = [("token_ids", pa.list_(pa.int32()))] + [("text", pa.string())] * decoded

    def values_of(tokenizer: Tokenizer, text: str) -> tuple:
        ids = list(tokenizer.encode(text))
        return (ids, tokenizer.decode(ids)) if decoded else (ids,)

    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    return rows.mapInArrow(lambda batches: _in_blocks(batches, spec, columns, values_of),
                           "doc_id bigint, token_ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``token_ids``; null ids give an empty text."""
    spec = _spec(encoded, tokenizer_file)
    rows = encoded.select(F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<int>"))
    return rows.mapInArrow(
        lambda batches: _in_blocks(batches, spec, [("text", pa.string())],
                                   lambda tokenizer, ids: (tokenizer.decode(ids or ()),)),
        "doc_id bigint, text string")
