"""Removes passages that an earlier document holds already, byte by byte.

Every string of LENGTH bytes belongs to the smallest hash of the short strings
in it, its anchor; equal strings have equal anchors.  So texts around anchors
that occur in one text only are left aside, and the others meet by anchor.
There the common prefixes of all suffixes are derived breadth-first from a
Burrows-Wheeler transform, in increasing length, up to LENGTH.

Copies of a whole text repeat everything the first of them holds and add
nothing, so only distinct texts are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.llm.tables import whole_text

LENGTH = 50
# Long enough that few anchors are common phrases.
ANCHOR = 20
# Bytes of text that a task transforms at once, few enough for the processor's
# cache; one anchor's distinct texts stay together.
BLOCK = 1 << 18
LOW = np.uint64(0xFFFFFFFF)
LAST = (1 << 63) - 1


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes, and the first start and the number of starts of the strings they own."""
    count = len(text) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3
    packed = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        packed = packed[:-step] << np.uint64(8 * step) | packed[step:]
    hashes = np.zeros(len(text) - ANCHOR + 1, np.uint64)
    for at in (0, 8, ANCHOR - 8):
        hashes = (hashes ^ packed[at:at + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    # The smallest hash in each window; of equal ones the first.
    least = hashes & ~LOW | np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, length - ANCHOR + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    place = (least & LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    # 48 bits do: anchors that share a hash by chance are only compared in vain.
    return (hashes[place[first]] >> np.uint64(16)).view(np.int64), first, np.diff(np.append(first, count))


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's rank among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return order, rank


def equal_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether its first ``length`` symbols differ from the last one's.

    ``text`` holds symbols from 1 on, and 0 between texts.  Intervals of the
    suffix order grow by one symbol to the left in each round; where one ends
    first, the neighbours' common prefix has the length of that round.
    """
    n = len(text)
    # Seven symbols of nine bits fit in a number; from there on lengths double.
    step = 7
    padded = np.append(text.astype(np.int64), np.zeros(step, np.int64))
    rank = np.zeros(n, np.int64)
    for at in range(step):
        rank = rank << 9 | padded[at:at + n]
    order, rank = _ranked(rank)
    while step < length:
        order, rank = _ranked(rank << 32 | np.append(rank[step:], np.zeros(min(step, n), np.int64)))
        step *= 2
    before = text[order - 1].astype(np.int64)
    # Where each row's suffix goes when it takes the symbol before it.
    to = np.empty(n, np.int64)
    to[np.argsort(before.astype(np.int16), kind="stable")] = np.arange(n)
    new = np.zeros(n + 1, bool)
    new[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        of = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(of)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        real = before[rows] > 0
        _, first, counts = np.unique(of[real] << 9 | before[rows[real]], return_index=True, return_counts=True)
        low = to[rows[real][first]]
        high = low + counts
        # The whole text's end may be new for no interval but must spread once.
        fresh = ~new[high] | (high == n) & (counts > 1)
        new[high] = True
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
    return order, new[:-1]


def _earlier(frames, length: int):
    """Spans of the strings that occur in a document with a smaller identifier.

    Rows arrive sorted by anchor, context and identifier.
    """
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        # Where all texts around an anchor are equal, the first holds all their strings.
        contexts, keys = rows["context"].to_numpy(), rows["anchor"].to_numpy()
        ends = np.append(keys[1:] != keys[:-1], True)
        starts = np.append(True, ends[:-1])
        sizes = np.diff(np.flatnonzero(np.append(starts, True)))
        alone = np.repeat((contexts[starts] == contexts[ends]).astype(bool), sizes)
        first_id = np.repeat(rows["doc_id"].to_numpy()[starts], sizes)
        again = rows[alone & (first_id < rows["doc_id"])]
        spans = pd.DataFrame({"doc_id": again["doc_id"], "digest": again["digest"], "start": again["first"],
                              "end": again["first"] + again["context"].str.len()})
        varied = rows[~alone].reset_index(drop=True)
        return pd.concat([spans, compare(varied)]) if len(varied) else spans

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        contexts, ids = rows["context"].to_numpy(), rows["doc_id"].to_numpy(np.int64)
        new = np.append(True, contexts[1:] != contexts[:-1])
        distinct, of = contexts[new], np.cumsum(new) - 1
        sizes = np.array([len(c) for c in distinct])
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.frombuffer(b"\0".join([*distinct, b""]), np.uint8).astype(np.int64) + 1
        text[starts + sizes] = 0
        owner = np.repeat(np.arange(len(distinct)), sizes + 1)
        order, differs = equal_strings(text, length)
        whole = (starts + sizes - length)[owner[order]] >= order
        least = np.where(whole, ids[new][owner[order]], LAST)
        groups = np.flatnonzero(differs)
        first_id = np.empty(len(text), np.int64)
        first_id[order] = np.repeat(np.minimum.reduceat(least, groups), np.diff(np.append(groups, len(text))))
        # Each row's own strings, compared with the earliest holder of each.
        counts = sizes[of] - length + 1
        row = np.repeat(np.arange(len(rows)), counts)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = first_id[starts[of][row] + shift] < ids[row]
        row, shift = row[found], shift[found]
        if not len(row):
            return rows.iloc[:0][["doc_id", "digest"]].assign(start=0, end=0)
        cut = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(shift) != 1)))
        last = np.append(cut[1:], len(row)) - 1
        at = rows["first"].to_numpy(np.int64)[row[cut]]
        return pd.DataFrame({"doc_id": ids[row[cut]], "digest": rows["digest"].to_numpy()[row[cut]],
                             "start": at + shift[cut], "end": at + shift[last] + length})

    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += int(frame["context"].str.len().sum())
        if size > BLOCK:
            rows = pd.concat(held, ignore_index=True)
            last = (rows["anchor"] == rows["anchor"].iloc[-1]).to_numpy()
            if not last.all():
                yield solve(rows[~last].reset_index(drop=True))
            held = [rows[last]]
            size = 0
    if held and sum(map(len, held)):
        yield solve(pd.concat(held, ignore_index=True))


def _shared(batches):
    """Anchors that occur in several texts, with each text; rows arrive sorted by anchor."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        keys = table.column("anchor").to_numpy()
        end = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        yield from _several(table.slice(0, end))
        held = table.slice(end)
    if held is not None:
        yield from _several(held)


def _several(table: pa.Table):
    if not table.num_rows:
        return
    keys, digests = table.column("anchor").to_numpy(), table.column("digest").combine_chunks()
    starts = np.append(True, keys[1:] != keys[:-1])
    first = np.flatnonzero(starts)
    changes = pc.not_equal(digests[1:], digests[:-1]).to_numpy(zero_copy_only=False)
    several = np.logical_or.reduceat(np.append(False, changes) & ~starts, first)
    keep = np.repeat(several, np.diff(np.append(first, len(keys))))
    yield from table.filter(pa.array(keep)).combine_chunks().to_batches()


def _packed(batches):
    """The rows with their text compressed, which halves what is shuffled."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = pa.array([pack(text) for text in batch.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), texts],
                                         ["doc_id", "digest", "packed"])


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes that earlier documents hold already.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also starts
    in a document with a smaller ``doc_id``.  Returns ``doc_id``, ``kept``
    (binary), ``n_bytes``, ``n_removed`` and ``n_spans``, the removed runs.  Null
    texts count as empty.  Null identifiers come after all others and, like rows
    that repeat an identifier, remove nothing from each other.  An empty table
    gives an empty result; other columns are ignored.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    text = whole_text()
    # Never null, so that joins add no filter that would keep Spark from sharing the shuffle.
    digest = F.coalesce(F.unhex(F.substring(F.sha2(text, 256), 1, 24)), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("own_id"),
                       F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc_id"),
                       digest.alias("digest"), text.alias("text"))
    # Used whole in three places, so that Spark shuffles the texts once.
    texts = (rows.select("doc_id", "digest", F.col("text").cast("binary").alias("text"))
             .mapInArrow(_packed, "doc_id bigint, digest binary NOT NULL, packed binary")
             .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.max("packed").alias("packed")))

    def places(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for digest, packed in zip(batch.column("digest"), batch.column("packed")):
                keys = np.unique(anchors(unpack(packed.as_py()), length)[0])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.repeat(digest, len(keys))], ["anchor", "digest"])

    place = "anchor bigint, digest binary"
    shared = (texts.mapInArrow(places, place)
              .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_shared, place)
              .groupBy("digest").agg(F.collect_list("anchor").alias("anchors")))

    def contexts(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for digest, doc_id, packed, found in zip(*map(batch.column, ("digest", "doc_id", "packed", "anchors"))):
                data = unpack(packed.as_py())
                keys, first, count = anchors(data, length)
                held = np.isin(keys, found.values.to_numpy())
                keys, first, count = keys[held], first[held], count[held]
                parts = [data[a:a + n + length - 1] for a, n in zip(first.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.repeat(doc_id, len(keys)), pa.repeat(digest, len(keys)),
                     pa.array(first.astype(np.int32)), pa.array(parts, pa.binary())],
                    ["anchor", "doc_id", "digest", "first", "context"])

    spans = (texts.join(shared, "digest")
             .mapInArrow(contexts, "anchor bigint, doc_id bigint, digest binary, first int, context binary")
             .repartition("anchor").sortWithinPartitions("anchor", "context", "doc_id")
             .mapInPandas(lambda frames: _earlier(frames, length),
                          "doc_id bigint, digest binary, start bigint, end bigint")
             .groupBy("digest").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed, spans in zip(batch.column("packed"), batch.column("spans")):
                data = unpack(packed.as_py())
                gone = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    np.add.at(gone, spans.values.field(0).to_numpy(), 1)
                    np.add.at(gone, spans.values.field(1).to_numpy(), -1)
                gone = np.cumsum(gone)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((kept, len(data), len(data) - len(kept), runs))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("own_id"), *(pa.array([o[i] for o in out], k) for i, k in enumerate(kinds))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    size = F.octet_length("text").cast("bigint")
    ids = rows.select("own_id", "doc_id", "digest", size.alias("n_bytes"),
                      F.when(size < length, F.col("text")).alias("short"))
    ids = ids.join(ids.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "digest")
    first = (ids.where("doc_id = first_id").select("digest", "own_id").join(texts, "digest")
             .join(spans, "digest", "left")
             .mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"))
    # A later copy goes as a whole, unless it is too short to hold any string.
    whole = F.col("short").isNull()
    copies = ids.where("doc_id > first_id").select(
        F.col("own_id").alias("doc_id"), F.coalesce("short", F.lit("")).cast("binary").alias("kept"), "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(0).alias("n_removed"), whole.cast("bigint").alias("n_spans"))
    return first.unionByName(copies)
