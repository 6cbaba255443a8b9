"""Near-duplicate documents: SimHash fingerprints joined on binary tries.

Fingerprints within a few bits of each other agree in at least one of several
blocks of bits.  Each block in turn becomes the top of a binary trie, so all
pairs worth looking at hang below one common node, and the nodes are spread
over the cluster.  Below them pairs of trie nodes are walked down together,
adding up differing bits, and dropped once they differ in too many.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonscope.llm.tables import whole_text, with_row_keys
from lessonscope.operators.components import connected_components
from lessonscope.session import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
# Fingerprints below a pair of trie nodes that one task may hold; larger pairs
# are first replaced by the pairs SPLIT_BITS levels further down.
NODE_LIMIT = 20_000
SPLIT_BITS = 4
# Node pairs that a task walks down at once.
WALK = 1 << 18
BLOCK = 1 << 16


def simhash(text: str, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes.  Only A-Z
    are lower-cased and only ASCII white space parts words.  A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(width, len(words)))]
    count = len(parts[-1]) if len(words) >= width else 1
    shingles = map(b" ".join, zip(*parts))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), shingles)
    totals = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        some = np.fromiter(hashes, "<u8", min(BLOCK, count - start))
        totals += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(totals * 2 > count, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (bigint) of every whole text, null counting as empty."""
    def prints(batches):
        for batch in batches:
            made = [simhash(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.int64())],
                                             ["doc_id", "print"])
    return docs.select(F.col("doc_id").cast("bigint"), whole_text()).mapInArrow(
        prints, "doc_id bigint, print bigint")


def _pairs_of_ranges(a0, a1, b0, b1):
    """Every (i, j) of each pair of index ranges; i < j where a range meets itself."""
    width = b1 - b0
    sizes = (a1 - a0) * width
    of = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    i, j = a0[of] + place // width[of], b0[of] + place % width[of]
    keep = (a0[of] != b0[of]) | (i < j)
    return i[keep], j[keep]


def walk(prints: np.ndarray, a0, a1, b0, b1, bit: int, budget: int):
    """Index pairs of sorted fingerprints within ``budget`` differing bits.

    Each trie node is the range of fingerprints below it.  The given node pairs
    agree above ``bit``, or differ there in known bits that the final count of
    each pair includes.  Pairs over budget are pruned at every level.
    """
    ones = {}
    differ = np.bitwise_count((prints[a0] ^ prints[b0]) >> np.uint64(bit + 1)
                              if bit < 63 else np.zeros(len(a0), np.uint64)).astype(np.int64)
    waiting = [(a0, a1, b0, b1, differ, bit)]
    while waiting:
        a0, a1, b0, b1, differ, bit = waiting.pop()
        if len(a0) > WALK:
            half = len(a0) // 2
            waiting += [tuple(x[:half] for x in (a0, a1, b0, b1, differ)) + (bit,),
                        tuple(x[half:] for x in (a0, a1, b0, b1, differ)) + (bit,)]
            continue
        small = ((a1 - a0) * (b1 - b0) <= 16) | (bit < 0)
        if small.any():
            i, j = _pairs_of_ranges(a0[small], a1[small], b0[small], b1[small])
            near = np.bitwise_count(prints[i] ^ prints[j]) <= budget
            yield i[near], j[near]
            a0, a1, b0, b1, differ = (x[~small] for x in (a0, a1, b0, b1, differ))
        if not len(a0):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1),
                                                       dtype=np.int64)])
        up = ones[bit]
        am, bm = a1 - (up[a1] - up[a0]), b1 - (up[b1] - up[b0])
        same = a0 == b0
        children = [np.concatenate(x) for x in zip(
            (a0, am, b0, bm, differ), (am, a1, bm, b1, differ), (a0, am, bm, b1, differ + 1),
            tuple(x[~same] for x in (am, a1, b0, bm, differ + 1)))]
        keep = (children[4] <= budget) & (children[1] > children[0]) & (children[3] > children[2])
        waiting.append(tuple(x[keep] for x in children) + (bit - 1,))


def _forest(links) -> tuple[list[int], list[int]]:
    """Each linked item with the first item of its group, by union-find."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x
    for left, right in links:
        for a, b in zip(left.tolist(), right.tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = [x for x in parent if root(x) != x]
    return members, [root(x) for x in members]


def _links_below(frames, budget: int):
    """Links among the fingerprints of each node pair; rows arrive sorted by it."""
    node = ["block", "depth", "left_path", "right_path"]

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for depth, part in rows.groupby("depth"):
            prints = part["turned"].to_numpy(np.int64).view(np.uint64)
            paths = part[node].to_numpy(np.int64)
            new = np.append(True, (paths[1:] != paths[:-1]).any(axis=1))
            side = part["side"].to_numpy()
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(part))
            within = (part["left_path"] == part["right_path"]).to_numpy()[starts]
            rights = np.concatenate([[0], np.cumsum(side)])
            cut = ends - (rights[ends] - rights[starts])
            a1, b0 = np.where(within, ends, cut), np.where(within, starts, cut)
            some = (a1 > starts) & (ends > b0) & (ends - starts > 1)
            back = part["print"].to_numpy()
            a, b = _forest(walk(prints, starts[some], a1[some], b0[some], ends[some],
                                63 - int(depth), budget))
            out.append(pd.DataFrame({"a": back[a], "b": back[b]}, dtype="int64"))
        return pd.concat(out)

    held = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        last = (held[node] == held[node].iloc[-1]).all(axis=1).to_numpy()
        if len(held) >= NODE_LIMIT and not last.all():
            yield solve(held[~last])
            held = held[last].reset_index(drop=True)
    if held is not None and len(held):
        yield solve(held.reset_index(drop=True))


def _descend(rows: DataFrame, budget: int) -> DataFrame:
    """Replaces each node pair by its pairs of descendants that stay in budget."""
    masks = F.array(*(F.lit(m).cast("bigint") for m in range(1 << SPLIT_BITS)
                      if bin(m).count("1") <= budget))
    shift = F.lit(64 - SPLIT_BITS) - F.col("depth")
    own = F.expr(f"shiftrightunsigned(turned, 64 - {SPLIT_BITS} - depth) & {(1 << SPLIT_BITS) - 1}")
    within = F.col("left_path") == F.col("right_path")
    other = F.col("own").bitwiseXOR(F.col("mask"))
    is_left = F.when(within, F.col("own") <= other).otherwise(F.col("side") == 0)
    child = lambda path, part: F.shiftleft(path, SPLIT_BITS).bitwiseOR(part)
    return (rows.where(shift >= 0).withColumn("own", own).withColumn("mask", F.explode(masks))
            .select("block", (F.col("depth") + SPLIT_BITS).alias("depth"),
                    child("left_path", F.when(is_left, F.col("own")).otherwise(other))
                    .alias("left_path"),
                    child("right_path", F.when(is_left, other).otherwise(F.col("own")))
                    .alias("right_path"),
                    (~is_left).cast("int").alias("side"), "turned", "print")
            .where(F.bit_count(F.col("left_path").bitwiseXOR(F.col("right_path"))) <= budget))


def near_links(prints: DataFrame, budget: int = MAX_BITS, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``budget`` bits.

    ``prints`` has distinct values in ``print``.  Of a group of near
    fingerprints only the links of a spanning forest come out, so the result
    grows with the fingerprints and not with the pairs among them.
    """
    width = 64 // (budget + 1)
    turns = F.explode(F.array(*(F.lit(i) for i in range(budget + 1))))
    turned = (f"shiftleft(print, block * {width}) | "
              f"if(block = 0, 0L, shiftrightunsigned(print, 64 - block * {width}))")
    top = F.expr(f"shiftrightunsigned(turned, {64 - width})")
    rows = (prints.select("print", turns.alias("block")).withColumn("turned", F.expr(turned))
            .select("block", F.lit(width).alias("depth"), top.alias("left_path"),
                    top.alias("right_path"), F.lit(0).alias("side"), "turned", "print"))
    node = ["block", "depth", "left_path", "right_path"]
    ready = []
    while True:
        large = (rows.groupBy(*node).count().where((F.col("count") > node_limit)
                                                   & (F.col("depth") <= 64 - SPLIT_BITS))
                 .drop("count").checkpoint())
        if large.isEmpty():
            break
        ready.append(rows.join(large, node, "left_anti"))
        rows = _descend(rows.join(large, node, "left_semi"), budget).checkpoint()
    for more in ready:
        rows = rows.unionByName(more)
    return (rows.repartition(*node).sortWithinPartitions(*node, "side", F.expr("turned < 0"), "turned")
            .mapInPandas(partial(_links_below, budget=budget), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, budget: int = MAX_BITS,
                    node_limit: int = NODE_LIMIT) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``budget`` bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest identifier reachable over links, itself
    included.  Null, empty and blank texts have fingerprint 0, linked like any
    other.  Null identifiers belong to groups but never name one.  An empty
    table gives an empty result; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    prints = fingerprints(docs, width).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(distinct.select("print"), budget, node_limit))
    members = (distinct.join(groups.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("group", F.coalesce("component", "print")))
    named = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = members.join(named, "group").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest identifier stays (null last); of rows equal in
    that, one.
    """
    keyed, key = with_row_keys(docs)
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", key))
    stays = (keyed.select("doc_id", key).join(groups, key).groupBy("component_id")
             .agg(first.alias("first")).select(f"first.{key}"))
    return keyed.join(stays, key, "left_semi").select(*docs.columns)
