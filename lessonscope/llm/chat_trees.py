"""Conversations for chat training from trees of replies, in DataFrame operations.

A message's ancestors are found by self-joins that double the distance each
time, so a tree takes as many joins as its depth has binary digits.  The
branches of a tree are ranked by score and the chosen ones are written as marked
turns, with the places that a model should learn to produce.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonscope.session import work_dir

START, END, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|newline|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text with one more backslash in every "<|", "<\\|", "<\\\\|" and so on.

    No control string is left in it, and ``unescape`` gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def _jumps(nodes: DataFrame) -> list[DataFrame]:
    """For each power of two, who a message's ancestor at that distance is.

    Parents that don't exist make a message a root.  Also sums the scores on
    the way.  Stops when no message has an ancestor so far up, or, where
    replies form a circle, when the distance exceeds the number of messages.
    """
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("to")).distinct()
    step = (nodes.where("parent is not null")
            .join(known, _same("tree", "t") & (F.col("parent") == F.col("to")))
            .select("tree", "node", "to").checkpoint())
    steps = []
    most = math.ceil(math.log2(nodes.count() + 1)) + 1
    while not step.isEmpty() and len(steps) < most:
        steps.append(step)
        onward = step.select(F.col("tree").alias("t"), F.col("node").alias("via"),
                             F.col("to").alias("next"))
        step = (step.join(onward, _same("tree", "t") & (F.col("to") == F.col("via")))
                .select("tree", "node", F.col("next").alias("to")).checkpoint())
    return steps if step.isEmpty() else [*steps, step]


def _up(paths: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """All messages from each leaf up to its root, with their distance from the leaf."""
    for power in range(len(steps) - 1, -1, -1):
        jump = steps[power].select(F.col("tree").alias("t"), F.col("node").alias("via"), "to")
        higher = (paths.join(jump, _same("tree", "t") & (F.col("node") == F.col("via")))
                  .select("tree", "leaf", F.col("to").alias("node"),
                          (F.col("up") + (1 << power)).alias("up")))
        # Stored, as the plan would otherwise double with every step.
        paths = paths.unionByName(higher).checkpoint()
    return paths


def root_to_leaf_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of each tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score``.  A branch's score is the mean over its
    messages (null counts as 0); ties go to the smaller leaf.  ``branches`` is
    how many of each tree are chosen, None for all.  Returns ``tree``,
    ``leaf``, ``up`` (distance from the leaf), ``role`` and ``text``.  Replies in
    a circle lead to no root and are on no path.
    """
    work_dir(messages.sparkSession)
    nodes = messages.select("tree", "node", "parent", "role", "text", "score").checkpoint()
    steps = _jumps(nodes)
    replied = (steps[0].select(F.col("tree").alias("t"), F.col("to")).distinct() if steps else None)
    leaves = nodes.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    if steps:
        leaves = leaves.join(replied, _same("tree", "t") & (F.col("node") == F.col("to")), "left_anti")
        if 1 << (len(steps) - 1) > nodes.count():
            endless = steps.pop().select(F.col("tree").alias("t"), F.col("node").alias("far"))
            leaves = leaves.join(endless, _same("tree", "t") & (F.col("node") == F.col("far")),
                                 "left_anti")
    said = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text", "score")
    paths = (_up(leaves, steps).join(said, _same("tree", "t") & (F.col("node") == F.col("n")))
             .select("tree", "leaf", "up", "role", "text", "score"))
    if branches is None:
        return paths.drop("score")
    paths = paths.checkpoint()
    ranked = (paths.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
              .where(F.col("rank") <= branches)
              .select(F.col("tree").alias("t"), F.col("leaf").alias("chosen")))
    return paths.join(ranked, _same("tree", "t") & (F.col("leaf") == F.col("chosen")), "left_semi").drop(
        "score")


def format_paths(paths: DataFrame) -> DataFrame:
    """One conversation text for each path, root first.

    Returns ``tree``, ``leaf``, ``formatted`` and ``loss_spans``: start and length
    in code points of each assistant text in it, markers and role excluded.
    Null roles and texts count as empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(NEWLINE))
    turns = paths.select(
        "tree", "leaf", "up", F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == LEARNT_ROLE, F.lit(False)).alias("learnt"))
    whole = F.length("head") + F.length("body") + len(END)
    path = Window.partitionBy("tree", "leaf").orderBy(F.desc("up"))
    turns = turns.withColumn("until", F.sum(whole).over(path))
    span = F.struct((F.col("until") - len(END) - F.length("body")).alias("start"),
                    F.length("body").cast("bigint").alias("length"))
    parts = F.array_sort(F.collect_list(F.struct(
        "until", F.concat("head", "body", F.lit(END)).alias("turn"))))
    return turns.groupBy("tree", "leaf").agg(
        F.array_join(F.transform(parts, lambda p: p["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("learnt"), span))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def turn(marked: Column) -> Column:
        cut = F.instr(marked, "\n")
        role = F.substring(marked, F.lit(len(START) + 1), cut - len(START) - 1)
        return F.struct(unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"),
                        unescape(F.substring(marked, cut + 1, F.length(marked))).alias("text"))
    return F.transform(turns, turn)


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def linear_trees(turns: DataFrame) -> DataFrame:
    """Conversations without branches as trees: each turn replies to the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null turns come
    first; rows with the same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order))
            .select(F.col("conv_id").alias("tree"), "node",
                    F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reads turns and learnt text back from the result."""
    made = format_paths(root_to_leaf_paths(linear_trees(turns)))
    read = made.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
