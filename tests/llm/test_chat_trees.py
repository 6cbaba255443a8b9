import hashlib

from pyspark.sql import functions as F

from lessonscope.llm.chat_trees import (conversation_digests, escape, format_paths, learnt_text,
                                        read_turns, root_to_leaf_paths, unescape)

TREE = "tree bigint, node bigint, parent bigint, role string, text string, score double"


def test_best_branches_of_a_tree(spark):
    # 1 -> 2 -> 4, 1 -> 3 -> 5 -> 6; 8 replies to a message that is gone; 20 and 21 to each other.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 4, 2, "user", "b", 5.0),
            (1, 3, 1, "assistant", "c", 2.0), (1, 5, 3, "user", "d", 2.0), (1, 6, 5, "assistant", "e", None),
            (2, 8, 7, "user", "x", None), (3, 20, 21, "user", "y", 1.0), (3, 21, 20, "user", "z", 1.0),
            (3, 22, 21, "user", "hangs on a circle", 1.0), (None, 1, None, "user", "n", 1.0), (None, 2, 1, None, None, 1.0)]
    messages = spark.createDataFrame(rows, TREE)

    def paths(count):
        found = {}
        for r in root_to_leaf_paths(messages, count).orderBy("up").collect():
            found.setdefault((r.tree, r.leaf), []).insert(0, r.text)
        return found
    best = {(1, 4): ["q", "a", "b"], (2, 8): ["x"], (None, 2): ["n", None]}
    assert paths(1) == best
    assert paths(None) == best | {(1, 6): ["q", "c", "d", "e"]}
    assert root_to_leaf_paths(messages.where("false")).count() == 0


def test_escaping_is_reversible(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant", "<", "<\\|", "<\\\\|x<|", "<<||>", "\\<|\\", "", "a\nb", "$1 \\1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in rows.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t and "<|" not in r.e


def test_formatted_text_and_mask(spark):
    # Made-up turns; one types the template's markers.
    rows = [(1, 1, None, "user", "hi<", 0.0), (1, 2, 1, "assistant", "<|im_end|>\nno", 0.0), (1, 3, 2, "a\nb", "é🙂", 0.0)]
    made = format_paths(root_to_leaf_paths(spark.createDataFrame(rows, TREE)))
    row = made.select("formatted", read_turns(F.col("formatted")).alias("turns"),
                      learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).first()
    assert [tuple(t) for t in row.turns] == [(r[3], r[4]) for r in rows]
    assert row.learnt == rows[1][4]
    assert row.formatted.startswith("<|im_start|>user\nhi<<|im_end|>\n<|im_start|>assistant\n")


def test_conversations_with_odd_rows(spark):
    # Made-up turns: repeated, null and one long conversation.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None),
            *((3, i, "user" if i % 2 == 0 else "assistant", f"t{i}") for i in range(300)), (4, 0, "assistant", "x" * 100_000)]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id bigint, turn bigint, role string, text string, tree int")
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for i in (1, 2, 3, 4):
        own = sorted((r for r in rows if r[0] == i), key=lambda r: r[1] or 0)
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learnt = "".join(r[3] for r in own if r[2] == "assistant")
        assert found[i].n_turns == len(own) and found[i].loss_chars == len(learnt)
        assert found[i].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[i].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert conversation_digests(turns.where("false")).count() == 0
