from lessonscope.llm.leak_templates import drop_leaks, find_leaks

QUESTION = ("Yesterday afternoon Tom bought 12 apples and gave Anna 5 of them, so how many "
            "apples does Tom still have if he eats 5 before dinner")
OTHER = ("the green river runs slowly past old stone houses where quiet people keep their "
         "small wooden boats through winter")
CHANGED = QUESTION.replace("Tom", "Luis").replace("12", "31").replace("5", "8").replace("Anna", "Eva")
INCONSISTENT = CHANGED.replace("eats 8", "eats 3")


def tables(spark):
    texts = [f"some words before. {QUESTION} and after", CHANGED, INCONSISTENT, OTHER.upper(),
             " ".join(OTHER.split()[:9]), "one 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", None, "",
             "filler text here " * 20_000 + OTHER, OTHER + " . " + QUESTION]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, item_id string")
    items = [(1, QUESTION), (2, OTHER), (3, None), (4, "too short"), (None, OTHER), (5, "1 2 3 4 5 6 7 8 9")]
    return docs, spark.createDataFrame(items, "item_id bigint, text string")


def test_finds_verbatim_and_changed_questions_only(spark):
    docs, benchmark = tables(spark)
    found = {(r.doc_id, r.item_id): r.verbatim for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): False, (3, 2): True, (8, 2): True, (9, 1): True, (9, 2): True}


def test_drops_those_documents(spark):
    docs, benchmark = tables(spark)
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {2, 4, 5, 6, 7}
    assert find_leaks(docs, benchmark.where("false")).count() == 0
    assert find_leaks(docs.where("false"), benchmark).count() == 0


def leaks_of(spark, question, *texts):
    """Which of the texts hold the question, and whether unchanged."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, question)], "item_id bigint, text string")
    return {r.doc_id: r.verbatim for r in find_leaks(docs, benchmark).collect()}


def test_different_values_may_become_equal(spark):
    assert leaks_of(spark, QUESTION, CHANGED.replace("31", "8"), INCONSISTENT) == {0: False}


def test_names_may_begin_sentences(spark):
    question = "Tom has 5 apples. Anna gives him 3 more. Tom eats 2. How many apples does Tom have now?"
    renamed = question.replace("Tom", "Luis").replace("Anna", "Eva")
    assert leaks_of(spark, question, question, renamed, renamed.replace("Luis eats", "Eva eats")) == {
        0: True, 1: False}
    assert leaks_of(spark, "What is the capital of France?", "What is the capital of Spain?") == {0: False}


def test_short_questions_are_found_unchanged(spark):
    assert leaks_of(spark, "What is 17 times 23?", "Well, what is 17 times 23? 391", "What is 18 times 23?") == {0: True}
    assert leaks_of(spark, "Who are you?", "Hello. Who are you?", "They know who are you and me") == {0: True}
    assert leaks_of(spark, "Who wrote the old play about Hamlet?",
                    "Question 5 Who wrote the old play about Hamlet?", "WHO WROTE THE OLD PLAY ABOUT HAMLET") == {
        0: True, 1: True}


def test_scripts_without_spaces(spark):
    assert leaks_of(spark, "中国的首都是哪里？", "问题一：中国的首都是哪里？北京。", "中国的首都是北京。") == {0: True}
    longer = "小明有12个苹果，他给了妹妹5个，请问他现在还剩下多少个苹果？"
    assert leaks_of(spark, longer, "题目：" + longer, longer.replace("12", "31"), "小明有很多苹果。") == {0: True, 1: False}
