import random

import pytest

from lessonscope.llm import page_wrappers
from lessonscope.llm.page_wrappers import blocks, content_place, main_text


def page(i, body, more=""):
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t=\"</p>\";</script>"
            f"</head><body><nav><ul><li><a href='/'>Menu{i}</a></li></ul></nav><div class=\"ad\">Buy {i}</div>"
            f"<article><h1>Title&amp; {i}</h1>{body}<p>Read us every day.</p>"
            f"<section id=comments><p>nice {i}</p></section></article>{more}<footer>&copy; {i}</footer></body></html>")


def test_pages(spark):
    rows = [(i, f"http://a.example/{i}", page(i, f"<p><b>Bold {i}<br><p>Two\n  lines<i>i</i>talic &eacute;{i}</p>"), "x")
            for i in range(8)]
    odd = [(100, None, None, None), (101, "http://b.example/", "", None), (102, "no url", "just text", None),
           (103, "http://b.example/1", "<div><p>One<p>Two</div><form>Name</form><!-- no --><aside>A</aside>", None),
           (104, "http://b.example/2", page(9, "<p>word</p>" * 20_000), None),
           (105, "http://b.example/3", "<main><header>Top</header><p>In &lt;b&gt;</main><p>Out", None)]
    pages = spark.createDataFrame(rows + odd, "page_id bigint, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    # "Read us every day." is on every page of the first host: template.
    assert all(found[i] == f"Title& {i} Bold {i} Two linesitalic é{i}" for i in range(8))
    assert [found[i] for i in (100, 101, 102, 103, 105)] == ["", "", "just text", "One Two", "Top In <b>"]
    assert found[104] == "Title& 9 " + "word " * 20_000 + "Read us every day."
    assert main_text(pages.where("false")).count() == 0


def text_of(html):
    return " ".join(t for _, t in blocks(html))


def test_class_names_count_whole():
    page = "<body><article class='post category-search'><div class=entry-header><h1>Title</h1></div><p>Text</article>"
    assert text_of(page) == "Title Text"
    assert text_of("<div class='content has-sidebar'><p>Long text of the page</div><div class=sidebar>Menu</div>") == (
        "Long text of the page")
    assert text_of("<p>Long text of the page<div class=ad-slot>Buy</div><div id=comments-area>Nice</div>") == (
        "Long text of the page")
    assert text_of("<div class=popup><p>All the text there is</div><p>and more") == "All the text there is and more"


@pytest.mark.parametrize("tags", [["div"], ["div", "section", "ul"]])
def test_deeply_nested_pages(tags):
    opened = "".join(f"<{tags[n % len(tags)]}>" for n in range(10_000))
    pages = [f"<title>{n}</title><body><h1>Title {n}</h1>{opened}deep text {n}" for n in range(5)]
    assert text_of(pages[3]) == "Title 3 deep text 3"
    content_place(pages)


def test_copies_of_one_article_are_no_template():
    assert content_place([page(1, "<p>The same article</p>")] * 10) is None


def plain_pages(count):
    """Made-up pages whose markup says nothing, and their texts: boxes around them vary, move or stay the same."""
    chance = random.Random(12)

    def words(n):
        return " ".join(chance.choice("red blue green small large old new house tree road".split()) for _ in range(n))
    for n in range(count):
        paragraphs = [words(chance.randint(5, 60)) + f" {n}." for _ in range(chance.randint(1, 7))]
        body = "".join(f"<p>{p}</p>" for p in paragraphs[1:]) + "<p>Follow us every day.</p>" + f"<p>{paragraphs[0]}</p>"
        before = "<div class=b0><p>Breaking</p></div>" if n % 3 else ""
        yield (f"<title>T{n}</title><body>{before}<div class=b1><p>Home</p><p>{words(2)}</p></div><div class=b2><div class=b3>"
               f"<h1>Title {n}</h1></div><div class=b4>{body}</div></div><div class=b5><p>{words(3)}</p></div>",
               " ".join([f"Title {n}", *paragraphs[1:], paragraphs[0]]))


def test_templates_without_telling_markup(spark, monkeypatch):
    made = list(plain_pages(40))
    rows = [(n, f"http://plain.example/{n}", html) for n, (html, _) in enumerate(made)]
    pages = spark.createDataFrame(rows + [(100 + r[0], *r[1:]) for r in rows[:1] * 30], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert all(found[n] == text for n, (_, text) in enumerate(made))
    monkeypatch.setattr(page_wrappers, "LEAST_PAGES", 1000)
    without = {r.page_id: r.text for r in main_text(pages).collect()}
    assert all(without[n] != text for n, (_, text) in enumerate(made))
