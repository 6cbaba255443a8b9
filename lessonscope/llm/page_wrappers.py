"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Some of them are aligned by simple tree
matching, which shows the slots that vary; the element that holds most of the
varying text and the headline is the host's content.  Blocks that recur at the same place
over the host's pages are template as well.  What markup declares as menu, notice,
form and so on is left out besides, since such parts vary too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonscope.llm.tables import whole_text
from lessonscope.operators.joins import join_small, measured
from lessonscope.session import work_dir

# Pages of each host that are aligned, and how many must differ in title for a wrapper.
PAGES_PER_HOST = 12
LEAST_PAGES = 4
# Share of a host's pages on which a block is the same if it is template.
TEMPLATE_SHARE = 0.5
# Share of the varying text that the content holds.
CONTENT_SHARE = 0.6
# Hosts with a template up to which all templates are sent to every executor;
# beyond it pages meet them in a shuffle.
BROADCAST_HOSTS = 10_000
# Elements nested deeper share the place of the last one that counts.
PLACE_DEPTH = 40

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
CHROME = frozenset("head title script style noscript template nav footer aside form button select textarea "
                   "iframe svg object dialog menu".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
# Class names and identifiers of such parts; of the second kind also longer ones that begin so.
CHROME_NAMES = frozenset("banner notice alert popup modal masthead header login search pagination pager menu "
                         "promo respond disqus reply replies".split())
CHROME_STEMS = re.compile("(ads?|adverts?|advertisement|sponsored|cookies?|consent|nav|navbar|navigation|breadcrumbs?|"
                          "sidebar|footer|comments?|share|sharing|social|related|newsletter|subscribe)([-_].*)?")
HEADLINES = ("h1", "h2")
# A new element of the first kind ends open ones of the second.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main nav ol p pre section table ul".split())
SCOPES = frozenset("ul ol dl table article section div body html".split())


@dataclass(eq=False)
class Node:
    """An element, or a text where ``tag`` is empty."""

    tag: str
    text: str = ""
    names: tuple[str, ...] = ()
    children: list[Node] = field(default_factory=list)


class PageTree(HTMLParser):
    """Builds a tree from possibly malformed HTML; end tags without a start are ignored."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page")
        self.open = [self.root]
        self.feed(html)
        self.close()

    def _end(self, tags, scopes) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in scopes:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, SCOPES)
        if tag in CLOSES:
            self._end(CLOSES[tag], SCOPES)
        values = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        node = Node(tag, names=tuple(values.split()))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag}, ())

    def handle_data(self, data):
        self.open[-1].children.append(Node("", data))


def _is_chrome(node: Node, inside: bool) -> bool:
    """Whether markup declares an element to be no main text; a header inside the article is text."""
    if node.tag in ("html", "body", "article", "main"):
        return False
    if node.tag in CHROME or node.tag == "header" and not inside:
        return True
    return any(n in CHROME_NAMES or n in CHROME_ROLES or CHROME_STEMS.fullmatch(n) for n in node.names)


def _text_sizes(root: Node) -> dict[int, int]:
    """Characters of text in each element, but for scripts and the like."""
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node.tag not in CHROME:
            order.append(node)
            waiting += node.children
    sizes: dict[int, int] = {}
    for node in reversed(order):
        sizes[id(node)] = len(node.text) + sum(sizes.get(id(c), 0) for c in node.children)
    return sizes


def _main(node: Node) -> list[Node]:
    """The page's articles, or its main part, or all of it, by markup."""
    found = {"article": [], "main": []}
    waiting = [node]
    while waiting:
        here = waiting.pop()
        if _is_chrome(here, False):
            continue
        kind = "article" if here.tag == "article" else "main" if here.tag == "main" or (
            "main" in here.names and here.tag not in ("body", "html")) else None
        if kind:
            found[kind].append(here)
        if kind != "article":
            waiting += reversed(here.children)
    return found["article"] or found["main"][:1] or [node]


def _label(node: Node) -> str:
    return f"{node.tag}.{node.names[0]}" if node.names else node.tag


def _below(place: tuple[str, ...], node: Node) -> tuple[str, ...]:
    """Place of an element: the labels from the root down to it."""
    return place if not node.tag or node.tag in INLINE or len(place) == PLACE_DEPTH else (*place, _label(node))


def _at(root: Node, wanted: tuple[str, ...]) -> list[Node]:
    """The outermost elements at a place."""
    found, waiting = [], [(root, ())]
    while waiting:
        node, place = waiting.pop()
        if place == wanted:
            found.append(node)
        else:
            waiting += [(c, p) for c in reversed(node.children)
                        if c.tag and (p := _below(place, c)) == wanted[:len(p)]]
    return found


def blocks(html: str, content: tuple[str, ...] | None = None) -> list[tuple[tuple[str, ...], str]]:
    """Place and text of each block of a page's main part, in page order.

    The main part is what stands at the place ``content`` or, where nothing does, what
    markup declares.  An empty place is the whole page.  An element
    with more than half of the page's text is never left out for its names.
    """
    root = PageTree(html).root
    sizes = _text_sizes(root)
    out: list[tuple[tuple[str, ...], str]] = []
    held: list[str] = []

    def end(place: tuple[str, ...]) -> None:
        if text := " ".join("".join(held).split()):
            out.append((place, text))
        held.clear()

    starts = (content is not None and _at(root, content)) or _main(root)
    for start in starts:
        waiting = [(start, (), False)]
        while waiting:
            node, place, leaving = waiting.pop()
            if leaving:
                end(place)
            elif not node.tag:
                held.append(node.text)
            elif node is start or not _is_chrome(node, content != ()) or (
                    node.tag not in CHROME and 2 * sizes[id(node)] > sizes[id(root)]):
                if node.tag not in INLINE:
                    end(place[:-1])
                    waiting.append((node, place, True))
                waiting += [(c, _below(place, c), False) for c in reversed(node.children)]
    return out


def _layout(html: str) -> Node:
    """A page as a small tree: neighbours with the same label are one node, with all their text."""
    root = Node("#")
    for place, text in blocks(html, ()):
        above = root
        for label in place:
            child = next((c for c in above.children if c.tag == label), None)
            if child is None:
                above.children.append(child := Node(label))
            above = child
        above.text += text + "\n"
    return root


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes that map in order, and the mapping.

    Nodes match if their labels do; equal texts weigh more, so that a constant
    node finds itself when its neighbours shift.
    """
    if a.tag != b.tag:
        return 0, []
    pairs = [[match_trees(x, y) for y in b.children] for x in a.children]
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, row in enumerate(pairs, 1):
        for j, (weight, _) in enumerate(row, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + weight)
    i, j, mapping = len(a.children), len(b.children), [(a, b)]
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            mapping += pairs[i - 1][j - 1][1]
            i, j = i - 1, j - 1
    return best[-1][-1] + 1 + 2 * (a.text == b.text != ""), mapping


def content_place(pages: list[str]) -> tuple[str, ...] | None:
    """Where the content of a host's pages stands, or None if they are too few to tell.

    Pages with equal titles may be copies of one article and count once.  From the
    root down, an element is left for its child as long as that holds most of the text that
    varies, and all headlines that vary.
    """
    distinct = {re.sub(r"(?is).*?<title[^>]*>(.*?)</title>.*|.*", r"\1", p, count=1): p for p in pages}
    if len(distinct) < LEAST_PAGES:
        return None
    first, *others = sorted(map(_layout, distinct.values()), key=lambda t: -len(t.children))
    texts: dict[int, list[str]] = {}
    for other in others:
        for a, b in match_trees(first, other)[1]:
            texts.setdefault(id(a), [a.text]).append(b.text)

    def varying(node: Node) -> tuple[int, int]:
        """Characters that vary in a node and below it, and headlines that do."""
        own = texts.get(id(node), [])
        size = sum(map(len, own)) if len(set(own)) > 1 else 0
        below = [varying(c) for c in node.children]
        return (size + sum(s for s, _ in below),
                (size > 0 and node.tag.partition(".")[0] in HEADLINES) + sum(h for _, h in below))
    place, here = [], first
    while here.children:
        size, headlines = varying(here)
        child = max(here.children, key=lambda c: varying(c)[0])
        most, inside = varying(child)
        if not child.children or most < CONTENT_SHARE * size or inside < headlines or not size:
            break
        place.append(child.tag)
        here = child
    return tuple(place) or None


# Stands for all blocks of a page, so that pages are counted along with them.
ANY_BLOCK = -1


def _digest(place: tuple[str, ...], text: str) -> int:
    """Identifies a block by its place and text, in 63 bits."""
    return xxhash.xxh64_intdigest("/".join(place) + "\n" + text) >> 1


def _contents(pages: DataFrame) -> DataFrame:
    """``host`` and the place of its ``content``, for hosts with enough pages."""
    # Each task keeps its first few pages of a host before any are shuffled.
    order = Window.partitionBy("host").orderBy("draw", "page_id")
    some = (pages.where("host is not null").withColumn("draw", F.xxhash64("page_id"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= PAGES_PER_HOST))

    def learn(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        place = content_place(frame.sort_values("page_id")["html"].tolist())
        return pd.DataFrame({"host": [key[0]], "content": [list(place) if place else None]})

    return (some.select("host", "page_id", "html").groupBy("host")
            .applyInPandas(learn, "host string, content array<string>").where("content is not null"))


def _constants(pages: DataFrame) -> DataFrame:
    """``host`` and its ``constants``: digests of the blocks found on most of all its pages.

    Pages with equal texts of their own count once, as copies of an article make it no template.
    """
    def digests(batches):
        for batch in batches:
            hosts, page, found = [], [], []
            for host, html, content in zip(*(batch.column(i) for i in range(3))):
                own = blocks(html.as_py(), tuple(content.as_py()))
                block = {_digest(*b) for b in own} | {ANY_BLOCK}
                hosts += [host.as_py()] * len(block)
                page += [_digest((), "\n".join(t for _, t in own))] * len(block)
                found += block
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(page, pa.int64()),
                                              pa.array(found, pa.int64())], ["host", "page", "block"])
    found = pages.select("host", "html", "content").mapInArrow(digests, "host string, page bigint, block bigint")
    counts = (found.distinct().groupBy("host", "block").agg(F.count(F.lit(1)).alias("pages"))
              .where(F.col("pages") >= LEAST_PAGES).checkpoint())
    sizes = counts.where(F.col("block") == ANY_BLOCK).select(F.col("host").alias("of"), F.col("pages").alias("all"))
    # At most 1 / TEMPLATE_SHARE times as many blocks qualify as a page has on average.
    return (counts.join(sizes, F.col("host") == F.col("of"))
            .where((F.col("pages") >= TEMPLATE_SHARE * F.col("all")) & (F.col("block") != ANY_BLOCK))
            .groupBy("host").agg(F.collect_list("block").alias("constants")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, from its whole ``html``.

    Blocks are joined by one space in page order, with white space inside them
    collapsed.  Null or empty pages, and pages without main text, give an empty
    text.  Pages without a host, or of one with too few pages, are read by their markup
    alone.  An empty table gives an empty result; other columns are ignored.
    """
    work_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col("url"), r"^\w+://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                        whole_text("html").alias("html"), F.nullif(host, F.lit("")).alias("host"))
    contents, few = measured(_contents(rows), BROADCAST_HOSTS)
    contents = F.broadcast(contents) if few else contents
    wrapped = rows.join(contents, "host", "left")
    constants = _constants(rows.join(contents, "host"))
    wrapped = join_small(wrapped, constants, "host", "left", limit=BROADCAST_HOSTS).select(
        "page_id", "url", "html", "content", "constants")

    def extract(batches):
        for batch in batches:
            texts = []
            for html, content, constants in zip(*(batch.column(i) for i in (2, 3, 4))):
                constant = set(constants.as_py() or ())
                place = tuple(content.as_py()) if content.is_valid else None
                texts.append(" ".join(t for p, t in blocks(html.as_py(), place) if _digest(p, t) not in constant))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return wrapped.mapInArrow(extract, "page_id bigint, url string, text string")
