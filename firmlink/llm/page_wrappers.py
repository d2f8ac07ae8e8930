"""Takes the main text out of web pages, with a wrapper learned for each host.

The pages of a host come from few templates. A page is read as a tree of its block elements, in which siblings
of the same kind are one node. The tree that has most nodes on all its pages together stands for the host, and every page is
aligned with it by simple tree matching: the most nodes that can be paired so that roots, parents and order
agree. Texts are then compared node by node over all pages of the host. A node with almost the same text
everywhere belongs to the template; one whose text varies is a slot, and slots hold the content.

Menus, adverts and notices are often drawn from a pool, so they vary, too. What the markup itself calls a menu,
footer, advert, form or comment is therefore never content, and where a page marks its article, nothing outside is.

A wrapper is the host's tree and a mark for each node, however many pages the host has. Only those and hashes of
texts are shuffled. Pages with the same texts count once, so that copies don't make an article look like template.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions.domains import ascii_lower, host_of
from firmlink.session import snapshot
from firmlink.sources.tables import table

#: A node is template if its texts recur so many times more often than pages do ...
RECURRENCE = 20
#: ... or if there is one text only, on at least so many different pages.
CONSTANT_PAGES = 5

#: Elements nested deeper belong to the node of the last one above.
DEPTH = 50

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_KIND = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that open a block of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table
tbody tfoot thead tr ul""".split())
#: Elements whose insides are not text, up to their end tag.
RAW = frozenset("script style noscript template iframe svg math object audio video canvas head title".split())
#: Elements that are never part of an article.
CHROME = frozenset("nav footer aside form menu dialog search button select textarea label fieldset".split())
#: Words in a class, id or role that say the same.
CHROME_WORDS = frozenset("""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer form login menu modal nav navbar navigation newsletter notice pagination popup
promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe widget""".split())
#: Elements that a start tag of the same group closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}


class _Element:
    __slots__ = ("tag", "label", "chrome", "article", "node")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        kinds = " ".join(sorted("".join(found) for found in _KIND.findall(attributes))) if attributes else ""
        words = {word.lower() for word in _NAME_PART.findall(kinds)}
        header = tag == "header" or words & {"header", "masthead"}
        self.tag = tag
        self.label = f"{tag}.{re.sub('[^a-zA-Z-]+', '.', kinds)}" if kinds else tag
        self.article = bool(parent and parent.article) or tag in ("article", "main") or "main" in words
        self.chrome = bool(parent and parent.chrome) or tag in CHROME or tag not in ("html", "body") and bool(
            words & CHROME_WORDS) or bool(header and not self.article and not words & {"article", "post", "entry"})
        self.node: tuple | None = None  # (label, children by label)


def read_page(page: str) -> tuple[tuple, list[tuple[int, bool, str]]]:
    """The tree of a page's elements and its blocks of text outside of chrome.

    A tree is (label, children). A block is its element's place in the tree (parents before children),
    whether it stands in a marked article, and its text.
    """
    root = _Element("html", "", None)
    root.node = ("html", {})
    stack, blocks, parts = [root], [], []

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text and not stack[-1].chrome:
                blocks.append((stack[-1].node, stack[-1].article, text))

    at, size = 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at)
        if not found:
            parts.append(page[at:])
            break
        if found.start() > at:
            parts.append(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), found[1]
        if tag in RAW:
            if not closing and not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in ("script", "style"):
                    break
            continue
        if tag not in BLOCKS and tag not in CHROME:
            if tag in ("br", "td", "th", "img"):
                parts.append(" ")
            continue
        flush()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if stack[-1].tag == "p" and tag in BLOCKS:
            stack.pop()
        if tag in _CLOSES and stack[-1].tag in _CLOSES[tag]:
            stack.pop()
        if tag in ("hr", "html", "body"):
            continue
        element, parent = _Element(tag, found[3], stack[-1]), stack[-1].node
        element.node = parent[1].setdefault(element.label, (element.label, {})) if len(stack) < DEPTH else parent
        stack.append(element)
    flush()
    places: dict[int, int] = {}

    def fixed(node: tuple) -> tuple:
        places[id(node)] = len(places)
        return node[0], tuple(map(fixed, node[1].values()))

    tree = fixed(root.node)
    return tree, [(places[id(node)], article, text) for node, article, text in blocks]


@lru_cache(100_000)
def _match(a: tuple, b: tuple) -> tuple[int, tuple]:
    """Most nodes of two trees that can be paired if their roots are, and the paired children."""
    if a[0] != b[0]:
        return 0, ()
    above = [(0, ())] * (len(b[1]) + 1)
    for i, child in enumerate(a[1]):
        row = [(0, ())]
        for j, other in enumerate(b[1]):
            best = max(above[j + 1], row[j], key=lambda found: found[0])
            size = _match(child, other)[0] if child[0] == other[0] else 0
            if size and above[j][0] + size > best[0]:
                best = (above[j][0] + size, (*above[j][1], (i, j)))
            row.append(best)
        above = row
    return above[-1][0] + 1, above[-1][1]


@lru_cache(100_000)
def _size(tree: tuple) -> int:
    return 1 + sum(map(_size, tree[1]))


@lru_cache(10_000)
def align(page: tuple, host: tuple) -> dict[int, int]:
    """Places of a page's nodes in its host's tree. Nodes without a partner are left out."""
    found, todo = {}, [(page, host, 0, 0)]
    while todo:
        a, b, at, to = todo.pop()
        found[at] = to
        starts = [[start + 1] for start in (at, to)]
        for tree, places in ((a, starts[0]), (b, starts[1])):
            for child in tree[1]:
                places.append(places[-1] + _size(child))
        todo += [(a[1][i], b[1][j], starts[0][i], starts[1][j]) for i, j in _match(a, b)[1]]
    return found


@lru_cache(10_000)
def _tree_of(text: str) -> tuple:
    def fixed(node: list) -> tuple:
        return node[0], tuple(map(fixed, node[1]))

    return fixed(json.loads(text))


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _host(url_col: str) -> Column:
    return ascii_lower(host_of(F.col(url_col)))


def _outlines(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """(host, tree, page, texts): the tree of each page, a hash of all its texts and one of those at each node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, whole, texts = [], [], []
            for page in batch.column(1):
                tree, blocks = read_page(page.as_py())
                at = {}
                for place, _, text in blocks:
                    at.setdefault(place, []).append(text)
                trees.append(json.dumps(tree))
                texts.append([{"place": place, "text": _hash("\n".join(found))} for place, found in at.items()])
                whole.append(_hash(str(texts[-1])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(trees, pa.string()), pa.array(whole, pa.int64()),
                 pa.array(texts, pa.list_(pa.struct([("place", pa.int32()), ("text", pa.int64())])))],
                ["host", "tree", "page", "texts"])

    known = pages.select(_host(url_col).alias("host"), html_col).where(F.col("host").isNotNull() & F.col(html_col).isNotNull())
    return known.mapInArrow(run, "host string, tree string, page bigint, texts array<struct<place:int,text:bigint>>")


def learn_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, tree, template): the tree of each host and the places in it that belong to its template."""
    outlines = snapshot(_outlines(pages, url_col, html_col), "outlines")
    nodes = F.sum(F.regexp_count("tree", F.lit(r'", \['))).alias("nodes")
    hosts = snapshot(outlines.groupBy("host", "tree").agg(nodes).groupBy("host").agg(
        F.max_by("tree", F.struct("nodes", "tree")).alias("of_host")), "hosts")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            found = [(host, places[at["place"]], at["text"]) for host, tree, of_host, texts in zip(
                rows["host"], rows["tree"], rows["of_host"], rows["texts"])
                for places in [align(_tree_of(tree), _tree_of(of_host))] for at in texts if at["place"] in places]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(
                (pa.string(), pa.int32(), pa.int64()))], ["host", "place", "text"])

    # Equal pages have equal trees or differ in nodes without text only, so any of them will do.
    different = outlines.groupBy("host", "page").agg(F.min(F.struct("tree", "texts")).alias("any")).select("host", "any.*")
    texts = different.join(hosts, "host").select("host", "tree", "of_host", "texts").mapInArrow(
        slots, "host string, place int, text bigint")
    nodes = texts.groupBy("host", "place", "text").agg(F.count("*").alias("pages")).groupBy("host", "place").agg(
        F.sum("pages").alias("pages"), F.count("*").alias("texts"))
    template = nodes.where((F.col("pages") >= RECURRENCE * F.col("texts")) | (F.col("texts") == 1) & (
        F.col("pages") >= CONSTANT_PAGES)).groupBy("host").agg(F.collect_list("place").alias("template"))
    return snapshot(hosts.join(template, "host", "left").select("host", F.col("of_host").alias("tree"), "template"), "wrappers")


def main_text(page: str, tree: str | None, template: list[int] | None) -> str:
    """A page's blocks of content, joined by empty lines; without a wrapper the markup alone decides."""
    own, blocks = read_page(page)
    if template:
        places, fixed = align(own, _tree_of(tree)), set(template)
        blocks = [block for block in blocks if places.get(block[0]) not in fixed]
    marked = [block for block in blocks if block[1]]
    return "\n\n".join(text for _, _, text in marked or blocks)


def extract_texts(pages: DataFrame, wrappers: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """(id, url, text) for every row: the main text of each page, blocks in page order with an empty line between.

    A block's character references are decoded and its white space is single spaces. NULL or empty pages
    and those without an article have an empty text. A page without a URL is read without a wrapper.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree.as_py(), template.as_py())
                     for page, tree, template in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], [id_col, url_col, "text"])

    joined = pages.select(id_col, url_col, F.col(html_col).alias("page"), _host(url_col).alias("host")).join(wrappers, "host", "left")
    kinds = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (id_col, url_col)]
    return joined.select(id_col, url_col, "page", "tree", "template").mapInArrow(run, f"{', '.join(kinds)}, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, by wrappers learned from all pages of its host."""
    pages = table(spark, base, "pages")
    return extract_texts(pages, learn_wrappers(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
