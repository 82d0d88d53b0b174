"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page becomes a tree of element
labels.  Repeated siblings are folded, except those whose text most pages of the
host have there.  The most common tree of a host is its wrapper, and simple tree
matching aligns all other trees of the host with it.  Aligned nodes whose text is
the same on every page are template; nodes whose text varies are slots, and
those outside menus, adverts and other named boilerplate are content.  A name
alone drops neither the page's article nor, without one, the slot with most text.

Hosts are aggregated and never gathered in one task.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.url_rules import url_host
from ingestflow.tables import read_table

# A node is template only if the pages that have it, with this many different contents at least, agree on it.
TEMPLATE_PAGES = 3
BROADCAST_HOSTS = 10_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")

# Elements whose content is not text of the page.
RAW = {"script", "style", "template", "noscript", "textarea", "iframe", "svg", "title", "select", "object", "math", "canvas"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup",
    "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul",
}
BOILERPLATE = {"nav", "footer", "aside", "form", "header", "menu", "head", "dialog", "search", "button"}
# Words in class, id or role that name menus, headers, footers, sidebars, notices, adverts, forms and reader comments.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "copyright", "disqus", "footer", "form", "gdpr", "header", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup",
    "promo", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
# An open element of the first kind ends where one of the second kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
HOLDS = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "main"}


class Page:
    """The elements of a page, a parent before its children, and its blocks of text, (element, text)."""

    def __init__(self, source: str):
        self.labels, self.parents, self.tagged, self.listed, self.article = ["#"], [-1], [False], [False], [False]
        self.blocks: list[tuple[int, str]] = []
        self._articles: list[tuple[int, bool]] = []
        self._open: list[tuple[str, int]] = [("#", 0)]
        self._text: list[str] = []
        at = 0
        while found := _MARKUP.search(source, at):
            self._text.append(source[at : found.start()])
            at = found.end()
            closes, name, rest = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
            if not name:
                continue
            name = name.lower()
            if closes:
                self._close(name)
            elif name in RAW:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif name == "br":
                self._text.append(" ")
            else:
                self._start(name, rest)
        self._text.append(source[at:])
        self._end_block()
        self.dropped = self._drops()

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        self._text.clear()
        if text:
            self.blocks.append((self._open[-1][1], text))

    def _start(self, name: str, rest: str) -> None:
        names = set(_NAME.findall(" ".join("".join(m) for m in _ATTRIBUTE.findall(rest)).lower())) if "=" in rest else set()
        tagged = name in BOILERPLATE and not (name == "header" and self.article[self._open[-1][1]])
        named = bool(names & BOILERPLATE_NAMES)
        listed = named and name not in ("html", "body", "article", "main")
        if name in BLOCKS or tagged or listed:
            self._end_block()
            if name in BLOCKS:
                self._close_implied(name)
        if name in EMPTY:
            return
        parent = self._open[-1][1]
        if name in BLOCKS or tagged or listed:
            self._open.append((name, len(self.labels)))
            if name in ("article", "main"):
                self._articles.append((len(self.labels), named))
            self.labels.append(" ".join([name, *sorted(names)]))
            self.parents.append(parent)
            self.tagged.append(tagged or self.tagged[parent])
            self.listed.append(listed)
            self.article.append(name in ("article", "main") or self.article[parent])
        else:
            self._open.append((name, parent))

    def _close_implied(self, name: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            open_name = self._open[i][0]
            if open_name == "p" or name in ENDS.get(open_name, ()):
                del self._open[i:]
                if open_name == "p":
                    continue
            elif open_name in HOLDS:
                return

    def _close(self, name: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == name:
                if name in BLOCKS or self._open[i][1] != self._open[i - 1][1]:
                    self._end_block()
                del self._open[i:]
                return

    def _above(self, node: int) -> Iterator[int]:
        """The elements around ``node``, from the inside."""
        while (node := self.parents[node]) >= 0:
            yield node

    def _drops(self, main: set[int] = frozenset()) -> list[bool]:
        """For each element whether its tag or a listed word, its own or that of an element around it, drops it.

        A listed word does not drop what is around an element of ``main``, nor
        what is around an article, unless another article stands outside.
        """
        kept = {n for m in main for n in (m, *self._above(m))}
        if self._articles and any(self.listed):
            filled = {n for block, _ in self.blocks if not self.tagged[block] for n in (block, *self._above(block))}
            articles = [(n, named) for n, named in self._articles if n in filled]
            # Reader comments are often articles too: those with a listed word count only if the page has no other text.
            held = kept | self._around([n for n, named in articles if not named])
            dropped = self._inherit(held)
            if all(dropped[n] for n, _ in self.blocks):
                dropped = self._inherit(kept | self._around([n for n, _ in articles]))
            return dropped
        return self._inherit(kept)

    def _around(self, articles: list[int]) -> set[int]:
        """Listed elements that hold an article while no other article stands outside of them."""
        above = {n: [0, *(x for x in self._above(n) if self.listed[x])] for n in articles}
        nearest = {n: max(listed) for n, listed in above.items()}
        held = set()
        for element in {x for listed in above.values() for x in listed if x}:
            around = set(self._above(element))
            if not any(nearest[n] in around and n not in around for n in articles):
                held.add(element)
        return held

    def _inherit(self, kept: set[int]) -> list[bool]:
        dropped: list[bool] = []
        for n, parent in enumerate(self.parents):
            dropped.append(self.tagged[n] or (self.listed[n] and n not in kept) or (parent >= 0 and dropped[parent]))
        return dropped

    def texts(self) -> dict[int, tuple[int, int]]:
        """For each element with text of its own, digests of its path of labels and of path and text."""
        own: dict[int, list[str]] = {}
        for n, text in self.blocks:
            own.setdefault(n, []).append(text)
        paths = [0]
        for n in range(1, len(self.labels)):
            paths.append(_path(paths[self.parents[n]], self.labels[n]))
        return {n: (paths[n], _digest(f"{paths[n]} " + "\n".join(t))) for n, t in own.items()}

    def fold(self, recurring: set[int]) -> tuple[str, list[int]]:
        """The tree as text, equal for pages of the same structure, and the node of each element.

        Siblings with the same label are one node, except those whose text is in ``recurring``: each such text has its own.
        """
        texts = self.texts() if recurring else {}
        labels, parents, nodes = ["#"], [-1], [0]
        known: dict[tuple[int, str], int] = {}
        for n in range(1, len(self.labels)):
            text = texts.get(n, (0, 0))[1]
            label = f"{self.labels[n]} ={text}" if text in recurring else self.labels[n]
            parent = nodes[self.parents[n]]
            node = known.setdefault((parent, label), len(labels))
            if node == len(labels):
                labels.append(label)
                parents.append(parent)
            nodes.append(node)
        return json.dumps([labels, parents], ensure_ascii=False, separators=(",", ":")), nodes

    def content(self, template: set[int] = frozenset(), main: set[int] = frozenset()) -> str:
        """The text of all content blocks, in page order, without the elements of ``template``.

        Without an article, the elements of ``main`` are content whatever words are around them.
        """
        dropped = self.dropped
        scoped = any(self.article[n] and not dropped[n] for n, _ in self.blocks)
        if main and not scoped:
            dropped = self._drops(main)
        return "\n".join(text for n, text in self.blocks if not dropped[n] and n not in template and (self.article[n] or not scoped))

    def whole(self) -> int:
        """Digest of the content, or of all text outside menus and the like if listed words drop everything."""
        return _digest(self.content() or "\n".join(text for n, text in self.blocks if not self.tagged[n]))


@lru_cache(maxsize=4096)
def match_trees(tree: str, wrapper: str) -> tuple[int, ...]:
    """For each node of ``tree`` the aligned node of ``wrapper`` or -1, by simple tree matching.

    Roots match if their labels are equal; children are matched in order so that
    the number of matched nodes is largest.
    """
    (labels_a, parents_a), (labels_b, parents_b) = json.loads(tree), json.loads(wrapper)
    below_a, below_b = _children(parents_a), _children(parents_b)
    chosen: dict[tuple[int, int], list[tuple[int, int]]] = {}
    size: dict[tuple[int, int], int] = {}
    by_label: dict[str, list[int]] = {}
    for b, label in enumerate(labels_b):
        by_label.setdefault(label, []).append(b)
    for a in range(len(labels_a) - 1, -1, -1):
        for b in by_label.get(labels_a[a], ()):
            left, right = below_a[a], below_b[b]
            best = np.zeros((len(left) + 1, len(right) + 1), np.int64)
            for i, x in enumerate(left):
                for j, y in enumerate(right):
                    best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + size.get((x, y), 0))
            pairs, i, j = [], len(left), len(right)
            while i and j:
                if best[i, j] == best[i - 1, j]:
                    i -= 1
                elif best[i, j] == best[i, j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((left[i], right[j]))
            chosen[a, b], size[a, b] = pairs, 1 + int(best[-1, -1])
    out = [-1] * len(labels_a)
    stack = [(0, 0)] if (0, 0) in chosen else []
    while stack:
        a, b = stack.pop()
        out[a] = b
        stack += chosen[a, b]
    return tuple(out)


def _children(parents: list[int]) -> list[list[int]]:
    below: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            below[parent].append(node)
    return below


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=65536)
def _path(parent: int, label: str) -> int:
    return _digest(f"{parent} {label}")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and text of an element (host, path, text, whole), and one row with text 0 per path."""
    for batch in batches:
        at, paths, texts, wholes = [], [], [], []
        for i, source in enumerate(batch.column(1).to_pylist()):
            page = Page(source or "")
            found = set(page.texts().values())
            found |= {(path, 0) for path, _ in found}
            at += [i] * len(found)
            wholes += [page.whole()] * len(found)
            paths += [path for path, _ in found]
            texts += [text for _, text in found]
        columns = [batch.column(0).take(pa.array(at, pa.int32())), *(pa.array(x, pa.int64()) for x in (paths, texts, wholes))]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "text", "whole"])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its host, tree, digest and length of each node's text and digest of the whole."""
    for batch in batches:
        trees, nodes, sizes, wholes = [], [], [], []
        for source, recurring in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            page = Page(source or "")
            tree, node_of = page.fold(set(recurring or ()))
            texts: dict[int, list[str]] = {}
            size: dict[int, int] = {}
            for n, text in page.blocks:
                texts.setdefault(node_of[n], []).append(text)
                size[node_of[n]] = size.get(node_of[n], 0) + (0 if page.tagged[n] else len(text))
            trees.append(tree)
            # A recurring text may stand on a page twice and is still the same.
            nodes.append([(n, _digest("\n".join(dict.fromkeys(t)))) for n, t in texts.items()])
            sizes.append([size[n] for n in texts])
            wholes.append(page.whole())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(trees, pa.string()),
                pa.array([[n for n, _ in x] for x in nodes], pa.list_(pa.int32())),
                pa.array([[d for _, d in x] for x in nodes], pa.list_(pa.int64())),
                pa.array(sizes, pa.list_(pa.int64())),
                pa.array(wholes, pa.int64()),
            ],
            names=["host", "tree", "nodes", "digests", "sizes", "whole"],
        )


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and node that the wrapper has too: host, slot, digest and length of its text, digest of the whole page."""
    for batch in batches:
        at, slots, digests, sizes, wholes = [], [], [], [], []
        for i, (tree, wrapper, nodes, texts, lengths, whole) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
            to = match_trees(tree, wrapper)
            for node, text, length in zip(nodes, texts, lengths, strict=True):
                if to[node] >= 0:
                    at.append(i)
                    slots.append(to[node])
                    digests.append(text)
                    sizes.append(length)
                    wholes.append(whole)
        columns = [batch.column(0).take(pa.array(at, pa.int32())), pa.array(slots, pa.int32()), *(pa.array(x, pa.int64()) for x in (digests, sizes, wholes))]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "slot", "digest", "size", "whole"])


def _few(hosts: DataFrame) -> DataFrame:
    """``hosts``, computed once and broadcast unless there are very many."""
    hosts = hosts.checkpoint()
    return F.broadcast(hosts) if hosts.count() <= BROADCAST_HOSTS else hosts


def recurring_texts(pages: DataFrame) -> DataFrame:
    """host and recurring: texts that most different pages with such an element have in it, from rows of (host, html)."""
    counted = (
        pages.mapInArrow(_texts, "host string, path long, text long, whole long")
        .groupBy("host", "path", "text")
        .agg(F.count_distinct("whole").alias("contents"))
        .where(F.col("contents") >= TEMPLATE_PAGES)
        .checkpoint()
    )
    paths = counted.where("text = 0").select("host", "path", F.col("contents").alias("all"))
    return counted.where("text != 0").join(paths, ["host", "path"]).where("2 * contents > all").groupBy("host").agg(F.collect_set("text").alias("recurring"))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """Per host its recurring texts, wrapper, template (constant nodes) and main (the varying node with most text)."""
    recurring = _few(recurring_texts(pages))
    parsed = (
        pages.join(recurring, "host", "left")
        .select("host", "html", "recurring")
        .mapInArrow(_trees, "host string, tree string, nodes array<int>, digests array<long>, sizes array<long>, whole long")
        .checkpoint()
    )
    common = parsed.groupBy("host", "tree").count()
    wrappers = _few(common.groupBy("host").agg(F.max(F.struct("count", "tree")).getField("tree").alias("wrapper")))
    constant = F.col("low") == F.col("high")
    slots = (
        parsed.join(wrappers, "host")
        .select("host", "tree", "wrapper", "nodes", "digests", "sizes", "whole")
        .mapInArrow(_aligned, "host string, slot int, digest long, size long, whole long")
        .groupBy("host", "slot")
        .agg(F.count_distinct("whole").alias("contents"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.sum("size").alias("size"))
        .where(F.col("contents") >= TEMPLATE_PAGES)
        .groupBy("host")
        .agg(
            F.collect_set(F.when(constant, F.col("slot"))).alias("template"),
            F.max(F.when(~constant & (F.col("size") > 0), F.struct("size", "slot"))).getField("slot").alias("main"),
        )
    )
    return wrappers.join(slots, "host").join(recurring, "host", "left").select("host", "wrapper", "template", "main", "recurring")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, wrapper, template, main, recurring in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
            page = Page(source or "")
            if wrapper is None:
                texts.append(page.content())
                continue
            tree, node_of = page.fold(set(recurring or ()))
            to = match_trees(tree, wrapper)
            constant = set(template)
            slots = [to[node] for node in node_of]
            texts.append(
                page.content({n for n, slot in enumerate(slots) if slot in constant}, {n for n, slot in enumerate(slots) if slot == main})
            )
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def extract_text(df: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``df`` without its html, with ``text``: the main text of every page.

    Blocks are joined in page order by a newline, white space within a block is
    one space and character references are decoded.  A NULL or empty page, and
    one without content, has the empty text.  Pages with a NULL URL form a host of
    their own.  Every row gives one row; a column named ``text`` is replaced.
    """
    kept = [c for c in df.columns if c not in ("text", html_col)]
    host = url_host(F.col(url_col))
    wrappers = _few(host_wrappers(df.select(host.alias("host"), F.col(html_col).alias("html"))))
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    rows = df.select(row.alias("row"), F.col(html_col).alias("html"), host.alias("host"))
    joined = rows.join(wrappers, "host", "left").select("row", "html", "wrapper", "template", "main", "recurring")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, text string"
    return joined.mapInArrow(_extract, schema).select("row.*", "text")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
