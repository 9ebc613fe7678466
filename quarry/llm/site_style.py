"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: elements with the same path of tags and classes are
one node.  A node matters if what it shows differs from page to page (content) or is laid out in
different ways (presentation); both are measured as entropy over the host's pages.  Branches of
little importance, such as notices and menus that every page repeats, are cut from each page, as are
elements whose tag or class says that they are no part of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import stored, text_blocks

# A branch goes if its importance, from 0 (the same on all pages) to 1, is below this.
LEAST_IMPORTANCE = 0.2
# On hosts with fewer distinct pages, a branch goes only if it is the same on every one of them.
MANY_PAGES = 8
# Elements nested deeper than this belong to the node of the last one that is not.
MOST_DEPTH = 64

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = set(
    "head script style noscript template nav header footer aside form button select textarea iframe svg object dialog menu".split()
)
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that an opening tag ends, unless a container lies between.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_CONTAINERS = set("ul ol dl table div section article main body td th blockquote".split())
_BOILERPLATE = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|sidebar|cookies?|consent|notice|"
    r"popup|modal|newsletter|subscribe|share|social|related|comments?|disqus|replies|respond)($|[\s_-])",
    re.IGNORECASE,
)
# Class names that say how an element is laid out, not what it is, such as has-sidebar or comments-open.
_LAYOUT = re.compile(r"(?<!\S)(?:(?:no|has|with|without)[_-]\S*|\S*[^\s_-][_-](?:open|closed))(?!\S)", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Text blocks of a page with the style path of the element that holds them."""

    def __init__(self, holders: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.holders = holders  # numbers of elements that are kept whatever their class
        self.main_holders: dict[str, set[int]] = {}  # skipped elements around the first main and the first article
        self.number = 0
        self.open: list[tuple[str, str, str, int]] = []  # tag, style path, that of the block around it, and number
        self.open_tags: Counter[str] = Counter()
        self.skipping = 0  # depth of the outermost skipped element
        self.parts: list[str] = []
        self.blocks: list[tuple[str, str]] = []

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts.clear()
        if text:
            self.blocks.append((self.open[-1][2] if self.open else "", text))

    def close(self) -> None:
        super().close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # malformed, so it is skipped like a comment
            return self.parse_bogus_comment(i)

    def pop_to(self, depth: int) -> None:
        self.open_tags.subtract(tag for tag, *_ in self.open[depth:])
        del self.open[depth:]
        if self.skipping > depth:
            self.skipping = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            if not self.skipping:
                self.end_block()
            ends = _ENDS.get(tag, ())
            for depth in range(len(self.open) - 1, max(-1, len(self.open) - MOST_DEPTH), -1):
                # a paragraph ends where the next block begins
                if self.open[depth][0] in ends or self.open[depth][0] == "p":
                    self.pop_to(depth)
                    break
                if self.open[depth][0] in _CONTAINERS:
                    break
        if tag in _VOID:
            return
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        style = f"{tag}.{named['class']}" if named.get("class") else tag
        self.number += 1
        _, path, around_path, _ = self.open[-1] if self.open else ("", "", "", 0)
        if len(self.open) < MOST_DEPTH:
            path = f"{path}/{style}"
        self.open.append((tag, path, around_path if tag in _INLINE else path, self.number))
        self.open_tags[tag] += 1
        if tag in ("main", "article") and tag not in self.main_holders:
            around = self.open[self.skipping - 1 :] if self.skipping else []
            if not any(t in _SKIPPED for t, *_ in around):
                self.main_holders[tag] = {n for *_, n in around}
        if self.skipping or tag in ("html", "body"):
            return
        noise = tag in _SKIPPED or "hidden" in named
        if not noise and tag not in ("main", "article") and self.number not in self.holders:
            names = " ".join(named.values())
            noise = _BOILERPLATE.search(names) and _BOILERPLATE.search(_LAYOUT.sub("", names))
        if noise:
            self.skipping = len(self.open)

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                if tag not in _INLINE and not self.skipping:
                    self.end_block()
                self.pop_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """Style path and text of every block outside menus, forms, scripts and the like, in page order.

    No class excludes a main or article element, nor what holds the first of them; later articles may
    be comments or teasers.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    holders = frozenset().union(*parser.main_holders.values())
    if holders:
        parser = _Blocks(holders)
        parser.feed(html)
        parser.close()
    return parser.blocks


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1)), F.lit(""))


def _styles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every page and style path, a hash of the content and one of the layout below it."""
    for block, pages in text_blocks(batches, "html"):
        rows: dict[str, list] = {"host": [], "page": [], "path": [], "content": [], "layout": []}
        for host, page in zip(block.column("host").to_pylist(), pages):
            blocks = page_blocks(page.decode())
            whole = xxhash.xxh64_intdigest("\n".join(chain.from_iterable(blocks))) >> 1
            below: dict[str, tuple] = {}
            branches: dict[str, list] = {}  # for each path, the hashes of the nodes that it leads through
            for path, text in blocks:
                if path not in branches:
                    parts = path.split("/")
                    branches[path] = [
                        (*below.setdefault("/".join(parts[:i]), (xxhash.xxh64(), xxhash.xxh64())), "/".join(parts[i:]) + "\n")
                        for i in range(2, len(parts) + 1)
                    ]
                for content, layout, rest in branches[path]:
                    content.update(text + "\n")
                    layout.update(rest)
            for path, (content, layout) in below.items():
                for name, value in zip(rows, (host, whole, path, content.intdigest() >> 1, layout.intdigest() >> 1)):
                    rows[name].append(value)
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], names=list(rows))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """``host`` and the ``paths`` of its style tree that hardly differ between its distinct pages.

    The importance of a node is the larger of its content's and its presentation's entropy, each as a
    share of the most that so many pages could give.  Pages that show the same count once.  With fewer
    than ``MANY_PAGES`` pages, entropy says little, and only what all of them repeat unchanged is
    unimportant.  A node that holds everything its host's pages show is kept.
    """
    html = pages.select(_host().alias("host"), F.col("html"))
    seen = stored(html.mapInArrow(_styles, "host string, page long, path string, content long, layout long"), "page-styles")
    seen = seen.groupBy("host", "path", "page").agg(F.first("content").alias("content"), F.first("layout").alias("layout"))

    def importance(column: str) -> DataFrame:
        counts = seen.groupBy("host", "path", column).agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n")
        entropy = F.log2(total) - F.sum(F.col("n") * F.log2("n")) / total
        return counts.groupBy("host", "path").agg(total.alias("pages"), (entropy / F.greatest(F.log2(total), F.lit(1.0))).alias(column))

    nodes = importance("content").join(importance("layout").drop("pages"), ["host", "path"])
    hosts = seen.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).where("host_pages > 1")
    same = (F.col("pages") == F.col("host_pages")) & (F.greatest("content", "layout") < 1e-9)
    unimportant = (F.col("pages") >= MANY_PAGES) & (F.greatest("content", "layout") < LEAST_IMPORTANCE)
    low = nodes.join(hosts, "host").where(F.when(F.col("host_pages") < MANY_PAGES, same).otherwise(unimportant))
    low = low.where(~F.col("path").rlike("^(/html)?(/body)?$"))
    return low.groupBy("host").agg(F.collect_set("path").alias("paths"))


def extract_main_text(pages: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of every page and its main ``text``, one line for each block.

    ``pages`` has ``url`` and ``html``.  Character references are decoded, and white space inside a
    block becomes one space.  A null or empty page has an empty text, and pages without a URL form a
    host of their own.
    """
    low = stored(unimportant_branches(pages), "unimportant-branches")
    rows = pages.select(F.struct(*columns).alias("row"), _host().alias("host"), F.col("html"))
    joined = rows.join(low, "host", "left").select("row", "paths", "html")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, htmls in text_blocks(batches, "html"):
            texts = []
            for cut, page in zip(block.column("paths").to_pylist(), htmls):
                cut = tuple(f"{p}/" for p in cut or ())
                texts.append("\n".join(t for p, t in page_blocks(page.decode()) if not (cut and f"{p}/".startswith(cut))))
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    schema = joined.select("row", F.lit("").alias("text")).schema
    return joined.mapInArrow(run, schema).select("row.*", "text")
