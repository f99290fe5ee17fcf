"""Extract the main text of web pages by removing what a site repeats from page to page.

An element's hash covers its name, attributes and all that lies in it.  Hashes are counted per host, and an element that stands beside
at least ``MANY`` different main texts is part of the site's template and is removed with all it
holds.  Copies of one article are one main text, so they make no template.  Articles also
quote each other, so paragraphs, headings and the like inside an article are never counted.

Hosts with few pages repeat nothing.  There, and for what differs on each page, element
names, roles and class names tell menus, adverts, forms, reader comments and the like.  If the page
marks an article, what is left of the longest one is its text; else what is left of the page.

Pages without html, or without text outside such parts, have an empty text.  Pages without a host
count together.  Repeated rows each get their text.  Markup that ends too early is closed at its end.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.groups import with_group_values
from tessera.sources.tables import cut_lineage

MANY = 4

# comments, and elements whose content is neither text nor markup
_UNREAD = re.compile(r"<(?:!--.*?(?:-->|\Z)|((?i:script|style|template|noscript|textarea|title|iframe|svg))\b[^>]*>.*?(?:</(?i:\1)[^>]*>|\Z))", re.S)
_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)>|[!?/][^>]*>)""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "dl", "dt", "dd", "figure", "figcaption", "ol", "ul", "li",
               "table", "thead", "tbody", "tfoot", "caption", "tr", "td", "th"}
# a new element of the kind ends an open one of these, up to the nearest element that may hold both
_ENDS = {"li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
         "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}), "p": ({"p"}, set())}
_PAGE_PARTS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "form"}
_CLASS_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner", "cookie", "cookies",
                "consent", "gdpr", "notice", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "masthead",
                "comment", "comments", "disqus", "related", "recommended", "share", "sharing", "social", "newsletter", "subscribe", "subscription",
                "popup", "modal", "toolbar", "widget", "pagination", "login", "signup"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WHOLE = {"html", "body", "main", "article"}


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


@dataclass(slots=True)
class Element:
    """An element that is a block of its own, from its tag to its end, counted in pieces of the page."""

    name: str
    attributes: str
    first: int
    last: int
    in_article: bool


class Page:
    """A page's ``lines``, which are the texts between block tags with their places, and its ``elements`` in order."""

    def __init__(self, html: str):
        # text, then closing slash, name, attributes and text for each tag
        self.pieces = _TAG.split(_UNREAD.sub(" ", html))
        self.lines: list[tuple[int, str]] = []
        self.elements: list[Element] = []
        waiting, articles = [], 0
        text = [self.pieces[0]]
        for at in range(2, len(self.pieces), 4):
            name = self.pieces[at]
            if name is None or (name := name.lower()) in _INLINE:
                text.append(" " + self.pieces[at + 2] if name == "br" else self.pieces[at + 2])
                continue
            if line := " ".join(unescape("".join(text)).split()):
                self.lines.append((at - 1, line))
            text = [self.pieces[at + 2]]
            if self.pieces[at - 1]:
                kept = next((i for i in range(len(waiting) - 1, -1, -1) if waiting[i].name == name), len(waiting))
            elif name in _EMPTY:
                continue
            else:
                kept = len(waiting)
                ended, within = _ENDS.get(name, _ENDS["p"])
                for i in range(len(waiting) - 1, -1, -1):
                    if waiting[i].name in ended:
                        kept = i
                    elif waiting[i].name in within or waiting[i].name not in _PARAGRAPHS:
                        break
            while len(waiting) > kept:
                closed = waiting.pop()
                closed.last = at
                articles -= closed.name == "article"
            if not self.pieces[at - 1]:
                waiting.append(Element(name, self.pieces[at + 1], at, len(self.pieces), articles > 0))
                self.elements.append(waiting[-1])
                articles += name == "article"
        if line := " ".join(unescape("".join(text)).split()):
            self.lines.append((len(self.pieces) - 1, line))
        self.places = [at for at, _ in self.lines]

    def lines_in(self, element: Element) -> range:
        """Numbers of the lines in ``element``."""
        return range(bisect_right(self.places, element.first), bisect_right(self.places, element.last))

    def hash(self, element: Element) -> int | None:
        """Hash of all that lies in ``element``; None if it can't be part of a template."""
        if element.in_article and element.name in _PARAGRAPHS or element.name in _WHOLE or not self.lines_in(element):
            return None
        return _hash("\0".join(filter(None, self.pieces[element.first:element.last - 1])))

    def repeatable(self) -> tuple[list[int], int]:
        """Hashes of the elements that may belong to a template, and one that stands for the page's main text.

        That is its longest article or, where none is marked, its longest line.
        """
        found = {self.hash(element) for element in self.elements} - {None}
        articles = [self.lines_in(element) for element in self.elements if element.name == "article"]
        texts = ["\n".join(self.lines[i][1] for i in own) for own in articles] or [line for _, line in self.lines]
        return list(found), _hash(max(texts, key=len, default=""))

    def is_part(self, element: Element) -> bool:
        """Whether name, role or class say that ``element`` is no part of the main text."""
        if element.name in _PAGE_PARTS or element.name == "header" and not element.in_article:
            return True
        if "=" not in element.attributes or element.name in ("html", "body", "main"):
            return False
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(element.attributes)}
        words = {w.lower() for name in ("class", "id") for w in _WORD.findall(given.get(name, ""))}
        if element.name == "article":
            return bool(words & {"comment", "comments"})
        if not words & _CLASS_WORDS and given.get("role", "").lower() not in _ROLES and given.get("aria-hidden") != "true":
            return False
        return not any(e.name in ("article", "main", "h1") for e in self.elements if element.first < e.first < element.last)

    def main_text(self, template: set[int]) -> str:
        """The text without elements of the ``template`` and other page parts, one line per block."""
        left, over, articles = set(range(len(self.lines))), 0, []
        for element in self.elements:
            if element.first < over:
                continue
            if self.is_part(element) or template and self.hash(element) in template:
                over = element.last
                left.difference_update(self.lines_in(element))
            elif element.name == "article" and not element.in_article:
                articles.append(self.lines_in(element))
        longest = max(articles, key=lambda own: sum(len(self.lines[i][1]) for i in own if i in left), default=None)
        return "\n".join(self.lines[i][1] for i in sorted(left if longest is None else left & set(longest)))


def extract_main_text(pages: DataFrame, many: int = MANY) -> DataFrame:
    """(page_id, url, text) for every page of (page_id, url, html)."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html").withColumn("_page", F.xxhash64("page_id", "url", "html"))

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, mains = zip(*(Page(html.as_py() or "").repeatable() for html in batch.column(2))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64())),
                                              pa.array(mains, pa.int64())], ["_page", "host", "hashes", "main"])

    listed = cut_lineage(rows.select("_page", F.xxhash64(host).alias("host"), "html").mapInArrow(
        elements, "_page long, host long, hashes array<long>, main long"))
    parts = listed.select("_page", F.explode("hashes").alias("hash"), "host", "main").withColumn("element", F.xxhash64("host", "hash"))
    template = (with_group_values(parts.select("_page", "hash", "element", "main"), "element", texts=F.count_distinct("main"))
                .where(F.col("texts") >= many).groupBy("_page").agg(F.collect_set("hash").alias("template")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress((html.as_py() or "").encode(), 1) for html in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary())], ["_page", "page_id", "url", "packed"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(zlib.decompress(packed.as_py()).decode()).main_text(set(hashes.as_py() or ()))
                     for packed, hashes in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    # pages meet their lists in a shuffle, packed tighter than Spark would
    packed = rows.select("_page", "page_id", "url", "html").mapInArrow(pack, f"_page long, page_id {kind}, url string, packed binary")
    return (packed.join(template, "_page", "left").select("page_id", "url", "packed", "template")
            .mapInArrow(extract, f"page_id {kind}, url string, text string"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
