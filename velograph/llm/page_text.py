"""Main text of web pages through wrappers inferred from pages of the same host.

A wrapper is a regular expression without unions, written as a tree: each
element holds child elements that occur once, optionally, or repeatedly, and
text slots. It starts as one page's structure and is aligned with the next
page again and again: elements that only one side has become optional, runs of
the same element become a repeated group, and texts become slots. A slot
remembers the texts that every page has there: menus and notices stay the same
from page to page, articles don't. Wrappers of single batches are aligned with
each other in the same way, so pages of one host are never gathered.

The finished wrapper shows where a host keeps its article: in an element that
says so, or else in the one with most blocks whose text changes. Each page's
text is then read from there. Where only the comparison of pages tells the
article, texts that stay the same inside it are left out too.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velograph.llm.frames import broadcast_if_small, saved
from velograph.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# An open element of these closes when one of the same group begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = set("head nav header footer aside form button select menu dialog".split())
# Words in class names, ids and roles that tell an element isn't part of the article.
BOILERPLATE_NAME = re.compile(
    r"(^|[^a-z])(ads?|adverts?|advertisement|breadcrumbs?|comments?|cookies?|consent|disqus|footer|nav|navbar|navigation"
    r"|newsletter|popup|modal|promoted|related|share|sharing|sidebar|sponsor(ed)?|subscribe)([^a-z]|$)",
    re.IGNORECASE,
)
# These tell it only as whole names: a press notice or a banner story is an article's own.
BOILERPLATE_WHOLE = set("banner header menu notice notices notification promo replies responses social widget".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | {"p", "blockquote", "pre", "li", "#text"}
# Texts that stay the same are taken for the host's own from this many different pages.
MIN_PAGES = 3
ARTICLE_NAME = re.compile(r"(^|[^a-z])(article|content|entry|main|post|story)([^a-z]|$)", re.IGNORECASE)
TEXT = "#text"


class Element:
    """An element of a page or wrapper: its key (tag and names), children, and how often it occurs.

    A text slot also has the checksums of the texts that all pages have there,
    and the number of pages.
    """

    __slots__ = ("key", "children", "optional", "repeated", "texts", "pages")

    def __init__(self, key: str, children=None, optional: bool = False, repeated: bool = False, texts=frozenset(), pages: int = 1):
        self.key, self.children, self.optional, self.repeated = key, children or [], optional, repeated
        self.texts, self.pages = texts, pages

    @property
    def tag(self) -> str:
        return self.key.split(" ", 1)[0]

    def boilerplate(self) -> bool:
        if self.tag in BOILERPLATE_TAGS:
            return True
        names = self.key[len(self.tag) :].lower()
        return self.tag not in ("html", "body", "article", "main") and bool(BOILERPLATE_NAME.search(names) or BOILERPLATE_WHOLE & set(names.split()))

    def varies(self) -> bool:
        """Whether it holds text directly that isn't the same on all pages."""
        slots = [self] if self.key == TEXT else [c for c in self.children if c.key == TEXT]
        return any(not s.texts or s.pages < MIN_PAGES for s in slots)

    def packed(self) -> list:
        return [self.key, int(self.optional), int(self.repeated), [c.packed() for c in self.children], sorted(self.texts), self.pages]

    @staticmethod
    def unpacked(packed: list) -> Element:
        key, optional, repeated, children, texts, pages = packed
        return Element(key, [Element.unpacked(c) for c in children], bool(optional), bool(repeated), frozenset(texts), pages)


def checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def parse(html: str) -> tuple[Element, list[str]]:
    """The page's tree of block elements, with a text slot for each run of text, and the slots' texts in page order."""
    root = Element("html")
    open_elements, texts, run = [root], [], []

    def end_run() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            open_elements[-1].children.append(Element(TEXT, texts=frozenset([checksum(text)])))
            texts.append(text)

    for m in TOKEN.finditer(html):
        token, tag = m[0], (m[3] or "").lower()
        if not tag:
            if token[0] != "<" or token == "<":
                run.append(unescape(token))
        elif tag in INLINE or tag == "html":
            continue
        elif tag in VOID:
            run.append(" ")
            if tag == "hr":
                end_run()
        elif m[2]:
            end_run()
            at = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag), 0)
            if at:
                del open_elements[at:]
        else:
            end_run()
            if open_elements[-1].tag == "p" or open_elements[-1].tag in CLOSES.get(tag, ()):
                open_elements.pop()
            names = " ".join(n for a in ATTRIBUTE.finditer(m[4] or "") for n in (a[2] or a[3] or a[4] or "").split())
            element = Element(f"{tag} {re.sub(r'[0-9]+', '0', names)}".strip())
            open_elements[-1].children.append(element)
            if not m[4].endswith("/"):
                open_elements.append(element)
    end_run()
    return root, texts


def merged(x: Element, y: Element, one_page: bool) -> Element:
    """Two elements of one key as one. Slots of one page hold the texts of both; of different pages, those that both have."""
    texts, pages = (x.texts | y.texts, max(x.pages, y.pages)) if one_page else (x.texts & y.texts, x.pages + y.pages)
    return Element(x.key, align(x.children, y.children, one_page), x.optional or y.optional, x.repeated or y.repeated, texts, pages)


def align(a: list[Element], b: list[Element], one_page: bool = False) -> list[Element]:
    """One expression for two sequences of children: common ones merged, the others optional, neighbours repeated."""
    a, b = fold(a), fold(b)
    both = []
    for how, a1, a2, b1, b2 in SequenceMatcher(None, [x.key for x in a], [x.key for x in b], autojunk=False).get_opcodes():
        if how == "equal":
            both += [merged(x, y, one_page) for x, y in zip(a[a1:a2], b[b1:b2])]
        else:
            both += [Element(x.key, x.children, True, x.repeated, x.texts, x.pages) for x in a[a1:a2] + b[b1:b2]]
    return fold(both)


def fold(children: list[Element]) -> list[Element]:
    """Neighbouring elements of one key as a single repeated element, with their contents aligned."""
    folded: list[Element] = []
    for child in children:
        if folded and folded[-1].key == child.key:
            last = folded.pop()
            optional = last.optional and child.optional
            child = merged(last, child, True)
            child.optional, child.repeated = optional, True
            folded.append(child)
        else:
            folded.append(Element(child.key, fold(child.children), child.optional, child.repeated, child.texts, child.pages))
    return folded


def merge_wrappers(wrappers: list[str]) -> str:
    roots = (Element.unpacked(json.loads(packed)) for packed in sorted(set(wrappers)))
    return json.dumps(reduce(lambda a, b: merged(a, b, False), roots).packed())


def article_place(wrapper: Element) -> tuple[set[str], set[int]]:
    """Keys of the elements that hold the article (none if the whole body does), and checksums of texts there that aren't its own."""
    tagged, named, blocks = set(), set(), {}

    def walk(e: Element) -> None:
        if e.boilerplate():
            return
        if e.tag in ("article", "main"):
            tagged.add(e.key)
        elif e.tag != "body" and ARTICLE_NAME.search(e.key[len(e.tag) :]):
            named.add(e.key)
        held = sum(1 + c.repeated for c in e.children if c.tag in BLOCKS and c.varies() and not c.boilerplate())
        if e.tag not in ("html", "body") and held > 1:
            blocks[e.key] = max(held, blocks.get(e.key, 0))
        for c in e.children:
            walk(c)

    walk(wrapper)
    if tagged or named:
        return tagged or named, set()
    return {max(sorted(blocks), key=blocks.get)} if blocks else set(), constant_texts(wrapper)


def constant_texts(e: Element) -> set[int]:
    own = set(e.texts) if e.key == TEXT and e.pages >= MIN_PAGES else set()
    return own.union(*map(constant_texts, e.children))


def read_page(html: str, articles: set[str], constant: set[int] = frozenset()) -> str:
    """Text blocks inside the article elements, one to a line; of the whole page if it has none of them."""
    root, texts = parse(html)

    def blocks(inside_only: bool) -> list[str]:
        kept, at = [], iter(texts)

        def walk(e: Element, inside: bool, dropped: bool, header: bool) -> None:
            # An article's own header holds its title.
            header = header or (inside and e.tag == "header")
            inside, dropped = inside or e.key in articles, dropped or (e.boilerplate() and e.tag != "header") or (e.tag == "header" and not inside)
            for c in e.children:
                if c.key == TEXT:
                    text = next(at)
                    if not dropped and (inside or not inside_only) and (not header or e.tag in HEADINGS) and not c.texts <= constant:
                        kept.append(text)
                else:
                    walk(c, inside, dropped, header)

        walk(root, False, False, False)
        return kept

    return "\n".join(blocks(True) or blocks(False))


def _batch_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas: host, html -> host, wrapper, one for each host and batch."""
    for batch in batches:
        hosts = {}
        for host, html in zip(batch["host"], batch["html"]):
            page = json.dumps(Element("html", fold(parse(html)[0].children)).packed())
            hosts.setdefault(host, set()).add(page)
        yield pd.DataFrame([(h, merge_wrappers(list(w))) for h, w in hosts.items()], columns=["host", "wrapper"])


def _merged(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": group["host"].iloc[:1].to_numpy(), "wrapper": [merge_wrappers(group["wrapper"].tolist())]})


def host_of(url):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all ``pages`` (url, html). Pages without a readable host share one wrapper.

    Wrappers of a host are merged in two steps, so a host with a large part of
    all pages is spread over many tasks first.
    """
    made = pages.where("html is not null").select(host_of(F.col("url")).alias("host"), "html").mapInPandas(_batch_wrappers, "host string, wrapper string").distinct()
    partly = made.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(_merged, "host string, wrapper string")
    return partly.groupBy("host").applyInPandas(_merged, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text: one line for each block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out, white space is collapsed and character references
    are decoded. A null or empty page gives ''. Columns named text, host or
    wrapper are replaced.
    """
    pages = pages.drop("text", "host", "wrapper")
    wrappers = broadcast_if_small(saved(infer_wrappers(pages), "page-wrappers"), row_bytes=F.octet_length("wrapper") + 64)

    @F.pandas_udf("string")
    def read(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        places = {w: article_place(Element.unpacked(json.loads(w))) for w in wrapper.dropna().unique()}
        return pd.Series([read_page(h, *places.get(w, (set(),))) if h else "" for h, w in zip(html, wrapper)], dtype=object)

    placed = pages.withColumn("host", host_of(F.col("url"))).join(wrappers, "host", "left")
    return placed.withColumn("text", read("html", "wrapper")).select(*pages.columns, "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
