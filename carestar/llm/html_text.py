"""Main text of web pages, found by the ratios of text and punctuation on each tag path."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Comments, declarations, elements whose content is no markup, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>",
    re.S | re.I,
)
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; all others separate blocks.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
#: Start tags that end an open element of the listed kinds.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
#: Elements that start tags of ``CLOSES`` never look beyond.
SCOPES = {"ul", "ol", "dl", "table", "select", "html", "body", "article", "section", "div"}
#: Elements that never hold article text.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "head", "menu", "dialog", "object", "audio", "video"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu"}
#: Words in class names and ids that mark menus, notices, adverts and reader comments.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "widget",
}
#: Words before one of these in a name that say an element is beside or without it.
BESIDE_WORDS = {"has", "no", "with", "without"}
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?。，、！？；：…]")
#: Elements that can be the article's container; the root, without a tag, is one as well.
CONTAINERS = {"", "html", "body", "div", "section", "td", "center"}
BLANK = re.compile(r"\s+")


class _Node:
    __slots__ = ("aside", "inside", "named", "parent", "path", "tag")

    def __init__(self, tag: str, parent: _Node | None, aside: bool, named: bool = False):
        self.tag, self.parent, self.aside = tag, parent, aside
        #: This element and those around it whose names mark them as no article text.
        self.named: tuple[_Node, ...] = (parent.named if parent else ()) + ((self,) if named else ())
        self.path = f"{parent.path}/{tag}" if parent else tag
        self.inside = tag == "article" or tag == "main" or bool(parent and parent.inside)


def _is_aside(tag: str, attributes: str, parent: _Node) -> bool:
    if parent.aside or tag in ASIDE_TAGS:
        return True
    if tag == "header":
        return not parent.inside
    roles = ("".join(values).lower() for name, *values in ATTRIBUTE.findall(attributes) if name.lower() == "role")
    return any(role in ASIDE_ROLES for role in roles)


def _is_named_aside(tag: str, attributes: str) -> bool:
    if not attributes or tag in {"html", "body", "article", "main"}:
        return False
    for attribute, *values in ATTRIBUTE.findall(attributes):
        for name in "".join(values).split() if attribute.lower() != "role" else ():
            for word in map(str.lower, NAME_WORDS.findall(name)):
                if word in BESIDE_WORDS:
                    break
                if word in ASIDE_WORDS:
                    return True
    return False


def _without_named(blocks: list[tuple[_Node, str]]) -> list[tuple[_Node, str]]:
    """Blocks outside elements that their names mark, unless such an element holds the page's article or most of its text."""
    if not any(n.named for n, _ in blocks):
        return blocks
    articles = [_article(n) for n, _ in blocks if n.inside]
    held: dict[_Node, int] = {}
    for node, text in blocks:
        for up in node.named:
            held[up] = held.get(up, 0) + len(text)
    if any(not a.named for a in articles):
        kept = set()
    elif articles:
        kept = {up for a in articles for up in a.named}
    else:
        most = sum(len(t) for _, t in blocks) / 2
        kept = {up for up, size in held.items() if size > most}
    return [(n, t) for n, t in blocks if kept.issuperset(n.named)]


def _article(node: _Node) -> _Node:
    """The outermost article or main element around ``node``."""
    while node.parent and node.parent.inside:
        node = node.parent
    return node


def _blocks(page: str) -> Iterator[tuple[_Node, str]]:
    """(element, raw text) of every run of text between block boundaries, in page order."""
    node, parts, at, owner = _Node("", None, False), [], 0, None

    def opened(upto: str) -> _Node | None:
        found = node
        while found and found.tag != upto:
            found = found.parent
        return found

    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            owner = owner or node
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and parts:
            yield owner, "".join(parts)
            parts, owner = [], None
        if m[2]:
            found = opened(tag)
            if found and found.parent:
                if (found.aside, found.named) != (found.parent.aside, found.parent.named) and parts:
                    yield owner, "".join(parts)
                    parts, owner = [], None
                node = found.parent
        elif tag not in VOID:
            if tag not in INLINE and (p := opened("p")):
                node = p.parent
            elif tag in CLOSES:
                up = node
                while up.parent and up.tag not in SCOPES and up.tag not in CLOSES[tag]:
                    up = up.parent
                if up.tag in CLOSES[tag]:
                    node = up.parent
            child = _Node(tag, node, _is_aside(tag, m[4], node), _is_named_aside(tag, m[4]))
            if (child.aside, child.named) != (node.aside, node.named) and parts:
                yield owner, "".join(parts)
                parts, owner = [], None
            if not m[4].endswith("/") or tag not in {"path", "g"}:
                node = child
    if at < len(page):
        parts.append(page[at:])
        owner = owner or node
    if parts:
        yield owner, "".join(parts)


def _clean(raw: str) -> str:
    return BLANK.sub(" ", html.unescape(raw) if "&" in raw else raw).strip()


def main_text(page: str | None) -> str:
    """Text of the page's article, its blocks joined by one space; empty if there is none.

    Blocks of text outside menus, notices, forms and the like are grouped by their tag path
    from the root. A path's text ratio is its characters per block, its punctuation ratio the
    marks per block; both are smoothed over neighbouring blocks of the page, multiplied, and
    paths above the threshold are content. The article is the smallest container around all of that
    content, and every block in it counts, so that headings and short paragraphs stay. Where no element
    is marked as the article, parts of the container go whose paths score less than half of the page's text.
    """
    blocks = _without_named([(n, t) for n, raw in _blocks(page or "") if not n.aside and (t := _clean(raw))])
    if not blocks:
        return ""
    if any(n.inside for n, _ in blocks):
        blocks = [(n, t) for n, t in blocks if n.inside]
    paths = {p: i for i, p in enumerate(dict.fromkeys(n.path for n, _ in blocks))}
    of = np.array([paths[n.path] for n, _ in blocks])
    size = np.array([len(t) for _, t in blocks], float)
    marks = np.array([len(PUNCTUATION.findall(t)) for _, t in blocks], float)
    each = np.bincount(of)
    fused = _smooth((np.bincount(of, size) / each)[of]) * (1 + _smooth((np.bincount(of, marks) / each)[of]))
    score = np.bincount(of, fused) / each
    content = score[of] >= min(score.std(), score.max())
    region = _around([n for (n, _), c in zip(blocks, content) if c])
    typical = float((score[of] * size).sum() / size.sum())
    strong = {_part(n, region) for (n, _), s in zip(blocks, score[of]) if s >= typical / 2}
    return " ".join(t for n, t in blocks if _within(n, region) and (n.inside or _belongs(n, _part(n, region), strong)))


def _part(node: _Node, region: _Node) -> _Node:
    """The element right below ``region`` that holds ``node``; ``node`` itself where there is none."""
    part = node
    while node and node is not region:
        part, node = node, node.parent
    return part


def _belongs(node: _Node, part: _Node, strong: set[_Node]) -> bool:
    """Whether a block is part of the text: parts with text like the article's, single paragraphs and the title are."""
    return part in strong or part.tag not in CONTAINERS or "/h1" in node.path


def _smooth(values: np.ndarray) -> np.ndarray:
    """Weighted mean over each block and its two neighbours to either side."""
    weights = np.array([1.0, 4.0, 6.0, 4.0, 1.0])
    return np.convolve(values, weights)[2:-2] / np.convolve(np.ones(len(values)), weights)[2:-2]


def _around(nodes: list[_Node]) -> _Node:
    """The deepest container that holds all of the content; an article is not divided further."""
    kinds = {"", "article", "main"} if any(n.inside for n in nodes) else CONTAINERS
    region = nodes[0]
    for node in dict.fromkeys(nodes):
        while not _within(node, region):
            region = region.parent
    while region.tag not in kinds:
        region = region.parent
    return region


def _within(node: _Node | None, region: _Node) -> bool:
    while node and node is not region:
        node = node.parent
    return node is region


def extract_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of every page; NULL and empty pages give an empty text. Other columns pass through."""

    @pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(to, text_of(F.coalesce(F.col(html_col), F.lit(""))))


def page_texts(pages: DataFrame, id_col: str = "page_id", url: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, URL, ``text`` and its number of code points."""
    found = extract_text(pages.select(id_col, F.col(url).alias("url"), F.col(html_col).alias("_html")), "_html")
    return found.select(id_col, "url", "text", F.length("text").cast("long").alias("n_chars"))
