"""Main text of web pages, chosen by how text is spread over the tag paths of a page.

A page is cut into blocks of text, each with the path of tags from the root to
it.  Blocks in menus, forms, adverts, comments and the like are left out by
their markup.  For each path the text length and punctuation of its blocks are
summed; both are smoothed over the paths of one container and fused into a
score.  The scores only tell which elements hold the main text; all blocks in
those are kept, short ones too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*'|["'])*?)>|<[!?][^>]*>""",
    re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
ARTICLE = frozenset(["article", "main"])
#: Elements without readable text.
SILENT = frozenset("button select svg canvas object audio video".split())
#: Elements that mark what isn't part of an article; some pages are held by one form, or by a head left open.
APART = frozenset("nav aside footer menu dialog form head".split())
WRAPPING = frozenset(["form", "head"])
#: Whole class names, ids and roles that do so, with "-" for "_".
APART_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices
    overlay popup promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget contentinfo complementary
    ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle comment-body comment-form comment-list
    comment-respond comments-area comments-section cookie-banner cookie-bar cookie-consent cookie-notice cookie-popup
    disqus-thread footer-links footer-menu left-sidebar main-menu main-nav main-navigation nav-bar nav-links nav-menu
    navigation-menu newsletter-form newsletter-signup page-footer post-comments post-navigation primary-menu promo-box
    related-articles related-content related-links related-posts related-stories right-sidebar search-box search-form
    share-bar share-buttons share-links sidebar-left sidebar-right site-footer site-header site-nav site-navigation
    social-icons social-links social-media social-share subscribe-form top-bar top-menu top-nav widget-area""".split())
#: Parts of longer names that do so too, as in ``user-comments`` or ``sidebar__inner``, unless the name starts as those do
#: that say what a page has or lacks.
APART_PARTS = frozenset("""ad ads advert advertisement comment comments consent cookie cookies disqus gdpr newsletter notice
    notices promo sidebar sponsor sponsored""".split())
LAYOUT_STARTS = frozenset("has is no not show with without".split())
#: A start tag that ends an open element of the same group, as their end tags may be left out.
ENDS_SAME = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
MARKS = re.compile(r"[.,;:!?…。，、！？؟।]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LEAST_SHARE = 0.1  # of the best container's score
TEASER_SHARE = 0.25  # of the text outside links; an article with a low score and less than this is a teaser


@lru_cache(maxsize=10_000)
def named_apart(names: str) -> bool:
    """Whether one of the class names, ids or roles in ``names`` marks what isn't part of an article."""
    for name in names.lower().replace("_", "-").split():
        parts = name.split("-")
        if name in APART_NAMES or parts[0] not in LAYOUT_STARTS and not APART_PARTS.isdisjoint(parts):
            return True
    return False


@dataclass
class Block:
    """A run of text between block-level tags."""

    path: tuple[str, ...]
    within: tuple[int, ...]  # numbers of the elements of the path
    text: str
    linked: int

    @property
    def unlinked(self) -> int:
        return max(len(self.text) - self.linked, 0)


@dataclass(slots=True)
class Element:
    """An open or closed element; what is said of text, links and setting apart includes what holds it."""

    tag: str
    number: int
    marked: bool  # as apart, by its own tag or names
    by_tag: bool
    silent: bool
    apart: bool
    linked: bool
    held: int  # characters of text outside links: those before it while it is open, then those in it
    last: int = 0  # number of the last element in it


class PageReader:
    """Cuts one page into blocks, leaving out those that markup sets apart, save elements numbered in ``kept``."""

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        self.kept = kept
        self.open: list[Element] = []
        self.weighed: list[Element] = []  # marked elements and articles
        self.count = 0
        self.unlinked = 0
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                outer = [e for e in self.open if e.tag not in INLINE]
                self.blocks.append(Block(tuple(e.tag for e in outer), tuple(e.number for e in outer), text, self.linked))
            self.parts, self.linked = [], 0

    def add(self, raw: str) -> None:
        inner = self.open[-1] if self.open else None
        if not raw or inner and inner.silent:
            return
        linked = inner is not None and inner.linked
        if not linked:
            self.unlinked += len(raw.strip())
        if not (inner and inner.apart):
            text = unescape(raw) if "&" in raw else raw
            self.parts.append(text)
            if linked:
                self.linked += len(text)

    def close(self, tags: str) -> None:
        """Close the innermost of ``tags`` and all that is open in it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in tags.split():
                self.close_from(at)
                return

    def close_from(self, at: int) -> None:
        for element in self.open[at:]:
            element.held, element.last = self.unlinked - element.held, self.count
        del self.open[at:]

    def start(self, tag: str, more: str) -> None:
        if tag not in INLINE:
            self.flush()
            names = [e.tag for e in self.open]
            if "p" in names:
                self.close("p")
            elif tag in ENDS_SAME and not (tag == "li" and names and names[-1] in ("ul", "ol")):
                self.close(ENDS_SAME[tag])
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID or more.endswith("/"):
            return
        by_tag = tag in APART or tag == "header" and not any(e.tag in ARTICLE for e in self.open)
        marked = by_tag
        if not marked and tag not in ("html", "body", "main") and "=" in more:
            marked = any(named_apart("".join(filter(None, m.groups()))) for m in NAMES.finditer(more))
        self.count += 1
        holder = self.open[-1] if self.open else None
        silent = tag in SILENT or holder is not None and holder.silent
        apart = holder is not None and holder.apart
        if not apart and (silent or marked and self.count not in self.kept):
            apart = True
            if tag in INLINE:
                self.parts.append(" ")
        element = Element(tag, self.count, marked, by_tag and tag not in WRAPPING, silent, apart,
                          tag == "a" or holder is not None and holder.linked, self.unlinked)
        self.open.append(element)
        if marked or tag in ARTICLE:
            self.weighed.append(element)

    def read(self, html: str) -> list[Block]:
        at, end = 0, len(html)
        while at < end:
            token = TOKEN.search(html, at)
            if not token:
                break
            self.add(html[at:token.start()])
            at, tag = token.end(), (token["tag"] or "").lower()
            if not tag:
                continue
            if token["end"]:
                if tag not in INLINE:
                    self.flush()
                self.close(tag)
            elif tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else end
            else:
                self.start(tag, token["more"])
        self.add(html[at:])
        self.flush()
        self.close_from(0)
        return self.blocks

    def wrappers(self) -> frozenset[int]:
        """Elements marked as apart that hold the page's article, or most of its text outside links.

        The page's article is its longest, unless a main element has over twice
        its text: then it is a teaser.  Menus, asides and footers said to be so by
        their tag must hold both, as a short article can stand over a long footer.
        """
        longest = {tag: max((e for e in self.weighed if e.tag == tag and not e.marked), key=lambda e: e.held, default=None)
                   for tag in ARTICLE}
        least = longest["main"].held / 2 if longest["main"] else 0
        articles = [e.number for e in longest.values() if e and e.held >= least]
        kept = set()
        for element in self.weighed:
            if element.marked:
                signs = (any(element.number < n <= element.last for n in articles), 2 * element.held > self.unlinked)
                if all(signs) if element.by_tag else any(signs):
                    kept.add(element.number)
        return frozenset(kept)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page that markup does not set apart."""
    reader = PageReader()
    blocks = reader.read(html)
    kept = reader.wrappers()
    return PageReader(kept).read(html) if kept else blocks


def container(path: tuple[str, ...]) -> tuple[str, ...]:
    """What a path's score is smoothed over: the article that holds it, else its parent."""
    for at, tag in enumerate(path):
        if tag in ARTICLE:
            return path[:at + 1]
    return path[:-1]


def grown(blocks: list[Block], holder: tuple[int, ...], strays: set[int]) -> tuple[int, ...]:
    """The outermost element around ``holder`` whose other text belongs to the text in it.

    It does if it has a heading and more text outside links than in them.
    ``strays`` are blocks that belong to other texts.
    """
    inside = [i for i, b in enumerate(blocks) if b.within[:len(holder)] == holder]
    start, end = inside[0], inside[-1] + 1
    best, headed, linked, unlinked = holder, False, 0, 0
    for depth in range(len(holder) - 1, -1, -1):
        low, high = start, end
        while low and blocks[low - 1].within[:depth] == holder[:depth]:
            low -= 1
        while high < len(blocks) and blocks[high].within[:depth] == holder[:depth]:
            high += 1
        for i in (*range(low, start), *range(end, high)):
            if i not in strays:
                headed = headed or not HEADINGS.isdisjoint(blocks[i].path)
                linked += blocks[i].linked
                unlinked += blocks[i].unlinked
        if headed and unlinked > linked:
            best, headed, linked, unlinked = holder[:depth], False, 0, 0
        start, end = low, high
    return best


def main_text(html: str | None) -> str:
    """The blocks of the article in page order, one a line; empty for a null, empty or textless page."""
    blocks = read_blocks(html) if html else []
    if not blocks:
        return ""
    paths: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        sums = paths[block.path]
        sums[0] += block.unlinked
        sums[1] += len(MARKS.findall(block.text))
        sums[2] += 1
    smooth: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, sums in paths.items():
        smooth[container(path)] = [a + b for a, b in zip(smooth[container(path)], sums)]
    holders = [b.within[:len(container(b.path))] for b in blocks]
    held: dict[tuple[int, ...], int] = defaultdict(int)
    for block, holder in zip(blocks, holders):
        if not ARTICLE.isdisjoint(block.path):
            held[holder] += block.unlinked
    total = sum(b.unlinked for b in blocks)
    # A marked article with most of the text outweighs what is around it; smaller ones compete with all else.
    marked = bool(held) and 2 * max(held.values()) >= total
    score = {c: text / n * (1 + marks / n) for c, (text, marks, n) in smooth.items() if not marked or c and c[-1] in ARTICLE}
    least = LEAST_SHARE * max(score.values())
    scores = [score.get(container(b.path), -1) for b in blocks]
    good = [s >= least or h in held and held[h] >= TEASER_SHARE * total for h, s in zip(holders, scores)]
    at = max(range(len(blocks)), key=lambda i: (scores[i], blocks[i].unlinked))
    strays = {i for i, b in enumerate(blocks) if not good[i] and not ARTICLE.isdisjoint(b.path)}
    main = holders[at] if not ARTICLE.isdisjoint(blocks[at].path) else grown(blocks, holders[at], strays)
    # Another element with a good score is kept whole too, unless it holds the main one and so perhaps all of the page.
    whole = {h[-1] for h, g in zip(holders, good) if g and h != main[:len(h)]} | {*main[-1:]}
    return "\n".join(b.text for i, b in enumerate(blocks) if good[i] or i not in strays and (
        not main or not whole.isdisjoint(b.within)))


def with_main_text(df: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add ``name``, the main text of each row's whole page.

    Character references are decoded, white space in a block becomes one space,
    blocks are joined by one line feed, and nothing else is cut.  Null and empty
    pages give an empty text; equal pages give equal texts; other columns play
    no part, and one called ``name`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text).astype(object)

    return df.withColumn(name, extract(html))
