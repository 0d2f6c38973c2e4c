"""Main text of web pages by tag-path ratios.

A page's text is grouped by the path of block tags from the root to it. Paths of an article
hold much text per occurrence and punctuate it; menus and labels do neither. Both ratios are
smoothed over the page's neighbouring blocks and multiplied. Paths above a threshold mark
the container that holds the content, and the container's other paths (headings,
short paragraphs) belong to the text as well.
"""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import by_bytes
from ledgerloom.llm.word_encoder import strings

#: Tags that only mark up words inside a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never text of the page.
NO_TEXT = frozenset("button canvas dialog head iframe input noscript object option script select style svg template textarea title".split())
#: Tags that stand beside an article, unless they hold it.
APART = frozenset("aside footer form menu nav".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main menu nav ol p pre section table ul".split())
#: Start tags that end an open element of their own kind.
ENDS_OWN_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
#: Names in an element's class, id or role that set it apart from the article, such as ``comments`` or ``site-footer-links``.
#: States of other elements, such as ``has-sidebar``, ``comments-open`` or ``hidden-xs``, aren't among them.
_BEFORE = r"(?:(?!(?:has|is|js|no|not|show|with|without)[_-])[a-z0-9]+[_-]+)*"
_AFTER = r"(?:[_-]+(?:area|bar|block|box|container|content|form|group|inner|items?|left|links?|list|main|message|panel|right|section|text|title|widget|wrap|wrapper|\d+))*"
NAMED_APART = re.compile(
    _BEFORE + r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|captcha|comments?|complementary|consent|contentinfo|cookies?|discussion|disqus"
    r"|feedback|footer|form|(?<![_-])hidden|login|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|respond|search"
    r"|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)" + _AFTER, re.IGNORECASE)
#: Headers belong to the article when they stand inside it.
NAMED_HEADER = re.compile(_BEFORE + "(?:header|masthead)" + _AFTER, re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")
#: A tag that the end of a truncated page cuts off.
_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")
#: Elements that can hold a whole article.
SECTIONS = frozenset("section div body td".split())
#: A marked article holds at least this share of the content; less is a teaser.
LEAST_ARTICLE = 0.1
#: Content paths reach at least this share of the page's best path.
THRESHOLD = 0.1


class _Blocks(HTMLParser):
    """Collect a page's text blocks: the path of block tags, the text, how much of it is links, and the elements apart around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], str, int, frozenset[int]]] = []
        self.headline: frozenset[int] | None = None
        self.article: frozenset[int] | None = None
        self.forms: set[int] = set()
        self._headers: set[int] = set()
        self._apart: list[frozenset[int] | None] = []  # None where no text of the page can stand
        self._inline_apart: list[str] = []
        self._text: list[str] = []
        self._in_link = self._linked = self._marks = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((tuple(self.path), text, self._linked, self._apart[-1] if self._apart else frozenset()))
        self._text, self._linked = [], 0

    def _cut(self, depth: int) -> None:
        self._end_block()
        del self.path[depth:], self._apart[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).split()
        named = any(map(NAMED_APART.fullmatch, names)) or any(k == "hidden" for k, _ in attrs)
        if tag in INLINE:
            self._in_link += tag == "a"
            if named or self._inline_apart:
                self._inline_apart.append(tag)
            return
        if tag in ENDS_PARAGRAPH and "p" in self.path:
            self._cut(self.path.index("p"))
        if self.path and self.path[-1] in ENDS_OWN_KIND.get(tag, ()):
            self._cut(len(self.path) - 1)
        self._end_block()
        self._inline_apart.clear()
        around = self._apart[-1] if self._apart else frozenset()
        inside = "article" in self.path or "main" in self.path
        header = not inside and (tag == "header" or any(map(NAMED_HEADER.fullmatch, names)))
        if around is not None:
            if tag == "h1" and self.headline is None and not around & self._headers:
                self.headline = around
            if tag in NO_TEXT:
                around = None
            elif tag in APART or (named or header) and tag not in ("html", "body", "main"):
                self._marks += 1
                around |= {self._marks}
                if header:
                    self._headers.add(self._marks)
                if tag == "form":
                    self.forms.add(self._marks)
            elif tag in ("article", "main") and self.article is None:
                self.article = around
        self.path.append(tag)
        self._apart.append(around)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._in_link -= tag == "a" and self._in_link > 0
            if tag in self._inline_apart:
                del self._inline_apart[len(self._inline_apart) - 1 - self._inline_apart[::-1].index(tag) :]
        elif tag in self.path:
            self._cut(len(self.path) - 1 - self.path[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if not self._inline_apart and not (self._apart and self._apart[-1] is None):
            self._text.append(data)
            self._linked += len(data) if self._in_link else 0

    def page_blocks(self) -> list[tuple[tuple[str, ...], str, int]]:
        """Blocks outside all elements apart. One that holds the headline, or else the first article, isn't apart."""
        kept = self.headline if self.headline is not None else self.article or frozenset()
        found = [b[:3] for b in self.blocks if b[3] <= kept]
        return found or [b[:3] for b in self.blocks if b[3] <= kept | self.forms]


def _smooth(x: np.ndarray) -> np.ndarray:
    padded = np.concatenate((x[:1], x, x[-1:]))
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser._end_block()
    blocks = parser.page_blocks()
    if not blocks:
        return ""
    numbers: dict[tuple[str, ...], int] = {}
    path = np.array([numbers.setdefault(p, len(numbers)) for p, _, _ in blocks])
    count = np.bincount(path)
    length = np.array([len(t) for _, t, _ in blocks], dtype=float)
    points = np.array([len(_PUNCTUATION.findall(t)) for _, t, _ in blocks], dtype=float)
    fused = _smooth((np.bincount(path, length) / count)[path]) * (1 + _smooth((np.bincount(path, points) / count)[path]))
    ratio = np.bincount(path, fused) / count
    content = (ratio >= THRESHOLD * ratio.max())[path]

    # Text of content paths within each marked article or main element; the heaviest is the article, whatever stands beside it.
    held: dict[tuple[str, ...], float] = {}
    for (p, _, _), n in zip(blocks, length * content, strict=True):
        for tag in ("article", "main"):
            if tag in p:
                held[p[: p.index(tag) + 1]] = held.get(p[: p.index(tag) + 1], 0) + n
                break
    container = max(held, key=held.get, default=())
    if not held or held[container] < LEAST_ARTICLE * float((length * content).sum()):
        # Otherwise the container holds all content paths, apart from lists of links.
        found = [p for (p, text, linked), good in zip(blocks, content, strict=True) if good and 2 * linked <= len(text)]
        container = tuple(os.path.commonprefix(found or [p for (p, _, _), good in zip(blocks, content, strict=True) if good]))
        while container and container[-1] not in SECTIONS:
            container = container[:-1]
    return "\n".join(text for (p, text, linked), good in zip(blocks, content, strict=True)
                     if p[: len(container)] == container and (good or 2 * linked <= len(text)))


def extract_main_text(pages: DataFrame, html_column: str = "html", text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """Replace each page's HTML by its article text and the text's length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out. Character references are decoded and white space inside a block
    becomes one space. Null or empty HTML gives an empty text. All other columns stay; those
    that have a result's name are replaced.
    """
    kept = [F.col(c) for c in pages.columns if c not in (html_column, text, n_chars)]
    source = pages.select(*kept, F.col(html_column).cast("string").alias("_html"))

    def run(batches):
        for batch in by_bytes(batches, "_html"):
            found = [main_text(h) for h in strings(batch.column("_html"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                                             [*batch.schema.names[:-1], text, n_chars])

    schema = source.drop("_html").schema.add(text, "string").add(n_chars, "long")
    return source.mapInArrow(run, schema)
