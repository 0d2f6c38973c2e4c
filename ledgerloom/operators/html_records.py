"""Elements of HTML pages as rows: a small selector, matched in one pass over each page."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame

#: Elements that never hold others, so their start tags open nothing.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


@dataclass(frozen=True)
class Selector:
    """Elements by tag, whole class attribute, attributes and an enclosing element; what is None may be anything.

    ``attributes`` maps names to the wanted value, or to None where any value will do.
    """

    tag: str | None = None
    css_class: str | None = None
    attributes: Mapping[str, str | None] = field(default_factory=dict)
    inside: Selector | None = None

    def fits(self, tag: str, values: Mapping[str, str | None]) -> bool:
        """Does an element match by itself, wherever it stands?"""
        return ((self.tag is None or self.tag == tag)
                and (self.css_class is None or values.get("class") == self.css_class)
                and all(name in values and wanted in (None, values[name] or "") for name, wanted in self.attributes.items()))


class _Finder(HTMLParser):
    """Collects attribute values of matching elements; absent or empty ones are empty strings."""

    def __init__(self, selector: Selector, attributes: Sequence[str]):
        super().__init__(convert_charrefs=True)
        self.chain = []  # the selector and those of its enclosing elements, the outermost first
        while selector:
            self.chain.insert(0, selector)
            selector = selector.inside
        self.attributes = attributes
        self.open: list[tuple[str, int]] = []  # tags and how much of the chain encloses their content
        self.found: list[list[str]] = []

    def handle_starttag(self, tag, attrs):
        values = dict(attrs)
        depth = self.open[-1][1] if self.open else 0
        if depth == len(self.chain) - 1 and self.chain[-1].fits(tag, values):
            self.found.append([values.get(name) or "" for name in self.attributes])
        if len(self.chain) > 1 and tag not in VOID:
            self.open.append((tag, depth + (depth < len(self.chain) - 1 and self.chain[depth].fits(tag, values))))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash closes no HTML element

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return


def find_elements(html: str, selector: Selector, attributes: Sequence[str]) -> list[list[str]]:
    """The attribute values of every matching element, outside comments, scripts and styles."""
    finder = _Finder(selector, attributes)
    finder.feed(html)
    finder.close()
    return finder.found


def resolve_link(page_url: str, link: str) -> str | None:
    """The link's absolute address, the page's own for an empty link, and null for a malformed one."""
    try:
        return urljoin(page_url, link) if link else page_url
    except ValueError:
        return None


def extract_elements(pages: DataFrame, selector: Selector, attributes: Sequence[str], link: str | None = None,
                     html: str = "html", page_url: str = "page_url") -> DataFrame:
    """One row per matching element: the page's other columns, ``pos`` from 1 and ``values``, one text per attribute.

    With ``link``, one of the attributes, ``url`` is its value resolved against ``page_url``. Pages without
    HTML have no elements.
    """
    keep = [f for f in pages.schema.fields if f.name != html]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keep), "pos long, values array<string>, url string"])
    names = [*(f.name for f in keep), "pos", "values", "url"]
    at = list(attributes).index(link) if link else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, *page in zip(batch[html], *(batch[f.name] for f in keep), strict=True):
                base = page[names.index(page_url)] if link else None
                rows += [[*page, i, values, resolve_link(base, values[at]) if link else None]
                         for i, values in enumerate(find_elements(text or "", selector, attributes), 1)]
            yield pd.DataFrame(rows, columns=names)

    return pages.mapInPandas(run, schema)
