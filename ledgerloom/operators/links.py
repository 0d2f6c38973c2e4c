"""Links of catalogue pages, and the web pages among them that nobody has queued yet."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.html_records import Selector, resolve_link
from ledgerloom.operators.listings import PRODUCT, robots_decisions


class _Links(HTMLParser):
    """Collects the targets of anchors and product elements."""

    def __init__(self, product: Selector):
        super().__init__(convert_charrefs=True)
        self.product = product
        self.found: set[str] = set()

    def handle_starttag(self, tag, attrs):
        values = dict(attrs)
        if tag == "a":
            self.found.add((values.get("href") or "").strip())
        if self.product.fits(tag, values):
            self.found.add((values.get("data-url") or "").strip())


def links_of(page_url: str, html: str, product: Selector = PRODUCT) -> set[str]:
    """Absolute addresses that a page links to; empty and malformed links have none."""
    parser = _Links(product)
    parser.feed(html)
    parser.close()
    return {url for link in parser.found if link and (url := resolve_link(page_url, link))}


def linked_urls(pages: DataFrame) -> DataFrame:
    """``page_id, url``: every address that a page of ``page_id, url, html`` links to, once a page."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, link) for i, url, html in zip(batch["page_id"], batch["url"], batch["html"], strict=True) for link in links_of(url, html)]
            yield pd.DataFrame(rows, columns=["page_id", "url"])

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string")


def same_page(url: Column) -> Column:
    """The address without fragment, its scheme and host in lower case."""
    bare = F.regexp_replace(url, r"(?s)#.*", "")
    head = F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?]*)?", 0)
    return F.concat(F.lower(head), F.substring(bare, F.length(head) + 1, F.length(bare)))


def unqueued_links(pages: DataFrame, known: DataFrame, rules: DataFrame) -> DataFrame:
    """Web pages that ``pages`` link to, robots rules allow and ``known`` (a column ``url``) doesn't hold.

    ``pages`` counts the linking pages and ``source_page_id`` is the smallest of them. Links are reduced to
    one row per address before they meet the known ones and the rules.
    """
    links = linked_urls(pages).select("page_id", same_page(F.col("url")).alias("url")).where(F.col("url").rlike("^https?:"))
    found = links.distinct().groupBy("url").agg(F.count("*").alias("pages"), F.min("page_id").alias("source_page_id"))
    new = found.join(known.select(same_page(F.col("url")).alias("url")), "url", "left_anti")
    return robots_decisions(new, rules).where("allowed").select("url", "pages", "source_page_id")
