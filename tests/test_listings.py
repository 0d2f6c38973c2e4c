"""Selectors, typing of listing values, and a crawl over a made-up queue."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.fetch import fetch_pages
from ledgerloom.operators.html_records import Selector, extract_elements, find_elements
from ledgerloom.operators.listings import classify_url, normalize_products
from ledgerloom.plans.listings import crawl

PAGE = """<ul class="top"><li><a href="1" rel>x</a><br><a href="2">y</a></li></ul><A HREF=3>z</A>
<!-- <a href="4"> --><script>"<a href='5'>"</script><ul class="Top"><li><p><a href="6&amp;7" rel="no"/></ul><a href="8">"""


@pytest.mark.parametrize("selector, found", [
    (Selector("a"), ["1", "2", "3", "6&7", "8"]),
    (Selector("a", inside=Selector("ul", "top")), ["1", "2"]),
    (Selector("a", inside=Selector("li", inside=Selector("ul"))), ["1", "2", "6&7"]),
    (Selector(attributes={"rel": None}), ["1", "6&7"]),
    (Selector("a", attributes={"rel": "no"}), ["6&7"]),
    (Selector("a", inside=Selector("a")), ["2", "3", "6&7", "8"][:0]),
])
def test_selectors(selector, found):
    assert [v[0] for v in find_elements(PAGE, selector, ["href"])] == found


def test_elements_as_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x/", PAGE, "k"), (2, None, None, "k")], "id int, page_url string, html string, values_of string")
    got = extract_elements(pages, Selector("a", inside=Selector("ul", "top")), ["href", "rel"], link="href").collect()
    assert [tuple(r) for r in got] == [(1, "http://a.example/x/", "k", 1, ["1", ""], "http://a.example/x/1"),
                                       (1, "http://a.example/x/", "k", 2, ["2", ""], "http://a.example/x/2")]


def test_values_of_listings(spark):
    raw = [("1,299.005", "In Stock ", "4.555"), ("$12", "0", ""), ("19,99", "yes", "-3"), ("N/A", "", "x"), (" 7 ", "TRUE", "1e1")]
    rows = spark.createDataFrame([(1, i, " n ", p, " usd", s, r, "u", "p") for i, (p, s, r) in enumerate(raw)],
                                 "page_id int, pos int, raw_name string, raw_price string, raw_currency string, raw_stock string, raw_rating string, url string, page_url string")
    got = [(r.price, r.in_stock, r.rating) for r in normalize_products(rows).orderBy("pos").collect()]
    assert got == [(round(1299.005, 2), True, round(4.555, 2)), (None, False, None), (1999.0, True, -3.0), (None, False, None), (7.0, True, 10.0)]


def test_kinds_of_urls(spark):
    urls = {"HTTP://Shop.Example:80/a": (False, "http://shop.example:80"), "file:///x": (True, None), "C:\\x": (True, None),
            "pages/x.html": (True, None), "ftp://h/x": (False, "ftp://h")}
    c = classify_url(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", c["is_local"], c["origin"], c["robots_url"]).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == urls
    assert all(r[3] == (r[2] and r[2] + "/robots.txt") for r in rows)


class Shop:
    def get(self, url, timeout):
        return (500, None, b"") if url.endswith("down") else (200, None, b'<div class="product" data-name="n" data-url="p">')


def test_crawl_fetches_each_page_once(spark):
    urls = ["http://a.example/x", "http://a.example/down", "http://a.example/no/1", "http://b.example/", "file:///x", "http://a.example/x"]
    targets = spark.createDataFrame([(10 - i, u) for i, u in enumerate(urls)], "target_id long, url string")
    robots = spark.createDataFrame([("http://a.example", 200, "User-agent: *\nDisallow: /no")], "origin string, http_status int, body string")
    products, missed = crawl(targets, robots, lambda allowed: fetch_pages(allowed, Shop, pause_s=0, backoff_s=0))
    assert [(r.target_id, r.pos, r.name, r.url) for r in products.collect()] == [(5, 1, "n", "http://a.example/p")]
    assert {(r.target_id, r.status, r.reason) for r in missed.collect()} == {
        (9, "failed", "OSError: HTTP 500"), (8, "denied", "rule Disallow: /no"), (7, "denied", "no rules")}
