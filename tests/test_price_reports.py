"""Exact medians, price outliers, market comparison, invoice register, header hints and new links on made-up rows."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerloom.operators.header_hints import suggest_columns
from ledgerloom.operators.links import links_of, unqueued_links
from ledgerloom.operators.listings import robots_rules
from ledgerloom.operators.prices import exact_medians, market_position, price_outliers
from ledgerloom.operators.sales import CANONICAL, SalesRun
from ledgerloom.plans.documents import register_invoices

ORDERS = "product_key string, unit_price_usd double"


def made_up_prices():
    draw = random.Random(3)
    return [(f"p{n}", draw.choice([0.1, 0.3, draw.randrange(1, 10_000) / 100])) for n in range(9) for _ in range(draw.randrange(1, 60))]


def test_medians_are_exact(spark):
    rows = [*made_up_prices(), ("p0", None), ("none", None), ("huge", 1e30), ("huge", 3e30), ("same", 2.5)]
    by_key = defaultdict(list)
    for key, price in rows:
        if price is not None:
            by_key[key].append(Decimal(str(price)))
    got = exact_medians(spark.createDataFrame(rows, ORDERS), "product_key", "unit_price_usd").collect()
    assert {r.product_key: (r["count"], r["median"]) for r in got} == {k: (len(v), float(statistics.median(v))) for k, v in by_key.items()}
    assert exact_medians(spark.createDataFrame([], ORDERS), "product_key", "unit_price_usd").count() == 0


def test_outliers_lie_beyond_the_limits(spark):
    rows = [("a", x) for x in (0.1, 0.1, 0.1, 0.5, 0.51, 0.02, 0.01)] + [("b", 7.0)] * 3
    got = price_outliers(spark.createDataFrame(rows, ORDERS)).collect()
    assert sorted((r.product_key, r.unit_price_usd, r.usual_usd) for r in got) == [("a", 0.01, 0.1), ("a", 0.51, 0.1)]


def test_market_position(spark):
    orders = spark.createDataFrame([("desk", 10.0), ("desk", 20.0), ("desk lamp", 5.0), ("pen", 1.0)], ORDERS)
    offers = [("desk", 15.0), ("desk oak", 14.99), ("desk lamp red", 5.0), ("desk lamp", 4.0), ("desks", 1.0), ("a pen", 1.0)]
    got = market_position(orders, spark.createDataFrame(offers, "product_key string, price_usd double")).orderBy("product_key").collect()
    assert [tuple(r) for r in got] == [("desk", 2, 15.0, 2, 14.99, 14.995, 1), ("desk lamp", 1, 5.0, 2, 4.0, 4.5, 1), ("pen", 1, 1.0, 0, None, None, 0)]


def test_register_of_invoices(spark):
    rows = [  # document, vendor, number, total, needs review, received, (reviewed, review, verdict, corrected total)
        (1, " Acme", "1", 10.0, True, 5, None), (2, "ACME ", "1", 11.0, False, 4, None),
        (3, "Acme", "2", 10.0, True, 1, (1, 1, "rejected", None)), (4, "acme", "2", 12.0, True, 9, (1, 2, "corrected", 12.345)),
        (5, "Acme", "3", 10.0, True, 1, (1, 3, "corrected", float("nan"))), (6, "Acme", "4", 10.0, True, 1, None)]
    records = spark.createDataFrame([(*r, "2024-01-01", "EUR" if r[0] != 6 else "XXX") for r in rows],
                                    "doc_id long, vendor string, invoice_number string, total double, needs_review boolean, received_at int, "
                                    "review struct<reviewed_at:int,review_id:long,verdict:string,corrected_total:double>, invoice_date string, currency string")
    rates = spark.createDataFrame([("EUR", 1.1)], "currency string, usd_per_unit double")
    got = register_invoices(records, rates).orderBy("invoice_number").collect()
    assert [(r.vendor_key, r.doc_id, r.status, r.total, r.total_usd, r.copies) for r in got] == [
        ("acme", 2, "auto_approved", 11.0, 12.1, 2), ("acme", 4, "corrected", round(12.345, 2), round(round(12.345, 2) * 1.1, 2), 2),
        ("acme", 5, "corrected", 10.0, 11.0, 1), ("acme", 6, "pending", 10.0, None, 1)]


def test_headers_are_known_by_their_values(spark):
    files = {1: ["order_id,email,Notes,Menge", "A1,x@y.zz, 12 ,3", "A2,,,4"], 2: ["Notes;quantity;!;notes", "7;5;q;88", "x;66;q"]}
    lines = spark.createDataFrame([(e, i, x) for e, rows in files.items() for i, x in enumerate(rows)], "export_id long, line_no long, raw_line string")
    exports = spark.createDataFrame([(e, "f.csv", "us", None) for e in files], "export_id long, file_name string, region string, received_at timestamp")
    aliases = spark.createDataFrame([(c, c) for c in CANONICAL], "alias string, column_name string")
    got = suggest_columns(SalesRun(lines, exports, aliases, None, None)).collect()
    values = {"notes": ["99", "9", "99", "a"], "menge": ["9", "9"]}
    columns = {"order_id": ["a9", "a9"], "email": ["a@a.aa"], "quantity": ["9", "99"]}
    expected = {(h, c): sum(min(Counter(a)[s] / len(a), Counter(b)[s] / len(b)) for s in set(a)) for h, a in values.items() for c, b in columns.items()}
    assert {(r.header_key, r.column_name): r.similarity for r in got} == pytest.approx({k: v for k, v in expected.items() if v})
    assert {(r.header_key, r.exports, r.filled) for r in got} == {("notes", 2, 4), ("menge", 1, 2)}


PAGE = """<a href=" /new#top ">x</a><A HREF='HTTP://Shop.Example/Known'>y</A><a>z</a><a href="//[bad">q</a><a href="mailto:a@b.c">m</a>
<div class="product" data-url="p?x=1&amp;y=2" href="no"><!-- <a href="/hidden"> --><a href="/secret/1"/>"""


def test_links_to_pages_nobody_knows(spark):
    assert links_of("http://shop.example/a/", PAGE) == {"http://shop.example/new#top", "http://Shop.Example/Known", "mailto:a@b.c",
                                                        "http://shop.example/a/p?x=1&y=2", "http://shop.example/secret/1"}
    pages = spark.createDataFrame([(2, "http://shop.example/a/", PAGE), (1, "http://SHOP.example/b", '<a href="/new">'), (3, "http://shop.example/c", "")],
                                  "page_id long, url string, html string")
    robots = spark.createDataFrame([("http://shop.example", 200, "User-agent: *\nDisallow: /secret")], "origin string, http_status int, body string")
    known = spark.createDataFrame([("http://shop.example/Known#part",)], "url string")
    got = unqueued_links(pages, known, robots_rules(robots))
    assert sorted(tuple(r) for r in got.collect()) == [("http://shop.example/a/p?x=1&y=2", 1, 2), ("http://shop.example/new", 2, 1)]
    assert unqueued_links(pages, known.unionByName(got.select("url")), robots_rules(robots)).count() == 0
