"""Column functions on small hand-built rows, checked against worked examples and Python."""

import datetime
import random

from pyspark.sql import functions as F

from ledgerloom.functions import dates, numbers, text
from ledgerloom.operators import documents as D
from ledgerloom.operators import listings as L


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_round_money_matches_python_round(spark):
    rng = random.Random(7)
    values = [2.675, 0.125, 1.005, -2.675, 0.0, 59.91, 19.97 * 3]
    values += [rng.uniform(0, 5000) * r for r in (0.0067, 0.00075, 0.012, 1.08) for _ in range(500)]
    got = _map(spark, numbers.round_money, values, "double")
    assert got == [round(v, 2) for v in values]


def test_parse_amounts_examples(spark):
    cases = {"$1,299.00": 1299.0, "1.299,00 €": 1299.0, "19,99 €": 19.99, "2980": 2980.0, "1,299": 1299.0,
             "1.299": 1.3, "(5.00)": 5.0, "Rs. 500": 0.5, "1.299.000": None, "5-": None, "abc": None, "": None,
             "-3.50": -3.5, "0": 0.0}
    got = _map(spark, lambda c: numbers.round_money(numbers.parse_amount_unrounded(c)), list(cases))
    assert got == list(cases.values())


def test_parse_quantities_examples(spark):
    cases = {"3": 3, "3.0": 3, "-1": -1, "1e3": 1000, "2.5": None, "1,000": None, "abc": None, "nan": None,
             "inf": None, "1_000": None, "": None, ".5e1": 5}
    assert _map(spark, numbers.parse_quantity, list(cases)) == list(cases.values())


def test_parse_dates_examples(spark):
    d = datetime.date
    cases = {"2024-01-05": d(2024, 1, 5), "05.01.2024": d(2024, 1, 5), "01/06/2024": d(2024, 6, 1),
             "01/13/2024": d(2024, 1, 13), "Jan 8 2024": d(2024, 1, 8), "Jan 8, 2024": None,
             "2024-13-45": None, "January 8 2024": d(2024, 1, 8), "0000-01-01": None, "31/02/2024": None,
             "2024/2/29": d(2024, 2, 29), "8-3-2024": d(2024, 3, 8)}
    assert _map(spark, dates.parse_sales_date, list(cases)) == list(cases.values())


def test_emails_and_text(spark):
    emails = {"a@b.com": True, "jane@@x.com": False, "a@bcom": False, "x @y.com": False, "": False}
    assert _map(spark, text.email_is_valid, list(emails)) == list(emails.values())
    # made-up values with odd white space for the test
    raw = ["  a \tb \n c  ", None, "x y", "\u001cz"]
    assert _map(spark, text.clean_text, raw) == ["a b c", "", "x y", "z"]
    titled = ["westmark", "??", "o'neil-smith", "3rd ward", "ÉLAN"]
    assert _map(spark, text.title_case, titled) == [t.title() for t in titled]
    assert [text.match_key_py(v) for v in ["U.S.A.", "España", "Straße"]] == ["u s a", "espana", "strae"]


def test_py_float_repr(spark):
    values = [329.0, 1538.97, 0.837, 12345678.0, 1e16, 1.2345678901234568e17, 0.0001, 5e-05, 100.5]
    assert _map(spark, numbers.py_float_repr, values, "double") == [repr(v) for v in values]


def test_invoice_rules_on_made_up_documents(spark):
    # made-up invoice texts for the test
    docs = [
        (1, "ACME\nInvoice #: INV-2024-0481\nDate: March 5, 2024\nFrom: Acme Corp\n"
            "2 x Widget @ $10.00\n1 x Gadget @ 5\nSubtotal: 25.00\nTotal: 27.50\n"),
        (2, "Hi,\nInvoice 7 details. Due Date: 2024-02-18 later\nVendor - Bo\nTOTAL DUE: EUR 1,200.00\n"
            "3 x Thing @ €5\n"),
        (3, ""),
        (4, "Invoice No: 123\nSub-total 40\nTotal: 10.00.\namount due 12\n£ only GBP\n"),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    recs = {r.doc_id: r for r in D.extract_invoices(df).collect()}
    assert recs[1].invoice_number == "INV-2024-0481"
    assert recs[1].invoice_date == "2024-03-05"
    assert recs[1].vendor == "Acme Corp"
    assert recs[1].currency == "USD"
    assert recs[1].total == 27.5
    assert [(i.description, i.quantity, i.unit_price) for i in recs[1].line_items] == [
        ("Widget", 2.0, 10.0), ("Gadget", 1.0, 5.0)]
    assert recs[2].invoice_number is None
    assert recs[2].invoice_date == "2024-02-18"
    assert recs[2].vendor == "Bo"
    assert recs[2].currency == "EUR"
    assert recs[2].total == 1200.0
    assert recs[2].line_items == []
    assert recs[3].invoice_number is None and recs[3].total is None and recs[3].line_items == []
    assert recs[4].invoice_number is None
    assert recs[4].total == 40.0
    assert recs[4].currency == "GBP"


def test_scoring_examples(spark):
    rows = [
        (1, "INV-1", "2024-03-05", "Acme", "USD", 100.0, [("Widget", 1.0, 100.0)]),
        (2, "INV-1", "March 5, 2024", "Acme", "USD", 100.0, [("Widget", 1.0, 100.0)]),
        (3, "GLX-99213", "2024-02-18", "Galaxy", "USD", 329.0, [("A", 1.0, 200.0), ("B", 1.0, 81.0)]),
        (4, "INV-1", "2024-03-05", "Acme", "USD", 50.0, [("Widget", 1.0, 100.0)]),
    ]
    df = spark.createDataFrame(rows, "doc_id long, invoice_number string, invoice_date string, vendor string, "
                                     "currency string, total double, line_items " + D.ITEM_TYPE)
    s = {r.doc_id: r for r in D.score_records(df).collect()}
    assert s[1].confidence == 0.993 and s[1].review_reasons == [] and not s[1].needs_review
    assert s[2].field_confidence.invoice_date == 0.4
    assert "date not normalized to ISO 8601: 'March 5, 2024'" in s[2].review_reasons
    assert s[3].reconciled is False
    assert "total 329.0 does not reconcile with line-item sum 281.0" in s[3].review_reasons
    assert s[4].needs_review


def test_robots_rules():
    body = "User-agent: otherbot\nDisallow: /\n\nUser-agent: *\nDisallow: /private # no\nAllow: /\n"
    rules = L.applicable_rules(body, "listingbot")
    assert [(r["allow"], r["path"]) for r in rules] == [(False, "/private"), (True, "/")]
    named = "User-agent: ListingBot\nDisallow:\n\nUser-agent: *\nDisallow: /\n"
    assert [(r["allow"], r["path"]) for r in L.applicable_rules(named, "listingbot")] == [(True, "")]


def test_values_are_cleaned_alike_together_and_alone(spark):
    odd = ["", "a b", " a", "a ", "a  b", "a\nb", "\n", "a\u00a0b", "天 地", "é", None, "a\tb", "x\u2003"]
    rows = [(a, b, "c") for a in odd for b in odd]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = df.select(text.clean_texts(*map(F.col, "abc")).alias("all"), *[text.clean_text(F.col(c)).alias(c) for c in "abc"]).collect()
    assert [r["all"] for r in got] == [[r.a, r.b, r.c] for r in got] == [[" ".join((x or "").split()) for x in row] for row in rows]
