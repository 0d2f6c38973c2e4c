"""Values and rows that are malformed, very large, or edited copies, all made up for the tests."""

import random
import time

from pyspark.sql import functions as F

from ledgerloom.functions.numbers import parse_quantity, round_money
from ledgerloom.operators.documents import label_number
from ledgerloom.operators.html_records import find_elements, resolve_link
from ledgerloom.operators.listings import PRODUCT, applicable_rules, robots_decisions, robots_rules
from ledgerloom.plans.extras import near_duplicate_documents


def test_rounding_equals_pythons_up_to_large_amounts(spark):
    rng = random.Random(2)
    values = [46000000000000.055, 0.125, 2.675, -1.005] + [rng.uniform(-1, 1) * 10 ** rng.randrange(1, 16) for _ in range(500)]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_money(F.col("v")).alias("r")).collect()
    assert [r.r for r in got] == [round(r.v, 2) for r in got]


def test_quantities_are_read_from_their_digits(spark):
    cases = {"9007199254740993": 2**53 + 1, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "3.0": 3, ".0": 0, "+4.": 4,
             "1.00000000000000000001": None, "1e3": 1000, "-1": -1, "": None, ".": None, "abc": None, "2.5": None}
    got = spark.createDataFrame([(k,) for k in cases], "q string").select("q", parse_quantity(F.col("q")).alias("n")).collect()
    assert {r.q: r.n for r in got} == cases
    assert spark.range(1).select(label_number(F.lit(".50"))).first()[0] == 0.5


def test_malformed_urls_get_a_result(spark):
    assert resolve_link("http://a.example/b/", "http://[x/y") is None
    assert resolve_link("http://a.example/b/", "../c") == "http://a.example/c"
    rules = robots_rules(spark.createDataFrame([("http://a.example", 200, "User-agent: *\nDisallow: /x y")],
                                               "origin string, http_status int, body string"))
    urls = spark.createDataFrame([("http://[x/y",), ("http://a.example/x%20y?z",), ("http://a.example",)], "url string")
    assert {r.url: r.allowed for r in robots_decisions(urls, rules).collect()} == {
        "http://[x/y": False, "http://a.example/x%20y?z": False, "http://a.example": True}


def test_robots_groups_and_elements():
    body = "User-agent: other\nUser-Agent: ListingBot # us\n\nAllow: /a\nDisallow:\nUser-agent: *\nDisallow: /"
    assert [(r["allow"], r["path"]) for r in applicable_rules(body, "listingbot")] == [(True, "/a"), (True, "")]
    assert [r["allow"] for r in applicable_rules(body, "someone")] == [False]
    html = "<DIV class='product' data-name='a' data-name='b&amp;c'><!-- <div class=product> --><div class='product sale'>"
    assert find_elements(html, PRODUCT, ["data-name", "data-url"]) == [["b&c", ""]]


def test_edited_documents_are_found(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for i in range(40):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
        edited = ["new", *words] if i % 4 == 0 else [*words[:150], "new", *words[151:]] if i % 4 == 1 else words[1:]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/inbox_documents.parquet")
    got = {(r.doc_a, r.doc_b) for r in near_duplicate_documents(spark, str(tmp_path)).collect()}
    assert got <= {(2 * i, 2 * i + 1) for i in range(40)} and len(got) >= 38


def test_long_texts_are_split_once(spark, tmp_path):
    words = [f"w{i}" for i in range(20_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1] + ["end"]))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/inbox_documents.parquet")
    begun = time.monotonic()
    assert [(r.doc_a, r.doc_b) for r in near_duplicate_documents(spark, str(tmp_path)).collect()] == [(1, 2)]
    assert time.monotonic() - begun < 60  # split once a shingle, these texts take many minutes
