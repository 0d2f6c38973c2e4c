"""Sums, currencies, sets of tables and reports over small made-up tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom import session
from ledgerloom.operators.sales import SalesRun, money_sum
from ledgerloom.plans import listings, sales
from ledgerloom.sources import csv_records


def test_sums_of_money(spark):
    total = lambda values: spark.createDataFrame([(v,) for v in values], "v double").agg(money_sum(F.col("v"))).first()[0]
    assert total([0.1] * 10) == 1.0 and total([None]) == total([]) == 0.0
    assert total([1e36, 1e36, 0.01]) == 2e36 and total([1e24, -1e24, 0.07]) == 0.07


def test_a_country_has_one_currency(spark):
    lines = spark.createDataFrame([(1, i, x) for i, x in enumerate(["country", "S'pore", "Singapore", "nowhere"])], "export_id long, line_no long, raw_line string")
    exports = spark.createDataFrame([(1, "a.csv", "apac", None)], "export_id long, file_name string, region string, received_at timestamp")
    countries = spark.createDataFrame([("S'pore", "Singapore", None), ("Singapore", "Singapore", "SGD")], "alias string, country string, apac_currency string")
    rates = spark.createDataFrame([("USD", 1.0)], "currency string, usd_per_unit double")
    headers = spark.createDataFrame([("country", "country")], "alias string, column_name string")
    rows = SalesRun(lines, exports, headers, countries, rates).typed.orderBy("record_no").collect()
    assert [(r.country, r.currency_original) for r in rows] == [("Singapore", "SGD"), ("Singapore", "SGD"), ("Nowhere", "USD")]


def test_country_spellings_are_worked_out_once(spark):
    lines = spark.createDataFrame([(1, 0, "country,product"), (1, 1, "  France,  Desk  fan")], "export_id long, line_no long, raw_line string")
    exports = spark.createDataFrame([(1, "a.csv", "eu", None)], "export_id long, file_name string, region string, received_at timestamp")
    countries = spark.createDataFrame([("France", "France", None)], "alias string, country string, apac_currency string")
    headers = spark.createDataFrame([("country", "country"), ("product", "product")], "alias string, column_name string")
    run = SalesRun(lines, exports, headers, countries, None)
    assert [tuple(r) for r in run.records.select("fields").collect()] == [(["France", "Desk  fan"],)]
    assert [r.country for r in run.country_map.collect()] == ["France"]
    assert "Join" not in run.country_map._jdf.queryExecution().optimizedPlan().toString()


def test_revenue_by_arrival(spark):
    clean = [(1, "2024-01-05", 1.1), (1, "2024-01-31", 2.2), (2, "2024-01-07", 0.1), (2, "2024-02-01", 5.0), (3, "2024-01-01", 9.0)]
    orders = spark.createDataFrame(clean, "export_id long, day string, line_total_usd double").withColumn("order_date", F.to_date("day"))
    exports = spark.createDataFrame([(1, dt.datetime(2024, 2, 29, 23, 59)), (2, dt.datetime(2024, 3, 1)), (3, dt.datetime(2024, 2, 1))], "export_id long, received_at timestamp")
    got = sales.revenue_by_arrival_month(orders, exports).orderBy("order_month", "arrival_month").collect()
    assert [(str(r[0])[:7], str(r[1])[:7], *r[2:]) for r in got] == [
        ("2024-01", "2024-02", 3, 12.3, 12.3), ("2024-01", "2024-03", 1, 0.1, 12.4), ("2024-02", "2024-03", 1, 5.0, 5.0)]


def test_cheapest_offers(spark, monkeypatch):
    rows = [("http://a/1", 1, 1, "Café Lamp", 10.0, "EUR", True), ("http://b/1", 2, 1, "cafe-lamp", 11.0, "USD", True), ("http://b/1", 2, 2, "CAFE LAMP", 11.0, "USD", True),
            ("http://b/1", 2, 3, "cafe lamp", 1.0, "USD", False), ("http://b/1", 2, 4, "cafe lamp", 1.0, "XXX", True), ("http://b/1", 2, 5, "!", 1.0, "USD", True), ("http://b/1", 2, 6, "Pen", None, "USD", True)]
    offers = spark.createDataFrame([(*r, f"{r[0]}/{r[2]}") for r in rows], "page_url string, page_id int, pos int, name string, price double, currency string, in_stock boolean, url string")
    rates = spark.createDataFrame([("USD", 1.0), ("EUR", 1.1)], "currency string, usd_per_unit double")
    monkeypatch.setattr(listings, "latest_listing_snapshot", lambda *_: offers)
    monkeypatch.setattr(listings, "Tables", lambda *_: type("T", (), {"fx_rates": rates}))
    assert [tuple(r) for r in listings.cheapest_offers(spark, "").collect()] == [("cafe lamp", 3, 2, 11.0, 1, 1, "http://a/1/1")]


def test_no_export_is_gathered_in_one_task(spark, monkeypatch):
    lines = spark.createDataFrame([(1, 1, "a,b"), (1, 2, 'x,"1'), (1, 5000, '2"'), (1, 9000, "y,3")], "export_id long, line_no long, raw_line string")
    written = {}

    def stored(df, name):
        written[name] = df._jdf.queryExecution().executedPlan().toString()
        return session.stored(df, name)

    monkeypatch.setattr(csv_records, "stored", stored)
    # Tables of many exports are too large to be sent to every task.
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        headers = csv_records.detect_delimiters(lines)
        records = csv_records.parse_records(csv_records.chunked_lines(lines), headers.drop("header"))
        assert sorted((r.record_no, r.fields) for r in records.collect()) == [(1, ["x", "1\n2"]), (2, ["y", "3"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert not re.search(r"hashpartitioning\(export_id#\d+L?, \d+\)", written["scanned-lines"])
