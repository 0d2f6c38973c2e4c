"""Folders of files that the tests write, at several sizes of byte ranges."""

import csv
import io
import json

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.operators import sales
from ledgerloom.operators.sales import CANONICAL, SalesRun
from ledgerloom.plans import extras
from ledgerloom.sources.folders import TASKS_A_CORE, land_lines, read_whole_files

# Made-up exports: each file's text, its records after the header, and the canonical column of each cell.
FILES = {
    "sales_region_eu_1.csv": ('"Order\n#";Kunde;"Internal\r\nnote; x";price\n1;"Anna ""A"" Ö;\nline 2";x;"1.299,00"\r\n\n2; Bo "q";;3\n3;c;d;e;f',
                              [["1", 'Anna "A" Ö;\nline 2', "1.299,00"], ["2", 'Bo "q"', "3"], ["3", "c", "e"]]),
    "one column.csv": ("﻿kunde\na\n\n\"b\nb\"\n", [["", "a", ""], ["", "b\nb", ""]]),
    "open+quote.csv": ('kunde,"price\n' + "".join(f"n{i},{i}\n" for i in range(150)), [["", f"n{i}", f"{i}"] for i in range(150)]),
    "header only.csv": ("kunde\tprice\tOrder #", []),
    "empty.csv": ("", []),
    "other.txt": ("kunde\nno export", None),
}


@pytest.fixture
def aliases(spark):
    rows = [("order #", "order_id"), ("Kunde", "customer_name"), ("Price", "unit_price")]
    return spark.createDataFrame(rows, "alias string, column_name string")


@pytest.fixture
def cut(spark, monkeypatch):
    """Have exports read in byte ranges of a given size."""
    def use(size):
        def land(*args):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            try:
                return land_lines(*args)
            finally:
                spark.conf.unset("spark.sql.files.maxPartitionBytes")

        monkeypatch.setattr(sales, "land_lines", land)

    return use


@pytest.mark.parametrize("size", ["11b", "200b", "128m"])
def test_exports_are_read_alike_however_they_are_cut(spark, tmp_path, aliases, cut, size):
    cut(size)
    for name, (text, _) in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = SalesRun.from_folder(spark, str(tmp_path), aliases).conformed.collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.record_no):
        assert r.record_no == len(got.setdefault(r.source_file, [])) + 1
        got[r.source_file].append([r.order_id, r.customer_name, r.unit_price])
    assert got == {name: records for name, (_, records) in FILES.items() if records}
    assert {(r.source_file, r.record_no) for r in rows if r.malformed} == {("sales_region_eu_1.csv", 3)}
    assert {r.region for r in rows if r.source_file.startswith("sales")} == {"eu"}


def test_plain_exports_equal_the_csv_module(spark, tmp_path, aliases, cut):
    rows = [[str(i), f'n "{i}"\n,' * (i % 3), f"{i}.5"] for i in range(3000)]
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([["Order #", "Kunde", "Price"], *rows])
    (tmp_path / "a.csv").write_text(out.getvalue())
    cut("5000b")
    got = SalesRun.from_folder(spark, str(tmp_path), aliases).conformed.select("record_no", *CANONICAL).orderBy("record_no").collect()
    assert [[r.order_id, r.customer_name, r.unit_price] for r in got] == rows


def test_a_folder_without_exports_is_an_error(spark, tmp_path, aliases):
    (tmp_path / "a.txt").write_text("x")
    with pytest.raises(FileNotFoundError, match="matches"):
        SalesRun.from_folder(spark, str(tmp_path), aliases)


def test_documents_of_a_folder_are_triaged(spark, tmp_path):
    # Made-up documents.
    invoice = "Invoice #: ACM-2024-00012\nDate: 2024-05-06\nVendor: Acme GmbH\n2 x Lamp @ $10.00\nTotal: $20.00\n"
    (tmp_path / "in").mkdir()
    for name, text in {"a b+c.txt": invoice, "empty.txt": "", "é.txt": "hello", "x.md": invoice}.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    out = f"{tmp_path}/out"
    got = {r.source_file: r for r in extras.triage_document_folder(spark, f"{tmp_path}/in", out, threshold=0.5).collect()}
    assert set(got) == {"a b+c.txt", "empty.txt", "é.txt"}
    assert got["a b+c.txt"].error is None and got["a b+c.txt"].confidence > 0.5
    assert all(got[n].status == "failed" and got[n].confidence is None and got[n].error for n in ("empty.txt", "é.txt"))
    read = lambda name: [json.loads(r.value) for r in spark.read.text(f"{out}/{name}").collect()]
    assert [o["source_file"] for o in read("extracted")] == ["a b+c.txt"]
    assert sorted(o["source_file"] for o in read("failed")) == ["empty.txt", "é.txt"]
    assert [(o["extracted"], o["failed"], o["review_threshold"]) for o in read("summary")] == [(1, 2, 0.5)]


def test_pages_of_a_folder_give_products(spark, tmp_path):
    page = '<div class="product" data-name=" Lamp " data-price="1,299.00" data-url="{}"></div>'
    (tmp_path / "in").mkdir()
    for name, links in {"a.html": ["p/1", "http://shop.example/2"], "b.html": ["p/1"], "empty.html": []}.items():
        (tmp_path / "in" / name).write_text("".join(map(page.format, links)))
    got = extras.scrape_page_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    at = f"file://{tmp_path}/in/p/1"
    expected = [("a.html", 1, "Lamp", 1299.0, at), ("a.html", 2, "Lamp", 1299.0, "http://shop.example/2"), ("b.html", 1, "Lamp", 1299.0, at)]
    assert sorted((r.source_file, r.pos, r.name, r.price, r.url) for r in got.collect()) == expected
    assert "rating" in json.loads(spark.read.text(f"{tmp_path}/out/json").first().value)


def test_many_small_files_take_few_tasks(spark, tmp_path):
    folder = tmp_path / "made up, with a comma"
    folder.mkdir()
    texts = {f"{i} +%20é.txt": "" if i % 7 == 0 else f"text {i}\r\n" for i in range(400)}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    (folder / "other.csv").write_text("no document")
    files = read_whole_files(spark, str(folder), "*.txt")
    assert {r.source_file: r.text for r in files.collect()} == texts
    assert files.rdd.getNumPartitions() <= TASKS_A_CORE * spark.sparkContext.defaultParallelism + 1 < 400 / 32 * 8


def test_folders_without_a_match_give_no_row_and_missing_ones_fail(spark, tmp_path):
    assert read_whole_files(spark, str(tmp_path), "*.txt").count() == 0
    (tmp_path / "empty.txt").touch()
    assert [(r.source_file, r.text) for r in read_whole_files(spark, str(tmp_path), "*.txt").collect()] == [("empty.txt", "")]
    with pytest.raises(AnalysisException):
        read_whole_files(spark, str(tmp_path / "missing"), "*.txt")
