"""Written outputs read back, the keyed orders table, linked customers and shared results."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.text import with_match_key
from ledgerloom.operators.sales import merge_orders
from ledgerloom.plans import documents, extras, listings, sales
from ledgerloom.sources.tables import SharedResults


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _objects(spark, path):
    return [json.loads(r.value) for r in spark.read.text(path).collect()]


def test_invoice_outcomes_read_back(spark, root, tmp_path):
    out = f"{tmp_path}/out"
    counts = {r.name: r.rows for r in extras.write_invoice_outcomes(spark, root, out, threshold=1.0).collect()}
    expected = {r.doc_id: r for r in documents.extracted(spark, root, 1.0).collect()}
    written = {o["doc_id"]: o for o in _objects(spark, f"{out}/extracted")}
    assert set(written) == {i for i, r in expected.items() if r.error is None}
    assert all(o["total"] == expected[i].total and o["vendor"] == expected[i].vendor for i, o in written.items())
    review = {o["doc_id"] for o in _objects(spark, f"{out}/needs_review")}
    assert review == {i for i, o in written.items() if o["confidence"] < 1.0 or o["review_reasons"]}
    failed = {o["doc_id"]: o["error"] for o in _objects(spark, f"{out}/failed")}
    assert failed == {i: r.error for i, r in expected.items() if r.error is not None}
    assert _objects(spark, f"{out}/summary") == [{
        "extracted": len(written), "needs_review": len(review), "auto_approved": len(written) - len(review),
        "failed": len(failed), "review_threshold": 1.0}]
    assert counts == {"extracted": len(written), "needs_review": len(review), "failed": len(failed), "summary": 1}
    assert len(review) > documents.invoice_review_queue(spark, root).count()


def test_reply_outcomes_match_the_triage(spark, root, tmp_path):
    out = f"{tmp_path}/out"
    extras.write_reply_outcomes(spark, root, out)
    triage = Counter(r.status for r in documents.process_model_replies(spark, root).collect())
    summary = _objects(spark, f"{out}/summary")[0]
    assert {k: summary[k] for k in ("needs_review", "auto_approved", "failed")} == dict(triage)
    assert len(_objects(spark, f"{out}/failed")) == triage["failed"]


def test_products_csv_reads_back(spark, root, tmp_path):
    extras.write_products_csv(spark, root, f"{tmp_path}/out")
    products = listings.scrape_listings(spark, root)
    back = spark.read.csv(f"{tmp_path}/out", header=True, schema=products.schema, multiLine=True, escape='"')
    filled = products.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in products.dtypes])
    assert back.exceptAll(filled).isEmpty() and filled.exceptAll(back).isEmpty()


def test_deliveries_merge_in_any_order(spark, root):
    clean = sales.sales_run(spark, root).annotated.where("status = 'clean'").persist()
    parts = [clean.where(F.col("export_id") % 3 == i) for i in range(3)]
    expected = sorted(sales.upsert_clean_orders(spark, root).collect())
    for order in ([0, 1, 2], [2, 0, 1]):
        table = None
        for i in order:
            table = merge_orders(table, parts[i])
        assert sorted(table.drop("received_at").collect()) == expected
    versions = {}
    for r in sorted(clean.where("order_id != '(blank)'").collect(), key=lambda r: (r.received_at, r.export_id, r.record_no)):
        versions[r.order_id] = (r.export_id, r.record_no)
    assert {r.order_id: (r.export_id, r.record_no) for r in expected} == versions


def test_customers_are_linked_through_email_or_name(spark, root):
    recs = with_match_key(sales.sales_run(spark, root).cleaned, "customer_name", "name_key").select(
        "export_id", "record_no", F.lower("email").alias("email"), "name_key").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in recs:
        for key in (("email", r.email), ("name", r.name_key)):
            if key[1]:
                parent[find(key)] = find((r.export_id, r.record_no))
    groups = {}
    for r in recs:
        groups.setdefault(find((r.export_id, r.record_no)), set()).add((r.export_id, r.record_no))
    got, sizes = {}, {}
    for r in extras.customer_entity_resolution(spark, root).collect():
        got.setdefault(r.cluster, set()).add((r.export_id, r.record_no))
        sizes[r.cluster] = r.size
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, groups.values()))
    assert sizes == {c: len(members) for c, members in got.items()}


def test_shared_results_follow_their_tables(spark, tmp_path):
    shared = SharedResults("t")

    def total():
        return shared.get(spark, str(tmp_path), lambda: spark.read.parquet(f"{tmp_path}/t.parquet").persist()).count()

    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    assert total() == total() == 3
    spark.range(2).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert total() == 5
