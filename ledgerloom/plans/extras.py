"""Queries that write files, link records, learn from reviews or call out of Spark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.documents import REVIEW_THRESHOLD, extract_invoices, gate_typed, score_records
from ledgerloom.operators.sales import CANONICAL, SalesRun
from ledgerloom.plans import documents as doc
from ledgerloom.plans import listings, sales
from ledgerloom.session import checkpoint_root, scratch_path, stored
from ledgerloom.sinks.files import read_table_set, row_counts, write_csv, write_json_lines, write_outcomes, write_table_set
from ledgerloom.sources.folders import read_whole_files
from ledgerloom.sources.tables import Tables

# ---------------------------------------------------------------- sinks


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def write_clean_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean rows, and rejected rows when there are any, as CSV folders; returns the rows read back."""
    run = sales.sales_run(spark, root)
    base = out or scratch_path(spark, "sales-csv")
    tables = {"clean": run.clean}
    if not run.rejected_rows.isEmpty():
        tables["rejected"] = run.rejected_rows
    for name, df in tables.items():
        write_csv(df.drop("export_id", "record_no"), f"{base}/{name}")
    return row_counts("kind", {name: _read_csv(spark, f"{base}/{name}") for name in tables})


def write_sales_audit_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write summary, clean (report order), rejected and issue tables from one run, as a new set in ``out``.

    Readers (``read_table_set``) see all four tables of a set or those of the set before.
    """
    run = sales.sales_run(spark, root)
    base = out or scratch_path(spark, "sales-audit")
    positions = sales.sort_clean_orders(spark, root)
    clean_sorted = run.clean.join(positions, ["export_id", "record_no"]).orderBy("position").drop("position")
    write_table_set(spark, base, {
        "summary": run.summary(),
        "clean": clean_sorted,
        "rejected": run.rejected_rows,
        "issues": run.issue_log(),
    })
    return row_counts("name", read_table_set(spark, base))


def write_products_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the products of allowed pages as JSON lines (nulls kept); returns the object count read back."""
    target = out or scratch_path(spark, "products-json")
    write_json_lines(listings.scrape_listings(spark, root), target)
    return spark.read.text(target).agg(F.count(F.lit(1)).alias("rows"))


def write_products_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the products of allowed pages as CSV with a header; returns the row count read back."""
    target = out or scratch_path(spark, "products-csv")
    write_csv(listings.scrape_listings(spark, root), target)
    return _read_csv(spark, target).agg(F.count(F.lit(1)).alias("rows"))


def write_invoice_outcomes(spark: SparkSession, root: str, out: str | None = None,
                           threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Write what the extraction rules made of every inbox document; returns the rows of each output."""
    return write_outcomes(doc.extracted(spark, root, threshold), threshold, out or scratch_path(spark, "invoices"))


def write_reply_outcomes(spark: SparkSession, root: str, out: str | None = None,
                         threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Write what the latest model reply gave for every inbox document; returns the rows of each output."""
    scored = doc.scored_replies(spark, root, threshold).checkpoint()
    return write_outcomes(scored, threshold, out or scratch_path(spark, "replies"))


# ---------------------------------------------------------------- entity resolution


def customer_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of records linked by e-mail or customer-name key.

    Each record is linked to the smallest input rank that has the same e-mail, and to the smallest
    with the same name key. A key shared by a huge number of records thus gives one link a record,
    not all pairs.
    """
    from ledgerloom.functions.text import with_match_key
    from ledgerloom.operators.prefix import global_offsets
    from ledgerloom.operators.sales import input_order

    run = sales.sales_run(spark, root)
    recs = run.cleaned.select("export_id", "record_no", "source_file", F.lower("email").alias("email"),
                              "customer_name", F.lit(1).cast("long").alias("_one"))
    recs = global_offsets(recs, input_order(), "_one", "_before").withColumn("rank", F.col("_before") + 1)
    recs = with_match_key(recs, "customer_name", "name_key")
    keys = recs.select("rank", F.explode(F.array(
        F.when(F.col("email") != "", F.concat(F.lit("email:"), "email")),
        F.when(F.col("name_key") != "", F.concat(F.lit("name:"), "name_key")))).alias("key")).where("key IS NOT NULL")
    first = keys.groupBy("key").agg(F.min("rank").alias("b"))
    labels = connected_components(keys.join(first, "key").select(F.col("rank").alias("a"), "b"))
    out = recs.select("export_id", "record_no", "rank").join(labels.withColumnRenamed("node", "rank"), "rank", "left")
    out = out.withColumn("cluster", F.coalesce("component", "rank"))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return out.join(sizes, "cluster").select("export_id", "record_no", "cluster", "size")


# ---------------------------------------------------------------- near duplicates

BANDS, ROWS = 10, 5   # 1 - (1 - s^5)^10 >= 0.9999 at s = 0.9


def _least_hash(seed: int) -> Column:
    """The smallest hash of a document's shingles under the hash function that ``seed`` picks."""
    return F.array_min(F.transform("_b", lambda shingle: F.xxhash64(shingle, F.lit(seed))))


def near_duplicate_documents(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of documents whose 5-word shingle sets have Jaccard index >= threshold.

    MinHash signatures (BANDS x ROWS hashes) are banded into buckets; documents
    sharing a bucket are candidates, and every candidate is verified exactly on
    its shingle sets. Identical shingle sets are collapsed to one representative
    first, so a document copied many times does not flood the buckets.
    """
    from ledgerloom.functions.text import WS_CLASS
    from ledgerloom.session import checkpoint_root

    checkpoint_root(spark)
    docs = Tables(spark, root).inbox_documents.select("doc_id", "text")
    words = F.filter(F.split(F.lower("text"), WS_CLASS + "+", -1), lambda w: w != "")
    # A lambda over the words splits a text once, not once a shingle.
    shingles = F.transform(F.array(words), lambda w: F.when(F.size(w) >= 5, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(w) - 5), lambda i: F.array_join(F.slice(w, i + 1, 5), " ")))))[0]
    sh = stored(docs.select("doc_id", shingles.alias("sh")), "shingles").where(F.col("sh").isNotNull())
    sh = sh.withColumn("set_id", F.sha2(F.array_join(F.array_sort("sh"), "\u0001"), 256))
    reps = sh.groupBy("set_id").agg(F.min("doc_id").alias("rep"), F.first("sh").alias("sh")).checkpoint(eager=True)
    bases = reps.select("rep", "sh", F.transform("sh", lambda s: F.xxhash64(s)).alias("_b"))
    sig = bases.select("rep", F.array(*map(_least_hash, range(BANDS * ROWS))).alias("sig")).checkpoint()
    bands = sig.select("rep", F.posexplode(F.array(*[
        F.xxhash64(F.slice("sig", b * ROWS + 1, ROWS)) for b in range(BANDS)])).alias("band", "bucket"))
    a, b = bands.alias("a"), bands.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                  & (F.col("a.rep") < F.col("b.rep"))).select(F.col("a.rep").alias("ra"), F.col("b.rep").alias("rb")).distinct()
    ra = reps.select(F.col("rep").alias("ra"), F.col("sh").alias("sa"))
    rb = reps.select(F.col("rep").alias("rb"), F.col("sh").alias("sb"))
    scored = cand.join(ra, "ra").join(rb, "rb").select(
        "ra", "rb", (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"))
    rep_pairs = scored.where(F.col("similarity") >= threshold)
    members = sh.join(reps.select("set_id", "rep"), "set_id").select("doc_id", "rep")
    ma = members.select(F.col("doc_id").alias("da"), F.col("rep").alias("ra"))
    mb = members.select(F.col("doc_id").alias("db"), F.col("rep").alias("rb"))
    across = rep_pairs.join(ma, "ra").join(mb, "rb").select(
        F.least("da", "db").alias("doc_a"), F.greatest("da", "db").alias("doc_b"), "similarity")
    within = ma.join(mb.withColumnRenamed("rb", "ra"), "ra").where(F.col("da") < F.col("db")).select(
        F.col("da").alias("doc_a"), F.col("db").alias("doc_b"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within)


# ---------------------------------------------------------------- learning from reviews

FEATURES = ["fc_invoice_number", "fc_invoice_date", "fc_vendor", "fc_currency", "fc_total", "fc_line_items",
            "confidence", "needs_review_f", "n_reasons", "n_items", "log_total", "sum_ratio", "reconciled_f",
            "gate_failed"]


def _review_features(spark: SparkSession, root: str) -> DataFrame:
    e = doc.extracted(spark, root)
    fc = F.col("field_confidence")
    feats = e.select(
        "doc_id",
        *[fc[n].alias(f"fc_{n}") for n in ["invoice_number", "invoice_date", "vendor", "currency", "total", "line_items"]],
        "confidence",
        F.col("needs_review").cast("double").alias("needs_review_f"),
        F.size("review_reasons").cast("double").alias("n_reasons"),
        F.size("line_items").cast("double").alias("n_items"),
        F.log1p(F.greatest(F.coalesce(F.col("total"), F.lit(0.0)), F.lit(0.0))).alias("log_total"),
        F.coalesce(F.col("total") / F.nullif(F.col("line_sum"), F.lit(0.0)), F.lit(0.0)).alias("sum_ratio"),
        F.when(F.col("reconciled"), 1.0).when(~F.col("reconciled"), -1.0).otherwise(0.0).alias("reconciled_f"),
        F.col("error").isNotNull().cast("double").alias("gate_failed"),
    )
    labels = doc.final_verdicts(spark, root).select(
        "doc_id", (F.col("verdict") == "approved").cast("double").alias("label"))
    return feats.join(labels, "doc_id")


def _fit_review_model(spark: SparkSession, root: str):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    data = _review_features(spark, root)
    train = data.where(F.col("doc_id") % 2 == 0)
    test = data.where(F.col("doc_id") % 2 == 1)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=3, seed=7),
    ])
    return pipe.fit(train), test


def review_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a reviewer approves the record unchanged (trained on even doc ids,
    scored on odd ones)."""
    from pyspark.ml.functions import vector_to_array

    model, test = _fit_review_model(spark, root)
    pred = model.transform(test)
    return pred.select("doc_id", vector_to_array("probability")[1].alias("p_approved"))


def review_outcome_model_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the review model on the held-out odd doc ids."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    model, test = _fit_review_model(spark, root)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    return spark.createDataFrame([(float(auc),)], "auc double")


def confidence_weight_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Refit the six field weights so that record confidence tracks reviewer approval.

    A logistic regression of approval on the six field scores (non-negative
    coefficients) gives relative weights, rescaled to the current total 6.75.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.linalg import Matrices

    from ledgerloom.operators.documents import FIELD_WEIGHTS

    cols = [f"fc_{n}" for n, _ in FIELD_WEIGHTS]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(_review_features(spark, root))
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                            lowerBoundsOnCoefficients=Matrices.dense(1, len(cols), [0.0] * len(cols)))
    model = lr.fit(data)
    coefs = [max(float(c), 0.0) for c in model.coefficients.toArray()]
    total = sum(coefs) or 1.0
    rows = [(n, float(w), c, c / total * 6.75) for (n, w), c in zip(FIELD_WEIGHTS, coefs)]
    return spark.createDataFrame(rows, "field string, current_weight double, coefficient double, fitted_weight double")


# ---------------------------------------------------------------- model and fetch hooks


def apply_model(spark: SparkSession, root: str) -> DataFrame:
    """Run the offline document-statistics model over every extraction prompt."""
    from ledgerloom.operators.model import DocumentStatsModel
    from ledgerloom.operators.model import apply_model as run_model

    prompts = doc.build_prompts(spark, root)
    return run_model(prompts, DocumentStatsModel)


def crawl_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Crawl the whole queue against recorded responses, and write products, and pages without any with their reason.

    Products go to ``csv`` and ``json`` folders, missed pages to ``missed``; returns the products.
    """
    from ledgerloom.operators.replay import replay_pages

    t, base = Tables(spark, root), out or scratch_path(spark, "crawl")
    products, missed = listings.crawl(t.crawl_targets.select("target_id", "url"), t.robots_files,
                                      lambda allowed: replay_pages(allowed, t.stored_responses))
    return _write_products(products, base, missed)


def _write_products(products: DataFrame, base: str, missed: DataFrame | None = None) -> DataFrame:
    products = products.checkpoint()
    write_csv(products, f"{base}/csv")
    write_json_lines(products, f"{base}/json")
    if missed is not None:
        write_csv(missed, f"{base}/missed")
    return products


def scrape_page_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The products of a folder's ``.html`` files, also written as ``csv`` and ``json``; no network, no robots rules.

    Links are resolved against the file's own address.
    """
    checkpoint_root(spark)
    pages = read_whole_files(spark, folder, "*.html").select("source_file", F.col("path").alias("url"), F.col("text").alias("html"))
    products = listings.L.normalize_products(listings.L.extract_product_elements(pages), "source_file").drop("page_url")
    return _write_products(products, out or scratch_path(spark, "page-folder"))


def triage_document_folder(spark: SparkSession, folder: str, out: str | None = None,
                           threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Extract, check and score every ``.txt`` file of a folder, and write the outcomes as ``write_outcomes`` does.

    Returns a row per file: ``source_file, status, confidence, error``.
    """
    checkpoint_root(spark)
    records = extract_invoices(read_whole_files(spark, folder, "*.txt").select("source_file", "text"))
    scored = score_records(records.withColumn("error", gate_typed(records)), threshold).drop("text").checkpoint()
    write_outcomes(scored, threshold, out or scratch_path(spark, "document-folder"), ("source_file",))
    passed = F.col("error").isNull()
    return scored.select("source_file", doc.outcome_status().alias("status"), F.when(passed, F.col("confidence")).alias("confidence"), "error")


def read_sales_folder(spark: SparkSession, folder: str, header_aliases: DataFrame) -> DataFrame:
    """Every record of a folder's CSV exports, with its file, number and the eight canonical columns as text."""
    run = SalesRun.from_folder(spark, folder, header_aliases)
    return run.conformed.select("source_file", "record_no", *CANONICAL, "malformed")


def fetch_pages(spark: SparkSession, root: str, local_pages: str | None = None) -> DataFrame:
    """Fetch every robots-allowed queued URL: web pages from recorded responses, local files from ``local_pages``.

    Without that folder, which all workers must see, local addresses fail.
    """
    from ledgerloom.operators.fetch import LocalFileTransport, fetch_pages as fetch
    from ledgerloom.operators.listings import robots_decisions, robots_rules
    from ledgerloom.operators.replay import replay_pages

    t = Tables(spark, root)
    targets = robots_decisions(t.crawl_targets.select("target_id", "url"), robots_rules(t.robots_files))
    allowed = targets.where(F.col("allowed")).select("target_id", "url")
    remote = F.coalesce(F.col("url").rlike("(?i)^https?://"), F.lit(False))
    local = fetch(allowed.where(~remote), lambda: LocalFileTransport(local_pages or os.devnull), pause_s=0.0, backoff_s=0.0)
    return replay_pages(allowed.where(remote), t.stored_responses).unionByName(local)
