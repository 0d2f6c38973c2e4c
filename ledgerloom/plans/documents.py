"""Invoice document queries over ``inbox_documents``, ``model_replies`` and ``review_outcomes``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import round_money
from ledgerloom.functions.text import strip_ws
from ledgerloom.operators import documents as D
from ledgerloom.operators.reply_store import replay_calls
from ledgerloom.session import checkpoint_root, scratch_path
from ledgerloom.sinks.files import write_outcomes
from ledgerloom.sources.tables import SharedResults, Tables

_EXTRACTED = SharedResults("inbox_documents")
_REPLIES = SharedResults("model_replies")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).inbox_documents.select("doc_id", "source_file", "received_at", "text")


def extracted(spark: SparkSession, root: str, threshold: float = D.REVIEW_THRESHOLD) -> DataFrame:
    """Rule-based record, gate error and scores of every document, computed once until the inbox changes."""
    def build() -> DataFrame:
        checkpoint_root(spark)
        recs = D.extract_invoices(_docs(spark, root))
        recs = recs.withColumn("error", D.gate_typed(recs))
        return D.score_records(recs, threshold).drop("text").checkpoint(eager=True)

    return _EXTRACTED.get(spark, root, build, threshold)


def extract_labeled_fields(spark, root):
    t = F.col("text")
    return _docs(spark, root).select("doc_id", D.extract_vendor(t).alias("vendor"), D.extract_date_raw(t).alias("date_raw"))


def extract_invoice_numbers(spark, root):
    return _docs(spark, root).select("doc_id", D.extract_invoice_number(F.col("text")).alias("invoice_number"))


def extract_totals(spark, root):
    return _docs(spark, root).select("doc_id", D.extract_total(F.col("text")).alias("total"))


def detect_currency(spark, root):
    return _docs(spark, root).select("doc_id", D.detect_currency(F.col("text")).alias("currency"))


def extract_line_items(spark, root):
    return _docs(spark, root).select("doc_id", D.extract_line_items(F.col("text")).cast(D.ITEM_TYPE).alias("items"))


def normalize_iso_dates(spark, root):
    e = extracted(spark, root).where(F.col("date_raw").isNotNull())
    return e.select("doc_id", "date_raw", "invoice_date")


def extract_invoices(spark, root):
    return extracted(spark, root).select("doc_id", *D.RECORD_COLUMNS)


def line_items_sum(spark, root):
    return extracted(spark, root).select("doc_id", "line_sum")


def reconcile_totals(spark, root):
    return extracted(spark, root).select("doc_id", "reconciled")


def field_confidence(spark, root):
    return extracted(spark, root).select("doc_id", F.col("field_confidence").alias("scores"))


def record_confidence(spark, root):
    return extracted(spark, root).select("doc_id", "confidence")


def review_reasons(spark, root):
    return extracted(spark, root).select("doc_id", F.col("review_reasons").alias("reasons"))


def score_records(spark, root):
    return extracted(spark, root).select("doc_id", *D.SCORE_COLUMNS)


PROCESSED_COLUMNS = ["doc_id", "source_file", *D.RECORD_COLUMNS, *D.SCORE_COLUMNS]


def process_invoice_documents(spark, root):
    """Documents whose record passes the schema gate, with scores."""
    return extracted(spark, root).where(F.col("error").isNull()).select(*PROCESSED_COLUMNS)


def invoice_review_queue(spark, root):
    return process_invoice_documents(spark, root).where(F.col("needs_review"))


def invoice_failures(spark, root):
    return extracted(spark, root).where(F.col("error").isNotNull()).select("doc_id", "source_file", "error")


def invoice_triage_summary(spark, root, threshold: float = D.REVIEW_THRESHOLD):
    return D.triage_summary(extracted(spark, root, threshold), threshold)


def build_prompts(spark, root):
    from ledgerloom.operators.model import build_prompts as bp

    return bp(_docs(spark, root))


def vendor_spend(spark, root):
    p = process_invoice_documents(spark, root).where(~F.col("needs_review"))
    return p.groupBy("vendor", "currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum(F.col("total").cast("decimal(38,2)")), F.lit(0).cast("decimal(38,2)")).cast("double").alias("total"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def duplicate_invoices(spark, root):
    from ledgerloom.functions.text import strip_ws

    p = process_invoice_documents(spark, root)
    g = p.groupBy(F.lower(strip_ws(F.col("vendor"))).alias("vendor_key"), "invoice_number").agg(
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
        F.count(F.lit(1)).alias("copies"),
        (F.min("total") == F.max("total")).alias("same_total"),
    )
    return g.where(F.col("copies") >= 2)


def duplicate_documents(spark, root):
    """Documents with an earlier identical copy, keyed by a SHA-256 of the text.

    The first copy per text is a partial aggregate, so a text shared by a large
    share of documents (e.g. empty files) is combined map-side.
    """
    d = _docs(spark, root).select("doc_id", "received_at", F.sha2(F.col("text"), 256).alias("_h"))
    first = d.groupBy("_h").agg(F.min(F.struct("received_at", "doc_id")).alias("_first"))
    j = d.join(first, "_h")
    return j.where(F.col("doc_id") != F.col("_first.doc_id")).select(
        "doc_id", F.col("_first.doc_id").alias("original_doc_id"))


# ---------------------------------------------------------------- model replies

def _replies(spark, root) -> DataFrame:
    r = Tables(spark, root).model_replies.select("reply_id", "doc_id", "model", "replied_at", "response", "error")
    return D.salvage_json(r)


def salvage_json(spark, root):
    return _replies(spark, root).select("reply_id", "doc_id", "json_text", F.col("salvage_error").alias("error"))


def validate_invoice_json(spark, root):
    r = _replies(spark, root).where(F.col("json_text").isNotNull())
    gate = F.when(F.col("salvage_error").isNotNull(), F.col("salvage_error")).otherwise(D.gate_variant(F.col("json_obj"), F.col("json_text")))
    return r.select("reply_id", "doc_id", gate.alias("error"))


def _reply_outcomes(spark, root) -> DataFrame:
    """Every reply with its salvage and gate errors, computed once until the replies change."""
    def build() -> DataFrame:
        checkpoint_root(spark)
        r = _replies(spark, root)
        r = r.withColumn("gate_error", F.when(F.col("salvage_error").isNull(), D.gate_variant(F.col("json_obj"), F.col("json_text"))))
        return r.withColumn("no_response", F.col("response").isNull()).drop("response").checkpoint(eager=True)

    return _REPLIES.get(spark, root, build)


def model_reply_failure_rates(spark, root):
    r = _reply_outcomes(spark, root)
    stage = (
        F.when(F.col("no_response"), F.lit("call"))
        .when(F.col("salvage_error") == "model response contained no JSON object", F.lit("no_json"))
        .when(F.col("salvage_error").isNotNull(), F.lit("malformed"))
        .when(F.col("gate_error").isNotNull(), F.lit("schema"))
        .otherwise(F.lit("ok"))
    )
    counts = r.groupBy("model", stage.alias("stage")).agg(F.count(F.lit(1)).alias("replies"))
    totals = r.groupBy("model").agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(totals, "model").select("model", "stage", "replies", (F.col("replies") / F.col("_all")).alias("share"))


def scored_replies(spark, root, threshold: float = D.REVIEW_THRESHOLD) -> DataFrame:
    """Every document with the record, scores and ``error`` of its latest model reply."""
    docs = _docs(spark, root).select("doc_id", "source_file")
    r = _reply_outcomes(spark, root)
    latest = r.join(docs, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max_by(F.struct("reply_id", "salvage_error", "gate_error", "json_obj"),
                 F.struct("replied_at", "reply_id")).alias("_r"))
    return _score_replies(docs.join(latest, "doc_id", "left"), threshold)


def _score_replies(j: DataFrame, threshold: float) -> DataFrame:
    """Score rows by the reply in their struct ``_r``, which may be null."""
    error = F.when(F.col("_r").isNull(), F.lit("no model response")).otherwise(
        F.coalesce(F.col("_r.salvage_error"), F.col("_r.gate_error")))
    staged = j.withColumn("error", error).withColumn("reply_id", F.col("_r.reply_id"))
    staged = staged.withColumns({k: F.when(F.col("error").isNull(), v)
                                 for k, v in D.record_from_variant(F.col("_r.json_obj")).items()})
    return D.score_records(staged, threshold).drop("_r")


def outcome_status() -> Column:
    """``failed`` for scored documents with an error, else ``needs_review`` or ``auto_approved``."""
    return F.when(F.col("error").isNotNull(), "failed").when(F.col("needs_review"), "needs_review").otherwise("auto_approved")


def process_model_replies(spark, root):
    """Every document triaged from its latest model reply."""
    passed = F.col("error").isNull()
    return scored_replies(spark, root).select(
        "doc_id", "reply_id", outcome_status().alias("status"), "error",
        F.when(passed, F.col("confidence")).alias("confidence"),
        F.when(passed, F.col("needs_review")).alias("needs_review"),
    )


# ---------------------------------------------------------------- reviews

def final_verdicts(spark, root) -> DataFrame:
    rv = Tables(spark, root).review_outcomes
    return rv.groupBy("doc_id").agg(
        F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))


def invoice_register(spark, root):
    """Every received invoice once, with its state after automatic approval and human review, and what is payable."""
    t = Tables(spark, root)
    reviews = t.review_outcomes.groupBy("doc_id").agg(F.max(F.struct("reviewed_at", "review_id", "verdict", "corrected_total")).alias("review"))
    return register_invoices(process_invoice_documents(spark, root).join(t.inbox_documents.select("doc_id", "received_at"), "doc_id").join(
        reviews, "doc_id", "left"), t.fx_rates)


def register_invoices(records: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per vendor and invoice number, from records with ``received_at`` and their latest ``review`` or null.

    The document last reviewed speaks for its invoice, else the one received first. Both are picked in one
    aggregation that combines before the shuffle, so an invoice sent very often is no burden.
    """
    document = F.struct("doc_id", "invoice_date", "currency", "total", "needs_review")
    invoices = records.groupBy(F.lower(strip_ws(F.col("vendor"))).alias("vendor_key"), "invoice_number").agg(
        F.max(F.when(F.col("review").isNotNull(), F.struct("review", document.alias("document")))).alias("_last"),
        F.min(F.struct("received_at", document.alias("document"))).alias("_first"), F.count("*").alias("copies"))
    reviewed, corrected = F.col("_last").isNotNull(), F.col("_last.review.corrected_total")
    known = invoices.select("*", F.coalesce("_last.document", "_first.document").alias("d"))
    status = F.when(reviewed, F.col("_last.review.verdict")).when(F.col("d.needs_review"), "pending").otherwise("auto_approved")
    finite = ~F.isnan(corrected) & (F.abs(corrected) < float("inf"))
    total = F.when((status == "corrected") & finite, corrected).otherwise(F.col("d.total"))
    rows = known.select("vendor_key", "invoice_number", "d.doc_id", "d.invoice_date", "d.currency", status.alias("status"), round_money(total).alias("total"), "copies")
    return rows.join(rates.select("currency", "usd_per_unit"), "currency", "left").select(
        "vendor_key", "invoice_number", "doc_id", "invoice_date", "currency", "status", "total",
        round_money(F.col("total") * F.col("usd_per_unit")).alias("total_usd"), "copies")


def review_outcomes_by_reason(spark, root):
    q = invoice_review_queue(spark, root).select("doc_id", "review_reasons")
    j = q.join(final_verdicts(spark, root), "doc_id")
    e = j.select("doc_id", "verdict", F.explode("review_reasons").alias("reason"))
    kind = F.when(F.instr("reason", ":") > 0, F.substring_index("reason", ":", 1)).otherwise(F.col("reason"))
    return e.groupBy(kind.alias("reason_kind"), "verdict").agg(F.count_distinct("doc_id").alias("documents"))


THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95, 1.0)


def review_threshold_sweep(spark, root, thresholds=THRESHOLDS):
    """How many records each review threshold sends to people, and how many errors it lets through.

    Only one reason for a review depends on the threshold, so one scoring serves all of them.
    """
    scored = process_invoice_documents(spark, root).select(
        "doc_id", "confidence", F.exists("review_reasons", lambda r: ~r.startswith("overall confidence ")).alias("flagged"))
    rows = scored.join(final_verdicts(spark, root), "doc_id", "left").select(
        "*", F.explode(F.array(*map(F.lit, thresholds))).alias("review_threshold"))
    below = F.col("confidence") < F.col("review_threshold")
    approved = ~(below | F.col("flagged"))
    seen = approved & F.col("verdict").isNotNull()
    swept = rows.groupBy("review_threshold").agg(
        F.count_if(below).alias("below"), F.count_if(~approved).alias("needs_review"), F.count_if(approved).alias("auto_approved"),
        F.count_if(seen).alias("reviewed"), F.count_if(seen & F.col("verdict").isin("corrected", "rejected")).alias("overturned"))
    every = spark.createDataFrame([(float(t),) for t in thresholds], "review_threshold double")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in swept.columns[1:]]
    return every.join(swept, "review_threshold", "left").select("review_threshold", *counts).withColumn(
        "overturned_share", F.try_divide("overturned", "reviewed"))


COMPARED_FIELDS = ["invoice_number", "invoice_date", "vendor", "currency", "total"]


def model_rule_agreement(spark, root):
    """Per model and field, how often accepted replies and the extraction rules name the same value."""
    replies = scored_replies(spark, root).where("error is null").join(Tables(spark, root).model_replies.select("reply_id", "model"), "reply_id")
    rules = extracted(spark, root).select("doc_id", *[F.col(f).alias(f"_{f}") for f in COMPARED_FIELDS])

    def value(name: str) -> Column:
        text = round_money(F.col(name)).cast("string") if name.endswith("total") else strip_ws(F.col(name))
        return F.nullif(text, F.lit(""))

    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), value(f).alias("a"), value(f"_{f}").alias("b")) for f in COMPARED_FIELDS]))
    both = replies.join(rules, "doc_id").select("model", pairs.alias("p")).select("model", "p.*")
    compared = F.col("a").isNotNull() & F.col("b").isNotNull()
    return both.groupBy("model", "field").agg(F.count_if(compared).alias("compared"), F.count_if(F.col("a") == F.col("b")).alias("agreed")).withColumn(
        "agreement", F.try_divide("agreed", "compared"))


def extract_with_model(spark, root, out: str | None = None, threshold: float = D.REVIEW_THRESHOLD):
    """Extract every document with one paid answer per distinct text, replayed from recorded model calls.

    Documents with equal texts share an answer. Writes the outcomes as ``write_outcomes`` does.
    """
    checkpoint_root(spark)
    docs = _docs(spark, root).select("doc_id", "source_file", F.sha2("text", 256).alias("text_id"))
    answers = replay_calls(docs, docs, Tables(spark, root).model_replies)
    gated = D.salvage_json(answers).withColumn("gate_error", F.when(
        F.col("salvage_error").isNull(), D.gate_variant(F.col("json_obj"), F.col("json_text"))))
    reply = F.when(F.col("reply_id").isNotNull(), F.struct("reply_id", "salvage_error", "gate_error", "json_obj"))
    scored = _score_replies(docs.join(gated.select("text_id", "calls", reply.alias("_r")), "text_id"), threshold).checkpoint()
    write_outcomes(scored, threshold, out or scratch_path(spark, "model-extracts"))
    return scored.select("doc_id", "calls", "reply_id", outcome_status().alias("status"), "error",
                         F.when(F.col("error").isNull(), F.col("confidence")).alias("confidence"))
