"""Sales cleaning queries: each takes ``(spark, root)`` where ``root`` is the folder
holding the tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import parse_amount_unrounded, parse_quantity, round_money
from ledgerloom.functions.dates import parse_sales_date
from ledgerloom.functions.text import title_case
from ledgerloom.operators.header_hints import suggest_columns
from ledgerloom.operators.prefix import global_offsets
from ledgerloom.operators.sales import CANONICAL, CLEAN_COLUMNS, SalesRun, input_order, merge_orders, money_sum
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import SharedResults, Tables


_RUNS = SharedResults("sales_export_lines", "sales_exports", "header_aliases", "country_aliases", "fx_rates")


def sales_run(spark: SparkSession, root: str) -> SalesRun:
    """The cleaning run over the tables in ``root``, shared by all queries until a table changes.

    Its persisted stages are computed once and read by every output.
    """
    return _RUNS.get(spark, root, lambda: SalesRun.from_tables(Tables(spark, root)))


def detect_delimiters(spark: SparkSession, root: str) -> DataFrame:
    """Header line and field delimiter of every export."""
    return sales_run(spark, root).headers.select("export_id", "header", "delimiter")


def parse_export_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV fields of every record of every export."""
    return sales_run(spark, root).records.select("export_id", "record_no", "fields")


def conform_headers(spark: SparkSession, root: str) -> DataFrame:
    """Records with the eight canonical columns as raw strings."""
    return sales_run(spark, root).conformed.select("export_id", "record_no", *CANONICAL, "malformed")


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """All conformed records with provenance and their global input rank."""
    recs = sales_run(spark, root).conformed.select(
        "export_id", "record_no", "source_file", "region", F.lit(1).cast("long").alias("_one"))
    ranked = global_offsets(recs, input_order(), "_one", "_before")
    return ranked.select("export_id", "record_no", "source_file", "region",
                         (F.col("_before") + 1).cast("long").alias("input_rank"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """The eight canonical values with white space normalised."""
    return sales_run(spark, root).cleaned.select("export_id", "record_no", *CANONICAL)


def match_key(spark: SparkSession, root: str) -> DataFrame:
    """Match key of every distinct cleaned country value, blanks included."""
    from ledgerloom.functions.text import with_match_key

    values = sales_run(spark, root).cleaned.select(F.col("country").alias("value")).distinct()
    return with_match_key(values, "value", "key")


def canonicalize_countries(spark: SparkSession, root: str) -> DataFrame:
    """Canonical country (or title-cased spelling) of each distinct country value."""
    return sales_run(spark, root).country_map.select("value", "country", "known")


def title_case_countries(spark: SparkSession, root: str) -> DataFrame:
    """Title-cased form of each country value that matches no alias."""
    cm = sales_run(spark, root).country_map
    return cm.where(~F.col("known")).select("value", title_case(F.col("value")).alias("titled"))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    c = sales_run(spark, root).cleaned.where(F.col("order_date") != "")
    return c.select("export_id", "record_no", F.col("order_date").alias("raw"),
                    parse_sales_date(F.col("order_date")).alias("order_date"))


def parse_quantities(spark: SparkSession, root: str) -> DataFrame:
    c = sales_run(spark, root).cleaned
    return c.select("export_id", "record_no", F.col("quantity").alias("raw"),
                    parse_quantity(F.col("quantity")).alias("quantity"))


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    c = sales_run(spark, root).cleaned.select("export_id", "record_no", F.col("unit_price").alias("raw"))
    c = c.withColumn("_a", parse_amount_unrounded(F.col("raw")))
    return c.select("export_id", "record_no", "raw", round_money(F.col("_a")).alias("amount"))


def validate_emails(spark: SparkSession, root: str) -> DataFrame:
    t = sales_run(spark, root).typed
    return t.select("export_id", "record_no", "email", F.col("email_valid").alias("valid"))


def resolve_currency(spark: SparkSession, root: str) -> DataFrame:
    t = sales_run(spark, root).typed
    return t.select("export_id", "record_no", F.col("currency_original").alias("currency"))


def round_money_values(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded price times rate, and its exact cent rounding."""
    t = sales_run(spark, root).typed.where(F.col("_amount").isNotNull() & F.col("rate").isNotNull())
    t = t.select("export_id", "record_no", (F.col("_amount") * F.col("rate")).alias("value"))
    return t.select("export_id", "record_no", "value", round_money(F.col("value")).alias("rounded"))


def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    t = sales_run(spark, root).typed
    return t.select("export_id", "record_no", F.col("currency_original").alias("currency"),
                    "unit_price_original", "rate", "unit_price_usd")


def line_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales_run(spark, root).typed.select("export_id", "record_no", "line_total_usd")


def validate_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return sales_run(spark, root).typed.select("export_id", "record_no", "reject_reasons", "rejected")


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return sales_run(spark, root).duplicates


def clean_sales_exports(spark: SparkSession, root: str) -> DataFrame:
    """Validated, converted, de-duplicated clean orders."""
    return sales_run(spark, root).clean


def sales_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    return sales_run(spark, root).rejected_rows


def sales_issue_log(spark: SparkSession, root: str) -> DataFrame:
    return sales_run(spark, root).issue_log()


def sales_issue_report(spark: SparkSession, root: str) -> DataFrame:
    log = sales_run(spark, root).issue_log()
    line = F.format_string("%d. [%s] order %s / %s: %s -> %s", F.col("seq"), F.coalesce(F.col("source_file"), F.lit("")),
                           F.col("row_id"), F.col("column"), F.col("problem"), F.col("action"))
    return log.select(F.col("seq").alias("n"), line.alias("line"))


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales_run(spark, root).clean.agg(money_sum(F.col("line_total_usd")).alias("total_revenue_usd"))


def sales_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales_run(spark, root).summary()


def clean_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders and revenue per country."""
    return sales_run(spark, root).clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("line_total_usd")).alias("revenue_usd"))


def revenue_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    c = sales_run(spark, root).clean
    return c.groupBy("product", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum(F.col("line_total_usd")).alias("revenue_usd"),
    )


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    c = sales_run(spark, root).clean
    return c.groupBy("email").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("line_total_usd")).alias("revenue_usd"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("customer_name").alias("names"),
    )


def rejection_reasons_by_export(spark: SparkSession, root: str) -> DataFrame:
    r = sales_run(spark, root).rejected_rows
    exploded = r.select("export_id", "source_file", F.explode(F.split("reject_reasons", "; ")).alias("reason"))
    return exploded.groupBy("export_id", "reason").agg(
        F.first("source_file").alias("source_file"), F.count(F.lit(1)).alias("rejected_rows")
    ).select("export_id", "source_file", "reason", "rejected_rows")


def duplicate_orders_across_exports(spark: SparkSession, root: str) -> DataFrame:
    d = sales_run(spark, root).duplicates
    return d.groupBy(F.col("export_id").alias("dup_export_id"), "kept_export_id").agg(
        F.count(F.lit(1)).alias("duplicates"))


def export_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    a = sales_run(spark, root).annotated
    per = a.groupBy("export_id").agg(
        F.first("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("status") == "clean").alias("rows_clean"),
        F.count_if(F.col("status") == "rejected").alias("rows_rejected"),
        F.count_if(F.col("status") == "duplicate").alias("duplicates"),
        (F.sum(F.size("issues")) + F.count_if(F.col("status") == "duplicate")).cast("long").alias("issues"),
    )
    return per.withColumn("clean_share", F.col("rows_clean") / F.col("rows_in"))


def sort_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    c = sales_run(spark, root).clean.select(
        "export_id", "record_no", "order_date", "order_id", "source_file", F.lit(1).cast("long").alias("_one"))
    order = [F.col("order_date").asc_nulls_last(), F.col("order_id").asc(), *input_order()]
    ranked = global_offsets(c, order, "_one", "_before")
    return ranked.select("export_id", "record_no", (F.col("_before") + 1).cast("long").alias("position"))


def header_layout_inventory(spark: SparkSession, root: str) -> DataFrame:
    run = sales_run(spark, root)
    hk = run.header_keys
    per_export = hk.groupBy("export_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "key", "column_name"))).alias("_cells"))
    per_export = per_export.join(run.headers.select("export_id", "delimiter"), "export_id")
    per_export = per_export.select(
        "delimiter",
        F.transform("_cells", lambda c: c["key"]).alias("header_keys"),
        F.transform(F.filter("_cells", lambda c: c["column_name"].isNull()), lambda c: c["key"]).alias("unmapped"),
        F.filter(F.array(*[F.lit(c) for c in CANONICAL]),
                 lambda c: ~F.exists("_cells", lambda x: F.coalesce(x["column_name"] == c, F.lit(False)))).alias("missing"),
    )
    return per_export.groupBy("delimiter", "header_keys").agg(
        F.count(F.lit(1)).alias("exports"), F.first("unmapped").alias("unmapped"), F.first("missing").alias("missing"))


def suggest_header_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Which canonical column each unknown header may stand for, to extend the alias table."""
    checkpoint_root(spark)
    return suggest_columns(sales_run(spark, root))


def unknown_country_values(spark: SparkSession, root: str) -> DataFrame:
    run = sales_run(spark, root)
    unknown = run.country_map.where(~F.col("known")).select(F.col("value").alias("_v"), "key")
    recs = run.cleaned.select("export_id", F.col("country").alias("_v"))
    joined = recs.join(unknown, "_v")
    return joined.groupBy("key").agg(
        F.min("_v").alias("example"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("export_id").alias("exports"),
    )


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer e-mails per country.

    Counted exactly in two partial aggregations (country and e-mail pairs, then
    countries), so small counts are exact and no country is gathered in one
    task; a HyperLogLog sketch would not be exact below 1,000.
    """
    c = sales_run(spark, root).clean
    pairs = c.groupBy("country", "email").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def approx_line_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail line totals per country from a mergeable quantile sketch."""
    c = sales_run(spark, root).clean.where(F.col("line_total_usd").isNotNull())
    return c.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("line_total_usd", [0.5, 0.9, 0.99], 10000).alias("_q"),
    ).select("country", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def resent_export_detection(spark: SparkSession, root: str) -> DataFrame:
    """Exports whose distinct (line_no, raw_line) content repeats an earlier export.

    Content is fingerprinted per export with an order-independent combination
    of two 64-bit line hashes plus the line count (partial aggregation, no
    export is gathered in one task); candidates with equal fingerprints are
    then confirmed by an exact comparison of their line sets.
    """
    t = Tables(spark, root)
    lines = t.sales_export_lines.select("export_id", "line_no", "raw_line").dropDuplicates(["export_id", "line_no"])
    h1 = F.xxhash64("line_no", "raw_line")
    h2 = F.hash("line_no", "raw_line").cast("long")
    fp = lines.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.sum(h2).alias("s2"),
        F.bit_xor(h1).alias("x1"),
    )
    ex = t.sales_exports.select("export_id", "received_at")
    fp = fp.join(ex, "export_id", "left")
    a, b = fp.alias("a"), fp.alias("b")
    earlier = (F.col("b.received_at") < F.col("a.received_at")) | (
        (F.col("b.received_at") == F.col("a.received_at")) & (F.col("b.export_id") < F.col("a.export_id")))
    pairs = a.join(b, [F.col("a.n") == F.col("b.n"), F.col("a.s1") == F.col("b.s1"),
                       F.col("a.s2") == F.col("b.s2"), F.col("a.x1") == F.col("b.x1")]).where(
        earlier & (F.col("a.export_id") != F.col("b.export_id"))
    ).select(F.col("a.export_id").alias("export_id"), F.col("b.export_id").alias("cand"),
             F.col("b.received_at").alias("cand_at"), F.col("a.n").alias("n"))
    # exact confirmation: every line of the export has an equal line in the candidate
    la = lines.select(F.col("export_id").alias("export_id"), "line_no", "raw_line")
    lb = lines.select(F.col("export_id").alias("cand"), "line_no", "raw_line")
    matched = pairs.join(la, "export_id").join(lb, ["cand", "line_no", "raw_line"]).groupBy(
        "export_id", "cand", "cand_at", "n").agg(F.count(F.lit(1)).alias("m"))
    confirmed = matched.where(F.col("m") == F.col("n"))
    return confirmed.groupBy("export_id").agg(
        F.min_by("cand", F.struct("cand_at", "cand")).alias("original_export_id"))


def upsert_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current clean order per order id: the latest delivery wins."""
    delivered = sales_run(spark, root).annotated.where(F.col("status") == "clean")
    return merge_orders(None, delivered).drop("received_at")


def revenue_by_arrival_month(clean: DataFrame, exports: DataFrame) -> DataFrame:
    """How each order month's revenue grew with the months in which its exports arrived.

    ``clean`` holds clean orders whose duplicates keep the earliest arrival, and ``exports`` their ``received_at``.
    """
    arrived = clean.join(exports.select("export_id", "received_at"), "export_id")
    months = arrived.groupBy(F.trunc("order_date", "month").alias("order_month"), F.trunc(F.col("received_at").cast("date"), "month").alias("arrival_month"))
    cents = F.sum(F.col("line_total_usd").cast("decimal(38,2)"))
    rows = months.agg(F.count("*").alias("orders"), cents.alias("revenue"))
    so_far = Window.partitionBy("order_month").orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("order_month", "arrival_month", "orders", F.col("revenue").cast("double").alias("revenue_usd"),
                       F.sum("revenue").over(so_far).cast("double").alias("revenue_to_date_usd"))
