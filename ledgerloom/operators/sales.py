"""Sales export cleaning: conform, type, validate, convert, de-duplicate, audit.

:class:`SalesRun` builds every stage of one cleaning run as lazy DataFrames over
the raw tables. All outputs (clean rows, rejected rows, duplicates, issue log,
summary and the reports built on them) are filters and aggregates of one
annotated record frame, so each reason for a rejection travels with its row.

Scale notes
-----------
* Lines are shuffled once, by (export, chunk); quote state and record
  numbering are chunked scans, so a huge export never lands in one task.
* Export-level facts (delimiter, header positions, file name, region) ride on
  a small (export, chunk) table joined on the same keys.
* Country spellings and header cells are keyed once per distinct value.
* De-duplication is an aggregate (partial, map-side) of the first record per
  business key plus a join back; a hot key is split by AQE's skew join
  instead of being sorted in a single window task.
* Global numbering (input rank, issue sequence, report position) uses
  range-partitioned offsets, never a single-partition window.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_sales_date
from ledgerloom.functions.numbers import parse_amount_unrounded, parse_quantity, round_money
from ledgerloom.functions.text import blank_id, clean_texts, email_is_valid, title_case, with_match_key
from ledgerloom.operators.lookups import alias_table
from ledgerloom.operators.prefix import global_offsets
from ledgerloom.session import stored
from ledgerloom.sources.csv_records import chunked_lines, detect_delimiters, header_cells, parse_records, spanning_headers
from ledgerloom.sources.folders import base_name, land_lines

CANONICAL = ["order_id", "customer_name", "email", "order_date", "product", "quantity", "unit_price", "country"]

# Business key of an order for de-duplication (order id, e-mail and country are ignored).
DEDUPE_KEYS = ["customer_name", "product", "order_date", "quantity", "unit_price_usd"]

CLEAN_COLUMNS = [
    "export_id", "record_no", "order_id", "customer_name", "email", "order_date", "product",
    "quantity", "currency_original", "unit_price_original", "unit_price_usd", "line_total_usd",
    "country", "source_file",
]

# Fixed currency of a file region; Asia-Pacific files go by country instead.
REGION_CURRENCY = {"us": "USD", "eu": "EUR"}
DEFAULT_CURRENCY = "USD"
MIN_QUANTITY = 1
ISSUES = "array<struct<column:string,problem:string,action:string>>"


def input_order(prefix: str = "") -> list[Column]:
    """Input order of records: file name (missing last), export id, record number."""
    return [
        F.col(f"{prefix}source_file").isNull().asc(),
        F.col(f"{prefix}source_file").asc(),
        F.col(f"{prefix}export_id").asc(),
        F.col(f"{prefix}record_no").asc(),
    ]


def _order_struct() -> Column:
    return F.struct(
        F.col("source_file").isNull().alias("o0"),
        F.col("source_file").alias("o1"),
        F.col("export_id").alias("o2"),
        F.col("record_no").alias("o3"),
    )


def _issue(column: str, problem: Column | str, action: str) -> Column:
    return F.struct(
        F.lit(column).alias("column"),
        (problem if isinstance(problem, Column) else F.lit(problem)).alias("problem"),
        F.lit(action).alias("action"),
    )


def duplicate_issue() -> Column:
    """The log entry of a record removed as a repeated order."""
    return _issue("(row)", "duplicate order", "removed (kept first occurrence)")


def _quoted(prefix: str, value: Column, suffix: str = "'") -> Column:
    return F.concat(F.lit(prefix + "'"), value, F.lit(suffix))


def _money(amount: Column, rate: Column, quantity: Column) -> Column:
    """Rounded local price, dollar price and line total, each worked out from the rounded value before it."""
    def with_dollars(local: Column) -> Column:
        return F.transform(F.array(round_money(local * rate)), lambda usd: F.struct(
            local.alias("local"), usd.alias("usd"), round_money(usd * quantity.cast("double")).alias("line")))[0]

    return F.transform(F.array(round_money(amount)), with_dollars)[0]


class SalesRun:
    """One cleaning run over ``sales_export_lines`` and its reference tables."""

    def __init__(self, lines: DataFrame, exports: DataFrame, header_aliases: DataFrame,
                 country_aliases: DataFrame, fx_rates: DataFrame):
        self.raw_lines = lines
        self.exports = exports
        self.header_aliases = header_aliases
        self.country_aliases = country_aliases
        self.fx_rates = fx_rates

    @classmethod
    def from_tables(cls, tables) -> "SalesRun":
        return cls(tables.sales_export_lines, tables.sales_exports, tables.header_aliases,
                   tables.country_aliases, tables.fx_rates)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, header_aliases: DataFrame,
                    country_aliases: DataFrame | None = None, fx_rates: DataFrame | None = None) -> "SalesRun":
        """A run over the CSV files of a folder. A file's path is its ``export_id``, and ``region_<name>`` in its name its region.

        Quoted header cells may span lines. Reading and conforming need no country aliases or rates.
        """
        lines = land_lines(spark, folder)
        headers = spanning_headers(lines).checkpoint()
        name = base_name(F.col("export_id"))
        exports = headers.select("export_id", name.alias("file_name"), F.nullif(F.regexp_extract(name, "region_([a-z]+)", 1), F.lit("")).alias("region"),
                                 F.lit(None).cast("timestamp").alias("received_at"))
        run = cls(lines, exports, header_aliases, country_aliases, fx_rates)
        run.headers = headers
        after = lines.join(headers.select("export_id", "header_line_no"), "export_id").where("line_no >= header_line_no")
        run.records = parse_records(after.drop("header_line_no"), run.export_info)
        return run

    def unpersist(self) -> None:
        """Nothing is held in memory: the run's stages are stored in the checkpoint folder."""

    # ---------------------------------------------------------------- headers
    @cached_property
    def headers(self) -> DataFrame:
        """``export_id, header_line_no, header, delimiter``."""
        return stored(detect_delimiters(self.raw_lines), "headers")

    @cached_property
    def header_keys(self) -> DataFrame:
        """Header cells with match key and the canonical column they name (or null)."""
        cells = with_match_key(header_cells(self.headers), "cell", "key")
        aliases = alias_table(self.header_aliases, ["column_name"])
        return cells.join(aliases, "key", "left")

    @cached_property
    def header_map(self) -> DataFrame:
        """Per export: number of header cells and the position of each canonical column."""
        hk = self.header_keys
        return hk.groupBy("export_id").agg(
            F.count(F.lit(1)).alias("n_cells"),
            *[F.min(F.when(F.col("column_name") == c, F.col("pos"))).alias(f"pos_{c}") for c in CANONICAL],
        )

    @cached_property
    def export_info(self) -> DataFrame:
        exp = self.exports.select(
            "export_id", F.col("file_name").alias("source_file"), "region", "received_at"
        )
        return (
            self.headers.select("export_id", "header_line_no", "delimiter")
            .join(self.header_map, "export_id", "left")
            .join(exp, "export_id", "left")
        )

    # ---------------------------------------------------------------- records
    @cached_property
    def records(self) -> DataFrame:
        """Parsed CSV records with export columns (``fields`` array)."""
        return parse_records(chunked_lines(self.raw_lines), self.export_info)

    @cached_property
    def conformed(self) -> DataFrame:
        """Eight canonical raw strings per record plus ``malformed``."""
        def pick(c: str) -> Column:
            pos = F.col(f"pos_{c}")
            return F.when(pos.isNotNull() & (F.size("fields") > pos), F.element_at("fields", pos + 1)).otherwise(F.lit(""))

        return self.records.select(
            "export_id", "record_no", "source_file", "region", "received_at",
            *[pick(c).alias(c) for c in CANONICAL],
            (F.size("fields") > F.coalesce(F.col("n_cells"), F.lit(0))).alias("malformed"),
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """Canonical values with white space normalised; blank order id as ``(blank)``."""
        values = self.conformed.withColumn("_values", clean_texts(*map(F.col, CANONICAL)))
        df = values.withColumns({c: F.col("_values")[i] for i, c in enumerate(CANONICAL)}).drop("_values")
        return stored(df.withColumn("order_id", blank_id(F.col("order_id"))), "cleaned-records")

    # ---------------------------------------------------------------- lookups
    @cached_property
    def country_map(self) -> DataFrame:
        """``value, key, known, country, apac_currency`` per distinct non-blank country."""
        values = self.cleaned.select(F.col("country").alias("value")).where(F.col("value") != "").distinct()
        keyed = with_match_key(values, "value", "key")
        # A currency belongs to a country, even if only one of its spellings names it.
        currencies = self.country_aliases.groupBy("country").agg(F.max("apac_currency").alias("apac_currency"))
        aliases = alias_table(self.country_aliases, ["country"]).join(currencies, "country")
        joined = keyed.join(aliases.withColumnRenamed("country", "_canon"), "key", "left")
        # Stored, so that Spark knows how few spellings there are and doesn't gather a country's records in one task.
        return stored(joined.select(
            "value", "key",
            F.col("_canon").isNotNull().alias("known"),
            F.coalesce(F.col("_canon"), title_case(F.col("value"))).alias("country"),
            "apac_currency",
        ), "countries")

    # ---------------------------------------------------------------- typing
    @cached_property
    def typed(self) -> DataFrame:
        """Every record with parsed values, currency conversion, issues and reasons."""
        cm = self.country_map.select(
            F.col("value").alias("_cv"), F.col("known").alias("_known"),
            F.col("country").alias("_canon"), F.col("apac_currency").alias("_apac"),
        )
        df = self.cleaned.join(cm, F.col("country") == F.col("_cv"), "left")
        region_currency = F.lit(DEFAULT_CURRENCY)
        for region, cur in REGION_CURRENCY.items():
            region_currency = F.when(F.col("region") == region, F.lit(cur)).otherwise(region_currency)
        currency = F.when(
            F.col("region") == "apac",
            F.coalesce(F.when(F.col("_known"), F.col("_apac")), F.lit(DEFAULT_CURRENCY)),
        ).otherwise(region_currency)
        # Both joins come before the parsing, and the parsing takes few steps: Spark copies the whole row at each of them.
        rates = self.fx_rates.select(F.col("currency").alias("_rate_cur"), F.col("usd_per_unit").alias("rate"))
        df = df.withColumn("currency_original", currency).join(rates, F.col("currency_original") == F.col("_rate_cur"), "left")
        df = df.select(
            "export_id", "record_no", "source_file", "region", "received_at", "malformed", "order_id", "customer_name", "product",
            F.lower(F.col("email")).alias("email"),
            F.col("order_date").alias("order_date_raw"),
            F.col("quantity").alias("quantity_raw"),
            F.col("unit_price").alias("unit_price_raw"),
            F.col("country").alias("country_raw"),
            F.when(F.col("country") == "", F.lit("")).otherwise(F.col("_canon")).alias("country"),
            F.coalesce(F.col("_known"), F.lit(False)).alias("country_known"),
            "currency_original", "rate",
            parse_sales_date(F.col("order_date")).alias("order_date"),
            parse_quantity(F.col("quantity")).alias("quantity"),
            parse_amount_unrounded(F.col("unit_price")).alias("_amount"),
        )
        df = df.withColumn("_money", _money(F.col("_amount"), F.col("rate"), F.col("quantity")))
        return stored(self._annotate(df), "typed-records")

    @staticmethod
    def _annotate(df: DataFrame) -> DataFrame:
        blank_name = F.col("customer_name") == ""
        blank_email = F.col("email") == ""
        email_valid = email_is_valid(F.col("email"))
        bad_email = ~blank_email & ~email_valid
        unknown_country = (F.col("country_raw") != "") & ~F.col("country_known")
        blank_date = F.col("order_date_raw") == ""
        bad_date = ~blank_date & F.col("order_date").isNull()
        bad_qty = F.col("quantity").isNull()
        low_qty = F.col("quantity") < MIN_QUANTITY
        bad_price = F.col("_money.local").isNull()
        no_rate = ~bad_price & F.col("rate").isNull()
        checks = [
            (F.col("malformed"), _issue("(row)", "malformed row", "rejected"), "malformed row"),
            (blank_name, _issue("customer_name", "missing customer name", "flagged"), "missing customer_name"),
            (blank_email, _issue("email", "missing email", "rejected"), "missing email"),
            (bad_email, _issue("email", _quoted("invalid email ", F.col("email")), "rejected"), "invalid email"),
            (unknown_country, _issue("country", _quoted("unrecognized country ", F.col("country_raw")),
                                     "title-cased as-is"), None),
            (blank_date, _issue("order_date", "missing date", "rejected"), "missing date"),
            (bad_date, _issue("order_date", _quoted("unparseable date ", F.col("order_date_raw")), "rejected"),
             "unparseable date"),
            (bad_qty, _issue("quantity", _quoted("non-numeric quantity ", F.col("quantity_raw")), "rejected"),
             "invalid quantity"),
            (low_qty, _issue("quantity", F.concat(F.lit("quantity "), F.col("quantity").cast("string"),
                                                  F.lit(f" below minimum {MIN_QUANTITY}")), "rejected"),
             "quantity below minimum"),
            (bad_price, _issue("unit_price", _quoted("unparseable amount ", F.col("unit_price_raw")), "rejected"),
             "invalid unit_price"),
            (no_rate, _issue("unit_price", _quoted("no FX rate for currency ", F.col("currency_original")),
                             "rejected"), "missing FX rate"),
        ]
        checks = [(F.coalesce(c, F.lit(False)), i, r) for c, i, r in checks]
        # Most rows break no rule, so the lists are only built for the others.
        broken = reduce(Column.__or__, [c for c, _, _ in checks])
        issues = F.when(broken, F.array_compact(F.array(*[F.when(c, i) for c, i, _ in checks]))).otherwise(F.array().cast(ISSUES))
        rejecting = [(c, r) for c, _, r in checks if r is not None]
        rejected = reduce(Column.__or__, [c for c, _ in rejecting])
        reasons = F.when(rejected, F.concat_ws("; ", *[F.when(c, F.lit(r)) for c, r in rejecting])).otherwise("")
        return df.select(
            "export_id", "record_no", "source_file", "received_at", "order_id", "customer_name", "email", email_valid.alias("email_valid"),
            "order_date", "product", "quantity", "country", "currency_original", "_amount", "rate",
            F.col("_money.local").alias("unit_price_original"), F.col("_money.usd").alias("unit_price_usd"),
            F.col("_money.line").alias("line_total_usd"),
            issues.alias("issues"), reasons.alias("reject_reasons"), rejected.alias("rejected"))

    # ---------------------------------------------------------------- dedupe
    @cached_property
    def first_per_key(self) -> DataFrame:
        """Smallest input order per business key among valid records."""
        valid = self.typed.where(~F.col("rejected"))
        return valid.groupBy(*DEDUPE_KEYS).agg(
            F.min(F.struct(_order_struct(), F.col("export_id").alias("kid"),
                           F.col("record_no").alias("krn"))).alias("_first")
        ).select(*DEDUPE_KEYS, F.col("_first.kid").alias("kept_export_id"),
                 F.col("_first.krn").alias("kept_record_no"))

    @cached_property
    def annotated(self) -> DataFrame:
        """Every record with ``status`` clean, rejected or duplicate and the kept record."""
        t = self.typed.drop("email_valid", "_amount", "rate")
        k = self.first_per_key
        cond = [t[c] == k[c] for c in DEDUPE_KEYS]
        joined = t.join(k, cond, "left").select(t["*"], k["kept_export_id"], k["kept_record_no"])
        is_kept = (F.col("kept_export_id") == F.col("export_id")) & (F.col("kept_record_no") == F.col("record_no"))
        status = (
            F.when(F.col("rejected"), F.lit("rejected"))
            .when(is_kept, F.lit("clean"))
            .otherwise(F.lit("duplicate"))
        )
        return stored(joined.withColumn("status", status), "annotated-records")

    # ---------------------------------------------------------------- outputs
    @property
    def clean(self) -> DataFrame:
        return self.annotated.where(F.col("status") == "clean").select(*CLEAN_COLUMNS)

    @property
    def rejected_rows(self) -> DataFrame:
        return self.annotated.where(F.col("status") == "rejected").select(*CLEAN_COLUMNS, "reject_reasons")

    @property
    def duplicates(self) -> DataFrame:
        return self.annotated.where(F.col("status") == "duplicate").select(
            "export_id", "record_no", "kept_export_id", "kept_record_no"
        )

    def issue_log(self) -> DataFrame:
        """Numbered audit log: rule issues by input order and check order, then duplicates."""
        a = self.annotated.select(
            "export_id", "record_no", "source_file", F.col("order_id").alias("row_id"), "issues", "status",
            F.size("issues").cast("long").alias("_n"),
        )
        rules = global_offsets(a.select("export_id", "record_no", "source_file", "row_id", "issues", "_n"),
                               input_order(), "_n", "_base")
        rule_rows = rules.select(
            "export_id", "record_no", "source_file", "row_id", "_base",
            F.posexplode("issues").alias("_pos", "_issue"),
        ).select(
            (F.col("_base") + F.col("_pos") + 1).cast("long").alias("seq"),
            "export_id", "record_no", "source_file", "row_id",
            F.col("_issue.column").alias("column"), F.col("_issue.problem").alias("problem"),
            F.col("_issue.action").alias("action"),
        )
        total_rules = a.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("_rule_total"))
        dups = a.where(F.col("status") == "duplicate").select(
            "export_id", "record_no", "source_file", "row_id", F.lit(1).cast("long").alias("_one"))
        dups = global_offsets(dups, input_order(), "_one", "_base")
        dup_rows = dups.crossJoin(F.broadcast(total_rules)).select(
            (F.col("_rule_total") + F.col("_base") + 1).cast("long").alias("seq"),
            "export_id", "record_no", "source_file", "row_id", duplicate_issue().alias("_issue"),
        ).select("seq", "export_id", "record_no", "source_file", "row_id", "_issue.*")
        return rule_rows.unionByName(dup_rows)

    def summary(self) -> DataFrame:
        """One-row run summary."""
        files = (
            self.headers.select("export_id")
            .join(self.exports.select("export_id", "file_name"), "export_id")
            .agg(F.array_sort(F.collect_set("file_name")).alias("source_files"))
        )
        a = self.annotated
        counts = a.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("status") == "clean").alias("rows_clean"),
            F.count_if(F.col("status") == "rejected").alias("rows_rejected"),
            F.count_if(F.col("status") == "duplicate").alias("duplicates_removed"),
            (F.coalesce(F.sum(F.size("issues")), F.lit(0)) + F.count_if(F.col("status") == "duplicate"))
            .cast("long").alias("issues_logged"),
            money_sum(F.when(F.col("status") == "clean", F.col("line_total_usd"))).alias("total_revenue_usd"),
        )
        return files.crossJoin(counts).select(
            "source_files", "rows_in", "rows_clean", "rows_rejected", "duplicates_removed",
            "issues_logged", "total_revenue_usd",
        )


ORDER_COLUMNS = ["order_id", "export_id", "record_no", "order_date", "customer_name", "product", "quantity",
                 "unit_price_usd", "line_total_usd", "country", "received_at"]


def merge_orders(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """The orders table after a delivery: new order ids are added, known ones take their latest version.

    Both frames hold ``ORDER_COLUMNS``; ``current`` is None before the first delivery. The version
    with the latest ``received_at``, then the larger ``export_id`` and ``record_no``, wins, so
    deliveries may be merged in any order. Rows with a blank order id take no part.
    """
    versions = delivered.where(F.col("order_id") != "(blank)").select(*ORDER_COLUMNS)
    if current is not None:
        versions = current.select(*ORDER_COLUMNS).unionAll(versions)
    latest = versions.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_COLUMNS[1:]), F.struct("received_at", "export_id", "record_no")).alias("_latest"))
    return latest.select("order_id", "_latest.*")


#: Amounts from here on don't fit exact sums; a double holds no cents of them anyway.
LARGEST_EXACT = 1e25


def money_sum(x: Column) -> Column:
    """Sum of cent amounts (nulls as 0) as a double: exact below ``LARGEST_EXACT``, to which larger amounts are added as doubles."""
    small = F.abs(x) < LARGEST_EXACT
    cents = F.sum(F.when(small, x).cast("decimal(38,2)"))
    return F.coalesce(cents.cast("double"), F.lit(0.0)) + F.coalesce(F.sum(F.when(~small, x)), F.lit(0.0))
