"""Invoice documents: rule-based extraction, JSON salvage, schema gate, scoring, triage.

Records have one shape whichever way they were produced (the rules below, or
a model reply parsed as JSON):

    invoice_number string, invoice_date string, vendor string, currency string,
    total double, line_items array<struct<description, quantity, unit_price>>

The rules follow Python regex semantics (Unicode white space and digits,
case-insensitive labels, ``.`` stopping only at line feeds), written as Java
patterns so they run JVM-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import normalize_iso_date
from ledgerloom.functions.numbers import py_float_repr, round_half_even_exact, round_money
from ledgerloom.functions.text import WS_CLASS, strip_ws

WS = WS_CLASS
REVIEW_THRESHOLD = 0.85
TOTAL_TOLERANCE = 0.1

# Field weights of the record confidence, in the order fields are scored.
FIELD_WEIGHTS = [
    ("invoice_number", 1.5),
    ("invoice_date", 1.0),
    ("vendor", 1.0),
    ("currency", 0.75),
    ("total", 1.5),
    ("line_items", 1.0),
]

REQUIRED = ["invoice_number", "invoice_date", "vendor", "total", "currency", "line_items"]
PROPERTIES = [("invoice_number", "string"), ("invoice_date", "string"), ("vendor", "string"),
              ("currency", "string"), ("total", "number"), ("line_items", "array")]
ITEM_REQUIRED = ["description", "quantity", "unit_price"]
ITEM_PROPERTIES = [("description", "string"), ("quantity", "number"), ("unit_price", "number")]

ITEM_TYPE = "array<struct<description:string,quantity:double,unit_price:double>>"

_VENDOR = rf"(?iud)(?:From|Vendor|Seller){WS}*[:\-]?{WS}*(.+)"
_DATE = rf"(?iu)Date{WS}*[:\-]?{WS}*([0-9A-Za-z ,/.\-]+)"
_INVOICE_NO = rf"(?iu)Invoice{WS}*#?{WS}*[:\-]?{WS}*([A-Za-z0-9][A-Za-z0-9\-]*\p{{Nd}}[A-Za-z0-9\-]*)"
_TOTAL = r"(?iu)(?<!sub)(?:total|amount due)\P{Nd}{0,20}?([0-9][0-9.,]*)"
_LINE_ITEM = rf"(?iu)^{WS}*(\p{{Nd}}+){WS}*x{WS}*(.+?){WS}*@{WS}*\$?([0-9.,]+)"
_LINE_BREAK = r"\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]"
_INVOICE_SHAPE = r"^[A-Za-z0-9][A-Za-z0-9\-]*\p{Nd}[A-Za-z0-9\-]*\z"
_ISO_DATE = r"^\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\z"
_ISO_CURRENCY = r"^[A-Z]{3}\z"


def _first_capture(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def label_number(raw: Column) -> Column:
    """Number after a label: commas deleted, trimmed, plain decimal, rounded to cents."""
    s = strip_ws(F.regexp_replace(raw, ",", ""))
    return round_money(F.when(s.rlike(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.try_cast("double")))


def extract_vendor(text: Column) -> Column:
    return F.nullif(strip_ws(_first_capture(text, _VENDOR)), F.lit(""))


def extract_date_raw(text: Column) -> Column:
    return F.nullif(F.trim(_first_capture(text, _DATE)), F.lit(""))


def extract_invoice_number(text: Column) -> Column:
    return _first_capture(text, _INVOICE_NO)


def extract_total(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(_TOTAL), 1)
    values = F.filter(F.transform(found, label_number), lambda v: v.isNotNull())
    return F.array_max(values)


def detect_currency(text: Column) -> Column:
    return (
        F.when(F.instr(text, "$") > 0, F.lit("USD"))
        .when(text.rlike(r"(?U)\bUSD\b"), F.lit("USD"))
        .when(F.instr(text, "€") > 0, F.lit("EUR"))
        .when(text.rlike(r"(?U)\bEUR\b"), F.lit("EUR"))
        .when(text.rlike(r"(?U)\bGBP\b"), F.lit("GBP"))
        .when(F.instr(text, "£") > 0, F.lit("GBP"))
    )


def extract_line_items(text: Column) -> Column:
    lines = F.split(text, _LINE_BREAK, -1)
    items = F.transform(
        lines,
        lambda ln: F.when(
            ln.rlike(_LINE_ITEM),
            F.struct(
                strip_ws(F.regexp_extract(ln, _LINE_ITEM, 2)).alias("description"),
                F.regexp_extract(ln, _LINE_ITEM, 1).try_cast("double").alias("quantity"),
                label_number(F.regexp_extract(ln, _LINE_ITEM, 3)).alias("unit_price"),
            ),
        ),
    )
    return F.filter(items, lambda x: x.isNotNull())


def extract_invoices(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rule-based invoice record of every document (columns added to ``docs``)."""
    t = F.col(text)
    staged = docs.withColumn("_date_raw", extract_date_raw(t))
    return staged.withColumns({
        "invoice_number": extract_invoice_number(t),
        "invoice_date": normalize_iso_date(F.col("_date_raw")),
        "vendor": extract_vendor(t),
        "currency": detect_currency(t),
        "total": extract_total(t),
        "line_items": extract_line_items(t).cast(ITEM_TYPE),
    }).withColumnRenamed("_date_raw", "date_raw")


# ---------------------------------------------------------------- schema gate

def gate_typed(df: DataFrame) -> Column:
    """First schema error of a typed record (types are fixed, so only nulls can fail)."""
    checks = [F.when(F.col(k).isNull(), F.lit(f"$.{k}: required field is missing/null")) for k in REQUIRED]
    item_errors = F.filter(
        F.transform(
            F.coalesce(F.col("line_items"), F.array()),
            lambda x, i: F.coalesce(*[
                F.when(x[k].isNull(), F.format_string(f"$.line_items[%d].{k}: required field is missing/null", i))
                for k in ITEM_REQUIRED
            ]),
        ),
        lambda e: e.isNotNull(),
    )
    return F.coalesce(*checks, F.try_element_at(item_errors, F.lit(1)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def variant_kind(v: Column) -> Column:
    """Python type name of a JSON value held in a variant (null when absent)."""
    return _once(F.schema_of_variant(v), lambda s: (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("dict"))
        .when(s.startswith("ARRAY"), F.lit("list"))
        .when(s == "STRING", F.lit("str"))
        .when(s == "BOOLEAN", F.lit("bool"))
        .when(s == "VOID", F.lit("NoneType"))
        .when(s.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)$"), F.lit("int"))
        .when(s.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("int"))
        .otherwise(F.lit("float"))
    ))


def _type_ok(kind: Column, expected: str) -> Column:
    if expected == "number":
        return kind.isin("int", "float")
    return kind == {"string": "str", "array": "list", "object": "dict"}[expected]


def _node_error(get, path: Column | str, required, properties) -> Column:
    """The first error of an object whose members ``get`` returns: missing ones, then those of a wrong type."""
    def p(k: str) -> Column:
        return F.concat(path if isinstance(path, Column) else F.lit(path), F.lit(f".{k}"))

    def first(kinds: Column) -> Column:
        missing = [F.when(kinds[k].isNull() | (kinds[k] == "NoneType"), F.concat(p(k), F.lit(": required field is missing/null")))
                   for k in required]
        wrong = [F.when(kinds[k].isNotNull() & (kinds[k] != "NoneType") & ~_type_ok(kinds[k], expected),
                        F.concat(p(k), F.lit(f": expected {expected}, got "), kinds[k])) for k, expected in properties]
        return F.coalesce(*missing, *wrong)

    names = dict.fromkeys([*required, *(k for k, _ in properties)])
    return _once(F.struct(*[variant_kind(get(k)).alias(k) for k in names]), first)


def gate_variant(obj: Column, json_text: Column) -> Column:
    """First schema error of a parsed JSON object held in a variant, depth-first.

    A variant holds 5.0 as a whole number, so the kind of a number comes from ``json_text``.
    """
    top = _node_error(lambda k: F.try_variant_get(obj, f"$.{k}", "variant"), "$", REQUIRED, PROPERTIES)
    items = F.try_variant_get(obj, "$.line_items", "array<variant>")

    def item_error(x: Column, i: Column) -> Column:
        path = F.format_string("$.line_items[%d]", i)
        not_object = _once(variant_kind(x), lambda kind: F.when(kind != "dict", F.concat(path, F.lit(": expected object, got "), kind)))
        inner = _node_error(lambda k: F.try_variant_get(x, f"$.{k}", "variant"), path, ITEM_REQUIRED, ITEM_PROPERTIES)
        return F.coalesce(not_object, inner)

    item_errors = F.filter(F.transform(F.coalesce(items, F.array()), item_error), lambda e: e.isNotNull())
    not_object = _once(variant_kind(obj), lambda kind: F.when(kind != "dict", F.concat(F.lit("$: expected object, got "), kind)))

    def with_number_kind(error: Column) -> Column:
        number = F.call_function("get_json_object", json_text, F.regexp_extract(error, r"^([^:]*):", 1))
        return F.when(error.endswith(", got int") & number.rlike("[.eE]"), F.regexp_replace(error, "int$", "float")).otherwise(error)

    return _once(F.coalesce(not_object, top, F.try_element_at(item_errors, F.lit(1))), with_number_kind)


def record_from_variant(obj: Column) -> dict[str, Column]:
    items = F.try_variant_get(obj, "$.line_items", "array<variant>")
    return {
        "invoice_number": F.try_variant_get(obj, "$.invoice_number", "string"),
        "invoice_date": F.try_variant_get(obj, "$.invoice_date", "string"),
        "vendor": F.try_variant_get(obj, "$.vendor", "string"),
        "currency": F.try_variant_get(obj, "$.currency", "string"),
        "total": F.try_variant_get(obj, "$.total", "double"),
        "line_items": F.transform(items, lambda x: F.struct(
            F.try_variant_get(x, "$.description", "string").alias("description"),
            F.try_variant_get(x, "$.quantity", "double").alias("quantity"),
            F.try_variant_get(x, "$.unit_price", "double").alias("unit_price"),
        )).cast(ITEM_TYPE),
    }


def salvage_json(replies: DataFrame) -> DataFrame:
    """Add ``json_text``, the parsed ``json_obj`` variant and the salvage ``error``."""
    resp = F.col("response")
    span = F.when(resp.rlike(r"(?s)\{.*\}"), F.regexp_extract(resp, r"(?s)\{.*\}", 0))
    staged = replies.withColumn("json_text", span)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("json_text"), F.lit("]")))
    staged = staged.withColumn("_wrapped", wrapped)
    one = F.size(F.try_variant_get(F.col("_wrapped"), "$", "array<variant>")) == 1
    obj = F.when(one, F.try_variant_get(F.col("_wrapped"), "$[0]", "variant"))
    staged = staged.withColumn("json_obj", obj)
    error = (
        F.when(resp.isNull(), F.coalesce(F.col("error"), F.lit("model call failed")))
        .when(F.col("json_text").isNull(), F.lit("model response contained no JSON object"))
        .when(F.col("json_obj").isNull() | (variant_kind(F.col("json_obj")) != "dict"), F.lit("malformed JSON"))
    )
    return staged.withColumn("salvage_error", error).drop("_wrapped")


# ---------------------------------------------------------------- scoring

def line_items_sum(items: Column) -> Column:
    total = F.aggregate(items, F.lit(0.0), lambda acc, x: acc + x["quantity"] * x["unit_price"])
    return F.when(F.size(items) > 0, total)


def reconcile(total: Column, line_sum: Column) -> Column:
    t, s = total, line_sum
    return (
        F.when(t.isNull() | s.isNull(), F.lit(None).cast("boolean"))
        .when(t <= 0, F.lit(False))
        .when((s - t) > F.lit(TOTAL_TOLERANCE) * F.greatest(s, F.lit(1.0)), F.lit(False))
        .otherwise((t - s) <= F.lit(TOTAL_TOLERANCE) * F.greatest(s, t))
    )


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def field_scores(df: DataFrame) -> DataFrame:
    """Add ``line_sum``, ``reconciled`` and the ``field_confidence`` struct."""
    staged = df.withColumn("_ls_raw", line_items_sum(F.col("line_items")))
    staged = staged.withColumn("line_sum", round_money(F.col("_ls_raw"))).drop("_ls_raw")
    staged = staged.withColumn("reconciled", reconcile(F.col("total"), F.col("line_sum")))
    items = F.coalesce(F.col("line_items"), F.array())
    complete = F.forall(items, lambda x: F.coalesce(
        (x["description"] != "") & x["quantity"].isNotNull() & x["unit_price"].isNotNull(), F.lit(False)))
    scores = F.struct(
        F.when(_missing(F.col("invoice_number")), 0.0)
        .when(F.col("invoice_number").rlike(_INVOICE_SHAPE), 1.0).otherwise(0.6).alias("invoice_number"),
        F.when(_missing(F.col("invoice_date")), 0.0)
        .when(F.col("invoice_date").rlike(_ISO_DATE), 1.0).otherwise(0.4).alias("invoice_date"),
        F.when(_missing(F.col("vendor")), 0.0)
        .when(F.length(strip_ws(F.col("vendor"))) >= 3, 0.95).otherwise(0.6).alias("vendor"),
        F.when(_missing(F.col("currency")), 0.0)
        .when(F.col("currency").rlike(_ISO_CURRENCY), 1.0).otherwise(0.5).alias("currency"),
        F.when(F.col("total").isNull(), 0.0).when(F.col("reconciled"), 1.0)
        .when(~F.col("reconciled"), 0.3).otherwise(0.7).alias("total"),
        F.when(F.size(items) == 0, 0.3).when(complete, 1.0).otherwise(0.6).alias("line_items"),
    )
    return staged.withColumn("field_confidence", scores)


def confidence_of(scores: Column, weights=FIELD_WEIGHTS) -> Column:
    num = F.lit(0.0)
    for name, w in weights:
        num = num + scores[name] * F.lit(float(w))
    den = float(sum(w for _, w in weights))
    return num / F.lit(den)


def score_records(df: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Attach confidence, field scores, review reasons and the review flag."""
    staged = field_scores(df)
    staged = staged.withColumn("_conf_raw", confidence_of(F.col("field_confidence")))
    staged = staged.withColumn("confidence", round_half_even_exact(F.col("_conf_raw"), 3)).drop("_conf_raw")
    fc = F.col("field_confidence")
    weak = F.array_join(F.filter(F.array(*[
        F.when(fc[n] < 0.5, F.lit(n)) for n in sorted(n for n, _ in FIELD_WEIGHTS)
    ]), lambda x: x.isNotNull()), ", ")
    date, cur = F.col("invoice_date"), F.col("currency")
    reasons = F.array(
        F.when(weak != "", F.concat(F.lit("low-confidence field(s): "), weak)),
        F.when(~_missing(date) & ~date.rlike(_ISO_DATE),
               F.concat(F.lit("date not normalized to ISO 8601: '"), date, F.lit("'"))),
        F.when(~_missing(cur) & ~cur.rlike(_ISO_CURRENCY),
               F.concat(F.lit("currency not a valid ISO 4217 code: '"), cur, F.lit("'"))),
        F.when(F.col("reconciled") == F.lit(False),
               F.concat(F.lit("total "), py_float_repr(F.col("total")),
                        F.lit(" does not reconcile with line-item sum "), py_float_repr(F.col("line_sum")))),
        F.when(F.size(F.coalesce(F.col("line_items"), F.array())) == 0, F.lit("no line items extracted")),
        F.when(F.col("confidence") < F.lit(threshold),
               F.concat(F.lit("overall confidence "), py_float_repr(F.col("confidence")),
                        F.lit(" below review threshold "), py_float_repr(F.lit(float(threshold))))),
    )
    staged = staged.withColumn("review_reasons", F.array_distinct(F.array_compact(reasons)))
    return staged.withColumn("needs_review", F.size("review_reasons") > 0)


def triage_summary(outcomes: DataFrame, threshold: float) -> DataFrame:
    """One row of counts over scored documents, of which those with an ``error`` failed."""
    passed, review = F.col("error").isNull(), F.col("needs_review")
    return outcomes.agg(
        F.count_if(passed).alias("extracted"),
        F.count_if(passed & review).alias("needs_review"),
        F.count_if(passed & ~review).alias("auto_approved"),
        F.count_if(~passed).alias("failed"),
    ).withColumn("review_threshold", F.lit(float(threshold)))


RECORD_COLUMNS = ["invoice_number", "invoice_date", "vendor", "currency", "total", "line_items"]
SCORE_COLUMNS = ["confidence", "field_confidence", "needs_review", "review_reasons"]
