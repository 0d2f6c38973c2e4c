"""Catalogue pages: robots rules, product element extraction and typing.

* URL classification is a JVM-side regex projection.
* Robots rules are parsed once per origin (a small table) by a Python helper
  into an ordered rule array for our agent; each queued URL then joins its
  origin and takes the first rule whose path prefixes its own, natively.
* Product elements are found by a selector in one pass over each allowed page
  (``html_records``); links are resolved there too, against the page URL.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerloom.functions.numbers import parse_listing_number, round_money
from ledgerloom.functions.text import strip_ws
from ledgerloom.operators.html_records import Selector, extract_elements

AGENT = "listingbot"
STOCK_WORDS = ["1", "true", "yes", "in stock"]
PRODUCT_ATTRS = ["name", "price", "currency", "stock", "rating", "url"]

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def classify_url(url: Column) -> dict[str, Column]:
    """``is_local``, ``origin`` and ``robots_url`` of a URL column."""
    scheme = F.lower(F.when(url.rlike(_SCHEME), F.regexp_extract(url, _SCHEME, 1)))
    is_local = scheme.isNull() | (scheme == "file") | (F.length(scheme) == 1)
    authority = F.when(url.rlike(_AUTHORITY), F.regexp_extract(url, _AUTHORITY, 1)).otherwise(F.lit(""))
    origin = F.when(~is_local, F.concat(scheme, F.lit("://"), F.lower(authority)))
    return {"is_local": is_local, "origin": origin,
            "robots_url": F.when(~is_local, F.concat(origin, F.lit("/robots.txt")))}


# ---------------------------------------------------------------- robots

def _same_form(path: str) -> str:
    """Percent-decode and encode again, so that spellings of one path compare equal."""
    return quote(unquote(path))


def _fields(body: str) -> Iterator[tuple[str, str, str]]:
    """Key, value and text of every ``key: value`` line, without comments."""
    for raw in body.splitlines():
        line = raw.partition("#")[0].strip()
        key, colon, value = line.partition(":")
        if colon:
            yield key.strip().lower(), value.strip(), line


def applicable_rules(body: str | None, agent: str) -> list[dict]:
    """Ordered rules for ``agent``: of the first group that names it, else of the first for ``*``, else none."""
    groups: list[dict] = []
    for key, value, line in _fields(body or ""):
        if key == "user-agent":
            if not groups or groups[-1]["rules"]:
                groups.append({"agents": set(), "rules": []})
            groups[-1]["agents"].add(unquote(value).lower())
        elif key in ("allow", "disallow") and groups:
            groups[-1]["rules"].append({"allow": key == "allow" or not value, "path": _same_form(value), "line": line})
    named = [g["rules"] for g in groups if any(a != "*" and a in agent.lower() for a in g["agents"])]
    general = [g["rules"] for g in groups if "*" in g["agents"]]
    return next(iter(named + general), [])


def robots_rules(robots: DataFrame, agent: str = AGENT) -> DataFrame:
    """``origin, http_status, rules`` with the rule array that applies to ``agent``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = b[["origin", "http_status"]].copy()
            out["rules"] = [applicable_rules(body, agent) if status == 200 else []
                            for body, status in zip(b["body"], b["http_status"])]
            yield out

    return robots.select("origin", "http_status", "body").mapInPandas(
        parse, "origin string, http_status int, rules array<struct<allow:boolean,path:string,line:string>>")


def _robots_path(url: str | None) -> str | None:
    """What rules are compared with: path and query, ``/`` if empty. Of a malformed URL, ``/``."""
    if url is None:
        return None
    try:
        parts = urlsplit(url)
    except ValueError:
        return "/"
    return _same_form(parts.path + ("?" + parts.query if parts.query else "")) or "/"


@pandas_udf(StringType())
def robots_path_udf(urls: pd.Series) -> pd.Series:
    return urls.map(_robots_path)


def robots_decisions(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``allowed`` and ``reason`` to a frame of URLs given parsed robots rules."""
    c = classify_url(F.col(url))
    staged = urls.withColumns({"_is_local": c["is_local"], "_origin": c["origin"]})
    staged = staged.withColumn("_rpath", F.when(~F.col("_is_local"), robots_path_udf(F.col(url))))
    r = rules.select(F.col("origin").alias("_r_origin"), F.col("http_status").alias("_r_status"),
                                       F.col("rules").alias("_r_rules"))
    j = staged.join(r, F.col("_origin") == F.col("_r_origin"), "left")
    first = F.try_element_at(F.filter("_r_rules", lambda x: F.col("_rpath").startswith(x["path"])), F.lit(1))
    status = F.col("_r_status")
    allowed = (
        F.when(F.col("_is_local"), F.lit(True))
        .when(F.col("_r_origin").isNull(), F.lit(False))
        .when(status.isin(401, 403) | ((status >= 500) & (status <= 599)), F.lit(False))
        .when((status >= 400) & (status <= 499), F.lit(True))
        .when(status != 200, F.lit(False))
        .when(first.isNotNull(), first["allow"])
        .otherwise(F.lit(True))
    )
    reason = (
        F.when(F.col("_is_local"), F.lit("local"))
        .when(F.col("_r_origin").isNull(), F.lit("no rules"))
        .when(status != 200, F.concat(F.lit("status "), status.cast("string")))
        .when(first.isNotNull(), F.concat(F.lit("rule "), first["line"]))
        .otherwise(F.lit("no match"))
    )
    return j.withColumn("allowed", allowed).withColumn("reason", reason).drop(
        "_is_local", "_origin", "_rpath", "_r_origin", "_r_status", "_r_rules")


# ---------------------------------------------------------------- pages

PRODUCT = Selector("div", "product")


def extract_product_elements(pages: DataFrame, selector: Selector = PRODUCT) -> DataFrame:
    """One row per product element of each page: ``html`` and ``url`` in, the page's other columns kept."""
    names = [f"data-{n}" for n in PRODUCT_ATTRS]
    found = extract_elements(pages.withColumnRenamed("url", "page_url"), selector, names, link="data-url")
    return found.select(*[c for c in pages.columns if c not in ("html", "url")], "page_url", "pos",
                        *[F.col("values")[i].alias(f"raw_{n}") for i, n in enumerate(PRODUCT_ATTRS)], "url")


def normalize_products(elements: DataFrame, page: str = "page_id") -> DataFrame:
    """Typed product fields from raw element attributes; ``page`` is the column that names a page."""
    staged = elements.withColumns({
        "_price": parse_listing_number(F.col("raw_price")),
        "_rating": parse_listing_number(F.col("raw_rating")),
    })
    return staged.select(
        page, "pos",
        strip_ws(F.col("raw_name")).alias("name"),
        round_money(F.col("_price")).alias("price"),
        F.upper(strip_ws(F.col("raw_currency"))).alias("currency"),
        F.lower(strip_ws(F.col("raw_stock"))).isin(*STOCK_WORDS).alias("in_stock"),
        round_money(F.col("_rating")).alias("rating"),
        "url",
        "page_url",
    )
