"""Listing queries over ``listing_pages``, ``crawl_targets`` and ``robots_files``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import round_money
from ledgerloom.functions.text import with_match_key
from ledgerloom.operators import listings as L
from ledgerloom.operators.links import unqueued_links
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import Tables

PRODUCT_COLUMNS = ["page_id", "pos", "name", "price", "currency", "in_stock", "rating", "url"]


def _ok_pages(spark, root) -> DataFrame:
    p = Tables(spark, root).listing_pages
    return p.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def _rules(spark, root) -> DataFrame:
    return L.robots_rules(Tables(spark, root).robots_files)


def classify_urls(spark, root):
    t = Tables(spark, root).crawl_targets
    c = L.classify_url(F.col("url"))
    return t.select("target_id", c["is_local"].alias("is_local"), c["origin"].alias("origin"),
                    c["robots_url"].alias("robots_url"))


def robots_filter(spark, root):
    t = Tables(spark, root).crawl_targets.select("target_id", "url")
    return L.robots_decisions(t, _rules(spark, root)).select("target_id", "allowed", "reason")


def robots_denials_by_origin(spark, root):
    t = Tables(spark, root).crawl_targets.select("target_id", "url")
    d = L.robots_decisions(t, _rules(spark, root))
    origin = F.coalesce(L.classify_url(F.col("url"))["origin"], F.lit("(local)"))
    return d.groupBy(origin.alias("origin")).agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("allowed")).alias("allowed"),
        F.count_if(~F.col("allowed")).alias("denied"),
        F.count_distinct("url").alias("distinct_urls"),
    )


def _elements(spark, root) -> DataFrame:
    return L.extract_product_elements(_ok_pages(spark, root).select("page_id", "url", "html"))


def extract_html_records(spark, root):
    cols = ["page_id", "pos", "raw_name", "raw_price", "raw_currency", "raw_stock", "raw_rating", "raw_url"]
    return _elements(spark, root).select(*cols)


def parse_numbers(spark, root):
    return L.normalize_products(_elements(spark, root)).select("page_id", "pos", "price", "rating")


def parse_flags(spark, root):
    return L.normalize_products(_elements(spark, root)).select("page_id", "pos", "in_stock")


def resolve_urls(spark, root):
    return _elements(spark, root).select("page_id", "pos", "url")


def normalize_products(spark, root):
    return L.normalize_products(_elements(spark, root)).select(*PRODUCT_COLUMNS)


def page_decisions(spark, root) -> DataFrame:
    """Robots decision for every stored page fetch (checked before any page is parsed)."""
    pages = Tables(spark, root).listing_pages.select("page_id", "url", "fetched_at", "http_status")
    return L.robots_decisions(pages, _rules(spark, root))


def denied_pages(spark, root):
    """Page fetches whose URL robots rules deny, with the reason."""
    return page_decisions(spark, root).where(~F.col("allowed")).select("page_id", "url", "reason")


def _allowed_products(spark, root) -> DataFrame:
    """Products of the pages that robots rules allow.

    Each page row meets the rules of its origin directly, so Spark broadcasts the small rule table
    and the HTML stays where it was read. Denied pages are dropped before their HTML is parsed.
    """
    pages = _ok_pages(spark, root).select("page_id", "url", "html")
    allowed = L.robots_decisions(pages, _rules(spark, root)).where("allowed")
    return L.normalize_products(L.extract_product_elements(allowed.select("page_id", "url", "html")))


def scrape_listings(spark, root):
    """Products of every page fetch that robots rules allow."""
    return _allowed_products(spark, root).select(*PRODUCT_COLUMNS)


def latest_listing_snapshot(spark, root):
    """Products of each URL's newest allowed fetch."""
    pages = _ok_pages(spark, root).select("page_id", "url", "fetched_at")
    allowed = L.robots_decisions(pages, _rules(spark, root)).where("allowed")
    newest = allowed.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    pages = _ok_pages(spark, root).select("page_id", "url", "html").join(newest.select("page_id"), "page_id", "left_semi")
    return L.normalize_products(L.extract_product_elements(pages)).select("page_url", *PRODUCT_COLUMNS)


def host_of(url: Column) -> Column:
    """The host of a page, ``(local)`` for local ones."""
    authority = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))
    return F.when(L.classify_url(url)["is_local"], F.lit("(local)")).otherwise(authority)


def priced_offers(spark, root):
    """Current in-stock offers with their price in dollars and ``product_key``, the same for spellings of one product."""
    offers = latest_listing_snapshot(spark, root).where("in_stock and price is not null")
    rates = Tables(spark, root).fx_rates.where("usd_per_unit is not null").select("currency", "usd_per_unit")
    priced = offers.join(rates, "currency").withColumn("price_usd", round_money(F.col("price") * F.col("usd_per_unit")))
    return with_match_key(priced.withColumn("host", host_of(F.col("page_url"))), "name", "product_key").where("product_key != ''")


def cheapest_offers(spark, root):
    """The cheapest current in-stock offer of every product, compared in dollars across shops.

    Names that differ only in case, accents or punctuation are one product.
    """
    best = F.min(F.struct("price_usd", "page_id", "pos", "url"))
    return priced_offers(spark, root).groupBy("product_key").agg(F.count("*").alias("offers"), F.count_distinct("host").alias("hosts"), best.alias("best")).select(
        "product_key", "offers", "hosts", F.col("best.price_usd").alias("best_price_usd"), "best.page_id", "best.pos", "best.url")


def stock_share_by_host(spark, root):
    s = latest_listing_snapshot(spark, root)
    g = s.groupBy(host_of(F.col("page_url")).alias("host")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("in_stock")).alias("in_stock"),
        F.avg("price").alias("mean_price"),
    )
    return g.select("host", "products", "in_stock", (F.col("in_stock") / F.col("products")).alias("in_stock_share"),
                    "mean_price")


def listing_price_history(spark, root):
    prods = _allowed_products(spark, root).select("page_id", "pos", "url", "price")
    fetched = Tables(spark, root).listing_pages.select("page_id", "fetched_at")
    first = prods.groupBy("page_id", "url").agg(F.min_by("price", "pos").alias("price"))
    obs = first.where(F.col("price").isNotNull()).join(fetched, "page_id")
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    obs = obs.withColumn("old_price", F.lag("price").over(w))
    return obs.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price"))).select(
        "url", "page_id", "fetched_at", "old_price", F.col("price").alias("new_price"))


def grow_crawl_queue(spark, root):
    """Web pages to crawl next: allowed pages link to them, robots rules allow them, and nobody queued or fetched them."""
    t, rules = Tables(spark, root), _rules(spark, root)
    pages = L.robots_decisions(_ok_pages(spark, root).select("page_id", "url", "html"), rules).where("allowed")
    return unqueued_links(pages, t.crawl_targets.select("url").unionAll(t.listing_pages.select("url")), rules)


def crawl(targets: DataFrame, robots: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Fetch a queue's web pages once each; return their products, and the pages that gave none with the reason.

    Equal URLs are one page, under the smallest ``target_id``. ``fetch`` gets the allowed ones as ``target_id, url``
    and returns page rows as ``fetch_pages`` does; it is called before any row is used twice.
    """
    checkpoint_root(targets.sparkSession)
    queue = targets.groupBy("url").agg(F.min("target_id").alias("target_id"))
    decided = L.robots_decisions(queue.where(~L.classify_url(F.col("url"))["is_local"]), L.robots_rules(robots)).checkpoint()
    pages = fetch(decided.where("allowed").select("target_id", "url")).checkpoint()
    products = L.normalize_products(L.extract_product_elements(pages.where("html is not null").select("target_id", "url", "html")), "target_id")
    missed = decided.where(~F.col("allowed")).select("target_id", "url", F.lit("denied").alias("status"), "reason").unionByName(
        pages.where("html is null").select("target_id", "url", F.lit("failed").alias("status"), F.col("error").alias("reason")))
    return products.drop("page_url"), missed
