"""Price reports over clean orders and the offers of scraped shops: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.text import with_match_key
from ledgerloom.operators.prices import FAR, market_position, price_outliers
from ledgerloom.plans.listings import priced_offers
from ledgerloom.plans.sales import clean_sales_exports


def orders_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders with ``product_key``, the same for spellings of one product; nameless products are left out."""
    return with_match_key(clean_sales_exports(spark, root), "product", "product_key").where("product_key != ''")


def sales_price_outliers(spark: SparkSession, root: str, far: int = FAR) -> DataFrame:
    """Orders priced far from the product's median, which betrays a misread currency or number notation."""
    return price_outliers(orders_by_product(spark, root), far).select(
        "export_id", "record_no", "product_key", "currency_original", "unit_price_original", "unit_price_usd", "usual_usd")


def market_price_position(spark: SparkSession, root: str) -> DataFrame:
    """What we charge for each product beside the current offers of scraped shops."""
    return market_position(orders_by_product(spark, root), priced_offers(spark, root))
