"""Prices of one product compared: exact medians, outliers, and our prices beside those of other shops.

Medians are exact at any size. Rows are first counted per product and price, so a product with a
large share of all rows shrinks to its distinct prices before anything is sorted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.sales import LARGEST_EXACT

#: A price is far from the usual one beyond this many times it, or below that fraction of it.
FAR = 5


def _decimal(x: Column) -> Column:
    """The amount as an exact decimal, null where doubles hold no cents any more."""
    return F.when(F.abs(x) < LARGEST_EXACT, x.cast("decimal(28,3)"))


def less(a: Column, b: Column, times: int = 1) -> Column:
    """Is ``times`` a below b? Compared as exact decimals where both have them."""
    return F.coalesce(_decimal(a) * F.lit(times) < _decimal(b), a * F.lit(float(times)) < b)


def exact_medians(rows: DataFrame, key: str, value: str, median: str = "median", count: str = "count") -> DataFrame:
    """``key``, the number of its rows and the exact median of their amounts; of an even number, the mean of the middle two.

    Null amounts take no part.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n"))
    totals = counts.groupBy(key).agg(F.sum("_n").alias(count))
    upto = F.sum("_n").over(Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.withColumn("_upto", upto).join(totals, key)
    low = F.min(F.when(F.col("_upto") * 2 >= F.col(count), F.col(value)))
    high = F.min(F.when(F.col("_upto") * 2 > F.col(count), F.col(value)))
    middle = placed.groupBy(key, count).agg(low.alias("_low"), high.alias("_high"))
    half = F.lit(Decimal("0.5"))
    mean = ((_decimal(F.col("_low")) + _decimal(F.col("_high"))) * half).cast("double")
    return middle.select(key, count, F.coalesce(mean, F.col("_low") / 2 + F.col("_high") / 2).alias(median))


def price_outliers(orders: DataFrame, far: int = FAR) -> DataFrame:
    """Orders whose ``unit_price_usd`` is far from the median of their ``product_key``, with that median as ``usual_usd``."""
    usual = exact_medians(orders, "product_key", "unit_price_usd", "usual_usd").drop("count")
    price, middle = F.col("unit_price_usd"), F.col("usual_usd")
    return orders.join(usual, "product_key").where(less(middle, price, far) | less(price, middle, far))


def _longest_known_start(names: DataFrame, known: DataFrame) -> DataFrame:
    """``name, product_key``: the longest known key that equals the name or begins it up to a space."""
    words = F.split("name", " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    begun = names.select("name", F.explode(starts).alias("product_key"))
    return begun.join(known, "product_key").groupBy("name").agg(F.max_by("product_key", F.length("product_key")).alias("product_key"))


def market_position(orders: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per sold product: its median price beside the offers of other shops.

    ``orders`` holds ``product_key, unit_price_usd`` and ``offers`` ``product_key, price_usd``. Shops append
    words to a name, so an offer belongs to the sold product with the longest key that begins its own.
    """
    sold = exact_medians(orders, "product_key", "unit_price_usd", "sold_usd", "orders")
    names = offers.select(F.col("product_key").alias("name")).distinct()
    known = _longest_known_start(names, sold.select("product_key"))
    ours = offers.select(F.col("product_key").alias("name"), "price_usd").join(known, "name")
    market = exact_medians(ours, "product_key", "price_usd", "market_usd", "offers")
    compared = ours.join(sold.select("product_key", "sold_usd"), "product_key").groupBy("product_key").agg(
        F.min("price_usd").alias("lowest_usd"), F.count_if(less(F.col("price_usd"), F.col("sold_usd"))).alias("cheaper"))
    rows = sold.join(market, "product_key", "left").join(compared, "product_key", "left")
    none = F.lit(0).cast("long")
    return rows.select("product_key", "orders", "sold_usd", F.coalesce("offers", none).alias("offers"), "lowest_usd", "market_usd",
                       F.coalesce("cheaper", none).alias("cheaper"))
