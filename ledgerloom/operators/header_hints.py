"""Suggest canonical columns for unknown export headers from how their values look."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_text
from ledgerloom.operators.sales import CANONICAL, SalesRun


def shape_of(text: Column) -> Column:
    """The text with every letter as ``a`` and every decimal digit as ``9``."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}", "a"), r"\p{Nd}", "9")


def value_shapes(run: SalesRun) -> DataFrame:
    """``known, name, shape, n``: how often the values of a canonical column, or of an unknown header, have a shape.

    One pass over the records, counted before anything but the unknown headers' positions is shuffled.
    """
    unknown = run.header_keys.where("column_name is null and key != ''").groupBy("export_id").agg(
        F.collect_list(F.struct(F.lit(False).alias("known"), F.col("key").alias("name"), "pos")).alias("_unknown"))
    columns = F.array(*[F.struct(F.lit(True).alias("known"), F.lit(c).alias("name"), F.col(f"pos_{c}").alias("pos")) for c in CANONICAL])
    cells = F.concat(columns, F.coalesce("_unknown", F.expr("cast(array() as array<struct<known:boolean,name:string,pos:int>>)")))
    named = run.records.join(unknown, "export_id", "left").select("fields", F.explode(cells).alias("cell"))
    value = clean_text(F.get("fields", F.col("cell.pos")))
    return named.select("cell.known", "cell.name", value.alias("value")).where("value != ''").groupBy(
        "known", "name", shape_of(F.col("value")).alias("shape")).agg(F.count("*").alias("n"))


def suggest_columns(run: SalesRun) -> DataFrame:
    """Unknown headers with the canonical columns whose values look alike.

    ``similarity`` is the overlap of both distributions of value shapes: 1 if they are the same, and pairs without
    any overlap are left out. ``exports`` counts the files with the header, ``filled`` its values.
    """
    shapes = value_shapes(run).checkpoint()
    totals = shapes.groupBy("known", "name").agg(F.sum("n").alias("filled"))
    shares = shapes.join(totals, ["known", "name"]).withColumn("share", F.col("n") / F.col("filled"))
    headers = shares.where(~F.col("known")).select("shape", F.col("name").alias("header_key"), "share", "filled")
    columns = shares.where("known").select("shape", F.col("name").alias("column_name"), F.col("share").alias("_share"))
    alike = headers.join(columns, "shape").groupBy("header_key", "column_name").agg(
        F.least(F.sum(F.least("share", "_share")), F.lit(1.0)).alias("similarity"), F.first("filled").alias("filled"))
    exports = run.header_keys.where("column_name is null").groupBy(F.col("key").alias("header_key")).agg(F.count_distinct("export_id").alias("exports"))
    return alike.join(exports, "header_key").select("header_key", "column_name", "similarity", "exports", "filled")
