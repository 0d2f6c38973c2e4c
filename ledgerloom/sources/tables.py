"""Readers for the Parquet tables the jobs consume.

Every table is read with its stored schema; column pruning and filter
pushdown happen at the scan because callers only ever ``select``/``filter``
on the returned frame.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, root).orders`` reads ``orders.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def tables_version(spark: SparkSession, root: str, names: tuple[str, ...]) -> int | None:
    """A digest of the tables' file names, sizes and times. Only the listing is read, no contents."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


class SharedResults:
    """Results that several queries of one Spark application read, built anew when a source table changes."""

    def __init__(self, *names: str):
        self.names = names
        self._held: dict[tuple, tuple[int | None, Any]] = {}

    def get(self, spark: SparkSession, root: str, build: Callable[[], Any], *settings) -> Any:
        """The result for ``root`` and ``settings``; a replaced one is released with its ``unpersist``."""
        application = spark.sparkContext.applicationId
        self._held = {key: held for key, held in self._held.items() if key[0] == application}
        key, version = (application, root, *settings), tables_version(spark, root, self.names)
        held = self._held.get(key)
        if held is None or held[0] != version:
            if held is not None:
                held[1].unpersist()
            held = self._held[key] = (version, build())
        return held[1]
