"""Reference tables of spellings, keyed for joins.

The joins carry no size hints: Spark sends a table to all executors when its measured size in
bytes allows it, and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_table(aliases: DataFrame, value_col: list[str]) -> DataFrame:
    """One row per alias match key; when aliases share a key, the alias last in
    ascending alias order wins."""
    from ledgerloom.functions.text import with_match_key

    keyed = with_match_key(aliases, "alias", "_alias_key")
    return keyed.groupBy("_alias_key").agg(
        *[F.max_by(F.col(c), F.col("alias")).alias(c) for c in value_col]
    ).withColumnRenamed("_alias_key", "key")
