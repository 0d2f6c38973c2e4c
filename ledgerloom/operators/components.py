"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes: every node links its larger neighbours to
its smallest one ("large star"), then its smaller neighbours and itself to the smallest
("small star"). Chains shrink by about half each time, so the number of rounds grows
with the logarithm of the longest path. Each round is written to the shared checkpoint
folder, so a lost executor costs no more than the round in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step on edges (a, b) with a > b."""
    if larger:
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = around.join(least, "a")
    if larger:
        out = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b"))
        )
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edge table (columns ``a``, ``b``) to the smallest node it can reach.

    Returns ``node`` and ``component``. Loops and repeated edges are allowed; edges with
    a null end are left out. Nodes without an edge to another node don't appear.
    """
    checkpoint_root(edges.sparkSession)
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a") > F.col("b")
    )
    current = ordered.distinct().checkpoint()
    seen = None
    while True:
        current = _star(_star(current, larger=True), larger=False).checkpoint()
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
