"""Mix sources to target weights with a token budget.

Weights sit in a tree of three levels, domain, language and source. The budget flows from the
root to the leaves in proportion to the weights. A leaf can give at most ``max_epochs``
times its tokens; what it can't give is shared among its siblings first, and only what all of
them together can't give moves up to the siblings of their parent. Each leaf then gives a
prefix of its documents in an order drawn anew for each epoch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerloom.session import checkpoint_root

LEVELS = ("domain", "language", "source")
#: Documents that one task puts in order at a time, roughly.
SLICE = 10_000


def count_words(text: str) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def _pour(budget: float, children: list[tuple[float, float]]) -> list[float]:
    """Share a budget among (weight, capacity) siblings; what one can't take goes to the others by weight."""
    given = [0.0] * len(children)
    open_to = [i for i, (weight, room) in enumerate(children) if weight > 0 and room > 0]
    while open_to and budget > 1e-9:
        total = sum(children[i][0] for i in open_to)
        full = [i for i in open_to if children[i][1] <= budget * children[i][0] / total]
        for i in full or open_to:
            given[i] = children[i][1] if full else budget * children[i][0] / total
        budget -= sum(given[i] for i in full) if full else budget
        open_to = [i for i in open_to if i not in full]
    return given


def leaf_budgets(leaves: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float, max_epochs: int) -> dict[tuple, float]:
    """Token budget of every leaf.

    ``leaves`` maps (domain, language, source) to available tokens. ``weights`` maps nodes, given
    by their path from the root, to weights among their siblings; nodes without an entry weigh 1.
    """
    room: dict[tuple, float] = {}
    for leaf, tokens in leaves.items():
        for depth in range(len(leaf) + 1):
            room[leaf[:depth]] = room.get(leaf[:depth], 0) + tokens * max_epochs
    below: dict[tuple, list[tuple]] = {}
    for node in sorted((n for n in room if n), key=str):
        below.setdefault(node[:-1], []).append(node)
    given, todo = {}, [((), min(budget, room.get((), 0)))]
    while todo:
        node, amount = todo.pop()
        if node not in below:
            given[node] = amount
            continue
        shares = _pour(amount, [(weights.get(n, 1.0), room[n]) for n in below[node]])
        todo += zip(below[node], shares, strict=True)
    given.pop((), None)
    return given


def mix_sources(documents: DataFrame, weights: Mapping[tuple, float], budget_share: float = 0.5, max_epochs: int = 2,
                seed: int = 0, domain: Column | None = None, language: str = "lang", source: str = "source",
                text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Choose documents so that domains, languages and sources get their target shares.

    The budget is ``budget_share`` of all words. A leaf's last document may cross its budget, so a
    leaf gives less than one document too much. Returns id, ``epoch`` (from 0), the leaf's three
    names and ``n_words`` per chosen document and epoch. Null names form leaves of their own.
    Texts without words cost nothing and come with the documents around them; equal ids share a
    place in the order. The number of leaves must fit the driver; documents never reach it.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(
        F.col(id_column).alias("doc"), (domain if domain is not None else F.lit("all")).cast("string").alias("domain"),
        F.col(language).cast("string").alias("language"), F.col(source).cast("string").alias("source"),
        count_words(text_column).alias("n_words")).checkpoint()
    sizes = rows.groupBy(*LEVELS).agg(F.sum("n_words").alias("tokens"), F.count("*").alias("documents")).collect()
    leaves = {tuple(r[c] for c in LEVELS): r.tokens for r in sizes}
    budgets = leaf_budgets(leaves, weights, budget_share * sum(leaves.values()), max_epochs)
    plan = [(*leaf, epoch, float(budgets.get(leaf, 0)) - epoch * leaves[leaf], max(1, r.documents // SLICE))
            for r in sizes for leaf in [tuple(r[c] for c in LEVELS)] for epoch in range(max_epochs)
            if budgets.get(leaf, 0) > epoch * leaves[leaf]]
    spark = documents.sparkSession
    schema = "l_domain string, l_language string, l_source string, epoch int, tokens double, slices long"
    plan = spark.createDataFrame(plan, schema)
    same = [F.col("l_" + c).eqNullSafe(F.col(c)) for c in LEVELS]
    # The seeded order is that of a hash, so its slices are equally large and need no common sort.
    place = F.pmod(F.xxhash64("doc", "epoch", F.lit(seed)), F.lit(1 << 40))
    ordered = (rows.join(F.broadcast(plan), same).withColumn("place", place)
               .withColumn("slice", F.floor(F.col("place") / F.lit(1 << 40) * F.col("slices"))))
    leaf = [*LEVELS, "epoch"]
    before = W.partitionBy(*leaf).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    starts = (ordered.groupBy(*leaf, "slice").agg(F.sum("n_words").alias("sum"))
              .withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
              .select(*[F.col(c).alias("s_" + c) for c in leaf], F.col("slice").alias("s_slice"), "before"))
    ordered = ordered.join(starts, [F.col("s_" + c).eqNullSafe(F.col(c)) for c in leaf] + [F.col("s_slice") == F.col("slice")])
    within = W.partitionBy(*leaf, "slice").orderBy("place", "doc", "n_words").rowsBetween(W.unboundedPreceding, -1)
    return (ordered.withColumn("used", F.col("before") + F.coalesce(F.sum("n_words").over(within), F.lit(0)))
            .where("used < tokens").select(F.col("doc").alias(id_column), "epoch", *LEVELS, "n_words"))
