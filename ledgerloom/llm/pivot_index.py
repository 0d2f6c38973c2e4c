"""Exact top-k inner-product search with a pivot-distance index.

One more component makes all vectors equally long, so that the highest inner product is the
shortest distance. Vectors are keyed by their nearest pivot and their distance from it, in
annuli. By the triangle inequality a query's distance from a pivot bounds its distance from
everything in an annulus, so a query only visits annuli that can still beat its k-th best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

PIVOTS, ANNULI = 24, 24
#: Vectors drawn by hash to choose pivots from and to give every query a first k-th best.
SAMPLE = 2000
#: Vectors of an annulus, and queries, that one task compares at a time.
BLOCK, QUERIES = 20_000, 20_000


def _matrix(column, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    for i, x in enumerate(column):
        out[i, : len(x)] = x
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; doubles are exact while no partial sum can pass 2**53."""
    reach = np.sqrt((a.astype(float) ** 2).sum(1).max(initial=0) * (b.astype(float) ** 2).sum(1).max(initial=0))
    if reach < 2**52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own row.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers; null or shorter vectors are
    allowed: null ones take no part, and missing components count as zero. Ties go to the smaller
    id. Inner products must fit 64 bits. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors, queries = (t.where("v is not null and vec_id is not null").select("vec_id", "v") for t in (vectors, queries))
    width, longest, n_queries = (vectors.agg(F.max(F.size("v")), F.max(F.expr("aggregate(v, 0D, (s, x) -> s + double(x) * x)"))).first()
                                 + (queries.count(),))
    width, longest = max(width or 0, 1), longest or 0.0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    ids, known = sample["vec_id"].to_numpy(np.int64), _matrix(sample["v"], width)
    squares = (known.astype(float) ** 2).sum(1)
    pivots = np.column_stack((known, np.sqrt(np.maximum(longest - squares, 0))))[:PIVOTS]
    if not len(pivots):
        pivots = np.zeros((1, width + 1))
    step = 2 * np.sqrt(longest) / ANNULI or 1.0

    def distances(v: np.ndarray, lift: np.ndarray) -> np.ndarray:
        full = np.column_stack((v, lift)).astype(float)
        squared = (full**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * full @ pivots.T
        return np.sqrt(np.maximum(squared, 0))

    def place(frames):
        for f in frames:
            v = _matrix(f["v"], width)
            d = distances(v, np.sqrt(np.maximum(longest - (v.astype(float) ** 2).sum(1), 0)))
            f["pivot"] = d.argmin(1)
            f["distance"] = d.min(1)
            f["annulus"] = (f["distance"] // step).astype(int)
            yield f

    keyed = vectors.mapInPandas(place, "vec_id long, v array<long>, pivot int, distance double, annulus int").checkpoint()
    # At most PIVOTS * (ANNULI + 1) rows.
    rings = keyed.groupBy("pivot", "annulus").agg(F.min("distance").alias("near"), F.max("distance").alias("far"),
                                                 F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).toPandas()

    def visit(frames):
        for f in frames:
            q = _matrix(f["v"], width)
            scores = _products(q, known).astype(float)
            scores[f["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            best = np.sort(scores, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(q), -np.inf)
            length = (q.astype(float) ** 2).sum(1)
            d = distances(q, np.zeros(len(q)))
            for ring in rings.itertuples():
                gap = np.maximum(0, np.maximum(ring.near - d[:, ring.pivot], d[:, ring.pivot] - ring.far))
                # The margin covers rounding in the distances; it only ever lets more annuli in.
                bound = (length + longest - gap**2) / 2 + 1e-9 * (length + longest) + 1
                hit = f[bound >= best]
                for block in range(ring.blocks):
                    yield hit.assign(pivot=ring.pivot, annulus=ring.annulus, block=block)

    visits = queries.mapInPandas(visit, "vec_id long, v array<long>, pivot int, annulus int, block int")
    parts = max(1, -(-n_queries // QUERIES))
    sizes = spark.createDataFrame(rings[["pivot", "annulus", "blocks"]], "pivot int, annulus int, blocks int") if len(rings) else None
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    key = ["pivot", "annulus", "block", "part"]
    stored = (keyed.join(F.broadcast(sizes), ["pivot", "annulus"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).drop("distance", "blocks"))
    asked = visits.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))

    def search(asks: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        found, out = block["vec_id"].to_numpy(np.int64), []
        v = _matrix(block["v"], width)
        for a in range(0, len(asks) if len(found) else 0, 512):
            own = asks["vec_id"].to_numpy(np.int64)[a : a + 512]
            scores = _products(_matrix(asks["v"].iloc[a : a + 512], width), v)
            for q, row in zip(own, scores, strict=True):
                at = np.flatnonzero(found != q)
                if len(at) > k:
                    least = np.partition(row[at], len(at) - k)[len(at) - k]
                    above = at[row[at] > least]
                    at = np.concatenate((above, at[row[at] == least][: k - len(above)]))
                out.append(pd.DataFrame({"query_id": q, "vec_id": found[at], "score": row[at]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    hits = asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
