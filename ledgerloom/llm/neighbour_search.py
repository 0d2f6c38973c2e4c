"""Approximate nearest neighbours by cosine in learned partitions.

A router (see ``partition_router``) files every distinct vector in one part and sends a query to
the parts that most probably hold its neighbours, where exact cosines rank them. Copies of a
vector share its place: since ties go to the smaller id, no query can need more than the
``k + 1`` smallest ids of a vector, so a vector with millions of copies costs as much as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import matrix
from ledgerloom.llm.partition_router import PartitionRouter
from ledgerloom.session import checkpoint_root

#: About so many distinct vectors, picked by hash, train the router.
SAMPLE = 8192
#: Vectors in a part, as long as the sample has enough for each part to learn from.
PART_SIZE, LEAST_SAMPLE = 2000, 128
#: Vectors of a part, and queries, that one task compares at a time.
BLOCK, QUERIES = 20_000, 5_000


def usable(column: str) -> Column:
    """Is a vector neither null nor zero, without null or non-finite entries, and of a length that a double can hold?"""
    squares = F.aggregate(column, F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double"))
    return F.col(column).isNotNull() & F.coalesce((squares > 1e-300) & (squares < 1e300), F.lit(False))


def learn_router(vectors: DataFrame, n: int, width: int, part_size: int = PART_SIZE) -> PartitionRouter:
    """Train a router for ``n`` distinct vectors (column ``v``) on about ``SAMPLE`` of them."""
    chosen = vectors.where(F.pmod(F.xxhash64("v"), F.lit(max(n, 1))) < SAMPLE).select("v").toArrow()
    sample = matrix(chosen.column("v").combine_chunks(), width) if len(chosen) else np.zeros((0, width))
    sample = sample[np.lexsort(sample.T)]  # the same model however the rows were partitioned
    sample = sample[np.random.default_rng(0).permutation(len(sample))]
    levels = int(np.log2(max(1, min(n // part_size, len(sample) // LEAST_SAMPLE))))
    return PartitionRouter(sample, levels)


def _best(width: int, k: int):
    """The ``k`` nearest vectors of a block for each query that was sent there."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], vectors.schema.field("ids").type)})
        q, v = (matrix(t.column("v").combine_chunks(), width) for t in (queries, vectors))
        q, v = q / np.linalg.norm(q, axis=1, keepdims=True), v / np.linalg.norm(v, axis=1, keepdims=True)
        rows, columns, scores = [], [], []
        for a in range(0, len(q), 256):
            s = q[a : a + 256] @ v.T
            # All vectors as near as the k-th one stay; equal scores are settled by id later.
            least = np.partition(s, -k, axis=1)[:, -k:][:, :1] if s.shape[1] > k else np.full((len(s), 1), -2.0)
            i, j = np.nonzero(s >= least)
            rows.append(i + a)
            columns.append(j)
            scores.append(s[i, j])
        rows, columns = np.concatenate(rows), np.concatenate(columns)
        return pa.table({"query": queries.column("query").take(rows), "score": np.concatenate(scores), "ids": vectors.column("ids").take(columns)})

    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id",
                       column: str = "embedding", part_size: int = PART_SIZE) -> DataFrame:
    """The ``k`` nearest other rows found for every row that satisfies ``queries``, by cosine.

    Returns ``query_id``, ``rank`` from 1, the id of the neighbour and ``score``; equal scores go to the smaller id.
    Null and zero vectors, those with null or non-finite entries, and rows without an id take no part; shorter
    vectors end in zeros. Rows that repeat an id are rows of their own, and of equal rows each query leaves
    out one, itself. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.where(usable(column) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(column).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = (rows.select("v", "id").withColumn("place", place).where(F.col("place") <= k + 1)
                .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    n, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    router = spark.sparkContext.broadcast(learn_router(distinct, n, width, part_size))

    def file(batches):
        for batch in batches:
            parts = router.value.rank(matrix(batch.column("v"), width))[:, 0]
            yield batch.append_column("part", pa.array(parts, pa.int32()))

    def route(batches):
        for batch in batches:
            parts = router.value.rank(matrix(batch.column("v"), width))[:, : router.value.probes]
            ends = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
            yield batch.append_column("parts", pa.ListArray.from_arrays(ends, pa.array(parts.ravel(), pa.int32())))

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    filed = distinct.mapInArrow(file, f"v {kinds['v']}, ids {kinds['ids']}, part int").checkpoint()
    asked = (rows.where("asks").select("v").distinct().withColumn("query", F.monotonically_increasing_id()).checkpoint())
    sent = (asked.mapInArrow(route, f"v {kinds['v']}, query long, parts array<int>")
            .select("v", "query", F.explode("parts").alias("part")))
    # One row a part, of which there are at most SAMPLE / LEAST_SAMPLE.
    sizes = (filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
             .join(sent.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("loads")), "part"))
    blocks = filed.join(F.broadcast(sizes), "part").select(
        "v", "ids", "part", F.pmod(F.xxhash64("v"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("loads") - 1)).alias("load"))
    loads = sent.join(F.broadcast(sizes), "part").select(
        "v", "query", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod("query", "loads").cast("int").alias("load"))
    key = ["part", "block", "load"]
    found = (loads.groupBy(*key).cogroup(blocks.groupBy(*key))
             .applyInArrow(_best(width, k + 1), f"query long, score double, ids {kinds['ids']}")
             .select("query", "score", F.explode("ids").alias("id")))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    nearest = (found.withColumn("place", place).where(F.col("place") <= k + 1)
               .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near")))

    answers = rows.where("asks").select("id", "v").join(asked.join(nearest, "query").select("v", "near"), "v")
    own = F.array_position(F.transform("near", lambda x: x["id"]), F.col("id"))
    others = F.filter("near", lambda x, i: (i + 1 != own) & (i < F.when(own > 0, k + 1).otherwise(k)))
    return answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias(id_column), "x.score")
