"""Neighbours in learned partitions against brute force: equal when all parts are searched, else by recall."""

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import neighbour_search as ns
from ledgerloom.llm.partition_router import balanced_parts, neighbour_graph, unit


def brute(rows, k):
    x = unit(np.array([r[1] for r in rows], dtype=float))
    out = {}
    for i, r in enumerate(rows):
        if r[0] % 10 == 0:
            best = sorted((-round(float(x[i] @ x[j]), 9), s[0]) for j, s in enumerate(rows) if j != i)[:k]
            out.setdefault(r[0], []).extend((rank, vec, -s) for rank, (s, vec) in enumerate(best, 1))
    return {q: sorted(x) for q, x in out.items()}


def found(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    return {q: sorted(x) for q, x in out.items()}


def test_one_part_is_exact(spark, monkeypatch):
    monkeypatch.setattr(ns, "BLOCK", 50)
    monkeypatch.setattr(ns, "QUERIES", 7)
    v = np.random.default_rng(0).standard_normal((300, 5)).round(2)
    v[50:130] = v[0]
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)] + [(50, v[0].tolist(), 2), (60, v[200].tolist(), 2)]
    odd = [(400, None, 1), (410, [0.0] * 5, 1), (420, [float("nan")] * 5, 1), (430, [None] * 5, 1), (440, [float("inf")] * 5, 1), (None, [1.0] * 5, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    assert found(ns.nearest_neighbours(df, F.col("vec_id") % 10 == 0)) == brute(rows, 5)
    few = df.where("vec_id < 3")
    assert {q: len(x) for q, x in found(ns.nearest_neighbours(few, F.col("vec_id") >= 0)).items()} == {0: 2, 1: 2, 2: 2}
    assert ns.nearest_neighbours(df.limit(0), F.col("vec_id") >= 0).collect() == []


def test_recall_over_parts(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    v = centres[rng.integers(0, 40, 4000)] + 0.5 * rng.standard_normal((4000, 16))
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(ns.nearest_neighbours(df, F.col("vec_id") % 10 == 0, part_size=250))
    expected = brute(rows, 5)
    assert got.keys() == expected.keys()
    hits = [x[1] in {y[1] for y in expected[q]} for q, near in got.items() for x in near]
    assert len(hits) == 5 * len(expected) and np.mean(hits) > 0.9
    router = ns.learn_router(df.select(F.col("embedding").alias("v")), 4000, 16, 250)
    assert router.parts == 16 and router.probes <= 8


def test_parts_are_balanced_and_keep_neighbours():
    x = unit(np.random.default_rng(2).standard_normal((1000, 4)))
    graph = neighbour_graph(x, 8)
    part = balanced_parts(graph, 3)
    assert np.bincount(part).tolist() == [125] * 8
    assert (part[graph] == part[:, None]).mean() > 0.6
