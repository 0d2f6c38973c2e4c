"""Budgets and prefixes of the source mixer."""

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerloom.llm import mixing
from ledgerloom.llm.mixing import leaf_budgets, mix_sources


def test_shortages_go_to_siblings_before_ancestors():
    leaves = {("web", "en", "a"): 100, ("web", "en", "b"): 1000, ("web", "de", "c"): 1000, ("books", "en", "d"): 1000}
    weights = {("web",): 3.0, ("books",): 1.0}
    got = leaf_budgets(leaves, weights, 1200, 1)
    # web has 900, each language 450; source a can only give 100 of its 225, and b takes over.
    assert {k[2]: round(v, 6) for k, v in got.items()} == {"a": 100, "b": 350, "c": 450, "d": 300}
    got = leaf_budgets(leaves, weights, 3000, 1)
    assert {k[2]: round(v, 6) for k, v in got.items()} == {"a": 100, "b": 1000, "c": 1000, "d": 900}
    assert sum(leaf_budgets(leaves, weights, 10_000, 2).values()) == 6200
    assert leaf_budgets({}, {}, 10, 1) == {}


def test_prefixes_meet_budgets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE", 20)
    rows = [(i, "w " * (i % 9), ("en", "de", None)[i % 3], "hot" if i % 2 else f"s{i % 4}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    weights = {("x", "en"): 5.0}
    got = mix_sources(df, weights, budget_share=0.8, max_epochs=3, domain=F.lit("x")).collect()
    available, given, epochs = defaultdict(int), defaultdict(int), defaultdict(lambda: defaultdict(set))
    for i, text, lang, source, _ in rows:
        available["x", lang, source] += len(text.split())
    for r in got:
        leaf = (r.domain, r.language, r.source)
        given[leaf] += r.n_words
        assert r.doc_id not in epochs[leaf][r.epoch]
        epochs[leaf][r.epoch].add(r.doc_id)
    budgets = leaf_budgets(available, weights, 0.8 * sum(available.values()), 3)
    assert budgets["x", "en", "hot"] > available["x", "en", "hot"]
    for leaf, budget in budgets.items():
        assert budget <= given[leaf] < budget + 9
    again = mix_sources(df.repartition(7), weights, budget_share=0.8, max_epochs=3, domain=F.lit("x")).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, domain string, tokens string, slice int"
    assert mix_sources(spark.createDataFrame([], schema), {}).collect() == []
    rows = [(None,) * 7, (1, None, "en", None, "a", "b", 1), (1, "x y", "en", None, "a", "b", 1), (1, "x y", "en", None, "a", "b", 1)]
    got = mix_sources(spark.createDataFrame(rows, schema), {}, budget_share=1.0, max_epochs=1).collect()
    assert sum(r.n_words for r in got) == 4
