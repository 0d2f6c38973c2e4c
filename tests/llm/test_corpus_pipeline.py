"""Stages of the corpus pipeline on documents with repeated and missing ids."""

from collections import Counter

import corpus_pipeline
from ledgerloom.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string"


def test_one_row_of_each_class_stays(spark):
    text = "the same few words in every row"
    rows = [(3, text)] * 5 + [(3, "another text that came with the same id")] + [(None, text), (7, text)]
    rows += [(None, "a text of its own without any id")] * 2
    df = spark.createDataFrame([(*r, "en", "s1") for r in rows], SCHEMA)
    got = corpus_pipeline.keep_one_of_each_class(spark, df, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter({rows[0]: 1, rows[5]: 1, rows[-1]: 1})


def test_mixing_keeps_null_ids_and_multiplies_no_rows(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "mix_sources", lambda *a, **k: mix_sources(*a, **k, budget_share=2.0))
    rows = [(1, "x y")] * 4 + [(None, "no id"), (2, "z")]
    df = spark.createDataFrame([(*r, "en", "s1") for r in rows], SCHEMA)
    got = corpus_pipeline.mix_to_target_weights(spark, df, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter({(1, "x y"): 8, (None, "no id"): 2, (2, "z"): 2})


def test_benchmark_items_are_found_without_an_id(spark, tmp_path):
    item = "which of these seven rivers crosses the old border twice before it reaches the northern sea"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"so they ask {item} and wait"), (None, "nothing to see in this text"), (4, "nor in this one")]
    df = spark.createDataFrame([(*r, "en", "s1") for r in rows], SCHEMA)
    got = corpus_pipeline.drop_benchmark_passages(spark, df, str(tmp_path)).collect()
    assert {r.text for r in got} == {rows[1][1], rows[2][1]}
