"""The byte tagger's gradients, and held-out accuracy on the stored documents."""

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.byte_tagger import ByteTagger
from ledgerloom.llm.language_id import identify_languages, train_language_model
from ledgerloom.llm.queries import held_out


def test_gradients_match_differences():
    tagger = ByteTagger(3, hidden=4, seed=1)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    data, truth = np.array([[97, 98, 99], [98, 98, 100]], np.uint8), np.array([0, 2])
    _, grad = tagger.gradients(data, truth)
    for name, at in (("v", (2, 1)), ("b", (0,)), ("u0", (1, 5)), ("u1", (3, 10)), ("x0", (98, 7)), ("x1", (97, 2))):
        weight, losses = tagger.weights[name], []
        for step in (1e-2, -1e-2):
            weight[at] += step
            losses.append(tagger.gradients(data, truth)[0])
            weight[at] -= step
        assert abs((losses[0] - losses[1]) / 2e-2 - grad[name][at]) < 2e-3


def test_held_out_accuracy(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train_language_model(documents.where(~held_out()))
    test = identify_languages(documents.where(held_out() & F.col("lang").isNotNull()), model)
    assert test.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, "der hund und die katze" if i % 2 else "the dog and the cat", "de" if i % 2 else "en", "x") for i in range(20)]
    rows += [(None, None, None, None), (30, "", "en", "x"), (31, "12 % ²", "en", "x"), (32, "und die " * 50_000, None, "x")]
    df = spark.createDataFrame(rows, schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(df, train_language_model(df)).collect()}
    assert got[None] == got[30] == got[31] == ("und", 0.0)
    assert got[32][0] == got[1][0] == "de" and 0 < got[32][1] <= 1 and got[0][0] == "en"
    empty = df.limit(0)
    assert identify_languages(empty, train_language_model(empty)).collect() == []
    assert {r.lang_pred for r in identify_languages(df, train_language_model(empty)).collect()} == {"und"}
