"""Top-k search, cross-entropy scores, separator scan and secret scan on small tables built for the tests."""

import math
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import ngram_scoring, pivot_index
from ledgerloom.llm.ngram_scoring import SMOOTHING, START, VOCABULARY, score_by_cross_entropy
from ledgerloom.llm.pivot_index import top_inner_products
from ledgerloom.llm.secret_scan import certain_label, find_candidates, frequent_words, scan_secrets, train_secret_forest
from ledgerloom.llm.separator_scan import count_document_tokens, write_flat_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_top_k_is_exact(spark, monkeypatch):
    for name, value in (("SAMPLE", 30), ("BLOCK", 40), ("QUERIES", 9), ("PIVOTS", 5)):
        monkeypatch.setattr(pivot_index, name, value)
    rng = np.random.default_rng(1)
    v = rng.integers(-9, 10, (400, 6)) * rng.choice([1, 1, 50], (400, 1))
    v[100:180] = v[0]
    rows = [(int(i), x.tolist()) for i, x in enumerate(v)] + [(900, None), (None, [1] * 6), (901, []), (902, [5])]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = sorted(tuple(r) for r in top_inner_products(df, df.where("vec_id % 20 = 0"), k=7).collect())
    full = {i: np.array([*x, *[0] * (6 - len(x))]) for i, x in rows if i is not None and x is not None}
    expected = []
    for q in (i for i in full if i % 20 == 0):
        best = sorted((-int(full[q] @ x), i) for i, x in full.items() if i != q)[:7]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(expected)
    assert top_inner_products(df.limit(0), df.limit(0)).collect() == []


def brute_scores(rows, target):
    """Loss differences of every text, by the definition of the two models."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    models = []
    for chosen in ([ids for i, ids in texts if i in target], [ids for _, ids in texts]):
        pairs = Counter(p for ids in chosen for p in zip([START, *ids], ids))
        own, context = Counter(), Counter()
        for (v, w), n in pairs.items():
            own[w] += n
            context[v] += n
        share = lambda w, own=own, n=sum(own.values()): (own[w] + 1) / (n + VOCABULARY)
        models.append(lambda v, w, pairs=pairs, context=context, share=share:
                      math.log((pairs[v, w] + SMOOTHING * share(w)) / (context[v] + SMOOTHING)))
    return [(i, len(ids), sum(models[1](v, w) - models[0](v, w) for v, w in zip([START, *ids], ids)) / len(ids) if ids else None) for i, ids in texts]


@pytest.mark.parametrize("pairs_at_a_time", [200, 6_000_000])
def test_scores_equal_their_definition(spark, monkeypatch, pairs_at_a_time):
    monkeypatch.setattr(ngram_scoring, "BUCKET_PAIRS", pairs_at_a_time)
    monkeypatch.setattr(ngram_scoring, "HELD_PAIRS", 300)
    rng = random.Random(0)
    words = ["the", "cat", "天地", "где", "  ", "a.b", "é", "<|endoftext|>", "12"]
    rows = [(i, " ".join(rng.choices(words[i % 3 :], k=rng.randrange(1, 60)))) for i in range(60)]
    rows += [(None, None), (100, ""), (3, "the cat"), (3, "the cat"), (101, "the cat 天地 " * 20_000)]
    target = {1, 3, 7, 30, 999}
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_tokens int").repartition(5)
    got = score_by_cross_entropy(df, spark.createDataFrame([(i,) for i in [*target, None, 3]], "doc_id long"), TOKENIZER).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r[:2])
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(brute_scores(rows, target), key=key), strict=True):
        assert a[:2] == b[:2] and (a[2] is b[2] is None or abs(a[2] - b[2]) < 1e-9)
    assert score_by_cross_entropy(df.limit(0), df.select("doc_id").limit(0), TOKENIZER).collect() == []


def test_losses_of_a_block_stay_packed():
    even = {name: (np.full(VOCABULARY, 1 / VOCABULARY), np.zeros(VOCABULARY)) for name in ("n_all", "n_target")}
    numbers = lambda kind, *x: [np.array(x, kind).tobytes()]
    texts = pa.table({"bucket": [0], "block": [7], "rows": numbers("<i8", 7, 9, 8), "sizes": numbers("<u4", 1, 2, 1),
                      "pairs": numbers("<u4", 5, 5, 6, 6), "n": numbers("<u4", 1, 2, 1, 4)})
    end, packed = np.array([2]), lambda *x: ngram_scoring._squeezed(np.array(x), np.array([2]))
    model = pa.table({"bucket": [0], "size": end, "pairs": ngram_scoring._squeezed(np.array([5, 6], "<u4"), end),
                      "n_all": packed(3, 1), "n_target": packed(0, 1)})
    found = ngram_scoring._judge(SimpleNamespace(value=even))(texts, model)
    assert found.select(["block", "size"]).to_pylist() == [{"block": 7, "size": 3}]
    total = ngram_scoring._add_up(pa.concat_tables([found, found])).to_pydict()
    one = math.log((3 + SMOOTHING / VOCABULARY) / (SMOOTHING / VOCABULARY))
    assert total["row"] == [7, 8, 9] and total["loss"] == pytest.approx([2 * one, 0, 4 * one])


def test_target_like_text_scores_lower(spark):
    rng = random.Random(0)
    text = lambda letters, k, gap: gap.join("".join(rng.choices(letters, k=k)) for _ in range(80))
    rows = [(i, text("abcde" if i % 2 else "vwxyz", 5, " ")) for i in range(80)]
    rows += [(2000 + i, text("天地人日月" if i % 2 else "山水火木土", 3, "")) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.difference for r in score_by_cross_entropy(df, df.where("doc_id % 4 = 1").select("doc_id"), TOKENIZER).collect()}
    for first, n in ((0, 80), (2000, 40)):  # ids that are 3 more than a multiple of 4 are like the target, but not in it
        assert max(score[i] for i in range(first + 3, first + n, 4)) < min(score[i] for i in range(first, first + n, 2))


def test_end_markers_inside_texts_close_no_document(spark, tmp_path):
    texts = ["a b", "x <|endoftext|> y <|endoftext|>", None, "<|endoftext|>", "", "a b", "word " * 200_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, path string").repartition(3)
    written = write_flat_files(df, str(tmp_path), TOKENIZER)
    counts = count_document_tokens(spark, [r.path for r in written.select("path").distinct().collect()], block_ids=1000)
    got = {r.doc_id: (r.n_tokens, r.complete) for r in counts.join(written, ["path", "document"]).collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert got == {i: (len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1, True) for i, t in [*enumerate(texts), (None, "no id")]}
    assert write_flat_files(df.limit(0), str(tmp_path), TOKENIZER).collect() == []


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_across_blocks(spark, tmp_path, block):
    files = {"a": [5, 6, 0, 0, 7, 7, 7, 7, 0], "b": [1, 2, 3, 4], "c": [], "d": [0], "e": [9, 0, 9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u4").tobytes())
    got = count_document_tokens(spark, [str(tmp_path / n) for n in files], 0, "<u4", block_ids=block).collect()
    assert sorted((r.path[-1], r.document, r.start, r.n_tokens, r.complete) for r in got) == [
        ("a", 0, 0, 3, True), ("a", 1, 3, 1, True), ("a", 2, 4, 5, True), ("b", 0, 0, 4, False), ("d", 0, 0, 1, True),
        ("e", 0, 0, 2, True), ("e", 1, 2, 1, False)]


def test_forest_drops_false_findings(spark):
    # All credentials here are made up for the test.
    rng = random.Random(5)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = []
    for i in range(300):
        secret = i % 3 == 0
        text = f'the key is token = "{code(40)}" for now' if secret else f"order number {rng.randrange(10**14, 10**15)} was sent"
        rows.append((i, text, f"src{i % 4}", int(secret)))
    df = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, secret int")
    words = frequent_words(df)
    assert "order" in words
    found = find_candidates(df)
    assert found.count() == 300
    learn = found.where("doc_id < 200").withColumn("label", (found.doc_id % 3 == 0).cast("int"))
    got = scan_secrets(found, train_secret_forest(learn, words), words).collect()
    assert sorted(r.doc_id for r in got) == list(range(0, 300, 3))
    assert find_candidates(df.limit(0)).collect() == []
    for label in ("1", "0", "cast(null as int)"):
        forest = train_secret_forest(learn.selectExpr("*").withColumn("label", F.expr(label)), words)
        assert scan_secrets(found, forest, words).count() == found.count()  # nothing to tell secrets by


def test_named_values_are_candidates_whatever_their_form(spark):
    # All credentials here are made up for the test.
    texts = {'password = "hunter2"': ("hunter2", 1), '{"api_key": "abcdefghijklmnop"}': ("abcdefghijklmnop", 1),
             "Authorization: Bearer abc.def-123\n": ("abc.def-123", 1), "password=hunter2abcdef, then": ("hunter2abcdef", 1),
             "monkey: banana": None, "call 123456789012 now": ("123456789012", 0), "see 24be64439e3e49cf46b2 there": ("24be64439e3e49cf46b2", None),
             "pwd: 'two words'": ("two words", 1)}
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = find_candidates(df).withColumn("label", certain_label()).collect()
    assert sorted((r.doc_id, r.candidate, r.label) for r in got) == [(i, *x) for i, x in enumerate(texts.values()) if x]
