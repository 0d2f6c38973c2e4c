"""The similarity join against a comparison of all pairs."""

import random
import re
from pathlib import Path

import pytest

from ledgerloom.llm import jaccard_join
from ledgerloom.llm.jaccard_join import ngram_jaccard_join
from ledgerloom.session import checkpoint_root

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def all_pairs(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label, strict=True):
        least[x] = min(least.get(x, doc), doc)
    return sorted((doc, len(s), least[x]) for (doc, _), s, x in zip(rows, sets, label, strict=True))


def edited_texts(seed=7):
    """Made-up texts: originals with copies that drift away step by step, short ones and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    passage = [word() for _ in range(30)]
    texts = [None, "", "  \n\t ", "one", "ONE", "one two", "one two three four", "a b c d e", "a b c d e f", "a b c d e f g",
             "É x y z w q", "é x y z w q"]
    for length in (6, 9, 14, 25, 60, 200, 900):
        for _ in range(4):
            words = passage * (length > 50) + [word() for _ in range(length)]
            texts.append(" ".join(words))
            for _ in range(6):
                words = list(words)
                for _ in range(max(1, len(words) // 60)):
                    words[rng.randrange(len(words))] = word()
                texts.append(" ".join(words))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("group_tokens", [4_000_000, 300])
def test_same_classes_as_all_pairs(spark, monkeypatch, group_tokens):
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", group_tokens)
    rows = edited_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r) for r in ngram_jaccard_join(df).collect())
    assert got == all_pairs(rows)
    assert len({c for _, _, c in got}) < len(rows) - 60


def test_odd_rows(spark):
    schema = "doc_id long, text string, size int, set_id string, component string, row int"
    assert ngram_jaccard_join(spark.createDataFrame([], schema)).collect() == []
    text = "the same few words in every row"
    rows = [(3, text, 1, "a", None, 0), (3, text, 1, "a", None, 0), (2, text + " x", 1, "b", "c", 0),
            (None, text, None, None, None, None), (None, None, None, None, None, None)]
    got = ngram_jaccard_join(spark.createDataFrame(rows, schema)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in got), key=key) == [(2, 4, 2), (3, 3, 3), (3, 3, 3), (None, 0, None), (None, 3, 3)]


def test_steps_are_stored_compactly(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    stored = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join([*words[:i], "other", *words[i + 1:]])) for i in range(400)]
    before = stored()
    got = ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert stored() - before < 800_000
