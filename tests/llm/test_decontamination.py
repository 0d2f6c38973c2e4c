"""Benchmark passages against a comparison of every window with every item."""

import random
import re

from ledgerloom.llm.decontamination import find_benchmark_passages


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def weights(ws):
    return {tuple(ws[i : i + 5]): 1 + (len("".join(ws[i : i + 5])) >= 25) for i in range(len(ws) - 4)}


def every_window(docs, items):
    found = {}
    for item, text in items:
        target = weights(words(text))
        for doc, body in docs:
            ws, n = words(body), len(words(text))
            for start in range(max(1, len(ws) - n + 1)) if target else ():
                own = weights(ws[start : start + n])
                both = sum(w for s, w in own.items() if s in target)
                share = both / (sum(own.values()) + sum(target.values()) - both)
                if share >= 0.8 and share > found.get((doc, item), (0, 0, 0))[2]:
                    found[doc, item] = (start, n, share)
    return found


def test_same_as_every_window(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((5, 6, 15, 15, 40, 59, 80, 4))]
    docs = []
    for i in range(60):
        body = [word() for _ in range(rng.randrange(0, 150))]
        _, text = rng.choice(items)
        passage = text.split()
        for _ in range(rng.choice((0, 0, 1, 2))):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randrange(2)] = [word()]
        if i % 3:
            at = rng.randrange(len(body) + 1)
            body[at:at] = [w.upper() + rng.choice(("", ",", ".")) for w in passage]
        docs.append((i, " ".join(body)))
    expected = every_window(docs, items)
    got = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == set(expected)
    assert len(got) > 20
    for r in got:
        start, n, share = expected[r.doc_id, r.item_id]
        assert (r.n_words, round(r.similarity, 9)) == (n, round(share, 9))


def test_odd_rows(spark):
    text = "one two three four five six seven"
    docs = [(1, text, "a", 1), (1, text, "a", 1), (None, text, None, None), (2, None, "b", 2), (3, "", "c", 3), (4, "one two", "d", 4),
            (5, "filler " * 30_000 + text, "e", 5)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, w string, item int")
    items = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, text, None), (2, None, "y"), (3, "one two", "z")],
                                  "item_id long, text string, h string")
    got = sorted(((r.doc_id, r.item_id, r.start) for r in find_benchmark_passages(docs, items).collect()), key=str)
    assert got == sorted([(d, i, 30_000 if d == 5 else 0) for d in (1, 5, None) for i in (1, None)], key=str)
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
    assert find_benchmark_passages(docs, items.limit(0)).collect() == []
