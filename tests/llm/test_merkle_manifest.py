"""The manifest against a plain recursive version, over several superblocks and odd rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import merkle_manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, position string, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))


def tree(nodes):
    """The root, and each node's siblings with their places: (siblings before, siblings after) by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for a in range(0, len(nodes), 2):
            for side in range(len(nodes[a : a + 2])):
                for i in owners[a + side]:
                    paths[i].append((nodes[a : a + side], nodes[a + side + 1 : a + 2]))
        owners = [sum(owners[a : a + 2], []) for a in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[a : a + 2]) for a in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows, present):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[2], []).append(r)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    subs = [tree([leaf(r) for r in groups[x]]) for x in langs]
    root, upper = tree([s[0] for s in subs])
    out = []
    for lang, (sub, paths), above in zip(langs, subs, upper, strict=True):
        for r, path in zip(groups[lang], paths, strict=True):
            node = leaf(present(r))
            for before, after in path + above:
                node = digest(*before, node, *after)
            proof = digest(*(x for before, after in path + above for x in before + after))
            out.append((r[0], leaf(r), sub, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("span", [1, 2, 10])
def test_equals_recursive_version(spark, monkeypatch, span):
    monkeypatch.setattr(m, "SPAN", span)
    rows = [(i * 3 % 101, f"s{i % 3}", ["en", "de", "é", "z"][min(i % 7, 3)], i, "text ü " * (i % 5), "x", 1) for i in range(67)]
    rows += [(500, None, None, None, None, None, None), (None, "s", "en", 1, "", "x", 2), (501, "s", "lone", 3, "a" * 100_000, "x", 3)]
    rows += [(7, "again", "en", 2, "other text", "x", 1)] * 2
    df = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = m.merkle_manifest(df, found={"n_chars": changed}).withColumn("p", m.proof_digest())
    present = lambda r: r[:3] + (r[3] + 1 if r[0] is not None and r[0] % 3 == 0 and r[3] is not None else r[3],) + r[4:]
    key = lambda r: (str(r[0]), r[1:])
    columns = ["doc_id", "leaf", "subroot", "root", "p", "folded_root", "verified"]
    assert sorted((tuple(r) for r in got.select(columns).collect()), key=key) == sorted(expected(rows, present), key=key)


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([(1, "s", "en", 2, "hi", "x", 1)], SCHEMA)
    row = m.merkle_manifest(df).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof == []
    assert m.merkle_manifest(df.limit(0)).collect() == []
