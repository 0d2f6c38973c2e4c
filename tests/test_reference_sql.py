"""Spark queries against their DuckDB reference SQL on the small and odd tables."""

import math
import os

import duckdb
import pytest

from ledgerloom.plans import documents, listings, reference_sql, sales

QUERIES = {
    "detect_delimiters": sales.detect_delimiters,
    "classify_urls": listings.classify_urls,
    "duplicate_documents": documents.duplicate_documents,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    rel = con.execute(reference_sql.QUERIES[name])
    cols = [d[0] for d in rel.description]
    expected = sorted(tuple(_norm(v) for v in r) for r in rel.fetchall())
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in QUERIES[name](spark, root).collect())
    assert got == expected
