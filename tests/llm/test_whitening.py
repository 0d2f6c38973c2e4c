"""Spectrum slicing against numpy's eigenvalues, and whitening against exact integer arithmetic."""

import numpy as np
import pytest

from ledgerloom.llm.spectrum_slicing import count_above, leading_eigenpairs, tridiagonal
from ledgerloom.llm.whitening import SHIFT, fit_whitening, identity_error, whiten


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 40), [5, 5, 5, 1, 1, 0], [1e9, 1e9 * (1 - 1e-12), 3, 2], [0, 0, 0], [7], [2, -1], [1, 1e-9, 1e-18], [0.02 + 1e-5 * i for i in range(64)]])
def test_leading_eigenpairs(values):
    values = np.sort(np.array(values, dtype=float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((len(values), len(values))))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    got, axes = leading_eigenpairs(a, 8)
    scale = max(1e-300, np.abs(values).max())
    assert np.allclose(got / scale, np.linalg.eigvalsh(a)[::-1][:8] / scale, atol=1e-13)
    assert np.allclose(axes @ axes.T, np.eye(len(got)), atol=1e-12)
    assert np.abs(a @ axes.T - axes.T * got).max() <= 1e-12 * scale


def test_counts_are_inertia():
    a = np.random.default_rng(1).standard_normal((30, 30))
    a = a + a.T
    shifts = np.linspace(-12, 12, 41)
    assert count_above(*tridiagonal(a), shifts).tolist() == [(np.linalg.eigvalsh(a) > s).sum() for s in shifts]


def test_whitening(spark):
    rng = np.random.default_rng(2)
    v = (rng.standard_normal((300, 12)) * np.linspace(3, 1, 12)).astype(np.float32)
    v[40:140] = v[0]
    rows = [(i, x.tolist(), "x") for i, x in enumerate(v)]
    odd = [(None, v[1].tolist(), "x"), (5, v[2].tolist(), "x"), (900, v[3, :7].tolist(), "x")]
    left_out = [(901, None, "x"), (902, [float("nan")] * 12, "x"), (903, [None] * 12, "x"), (904, [float("inf")] * 12, "x")]
    df = spark.createDataFrame(rows + odd + left_out, "vec_id long, embedding array<float>, whitened string").repartition(7)
    fitted = fit_whitening(df)
    got = whiten(df, fitted)
    x = np.array([np.floor(1024 * np.array([*map(float, r[1]), *[0.0] * (12 - len(r[1]))])).astype(int) + SHIFT for r in rows + odd])
    n, sums = len(x), x.sum(0)
    assert fitted.n == n and fitted.sums.tolist() == sums.tolist()
    exact = {(r[0], int(((n * y - sums) ** 2).sum())) for r, y in zip(rows + odd, x, strict=True)}
    out = got.collect()
    assert len(out) == n and {(r.vec_id, int(r.deviation)) for r in out} == exact
    covariance = np.cov(x.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(fitted.variances, values[:8], rtol=1e-10) and np.isclose(fitted.total_variance, values.sum())
    assert np.abs(np.cov(np.array([r.whitened for r in out]).T, bias=True) - np.eye(8)).max() < 1e-9
    assert identity_error(got, 8) < 1e-9


def test_no_variance_and_no_rows(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)] + [(9, None)], "vec_id long, embedding array<double>")
    got = whiten(df, fit_whitening(df))
    assert [(r.whitened, int(r.deviation)) for r in got.collect()] == [([None, None], 0)] * 5 and identity_error(got, 2) == 0
    empty = df.where("vec_id = 9")
    assert fit_whitening(empty) is None and whiten(empty, None).collect() == []
