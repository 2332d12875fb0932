"""Whitened embeddings against a direct computation, with clustered variances and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from coldvault.llm.whitening import principal_axes, whiten

SCHEMA = "vec_id long, v array<long>, text string"


def made_up(rng: np.random.Generator, n: int, d: int) -> np.ndarray:
    return np.floor(rng.normal(size=(n, d)) * np.linspace(300, 900, d)).astype(int) + 100_000


def test_whitened_rows_match_a_direct_computation(spark):
    x = made_up(np.random.default_rng(3), 400, 12)
    rows = [(i, [int(c) for c in v], "clash") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [1, None] + [2] * 10, ""), (902, [5], "")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=5).toPandas()
    assert len(got) == 5 * len(x) and set(got.n) == {len(x)}
    far = len(x) * x.astype(object) - x.astype(object).sum(0)
    assert dict(zip(got.vec_id, got.deviation)) == dict(enumerate((far**2).sum(1)))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for c in range(1, 6):
        part = got[got.component == c].sort_values("vec_id")
        want = (x - x.mean(0)) @ axes[:, -c] / np.sqrt(values[-c])
        sign = np.sign(want @ part.whitened)
        np.testing.assert_allclose(part.whitened * sign, want, atol=1e-9)
        np.testing.assert_allclose(part.explained, values[-c] / values.sum(), rtol=1e-12)
    assert got.identity_error.max() < 1e-10


def test_repeated_rows_and_large_ids_stay(spark):
    large = 2**53 + 1
    rows = spark.createDataFrame([(large, [1, 2], ""), (large, [1, 2], ""), (None, [4, 9], "")], SCHEMA)
    got = whiten(rows).collect()
    # Two different points lie on one line, so there is one component.
    assert sorted((r.vec_id or 0, r.component, r.n) for r in got) == [(0, 1, 3), (large, 1, 3), (large, 1, 3)]


def test_tables_without_rows_or_variance_give_no_coordinates(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [3, 4], ""), (2, [3, 4], "")], SCHEMA)).collect() == []


@pytest.mark.parametrize("close", [0.0, 1e-13, 1e-9, 1e-4])
def test_clustered_eigenvalues_keep_double_precision(close):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(24, 24)))[0].astype(np.longdouble)
    for _ in range(4):
        basis = basis @ (1.5 * np.eye(24) - 0.5 * basis.T @ basis)
    wanted = np.concatenate([3 + close * np.arange(4), np.linspace(1, 2, 20)]).astype(np.longdouble)
    matrix = (basis * wanted) @ basis.T
    values, axes = principal_axes((matrix + matrix.T) / 2)
    np.testing.assert_allclose(values, np.sort(wanted.astype(float))[::-1], rtol=1e-14)
    np.testing.assert_allclose(axes.T @ axes, np.eye(24), atol=1e-14)
    exact = axes.astype(np.longdouble)
    assert np.abs(matrix @ exact - exact * values).max() < 1e-14
