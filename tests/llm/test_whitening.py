"""Whitening against numpy's own eigenvalues and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from lodestream.llm import whitening
from lodestream.llm.eigen import leading_components

NAN, INF = float("nan"), float("inf")


def spread(kind: str, size: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    if kind == "random":
        half = rng.standard_normal((size, size))
        return half @ half.T
    if kind == "equal":
        return np.eye(size) * 5.0
    if kind == "clustered":
        basis = np.linalg.qr(rng.standard_normal((size, size)))[0]
        return basis @ np.diag(np.repeat([4.0, 4.0 + 1e-9, 1.0, 0.0], size // 4)) @ basis.T
    return np.diag(np.arange(size, dtype=float) - 3)


@pytest.mark.parametrize("kind", ["random", "equal", "clustered", "diagonal"])
@pytest.mark.parametrize("size", [4, 40])
def test_components_of_a_matrix(kind, size):
    matrix = spread(kind, size)
    values, vectors = leading_components(matrix, size)
    scale = np.abs(matrix).max()
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12 * scale * size)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * scale * size)


@pytest.mark.parametrize("matrix", [[[2.0]], [[0.0]], [[1.0, 2.0], [2.0, 1.0]], [[0.0, 0.0], [0.0, 0.0]]])
def test_small_matrices(matrix):
    values, vectors = leading_components(np.array(matrix), len(matrix))
    assert np.allclose(np.array(matrix) @ vectors, vectors * values)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)))


def table(spark, vectors):
    """Rows with a clashing column; ids so large that floats would round them."""
    rows = [(2**60 + 1 + i if i else None, v, 0.5) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n double")


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20)) / 8).astype(np.float32).tolist()
    vectors = [*good, *good[:50], None, [], [1.0] * 19, [NAN] + [0.0] * 19, [INF] + [0.0] * 19, [None] + [0.0] * 19]
    rows, fit = whitening.whiten(whitening.grid_vectors(table(spark, vectors)), 16)
    x = np.floor(np.array(good, dtype=np.float64) * 64).astype(np.int64) + 1_000_000
    n = len(np.unique(x, axis=0))
    covariance = np.cov(np.unique(x, axis=0).T, bias=True)
    wanted = np.linalg.eigvalsh(covariance)[::-1]
    assert fit["n"] == n and fit["identity_error"] < 1e-9
    assert np.allclose(fit["explained"], wanted[:16] / wanted.sum(), rtol=1e-9)
    got = {r["vec_id"]: r for r in rows.collect()}
    assert set(got) == {None, *(2**60 + 1 + i for i in range(1, 350))}
    sums = np.unique(x, axis=0).sum(axis=0)
    first = got[2**60 + 2]
    assert int(first["deviation"]) == sum(int(v) ** 2 for v in n * x[1] - sums)
    assert got[2**60 + 1 + 301]["whitened"] == first["whitened"]
    values = np.array([got[2**60 + 1 + i]["whitened"] for i in range(1, 300)] + [got[None]["whitened"]])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(16), atol=1e-6)


def test_equal_and_missing_vectors(spark):
    rows, fit = whitening.whiten(whitening.grid_vectors(table(spark, [[1.0, 2.0]] * 3)))
    assert [r["whitened"] for r in rows.collect()] == [[None, None]] * 3
    assert (fit["n"], fit["identity_error"]) == (1, None)
    rows, fit = whitening.whiten(whitening.grid_vectors(table(spark, [None])))
    assert rows.collect() == [] and fit["n"] == 0


def test_query_columns(spark, sf):
    rows = whitening.run_whitening(spark, sf)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert rows.count() == 16 * spark.read.parquet(f"{sf}/embeddings.parquet").count()
    assert rows.select("identity_error").first()[0] < 1e-4
