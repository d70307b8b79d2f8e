"""Whitened vectors against numpy's own eigenvalues, and on vectors that are hard to separate."""

from __future__ import annotations

import numpy as np
import pytest

from compare import data_dir
from playlens.llm.whitening import count_above, leading_eigenpairs, tridiagonal, whiten, whitened_embeddings

VECTORS = "vec_id long, embedding array<double>, n long, component string"


@pytest.mark.parametrize("values", [
    [9, 8, 7, 3, 2, 1, 0.5, 0.1, 0.01], [5, 5, 5, 1, 1, 1e-3], [4, 4 - 1e-9, 2, 2 - 1e-12, 1], [3, 1e-9, 0, 0],
    [7], [2, 1]])
def test_eigenpairs(values):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 8)
    assert np.allclose(found, [v for v in values if v][:8], atol=1e-13 * max(values), rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))


def test_counts_number_the_eigenvalues():
    matrix = np.cov(np.random.default_rng(1).standard_normal((20, 90)))
    values = np.linalg.eigvalsh(matrix)
    for k, (low, high) in enumerate(zip(values, values[1:])):
        assert count_above(*tridiagonal(matrix), (low + high) / 2) == len(values) - 1 - k


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_embeddings(spark, scale):
    rows = [r for r in spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect() if r.embedding]
    scaled = np.floor(1024 * np.array([r.embedding for r in rows]))
    n, away = len(rows), scaled - scaled.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    got = whitened_embeddings(spark, data_dir(scale)).toPandas().sort_values(["vec_id", "component"], kind="stable")
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    order = np.argsort([r.vec_id for r in rows], kind="stable")
    deviation = ((n * scaled - scaled.sum(axis=0)) ** 2).sum(axis=1).astype(int)
    assert got["deviation"].tolist()[::8] == deviation[order].tolist()
    assert np.allclose(got["explained"][:8], values / np.trace(away.T @ away / n))
    if got["vec_id"].is_unique or scale == "sf0.001":
        want = np.abs(away @ vectors / np.sqrt(values))[order]
        assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 8)), want, atol=1e-8)


def test_vectors_that_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i), float(i * i % 7), 1.0], None, "x") for i in range(9)] + [(3, [3.0, 2.0, 1.0], 5, None)]
    bad = [(20, None, 1, ""), (21, [], 1, ""), (22, [1.0, None, 1.0], 1, ""), (23, [nan, 1.0, 1.0], 1, ""),
           (24, [1.0, inf, 1.0], 1, ""), (25, [1.0, 2.0], 1, "")]
    got = whiten(spark.createDataFrame(good + bad, VECTORS)).toPandas()
    assert sorted(got["vec_id"]) == sorted(2 * [row[0] for row in good])  # the third entry has no variance
    assert set(got["n"]) == {10}
    assert whiten(spark.createDataFrame(bad[:5], VECTORS)).isEmpty()
    assert whiten(spark.createDataFrame(good[:1], VECTORS)).isEmpty()


def test_entries_of_any_size(spark):
    rows = [(i, [1e300 * (i % 2), 1e6 + i, -1e12 * i], 0, "") for i in range(20)]
    got = whiten(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert len(got) == 20 * got["component"].max() and got["identity_error"].max() < 1e-4
