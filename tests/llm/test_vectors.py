"""Whitened embeddings against numpy, and exact eigenvalues, on small made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillsight.llm.characteristic import characteristic_polynomial, eigenvectors, largest_roots
from tillsight.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n string"


def test_polynomial_and_roots_are_exact(spark):
    # eigenvalues 9, 4, 4, 1 and 0, in a basis of whole numbers: 25 times each
    basis = np.array([[3, 4, 0, 0, 0], [4, -3, 0, 0, 0], [0, 0, 3, 0, 4], [0, 0, 4, 0, -3], [0, 0, 0, 5, 0]], dtype=object)
    matrix = basis.T @ np.diag(np.array([9, 4, 4, 1, 0], dtype=object)) @ basis
    polynomial = characteristic_polynomial(spark, matrix)
    expected = [1]
    for root in (225, 100, 100, 25, 0):
        expected = [a - root * b for a, b in zip([*expected, 0], [0, *expected])]
    assert polynomial == expected
    roots, bits = largest_roots(polynomial, 9)
    assert [root / (1 << bits) for root in roots] == [225, 100, 100, 25]
    v = eigenvectors(matrix, roots, bits)
    assert np.allclose(matrix.astype(float) @ v, v * [225, 100, 100, 25], atol=1e-12) and np.allclose(v.T @ v, np.eye(4), atol=1e-14)


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_whiten_like_numpy(spark, size):
    rng = np.random.default_rng(3)
    vectors = [(size * rng.standard_normal(6) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32).tolist() for _ in range(300)]
    vectors += vectors[:1] * 200 + [vectors[1]]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0], []]
    rows = [(i, v, "a", "b") for i, v in enumerate(vectors + odd)] + [(7, vectors[7], "a", "b")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()

    x = np.floor(256 * np.array(vectors, float))
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    expected = (x - mean) @ axes[:, order] / np.sqrt(values[order])
    assert len(found) == 4 * (len(vectors) + 1) and (found.n == n).all()
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    got = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-6)
    assert np.allclose(found.explained[:4], values[order] / values.sum())
    sums = [sum(int(v) for v in column) for column in fit.T]
    exact = {i: sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(x)}
    assert all(int(deviation) == exact[i] for i, deviation in zip(found.vec_id, found.deviation))


def test_too_few_vectors(spark):
    for rows in ([], [(1, None, "", "")], [(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], "", "") for i in range(5)], SCHEMA)).collect()
    assert {r.component for r in line} == {1} and len(line) == 5
