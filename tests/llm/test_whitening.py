"""Exact components against numpy and plain integer arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from tagloom.llm import whitening as W

DDL = "vec_id bigint, embedding array<float>, component string, vector int"


def plain_polynomial(matrix):
    """Coefficients of det(t - matrix) by the traces of the matrix's powers."""
    size, power, found = len(matrix), matrix * 0, [Fraction(1)]
    for k in range(1, size + 1):
        power = matrix @ (power + np.diag([int(found[-1])] * size).astype(object))
        found.append(-Fraction(int(np.trace(power)), k))
    return [int(c) for c in reversed(found)]


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 7, 12):
        half = rng.integers(-10 ** 9, 10 ** 9, (size, max(1, size - 2))).astype(object)
        matrix = half @ half.T
        assert W.characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)


def test_roots_are_isolated():
    polynomial = [1]
    for root in (0, 3, 3, 8, 9, 40):
        polynomial = [b - root * a for a, b in zip([*polynomial, 0], [0, *polynomial])]
    assert [W.roots_above(polynomial, a) for a in (-1, 0, 2, 3, 8, 39, 40)] == [6, 5, 5, 3, 2, 1, 0]
    assert W.largest_roots(polynomial, 9, 63, 4) == [r * 16 for r in (40, 9, 8, 3, 3)]


def test_whitened_values_match_numpy(spark):
    rng = np.random.default_rng(2)
    given = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    rows = [(i, v.tolist(), None, None) for i, v in enumerate(given)]
    odd = [None, [], [1.0] * 11, [math.nan] + [0.0] * 11, [None] + [0.0] * 11, [math.inf] * 12]
    vectors = spark.createDataFrame(rows + [(1000 + i, v, "x", 1) for i, v in enumerate(odd)], DDL).repartition(5)
    fitted = W.fit_whitening(vectors, components=8)
    got = W.whiten(vectors, fitted).orderBy("vec_id", "component").toPandas()
    whole = np.floor(given.astype(float) * 1024)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = got.whitened.to_numpy().reshape(400, 8)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert got.vec_id.unique().tolist() == list(range(400)) and set(got.n) == {400}
    assert np.allclose(got.explained[:8], values[::-1][:8] / values.sum(), rtol=1e-9)
    exact = [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, whole.sum(axis=0))) for row in whole]
    assert got.deviation[::8].tolist() == exact
    assert W.identity_error(vectors, fitted) < 1e-9


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ([[1.0, 1.0], [2.0, 2.0]], 1), ([[1e30, 0.0], [0.0, 5.0], [3.0, 0.0]], 2)])
def test_few_equal_and_huge_vectors(spark, rows, components):
    vectors = spark.createDataFrame([(i, r, None, None) for i, r in enumerate(rows)], DDL)
    fitted = W.fit_whitening(vectors)
    assert len(fitted.explained) == components
    assert W.whiten(vectors, fitted).count() == components * len(rows)
    assert W.identity_error(vectors, fitted) < 1e-4
