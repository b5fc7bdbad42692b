"""Whitening against NumPy's eigenvectors, and its exact parts against plain integers."""

import math

import numpy as np
import pytest

from saleslake.llm.whitening import largest_roots, polynomial_modulo, roots_above, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain(vectors):
    """Whole vectors, mean, and eigenvalues with eigenvectors by falling value, over distinct vectors."""
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for v in vectors], np.int64)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    return x, fit, values[::-1], axes[:, ::-1]


def test_equals_the_usual_eigenvectors(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 12)) * np.linspace(2, 0.1, 12)).astype(np.float32).tolist()
    good += good[:40]
    bad = [None, [None, *good[0][1:]], [float("nan"), *good[0][1:]], [float("-inf"), *good[0][1:]]]
    rows = whiten(table(spark, good + bad)).collect()
    assert len(rows) == 4 * len(good)
    x, fit, values, axes = plain(good)
    n, total = len(fit), fit.sum(axis=0)
    signs = {}
    for r in rows:
        k, own = r["component"] - 1, x[r["vec_id"]]
        assert r["n"] == n and r["deviation"] == int(((n * own - total) ** 2).sum())
        expected = float((own - total / n) @ axes[:, k] / np.sqrt(values[k]))
        sign = signs.setdefault(k, np.sign(expected * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * expected, abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_repeated_eigenvalues_and_missing_variance(spark):
    cross = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0]]  # the last is filled up with a zero
    rows = whiten(table(spark, cross)).collect()
    assert len(rows) == 12 and {r["explained"] for r in rows} == {0.5, 0.0}
    assert all((r["whitened"] is None) == (r["component"] == 3) for r in rows)
    assert max(r["identity_error"] for r in rows) < 1e-9
    for i in range(4):
        assert sum(r["whitened"] ** 2 for r in rows if r["vec_id"] == i and r["component"] < 3) == pytest.approx(2)


def test_few_rows_and_large_entries(spark):
    assert whiten(table(spark, [None, []])).count() == 0
    assert whiten(table(spark, [])).count() == 0
    alone = whiten(table(spark, [[0.5, 0.25]] * 3)).collect()
    assert [(r["deviation"], r["whitened"], r["explained"]) for r in alone] == [(0, None, None)] * 6
    large = whiten(table(spark, [[1e30, 0.0], [-1e30, 0.5], [3.0, 1.0]]), count=1).collect()
    assert {r["vec_id"]: r["deviation"] for r in large} == {0: None, 1: None, 2: 1537**2 + 384**2} and large[0]["identity_error"] < 1e-6


def test_polynomial_and_roots():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 7]], object)  # eigenvalues 1, 3 and 7
    assert polynomial_modulo(matrix, 10_007).tolist() == [-21 % 10_007, 31, -11 % 10_007, 1]
    assert [roots_above([-21, 31, -11, 1], at) for at in (0, 1, 2, 3, 6, 7)] == [3, 2, 2, 1, 1, 0]
    assert [float(r) for r in largest_roots([-21, 31, -11, 1], 11, 3)] == [7, 3, 1]
