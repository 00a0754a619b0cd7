"""Whitening against a dense decomposition of the whole covariance."""

import math
from collections import defaultdict

import numpy as np
import pytest

from feedloom.llm import whitening


@pytest.mark.parametrize("size", [1, 3, 5, 40, 300])
def test_eigenpairs_match_a_dense_solver(size):
    draw = np.random.default_rng(size)
    data = draw.normal(size=(500, size)) * np.exp(-np.arange(size) / 50)
    matrix = data.T @ data
    calls = []

    def product(block):
        calls.append(block.shape[1])
        return matrix @ block

    values, vectors = whitening.leading_eigenpairs(product, size, 4, np.trace(matrix))
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * np.trace(matrix)
    assert len(calls) < 60 and max(calls) <= 16


def test_equal_eigenvalues_and_missing_directions():
    values, vectors = whitening.leading_eigenpairs(lambda x: x * np.array([[2.0], [2], [2], [1], [0], [0]]), 6, 5, 7.0)
    assert np.allclose(values, [2, 2, 2, 1, 0], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-13)


def _dense(vectors):
    """(n, sums, components scaled to unit variance, explained) of steps, by brute force."""
    x = np.unique(np.floor(256 * np.array(vectors, float)), axis=0)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:4]
    return len(x), x.sum(0), x.mean(0), axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    good = (draw.normal(size=(400, 12)) * np.linspace(1, 3, 12)).tolist()
    rows = [(i, v, "x", i) for i, v in enumerate(good + good[:1] * 300)]
    odd = [None, [], [None] * 12, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11, [1.0, 2.0]]
    rows += [(1000 + i, v, "x", i) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, dimension int").repartition(5)
    n, sums, mean, scaled, explained = _dense(good)
    found = defaultdict(dict)
    for r in whitening.whiten(table).collect():
        found[r["vec_id"]][r["component"]] = r
    # A length with a single distinct vector has no variance, so no components.
    assert set(found) == set(range(700)) and all(set(f) == {1, 2, 3, 4} for f in found.values())
    first = np.array([[found[i][c]["whitened"] for c in range(1, 5)] for i in range(700)])
    x = np.floor(256 * np.array(good + good[:1] * 300))
    want = (x - mean) @ scaled
    assert np.allclose(first, want * np.sign((first * want).sum(0)), atol=1e-9)
    for i in (0, 17, 699):
        for c in range(1, 5):
            r = found[i][c]
            assert r["n"] == n and r["deviation"] == int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)))
            assert r["explained"] == pytest.approx(explained[c - 1], rel=1e-9) and r["identity_error"] < 1e-9


def test_huge_entries_copies_and_an_empty_table(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    # 3e14 * 256 is beyond what squares hold in 64 bits.
    rows = whitening.whiten(spark.createDataFrame([(1, [3e14, 0.0]), (2, [0.0, 0.0])], schema)).collect()
    step = int(np.floor(256 * float(np.float32(3e14))))
    assert [(r["vec_id"], r["component"], r["deviation"], abs(r["whitened"])) for r in rows] == [(1, 1, step**2, 1), (2, 1, step**2, 1)]
