"""Whitened vectors against a direct computation, and eigenvectors of awkward matrices."""

import numpy as np
import pytest

from partsmart.llm import eigen, whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def matrices():
    rng = np.random.default_rng(1)
    wide, few = rng.normal(size=(500, 64)), rng.normal(size=(6, 64))
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    near = [7.0] * 10 + [7 - 1e-9] * 10 + [1e-6] * 20
    wilkinson = np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    return [wide.T @ wide, few.T @ few, turn @ np.diag(near) @ turn.T, wilkinson, np.eye(9), np.ones((10, 10)), np.diag([5.0, 5, 1, 0, 0]), np.zeros((3, 3)), np.array([[2.0]])]


@pytest.mark.parametrize("matrix", matrices())
def test_leading_eigenvectors(matrix):
    k = min(32, len(matrix))
    values, x = eigen.leading_eigenvectors(matrix, k)
    size = max(np.abs(matrix).max() * len(matrix), 1.0)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=0, atol=1e-13 * size)
    assert np.allclose(matrix @ x, x * values, rtol=0, atol=1e-13 * size)
    assert np.allclose(x.T @ x, np.eye(k), rtol=0, atol=1e-12)


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(7, data[0].tolist(), "x"), (None, [0.0] * 8, None)]
    odd = [None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("-inf")] * 8, [1e30] * 8, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, "odd") for i, v in enumerate(odd)], SCHEMA).repartition(3)
    got = whitening.whiten(table, components=6).collect()

    x = np.array([np.floor(64 * np.array(v, dtype=float)).astype(int) + 1_000_000 for _, v, _ in rows])
    n, total = len(x), x.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(axis=0)) @ basis / np.sqrt(values))[:, ::-1][:, :6]
    places = {}
    for (i, _, _), w, d in zip(rows, want, ((n * x - total) ** 2).sum(axis=1)):
        places.setdefault(i, []).append((d, w))
    assert len(got) == n and {r.vec_id for r in got} == set(places)
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert np.allclose(r.explained, values[::-1][:6] / values.sum())
        assert any(r.deviation == d and np.allclose(np.abs(r.whitened), np.abs(w), atol=1e-6) for d, w in places[r.vec_id])
    white = np.array([r.whitened for r in got])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(6), atol=1e-9)


def test_few_equal_and_no_vectors(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0, 2.0], "") for i in range(5)], SCHEMA)
    assert {len(r.whitened) for r in whitening.whiten(flat).collect()} == {1}
    same = whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(3)], SCHEMA)).collect()
    assert [(r.whitened, r.deviation, r.n) for r in same] == [([], 0, 3)] * 3
    assert whitening.whiten(spark.createDataFrame([(1, None, "")], SCHEMA)).collect() == []


def test_distances_beyond_a_long():
    x = np.array([[2**37, 0], [0, 0], [5, 5]])
    got = whitening.squared_distance(x, 3, [2**37 + 5, 5])
    assert got == [None, None, None]
    small = np.array([[3_000_000_000, 0]] * 2 + [[0, 0]])
    assert whitening.squared_distance(small[:1], 1, [0, 0]) == [9 * 10**18]
