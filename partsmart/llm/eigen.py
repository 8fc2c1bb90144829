"""Leading eigenvectors of a symmetric matrix: tridiagonal form, Sturm counts, inverse iteration."""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix norm form a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3

STEPS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    a = np.array(matrix, dtype=float)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        if np.linalg.norm(v[1:]) == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (p @ v) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        a[k, k + 1 :] = a[k + 1 :, k]
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each ``x``: the negative terms of its Sturm sequence."""
    least = np.finfo(float).tiny ** 0.5
    term = diagonal[0] - x
    count = (term < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        term = np.where(np.abs(term) < least, -least, term)
        term = d - x - b * b / term
        count += term < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, each by bisection to the last bit."""
    n = len(diagonal)
    radius = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(k, (diagonal - radius).min())
    high = np.full(k, (diagonal + radius).max())
    high += np.abs(high) * 1e-12 + np.finfo(float).tiny
    wanted = n - np.arange(k)  # so many eigenvalues are below anything above the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``(t - shift) x = right`` for every shift and its column, by elimination with row exchanges."""
    n, k = right.shape
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    x = right.copy()
    upper = np.zeros((3, n, k))  # the pivot of each row and the two entries after it
    row = np.stack((diagonal[0] - shifts, np.full(k, beside[0] if n > 1 else 0.0), np.zeros(k)))
    for i in range(n - 1):
        below = np.stack((np.full(k, beside[i]), diagonal[i + 1] - shifts, np.full(k, beside[i + 1] if i + 2 < n else 0.0)))
        swap = np.abs(below[0]) > np.abs(row[0])
        pivot, other = np.where(swap, below, row), np.where(swap, row, below)
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        pivot[0] = np.where(np.abs(pivot[0]) < least, least, pivot[0])
        factor = other[0] / pivot[0]
        x[i + 1] -= factor * x[i]
        upper[:, i] = pivot
        row = np.stack((other[1] - factor * pivot[1], other[2] - factor * pivot[2], np.zeros(k)))
    upper[:, n - 1] = np.where(np.abs(row[0]) < least, least, row[0]), row[1], row[2]
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            x[i] -= upper[1, i] * x[i + 1]
        if i + 2 < n:
            x[i] -= upper[2, i] * x[i + 2]
        x[i] /= upper[0, i]
    return x


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order, and their unit eigenvectors as columns.

    Vectors of equal or close eigenvalues are made orthogonal to each other in
    every step; those of distant ones are orthogonal by themselves.
    """
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(k), np.eye(len(matrix))[:, :k]
    diagonal, beside, basis = tridiagonal(matrix / size)
    values = leading_values(diagonal, beside, k)
    clusters = np.split(np.arange(k), np.flatnonzero(-np.diff(values) > CLUSTER * np.abs(values).max()) + 1)
    x = np.random.default_rng(0).normal(size=(len(matrix), k))
    for _ in range(STEPS):
        x = _solve(diagonal, beside, values, x / np.linalg.norm(x, axis=0))
        for members in clusters:
            x[:, members] = np.linalg.qr(x[:, members] / np.linalg.norm(x[:, members], axis=0))[0]
    return values * size, basis @ x
