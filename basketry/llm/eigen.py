"""Leading eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, bisection with Sturm
counts finds its largest eigenvalues, and inverse iteration their vectors.
Vectors of eigenvalues that lie close together are kept at right angles.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's norm count as one cluster.
_CLUSTER = 1e-3
_ITERATIONS = 5


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and ``q`` with ``matrix = q @ tridiagonal @ q.T``."""
    a, n = np.array(matrix, dtype=np.float64), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are below each value."""
    tiny = np.finfo(np.float64).tiny
    below, pivot = np.zeros(len(at), dtype=int), np.inf
    for d, b in zip(diagonal, np.r_[0, beside]):
        pivot = d - at - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of the tridiagonal matrix, falling."""
    reach = np.abs(np.r_[0, beside]) + np.abs(np.r_[beside, 0])
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(k)  # so many eigenvalues are not above it
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as columns.

    The entry of largest size is positive in each vector.
    """
    k = min(k, len(matrix))
    if not k:
        return np.empty(0), np.empty((len(matrix), 0))
    diagonal, beside, q = tridiagonalise(matrix)
    values = largest_eigenvalues(diagonal, beside, k)
    tridiagonal = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = np.abs(tridiagonal).sum(axis=1).max()
    if norm == 0:
        return values, np.eye(len(matrix))[:, :k]
    random = np.random.default_rng(0)
    vectors = np.empty((len(matrix), k))
    for i, value in enumerate(values):
        first = i
        while first and values[first - 1] - values[first] < _CLUSTER * norm:
            first -= 1
        cluster = vectors[:, first:i]
        # just beside the eigenvalue, so that the matrix can be inverted
        shifted = tridiagonal - (value + (1 + i - first) * np.finfo(np.float64).eps * norm) * np.eye(len(matrix))
        vector = random.standard_normal(len(matrix))
        for _ in range(_ITERATIONS):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    vectors = q @ vectors
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)
    return values, vectors * np.sign(largest)
