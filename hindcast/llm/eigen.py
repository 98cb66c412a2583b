"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections bring the matrix to tridiagonal form. Bisection on
Sturm counts finds single eigenvalues there, inverse iteration their vectors,
and vectors of close eigenvalues are made orthogonal to one another.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Eigenvalues closer than this part of the matrix norm form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """Diagonal, off-diagonal and the reflections (None: nothing to reflect)."""
    a = np.array(matrix, float)
    off, mirrors = np.zeros(max(len(a) - 1, 0)), []
    for k in range(len(a) - 1):
        column = a[k + 1 :, k]
        if not column[1:].any():
            off[k] = column[0]
            mirrors.append(None)
            continue
        off[k] = -np.copysign(np.linalg.norm(column), column[0])
        v = column.copy()
        v[0] -= off[k]
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        mirrors.append(v)
    return np.diag(a).copy(), off, mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues are below each value of ``at``."""
    tiny = np.finfo(float).tiny / EPS
    squares = np.concatenate([[0.0], off**2])
    q = np.ones(len(at))
    below = np.zeros(len(at), int)
    for d, e in zip(diagonal, squares):
        q = d - at - e / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection down to neighbouring numbers."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    edge = 2 * EPS * (np.abs(diagonal) + reach).max() + np.finfo(float).tiny
    low = np.full(k, (diagonal - reach).min() - edge)
    high = np.full(k, (diagonal + reach).max() + edge)
    place = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        under = count_below(diagonal, off, middle) <= place
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def _factor(diagonal: np.ndarray, off: np.ndarray, shift: float, least: float) -> list[tuple]:
    """Elimination of the shifted matrix with row exchanges; one step for each row."""
    n, steps = len(diagonal), []
    row = (diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0)
    for i in range(n - 1):
        below = (off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0)
        swap = abs(below[0]) > abs(row[0])
        if swap:
            row, below = below, row
        pivot = row[0] if abs(row[0]) > least else least
        factor = below[0] / pivot
        steps.append((pivot, row[1], row[2], factor, swap))
        row = (below[1] - factor * row[1], below[2] - factor * row[2], 0.0)
    steps.append((row[0] if abs(row[0]) > least else least, 0.0, 0.0, 0.0, False))
    return steps


def _solve(steps: list[tuple], b: np.ndarray) -> np.ndarray:
    x = b.tolist() + [0.0, 0.0]
    for i, (_, _, _, factor, swap) in enumerate(steps[:-1]):
        if swap:
            x[i], x[i + 1] = x[i + 1], x[i]
        x[i + 1] -= factor * x[i]
    for i in range(len(steps) - 1, -1, -1):
        pivot, first, second, _, _ = steps[i]
        x[i] = (x[i] - first * x[i + 1] - second * x[i + 2]) / pivot
    return np.array(x[:-2])


def leading_eigen(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as columns."""
    diagonal, off, mirrors = tridiagonal(matrix)
    k = min(k, len(diagonal))
    values = largest_values(diagonal, off, k) if k else np.zeros(0)
    norm = max(np.abs(diagonal).max(initial=0), np.abs(off).max(initial=0)) or 1.0
    start = np.random.default_rng(1)
    vectors = np.zeros((len(diagonal), k))
    shift = np.inf
    for j, value in enumerate(values):
        # Equal eigenvalues get slightly different shifts, so that their vectors differ.
        shift = min(value, shift - 10 * EPS * norm)
        steps = _factor(diagonal, off, shift, EPS * norm)
        cluster = [i for i in range(j) if values[i] - value < CLUSTER * norm]
        x = start.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve(steps, x / np.linalg.norm(x))
            for _ in range(2):
                x -= vectors[:, cluster] @ (vectors[:, cluster].T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for i in range(len(mirrors) - 1, -1, -1):
        if mirrors[i] is not None:
            vectors[i + 1 :] -= 2 * np.outer(mirrors[i], mirrors[i] @ vectors[i + 1 :])
    return values, vectors
