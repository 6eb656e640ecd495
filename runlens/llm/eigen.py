"""Leading eigenpairs of a symmetric matrix, in double precision.

Householder reflections make the matrix tridiagonal, bisection on the number of
eigenvalues below a point (Sturm counts) finds the largest ones, and inverse
iteration their vectors. Vectors of close eigenvalues are kept orthogonal.
"""

from __future__ import annotations

import numpy as np

CLOSE = 1e-3  # eigenvalues nearer than this share of the matrix norm form a cluster
EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal q with a = q t q'."""
    a, q = a.astype(float), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        first = a[k + 1:, k] - 2 * v * (v @ a[k + 1:, k])
        a[k + 1:, k] = a[k, k + 1:] = first
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(d: np.ndarray, e: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each x."""
    tiny = EPS * EPS * max(np.abs(d).max(), np.abs(e).max(initial=0), np.finfo(float).tiny / EPS ** 3)
    below, pivot = np.zeros(len(x), int), np.ones(len(x))
    for i, value in enumerate(d):
        pivot = value - x - (e[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_values(d: np.ndarray, e: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling."""
    radius = np.abs(np.append(e, 0)) + np.abs(np.insert(e, 0, 0))
    low, high = np.full(k, (d - radius).min()), np.full(k, (d + radius).max())
    place = len(d) - 1 - np.arange(k)
    widest = 2 * EPS * max(abs(low[0]), abs(high[0]))
    low, high = low - widest, high + widest
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= widest / 2)).all():
            return middle
        smaller = count_below(d, e, middle) > place
        low, high = np.where(smaller, low, middle), np.where(smaller, middle, high)


def solve_shifted(d: np.ndarray, e: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """x with (t - shift) x = right, by elimination with row exchanges."""
    diag, up, up2, b = (d - shift).tolist(), [*e.tolist(), 0.0], [0.0] * len(d), right.tolist()
    for i in range(len(d) - 1):
        this, below = (diag[i], up[i], 0.0), (float(e[i]), diag[i + 1], up[i + 1])
        if abs(below[0]) > abs(this[0]):
            this, below = below, this
            b[i], b[i + 1] = b[i + 1], b[i]
        diag[i], up[i], up2[i] = this[0] or tiny, this[1], this[2]
        share = below[0] / diag[i]
        diag[i + 1], up[i + 1] = below[1] - share * this[1], below[2] - share * this[2]
        b[i + 1] -= share * b[i]
    x = [0.0] * (len(d) + 2)
    for i in range(len(d) - 1, -1, -1):
        x[i] = (b[i] - up[i] * x[i + 1] - up2[i] * x[i + 2]) / (diag[i] if abs(diag[i]) > tiny else tiny)
    return np.array(x[:len(d)])


def leading_pairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = np.abs(a).max(initial=0)
    if not size or not k:
        return np.zeros(k), np.eye(len(a))[:, :k]
    d, e, q = tridiagonal(a / size)
    values, norm = largest_values(d, e, k), max(np.abs(d).max(), np.abs(e).max(initial=0))
    rng, vectors = np.random.default_rng(0), np.zeros((len(d), k))
    for j, value in enumerate(values):
        cluster = vectors[:, [i for i in range(j) if values[i] - value <= CLOSE * norm]]
        x = rng.standard_normal(len(d))
        for _ in range(4):
            x = solve_shifted(d, e, value, x / np.linalg.norm(x), EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= cluster @ (cluster.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    return values * size, q @ vectors
