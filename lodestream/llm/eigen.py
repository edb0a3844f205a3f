"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits on one machine."""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the largest one are a cluster, whose vectors are
# made orthogonal to each other.
CLUSTER = 1e-3


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: diagonal, off-diagonal, and the unit reflectors that lead back."""
    a = np.array(matrix, dtype=np.float64)
    reflectors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            product = a[k + 1:, k:].T @ v
            a[k + 1:, k] -= 2 * v * product[0]
            half = product[1:] - (product[1:] @ v) * v
            a[k + 1:, k + 1:] -= 2 * (np.outer(v, half) + np.outer(half, v))
        reflectors.append(v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues are less than each value of ``at``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - at - e * e / pivot
        below += pivot < 0
    return below


def largest_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection of their Sturm counts."""
    edges = np.abs(np.concatenate(([0], off))) + np.abs(np.concatenate((off, [0])))
    low = np.full(count, (diagonal - edges).min())
    high = np.full(count, (diagonal + edges).max())
    high += np.finfo(float).eps * np.abs(high) + np.finfo(float).tiny
    # The i-th largest lies above x if at most n - 1 - i eigenvalues are less than x.
    most = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= most
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve for a symmetric tridiagonal matrix with entries of about 1 at most, with row
    exchanges; pivots next to zero count as the least step from 1."""
    n, tiny = len(diagonal), float(np.finfo(float).eps)
    d, right = diagonal.tolist(), right.tolist()
    upper, second = [*off.tolist(), 0.0], [0.0] * n
    for i, low in enumerate(off.tolist()):
        if abs(low) > abs(d[i]):
            # Exchange the two rows, then eliminate.
            factor = d[i] / low
            d[i], upper[i], second[i], d[i + 1], upper[i + 1] = (
                low, d[i + 1], upper[i + 1], upper[i] - factor * d[i + 1], -factor * upper[i + 1])
            right[i], right[i + 1] = right[i + 1], right[i] - factor * right[i + 1]
        else:
            d[i] = d[i] if abs(d[i]) > tiny else tiny
            factor = low / d[i]
            d[i + 1] -= factor * upper[i]
            right[i + 1] -= factor * right[i]
    d[-1] = d[-1] if abs(d[-1]) > tiny else tiny
    out = [0.0] * (n + 2)
    for i in range(n - 1, -1, -1):
        out[i] = (right[i] - upper[i] * out[i + 1] - second[i] * out[i + 2]) / d[i]
    return np.array(out[:n])


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The signs of the vectors are fixed: the entry of the largest size is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, off, reflectors = tridiagonalise(matrix / scale)
    values = largest_values(diagonal, off, count)
    vectors = np.zeros((len(matrix), count))
    random = np.random.default_rng(len(matrix))
    for i, value in enumerate(values):
        near = vectors[:, :i][:, values[:i] - value <= CLUSTER * np.abs(values).max()]
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            x = solve_tridiagonal(diagonal - value, off, x / np.linalg.norm(x))
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= near @ (near.T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return values * scale, vectors * signs
