"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The pivots of the LDLᵀ factors of A - sI have the signs of A's eigenvalues minus s, so
counting positive pivots tells how many eigenvalues lie above a shift. Counts narrow an
interval down to one eigenvalue, Rayleigh quotient iteration finds it to full precision in a
few steps, and counts on both sides of the result certify its number.
"""

from __future__ import annotations

import numpy as np

#: Shifts counted at a time; each round narrows an interval by this factor.
SHIFTS = 32


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of an orthogonally similar tridiagonal matrix (Householder)."""
    a = a.astype(np.float64).copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length == 0:
            continue
        x /= length
        p = a[k + 1 :, k + 1 :] @ x
        w = 2 * (p - (x @ p) * x)
        a[k + 1 :, k + 1 :] -= np.outer(x, w) + np.outer(w, x)
        a[k + 1 :, k] -= 2 * x * (x @ a[k + 1 :, k])
        a[k, k + 1 :] = a[k + 1 :, k]
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, below: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues of the tridiagonal matrix are larger: positive pivots of LDLᵀ."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], below**2, strict=True):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - shifts - b / pivot
        count += pivot > 0
    return count


def _refine(a: np.ndarray, shift: float, found: np.ndarray, unit: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, orthogonal to the vectors found before."""
    v = np.random.default_rng(len(found)).standard_normal(len(a))
    best = (np.inf, shift, v)
    for step in range(30):
        try:
            v = np.linalg.solve(a - shift * np.eye(len(a)), v)
        except np.linalg.LinAlgError:
            shift += unit
            continue
        for _ in range(2):
            v = v / np.linalg.norm(v)
            v = v - found.T @ (found @ v)
        v /= np.linalg.norm(v)
        value = float(v @ a @ v)
        residual = float(np.linalg.norm(a @ v - value * v))
        if residual >= best[0] / 2 and best[0] < 64 * unit:
            break
        if residual < best[0]:
            best = (residual, value, v)
        if step >= 2:  # the first steps keep the shift, so that the iteration settles on the nearest eigenvalue
            shift = value
    return best[1], best[2]


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order and their unit vectors, one a row.

    Repeated eigenvalues get orthogonal vectors. Fails if the counts don't confirm a number.
    """
    scale = float(np.abs(a).max(initial=0))
    if scale == 0:
        return np.zeros(min(k, len(a))), np.eye(len(a))[:k]
    a = a / scale
    diagonal, below = tridiagonal(a)
    reach = np.abs(np.concatenate(([0.0], below))) + np.abs(np.concatenate((below, [0.0])))
    low, high = float(np.min(diagonal - reach)), float(np.max(diagonal + reach))
    unit = np.finfo(float).eps * max(abs(low), abs(high)) * len(a)
    low, high = low - unit, high + unit
    values, vectors = [], np.zeros((0, len(a)))
    for number in range(1, min(k, len(a)) + 1):
        left, right = low, high
        while True:
            shifts = np.linspace(left, right, SHIFTS + 2)
            counts = count_above(diagonal, below, shifts)
            at = int(np.flatnonzero(counts >= number)[-1]) if (counts >= number).any() else 0
            left, right = float(shifts[at]), float(shifts[min(at + 1, SHIFTS + 1)])
            alone = counts[at] == number and counts[min(at + 1, SHIFTS + 1)] == number - 1
            narrow = right - left <= 4 * unit
            if alone or narrow:
                value, vector = _refine(a, (left + right) / 2, vectors, unit)
                if narrow or left <= value <= right:
                    break
        margin = 16 * unit
        above = count_above(diagonal, below, np.array([value - margin, value + margin]))
        if not above[0] >= number > above[1]:
            raise ArithmeticError(f"eigenvalue {number} isn't certain: {above[1]} to {above[0]} lie above {value}")
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values) * scale, vectors
