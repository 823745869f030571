"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

The pivots of an LDLᵀ factorization of ``V - s I`` have the signs of its eigenvalues, so
they count how many eigenvalues of ``V`` lie above ``s``. Halving intervals by these counts
isolates each eigenvalue, Rayleigh quotient iteration finds it to machine precision, and
two more counts certify that it has the number it is given.
"""

from __future__ import annotations

import numpy as np

# Where pivots of two rows become more stable than pivots of one.
PIVOT_RATIO = (1 + 17**0.5) / 8
# Relative width at which eigenvalues count as equal.
EQUAL = 1e-13
MAX_STEPS = 60


def count_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``v`` are greater than ``shift``."""
    rest = v - shift * np.eye(len(v))
    above = 0
    while len(rest):
        column = np.abs(rest[:, 0])
        first, column[0] = column[0], 0
        largest = column.max()
        if largest == 0:
            above += rest[0, 0] > 0
            rest = rest[1:, 1:]
            continue
        pivot = [0]
        if first < PIVOT_RATIO * largest:
            other = int(column.argmax())
            row = np.abs(rest[:, other])
            own, row[other] = row[other], 0
            if first * row.max() < PIVOT_RATIO * largest**2:
                pivot = [other] if own >= PIVOT_RATIO * row.max() else [0, other]
        block = rest[np.ix_(pivot, pivot)]
        # A pivot of two rows is only taken where it has one eigenvalue of each sign.
        above += 1 if len(pivot) == 2 else block[0, 0] > 0
        side = np.delete(rest[:, pivot], pivot, axis=0)
        rest = np.delete(np.delete(rest, pivot, axis=0), pivot, axis=1) - side @ np.linalg.solve(block, side.T)
    return int(above)


def _solve(v: np.ndarray, shift: float, x: np.ndarray) -> np.ndarray:
    """``x`` through the inverse of ``v - shift I``, at length one."""
    size = np.abs(v).sum(axis=1).max()
    while True:
        try:
            y = np.linalg.solve(v - shift * np.eye(len(v)), x)
        except np.linalg.LinAlgError:
            y = np.full(len(v), np.inf)
        if np.isfinite(y).all() and y.any():
            y /= np.abs(y).max()
            return y / np.linalg.norm(y)
        shift += size * np.finfo(float).eps


def _iterate(v: np.ndarray, low: float, high: float, found: np.ndarray, error: float) -> tuple[float, np.ndarray, float]:
    """An eigenvalue near the middle of an interval, its vector and what is left of the equation.

    ``found`` holds earlier eigenvectors as columns; the result is orthogonal to them. Steps
    go on until rounding, of at most ``error``, keeps them from getting closer.
    """

    def apart(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - found @ (found.T @ x)
        return x / np.linalg.norm(x)

    x = apart(np.random.default_rng(len(v)).standard_normal(len(v)))
    for _ in range(3):
        x = apart(_solve(v, (low + high) / 2, x))
    best = (0.0, x, np.inf)
    for _ in range(MAX_STEPS):
        value = x @ v @ x
        left = np.linalg.norm(v @ x - value * x)
        if best[2] <= error and left >= best[2] / 2:
            break
        best = min(best, (value, x, left), key=lambda found: found[2])
        x = apart(_solve(v, value, x))
    return best


def leading_eigenpairs(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues of a covariance matrix, falling, and unit vectors as columns.

    Only eigenvalues above the rounding errors of the matrix are returned. Equal ones get
    any orthogonal vectors of their space.
    """
    size = float(np.abs(v).sum(axis=1).max()) if len(v) else 0.0
    if not size:
        return np.zeros(0), np.zeros((len(v), 0))
    error = len(v) * np.finfo(float).eps * size
    counts = {error: count_above(v, error), size + error: 0}
    values, vectors = np.zeros(0), np.zeros((len(v), 0))

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(v, shift)
        return counts[shift]

    for number in range(1, min(most, counts[error]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number and s > low)
            together = high - low <= EQUAL * size
            if together or (counts[low] == number and counts[high] == number - 1):
                value, vector, left = _iterate(v, low, high, vectors, error)
                room = 2 * (left + error)
                if left <= error and low - room <= value <= high + room and count(value - room) >= number > count(value + room):
                    break
                if together:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
            count((low + high) / 2)
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors
