"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

Solves with complex shifts around an interval, summed by quadrature, project a block of
vectors onto the eigenvectors inside it; Rayleigh-Ritz extracts them.  The signs of a
symmetric factorisation count the eigenvalues on either side of a shift, which chooses
the interval and proves that none was missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

POINTS = 8  # solves in the upper half plane; those below are their conjugates
SPARE = 8  # columns beyond the eigenvalues inside, so that close ones outside don't slow convergence
ROUNDS = 60
HALVINGS = 9  # an interval is so many halvings shorter than the range it is looked for in


def count_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of `a` exceed `shift`, by Sylvester's law of inertia.

    Eliminates by 1 x 1 and 2 x 2 pivots, the largest entry first, so growth stays bounded.
    """
    m = a - shift * np.eye(len(a))
    above = 0
    while len(m):
        n = len(m)
        i = int(np.argmax(np.abs(np.diag(m))))
        r, s = divmod(int(np.argmax(np.abs(m))), n)
        if m[r, s] == 0:
            break
        pivot = [i] if abs(m[i, i]) >= 0.64 * abs(m[r, s]) else [r, s]
        rest = np.delete(np.arange(n), pivot)
        block = m[np.ix_(pivot, pivot)]
        # A 2 x 2 pivot has a negative determinant: one eigenvalue on either side.
        above += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        side = m[np.ix_(rest, pivot)]
        m = m[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return above


def _cut(enough: Callable[[float], bool], low: float, high: float, steps: int) -> tuple[float, float]:
    """Halves the range `steps` times; `enough` holds at its lower end and not at its upper one."""
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if enough(middle) else (low, middle)
    return low, high


def _inside(a: np.ndarray, low: float, high: float, number: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The `number` eigenvalues between `low` and `high` and their vectors, apart from the `known` ones."""
    n = len(a)
    # A little room, so that no eigenvalue lies on the contour.
    centre, radius = (low + high) / 2, (high - low) * 0.52
    shifts = radius * np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    block = np.random.default_rng(0).standard_normal((n, min(n - known.shape[1], number + SPARE)))
    for _ in range(ROUNDS):
        q = np.linalg.qr(block - known @ (known.T @ block))[0]
        block = sum((z * np.linalg.solve((centre + z) * np.eye(n) - a, q.astype(complex))).real for z in shifts) / POINTS
        q = np.linalg.qr(block - known @ (known.T @ block))[0]
        values, mixed = np.linalg.eigh(q.T @ a @ q)
        chosen = np.argsort(-values, kind="stable")[:number]
        vectors = q @ mixed[:, chosen]
        error = np.abs(a @ vectors - vectors * values[chosen]).max()
        if error <= 16 * np.finfo(float).eps and values[chosen[-1]] > low - error:
            return values[chosen], vectors
    raise ArithmeticError("the eigenvectors did not converge")


def leading_eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to k largest positive eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as columns.

    Eigenvalues that rounding can't tell from zero are left out.
    """
    values, vectors = np.zeros(0), np.zeros((len(a), 0))
    size = float(np.abs(a).sum(axis=1).max(initial=0))
    if not size:
        return values, vectors
    a = a / size
    zero = 4 * len(a) * np.finfo(float).eps
    k = min(k, count_above(a, zero))
    high = 1 + 1e-9
    while len(values) < k:
        # All eigenvalues above `high` are known.  A short interval around the next one keeps others well outside.
        low, high = _cut(lambda x: count_above(a, x) > len(values), zero, high, HALVINGS)
        more, their = _inside(a, low, high, count_above(a, low) - len(values), vectors)
        values, vectors, high = np.append(values, more), np.hstack([vectors, their]), low
    return values[:k] * size, vectors[:, :k]
