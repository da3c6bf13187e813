"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

The spectrum is cut into intervals that hold few eigenvalues each. For an interval, complex shifted
solves at the nodes of a quadrature around it project a few vectors onto its eigenvectors, and a
Rayleigh-Ritz step on the projected vectors gives them one by one. Inertia counts tell how many
eigenvalues an interval holds, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_NODES = 8
_ROUNDS = 6


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix (its inertia).

    A shift that makes a pivot vanish lies on an eigenvalue, or as good as on one, and is moved down a little.
    """
    scale = np.abs(matrix).max()
    for move in range(50):
        rest = matrix - (shift - move * 1e-11 * scale) * np.eye(len(matrix))
        above = 0
        while len(rest):
            k = int(np.abs(np.diagonal(rest)).argmax())
            pivot = rest[k, k]
            if abs(pivot) < 1e-13 * scale:
                break
            above += pivot > 0
            column = np.delete(rest[k], k)
            rest = np.delete(np.delete(rest, k, 0), k, 1) - np.outer(column, column / pivot)
        else:
            return int(above)
    raise ArithmeticError(f"no inertia count near {shift}")


def _intervals(matrix: np.ndarray, low: float, high: float, wanted: int, most: int) -> Iterator[tuple[float, float, int]]:
    """Intervals from the top down with their numbers of eigenvalues, until ``wanted`` are covered."""
    waiting = [(low, high, eigenvalues_above(matrix, low), 0)]
    while waiting and wanted > 0:
        a, b, above_a, above_b = waiting.pop()
        inside = above_a - above_b
        if inside > most and b - a > 1e-6 * high:
            middle = (a + b) / 2
            above = eigenvalues_above(matrix, middle)
            waiting += [(a, middle, above_a, above), (middle, b, above, above_b)]
        elif inside:
            wanted -= inside
            yield a, b, inside


def _eigenpairs_between(matrix: np.ndarray, a: float, b: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``a`` and ``b`` with their unit eigenvectors."""
    size, norm = len(matrix), np.abs(matrix).sum(axis=0).max()
    nodes, weights = np.polynomial.legendre.leggauss(_NODES)
    turns = np.exp(0.5j * np.pi * (1 - nodes))  # the upper half of the contour; the lower half is its mirror image
    radius = (b - a) / 2
    width = min(size, 2 * inside + 8)
    draw = np.random.Generator(np.random.PCG64(size))
    basis = draw.standard_normal((size, width))
    while True:
        for _ in range(_ROUNDS):
            if width < size:
                projected = np.zeros_like(basis)
                for turn, weight in zip(turns, weights):
                    shifted = ((a + b) / 2 + radius * turn) * np.eye(size) - matrix
                    projected += weight / 2 * (radius * turn * np.linalg.solve(shifted, basis.astype(complex))).real
                basis = projected
            frame = np.linalg.qr(basis)[0]
            values, turned = np.linalg.eigh(frame.T @ matrix @ frame)
            basis = frame @ turned
            found = np.flatnonzero((values > a) & (values <= b))
            error = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
            if len(found) == inside and error <= 1e-14 * norm:
                return values[found], basis[:, found]
        if width == size:  # the whole space: eigenvalues on the border itself decide by rank
            found = np.argsort(np.abs(values - (a + b) / 2))[:inside]
            return values[found], basis[:, found]
        width = min(size, 2 * width)
        basis = np.hstack([basis, draw.standard_normal((size, width - basis.shape[1]))])


def leading_eigenpairs(matrix: np.ndarray, count: int, least: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    For a positive semidefinite matrix. Eigenvalues up to ``least`` times the trace count as zero and
    are left out, so there may be fewer. Each vector's largest entry is positive.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    high = 1.001 * np.abs(matrix).sum(axis=0).max()
    pairs = [_eigenpairs_between(matrix, *part) for part in _intervals(matrix, least * trace, high, count, 8)]
    if not pairs:
        return np.empty(0), np.empty((len(matrix), 0))
    values, vectors = np.concatenate([p[0] for p in pairs]), np.hstack([p[1] for p in pairs])
    order = np.argsort(-values)[:count]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
