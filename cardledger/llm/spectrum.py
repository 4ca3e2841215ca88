"""Leading eigenvalues of a symmetric matrix, each found by its number.

Subtracting a shift from the diagonal and factoring into L D L' leaves as many positive
pivots as there are eigenvalues above the shift. Such counts cut the axis until an interval
holds one wanted eigenvalue; Rayleigh quotient iteration then converges to it cubically, and
counts just below and above the result certify its number.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues.

    Reflections keep the number of positive pivots at every shift and make a count linear in
    the dimensions.
    """
    rest, diagonal, side = matrix.astype(float), [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror, rest = rest[1:, 0].copy(), rest[1:, 1:]
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        side.append(-length)
        if length:
            mirror[0] += length
            mirror *= np.sqrt(2) / np.linalg.norm(mirror)
            image = rest @ mirror
            image -= (mirror @ image) / 2 * mirror
            rest = rest - np.outer(mirror, image) - np.outer(image, mirror)
    return np.array([*diagonal, *rest.ravel()]), np.array(side)


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix."""
    least = np.finfo(float).tiny + _EPSILON**2 * float(np.max(np.abs(diagonal), initial=0))
    above, pivot = 0, 1.0
    for entry, square in zip(diagonal.tolist(), [0.0, *np.square(side).tolist()], strict=True):
        pivot = entry - shift - square / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance matrix in falling order, and their unit vectors as rows.

    There are up to ``most``; directions without variance have none. Equal eigenvalues get
    orthogonal vectors of their common space.
    """
    size = len(matrix)
    values, vectors = np.empty(0), np.empty((0, size))
    if not size:
        return values, vectors
    diagonal, side = tridiagonal(matrix)
    total = float(np.trace(matrix))
    close = 4 * size * _EPSILON * total
    starts = np.random.default_rng(0)

    def above(shift: float) -> int:
        return count_above(diagonal, side, shift)

    def improved(vector: np.ndarray, shift: float) -> tuple[np.ndarray, float, bool]:
        """The vector after one inverse iteration, its Rayleigh quotient, and whether that is an eigenvalue."""
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + close / 8) * np.eye(size), vector)
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector = vector - vectors.T @ (vectors @ vector)
        vector /= np.linalg.norm(vector)
        image = matrix @ vector
        value = float(vector @ image)
        return vector, value, bool(np.linalg.norm(image - value * vector) <= close)

    for number in range(1, min(most, above(close)) + 1):
        low, high = 0.0, values[-1] + close if len(values) else total + close
        vector, value = starts.standard_normal(size), low
        while True:
            if not low < value < high:
                # Halve the interval until no other eigenvalue, or only equal ones, are in it.
                while True:
                    value = (low + high) / 2
                    low, high = (value, high) if above(value) >= number else (low, value)
                    if above(low) - above(high) <= 1 or high - low <= close:
                        break
                value = (low + high) / 2
            vector, value, found = improved(vector, value)
            if found:
                if above(value - 2 * close) >= number > above(value + 2 * close):
                    break
                value = low
        vector, value, _ = improved(vector, value)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
