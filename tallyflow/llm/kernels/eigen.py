"""Eigendecomposition of a positive semidefinite matrix via its Cholesky factor.

With `matrix = L @ L.T`, rotating pairs of columns of `L` preserves that product. Once the columns are
orthogonal, their squared norms are the eigenvalues and their directions the eigenvectors (Veselic and Hari, 1989).
Small eigenvalues keep their relative accuracy even if the dimensions differ in scale by many orders of magnitude.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Relative residual variance below this many epsilons per dimension is treated as rounding noise.
_NOISE_EPSILONS = 32
# Jacobi's method converges quadratically, and takes about ten sweeps.
_MAX_SWEEPS = 60
# Approximate number of elements rotated per batch, sized to fit in the CPU cache.
_MAX_BATCH_ELEMENTS = 49_152


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalise(pivoted_cholesky(matrix))
    eigenvalues = np.vecdot(columns, columns)
    order = np.argsort(-eigenvalues, kind="stable")
    axes = columns[order] / np.sqrt(eigenvalues[order, None])
    return (
        eigenvalues[order],
        axes
        * np.where(axes.max(axis=1, initial=0) < -axes.min(axis=1, initial=0), -1, 1)[
            :, None
        ],
    )


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor, triangular in pivot order, such that `factor.T @ factor` equals `matrix`.

    Each step pivots on the dimension with the largest residual variance. The number of steps is the matrix rank.
    """
    size = len(matrix)
    residuals = matrix.diagonal().copy()
    noise_floor = _NOISE_EPSILONS * size * _EPSILON * residuals
    factor = np.zeros((size, size))
    is_pivoted = np.zeros(size, bool)
    for rank in range(size):
        candidates = np.where(~is_pivoted & (residuals > noise_floor), residuals, 0)
        if not candidates.any():
            return factor[:rank]
        pivot = candidates.argmax()
        factor[rank] = np.where(
            is_pivoted, 0, matrix[pivot] - factor[:rank, pivot] @ factor[:rank]
        ) / np.sqrt(residuals[pivot])
        residuals -= factor[rank] ** 2
        is_pivoted[pivot] = True
    return factor


def orthogonalise(vectors: np.ndarray) -> np.ndarray:
    """Orthogonalise the rows with one-sided Jacobi rotations, applied to batches of disjoint pairs."""
    vectors, tolerance = vectors.copy(), 2 * np.sqrt(vectors.shape[1]) * _EPSILON
    num_batches = 1 + vectors.size // _MAX_BATCH_ELEMENTS
    for _ in range(_MAX_SWEEPS):
        batches = (
            batch
            for pairs in _round_robin_pairs(len(vectors))
            for batch in np.array_split(pairs, num_batches)
        )
        if not sum(_rotate(vectors, pairs, tolerance) for pairs in batches):
            return vectors
    raise ArithmeticError(
        f"The Jacobi rotations did not converge in {_MAX_SWEEPS} sweeps"
    )


def _rotate(vectors: np.ndarray, pairs: np.ndarray, tolerance: float) -> int:
    """Orthogonalise each row pair in place using the smaller rotation angle. Return the number of pairs rotated."""
    row_pairs = vectors[pairs]
    a, b = row_pairs[:, 0], row_pairs[:, 1]
    aa = np.vecdot(a, a)
    bb = np.vecdot(b, b)
    ab = np.vecdot(a, b)
    needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    if needs_rotation.any():
        cotangent = (bb - aa) / (2 * np.where(needs_rotation, ab, 1))
        tangent = (
            needs_rotation
            * np.copysign(1, cotangent)
            / (np.abs(cotangent) + np.hypot(1, cotangent))
        )
        cosine = 1 / np.hypot(1, tangent)
        sine = cosine * tangent
        vectors[pairs] = (
            np.column_stack([cosine, -sine, sine, cosine]).reshape(-1, 2, 2) @ row_pairs
        )
    return int(needs_rotation.sum())


def _round_robin_pairs(size: int) -> Iterator[np.ndarray]:
    """Yield all pairs of indices below `size`, in rounds of disjoint pairs."""
    indices = np.arange(size + size % 2)
    for _ in range(len(indices) - 1):
        pairs = np.column_stack([indices, indices[::-1]])[: len(indices) // 2]
        yield pairs[pairs.max(axis=1) < size]
        indices[1:] = np.roll(indices[1:], 1)
