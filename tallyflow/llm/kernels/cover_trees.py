"""Cover trees (Beygelzimer, Kakade and Langford, 2006) over unit vectors, with dual-tree traversal.

Vectors are compared by the chord distance between their unit vectors, `sqrt(2 - 2 cos)`, which is a metric.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyflow.llm.kernels.ragged import bounded_slices, concat_ranges, run_offsets

# Exceeds the rounding error of any distance. A bound is applied only if it holds by at least this margin.
TOLERANCE = 1e-5

_CENTRE_BATCH_SIZE = 128
_MAX_BATCH_ELEMENTS = 2**20
# With at least this many child pairs, one matrix product is cheaper than gathering the vectors of each pair.
_WIDE = 256


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to chord distance."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled losslessly to avoid overflow and underflow when squared, and their norms."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise the vectors to unit length."""
    vectors, norms = rescale(vectors)
    return vectors / norms[:, None]


def assign_centres(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of a centre within `radius` of each unit vector.

    Centres are more than `radius` apart, and vector 0 is always a centre.
    """
    centres = np.empty(len(unit_vectors), np.int64)
    pending = np.arange(len(unit_vectors))
    while len(pending):
        candidates = pending[:_CENTRE_BATCH_SIZE]
        is_near = (
            unit_vectors[candidates] @ unit_vectors[pending].T >= 1 - radius**2 / 2
        )
        np.fill_diagonal(is_near, True)
        is_centre = np.ones(len(candidates), bool)
        for position in np.flatnonzero(is_near[:, : len(candidates)].sum(axis=1) > 1):
            if is_centre[position]:
                is_centre[position + 1 :] &= ~is_near[
                    position, position + 1 : len(candidates)
                ]
        is_near = is_near[is_centre]
        is_covered = is_near.any(axis=0)
        centres[pending[is_covered]] = candidates[is_centre][
            is_near[:, is_covered].argmax(axis=0)
        ]
        pending = pending[~is_covered]
    return centres


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree rooted at node 0.

    Node `i` holds `sizes[i]` points of `order` starting at `starts[i]`. The first is its centre, and all lie within
    `radii[i]` of it. Its children cover them with balls of at most half the radius of its own level, and the first
    child shares its centre. A leaf holds one point and is its own child.
    """

    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "CoverTree":
        unit_vectors = to_unit_vectors(vectors)
        order = np.arange(len(vectors))
        extents, node_attrs = [(0, len(vectors))], []
        for node, (start, size) in enumerate(extents):
            if size == 1:
                node_attrs.append((0.0, node, 1))
                continue
            members = order[start : start + size]
            radius = float(
                chord_distance(unit_vectors[members] @ unit_vectors[members[0]]).max()
            )
            # Skip levels at which the centre alone covers every point.
            child_radius = 2.0 ** np.floor(np.log2(max(radius - TOLERANCE, TOLERANCE)))
            centres = (
                assign_centres(unit_vectors[members], child_radius)
                if radius > 2 * TOLERANCE
                else np.arange(size)
            )
            by_centre = np.argsort(centres, kind="stable")
            members[:], runs = members[by_centre], run_offsets(centres[by_centre])
            node_attrs.append((radius, len(extents), len(runs) - 1))
            extents += zip((start + runs[:-1]).tolist(), np.diff(runs).tolist())
        return cls(
            order, *map(np.array, zip(*extents)), *map(np.array, zip(*node_attrs))
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each node's centre point."""
        return self.order[self.starts[nodes]]

    def points(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated point indices of `nodes`."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]


class DualTraversal:
    """A dual-tree join or self-join that finds all point pairs with cosine similarity of at least `threshold`."""

    def __init__(
        self,
        trees: tuple[CoverTree, CoverTree],
        vectors: tuple[np.ndarray, np.ndarray],
        threshold: float,
    ):
        self._left, self._right = trees
        (self._left_vectors, self._left_norms), (
            self._right_vectors,
            self._right_norms,
        ) = map(rescale, vectors)
        self._threshold = threshold
        self._reach = chord_distance(threshold)

    def linked_nodes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield node pairs in which every left point matches every right point.

        Each matching point pair is in exactly one node pair. A self-join reports each pair in one order only and
        matches each point to itself. Node pairs are pruned or accepted whole as soon as their covering radii allow.
        """
        stack = [self._children(np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            if (pairs := next(stack[-1], None)) is None:
                stack.pop()
                continue
            left, right, cosines = pairs
            distances, margins = (
                chord_distance(cosines),
                self._left.radii[left] + self._right.radii[right] + TOLERANCE,
            )
            is_candidate = distances - margins <= self._reach
            if self._left is self._right:
                is_candidate &= self._left.starts[left] <= self._right.starts[right]
            left, right, cosines, distances, margins = (
                array[is_candidate]
                for array in np.broadcast_arrays(
                    left, right, cosines, distances, margins
                )
            )
            is_leaf_pair = (self._left.sizes[left] == 1) & (
                self._right.sizes[right] == 1
            )
            points_match = (cosines >= self._threshold) | (
                (left == right) & (self._left is self._right)
            )
            all_match = np.where(
                is_leaf_pair, points_match, distances + margins <= self._reach
            )
            yield left[all_match], right[all_match]
            if (should_expand := ~all_match & ~is_leaf_pair).any():
                stack.append(self._children(left[should_expand], right[should_expand]))

    def _children(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the child pairs of these node pairs and their centres' cosine similarities, in bounded batches."""
        left_starts = self._left.first_children[left]
        left_counts = self._left.child_counts[left]
        right_starts = self._right.first_children[right]
        right_counts = self._right.child_counts[right]
        pair_counts = left_counts * right_counts
        for pair in np.flatnonzero(pair_counts >= _WIDE):
            rows = left_starts[pair] + np.arange(left_counts[pair])
            columns = right_starts[pair] + np.arange(right_counts[pair])
            for row_batch in np.array_split(
                rows, 4 * pair_counts[pair] // _MAX_BATCH_ELEMENTS + 1
            ):
                a = self._left.centres(row_batch)
                b = self._right.centres(columns)
                products = self._left_vectors[a] @ self._right_vectors[b].T
                yield row_batch[:, None], columns, products / np.outer(
                    self._left_norms[a], self._right_norms[b]
                )

        narrow = np.flatnonzero(pair_counts < _WIDE)
        for batch in bounded_slices(
            pair_counts[narrow], _MAX_BATCH_ELEMENTS // self._left_vectors.shape[1]
        ):
            pairs = np.repeat(narrow[batch], pair_counts[narrow[batch]])
            row, column = np.divmod(
                concat_ranges(np.zeros_like(narrow[batch]), pair_counts[narrow[batch]]),
                right_counts[pairs],
            )
            rows = left_starts[pairs] + row
            columns = right_starts[pairs] + column
            a = self._left.centres(rows)
            b = self._right.centres(columns)
            products = np.einsum(
                "ij,ij->i", self._left_vectors[a], self._right_vectors[b]
            )
            yield rows, columns, products / (self._left_norms[a] * self._right_norms[b])
