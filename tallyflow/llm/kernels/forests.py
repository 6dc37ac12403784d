"""Array-based union-find, used within a task to reduce an edge list to at most one edge per node."""

import numpy as np


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair of `left` and `right` nodes in place.

    On entry and on return, `roots` maps each node to the smallest node in its set.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
