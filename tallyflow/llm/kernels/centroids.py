"""Subtree sums in a forest, by centroid decomposition."""

import numpy as np


def subtree_sums(
    parents: np.ndarray, masses: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the rows of `weights` over each node's subtree. A root is its own parent.

    `masses` holds each node's total subtree mass and balances the splits. Every node must add positive mass.
    The nodes with more than half of a tree's mass form a path from the root to the centroid. Removing the
    centroid leaves trees of at most half the mass, and its subtree sum is added to every node on the path.
    """
    parents = parents.copy()
    masses = masses.copy()
    sums = np.zeros_like(weights)
    nodes = np.arange(len(parents))
    roots = _find_roots(parents)
    while masses.any():
        path = np.flatnonzero(2 * masses > masses[roots])
        is_centroid = np.zeros(len(nodes), bool)
        is_centroid[path] = True
        is_centroid[parents[path[parents[path] != path]]] = False

        parents = np.where(is_centroid | is_centroid[parents], nodes, parents)
        new_roots = _find_roots(parents)
        is_detached = is_centroid | (new_roots != roots)
        detached_sums = np.zeros_like(weights)
        detached_masses = np.zeros_like(masses)
        np.add.at(detached_sums, roots[is_detached], weights[is_detached])
        detached_masses[roots[is_centroid]] = masses[is_centroid]

        sums[path] += detached_sums[roots[path]]
        masses[path] -= detached_masses[roots[path]]
        roots = new_roots
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
