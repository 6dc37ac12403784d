"""Batched BK-trees (Burkhard and Keller, 1973) over 64-bit values.

The children of a node are keyed by their Hamming distance to it. Nodes are stored in breadth-first order, with
siblings sorted by distance. Each node has an `edges` bitmask with bit `d - 1` set if it has a child at distance `d`.
"""

from collections.abc import Iterator

import numpy as np

from tallyflow.llm.kernels.ragged import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    run_offsets,
)

_BITS = 64
# Entry `d` selects the edges of distance `d` or less.
_DISTANCE_MASKS = np.array(
    [2**distance - 1 for distance in range(_BITS + 1)], np.uint64
)
_VISIT_BATCH_SIZE = 2**16


def build(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per row and return `nodes` and `edges`, both indexed by the input `offsets`.

    Each row must be non-empty and contain distinct values.
    """
    tree_ids = element_row_indices(offsets)
    edges = np.zeros(len(values), np.uint64)
    levels = [offsets[:-1]]
    pending = np.delete(np.arange(len(values)), offsets[:-1])
    parents = offsets[tree_ids[pending]]
    while len(pending):
        distances = np.bitwise_count(values[pending] ^ values[parents])
        order = np.lexsort((distances, np.cumsum(np.diff(parents, prepend=-1) != 0)))
        pending = pending[order]
        parents = parents[order]
        distances = distances[order]
        # In each (parent, distance) group, the first value becomes the child and the rest its descendants.
        runs = run_offsets(parents, distances)
        run_starts = runs[:-1]
        np.bitwise_or.at(
            edges,
            parents[run_starts],
            np.uint64(1) << (distances[run_starts] - 1).astype(np.uint64),
        )
        levels.append(pending[run_starts])
        pending = np.delete(pending, run_starts)
        parents = np.repeat(levels[-1], np.diff(runs) - 1)
    by_level = np.concatenate(levels)
    order = by_level[np.argsort(tree_ids[by_level], kind="stable")]
    return values[order], edges[order]


def search(
    nodes: np.ndarray,
    edges: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree for nodes within `radius`, yielding bounded batches of (query indices, node indices).

    From a node at distance `d`, only the edges from `d - radius` to `d + radius` can lead to a match.
    """
    first_children = (
        lengths_to_offsets(np.bitwise_count(edges).astype(np.int64))[:-1]
        + element_row_indices(offsets)
        + 1
    )
    stack = [(np.arange(len(queries)), offsets[tree_ids])]
    while stack:
        query_ids, node_ids = stack.pop()
        if len(node_ids) > _VISIT_BATCH_SIZE:
            stack += zip(np.array_split(query_ids, 2), np.array_split(node_ids, 2))
            continue
        distances = np.bitwise_count(queries[query_ids] ^ nodes[node_ids]).astype(
            np.int64
        )
        yield query_ids[distances <= radius], node_ids[distances <= radius]
        skip_counts = np.bitwise_count(
            edges[node_ids] & _DISTANCE_MASKS.take(distances - radius - 1, mode="clip")
        ).astype(np.int64)
        visit_counts = (
            np.bitwise_count(
                edges[node_ids] & _DISTANCE_MASKS.take(distances + radius, mode="clip")
            )
            - skip_counts
        )
        if visit_counts.any():
            stack.append(
                (
                    np.repeat(query_ids, visit_counts),
                    concat_ranges(first_children[node_ids] + skip_counts, visit_counts),
                )
            )
