"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

A pattern is the number of items of each size packed into one bin. Runtime depends on the number of distinct
sizes and on the capacity, not on the number of items.
"""

import numpy as np

_EPSILON = 1e-9
# Relative optimality gap: stop when the bin count is within this fraction of the lower bound.
_GAP = 1e-5
_PIVOTS_PER_PRICING = 4


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly `demand[i]` items of each distinct `sizes[i]`."""
    if not len(sizes):
        return []
    patterns, bin_counts = solve_relaxation(sizes, demand, capacity)
    plan, remaining = [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_bins: float) -> None:
        num_bins = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if num_bins > 0:
            plan.append((pattern, num_bins))
            remaining[:] -= num_bins * pattern

    for pattern, max_bins in zip(patterns, bin_counts):
        add_pattern(pattern, max_bins)
    for index in np.argsort(-(bin_counts % 1), kind="stable"):
        add_pattern(patterns[index], round(bin_counts[index] % 1))
    while remaining.any():
        add_pattern(_fill_largest_first(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex. Return the patterns (one per row) and fractional bin counts."""
    # Perturb the demands to prevent cycling through degenerate bases.
    basis, bin_counts = _initial_basis(
        sizes, demand + np.linspace(1e-6, 2e-6, len(sizes)), capacity
    )
    # Avoid `np.linalg.inv`: when multithreaded, it can hang in a process that has forked, e.g. to start Spark.
    inverse = np.eye(len(sizes))
    for row, pattern in enumerate(basis):
        _update_basis_inverse(inverse, _pivot_direction(inverse, pattern), row)
    lower_bound = sizes @ demand / capacity

    # Once no pattern improves the objective, the lower bound equals the bin count, which closes the gap.
    while True:
        prices = inverse.sum(axis=0)
        columns = best_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (columns @ prices).max())
        if bin_counts.sum() <= lower_bound * (1 + _GAP):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            gains = columns @ prices - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            leaving = _pivot(inverse, bin_counts, columns[entering])
            basis[leaving] = columns[entering]
            prices -= gains[entering] * inverse[leaving]
    return basis, bin_counts


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    price_by_size = np.zeros(capacity + 1)
    item_by_size = np.zeros((capacity + 1, len(sizes)))
    price_by_size[sizes], item_by_size[sizes] = np.maximum(prices, 0), np.diag(
        prices > 0
    )
    values = np.zeros(capacity + 1)
    patterns = np.zeros_like(item_by_size)
    for subcapacity in range(1, capacity + 1):
        candidates = values[:subcapacity] + price_by_size[subcapacity:0:-1]
        best = candidates.argmax()
        values[subcapacity], patterns[subcapacity] = (
            candidates[best],
            patterns[best] + item_by_size[subcapacity - best],
        )
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _initial_basis(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return initial patterns and bin counts. Each pattern exhausts one size, so they are linearly independent.

    Each pattern takes the largest remaining size and fills the rest of the bin as tightly as possible. Most corpora
    have many short items to use as filler, so few simplex iterations are needed afterwards.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    bin_counts = np.zeros(len(sizes))
    pending = np.argsort(-sizes)
    while len(pending):
        sizes_desc = sizes[pending].tolist()
        items = [
            sizes_desc[0],
            *_solve_subset_sum(sizes_desc, int(capacity) - sizes_desc[0]),
        ]
        pattern = np.bincount(items, minlength=capacity + 1)[sizes]
        nonzero = np.flatnonzero(pattern)
        row = nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()]
        basis[row], bin_counts[row] = pattern, remaining[row] / pattern[row]
        remaining = np.maximum(remaining - bin_counts[row] * pattern, 0)
        pending = pending[pending != row]
    return basis, bin_counts


def _solve_subset_sum(sizes_desc: list[int], capacity: int) -> list[int]:
    """Choose sizes, with repetition, that have the largest sum not exceeding `capacity`.

    Larger sizes are preferred because small ones are easier to place later. Reachable sums are tracked in a bitset.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for size in sizes_desc:
        while new_sums := reachable << size & capacity_mask & ~reachable:
            reachable |= new_sums
            steps.append((size, new_sums))
    total, selected = reachable.bit_length() - 1, []
    for size, new_sums in reversed(steps):
        if new_sums >> total & 1:
            selected.append(size)
            total -= size
    return selected


def _pivot(inverse: np.ndarray, bin_counts: np.ndarray, column: np.ndarray) -> int:
    """Pivot `column` into the basis, updating `inverse` and `bin_counts` in place, and return the pivot row."""
    direction = _pivot_direction(inverse, column)
    candidate_rows = np.flatnonzero(direction > 1e-7)
    row = candidate_rows[
        (bin_counts[candidate_rows] / direction[candidate_rows]).argmin()
    ]
    step = bin_counts[row] / direction[row]
    bin_counts[:] = np.maximum(bin_counts - step * direction, 0)
    bin_counts[row] = step
    _update_basis_inverse(inverse, direction, row)
    return row


def _pivot_direction(inverse: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Express `column` as a linear combination of the basis patterns."""
    nonzero = np.flatnonzero(column)
    return inverse[:, nonzero] @ column[nonzero]


def _update_basis_inverse(inverse: np.ndarray, direction: np.ndarray, row: int) -> None:
    scaled_row = inverse[row] / direction[row]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
    inverse[affected_rows] -= np.outer(direction[affected_rows], scaled_row)
    inverse[row] = scaled_row


def _fill_largest_first(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily fill one bin, largest size first, from the few items that remain after rounding."""
    pattern = np.zeros_like(remaining)
    free_capacity = capacity
    while len(
        candidates := np.flatnonzero((sizes <= free_capacity) & (pattern < remaining))
    ):
        index = candidates[sizes[candidates].argmax()]
        pattern[index] = min(remaining[index], free_capacity // sizes[index])
        free_capacity -= pattern[index] * sizes[index]
    return pattern
