"""Suffix sorting and anchor selection using polynomial hashes."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyflow.llm.kernels.ragged import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
)

# Arbitrary odd constants. Hashes are computed modulo 2**64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_COMPARISON_BATCH_BYTES = 2**20
_POSITION_BITS = np.uint64(24)

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Precomputed prefix hashes of `data`, used to hash any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASES[0]):
        self._data = data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.broadcast_to(np.uint64(base), len(data))) * data,
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.broadcast_to(np.uint64(pow(base, -1, 2**64)), len(data))
        )

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of each substring of `length` bytes, mixed so that every byte affects the high bits."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverse_powers[: len(sums)] * np.uint64(HASH_BASES[1])

    def common_extension(
        self, first: np.ndarray, second: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Binary search the hashes for each suffix pair's longest common prefix length, up to `max_length`."""
        sums = self._sums
        first_scale = self._inverse_powers[first]
        second_scale = self._inverse_powers[second]
        start_diff = sums[first] * first_scale - sums[second] * second_scale
        match_lengths = np.zeros(len(first), np.int64)
        remaining = max_length
        while remaining:
            step = (remaining + 1) // 2
            mid = match_lengths + step
            end_diff = (
                sums.take(first + mid) * first_scale
                - sums.take(second + mid) * second_scale
            )
            match_lengths += step * (end_diff == start_diff)
            remaining -= step
        return match_lengths

    def precedes(self, first: np.ndarray, second: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each `first` suffix sorts before `second` within `depth` bytes, barring hash collisions."""
        match_lengths = self.common_extension(first, second, depth - 1)
        return self._data[first + match_lengths] < self._data[second + match_lengths]


def anchor_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, choosing the leftmost on ties."""
    packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        packed = np.minimum(packed[:-step], packed[step:])
        span = span + step
    return packed.view(np.int64) & (2 ** int(_POSITION_BITS) - 1)


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes. Each suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, base: int = HASH_BASES[0]):
        self._hashes = PrefixHashes(data, base)
        self._depth = depth
        self._windows = sliding_window_view(data, depth)

    def sort(
        self, suffixes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `suffixes` sorted within each row, and a mask of those equal to the next suffix in their row.

        Adjacent suffixes are verified byte by byte. If a hash collision has left any out of order, the sort falls
        back to direct byte comparison, so the result is exact.
        """
        non_last = np.delete(np.arange(len(suffixes)), offsets[1:] - 1)
        sorted_suffixes = merge_sort(
            suffixes, offsets, lambda a, b: self._hashes.precedes(a, b, self._depth)
        )
        diffs = self._compare_bytes(
            sorted_suffixes[non_last], sorted_suffixes[non_last + 1]
        )
        if (diffs > 0).any():
            sorted_suffixes = merge_sort(
                suffixes, offsets, lambda a, b: self._compare_bytes(a, b) < 0
            )
            diffs = self._compare_bytes(
                sorted_suffixes[non_last], sorted_suffixes[non_last + 1]
            )
        equals_next = np.zeros(len(suffixes), bool)
        equals_next[non_last] = diffs == 0
        return sorted_suffixes, equals_next

    def _compare_bytes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the byte difference at each suffix pair's first mismatch, or 0 if there is none."""
        diffs = np.empty(len(first), np.int16)
        batch_size = _COMPARISON_BATCH_BYTES // self._depth + 1
        for start in range(0, len(first), batch_size):
            a = first[start : start + batch_size]
            b = second[start : start + batch_size]
            mismatch = (self._windows[a] != self._windows[b]).argmax(axis=1)
            diffs[start : start + batch_size] = (
                self._windows[a, mismatch].astype(np.int16) - self._windows[b, mismatch]
            )
        return diffs


def merge_sort(
    items: np.ndarray, offsets: np.ndarray, less_than: Comparator
) -> np.ndarray:
    """Sort each row with a stable bottom-up merge sort, vectorised across all merges of the same width."""
    items = items.copy()
    lengths = np.diff(offsets)
    width = 1
    while width < lengths.max(initial=0):
        merge_counts = (lengths + width - 1) // (2 * width)
        rows = element_row_indices(lengths_to_offsets(merge_counts))
        starts = offsets[rows] + 2 * width * concat_ranges(
            np.zeros_like(merge_counts), merge_counts
        )
        _merge(
            items,
            starts,
            width,
            np.minimum(offsets[rows + 1] - starts - width, width),
            less_than,
        )
        width *= 2
    return items


def _merge(
    items: np.ndarray,
    starts: np.ndarray,
    width: int,
    right_lengths: np.ndarray,
    less_than: Comparator,
) -> None:
    """Merge each run of `width` items beginning at `starts` with the following run, in place.

    Column `i` of `ranks` counts the right-run items that sort before the `i`th left-run item. The last column is
    computed first, then the midpoint, then the quartiles and so on. Each binary search is bounded by the
    neighbouring ranks already computed, so the total number of comparisons is linear.
    """

    def search_ranks(
        columns: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        targets = items[(starts[:, None] + columns - 1).ravel()]
        right_starts = np.repeat(starts + width, len(columns))
        low, high = low.flatten(), high.flatten()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_less = less_than(items[right_starts[active] + mid], targets[active])
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low.reshape(-1, len(columns))

    ranks = np.zeros((len(starts), width + 1), np.int64)
    ranks[:, width:] = search_ranks(np.array([width]), ranks[:, 0], right_lengths)
    stride = width // 2
    while stride:
        columns = np.arange(stride, width, 2 * stride)
        ranks[:, columns] = search_ranks(
            columns, ranks[:, columns - stride], ranks[:, columns + stride]
        )
        stride //= 2

    left_positions = starts[:, None] + np.arange(width)
    left_items = items[left_positions]
    right_items = items[concat_ranges(starts + width, right_lengths)]
    right_mask = np.zeros(len(items), bool)
    right_mask[concat_ranges(starts, width + right_lengths)] = True
    right_mask[left_positions + ranks[:, 1:]] = False
    items[left_positions + ranks[:, 1:]], items[right_mask] = left_items, right_items
