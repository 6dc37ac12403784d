"""Byte-pair encoding (BPE) merges in cost order: heap-based for one word, or vectorised for many short words."""

from array import array
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from tallyflow.llm.kernels.ragged import lengths_to_offsets

# Each heap entry packs a pair's cost, start offset and length into one integer, from high bits to low.
_COST_SHIFT, _START_SHIFT = 42, 10
_START_MASK, _LENGTH_MASK = 2**32 - 1, 2**10 - 1

_CODE_POINTS = 0x110000
_NEVER, _ABSORBED = 2**62, -1


def merge_symbols(word: str, costs: Mapping[str, int]) -> list[str]:
    """Merge the characters of `word` into pieces, lowest-cost adjacent pair first, breaking ties leftmost first.

    Symbols are indexed by their first character's position. The heap holds every pair that forms a piece; an entry
    is stale once either symbol has been merged into another pair. Uses about 50 bytes of memory per character.
    """
    get_cost, size = costs.get, len(word)
    heap = [
        cost << _COST_SHIFT | position << _START_SHIFT | 2
        for position in range(size - 1)
        if (cost := get_cost(word[position : position + 2])) is not None
    ]
    heapify(heap)
    ends = array("i", range(1, size + 2))
    prev_starts = array("i", range(-1, size))
    while heap:
        entry = heappop(heap)
        start = entry >> _START_SHIFT & _START_MASK
        middle, end = ends[start], start + (entry & _LENGTH_MASK)
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = ends[end]
        if start and (cost := get_cost(word[prev_start:end])) is not None:
            heappush(
                heap,
                cost << _COST_SHIFT | prev_start << _START_SHIFT | end - prev_start,
            )
        if end < size and (cost := get_cost(word[start:next_end])) is not None:
            heappush(
                heap, cost << _COST_SHIFT | start << _START_SHIFT | next_end - start
            )
    return [word[start:end] for start, end in enumerate(ends[:size]) if end]


class MergeTable:
    """Lookup table of mergeable symbol pairs. A character's id is its code point; longer pieces get higher ids."""

    def __init__(self, costs: Mapping[str, int]):
        self._pieces = [piece for piece in costs if len(piece) > 1]
        symbols = {character: ord(character) for character in set("".join(costs))}
        symbols |= {
            piece: symbol for symbol, piece in enumerate(self._pieces, _CODE_POINTS)
        }
        pairs = [
            (left << 32 | right, costs[piece], symbols[piece])
            for piece in self._pieces
            for split in range(1, len(piece))
            if (left := symbols.get(piece[:split])) is not None
            and (right := symbols.get(piece[split:])) is not None
        ]
        table = np.array([*pairs, (_NEVER, _NEVER, _ABSORBED)])
        self._keys, self._costs, self._merged = table[table[:, 0].argsort()].T.copy()

    def text_of(self, symbol: int) -> str:
        return (
            chr(symbol)
            if symbol < _CODE_POINTS
            else self._pieces[symbol - _CODE_POINTS]
        )

    def merge(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word as `merge_symbols` does, and return the concatenated symbol ids and per-word offsets.

        Words with the same symbol count form the rows of a matrix. Each step applies every row's lowest-cost merge,
        then batches those rows with the words one symbol shorter. Runtime is quadratic in word length.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        costs, merged = self._look_up(symbols[:-1], symbols[1:])
        offsets = lengths_to_offsets(lengths)
        indices = np.empty((0, lengths.max(initial=0)), np.int64)
        for width in range(indices.shape[1], 1, -1):
            indices = np.vstack(
                [indices, offsets[:-1][lengths == width, None] + np.arange(width)]
            )
            pair_costs = costs[indices[:, :-1]]
            can_merge = pair_costs.min(axis=1) < _NEVER
            indices = indices[can_merge]
            best = pair_costs.argmin(axis=1)[can_merge]
            rows = np.arange(can_merge.sum())
            symbols[indices[rows, best]], symbols[indices[rows, best + 1]] = (
                merged[indices[rows, best]],
                _ABSORBED,
            )
            indices = indices[np.arange(width) != best[:, None] + 1].reshape(
                -1, width - 1
            )
            for column in (best - 1, best):
                valid_rows = rows[(column >= 0) & (column < width - 2)]
                left = indices[valid_rows, column[valid_rows]]
                right = indices[valid_rows, column[valid_rows] + 1]
                costs[left], merged[left] = self._look_up(symbols[left], symbols[right])
        keep_mask = symbols != _ABSORBED
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge cost and merged symbol id for each pair."""
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return (
            np.where(self._keys[indices] == keys, self._costs[indices], _NEVER),
            self._merged[indices],
        )
