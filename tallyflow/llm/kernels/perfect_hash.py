"""Minimal perfect hash function based on multi-level bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass

import numpy as np

from tallyflow.llm.kernels.hashing import mix
from tallyflow.llm.kernels.ragged import lengths_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps `n` distinct 64-bit keys one-to-one to `0, ..., n - 1`, using about five bits per key.

    Each key sets a bit in the first level where it does not collide with another remaining key. Its slot is the
    number of set bits before that bit. `levels` holds offsets into `words`, and `ranks` holds the number of set
    bits before each word.
    """

    levels: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if (np.diff(np.sort(keys)) == 0).any():
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            num_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        words = np.concatenate([np.zeros(0, np.uint64), *levels])
        ranks = lengths_to_offsets(np.bitwise_count(words).astype(np.int64))[
            :-1
        ].astype(np.uint32)
        return cls(
            lengths_to_offsets(np.array([len(level) for level in levels], np.int64)),
            words,
            ranks,
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or an arbitrary slot, so callers must check a fingerprint."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, num_words in enumerate(np.diff(self.levels)):
            positions = _bit_positions(keys[pending], level, 64 * num_words)
            idx = self.levels[level] + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            hit = self.words[idx] & mask != 0
            slots[pending[hit]] = (
                self.ranks[idx]
                + np.bitwise_count(self.words[idx] & (mask - np.uint64(1)))
            )[hit]
            pending = pending[~hit]
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix(keys.view(np.uint64), level) % np.uint64(num_bits)).view(np.int64)
