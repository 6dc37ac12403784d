"""Improved consistent weighted sampling (ICWS), following the notation of Ioffe (2010)."""

import numpy as np

from tallyflow.llm.kernels.hashing import mix
from tallyflow.llm.kernels.ragged import run_offsets

_UNIFORM_BITS = 21


def weighted_minhash_signatures(
    rows: np.ndarray,
    term_ids: np.ndarray,
    weights: np.ndarray,
    term_hashes: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return a signature matrix of `shape` with a 32-bit hash per row and sample `(term, t)`. Empty rows are zero.

    The input has one entry per row and term, sorted by row, holding the term's index in `term_hashes` and its
    positive integer weight. Samples are drawn once per distinct (term, weight) pair.
    """
    result = np.zeros(shape, np.uint32)
    if not len(rows):
        return result
    pairs, entry_to_pair = np.unique(term_ids << 32 | weights, return_inverse=True)
    # Ties resolve to the first pair, so the order must be independent of the other rows in the batch.
    order = np.argsort(term_hashes[pairs >> 32])
    pairs = pairs[order]
    entry_to_pair = np.argsort(order)[entry_to_pair]
    hashes = term_hashes[pairs >> 32]
    pair_weights = (pairs & 0xFFFFFFFF).astype(np.float32)
    starts = run_offsets(rows)[:-1]
    pair_ids = np.arange(len(pairs))

    for sample in range(shape[1]):
        a, t = _draw_sample(hashes, pair_weights, sample)
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum `a` and its pair.
        packed = a.view(np.int32).astype(np.int64) << 32 | pair_ids
        argmin = np.minimum.reduceat(packed.take(entry_to_pair), starts) & 0xFFFFFFFF
        result[rows[starts], sample] = mix(
            hashes[argmin] + t[argmin].astype(np.uint64), -2 - sample
        ) >> np.uint64(32)
    return result


def _draw_sample(
    hashes: np.ndarray, weights: np.ndarray, sample: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampling key `a` and the quantised log weight `t` for each weighted term.

    The gamma variate `r` is the sum of two exponential variates, `e1 + e2`, and the uniform `beta` is `e1 / r`.
    Bucket `t = 0` therefore covers log weights from `-e1` to `e2`. Most weights fall in this bucket and only need
    its upper bound.
    """
    bits = mix(hashes, 2 * sample)
    c = _gamma(bits)
    inv_upper_bound = _uniform(bits, 2)
    a, t = c * inv_upper_bound, np.zeros_like(c)

    above_bound = np.flatnonzero(weights * inv_upper_bound >= 1)
    e1 = -np.log(_uniform(mix(hashes[above_bound], 2 * sample + 1), 0))
    r = e1 - np.log(inv_upper_bound[above_bound])
    t[above_bound] = buckets = np.floor((np.log(weights[above_bound]) + e1) / r)
    a[above_bound] *= np.exp(-r * buckets)
    return a, t


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Sample Gamma(2, 1) as the sum of two exponential variates."""
    return -np.log(_uniform(bits, 0) * _uniform(bits, 1))


def _uniform(bits: np.ndarray, index: int) -> np.ndarray:
    """Extract one of three independent uniform variates in the open interval (0, 1) from 64 random bits."""
    bit_field = (bits >> np.uint64(index * _UNIFORM_BITS)).astype(np.int32) & (
        2**_UNIFORM_BITS - 1
    )
    return (bit_field.astype(np.float32) + 0.5) * 2.0**-_UNIFORM_BITS
