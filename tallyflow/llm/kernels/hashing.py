"""Hash functions that are deterministic across processes."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to unsigned 64-bit integers. Each seed gives a different bijection."""
    mixed = values + np.uint64(_INCREMENT * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash64(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, _as_bytes(strings)), np.uint64, len(strings)
    )


def hash128(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit hash of each string as two signed 64-bit halves."""
    halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, _as_bytes(strings))), "<i8"
    )
    return halves[0::2].copy(), halves[1::2].copy()


def _as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
