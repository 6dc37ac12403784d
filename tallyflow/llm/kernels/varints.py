"""Varint (unsigned LEB128) codec for integers from 0 to 2**63 - 1: seven bits per byte, least significant first."""

import numpy as np

from tallyflow.llm.kernels.ragged import lengths_to_offsets

_CONTINUATION_BIT = 0x80
# Process values in batches so that intermediate arrays fit in the CPU cache.
_BATCH_SIZE = 16_384


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as varints and convert the ascending element `offsets` to byte offsets."""
    chunks = [np.empty(0, np.uint8)]
    byte_offsets = np.zeros(len(offsets), np.int64)
    total_bytes = 0
    for start in range(0, len(values), _BATCH_SIZE):
        data, batch_offsets = _encode(values[start : start + _BATCH_SIZE])
        batch_slice = slice(
            *np.searchsorted(offsets, [start, start + _BATCH_SIZE], "right")
        )
        byte_offsets[batch_slice] = (
            total_bytes + batch_offsets[offsets[batch_slice] - start]
        )
        chunks.append(data)
        total_bytes += len(data)
    return np.concatenate(chunks), byte_offsets


def decode(data: np.ndarray, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints in `data` and convert `byte_offsets` to element offsets."""
    values = np.flatnonzero(data < _CONTINUATION_BIT)
    offsets = np.searchsorted(values, byte_offsets)
    for start in range(0, len(values), _BATCH_SIZE):
        values[start : start + _BATCH_SIZE] = _decode_backwards(
            data, values[start : start + _BATCH_SIZE]
        )
    return values, offsets


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max()).bit_length(), 7):
        lengths += (values >= 1 << shift).view(np.uint8)
    offsets = lengths_to_offsets(lengths.astype(np.int64))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = (
            values.astype(np.uint8) | has_more.view(np.uint8) * _CONTINUATION_BIT
        )
        pending = np.flatnonzero(has_more)
        values = values.take(pending) >> 7
        positions = positions.take(pending) + 1
    return data, offsets


def _decode_backwards(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Decode each varint backwards from its final byte.

    Reading before the first varint wraps around to the last byte of `data`, which also terminates a varint.
    """
    values = data.take(ends).astype(np.int64)
    pending = np.flatnonzero(data.take(ends - 1) >= _CONTINUATION_BIT)
    positions = ends.take(pending) - 1
    while len(pending):
        values[pending] = (
            values.take(pending) << 7 | data.take(positions) & _CONTINUATION_BIT - 1
        )
        remaining = np.flatnonzero(data.take(positions - 1) >= _CONTINUATION_BIT)
        pending = pending.take(remaining)
        positions = positions.take(remaining) - 1
    return values
