"""Count and look up large numbers of short keys, such as corpus n-grams, with low shuffle volume.

Shuffling one row per key would take several times the space of the source text. Instead, each block of keys is
deduplicated map-side and packed into one binary cell per shard. Keys are hash-partitioned on all their columns, and
each block emits a key only once, so neither a hot key nor a frequent value in one column causes significant skew
across shards.

Keys and values are rows of non-negative integer matrices. Within a block or shard, keys are compared by their
64-bit hash.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from tallyflow.llm.batches import map_groups, map_partitions
from tallyflow.llm.kernels import varints
from tallyflow.llm.kernels.hashing import mix
from tallyflow.llm.kernels.ragged import (
    chunk_by_size,
    flatten_bytes,
    run_offsets,
    to_binary,
)
from tallyflow.session import shuffle_partitions

# Approximate number of keys held in memory at once, per block or shard.
KEY_BATCH_SIZE = 1_000_000
_HASH_BATCH_SIZE = 16_384

Batches = Iterator[pa.RecordBatch]
# Keys and their occurrence counts. None means that each key occurs once.
WeightedKeys = tuple[np.ndarray, np.ndarray | None]


class DistinctKeys:
    """The distinct rows of a matrix, sorted by shard (`keys`), and each input row's index into them (`places`)."""

    def __init__(self, rows: np.ndarray, num_shards: int):
        codes, hashes = pd.factorize(_hashes(rows))
        order, self.shards, self.offsets = _partition_by_shard(hashes, num_shards)
        row_indices = np.empty_like(order)
        positions = np.empty_like(order)
        row_indices[codes], positions[order] = np.arange(len(rows)), np.arange(
            len(order)
        )
        self.keys = rows.take(row_indices[order], axis=0)
        self.places = positions[codes]


def shard_count(rows: DataFrame, max_keys: int) -> int:
    """Return the number of shards to use for up to `max_keys` keys."""
    return max(
        math.ceil(max_keys / KEY_BATCH_SIZE), shuffle_partitions(rows.sparkSession)
    )


def count_keys(
    rows: DataFrame,
    extract_keys: Callable[[Batches], Iterator[WeightedKeys]],
    key_cols: Sequence[str],
    num_shards: int,
) -> DataFrame:
    """Return each distinct key, in `key_cols`, with its `count`. `extract_keys` maps a partition to blocks of keys."""

    def compute_partial_counts(batches: Batches) -> Iterator[list]:
        for block, weights in extract_keys(batches):
            distinct = DistinctKeys(block, num_shards)
            key_counts = np.column_stack(
                [
                    distinct.keys,
                    np.asarray(np.bincount(distinct.places, weights), np.int64),
                ]
            )
            yield [distinct.shards, pack(key_counts, distinct.offsets)]

    def merge_counts(_: int, batches: Batches) -> Iterator[list]:
        totals = np.zeros((0, len(key_cols) + 1), np.int64)
        for parts in chunk_by_size(
            (unpack(batch["cell"], len(key_cols) + 1)[0] for batch in batches),
            len,
            KEY_BATCH_SIZE,
        ):
            totals = _sum_by_key(np.concatenate([totals, *parts]))
        yield list(totals.T)

    cells = map_partitions(rows, compute_partial_counts, "shard long, cell binary")
    return map_groups(
        cells,
        "shard",
        merge_counts,
        ", ".join(f"{name} long" for name in (*key_cols, "count")),
    )


def lookup_keys(
    blocks: DataFrame,
    extract_keys: Callable[[Batches], Iterator[tuple[int, np.ndarray]]],
    table: DataFrame,
    key_cols: Sequence[str],
    num_shards: int,
) -> DataFrame:
    """Look up the non-key columns of `table` for the keys of each numbered block. `key_cols` must be a unique key.

    Returns one `cell` per `block` and `shard`. Concatenated in shard order, a block's cells contain one row for each
    of its `DistinctKeys`, with zeros for keys missing from the table. Positive doubles are returned as their raw bits.
    """
    table = table.select(*key_cols, *table.drop(*key_cols).columns)
    width = len(table.columns)
    key_width = len(key_cols)

    def pack_entries(batches: Batches) -> Iterator[list]:
        for parts in chunk_by_size(map(_as_matrix, batches), len, KEY_BATCH_SIZE):
            rows = np.concatenate(parts)
            order, shard_ids, offsets = _partition_by_shard(
                _hashes(rows[:, :key_width]), num_shards
            )
            yield [
                shard_ids,
                pa.nulls(len(shard_ids), pa.int64()),
                pack(rows.take(order, axis=0), offsets),
            ]

    def pack_requests(batches: Batches) -> Iterator[list]:
        for block_id, block in extract_keys(batches):
            distinct = DistinctKeys(block, num_shards)
            yield [
                distinct.shards,
                np.full(len(distinct.shards), block_id),
                pack(distinct.keys, distinct.offsets),
            ]

    def lookup_in_shard(_: int, batches: Batches) -> Iterator[list]:
        # Table entries have a null block, so they sort before all lookup requests.
        parts = []
        for batch in batches:
            parts.append(unpack(batch["cell"][: batch["block"].null_count], width)[0])
            if len(requests := batch[batch["block"].null_count :]):
                batches = chain([requests], batches)
                break
        entries = np.concatenate([*parts, np.zeros((1, width), np.int64)])
        index = pd.Index(_hashes(entries[:-1, :key_width]))
        for batch in batches:
            keys, offsets = unpack(batch["cell"], key_width)
            yield [
                batch["shard"],
                batch["block"],
                pack(entries[index.get_indexer(_hashes(keys)), key_width:], offsets),
            ]

    schema = "shard long, block long, cell binary"
    cells = map_partitions(table, pack_entries, schema).union(
        map_partitions(blocks, pack_requests, schema)
    )
    return map_groups(
        cells, "shard", lookup_in_shard, schema, [asc_nulls_first("block")]
    )


def pack(rows: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Varint-encode each range of rows into one binary cell."""
    return to_binary(*varints.encode(rows.ravel(), np.multiply(offsets, rows.shape[1])))


def unpack(cells: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary cells into a matrix of rows and the row offsets of each cell."""
    values, offsets = varints.decode(*flatten_bytes(cells))
    return values.reshape(-1, width), offsets // width


def _hashes(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for start in range(0, len(keys), _HASH_BATCH_SIZE):
        rows = slice(start, start + _HASH_BATCH_SIZE)
        for column in keys[rows].T:
            hashes[rows] = mix(hashes[rows] ^ column.view(np.uint64))
    return hashes


def _partition_by_shard(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort hashes by shard, the ids of the non-empty shards, and their offsets."""
    shard_ids = (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[order])
    return order, shard_ids[order[offsets[:-1]]].astype(np.int64), offsets


def _sum_by_key(key_counts: np.ndarray) -> np.ndarray:
    """Sum the last column grouped by all other columns, and sort the result by the first column."""
    codes, hashes = pd.factorize(_hashes(key_counts[:, :-1]))
    row_indices = np.empty(len(hashes), np.int64)
    sums = np.zeros(len(hashes), np.int64)
    row_indices[codes] = np.arange(len(key_counts))
    np.add.at(sums, codes, key_counts[:, -1])
    order = np.argsort(key_counts[row_indices, 0])
    merged = key_counts.take(row_indices[order], axis=0)
    merged[:, -1] = sums[order]
    return merged


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy().view(np.int64) for column in batch.columns]
    )
