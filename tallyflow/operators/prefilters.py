"""Filter rows by key before a shuffle, even when the key set is too large to broadcast."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    is_valid_utf8,
    isnotnull,
    octet_length,
    xxhash64,
)

from tallyflow.operators.joins import fits_broadcast, estimate_row_bytes
from tallyflow.operators.skew import HotKeys
from tallyflow.workspace import materialize

BLOOM_SETTINGS = "spark.sql.optimizer.runtime.bloomFilter"

# Ten bits per key give a false positive rate of about 1%. The filter is sent to every task, so it is capped at
# 64 MB; the rate rises beyond 54 million keys.
_BITS_PER_KEY = 10
_MAX_BITS = 8 * 64 * 1024 * 1024

# Limits on key count and bytes per key for pushing an IN list down to a scan.
_MAX_IN_LIST_KEYS = 200
_MAX_IN_LIST_KEY_BYTES = 1024

RowFilter = Callable[[DataFrame], DataFrame]


def as_bloom_source(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` so that Spark builds a runtime Bloom filter for joins on the integer column `key`.

    Spark pushes the Bloom filter down to the other side's scan, below aggregations and windows on the key, if that
    scan is large enough (10 GB by default). The creation side must be a simple scan with a predicate. The key range
    serves as that predicate here, and is also pushed down to the other side's files.
    """
    materialized_df = materialize(rows)
    count, min_key, max_key = materialized_df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    _raise_bloom_filter_limits(
        rows.sparkSession, count, count * estimate_row_bytes(len(rows.columns))
    )
    return materialized_df.filter(col(key).between(min_key, max_key))


@dataclass(frozen=True)
class KeyFilter:
    """Null-safe semi-join filter that keeps rows whose `columns` match a set of keys.

    Keys are compared by 64-bit hash, so use it only where false positives are acceptable.
    """

    columns: Sequence[str]
    hashes: DataFrame
    is_broadcast: bool

    @classmethod
    def of(
        cls, keys_df: DataFrame, columns: Sequence[str], max_rows: int
    ) -> "KeyFilter":
        """Build a filter. `max_rows` is a measured upper bound for `keys_df`; if large, distinct keys are counted."""
        spark = keys_df.sparkSession
        hashes = keys_df.select(xxhash64(*columns).alias("_wanted"))
        if not fits_broadcast(spark, max_rows * estimate_row_bytes(1)):
            hashes = as_bloom_source(hashes.distinct(), "_wanted")
            if not fits_broadcast(spark, hashes.count() * estimate_row_bytes(1)):
                return cls(columns, hashes, is_broadcast=False)
        return cls(columns, broadcast(hashes), is_broadcast=True)

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            self.hashes, xxhash64(*self.columns) == col("_wanted"), "left_semi"
        )

    def by_heat(self, rows: DataFrame) -> list[RowFilter]:
        """Split this filter into disjoint filters that avoid shuffling the hot keys of `rows` for a join.

        Without a broadcast, the join would send all rows of a key to one task. The first filter therefore excludes
        hot keys before joining. If any hot keys are in the key set, a second filter selects them directly.
        """
        if self.is_broadcast or not (hot_keys := HotKeys.estimate(rows, self.columns)):
            return [self]
        matched_hashes = self.hashes.filter(
            col("_wanted").isin(*hot_keys.hashes)
        ).collect()
        matched_hot_keys = HotKeys(self.columns, [value for (value,) in matched_hashes])
        filters = [lambda df: self(hot_keys.split(df)[0])]
        return (
            [*filters, lambda df: matched_hot_keys.split(df)[1]]
            if matched_hot_keys
            else filters
        )


def build_text_key_filter(keys_df: DataFrame, key: str) -> RowFilter:
    """Build a key filter on one string column, with predicate pushdown to skip files, buckets and pages.

    Small key sets use an IN list. Larger ones add a range predicate to a `KeyFilter`, which helps when keys increase
    over time. Null, oversized or invalid UTF-8 keys cannot be pushed down; any such key forces a full scan.
    """
    is_pushable = (
        isnotnull(key)
        & is_valid_utf8(key)
        & (octet_length(key) <= _MAX_IN_LIST_KEY_BYTES)
    )
    count, unpushable_count = keys_df.agg(F.count("*"), count_if(~is_pushable)).first()
    if unpushable_count:
        return KeyFilter.of(keys_df, [key], count)
    if count <= _MAX_IN_LIST_KEYS:
        in_list = col(key).isin([value for (value,) in keys_df.select(key).collect()])
        return lambda rows: rows.filter(in_list)
    in_range = col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    hash_filter = KeyFilter.of(keys_df, [key], count)
    return lambda rows: hash_filter(rows.filter(in_range))


def _raise_bloom_filter_limits(
    spark: SparkSession, num_keys: int, size_bytes: int
) -> None:
    """Increase the session's runtime Bloom filter limits as needed. The defaults are sized for a million keys.

    Spark reads these settings only when the plan executes, so they cannot be restored here.
    """
    num_bits = min(num_keys * _BITS_PER_KEY, _MAX_BITS)
    limits = {
        "expectedNumItems": num_keys,
        "maxNumItems": num_keys,
        "numBits": num_bits,
        "maxNumBits": num_bits,
    }
    for name, required in {**limits, "creationSideThreshold": size_bytes}.items():
        if _parse_size(spark.conf.get(f"{BLOOM_SETTINGS}.{name}")) < required:
            spark.conf.set(f"{BLOOM_SETTINGS}.{name}", required)


def _parse_size(setting: str) -> int:
    """Parse a count or a byte size such as `10MB`."""
    digits, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(digits) * 1024 ** "bkmgtp".index(unit)
