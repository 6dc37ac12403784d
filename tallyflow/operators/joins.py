"""Helpers for null-safe joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    zeroifnull,
)

BROADCAST_BYTES_SETTING = "spark.tallyflow.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-field size and per-row overhead in a broadcast hash table.
_FIELD_BYTES = 8
_ROW_BYTES = 32


def estimate_row_bytes(num_fields: int) -> int:
    """Estimate the broadcast size in bytes of a row with `num_fields` numeric fields."""
    return _ROW_BYTES + _FIELD_BYTES * num_fields


def measure_broadcast_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated broadcast bytes, including string data. Assumes a flat schema."""
    string_sizes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    count, size_bytes = df.agg(
        F.count("*"), F.sum(sum(string_sizes, lit(estimate_row_bytes(len(df.columns)))))
    ).first()
    return count, size_bytes or 0


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_fits(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes`, a measured upper bound on the size of `df`, is within the threshold."""
    return broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name, treating null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())
