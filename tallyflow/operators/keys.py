"""Primary key validation, deduplication and snapshot diffs."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, desc, isnull, row_number, struct

from tallyflow.operators.joins import null_safe_join

# Tombstone column in a change set: true for deleted keys.
DELETED = "_deleted"

_EXAMPLES_IN_ERROR = 5


class KeyViolation(ValueError):
    """Raised when a primary key is duplicated or contains a null."""


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their `row_count`."""
    counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.filter(reduce(or_, map(isnull, keys), col("row_count") > 1))


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `KeyViolation` unless `keys` is a primary key of `df`. Parquet cannot enforce this constraint."""
    examples = find_key_violations(df, keys).take(_EXAMPLES_IN_ERROR)
    if examples:
        raise KeyViolation(
            f"Null or repeated keys, such as {[row.asDict() for row in examples]}"
        )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by `order_cols` descending with nulls last.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles only one row per input task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order_cols)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that turn `old_df` into `new_df`."""
    values = struct(*(name for name in new_df.columns if name not in keys))
    joined_df = null_safe_join(
        old_df.select(*keys, values.alias("old")),
        new_df.select(*keys, values.alias("new")),
        keys,
        "full",
    )
    return (
        joined_df.filter(~col("old").eqNullSafe(col("new")))
        .select(
            *keys, coalesce("new", "old").alias("row"), isnull("new").alias(DELETED)
        )
        .select(*keys, "row.*", DELETED)
    )
