"""Detection and salting of hot keys, which have too many rows for one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallyflow.functions.columns import ColumnOrName
from tallyflow.operators.sizing import get_rows_per_task
from tallyflow.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tallyflow.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

# A key outside the largest 10,000 holds less than 0.01% of the rows, so it does not cause a straggler task and
# all its rows are processed as non-hot.
_MOST_HOT_KEYS = 10_000

# A sketch with n counters finds every key that holds more than about 3 / n of the rows, at 16 bytes per counter.
_FEWEST_COUNTERS, _MOST_COUNTERS = 48, 3_000

_PIECES_PER_TASK = 4
_MOST_SLICES = 100_000
_MOST_SALTS = 1_024


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target row count of a hot key slice, allowing for several slices to hash to one task."""
    return math.ceil(get_hot_key_threshold(spark) / _PIECES_PER_TASK)


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that must be split across tasks. Falsy if there are none.

    Hot keys only select between two plans that both give exact results. They are therefore identified by hash, and
    may be detected on any table that is an upper bound for the real one, such as its input before a filter or an
    aggregation. `hot_rows` and `other_rows` are that table's hot and non-hot row counts, each 0 if not counted.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    slices: int = 1
    salts: int = 1
    hot_rows: int = 0
    other_rows: int = 0

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        weight: ColumnOrName | None = None,
        at_most: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys by counting rows per key, optionally weighted by `weight`. Reads only the key columns.

        A key is hot if its count exceeds `get_hot_key_threshold` and, unless that is configured explicitly, either the
        average shuffle partition size or `get_rows_per_task`. Many equal-sized keys thus stay unsplit if each fits a task.

        If `at_most`, a known upper bound on rows per key, is within the threshold, the scan is skipped.
        """
        threshold = get_hot_key_threshold(rows.sparkSession)
        if at_most is not None and at_most <= threshold:
            return cls(keys)
        size_expr = count("*") if weight is None else F.sum(weight)
        sizes = rows.groupBy(xxhash64(*keys).alias("hash")).agg(size_expr.alias("size"))
        # Group all small keys under a null hash, so that the same pass also gives the total row count.
        sizes = sizes.groupBy(when(col("size") > threshold, col("hash")).alias("hash"))
        top_keys = (
            sizes.agg(zeroifnull(F.sum("size")).alias("size"))
            .orderBy(desc("size"))
            .take(_MOST_HOT_KEYS)
        )
        total_rows = (
            sum(row["size"] for row in top_keys)
            if len(top_keys) < _MOST_HOT_KEYS
            else rows.agg(size_expr).first()[0]
        )
        hot_sizes = [row for row in top_keys if row["hash"] is not None]
        if hot_sizes and rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None) is None:
            partition_rows = min(
                total_rows / shuffle_partitions(rows.sparkSession),
                get_rows_per_task(rows.sparkSession),
            )
            hot_sizes = [row for row in hot_sizes if row["size"] > partition_rows]
        hot_keys = cls._of_sizes(rows.sparkSession, keys, dict(hot_sizes))
        return replace(hot_keys, other_rows=total_rows - hot_keys.hot_rows)

    @classmethod
    def estimate(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect keys above `get_hot_key_threshold` with a frequent-items sketch. Reads only the key columns.

        `find` shuffles a count for every key, whereas this shuffles one small sketch per core. It may miss a key that
        is smaller than an average shuffle partition, or than 0.1% of the rows.
        """
        spark = rows.sparkSession
        num_counters = min(
            max(3 * shuffle_partitions(spark), _FEWEST_COUNTERS), _MOST_COUNTERS
        )
        hashes = rows.select(xxhash64(*keys).alias("hash")).coalesce(
            spark.sparkContext.defaultParallelism
        )
        frequent_items = hashes.selectExpr(
            f"approx_top_k(hash, {num_counters}, {num_counters})"
        ).first()[0]
        threshold = get_hot_key_threshold(spark)
        return cls._of_sizes(
            spark,
            keys,
            {key_hash: size for key_hash, size in frequent_items if size > threshold},
        )

    @classmethod
    def _of_sizes(
        cls, spark: SparkSession, keys: Sequence[str], sizes: Mapping[int, int]
    ) -> "HotKeys":
        if not sizes:
            return cls(keys)
        rows_per_slice = get_rows_per_slice(spark)
        hot_rows = sum(sizes.values())
        slice_counts = [math.ceil(size / rows_per_slice) for size in sizes.values()]
        # More than a few slices per shuffle task would not improve load balancing.
        num_tasks = max(
            shuffle_partitions(spark), math.ceil(hot_rows / get_rows_per_task(spark))
        )
        max_slices = min(_PIECES_PER_TASK * num_tasks, _MOST_SLICES)
        return cls(
            keys,
            list(sizes),
            min(sum(slice_counts), max_slices),
            min(max(slice_counts), max_slices, _MOST_SALTS),
            hot_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `rows` into non-hot and hot rows. The latter is None if there are no hot keys."""
        if not self:
            return rows, None
        return rows.filter(~self._is_hot()), rows.filter(self._is_hot())

    def join(
        self, skewed: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner or left join on the keys, spreading the hot keys of `skewed` across tasks."""
        return (
            self.salt(skewed)
            .join(self.copy_per_salt(other), self.salted_keys, how)
            .drop("_salt")
        )

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of `salt` and `copy_per_salt`."""
        return [*self.keys, "_salt"] if self else list(self.keys)

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add a deterministic salt from the row hash, so that a retried task sends rows to the same partitions."""
        return (
            rows.withColumn("_salt", pmod(F.hash(*rows.columns), self._salts()))
            if self
            else rows
        )

    def copy_per_salt(self, rows: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per salt value."""
        return (
            rows.withColumn("_salt", explode(sequence(lit(0), self._salts() - 1)))
            if self
            else rows
        )

    def _salts(self) -> Column:
        return when(self._is_hot(), self.salts).otherwise(1)

    def _is_hot(self) -> Column:
        # Build a SQL string, since `isin` makes one JVM call per value and there may be thousands.
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        return expr(
            f"xxhash64({quoted_keys}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )
