"""Exact quantiles for groups of any size.

Spark's `percentile` keeps all of a group's distinct values in the memory of one task. Ranking the values
instead needs only a sort, which can spill to disk and be split across tasks for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys


def aggregate_ranked(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    hot: HotKeys | None = None
) -> DataFrame:
    """Group by `keys` and apply this module's aggregates to `value_col`. All but `row_count` ignore nulls."""

    def count_values(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys, "_value").agg(
            count("*").alias("_rows"), count("_value").alias("_copies")
        )

    values_df = df.select(*keys, col(value_col).alias("_value"))
    return (
        Sequences.of(values_df, keys, ["_value"], hot, condense=count_values)
        .with_running_sum("_through", "_copies", total="_count")
        .rows(lambda subset_df: subset_df.groupBy(*keys).agg(*aggregates))
    )


def row_count() -> Column:
    """Count all rows, including those with null values."""
    return F.sum("_rows")


def value_count() -> Column:
    """Count non-null values."""
    return F.sum("_copies")


def quantile(fraction: float) -> Column:
    """Return the value at position `fraction * (n - 1)` of the sorted values, using linear interpolation."""
    position = _position(fraction)
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def mean_capped_at(fraction: float) -> Column:
    """Return the mean after capping values at the given quantile (upper-tail winsorization)."""
    capped_count = least(
        "_copies", greatest(col("_through") - 1 - floor(_position(fraction)), lit(0))
    )
    capped_sum = F.sum(col("_value") * (col("_copies") - capped_count)) + quantile(
        fraction
    ) * F.sum(capped_count)
    return try_divide(capped_sum, value_count())


def _position(fraction: float) -> Column:
    return (col("_count") - 1) * float(fraction)


def _value_at(position: Column) -> Column:
    return F.min(when(col("_through") > position, col("_value")))
