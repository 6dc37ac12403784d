"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, stddev_samp, zeroifnull

from tallyflow.operators.skew import HotKeys
from tallyflow.workspace import checkpoint, materialize


def sigma_clip(
    df: DataFrame, key: str, value_col: str, sigmas: float, max_iterations: int
) -> DataFrame:
    """Return the `(key, value_col)` rows left after clipping. Keys must be non-null and values finite.

    Each iteration drops values more than `sigmas` sample standard deviations from the group's current mean.
    """
    non_hot_df, hot_df = HotKeys.find(df, [key]).split(df.select(key, value_col))
    clipped_df = _clip_by_window(non_hot_df, key, value_col, sigmas, max_iterations)
    return (
        clipped_df
        if hot_df is None
        else clipped_df.unionByName(
            _clip_by_bounds(materialize(hot_df), key, value_col, sigmas, max_iterations)
        )
    )


def _is_outlier(value_col: str, sigmas: float) -> Column:
    return (zeroifnull("_std") > 0) & (
        F.abs(col(value_col) - col("_mean")) > sigmas * col("_std")
    )


def _clip_by_window(
    df: DataFrame, key: str, value_col: str, sigmas: float, max_iterations: int
) -> DataFrame:
    """Clip with window functions, so all iterations share a single shuffle by key."""
    window = Window.partitionBy(key)
    moments = {
        "_mean": avg(value_col).over(window),
        "_std": stddev_samp(value_col).over(window),
    }
    is_inlier = ~_is_outlier(value_col, sigmas)
    for _ in range(max_iterations):
        df = df.withColumns(moments).filter(is_inlier).select(key, value_col)
    return df


def _clip_by_bounds(
    df: DataFrame, key: str, value_col: str, sigmas: float, max_iterations: int
) -> DataFrame:
    """Clip hot keys without shuffling their rows. Inliers form a range, so each iteration is one aggregation.

    The broadcast has one row per hot key, and `HotKeys` limits the number of hot keys.
    """
    aggregates = [
        avg(value_col),
        stddev_samp(value_col),
        F.min(value_col),
        F.max(value_col),
    ]
    clipped_df = df
    for _ in range(max_iterations):
        bounds = checkpoint(
            clipped_df.groupBy(key)
            .agg(*aggregates)
            .toDF(key, "_mean", "_std", "_low", "_high")
        )
        if bounds.filter(
            _is_outlier("_low", sigmas) | _is_outlier("_high", sigmas)
        ).isEmpty():
            break
        is_inlier = col(value_col).between(col("_low"), col("_high")) & ~_is_outlier(
            value_col, sigmas
        )
        clipped_df = (
            df.join(broadcast(bounds), key).filter(is_inlier).select(key, value_col)
        )
    return clipped_df
