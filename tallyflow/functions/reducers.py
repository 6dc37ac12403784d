"""Named aggregations over a rolling window frame.

All are built from the `Frame` primitives, so aggregations over the same frame share intermediate results.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    get,
    lit,
    product,
    shiftright,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

Aggregate = Callable[[str], Column]


class Frame(Protocol):
    def over(self, aggregate: Aggregate) -> Column:
        """Apply a built-in aggregate function to the frame's values."""

    def central_sum(self, power: int) -> Column:
        """Return the sum of `(value - mean) ** power` over the frame, for a power of 2, 3 or 4."""


def _median(frame: Frame) -> Column:
    values = sort_array(frame.over(collect_list))
    count = frame.over(F.count).cast("int")
    return (
        get(values, shiftright(count - 1, 1)) + get(values, shiftright(count, 1))
    ) / 2


def _sample_variance(frame: Frame) -> Column:
    return try_divide(frame.central_sum(2), frame.over(F.count) - 1)


def _standardized_power_sum(frame: Frame, power: int) -> Column:
    return try_divide(frame.central_sum(power), _sample_variance(frame) ** (power / 2))


def _sample_skewness(frame: Frame) -> Column:
    n = frame.over(F.count).cast("double")
    skewness = n / ((n - 1) * (n - 2)) * _standardized_power_sum(frame, 3)
    return when(n >= 3, when(frame.central_sum(2) == 0, 0.0).otherwise(skewness))


def _sample_excess_kurtosis(frame: Frame) -> Column:
    n = frame.over(F.count).cast("double")
    kurtosis = (
        n * (n + 1) / (n - 1) * _standardized_power_sum(frame, 4) - 3 * (n - 1) ** 2
    ) / ((n - 2) * (n - 3))
    return when(n >= 4, when(frame.central_sum(2) == 0, 0.0).otherwise(kurtosis))


REDUCERS: dict[str, Callable[[Frame], Column]] = {
    "count": lambda frame: frame.over(F.count),
    "sum": lambda frame: coalesce(frame.over(F.sum), lit(0.0)),
    "mean": lambda frame: try_divide(frame.over(F.sum), frame.over(F.count)),
    "prod": lambda frame: coalesce(frame.over(product), lit(1.0)),
    "min": lambda frame: frame.over(F.min),
    "max": lambda frame: frame.over(F.max),
    "median": _median,
    "nunique": lambda frame: size(array_distinct(frame.over(collect_list))).cast(
        "long"
    ),
    "var": _sample_variance,
    "std": lambda frame: sqrt(_sample_variance(frame)),
    "sem": lambda frame: sqrt(try_divide(_sample_variance(frame), frame.over(F.count))),
    "skew": _sample_skewness,
    "kurt": _sample_excess_kurtosis,
}
