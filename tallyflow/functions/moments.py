"""Mergeable moment summaries for computing variance, skewness and kurtosis.

A summary is a struct of `count`, `anchor`, and the power sums `s1` to `s4` of each value's deviation from the anchor.
The anchor is one of the input values, which avoids catastrophic cancellation for large, nearly equal values and gives
exactly zero variance for identical ones. All functions take column names.
"""

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS = (1, 2, 3, 4)


def moment_summary(value_cols: Sequence[str]) -> Column:
    """Build a moment summary of the non-null values in `value_cols`."""
    anchor = f"coalesce({', '.join(value_cols)})"
    count = " + ".join(f"double({col} IS NOT NULL)" for col in value_cols)
    power_sums = (
        " + ".join(
            " * ".join([f"nvl({col} - {anchor}, 0D)"] * power) for col in value_cols
        )
        for power in _POWERS
    )
    return _summary(count, anchor, *power_sums)


def merged(summary_cols: Sequence[str]) -> Column:
    """Merge the non-null summaries in `summary_cols` into one."""
    anchor = f"coalesce({', '.join(f'{col}.anchor' for col in summary_cols)})"
    count = " + ".join(f"nvl({col}.count, 0D)" for col in summary_cols)
    power_sums = (
        " + ".join(
            f"nvl({_shifted_power_sum(col, f'{col}.anchor - {anchor}', power)}, 0D)"
            for col in summary_cols
        )
        for power in _POWERS
    )
    return _summary(count, anchor, *power_sums)


def central_sum(summary_col: str, power: int) -> Column:
    """Return the sum of `(value - mean) ** power` for a power up to 4, or null for an empty summary."""
    return F.expr(
        _shifted_power_sum(
            summary_col, f"-try_divide({summary_col}.s1, {summary_col}.count)", power
        )
    )


def _shifted_power_sum(summary_col: str, shift: str, power: int) -> str:
    """Build SQL for a power sum with `shift` added to each deviation, using the binomial theorem in Horner's form."""
    expr = f"{summary_col}.count"
    for k in range(1, power + 1):
        expr = f"{comb(power, k)}D * {summary_col}.s{k} + ({shift}) * ({expr})"
    return expr


def _summary(count: str, anchor: str, *power_sums: str) -> Column:
    sum_fields = ", ".join(
        f"{expr} AS s{power}" for power, expr in zip(_POWERS, power_sums, strict=True)
    )
    return F.expr(f"struct({count} AS count, {anchor} AS anchor, {sum_fields})")
