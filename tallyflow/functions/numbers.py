"""Column expressions for numeric measurements."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, signum, when
from pyspark.sql.types import DecimalType

from tallyflow.functions.columns import ColumnOrName, as_column

STORED_DECIMAL = DecimalType(38, 2)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark's aggregates skip nulls but treat NaN as greater than any other value."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Return a filter predicate that excludes null, NaN and infinite values."""
    return F.abs(value) < float("inf")


def to_stored_decimal(value: ColumnOrName) -> Column:
    """Round half away from zero to two decimals, returning null if `STORED_DECIMAL` cannot represent the value.

    Rounding to eight decimals first removes floating-point noise, so a mean that is mathematically a tie
    rounds the same way regardless of summation order.
    """
    value = as_column(value)
    # A double that overflows decimal(38,8) is an integer, so it can skip the intermediate rounding.
    rounded_by_cast = coalesce(
        value.try_cast("decimal(38,8)").cast(STORED_DECIMAL),
        value.try_cast(STORED_DECIMAL),
    )
    # Those casts convert the double via a string. Arithmetic is much cheaper, and equivalent as long as its error
    # cannot cross the rounding boundary, which the first rounding shifts from a tie towards zero by 5e-7 hundredths.
    scaled = value * 100.0 + signum(value) * 5e-7
    hundredths = rint(scaled)
    can_use_fast_path = F.abs(scaled - hundredths) + F.abs(value) * 1e-12 < 0.5
    return when(
        can_use_fast_path, hundredths.cast("long") * lit(Decimal("0.01"))
    ).otherwise(rounded_by_cast)
