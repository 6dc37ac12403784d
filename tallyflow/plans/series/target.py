"""Partitioning and storage helpers for the meter series table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from tallyflow.functions.numbers import STORED_DECIMAL, nan_to_null, to_stored_decimal
from tallyflow.operators.calculations import Calculation, get_target_columns
from tallyflow.plans.assets.points import METRICS
from tallyflow.sources.tables import Table, TimePartitioning

# A 30-day load touches at most three monthly partitions, so each task writes a few large files.
BY_MONTH = TimePartitioning("series_month", "timestamp", "month")
BY_DATE = TimePartitioning("series_date", "timestamp", "day")


def open_series(spark: SparkSession, path: str, name: str | None = None) -> Table:
    """Open the series table at `path`, partitioned by month and queryable in SQL as `name`."""
    return Table(spark, path, BY_MONTH, name)


def calculated_fields(calculations: Sequence[Calculation]) -> list[StructField]:
    """Return the schema fields used to store the calculated columns."""
    return [
        StructField(name, STORED_DECIMAL) for name in get_target_columns(calculations)
    ]


def round_for_storage(df: DataFrame, calculations: Sequence[Calculation]) -> DataFrame:
    """Round the calculated columns for storage, leaving readings unchanged."""
    return df.withColumns(
        {
            name: to_stored_decimal(col(name))
            for name in get_target_columns(calculations)
        }
    )


def replace_nan_with_null(
    series: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Replace NaN readings, which other writers may have stored, with null."""
    return series.withColumns({name: nan_to_null(name) for name in metrics})
