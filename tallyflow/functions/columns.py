"""Small helpers for column arguments and missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a `Column`, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def has_text(column: ColumnOrName) -> Column:
    """Return true for strings that are neither null nor empty."""
    column = as_column(column)
    return column.isNotNull() & (column != "")
