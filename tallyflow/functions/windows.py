"""Window frame bounds for `rowsBetween`, and the aggregate used for forward filling."""

from pyspark.sql import Column, Window
from pyspark.sql.functions import last

from tallyflow.functions.columns import ColumnOrName

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def last_value(column: ColumnOrName) -> Column:
    """Return the last non-null value in the window frame."""
    return last(column, ignorenulls=True)
