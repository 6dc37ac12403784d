"""Positional comma-separated records, with no header, quoting, escaping or trimming.

Spark's CSV functions do not fit this format: they honour quotes and turn empty fields into null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    when,
)

from tallyflow.functions.columns import ColumnOrName

SEPARATOR = ","


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of fields, including empty ones."""
    return split(record, SEPARATOR, -1)


def first_field(record: ColumnOrName) -> Column:
    """Extract the first field without splitting the whole record."""
    return substring_index(record, SEPARATOR, 1)


def count_fields(record: ColumnOrName) -> Column:
    """Count the fields without splitting the record. Return null for a null record."""
    return octet_length(record) - octet_length(replace(record, lit(SEPARATOR))) + 1


def join_fields(fields: Sequence[ColumnOrName]) -> Column:
    """Serialise fields into a record, writing nulls as empty strings.

    Return null if a field contains a separator or a line break, since the record could not be parsed back.
    """
    values = [coalesce(field, lit("")) for field in fields]
    return when(
        ~concat(*values).rlike(f"[{SEPARATOR}\\r\\n]"), concat_ws(SEPARATOR, *values)
    )
