"""Helpers for comparing Spark results against DuckDB."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyflow.sources.datasets import TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        _sorted(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~_matches(actual[name], expected[name], tolerance)
        )
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, such as {actual.take(mismatch_indices[:1]).to_pylist()} "
            f"instead of {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def _sorted(table: pa.Table) -> pa.Table:
    """Sort by all columns, first converting lists to strings because Arrow cannot sort or compare them."""
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            string_values = pa.array(map(repr, table[index].to_pylist()), pa.string())
            table = table.set_column(index, field.name, string_values)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _matches(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(), expected.to_numpy(), tolerance, tolerance, equal_nan=True
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
