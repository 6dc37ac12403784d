from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from tallyflow.operators.keys import KeyViolation, require_primary_key
from tallyflow.sources.metastore import CatalogEntry
from tallyflow.sources.tables import SchemaMismatch, Table, TimePartitioning
from tests.support.rows import make_df, collect_sorted

SCHEMA = "id INT, time TIMESTAMP_NTZ, value DOUBLE"
BY_MONTH = TimePartitioning("month", "time", "month")
JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 10, 2, 30) for month in (1, 2, 3))
ROWS = [(1, JANUARY, 1.0), (1, FEBRUARY, 2.0), (2, FEBRUARY, 3.0)]


@pytest.fixture
def table(spark, tmp_path):
    # This directory name needs SQL quoting, and Spark redacts any property value that contains "url" (as in "hourly").
    table = Table(spark, str(tmp_path / "the team's hourly table"), BY_MONTH)
    table.create(make_df(spark, ROWS, SCHEMA))
    return table


def reopen_table(table):
    table.spark.sql(f"DROP TABLE {table.name}")
    return Table(table.spark, table.folder.path, table.partitioning)


def test_missing_table_is_created_empty_and_queryable_by_name(spark, tmp_path):
    table = Table(spark, str(tmp_path), BY_MONTH, name="created_by_name")
    table.prepare(StructType.fromDDL(SCHEMA), StructType.fromDDL("rate DECIMAL(38,2)"))
    assert table.read().schema == StructType.fromDDL(f"{SCHEMA}, rate DECIMAL(38,2)")
    assert table.time_span() == (None, None)
    table.replace(make_df(spark, ROWS, SCHEMA))
    assert (
        collect_sorted(spark.sql("SELECT id, time, value FROM created_by_name")) == ROWS
    )


def test_rejects_path_or_table_name_already_in_use(spark, table, tmp_path):
    with pytest.raises(FileExistsError):
        table.create(make_df(spark, [], SCHEMA))
    with pytest.raises(FileExistsError, match="other data"):
        Table(spark, str(tmp_path), BY_MONTH)
    with pytest.raises(ValueError, match="already has a table"):
        Table(spark, str(tmp_path / "elsewhere"), BY_MONTH, name=table.name)


@pytest.mark.parametrize(
    "required, complaint",
    [("unit STRING", "unit is missing"), ("id BIGINT", "id is int")],
)
def test_schema_mismatch_raises_without_adding_columns(table, required, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        table.prepare(StructType.fromDDL(required), StructType.fromDDL("rate DOUBLE"))
    assert collect_sorted(table.read()) == ROWS


def test_added_and_omitted_columns_are_null(spark, table):
    table.prepare(
        StructType.fromDDL("ID INT, time TIMESTAMP_NTZ"),
        StructType.fromDDL("rate DOUBLE"),
    )
    table.append(
        make_df(spark, [(9.0, MARCH, 3)], "rate DOUBLE, time TIMESTAMP_NTZ, id INT")
    )
    expected = [(*row, None) for row in ROWS] + [(3, MARCH, None, 9.0)]
    assert collect_sorted(table.read()) == expected

    table = reopen_table(table)
    assert collect_sorted(table.read()) == expected
    assert table.time_span() == (JANUARY, MARCH)


@pytest.mark.parametrize("partitioning", [BY_MONTH, None])
def test_replace_overwrites_all_rows_without_deleting_files(
    spark, tmp_path, partitioning
):
    table = Table(spark, str(tmp_path), partitioning)
    table.create(make_df(spark, ROWS, SCHEMA))
    original_files = set(tmp_path.rglob("*.parquet"))
    replacement = [(5, FEBRUARY, 5.0), (5, MARCH, 5.0)]
    table.replace(make_df(spark, replacement, SCHEMA))
    assert (
        collect_sorted(table.read())
        == collect_sorted(reopen_table(table).read())
        == replacement
    )
    assert original_files < set(tmp_path.rglob("*.parquet"))


def test_failed_replace_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            table.read().withColumn("value", raise_error("disk full").cast("double"))
        )
    assert (
        collect_sorted(table.read())
        == collect_sorted(reopen_table(table).read())
        == ROWS
    )


def test_open_recovers_replace_interrupted_before_catalog_sync(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(CatalogEntry, "sync", lambda *_: None)
        table.replace(table.read().filter("id = 2"))
    assert collect_sorted(Table(spark, table.folder.path, BY_MONTH).read()) == ROWS[2:]


def test_open_recovers_append_interrupted_before_catalog_sync(spark, table):
    table.upsert(make_df(spark, [(1, JANUARY, 6.0)], SCHEMA), ["id", "time"])
    table.append(make_df(spark, [(3, MARCH, 8.0)], SCHEMA))
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (month = '2024-03-01')")
    expected = [(1, JANUARY, 6.0), *ROWS[1:], (3, MARCH, 8.0)]
    assert collect_sorted(Table(spark, table.folder.path, BY_MONTH).read()) == expected


def test_upsert_preserves_other_partitions_and_supports_later_appends(spark, table):
    january_files = {path for path in table.read().inputFiles() if "2024-01" in path}
    table.upsert(
        make_df(spark, [(2, FEBRUARY, 7.0), (3, MARCH, 8.0)], SCHEMA), ["id", "time"]
    )
    table.append(make_df(spark, [(4, FEBRUARY, 9.0)], SCHEMA))
    assert january_files and january_files <= set(table.read().inputFiles())
    expected = [*ROWS[:2], (2, FEBRUARY, 7.0), (3, MARCH, 8.0), (4, FEBRUARY, 9.0)]
    assert (
        collect_sorted(table.read())
        == collect_sorted(reopen_table(table).read())
        == expected
    )


def test_empty_upsert_is_noop(spark, table):
    table.upsert(make_df(spark, [], SCHEMA), ["id", "time"])
    assert collect_sorted(table.read()) == ROWS


def test_read_between_bounds_are_inclusive(table):
    assert collect_sorted(table.read_between(FEBRUARY, FEBRUARY)) == ROWS[1:]
    assert collect_sorted(table.read_between(datetime.min, JANUARY)) == ROWS[:1]


@pytest.mark.parametrize("extra", [(1, JANUARY, 9.0), (None, MARCH, 9.0)])
def test_rejects_duplicate_and_null_primary_keys(spark, extra):
    require_primary_key(make_df(spark, ROWS, SCHEMA), ["id", "time"])
    with pytest.raises(KeyViolation):
        require_primary_key(make_df(spark, [*ROWS, extra], SCHEMA), ["id", "time"])
