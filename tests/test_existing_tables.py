"""Tests for loading into existing catalog tables created and populated outside the pipeline."""

import json
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tallyflow import cli
from tallyflow.operators.calculations import Rolling
from tallyflow.plans.series import load, queries, sql
from tallyflow.plans.series.audit import read_cursor, record_span, resync_audit
from tallyflow.plans.series.load import SeriesLoader
from tallyflow.plans.series.settings import LoadSettings
from tallyflow.plans.series.target import BY_MONTH
from tallyflow.sources import tables
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.tables import ExistingTable, SchemaMismatch, Span, Table
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import make_df, collect_sorted

DAY = timedelta(days=1)
FIRST = datetime(2024, 1, 1)
LAST = datetime(2024, 3, 10)
ALL_SLOTS = [(meter, FIRST + day * DAY) for meter in (1, 2) for day in range(70)]
SETTINGS = LoadSettings(
    FIRST,
    step=DAY,
    until=LAST,
    calculations=[Rolling("mean", "level", "3 days", "mean")],
)
COLUMNS = "note STRING, timestamp TIMESTAMP_NTZ, level DOUBLE, container_id BIGINT"
LAYOUTS = {
    "plain": "USING parquet",
    "bucketed": "USING orc CLUSTERED BY (container_id) INTO 2 BUCKETS",
    "by month": "USING parquet PARTITIONED BY (series_month DATE)",
}


@pytest.fixture
def audit(spark, tmp_path):
    return Table(spark, f"{tmp_path}/audit")


@pytest.fixture
def their_table(spark, tmp_path):
    def create_table(*timestamps, layout="plain", extra_columns=""):
        """Create a catalog table with one row per timestamp for an unknown meter."""
        name = f"theirs_{uuid4().hex}"
        location = (
            f"LOCATION '{tmp_path}/their 100%25 rows'" if layout != "bucketed" else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({COLUMNS}{extra_columns}) {LAYOUTS[layout]} {location} TBLPROPERTIES ('team' = 'north')"
        )
        table = ExistingTable(
            spark, name, partitioning=BY_MONTH if layout == "by month" else None
        )
        table.append(
            make_df(spark, [("theirs", ts, 0.0, 99) for ts in timestamps], COLUMNS)
        )
        return table

    return create_table


@pytest.fixture
def loader(spark, audit):
    assets = make_df(spark, [(1, 11), (2, 12)], "container_id BIGINT, level BIGINT")
    history = make_df(
        spark,
        [(11, FIRST, 1642.0), (11, FIRST + 2 * DAY, 1644.0)],
        SCHEMAS["point_history"],
    )

    def make_loader(target, value=col("value"), **overrides):
        return SeriesLoader(
            assets,
            history.withColumn("value", value),
            target,
            audit,
            replace(SETTINGS, **overrides),
        )

    return make_loader


def loaded_slots(table):
    return collect_sorted(
        table.read().filter("note IS NULL"), "container_id", "timestamp"
    )


def fail(*_):
    raise OSError("power cut")


@pytest.mark.parametrize("later", [datetime(2024, 3, 1), datetime(2031, 1, 1, 10, 7)])
def test_catch_up_skips_no_months_when_target_has_later_row(
    their_table, loader, audit, later
):
    table = their_table(later)
    assert loader(table).catch_up() == 3
    assert loaded_slots(table) == ALL_SLOTS
    assert (collect_sorted(audit.read()), read_cursor(audit)) == (
        [(FIRST, max(later, LAST))],
        LAST,
    )


def test_well_load_is_complete_when_target_has_later_row(
    spark, small_data_dir, tmp_path
):
    value_columns = ", ".join(
        f"{name} DOUBLE"
        for name in ("lat", "long", "casing_pressure", "tubing_pressure")
    )
    row = (-1, datetime(2006, 3, 1), "theirs", *[None] * 5)
    schema = f"container_id BIGINT, timestamp TIMESTAMP_NTZ, note STRING, name STRING, {value_columns}"
    make_df(spark, [row], schema).write.saveAsTable("their_wells")
    loaded = queries.asset_catalog_load(
        spark, small_data_dir, str(tmp_path), "their_wells"
    )
    assert_same_rows(
        loaded.filter("note IS NULL"), run_sql(sql.ASSET_CATALOG_LOAD, small_data_dir)
    )


def test_restarts_and_audit_resync_skip_no_slots(
    spark, their_table, loader, audit, monkeypatch
):
    table = their_table(datetime(2024, 3, 5))
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(load, "record_load", fail)
            loader(table).append()
        loader(table).append()
        resync_audit(table.read(), audit)
    spark.sql(f"DROP TABLE {audit.name}")
    assert read_cursor(Table(spark, audit.folder.path)) == FIRST + 60 * DAY
    assert loader(table).catch_up() == 1
    assert loaded_slots(table) == ALL_SLOTS


def test_rewinding_cursor_backfills_skipped_slots(their_table, loader, audit, capsys):
    table = their_table()
    record_span(audit, FIRST, datetime(2024, 3, 1))
    loader(table).catch_up()
    cli.main(["cursor", f"--audit={audit.folder.path}", "--move-to=2023-12-31"])
    assert (
        "to 2024-03-10 00:00:00, loaded through 2023-12-31" in capsys.readouterr().out
    )
    loader(table, horizon=100 * DAY).catch_up()
    assert loaded_slots(table) == ALL_SLOTS


@pytest.mark.parametrize("has_cursor", [False, True])
def test_catch_up_scans_old_partitions_only_once(
    their_table, loader, audit, monkeypatch, has_cursor
):
    oldest = datetime(2023, 5, 5)
    table = their_table(oldest, datetime(2023, 8, 8), layout="by month")
    old_files = [
        Path(unquote(urlparse(file).path)) for file in table.read().inputFiles()
    ]

    def corrupt_files_after(read_fn):
        def read_and_corrupt(*args):
            result = read_fn(*args)
            for file in old_files:
                file.write_text("damaged for the test")
            return result

        return read_and_corrupt

    if has_cursor:
        record_span(audit, datetime(2020, 1, 1), FIRST - DAY)
    monkeypatch.setattr(
        load, "advance_last_slots", corrupt_files_after(load.advance_last_slots)
    )
    monkeypatch.setattr(
        ExistingTable, "time_span", corrupt_files_after(ExistingTable.time_span)
    )
    assert loader(table).catch_up() == 3
    assert collect_sorted(audit.read()) == [(oldest, LAST)]


def test_time_span_is_correct_regardless_of_hint(their_table):
    table = their_table(FIRST, FIRST + 9 * DAY, LAST)
    for span_hint in (
        Span(),
        Span(FIRST, LAST),
        Span(FIRST - DAY, LAST),
        Span(FIRST + DAY, LAST - DAY),
    ):
        assert table.time_span(span_hint) == (FIRST, LAST)


@pytest.mark.parametrize(
    "kind", ["int", "float", "string", "decimal(10,2)", "decimal(38,1)"]
)
def test_incompatible_calculated_column_type_aborts_every_load_mode(
    their_table, loader, audit, kind
):
    table = their_table(FIRST, extra_columns=f", Mean {kind}")
    calculations = [*SETTINGS.calculations, Rolling("peak", "level", "3 days", "max")]
    series_loader = loader(table, calculations=calculations, replace_existing=True)
    for run_load in (
        series_loader.append,
        series_loader.catch_up,
        series_loader.refresh,
    ):
        with pytest.raises(
            SchemaMismatch, match=r"mean is .* expected decimal\(38,2\)"
        ):
            run_load()
    assert (
        table.read().count() == 1
        and "peak" not in table.read().columns
        and not audit.exists()
    )


def test_double_column_accepts_rounded_values(their_table, loader):
    table = their_table(extra_columns=", mean DOUBLE")
    loader(table, until=FIRST + 2 * DAY).append()
    assert collect_sorted(table.read().filter("container_id = 1"), "mean") == [
        (1642,),
        (1642,),
        (1642.67,),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_refresh_requires_opt_in_and_preserves_metadata_and_old_files(
    spark, their_table, loader, audit, layout
):
    def get_table_metadata():
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {table.name} AS JSON").first()[0]
        )
        return [
            metadata.get(name)
            for name in (
                "location",
                "type",
                "provider",
                "table_properties",
                "num_buckets",
            )
        ]

    table = their_table(datetime(2023, 5, 5), FIRST, LAST, layout=layout)
    before = get_table_metadata()
    old_files = {file.rpartition("/")[2] for file in table.read().inputFiles()}
    with pytest.raises(ValueError, match="replace_existing"):
        loader(table).refresh()
    loader(table, replace_existing=True).refresh()
    assert (
        collect_sorted(audit.read()) == [(FIRST, FIRST + 30 * DAY)]
        and get_table_metadata() == before
    )
    table_dir = Path(urlparse(before[0]).path)
    assert {
        file.name
        for file in table_dir.parent.glob(f"{table_dir.name}.replaced-*/**/part-*")
    } == old_files

    assert loader(table, horizon=50 * DAY).catch_up() == 1
    assert (
        collect_sorted(spark.sql(f"SELECT container_id, timestamp FROM {table.name}"))
        == ALL_SLOTS
    )


@pytest.mark.parametrize("is_theirs", [False, True])
def test_failed_refresh_leaves_rows_and_audit_unchanged(
    spark, tmp_path, their_table, loader, audit, is_theirs
):
    table = (
        their_table(LAST) if is_theirs else Table(spark, f"{tmp_path}/own", BY_MONTH)
    )
    loader(table).append()
    before = (
        collect_sorted(table.read()),
        collect_sorted(audit.read()),
        read_cursor(audit),
    )
    with pytest.raises(PySparkException, match="disk full"):
        loader(
            table, value=raise_error("disk full").cast("double"), replace_existing=True
        ).refresh()
    assert (
        collect_sorted(table.read()),
        collect_sorted(audit.read()),
        read_cursor(audit),
    ) == before


def test_refresh_rolls_back_when_directory_swap_fails(their_table, loader, monkeypatch):
    def fail_on_staging_path(spark, path, original_hadoop_path=tables.hadoop_path):
        if ".new-" in path:
            raise OSError("no lease")
        return original_hadoop_path(spark, path)

    table = their_table(LAST)
    before = collect_sorted(table.read())
    monkeypatch.setattr(tables, "hadoop_path", fail_on_staging_path)
    with pytest.raises(OSError, match="no lease"):
        loader(table, replace_existing=True).refresh()
    table.spark.catalog.refreshTable(table.name)
    assert collect_sorted(table.read().drop("mean")) == before


def test_refresh_rejects_partition_outside_table_location(
    spark, tmp_path, their_table, loader
):
    table = their_table(layout="by month")
    spark.sql(
        f"ALTER TABLE {table.name} ADD PARTITION (series_month = '2024-01-01') LOCATION '{tmp_path}/elsewhere'"
    )
    table.append(make_df(spark, [("theirs", FIRST, 0.0, 99)], COLUMNS))
    with pytest.raises(ValueError, match="files outside"):
        loader(table, replace_existing=True).refresh()
    assert collect_sorted(table.read(), "note") == [("theirs",)]
