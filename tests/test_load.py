"""Series load tests using two hours of readings from one meter, small enough to verify by hand."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import input_file_name, lit

from tallyflow.operators.calculations import Rolling
from tallyflow.operators.keys import KeyViolation
from tallyflow.plans.assets.points import PointMap, join_wells
from tallyflow.plans.series.audit import read_cursor, record_span, resync_audit
from tallyflow.plans.series.checks import count_reading_outcomes
from tallyflow.plans.series.load import SeriesLoader, load_series
from tallyflow.plans.series.settings import STANDARD_CALCULATIONS, LoadSettings
from tallyflow.plans.series.target import BY_DATE, open_series
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.tables import ExistingTable, SchemaMismatch, Table
from tests.support.rows import at, make_df, collect_sorted

PRESSURE, COUNTER = 101, 104
METER = (
    1,
    "meter",
    None,
    None,
    None,
    None,
    None,
    None,
    PRESSURE,
    None,
    None,
    COUNTER,
    None,
)
READINGS = [
    (PRESSURE, "00:00", 99),
    (PRESSURE, "00:05", 10),
    (PRESSURE, "00:10", 20),
    (PRESSURE, "00:20", 30),
    (PRESSURE, "00:50", 10000),
    (PRESSURE, "01:00", 15000),
    (PRESSURE, "01:05", 1000),
    (PRESSURE, "01:30", 40),
    (PRESSURE, "01:35", 60),
    (PRESSURE, "02:05", 70),
    (COUNTER, "00:15", 100),
    (COUNTER, "00:30", 130),
    (COUNTER, "01:00", 10),
    (COUNTER, "01:15", 25),
    (COUNTER, "01:20", None),
    (COUNTER, "01:50", 55),
    (999, "00:05", 1),
]
SETTINGS = LoadSettings(
    origin=at("00:00"), horizon=timedelta(minutes=90), until=at("02:00")
)

COMPARED_COLUMNS = (
    "differential_pressure",
    "flow_today",
    *(spec.target for spec in STANDARD_CALCULATIONS[:5]),
)
WHOLE_SLOTS = {
    "00:00": (43, None, None, None, 43, None, None),
    "00:15": (30, 100, 15, None, 36.5, 9.19, None),
    "00:30": (30, 130, 15, 30, 30, 0, 30),
    "00:45": (30, 130, 15, 0, 30, 0, 15),
    "01:00": (8000, 10, 15, -8, 4015, 5635.64, 7.33),
    "01:15": (8000, 25, 15, 15, 8000, 0, 9.25),
    "01:30": (50, 25, 15, 0, 4025, 5621.5, 7.4),
    "01:45": (50, 55, 15, 30, 50, 0, 11.17),
    "02:00": (70, 55, 15, 0, 60, 14.14, 9.57),
}
PARTIAL_SLOTS_AND_COLD_START = {
    **WHOLE_SLOTS,
    "00:00": (15, None, None, None, 15, None, None),
    "00:15": (30, 100, 15, None, 22.5, 10.61, None),
    "01:30": (40, 25, 15, 0, 4020, 5628.57, 7.4),
    "01:45": (None, 55, None, None, None, None, None),
    "02:00": (None, 55, 15, 0, None, None, 0),
}


@pytest.fixture
def assets(spark):
    return join_wells(
        make_df(spark, [METER], SCHEMAS["meters"]), make_df(spark, [], SCHEMAS["wells"])
    )


@pytest.fixture
def history(spark):
    return make_df(
        spark,
        [(point, at(time), value) for point, time, value in READINGS],
        SCHEMAS["point_history"],
    )


@pytest.fixture
def target(spark, tmp_path):
    return open_series(spark, str(tmp_path / "target"))


@pytest.fixture
def audit(spark, tmp_path):
    return Table(spark, str(tmp_path / "audit"))


@pytest.fixture
def loader(assets, history, target, audit):
    return lambda **overrides: SeriesLoader(
        assets, history, target, audit, replace(SETTINGS, **overrides)
    )


def assert_target_rows(target, expected):
    actual = [
        (
            f"{time:%H:%M}",
            tuple(None if value is None else float(value) for value in values),
        )
        for time, *values in collect_sorted(
            target.read(), "timestamp", *COMPARED_COLUMNS
        )
    ]
    assert actual == list(expected.items())


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, WHOLE_SLOTS),
        ({"whole_slots": False, "cold_start": True}, PARTIAL_SLOTS_AND_COLD_START),
    ],
)
def test_refresh_then_append(loader, target, audit, options, expected):
    assert loader(**options).refresh().count() == 7
    assert collect_sorted(audit.read()) == [(at("00:00"), at("01:30"))]
    assert loader(**options).append().count() == 2
    assert collect_sorted(audit.read()) == [(at("00:00"), at("02:00"))]
    assert_target_rows(target, expected)


def test_incremental_catch_up_matches_single_load_and_is_idempotent(loader, target):
    horizon = timedelta(minutes=45)
    assert loader(horizon=horizon, until=at("00:40")).catch_up() == 1
    assert loader(horizon=horizon).catch_up() == 2
    files_before = set(target.read().inputFiles())
    assert loader(horizon=horizon).catch_up() == 0
    assert loader(horizon=horizon).append().isEmpty()
    assert set(target.read().inputFiles()) == files_before
    assert_target_rows(target, WHOLE_SLOTS)


@pytest.mark.parametrize("written_until", ["01:45", "02:00"])
def test_append_recovers_from_failure_before_audit_write(
    loader, target, audit, written_until
):
    loader().refresh()
    loader(until=at(written_until)).write_after(read_cursor(audit))
    assert read_cursor(audit) == at("01:30")
    loader().append()
    assert read_cursor(audit) == at("02:00")
    assert_target_rows(target, WHOLE_SLOTS)


def test_refresh_overwrites_target_and_adds_new_calculations(loader, target, audit):
    loader(origin=at("00:00") + timedelta(days=60), until=None).refresh()
    peak = Rolling("peak", "differential_pressure", "1 hour", "max")
    loader(calculations=[peak], until=at("00:15")).refresh()
    actual = collect_sorted(target.read(), "timestamp", "peak", "prod_rate")
    assert actual == [(at("00:00"), 43, None), (at("00:15"), 43, None)]
    assert dict(target.read().dtypes)["peak"] == "decimal(38,2)"
    assert collect_sorted(audit.read()) == [(at("00:00"), at("00:15"))]


def test_step_and_ceiling_are_configurable(loader):
    hourly_loader = loader(
        step=timedelta(hours=1),
        horizon=timedelta(hours=2),
        ceiling=3000,
        calculations=[],
    )
    df = hourly_loader.refresh()
    expected = [(at("00:00"), 2031.8), (at("01:00"), 2031.8), (at("02:00"), 70)]
    assert collect_sorted(df, "timestamp", "differential_pressure") == expected


def test_extra_asset_columns_are_loaded_as_metrics(assets, history, target, audit):
    df = load_series(
        "refresh",
        assets.withColumn("temperature", lit(999.0)),
        history,
        target,
        audit,
        SETTINGS,
    )
    assert (
        collect_sorted(df, "temperature")
        == collect_sorted(target.read(), "temperature")
        == [(1.0,)] * 7
    )


@pytest.mark.parametrize("mode", ["refresh", "append"])
def test_load_fails_when_target_is_missing_base_column(
    spark, assets, history, target, audit, mode
):
    target.create(
        make_df(
            spark, [(1, at("00:00"))], "container_id BIGINT, timestamp TIMESTAMP_NTZ"
        )
    )
    with pytest.raises(SchemaMismatch, match="meter_name is missing"):
        load_series(mode, assets, history, target, audit, SETTINGS)
    assert collect_sorted(target.read()) == [(1, at("00:00"))]
    assert not audit.exists()


def test_invalid_inputs_are_rejected_before_writing(assets, history, target, audit):
    with pytest.raises(ValueError, match="LoadMode"):
        load_series("merge", assets, history, target, audit)
    with pytest.raises(KeyViolation):
        load_series("refresh", assets.union(assets), history, target, audit)
    with pytest.raises(ValueError, match="origin"):
        LoadSettings(origin=at("00:05"))
    with pytest.raises(ValueError, match="horizon"):
        LoadSettings(horizon=timedelta(minutes=20))
    record_span(audit, at("00:00"), at("00:05"))
    with pytest.raises(ValueError, match="cursor"):
        load_series("append", assets, history, target, audit)
    assert not target.exists()


def test_string_column_must_be_declared_as_description(assets, history, target, audit):
    assets_with_owner = assets.withColumn("owner", lit("north field"))
    with pytest.raises(ValueError, match="owner"):
        load_series("refresh", assets_with_owner, history, target, audit, SETTINGS)
    assert not target.exists()
    settings = replace(SETTINGS, descriptions=[*SETTINGS.descriptions, "owner"])
    load_series("refresh", assets_with_owner, history, target, audit, settings)
    assert collect_sorted(target.read(), "owner") == [("north field",)] * 7


def test_appends_to_existing_catalog_table_with_schema_evolution(spark, history, audit):
    columns = "note STRING, timestamp TIMESTAMP_NTZ, Counter DOUBLE, container_id BIGINT, series_date DATE"
    spark.sql(
        f"CREATE TABLE theirs ({columns}) USING parquet PARTITIONED BY (series_date)"
    )
    spark.sql(
        "INSERT INTO theirs VALUES ('old', TIMESTAMP_NTZ '2024-01-01 00:30', 20, 1, DATE '2024-01-01')"
    )
    record_span(audit, at("00:30"), at("00:30"))
    assets = make_df(spark, [(1, COUNTER)], "container_id BIGINT, counter BIGINT")
    target = ExistingTable(spark, "theirs", partitioning=BY_DATE)
    settings = replace(
        SETTINGS,
        until=at("01:00"),
        calculations=[Rolling("mean", "counter", "1 hour", "mean")],
    )

    with pytest.raises(SchemaMismatch, match="other is missing"):
        load_series(
            "append",
            assets.withColumn("other", lit(1)),
            history,
            target,
            audit,
            settings,
        )
    with pytest.raises(ValueError, match="refresh"):
        load_series("refresh", assets, history, target, audit, settings)
    assert [
        SeriesLoader(assets, history, target, audit, settings).catch_up()
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted(
        spark.sql("SELECT timestamp, note, counter, string(mean) FROM theirs")
    ) == [
        (at("00:30"), "old", 20, None),
        (at("00:45"), None, 20, "20.00"),
        (at("01:00"), None, 10, "16.67"),
    ]


def test_new_and_returning_meters_do_not_trigger_full_history_scan(
    spark, history, target, audit
):
    settings = LoadSettings(
        origin=at("00:00"),
        step=timedelta(days=1),
        horizon=timedelta(days=100),
        calculations=[],
    )

    def append(*meters):
        assets = make_df(
            spark,
            [(meter, COUNTER) for meter in meters],
            "container_id BIGINT, counter BIGINT",
        )
        return load_series("append", assets, history, target, audit, settings)

    for meters in ([1, 2], [1], [1]):
        append(*meters)
    # Meter 2 was last stored in April and the last load began in July. Corrupt unrelated months so reading them fails.
    other_months_df = target.read().filter("month(timestamp) IN (2, 3, 5, 6)")
    for row in other_months_df.select(input_file_name()).distinct().collect():
        Path(urlparse(row[0]).path).write_text("damaged for the test")
    assert collect_sorted(
        append(1, 2, 3).select("container_id", "counter").distinct()
    ) == [(1, 64), (2, 64), (3, None)]


def test_catch_up_terminates_with_no_meters(assets, history, target, audit):
    assert (
        SeriesLoader(assets.limit(0), history, target, audit, SETTINGS).catch_up() == 0
    )
    assert target.read().isEmpty()


def test_resync_audit_inserts_then_updates_row(spark, audit):
    series = make_df(spark, [(at("00:00"),), (at("05:00"),)], "timestamp TIMESTAMP_NTZ")
    assert collect_sorted(resync_audit(series, audit)) == [
        (at("00:00"), at("05:00"), 2, None, 2, "insert")
    ]
    assert collect_sorted(resync_audit(series.limit(0), audit)) == [
        (None, None, 0, at("05:00"), 0, "update")
    ]


def test_only_partial_slot_loads_drop_valid_readings(assets, history):
    def count_outcomes(whole_slots):
        df = count_reading_outcomes(
            history,
            PointMap.of_assets(assets),
            replace(SETTINGS, whole_slots=whole_slots),
        )
        return {(row.load_number, row.fate): row.readings for row in df.collect()}

    invalid = {(1, "unowned"): 1, (1, "no_value"): 1, (1, "over_ceiling"): 1}
    dropped = {(None, "before_origin"): 1, (2, "boundary_lost"): 1}
    assert count_outcomes(whole_slots=True) == {
        **invalid,
        (1, "loaded"): 12,
        (2, "loaded"): 2,
    }
    assert count_outcomes(whole_slots=False) == {
        **invalid,
        **dropped,
        (1, "loaded"): 10,
        (2, "loaded"): 2,
    }
