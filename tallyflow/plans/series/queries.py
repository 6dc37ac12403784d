"""Meter series jobs that run against a data directory.

Jobs that write use their own target and audit tables in `folder`, which defaults to a new scratch folder.
Pass the folder of a previous run to resume from its tables.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyflow.functions.times import time_literal
from tallyflow.operators.calculations import (
    Calculation,
    CounterRate,
    Difference,
    ElapsedMinutes,
    Rolling,
    get_target_columns,
)
from tallyflow.plans.assets.points import DESCRIPTIONS, METRICS, PointMap
from tallyflow.plans.assets.queries import meter_assets
from tallyflow.plans.readings.buckets import SERIES_KEY
from tallyflow.plans.series import analytics, checks, maintenance
from tallyflow.plans.series.audit import (
    get_max_end_date,
    get_last_slots,
    read_cursor,
    resync_audit,
)
from tallyflow.plans.series.load import LoadMode, SeriesLoader, load_series
from tallyflow.plans.series.rows import CheckedAssets, read_stored_context
from tallyflow.plans.series.settings import STANDARD_CALCULATIONS, LoadSettings
from tallyflow.plans.series.target import BY_DATE, BY_MONTH, replace_nan_with_null
from tallyflow.sources.datasets import read_table, read_tables
from tallyflow.sources.tables import (
    ExistingTable,
    Table,
    TimePartitioning,
    rows_between,
)
from tallyflow.workspace import new_folder

# Single loads read capture times in (start, end], for parity with loaders that use the same bounds.
SINGLE_LOAD = LoadSettings(whole_slots=False)
CATCH_UP = LoadSettings(until=datetime(2006, 3, 4, 23, 45))

CASING_CALCULATIONS = (
    ElapsedMinutes("time_diff_minutes", "timestamp"),
    CounterRate("casing_rate", "casing_pressure"),
    Rolling("casing_rate_mean", "casing_rate", "40 minutes", "mean"),
    Rolling("casing_rate_std", "casing_rate", "1 Day", "std", min_periods=8),
    Rolling("casing_std_peak", "casing_rate_std", "1 week", "max"),
)

WELL_LOAD = replace(
    CATCH_UP,
    descriptions=("name", "lat", "long"),
    calculations=(Rolling("casing_4h_mean", "casing_pressure", "4 hours", "mean"),),
)
# Simulates an externally created well series table, with a different column order and one extra column.
_WELL_TABLE_SCHEMA = (
    "note STRING, timestamp TIMESTAMP_NTZ, tubing_pressure DOUBLE, casing_pressure DOUBLE, "
    "long DOUBLE, lat DOUBLE, name STRING, container_id BIGINT"
)


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_series")


def _read_checked_assets(spark: SparkSession, data_dir: str) -> CheckedAssets:
    return CheckedAssets.of(meter_assets(spark, data_dir))


def _read_load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return meter_assets(spark, data_dir), read_table(spark, data_dir, "point_history")


def _open_work_table(
    spark: SparkSession,
    folder: str | None,
    name: str,
    partitioning: TimePartitioning | None = None,
) -> Table:
    return Table(
        spark, f"{folder}/{name}" if folder else new_folder(spark, name), partitioning
    )


def _copy_to_work_table(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    name: str,
    partitioning: TimePartitioning | None = None,
) -> Table:
    table = _open_work_table(spark, folder, name, partitioning)
    if not table.exists():
        table.create(read_table(spark, data_dir, name))
    return table


def _copy_target(spark: SparkSession, data_dir: str, folder: str | None) -> Table:
    return _copy_to_work_table(spark, data_dir, folder, "meter_series", BY_MONTH)


def meter_series_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: LoadSettings = SINGLE_LOAD,
) -> DataFrame:
    """Overwrite the target with the first 30 days of the series and return the loaded rows."""
    target = _open_work_table(spark, folder, "meter_series", BY_MONTH)
    audit = _open_work_table(spark, folder, "load_audit")
    return load_series(
        LoadMode.REFRESH,
        *_read_load_inputs(spark, data_dir),
        target,
        audit,
        settings,
        keep_rows=True,
    )


def meter_series_append(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: LoadSettings = SINGLE_LOAD,
) -> DataFrame:
    """Append and return the 30 days after the cursor, using stored rows as lookback context."""
    target = _copy_target(spark, data_dir, folder)
    audit = _copy_to_work_table(spark, data_dir, folder, "load_audit")
    return load_series(
        LoadMode.APPEND,
        *_read_load_inputs(spark, data_dir),
        target,
        audit,
        settings,
        keep_rows=True,
    )


def meter_series_append_cold(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append without lookback context for forward fills and calculations, to match a stateless loader."""
    return meter_series_append(
        spark, data_dir, folder, replace(SINGLE_LOAD, cold_start=True)
    )


def meter_series_catch_up(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: LoadSettings = CATCH_UP,
) -> DataFrame:
    """Build the series from scratch in 30-day batches and return the target."""
    target = _open_work_table(spark, folder, "meter_series", BY_MONTH)
    audit = _open_work_table(spark, folder, "load_audit")
    SeriesLoader(
        *_read_load_inputs(spark, data_dir), target, audit, settings
    ).catch_up()
    return target.read()


def meter_series_restart(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt an append before its audit write, rerun it, and return the target."""
    folder = folder or new_folder(spark, "restart")

    def create_loader() -> SeriesLoader:
        target = _copy_target(spark, data_dir, folder)
        audit = _copy_to_work_table(spark, data_dir, folder, "load_audit")
        return SeriesLoader(
            *_read_load_inputs(spark, data_dir), target, audit, SINGLE_LOAD
        )

    interrupted = create_loader()
    interrupted.write_after(read_cursor(interrupted.audit))
    restarted = create_loader()
    restarted.append()
    audit_end_date = time_literal(get_max_end_date(restarted.audit.read())).alias(
        "audit_end_date"
    )
    return replace_nan_with_null(restarted.target.read()).select(
        *SERIES_KEY, *METRICS, audit_end_date
    )


def asset_catalog_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Append the series for all wells to an externally created catalog table in 30-day batches.

    If `table_name` is omitted, an empty table is created in `folder` first.
    """
    folder = folder or new_folder(spark, "well-series")
    if table_name is None:
        table_name = f"well_series_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
        if not spark.catalog.tableExists(table_name):
            empty_df = spark.createDataFrame(
                [], StructType.fromDDL(_WELL_TABLE_SCHEMA)
            ).limit(0)
            empty_df.write.saveAsTable(
                table_name, "parquet", path=f"{folder}/well_series"
            )
    wells, history = read_tables(spark, data_dir, "wells", "point_history")
    audit = _open_work_table(spark, folder, "load_audit")
    SeriesLoader(
        wells, history, ExistingTable(spark, table_name), audit, WELL_LOAD
    ).catch_up()
    loaded = spark.table(table_name)
    base_columns = [*wells.columns, "timestamp"]
    calculated_columns = get_target_columns(WELL_LOAD.calculations)
    return loaded.select(
        *base_columns,
        *loaded.drop(*base_columns, *calculated_columns).columns,
        *calculated_columns,
    )


def series_load_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookback context for the next append, or an empty DataFrame if there is no cursor."""
    series = _read_series(spark, data_dir)
    cursor = get_max_end_date(read_table(spark, data_dir, "load_audit"))
    if cursor is None:
        return series.select(*SERIES_KEY, *METRICS).limit(0)
    read_between = partial(rows_between, series, "timestamp")
    last_slots = get_last_slots(read_between(datetime.min, cursor))
    return read_stored_context(
        _read_checked_assets(spark, data_dir),
        read_between,
        last_slots,
        SINGLE_LOAD,
        cursor,
    )


def load_audit_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the audit row with the actual time range of the series in the data directory."""
    return resync_audit(
        _read_series(spark, data_dir),
        _copy_to_work_table(spark, data_dir, folder, "load_audit"),
    )


def series_calc_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add the standard calculated columns to the stored series and backfill them for all rows."""
    target = _copy_target(spark, data_dir, folder)
    maintenance.backfill_calculations(target)
    return target.read().select(*SERIES_KEY, *get_target_columns(STANDARD_CALCULATIONS))


def late_reading_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge late-arriving readings up to the cursor into the stored series and label each row with its action."""
    target = _copy_target(spark, data_dir, folder)
    history, audit = read_tables(spark, data_dir, "point_history", "load_audit")
    actions = maintenance.merge_late_readings(
        target, _read_checked_assets(spark, data_dir), history, get_max_end_date(audit)
    )
    merged = replace_nan_with_null(target.read()).select(*SERIES_KEY, *METRICS)
    return merged.join(actions, list(SERIES_KEY), "left").fillna({"action": "kept"})


def series_attribute_sync(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sync the stored description columns after meters and wells are renamed, moved or reassigned."""
    target = _copy_target(spark, data_dir, folder)
    changed_keys = maintenance.sync_descriptions(
        target, _read_checked_assets(spark, data_dir)
    ).withColumn("changed", lit(True))
    synced = target.read().select(*SERIES_KEY, *DESCRIPTIONS)
    return synced.join(changed_keys, list(SERIES_KEY), "left").fillna(
        {"changed": False}
    )


def series_sorted_rewrite(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rewrite the stored series for lookups by date and meter, and return a daily summary of the new table."""
    destination = _open_work_table(spark, folder, "sorted_series", BY_DATE)
    maintenance.rewrite_sorted(_read_series(spark, data_dir), destination)
    return checks.daily_summary(destination.read())


def series_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stored series so that they can be reloaded."""
    meters, series, audit = read_tables(
        spark, data_dir, "meters", "meter_series", "load_audit"
    )
    return checks.find_gaps(meters, series, get_max_end_date(audit))


def series_gap_repair(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Repair gaps from raw readings or by forward filling, and label each row with its origin.

    `origin` is `stored`, `measured`, `carried` (forward-filled) or `empty` (the slot is still missing).
    """
    target = _copy_target(spark, data_dir, folder)
    history, audit = read_tables(spark, data_dir, "point_history", "load_audit")
    origins = maintenance.repair_gaps(
        target, _read_checked_assets(spark, data_dir), history, get_max_end_date(audit)
    )
    repaired = replace_nan_with_null(target.read()).select(*SERIES_KEY, *METRICS)
    return repaired.join(origins, list(SERIES_KEY), "full").fillna({"origin": "stored"})


def load_reading_accounting(
    spark: SparkSession, data_dir: str, settings: LoadSettings = SINGLE_LOAD
) -> DataFrame:
    """Count all raw readings by outcome across a refresh and the subsequent appends."""
    points = PointMap.of_meters(*read_tables(spark, data_dir, "meters", "wells"))
    return checks.count_reading_outcomes(
        read_table(spark, data_dir, "point_history"), points, settings
    )


def series_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored row for each meter."""
    return analytics.get_latest_rows(_read_series(spark, data_dir))


def series_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of every meter as of each midnight."""
    return analytics.midnight_snapshots(_read_series(spark, data_dir))


def series_custom_calcs(
    spark: SparkSession,
    data_dir: str,
    calculations: Sequence[Calculation] = CASING_CALCULATIONS,
) -> DataFrame:
    """Apply calculations to the stored series in order, defaulting to the chained casing pressure calculations."""
    return analytics.select_calculated_columns(
        _read_series(spark, data_dir), calculations
    )


def series_production_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive elapsed minutes and the production rate from the stored daily counter."""
    calculations = [
        ElapsedMinutes("time_diff_minutes", "timestamp"),
        Difference("flow_delta", "flow_today"),
        CounterRate("prod_rate", "flow_today"),
    ]
    return series_custom_calcs(spark, data_dir, calculations)


def series_rolling_reducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 4-hour aggregates of static pressure for every stored row."""
    reducers = ("count", "sum", "mean", "prod", "min", "max", "median", "nunique")
    calculations = [
        Rolling(f"roll_{name}", "static_pressure", "4 hours", name, min_periods=4)
        for name in reducers
    ]
    return series_custom_calcs(spark, data_dir, calculations)


def series_rolling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 12-hour dispersion, skewness and kurtosis of differential pressure for every stored row."""
    reducers = ("var", "std", "sem", "skew", "kurt")
    calculations = [
        Rolling(f"roll_{name}", "differential_pressure", "12 hours", name)
        for name in reducers
    ]
    return series_custom_calcs(spark, data_dir, calculations)


def pressure_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag differential pressures more than four standard deviations from the preceding 12-hour mean."""
    return analytics.detect_spikes(
        _read_series(spark, data_dir), "differential_pressure"
    )
