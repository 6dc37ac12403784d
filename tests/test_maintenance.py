from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tallyflow.operators.calculations import Difference
from tallyflow.operators.keys import KeyViolation, require_primary_key
from tallyflow.plans.assets.points import DESCRIPTIONS, METER, METRICS, join_wells
from tallyflow.plans.readings.buckets import SERIES_KEY
from tallyflow.plans.series import maintenance
from tallyflow.plans.series.checks import find_gaps
from tallyflow.plans.series.recalculation import recalculate
from tallyflow.plans.series.rows import CheckedAssets
from tallyflow.plans.series.settings import LoadSettings
from tallyflow.plans.series.target import BY_DATE, open_series
from tallyflow.session import session_settings
from tallyflow.sources.datasets import SCHEMAS, read_table, read_tables
from tallyflow.sources.tables import SchemaMismatch, Table
from tests.support.comparison import assert_same_rows
from tests.support.rows import NAN, at, make_df, collect_sorted

CURSOR = datetime(2006, 1, 1)


@pytest.fixture
def series(spark, odd_dir):
    return read_table(spark, odd_dir, "meter_series")


@pytest.fixture
def assets(spark, odd_dir):
    return join_wells(*read_tables(spark, odd_dir, "meters", "wells"))


@pytest.fixture
def target(spark, series, tmp_path):
    table = open_series(spark, str(tmp_path / "target"))
    table.create(series)
    return table


def test_backfill_preserves_base_columns_and_is_idempotent(series, target):
    maintenance.backfill_calculations(target)
    first_result = target.read().toArrow()
    maintenance.backfill_calculations(target)
    assert_same_rows(target.read(), first_result)
    assert_same_rows(first_result.select(series.columns), series)


def test_late_merge_enriches_only_inserted_rows_and_is_idempotent(
    spark, odd_dir, series, assets, target
):
    merge_args = (
        target,
        CheckedAssets.of(assets),
        read_table(spark, odd_dir, "point_history"),
        CURSOR,
    )
    inserted_df = maintenance.merge_late_readings(*merge_args).filter(
        "action = 'inserted'"
    )
    columns = [*SERIES_KEY, *DESCRIPTIONS]
    assert not inserted_df.isEmpty()
    assert_same_rows(
        target.read().select(columns),
        series.select(columns).union(inserted_df.join(assets, METER).select(columns)),
    )
    first_result = target.read().toArrow()
    assert (
        maintenance.merge_late_readings(*merge_args)
        .filter("action = 'inserted'")
        .isEmpty()
    )
    assert_same_rows(target.read(), first_result)


def test_repair_reports_row_origins_and_keeps_unfilled_gaps_detectable(spark, tmp_path):
    target = open_series(spark, str(tmp_path / "small"))
    existing_rows = [
        (1, 5.0, at("00:00")),
        (1, 9.0, at("01:00")),
        (2, NAN, at("00:00")),
    ]
    target.create(
        make_df(
            spark,
            existing_rows,
            "container_id BIGINT, flow DOUBLE, timestamp TIMESTAMP_NTZ",
        )
    )
    assets = make_df(spark, [(1, 11), (2, 22)], "container_id BIGINT, flow BIGINT")
    history = make_df(
        spark,
        [(11, at("00:31"), 7), (11, at("01:00"), 0), (22, at("00:45"), 3)],
        SCHEMAS["point_history"],
    )

    def repair():
        origins_df = maintenance.repair_gaps(
            target, CheckedAssets.of(assets), history, at("01:00")
        )
        return [origin for *_, origin in collect_sorted(origins_df)]

    assert repair() == [
        "carried",
        "measured",
        "carried",
        "empty",
        "empty",
        "measured",
        "carried",
    ]
    assert repair() == ["empty", "empty"]
    assert [
        flow for *_, flow in collect_sorted(target.read().dropna(), *SERIES_KEY, "flow")
    ] == [5, 5, 7, 7, 9, 3, 3]
    assert collect_sorted(find_gaps(assets, target.read(), at("01:00"))) == [
        (2, at("00:15"), at("00:30"), 2, "inner")
    ]
    require_primary_key(target.read(), SERIES_KEY)


def test_recalculate_rewrites_only_affected_partitions_for_changed_meters(
    spark, tmp_path
):
    schema = "container_id BIGINT, flow DOUBLE, timestamp TIMESTAMP_NTZ"
    settings = LoadSettings(calculations=[Difference(source="flow", target="rise")])
    target = Table(spark, str(tmp_path / "small"), BY_DATE)
    existing_rows = [
        (meter, day * day, at("00:00", day)) for meter in (1, 2) for day in (1, 3, 4)
    ]
    target.create(make_df(spark, existing_rows, schema))
    added_df = make_df(spark, [(meter, 4, at("00:00", 2)) for meter in (1, 2)], schema)
    recalculate(target, added_df, settings)
    assert "rise" not in target.read().columns

    def recalculate_and_get_rewritten_days():
        files_before = set(target.read().inputFiles())
        recalculate(target, added_df.filter("container_id = 1"), settings)
        return {
            file.split("/")[-2][-2:]
            for file in set(target.read().inputFiles()) - files_before
        }

    maintenance.backfill_calculations(target, settings)
    target.append(added_df)
    assert recalculate_and_get_rewritten_days() == {"02", "03"}
    assert [
        rise for *_, rise in collect_sorted(target.read(), *SERIES_KEY, "rise")
    ] == [None, 3, 5, 7, None, None, 8, 7]
    assert recalculate_and_get_rewritten_days() == set()


def test_sync_descriptions_preserves_readings_and_is_idempotent(series, assets, target):
    assert not maintenance.sync_descriptions(target, CheckedAssets.of(assets)).isEmpty()
    files_before = set(target.read().inputFiles())
    assert maintenance.sync_descriptions(target, CheckedAssets.of(assets)).isEmpty()
    assert set(target.read().inputFiles()) == files_before
    assert_same_rows(
        target.read().select(*SERIES_KEY, *METRICS),
        series.select(*SERIES_KEY, *METRICS),
    )


def test_rewrite_preserves_rows_in_sorted_non_overlapping_files(
    spark, series, tmp_path
):
    destination = Table(spark, str(tmp_path / "sorted"), BY_DATE)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        maintenance.rewrite_sorted(series, destination)
    assert_same_rows(destination.read(), series)

    def read_keys(file):
        return [
            tuple(row.values())
            for row in pq.read_table(file, columns=list(SERIES_KEY)).to_pylist()
        ]

    partitions = [
        sorted(map(read_keys, path.glob("*.parquet")))
        for path in tmp_path.glob("sorted/*/series_date=*")
    ]
    assert max(map(len, partitions)) > 1
    for keys_per_file in partitions:
        assert all(keys == sorted(keys) for keys in keys_per_file)
        assert all(
            prev_keys[-1] < next_keys[0]
            for prev_keys, next_keys in pairwise(keys_per_file)
        )


def test_rewrite_rejects_duplicate_keys_and_schema_mismatch(spark, series, tmp_path):
    destination = Table(spark, str(tmp_path / "sorted"), BY_DATE)
    with pytest.raises(KeyViolation):
        maintenance.rewrite_sorted(series.union(series.limit(1)), destination)
    assert not destination.exists()

    destination.create(
        series.withColumn("flow_rate", series.flow_rate.cast("string")).limit(1)
    )
    with pytest.raises(SchemaMismatch, match="flow_rate is string"):
        maintenance.rewrite_sorted(series, destination)
    assert destination.read().count() == 1
