"""Incremental recalculation around changed rows matches a full backfill of the series."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from tallyflow.operators.calculations import (
    CounterRate,
    Difference,
    ElapsedMinutes,
    Rolling,
    apply_calculations,
)
from tallyflow.plans.readings.buckets import SERIES_KEY
from tallyflow.plans.series import maintenance, recalculation
from tallyflow.plans.series.rows import CheckedAssets
from tallyflow.plans.series.settings import LoadSettings
from tallyflow.plans.series.target import BY_DATE, BY_MONTH, round_for_storage
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.tables import Table
from tests.support.comparison import assert_same_rows
from tests.support.rows import NAN, at, make_df, collect_sorted

SCHEMA = "container_id BIGINT, flow DOUBLE, timestamp TIMESTAMP_NTZ"
DIFFERENCE_SETTINGS = LoadSettings(calculations=[Difference("rise", "flow")])
MEAN_RATE_SETTINGS = LoadSettings(
    calculations=[
        ElapsedMinutes("minutes", "timestamp"),
        CounterRate("rate", "flow"),
        Rolling("mean", "rate", "1 hour", "mean"),
    ]
)
DIFFERENCE_OF_MEAN_SETTINGS = LoadSettings(
    calculations=[
        Rolling("mean", "flow", "1 hour", "mean", 4),
        Difference("rise", "mean"),
    ]
)


def slot(index: int):
    return at("00:00") + index * timedelta(minutes=15)


@pytest.fixture
def calculated(spark):
    def calculate(rows, settings):
        specs = settings.calculations
        return round_for_storage(
            apply_calculations(
                make_df(spark, rows, SCHEMA), specs, *SERIES_KEY, settings.step
            ),
            specs,
        )

    return calculate


@pytest.fixture
def stored(spark, calculated, tmp_path):
    def create_table(rows, settings, partitioning=BY_MONTH):
        target = Table(spark, f"{tmp_path}/series", partitioning)
        target.create(calculated(rows, settings))
        return target

    return create_table


def make_irregular_meter_rows(count: int) -> tuple[list[tuple], list[tuple]]:
    """Generate existing and new rows for dense and sparse meters, with multi-day gaps and varying null rates."""
    rng = np.random.default_rng(4)
    existing_rows = []
    new_rows = []
    for meter in range(count):
        size = rng.integers(1, 60)
        long_gap_rate = rng.choice([0, 0.05, 0.5])
        missing_rate = rng.choice([0, 0.3, 0.9, 1])
        gaps = np.where(rng.random(size) < long_gap_rate, rng.integers(2, 600, size), 1)
        first_new_index = rng.integers(size)
        for i, slot_index in enumerate(rng.integers(3000) + gaps.cumsum()):
            flow = (
                (None, NAN)[i % 2]
                if rng.random() < missing_rate
                else float(rng.integers(1000))
            )
            is_new = i == first_new_index or (
                first_new_index < i < first_new_index + 6 and rng.random() < 0.3
            )
            (new_rows if is_new else existing_rows).append(
                (meter, flow, slot(int(slot_index)))
            )
    return existing_rows, new_rows


@pytest.mark.parametrize(
    "settings, is_large",
    [
        (MEAN_RATE_SETTINGS, False),
        (DIFFERENCE_SETTINGS, True),
        (DIFFERENCE_OF_MEAN_SETTINGS, False),
    ],
)
def test_recalculation_matches_backfill_with_gaps_and_nulls(
    spark, request, stored, calculated, settings, is_large
):
    existing_rows, new_rows = make_irregular_meter_rows(400)
    target = stored(existing_rows, settings)
    changed_df = make_df(spark, new_rows, SCHEMA)
    target.append(changed_df)
    if is_large:
        request.getfixturevalue("as_if_large")
    recalculation.recalculate(target, changed_df, settings)
    assert_same_rows(target.read(), calculated(existing_rows + new_rows, settings))


def test_prunes_out_of_range_partitions_even_for_all_null_meter(
    spark, stored, calculated
):
    rows = [
        (meter, flow, slot(i))
        for i in range(480)
        for meter, flow in ((1, i % 7), (2, None))
    ]
    new_rows = [row for row in rows if row[2] == at("12:00", 3)]
    target = stored(
        [row for row in rows if row not in new_rows], MEAN_RATE_SETTINGS, BY_DATE
    )
    target.append(make_df(spark, new_rows, SCHEMA))
    for file in target.read().inputFiles():
        if "=2024-01-02" in file or "=2024-01-04" in file:
            Path(unquote(urlparse(file).path)).write_text("damaged for the test")

    recalculation.recalculate(
        target, make_df(spark, new_rows, SCHEMA), MEAN_RATE_SETTINGS
    )
    expected = calculated(rows, MEAN_RATE_SETTINGS).filter("day(timestamp) = 3")
    assert_same_rows(target.read_between(at("00:00", 3), at("23:45", 3)), expected)


def test_recalculate_stale_recovers_after_failure(spark, stored, monkeypatch):
    def fail(*_):
        raise OSError("power cut")

    target = stored(
        [
            (1, 5, at("00:00")),
            (1, 9, at("00:30")),
            (1, 10, at("00:45")),
            (1, 20, at("01:00")),
        ],
        DIFFERENCE_SETTINGS,
    )
    assets = CheckedAssets.of(
        make_df(spark, [(1, 11)], "container_id BIGINT, flow BIGINT")
    )
    for apply_correction, reading in (
        (maintenance.repair_gaps, ("00:16", 7)),
        (maintenance.merge_late_readings, ("00:46", 12)),
    ):
        history_df = make_df(
            spark, [(11, at(reading[0]), reading[1])], SCHEMAS["point_history"]
        )
        apply_correction(target, assets, history_df, at("01:00"), DIFFERENCE_SETTINGS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "upsert", fail)
        recalculation.recalculate_stale(target, DIFFERENCE_SETTINGS)

    spark.sql(f"DROP TABLE {target.name}")
    reopened = Table(spark, target.folder.path, BY_MONTH)
    recalculation.recalculate_stale(reopened, DIFFERENCE_SETTINGS)
    assert [
        rise for _, rise in collect_sorted(reopened.read(), "timestamp", "rise")
    ] == [None, 2, 2, 3, 8]

    monkeypatch.setattr(Table, "time_span", fail)
    recalculation.recalculate_stale(reopened, DIFFERENCE_SETTINGS)


@pytest.mark.parametrize("rows", [[], [(1, 5.0, at("00:00"))]])
def test_recalculating_unknown_keys_is_noop(spark, stored, rows):
    target = stored(rows, DIFFERENCE_SETTINGS)
    revision = target.revision()
    for changed_rows in ([], [(2, 1.0, at("00:00")), (3, 1.0, None)]):
        recalculation.recalculate(
            target, make_df(spark, changed_rows, SCHEMA), DIFFERENCE_SETTINGS
        )
    assert target.revision() == revision
