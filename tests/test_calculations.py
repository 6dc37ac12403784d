from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tallyflow.functions.reducers import REDUCERS
from tallyflow.operators.calculations import (
    CounterRate,
    Difference,
    ElapsedMinutes,
    Rolling,
    apply_calculations,
    calculation_from_config,
    count_lookback_rows,
)
from tallyflow.plans.series.settings import STANDARD_CALCULATIONS
from tests.support.rows import INF, NAN, at, make_df

STEP = timedelta(minutes=15)


def calculate(spark, values, specs, slots=None):
    slots = slots or range(len(values))
    rows = [
        (1, at("00:00") + slot * STEP, value)
        for slot, value in zip(slots, values, strict=True)
    ]
    series_df = make_df(spark, rows, "meter INT, time TIMESTAMP_NTZ, x DOUBLE")
    return apply_calculations(series_df, specs, "meter", "time", STEP).orderBy("time")


@pytest.mark.filterwarnings("ignore:Mean of empty slice")
@pytest.mark.parametrize(
    "rows, min_periods, include_current",
    [(1, 0, True), (5, 2, True), (21, 0, True), (35, 4, False)],
)
def test_reducers_match_pandas(spark, rows, min_periods, include_current):
    rng = Random(rows)
    noise = [
        rng.choice([None, NAN, 0.0, -0.0, rng.uniform(-3, 3), 1.25]) for _ in range(60)
    ]
    values = [None, *noise, *[None] * 40, *[2.5] * 40, *noise]
    specs = [
        Rolling(
            name, "x", f"{15 * rows + 10} minutes", name, min_periods, include_current
        )
        for name in REDUCERS
    ]
    result_pdf = calculate(spark, values, specs).toPandas()

    series = pd.Series(values, dtype=float)
    window_ends = np.arange(len(values)) + include_current
    windows = [series[max(end - rows, 0) : end] for end in window_ends]
    for name in REDUCERS:
        expected = [
            getattr(window, name)() if window.count() >= min_periods else NAN
            for window in windows
        ]
        np.testing.assert_allclose(
            result_pdf[name].astype(float), expected, atol=1e-9, err_msg=name
        )


def test_moments_are_numerically_stable_for_nearly_equal_large_values(spark):
    offsets = [0.0, 0.0625, 0.0, 0.0, 0.25, 0.125]
    specs = [Rolling(name, "x", "90 minutes", name) for name in ("var", "skew", "kurt")]
    last_row = calculate(spark, [9999 + offset for offset in offsets], specs).collect()[
        -1
    ]
    assert last_row[-3:] == pytest.approx(
        tuple(pd.Series(offsets).agg(["var", "skew", "kurt"])), abs=1e-9
    )


@pytest.mark.parametrize(
    "interval, rows, is_large", [("1 week", 672, False), ("1095 minutes", 73, True)]
)
def test_long_windows_merge_block_aggregates_and_match_pandas(
    spark, request, capsys, interval, rows, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = Random(rows)
    reducer_names = ["var", "std", "sem", "skew", "kurt"]
    noise = [rng.choice([NAN, 0, rng.randrange(256) / 1024]) for _ in range(rows + 50)]
    offsets = pd.Series([*noise[:40], 4096, *noise, *[NAN] * 70, *[0.25] * rows])
    result_df = calculate(
        spark,
        list(1e9 + offsets),
        [Rolling(name, "x", interval, name) for name in reducer_names],
    )
    result_df.explain()
    assert (
        "collect_list" not in (plan := capsys.readouterr().out) and "var_" not in plan
    )

    result_pdf = result_df.toPandas()
    for name in reducer_names:
        expected = [getattr(window, name)() for window in offsets.rolling(rows)]
        np.testing.assert_allclose(
            result_pdf[name].astype(float),
            expected,
            rtol=1e-9,
            atol=1e-10,
            err_msg=name,
        )


def test_counter_rate_keeps_increases_and_divides_decreases_by_elapsed_minutes(spark):
    specs = [
        ElapsedMinutes("minutes", "time"),
        Difference("change", "x"),
        CounterRate("rate", "x"),
    ]
    result_df = calculate(
        spark, [None, 100.0, 130.0, NAN, 10.0], specs, slots=[0, 1, 3, 4, 6]
    )
    assert [row[-3:] for row in result_df.collect()] == [
        (None, None, None),
        (15, None, None),
        (30, 30, 30),
        (15, None, None),
        (30, -120, -4),
    ]


def test_undefined_results_are_null_and_infinity_does_not_affect_later_windows(spark):
    specs = [
        Difference("change", "x"),
        Rolling("std", "x", "30 minutes", "std"),
        Rolling("mean", "x", "4 hours", "mean"),
    ]
    result = calculate(spark, [-INF, -INF, *[1.0] * 16], specs).collect()
    assert result[1][-3:] == (None, None, -INF)
    assert result[-1][-3:] == (0, 0, 1)


@pytest.mark.parametrize(
    "make_specs, complaint",
    [
        (lambda: [Rolling("y", "x", "10 minutes", "mean")], "shorter than one step"),
        (lambda: [Rolling("y", "x", "1.5 hours", "mean")], "whole number"),
        (lambda: [Rolling("y", "x", "1 hour", "mode")], "unknown reducer"),
        (lambda: [Rolling("y", "x", "1 hour", "mean", min_periods=5)], "min_periods"),
        (lambda: [Difference("z", "y"), Difference("y", "x")], "source 'y'"),
        (lambda: [ElapsedMinutes("y", "x")], "source 'x'"),
        (lambda: [Difference("X", "x")], "already"),
        (lambda: ["mean of x"], "Unknown operation"),
    ],
)
def test_rejects_invalid_specs(spark, make_specs, complaint):
    with pytest.raises(ValueError, match=complaint):
        calculate(spark, [1.0], make_specs())


def test_parses_specs_from_config():
    columns = {"target_column": "Y", "source_column": "X"}
    rate_config = {"OT": "Moving_diff", "type": "diff_rate", "periods": "1", **columns}
    mean_config = {
        "OT": "SMA",
        "interval": "4 hours",
        "calc_type": "mean",
        "min_periods": 2,
        **columns,
    }
    assert calculation_from_config(rate_config) == CounterRate("y", "x")
    assert calculation_from_config(mean_config) == Rolling(
        "y", "x", "4 hours", "mean", 2
    )
    for invalid_override in (
        {"OT": "EMA"},
        {"type": "ratio"},
        {"periods": 2},
        {"source_column": ""},
    ):
        with pytest.raises(ValueError, match="Unknown or incomplete"):
            calculation_from_config({**rate_config, **invalid_override})


def test_lookback_rows_accumulate_across_chained_specs():
    assert count_lookback_rows(STANDARD_CALCULATIONS, STEP) == 48
