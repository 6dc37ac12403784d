"""Calculations on forward-filled spans exactly match the same calculations on individual time slots."""

from datetime import timedelta

import pytest

from tallyflow.functions.times import time_literal
from tallyflow.operators.calculations import (
    CounterRate,
    Difference,
    ElapsedMinutes,
    Rolling,
    apply_calculations,
    apply_to_slots,
)
from tallyflow.operators.grid import forward_fill_window, expand_spans
from tests.support.comparison import assert_same_rows
from tests.support.rows import INF, NAN, at, make_df

STEP = timedelta(minutes=15)

# Rows before 01:00 are lookback context, which may have gaps and need not align with the time grid.
VALUES = {
    1: {
        "00:00": 7,
        "00:20": 9.5,
        "00:50": None,
        "01:00": None,
        "01:30": 4,
        "01:45": 4.25,
        "02:45": -1,
    },
    2: {
        "00:15": 3,
        "01:00": None,
        "01:30": -INF,
        "02:00": NAN,
        "02:30": 2,
        "03:00": -0.0,
    },
    3: {"01:00": None},
    4: {"01:00": 5},
}
DIFFERENCES = [
    ElapsedMinutes("minutes", "timestamp"),
    Difference("change", "value"),
    CounterRate("rate", "value"),
]
CHAINS = [
    Rolling("mean", "value", "30 minutes", "mean"),
    *DIFFERENCES,
    CounterRate("mean_rate", "mean"),
    Difference("bend", "change"),
    Rolling("hour", "minutes", "1 hour", "sum"),
    Rolling("rate_mean", "rate", "4 hours", "mean"),
]


@pytest.mark.parametrize("specs", [[], DIFFERENCES, CHAINS])
def test_span_calculations_match_per_slot_calculations(spark, specs):
    rows = [
        (key, at(event_time), value)
        for key, values in VALUES.items()
        for event_time, value in values.items()
    ]
    sparse_df = make_df(
        spark, rows, "key BIGINT, timestamp TIMESTAMP_NTZ, value DOUBLE"
    )
    spans_df = forward_fill_window(
        sparse_df, "key", time_literal(at("01:00")), time_literal(at("03:00")), STEP
    )
    expected = apply_calculations(
        expand_spans(spans_df, STEP, {}), specs, "key", "timestamp", STEP
    ).toArrow()
    assert expected.num_rows == 4 * 9 + 4
    assert_same_rows(
        apply_to_slots(spans_df, specs, "key", STEP).select(expected.column_names),
        expected,
        0,
    )
