import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyflow.functions import records, times
from tallyflow.functions.numbers import to_stored_decimal
from tests.support.rows import INF, NAN, make_df

QUARTER_HOUR = timedelta(minutes=15)


def evaluate(spark, expression, values, data_type):
    df = make_df(spark, enumerate(values), f"position INT, x {data_type}").orderBy(
        "position"
    )
    return [row[0] for row in df.select(expression).collect()]


def test_timestamps_are_parsed_strictly(spark):
    # Synthetic test inputs.
    malformed = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00.",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00\n",
        " 2024-01-01 00:00:00",
        "0000-01-01 00:00:00",
        None,
    ]
    parsed = evaluate(
        spark,
        times.parse_timestamp("x"),
        ["2024-02-29 23:59:59.5", *malformed],
        "STRING",
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59, 500_000)] + [None] * len(
        malformed
    )


def test_timestamp_parse_and_format_round_trip(spark):
    texts = [
        "2024-03-10 02:30:00.000000",
        "0987-06-05 04:03:20.100000",
        "9999-12-31 23:59:59.999999",
    ]
    assert (
        evaluate(
            spark, times.format_timestamp(times.parse_timestamp("x")), texts, "STRING"
        )
        == texts
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    minutes = times.minutes_between(
        times.time_literal(datetime(2024, 3, 10, 1, 45)), "x"
    )
    end_times = [datetime(2024, 3, 10, 2, 45), datetime(2024, 3, 10, 3, 0, 30)]
    assert evaluate(spark, minutes, end_times, "TIMESTAMP_NTZ") == [60, 75.5]


def test_slots_are_start_inclusive_and_end_exclusive(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 15),
        datetime(2024, 3, 10, 2, 29, 59, 999_999),
        datetime(1969, 12, 31, 23, 59),
    ]
    starts = evaluate(
        spark, times.slot_start("x", QUARTER_HOUR), timestamps, "TIMESTAMP_NTZ"
    )
    assert starts == [timestamps[0], timestamps[0], datetime(1969, 12, 31, 23, 45)]


@given(st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)))
def test_floor_and_ceil_return_nearest_slot_boundaries(timestamp):
    floor = times.floor_to_step(timestamp, QUARTER_HOUR)
    ceiling = times.ceil_to_step(timestamp, QUARTER_HOUR)
    assert floor <= timestamp <= ceiling
    assert ceiling - floor == (timedelta(0) if floor == timestamp else QUARTER_HOUR)
    assert (floor.minute % 15, floor.second, floor.microsecond) == (0, 0, 0)


@pytest.mark.parametrize(
    "text, minutes",
    [("1 minute", 1), ("4 HOURS", 240), ("1 Day", 1440), ("2 week", 20160)],
)
def test_parse_duration_accepts_supported_formats(text, minutes):
    assert times.parse_duration(text) == timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "text",
    ["1.5 hours", "30min", "10 seconds", "-1 day", "hour", "1 hour 5 minutes", ""],
)
def test_parse_duration_rejects_unsupported_formats(text):
    with pytest.raises(ValueError, match="whole number"):
        times.parse_duration(text)


def test_stored_decimals_round_ties_away_from_zero_despite_float_error(spark):
    values = [
        2.675,
        -2.675,
        0.125 - 1e-13,
        0.12499,
        -123456789.005,
        NAN,
        INF,
        1e40,
        None,
    ]
    expected = [
        *map(Decimal, ["2.68", "-2.68", "0.13", "0.12", "-123456789.01"]),
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, to_stored_decimal("x"), values, "DOUBLE") == expected


def test_stored_decimals_round_consistently_across_magnitudes(spark):
    near_ties = [
        0.254999995,
        0.254999994,
        0.255,
        0.25499,
        0.25498,
        0.25501,
        0.25,
        0.995,
        0.004,
    ]
    integers = [0, 999_999, 1_000_000, 999_999_999, 10**9, 10**13]
    values = [
        sign * (n + fraction)
        for sign in (1, -1)
        for n in integers
        for fraction in near_ties
    ] + [1e31, -9e35]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            Decimal(repr(value)).quantize(Decimal("1e-8")).quantize(Decimal("0.01"))
            for value in values
        ]
    assert expected[:2] == [Decimal("0.26"), Decimal("0.25")]
    assert evaluate(spark, to_stored_decimal("x"), [*values, 1e36], "DOUBLE") == [
        *expected,
        None,
    ]


def test_stored_decimals_match_reference_around_rounding_boundaries(spark):
    integers = [0, *(7**power for power in range(16))]
    boundaries = [
        float(f"{n}.{cents:02d}{tail}")
        for n in integers
        for cents in (0, 67)
        for tail in ("5", "4999995")
    ]
    ulp_offsets = (-5000, -30, -2, -1, 0, 1, 2, 30, 5000)
    values = [
        sign * (x + offset * math.ulp(x))
        for sign in (1, -1)
        for x in boundaries
        for offset in ulp_offsets
    ]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            Decimal(repr(value)).quantize(Decimal("1e-8")).quantize(Decimal("0.01"))
            for value in values
        ]
    assert evaluate(spark, to_stored_decimal("x"), values, "DOUBLE") == expected


def test_records_split_at_every_comma(spark):
    lines = ['a,"b,c",', "", "é, x\n"]
    assert evaluate(spark, records.split_fields("x"), lines, "STRING") == [
        line.split(",") for line in lines
    ]
    assert evaluate(spark, records.count_fields("x"), [*lines, None], "STRING") == [
        4,
        1,
        2,
        None,
    ]


def test_join_fields_returns_null_for_embedded_commas_or_line_breaks(spark):
    lines = evaluate(
        spark,
        records.join_fields(["x", lit("z")]),
        ["a", None, "a,b", "a\r", "\n"],
        "STRING",
    )
    assert lines == ["a,z", ",z", None, None, None]
