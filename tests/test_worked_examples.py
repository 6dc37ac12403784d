"""Boundary-case tests that run queries on small synthetic datasets and compare against hand-calculated results."""

from datetime import date, datetime, timedelta
from math import log

import pyarrow.parquet as pq
import pytest

from tallyflow.plans.assets.points import METRICS
from tallyflow.registry import all_queries
from tallyflow.sources.datasets import SCHEMAS, table_path
from tests.support.rows import NAN, arrow_table, at, collect_sorted

SERIES_SCHEMA = f"container_id BIGINT, timestamp TIMESTAMP_NTZ, {', '.join(f'{name} DOUBLE' for name in METRICS)}"
QUARTER_HOUR = timedelta(minutes=15)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *args, **tables):
        for table, rows in tables.items():
            pq.write_table(
                arrow_table(rows, SCHEMAS.get(table, SERIES_SCHEMA)),
                table_path(str(tmp_path), table),
            )
        return collect_sorted(all_queries()[name].run(spark, str(tmp_path), *args))

    return run_query


def clicks(*rows):
    """Build click_store rows with sequential IDs from `(user, time, url, country)`; url and country are optional."""

    def make_click_row(index, user, time, url="/", country="North"):
        return (
            f"k{index:03d}",
            (user, str(time), url),
            (country, "city"),
            ("browser", "os", "device"),
        )

    return [make_click_row(index, *row) for index, row in enumerate(rows)]


def meter(meter_id, flow_rate=None, flow_today=None, flow_yesterday=None):
    return meter_id, *[None] * 9, flow_rate, flow_today, flow_yesterday


def january(day):
    return date(2024, 1, day)


def test_click_funnel(run):
    click_rows = clicks(
        ("a", at("09:00"), "/cart"),
        ("a", at("10:00"), "/product/1"),
        ("a", at("10:00:10.5"), "/cart"),
        ("a", at("10:00:10.5"), "/checkout"),
        ("b", at("10:00"), "/product/1"),
        ("b", at("10:00"), "/cart"),
        ("B", at("11:00"), "/cart"),
        ("c", at("10:00"), "/Product/1"),
        ("", at("10:00"), "/product/1"),
        (None, at("10:00"), "/product/1"),
    )
    assert run("click_funnel", click_store=click_rows) == [
        (1, 2, None, None),
        (2, 1, 0.5, 10.5),
        (3, 0, 0.0, None),
    ]


def test_click_sessions(run):
    before_timeout = at("00:19:59.999999", 2)
    next_session_start = at("00:49:59.999999", 2)
    click_rows = clicks(
        ("a", at("23:50"), None),
        ("a", at("23:50"), "/x"),
        ("a", before_timeout, ""),
        ("a", next_session_start, "/x"),
        ("a", "2024-02-30 00:30:00"),
        ("", at("10:00")),
    )
    assert run("click_sessions", click_store=click_rows) == [
        ("a", at("23:50"), before_timeout, 1799.999999, 3, 2, None, ""),
        ("a", next_session_start, next_session_start, 0, 1, 1, "/x", "/x"),
    ]


def test_page_transitions(run):
    click_rows = clicks(
        *[
            ("a", at(time), url)
            for time, url in [
                ("10:00", "/x"),
                ("10:00", "/x"),
                ("10:01", ""),
                ("10:02", "/y"),
            ]
        ],
        ("a", at("10:32"), "/z"),
        *[
            ("b", at(time), url)
            for time, url in [("10:00", "/x"), ("10:01", None), ("10:29:59", "/y")]
        ],
    )
    expected = [("/x", "/x", 1, 1, 1 / 3, 0), ("/x", "/y", 2, 2, 2 / 3, 959.5)]
    assert run("page_transitions", click_store=click_rows) == expected


def test_frequent_click_paths(run):
    def make_session(user, hour, urls):
        return [(user, at(f"{hour}:00"), url) for url in urls]

    # A 30-minute gap splits user c's path into two sessions. The 12-reload path requires several iterations.
    paths = [
        *make_session("a", 10, "wxyz"),
        *make_session("a", 12, "wxywxy"),
        *make_session("b", 10, ["w", "", "x", None, "y", "z"]),
    ]
    paths += [
        *make_session("c", 10, "wxy"),
        ("c", at("10:30"), "z"),
        *make_session("", 10, "wxyz"),
    ]
    reloads = [
        *make_session("a", 20, "r" * 12),
        *make_session("b", 20, "r" * 13),
        *make_session("c", 20, "r" * 40),
    ]
    expected = [(["r"] * length, length, 3, 3) for length in range(3, 13)] + [
        (["w", "x", "y"], 3, 3, 4)
    ]
    assert run("frequent_click_paths", click_store=clicks(*paths, *reloads)) == expected


def test_user_retention(run):
    sunday_night = at("23:59:59.999999", 7)
    monday = at("00:00", 8)
    retained_user_clicks = [
        ("a", sunday_night),
        ("a", monday),
        ("b", at("00:00")),
        ("b", at("00:00", 22)),
    ]
    click_rows = clicks(*retained_user_clicks, ("c", monday), ("", monday))
    assert run("user_retention", click_store=click_rows) == [
        (january(1), 0, 2, 2, 1),
        (january(1), 1, 1, 2, 0.5),
        (january(1), 3, 1, 2, 0.5),
        (january(8), 0, 1, 1, 1),
    ]


def test_rolling_active_users(run):
    active_day_by_user = {"b": 7, "c": 8, "d": 28, "e": 29}
    click_rows = clicks(
        ("a", at("23:59:59")),
        *[(user, at("00:00", day)) for user, day in active_day_by_user.items()],
        ("a", at("12:00"), "/", None),
        ("a", at("12:00"), "/", ""),
        ("", at("12:00", 2)),
    )
    assert run("rolling_active_users", click_store=click_rows) == [
        (None, january(1), 1, 1, 1),
        ("", january(1), 1, 1, 1),
        ("North", january(1), 1, 1, 1),
        ("North", january(7), 1, 2, 2),
        ("North", january(8), 1, 2, 3),
        ("North", january(28), 1, 1, 4),
        ("North", january(29), 1, 2, 4),
    ]


def test_user_click_bursts(run):
    times_by_user = {
        "a": ["10:00", "10:01"],
        "b": ["10:00", "10:00:59.999999"],
        "c": ["09:00", *["10:00"] * 2, *["11:00"] * 2],
    }
    click_rows = clicks(
        *[(user, at(time)) for user, times in times_by_user.items() for time in times],
        ("", at("10:00")),
    )
    assert run("user_click_bursts", click_store=click_rows) == [
        ("a", 2, 1, at("10:00")),
        ("b", 2, 2, at("10:00:59.999999")),
        ("c", 5, 2, at("10:00")),
    ]


def test_report_index_changes(run):
    click_rows = clicks(
        ("a", "noon", "/x", None), (None, "noon", "/y"), ("a", "noon", "/z")
    )
    messages = [
        (9, 0, at("12:00"), "k000,a,noon,/overtaken,,,,,", None),
        (1, 1, at("12:00"), "k000,a,noon,/x,,,,,", None),
        (2, 1, at("12:00"), "k001,,noon,/y,North,,,,", None),
        (3, 1, at("12:00"), "k002,b,noon,/z,North,,,,", None),
        (4, 1, at("12:00"), "k003,b,noon,/z,North,,,,", "timeout"),
        (5, 1, at("12:00"), "k004,b,noon,/z,North,,,", None),
    ]
    assert run(
        "report_index_changes", click_store=click_rows, click_lines=messages
    ) == [
        ("/x", None, "delete", 1, 0, 1, 0),
        ("/x", "", "create", 0, 1, 0, 1),
        ("/y", "North", "update", 1, 1, 0, 1),
    ]


def test_click_store_rebuild_is_complete_and_idempotent(spark, run, tmp_path):
    click_rows = clicks(("a", "noon"), (None, "noon"), (None, "noon", "/a,b"))
    rest = ("North", "city", "browser", "os", "device")
    for _ in range(2):
        assert run(
            "click_store_rebuild", f"{tmp_path}/move", click_store=click_rows
        ) == [
            ("k000", "a", "noon", "/", *rest, "intact"),
            ("k001", "", "noon", "/", *rest, "nulls_emptied"),
            ("k002", None, "noon", "/a,b", *rest, "set_aside"),
        ]
    assert spark.read.text(f"{tmp_path}/move/topic").count() == 2
    assert spark.read.parquet(f"{tmp_path}/move/set_aside").count() == 1


def test_time_weighted_means(run):
    readings = [
        *((1, at("12:00"), value) for value in (1, 1, 4)),
        (1, at("21:00"), 10),
        (1, at("00:00", 3), 99),
    ]
    readings += [
        (1, at("22:00"), 10000),
        (1, at("23:00"), NAN),
        (1, None, 5),
        (2, at("12:00"), 5),
    ]
    assert run("time_weighted_means", point_history=readings) == [
        (1, january(1), 43200, 4),
        (1, january(2), 86400, 10),
    ]


def test_well_pressure_asof(run):
    casing = [
        (1, at("09:00"), 50),
        (1, at("10:00"), 60),
        (1, at("10:00"), 70),
        (1, at("00:00", 9), 80),
    ]
    tubing = [
        (2, at("09:00:00.000001"), 5),
        (2, at("10:00"), 6),
        (2, at("11:00"), 10000),
    ]
    wells = [(7, None, None, None, 1, 2), (8, None, None, None, 2, None)]
    assert run("well_pressure_asof", wells=wells, point_history=casing + tubing) == [
        (7, at("09:00"), 50, None, None, None),
        (7, at("10:00"), 65, at("10:00"), 6, 59),
        (7, at("00:00", 9), 80, at("10:00"), 6, 74),
        (8, at("09:00:00.000001"), 5, None, None, None),
        (8, at("10:00"), 6, None, None, None),
    ]


def test_meter_coverage(run):
    readings = [
        (1, at("00:00"), 1),
        (1, at("00:14:59.999999"), 1),
        (1, at("12:00"), 10000),
        (1, at("23:45"), 1),
    ]
    readings += [(1, at("00:00", 2), 1), (99, at("12:00", 5), None)]
    assert run(
        "meter_coverage",
        meters=[meter(7, flow_rate=1)],
        wells=[],
        point_history=readings,
    ) == [
        (7, "flow_rate", january(1), 2, 2 / 96, 94),
        (7, "flow_rate", january(2), 1, 1 / 96, 95),
        (7, "flow_rate", january(5), 0, 0, 96),
    ]


def test_daily_volume_reconciliation(run):
    counter_readings = [
        (1, at("23:30"), 90),
        (1, at("23:44"), 100),
        (1, at("23:59"), 10000),
        (1, at("00:00", 2), 0),
    ]
    reported_totals = [
        (2, at("12:00"), 80),
        (2, at("00:00", 2), 96),
        (2, at("23:59", 2), 97),
    ]
    meters = [meter(7, flow_today=1, flow_yesterday=2)]
    assert run(
        "daily_volume_reconciliation",
        meters=meters,
        point_history=counter_readings + reported_totals,
    ) == [
        (7, date(2023, 12, 31), None, None, 80, None),
        (7, january(1), 95, at("23:30"), 97, 2),
        (7, january(2), 0, at("00:00", 2), None, None),
    ]


def test_production_decline_forecast(run):
    # The median of each day's two nonzero buckets starts at 1024 and halves daily.
    # The second meter is one day short of the minimum required for a forecast.
    rate_multipliers = {"00:00": 0.5, "12:00": 0, "23:59": 1.5}
    readings = [
        (point_id, at(time, day), multiplier * 2 ** (11 - day))
        for point_id, days in [(1, [1, 2, 3, 4, 5, 6, 9]), (2, [1, 2, 3, 4, 5, 6])]
        for day in days
        for time, multiplier in rate_multipliers.items()
    ]
    (row,) = run(
        "production_decline_forecast",
        meters=[meter(7, 1), meter(8, 2)],
        point_history=readings,
    )
    assert row[:3] == (7, january(1), 7)
    assert row[3:] == pytest.approx((1024, log(2), 2**-28), rel=1e-9, abs=0)


def test_meter_downtime_losses(run):
    outage_start = at("12:00", 9)
    week = timedelta(days=7)
    rates = {
        outage_start - week - QUARTER_HOUR: 900,
        outage_start - week: 40,
        outage_start - QUARTER_HOUR: 56,
        outage_start: 0,
        outage_start + QUARTER_HOUR: -5,
    }
    rates |= {
        outage_start + 2 * QUARTER_HOUR: 10000,
        outage_start + 4 * QUARTER_HOUR: 0,
        outage_start + 8 * QUARTER_HOUR: 1,
        at("00:00", 30): 0,
    }
    assert run(
        "meter_downtime_losses",
        meters=[meter(7, 1)],
        point_history=[(1, *rate) for rate in rates.items()],
    ) == [
        (7, outage_start, at("14:00", 9), 2, 48, 4),
        (7, at("00:00", 30), None, 0.25, None, None),
    ]


def test_series_load_context(run):
    watermark = datetime(2006, 1, 1, 12)
    nulls = (None,) * 6
    recent_rows = [
        (7, watermark - 47 * QUARTER_HOUR, 1, *nulls),
        (7, watermark, 2, *nulls),
    ]
    idle_meter_row = (8, watermark - 48 * QUARTER_HOUR, 3, *nulls)
    excluded_keys = [
        (7, watermark - 48 * QUARTER_HOUR),
        (7, watermark + QUARTER_HOUR),
        (8, watermark - 49 * QUARTER_HOUR),
        (9, watermark),
    ]
    series = [
        *recent_rows,
        idle_meter_row,
        *((*key, 0, *nulls) for key in excluded_keys),
    ]
    tables = {"meters": [meter(7), meter(8)], "wells": [], "meter_series": series}
    assert run(
        "series_load_context", **tables, load_audit=[(watermark, watermark)]
    ) == [*recent_rows, idle_meter_row]
    assert run("series_load_context", **tables, load_audit=[]) == []


def line(
    offset,
    arrival_time,
    click_id="k",
    time="noon",
    rest="/,North,city,browser,os,device",
    error=None,
):
    return offset, 0, at(arrival_time), f"{click_id},u,{time},{rest}", error


def make_pressure_rows(meter_id, values):
    return [
        (meter_id, at("00:00") + index * QUARTER_HOUR, value, *[None] * 6)
        for index, value in enumerate(values)
    ]


def test_click_arrival_lag(run):
    late = line(1, "10:00", time=at("09:59:00"))
    early = line(2, "10:59:59", time=at("11:00:39"))
    invalid = [
        line(4, "12:00", time=at("09:00"), error="timeout"),
        line(5, "12:00", rest="cut"),
    ]
    assert run(
        "click_arrival_lag",
        click_lines=[late, late, early, line(3, "10:30"), line(6, "11:00"), *invalid],
    ) == [
        (at("10:00"), 3, 2, 10, pytest.approx(59), 60),
        (at("11:00"), 1, 0, None, None, None),
    ]


def test_click_report_rollup(run):
    views = [
        ("/a", "North", "u", 2),
        ("/a", "North", "u", 2),
        ("/a", None, "u", 8),
        (None, None, None, NAN),
    ]
    assert run("click_report_rollup", page_views=views) == [
        ("country", None, None, 2, 1, 8),
        ("country", None, "North", 2, 1, 2),
        ("total", None, None, 4, 1, 4),
        ("url", None, None, 1, 0, None),
        ("url", "/a", None, 3, 1, 4),
        ("url_country", None, None, 1, 0, None),
        ("url_country", "/a", None, 1, 1, 8),
        ("url_country", "/a", "North", 2, 1, 2),
    ]


def test_click_store_changes(run):
    click_rows = [
        *clicks(("u", "noon"), ("u", "noon")),
        ("k002", ("u", "noon", "/"), None, ("browser", "os", "device")),
    ]
    messages = [
        line(9, "09:00", "k000", rest="/overtaken,North,city,browser,os,device"),
        line(1, "10:00", "k000", rest="/,North,city,browser,os,device,extra"),
        line(2, "10:00", "k001"),
        line(3, "10:00", "k001", rest="/,north,city,browser,os,device "),
        line(4, "11:00", "k002", rest="/,,,browser,os,device"),
        line(5, "11:00", ""),
        line(6, "11:00", "k009", error="timeout"),
    ]
    assert run("click_store_changes", click_store=click_rows, click_lines=messages) == [
        ("", "insert", "", at("11:00")),
        ("k000", "unchanged", "", at("10:00")),
        ("k001", "update", "country,device", at("10:00")),
        ("k002", "update", "country,city", at("11:00")),
    ]


def test_topic_offset_audit(run):
    failed_msg = line(4, "10:00", error="timeout")
    other_partition_msg = (6, 1, at("10:00"), None, None)
    messages = [
        *(line(offset, "10:00") for offset in (3, 5, 7, 20, 20)),
        failed_msg,
        failed_msg,
        other_partition_msg,
    ]
    assert run("topic_offset_audit", click_lines=messages) == [
        (0, 3, 5, 4, 1, 1, 1),
        (0, 7, 7, 1, 0, 0, 12),
        (0, 20, 20, 2, 1, 0, None),
        (1, 6, 6, 1, 0, 0, None),
    ]


def test_top_pages_by_country(run):
    views = [("/two", "North", user, 0) for user in ("", "u")] + [
        ("/busy", "North", "u", 0)
    ] * 3
    views += [(f"/{name}", "North", "u", 0) for name in "acdefghiZ"] + [
        ("/anonymous", "North", None, 0)
    ] * 6
    views += [("", "North", "u", 0), (None, "North", "u", 0), ("/a", None, None, 0)]
    assert run("top_pages_by_country", page_views=views) == [
        (None, 1, "/a", 0, 1, 1),
        ("North", 1, "/two", 2, 2, 0.1),
        ("North", 2, "/busy", 1, 3, 0.15),
        *(
            ("North", rank, f"/{name}", 1, 1, 0.05)
            for rank, name in enumerate("Zacdefgh", 3)
        ),
    ]


def test_audience_breakdown(run):
    click_rows = [
        *clicks(*[("u", "noon", "/", None)] * 2, ("", "noon", "/", None)),
        ("bare", None, None, None),
    ]
    assert run("audience_breakdown", click_store=click_rows) == [
        row
        for dimension in ("browser", "city", "device", "os")
        for row in [
            (None, dimension, None, 1, 0, 0.25),
            (None, dimension, dimension, 3, 2, 0.75),
        ]
    ]


def test_point_ownership_check(run):
    meters = [
        (meter_id, *[None] * 6, 7, None, None, *point_ids)
        for meter_id, point_ids in [(1, (10, 10, 11)), (2, [None] * 3)]
    ]
    wells = [(7, None, None, None, 12, None), (8, None, None, None, 13, None)]
    history = [
        (10, at("01:00"), 1),
        (10, at("01:00"), 1),
        (12, None, None),
        (13, at("02:00"), 1),
        (14, at("03:00"), 1),
    ]
    assert run(
        "point_ownership_check", meters=meters, wells=wells, point_history=history
    ) == [
        (10, 2, 1, 2, at("01:00"), "shared"),
        (11, 1, 1, 0, None, "silent"),
        (12, 1, 2, 1, None, "ok"),
        (13, 1, 0, 1, at("02:00"), "unreachable"),
        (14, 0, 0, 1, at("03:00"), "unowned"),
    ]


def test_outlier_buckets(run):
    readings = [
        ("00:00", 10000),
        ("00:14:59", 1),
        ("00:14:59", 1),
        ("00:01", NAN),
        ("00:15", 10000),
        ("00:30", 9999.9),
    ]
    history = [*((1, at(time), value) for time, value in readings), (1, None, 99999)]
    assert run("outlier_buckets", point_history=history) == [
        (1, at("00:00"), 3, 1, 3334, False, 1),
        (1, at("00:15"), 1, 1, 10000, True, None),
    ]


def test_reading_resolutions(run):
    # The 7th is a Sunday.
    readings = [
        ("22:59", 9),
        ("23:00", 1),
        ("23:01", 3),
        ("23:45", 4),
        ("23:30", 10000),
    ]
    history = [
        *((1, at(time, 7), value) for time, value in readings),
        (1, at("00:00", 8), 6),
    ]
    assert run("reading_resolutions", point_history=history) == [
        (1, "day", at("00:00", 7), 3, 5, 2, 9, 9, 4),
        (1, "day", at("00:00", 8), 1, 6, 6, 6, 6, 6),
        (1, "hour", at("22:00", 7), 1, 9, 9, 9, 9, 9),
        (1, "hour", at("23:00", 7), 2, 3, 2, 4, 2, 4),
        (1, "hour", at("00:00", 8), 1, 6, 6, 6, 6, 6),
        (1, "week", at("00:00", 1), 3, 5, 2, 9, 9, 4),
        (1, "week", at("00:00", 8), 1, 6, 6, 6, 6, 6),
    ]


def test_reading_key_check(run):
    readings = [
        ("01:00", 5),
        ("01:00:00.000001", 5),
        ("02:00", None),
        ("02:00", NAN),
        ("03:00", 7),
        ("03:00", NAN),
    ]
    history = [
        *((1, at(time), value) for time, value in readings),
        (1, None, 2),
        (2, at("01:00"), 6),
    ]
    assert run("reading_key_check", point_history=history) == [
        (1, None, "null_key", 1, 1, 2, 2),
        (1, at("02:00"), "repeat", 2, 1, None, None),
        (1, at("03:00"), "conflict", 2, 2, 7, 7),
    ]


def test_flow_rate_interpolation(run):
    history = [
        (5, at("00:14"), 10),
        (5, at("00:20"), 10000),
        (5, at("00:45"), 40),
        (5, at("01:00"), NAN),
    ]
    series = [
        ("00:00", 10, False),
        ("00:15", 20, True),
        ("00:30", 30, True),
        ("00:45", 40, False),
    ]
    assert run(
        "flow_rate_interpolation",
        meters=[meter(1, 5), meter(2, 5), meter(3, 6)],
        point_history=history,
    ) == [
        (meter_id, at(time), pytest.approx(rate), is_interpolated)
        for meter_id in (1, 2)
        for time, rate, is_interpolated in series
    ]


def test_stuck_sensor_runs(run):
    def make_constant_readings(point_id, *extra_times):
        return [
            (point_id, time, 7) for time in (at("00:00"), at("06:00"), *extra_times)
        ]

    history = [
        *make_constant_readings(1, at("12:00"), at("00:00", 2)),
        (1, at("03:00"), 10000),
        *make_constant_readings(2, at("12:00"), at("00:00", 2)),
        (2, at("00:00", 2), 8),
        *make_constant_readings(3, at("12:00"), at("23:59:59")),
        *make_constant_readings(4, at("06:00"), at("00:00", 3)),
    ]
    assert run("stuck_sensor_runs", point_history=history) == [
        (1, at("00:00"), at("00:00", 2), 7, 4, True),
        (2, at("00:00"), at("00:00", 2), 7, 4, False),
    ]


def test_route_production_rollup(run):
    meters = [
        (meter_id, None, "r", location, *[None] * 7, 5, None)
        for meter_id, location in [(1, "here"), (2, None)]
    ]
    february = datetime(2024, 2, 1)
    readings = [(at("08:00", 30), 9), (at("09:00", 30), 3), (at("10:00", 30), 10000)]
    readings += [(at("23:59", 31), 4), (february, 5)]
    daily_volumes = [(january(30), 3, 3), (january(31), 4, 7), (february.date(), 5, 5)]
    location_groups = [("location", "r", None, 1), ("location", "r", "here", 1)]
    groups = [("field", None, None, 2), *location_groups, ("route", "r", None, 2)]
    assert run(
        "route_production_rollup",
        meters=meters,
        point_history=[(5, *reading) for reading in readings],
    ) == [
        (*group, day, count, count * volume, count * mtd_volume)
        for *group, count in groups
        for day, volume, mtd_volume in daily_volumes
    ]


def test_series_daily_snapshots(run):
    series = [
        (1, at("10:00"), 1),
        (1, at("23:45"), NAN),
        (2, at("00:00", 2), 2),
        (2, at("00:00", 3), 3),
    ]
    actual = run(
        "series_daily_snapshots", meter_series=[(*row, *[None] * 6) for row in series]
    )
    assert [row[:4] for row in actual] == [
        (1, at("00:00", 2), at("23:45"), None),
        (1, at("00:00", 3), at("23:45"), None),
        (1, at("00:00", 4), at("23:45"), None),
        (2, at("00:00", 3), at("00:00", 2), 2),
        (2, at("00:00", 4), at("00:00", 3), 3),
    ]


def test_pressure_spike_alerts(run):
    # These twelve values have a mean of 10 and a sample standard deviation of 2.
    baseline = [7, 7, 13, 13, 8, 12, *[10] * 6]
    series = [
        *make_pressure_rows(1, [*baseline, NAN, 1]),
        *make_pressure_rows(2, [*baseline, 17.9]),
        *make_pressure_rows(3, [*baseline[:11], 500]),
        *make_pressure_rows(4, [*[10] * 12, 500]),
        *make_pressure_rows(5, [*baseline, *[None] * 36, 20]),
        *make_pressure_rows(6, [*baseline, *[None] * 37, 20]),
    ]
    assert run("pressure_spike_alerts", meter_series=series) == [
        (1, at("03:15"), 1, 10, pytest.approx(2), pytest.approx(-4.5)),
        (5, at("12:00"), 20, 10, pytest.approx(2), pytest.approx(5)),
    ]


def test_frequent_click_paths_handles_long_reload_sequences(run):
    reloads = [
        (user, at("00:00") + timedelta(seconds=offset))
        for user in "abc"
        for offset in range(1000)
    ]
    actual = run(
        "frequent_click_paths", click_store=clicks(*reloads, *[("a", at("12:00"))] * 4)
    )
    assert actual == [
        (["/"] * length, length, 3, 4 if length <= 4 else 3)
        for length in range(3, 1001)
    ]
