"""Small synthetic test tables focused on edge cases: ties, boundary values, nulls and hot keys."""

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from tallyflow.sources.datasets import SCHEMAS, table_path
from tests.support.rows import INF, NAN, arrow_table

SERIES_SCHEMA = (
    "container_id BIGINT, meter_name STRING, route STRING, location STRING, meter_function STRING, "
    "meters_lat DOUBLE, meters_long DOUBLE, differential_pressure DOUBLE, static_pressure DOUBLE, "
    "flow_rate DOUBLE, flow_today DOUBLE, flow_yesterday DOUBLE, wells_lat DOUBLE, wells_long DOUBLE, "
    "wells_name STRING, casing_pressure DOUBLE, tubing_pressure DOUBLE, timestamp TIMESTAMP_NTZ"
)

_CURSOR = datetime(2006, 1, 1)
_SLOT = timedelta(minutes=15)
_TICK = timedelta(microseconds=1)

# Daylight saving time began in New York on this day, so local time skipped from 02:00 to 03:00.
_DST_TRANSITION = datetime(2024, 3, 10, 2)

_USERS = ["crawler"] * 6 + ["u1", "U1", "u1 ", "u2", "u3", "u4", "", None]
_URLS = ["/"] * 6 + [
    "/product/1",
    "/product/2",
    "/cart",
    "/CART",
    "/checkout",
    "/product/cart/checkout",
    "",
    None,
]
_COUNTRIES = ["Caf\u00e9", "Cafe\u0301", "North", "North", "North", "", None]
_BAD_TIMES = [
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00.",
    "soon",
    "",
]
_VALUES = [
    0.0,
    -0.0,
    1.5,
    1.5,
    7.25,
    40.0,
    333.125,
    9999.5,
    10000.0,
    25000.0,
    -9999.0,
    None,
    NAN,
]


def write_edge_case_tables(data_dir: str, seed: int = 7) -> None:
    rng = Random(seed)
    tables = {
        "click_lines": _click_lines(rng),
        "click_store": _click_store(rng),
        "page_views": _page_views(rng),
        "meters": _meters(rng),
        "wells": _wells(),
        "point_history": _history(rng),
        "meter_series": _series(rng),
        "load_audit": [
            (datetime(2005, 1, 1), _CURSOR),
            (datetime(2004, 1, 1), datetime(2005, 6, 1)),
        ],
        "click_history": _click_history(Random(seed)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow_table(rows, SCHEMAS.get(name, SERIES_SCHEMA)),
            table_path(data_dir, name),
        )


def _click_fields(rng: Random) -> list[str | None]:
    minutes = rng.choice([-30, 0, 0, 1, 1, 2, 30, 60, 61, 90])
    timestamp = _DST_TRANSITION + timedelta(
        rng.choice([-28, -27, -7, -6, 0, 0, 0, 1]), minutes=minutes
    )
    raw_timestamp = (
        rng.choice(_BAD_TIMES)
        if rng.random() < 0.1
        else str(timestamp + rng.choice([-1, 0, 0]) * _TICK)
    )
    city = rng.choice(["Ayby"] * 8 + ['"Upper, Ayby"', "Ayby\n", "", None])
    user_agent = [
        rng.choice([name, name.upper(), "", None])
        for name in ("browser", "os", "phone")
    ]
    return [
        rng.choice(_USERS),
        raw_timestamp,
        rng.choice(_URLS),
        rng.choice(_COUNTRIES),
        city,
        *user_agent,
    ]


def _click_store(rng: Random) -> list[tuple]:
    rows = []
    for click_id in ["", "\uffff", "\U0001f600", *(f"k{i}" for i in range(400))]:
        fields = _click_fields(rng)
        column_families = (tuple(fields[:3]), tuple(fields[3:5]), tuple(fields[5:]))
        rows.append(
            (
                click_id,
                *(
                    family if rng.random() > 0.03 else None
                    for family in column_families
                ),
            )
        )
    return rows


def _click_lines(rng: Random) -> list[tuple]:
    rows, offsets = [], [2**40, 0, 5]
    for _ in range(400):
        partition = rng.choice([0, 0, 0, 0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [2, 9])
        click_id = rng.choice(
            ["", f"k{rng.randrange(300, 600)}", f"k{rng.randrange(300, 600)}"]
        )
        record = ",".join(field or "" for field in [click_id, *_click_fields(rng)])
        value = rng.choice(
            [record] * 15 + [f"{record},extra", record.rpartition(",")[0], "", None]
        )
        arrival_time = _DST_TRANSITION + timedelta(
            minutes=rng.choice([0, 0, 0, 59, 59, 59, 59, 60])
        )
        message = (
            offsets[partition],
            partition,
            arrival_time,
            value,
            rng.choice([None] * 20 + ["timeout", ""]),
        )
        rows += [message] * rng.choice([1, 1, 1, 1, 2, 5])
    return rows


def _page_views(rng: Random) -> list[tuple]:
    times = [None, NAN, -1.0, 0.0, 86400.0, *(step / 8 for step in range(40))]
    return [
        tuple(map(rng.choice, (_URLS, _COUNTRIES, _USERS, times))) for _ in range(500)
    ]


def _click_history(rng: Random) -> list[tuple]:
    users = [*_USERS * 3, *(f"regular {i}" for i in range(20))]
    urls = [*_URLS, *(f"/product/{i}" for i in range(120))]
    timestamps = [
        None,
        *(_DST_TRANSITION + timedelta(hours=hours) for hours in range(-9, 9)),
    ]
    clicks = [tuple(map(rng.choice, (users, urls, timestamps))) for _ in range(700)]
    clicks += [(f"passer-by {i}", "/", _DST_TRANSITION) for i in range(70)]
    return [(2**40 + i, *click) for i, click in enumerate(clicks)]


def _meters(rng: Random) -> list[tuple]:
    assets = [
        ((10.0, 20.0), 1, (1, 2, 3, 4, 5)),
        ((10.0, 20.01), 1, (1, 1, 1, 1, None)),
        ((0.0, 0.0), 2, (6, None, 3, 7, 4)),
        ((89.99, 0.0), 3, (None,) * 5),
        ((5.0, 179.999), 3, (None,) * 5),
        ((None, 3.0), 99, (None, None, 8, 50, None)),
        ((91.0, NAN), 99, (None,) * 5),
        ((0.0, 0.001), None, (None, 9, None, 9, None)),
    ]
    labels = ["Loop", "loop", "", None]
    return [
        (
            meter_id,
            f"meter {meter_id}",
            *rng.choices(labels, k=3),
            *coordinates,
            well_id,
            *point_ids,
        )
        for meter_id, (coordinates, well_id, point_ids) in enumerate(assets)
    ]


def _wells() -> list[tuple]:
    return [
        (1, "shared", 10.01, 20.0, 10, 1),
        (2, "twin", 10.01, 20.0, 10, None),
        (3, None, 89.99, 180.0, None, None),
        (4, "no meter", 5.0, -179.999, 11, 11),
        (5, "no fix", 0.0, 0.0, 1, 2),
    ]


def _history(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        day_offset = rng.choice([-2, 0, 0, 1, 2, 3, 9, 30, 30, 31, 45, 60, 63])
        timestamp = (
            _CURSOR
            + timedelta(day_offset)
            + rng.choice([-1, 0, 0, 1, 2, 20, 50, 95]) * _SLOT
        )
        timestamp += rng.choice([0, 0, 0, 1, -1, rng.randrange(900_000_000)]) * _TICK
        point_id = rng.choice([1] * 6 + list(range(2, 13)))
        reading = (
            point_id,
            timestamp if rng.random() > 0.02 else None,
            rng.choice([*_VALUES * 3, INF]),
        )
        rows += [reading] * rng.choice([1, 1, 1, 2])
    stuck_readings = [
        (point_id, _CURSOR + timedelta(days=20, hours=hour), 5.0)
        for point_id in (1, 13)
        for hour in range(0, 25, 8)
    ]
    return [*rows, *stuck_readings, (14, None, 1.0)]


def _series(rng: Random) -> list[tuple]:
    slots_by_meter = {
        0: range(-200, 6),
        1: range(-55, 1),
        2: range(-150, -100),
        5: [-48],
        7: [2],
        77: range(-9, 3),
    }
    rows = []
    for meter_id, slots in slots_by_meter.items():
        for slot in slots:
            if len(slots) == 1 or rng.random() > 0.1:
                readings = [rng.choice([*_VALUES, *[1.5] * 40]) for _ in range(7)]
                timestamp = (
                    _CURSOR
                    + slot * _SLOT
                    + timedelta(seconds=rng.choice([0] * 30 + [90]))
                )
                attributes = (
                    f"meter {meter_id}",
                    rng.choice(["Loop", None]),
                    None,
                    "",
                    10.0,
                    NAN,
                )
                rows.append(
                    (
                        meter_id,
                        *attributes,
                        *readings[:5],
                        10.01,
                        20.0,
                        "shared",
                        *readings[5:],
                        timestamp,
                    )
                )
    return rows
