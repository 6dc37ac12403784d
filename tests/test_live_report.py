"""Tests that the incremental report always matches a full recomputation from the click store."""

from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pytest

from tallyflow.operators.joins import BROADCAST_BYTES_SETTING
from tallyflow.operators.sizing import TASK_ROWS_SETTING
from tallyflow.operators.skew import HOT_KEY_ROWS_SETTING
from tallyflow.plans.clicks import live_report
from tallyflow.plans.clicks.erasure import erase_users
from tallyflow.plans.clicks.live_report import LiveReport
from tallyflow.plans.clicks.reports import REPORT_SCHEMA, build_page_report
from tallyflow.plans.clicks.store import flatten, open_click_store
from tallyflow.session import session_settings
from tallyflow.sources.indexes import JsonFolder
from tallyflow.sources.keyed_table import CounterTable
from tallyflow.streaming.ingest import open_quarantine, publish_report
from tests.support.clicks import SpyIndex, make_stored_clicks
from tests.support.comparison import assert_same_rows
from tests.support.rows import at, make_df, collect_sorted

JOURNEYS = [
    ("k1", "u1", at("10:00"), "/a"),
    ("k2", "u1", at("10:01"), "/b"),
    ("k3", "u1", at("10:03"), "/c"),
    ("k4", "u2", at("10:00"), "/d"),
]


@pytest.fixture
def store(spark, tmp_path):
    return open_click_store(spark, f"{tmp_path}/store")


@pytest.fixture
def index(tmp_path):
    return SpyIndex(f"{tmp_path}/index")


@pytest.fixture
def upsert(spark, store):
    batch_ids = count()
    return lambda *rows: store.upsert(
        make_stored_clicks(spark, *rows), f"batch-{next(batch_ids)}"
    )


def assert_is_current(store, index):
    published_df = JsonFolder(index.path).read(store.spark, REPORT_SCHEMA)
    assert_same_rows(published_df, build_page_report(flatten(store.read())))


@pytest.mark.parametrize("is_large", [False, True])
def test_matches_full_recompute_after_random_upserts(
    request, store, index, upsert, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = Random(int(is_large))
    users = ["crawler"] * 6 + ["u1", "u2", "u3", "", None]
    urls = ["/a", "/b", "/c", "/rare", "", None]

    def make_click(number):
        time = at("00:00") + timedelta(
            days=rng.randrange(9), seconds=rng.choice([0, 0, 0.000001, 7, 86_399.5])
        )
        time = rng.choices([time, "noon", None], [10, 1, 1])[0]
        return (
            f"k{number}",
            rng.choice(users),
            time,
            rng.choice(urls),
            rng.choice(["North", "South", None]),
        )

    for batch_id, batch_size in enumerate([130, 4, 60, 9]):
        upsert(*map(make_click, rng.sample(range(160), batch_size)))
        if batch_id == 2:
            store.compact()
            upsert(*map(make_click, rng.sample(range(160), 5)))
        LiveReport(store).refresh(index)
        assert_is_current(store, index)
    assert not index.reads


def test_correction_publishes_only_changed_groups(store, index, upsert):
    upsert(*JOURNEYS)
    LiveReport(store).refresh(index)
    upsert(("k2", "u2", at("10:01"), "/e"))
    LiveReport(store).refresh(index)
    assert index.sent == [[("/a", False), ("/b", True), ("/d", False), ("/e", False)]]
    assert collect_sorted(LiveReport(store).read().drop("country")) == [
        ("/a", 1, 1, 180),
        ("/c", 1, 1, None),
        ("/d", 1, 1, 60),
        ("/e", 1, 1, None),
    ]

    upsert(JOURNEYS[0])
    for _ in range(2):
        LiveReport(store).refresh(index)
    assert len(index.sent) == 1 and not index.reads


@pytest.mark.parametrize(
    "owner, step",
    [(CounterTable, "upsert"), (SpyIndex, "send"), (live_report, "touch")],
)
def test_interrupted_refresh_recovers_after_change_is_reverted(
    store, index, upsert, monkeypatch, owner, step
):
    def fail(*_):
        raise OSError("power cut")

    upsert(*JOURNEYS)
    LiveReport(store).refresh(index)
    upsert(("k2", "u1", at("10:02"), "/passing"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(owner, step, fail)
        LiveReport(store).refresh(index)
    upsert(JOURNEYS[1])
    LiveReport(store).refresh(index)
    assert_is_current(store, index)


def test_store_overwrite_triggers_recompute_and_stale_index_catches_up(
    spark, store, index, upsert
):
    upsert(*JOURNEYS)
    LiveReport(store).refresh(index)
    store.replace(make_stored_clicks(spark, *JOURNEYS[:3]))
    LiveReport(store).refresh()
    upsert(("k9", "u9", at("11:00"), "/z"))
    LiveReport(store).refresh()
    LiveReport(store).refresh(index)
    assert index.sent == [[(None, True), ("/z", False)]]
    assert_is_current(store, index)


def test_refresh_deletes_stale_group_written_by_full_publish(store, index, upsert):
    upsert(*JOURNEYS)
    LiveReport(store).refresh(index)
    upsert(("k2", "u1", at("10:01"), "/passing"))
    publish_report(store, index)
    upsert(("k2", "u1", at("10:01"), "/final"))
    LiveReport(store).refresh(index)
    assert_is_current(store, index)


def test_bulk_erasure_recomputes_report_and_updates_index_on_retry(
    spark, store, index, upsert, monkeypatch
):
    def fail(*_):
        raise OSError("power cut")

    def erase():
        users_df = make_df(spark, [("u1",)], "user_id STRING")
        erase_users(
            store, open_quarantine(spark, f"{store.path}-quarantine"), users_df, index
        )

    upsert(*JOURNEYS, ("k5", "u3", at("10:00"), "/a"))
    LiveReport(store).refresh(index)
    monkeypatch.setattr(
        live_report,
        "change_in_totals",
        lambda *_: pytest.fail("Clicks were followed one by one"),
    )
    with session_settings(spark, {TASK_ROWS_SETTING: 4}):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(CounterTable, "upsert", fail)
            erase()
        erase()
    assert (
        index.sent == [[("/a", False), ("/b", True), ("/c", True)]] and not index.reads
    )
    assert collect_sorted(LiveReport(store).counted.read_files(), "user_id") == [
        ("u2",),
        ("u3",),
    ]
    assert_is_current(store, index)


def refresh_shuffle_bytes(store):
    local_dir = Path(store.spark.conf.get("spark.local.dir"))
    old_files = set(local_dir.rglob("shuffle_*.data"))
    LiveReport(store).refresh()
    return sum(
        file.stat().st_size
        for file in set(local_dir.rglob("shuffle_*.data")) - old_files
        if file.exists()
    )


@pytest.fixture
def long_past(spark, store):
    """Load 200 days of synthetic clicks, half in the snapshot and half in the log. A third come from one crawler."""
    clicks = spark.range(60_000).selectExpr(
        "md5(string(id)) AS click_id",
        "struct(if(id % 3 = 0, 'crawler', 'u' || id % 2000) AS user_id, "
        "string(TIMESTAMP_NTZ '2023-10-01' + id * INTERVAL 288 SECONDS) AS timestamp, '/' || id % 7 AS url) click_data",
    )
    store.replace(clicks.filter("click_id < '8'"))
    store.upsert(clicks.filter("click_id >= '8'"), "backlog")
    LiveReport(store).refresh()


@pytest.mark.parametrize("user, is_large", [("crawler", False), ("u7", True)])
def test_refresh_does_not_shuffle_other_users_or_crawler_history(
    request, store, upsert, long_past, user, is_large
):
    upsert(("new", user, at("10:00"), "/3", None))
    if is_large:
        request.getfixturevalue("as_if_large")
    # Shuffling all click IDs alone would take about 2 MB.
    assert refresh_shuffle_bytes(store) < 150_000
    assert_same_rows(LiveReport(store).read(), build_page_report(flatten(store.read())))


def test_crawler_history_is_not_shuffled_when_users_exceed_broadcast_limit(
    store, upsert, long_past, as_if_large
):
    upsert(
        *(
            (f"new-{user}", user, at("10:00"), "/3", None)
            for user in ("crawler", "u1", "u2", "u4", "u5", "u7")
        )
    )
    with session_settings(
        store.spark, {BROADCAST_BYTES_SETTING: 100, HOT_KEY_ROWS_SETTING: 2000}
    ):
        # Shuffling the crawler's click IDs alone would take 640,000 bytes.
        assert refresh_shuffle_bytes(store) < 300_000
    assert_same_rows(LiveReport(store).read(), build_page_report(flatten(store.read())))
