"""Tests for user data erasure. All users and messages are synthetic."""

from itertools import count
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyflow import cli
from tallyflow.plans.clicks.erasure import ErasureResult, erase_users
from tallyflow.plans.clicks.live_report import LiveReport
from tallyflow.plans.clicks.reports import REPORT_SCHEMA
from tallyflow.plans.clicks.store import flatten, open_click_store
from tallyflow.sources import folders
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.feeds import read_feed
from tallyflow.sources.indexes import JsonFolder
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.streaming.ingest import ingest_clicks, open_quarantine
from tallyflow.streaming.runner import StreamOptions
from tests.support.clicks import make_stored_clicks
from tests.support.rows import at, make_df, collect_sorted

GONE, STAYS = "to-be-forgotten", "someone-else"


def make_message(offset, click_id, user_id, url):
    return (
        offset,
        0,
        at("12:00"),
        f"{click_id},{user_id},{at('10:00')},{url},North,,,,",
        None,
    )


EARLIER_MESSAGES = [
    make_message(1, "taken-over", STAYS, "/a"),
    make_message(2, "handed-on", GONE, "/a"),
    (3, 0, at("12:00"), "k", None),
]
LATER_MESSAGES = [
    make_message(4, "taken-over", GONE, "/private"),
    make_message(5, "handed-on", STAYS, "/a"),
    (6, 0, at("12:00"), f"cut,{GONE}", None),
    (7, 0, at("12:00"), f"cut,{STAYS}", None),
]
RETAINED_CLICKS = [("anonymous", None), ("handed-on", STAYS), ("similar", GONE.upper())]


class ErasureHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.runs = count()
        self.store = open_click_store(spark, f"{folder}/kept/store")
        self.quarantine = open_quarantine(spark, f"{folder}/kept/quarantine")
        self.index = JsonFolder(f"{folder}/kept/index")
        self.users = make_df(
            spark, [(GONE,), (GONE,), (None,), ("never-seen",)], "user_id STRING"
        )
        user_by_click = {"stored": GONE, "anonymous": None, "similar": GONE.upper()}
        self.store.replace(
            make_stored_clicks(
                spark,
                *(
                    (click_id, user_id, at("09:00"), "/b")
                    for click_id, user_id in user_by_click.items()
                ),
            )
        )

    def ingest(self, messages):
        topic_path = f"{self.folder}/topic-{next(self.runs)}"
        make_df(self.spark, messages, SCHEMAS["click_lines"]).write.parquet(topic_path)
        stream = read_feed(self.spark, topic_path, SCHEMAS["click_lines"])
        ingest_clicks(
            stream, self.store, self.quarantine, StreamOptions(f"{topic_path}-progress")
        ).awaitTermination()

    def erase(self):
        return erase_users(self.store, self.quarantine, self.users, self.index)

    def files(self):
        return set((self.folder / "kept").rglob("*"))

    def files_naming(self, user_id):
        parquet_files = (file for file in self.files() if file.suffix == ".parquet")
        return [
            file
            for file in parquet_files
            if user_id in str(pq.read_table(file).to_pylist())
        ]

    def assert_is_clean(self):
        assert (
            collect_sorted(flatten(self.store.read()), "click_id", "user_id")
            == RETAINED_CLICKS
        )
        assert collect_sorted(self.quarantine.read(), "msg_offset") == [(3,), (7,)]
        assert not self.files_naming(GONE) and self.files_naming(STAYS)


@pytest.fixture
def site(spark, tmp_path):
    harness = ErasureHarness(spark, tmp_path)
    harness.ingest(EARLIER_MESSAGES)
    harness.ingest(LATER_MESSAGES)
    return harness


@pytest.mark.parametrize("is_large", [False, True])
def test_erasure_removes_user_from_files_and_report_and_survives_replay(
    spark, request, site, is_large
):
    LiveReport(site.store).refresh(site.index)
    if is_large:
        request.getfixturevalue("as_if_large")
    assert site.erase() == ErasureResult(clicks=2, messages=1, old_folders=[])
    site.assert_is_clean()
    assert collect_sorted(site.index.read(spark, REPORT_SCHEMA)) == [
        ("/a", "North", 1, 1, None),
        ("/b", "North", 2, 1, None),
    ]

    files_before = site.files()
    assert site.erase() == ErasureResult(0, 0, []) and site.files() == files_before
    for replayed_messages in (
        EARLIER_MESSAGES,
        [*LATER_MESSAGES, make_message(8, "new", GONE, "/a")],
    ):
        site.ingest(replayed_messages)
        site.assert_is_clean()


@pytest.mark.parametrize(
    "owner, step", [(KeyedTable, "compact"), (folders.Version, "discard_if_own")]
)
def test_interrupted_erasure_completes_on_retry(site, monkeypatch, owner, step):
    def fail(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(owner, step, fail)
        site.erase()
    assert site.files_naming(GONE)
    site.erase()
    site.assert_is_clean()


def test_folders_from_other_runs_are_reported_but_not_deleted(
    site, monkeypatch, capsys
):
    monkeypatch.setattr(folders, "_made_by_this_process", set())
    files_before = site.files()
    site.users.write.parquet(f"{site.folder}/users")
    path_args = (
        f"--users={site.folder}/users",
        f"--store={site.store.path}",
        f"--quarantine={site.quarantine.path}",
    )
    cli.main(["erase-users", *path_args])
    reported_folders = {
        urlparse(line).path for line in capsys.readouterr().out.splitlines()
    }
    assert files_before < site.files()
    assert {str(file.parent) for file in site.files_naming(GONE)} <= reported_folders
    assert not reported_folders & {
        urlparse(file).path.rpartition("/")[0]
        for file in site.store.read().inputFiles()
    }
    assert (
        collect_sorted(flatten(site.store.read()), "click_id", "user_id")
        == RETAINED_CLICKS
    )
