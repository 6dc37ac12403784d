"""Test streaming jobs one micro-batch at a time. Each batch restarts from the checkpoint, some after a crash."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from itertools import chain, count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.plans.assets.points import PointMap
from tallyflow.plans.clicks.reports import REPORT_SCHEMA
from tallyflow.plans.clicks.store import flatten, open_click_store
from tallyflow.session import session_settings
from tallyflow.sources.datasets import SCHEMAS, read_table, table_path
from tallyflow.sources.feeds import read_feed, replay
from tallyflow.sources.indexes import JsonFolder
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.sources.topics import TextFolder, assign_line_offsets
from tallyflow.streaming import ingest, production, queries, sensors, sql, traffic
from tallyflow.streaming.runner import StreamOptions, start_stream
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import NAN, arrow_table, at, make_df, collect_sorted

OFFSETS = count()


class FeedHarness:
    """Write input files to a landing directory and restart the streaming job for each one."""

    def __init__(self, spark, base_dir, table, start_job):
        self.spark = spark
        self.schema = SCHEMAS[table]
        self.start = start_job
        self.landing = base_dir / f"{table}.parquet"
        self.landing.mkdir()
        self.options = StreamOptions(str(base_dir / "progress"), state_partitions=2)
        self.numbers = count()

    def send(self, *rows, crash=False):
        pq.write_table(
            arrow_table(rows, self.schema),
            self.landing / f"{next(self.numbers)}.parquet",
        )
        if crash:
            self._run_until_first_write()
        self._run()

    def _run(self):
        self.start(
            read_feed(self.spark, str(self.landing), self.schema), self.options
        ).awaitTermination()

    def _run_until_first_write(self):
        original_upsert = KeyedTable.upsert

        def upsert_then_fail(*args):
            original_upsert(*args)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            self._run()


def make_message(click_id, user_id, event_time, url, arrival="12:00", error=None):
    """Build a click message. All test messages, including the malformed ones below, are synthetic."""
    return (
        next(OFFSETS),
        0,
        at(arrival),
        f"{click_id},{user_id},{at(event_time)},{url},North,,,,",
        error,
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_rows_exactly_once_and_copies_only_when_needed(
    spark, tmp_path, files
):
    spark.range(24, numPartitions=files).write.parquet(f"{tmp_path}/table")
    stream_df = replay(
        spark, f"{tmp_path}/table", "id BIGINT", scratch=f"{tmp_path}/copy"
    )
    batches = []
    options = StreamOptions(f"{tmp_path}/progress")
    start_stream(
        stream_df,
        lambda batch_df, _: batches.append([n for (n,) in collect_sorted(batch_df)]),
        options,
    ).awaitTermination()
    assert list(map(len, batches)) == [8, 8, 8]
    assert sorted(chain(*batches)) == list(range(24))
    assert (tmp_path / "copy").exists() == (files == 1)


def test_replay_resumes_from_checkpoint_after_second_batch_fails(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_in_second_batch(table, changes, label):
        if label.endswith("-1"):
            raise OSError("power cut")
        return original_upsert(table, changes, label)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "upsert", fail_in_second_batch)
        queries.click_stream_ingest(spark, odd_dir, str(tmp_path))
    resumed_df = queries.click_stream_ingest(spark, odd_dir, str(tmp_path))
    assert_same_rows(resumed_df, run_sql(sql.CLICK_STREAM_INGEST, odd_dir))


@pytest.mark.parametrize("kind", ["parquet", "text"])
def test_reads_old_files_and_splits_backlog_into_batches(spark, tmp_path, kind):
    landing_dir = tmp_path / "landing"
    read_options = {"maxBytesPerTrigger": "1"}
    batches = []
    landing_dir.mkdir()
    for file_ages in ([0], [30, 4000, 400]):
        for age_days in file_ages:
            file = landing_dir / f"{age_days}.{kind}"
            mtime = time.time() - 86_400 * age_days
            if kind == "text":
                file.write_text(f"{age_days}\n")
            else:
                pq.write_table(arrow_table([(str(age_days),)], "value STRING"), file)
            os.utime(file, (mtime, mtime))
        if kind == "text":
            stream_df = TextFolder(str(landing_dir), options=read_options).subscribe(
                spark
            )
        else:
            stream_df = read_feed(spark, str(landing_dir), "value STRING", read_options)
        options = StreamOptions(f"{tmp_path}/progress")
        start_stream(
            stream_df,
            lambda batch_df, _: batches.append(collect_sorted(batch_df, "value")),
            options,
        ).awaitTermination()
    assert batches == [[("0",)], [("4000",)], [("400",)], [("30",)]]


@pytest.mark.parametrize("block_bytes", [200, 2**20])
def test_text_topic_deduplication_keeps_last_line(spark, tmp_path, block_bytes):
    (tmp_path / "topic").mkdir()
    versions = "".join(f"k1,u1,noon,/{i},North,,,,phone\r\n" for i in range(20))
    (tmp_path / "topic" / "clicks.txt").write_bytes(
        f"{versions}\nk2,cut short\n".encode()
    )
    store = open_click_store(spark, f"{tmp_path}/store")
    quarantine = ingest.open_quarantine(spark, f"{tmp_path}/bad")
    messages_df = TextFolder(f"{tmp_path}/topic").subscribe(spark)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    with session_settings(spark, split_conf):
        ingest.ingest_clicks(
            messages_df, store, quarantine, StreamOptions(f"{tmp_path}/progress")
        ).awaitTermination()
    assert collect_sorted(flatten(store.read()), "click_id", "url", "device") == [
        ("k1", "/19", "phone")
    ]
    assert collect_sorted(quarantine.read(), "value") == [("",), ("k2,cut short",)]


@pytest.mark.parametrize(
    "arrivals", [["abcdefgh"], ["hb", "g"]], ids=["together", "the last name first"]
)
def test_greatest_file_name_breaks_mtime_ties(spark, tmp_path, arrivals):
    (tmp_path / "topic").mkdir()
    store = open_click_store(spark, f"{tmp_path}/store")
    quarantine = ingest.open_quarantine(spark, f"{tmp_path}/bad")
    for names in arrivals:
        for name in names:
            file = tmp_path / "topic" / f"{name}.txt"
            file.write_text(
                "cut short\n"
                + f"k1,u1,noon,/{name},North,,,,\n" * (ord("i") - ord(name))
            )
            os.utime(file, (1_700_000_000, 1_700_000_000))
        messages_df = TextFolder(f"{tmp_path}/topic").subscribe(spark)
        ingest.ingest_clicks(
            messages_df, store, quarantine, StreamOptions(f"{tmp_path}/progress")
        ).awaitTermination()
    assert collect_sorted(flatten(store.read()), "url") == [("/h",)]
    assert quarantine.read().count() == len("".join(arrivals))


def test_line_offsets_are_assigned_without_python_workers(spark, tmp_path, capsys):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "clicks.txt").write_text("c\nb\nb\na\n")
    lines_with_offsets = []

    def process_batch(batch_df, _):
        assign_line_offsets(batch_df).explain()
        lines_with_offsets.extend(
            collect_sorted(assign_line_offsets(batch_df), "msg_offset", "value")
        )

    query = start_stream(
        TextFolder(f"{tmp_path}/topic").subscribe(spark),
        process_batch,
        StreamOptions(f"{tmp_path}/progress"),
    )
    query.awaitTermination()
    query.explain()
    plans = capsys.readouterr().out
    assert lines_with_offsets == list(enumerate("cbba"))
    assert (
        "FileScan text" in plans
        and "Window" in plans
        and "Python" not in plans
        and "Arrow" not in plans
    )


def test_report_is_up_to_date_after_run_completes(spark, odd_dir, tmp_path):
    store = open_click_store(spark, f"{tmp_path}/store")
    quarantine = ingest.open_quarantine(spark, f"{tmp_path}/bad")
    messages_df = replay(
        spark,
        table_path(odd_dir, "click_lines"),
        SCHEMAS["click_lines"],
        f"{tmp_path}/feed",
    )
    refresh = ingest.ReportRefresh(JsonFolder(f"{tmp_path}/index"), every=100)
    ingest.ingest_clicks(
        messages_df, store, quarantine, StreamOptions(f"{tmp_path}/progress"), refresh
    ).awaitTermination()
    assert_same_rows(
        refresh.index.read(spark, REPORT_SCHEMA),
        run_sql(sql.CLICK_TOPIC_TO_INDEX, odd_dir),
    )


def test_ingestion_updates_store_quarantine_and_report(spark, tmp_path):
    store = open_click_store(spark, f"{tmp_path}/store")
    quarantine = ingest.open_quarantine(spark, f"{tmp_path}/bad")
    index = JsonFolder(f"{tmp_path}/index")

    def start_job(stream_df, options):
        return ingest.ingest_clicks(
            stream_df, store, quarantine, options, ingest.ReportRefresh(index)
        )

    feed = FeedHarness(spark, tmp_path, "click_lines", start_job)
    truncated_message = (-1, 0, at("12:00"), "k9,u1", None)
    feed.send(
        make_message("k1", "u1", "10:00", "/a"),
        make_message("k2", "u1", "10:01", "/b"),
        truncated_message,
    )
    assert collect_sorted(index.read(spark, REPORT_SCHEMA)) == [
        ("/a", "North", 1, 1, 60),
        ("/b", "North", 1, 1, None),
    ]

    feed.send(
        make_message("k1", "u1", "10:00", "/overtaken", arrival="11:00"),
        make_message("k2", "u1", "10:02", "/a", arrival="13:00"),
        make_message("k2", "u1", "10:02", "/garbled", arrival="14:00", error="timeout"),
        truncated_message,
        crash=True,
    )
    assert collect_sorted(flatten(store.read()), "click_id", "url") == [
        ("k1", "/a"),
        ("k2", "/a"),
    ]
    assert collect_sorted(quarantine.read(), "reason") == [
        ("too_few_fields",),
        ("transport_error",),
    ]
    assert collect_sorted(index.read(spark, REPORT_SCHEMA)) == [
        ("/a", "North", 2, 1, 120)
    ]


@pytest.mark.parametrize("lateness, clicks", [(None, 2), (timedelta(hours=1), 1)])
def test_traffic_deduplicates_clicks_and_respects_allowed_lateness(
    spark, tmp_path, lateness, clicks
):
    table = traffic.open_page_traffic(spark, f"{tmp_path}/traffic")

    def start_job(stream_df, options):
        return traffic.track_page_traffic(
            stream_df, table, replace(options, lateness=lateness)
        )

    feed = FeedHarness(spark, tmp_path, "click_lines", start_job)
    feed.send(
        make_message("k1", "u1", "10:00", "/a"), make_message("k2", "u2", "20:00", "/b")
    )
    feed.send(
        make_message("k1", "u1", "10:00", "/a"),
        make_message("k3", "u1", "10:14", "/a"),
        crash=True,
    )
    window_starts = ["09:15", "09:30", "09:45", "10:00"]
    assert collect_sorted(table.read().filter("url = '/a'")) == [
        (at(start), "/a", clicks, 1) for start in window_starts
    ]


def test_late_click_merges_two_sessions(spark, tmp_path):
    table = traffic.open_sessions(spark, f"{tmp_path}/sessions")
    feed = FeedHarness(
        spark,
        tmp_path,
        "click_lines",
        lambda stream_df, options: traffic.track_sessions(stream_df, table, options),
    )
    feed.send(
        make_message("k1", "u1", "10:00", "/"),
        make_message("k2", "u1", "10:30", "/"),
        make_message("k3", "", "10:00", "/"),
    )
    assert collect_sorted(table.read()) == [
        ("u1", at("10:00"), at("10:00"), 1),
        ("u1", at("10:30"), at("10:30"), 1),
    ]
    feed.send(
        make_message("k4", "u1", "10:29:59", "/"),
        make_message("k1", "u1", "10:00", "/other"),
        crash=True,
    )
    assert collect_sorted(table.read()) == [("u1", at("10:00"), at("10:30"), 3)]
    feed.send(make_message("k1", "u1", "10:00", "/"))
    feed.send(make_message("k5", "u1", "10:10", "/"))
    assert collect_sorted(table.read()) == [("u1", at("10:00"), at("10:30"), 4)]


def test_late_readings_remove_and_restore_bucket(spark, tmp_path):
    table = sensors.open_meter_buckets(spark, f"{tmp_path}/buckets")
    point_map = PointMap.of_assets(
        make_df(spark, [(1, 5), (2, 5)], "container_id BIGINT, flow_rate BIGINT")
    )

    def start_job(stream_df, options):
        return sensors.track_meter_buckets(
            stream_df, point_map, table, replace(options, lateness=timedelta(days=1))
        )

    feed = FeedHarness(spark, tmp_path, "point_history", start_job)
    feed.send((5, at("10:01"), 100), (6, at("10:01"), 100))
    assert collect_sorted(table.read(), "container_id", "value") == [(1, 100), (2, 100)]
    feed.send((5, at("10:02"), 19900), crash=True)
    assert table.read().isEmpty()
    feed.send((5, at("10:01"), 100))
    assert collect_sorted(table.read()) == [
        (meter, "flow_rate", at("10:00"), 6700, 3) for meter in (1, 2)
    ]


def test_late_reading_only_updates_previous_reading(spark, tmp_path):
    table = sensors.open_latest_readings(spark, f"{tmp_path}/latest")

    def start_job(stream_df, options):
        return sensors.track_latest_readings(stream_df, table, options)

    feed = FeedHarness(spark, tmp_path, "point_history", start_job)
    feed.send(
        (1, at("10:00"), 5),
        (1, at("08:00"), 3),
        (2, at("10:00"), 1),
        (2, at("11:00"), 10000),
    )
    feed.send((1, at("09:00"), 4), (1, at("10:00"), 2), crash=True)
    assert collect_sorted(table.read()) == [
        (1, at("10:00"), 5, at("09:00"), 4),
        (2, at("10:00"), 1, None, None),
    ]


def test_query_with_trigger_interval_keeps_running_and_preserves_session_conf(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    schema = SCHEMAS["point_history"]
    landing_dir.mkdir()
    table = sensors.open_latest_readings(spark, f"{tmp_path}/latest")
    options = StreamOptions(
        f"{tmp_path}/progress", interval=timedelta(milliseconds=200), state_partitions=7
    )
    original_conf = spark.conf.getAll
    query = sensors.track_latest_readings(
        read_feed(spark, str(landing_dir), schema), table, options
    )
    try:
        for value, event_time in enumerate(["10:00", "11:00"]):
            make_df(spark, [(1, at(event_time), value)], schema).write.mode(
                "append"
            ).parquet(str(landing_dir))
            # The first call may return early if a trigger listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(table.read(), "value") == [(value,)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_outage_alerts_are_extended_and_retracted(spark, tmp_path):
    activity_spans = sensors.open_activity_spans(spark, f"{tmp_path}/heard")
    alerts = sensors.open_outages(spark, f"{tmp_path}/alerts")

    def start_job(stream_df, options):
        return sensors.track_outages(stream_df, activity_spans, alerts, options)

    feed = FeedHarness(spark, tmp_path, "point_history", start_job)
    day1, day2, day3, day4 = (at("00:00", day) for day in (1, 2, 3, 4))
    feed.send((1, day1, 1), (1, day2, NAN), (1, day3, 1), (2, day1, 1))
    assert collect_sorted(alerts.read()) == [(1, day1, day3, 48), (2, day1, None, 48)]
    feed.send((1, day2, 99999), (3, day4, 1), crash=True)
    assert collect_sorted(alerts.read()) == [(2, day1, None, 72)]


def test_production_series_matches_reference_sql_after_every_batch(spark, tmp_path):
    meter_rows = [(meter, *[None] * 10, meter // 2, None) for meter in range(60)]
    for name, rows in {"meters": meter_rows, "wells": []}.items():
        pq.write_table(
            arrow_table(rows, SCHEMAS[name]), table_path(str(tmp_path), name)
        )
    meters_df = read_table(spark, str(tmp_path), "meters")
    series = production.open_production(spark, f"{tmp_path}/series")
    series_ends = production.open_series_ends(spark, f"{tmp_path}/ends")

    def start_job(stream_df, options):
        return production.track_production(
            stream_df, meters_df, series, series_ends, options
        )

    # Use few slots and many outliers so that a series' first, last or only bucket is repeatedly deleted and restored.
    feed = FeedHarness(spark, tmp_path, "point_history", start_job)
    rng = Random(6)
    event_times = ["00:00", "00:15", "05:00", "09:00", "20:00"]
    values = [1, 80, 300, 25000, 25000]
    for batch_index in range(5):
        readings = [
            (rng.randrange(30), at(rng.choice(event_times)), rng.choice(values))
            for _ in range(50)
        ]
        feed.send(*readings, crash=batch_index == 2)
        assert_same_rows(
            series.read().drop("measured_at"),
            run_sql(sql.STREAM_PRODUCTION_RATE, str(tmp_path)),
        )
