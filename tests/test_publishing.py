"""Tests for click job output written to topics, indexes and export directories."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, raise_error

from tallyflow.plans.clicks import queries, store
from tallyflow.plans.clicks.messages import (
    ARRIVAL_ORDER,
    CLICK_FIELDS,
    compacted_log,
    decode,
)
from tallyflow.session import session_settings
from tallyflow.sources import indexes
from tallyflow.sources.datasets import read_table
from tallyflow.sources.folders import read_snapshot, write_snapshot
from tallyflow.sources.indexes import DOCUMENT_ID, JsonFolder
from tallyflow.sources.topics import TextFolder
from tests.support.clicks import SpyIndex
from tests.support.comparison import assert_same_rows
from tests.support.rows import make_df, collect_sorted


@pytest.fixture
def stored(spark, odd_dir):
    return read_table(spark, odd_dir, "click_store")


def test_every_click_is_published_or_quarantined(spark, odd_dir, stored, tmp_path):
    topic_path = str(tmp_path / "topic")
    quarantine_path = str(tmp_path / "set_aside")
    result_df = queries.click_topic_publish(
        spark, odd_dir, TextFolder(topic_path), quarantine_path
    )
    received_df = decode(spark.read.text(topic_path)).select(*CLICK_FIELDS)
    assert (
        0
        < received_df.count()
        == result_df.filter("published").count()
        < stored.count()
    )
    combined_df = received_df.union(spark.read.parquet(quarantine_path))
    assert_same_rows(
        combined_df.fillna(""), store.flatten(stored).select(*CLICK_FIELDS).fillna("")
    )


def test_republish_updates_and_deletes_documents(spark, tmp_path):
    schema = "url STRING, country STRING, clicks INT"
    keys = ["url", "country"]
    index = JsonFolder(str(tmp_path / "index"))
    assert index.read(spark, schema).isEmpty()

    def publish(rows):
        index.publish(make_df(spark, rows, schema), keys)
        documents = collect_sorted(index.read(spark, f"{schema}, {DOCUMENT_ID} STRING"))
        assert [document[:3] for document in documents] == rows
        return [document[3] for document in documents]

    ids = publish(
        [
            (None, None, 1),
            (None, "", 1),
            ("", None, 1),
            ("a", "b\n", 1),
            ("ab", "\n", 1),
        ]
    )
    assert len(set(ids)) == 5
    assert publish([(None, "", 7)]) == [ids[1]]


def test_only_changed_documents_are_sent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(indexes, "_AMENDMENTS_PER_EDITION", 2)
    schema = "url STRING, mean DOUBLE"
    index = SpyIndex(str(tmp_path / "index"))
    reports = [
        [("/a", 0.1 + 0.2), ("/b", None)],
        [("/a", 0.3), ("/b", None)],
        [("/a", 0.3), ("/b", 0.0)],
        [("/b", 0.0)],
        [("/a", 0.3000001), ("/b", 0.0)],
    ]
    for rows in reports:
        index.publish(make_df(spark, rows, schema), ["url"])
    assert index.sent == [[("/b", False)], [(None, True)], [("/a", False)]]
    assert collect_sorted(index.read(spark, schema)) == reports[-1]
    assert (
        len(
            {file.rpartition("/")[0] for file in index.read(spark, schema).inputFiles()}
        )
        == 2
    )


def test_log_compaction_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    path = str(tmp_path / "log")
    columns = ["click_id", *ARRIVAL_ORDER, "value"]
    compacted_df = write_snapshot(
        compacted_log(read_table(spark, odd_dir, "click_lines")), path
    )
    with pytest.raises(PySparkException, match="disk full"):
        write_snapshot(
            compacted_df.withColumn("value", raise_error("disk full").cast("string")),
            path,
        )
    assert_same_rows(read_snapshot(spark, path), compacted_df)

    write_snapshot(
        compacted_log(read_snapshot(spark, path).withColumn("msg_error", lit(None))),
        path,
    )
    assert_same_rows(
        read_snapshot(spark, path).filter("versions = 1").select(columns),
        compacted_df.select(columns),
    )


def test_cell_files_are_sorted_and_do_not_overlap(spark, stored, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.export_cells(stored, str(tmp_path / "cells"))
    files = sorted(tmp_path.glob("cells/*.parquet"))
    keys = [
        (row["row_key"], row["cell"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert all(prev_key < next_key for prev_key, next_key in pairwise(keys))


def test_export_partitions_by_day_and_never_overwrites(stored, tmp_path):
    exported_df = store.export_by_day(stored, str(tmp_path / "export"))
    assert (
        len(list(tmp_path.glob("export/click_date=*")))
        == exported_df.select("click_date").distinct().count()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.export_by_day(stored, str(tmp_path / "export"))
