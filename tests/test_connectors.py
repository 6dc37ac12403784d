"""Tests for the Kafka and Elasticsearch adapters, using file-backed fakes of the two Spark connectors.

These verify what the adapters send and how they parse responses. They do not cover integration with real servers.
"""

import json
import sys
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tallyflow.sources.indexes import CONTENT_DIGEST, DOCUMENT_ID, SearchIndex
from tallyflow.sources.topics import KafkaTopic
from tests.support.rows import make_df, collect_sorted

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRIVAL = datetime(2024, 3, 10, 2, 30)


class FakeKafkaSource(DataSource):
    """Fake connector that stores each topic as a directory under the "broker" path, with one file per record."""

    def schema(self):
        return "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

    def writer(self, schema, overwrite):
        assert schema.names == ["value"] and not overwrite
        return FakeKafkaWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def simpleStreamReader(self, schema):
        assert (
            self.options["startingOffsets"] == "earliest"
            and int(self.options["maxOffsetsPerTrigger"]) > 0
        )
        return FakeKafkaReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, topic):
        self.topic = topic

    def write(self, iterator):
        for row in iterator:
            (self.topic / uuid4().hex).write_text(row.value, encoding="utf-8")
        return WriterCommitMessage()


class FakeKafkaReader(SimpleDataSourceStreamReader):
    def __init__(self, topic):
        self.topic = topic

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        values = sorted(file.read_bytes() for file in self.topic.iterdir())
        messages = [
            (value, 3, offset, ARRIVAL.replace(tzinfo=UTC))
            for offset, value in enumerate(values)
        ]
        return iter(messages[start["offset"] :]), {"offset": len(messages)}


class FakeElasticsearchSource(DataSource, DataSourceReader, DataSourceWriter):
    """Fake connector that stores each index as a directory under the "node" path, with one file per document ID."""

    def schema(self):
        return f"{DOCUMENT_ID} STRING, {CONTENT_DIGEST} STRING"

    def reader(self, schema):
        return self

    def writer(self, schema, overwrite):
        return self

    def read(self, partition):
        yield from (
            (file.name, json.loads(file.read_text())[CONTENT_DIGEST])
            for file in self._index().iterdir()
        )

    def write(self, iterator):
        for row in iterator:
            document_path = self._index() / row[self.options["es.mapping.id"]]
            if self.options["es.write.operation"] == "delete":
                document_path.unlink()
            else:
                document_path.write_text(json.dumps(row.asDict()))
        return WriterCommitMessage()

    def _index(self):
        return Path(self.options["es.nodes"], self.options["es.resource"])


def test_records_published_to_kafka_are_consumed_as_click_lines(spark, tmp_path):
    (tmp_path / "clicks").mkdir()
    spark.dataSource.register(FakeKafkaSource)
    topic = KafkaTopic(str(tmp_path), "clicks", connector=FakeKafkaSource.name())
    topic.publish(
        make_df(
            spark, [("k1", "k1,café"), ("k2", "k2,")], "click_id STRING, value STRING"
        )
    )

    writer = topic.subscribe(spark).writeStream.format("memory").queryName("received")
    query = writer.start(checkpointLocation=f"{tmp_path}/progress")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted(spark.table("received")) == [
        (0, 3, ARRIVAL, "k1,café", None),
        (1, 3, ARRIVAL, "k2,", None),
    ]


def test_search_index_matches_latest_publish_and_skips_unchanged_documents(
    spark, tmp_path
):
    (tmp_path / "report").mkdir()
    spark.dataSource.register(FakeElasticsearchSource)
    index = SearchIndex(
        str(tmp_path), "report", connector=FakeElasticsearchSource.name()
    )
    for rows in ([("/a", 1), ("/b", 2)], [("/b", 3), ("/c", 4)]):
        index.publish(make_df(spark, rows, "url STRING, clicks INT"), ["url"])
        documents = [
            json.loads(file.read_text()) for file in (tmp_path / "report").iterdir()
        ]
        assert (
            sorted((document["url"], document["clicks"]) for document in documents)
            == rows
        )

    mtimes_before = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "report").iterdir()
    }
    index.publish(
        make_df(spark, [("/b", 3), ("/c", 5)], "url STRING, clicks INT"), ["url"]
    )
    rewritten_files = [
        file for file in mtimes_before if file.stat().st_mtime_ns != mtimes_before[file]
    ]
    assert [json.loads(file.read_text())["url"] for file in rewritten_files] == ["/c"]
