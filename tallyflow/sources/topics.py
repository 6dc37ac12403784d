"""Message topics backed by Kafka, or by a directory of text files when no broker is available."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, monotonically_increasing_id, row_number

from tallyflow.functions.times import to_utc
from tallyflow.sources.feeds import file_stream

MESSAGE_FILE = "msg_file"

# Maximum number of messages per micro-batch when consuming a backlog.
_MESSAGES_PER_BATCH = 50_000_000


class Topic(Protocol):
    def publish(self, records: DataFrame) -> None:
        """Publish each `value` without a key. Block until all are delivered, and raise on failure."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages in the `click_lines` schema, from the earliest offset unless resuming from a checkpoint."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    Delivery is at-least-once: a retried task resends its records. Ingestion upserts by click ID, so duplicates
    have no effect downstream. `options` are passed to the connector, e.g. `kafka.group.id` if the brokers
    require a consumer group. Offsets are always tracked in the stream's checkpoint.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def publish(self, records: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        records.select("value").write.save(
            format=self.connector, mode="append", **{**options, **self.options}
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        options["maxOffsetsPerTrigger"] = str(_MESSAGES_PER_BATCH)
        records = spark.readStream.load(
            format=self.connector, **{**options, **self.options}
        )
        return _as_messages(records, col("offset"), col("partition"), col("timestamp"))


@dataclass(frozen=True)
class TextFolder:
    """A topic backed by a directory of text files with one record per line.

    A record's arrival time is its file's modification time. Ties are broken by file name, then by line order.
    There is no limit on file size or age. `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger`.
    """

    path: str
    records_per_file: int = 200_000
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame) -> None:
        records.select("value").write.mode("append").option(
            "maxRecordsPerFile", self.records_per_file
        ).text(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages with a `msg_file` column. Offsets are per block until `assign_line_offsets` is applied."""
        records = (
            file_stream(spark, self.options)
            .text(self.path)
            .select("value", col("_metadata").alias("file"))
        )
        metadata = col("file")
        position_columns = (
            metadata["file_block_start"],
            lit(0),
            metadata["file_modification_time"],
        )
        return _as_messages(
            records, *position_columns, metadata["file_path"].alias(MESSAGE_FILE)
        )


def assign_line_offsets(batch_df: DataFrame) -> DataFrame:
    """Assign offsets in line order to a `TextFolder` micro-batch. Batches from other sources are returned unchanged.

    Spark numbers rows only within a batch. A file block has no more lines than bytes, so block start plus line
    index increases monotonically across the file. Each block is read by one task, which bounds the window size.
    """
    if MESSAGE_FILE not in batch_df.columns:
        return batch_df
    line_index = (
        row_number().over(
            Window.partitionBy(MESSAGE_FILE, "msg_offset").orderBy("_read_as")
        )
        - 1
    )
    with_read_order = batch_df.withColumn("_read_as", monotonically_increasing_id())
    return with_read_order.withColumn(
        "msg_offset", col("msg_offset") + line_index
    ).drop("_read_as")


def _as_messages(
    records: DataFrame,
    offset: Column,
    partition: Column,
    arrival_ts: Column,
    *extra_columns: Column,
) -> DataFrame:
    """Project to the message schema. `msg_error` is null because Spark sources retry or fail on transport errors."""
    return records.select(
        offset.alias("msg_offset"),
        partition.alias("msg_partition"),
        to_utc(arrival_ts).alias("arrival_ts"),
        col("value").cast("string"),
        lit(None).cast("string").alias("msg_error"),
        *extra_columns,
    )
