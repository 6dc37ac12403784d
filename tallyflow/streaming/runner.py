"""Configuration and startup for the streaming jobs.

Each job passes its micro-batches to a function that tags its writes with a batch label. On restart, Spark replays
the unfinished batch with the same label. Tables skip labels they have already committed, giving exactly-once writes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.columns import ColumnOrName
from tallyflow.functions.times import epoch_micros, format_interval
from tallyflow.session import session_settings
from tallyflow.sources.folders import path_exists
from tallyflow.workspace import checkpoint

EVENT_TIME = "_event_time"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore"

# Use RocksDB to keep state on executor disks instead of the heap, and checkpoint only the changelog.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoint: Checkpoint location on shared storage for offsets and state. Reuse it to resume. A new
            location reprocesses the input, so it also requires new output tables.
        interval: Trigger interval between micro-batches. If unset, the job processes all available data and stops.
        lateness: Watermark delay for jobs with per-click or per-bucket state. Past it, state is evicted and
            late data is dropped. By default there is no watermark, and state grows without bound.
        state_partitions: Number of state store partitions, fixed on the first run. Defaults to one per core.
    """

    checkpoint: str
    interval: timedelta | None = None
    lateness: timedelta | None = None
    state_partitions: int | None = None

    def with_watermark(self, df: DataFrame, event_time: ColumnOrName) -> DataFrame:
        """Add the `_event_time` column. State keyed by it is evicted `lateness` after `event_time`, if configured."""
        # Watermarks do not support TIMESTAMP_NTZ, so convert to TIMESTAMP.
        df = df.withColumn(EVENT_TIME, timestamp_micros(epoch_micros(event_time)))
        return (
            df
            if self.lateness is None
            else df.withWatermark(EVENT_TIME, format_interval(self.lateness))
        )


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, label)` with each micro-batch's new and updated rows."""
    spark = df.sparkSession
    may_be_replay = path_exists(spark, options.checkpoint)
    # The streaming query overrides these settings, but `write_batch` runs batch jobs and should use the originals.
    batch_settings = {
        name: spark.conf.get(name)
        for name in ("spark.sql.adaptive.enabled", _SHUFFLE_PARTITIONS)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            # Tables may skip a replayed batch, but state is committed only if it is evaluated, so materialize it.
            batch_df, may_be_replay = checkpoint(batch_df), False
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with session_settings(batch_df.sparkSession, batch_settings):
            write_batch(batch_df, f"{query_id}-{batch_id}")

    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", options.checkpoint
    )
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(options.interval))
    stream_settings = {
        name: spark.conf.get(name, None) or default
        for name, default in _STATE_DEFAULTS.items()
    }
    stream_settings[_SHUFFLE_PARTITIONS] = (
        options.state_partitions or spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, stream_settings):
        return writer.foreachBatch(process_batch).start()
