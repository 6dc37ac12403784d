"""Streaming page traffic and sessionization, based on event time rather than processing time."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.times import MICROSECOND, format_interval
from tallyflow.plans.clicks.journeys import SESSION_GAP, is_tracked
from tallyflow.plans.clicks.messages import filter_accepted, decode
from tallyflow.sources.keyed_table import CounterTable, KeyedTable
from tallyflow.streaming.repeats import deduplicate_stream
from tallyflow.streaming.runner import StreamOptions, start_stream
from tallyflow.streaming.spans import absorb_events


def open_page_traffic(spark: SparkSession, path: str) -> CounterTable:
    """Open the sink table for `track_page_traffic`."""
    schema = "period_start TIMESTAMP_NTZ, url STRING, num_clicks BIGINT, num_unique_users BIGINT"
    return CounterTable(spark, path, schema, keys=["period_start", "url"])


def track_page_traffic(
    messages: DataFrame,
    traffic: CounterTable,
    options: StreamOptions,
    period: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Maintain exact counts of distinct clicks and users per page over sliding windows.

    Streaming does not support distinct counts, so IDs are deduplicated per page and window, and each new ID
    increments the table's count. The state key includes the ID, which spreads a hot page across all partitions.
    """
    period_start = window("ts", format_interval(period), format_interval(slide))[
        "start"
    ]
    clicks = decode(filter_accepted(messages)).select(
        period_start.alias("period_start"), "url", "click_id", "user_id"
    )
    ids = clicks.unpivot(traffic.keys, ["click_id", "user_id"], "kind", "id")
    ids = options.with_watermark(ids, col("period_start") + lit(period))

    def write_batch(new_ids: DataFrame, label: str) -> None:
        increments = new_ids.groupBy(*traffic.keys).agg(
            count_if(col("kind") == "click_id").alias("num_clicks"),
            count_if(col("kind") == "user_id").alias("num_unique_users"),
        )
        traffic.upsert(increments, label)

    return start_stream(deduplicate_stream(ids), write_batch, options)


def open_sessions(spark: SparkSession, path: str) -> KeyedTable:
    """Open the sink table for `track_sessions`."""
    schema = "user_id STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, num_clicks BIGINT"
    return KeyedTable(
        spark, path, schema, keys=["user_id", "session_start", "session_end"]
    )


def track_sessions(
    messages: DataFrame,
    sessions: KeyedTable,
    options: StreamOptions,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain one row per session, extending and merging sessions as clicks arrive.

    Spark's session windows emit a session only after the watermark closes it. Merging in the table also exposes
    open sessions and requires no limit on lateness.
    """
    clicks = (
        decode(filter_accepted(messages))
        .filter(is_tracked())
        .select("click_id", "user_id", "ts")
    )
    new_clicks = deduplicate_stream(options.with_watermark(clicks, "ts"))
    write_batch = partial(
        absorb_events, sessions, longest_pause=gap - MICROSECOND, count="num_clicks"
    )
    return start_stream(new_clicks.select("user_id", "ts"), write_batch, options)
