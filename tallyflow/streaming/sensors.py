"""Streaming jobs over the sensor feed: time-bucketed means, latest readings and outage alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lead,
    lit,
    min_by,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.numbers import nan_to_null
from tallyflow.functions.times import DAY, seconds_between
from tallyflow.operators.grid import compute_slot_means
from tallyflow.operators.keys import DELETED, diff_snapshots
from tallyflow.plans.assets.points import METER, PointMap
from tallyflow.plans.readings.buckets import CEILING, STEP, assign_reading_slots
from tallyflow.plans.readings.signals import filter_valid_readings
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.streaming.runner import EVENT_TIME, StreamOptions, start_stream
from tallyflow.streaming.spans import absorb_events


def bucket_updates(
    readings: DataFrame, points: PointMap, options: StreamOptions
) -> DataFrame:
    """Return a stream of updated bucket means, with `_deleted` set for those at or above `CEILING`."""
    readings = options.with_watermark(
        assign_reading_slots(points.prefilter(readings)), col("timestamp") + lit(STEP)
    )
    means = compute_slot_means(readings, ["point_id", EVENT_TIME], "value").drop(
        EVENT_TIME
    )
    return means.withColumn(DELETED, col("value") >= CEILING)


def open_meter_buckets(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of `track_meter_buckets`."""
    schema = f"{METER} BIGINT, operation STRING, timestamp TIMESTAMP_NTZ, value DOUBLE, readings BIGINT"
    return KeyedTable(spark, path, schema, keys=["timestamp", METER, "operation"])


def track_meter_buckets(
    readings: DataFrame, points: PointMap, buckets: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain each meter's bucket means. A late reading may update, delete or restore a bucket."""
    return start_stream(
        points.label(bucket_updates(readings, points, options)), buckets.upsert, options
    )


def open_latest_readings(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of `track_latest_readings`."""
    schema = f"{SCHEMAS['point_history']}, previous_date TIMESTAMP_NTZ, previous_value DOUBLE"
    return KeyedTable(spark, path, schema, keys=["point_id"])


def track_latest_readings(
    readings: DataFrame, latest: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain each point's two latest valid readings, regardless of arrival order. The table is the only state."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        latest.upsert(
            _merge_latest_readings(latest.read(), filter_valid_readings(batch_df)),
            label,
        )

    return start_stream(readings, write_batch, options)


def _merge_latest_readings(latest: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return updated rows for points where an incoming reading is among the two most recent."""
    existing = latest.selectExpr(
        "point_id",
        "stack(2, capture_date, value, previous_date, previous_value)",
        "false",
    )
    candidates = incoming.selectExpr(
        "point_id", "capture_date", "value", "true AS is_new"
    ).union(existing)
    recency_window = Window.partitionBy("point_id").orderBy(desc("capture_date"))
    return (
        candidates.groupBy("point_id", "capture_date")
        .agg(F.max("value").alias("value"), F.max("is_new").alias("is_new"))
        .withColumn("age", row_number().over(recency_window))
        .filter("age <= 2")
        .groupBy("point_id")
        .agg(
            F.max("capture_date").alias("capture_date"),
            min_by("value", "age").alias("value"),
            F.max(when(col("age") == 2, col("capture_date"))).alias("previous_date"),
            F.max(when(col("age") == 2, col("value"))).alias("previous_value"),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new")
    )


def open_activity_spans(spark: SparkSession, path: str) -> KeyedTable:
    """Open the state table of `track_outages`, which stores each point's spans of uninterrupted activity."""
    schema = "point_id BIGINT, first_heard TIMESTAMP_NTZ, last_heard TIMESTAMP_NTZ"
    return KeyedTable(
        spark, path, schema, keys=["point_id", "first_heard", "last_heard"]
    )


def open_outages(spark: SparkSession, path: str) -> KeyedTable:
    """Open the alert table written by `track_outages`."""
    schema = "point_id BIGINT, last_heard TIMESTAMP_NTZ, next_heard TIMESTAMP_NTZ, silent_hours DOUBLE"
    return KeyedTable(spark, path, schema, keys=["point_id", "last_heard"])


def track_outages(
    readings: DataFrame,
    spans: KeyedTable,
    alerts: KeyedTable,
    options: StreamOptions,
    max_gap: timedelta = DAY,
) -> StreamingQuery:
    """Maintain an alert for each gap in readings longer than `max_gap`, retracting it if late data fills the gap.

    Raw readings are not stored. Alerts are derived from `spans`, which has one row per point plus one per outage.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        activity_events = batch_df.filter(isnotnull(nan_to_null("value"))).select(
            "point_id", "capture_date"
        )
        absorb_events(spans, activity_events, label, longest_pause=max_gap)
        alerts.upsert(
            diff_snapshots(
                alerts.read(), _find_activity_gaps(spans.read(), max_gap), alerts.keys
            ),
            label,
        )

    return start_stream(readings, write_batch, options)


def _find_activity_gaps(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return gaps longer than `max_gap`. The gap after a point's last span extends to the feed's latest reading."""
    feed_end = spans.agg(F.max("last_heard")).scalar()
    next_span_start = lead("first_heard").over(
        Window.partitionBy("point_id").orderBy("first_heard")
    )
    gaps = spans.withColumn("next_heard", next_span_start).withColumn(
        "until", coalesce("next_heard", feed_end)
    )
    return gaps.filter(col("until") - col("last_heard") > lit(max_gap)).select(
        "point_id",
        "last_heard",
        "next_heard",
        (seconds_between("last_heard", "until") / 3600).alias("silent_hours"),
    )
