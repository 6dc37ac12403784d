"""Time bucketing. A bucket is the mean of one point's readings over one clock-aligned time slot."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    when,
)

from tallyflow.functions.times import start_of_day, slot_start, week_start_date
from tallyflow.operators.grid import (
    assign_slots,
    merge_rows_by_key,
    pivot_columns,
    compute_slot_means,
)
from tallyflow.operators.sizing import repartition_for_rows, get_rows_per_task
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.assets.points import METER, PointMap

STEP = timedelta(minutes=15)

# Sensors report faults as huge values. Buckets with a mean at or above this are dropped; there is no lower bound.
CEILING = 10_000.0

SERIES_KEY = (METER, "timestamp")


def assign_reading_slots(history: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Return the readings that have a time and a value, with their slot start as `timestamp`."""
    return assign_slots(history, "capture_date", "value", step)


def find_hot_points(history: DataFrame) -> HotKeys:
    """Find points with too many readings for one task, along with row counts. Streaming input is not counted."""
    return (
        HotKeys(["point_id"])
        if history.isStreaming
        else HotKeys.find(history, ["point_id"])
    )


def compute_valid_buckets(
    history: DataFrame,
    step: timedelta = STEP,
    ceiling: float | None = CEILING,
    chatty: HotKeys | None = None,
) -> DataFrame:
    """Compute buckets and keep those below `ceiling`, if set. It applies to the mean, not to individual readings.

    This also handles skew from the hot points in `chatty`: their readings are partially aggregated before the
    shuffle, and the result has at most one row per point and slot. Other points may have nearly as many buckets as
    readings, so in a large history they are first repartitioned according to their row count.
    """
    chatty = find_hot_points(history) if chatty is None else chatty
    subsets = [assign_reading_slots(history, step)]
    if chatty.other_rows > get_rows_per_task(history.sparkSession):
        non_hot_df, hot_df = chatty.split(*subsets)
        subsets = [
            repartition_for_rows(non_hot_df, chatty.other_rows, "point_id"),
            hot_df,
        ]
    buckets = reduce(
        DataFrame.union,
        (
            compute_slot_means(df, ["point_id"], "value")
            for df in subsets
            if df is not None
        ),
    )
    return buckets if ceiling is None else buckets.filter(col("value") < ceiling)


def downsample(
    history: DataFrame,
    points: PointMap,
    step: timedelta = STEP,
    ceiling: float = CEILING,
) -> DataFrame:
    """Return the valid buckets for the points in use."""
    buckets = compute_valid_buckets(points.prefilter(history), step, ceiling)
    return buckets if points.is_small else points.in_use(buckets)


def build_metric_rows(
    history: DataFrame,
    points: PointMap,
    step: timedelta = STEP,
    ceiling: float | None = CEILING,
    shuffle_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per meter, metric and valid bucket, with the value in that metric's column.

    If `shuffle_by` is set, the result is partitioned by those columns, with the partition count sized to the readings.
    """
    hot_points = find_hot_points(history := points.prefilter(history))
    reading_count = hot_points.hot_rows + hot_points.other_rows
    labelled = points.label(
        compute_valid_buckets(history, step, ceiling, hot_points), reading_count
    )
    if shuffle_by:
        labelled = repartition_for_rows(
            labelled.repartition(*shuffle_by), reading_count, *shuffle_by
        )
    return labelled.select(
        *SERIES_KEY, *pivot_columns("operation", points.metrics, "value")
    )


def build_measured_series(
    history: DataFrame,
    points: PointMap,
    step: timedelta = STEP,
    ceiling: float = CEILING,
) -> DataFrame:
    """Return one row per meter and slot that has any measurement, with one column per metric."""
    return merge_rows_by_key(
        build_metric_rows(history, points, step, ceiling, shuffle_by=SERIES_KEY),
        SERIES_KEY,
    )


def find_outlier_buckets(history: DataFrame, ceiling: float = CEILING) -> DataFrame:
    """Find buckets containing a reading at or above the ceiling, and flag those that are dropped as a result."""
    is_high = col("value") >= ceiling
    buckets = (
        assign_reading_slots(history)
        .groupBy("point_id", "timestamp")
        .agg(
            count("*").alias("readings"),
            count_if(is_high).alias("high_readings"),
            avg("value").alias("mean_value"),
            (avg("value") >= ceiling).alias("dropped"),
            avg(when(~is_high, col("value"))).alias("mean_without_high"),
        )
    )
    return buckets.filter("high_readings > 0")


def roll_up_buckets(history: DataFrame) -> DataFrame:
    """Aggregate each point's valid buckets by hour, day and week. All three share one shuffle by point and week."""
    hot_points = find_hot_points(history)
    keys = ("point_id", "week")
    buckets = compute_valid_buckets(history, chatty=hot_points).withColumn(
        "week", week_start_date("timestamp")
    )
    buckets = repartition_for_rows(
        buckets.repartition(*keys), hot_points.hot_rows + hot_points.other_rows, *keys
    )
    buckets = buckets.withColumn("hour", slot_start("timestamp", timedelta(hours=1)))
    period_starts = array("hour", start_of_day("timestamp"), start_of_day("week"))
    periods = explode(map_from_arrays(lit(["hour", "day", "week"]), period_starts))
    return (
        buckets.select("*", periods.alias("resolution", "period_start"))
        .groupBy("point_id", "week", "resolution", "period_start")
        .agg(
            count("*").alias("buckets"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            min_by("value", "timestamp").alias("open_value"),
            max_by("value", "timestamp").alias("close_value"),
        )
        .drop("week")
    )
