"""Gap filling: builds a regular time series per meter by filling the empty slots between its buckets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, least, when

from tallyflow.functions.times import minutes_between, steps_between
from tallyflow.operators.grid import last_slot_before, merge_rows_by_key, explode_slots
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys, get_hot_key_threshold
from tallyflow.plans.assets.points import METER, PointMap
from tallyflow.plans.readings.buckets import SERIES_KEY, STEP, build_metric_rows
from tallyflow.workspace import checkpoint


def _build_meter_sequences(
    history: DataFrame, points: PointMap
) -> tuple[Sequences, bool]:
    """Return per-meter bucket sequences, and whether the history is long enough for one gap to overload a task.

    A point has at most one bucket per reading and per slot, so one summary row per point is enough to find hot meters.
    """
    time_bounds = F.min("capture_date").alias("first"), F.max("capture_date").alias(
        "last"
    )
    point_stats = checkpoint(
        history.groupBy("point_id").agg(count("*").alias("readings"), *time_bounds)
    )
    max_slots = (
        point_stats.agg(steps_between(F.min("first"), F.max("last"), STEP) + 2).first()[
            0
        ]
        or 0
    )
    is_long_history = max_slots > get_hot_key_threshold(history.sparkSession)
    max_buckets = least("readings", steps_between("first", "last", STEP) + 2)
    hot_keys = HotKeys.find(
        points.uses.join(point_stats, "point_id"),
        [METER],
        max_buckets,
        at_most=max_slots,
    )
    hot_keys = replace(hot_keys, other_rows=hot_keys.other_rows or history.count())
    metric_rows = build_metric_rows(history, points)
    return (
        Sequences.of(
            metric_rows,
            [METER],
            ["timestamp"],
            hot_keys,
            lambda df: merge_rows_by_key(df, SERIES_KEY),
        ),
        is_long_history,
    )


def _explode_until_next_row(df: DataFrame, distribute_gaps: bool) -> DataFrame:
    return explode_slots(
        df,
        "timestamp",
        last_slot_before("next_time", "timestamp", STEP),
        STEP,
        "slot",
        distribute_gaps,
    )


def forward_fill_series(history: DataFrame, points: PointMap) -> DataFrame:
    """Forward-fill each metric over every slot from a meter's first bucket to its last.

    `fresh_metrics` counts the values measured in the slot itself, and `max_age_minutes` is the age of the oldest
    value. The forward fill runs on measured rows only; empty slots are generated last and are never shuffled.
    """
    measured_at = {
        f"{name}_at": when(isnotnull(name), col("timestamp")) for name in points.metrics
    }
    sequences, is_long_history = _build_meter_sequences(history, points)
    filled = (
        sequences.with_columns(
            fresh=sum(isnotnull(name).cast("int") for name in points.metrics),
            **measured_at,
        )
        .carry_forward([*points.metrics, *measured_at])
        .with_next(next_time="timestamp")
        .rows()
    )
    return _explode_until_next_row(
        filled.withColumn("oldest", least("timestamp", *measured_at)), is_long_history
    ).select(
        METER,
        col("slot").alias("timestamp"),
        *points.metrics,
        when(col("slot") == col("timestamp"), col("fresh"))
        .otherwise(0)
        .alias("fresh_metrics"),
        minutes_between("oldest", "slot").cast("long").alias("max_age_minutes"),
    )


def interpolate_series(meters: DataFrame, history: DataFrame, metric: str) -> DataFrame:
    """Linearly interpolate one metric over every slot from its first bucket to its last."""
    sequences, is_long_history = _build_meter_sequences(
        history, PointMap.of_metrics(meters, metric)
    )
    slots = _explode_until_next_row(
        sequences.with_next(next_time="timestamp", next_value=metric).rows(),
        is_long_history,
    )
    is_gap = col("slot") != col("timestamp")
    value = col(metric)
    fraction = minutes_between("timestamp", "slot") / minutes_between(
        "timestamp", "next_time"
    )
    filled = when(is_gap, value + (col("next_value") - value) * fraction).otherwise(
        value
    )
    return slots.select(
        METER,
        col("slot").alias("timestamp"),
        filled.alias(metric),
        is_gap.alias("interpolated"),
    )
