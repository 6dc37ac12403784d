"""Daily production volumes. `flow_today` is cumulative from midnight, so a day's last bucket gives its volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    grouping,
    lit,
    max_by,
    median,
    sequence,
    trunc,
    when,
)

from tallyflow.functions.times import DAY, date_of, minutes_between
from tallyflow.operators.grid import merge_rows_by_key
from tallyflow.operators.sequences import Sequences
from tallyflow.plans.assets.points import METER, PointMap
from tallyflow.plans.readings.buckets import STEP, downsample, compute_valid_buckets
from tallyflow.workspace import checkpoint


def _get_daily_closes(history: DataFrame, points: PointMap) -> DataFrame:
    """Return the last valid bucket of each date, for every meter and metric that a point maps to."""
    daily_groups = compute_valid_buckets(points.prefilter(history)).groupBy(
        "point_id", date_of("timestamp").alias("production_date")
    )
    return points.label(
        daily_groups.agg(
            max_by("value", "timestamp").alias("value"),
            F.max("timestamp").alias("closed_at"),
        )
    )


def reconcile_volumes(meters: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each meter's daily closing counter value with the volume it reported for that date a day later."""
    is_counter = col("operation") == "flow_today"
    volumes = _get_daily_closes(
        history, PointMap.of_metrics(meters, "flow_today", "flow_yesterday")
    ).select(
        METER,
        date_sub("production_date", when(is_counter, 0).otherwise(1)).alias(
            "production_date"
        ),
        when(is_counter, col("value")).alias("counted_volume"),
        when(is_counter, col("closed_at")).alias("counted_at"),
        when(~is_counter, col("value")).alias("reported_volume"),
    )
    merged = merge_rows_by_key(volumes, [METER, "production_date"])
    return merged.withColumn(
        "difference", col("reported_volume") - col("counted_volume")
    )


def compute_production_totals(meters: DataFrame, history: DataFrame) -> DataFrame:
    """Compute daily and month-to-date volumes at location, route and field level, as indicated by `grain`."""
    group_cols = ("grain", "route", "location")
    volumes = _get_daily_closes(history, PointMap.of_metrics(meters, "flow_today"))
    grain = (
        when(grouping("route") == 1, "field")
        .when(grouping("location") == 1, "route")
        .otherwise("location")
    )
    totals = (
        volumes.join(meters.select(METER, "route", "location"), METER)
        .groupingSets(
            [
                ["production_date", "route", "location"],
                ["production_date", "route"],
                ["production_date"],
            ],
            "production_date",
            "route",
            "location",
        )
        .agg(
            grain.alias("grain"),
            count("*").alias("meter_count"),
            F.sum("value").alias("volume"),
        )
    )
    month_window = Window.partitionBy(
        *group_cols, trunc("production_date", "month")
    ).orderBy("production_date")
    month_to_date = F.sum("volume").over(month_window).alias("month_to_date")
    return totals.select(
        *group_cols, "production_date", "meter_count", "volume", month_to_date
    )


def estimate_downtime_losses(
    meters: DataFrame, history: DataFrame, lookback: timedelta = 7 * DAY
) -> DataFrame:
    """Find each meter's runs of zero-flow buckets and estimate the lost volume from a baseline rate.

    The baseline is the median of the positive buckets in the `lookback` window before the outage. Negative buckets
    and missing slots do not end a run. An ongoing run is measured to the end of its last slot.
    """
    points = PointMap.of_metrics(meters, "flow_rate")
    buckets = checkpoint(
        downsample(history, points).filter("value >= 0").drop("readings")
    )
    time = col("timestamp")
    is_run_end = expr("(value = 0) <> (next_value = 0)")
    runs = (
        Sequences.of(buckets, ["point_id"], ["timestamp"])
        .with_next(next_time="timestamp", next_value="value")
        .with_columns(
            stopped_at=time,
            last_slot=time,
            resumed_at=expr("if(next_value > 0, next_time, NULL)"),
        )
        .runs(
            is_run_end, value=F.max, stopped_at=F.min, last_slot=F.max, resumed_at=F.max
        )
    )
    down_hours = (
        minutes_between(
            "stopped_at", coalesce("resumed_at", col("last_slot") + lit(STEP))
        )
        / 60
    )
    outages = runs.filter("value = 0").select(
        "point_id", "stopped_at", "resumed_at", down_hours.alias("down_hours")
    )

    # Each outage joins only to buckets on the dates in its lookback window, so the built-in median is safe here.
    lookback_start = col("stopped_at") - lit(lookback)
    lookback_dates = outages.withColumn(
        "date", explode(sequence(date_of(lookback_start), date_of("stopped_at")))
    )
    positive_buckets = buckets.filter("value > 0").withColumn("date", date_of(time))
    baseline = median(
        when((time >= lookback_start) & (time < col("stopped_at")), col("value"))
    ).alias("baseline_rate")
    losses = (
        lookback_dates.join(positive_buckets, ["point_id", "date"], "left")
        .groupBy(*outages.columns)
        .agg(baseline)
    )
    losses = losses.withColumn("lost_volume", expr("baseline_rate * down_hours / 24"))
    return points.label(losses).select(METER, *losses.columns[1:])
