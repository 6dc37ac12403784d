"""Time series analyses on a point's individual readings rather than on buckets."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyflow.functions.times import DAY, date_of, start_of_day, seconds_between
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.assets.points import WELL_METRICS, PointMap
from tallyflow.plans.readings.buckets import CEILING


def filter_valid_readings(history: DataFrame, ceiling: float = CEILING) -> DataFrame:
    """Return the readings that have a timestamp and a finite value below the ceiling."""
    value = col("value")
    return history.filter(
        isnotnull("capture_date") & (value > float("-inf")) & (value < ceiling)
    )


def _average_duplicate_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("point_id", "capture_date").agg(avg("value").alias("value"))


def daily_weighted_means(history: DataFrame) -> DataFrame:
    """Compute the mean per point and date, weighting each value by the time until the next reading."""

    def aggregate_by_day(intervals: DataFrame) -> DataFrame:
        day_offsets = sequence(
            lit(0), datediff(date_of("until"), date_of("capture_date"))
        )
        daily_intervals = intervals.withColumn("offset", explode(day_offsets))
        daily_intervals = daily_intervals.withColumn(
            "reading_date", date_add(date_of("capture_date"), col("offset"))
        )
        day_start = start_of_day("reading_date")
        seconds = seconds_between(
            greatest("capture_date", day_start), least("until", day_start + lit(DAY))
        )
        return (
            daily_intervals.withColumn("seconds", seconds)
            .groupBy("point_id", "reading_date")
            .agg(
                F.round(F.sum("seconds"), 6).alias("covered_seconds"),
                try_divide(
                    F.sum(col("value") * col("seconds")), F.sum("seconds")
                ).alias("weighted_mean"),
            )
            .filter("covered_seconds > 0")
        )

    hot_keys = HotKeys.find(history, ["point_id"])
    readings = Sequences.of(
        filter_valid_readings(history),
        ["point_id"],
        ["capture_date"],
        hot_keys,
        condense=_average_duplicate_readings,
    )
    return readings.with_next(until="capture_date").rows(aggregate_by_day)


def find_constant_runs(
    history: DataFrame, min_duration: timedelta = DAY, min_readings: int = 4
) -> DataFrame:
    """Find long runs of a constant value per point. These indicate a stuck sensor, or no flow if the value is zero."""
    hot_keys = HotKeys.find(history, ["point_id"])
    readings = filter_valid_readings(history).select(
        "point_id", "capture_date", "value"
    )
    time = col("capture_date")
    runs = (
        Sequences.of(
            readings,
            ["point_id"],
            ["capture_date", "value"],
            hot_keys,
            condense=lambda df: df.distinct(),
        )
        .with_next(next_value="value")
        .with_columns(
            run_start=time,
            run_end=time,
            readings=lit(1),
            still_open=isnull("next_value"),
        )
        .runs(
            col("next_value") != col("value"),
            run_start=F.min,
            run_end=F.max,
            value=F.max,
            readings=F.sum,
            still_open=F.max,
        )
    )
    meets_min_duration = col("run_end") - col("run_start") >= lit(min_duration)
    return runs.filter((col("readings") >= min_readings) & meets_min_duration)


def casing_with_latest_tubing(wells: DataFrame, history: DataFrame) -> DataFrame:
    """Return each well's casing pressure readings with the tubing pressure as of each reading.

    This as-of join avoids joining the readings to each other. Both kinds of reading are merged into one timeline
    per tubing point, and the tubing values are forward-filled along it.
    """
    casing = wells.selectExpr(
        "casing_pressure AS point_id",
        "tubing_pressure AS timeline",
        "container_id AS well_id",
    )
    tubing = (
        casing.dropna()
        .selectExpr("timeline AS point_id", "timeline", "NULL AS well_id")
        .distinct()
    )
    points = PointMap.of_metrics(wells, *WELL_METRICS).with_uses(
        casing.dropna(subset="point_id").union(tubing)
    )
    counts = history.groupBy("point_id").count()
    hot_keys = HotKeys.find(points.label(counts), ["timeline"], "count")

    is_tubing = isnull("well_id")
    events = points.label_readings(
        _average_duplicate_readings(filter_valid_readings(points.prefilter(history))),
        counts,
    ).drop("point_id")
    # Null well ids sort first, so a casing reading matches a tubing reading with the same timestamp.
    filled = (
        Sequences.of(events, ["timeline"], ["capture_date", "well_id"], hot_keys)
        .with_columns(
            tubing_time=when(is_tubing, col("capture_date")),
            tubing_pressure=when(is_tubing, col("value")),
        )
        .carry_forward(["tubing_time", "tubing_pressure"])
        .rows()
    )
    return filled.filter(~is_tubing).selectExpr(
        "well_id",
        "capture_date",
        "value AS casing_pressure",
        "tubing_time",
        "tubing_pressure",
        "value - tubing_pressure AS spread",
    )
