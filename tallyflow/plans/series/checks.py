"""Completeness checks for the loaded series."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from tallyflow.functions.numbers import nan_to_null
from tallyflow.functions.times import (
    MICROSECOND,
    ceil_to_step,
    date_of,
    floor_to_step,
    is_slot_start,
    steps_between,
    time_literal,
)
from tallyflow.operators.grid import last_slot_before
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.assets.points import METER, METRICS, PointMap
from tallyflow.plans.readings.buckets import SERIES_KEY, STEP
from tallyflow.plans.series.settings import LoadSettings
from tallyflow.plans.series.target import replace_nan_with_null


def daily_summary(series: DataFrame) -> DataFrame:
    """Return the time span and the row, meter and reading counts per date, for reconciling copies of a series."""
    return (
        replace_nan_with_null(series)
        .groupBy(date_of("timestamp").alias("series_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(METER).alias("meter_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            sum(map(count, METRICS)).alias("reading_count"),
        )
    )


def find_gaps(
    meters: DataFrame,
    series: DataFrame,
    cursor: datetime | None,
    step: timedelta = STEP,
) -> DataFrame:
    """Return each meter's ranges of missing slots, from the start of the whole series to the cursor.

    Gaps are derived from consecutive stored rows, which avoids building the full slot grid. A sentinel row just
    before the first slot exposes leading gaps and meters with no rows.
    """
    start = series.agg(F.min("timestamp")).first()[0]
    first_slot = time_literal(start and ceil_to_step(start, step))
    last_slot = time_literal(cursor and floor_to_step(cursor, step))
    existing_keys = series.select(*SERIES_KEY).filter(
        is_slot_start("timestamp", step) & (col("timestamp") <= last_slot)
    )
    keys = existing_keys.union(meters.select(METER, first_slot - lit(step)))
    hot_keys = HotKeys.find(
        keys, [METER], at_most=(cursor - start) // step + 2 if start and cursor else 0
    )

    with_next_time = (
        Sequences.of(keys, [METER], ["timestamp"], hot_keys)
        .with_next(next_time="timestamp")
        .rows()
    )
    gaps = with_next_time.select(
        METER,
        (col("timestamp") + lit(step)).alias("first_missing"),
        last_slot_before("next_time", last_slot, step).alias("last_missing"),
    )
    at_start = col("first_missing") == first_slot
    at_end = col("last_missing") == last_slot
    gap_kind = (
        when(at_start & at_end, "absent")
        .when(at_start, "leading")
        .when(at_end, "trailing")
        .otherwise("inner")
    )
    return (
        gaps.filter("first_missing <= last_missing")
        .join(meters.select(METER), METER)
        .withColumns(
            {
                "missing_slots": steps_between("first_missing", "last_missing", step)
                + 1,
                "gap_kind": gap_kind,
            }
        )
    )


def count_reading_outcomes(
    history: DataFrame, points: PointMap, settings: LoadSettings
) -> DataFrame:
    """Count readings by outcome (loaded, or the reason for exclusion) for a refresh and each subsequent append.

    The `fate` column holds the first matching outcome: `no_time`, `before_origin`, `unowned`, `no_value`,
    `boundary_lost`, `over_ceiling` or `loaded`. Only loads without `whole_slots` drop readings at a boundary.
    """
    value = nan_to_null("value")
    slot = steps_between(time_literal(settings.origin), "capture_date", settings.step)
    mapped_points = points.uses.select(
        "point_id", lit(True).alias("is_owned")
    ).distinct()
    return (
        history.withColumns({"slot": slot, "lacks_value": isnull(value)})
        .withColumn("load_number", _load_number(settings))
        .groupBy("point_id", "load_number", "slot", "lacks_value")
        .agg(count("*").alias("readings"), avg(value).alias("mean"))
        .join(
            broadcast(mapped_points) if points.is_small else mapped_points,
            "point_id",
            "left",
        )
        .groupBy("load_number", _reading_outcome(settings).alias("fate"))
        .agg(
            F.sum("readings").alias("readings"),
            count_distinct("point_id").alias("points"),
        )
    )


def _load_number(settings: LoadSettings) -> Column:
    """Return the 1-based number of the load that covers `capture_date`, or null if none does."""
    first_window = replace(settings, until=None).window_after(None)
    time = col("capture_date")
    first_end = time_literal(first_window.last_reading)
    later_load = 2 + steps_between(
        time_literal(first_window.last_reading + MICROSECOND), time, settings.horizon
    )
    return (
        when(time > first_end, later_load)
        .when(time >= time_literal(first_window.first_reading), 1)
        .cast("int")
    )


def _reading_outcome(settings: LoadSettings) -> Column:
    last_slot_of_previous_load = (col("load_number") - 1).cast("long") * (
        settings.horizon // settings.step
    )
    return (
        when(isnull("slot"), "no_time")
        .when(isnull("load_number"), "before_origin")
        .when(isnull("is_owned"), "unowned")
        .when(col("lacks_value"), "no_value")
        .when(
            (col("load_number") > 1) & (col("slot") == last_slot_of_previous_load),
            "boundary_lost",
        )
        .when(col("mean") >= settings.ceiling, "over_ceiling")
        .otherwise("loaded")
    )
