"""Analytical queries over a stored series, which may contain missing slots, runs of nulls and NaN values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, max_by, try_divide

from tallyflow.functions.numbers import nan_to_null
from tallyflow.functions.times import DAY, start_of_day
from tallyflow.operators.calculations import (
    Calculation,
    Rolling,
    apply_calculations,
    get_input_columns,
    get_target_columns,
)
from tallyflow.operators.grid import last_slot_before, explode_slots
from tallyflow.operators.keys import get_latest_per_key
from tallyflow.plans.assets.points import METER, METRICS
from tallyflow.plans.readings.buckets import SERIES_KEY, STEP
from tallyflow.plans.series.target import replace_nan_with_null


def select_calculated_columns(
    series: DataFrame, calculations: Sequence[Calculation], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the key, `keep` and calculated columns, recomputing any calculations that are already stored."""
    required_columns = {*SERIES_KEY, *keep, *get_input_columns(calculations)}
    projected = series.select(
        *(name for name in series.columns if name in required_columns)
    )
    calculated = apply_calculations(projected, calculations, METER, "timestamp", STEP)
    return calculated.select(*SERIES_KEY, *keep, *get_target_columns(calculations))


def detect_spikes(
    series: DataFrame,
    metric: str,
    baseline_window: str = "12 hours",
    min_values: int = 12,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return rows more than `z_threshold` standard deviations from the rolling mean of the preceding rows."""
    baseline_specs = [
        Rolling(
            f"baseline_{statistic}",
            metric,
            baseline_window,
            statistic,
            min_values,
            include_current=False,
        )
        for statistic in ("mean", "std")
    ]
    z_score = nan_to_null(
        try_divide(col(metric) - col("baseline_mean"), "baseline_std")
    )
    scored = select_calculated_columns(
        series, baseline_specs, keep=[metric]
    ).withColumn("z_score", z_score)
    return scored.filter(F.abs("z_score") > z_threshold)


def get_latest_rows(series: DataFrame) -> DataFrame:
    """Return the latest stored row for each meter, regardless of its age."""
    return replace_nan_with_null(get_latest_per_key(series, [METER], ["timestamp"]))


def midnight_snapshots(series: DataFrame) -> DataFrame:
    """Return each meter's latest row strictly before each midnight, through the first midnight after the series ends.

    Map-side aggregation reduces each task's rows to one per meter and day before the shuffle, so the window
    function only processes daily rows.
    """
    next_midnight = start_of_day("timestamp") + lit(DAY)
    last_values = (
        max_by(name, "timestamp").alias(name) for name in ("timestamp", *METRICS)
    )
    daily = replace_nan_with_null(
        series.groupBy(METER, next_midnight.alias("day_end")).agg(*last_values)
    )
    daily = daily.withColumn(
        "next_day_end",
        lead("day_end").over(Window.partitionBy(METER).orderBy("day_end")),
    )
    series_end = (
        series.agg(F.max("timestamp").alias("timestamp")).select(next_midnight).scalar()
    )
    snapshots = explode_slots(
        daily,
        "day_end",
        last_slot_before("next_day_end", series_end, DAY),
        DAY,
        "cutoff",
    )
    return snapshots.select(METER, "cutoff", "timestamp", *METRICS)
