"""Data quality checks on the raw history: key violations, coverage and per-sensor value ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    percentile_approx,
    size,
    sort_array,
    stddev_samp,
    when,
    zeroifnull,
    zip_with,
)

from tallyflow.functions.numbers import is_finite, nan_to_null
from tallyflow.functions.times import DAY, date_of, start_of_day, steps_between
from tallyflow.operators.clipping import sigma_clip
from tallyflow.plans.assets.points import METER, PointMap
from tallyflow.plans.readings.buckets import CEILING, STEP, compute_valid_buckets

# The rank error of an approximate quantile is at most a point's reading count divided by this value.
_QUANTILE_ACCURACY = 2_000


def find_reading_key_violations(history: DataFrame) -> DataFrame:
    """Find null or duplicate `(point_id, capture_date)` keys and report whether their values conflict."""
    key_cols = ("point_id", "capture_date")
    value_counts = history.groupBy(
        *key_cols, nan_to_null("value").alias("value")
    ).count()
    violation = (
        when(isnull("capture_date"), "null_key")
        .when(count("*") > 1, "conflict")
        .otherwise("repeat")
    )
    key_stats = value_counts.groupBy(*key_cols).agg(
        violation.alias("violation"),
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return key_stats.filter("row_count > 1 OR capture_date IS NULL")


def daily_coverage(history: DataFrame, points: PointMap) -> DataFrame:
    """Report the number of slots with a valid bucket and the longest gap, per meter, metric and date in the history."""
    slots_per_day = DAY // STEP
    slot_of_day = steps_between(start_of_day("timestamp"), "timestamp", STEP).cast(
        "int"
    )
    slots = col("slots")
    gaps = zip_with(
        array_prepend(slots, -1),
        array_append(slots, slots_per_day),
        lambda a, b: b - a - 1,
    )
    measured = (
        compute_valid_buckets(points.prefilter(history))
        .groupBy("point_id", date_of("timestamp").alias("report_date"))
        .agg(sort_array(collect_list(slot_of_day)).alias("slots"))
        .select(
            "point_id",
            "report_date",
            size(slots).alias("measured"),
            array_max(gaps).alias("gap"),
        )
    )
    dates = (
        history.select(date_of("capture_date").alias("date"))
        .distinct()
        .agg(collect_list("date"))
        .scalar()
    )
    expected = points.uses.select("point_id").distinct().withColumn("dates", dates)
    expected = expected.select("point_id", explode("dates").alias("report_date"))
    return points.label(
        expected.join(measured, ["point_id", "report_date"], "left")
    ).select(
        METER,
        "operation",
        "report_date",
        zeroifnull("measured").alias("measured_slots"),
        (zeroifnull("measured") / slots_per_day).alias("coverage"),
        coalesce("gap", lit(slots_per_day)).alias("longest_gap_slots"),
    )


def estimated_ranges(history: DataFrame, ceiling: float = CEILING) -> DataFrame:
    """Estimate each point's quantiles with a mergeable sketch, and count its readings at or above the ceiling."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = percentile_approx(
        "value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        history.filter(is_finite("value"))
        .groupBy("point_id")
        .agg(
            count("*").alias("readings"),
            count_if(col("value") >= ceiling).alias("high_readings"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def sigma_clipped_ranges(
    history: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each point's valid range from the finite values that remain after sigma clipping."""
    finite_readings = history.filter(is_finite("value"))
    agg_funcs = {
        "mean_value": avg,
        "std_value": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    clipped_stats = (
        sigma_clip(finite_readings, "point_id", "value", sigmas, max_iterations)
        .groupBy("point_id")
        .agg(
            count("*").alias("kept"),
            *(agg_func("value").alias(name) for name, agg_func in agg_funcs.items()),
        )
    )
    stats_with_counts = clipped_stats.join(
        finite_readings.groupBy("point_id").count(), "point_id"
    )
    return stats_with_counts.selectExpr(
        "point_id", "kept", "count - kept AS removed", *agg_funcs
    )
