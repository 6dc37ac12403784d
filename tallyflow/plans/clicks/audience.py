"""Audience breakdown, retention and active user metrics.

Clicks are deduplicated to days or weeks before any window, so the date range bounds each window partition's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    inline,
    lead,
    least,
    lit,
    struct,
)

from tallyflow.functions.times import date_of, week_start_date
from tallyflow.plans.clicks.journeys import is_tracked
from tallyflow.plans.clicks.reports import click_and_user_counts, with_click_share


def compute_audience_breakdown(
    clicks: DataFrame, dimensions: Sequence[str] = ("city", "browser", "os", "device")
) -> DataFrame:
    """Count clicks and users per country for each value of each dimension."""
    unpivoted = clicks.unpivot(
        ["country", "user_id"], list(dimensions), "dimension", "dimension_value"
    )
    counts = unpivoted.groupBy("country", "dimension", "dimension_value").agg(
        *click_and_user_counts()
    )
    return with_click_share(counts, clicks)


def compute_weekly_retention(clicks: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first click."""
    user_weeks = (
        clicks.filter(is_tracked())
        .select("user_id", week_start_date("ts").alias("week"))
        .distinct()
    )
    user_weeks = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_number = (datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    return (
        user_weeks.groupBy("cohort_week", week_number)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def active_users(clicks: DataFrame, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Count exact distinct users over trailing windows of `periods` days, per country and day with traffic.

    Each user contributes +1 on every active day, and -1 when the period expires or on their next active day,
    whichever is first. A running sum of these deltas avoids exploding each user across the longest period.
    """
    user_days = (
        clicks.filter(is_tracked())
        .select("country", "user_id", date_of("ts").alias("day"))
        .distinct()
    )
    user_days = user_days.withColumn(
        "next_day",
        lead("day").over(Window.partitionBy("country", "user_id").orderBy("day")),
    )
    count_cols = {period: f"users_{period}d" for period in periods}

    def build_delta(
        day: Column, amount: int, affected_periods: Sequence[int]
    ) -> Column:
        amounts = (
            lit(amount if period in affected_periods else 0).alias(name)
            for period, name in count_cols.items()
        )
        return struct(
            day.alias("click_date"), lit(amount > 0).alias("has_traffic"), *amounts
        )

    decrements = (
        build_delta(least("next_day", date_add("day", period)), -1, [period])
        for period in periods
    )
    deltas = user_days.select(
        "country", inline(array(build_delta(col("day"), 1, periods), *decrements))
    )
    cumulative_window = Window.partitionBy("country").orderBy("click_date")
    return (
        deltas.groupBy("country", "click_date")
        .agg(
            F.max("has_traffic").alias("has_traffic"),
            *(F.sum(name).alias(name) for name in count_cols.values()),
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_cols.values()}
        )
        .filter("has_traffic")
        .drop("has_traffic")
    )
