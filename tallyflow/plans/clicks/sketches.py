"""Approximate reports from mergeable sketches, whose size does not grow with the number of users or pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyflow.functions.times import date_of, week_start_date
from tallyflow.plans.clicks.journeys import is_tracked
from tallyflow.plans.clicks.reports import REPORT_KEY, mean_time_spent

# 2^13 HyperLogLog registers: at most a few kilobytes, for a standard error of 1.2%.
_REGISTER_BITS = 13

# With this many counters, the frequent-items sketch has a count error below 0.05% of the total row count.
_COUNTERS = 6_000
_COUNT_ERROR = 0.0005

# Number of intermediate groups in the two-stage merge of per-task sketches.
_MERGE_GROUPS = 256


def _user_sketch() -> Column:
    # Hash the user ID first because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(isnotnull("user_id"), xxhash64("user_id")), _REGISTER_BITS
    )


def estimate_page_report(views: DataFrame) -> DataFrame:
    """Build the page and country report in a single shuffle, with approximate unique user counts."""
    approx_users = hll_sketch_estimate(_user_sketch()).alias("approx_unique_users")
    return views.groupBy(*REPORT_KEY).agg(
        count("*").alias("num_clicks"), approx_users, mean_time_spent()
    )


def build_daily_user_sketches(clicks: DataFrame) -> DataFrame:
    """Compute the click count and a HyperLogLog sketch of users per page and date."""
    by_page_and_date = clicks.filter(is_tracked()).groupBy(
        "url", date_of("ts").alias("click_date")
    )
    return by_page_and_date.agg(
        count("*").alias("num_clicks"), _user_sketch().alias("users")
    )


def estimate_weekly_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly estimates, counting a user who was active on several days only once."""
    return sketches.groupBy(
        "url", week_start_date("click_date").alias("week_start")
    ).agg(
        F.sum("num_clicks").alias("num_clicks"),
        bit_count(bit_or(expr("shiftleft(1, weekday(click_date))"))).alias(
            "active_days"
        ),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_unique_users"),
    )


def find_heavy_hitter_pages(views: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all pages with at least `min_share` of the views in a single pass.

    Pages up to 0.1 percentage points below the threshold may also be included.
    """
    if min_share <= 2 * _COUNT_ERROR:
        raise ValueError(
            f"The sketch cannot tell shares of {2 * _COUNT_ERROR} or less from noise"
        )
    partial_sketches = (
        views.filter(isnotnull("url"))
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(
            expr(f"approx_top_k_accumulate(url, {_COUNTERS})").alias("sketch"),
            count("*").alias("views"),
        )
    )
    # Group by a constant because Spark's sketch merge fails as a global aggregate on empty input.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_COUNTERS})").alias("sketch"),
        F.sum("views").alias("total_views"),
    )
    pages = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {_COUNTERS})")), "total_views"
    )
    heavy_hitters = pages.filter(
        col("count") >= (min_share - _COUNT_ERROR) * col("total_views")
    )
    return heavy_hitters.toDF("url", "approx_views", "total_views")
