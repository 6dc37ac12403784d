"""The page and country report and its variants.

Exact distinct counts are not skewed by hot pages: Spark first shuffles by group and user, and then merges
one partial count per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    when,
)

from tallyflow.functions.columns import has_text
from tallyflow.functions.numbers import nan_to_null
from tallyflow.operators.joins import null_safe_join
from tallyflow.plans.clicks.journeys import with_time_spent
from tallyflow.workspace import materialize

REPORT_KEY = ("url", "country")
REPORT_SCHEMA = "url STRING, country STRING, num_clicks BIGINT, num_unique_users BIGINT, avg_time_spent DOUBLE"


def click_and_user_counts() -> tuple[Column, Column]:
    """Return the click count and unique user count aggregates shared by the reports."""
    return count("*").alias("num_clicks"), count_distinct("user_id").alias(
        "num_unique_users"
    )


def mean_time_spent() -> Column:
    """Return the mean of `time_spent`, ignoring nulls and NaNs."""
    return avg(nan_to_null("time_spent")).alias("avg_time_spent")


def build_page_report(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks, unique users and mean time spent per page and country.

    Uses the `time_spent` column if present, and otherwise derives it from each user's next click.
    """
    if "time_spent" not in clicks.columns:
        clicks = with_time_spent(
            clicks.select(*REPORT_KEY, "user_id", "ts", "click_id")
        )
    return clicks.groupBy(*REPORT_KEY).agg(*click_and_user_counts(), mean_time_spent())


def build_page_report_rollup(views: DataFrame) -> DataFrame:
    """Build the report with page, country and grand totals; `grain` distinguishes total rows from null keys."""
    grain = get(
        lit(["url_country", "url", "country", "total"]), grouping_id().cast("int")
    )
    totals = views.cube(*REPORT_KEY).agg(
        grain.alias("grain"), *click_and_user_counts(), mean_time_spent()
    )
    return totals.select(
        "grain", *REPORT_KEY, "num_clicks", "num_unique_users", "avg_time_spent"
    )


def get_top_pages(views: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top pages by unique users. Tasks shuffle only their local top N, which avoids skew."""
    views = views.filter(has_text("url"))
    window = Window.partitionBy("country").orderBy(
        desc("num_unique_users"), desc("num_clicks"), "url"
    )
    pages = (
        views.groupBy(*REPORT_KEY)
        .agg(*click_and_user_counts())
        .withColumn("place", row_number().over(window))
    )
    top_pages = with_click_share(pages.filter(col("place") <= top_n), views)
    return top_pages.select(
        "country", "place", "url", "num_unique_users", "num_clicks", "click_share"
    )


def with_click_share(groups: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add `click_share`: each group's `num_clicks` as a fraction of all `clicks` from its country."""
    country_totals = clicks.groupBy("country").agg(count("*").alias("country_clicks"))
    joined = null_safe_join(groups, country_totals, ["country"])
    return joined.withColumn(
        "click_share", col("num_clicks") / col("country_clicks")
    ).drop("country_clicks")


def compute_report_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the report rows whose counts change when the flattened `incoming` clicks are upserted into `stored`."""
    # Materialize the batch so that Spark knows its size and can join a small batch without shuffling the store.
    incoming = materialize(incoming.select("click_id", *REPORT_KEY, "user_id"))
    flagged = stored.join(
        incoming.selectExpr("click_id", "true AS is_replaced"), "click_id", "left"
    )
    old = flagged.selectExpr(
        *REPORT_KEY, "user_id", "true AS in_old", "is_replaced IS NULL AS in_new"
    )
    new = incoming.selectExpr(
        *REPORT_KEY, "user_id", "false AS in_old", "true AS in_new"
    )
    action = (
        when(col("old_clicks") == 0, "create")
        .when(col("new_clicks") == 0, "delete")
        .otherwise("update")
    )
    return (
        old.union(new)
        .groupBy(*REPORT_KEY, "user_id")
        .agg(count_if("in_old").alias("old"), count_if("in_new").alias("new"))
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("old").alias("old_clicks"),
            F.sum("new").alias("new_clicks"),
            count(when(col("old") > 0, col("user_id"))).alias("old_unique_users"),
            count(when(col("new") > 0, col("user_id"))).alias("new_unique_users"),
        )
        .filter("old_clicks <> new_clicks OR old_unique_users <> new_unique_users")
        .select(
            *REPORT_KEY,
            action.alias("action"),
            "old_clicks",
            "new_clicks",
            "old_unique_users",
            "new_unique_users"
        )
    )
