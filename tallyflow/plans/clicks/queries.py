"""Clickstream job entry points. Jobs read from a data directory and write to a new temporary directory by default."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.clicks import (
    audience,
    interests,
    journeys,
    messages,
    pages,
    paths,
    recommendations,
    reports,
    sketches,
    store,
)
from tallyflow.sources.datasets import read_table
from tallyflow.sources.folders import write_snapshot
from tallyflow.sources.indexes import Index, JsonFolder
from tallyflow.sources.topics import TextFolder, Topic
from tallyflow.workspace import new_folder


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.flatten(read_table(spark, data_dir, "click_store"))


def _publish_and_read_back(report: DataFrame, index: Index | None) -> DataFrame:
    index = index or JsonFolder(new_folder(report.sparkSession, "report-index"))
    index.publish(report, reports.REPORT_KEY)
    return index.read(report.sparkSession, reports.REPORT_SCHEMA)


def click_topic_publish(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Publish stored clicks as comma-separated records, quarantining those that cannot be serialized."""
    topic = topic or TextFolder(new_folder(spark, "click-topic"))
    quarantine_path = quarantine_path or new_folder(spark, "set-aside")
    return store.publish_clicks(
        read_table(spark, data_dir, "click_store"), topic, quarantine_path
    )


def click_decode(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a typed log of every version of every click in the topic."""
    log = messages.click_log(read_table(spark, data_dir, "click_lines"))
    return write_snapshot(log, path or new_folder(spark, "click-log"))


def click_quarantine(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their rejection reason, for repair and replay."""
    rejected = messages.build_quarantine_records(
        read_table(spark, data_dir, "click_lines")
    )
    return write_snapshot(rejected, path or new_folder(spark, "quarantine"))


def click_log_compaction(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compact the log to the latest message per click, committing the new snapshot only once it is fully written."""
    compacted = messages.compacted_log(read_table(spark, data_dir, "click_lines"))
    return write_snapshot(compacted, path or new_folder(spark, "compacted-log"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps and duplicate deliveries, so that missing ranges can be fetched again."""
    return messages.find_offset_ranges(read_table(spark, data_dir, "click_lines"))


def click_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival lag, to decide how long reports must wait for late data."""
    return messages.compute_hourly_arrival_lag(
        read_table(spark, data_dir, "click_lines")
    )


def click_store_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the store for analysts as a flat table with parsed timestamps, partitioned by day."""
    return store.export_by_day(
        read_table(spark, data_dir, "click_store"),
        path or new_folder(spark, "click-export"),
    )


def click_store_cells(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the store as sorted cells for bulk loading into a wide-column database."""
    return store.export_cells(
        read_table(spark, data_dir, "click_store"),
        path or new_folder(spark, "click-cells"),
    )


def click_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from upserting the topic's messages into the store."""
    stored = read_table(spark, data_dir, "click_store")
    return store.get_pending_changes(stored, read_table(spark, data_dir, "click_lines"))


def click_report_index(
    spark: SparkSession, data_dir: str, index: Index | None = None
) -> DataFrame:
    """Build the page and country report from page views and publish it to the search index."""
    return _publish_and_read_back(
        reports.build_page_report(read_table(spark, data_dir, "page_views")), index
    )


def click_store_report(
    spark: SparkSession, data_dir: str, index: Index | None = None
) -> DataFrame:
    """Register the store as the SQL view `clicks` and publish its page and country report."""
    clicks = store.register_clicks(read_table(spark, data_dir, "click_store"))
    return _publish_and_read_back(reports.build_page_report(clicks), index)


def report_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the report documents that the topic's messages would create, update or delete."""
    incoming = messages.get_latest_clicks(read_table(spark, data_dir, "click_lines"))
    return reports.compute_report_changes(_read_clicks(spark, data_dir), incoming)


def click_report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the report with exact totals per page, per country and overall."""
    return reports.build_page_report_rollup(read_table(spark, data_dir, "page_views"))


def top_pages_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten pages in each country by unique users."""
    return reports.get_top_pages(read_table(spark, data_dir, "page_views"))


def click_time_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the time spent on each stored click from its user's next click."""
    return journeys.with_time_spent(
        _read_clicks(spark, data_dir).select("click_id", "user_id", "url", "ts")
    )


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks with a 30-minute inactivity timeout."""
    return journeys.sessionize(_read_clicks(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return journeys.transitions(_read_clicks(spark, data_dir))


def frequent_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths of three or more pages that at least three users follow within a session."""
    return paths.find_frequent_paths(_read_clicks(spark, data_dir))


def click_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from product page to cart to checkout."""
    return journeys.compute_funnel(_read_clicks(spark, data_dir))


def user_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's peak one-minute click count, for crawler detection."""
    return journeys.find_peak_periods(_read_clicks(spark, data_dir))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's clicks by city, browser, operating system and device."""
    return audience.compute_audience_breakdown(_read_clicks(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new users."""
    return audience.compute_weekly_retention(_read_clicks(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts per country."""
    return audience.active_users(_read_clicks(spark, data_dir))


def approx_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with approximate unique user counts, using bounded memory per group."""
    return sketches.estimate_page_report(read_table(spark, data_dir, "page_views"))


def approx_weekly_page_users(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write daily user sketches per page and merge them to estimate weekly unique users."""
    daily_sketches = sketches.build_daily_user_sketches(_read_clicks(spark, data_dir))
    return sketches.estimate_weekly_users(
        write_snapshot(daily_sketches, path or new_folder(spark, "daily-users"))
    )


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with at least 0.5% of all views, without keeping a counter for every page."""
    return sketches.find_heavy_hitter_pages(read_table(spark, data_dir, "page_views"))


def page_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-spent statistics per page that are robust to outliers from idle sessions."""
    return pages.compute_time_quantiles(read_table(spark, data_dir, "page_views"))


def time_spent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stable time-spent estimates for report groups with few or no measurements."""
    return pages.predict_time_spent(read_table(spark, data_dir, "page_views"))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return pages.compute_page_rank(_read_clicks(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen pages to each user."""
    return recommendations.recommend_pages(_read_clicks(spark, data_dir))


def interest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen pages to each returning user, based on long-term interests in the click history."""
    return interests.recommend_by_interest(read_table(spark, data_dir, "click_history"))
