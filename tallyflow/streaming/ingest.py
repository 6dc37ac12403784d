"""Streaming ingestion from the click topic into the keyed store, and report publishing."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.plans.clicks.live_report import LiveReport
from tallyflow.plans.clicks.messages import (
    FULL_MESSAGE_KEY,
    get_latest_clicks,
    extract_user_id,
    build_quarantine_records,
)
from tallyflow.plans.clicks.reports import REPORT_KEY, build_page_report
from tallyflow.plans.clicks.store import (
    ERASED,
    ClickStore,
    flatten,
    nest_column_families,
)
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.indexes import Index
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.sources.topics import MESSAGE_FILE, assign_line_offsets
from tallyflow.streaming.runner import StreamOptions, start_stream


def open_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Open the quarantine table for rejected messages at `path`."""
    schema = f"{SCHEMAS['click_lines']}, {MESSAGE_FILE} STRING, reason STRING, field_count INT"
    return KeyedTable(spark, path, schema, FULL_MESSAGE_KEY)


def publish_report(store: ClickStore, index: Index) -> None:
    """Recompute the page and country report over the full store and publish new or changed documents.

    No aggregates are persisted between runs. Use `LiveReport` for frequent publishing; the two can be alternated.
    """
    LiveReport(store).distrust_indexes()
    index.publish(build_page_report(flatten(store.read())), REPORT_KEY)


@dataclass(frozen=True)
class ReportRefresh:
    """Schedule for publishing to `index`: after a run's first batch, then once per `every` batches, and at the end."""

    index: Index
    every: int = 1


def ingest_clicks(
    messages: DataFrame,
    store: ClickStore,
    quarantine: KeyedTable,
    options: StreamOptions,
    refresh: ReportRefresh | None = None,
) -> StreamingQuery:
    """Upsert valid clicks from a message stream into the store and quarantine the remaining messages.

    The query is stateless, and upserts do not read the store. No data is retained for the store's erased users.
    `refresh` recomputes only the aggregates affected by changed clicks and publishes only the changed documents.
    With `refresh` and no trigger interval, this blocks until the query ends so that the report is up to date.
    """
    batch_counter, is_published = count(), False

    def write_batch(batch_df: DataFrame, label: str) -> None:
        nonlocal is_published
        batch_df = assign_line_offsets(batch_df).persist()
        try:
            quarantine.upsert(
                store.mark_erased(
                    build_quarantine_records(batch_df), extract_user_id()
                ).filter(f"NOT {ERASED}"),
                label,
            )
            store.upsert(nest_column_families(get_latest_clicks(batch_df)), label)
        finally:
            batch_df.unpersist()
        is_published = bool(refresh) and next(batch_counter) % refresh.every == 0
        if is_published:
            LiveReport(store).refresh(refresh.index)

    query = start_stream(messages, write_batch, options)
    if refresh and options.interval is None:
        query.awaitTermination()
        if not is_published:
            LiveReport(store).refresh(refresh.index)
    return query
