"""Entry points that run each streaming job to completion by replaying the tables in a data directory.

A job stores its checkpoint and tables in `folder`, which defaults to a new scratch directory. Pass the
directory of an earlier run to resume from its checkpoint.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, struct

from tallyflow.plans.assets.points import PointMap
from tallyflow.plans.clicks.messages import CLICK_FIELDS
from tallyflow.plans.clicks.reports import REPORT_SCHEMA
from tallyflow.plans.clicks.store import (
    ClickStore,
    flatten,
    open_click_store,
    publish_clicks,
    query_store,
)
from tallyflow.sources.datasets import SCHEMAS, read_table, read_tables, table_path
from tallyflow.sources.feeds import replay
from tallyflow.sources.folders import path_exists, write_snapshot
from tallyflow.sources.indexes import Index, JsonFolder
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.sources.topics import TextFolder
from tallyflow.streaming import ingest, production, sensors, traffic
from tallyflow.streaming.runner import StreamOptions
from tallyflow.workspace import new_folder

PAGE_REPORT_STATEMENT = """
SELECT url, country, count(*) AS num_clicks, count(DISTINCT user_id) AS num_unique_users,
    avg(time_spent) AS avg_time_spent
FROM clicks GROUP BY ALL"""


def _prepare_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str | None,
    source_options: Mapping[str, str] | None = None,
) -> tuple[DataFrame, StreamOptions, str]:
    """Return a stream that replays `table`, its stream options and the job's output directory."""
    folder = folder or new_folder(spark, f"{table}-stream")
    df = replay(
        spark,
        table_path(data_dir, table),
        SCHEMAS[table],
        scratch=f"{folder}/feed",
        options=source_options,
    )
    return df, StreamOptions(f"{folder}/progress"), folder


def _open_store_and_quarantine(
    spark: SparkSession, folder: str
) -> tuple[ClickStore, KeyedTable]:
    return open_click_store(spark, f"{folder}/store"), ingest.open_quarantine(
        spark, f"{folder}/quarantine"
    )


def _ingest_into_store_copy(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    source_options: Mapping[str, str] | None = None,
) -> ClickStore:
    messages, options, folder = _prepare_replay(
        spark, data_dir, "click_lines", folder, source_options
    )
    store, quarantine = _open_store_and_quarantine(spark, folder)
    if store.label() is None:
        store.replace(read_table(spark, data_dir, "click_store"))
    ingest.ingest_clicks(messages, store, quarantine, options).awaitTermination()
    return store


def click_stream_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the topic's clicks into a copy of the store and return its contents."""
    return flatten(_ingest_into_store_copy(spark, data_dir, folder).read()).select(
        *CLICK_FIELDS
    )


def live_store_sql(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    statement: str = PAGE_REPORT_STATEMENT,
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a SQL query on a freshly ingested store before and after compaction, and return the second result.

    The first result is written to `early_answer`, next to the store, so it is available before compaction finishes.
    """
    folder = folder or new_folder(spark, "live-store")
    store = _ingest_into_store_copy(spark, data_dir, folder, source_options)
    write_snapshot(query_store(store, statement), f"{folder}/early_answer")
    store.compact()
    return query_store(store, statement)


def click_topic_to_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    index: Index | None = None,
) -> DataFrame:
    """Ingest the topic into an empty store, publishing the report after each batch, and return the documents."""
    messages, options, folder = _prepare_replay(spark, data_dir, "click_lines", folder)
    refresh = ingest.ReportRefresh(index or JsonFolder(f"{folder}/index"))
    ingest.ingest_clicks(
        messages, *_open_store_and_quarantine(spark, folder), options, refresh
    ).awaitTermination()
    return refresh.index.read(spark, REPORT_SCHEMA)


def click_store_rebuild(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Dry-run a migration to a new store through a topic and return each click's reconciliation status.

    `status` is `intact`; `nulls_emptied`, since the record format cannot distinguish null from an empty string;
    `set_aside` for unserializable clicks, written to `<folder>/set_aside`; or `missing`, which should never occur.
    """
    folder = folder or new_folder(spark, "store-rebuild")
    source = read_table(spark, data_dir, "click_store")
    topic = TextFolder(f"{folder}/topic")
    if not path_exists(spark, f"{topic.path}/_SUCCESS"):
        publish_clicks(source, topic, f"{folder}/set_aside")
    store, quarantine = _open_store_and_quarantine(spark, folder)
    options = StreamOptions(f"{folder}/progress")
    ingest.ingest_clicks(
        topic.subscribe(spark), store, quarantine, options
    ).awaitTermination()

    def nest_fields(alias: str, clicks: DataFrame) -> DataFrame:
        return clicks.select("click_id", struct(*CLICK_FIELDS[1:]).alias(alias))

    joined = nest_fields("old", flatten(source)).join(
        nest_fields("new", flatten(store.read())), "click_id", "left"
    )
    rejected = spark.read.parquet(f"{folder}/set_aside").distinct()
    joined = joined.join(nest_fields("aside", rejected), "click_id", "left")
    status = expr(
        "CASE WHEN new = old THEN 'intact' WHEN new IS NOT NULL THEN 'nulls_emptied' "
        "WHEN aside IS NOT NULL THEN 'set_aside' ELSE 'missing' END AS status"
    )
    return joined.withColumn("now", coalesce("new", "aside")).select(
        "click_id", "now.*", status
    )


def stream_page_traffic(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain click and user counts per page over one-hour windows that slide every 15 minutes."""
    messages, options, folder = _prepare_replay(spark, data_dir, "click_lines", folder)
    table = traffic.open_page_traffic(spark, f"{folder}/traffic")
    traffic.track_page_traffic(messages, table, options).awaitTermination()
    return table.read()


def stream_click_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize clicks by user, extending and merging sessions as late clicks arrive."""
    messages, options, folder = _prepare_replay(spark, data_dir, "click_lines", folder)
    table = traffic.open_sessions(spark, f"{folder}/sessions")
    traffic.track_sessions(messages, table, options).awaitTermination()
    return table.read()


def stream_meter_buckets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain 15-minute means for each meter and metric."""
    readings, options, folder = _prepare_replay(
        spark, data_dir, "point_history", folder
    )
    points = PointMap.of_meters(*read_tables(spark, data_dir, "meters", "wells"))
    table = sensors.open_meter_buckets(spark, f"{folder}/buckets")
    sensors.track_meter_buckets(readings, points, table, options).awaitTermination()
    return table.read()


def stream_latest_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the latest and previous reading for each sensor."""
    readings, options, folder = _prepare_replay(
        spark, data_dir, "point_history", folder
    )
    table = sensors.open_latest_readings(spark, f"{folder}/latest")
    sensors.track_latest_readings(readings, table, options).awaitTermination()
    return table.read()


def stream_point_outages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain alerts for ongoing and past sensor outages longer than one day."""
    readings, options, folder = _prepare_replay(
        spark, data_dir, "point_history", folder
    )
    spans = sensors.open_activity_spans(spark, f"{folder}/heard")
    alerts = sensors.open_outages(spark, f"{folder}/alerts")
    sensors.track_outages(readings, spans, alerts, options).awaitTermination()
    return alerts.read()


def stream_production_rate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each meter's forward-filled counter, production rate and 4-hour rolling mean."""
    readings, options, folder = _prepare_replay(
        spark, data_dir, "point_history", folder
    )
    series = production.open_production(spark, f"{folder}/series")
    series_ends = production.open_series_ends(spark, f"{folder}/ends")
    meters = read_table(spark, data_dir, "meters")
    production.track_production(
        readings, meters, series, series_ends, options
    ).awaitTermination()
    return series.read().drop("measured_at")
