"""Commands that move clicks between the topic, store and index, or run streaming aggregations on them."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyflow.cli.arguments import (
    Commands,
    add_connector_options,
    add_output_option,
    write_or_show,
    read_input,
    stream_options,
)
from tallyflow.operators.keys import require_primary_key
from tallyflow.plans.clicks.erasure import erase_users
from tallyflow.plans.clicks.live_report import LiveReport
from tallyflow.plans.clicks.store import open_click_store, publish_clicks, query_store
from tallyflow.session import build_session
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.feeds import read_feed
from tallyflow.sources.indexes import Index, JsonFolder, SearchIndex
from tallyflow.sources.topics import KafkaTopic, TextFolder, Topic
from tallyflow.streaming import traffic
from tallyflow.streaming.ingest import (
    ReportRefresh,
    ingest_clicks,
    open_quarantine,
    publish_report,
)


def add_commands(commands: Commands) -> None:
    ingest = commands.add_stream(
        "ingest",
        _ingest,
        has_state=False,
        topic="TOPIC",
        store="FOLDER",
        quarantine="FOLDER",
    )
    ingest.add_argument("--index", help="where to publish the report")
    ingest.add_argument("--refresh-every", type=int, default=1, metavar="BATCHES")
    report = commands.add("report", _report, store="FOLDER", index="INDEX")
    report.add_argument(
        "--incremental",
        action="store_true",
        help="keep totals in the store's folder, and update them",
    )
    erase = commands.add(
        "erase-users", _erase_users, users="TABLE", store="FOLDER", quarantine="FOLDER"
    )
    erase.add_argument("--index", help="where the report is published")
    publish = commands.add(
        "publish", _publish, store="FOLDER", topic="TOPIC", set_aside="FOLDER"
    )
    add_connector_options(publish, "option", "Kafka sink")
    sql = commands.add("store-sql", _query_store, store="FOLDER")
    sql.add_argument("statement")
    add_output_option(sql)
    commands.add("compact", _compact, store="FOLDER")
    commands.add("import-clicks", _import_clicks, source="TABLE", store="FOLDER")
    page_traffic = commands.add_stream(
        "track-traffic", _track_traffic, has_state=True, topic="TOPIC", table="FOLDER"
    )
    sessions = commands.add_stream(
        "track-sessions", _track_sessions, has_state=True, topic="TOPIC", table="FOLDER"
    )

    for parser in (ingest, page_traffic, sessions):
        parser.add_argument(
            "--parquet",
            action="store_true",
            help="TOPIC is a folder of click_lines files",
        )
    for parser in (ingest, page_traffic, sessions, publish):
        parser.add_argument(
            "--brokers",
            help="Kafka brokers; without them, TOPIC is a folder of text files",
        )
    for parser in (ingest, report, erase):
        parser.add_argument(
            "--search-nodes",
            help="Elasticsearch nodes; without them, INDEX is a folder",
        )
        add_connector_options(parser, "search-option", "Elasticsearch connector")


def _ingest(args: Namespace) -> None:
    """Ingest click messages into the store and, if an index is given, refresh the published report."""
    spark = build_session()
    store = open_click_store(spark, args.store)
    quarantine = open_quarantine(spark, args.quarantine)
    refresh = ReportRefresh(_index(args), args.refresh_every) if args.index else None
    ingest_clicks(
        _read_messages(spark, args), store, quarantine, stream_options(args), refresh
    ).awaitTermination()


def _report(args: Namespace) -> None:
    """Publish the store's page and country report."""
    store = open_click_store(build_session(), args.store)
    if args.incremental:
        LiveReport(store).refresh(_index(args))
    else:
        publish_report(store, _index(args))


def _erase_users(args: Namespace) -> None:
    """Erase the users in a table's user_id column, and print the obsolete folders you must delete to finish erasure."""
    spark = build_session()
    store = open_click_store(spark, args.store)
    quarantine = open_quarantine(spark, args.quarantine)
    erasure = erase_users(
        store,
        quarantine,
        read_input(spark, args.users),
        _index(args) if args.index else None,
    )
    for folder in erasure.old_folders:
        print(folder)


def _publish(args: Namespace) -> None:
    """Publish the stored clicks to a topic."""
    publish_clicks(
        open_click_store(build_session(), args.store).read(),
        _build_topic(args),
        args.set_aside,
    )


def _query_store(args: Namespace) -> None:
    """Run Spark SQL on a store; the `clicks` view contains its current clicks with their time spent."""
    write_or_show(
        query_store(open_click_store(build_session(), args.store), args.statement),
        args.output,
    )


def _compact(args: Namespace) -> None:
    """Compact a store with no active writers, and print the path of the deduplicated clicks for external readers."""
    print(open_click_store(build_session(), args.store).compact())


def _import_clicks(args: Namespace) -> None:
    """Overwrite a store with an existing table that has the click_store schema."""
    spark = build_session()
    clicks = read_input(spark, args.source)
    require_primary_key(clicks, ["click_id"])
    open_click_store(spark, args.store).replace(clicks)


def _track_traffic(args: Namespace) -> None:
    """Maintain a table of click and user counts per page over one-hour sliding windows."""
    spark = build_session()
    table = traffic.open_page_traffic(spark, args.table)
    traffic.track_page_traffic(
        _read_messages(spark, args), table, stream_options(args)
    ).awaitTermination()


def _track_sessions(args: Namespace) -> None:
    """Maintain a table of user sessions."""
    spark = build_session()
    table = traffic.open_sessions(spark, args.table)
    traffic.track_sessions(
        _read_messages(spark, args), table, stream_options(args)
    ).awaitTermination()


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.parquet:
        return read_feed(spark, args.topic, SCHEMAS["click_lines"], dict(args.option))
    return _build_topic(args).subscribe(spark)


def _build_topic(args: Namespace) -> Topic:
    options = dict(args.option)
    return (
        KafkaTopic(args.brokers, args.topic, options)
        if args.brokers
        else TextFolder(args.topic, options=options)
    )


def _index(args: Namespace) -> Index:
    if args.search_nodes:
        return SearchIndex(args.search_nodes, args.index, dict(args.search_option))
    return JsonFolder(args.index)
