"""Streaming commands that consume sensor readings from a directory of incoming point_history files."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyflow.cli.arguments import Commands, read_input, stream_options
from tallyflow.plans.assets.points import PointMap
from tallyflow.session import build_session
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.feeds import read_feed
from tallyflow.streaming import production, sensors


def add_commands(commands: Commands) -> None:
    path_options = {"feed": "FOLDER", "table": "FOLDER"}
    commands.add_stream(
        "track-buckets",
        _track_bucket_means,
        has_state=True,
        **path_options,
        meters="TABLE",
        wells="TABLE"
    )
    commands.add_stream(
        "track-latest", _track_latest_values, has_state=False, **path_options
    )
    commands.add_stream(
        "track-outages", _track_outages, has_state=False, **path_options, work="FOLDER"
    )
    commands.add_stream(
        "track-production",
        _track_production,
        has_state=True,
        **path_options,
        work="FOLDER",
        meters="TABLE"
    )


def _track_bucket_means(args: Namespace) -> None:
    """Maintain a table of 15-minute means per meter and metric."""
    spark = build_session()
    point_map = PointMap.of_meters(
        read_input(spark, args.meters), read_input(spark, args.wells)
    )
    table = sensors.open_meter_buckets(spark, args.table)
    sensors.track_meter_buckets(
        _read_sensor_feed(spark, args), point_map, table, stream_options(args)
    ).awaitTermination()


def _track_latest_values(args: Namespace) -> None:
    """Maintain a table of each sensor's current and previous value."""
    spark = build_session()
    table = sensors.open_latest_readings(spark, args.table)
    sensors.track_latest_readings(
        _read_sensor_feed(spark, args), table, stream_options(args)
    ).awaitTermination()


def _track_outages(args: Namespace) -> None:
    """Maintain a table of outage alerts for sensors with no readings for more than a day."""
    spark = build_session()
    activity_spans = sensors.open_activity_spans(spark, args.work)
    alerts = sensors.open_outages(spark, args.table)
    sensors.track_outages(
        _read_sensor_feed(spark, args), activity_spans, alerts, stream_options(args)
    ).awaitTermination()


def _track_production(args: Namespace) -> None:
    """Maintain a table of each meter's gap-filled counter and production rate."""
    spark = build_session()
    series = production.open_production(spark, args.table)
    series_ends = production.open_series_ends(spark, args.work)
    readings = _read_sensor_feed(spark, args)
    meters = read_input(spark, args.meters)
    production.track_production(
        readings, meters, series, series_ends, stream_options(args)
    ).awaitTermination()


def _read_sensor_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_feed(spark, args.feed, SCHEMAS["point_history"], dict(args.option))
