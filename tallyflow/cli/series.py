"""Commands that load and maintain the meter series."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from dataclasses import fields, replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyflow.cli.arguments import Commands, read_input
from tallyflow.functions.times import parse_duration
from tallyflow.operators.calculations import Calculation, calculation_from_config
from tallyflow.operators.keys import require_primary_key
from tallyflow.plans.assets.points import join_wells
from tallyflow.plans.readings.buckets import SERIES_KEY
from tallyflow.plans.series import maintenance
from tallyflow.plans.series.audit import set_cursor, read_cursor, read_span, record_span
from tallyflow.plans.series.load import SeriesLoader
from tallyflow.plans.series.recalculation import recalculate_stale
from tallyflow.plans.series.rows import CheckedAssets
from tallyflow.plans.series.settings import LoadSettings
from tallyflow.plans.series.target import open_series
from tallyflow.session import build_session
from tallyflow.sources.tables import ExistingTable, Table


def add_commands(commands: Commands) -> None:
    asset_options = {"meters": "TABLE", "wells": "TABLE"}
    storage_options = {"target": "FOLDER", "audit": "FOLDER"}
    load = commands.add(
        "load", _load, **asset_options, history="TABLE", **storage_options
    )
    load.add_argument("mode", choices=["refresh", "append", "catch-up"])
    load_table = commands.add(
        "load-table",
        _load_table,
        assets="TABLE",
        history="TABLE",
        table="NAME",
        audit="FOLDER",
    )
    load_table.add_argument("mode", choices=["refresh", "append", "catch-up"])
    load_table.add_argument(
        "--replace-existing",
        action="store_true",
        help="let a refresh replace the table's rows",
    )
    load_table.add_argument(
        "--wells",
        metavar="TABLE",
        help="the assets are meters, to be joined to these wells first",
    )
    load_table.add_argument(
        "--descriptions",
        type=lambda names: names.split(","),
        metavar="A,B",
        help="columns to copy",
    )
    for parser in (load, load_table):
        _add_window_options(parser)

    repair = commands.add(
        "mend", _repair_series, **asset_options, history="TABLE", **storage_options
    )
    repair.add_argument("what", choices=["late-readings", "gaps"])
    backfill = commands.add("backfill", _backfill, target="FOLDER")
    for parser in (load, load_table, repair, backfill):
        _add_series_options(parser)

    sync = commands.add(
        "sync-descriptions", _sync_descriptions, **asset_options, target="FOLDER"
    )
    import_series = commands.add(
        "import-series", _import_series, source="TABLE", **storage_options
    )
    import_series.add_argument(
        "--cursor",
        type=datetime.fromisoformat,
        help="its last complete slot; default: its last",
    )
    for parser in (load, repair, backfill, sync, import_series):
        parser.add_argument(
            "--target-name", help="the name under which SQL finds the target"
        )

    cursor = commands.add("cursor", _show_or_set_cursor, audit="FOLDER")
    cursor.add_argument(
        "--move-to",
        type=datetime.fromisoformat,
        help="the slot after which the next load starts",
    )


def _add_window_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--origin", type=datetime.fromisoformat, help="the first slot of the series"
    )
    parser.add_argument(
        "--until", type=datetime.fromisoformat, help="write no slot after this time"
    )
    parser.add_argument(
        "--horizon",
        type=parse_duration,
        help="how far one load advances, such as '30 days'",
    )
    parser.add_argument(
        "--cold-start", action="store_true", help="do not continue from stored rows"
    )
    parser.add_argument(
        "--partial-slots",
        dest="whole_slots",
        action="store_false",
        help="read times in (start, end]",
    )


def _add_series_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--step", type=parse_duration, help="the length of a slot, such as '15 minutes'"
    )
    parser.add_argument(
        "--ceiling", type=float, help="drop buckets whose mean is not below this"
    )
    parser.add_argument(
        "--calculations",
        type=_read_calculations,
        metavar="FILE",
        help="a JSON list of calculated columns",
    )


def _load(args: Namespace) -> None:
    """Load the meter series: run a full refresh, append one horizon, or catch up to --until."""
    settings = _build_load_settings(args)
    spark = build_session()
    history = read_input(spark, args.history)
    audit = Table(spark, args.audit)
    loader = SeriesLoader(
        _read_assets(spark, args), history, _open_target(spark, args), audit, settings
    )
    {"refresh": loader.refresh, "append": loader.append, "catch-up": loader.catch_up}[
        args.mode
    ]()


def _load_table(args: Namespace) -> None:
    """Load the series for any assets keyed by container_id into an existing catalog table."""
    settings = _build_load_settings(args)
    spark = build_session()
    assets = read_input(spark, args.assets)
    history = read_input(spark, args.history)
    if args.wells:
        assets = join_wells(assets, read_input(spark, args.wells))
    elif args.calculations is None:
        # The default calculations require meter metrics.
        settings = replace(settings, calculations=())
    loader = SeriesLoader(
        assets,
        history,
        ExistingTable(spark, args.table),
        Table(spark, args.audit),
        settings,
    )
    {"refresh": loader.refresh, "append": loader.append, "catch-up": loader.catch_up}[
        args.mode
    ]()


def _repair_series(args: Namespace) -> None:
    """Merge late readings or fill gaps in the series up to the cursor, then recalculate the affected meters."""
    settings = _build_load_settings(args)
    spark = build_session()
    repair = (
        maintenance.merge_late_readings
        if args.what == "late-readings"
        else maintenance.repair_gaps
    )
    history = read_input(spark, args.history)
    cursor = read_cursor(Table(spark, args.audit))
    target = _open_target(spark, args)
    assets = CheckedAssets.of(_read_assets(spark, args))
    repair(target, assets, history, cursor, settings)
    recalculate_stale(target, settings)


def _backfill(args: Namespace) -> None:
    """Backfill the calculated columns for every stored row of the series."""
    maintenance.backfill_calculations(
        _open_target(build_session(), args), _build_load_settings(args)
    )


def _sync_descriptions(args: Namespace) -> None:
    """Update the stored series rows with the current meter and well descriptions."""
    spark = build_session()
    maintenance.sync_descriptions(
        _open_target(spark, args), CheckedAssets.of(_read_assets(spark, args))
    )


def _import_series(args: Namespace) -> None:
    """Initialise a target from an existing series so that incremental loads continue from it."""
    spark = build_session()
    series = read_input(spark, args.source)
    target = _open_target(spark, args)
    require_primary_key(series, SERIES_KEY)
    target.create(series.toDF(*map(str.lower, series.columns)))
    start, end = target.time_span()
    record_span(Table(spark, args.audit), start, args.cursor or end)


def _show_or_set_cursor(args: Namespace) -> None:
    """Show the target's time range and cursor (the last loaded slot), optionally moving the cursor first."""
    audit = Table(build_session(), args.audit)
    if args.move_to:
        set_cursor(audit, args.move_to)
    start, end = read_span(audit)
    print(f"rows from {start} to {end}, loaded through {read_cursor(audit)}")


def _read_assets(spark: SparkSession, args: Namespace) -> DataFrame:
    return join_wells(read_input(spark, args.meters), read_input(spark, args.wells))


def _open_target(spark: SparkSession, args: Namespace) -> Table:
    return open_series(spark, args.target, args.target_name)


def _build_load_settings(args: Namespace) -> LoadSettings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(LoadSettings)
    }
    return LoadSettings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _read_calculations(path: str) -> list[Calculation]:
    try:
        return [
            calculation_from_config(entry)
            for entry in json.loads(Path(path).read_text())
        ]
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error
