"""Argument parsing and I/O helpers shared by the CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.times import parse_duration
from tallyflow.streaming.runner import StreamOptions


class Commands:
    """Registers subcommands on an argument parser."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, run: Callable[[Namespace], None], **required: str
    ) -> ArgumentParser:
        """Add a command handled by `run`, using its docstring as help. `required` maps option names to metavars."""
        parser = self._parsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        parser.set_defaults(run=run)
        for option, metavar in required.items():
            parser.add_argument(
                f"--{option.replace('_', '-')}", required=True, metavar=metavar
            )
        return parser

    def add_stream(
        self,
        name: str,
        run: Callable[[Namespace], None],
        has_state: bool,
        **required: str,
    ) -> ArgumentParser:
        """Add a streaming command with the options read by `stream_options`."""
        parser = self.add(name, run, **required, checkpoint="FOLDER")
        parser.add_argument(
            "--interval",
            type=parse_duration,
            help="keep running, with a batch this often",
        )
        add_connector_options(parser, "option", "source")
        parser.set_defaults(lateness=None, state_partitions=None)
        if has_state:
            parser.add_argument(
                "--lateness",
                type=parse_duration,
                help="ignore what is later, to bound the state",
            )
            parser.add_argument(
                "--state-partitions",
                type=int,
                help="fixed at the first start; default: one per core",
            )
        return parser


def add_connector_options(parser: ArgumentParser, name: str, connector: str) -> None:
    """Add a repeatable KEY=VALUE option that collects connector settings as a list of pairs."""
    help_text = f"passed on to the {connector}; may be repeated"
    parser.add_argument(
        f"--{name}",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def add_output_option(parser: ArgumentParser) -> None:
    """Add the `--output` option used by `write_or_show`."""
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result here instead of showing some",
    )


def write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write `df` as Parquet to a new directory, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def stream_options(args: Namespace) -> StreamOptions:
    """Build `StreamOptions` from a streaming command's arguments."""
    return StreamOptions(
        args.checkpoint, args.interval, args.lateness, args.state_partitions
    )


def read_input(spark: SparkSession, table: str) -> DataFrame:
    """Read a TABLE argument as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(table) if "/" in table else spark.table(table)
