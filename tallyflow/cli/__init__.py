"""Command-line interface. A TABLE is a Parquet path if it contains a slash, otherwise a Spark catalog table name."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyflow.cli import clicks, queries, sensors, series
from tallyflow.cli.arguments import Commands


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(prog="tallyflow", description=__doc__)
    commands = Commands(parser)
    for module in (queries, series, clicks, sensors):
        module.add_commands(commands)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyflow").setLevel(logging.INFO)
    args.run(args)
