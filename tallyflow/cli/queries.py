"""Commands that query a data folder."""

from argparse import Namespace

from tallyflow.cli.arguments import Commands, add_output_option, write_or_show
from tallyflow.plans.clicks.store import register_clicks
from tallyflow.registry import all_queries
from tallyflow.session import build_session
from tallyflow.sources.datasets import register_tables


def add_commands(commands: Commands) -> None:
    commands.add("list", _list_queries)
    run = commands.add("run", _run, data="FOLDER")
    sql = commands.add("sql", _sql, data="FOLDER")
    run.add_argument("query", choices=all_queries(), metavar="QUERY")
    sql.add_argument("statement")
    for parser in (run, sql):
        add_output_option(parser)


def _list_queries(_: Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:<30}{query.purpose}")


def _run(args: Namespace) -> None:
    """Run a query on a data folder."""
    write_or_show(
        all_queries()[args.query].run(build_session(), args.data), args.output
    )


def _sql(args: Namespace) -> None:
    """Run Spark SQL on the tables in a data folder; the `clicks` view is the flattened click store."""
    spark = build_session()
    if "click_store" in register_tables(spark, args.data):
        register_clicks(spark.table("click_store"))
    write_or_show(spark.sql(args.statement), args.output)
