"""Registry of queries that can be run by name against a data directory."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_PACKAGES = (
    "plans.clicks",
    "plans.assets",
    "plans.readings",
    "plans.series",
    "streaming",
)


@dataclass(frozen=True)
class Query:
    """A job that takes `(spark, data_dir)`, paired with its SQL equivalent if one exists."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Discover the public functions in each `queries` module and pair them with their matching `sql` constants."""
    registry = {}
    for package in _QUERY_PACKAGES:
        queries_module, sql_module = (
            import_module(f"tallyflow.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, function in inspect.getmembers(queries_module, inspect.isfunction):
            if function.__module__ == queries_module.__name__ and not name.startswith(
                "_"
            ):
                registry[name] = Query(
                    function, getattr(sql_module, name.upper(), None)
                )
    return registry
