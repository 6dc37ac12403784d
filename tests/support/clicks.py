"""Synthetic click data and a spy index that records its reads and writes."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.indexes import JsonFolder
from tests.support.rows import make_df, collect_sorted


def make_stored_clicks(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a click store DataFrame from `(click_id, user_id, time, url)` tuples, each with an optional country."""

    def to_store_row(click_id, user_id, event_time, url, country="North"):
        return (
            click_id,
            (user_id, event_time and str(event_time), url),
            (country, "city"),
            ("browser", "os", "device"),
        )

    return make_df(spark, (to_store_row(*row) for row in rows), SCHEMAS["click_store"])


@dataclass(frozen=True)
class SpyIndex(JsonFolder):
    sent: list = field(default_factory=list, repr=False)
    reads: list = field(default_factory=list, repr=False)

    def send(self, documents: DataFrame) -> None:
        self.sent.append(collect_sorted(documents, "url", "_deleted"))
        super().send(documents)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        self.reads.append(schema)
        return super().read(spark, schema)
