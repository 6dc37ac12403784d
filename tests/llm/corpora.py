"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyflow.sources.datasets import table_path
from tests.support.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names the operators use internally, added to inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "found",
    "_found",
    "text_hash",
    "count",
    "start",
    "shard",
    "part",
    "leads",
    "given",
    "size",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "tü",
    "re",
    "són",
    "ga",
    "ne",
    "Pi",
    "shu",
    "文",
    "vo",
    "Él",
    "da",
)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and blank texts, unusual characters, duplicate rows and IDs, and two huge texts."""
    shared_text = random_text(1, 60)
    return [
        (-5, random_text(2, 80)),
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one\x1cword\x85by\xa0any\u2003rule"),
        (
            5,
            f"{random_text(3, 40)}\n{shared_text}\n\x00 \U0001f600 e\u0301 ▁ \u00a0 \ufffd\n",
        ),
        (6, shared_text),
        (7, random_text(4, 70)),
        (7, random_text(4, 70)),
        (8, random_text(5, 50)),
        (8, random_text(6, 50)),
        (None, shared_text),
        (None, random_text(7, 50)),
        (None, None),
        (2**62, random_text(8, 60_000)),
        (10, "ab " * 20_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows, with extra columns that each hold their own name."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert {
        tuple(row)
        for row in result.select(
            *(f"`{name}`" for name in CONFLICTING_COLUMNS)
        ).collect()
    } == {CONFLICTING_COLUMNS}


def read_stored_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. Edges are pairs of indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    ]
