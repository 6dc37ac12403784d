"""Skew-aware join, grouping and sampling helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyflow.llm.batches import text_or_empty
from tallyflow.operators.joins import broadcast_if_fits, estimate_row_bytes
from tallyflow.operators.skew import HotKeys
from tallyflow.workspace import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_keys(text_col: str) -> dict[str, Column]:
    """Return the document join keys. The hash only disambiguates rows with a duplicate or null id."""
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": F.hash(text_or_empty(text_col)),
    }


def keyed_texts(docs_df: DataFrame, text_col: str) -> DataFrame:
    """Select the `document_keys` and a non-null `text` column."""
    keys = (key.alias(name) for name, key in document_keys(text_col).items())
    return docs_df.select(*keys, text_or_empty(text_col).alias("text"))


def left_join_as_struct(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    size_bytes: int,
) -> tuple[DataFrame, str]:
    """Left join `lookup_df` as a nullable struct column, and return the result and that column's name.

    `join_keys` maps the unique key columns of `lookup_df` to expressions over `df`; the join is null-safe.
    If its measured `size_bytes` allows, `lookup_df` is broadcast to avoid shuffling `df` and its text.
    """
    struct_col = unique_column_name(df, "found")
    struct_df = broadcast_if_fits(
        lookup_df.select(struct(*lookup_df.columns).alias(struct_col)), size_bytes
    )
    return (
        df.join(
            struct_df,
            [expr.eqNullSafe(col(struct_col)[key]) for key, expr in join_keys.items()],
            "left",
        ),
        struct_col,
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, detecting hot keys in `skewed_df` and salting them across tasks."""
    return HotKeys.find(skewed_df, join_keys).join(skewed_df, other_df, how)


def bounded_sample(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Sample up to `max_keys` distinct values of `key` deterministically by hash, and return one row for each.

    All keys are kept if they fit. The data is first filtered to about twice `max_keys` keys, because a plain
    top-k would send `max_keys` rows from every task to a single one.
    """
    num_keys = df.agg(approx_count_distinct(key)).first()[0]
    bucket = pmod(xxhash64(key), lit(max(num_keys, 1)))
    return (
        df.filter(bucket < 2 * max_keys)
        .dropDuplicates([key])
        .orderBy(bucket, key)
        .limit(max_keys)
    )


def find_skewed_groups(df: DataFrame, key: str, max_rows: int) -> DataFrame | None:
    """Return the values of a numeric `key` with over `max_rows` rows and their `count`, or None if there are none."""
    skewed_groups_df = materialize(
        df.groupBy(key).count().filter(col("count") > max_rows)
    )
    return None if skewed_groups_df.isEmpty() else skewed_groups_df


def with_part_count(
    df: DataFrame, skewed_groups_df: DataFrame | None, max_rows: int
) -> DataFrame:
    """Add a `parts` column: the number of splits each group needs to have at most about `max_rows` rows per split."""
    if skewed_groups_df is None:
        return df.withColumn("parts", lit(1))
    key = skewed_groups_df.columns[0]
    parts_df = skewed_groups_df.select(
        key, ceil(col("count") / max_rows).cast("int").alias("parts")
    )
    parts_df = broadcast_if_fits(
        parts_df, skewed_groups_df.count() * estimate_row_bytes(2)
    )
    return (
        HotKeys.find(skewed_groups_df, [key], weight="count")
        .join(df, parts_df, "left")
        .fillna(1, "parts")
    )
