"""Resample irregular readings onto a regular time grid."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnan,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyflow.functions.columns import ColumnOrName, as_column
from tallyflow.functions.times import slot_start, steps_between
from tallyflow.functions.windows import CUMULATIVE_ROWS, last_value
from tallyflow.session import shuffle_partitions

# Long spans are generated in blocks of this many slots, so array size stays bounded regardless of gap length.
_BLOCK_SLOTS = 10_000

# Inclusive end of a span: a row that represents every slot from its `timestamp` through this column.
HELD_UNTIL = "_held_until"


def assign_slots(
    readings: DataFrame, time: str, value_col: str, step: timedelta
) -> DataFrame:
    """Set `timestamp` to the start of each reading's slot. Readings with a missing time or value are dropped."""
    valid_df = readings.filter(isnotnull(value_col) & ~isnan(value_col))
    return valid_df.withColumn("timestamp", slot_start(time, step))


def compute_slot_means(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the unweighted mean and the `readings` count per key and slot. Supports streaming DataFrames."""
    return df.groupBy(*keys, "timestamp").agg(
        avg(value_col).alias(value_col), count("*").alias("readings")
    )


def pivot_columns(pivot_col: str, names: Sequence[str], value_col: str) -> list[Column]:
    """Return one column per name, holding `value_col` where `pivot_col` equals that name and null otherwise."""
    return [when(col(pivot_col) == name, col(value_col)).alias(name) for name in names]


def merge_rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows that populate different columns into one row per key."""
    return df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in df.columns if name not in keys)
    )


def explode_slots(
    df: DataFrame,
    first_slot: ColumnOrName,
    last_slot: ColumnOrName,
    step: timedelta,
    output_col: str,
    spread: bool = False,
) -> DataFrame:
    """Explode each row into one row per slot from `first_slot` through `last_slot`. Empty ranges yield no rows.

    This builds a dense grid without a calendar join or a shuffle. With `spread`, the blocks of very long spans
    are repartitioned across tasks, at the cost of computing `df` twice.
    """
    bounded_df = df.withColumns(
        {"_first": as_column(first_slot), "_last": as_column(last_slot)}
    )
    block_duration = step * _BLOCK_SLOTS
    block_indices = sequence(lit(0), steps_between("_first", "_last", block_duration))
    block_start = col("_first") + col("_block") * lit(block_duration)
    slots = sequence(
        block_start, least("_last", block_start + lit(block_duration - step)), lit(step)
    )
    blocks = bounded_df.withColumn(
        "_block", explode(when(col("_first") <= col("_last"), block_indices))
    )
    if spread:
        remaining_blocks = blocks.filter("_block > 0").repartition(
            shuffle_partitions(df.sparkSession)
        )
        blocks = blocks.filter("_block = 0").union(remaining_blocks)
    return blocks.withColumn(output_col, explode(slots)).drop(
        "_first", "_last", "_block"
    )


def last_slot_before(
    next_time: ColumnOrName, default: ColumnOrName, step: timedelta
) -> Column:
    """Return the end of a row's span: the slot before `next_time`, or `default` if there is no next row."""
    return coalesce(as_column(next_time) - lit(step), default)


def forward_fill_window(
    sparse_df: DataFrame,
    key: str,
    first_slot: Column,
    last_slot: Column,
    step: timedelta,
) -> DataFrame:
    """Forward-fill all value columns and return spans that cover each slot of the window once per key.

    Each key must have a row at `first_slot`, even if its values are all null. Earlier rows are lookback context:
    each covers only its own slot, and only the last one is forward-filled into the window.
    """
    value_cols = [name for name in sparse_df.columns if name not in (key, "timestamp")]
    ordered_window = Window.partitionBy(key).orderBy("timestamp")
    is_fill_source = coalesce("_next", "timestamp") >= first_slot

    def forward_fill(name: str) -> Column:
        return coalesce(
            name,
            last_value(when(is_fill_source, col(name))).over(
                ordered_window.rowsBetween(*CUMULATIVE_ROWS)
            ),
        )

    filled_df = sparse_df.withColumn("_next", lead("timestamp").over(ordered_window))
    filled_df = filled_df.withColumns({name: forward_fill(name) for name in value_cols})
    time = col("timestamp")
    span_end = when(time < first_slot, time).otherwise(
        last_slot_before("_next", last_slot, step)
    )
    return filled_df.select(key, "timestamp", *value_cols, span_end.alias(HELD_UNTIL))


def expand_spans(
    spans: DataFrame, step: timedelta, first_slot_cols: Mapping[str, str]
) -> DataFrame:
    """Expand spans to one row per slot. `first_slot_cols` maps a column to its override in a span's first slot."""
    slots = explode_slots(spans, "timestamp", HELD_UNTIL, step, "_slot")
    is_first = col("_slot") == col("timestamp")
    overrides = {
        name: when(is_first, col(override_col)).otherwise(col(name))
        for name, override_col in first_slot_cols.items()
    }
    return slots.withColumns({**overrides, "timestamp": col("_slot")}).drop(
        "_slot", HELD_UNTIL, *first_slot_cols.values()
    )
