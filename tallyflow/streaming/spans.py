"""Maintain a table of time spans, such as sessions, that late events may extend or merge."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyflow.functions.times import slot_start
from tallyflow.functions.windows import PRECEDING_ROWS
from tallyflow.operators.keys import DELETED
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.workspace import checkpoint


def absorb_events(
    spans: KeyedTable,
    events: DataFrame,
    label: str,
    longest_pause: timedelta,
    count: str | None = None,
) -> None:
    """Merge `(entity, time)` events into a table of spans separated by gaps longer than `longest_pause`.

    The table's keys must be the entity, span start and span end. If given, `count` names the column that
    holds each span's event count. Only stored spans that belong to the events' entities and end late enough
    to be affected are merged, and only the changes are written.
    """
    entity_col, start_col, end_col = spans.keys
    count_cols = [count] if count else []
    time_col = events.columns[1]
    # Events in a time bucket of this length share a span, so pre-aggregation reduces a hot key to one row per bucket.
    new_spans = events.groupBy(entity_col, slot_start(time_col, longest_pause)).agg(
        F.min(time_col).alias(start_col),
        F.max(time_col).alias(end_col),
        *(F.count("*").alias(c) for c in count_cols),
    )
    new_spans = checkpoint(new_spans.select(*spans.columns))
    stored = spans.read_since(
        new_spans.groupBy(entity_col).agg(
            (F.min(start_col) - lit(longest_pause)).alias(end_col)
        )
    )
    spans.upsert(
        _merge_spans(new_spans, stored, spans.keys, count_cols, longest_pause), label
    )


def _merge_spans(
    new_spans: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    longest_pause: timedelta,
) -> DataFrame:
    """Return upserts for merged spans that contain new events, and deletes for the stored spans they supersede."""
    entity_col, start_col, end_col = keys
    combined = new_spans.withColumn("is_new", lit(True)).unionByName(
        stored.withColumn("is_new", lit(False))
    )
    entity_window = Window.partitionBy(entity_col).orderBy(start_col, end_col, "is_new")
    max_prev_end = F.max(end_col).over(entity_window.rowsBetween(*PRECEDING_ROWS))
    combined = combined.withColumn(
        "opens", coalesce(col(start_col) - max_prev_end > lit(longest_pause), lit(True))
    )
    combined = combined.withColumn("span", count_if("opens").over(entity_window))

    span_window = Window.partitionBy(entity_col, "span")
    merged = struct(
        F.min(start_col).over(span_window).alias(start_col),
        F.max(end_col).over(span_window).alias(end_col),
        *(F.sum(c).over(span_window).alias(c) for c in count_cols),
        lit(False).alias(DELETED),
    )
    affected = combined.withColumns(
        {"merged": merged, "touched": bool_or("is_new").over(span_window)}
    ).filter("touched")
    is_superseded = ~col("is_new") & (
        (col(start_col) != col("merged")[start_col])
        | (col(end_col) != col("merged")[end_col])
    )
    tombstone = struct(start_col, end_col, *count_cols, lit(True).alias(DELETED))
    changes = array(when(col("opens"), col("merged")), when(is_superseded, tombstone))
    return affected.select(entity_col, inline(array_compact(changes)))
