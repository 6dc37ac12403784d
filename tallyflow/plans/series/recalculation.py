"""Incrementally recompute calculated columns after stored rows change, reading only the surrounding rows.

A calculation looks back either a number of rows or to the last non-null value, however old, so no fixed time
margin is sufficient. Each meter's time range is expanded until row counts show that it covers all dependencies
and dependents of the changed rows. Counting reads only the key and source columns.

Jobs mark ranges as stale before modifying them, so the next job can pick up the markers after an interruption.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tallyflow.functions.times import time_literal
from tallyflow.operators.calculations import (
    apply_calculations,
    get_forward_fill_inputs,
    count_lookback_rows,
    get_target_columns,
)
from tallyflow.operators.joins import broadcast_if_fits, estimate_row_bytes
from tallyflow.plans.assets.points import METER
from tallyflow.plans.readings.buckets import SERIES_KEY
from tallyflow.plans.series.settings import STANDARD_SETTINGS, LoadSettings
from tallyflow.plans.series.target import round_for_storage
from tallyflow.sources.folders import VersionedFolder
from tallyflow.sources.tables import Table
from tallyflow.workspace import materialize

_CHANGE_RANGE_COLUMNS = ("_first_change", "_last_change")

# Grows a half-day margin to decades in four iterations; the last one costs more than all the others combined.
_EXPANSION_FACTOR = 16


def recalculate(
    target: Table, changed_keys: DataFrame, settings: LoadSettings = STANDARD_SETTINGS
) -> None:
    """Recompute the calculated columns after the rows identified by `changed_keys` were inserted or updated.

    These rows and their dependents get the same values as in a full backfill. Only partitions with changed values
    are rewritten. This is a no-op if the target is missing a calculated column, since every meter then needs a
    backfill. Also use a backfill after deleting rows or values.
    """
    if _has_calculations(target, settings):
        _recalculate_ranges(target, _get_change_ranges(changed_keys), settings)


def mark_stale(
    target: Table, changed_keys: DataFrame, settings: LoadSettings = STANDARD_SETTINGS
) -> None:
    """Write a marker for `recalculate_stale` covering the rows that are about to change."""
    if _has_calculations(target, settings):
        _stale_markers_folder(target).write(
            _get_change_ranges(changed_keys).write.format("parquet"), "stale"
        )


def recalculate_stale(
    target: Table, settings: LoadSettings = STANDARD_SETTINGS
) -> None:
    """Recalculate all ranges marked stale since the last successful run, including those from interrupted jobs."""
    markers = _stale_markers_folder(target)
    paths = [marker.path for marker in markers.current() if not marker.is_whole]
    if paths and _has_calculations(target, settings):
        stale_keys = target.spark.read.parquet(*paths).select(
            METER, explode(array(*_CHANGE_RANGE_COLUMNS)).alias("timestamp")
        )
        with markers.new_version("settled", is_whole=True):
            _recalculate_ranges(target, _get_change_ranges(stale_keys), settings)


def _recalculate_ranges(
    target: Table, ranges: DataFrame, settings: LoadSettings
) -> None:
    calculations = settings.calculations
    calculated_columns = get_target_columns(settings.calculations)
    if expanded_ranges := list(_expand_ranges(target, ranges, settings)):
        rows_in_ranges = _read_rows_in_ranges(
            target, reduce(DataFrame.union, expanded_ranges)
        )
        base = rows_in_ranges.withColumn("_before", struct(*calculated_columns)).drop(
            *calculated_columns
        )
        recalculated = round_for_storage(
            apply_calculations(base, calculations, METER, "timestamp", settings.step),
            calculations,
        )
        needs_update = (col("timestamp") >= col("_first_change")) & (
            struct(*calculated_columns) != col("_before")
        )
        target.upsert(
            materialize(
                recalculated.filter(needs_update).select(*target.read().columns)
            ),
            SERIES_KEY,
        )


def _expand_ranges(
    target: Table, ranges: DataFrame, settings: LoadSettings
) -> Iterator[DataFrame]:
    """Yield ranges with `_from` and `_to` set to the first and last required timestamps, smallest margin first."""
    span = target.time_span()
    lookback_rows = max(count_lookback_rows(settings.calculations, settings.step), 1)
    if span.start is None:
        return
    fill_inputs = get_forward_fill_inputs(settings.calculations)
    max_margin = span.end - span.start + settings.step
    # Stored rows don't show where a calculated column is non-null, so differencing one needs the meter's full history.
    is_countable = fill_inputs.keys().isdisjoint(
        get_target_columns(settings.calculations)
    )
    has_context = (
        _has_enough_context(list(fill_inputs.values()), lookback_rows)
        if is_countable
        else (lit(True), lit(True))
    )
    start, end = map(time_literal, span)

    margin = min(lookback_rows * settings.step, max_margin)
    pending = ranges.withColumns(
        _bounds(lit(margin)) if is_countable else {"_from": start, "_to": end}
    )
    while not (pending := materialize(pending)).isEmpty():
        coverage = (
            _read_rows_in_ranges(target, pending)
            .groupBy(*pending.columns)
            .agg(
                (has_context[0] | (col("_from") <= start)).alias("_has_earlier"),
                (has_context[1] | (col("_to") >= end)).alias("_has_later"),
                F.min("timestamp").alias("_first_row"),
                F.max("timestamp").alias("_last_row"),
            )
        )
        coverage = materialize(coverage)
        is_complete = col("_has_earlier") & col("_has_later")
        yield coverage.filter(is_complete).selectExpr(
            METER, *_CHANGE_RANGE_COLUMNS, "_first_row AS _from", "_last_row AS _to"
        )

        margin *= _EXPANSION_FACTOR
        next_bounds = (
            _bounds(lit(margin))
            if margin < max_margin
            else {"_from": start, "_to": end}
        )
        pending = coverage.filter(~is_complete).select(
            METER,
            *_CHANGE_RANGE_COLUMNS,
            when(col("_has_earlier"), col("_from"))
            .otherwise(next_bounds["_from"])
            .alias("_from"),
            when(col("_has_later"), col("_to"))
            .otherwise(next_bounds["_to"])
            .alias("_to"),
        )


def _has_enough_context(
    fill_inputs: list[Column], lookback_rows: int
) -> tuple[Column, Column]:
    """Return aggregate conditions for whether a meter has enough context before and after its changed range.

    Each side needs `lookback_rows` rows and as many non-null values of each forward-fill input. A difference is null
    wherever its source is null, so a column needs no earlier values if it is null in all these rows, and no later
    values if it is null throughout the changed range.
    """
    timestamp = col("timestamp")
    is_earlier = timestamp < col("_first_change")
    is_later = timestamp > col("_last_change")

    def has_enough_rows(is_on_side: Column, is_relevant: Column) -> Column:
        not_null_flags = [column.isNotNull() for column in fill_inputs]
        column_checks = (
            (count_if(is_on_side & not_null) >= lookback_rows)
            | ~bool_or(is_relevant & not_null)
            for not_null in not_null_flags
        )
        return reduce(and_, column_checks, count_if(is_on_side) >= lookback_rows)

    return has_enough_rows(is_earlier, lit(True)), has_enough_rows(
        is_later, ~is_earlier & ~is_later
    )


def _bounds(margin: Column) -> dict[str, Column]:
    return {"_from": col("_first_change") - margin, "_to": col("_last_change") + margin}


def _read_rows_in_ranges(target: Table, ranges: DataFrame) -> DataFrame:
    """Read each meter's rows in `[_from, _to]`, joined with its range. Partitions outside all ranges are pruned."""
    count, start, end = ranges.agg(F.count("*"), F.min("_from"), F.max("_to")).first()
    ranges = broadcast_if_fits(ranges, count * estimate_row_bytes(len(ranges.columns)))
    return (
        target.read_between(start, end)
        .join(ranges, METER)
        .filter("timestamp BETWEEN _from AND _to")
    )


def _get_change_ranges(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy(METER)
        .agg(F.min("timestamp"), F.max("timestamp"))
        .toDF(METER, *_CHANGE_RANGE_COLUMNS)
    )


def _has_calculations(target: Table, settings: LoadSettings) -> bool:
    calculated_columns = set(map(str.lower, get_target_columns(settings.calculations)))
    return bool(calculated_columns) and calculated_columns <= set(
        map(str.lower, target.read().columns)
    )


def _stale_markers_folder(target: Table) -> VersionedFolder:
    return VersionedFolder(target.spark, f"{target.folder.path}/_stale")
