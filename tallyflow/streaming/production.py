"""Streaming production series: each meter's forward-filled counter, its rate and the rate's 4-hour rolling mean."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.times import steps_between
from tallyflow.functions.windows import ALL_ROWS, CUMULATIVE_ROWS, last_value
from tallyflow.operators.calculations import (
    CounterRate,
    Rolling,
    apply_to_sequences,
    count_lookback_rows,
)
from tallyflow.operators.grid import last_slot_before, explode_slots
from tallyflow.operators.keys import DELETED
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.sizing import estimate_num_tasks
from tallyflow.plans.assets.points import METER, PointMap
from tallyflow.plans.readings.buckets import STEP
from tallyflow.session import shuffle_partitions
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.streaming.runner import StreamOptions, start_stream
from tallyflow.streaming.sensors import bucket_updates
from tallyflow.workspace import checkpoint

_CALCULATIONS = (
    CounterRate("prod_rate", "flow_today"),
    Rolling("prod_rate_4h_mean", "prod_rate", "4 hours", "mean"),
)
_LOOKBACK = STEP * count_lookback_rows(_CALCULATIONS, STEP)


def open_production(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of `track_production`. `measured_at` is the slot a row's value was filled from."""
    schema = (
        f"{METER} BIGINT, timestamp TIMESTAMP_NTZ, flow_today DOUBLE, prod_rate DOUBLE, "
        "prod_rate_4h_mean DOUBLE, measured_at TIMESTAMP_NTZ"
    )
    return KeyedTable(spark, path, schema, keys=["timestamp", METER], spread_by=[METER])


def open_series_ends(spark: SparkSession, path: str) -> KeyedTable:
    """Open the state table of `track_production`, which stores the last slot of each meter's series."""
    return KeyedTable(
        spark, path, f"{METER} BIGINT, last_slot TIMESTAMP_NTZ", keys=[METER]
    )


def track_production(
    readings: DataFrame,
    meters: DataFrame,
    series: KeyedTable,
    series_ends: KeyedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain one row per meter and slot, from the first to the last valid bucket of its `flow_today` point.

    Each batch recomputes a meter's rows from its earliest changed bucket onward, with a four-hour lookback.
    The cost for a meter grows by one row per slot of lateness in its readings; other meters are unaffected.
    """
    points = PointMap.of_metrics(meters, "flow_today")
    changed_buckets = points.label(bucket_updates(readings, points, options)).select(
        METER,
        col("timestamp").alias("measured_at"),
        when(~col(DELETED), col("value")).alias("flow_today"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        buckets = _buckets_to_recompute(
            checkpoint(batch_df), series, series_ends.read()
        )
        grid = Sequences.of_bounded(_forward_fill(buckets), [METER], ["timestamp"])
        recomputed = apply_to_sequences(grid, _CALCULATIONS, STEP).rows()
        upserted = series.upsert(
            recomputed.filter(col(DELETED) | (col("timestamp") >= col("revise_from"))),
            label,
        )
        series_ends.upsert(_get_new_series_ends(upserted), label)

    return start_stream(changed_buckets, write_batch, options)


def _buckets_to_recompute(
    changes: DataFrame, series: KeyedTable, series_ends: DataFrame
) -> DataFrame:
    """Return each changed meter's `revise_from` time and input buckets. Deleted buckets have a null value.

    Each stored row references its source bucket, so unchanged buckets are recovered from the series itself.
    This includes the bucket in effect at the start of the recomputed range, however old it is.
    """
    change_bounds = F.min("measured_at").alias("first_change"), F.max(
        "measured_at"
    ).alias("last_change")
    ranges = changes.groupBy(METER).agg(*change_bounds).join(series_ends, METER, "left")
    revise_from = least("first_change", col("last_slot") + lit(STEP))
    num_slots = (
        steps_between(
            revise_from - lit(_LOOKBACK), greatest("last_change", "last_slot"), STEP
        )
        + 1
    )
    ranges = checkpoint(
        ranges.select(METER, revise_from.alias("revise_from"), num_slots.alias("slots"))
    )
    # Buckets are exploded into slots within their partition, so size the tasks by the number of output slots.
    num_tasks = estimate_num_tasks(
        changes.sparkSession, ranges.agg(F.sum("slots")).first()[0] or 0
    )

    existing = series.read_since(
        ranges.select(METER, (col("revise_from") - lit(_LOOKBACK)).alias("timestamp"))
    )
    combined = changes.unionByName(
        existing.select(*changes.columns, "timestamp"), allowMissingColumns=True
    )
    is_change = isnull("timestamp")
    return (
        combined.repartition(
            max(num_tasks, shuffle_partitions(changes.sparkSession)), METER
        )
        .join(ranges, METER)
        .groupBy(METER, "revise_from", "measured_at")
        .agg(
            max_by("flow_today", is_change).alias("flow_today"),
            bool_or(~is_change).alias("was_stored"),
        )
        .filter(isnotnull("flow_today") | col("was_stored"))
    )


def _forward_fill(buckets: DataFrame) -> DataFrame:
    """Forward-fill buckets onto the slot grid, marking slots outside the range of valid buckets as deleted."""
    ordered_window = Window.partitionBy(METER).orderBy("measured_at")
    cumulative_window = ordered_window.rowsBetween(*CUMULATIVE_ROWS)
    valid_bucket_ts = when(isnotnull("flow_today"), col("measured_at"))
    fill_ranges = buckets.select(
        METER,
        "revise_from",
        col("measured_at").alias("first"),
        last_slot_before(
            lead("measured_at").over(ordered_window), "measured_at", STEP
        ).alias("last"),
        last_value("flow_today").over(cumulative_window).alias("flow_today"),
        F.max(valid_bucket_ts).over(cumulative_window).alias("measured_at"),
        F.max(valid_bucket_ts)
        .over(ordered_window.rowsBetween(*ALL_ROWS))
        .alias("series_end"),
    )
    is_out_of_range = isnull("measured_at") | (col("timestamp") > col("series_end"))
    slots = explode_slots(fill_ranges, "first", "last", STEP, "timestamp").withColumn(
        DELETED, is_out_of_range
    )
    required_slots = slots.filter(
        col(DELETED) | (col("timestamp") >= col("revise_from") - lit(_LOOKBACK))
    )
    return required_slots.drop("first", "last", "series_end")


def _get_new_series_ends(upserted: DataFrame) -> DataFrame:
    """Return each meter's new last slot. The upserted rows include it unless they only truncate the series."""
    last_valid_slot = F.max(when(~col(DELETED), col("timestamp")))
    return upserted.groupBy(METER).agg(
        coalesce(last_valid_slot, F.min("timestamp") - lit(STEP)).alias("last_slot")
    )
