"""Idempotent maintenance jobs for a stored series. Run them with the settings used to load the series."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tallyflow.functions.times import floor_to_step, time_literal
from tallyflow.operators.calculations import apply_calculations, get_target_columns
from tallyflow.operators.grid import explode_slots
from tallyflow.operators.keys import require_primary_key
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys, get_hot_key_threshold
from tallyflow.plans.assets.points import METER
from tallyflow.plans.readings.buckets import SERIES_KEY, build_measured_series
from tallyflow.plans.series.checks import find_gaps
from tallyflow.plans.series.recalculation import mark_stale
from tallyflow.plans.series.rows import CheckedAssets
from tallyflow.plans.series.settings import STANDARD_SETTINGS, LoadSettings
from tallyflow.plans.series.target import (
    round_for_storage,
    calculated_fields,
    replace_nan_with_null,
)
from tallyflow.sources.tables import Table
from tallyflow.workspace import materialize


def backfill_calculations(
    target: Table, settings: LoadSettings = STANDARD_SETTINGS
) -> None:
    """Add any missing calculated columns to the target, and recompute all calculations for every stored row."""
    calculations = settings.calculations
    base = target.read().drop(*get_target_columns(calculations))
    calculated = apply_calculations(
        base, calculations, METER, "timestamp", settings.step
    )
    target.prepare(base.schema, calculated_fields(calculations))
    target.replace(round_for_storage(calculated, calculations))


def merge_late_readings(
    target: Table,
    assets: CheckedAssets,
    history: DataFrame,
    cursor: datetime | None,
    settings: LoadSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Upsert the buckets at or before the cursor, which no append will read, and return each key's `action`.

    Existing rows are updated with the late-arriving metrics and keep their other values. New rows are inserted
    with the meter's current descriptions. Nothing is forward-filled, and calculated columns are left to
    `recalculate_stale`.
    """
    metrics = assets.points.metrics
    descriptions = assets.description_names
    step = settings.step
    is_late = col("capture_date") < time_literal(
        cursor and floor_to_step(cursor, step) + step
    )
    late_rows = build_measured_series(
        history.filter(is_late), assets.points, step, settings.ceiling
    )
    late_rows = late_rows.join(assets.descriptions(), METER)
    late_rows = materialize(
        late_rows.select(*SERIES_KEY, struct(*metrics, *descriptions).alias("late"))
    )
    existing = target.read_between(
        *late_rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    )

    is_new = isnull("action")
    incoming = col("late")
    merged = (
        late_rows.join(
            existing.withColumn("action", lit("updated")), list(SERIES_KEY), "left"
        )
        .withColumns({name: coalesce(incoming[name], name) for name in metrics})
        .withColumns(
            {
                name: when(is_new, incoming[name]).otherwise(col(name))
                for name in descriptions
            }
        )
        .fillna({"action": "inserted"})
    )
    changes = materialize(merged.drop("late"))
    mark_stale(target, changes, settings)
    target.upsert(changes, SERIES_KEY)
    return changes.select(*SERIES_KEY, "action")


def repair_gaps(
    target: Table,
    assets: CheckedAssets,
    history: DataFrame,
    cursor: datetime | None,
    settings: LoadSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Backfill each meter's missing slots up to the cursor, and return each missing key's `origin`.

    A slot is `measured` if the history has a bucket for it, and `carried` if all its values are forward-filled.
    Otherwise it is `empty` and is not written, so it is still reported as a gap. Existing rows are not modified,
    and calculated columns are left to `recalculate_stale`.
    """
    metrics = assets.points.metrics
    step = settings.step
    gap_key = [METER, "first_missing"]
    gaps = materialize(find_gaps(assets.rows, target.read(), cursor, step))
    start, end, max_gap_slots = gaps.agg(
        F.min("first_missing"), F.max("last_missing"), F.max("missing_slots")
    ).first()
    if not max_gap_slots:
        return gaps.selectExpr(METER, "first_missing AS timestamp", "'empty' AS origin")
    in_range = col("capture_date").between(
        time_literal(start), time_literal(end + step)
    )
    has_large_gap = max_gap_slots > get_hot_key_threshold(history.sparkSession)
    slots = explode_slots(
        gaps, "first_missing", "last_missing", step, "timestamp", spread=has_large_gap
    )
    measured = build_measured_series(
        history.filter(in_range), assets.points, step, settings.ceiling
    )
    measured = measured.withColumn("origin", lit("measured"))
    slots = slots.select(*gap_key, "timestamp").join(measured, list(SERIES_KEY), "left")

    existing = replace_nan_with_null(
        target.read_between(start - step, end), metrics
    ).select(*SERIES_KEY, *metrics)
    seeds = existing.withColumn("first_missing", col("timestamp") + lit(step)).join(
        gaps, gap_key, "left_semi"
    )
    hot_keys = HotKeys.find(gaps, gap_key, "missing_slots", at_most=max_gap_slots)
    seeded = Sequences.of(
        slots.unionByName(seeds, allowMissingColumns=True),
        gap_key,
        ["timestamp"],
        hot_keys,
    )
    filled = seeded.carry_forward(metrics).rows().filter("timestamp >= first_missing")
    origin = when(coalesce(*metrics).isNull(), "empty").otherwise(
        coalesce("origin", lit("carried"))
    )
    filled = materialize(filled.withColumn("origin", origin))
    new_rows = filled.filter("origin <> 'empty'").select(*SERIES_KEY, *metrics)
    mark_stale(target, new_rows, settings)
    target.append(new_rows.join(assets.descriptions(), METER))
    return filled.select(*SERIES_KEY, "origin")


def sync_descriptions(target: Table, assets: CheckedAssets) -> DataFrame:
    """Update stored rows with their meter's current descriptions, and return the keys of the changed rows.

    Rows for meters that no longer exist are left unchanged.
    """
    descriptions = assets.description_names
    current = assets.descriptions().select(
        METER, struct(*descriptions).alias("present")
    )
    outdated = (
        target.read()
        .join(current, METER)
        .filter(struct(*descriptions) != col("present"))
    )
    changes = materialize(
        outdated.drop(*descriptions).select("*", "present.*").drop("present")
    )
    target.upsert(changes, SERIES_KEY)
    return changes.select(*SERIES_KEY)


def rewrite_sorted(series: DataFrame, destination: Table) -> None:
    """Copy a series into a time-partitioned table, with files clustered and sorted by meter and timestamp.

    Data skipping then limits lookups to one file per partition. Range partitioning distributes a high-volume day
    across many tasks.
    """
    require_primary_key(series, SERIES_KEY)
    destination.prepare(series.schema)
    destination.replace(series, cluster_by=SERIES_KEY)
