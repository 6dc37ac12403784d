"""Transformations that build the rows of a load without writing to the target."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyflow.functions.times import MICROSECOND, time_literal
from tallyflow.operators.calculations import (
    apply_to_slots,
    count_lookback_rows,
    get_target_columns,
)
from tallyflow.operators.grid import forward_fill_window, merge_rows_by_key
from tallyflow.operators.joins import (
    broadcast_if_fits,
    measure_broadcast_size,
    estimate_row_bytes,
)
from tallyflow.operators.keys import require_primary_key
from tallyflow.operators.sizing import estimate_num_tasks
from tallyflow.plans.assets.points import DESCRIPTIONS, METER, PointMap
from tallyflow.plans.readings.buckets import SERIES_KEY, build_metric_rows
from tallyflow.plans.series.settings import LoadSettings, LoadWindow
from tallyflow.plans.series.target import replace_nan_with_null
from tallyflow.workspace import checkpoint

# The grid is far larger than the shuffled readings, so tasks are sized by output row count.
# Each task gets this multiple of the usual row count, as the rows compress well and would otherwise produce small files.
_GRID_TASK_FACTOR = 4


@dataclass(frozen=True)
class CheckedAssets:
    """A snapshot of the assets with a validated primary key and a measured `size` in bytes."""

    rows: DataFrame
    points: PointMap
    count: int
    size: int

    @classmethod
    def of(
        cls, assets: DataFrame, descriptions: Sequence[str] = DESCRIPTIONS
    ) -> "CheckedAssets":
        """Checkpoint and validate the assets.

        Raises:
            ValueError: If a key is null or duplicated, or a column is neither a description nor numeric.
        """
        assets = checkpoint(assets)
        require_primary_key(assets, [METER])
        count, size_bytes = measure_broadcast_size(assets)
        return cls(
            assets, PointMap.of_assets(assets, count, descriptions), count, size_bytes
        )

    @property
    def description_names(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (METER, *self.points.metrics)
        ]

    def descriptions(self) -> DataFrame:
        """Return each meter's key and description columns, with a broadcast hint if small enough."""
        return broadcast_if_fits(self.rows.drop(*self.points.metrics), self.size)

    def base_schema(self) -> StructType:
        """Return the series schema without calculated columns, with readings in place of point IDs."""
        reading_columns = dict.fromkeys(self.points.metrics, lit(None).cast("double"))
        return self.rows.withColumns(
            {**reading_columns, "timestamp": time_literal(None)}
        ).schema


def build_window_rows(
    assets: CheckedAssets,
    history: DataFrame,
    settings: LoadSettings,
    window: LoadWindow,
    context: DataFrame | None = None,
    checkpoint_grid: bool = False,
) -> DataFrame:
    """Build one row per meter and slot in the window, using the optional `context` rows for lookback.

    This is a single lazy plan. It shuffles readings by bucket and buckets by meter; the dense grid is generated
    afterwards and never shuffled. The window bounds the row count per meter, which prevents hot keys.
    If `checkpoint_grid` is set, the grid is checkpointed before the description columns are joined.
    """
    first_slot = time_literal(window.first_slot)
    last_slot = time_literal(window.last_slot)
    in_window = col("capture_date").between(
        time_literal(window.first_reading), time_literal(window.last_reading)
    )
    metric_rows = build_metric_rows(
        history.filter(in_window), assets.points, settings.step, settings.ceiling
    )
    metric_rows = metric_rows.unionByName(
        assets.rows.select(METER, first_slot.alias("timestamp")),
        allowMissingColumns=True,
    )
    if context is not None:
        metric_rows = metric_rows.unionByName(context)

    num_partitions = estimate_num_tasks(
        history.sparkSession, math.ceil(assets.count * window.slots / _GRID_TASK_FACTOR)
    )
    sparse_rows = merge_rows_by_key(
        metric_rows.repartition(num_partitions, METER), SERIES_KEY
    )
    filled_ranges = forward_fill_window(
        sparse_rows, METER, first_slot, last_slot, settings.step
    )
    grid = apply_to_slots(filled_ranges, settings.calculations, METER, settings.step)
    window_rows = grid.filter(col("timestamp") >= first_slot)
    columns = [
        *assets.rows.columns,
        "timestamp",
        *get_target_columns(settings.calculations),
    ]
    return (
        (checkpoint(window_rows) if checkpoint_grid else window_rows)
        .join(assets.descriptions(), METER)
        .select(*columns)
    )


def read_stored_context(
    assets: CheckedAssets,
    read_between: Callable[[datetime, datetime], DataFrame],
    last_slots: DataFrame | None,
    settings: LoadSettings,
    cursor: datetime,
) -> DataFrame:
    """Read the stored readings needed as lookback context for the rows after the cursor.

    This covers the calculations' lookback period up to the cursor. Meters with no rows in that period fall back to
    the row identified by `last_slots`, if provided. Stored calculated columns are rounded, so they are excluded
    and recomputed.
    """
    lookback = settings.step * max(
        count_lookback_rows(settings.calculations, settings.step), 1
    )
    columns = [*SERIES_KEY, *assets.points.metrics]
    recent_rows = read_between(cursor - lookback + MICROSECOND, cursor).select(*columns)
    context = recent_rows.join(assets.descriptions(), METER, "left_semi")

    if last_slots is not None:
        inactive_meters = last_slots.filter(
            col("timestamp") <= time_literal(cursor - lookback)
        )
        inactive_meters = inactive_meters.join(
            assets.descriptions(), METER, "left_semi"
        )
        count, *span = inactive_meters.agg(
            F.count("*"), F.min("timestamp"), F.max("timestamp")
        ).first()
        if count:
            keys = broadcast_if_fits(
                inactive_meters, count * estimate_row_bytes(len(SERIES_KEY))
            )
            context = context.unionByName(
                read_between(*span)
                .select(*columns)
                .join(keys, [*SERIES_KEY], "left_semi")
            )
    return checkpoint(replace_nan_with_null(context, assets.points.metrics))
