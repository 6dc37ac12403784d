"""Skew-resistant window operations that do not require all rows of a key in one task.

A window partitioned by key sends a crawler's clicks, or a high-frequency sensor's readings, to a single core. Here
only non-hot keys are processed that way. Hot keys are range-partitioned into slices of roughly equal size. Each
slice is padded with a few context rows that summarize the rest of its key, such as the running sum or the next
value, so that the same window functions give the same results on the slice alone.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyflow.functions.columns import ColumnOrName, as_column
from tallyflow.functions.windows import (
    ALL_ROWS,
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    last_value,
)
from tallyflow.operators.sizing import (
    repartition_for_rows,
    scaled_shuffle_partitions,
    get_rows_per_task,
    estimate_num_tasks,
)
from tallyflow.operators.skew import HotKeys, get_rows_per_slice
from tallyflow.workspace import checkpoint

Transform = Callable[[DataFrame], DataFrame]
WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]

_SLICE = "_slice"

# Sort position within a slice: 0 for its own rows, negative for preceding context rows, positive for following ones.
_SIDE = "_side"


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` and sorted by `order`, which must be unique within a key. Nulls sort first.

    Attributes:
        whole: The rows of non-hot keys.
        sliced: The rows of hot keys with their slice ID, or None if there are no hot keys.
        even_slice_rows: The size of every slice except a key's last, after re-slicing by row number.
        is_saved: Whether `sliced` can be read again without repeating a shuffle.
        sliced_rows: An upper bound on the row count of `sliced`, used to size its shuffles.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None
    even_slice_rows: int = 0
    is_saved: bool = True
    sliced_rows: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
        condense: Transform | None = None,
        partitions: int | None = None,
    ) -> "Sequences":
        """Build sequences from `rows`, detecting hot keys unless `hot_keys` is given.

        `condense` is a pre-aggregation that groups by a superset of the keys. For non-hot keys it shares one
        shuffle with the subsequent windows, and that shuffle scales with their row count. `partitions` sets its
        minimum partition count, for work that is too expensive per byte to let Spark coalesce small partitions.
        """
        hot_keys = HotKeys.find(rows, keys) if hot_keys is None else hot_keys
        whole, sliced = hot_keys.split(rows)
        if hot_keys.other_rows > get_rows_per_task(rows.sparkSession):
            partitions = max(
                partitions or 0,
                estimate_num_tasks(rows.sparkSession, hot_keys.other_rows),
            )
        if partitions:
            whole = whole.repartition(partitions, *keys)
        elif condense:
            whole = whole.repartition(*keys)
        condense = condense or (lambda df: df)
        if sliced is not None:
            # Range bounds are sampled, so checkpoint to ensure that every later step sees the same slices.
            with scaled_shuffle_partitions(rows.sparkSession, hot_keys.hot_rows):
                range_partitioned = condense(sliced).repartitionByRange(
                    hot_keys.slices, *keys, *order
                )
                sliced = checkpoint(
                    range_partitioned.withColumn(_SLICE, spark_partition_id())
                )
        return cls(keys, order, condense(whole), sliced, sliced_rows=hot_keys.hot_rows)

    @classmethod
    def of_bounded(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Build sequences without skew handling, for data with few rows per key, such as the slots of one load."""
        return cls(keys, order, rows, None)

    def rows(self, transform: Transform = lambda df: df) -> DataFrame:
        """Return all rows. An aggregation by the keys needs no shuffle for non-hot keys if passed as `transform`."""
        if self.sliced is None:
            return transform(self.whole)
        return transform(self.whole).unionByName(
            transform(self.sliced.drop(_SLICE, "_rows_left"))
        )

    def with_columns(self, **columns: Column) -> "Sequences":
        """Add columns that depend only on the current row."""
        sliced = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(self, whole=self.whole.withColumns(columns), sliced=sliced)

    def with_next(self, **columns: str) -> "Sequences":
        """Add the next row's values as new columns, which are null on a key's last row."""

        def add_lead_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: lead(source).over(window) for name, source in columns.items()}
            )

        def build_context_rows(df: DataFrame) -> Iterator[DataFrame]:
            first_rows = self._per_slice(
                df,
                {name: min_by(name, struct(*self.order)) for name in columns.values()},
            )
            next_values = {
                name: lead(name).over(self._slice_order()) for name in columns.values()
            }
            yield first_rows.withColumns({**next_values, _SIDE: lit(1)})

        return self._apply(add_lead_columns, build_context_rows)

    def with_running_sum(
        self, name: str, amount: ColumnOrName, total: str | None = None
    ) -> "Sequences":
        """Add the sum of `amount` up to and including each row, and optionally the key's `total`."""
        frames = (
            {name: CUMULATIVE_ROWS, total: ALL_ROWS}
            if total
            else {name: CUMULATIVE_ROWS}
        )

        def add_sums(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {
                    alias: F.sum(name).over(window.rowsBetween(*frame))
                    for alias, frame in frames.items()
                }
            )

        def build_context_rows(df: DataFrame) -> Iterator[DataFrame]:
            slice_sums = self._per_slice(df, {name: F.sum(name)})
            window = self._slice_order()
            yield slice_sums.withColumns(
                {
                    name: F.sum(name).over(window.rowsBetween(*PRECEDING_ROWS)),
                    _SIDE: lit(-1),
                }
            )
            if total:
                following_sum = F.sum(name).over(window.rowsBetween(*ALL_ROWS)) - F.sum(
                    name
                ).over(window.rowsBetween(*CUMULATIVE_ROWS))
                yield slice_sums.withColumns({name: following_sum, _SIDE: lit(1)})

        return self.with_columns(**{name: as_column(amount)})._apply(
            add_sums, build_context_rows
        )

    def carry_forward(self, columns: Sequence[str]) -> "Sequences":
        """Forward-fill nulls with the last non-null value, with unbounded lookback. Leading nulls are preserved."""

        def forward_fill(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {
                    name: last_value(name).over(window.rowsBetween(*CUMULATIVE_ROWS))
                    for name in columns
                }
            )

        return self.look_back(forward_fill, carried=columns)

    def look_back(
        self, transform: WindowTransform, rows: int = 0, carried: Sequence[str] = ()
    ) -> "Sequences":
        """Apply window functions that read `rows` preceding rows, or the last non-null value of a `carried` column."""

        def build_context_rows(df: DataFrame) -> Iterator[DataFrame]:
            if rows:
                yield df.filter(col("_rows_left") < rows).withColumns(
                    {_SLICE: col(_SLICE) + 1, _SIDE: lit(-1)}
                )
            if carried:
                sort_key = struct(*self.order)
                preceding_window = self._slice_order().rowsBetween(*PRECEDING_ROWS)
                latest_values = {
                    name: max_by(name, when(isnotnull(name), sort_key))
                    for name in carried
                }
                fill_values = {
                    name: last_value(name).over(preceding_window) for name in carried
                }
                yield self._per_slice(df, latest_values).withColumns(
                    {**fill_values, _SIDE: lit(-2)}
                )

        return self._with_slices_of_at_least(rows)._apply(transform, build_context_rows)

    def runs(
        self, is_run_end: Column, **measures: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate runs of consecutive rows, each ending with a row where `is_run_end` is true or null.

        `measures` maps each column to keep to its aggregate function. Runs that span slices are aggregated in
        two stages, so the function must be able to merge its own partial results, like `min`, `max` or `sum`.
        """
        flagged = self.with_columns(_ends=coalesce(is_run_end, lit(True)).cast("long"))
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]

        def aggregate_runs(
            df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName]
        ) -> DataFrame:
            preceding_window = (
                Window.partitionBy(*group_cols)
                .orderBy(*order)
                .rowsBetween(*PRECEDING_ROWS)
            )
            numbered = df.withColumn(
                "_run", zeroifnull(F.sum("_ends").over(preceding_window))
            )
            return numbered.groupBy(*group_cols, "_run").agg(
                *agg_exprs, F.max("_ends").alias("_ends")
            )

        runs = aggregate_runs(flagged.whole, self.keys, self.order).select(
            *self.keys, *measures
        )
        if flagged.sliced is None:
            return runs
        # Only a slice's first run and its unterminated last run can cross a slice boundary. These are merged
        # in one group per key, while all other runs stay grouped by slice.
        is_boundary_run = (col("_run") == 0) | (col("_ends") == 0)
        slices = (
            self._shared_out(flagged.sliced, _SLICE)
            if self.is_saved
            else flagged.sliced
        )
        partial_runs = aggregate_runs(
            slices, [*self.keys, _SLICE], self.order
        ).withColumns(
            {"_group": when(~is_boundary_run, col(_SLICE)), "_piece": col("_run")}
        )
        merged_runs = aggregate_runs(
            self._shared_out(partial_runs, "_group"),
            [*self.keys, "_group"],
            [_SLICE, "_piece"],
        )
        return runs.unionByName(merged_runs.select(*self.keys, *measures))

    def _apply(
        self,
        transform: WindowTransform,
        build_context_rows: Callable[[DataFrame], Iterator[DataFrame]],
    ) -> "Sequences":
        whole = transform(
            self.whole, Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        # The slices are read more than once below, so checkpoint them to avoid recomputing earlier steps.
        slices = self.sliced if self.is_saved else checkpoint(self.sliced)
        padded = slices.withColumn(_SIDE, lit(0))
        for context_rows in build_context_rows(slices):
            padded = padded.unionByName(context_rows, allowMissingColumns=True)
        padded = self._shared_out(padded, _SLICE)
        result = transform(
            padded, Window.partitionBy(*self.keys, _SLICE).orderBy(_SIDE, *self.order)
        )
        return replace(
            self,
            whole=whole,
            sliced=result.filter(col(_SIDE) == 0).drop(_SIDE),
            is_saved=False,
        )

    def _with_slices_of_at_least(self, rows: int) -> "Sequences":
        """Re-slice hot keys by row number and add `_rows_left`, the number of rows remaining in the slice."""
        if self.sliced is None or self.even_slice_rows >= rows:
            return self
        slice_size = max(rows, get_rows_per_slice(self.whole.sparkSession))
        row_index = col("_number") - 1
        numbered = self.with_running_sum("_number", lit(1)).sliced.withColumns(
            {
                _SLICE: call_function("div", row_index, lit(slice_size)),
                "_rows_left": slice_size - 1 - row_index % slice_size,
            }
        )
        return replace(
            self,
            sliced=checkpoint(numbered.drop("_number")),
            even_slice_rows=slice_size,
            is_saved=True,
        )

    def _shared_out(self, df: DataFrame, partition_col: str) -> DataFrame:
        return repartition_for_rows(df, self.sliced_rows, *self.keys, partition_col)

    def _per_slice(self, df: DataFrame, agg_exprs: dict[str, Column]) -> DataFrame:
        return df.groupBy(*self.keys, _SLICE).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )

    def _slice_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
