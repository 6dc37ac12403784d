"""Aggregates over trailing window frames, computed once and shared across calculations."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    product,
    var_pop,
    zeroifnull,
)

from tallyflow.functions import moments
from tallyflow.functions.reducers import Aggregate
from tallyflow.functions.windows import PRECEDING_ROWS, last_value

_MIN_BLOCK_SIZE = 8

# Functions that merge partial aggregates into the result for a whole frame. Partials with no values are null.
_PARTIAL_COMBINERS: dict[Aggregate, Callable[[Sequence[str]], Column]] = {
    count: lambda partials: reduce(add, map(zeroifnull, partials)),
    F.sum: lambda partials: reduce(add, map(zeroifnull, partials)),
    product: lambda partials: reduce(
        mul, (coalesce(partial, lit(1.0)) for partial in partials)
    ),
    F.min: lambda partials: least(*partials),
    F.max: lambda partials: greatest(*partials),
}


class WindowFrames:
    """Collects and deduplicates the window expressions to compute in one pass over ordered rows.

    Spark recomputes a sliding frame from scratch for every row. For mergeable aggregates, a long frame is
    therefore built from short blocks already aggregated on earlier rows. This takes about `2 * sqrt(n)`
    steps per row instead of `n` and, unlike subtracting running sums, loses no precision.
    Moments are merged hierarchically, in about `8 * log8(n)` steps.
    """

    def __init__(self, window: WindowSpec):
        self._window = window
        self._names: dict[tuple, str] = {}
        self._depths: dict[str, int] = {}
        self._layers: defaultdict[int, dict[str, Column]] = defaultdict(dict)

    def over(
        self, aggregate: Aggregate, source: str, num_rows: int, offset: int = 0
    ) -> Column:
        """Aggregate `source` over a frame of `num_rows` rows ending `offset` rows before the current row."""
        block_size = max(_MIN_BLOCK_SIZE, 2 ** round(math.log2(num_rows) / 2))
        if aggregate not in _PARTIAL_COMBINERS or num_rows < 2 * block_size:
            return col(
                self._aggregate(aggregate, source, 1 - num_rows - offset, -offset)
            )

        block_lags = range(0, num_rows, block_size)
        block_cols = (
            self._aggregate(aggregate, source, 1 - min(block_size, num_rows - lag), 0)
            for lag in block_lags
        )
        partials = [
            self._lag(name, lag + offset)
            for name, lag in zip(block_cols, block_lags, strict=True)
        ]
        return col(
            self._once(
                aggregate, partials, lambda: _PARTIAL_COMBINERS[aggregate](partials)
            )
        )

    def central_sum(
        self, power: int, source: str, num_rows: int, offset: int = 0
    ) -> Column:
        """Return the sum of `(value - mean) ** power` over a frame defined as in `over`."""
        if power == 2 and num_rows < 2 * _MIN_BLOCK_SIZE:
            return self.over(var_pop, source, num_rows, offset) * self.over(
                count, source, num_rows, offset
            )
        summary = self._lag(self._summary(source, num_rows), offset)
        return col(
            self._once(
                ("central", power),
                [summary],
                lambda: moments.central_sum(summary, power),
            )
        )

    def previous(self, source: str) -> Column:
        """Return the last non-null value before the current row."""
        return col(self._aggregate(last_value, source, *PRECEDING_ROWS))

    def evaluate(self, df: DataFrame, output_cols: dict[str, Column]) -> DataFrame:
        """Add `output_cols`, which are expressions over the columns returned by this instance."""
        layers = [*(self._layers[depth] for depth in sorted(self._layers)), output_cols]
        return reduce(lambda acc, layer: acc.withColumns(layer), layers, df).drop(
            *self._names.values()
        )

    def _summary(self, source: str, num_rows: int) -> str:
        """Register the moments of `num_rows` rows through the current row, recursively merging up to eight blocks."""
        block_size = 1
        while block_size * _MIN_BLOCK_SIZE < num_rows:
            block_size *= _MIN_BLOCK_SIZE
        if block_size == 1:
            current_col = self._once("own", [source], lambda: col(source))
            value_cols = [
                current_col,
                *(self._lag(source, lag) for lag in range(1, num_rows)),
            ]
            return self._once(
                "summary", value_cols, lambda: moments.moment_summary(value_cols)
            )
        partials = [
            self._lag(self._summary(source, min(block_size, num_rows - lag)), lag)
            for lag in range(0, num_rows, block_size)
        ]
        return self._once("summary", partials, lambda: moments.merged(partials))

    def _aggregate(
        self, aggregate: Aggregate, source: str, start: int, end: int
    ) -> str:
        frame = self._window.rowsBetween(start, end)
        return self._once(
            (aggregate, start, end), [source], lambda: aggregate(source).over(frame)
        )

    def _lag(self, name: str, offset: int) -> str:
        return (
            self._once(
                ("lag", offset), [name], lambda: F.lag(name, offset).over(self._window)
            )
            if offset
            else name
        )

    def _once(
        self,
        operation: Hashable,
        input_cols: Sequence[str],
        build_expr: Callable[[], Column],
    ) -> str:
        """Register an expression once, in the layer after its inputs, and return its column name."""
        if (cache_key := (operation, *input_cols)) not in self._names:
            name = self._names[cache_key] = f"_frame_{len(self._names)}"
            self._depths[name] = 1 + max(
                self._depths.get(source, 0) for source in input_cols
            )
            self._layers[self._depths[name]][name] = build_expr()
        return self._names[cache_key]


@dataclass(frozen=True)
class PreviousValues:
    """Substitute for `WindowFrames` when only `previous` is needed and its values are precomputed."""

    values: Mapping[str, Column]

    def previous(self, source: str) -> Column:
        return self.values[source]


@dataclass(frozen=True)
class TrailingFrame:
    """A window frame of length `rows` over `source`, ending `skip` rows before the current row."""

    frames: WindowFrames
    source: str
    rows: int
    skip: int = 0

    def over(self, aggregate: Aggregate) -> Column:
        return self.frames.over(aggregate, self.source, self.rows, self.skip)

    def central_sum(self, power: int) -> Column:
        return self.frames.central_sum(power, self.source, self.rows, self.skip)
