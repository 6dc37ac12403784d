"""Calculated columns on a time series, declared as an ordered list of specs.

Every spec uses a trailing window, partitioned by key and ordered by time. Missing time slots are not filled, NaN is
treated as null, and undefined results are null.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, isnan, lit, try_divide, when
from pyspark.sql.types import NumericType, StructType, TimestampNTZType, TimestampType

from tallyflow.functions.numbers import nan_to_null
from tallyflow.functions.reducers import REDUCERS
from tallyflow.functions.times import minutes_between, parse_duration
from tallyflow.functions.windows import PRECEDING_ROWS, last_value
from tallyflow.operators.frames import WindowFrames, PreviousValues, TrailingFrame
from tallyflow.operators.grid import HELD_UNTIL, expand_spans
from tallyflow.operators.sequences import Sequences
from tallyflow.session import shuffle_partitions


@dataclass(frozen=True)
class Calculation(ABC):
    """Spec for a new column, `target`, derived from `source`: an input column or the target of an earlier spec."""

    target: str
    source: str

    def reach(self, step: timedelta) -> int:
        """Return the lookback: the number of preceding rows a result depends on, assuming no missing values."""
        return 1

    @abstractmethod
    def column(
        self, frames: WindowFrames, source: str, time: str, step: timedelta
    ) -> Column:
        """Build the result expression. `source` names the column that holds the cleaned source values."""


@dataclass(frozen=True)
class ElapsedMinutes(Calculation):
    """Fractional minutes since the previous value of a timestamp column."""

    def column(
        self,
        frames: WindowFrames | PreviousValues,
        source: str,
        time: str,
        step: timedelta,
    ) -> Column:
        return minutes_between(frames.previous(source), source)


@dataclass(frozen=True)
class Difference(Calculation):
    """The current value minus the previous non-null value."""

    def column(
        self,
        frames: WindowFrames | PreviousValues,
        source: str,
        time: str,
        step: timedelta,
    ) -> Column:
        return col(source) - frames.previous(source)


@dataclass(frozen=True)
class CounterRate(Difference):
    """A counter's delta: increases are unchanged, and decreases are divided by the minutes since the previous row.

    A counter decreases when it is reset, and the division dampens the effect of resets on rolling means.
    """

    def column(
        self,
        frames: WindowFrames | PreviousValues,
        source: str,
        time: str,
        step: timedelta,
    ) -> Column:
        delta = super().column(frames, source, time, step)
        minutes = minutes_between(frames.previous(time), time)
        return when(delta < 0, try_divide(delta, minutes)).otherwise(delta)


@dataclass(frozen=True)
class Rolling(Calculation):
    """A rolling aggregate: applies a named reducer to `interval // step` rows, regardless of the time they span.

    The frame ends at the current row, or at the previous row if `include_current` is false. Nulls count towards
    the frame size, and the result is null if there are fewer than `min_periods` non-null values.
    """

    interval: str
    reducer: str
    min_periods: int = 1
    include_current: bool = True

    def __post_init__(self) -> None:
        parse_duration(self.interval)
        if self.reducer not in REDUCERS:
            raise ValueError(
                f"{self.target}: unknown reducer {self.reducer!r}; choose from {list(REDUCERS)}"
            )

    def reach(self, step: timedelta) -> int:
        frame_size = parse_duration(self.interval) // step
        if frame_size < 1:
            raise ValueError(
                f"{self.target}: {self.interval!r} is shorter than one step of {step}"
            )
        if not 0 <= self.min_periods <= frame_size:
            raise ValueError(
                f"{self.target}: min_periods must lie between 0 and the frame's {frame_size} rows"
            )
        return frame_size - 1 if self.include_current else frame_size

    def column(
        self, frames: WindowFrames, source: str, time: str, step: timedelta
    ) -> Column:
        frame_size = parse_duration(self.interval) // step
        frame = TrailingFrame(
            frames, source, frame_size, skip=0 if self.include_current else 1
        )
        return when(
            frame.over(count) >= self.min_periods, REDUCERS[self.reducer](frame)
        )


# Supported `type` values for a "Moving_diff" entry in a configuration file.
_MOVING_DIFFERENCES = {
    "diff": ElapsedMinutes,
    "diff_rate": CounterRate,
    "delta": Difference,
}


def calculation_from_config(entry: Mapping[str, Any]) -> Calculation:
    """Parse one entry of a JSON list of calculations, as described in the README. Column names are lowercased."""
    names = [
        str(entry.get(config_key, "")).lower()
        for config_key in ("target_column", "source_column")
    ]
    match entry:
        case {"OT": "SMA", "interval": interval, "calc_type": reducer} if all(names):
            return Rolling(*names, interval, reducer, int(entry.get("min_periods", 1)))
        case {"OT": "Moving_diff", "type": diff_type} if (
            all(names) and diff_type in _MOVING_DIFFERENCES
        ):
            if int(entry.get("periods", 1)) == 1:
                return _MOVING_DIFFERENCES[diff_type](*names)
    raise ValueError(f"Unknown or incomplete calculation: {dict(entry)}")


def check_calculations(
    calculations: Sequence[Calculation], schema: StructType, step: timedelta
) -> None:
    """Raise `ValueError` unless the specs can be applied, in order, to a DataFrame with this schema."""
    time_columns = {
        field.name
        for field in schema
        if isinstance(field.dataType, TimestampNTZType | TimestampType)
    }
    numeric_columns = {
        field.name for field in schema if isinstance(field.dataType, NumericType)
    }
    existing_names = {name.lower() for name in schema.names}
    for spec in map(_known, calculations):
        valid_sources = (
            time_columns if isinstance(spec, ElapsedMinutes) else numeric_columns
        )
        if spec.source not in valid_sources:
            raise ValueError(
                f"{spec.target}: the source {spec.source!r} is not among {sorted(valid_sources)}"
            )
        if spec.target.lower() in existing_names:
            raise ValueError(f"{spec.target}: there already is a column of this name")
        spec.reach(step)
        existing_names.add(spec.target.lower())
        numeric_columns.add(spec.target)


def count_lookback_rows(calculations: Sequence[Calculation], step: timedelta) -> int:
    """Return the number of preceding rows the specs need: the maximum total lookback along any dependency chain."""
    lookbacks: dict[str, int] = {}
    for spec in calculations:
        lookbacks[spec.target] = lookbacks.get(spec.source, 0) + spec.reach(step)
    return max(lookbacks.values(), default=0)


def apply_calculations(
    rows: DataFrame,
    calculations: Sequence[Calculation],
    key: str,
    time: str,
    step: timedelta,
) -> DataFrame:
    """Add a column for each spec, using one shuffle and one sort. `rows` must be unique by `(key, time)`."""
    check_calculations(calculations, rows.schema, step)
    series = Sequences.of(
        rows, [key], [time], partitions=shuffle_partitions(rows.sparkSession)
    )
    return (
        apply_to_sequences(series, calculations, step)
        .rows()
        .select(*rows.columns, *get_target_columns(calculations))
    )


def apply_to_sequences(
    series: Sequences, calculations: Sequence[Calculation], step: timedelta
) -> Sequences:
    """Apply validated specs to rows that are already partitioned and sorted by key and time."""
    for specs in _group_into_passes(calculations):
        series = series.with_columns(
            **{_input_name(spec): _input_column(spec) for spec in specs}
        ).look_back(
            partial(_apply_pass, specs=specs, time=series.order[0], step=step),
            rows=max(spec.reach(step) for spec in specs),
            carried=sorted(
                {_input_name(spec) for spec in specs if not isinstance(spec, Rolling)}
            ),
        )
    return series


def apply_to_slots(
    spans: DataFrame, calculations: Sequence[Calculation], key: str, step: timedelta
) -> DataFrame:
    """Expand the spans from `forward_fill_window` into one row per time slot, and apply validated specs to those rows.

    Readings are constant within a span, so a difference of readings or timestamps has one value in the first
    slot and another in all the remaining slots. Computing both once per span saves a pass over all slots.
    """
    diff_specs = [
        spec
        for spec in calculations
        if type(spec) in _MOVING_DIFFERENCES.values() and spec.source in spans.columns
    ]
    first_slot_columns = {spec.target: _first_slot_name(spec) for spec in diff_specs}
    slots = expand_spans(
        _add_span_differences(spans, diff_specs, key, step), step, first_slot_columns
    )
    remaining_specs = [
        spec for spec in calculations if spec.target not in first_slot_columns
    ]
    return apply_to_sequences(
        Sequences.of_bounded(slots, [key], ["timestamp"]), remaining_specs, step
    ).rows()


def get_target_columns(calculations: Sequence[Calculation]) -> list[str]:
    """Return the names of the calculated columns."""
    return [_known(spec).target for spec in calculations]


def get_input_columns(calculations: Sequence[Calculation]) -> set[str]:
    """Return the names of the columns that the specs read but do not calculate."""
    return {_known(spec).source for spec in calculations} - set(
        get_target_columns(calculations)
    )


def get_forward_fill_inputs(calculations: Sequence[Calculation]) -> dict[str, Column]:
    """Return the cleaned source columns whose last non-null value a spec needs, with unbounded lookback."""
    return {
        spec.source: _input_column(spec)
        for spec in calculations
        if not isinstance(spec, Rolling)
    }


def _known(spec: object) -> Calculation:
    if not isinstance(spec, Calculation):
        raise ValueError(f"Unknown operation: {spec!r}")
    return spec


def _group_into_passes(calculations: Sequence[Calculation]) -> list[list[Calculation]]:
    """Group the specs by dependency depth, so that each group depends only on earlier groups."""
    depth: dict[str, int] = {}
    for spec in calculations:
        depth[spec.target] = depth.get(spec.source, 0) + 1
    return [
        [spec for spec in calculations if depth[spec.target] == level]
        for level in sorted({*depth.values()})
    ]


def _apply_pass(
    rows: DataFrame,
    window: WindowSpec,
    specs: list[Calculation],
    time: str,
    step: timedelta,
) -> DataFrame:
    frames = WindowFrames(window)
    results = {
        spec.target: spec.column(frames, _input_name(spec), time, step)
        for spec in specs
    }
    return (
        frames.evaluate(rows, results)
        .withColumns(_nans_to_nulls(results))
        .drop(*map(_input_name, specs))
    )


def _add_span_differences(
    spans: DataFrame, specs: list[Calculation], key: str, step: timedelta
) -> DataFrame:
    """Add two columns per difference: `_first_slot_name(spec)` for a span's first slot, and the target for the rest."""
    preceding_window = (
        Window.partitionBy(key).orderBy("timestamp").rowsBetween(*PRECEDING_ROWS)
    )
    before_span = {"timestamp": last_value(HELD_UNTIL).over(preceding_window)}
    within_span = {"timestamp": col("timestamp") - lit(step)}
    sources = {
        spec: "timestamp" if spec.source == "timestamp" else _input_name(spec)
        for spec in specs
    }
    readings = {
        name: _input_column(spec)
        for spec, name in sources.items()
        if name != "timestamp"
    }
    before_span |= {name: last_value(name).over(preceding_window) for name in readings}
    within_span |= {name: col(name) for name in readings}

    first_slot_previous = PreviousValues(
        {name: col(f"_before_{name}") for name in before_span}
    )
    results = {}
    for spec, source in sources.items():
        results[_first_slot_name(spec)] = spec.column(
            first_slot_previous, source, "timestamp", step
        )
        results[spec.target] = spec.column(
            PreviousValues(within_span), source, "timestamp", step
        )
    lagged = spans.withColumns(readings).withColumns(
        {f"_before_{name}": value for name, value in before_span.items()}
    )
    return (
        lagged.withColumns(results)
        .withColumns(_nans_to_nulls(results))
        .select(*spans.columns, *results)
    )


def _nans_to_nulls(names: Iterable[str]) -> dict[str, Column]:
    return {name: when(~isnan(name), col(name)) for name in names}


def _first_slot_name(spec: Calculation) -> str:
    return f"_opening_{spec.target}"


def _input_name(spec: Calculation) -> str:
    return f"_input_{spec.source}"


def _input_column(spec: Calculation) -> Column:
    if isinstance(spec, ElapsedMinutes):
        return col(spec.source)
    # Adding zero turns -0.0 into 0.0, which would otherwise count as a distinct value.
    return nan_to_null(col(spec.source).cast("double")) + 0.0
