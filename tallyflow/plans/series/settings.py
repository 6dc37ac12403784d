"""Settings and time windows for meter series loads."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from tallyflow.functions.times import MICROSECOND, floor_to_step
from tallyflow.operators.calculations import (
    Calculation,
    CounterRate,
    ElapsedMinutes,
    Rolling,
)
from tallyflow.plans.assets.points import DESCRIPTIONS
from tallyflow.plans.readings.buckets import CEILING, STEP

# The calculated columns of the standard series.
STANDARD_CALCULATIONS = (
    ElapsedMinutes("time_diff_minutes", "timestamp"),
    CounterRate("prod_rate", "flow_today"),
    Rolling("diff_pres_30mean", "differential_pressure", "30 minutes", "mean"),
    Rolling("diff_pres_30std", "differential_pressure", "30 minutes", "std"),
    Rolling("prod_rate_4h_mean", "prod_rate", "4 hours", "mean"),
    Rolling("prod_rate_12h_mean", "prod_rate", "12 hours", "mean"),
)


@dataclass(frozen=True)
class LoadWindow:
    """The slot range a load writes and the capture time range it reads. All bounds are inclusive."""

    first_slot: datetime
    last_slot: datetime
    slots: int
    first_reading: datetime
    last_reading: datetime


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a series load.

    Attributes:
        origin: The first slot of the series.
        horizon: How far each load advances the cursor.
        step: The duration of a slot.
        ceiling: Buckets with a mean at or above this threshold are treated as missing.
        calculations: The calculated columns, in evaluation order.
        until: No slot after this time is written. Set it to the last complete slot, or the cursor will
            advance past readings that have not arrived yet.
        whole_slots: Read every slot in full. Otherwise a load reads capture times in `(start, end]`, so its
            last slot includes only readings captured exactly at the slot start, and later loads skip the rest.
        cold_start: Run forward fills and calculations without lookback context from stored rows.
        descriptions: The asset columns copied into the series. All other non-key columns hold point IDs.
        replace_existing: Allow a refresh to overwrite the rows of an externally created catalog table.
    """

    origin: datetime = datetime(2006, 1, 1)
    horizon: timedelta = timedelta(days=30)
    step: timedelta = STEP
    ceiling: float = CEILING
    calculations: Sequence[Calculation] = STANDARD_CALCULATIONS
    until: datetime | None = None
    whole_slots: bool = True
    cold_start: bool = False
    descriptions: Sequence[str] = DESCRIPTIONS
    replace_existing: bool = False

    def __post_init__(self) -> None:
        if not timedelta(0) < self.step <= self.horizon or self.horizon % self.step:
            raise ValueError(
                f"The horizon, {self.horizon}, must be a positive multiple of the step, {self.step}"
            )
        self._require_on_grid("origin", self.origin)

    def window_after(self, cursor: datetime | None) -> LoadWindow:
        """Return the load window after `cursor` (the last loaded slot), or starting at the origin if it is None."""
        start = cursor or self.origin
        self._require_on_grid("cursor", start)
        first_slot = cursor + self.step if cursor else self.origin
        last_slot = min(
            start + self.horizon, floor_to_step(self.until or datetime.max, self.step)
        )
        num_slots = max((last_slot - first_slot) // self.step + 1, 0)
        if self.whole_slots:
            return LoadWindow(
                first_slot,
                last_slot,
                num_slots,
                first_slot,
                last_slot + self.step - MICROSECOND,
            )
        return LoadWindow(
            first_slot,
            last_slot,
            num_slots,
            max(first_slot, start + MICROSECOND),
            last_slot,
        )

    def _require_on_grid(self, name: str, timestamp: datetime) -> None:
        if floor_to_step(timestamp, self.step) != timestamp:
            raise ValueError(
                f"The {name}, {timestamp}, is not the start of a slot of {self.step}"
            )


STANDARD_SETTINGS = LoadSettings()
