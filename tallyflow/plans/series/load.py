"""Load the meter series: one row per meter and slot, gap-filled, with calculated columns.

A load writes its data first and the audit row last. If it fails in between, it is safe to retry: it restarts
from the same cursor and skips existing keys. The cursor advances to the end of the loaded window, even if the
target contains later rows.
"""

import logging
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame

from tallyflow.functions.times import is_slot_start
from tallyflow.operators.calculations import check_calculations
from tallyflow.operators.joins import broadcast_if_fits, estimate_row_bytes
from tallyflow.plans.assets.points import METER
from tallyflow.plans.readings.buckets import SERIES_KEY
from tallyflow.plans.series.audit import (
    advance_last_slots,
    forget_loads,
    read_cursor,
    read_span,
    record_load,
)
from tallyflow.plans.series.rows import (
    CheckedAssets,
    read_stored_context,
    build_window_rows,
)
from tallyflow.plans.series.settings import STANDARD_SETTINGS, LoadSettings, LoadWindow
from tallyflow.plans.series.target import round_for_storage, calculated_fields
from tallyflow.sources.tables import ExistingTable, Span, Table

logger = logging.getLogger(__name__)


class LoadMode(StrEnum):
    REFRESH = "refresh"
    APPEND = "append"


def load_series(
    mode: LoadMode | str,
    assets: DataFrame,
    history: DataFrame,
    target: Table | ExistingTable,
    audit: Table,
    settings: LoadSettings = STANDARD_SETTINGS,
    keep_rows: bool = False,
) -> DataFrame:
    """Run one load and return its unrounded rows.

    `refresh` overwrites the target with the first horizon from the origin. `append` adds the horizon after
    the audit cursor, or starts at the origin if there is no cursor. Set `keep_rows` to checkpoint the returned
    rows if you plan to use them; otherwise any action on them recomputes them.
    """
    mode = LoadMode(mode)
    loader = SeriesLoader(assets, history, target, audit, settings, keep_rows)
    return loader.refresh() if mode is LoadMode.REFRESH else loader.append()


class SeriesLoader:
    """Runs loads into one target, using a snapshot of the assets taken and validated at construction.

    The target's span is looked up once, then extended with each loaded window.
    """

    def __init__(
        self,
        assets: DataFrame,
        history: DataFrame,
        target: Table | ExistingTable,
        audit: Table,
        settings: LoadSettings = STANDARD_SETTINGS,
        keep_rows: bool = False,
    ):
        self.assets = CheckedAssets.of(assets, settings.descriptions)
        self.history = history
        self.target = target
        self.audit = audit
        self.settings = settings
        self.keep_rows = keep_rows
        self._span: Span | None = None
        self._loaded_through: datetime | None = None
        check_calculations(
            self.settings.calculations, self.assets.base_schema(), self.settings.step
        )

    def refresh(self) -> DataFrame:
        """Overwrite the target with the first window. Existing rows and the audit are kept until it is computed."""
        if (
            isinstance(self.target, ExistingTable)
            and not self.settings.replace_existing
        ):
            raise ValueError(
                f"A refresh would replace all rows of {self.target.name}, and needs `replace_existing`"
            )
        self._prepare_target()
        window = self.settings.window_after(None)
        rows = self._rows(window)
        rounded = round_for_storage(rows, self.settings.calculations)
        self.target.replace(rounded, before_switch=partial(forget_loads, self.audit))
        self._span = self._span_of(window)
        self.finish_after(None)
        return rows

    def append(self) -> DataFrame:
        """Append the next window and advance the cursor."""
        cursor = read_cursor(self.audit)
        rows = self.write_after(cursor)
        self.finish_after(cursor)
        return rows

    def catch_up(self) -> int:
        """Append until the cursor reaches `settings.until`, and return the number of loads run."""
        if self.settings.until is None:
            raise ValueError("Catching up needs an end: set `until`")
        self._prepare_target()
        load_count = 0
        while (
            self.assets.count
            and self.settings.window_after(read_cursor(self.audit)).slots
        ):
            self.append()
            load_count += 1
        return load_count

    def write_after(self, cursor: datetime | None) -> DataFrame:
        """Write the next window's rows, skipping existing keys. This is the first phase of an append."""
        window = self.settings.window_after(cursor)
        self._prepare_target()
        if not window.slots:
            return self._rows(window)
        rows = self._rows(
            window,
            (
                None
                if cursor is None or self.settings.cold_start
                else self._context(cursor)
            ),
        )
        self._append_missing(
            round_for_storage(rows, self.settings.calculations), window
        )
        return rows

    def finish_after(self, cursor: datetime | None) -> None:
        """Record the target's span and advance the cursor by one window. This is the second phase of every load."""
        window = self.settings.window_after(cursor)
        if self._span is None:
            self._span = self.target.time_span(read_span(self.audit))
        if window.slots and self.assets.count:
            cursor = self._loaded_through = window.last_slot
        record_load(self.audit, self._span, cursor)

    def _context(self, cursor: datetime) -> DataFrame:
        """Read the stored lookback rows for the next window.

        If this loader loaded up to `cursor`, every asset has a row there, so the last-slot lookup is skipped.
        """
        last_slots = None
        if cursor != self._loaded_through:
            last_slots, self._span = advance_last_slots(self.audit, self.target, cursor)
        return read_stored_context(
            self.assets, self.target.read_between, last_slots, self.settings, cursor
        )

    def _prepare_target(self) -> None:
        self.target.prepare(
            self.assets.base_schema(), calculated_fields(self.settings.calculations)
        )

    def _rows(self, window: LoadWindow, context: DataFrame | None = None) -> DataFrame:
        logger.info(
            "Loading %d slots from %s for %d meters",
            window.slots,
            window.first_slot,
            self.assets.count,
        )
        return build_window_rows(
            self.assets, self.history, self.settings, window, context, self.keep_rows
        )

    def _append_missing(self, rows: DataFrame, window: LoadWindow) -> None:
        """Append rows, skipping keys already written by an interrupted load (usually none or all of them)."""
        existing_keys = (
            self.target.read_between(window.first_slot, window.last_slot)
            .select(*SERIES_KEY)
            .filter(is_slot_start("timestamp", self.settings.step))
            .join(self.assets.descriptions(), METER, "left_semi")
        )
        existing_count = existing_keys.count()
        if existing_count:
            logger.warning(
                "%d rows after the cursor are already stored, and stay as they are",
                existing_count,
            )
            existing_keys = broadcast_if_fits(
                existing_keys, existing_count * estimate_row_bytes(len(SERIES_KEY))
            )
            rows = rows.join(existing_keys, list(SERIES_KEY), "left_anti")
        if existing_count != self.assets.count * window.slots:
            self.target.append(rows)
            self._span = (
                None if self._span is None else self._span | self._span_of(window)
            )

    def _span_of(self, window: LoadWindow) -> Span:
        """Return the time span of a loaded window, in which every asset has a row for every slot."""
        return (
            Span(window.first_slot, window.last_slot)
            if window.slots and self.assets.count
            else Span()
        )
