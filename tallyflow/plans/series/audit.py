"""Manage the audit table, which stores the target's time span in one row, plus the cursor for the next load.

The span ends after the cursor if the target has later rows that no completed load wrote, e.g. from another writer.
The cursor is therefore stored in the audit table's label, which is replaced together with the row.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyflow.functions.times import time_literal
from tallyflow.plans.assets.points import METER
from tallyflow.plans.readings.buckets import SERIES_KEY
from tallyflow.sources.folders import VersionedFolder
from tallyflow.sources.tables import ExistingTable, Span, Table

_CURSOR_LABEL_PREFIX = "loaded-through-"
_NULL_LABEL = "nothing"


def read_cursor(audit: Table) -> datetime | None:
    """Return the last fully loaded slot, or None. Falls back to the end date for externally written audit tables."""
    label = audit.label() or ""
    return (
        _parse_label(label)
        if label.startswith(_CURSOR_LABEL_PREFIX)
        else read_span(audit).end
    )


def read_span(audit: Table) -> Span:
    """Return the target's time span as of the last completed load."""
    return (
        Span(*audit.read().agg(F.min("start_date"), F.max("end_date")).first())
        if audit.exists()
        else Span()
    )


def get_max_end_date(audit_rows: DataFrame) -> datetime | None:
    """Return the latest `end_date` in the audit rows."""
    return audit_rows.agg(F.max("end_date")).first()[0]


def record_load(audit: Table, span: Span, cursor: datetime | None) -> None:
    """Atomically overwrite the audit row with `span` and set the cursor, creating the table if needed."""
    row = (
        audit.spark.range(1, numPartitions=1)
        .select(*map(time_literal, span))
        .toDF("start_date", "end_date")
    )
    label = _CURSOR_LABEL_PREFIX + _format_label(cursor)
    if audit.exists():
        audit.prepare(row.schema)
        audit.replace(row, label=label)
    else:
        audit.create(row, label)


def record_span(audit: Table, start: datetime | None, end: datetime | None) -> None:
    """Mark the target as fully loaded from `start` through `end`."""
    record_load(audit, Span(start, end), end)


def set_cursor(audit: Table, cursor: datetime | None) -> None:
    """Set the slot after which the next load starts. Loads skip existing keys, so rewinding only fills gaps."""
    record_load(audit, read_span(audit), cursor)


def get_last_slots(series: DataFrame) -> DataFrame:
    """Return the key of each meter's latest row."""
    return series.groupBy(METER).agg(F.max("timestamp").alias("timestamp"))


def advance_last_slots(
    audit: Table, target: Table | ExistingTable, cursor: datetime
) -> tuple[DataFrame, Span | None]:
    """Update and return the state table that holds each meter's last stored slot at or before the cursor.

    Keys are read incrementally since the previous call, so a new meter does not trigger a historical scan. The
    first call, and the first after stored rows are rewritten, scan all keys and also return the target's span.
    """
    folder = _last_slots_folder(audit)
    revision = target.revision()

    def save_state(df: DataFrame) -> DataFrame:
        version = folder.write(
            df.write.format("parquet"),
            f"{revision}-{_format_label(cursor)}",
            is_whole=True,
        )
        return audit.spark.read.schema(df.schema).parquet(version.path)

    for saved in folder.current():
        if (
            saved.label.rpartition("-")[0] == revision
            and (saved_cursor := _parse_label(saved.label)) <= cursor
        ):
            keys = target.read_between(saved_cursor, cursor).select(*SERIES_KEY)
            return (
                save_state(
                    get_last_slots(
                        keys.union(
                            audit.spark.read.schema(keys.schema).parquet(saved.path)
                        )
                    )
                ),
                None,
            )
    time = col("timestamp")
    last_slot = F.max(when(time <= time_literal(cursor), time)).alias("timestamp")
    state = save_state(
        target.read()
        .groupBy(METER)
        .agg(last_slot, F.min(time).alias("start"), F.max(time).alias("end"))
    )
    return state.select(*SERIES_KEY), Span(
        *state.agg(F.min("start"), F.max("end")).first()
    )


def forget_loads(audit: Table) -> None:
    """Reset the audit span, cursor and last-slot state. Must be called before the target is overwritten."""
    if audit.exists():
        record_span(audit, None, None)
    if (folder := _last_slots_folder(audit)).current():
        with folder.new_version(_NULL_LABEL, is_whole=True):
            pass


def resync_audit(series: DataFrame, audit: Table) -> DataFrame:
    """Reconcile the audit row with the actual span of the series, and return a one-row report of the drift.

    Later rows do not advance the cursor, since they may be incomplete. The cursor is set to the end of the series
    only if it was unset or the series now ends before it.
    """
    had_row = audit.exists() and not audit.read().isEmpty()
    previous_end = time_literal(read_span(audit).end)
    count_newer = count_if(coalesce(col("timestamp") > previous_end, lit(True)))
    start, end, row_count, newer_row_count = series.agg(
        F.min("timestamp"), F.max("timestamp"), count("*"), count_newer
    ).first()
    record_load(audit, Span(start, end), end and min(end, read_cursor(audit) or end))
    return audit.read().select(
        "start_date",
        "end_date",
        lit(row_count).cast("long").alias("row_count"),
        previous_end.alias("previous_end_date"),
        lit(newer_row_count).cast("long").alias("rows_after_cursor"),
        lit("update" if had_row else "insert").alias("action"),
    )


def _last_slots_folder(audit: Table) -> VersionedFolder:
    return VersionedFolder(audit.spark, f"{audit.folder.path}/_last_slots")


def _format_label(timestamp: datetime | None) -> str:
    return (
        timestamp.isoformat().translate(str.maketrans(".", "_", "-:"))
        if timestamp
        else _NULL_LABEL
    )


def _parse_label(label: str) -> datetime | None:
    """Parse the timestamp suffix of a label."""
    suffix = label.rpartition("-")[2]
    return (
        None
        if suffix == _NULL_LABEL
        else datetime.fromisoformat(suffix.replace("_", "."))
    )
