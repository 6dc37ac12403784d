"""Incremental maintenance of the published report as the click store changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.keys import DELETED
from tallyflow.operators.prefilters import KeyFilter, build_text_key_filter
from tallyflow.operators.sizing import get_rows_per_task
from tallyflow.plans.clicks.report_deltas import (
    REPORTED_FIELDS,
    totals_to_report,
    diff_totals,
    change_in_totals,
    compute_totals,
)
from tallyflow.plans.clicks.reports import REPORT_KEY
from tallyflow.plans.clicks.store import ClickStore, flatten
from tallyflow.sources.folders import fingerprint, path_exists, touch
from tallyflow.sources.indexes import Index
from tallyflow.sources.keyed_table import CounterTable, KeyedTable

_CLICKS = (
    "user_id STRING, ts TIMESTAMP_NTZ, click_id STRING, url STRING, country STRING"
)
_TOTALS = (
    "url STRING, country STRING, num_clicks BIGINT, num_unique_users BIGINT, timed_clicks BIGINT, "
    "micros_spent DECIMAL(38)"
)
_FROM_NOTHING = "new"

# Incremental updates take several joins. If more than this fraction of a large store changes, a full recompute moves
# less data.
_RECOUNT_SHARE = 0.2


class LiveReport:
    """An incrementally maintained page and country report, with its state tables in the store's directory.

    A refresh applies a step from one store position to a later one in three stages: `counted` (the clicks included
    in the report, keyed by user), their `totals`, and the index. Each stage records the step it has applied, so the
    next refresh resumes an interrupted one. This works regardless of who changed the store or how often. A full
    recompute happens only on the first refresh, after the store is replaced, or after much of a large store changes.
    """

    def __init__(self, store: ClickStore):
        self.store = store
        self._folder = f"{store.path}/_report"
        self.counted = KeyedTable(
            store.spark, f"{self._folder}/counted", _CLICKS, REPORTED_FIELDS
        )
        self.totals = CounterTable(
            store.spark, f"{self._folder}/totals", _TOTALS, REPORT_KEY
        )

    def read(self) -> DataFrame:
        """Return the report as of the last refresh."""
        return totals_to_report(self.totals.read())

    def refresh(self, index: Index | None = None) -> None:
        """Apply the store's changes to the report and publish the affected documents to `index`, if given."""
        step = self.counted.label()
        position = self.store.position()
        if step:
            self._finish(step, index)
        last_position = step.partition("_")[2] if step else None
        if last_position != position:
            self._finish(self._follow_store(last_position, position), index)

    def distrust_indexes(self) -> None:
        """Invalidate the sync state of all indexes. Call this before publishing to an index outside of `refresh`.

        The index may then contain documents that no refresh wrote, which incremental updates would never delete.
        The next refresh that publishes therefore reconciles it against the full report.
        """
        if step := self.counted.label():
            for position in step.split("_"):
                touch(self.store.spark, self._distrust_marker(position))

    def _distrust_marker(self, position: str) -> str:
        return f"{self._folder}/distrusted/{position}"

    def _follow_store(self, last_position: str | None, position: str) -> str:
        changed = last_position and self.store.keys_changed_since(last_position)
        if changed is None:
            self.counted.replace(
                flatten(self.store.read()), f"{_FROM_NOTHING}_{position}"
            )
        elif self._is_sweeping(changed):
            self.counted.replace(
                flatten(self.store.read()), f"{last_position}_{position}"
            )
        else:
            id_filter = build_text_key_filter(changed, "click_id")
            current = flatten(self.store.read(id_filter)).selectExpr(
                *REPORTED_FIELDS, "1 AS sign"
            )
            previous = self.counted.read(id_filter).selectExpr(*REPORTED_FIELDS, "-1")
            deltas = (
                current.union(previous)
                .groupBy(*REPORTED_FIELDS)
                .agg(F.sum("sign").alias("sign"))
                .filter("sign <> 0")
            )
            self.counted.upsert(
                deltas.withColumn(DELETED, col("sign") < 0),
                f"{last_position}_{position}",
            )
        return self.counted.label()

    def _is_sweeping(self, changed: DataFrame) -> bool:
        num_clicks = self.counted.read_files().count()
        return (
            num_clicks > get_rows_per_task(self.store.spark)
            and changed.count() > _RECOUNT_SHARE * num_clicks
        )

    def _finish(self, step: str, index: Index | None) -> None:
        if self.totals.label() != step:
            if step.startswith(_FROM_NOTHING):
                self.totals.replace(compute_totals(self.counted.read()), step)
            elif (changes := self.counted.changes_of(step)) is None:
                self.totals.upsert(
                    diff_totals(
                        self.totals.read(), compute_totals(self.counted.read())
                    ),
                    step,
                )
            else:
                deltas = changes.selectExpr(
                    *REPORTED_FIELDS, f"if({DELETED}, -1, 1) AS sign"
                )
                self.totals.upsert(change_in_totals(deltas, self.counted), step)
        if index:
            self._publish(step, index)

    def _publish(self, step: str, index: Index) -> None:
        """Update the index incrementally if it is in sync with the previous step; otherwise reconcile it in full."""
        spark = self.store.spark
        previous_marker, current_marker = (
            f"{self._folder}/published/{fingerprint(repr(index))}/{position}"
            for position in step.split("_")
        )
        if path_exists(spark, current_marker):
            return
        is_in_sync = path_exists(spark, previous_marker) and not path_exists(
            spark, self._distrust_marker(step.partition("_")[0])
        )
        if is_in_sync and (changes := self.totals.changes_of(step)) is not None:
            changed_keys = changes.select(*REPORT_KEY)
            updates = totals_to_report(
                self.totals.read(
                    KeyFilter.of(changed_keys, REPORT_KEY, changed_keys.count())
                )
            )
            updates = null_safe_join(changed_keys, updates, REPORT_KEY, "left")
            index.amend(updates.withColumn(DELETED, isnull("num_clicks")), REPORT_KEY)
        else:
            index.publish(self.read(), REPORT_KEY)
        touch(spark, current_marker)
