"""Permanent erasure of user data from the click store, the quarantine and the report."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyflow.operators.keys import DELETED
from tallyflow.plans.clicks.live_report import LiveReport
from tallyflow.plans.clicks.messages import extract_user_id
from tallyflow.plans.clicks.store import ERASED, USER_ID_FIELD, ClickStore, user_digest
from tallyflow.sources.indexes import Index
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """Counts of the `clicks` and quarantined `messages` erased by a run, and the `old_folders` awaiting deletion."""

    clicks: int
    messages: int
    old_folders: list[str]


def erase_users(
    store: ClickStore,
    quarantine: KeyedTable,
    users: DataFrame,
    index: Index | None = None,
) -> ErasureResult:
    """Erase each `user_id` in `users`, a table of any size, and exclude them from all future ingestion.

    A click is erased if its current version references such a user, and a quarantined message if its second field does.
    The report is refreshed, including in `index`. Tables whose files hold such a user in any version are then compacted.

    Compaction leaves superseded folders behind. Only those written by this process are deleted. The library
    deletes nothing else, so the erasure is complete only once the caller has deleted the returned `old_folders`.

    Ingestion must be stopped while this runs. The operation is idempotent, and rerunning completes an interrupted run.
    """
    requested_digests = (
        users.select(user_digest(col("user_id").cast("string")).alias("user_digest"))
        .dropna()
        .distinct()
    )
    _upsert_if_nonempty(
        store.erased_users,
        requested_digests.join(store.erased_users.read(), "user_digest", "left_anti"),
    )

    def filter_to_erased_users(df: DataFrame, user_id: Column) -> DataFrame:
        return store.mark_erased(df, user_id).filter(ERASED).drop(ERASED)

    def compact_if_affected(table: KeyedTable, user_id: Column) -> None:
        if not filter_to_erased_users(
            table.read_files().select(user_id.alias("user")), col("user")
        ).isEmpty():
            table.compact()

    # The store keeps only a tombstone for an erased click. It has no user ID, so it is safe to materialize.
    click_tombstones = filter_to_erased_users(store.read(), col(USER_ID_FIELD)).select(
        *store.keys, *store.precedence
    )
    num_clicks = _upsert_if_nonempty(
        store, materialize(click_tombstones).withColumn(ERASED, lit(True))
    )
    message_deletes = filter_to_erased_users(
        quarantine.read(), extract_user_id()
    ).select(*quarantine.keys, lit(True).alias(DELETED))
    num_messages = _upsert_if_nonempty(quarantine, message_deletes)
    compact_if_affected(store, col(USER_ID_FIELD))
    compact_if_affected(quarantine, extract_user_id())

    report = LiveReport(store)
    if index or report.counted.label():
        report.refresh(index)
        compact_if_affected(report.counted, col("user_id"))

    superseded = [
        version
        for table in (store, quarantine, report.counted)
        for version in table.superseded()
    ]
    old_folders = [
        version.path
        for version in superseded
        if not version.discard_if_own(store.spark)
    ]
    if old_folders:
        logger.warning(
            "%d unused folders of earlier runs may still name erased users; clear them",
            len(old_folders),
        )
    return ErasureResult(num_clicks, num_messages, old_folders)


def _upsert_if_nonempty(table: KeyedTable, changes: DataFrame) -> int:
    """Upsert any `changes` and return their count. They are computed twice to keep user data out of scratch space."""
    if count := changes.count():
        table.upsert(changes, f"erasure-{uuid.uuid4().hex}")
    return count
