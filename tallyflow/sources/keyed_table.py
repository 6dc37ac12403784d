"""Merge-on-read upserts and deletes on plain Parquet, using a bucketed snapshot table and a per-batch change log.

Reads repartition the change log to match the snapshot's buckets and keep the latest row per key. This merge
never shuffles the snapshot, even during compaction.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import islice, takewhile
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyflow.operators.joins import broadcast_if_fits, measure_broadcast_size
from tallyflow.operators.keys import DELETED, get_latest_per_key
from tallyflow.operators.sizing import repartition_for_rows, get_rows_per_task
from tallyflow.session import shuffle_partitions
from tallyflow.sources.folders import (
    Version,
    VersionedFolder,
    absolute_path,
    fingerprint,
    list_names,
)
from tallyflow.sources.metastore import quote_sql_string

_BATCH = "_batch"

# Rewrite the snapshot once the log reaches this fraction of its row count, so that compaction cost
# scales with change volume rather than table size.
_REWRITE_SHARE = 0.25

_ROWS_PER_BUCKET = 4_000_000

# Keys are often random strings, which Snappy compresses poorly.
_CODEC = "zstd"

# Limit on the entities, earliest start time first, that are listed explicitly in the scan filter.
_NAMED_OWNERS = 100


class KeyedTable:
    """A table with one row per key, where write cost is proportional to the number of changed rows.

    For duplicate keys, the row with the highest `precedence` values wins. Ties go to the latest write.

    Until a snapshot exists, a large log is repartitioned by `spread_by`: all key columns, or a subset that is
    not skewed. This co-locates similar rows, which improves compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_after: int = 16,
        spread_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = absolute_path(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.compact_after = compact_after
        self.spread_by = list(spread_by or keys)
        self._snapshots = VersionedFolder(spark, self.path)
        self._log_schema = (
            StructType([*self.schema]).add(DELETED, "boolean").add(_BATCH, "integer")
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows. `key_filter` filters on key columns and is applied before any shuffle."""
        return self._present(key_filter)

    def read_since(self, bounds_df: DataFrame) -> DataFrame:
        """Read the current rows of each entity in `bounds_df`, at or after that entity's start time.

        `bounds_df` has an entity column followed by a time column, both named after key columns. Only the few
        entities with the earliest start times are scanned that far back, so late data for one entity does not
        pull the history of all the others into a shuffle.
        """
        entity_col, time_col = bounds_df.columns
        earliest_bounds = (
            bounds_df.orderBy(time_col)
            .limit(_NAMED_OWNERS + 1)
            .select(entity_col, col(time_col).cast("string"))
            .collect()
        )
        if not earliest_bounds:
            return self.read().limit(0)
        entities, start_times = zip(*earliest_bounds)
        since_earliest, since_cutoff = (
            col(time_col) >= lit(start_times[i]).cast(self.schema[time_col].dataType)
            for i in (0, -1)
        )
        entity_filter = col(entity_col).isin(*entities) & since_earliest
        filtered_df = self.read(
            lambda df: df.filter(
                entity_filter | since_cutoff
                if len(entities) > _NAMED_OWNERS
                else entity_filter
            )
        )
        starts_df = broadcast_if_fits(
            bounds_df.withColumnRenamed(time_col, "_since"),
            measure_broadcast_size(bounds_df)[1],
        )
        return (
            filtered_df.join(starts_df, entity_col)
            .filter(col(time_col) >= col("_since"))
            .select(*self.columns)
        )

    def read_files(self) -> DataFrame:
        """Read all rows in the current snapshot and log, including superseded rows and tombstones."""
        return reduce(DataFrame.union, self._parts(self._snapshot())).select(
            *self.columns
        )

    def upsert(self, changes_df: DataFrame, label: str) -> DataFrame:
        """Upsert a batch with at most one row per key, deleting keys whose optional `_deleted` column is true.

        Missing columns are filled with nulls. Writes are idempotent per `label`, so a micro-batch can safely
        be retried. Returns the changes stored under the label.
        """
        changes_df = (
            changes_df
            if DELETED in changes_df.columns
            else changes_df.withColumn(DELETED, lit(False))
        )
        if label != self.label() and self.changes_of(label) is None:
            self._keep_log_short()
            with self._log(self._snapshot()).new_version(label) as version:
                batch_df = changes_df.withColumn(_BATCH, lit(version.number)).to(
                    self._log_schema
                )
                batch_df.write.parquet(version.path, compression=_CODEC)
        return self.changes_of(label) or changes_df

    def replace(self, rows: DataFrame, label: str = "import") -> None:
        """Replace the table's contents with `rows`. Keys must be unique. Missing columns are filled with nulls."""
        self._write_snapshot(rows.to(self.schema), rows.count(), f"replaced-{label}")

    def compact(self) -> str:
        """Compact the log into a snapshot and return its path. The snapshot is plain Parquet with one row per key."""
        if self._log(snapshot := self._snapshot()).current() or not snapshot:
            self._write_snapshot(
                self._present(),
                self.read_files().count(),
                f"compacted-{self.label() or 'empty'}",
            )
        return self._snapshot().path

    def label(self) -> str | None:
        """Return the label of the latest upsert or replacement, or None if there has been neither."""
        if last_batch := next(self._log(snapshot := self._snapshot()).complete(), None):
            return last_batch.label
        return snapshot and snapshot.label.split("-", 2)[2]

    def changes_of(self, label: str) -> DataFrame | None:
        """Return the changes written by a recent upsert with this label, or None if not found."""
        for log in map(self._log, [*islice(self._snapshots.complete(), 2), None][:2]):
            for version in islice(log.complete(), 2 * self.compact_after):
                if version.label == label and not version.is_whole:
                    return self._scan([version]).drop(_BATCH)
        return None

    def position(self) -> str:
        """Return the current change log position, for use with `keys_changed_since`."""
        last_batch = next(self._log(snapshot := self._snapshot()).complete(), None)
        return "-".join(
            str(version.number if version else 0) for version in (snapshot, last_batch)
        )

    def keys_changed_since(self, position: str) -> DataFrame | None:
        """Return the keys changed after `position`, or None if the table was since replaced or its logs purged."""
        start_snapshot, start_batch = map(int, position.split("-"))
        new_snapshots = list(
            takewhile(lambda s: s.number > start_snapshot, self._snapshots.complete())
        )[::-1]
        logs = [
            log.current()
            for log in (self._log_named(start_snapshot), *map(self._log, new_snapshots))
        ]
        if not all(logs[:-1]) or any(
            snapshot.label.split("-")[1] != "compacted" for snapshot in new_snapshots
        ):
            return None
        first_log_df = self._scan(logs[0]).filter(col(_BATCH) > start_batch)
        return reduce(DataFrame.union, map(self._scan, logs[1:]), first_log_df).select(
            *self.keys
        )

    def superseded(self) -> list[Version]:
        """Return obsolete versions. Delete them only when the table has no active readers or writers."""
        folders = [
            self._snapshots,
            *map(self._log_named, list_names(self.spark, f"{self.path}/_log")),
        ]
        active_versions = [snapshot := self._snapshot(), *self._log(snapshot).current()]
        return [
            version
            for folder in folders
            for version in folder.listed()
            if version not in active_versions
        ]

    def _present(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        unfiltered_dfs = self._parts(snapshot := self._snapshot())
        log_df, *snapshot_dfs = map(key_filter, unfiltered_dfs)
        num_batches = len(self._log(snapshot).current())
        if num_batches > 1 and not snapshot:
            log_df = repartition_for_rows(
                log_df, unfiltered_dfs[0].count(), *self.spread_by
            )
        dfs = (
            [log_df.repartition(_bucket_count(snapshot), *self.keys), *snapshot_dfs]
            if snapshot
            else [log_df]
        )
        # Alias the keys; otherwise, filtering on them stops Spark from recognizing that both sides are co-partitioned.
        aliases = [f"_key_{key}" for key in self.keys]
        merged_df = reduce(
            DataFrame.union,
            (df.withColumnsRenamed(dict(zip(self.keys, aliases))) for df in dfs),
        )
        merged_df = (
            self._one_per_key(merged_df, aliases)
            if num_batches + len(snapshot_dfs) > 1
            else merged_df
        )
        return (
            merged_df.filter(~col(DELETED))
            .withColumnsRenamed(dict(zip(aliases, self.keys)))
            .select(*self.columns)
        )

    def _one_per_key(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return get_latest_per_key(rows, keys, [*self.precedence, _BATCH])

    def _keep_log_short(self) -> None:
        if len(self._log(snapshot := self._snapshot()).current()) < self.compact_after:
            return
        log_df, *snapshot_dfs = self._parts(snapshot)
        if log_df.count() >= _REWRITE_SHARE * sum(df.count() for df in snapshot_dfs):
            self.compact()
        else:
            writer = (
                self._one_per_key(log_df, self.keys)
                .write.format("parquet")
                .option("compression", _CODEC)
            )
            self._log(snapshot).write(writer, self.label(), is_whole=True)

    def _write_snapshot(self, rows: DataFrame, count: int, label: str) -> None:
        """Write `rows` as a new bucketed snapshot.

        The bucket count grows by doubling, so most compactions avoid rebucketing. When a shuffle is needed anyway,
        buckets are sized so that a task can sort one without spilling, with headroom for growth.
        """
        previous = self._snapshot()
        base_buckets = shuffle_partitions(self.spark)
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

        def get_num_buckets(bucket_size: int) -> int:
            return min(
                base_buckets
                * 2 ** math.ceil(math.log2(max(count / bucket_size / base_buckets, 1))),
                max_buckets,
            )

        num_buckets = get_num_buckets(
            min(get_rows_per_task(self.spark), _ROWS_PER_BUCKET)
        )
        if (
            previous
            and get_num_buckets(_ROWS_PER_BUCKET)
            <= _bucket_count(previous)
            <= num_buckets
            and not label.startswith("replaced")
        ):
            num_buckets = _bucket_count(previous)
        else:
            rows = rows.repartition(num_buckets, *self.keys)
        with self._snapshots.new_version(
            f"{num_buckets}-{label}", is_whole=True
        ) as snapshot:
            self.spark.sql(f"DROP TABLE IF EXISTS {_table_name(snapshot)}")
            rows.write.bucketBy(num_buckets, *self.keys).sortBy(*self.keys).saveAsTable(
                _table_name(snapshot), "parquet", path=snapshot.path, compression=_CODEC
            )
        if previous:
            # The table is external, so its files remain available to active readers.
            self.spark.sql(f"DROP TABLE IF EXISTS {_table_name(previous)}")

    def _parts(self, snapshot: Version | None) -> list[DataFrame]:
        """Return the log DataFrame, followed by the snapshot DataFrame if there is one."""
        log_df = self._scan(self._log(snapshot).current())
        if not snapshot:
            return [log_df]
        if not self.spark.catalog.tableExists(name := _table_name(snapshot)):
            keys = ", ".join(self.keys)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet CLUSTERED BY ({keys}) "
                f"SORTED BY ({keys}) INTO {_bucket_count(snapshot)} BUCKETS LOCATION {quote_sql_string(snapshot.path)}"
            )
        return [
            log_df,
            self.spark.table(name).withColumns({DELETED: lit(False), _BATCH: lit(0)}),
        ]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        df = self.spark.read.schema(self._log_schema).parquet(
            *(version.path for version in versions)
        )
        return df if versions else df.limit(0)

    def _snapshot(self) -> Version | None:
        return next(self._snapshots.complete(), None)

    def _log(self, snapshot: Version | None) -> VersionedFolder:
        return self._log_named(snapshot.number if snapshot else 0)

    def _log_named(self, snapshot_number: int | str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/_log/{snapshot_number}")


class CounterTable(KeyedTable):
    """A keyed table whose upserts increment counters without reading them. A key is deleted when all are zero."""

    def _one_per_key(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        agg_exprs: dict[str, Column] = {
            name: F.sum(name) for name in self.columns if name not in self.keys
        }
        agg_exprs |= {
            DELETED: reduce(and_, (total == 0 for total in agg_exprs.values())),
            _BATCH: F.max(_BATCH),
        }
        return rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )


def _bucket_count(snapshot: Version) -> int:
    """Parse the bucket count from a snapshot label of the form `<buckets>-<compacted|replaced>-<table label>`."""
    return int(snapshot.label.partition("-")[0])


def _table_name(snapshot: Version) -> str:
    return f"tallyflow_{fingerprint(snapshot.path)}"
