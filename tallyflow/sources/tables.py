"""Catalog tables with schema validation and optional time partitioning.

Data is never overwritten in place. Each new version is written to a new directory, and the catalog is updated
only after the write completes, so a failed write leaves the table unchanged.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructField, StructType

from tallyflow.functions.times import date_of, time_literal
from tallyflow.session import session_settings
from tallyflow.sources.folders import (
    VersionedFolder,
    absolute_path,
    fingerprint,
    hadoop_path,
    path_exists,
)
from tallyflow.sources.metastore import CatalogEntry, quote_sql_string

logger = logging.getLogger(__name__)

# Concurrent output writers let a task skip the sort when it writes to at most four partitions.
_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": 4}

# Formats whose tables consist only of the data files in the table directory.
_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")


class SchemaMismatch(ValueError):
    """Raised when an existing table's schema is incompatible with the rows to be written."""


class Span(NamedTuple):
    """A time range from the minimum to the maximum timestamp. Both bounds are None for an empty range."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def of(cls, rows: DataFrame, time: str) -> "Span":
        return cls(*rows.agg(F.min(time), F.max(time)).first())

    def __or__(self, other: "Span") -> "Span":
        bounds = list(filter(None, (*self, *other)))
        return Span(min(bounds, default=None), max(bounds, default=None))


@dataclass(frozen=True)
class TimePartitioning:
    """A date partition column, `name`, derived by truncating `time` to the day, week, month or year."""

    name: str
    time: str
    unit: str

    def of(self, time: Column) -> Column:
        return date_of(time) if self.unit == "day" else trunc(date_of(time), self.unit)


class Table:
    """An external Parquet table stored at `path`, which does not need to exist yet.

    The table is registered in the catalog as `name`. Its directory is self-describing, so it can be reopened
    in a session without a metastore. The partition column is derived on write and dropped on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: TimePartitioning | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, absolute_path(spark, path))
        self.partitioning = partitioning
        self.name = name or f"tallyflow_{fingerprint(self.folder.path)}"
        self._entry = CatalogEntry(
            spark, self.name, self.folder, partitioning and partitioning.name
        )
        self._entry.sync()

    def exists(self) -> bool:
        return self._entry.exists()

    def revision(self) -> str:
        """Return a revision ID that changes when stored rows are rewritten, but not on append."""
        return f"{fingerprint(self.folder.path)}_{max((version.number for version in self.folder.current()), default=0)}"

    def read(self) -> DataFrame:
        df = self.spark.table(self.name)
        return df.drop(self.partitioning.name) if self.partitioning else df

    def read_between(self, first: datetime | None, last: datetime | None) -> DataFrame:
        return rows_between(
            self.spark.table(self.name),
            self.partitioning.time,
            first,
            last,
            self.partitioning,
        )

    def time_span(self, expected: Span = Span()) -> Span:
        """Return the table's time range, scanning only the first and last partitions. `expected` is ignored."""
        partition_dates = self._entry.partitions()
        return Span.of(
            self._read_partitions(partition_dates[:1] + partition_dates[-1:]),
            self.partitioning.time,
        )

    def label(self) -> str | None:
        """Return the label of the last create or replace. The label is committed together with the data."""
        return next((version.label for version in self.folder.current()), None)

    def create(self, rows: DataFrame, label: str = "snapshot") -> None:
        """Create the table with the schema and content of `rows`."""
        if self.exists():
            raise FileExistsError(f"{self.folder.path} already holds a table")
        self._write(_with_partition(rows, self.partitioning), label, is_whole=True)

    def prepare(
        self, required: StructType, addable: Sequence[StructField] = ()
    ) -> None:
        """Validate and evolve the schema before writing, or create an empty table if none exists.

        An existing table must have every `required` column with a matching type; extra columns are allowed.
        Missing `addable` columns are added, and those already present must have the same or a wider type.
        """
        if not self.exists():
            self.create(
                self.spark.createDataFrame([], StructType([*required, *addable])).limit(
                    0
                )
            )
            return
        _validate_and_evolve_schema(self.spark, self.name, required, addable)

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, matching columns by name and filling missing columns with null."""
        with session_settings(self.spark, _WITHOUT_SORTING):
            self._aligned(rows).write.insertInto(self.name)

    def replace(
        self,
        rows: DataFrame,
        cluster_by: Sequence[str] = (),
        label: str = "snapshot",
        before_switch: Callable[[], object] = lambda: None,
    ) -> None:
        """Replace the table's contents with `rows`, which may be derived from the table itself.

        With `cluster_by`, each partition's files are sorted by those columns and cover non-overlapping ranges.
        `before_switch` is called after the new version is written but before it is committed.
        """
        rows = self._aligned(rows)
        if cluster_by:
            sort_columns = [*self._partition_columns(), *cluster_by]
            rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        self._write(
            rows, label, is_whole=True, is_sorted=bool(cluster_by), then=before_switch
        )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace whole rows by key, rewriting only the partitions affected by `changes`."""
        changes = self._aligned(changes)
        partition_dates = [
            str(date)
            for (date,) in changes.select(self.partitioning.name).distinct().collect()
        ]
        if partition_dates:
            unchanged = self._read_partitions(partition_dates).join(
                changes, list(keys), "left_anti"
            )
            self._write(changes.unionByName(unchanged), "partitions", is_whole=False)

    def _write(
        self,
        rows: DataFrame,
        label: str,
        is_whole: bool,
        is_sorted: bool = False,
        then: Callable = lambda: None,
    ) -> None:
        with self.folder.new_version(label, is_whole) as version:
            with session_settings(self.spark, {} if is_sorted else _WITHOUT_SORTING):
                rows.write.partitionBy(self._partition_columns()).parquet(version.path)
            then()
        self._entry.sync(rows.schema)

    def _read_partitions(self, partition_dates: Sequence[str]) -> DataFrame:
        return self.spark.table(self.name).filter(
            col(self.partitioning.name).cast("string").isin(partition_dates)
        )

    def _partition_columns(self) -> list[str]:
        return [self.partitioning.name] if self.partitioning else []

    def _aligned(self, rows: DataFrame) -> DataFrame:
        return _with_partition(rows, self.partitioning).to(
            self.spark.table(self.name).schema
        )


@dataclass(frozen=True)
class ExistingTable:
    """A catalog table of any format that was created elsewhere. It is modified in place without deleting files.

    If it is partitioned by the day, week, month or year of `time`, `partitioning` derives and prunes on that column.
    """

    spark: SparkSession
    name: str
    time: str = "timestamp"
    partitioning: TimePartitioning | None = None

    def revision(self) -> str:
        """Return an ID derived from the table name. It does not change when the rows are replaced."""
        return re.sub(r"\W", "_", self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_between(self, first: datetime | None, last: datetime | None) -> DataFrame:
        return rows_between(self.read(), self.time, first, last, self.partitioning)

    def time_span(self, expected: Span = Span()) -> Span:
        """Return the table's time range. Rows inside `expected` are scanned only if the range has shrunk."""
        outer_rows = self.read_between(datetime.min, expected.start).union(
            self.read_between(expected.end, datetime.max)
        )
        if (
            all(expected)
            and (actual := Span.of(outer_rows, self.time)) | expected == actual
        ):
            return actual
        return Span.of(self.read(), self.time)

    def prepare(
        self, required: StructType, addable: Sequence[StructField] = ()
    ) -> None:
        """Validate the `required` columns and add any missing `addable` columns."""
        _validate_and_evolve_schema(self.spark, self.name, required, addable)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` in place, matching columns by name and filling missing columns with null."""
        _with_partition(rows, self.partitioning).to(
            self.read().schema
        ).write.insertInto(self.name)

    def replace(
        self, rows: DataFrame, before_switch: Callable[[], object] = lambda: None
    ) -> None:
        """Replace the table's contents, preserving its name, location, properties, layout and extra columns.

        `rows` is written to a sibling staging directory, `before_switch` is called, and the directories are
        swapped. The old data is kept at `<location>.replaced-<id>` for the table owner to restore or delete.
        """
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )
        if metadata.get("provider", "").lower() not in _FILE_FORMATS:
            raise ValueError(
                f"{self.name} is not a table of plain files; empty it yourself, and append"
            )
        location = absolute_path(self.spark, metadata["location"])
        write_id = uuid.uuid4().hex
        data_dirs = {
            unquote(file).rpartition("/")[0] for file in self.read().inputFiles()
        }
        if any(
            not f"{absolute_path(self.spark, data_dir)}/".startswith(f"{location}/")
            for data_dir in data_dirs
        ):
            raise ValueError(
                f"{self.name} has files outside {location}; empty it yourself, and append"
            )
        staging = ExistingTable(
            self.spark, f"tallyflow_{write_id}", self.time, self.partitioning
        )
        self.spark.sql(
            f"CREATE TABLE {staging.name} LIKE {self.name} LOCATION {quote_sql_string(f'{location}.new-{write_id}')}"
        )
        try:
            staging.append(rows)
        finally:
            self.spark.sql(f"DROP TABLE {staging.name}")
        before_switch()
        _swap_folders(
            self.spark,
            location,
            f"{location}.new-{write_id}",
            f"{location}.replaced-{write_id}",
        )
        logger.warning(
            "The former rows of %s are kept in %s.replaced-%s",
            self.name,
            location,
            write_id,
        )
        if metadata.get("partition_columns"):
            self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)


def rows_between(
    rows: DataFrame,
    time: str,
    first: datetime | None,
    last: datetime | None,
    by: TimePartitioning | None = None,
) -> DataFrame:
    """Filter to `first` through `last` inclusive, with partition pruning. Return no rows if either bound is None."""
    bounds = time_literal(first), time_literal(last)
    rows = rows.filter(col(time).between(*bounds))
    return (
        rows.filter(col(by.name).between(*map(by.of, bounds))).drop(by.name)
        if by
        else rows
    )


def _swap_folders(spark: SparkSession, home: str, new: str, aside: str) -> None:
    """Rename `home` to the backup path `aside`, then `new` to `home`. Roll back if the second rename fails."""

    def rename_if_exists(source: str, target: str) -> None:
        file_system, path = hadoop_path(spark, source)
        if file_system.exists(path) and not file_system.rename(
            path, hadoop_path(spark, target)[1]
        ):
            raise OSError(f"Could not rename {source} to {target}")

    rename_if_exists(home, aside)
    try:
        rename_if_exists(new, home)
    finally:
        if not path_exists(spark, home) and path_exists(spark, new):
            rename_if_exists(aside, home)


def _validate_and_evolve_schema(
    spark: SparkSession,
    table: str,
    required: StructType,
    addable: Sequence[StructField],
) -> None:
    column_types = {
        field.name.lower(): field.dataType for field in spark.table(table).schema
    }
    errors = []
    for field in (*required, *addable):
        actual = column_types.get(field.name.lower())
        is_addable = field in addable
        if actual != field.dataType and not (
            is_addable and (actual is None or _is_wider_type(actual, field.dataType))
        ):
            actual_name = actual.simpleString() if actual else "missing"
            errors.append(
                f"{field.name.lower()} is {actual_name}, expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"In {table}, {'; '.join(errors)}")
    if missing_fields := [
        field for field in addable if field.name.lower() not in column_types
    ]:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
        )


def _with_partition(rows: DataFrame, by: TimePartitioning | None) -> DataFrame:
    return rows.withColumn(by.name, by.of(col(by.time))) if by else rows


def _is_wider_type(actual: DataType, expected: DataType) -> bool:
    """Check that `actual` holds `expected` without precision loss. Double qualifies: values are computed as doubles."""
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            actual.scale >= expected.scale
            and actual.precision - actual.scale >= expected.precision - expected.scale
        )
    return actual == DoubleType() and isinstance(expected, DecimalType)
