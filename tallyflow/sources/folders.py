"""Versioned outputs: each write creates a new numbered directory instead of overwriting an existing one.

A marker file commits each version, so readers see the previous state until a write completes and never see
the output of a failed write. Assumes a single writer at a time.
"""

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_VERSION_NAME = re.compile(r"(\d+)-(whole|part)-([\w-]+)")
_MARKER = "_COMPLETE"

_made_by_this_process: set[str] = set()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entries, skipping hidden ones as Spark does. Return an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(jvm_path))
    return [name for name in names if not name.startswith(("_", "."))]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` JVM objects, since PySpark has no file system API."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def fingerprint(text: str) -> str:
    """Hash a path or address for use where the raw value would be an invalid identifier or Spark might redact it."""
    return hashlib.sha256(text.encode()).hexdigest()[:24]


@dataclass(frozen=True, order=True)
class Version:
    """A version directory. A full version (`is_whole`) supersedes all earlier ones; any other is incremental."""

    number: int
    is_whole: bool
    label: str
    path: str

    def discard_if_own(self, spark: SparkSession) -> bool:
        """Delete the directory only if the current process created it. Return whether it was deleted."""
        fs, jvm_path = hadoop_path(spark, self.path)
        return self.path in _made_by_this_process and fs.delete(jvm_path, True)


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of versions, each written once by a single Spark job."""

    spark: SparkSession
    path: str

    @contextmanager
    def new_version(self, label: str, is_whole: bool = False) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the `with` block succeeds."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"The label {label!r} may hold only letters, digits, '-' and '_'"
            )
        number = max((version.number for version in self.listed()), default=0) + 1
        version = self._version(
            f"{number:08d}-{'whole' if is_whole else 'part'}-{label}"
        )
        _made_by_this_process.add(version.path)
        yield version
        touch(self.spark, f"{version.path}/{_MARKER}")

    def write(
        self, writer: DataFrameWriter, label: str, is_whole: bool = False
    ) -> Version:
        """Save the output of `writer` as a new version."""
        with self.new_version(label, is_whole) as version:
            writer.save(version.path)
        return version

    def listed(self) -> list[Version]:
        """Return all versions, oldest first, including superseded and uncommitted ones."""
        return sorted(map(self._version, list_names(self.spark, self.path)))

    def complete(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return (
            version
            for version in self.listed()[::-1]
            if path_exists(self.spark, f"{version.path}/{_MARKER}")
        )

    def current(self) -> list[Version]:
        """Return the versions that make up the current state, oldest first."""
        versions = []
        for version in self.complete():
            versions.insert(0, version)
            if version.is_whole:
                break
        return versions

    def find(self, label: str) -> Version | None:
        """Return the latest committed version with this label, or None."""
        return next(
            (version for version in self.complete() if version.label == label), None
        )

    def superseded(self) -> list[Version]:
        """Return superseded and abandoned versions, which a retention job can delete once no reader needs them."""
        current = self.current()
        return [
            version
            for version in self.listed()
            if current and version < current[-1] and version not in current
        ]

    def _version(self, name: str) -> Version:
        if not (match := _VERSION_NAME.fullmatch(name)):
            raise FileExistsError(
                f"{self.path} holds other data; choose a new folder, and import into that"
            )
        return Version(
            int(match[1]), match[2] == "whole", match[3], f"{self.path}/{name}"
        )


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet snapshot under `path` and return a DataFrame that reads from it."""
    version = VersionedFolder(rows.sparkSession, path).write(
        rows.write.format("parquet"), "snapshot", is_whole=True
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(version.path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot committed by `write_snapshot` under `path`."""
    versions = VersionedFolder(spark, path).current()
    if not versions:
        raise FileNotFoundError(f"{path} holds no complete version")
    return spark.read.parquet(versions[-1].path)
