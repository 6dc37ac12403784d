"""Keep a catalog table in sync with the current versions of a versioned directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.sources.folders import Version, VersionedFolder, fingerprint, list_names

# Table properties that identify the backing directory and the last synced version.
_FOLDER_PROPERTY = "tallyflow.folder"
_VERSION_PROPERTY = "tallyflow.version"


@dataclass(frozen=True)
class CatalogEntry:
    """An external Parquet table, optionally partitioned by a date column.

    A full version replaces the entire table. An incremental version replaces only the partitions it contains.
    """

    spark: SparkSession
    name: str
    folder: VersionedFolder
    partition_column: str | None

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def partitions(self) -> list[str]:
        """Return the partition dates in ascending order."""
        return sorted(
            name.partition("=")[2] for (name,) in self._sql("SHOW PARTITIONS").collect()
        )

    def sync(self, schema: StructType | None = None) -> None:
        """Apply unsynced versions to the catalog table. Safe to retry after a partial failure.

        A missing table is created with `schema`, falling back to the schema of the stored files if there are any.
        """
        versions = self.folder.current()
        if not self.exists():
            schema = schema or self._stored_schema(versions)
            if schema is None:
                return
            self._create(schema, versions[0])
        properties = dict(self._sql("SHOW TBLPROPERTIES").collect())
        if properties.get(_FOLDER_PROPERTY) != fingerprint(self.folder.path):
            raise ValueError(
                f"The catalog already has a table {self.name}, which is not kept in {self.folder.path}"
            )
        for version in versions:
            if version.number > int(properties[_VERSION_PROPERTY]):
                self._point_to(version)
            elif version.is_whole and self.partition_column:
                # An interrupted append may have left a partition directory that is not registered in the catalog.
                self._add_partitions(
                    version, self._dates_in(version) - set(self.partitions())
                )

    def _create(self, schema: StructType, snapshot: Version) -> None:
        self._sql(
            "CREATE TABLE",
            f"({schema.toNullable().toDDL()}) USING parquet LOCATION {quote_sql_string(snapshot.path)}",
            (
                f"PARTITIONED BY ({self.partition_column})"
                if self.partition_column
                else ""
            ),
            f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{fingerprint(self.folder.path)}', '{_VERSION_PROPERTY}' = '0')",
        )

    def _point_to(self, version: Version) -> None:
        if version.is_whole:
            self._sql("ALTER TABLE", f"SET LOCATION {quote_sql_string(version.path)}")
        if self.partition_column:
            self._point_partitions_to(version)
        self._sql(
            "ALTER TABLE",
            f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version.number}')",
        )
        self.spark.catalog.refreshTable(self.name)

    def _point_partitions_to(self, version: Version) -> None:
        catalog_dates = set(self.partitions())
        version_dates = self._dates_in(version)
        for date in version_dates & catalog_dates:
            self._sql(
                "ALTER TABLE",
                self._partition(date),
                "SET",
                self._location(version, date),
            )
        self._add_partitions(version, version_dates - catalog_dates)
        if version.is_whole and (stale_dates := catalog_dates - version_dates):
            # The table is external, so this drops only the partition metadata and leaves the files in place.
            self._sql(
                "ALTER TABLE", "DROP", ", ".join(map(self._partition, stale_dates))
            )

    def _add_partitions(self, version: Version, dates: set[str]) -> None:
        if dates:
            partition_clauses = (
                f"{self._partition(date)} {self._location(version, date)}"
                for date in dates
            )
            self._sql("ALTER TABLE", "ADD", *partition_clauses)

    def _partition(self, date: str) -> str:
        return f"PARTITION ({self.partition_column} = {quote_sql_string(date)})"

    def _location(self, version: Version, date: str) -> str:
        return "LOCATION " + quote_sql_string(
            f"{version.path}/{self.partition_column}={date}"
        )

    def _dates_in(self, version: Version) -> set[str]:
        return {name.partition("=")[2] for name in list_names(self.spark, version.path)}

    def _stored_schema(self, versions: Sequence[Version]) -> StructType | None:
        paths = [
            version.path for version in versions if list_names(self.spark, version.path)
        ]
        if not paths:
            return None
        schema = self.spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).schema
        return (
            schema.add(self.partition_column, "date")
            if self.partition_column
            else schema
        )

    def _sql(self, command: str, *clauses: str) -> DataFrame:
        return self.spark.sql(" ".join([command, self.name, *clauses]))


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
