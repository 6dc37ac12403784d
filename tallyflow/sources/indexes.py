"""Search indexes backed by Elasticsearch, or by a directory of JSON documents when no search server is available."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyflow.operators.keys import DELETED, get_latest_per_key
from tallyflow.sources.folders import VersionedFolder
from tallyflow.workspace import materialize

DOCUMENT_ID = "document_id"
CONTENT_DIGEST = "content_digest"

_AMENDMENTS_PER_EDITION = 16


class Index(ABC):
    """An index dedicated to a single report, with one document per row, identified by `keys`."""

    def publish(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Sync the index to `rows`, comparing content digests to send only inserts, updates and deletes."""
        index_df = self.read(
            rows.sparkSession, f"{DOCUMENT_ID} STRING, {CONTENT_DIGEST} STRING"
        ).toDF(DOCUMENT_ID, "_held")
        joined_df = as_documents(rows, keys).join(
            index_df.filter(isnotnull(DOCUMENT_ID)), DOCUMENT_ID, "full"
        )
        changes_df = joined_df.filter(f"({CONTENT_DIGEST} = _held) IS NOT TRUE").drop(
            "_held"
        )
        self._send_any(changes_df.withColumn(DELETED, isnull(CONTENT_DIGEST)))

    def amend(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows, or delete those with `_deleted` set to true, without reading the index."""
        self._send_any(as_documents(changes_df, keys))

    @abstractmethod
    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the fields in `schema` from the index. The result is empty if nothing has been published."""

    @abstractmethod
    def send(self, documents: DataFrame) -> None:
        """Upsert documents by ID, or delete those with `_deleted` set to true."""

    def _send_any(self, documents: DataFrame) -> None:
        if not (documents := materialize(documents)).isEmpty():
            self.send(documents)


def as_documents(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a document ID hashed from `keys` and a content digest of all fields.

    Nulls and empty strings produce different IDs. Doubles are rounded to 12 significant digits for the digest,
    because their trailing digits depend on summation order.
    """
    content_cols = [
        (
            when(isnotnull(name), format_string("%.11e", name)).alias(name)
            if dtype == "double"
            else name
        )
        for name, dtype in rows.drop(DELETED).dtypes
    ]
    hash_inputs = {DOCUMENT_ID: keys, CONTENT_DIGEST: content_cols}
    return rows.withColumns(
        {name: sha2(to_json(struct(*cols)), 256) for name, cols in hash_inputs.items()}
    )


@dataclass(frozen=True)
class SearchIndex(Index):
    """An Elasticsearch index. Requires `elasticsearch-spark` on the classpath."""

    nodes: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "org.elasticsearch.spark.sql"

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.load(
            format=self.connector, schema=schema, **self._connection()
        )

    def send(self, documents: DataFrame) -> None:
        upserts_df = documents.filter(~col(DELETED)).drop(DELETED)
        deletes_df = documents.filter(DELETED).select(DOCUMENT_ID)
        for operation, df in {"index": upserts_df, "delete": deletes_df}.items():
            options = {
                **self._connection(),
                "es.mapping.id": DOCUMENT_ID,
                "es.write.operation": operation,
            }
            df.write.save(format=self.connector, mode="append", **options)

    def _connection(self) -> dict[str, str]:
        base_options = {
            "es.nodes": self.nodes,
            "es.resource": self.name,
            "es.index.read.missing.as.empty": "true",
        }
        return {**base_options, **self.options}


@dataclass(frozen=True)
class JsonFolder(Index):
    """An index stored as JSON Lines: a full snapshot plus a few incremental versions, each visible once committed."""

    path: str

    def publish(self, rows: DataFrame, keys: Sequence[str]) -> None:
        if VersionedFolder(rows.sparkSession, self.path).current():
            super().publish(rows, keys)
        else:
            self._write_edition(as_documents(rows, keys))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        versions = VersionedFolder(spark, self.path).current()
        output_schema = StructType.fromDDL(schema)
        fields = {
            f.name: f
            for f in StructType.fromDDL(
                f"{schema}, {DOCUMENT_ID} STRING, {DELETED} BOOLEAN"
            )
        }
        df = spark.read.schema(StructType([*fields.values()])).json(
            [version.path for version in versions]
        )
        if len(versions) > 1:
            df = get_latest_per_key(df, [DOCUMENT_ID], ["_metadata.file_path"])
        return df.filter(f"{DELETED} IS NOT TRUE").select(*output_schema.names)

    def send(self, documents: DataFrame) -> None:
        folder = VersionedFolder(documents.sparkSession, self.path)
        folder.write(documents.write.format("json"), "amendment")
        if len(folder.current()) > _AMENDMENTS_PER_EDITION:
            self._write_edition(
                self.read(
                    folder.spark, documents.drop(DELETED).schema.toNullable().toDDL()
                )
            )

    def _write_edition(self, documents: DataFrame) -> None:
        folder = VersionedFolder(documents.sparkSession, self.path)
        folder.write(documents.write.format("json"), "edition", is_whole=True)
