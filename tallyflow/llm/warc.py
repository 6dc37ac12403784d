"""Read and write web archives in the `.warc.zst` format.

An archive starts with a Zstandard dictionary in a skippable frame, followed by one frame per record. Executors
read and write the files through Spark's built-in file sources, so any storage that Spark supports works, and
output from failed or duplicate task attempts is never committed.
"""

import io
import logging
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from tallyflow.llm.batches import map_batches, map_partitions, text_slices
from tallyflow.llm.joins import left_join_as_struct, salted_join
from tallyflow.llm.kernels.ragged import chunk_by_size
from tallyflow.llm.kernels.warc_format import (
    EMPTY_SKIPPABLE_FRAME,
    Record,
    WarcError,
    format_archive,
    format_record,
    find_split_offsets,
    read_archive,
    sha1_label,
)
from tallyflow.operators.joins import estimate_row_bytes
from tallyflow.session import shuffle_partitions
from tallyflow.sources.folders import absolute_path
from tallyflow.workspace import materialize

logger = logging.getLogger(__name__)

_MEBIBYTE = 1024 * 1024
_BATCH_BYTES = 4 * _MEBIBYTE
_HEADER_BYTES = 1024
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
# Output columns that are copied directly from a WARC header.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = (
    "file string, offset long, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, error string"
)


def read_warc(
    spark: SparkSession,
    path: str,
    keep_errors: bool = False,
    max_record_bytes: int = 256 * _MEBIBYTE,
    stream_above_bytes: int = 64 * _MEBIBYTE,
) -> DataFrame:
    """Read the archives at `path` (a file, directory or glob) into one row per record.

    Each row has its `file` and `offset`, the main headers as columns, all `headers` and `http_headers` keyed by
    lowercase name, and the `payload`. Checksums, required headers, lengths and digests are validated. A record that
    is corrupt or exceeds `max_record_bytes` fails the job; with `keep_errors` it becomes a row with an `error`.
    An empty file yields no rows. Spark loads each file whole, so files above `stream_above_bytes` are instead split
    into byte ranges of about that size and streamed in parallel via `pyarrow.fs`, which must support the file system.
    """

    def parse_splits(batch: pa.RecordBatch) -> Iterator[list]:
        file_ranges = zip(
            *(batch[column].to_pylist() for column in ("path", "start", "end"))
        )
        for (name, start, end), content in zip(file_ranges, batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else _open_stream(name)
            ) as stream:
                records = read_archive(stream, max_record_bytes, start, end)
                for chunk in chunk_by_size(
                    records,
                    lambda record: _HEADER_BYTES + len(record.payload or b""),
                    _BATCH_BYTES,
                ):
                    yield _records_to_columns(name, chunk, keep_errors)

    files = spark.read.format("binaryFile").load(path)
    is_large = col("length") > stream_above_bytes
    splits = files.filter(~is_large).selectExpr(
        "path", "0L AS start", "length AS end", "content"
    )
    large_files = files.filter(is_large).select("path", "length")
    if not large_files.isEmpty():
        splits = splits.unionByName(
            _split_into_ranges(large_files, max_record_bytes, stream_above_bytes),
            allowMissingColumns=True,
        )
    records = map_batches(splits, parse_splits, _RECORD_SCHEMA)
    return records.withColumns(
        {column: col("headers")[header] for column, header in _HEADER_COLUMNS.items()}
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 * _MEBIBYTE,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to archives in `output_dir`, which must not exist.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is a response,
    and the others are revisit records that refer to it and have no payload. The ids are in the headers `Page-ID`
    and `Refers-To-Page-ID`. Each archive holds about `archive_bytes` before compression. Its suffix is `.warc.zst`
    if `pyarrow.fs` supports the file system, and otherwise Spark's default `.txt`; `read_warc` accepts both.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. Null ids sort lowest.
    Duplicate rows each get a record, and rows tied for the largest id are all responses. Empty input writes
    no records. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "coalesce(binary(html), X'') AS payload"
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            row
            for batch in batches
            for row_slice in text_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        records = (_format_page_record(date=date, **row) for row in rows)
        for chunk in chunk_by_size(records, len, archive_bytes):
            yield [[format_archive(chunk)]]

    archives = map_partitions(
        _with_original_ids(pages, min_revisit_bytes), build_archives, "archive binary"
    )
    # The text sink writes each row's bytes plus a separator. Using an empty skippable frame keeps the archive valid.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode())
    _add_archive_suffix(
        pages.sparkSession, absolute_path(pages.sparkSession, output_dir)
    )


def _add_archive_suffix(spark: SparkSession, output_dir: str) -> None:
    """Rename the output files from `.txt` to `.warc.zst` on the executors. Retried tasks skip files already renamed."""

    def rename_files(batch: pa.RecordBatch) -> Iterator[list]:
        for file_system, path in map(_resolve_path, batch["path"].to_pylist()):
            with suppress(FileNotFoundError):
                file_system.move(path, f"{path.removesuffix('.txt')}.warc.zst")
        yield [[len(batch)]]

    try:
        _resolve_path(output_dir)
    except (pa.ArrowException, OSError) as error:
        logger.warning("The archives in %s keep the suffix .txt: %s", output_dir, error)
        return
    files = spark.read.load(
        output_dir, "binaryFile", pathGlobFilter="*.txt", ignoreMissingFiles=True
    )
    map_batches(files.select("path"), rename_files, "renamed long").write.format(
        "noop"
    ).mode("append").save()


def _split_into_ranges(
    files: DataFrame, max_record_bytes: int, range_bytes: int
) -> DataFrame:
    """Split archives at frame boundaries by walking frame headers, since a payload may contain the magic number."""

    def compute_splits(batch: pa.RecordBatch) -> Iterator[list]:
        for path, length in zip(batch["path"].to_pylist(), batch["length"].to_pylist()):
            with _open_stream(path) as stream:
                starts = find_split_offsets(stream, max_record_bytes, range_bytes)
            yield [[path] * len(starts), starts, [*starts[1:], length]]

    # Use a fixed partition count, since the size of these rows does not reflect the cost of processing them.
    num_partitions = shuffle_partitions(files.sparkSession)
    return map_batches(
        files, compute_splits, "path string, start long, end long"
    ).repartition(num_partitions, "path", "start")


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`: the id of the page that a row duplicates, or null. Only digests are grouped, never payloads."""
    join_keys = {"page_id": col("page_id"), "digest": unhex(sha2("payload", 256))}
    eligible = pages.filter(F.length("payload") >= min_revisit_bytes)
    digests = materialize(
        eligible.select(*(key.alias(name) for name, key in join_keys.items()))
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = salted_join(
        digests, originals.filter("copies > 1").drop("copies"), ["digest"]
    )
    revisits = materialize(duplicates.filter("NOT page_id <=> original").distinct())
    joined, match_column = left_join_as_struct(
        pages, join_keys, revisits, revisits.count() * estimate_row_bytes(12)
    )
    return joined.withColumn("original", col(match_column)["original"]).drop(
        match_column
    )


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    digest = sha1_label(payload)
    is_revisit = original is not None
    http_head = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(original, digest, date) if is_revisit else None
        ),
        "Page-ID": page_id,
        "Refers-To-Page-ID": original,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(headers, http_head if is_revisit else http_head + payload)


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can refer to an original written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _resolve_path(name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(name.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _open_stream(name: str) -> BinaryIO:
    file_system, path = _resolve_path(name)
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _records_to_columns(name: str, records: list[Record], keep_errors: bool) -> list:
    rows = []
    for record in records:
        if record.error and not keep_errors:
            raise WarcError(f"{name} at byte {record.offset}: {record.error}")
        rows.append(
            (
                name,
                record.offset,
                record.headers,
                record.http_headers,
                record.payload,
                record.error,
            )
        )
    return [list(column) for column in zip(*rows)]
