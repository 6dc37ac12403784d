"""Parquet streaming sources for reading a landing directory or replaying a table."""

import math
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyflow.sources.folders import Version, VersionedFolder, hadoop_path, list_names

# By default, Spark silently skips files more than a week older than the latest file it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "3650000d"}
_BATCH_LIMIT = {"maxBytesPerTrigger": str(8 * 1024**3)}


def file_stream(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> DataStreamReader:
    """Return a stream reader with no file age limit and an 8 GB limit per trigger, unless `options` overrides them."""
    options = options or {}
    has_limit = any(name.lower().endswith("pertrigger") for name in options)
    return spark.readStream.options(
        **{**_NO_FILE_AGE_LIMIT, **({} if has_limit else _BATCH_LIMIT), **options}
    )


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, oldest first."""
    return file_stream(spark, options).schema(schema).parquet(path)


def replay(
    spark: SparkSession,
    path: str,
    schema: str,
    scratch: str,
    num_batches: int = 3,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replay a Parquet table in roughly `num_batches` micro-batches, for a backfill or a test run.

    A file cannot span micro-batches, so a table with too few files is first split into smaller files in `scratch`,
    preserving row order. A copy from an earlier run is reused. Tables with enough files are streamed in place.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        staging = VersionedFolder(spark, scratch)
        path = (
            staging.find("split") or _split(df, staging, pieces=4 * num_batches)
        ).path
        df = spark.read.schema(schema).parquet(path)
    rate_limit = {
        "maxFilesPerTrigger": str(math.ceil(len(df.inputFiles()) / num_batches))
    }
    return read_feed(spark, path, schema, {**rate_limit, **(options or {})})


def _split(df: DataFrame, staging: VersionedFolder, pieces: int) -> Version:
    """Write `df` to `staging` as roughly `pieces` files.

    File streams are ordered by modification time, so the times are set in file name order. Object stores ignore this.
    """
    with staging.new_version("split", is_whole=True) as version:
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / pieces)).parquet(
            version.path
        )
        for mtime_ms, name in enumerate(
            sorted(list_names(staging.spark, version.path)), time.time_ns() // 1_000_000
        ):
            fs, path = hadoop_path(staging.spark, f"{version.path}/{name}")
            fs.setTimes(path, mtime_ms, -1)
    return version
