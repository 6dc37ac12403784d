"""Helpers for running vectorised kernels on executors in size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.functions.columns import ColumnOrName, as_column
from tallyflow.llm.kernels.ragged import bounded_slices, run_offsets
from tallyflow.llm.workers import evict_other_stages, release_unused_memory

# The kernels use tens of bytes of memory per byte of text, and Spark's batches can be many megabytes.
MAX_TEXT_SLICE_BYTES = 2 * 1024 * 1024

# Several copies of each batch are held off-heap on the executor. This limit is just under four text slices.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def text_or_empty(text: ColumnOrName) -> Column:
    """Normalise text for all operators: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def preserve_nulls(text: ColumnOrName, transformed: Column) -> Column:
    """Return `transformed`, or null where the original `text` is null."""
    return when(as_column(text).isNotNull(), transformed)


def text_slices(
    texts: pa.Array, max_bytes: int = MAX_TEXT_SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of at most `max_bytes`. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: ColumnOrName,
    *extra_cols: Column,
) -> Column:
    """Apply `func` as an Arrow UDF to size-limited slices of `text` and `extra_cols`. Null text is passed as empty."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = text_slices(arrays[0])
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    return map_arrays(apply_in_slices, return_type, text_or_empty(text), *extra_cols)


def map_arrays(
    func: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply `func` as an Arrow UDF to whole batches of `columns`."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        evict_other_stages()
        result = func(*arrays)
        release_unused_memory()
        return result

    _configure_workers(SparkSession.active())
    return arrow_udf(process_batch, return_type)(*columns)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield lists with one array per column of the DDL `schema`."""
    _configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        evict_other_stages()
        yield from (pa.record_batch(arrays, arrow_schema) for arrays in func(batches))
        release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[list]], schema: str
) -> DataFrame:
    """Like `map_partitions`, but call `func` once per batch."""
    return map_partitions(
        df,
        lambda batches: (arrays for batch in batches for arrays in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Like `map_partitions`, but per integer key. Each group is streamed in `order_by` order, not materialised."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        keyed_batches = (
            (batch[key_col][start].as_py(), batch[start:stop])
            for batch in batches
            for start, stop in pairwise(run_offsets(batch[key_col].to_numpy()))
        )
        for key, group in groupby(keyed_batches, itemgetter(0)):
            yield from func(key, map(itemgetter(1), group))

    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col, *order_by),
        process_groups,
        schema,
    )


def _configure_workers(spark: SparkSession) -> None:
    """Set the Arrow batch byte limit if it is unset, and add this package to the PYTHONPATH of local workers."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    # Local workers do not inherit `sys.path`. On a cluster, the package is distributed with `--py-files`.
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and project_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])
