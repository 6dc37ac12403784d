"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

Only documents longer than a sequence are split. Spark counts the pieces by length, a linear program over
that small histogram chooses which lengths share a sequence, and each piece is assigned to a sequence by its
rank among pieces of the same length.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    repeat,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyflow.llm.batches import map_batches, text_or_empty, text_slices
from tallyflow.llm.kernels.cutting_stock import plan_patterns
from tallyflow.llm.kernels.memo import TOKEN
from tallyflow.llm.kernels.ragged import (
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    to_binary,
)
from tallyflow.llm.kernels.tokens import BatchTokenizer
from tallyflow.llm.workers import get_stage_cached
from tallyflow.operators.joins import broadcast_if_fits, estimate_row_bytes
from tallyflow.workspace import materialize

DEFAULT_CAPACITY = 4096

# Lengths are rounded up to at most this many distinct sizes. Each size is one row of the linear program.
_MAX_DISTINCT_SIZES = 512
# Each bucket is ranked by a single task, so cap its size both as a fraction of all pieces and as a row count.
_BUCKET_SHARE, _MOST_PER_BUCKET = 1 / 1024, 20_000


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = DEFAULT_CAPACITY,
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text with a `tokenizers` file, append `end_id`, and split every `capacity` tokens.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` and its `ids` as little-endian 32-bit integers.
    Null or empty text yields one piece with only `end_id`. Every row is a document, including duplicate rows and
    rows with a null id. Other columns are ignored. Each text is read in full by one task, however long it is.
    Empty input returns no rows.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[list]:
        for rows in text_slices(batch["text"]):
            ids, offsets = get_stage_cached(BatchTokenizer, tokenizer_json.value).ids(
                batch["text"][rows]
            )
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = element_row_indices(lengths_to_offsets(piece_counts))
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            binary_ids = to_binary(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            yield [
                batch["doc_id"][rows].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                binary_ids,
            ]

    texts = docs.select(col("doc_id").cast("long"), text_or_empty(text).alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Add or replace each piece's `sequence_id` and its `offset` in that sequence. Both are zero-based, without gaps.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. All other columns go through two
    shuffles, so drop `ids` first if only the layout is needed. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = pieces.sparkSession
    scaled_capacity = min(capacity, _MAX_DISTINCT_SIZES)
    size = when(
        col("length").between(1, capacity),
        ceil(col("length") * scaled_capacity / capacity),
    )
    sized_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"), size.alias("size")
        )
    )
    histogram = dict(sized_pieces.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: there are at most a few patterns per size, so the slot table is bounded for any corpus.
    assigned = _rank(sized_pieces, histogram, scaled_capacity).join(
        broadcast(_plan_slots(spark, histogram, scaled_capacity)), "size"
    )
    assigned = assigned.filter("rank >= first_rank AND rank < end_rank")
    assigned = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("size"), "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum("piece.length").over(cumulative_window) - col("piece.length")
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, its unpadded length as `tokens`, and its `piece_lengths`.

    `packed` is the output of `pack_pieces` and must still contain `ids`. Other columns are ignored. Empty input
    returns no rows.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    num_pad_tokens = (padded_length(col("tokens"), capacity) - col("tokens")).cast(
        "int"
    )
    padding = unhex(repeat(lit(TOKEN.type(pad_id).tobytes().hex()), num_pad_tokens))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "tokens",
        col("pieces.length").alias("piece_lengths"),
    )


def padded_length(num_tokens: Column, capacity: int = DEFAULT_CAPACITY) -> Column:
    """Return the sequence length after padding: `num_tokens` if it is a power of two, otherwise `capacity`."""
    return when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)


def _rank(
    sized_pieces: DataFrame, histogram: dict[int, int], scaled_capacity: int
) -> DataFrame:
    """Rank the pieces of each size from 0. To avoid skew, common sizes are ranked per bucket and then offset."""
    max_per_bucket = min(
        int(sum(histogram.values()) * _BUCKET_SHARE) + 1, _MOST_PER_BUCKET
    )
    bucket_counts = [
        histogram.get(size, 0) // max_per_bucket + 1
        for size in range(scaled_capacity + 1)
    ]
    salted = sized_pieces.withColumn("draw", xxhash64("piece"))
    salted = salted.withColumn(
        "bucket",
        expr(f"pmod(draw, array({', '.join(map(str, bucket_counts))})[int(size)])"),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("bucket")
    ) - col("count")
    offsets = (
        salted.groupBy("size", "bucket")
        .count()
        .select("size", "bucket", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("size", "bucket").orderBy("draw")) - 1
    )
    with_offsets = salted.join(
        broadcast_if_fits(offsets, sum(bucket_counts) * estimate_row_bytes(3)),
        ["size", "bucket"],
    )
    return with_offsets.select(
        "piece", "size", (col("earlier") + rank_in_bucket).alias("rank")
    )


def _plan_slots(
    spark: SparkSession, histogram: dict[int, int], scaled_capacity: int
) -> DataFrame:
    """Map each size's rank ranges to ranges of sequences, with the number of pieces per sequence."""
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    slots, first_ranks, first_sequence = [], np.zeros_like(demand), 0
    for pattern, num_sequences in plan_patterns(sizes, demand, scaled_capacity):
        end_ranks = first_ranks + num_sequences * pattern
        slots += [
            (sizes[i], first_ranks[i], end_ranks[i], pattern[i], first_sequence)
            for i in np.flatnonzero(pattern)
        ]
        first_ranks, first_sequence = end_ranks, first_sequence + num_sequences
    columns = ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"]
    return spark.createDataFrame(
        pa.table(list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns)
    )
