"""Texts tokenized once and stored as integers, for reuse in training and scoring any number of language models.

Text is split on ASCII whitespace, A-Z is lowercased, and one end-of-text token is appended.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tallyflow.llm import exchange
from tallyflow.llm.batches import map_partitions, text_or_empty, text_slices
from tallyflow.llm.exchange import Batches, pack, unpack
from tallyflow.llm.kernels.ngrams import Codebook, TokenBlock
from tallyflow.llm.kernels.ragged import chunk_by_size
from tallyflow.session import session_settings
from tallyflow.workspace import materialize


@dataclass(frozen=True)
class TokenizedTexts:
    """Materialized `blocks` of about a million tokens each. Texts are never split: a longer one gets its own block.

    Each row has a `block` id, the `doc_ids`, their token count (`tokens`), their distinct `words` with counts, and each
    token's index into those words (`places`). Materializing ensures all stages see the same blocks despite retries.
    """

    blocks: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, text: str = "text") -> "TokenizedTexts":
        """Eagerly tokenize `docs`, reading `doc_id` and the text column in a single pass.

        Null text is treated as empty and yields only the end-of-text token. Null and duplicate ids are preserved,
        other columns are dropped, and an empty DataFrame produces no blocks.
        """
        texts = docs.select(
            col("doc_id").cast("long"), text_or_empty(text).alias("text")
        )
        blocks = map_partitions(
            texts,
            _serialize_blocks,
            "doc_ids array<long>, tokens long, words binary, places binary",
        )
        with session_settings(
            docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            return cls(
                materialize(blocks.withColumn("block", monotonically_increasing_id()))
            )

    @cached_property
    def tokens(self) -> int:
        return self.blocks.agg(F.sum("tokens")).first()[0] or 0

    def __add__(self, other: "TokenizedTexts") -> "TokenizedTexts":
        """Return the lazy union of both sets of texts, renumbering blocks to keep their ids unique."""
        left, right = (
            corpus.blocks.withColumn("block", 2 * col("block") + i)
            for i, corpus in enumerate((self, other))
        )
        return TokenizedTexts(left.union(right))


def iter_block_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Iterate over `TokenizedTexts.blocks` in single-row batches, so only one block is deserialized at a time."""
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def read_word_counts(
    row: pa.RecordBatch, codebook: Codebook
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of a stored block's distinct words, as a single-column matrix, and their counts."""
    hashes, counts = unpack(row["words"], 2)[0].T
    return codebook.shorten(hashes)[:, None], counts


def read_block(row: pa.RecordBatch, codebook: Codebook) -> TokenBlock:
    return TokenBlock(
        read_word_counts(row, codebook)[0].ravel(), unpack(row["places"], 1)[0].ravel()
    )


def _serialize_blocks(batches: Batches) -> Iterator[list]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )
    # Copy the ids; a zero-copy slice would keep the texts of the whole batch in memory.
    tokenized = (
        (batch["doc_id"].take(np.arange(len(batch))), TokenBlock.of(batch["text"]))
        for batch in slices
    )
    for chunk in chunk_by_size(
        tokenized, lambda item: len(item[1].places), exchange.KEY_BATCH_SIZE
    ):
        ids, blocks = zip(*chunk)
        ids, (words, word_indices) = pa.concat_arrays(ids), TokenBlock.joined(blocks)
        word_counts = np.column_stack([words, np.bincount(word_indices)])
        packed_columns = (
            pack(matrix, [0, len(matrix)])
            for matrix in (word_counts, word_indices[:, None])
        )
        yield [
            pa.ListArray.from_arrays([0, len(ids)], ids),
            [len(word_indices)],
            *packed_columns,
        ]
