"""Deduplicate lines across documents by probing a sharded minimal perfect hash.

A line is identified by the 128-bit hash of its key. Spark counts the distinct documents per hash. For the shared
lines, each shard builds a perfect hash over one half of the hash; its slots index arrays holding the other half as
a fingerprint, the document count and the first document id. Line text is never joined or shuffled.

If the shards are small enough to broadcast, they are probed map-side. Otherwise only the hashes are shuffled to
their shards, and the indices of the lines to drop are joined back. Both strategies return the same rows.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallyflow.llm.batches import map_batches, map_texts, preserve_nulls, text_slices
from tallyflow.llm.joins import (
    left_join_as_struct,
    document_keys,
    keyed_texts,
    unique_column_name,
)
from tallyflow.llm.kernels.hashing import hash128, mix
from tallyflow.llm.kernels.perfect_hash import PerfectHash
from tallyflow.llm.kernels.ragged import (
    flatten_lists,
    lengths_to_offsets,
    element_row_indices,
    to_lists,
)
from tallyflow.operators.joins import (
    broadcast_if_fits,
    fits_broadcast,
    estimate_row_bytes,
)
from tallyflow.workspace import materialize

_WHITE_SPACE = " \t\n\v\f\r"
# Fingerprint, document count, document id and perfect hash overhead.
_BYTES_PER_KEY = 8 + 4 + 8 + 1
_PROBES_PER_SHARD_KEY = 4
_RESULT_SCHEMA = "struct<text: string, n_lines: long, n_dropped: long>"


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    shard_keys: int = 250_000,
    text: str = "text",
) -> DataFrame:
    """Remove shared lines from each text, and add `n_lines` (the original line count) and `n_dropped`.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least `min_chars`
    code points and occurs in at least `min_documents` documents, its lines are dropped from every document except
    the one with the smallest `doc_id`. Each shard holds about `shard_keys` keys.

    All rows are preserved. Null or empty text counts as one empty line and is unchanged. Rows with the same id count
    as one document. Rows with a null id are not counted, but lines shared by other documents are dropped from them.
    Other columns pass through, except that existing `n_lines` and `n_dropped` columns are replaced. Each text is
    read in full by one task, however long it is. Empty input returns no rows.
    """
    lines = _hashed_lines(docs, min_chars, text)
    by_key = lines.filter("doc_id IS NOT NULL").groupBy("hash", "fingerprint")
    doc_counts = by_key.agg(
        count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first_doc")
    )
    shared_lines = materialize(doc_counts.filter(col("documents") >= min_documents))
    num_keys = shared_lines.count()
    num_shards = num_keys // shard_keys + 1
    shard_id = pmod("hash", lit(num_shards))
    shards = (
        shared_lines.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(_build_shard, "shard long, arrays binary")
    )

    if fits_broadcast(docs.sparkSession, num_keys * _BYTES_PER_KEY):
        df, result, temp_col = (
            docs,
            _probe_broadcast_shards(shards, num_shards, min_chars, text),
            unique_column_name(docs, "found"),
        )
    else:
        lines_to_drop = _probe_shuffled_shards(
            lines.withColumn("shard", shard_id), shards, num_shards, shard_keys
        )
        size_bytes = (
            lines_to_drop.agg(F.sum(estimate_row_bytes(4) + 8 * size("lines"))).first()[
                0
            ]
            or 0
        )
        df, temp_col = left_join_as_struct(
            docs, document_keys(text), lines_to_drop, size_bytes
        )
        result = map_texts(
            _drop_lines_by_index, _RESULT_SCHEMA, text, col(temp_col)["lines"]
        )
    count_cols = {name: col(temp_col)[name] for name in ("n_lines", "n_dropped")}
    output_cols = {text: preserve_nulls(text, col(temp_col)["text"]), **count_cols}
    return df.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)


@dataclass(frozen=True)
class LineShard:
    """One shard of the shared-line index, with its arrays ordered by perfect hash slot."""

    slots: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray
    first_docs: np.ndarray

    @classmethod
    def build(cls, keys: pa.Table) -> "LineShard":
        fingerprints = keys["fingerprint"].to_numpy()
        slot_keys = _slot_keys(keys["hash"].to_numpy(), fingerprints)
        perfect_hash = PerfectHash.build(slot_keys)
        order = np.argsort(perfect_hash.slots(slot_keys))
        doc_counts = np.minimum(
            keys["documents"].to_numpy(), np.iinfo(np.uint32).max
        ).astype(np.uint32)
        return cls(
            perfect_hash,
            fingerprints[order],
            doc_counts[order],
            keys["first_doc"].to_numpy()[order],
        )

    def probe(
        self, hashes: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's document count (0 if it is not in the shard) and first document id."""
        slots = self.slots.slots(_slot_keys(hashes, fingerprints))
        is_match = (slots >= 0) & (self.fingerprints[slots] == fingerprints)
        return np.where(is_match, self.documents[slots], 0), self.first_docs[slots]

    def drops(
        self, hashes: np.ndarray, fingerprints: np.ndarray, doc_ids: pa.Array
    ) -> np.ndarray:
        """Return a mask of the lines to drop: shared lines outside the first document that contains them."""
        doc_counts, first_docs = self.probe(hashes, fingerprints)
        return (doc_counts > 0) & np.asarray(
            pc.not_equal(doc_ids, first_docs).fill_null(True), bool
        )


def _slot_keys(hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Mix in the fingerprints to restore entropy, since a shard's hashes are all equal modulo the shard count."""
    return hashes.view(np.uint64) ^ mix(fingerprints.view(np.uint64))


def _build_shard(keys: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": keys["shard"][:1], "arrays": [pickle.dumps(LineShard.build(keys))]}
    )


class _Lines:
    """The flattened lines of a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.lines, self.offsets = flatten_lists(pc.split_pattern(texts, "\n"))
        self.rows = element_row_indices(self.offsets)

    def hashed(self, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions and both hash halves of the lines whose keys have at least `min_chars` code points."""
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, _WHITE_SPACE))
        positions = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        return positions, *hash128(keys.take(positions))

    def without(self, positions: np.ndarray) -> pa.Array:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[positions] = False
        kept_offsets = lengths_to_offsets(keep_mask)[self.offsets]
        line_counts = np.diff(self.offsets)
        texts = pc.binary_join(
            to_lists(self.lines.filter(keep_mask), kept_offsets), "\n"
        )
        dropped_counts = line_counts - np.diff(kept_offsets)
        return pa.StructArray.from_arrays(
            [texts, line_counts, dropped_counts], ["text", "n_lines", "n_dropped"]
        )


def _hashed_lines(docs: DataFrame, min_chars: int, text: str) -> DataFrame:
    def hash_lines(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk in (batch[rows] for rows in text_slices(batch["text"])):
            lines = _Lines(chunk["text"])
            positions, *hash_halves = lines.hashed(min_chars)
            rows = lines.rows[positions]
            yield [
                chunk["doc_id"].take(rows),
                chunk["text_hash"].take(rows),
                positions - lines.offsets[rows],
                *hash_halves,
            ]

    schema = "doc_id long, text_hash int, line long, hash long, fingerprint long"
    return map_batches(keyed_texts(docs, text), hash_lines, schema)


def _probe_broadcast_shards(
    shards: DataFrame, num_shards: int, min_chars: int, text: str
) -> Column:
    """Build a column of texts with shared lines removed. The shards must be small enough to broadcast."""
    shards_by_id = {
        shard_id: pickle.loads(serialized) for shard_id, serialized in shards.collect()
    }
    broadcast_shards = shards.sparkSession.sparkContext.broadcast(shards_by_id)

    def drop_shared(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        lines = _Lines(texts)
        positions, hashes, fingerprints = lines.hashed(min_chars)
        drop_mask = np.zeros(len(positions), bool)
        for shard_id, shard in broadcast_shards.value.items():
            in_shard = hashes % num_shards == shard_id
            drop_mask[in_shard] = shard.drops(
                hashes[in_shard],
                fingerprints[in_shard],
                doc_ids.take(lines.rows[positions[in_shard]]),
            )
        return lines.without(positions[drop_mask])

    return map_texts(drop_shared, _RESULT_SCHEMA, text, col("doc_id").cast("long"))


def _probe_shuffled_shards(
    lines: DataFrame, shards: DataFrame, num_shards: int, shard_keys: int
) -> DataFrame:
    """Return the `lines` to drop per document. Heavily probed shards are replicated to handle skew from hot keys."""
    lines = materialize(lines)
    num_replicas = ceil(count("*") / (_PROBES_PER_SHARD_KEY * shard_keys)).alias(
        "copies"
    )
    replica_counts = broadcast_if_fits(
        lines.groupBy("shard").agg(num_replicas), num_shards * estimate_row_bytes(2)
    )
    probes = lines.join(replica_counts, "shard").withColumn(
        "copy", pmod(xxhash64("doc_id", "text_hash", "line"), "copies")
    )
    replicas = shards.join(replica_counts, "shard").select(
        "shard", "arrays", expr("explode(sequence(0L, copies - 1)) AS copy")
    )

    def probe(probe_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probe_rows), bool)
        if len(probe_rows) and len(shard_rows):
            shard = pickle.loads(shard_rows["arrays"][0].as_py())
            drop_mask = shard.drops(
                probe_rows["hash"].to_numpy(),
                probe_rows["fingerprint"].to_numpy(),
                probe_rows["doc_id"],
            )
        return probe_rows.filter(drop_mask).select(["doc_id", "text_hash", "line"])

    cogrouped = probes.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    lines_to_drop = cogrouped.applyInArrow(
        probe, "doc_id long, text_hash int, line long"
    )
    return materialize(
        lines_to_drop.groupBy("doc_id", "text_hash").agg(
            collect_set("line").alias("lines")
        )
    )


def _drop_lines_by_index(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    lines, (line_indices, offsets) = _Lines(texts), flatten_lists(numbers)
    return lines.without(
        lines.offsets[element_row_indices(offsets)] + line_indices.to_numpy()
    )
