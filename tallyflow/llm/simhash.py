"""Detect near-duplicate documents using SimHash (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated, then assigned to overlapping shards so that any two within the Hamming radius
share a shard. Each shard is indexed as one BK-tree, or several if it is skewed. The trees are broadcast if their
measured size allows, and shuffle-joined otherwise. Each fingerprint then probes the trees of its shards. Tasks emit
a spanning forest of their matches instead of all pairs, and the connected components of these edges are the clusters.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tallyflow.llm.batches import map_batches, map_texts
from tallyflow.llm.joins import (
    left_join_as_struct,
    find_skewed_groups,
    document_keys,
    keyed_texts,
    salted_join,
    with_part_count,
)
from tallyflow.llm.kernels import bk_trees
from tallyflow.llm.kernels.forests import union_sets
from tallyflow.llm.kernels.ragged import (
    bounded_slices,
    flatten_lists,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    split_words,
    to_lists,
)
from tallyflow.operators.graphs import connected_components
from tallyflow.operators.joins import broadcast_if_fits, estimate_row_bytes
from tallyflow.workspace import materialize

DEFAULT_SHINGLE_WORDS = 4
DEFAULT_RADIUS = 4
DEFAULT_TREE_SIZE = 4096

_BITS = 64
_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_CHUNK_SIZE = 2**18
_TEXTS_PER_CHUNK = 4096
_TARGET_SHARD_SIZE = 256
_MAX_SHARDS_PER_FINGERPRINT = 128


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`. They are computed from the shingles of
    the full ASCII-lowercased text; a text shorter than `shingle_words` is a single shingle. Null text or text without
    words has fingerprint 0, which is matched like any other. Duplicate rows are preserved. `component_id` is null
    only if every id in the cluster is null. Other columns are ignored. Each text is read in full by a single task,
    regardless of length. Empty input returns no rows.
    """
    clustered = _with_representatives(docs, shingle_words, radius, text)
    return clustered.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `cluster_by_simhash` cluster, preserving all columns."""
    keys = document_keys(text)
    clustered = _with_representatives(docs, shingle_words, radius, text)
    is_representative = expr(
        "bool_or(doc_id <=> leader.doc_id AND text_hash = leader.text_hash) AS leads"
    )
    duplicates = materialize(
        clustered.groupBy(*keys)
        .agg(is_representative, F.count("*").alias("rows"))
        .filter("NOT leads OR rows > 1")
    )
    count, has_duplicate_representative = duplicates.agg(
        F.count("*"), bool_or("leads")
    ).first()

    joined, match_col = left_join_as_struct(
        docs, keys, duplicates, count * estimate_row_bytes(6)
    )
    deduplicated = joined.filter(col(match_col).isNull())
    if has_duplicate_representative:
        deduplicated = deduplicated.union(
            joined.filter(col(match_col)["leads"]).dropDuplicates([match_col])
        )
    return deduplicated.drop(match_col)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = DEFAULT_TREE_SIZE
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all pairs within `radius`."""
    if not 0 <= radius < _BITS:
        raise ValueError(f"The radius must be from 0 to {_BITS - 1}")
    masks = build_shard_masks(radius, fingerprints.count())
    shards = F.array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    members = fingerprints.select("fingerprint", explode(shards).alias("shard"))
    members = with_part_count(
        members, find_skewed_groups(members, "shard", tree_size), tree_size
    )
    blocks = members.withColumn(
        "part", pmod(F.hash("fingerprint"), "parts")
    ).repartition("shard", "part")
    blocks = blocks.groupBy("shard", "part", "parts").agg(
        collect_list("fingerprint").alias("values")
    )
    blocks = blocks.filter("parts > 1 OR size(values) > 1")
    trees = materialize(
        map_batches(
            blocks,
            _build_trees,
            "shard long, part int, nodes array<long>, edges array<long>",
        )
    )

    size_bytes = (
        trees.agg(F.sum(estimate_row_bytes(8) + 16 * size("nodes"))).first()[0] or 0
    )
    probes = trees.selectExpr(
        "shard", "explode(sequence(0, part)) AS part", "nodes AS probes"
    )
    searches = probes.join(broadcast_if_fits(trees, size_bytes), ["shard", "part"])
    return map_batches(
        searches,
        lambda batch: _search_trees(batch, radius),
        "fingerprint long, other long",
    )


def build_shard_masks(radius: int, count: int) -> list[int]:
    """Return signed bitmasks such that any two values within `radius` are equal under at least one mask.

    When the bits are partitioned into `radius + k` blocks, such values match on at least `k` blocks. As the
    `count` of values grows, a larger `k` keeps shards small at the cost of more masks.
    """
    k = 1
    while count > _TARGET_SHARD_SIZE * 2 ** (_BITS * k / (radius + k)):
        if comb(radius + k + 1, k + 1) > _MAX_SHARDS_PER_FINGERPRINT:
            break
        k += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, _BITS, radius + k))
        for first_bit in range(radius + k)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def simhash_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute a batch's SimHash fingerprints. A bit is set if it is set in over half of a text's shingle hashes."""
    fingerprints = []
    for start in range(0, len(texts), _TEXTS_PER_CHUNK):
        hashes, counts = _hash_shingles(
            texts[start : start + _TEXTS_PER_CHUNK], shingle_words
        )
        bin_offsets = element_row_indices(lengths_to_offsets(counts)) * 256
        hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(counts))
            for byte in hash_bytes
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
        )
        fingerprints.append(
            np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view("<i8")
        )
    return pa.array(np.concatenate(fingerprints))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count for each text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    joined = (
        pc.binary_join(to_lists(words, offsets[[0, -1]]), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(np.diff(offsets), shingle_words)
    counts = np.diff(offsets) - widths + (widths > 0)
    first_word_idx = concat_ranges(offsets[:-1], counts)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, counts)] - 1
    shingles = map(joined.__getitem__, map(slice, starts.data, ends.data))
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
        ),
        counts,
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int, text: str
) -> DataFrame:
    """Return each row's keys and fingerprint, with the keys of its cluster representative in `leader`."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint = map_texts(
        lambda texts: simhash_texts(texts, shingle_words), "long", "text"
    )
    hashed = materialize(
        keyed_texts(docs, text).select(
            "doc_id", "text_hash", fingerprint.alias("fingerprint")
        )
    )
    min_doc_key = F.min(
        struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    )
    distinct_fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(min_doc_key.alias("first"))
    )

    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), radius)
    )
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    representative_lookup = salted_join(
        labelled.drop("first"), representatives, ["component"]
    ).drop("component")
    return salted_join(hashed, representative_lookup, ["fingerprint"])


def _to_uint64_arrays(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = flatten_lists(lists)
    return values.to_numpy().view(np.uint64), offsets


def _build_trees(batch: pa.RecordBatch) -> Iterator[list]:
    for rows in bounded_slices(batch["values"].value_lengths().to_numpy(), _CHUNK_SIZE):
        values, offsets = _to_uint64_arrays(batch["values"][rows])
        arrays = (
            to_lists(array.view(np.int64), offsets)
            for array in bk_trees.build(values, offsets)
        )
        yield [batch["shard"][rows], batch["part"][rows], *arrays]


def _search_trees(batch: pa.RecordBatch, radius: int) -> Iterator[list]:
    sizes = (
        batch["nodes"].value_lengths().to_numpy()
        + batch["probes"].value_lengths().to_numpy()
    )
    for rows in bounded_slices(sizes, _CHUNK_SIZE):
        (nodes, offsets), (edges, _) = _to_uint64_arrays(
            batch["nodes"][rows]
        ), _to_uint64_arrays(batch["edges"][rows])
        probes, probe_offsets = _to_uint64_arrays(batch["probes"][rows])
        values, inverse_idx = np.unique(
            np.concatenate([nodes, probes]).view(np.int64), return_inverse=True
        )
        roots = np.arange(len(values))
        for probe_idx, node_idx in bk_trees.search(
            nodes, edges, offsets, probes, element_row_indices(probe_offsets), radius
        ):
            union_sets(
                roots, inverse_idx[len(nodes) + probe_idx], inverse_idx[node_idx]
            )
        is_non_root = roots != np.arange(len(values))
        yield [values[is_non_root], values[roots[is_non_root]]]
