"""Remove long repeated byte strings using a distributed suffix sort with hash-based comparisons.

Only the first `min_bytes` of a suffix, its *window*, are compared. Equal windows have the same *anchor* (minimizer),
the short substring with the minimum hash, so suffixes are bucketed by anchor and each bucket is sorted independently.
Consecutive suffixes usually share an anchor and are shuffled together as one *stretch* of text.

1. Count the anchors. Text whose anchor occurs only once cannot repeat and is filtered out before bucketing.
2. Split skewed buckets on progressively longer substrings that equal windows must share, until every bucket is small.
3. Mergesort the suffixes in each bucket. Comparisons binary-search prefix hashes for the longest common prefix,
   and the result is verified against the raw bytes. Adjacent equal windows are the repeats.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tallyflow.llm.batches import map_batches, map_texts, preserve_nulls
from tallyflow.llm.joins import (
    left_join_as_struct,
    find_skewed_groups,
    document_keys,
    keyed_texts,
    with_part_count,
)
from tallyflow.llm.kernels.ragged import (
    bounded_slices,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    run_offsets,
    to_binary,
)
from tallyflow.llm.kernels.suffixes import PrefixHashes, SuffixSorter, anchor_positions
from tallyflow.operators.joins import estimate_row_bytes
from tallyflow.operators.skew import HotKeys
from tallyflow.workspace import materialize

DEFAULT_MIN_BYTES = 200
DEFAULT_BUCKET_STRETCHES = 4096

_MIN_BYTES_UPPER_BOUND = 2**16
_ANCHOR_BYTES = 32
_BATCH_BYTES = 2**18
_SUFFIX_BATCH_SIZE = 2**16
_BAND_SPLIT_FACTOR = 4
_DOCUMENT_KEYS = ("doc_id", "text_hash")
_ANCHOR_SCHEMA = "doc_id long, text_hash int, start long, length int, anchor long"
_STRETCH_SCHEMA = f"{_ANCHOR_SCHEMA}, lead int, text binary"
_SPAN_SCHEMA = "doc_id long, text_hash int, start long, end long"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = DEFAULT_MIN_BYTES,
    bucket_stretches: int = DEFAULT_BUCKET_STRETCHES,
    text: str = "text",
) -> DataFrame:
    """Add `removed` (maximal repeated byte spans with `start` and exclusive `end`) and `kept` (the remaining bytes).

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs elsewhere in the same
    or another text. All occurrences are removed, including overlapping ones; matches never cross texts. A span may
    split a character, so `kept` is binary. Each bucket holds at most `bucket_stretches` stretches.

    All rows are preserved, and null text is treated as empty. Duplicate rows count as repeats, and ids may be null.
    Other columns pass through, but existing `removed` and `kept` columns are overwritten. Each text is read in full
    by a single task, regardless of length. Empty input returns no rows.
    """
    with_spans, match_col = _with_repeats(docs, min_bytes, bucket_stretches, text)
    removed = coalesce(col(match_col)["spans"], array())
    return with_spans.withColumns(
        {
            "removed": removed,
            "kept": map_texts(_remove_byte_spans, "binary", text, removed),
        }
    ).drop(match_col)


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = DEFAULT_MIN_BYTES, text: str = "text"
) -> DataFrame:
    """Remove the spans found by `remove_repeats` from each text, including any partially covered characters.

    All rows, null texts and other columns are preserved.
    """
    with_spans, match_col = _with_repeats(
        docs, min_bytes, DEFAULT_BUCKET_STRETCHES, text
    )
    cleaned_text = map_texts(
        _remove_character_spans, "string", text, col(match_col)["spans"]
    )
    return with_spans.withColumn(text, preserve_nulls(text, cleaned_text)).drop(
        match_col
    )


def _with_repeats(
    docs: DataFrame, min_bytes: int, bucket_stretches: int, text: str
) -> tuple[DataFrame, str]:
    """Join each document to its repeated `spans`. Return the DataFrame and the name of the added struct column."""
    if not 1 <= min_bytes <= _MIN_BYTES_UPPER_BOUND or bucket_stretches < 2:
        raise ValueError(
            f"Repeats must have 1 to {_MIN_BYTES_UPPER_BOUND} bytes, and a bucket at least two stretches"
        )
    texts = keyed_texts(docs, text)
    full_texts = texts.select(
        *_DOCUMENT_KEYS, lit(0).cast("long").alias("start"), col("text").cast("binary")
    )
    candidates, match_col = _with_spans(
        texts, _spans_of_shared_anchors(full_texts, min_bytes), "text"
    )
    passages = candidates.select(
        *_DOCUMENT_KEYS, col("text").cast("binary"), inline(col(match_col)["spans"])
    )
    passages = passages.selectExpr(
        *_DOCUMENT_KEYS,
        "start",
        "substring(text, int(start) + 1, int(end - start)) AS text",
    )

    extracted = materialize(
        map_batches(
            passages, partial(_extract_stretches, min_bytes=min_bytes), _STRETCH_SCHEMA
        )
    )
    stretches, duplicate_spans = _split_skewed_buckets(
        extracted.filter("anchor IS NOT NULL").drop("length"),
        min_bytes,
        bucket_stretches,
    )
    duplicate_spans.append(
        extracted.filter("anchor IS NULL").selectExpr(
            *_DOCUMENT_KEYS, "start", "start + length AS end"
        )
    )
    members = collect_list(struct(*_DOCUMENT_KEYS, "start", "lead", "text")).alias(
        "stretches"
    )
    buckets = (
        stretches.repartition("anchor")
        .groupBy("anchor")
        .agg(members)
        .filter("size(stretches) > 1")
    )
    repeated_spans = map_batches(
        buckets,
        lambda batch: _sort_buckets(batch["stretches"], min_bytes),
        _SPAN_SCHEMA,
    )
    return _with_spans(
        docs, reduce(DataFrame.union, duplicate_spans, repeated_spans), text
    )


def _spans_of_shared_anchors(passages: DataFrame, min_bytes: int) -> DataFrame:
    anchors = materialize(
        map_batches(
            passages, partial(_list_anchors, min_bytes=min_bytes), _ANCHOR_SCHEMA
        )
    )
    shared_anchors = materialize(anchors.groupBy("anchor").count().filter("count > 1"))
    candidates = HotKeys.find(shared_anchors, ["anchor"], weight="count").join(
        anchors, shared_anchors.drop("count")
    )
    return candidates.selectExpr(*_DOCUMENT_KEYS, "start", "start + length AS end")


def _with_spans(docs: DataFrame, spans: DataFrame, text: str) -> tuple[DataFrame, str]:
    """Merge overlapping or adjacent `spans` and join them to each document as a list."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opening",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    runs = with_run_starts.withColumn(
        "start", F.max("opening").over(doc_window)
    ).groupBy(*_DOCUMENT_KEYS, "start")
    sorted_spans = array_sort(collect_list(struct("start", "end"))).alias("spans")
    merged = materialize(
        runs.agg(F.max("end").alias("end")).groupBy(*_DOCUMENT_KEYS).agg(sorted_spans)
    )
    size_bytes = (
        merged.agg(F.sum(estimate_row_bytes(6) + 32 * size("spans"))).first()[0] or 0
    )
    return left_join_as_struct(docs, document_keys(text), merged, size_bytes)


def _list_anchors(passages: pa.RecordBatch, min_bytes: int) -> Iterator[list]:
    """Yield the document keys, start, length and anchor hash of each stretch."""
    data, offsets = flatten_bytes(passages["text"])
    for anchors, starts, lengths, _ in _find_stretches(data, offsets, min_bytes):
        yield [*_to_document_positions(passages, offsets, starts), lengths, anchors]


def _extract_stretches(passages: pa.RecordBatch, min_bytes: int) -> Iterator[list]:
    """Yield the `_list_anchors` columns plus each stretch's anchor offset (`lead`) and text.

    Identical stretches that occur close together are deduplicated. The spans they cover are known repeats
    and are emitted as rows with a null anchor.
    """
    data, offsets = flatten_bytes(passages["text"])
    for anchors, positions, lengths, anchor_offsets in _find_stretches(
        data, offsets, min_bytes
    ):
        texts = to_binary(
            data[concat_ranges(positions, lengths)], lengths_to_offsets(lengths)
        ).dictionary_encode()
        _, unique_idx, counts = np.unique(
            texts.indices, return_index=True, return_counts=True
        )
        yield [
            *_to_document_positions(passages, offsets, positions[unique_idx]),
            lengths[unique_idx],
            anchors[unique_idx],
            anchor_offsets[unique_idx],
            texts.dictionary,
        ]

        is_duplicate = counts[texts.indices.to_numpy()] > 1
        starts = positions[is_duplicate]
        ends = (positions + lengths)[is_duplicate]
        runs = run_offsets(np.cumsum(starts >= np.roll(ends, 1)))
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]
        yield [
            *_to_document_positions(passages, offsets, starts),
            ends - starts,
            *[pa.nulls(len(starts))] * 3,
        ]


def _to_document_positions(
    passages: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> list:
    """Map byte positions in a batch to document keys and offsets within each document's text."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    starts = passages["start"].to_numpy()[rows] + positions - offsets[rows]
    return [*(passages[name].take(rows) for name in _DOCUMENT_KEYS), starts]


def _find_stretches(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor hash, start, length and anchor offset of each stretch, one block of windows at a time."""
    anchor_bytes = min(_ANCHOR_BYTES, (min_bytes + 1) // 2)
    # Each text has a range of valid window starts, followed by a tail too short for a full window.
    bounds = np.column_stack(
        [offsets[:-1], np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])]
    ).ravel()
    for base in range(0, len(data) - min_bytes + 1, _BATCH_BYTES):
        hashes = PrefixHashes(data[base : base + _BATCH_BYTES + min_bytes - 1]).of_all(
            anchor_bytes
        )
        anchors = anchor_positions(hashes, min_bytes - anchor_bytes + 1)
        edges = np.union1d(
            run_offsets(anchors),
            bounds[(bounds > base) & (bounds < base + len(anchors))] - base,
        )
        is_valid = np.searchsorted(bounds, base + edges[:-1], "right") % 2 == 1
        starts = edges[:-1][is_valid]
        lengths = np.diff(edges)[is_valid] + min_bytes - 1
        for chunk in bounded_slices(lengths, 8 * _BATCH_BYTES):
            anchor_idx = anchors[starts[chunk]]
            yield hashes[anchor_idx].view(np.int64), base + starts[chunk], lengths[
                chunk
            ], anchor_idx - starts[chunk]


def _split_skewed_buckets(
    stretches: DataFrame, min_bytes: int, limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return stretches rebucketed to at most `limit` per anchor, and the spans of duplicates merged while splitting."""
    within_limit = []
    duplicate_spans = []
    width = min_bytes
    while (skewed_groups := find_skewed_groups(stretches, "anchor", limit)) is not None:
        with_parts = with_part_count(stretches, skewed_groups, limit)
        within_limit.append(with_parts.filter("parts = 1").drop("parts"))
        salt = pmod(xxhash64(*_DOCUMENT_KEYS, "start"), "parts").alias("part")
        locations = array_sort(collect_set(struct(*_DOCUMENT_KEYS, "start"))).alias(
            "places"
        )
        grouped = with_parts.filter("parts > 1").groupBy("anchor", "lead", "text", salt)
        merged = materialize(grouped.agg(locations, count("*").alias("copies")))

        duplicates = merged.filter("copies > 1").select(
            length("text").alias("length"), inline("places")
        )
        duplicate_spans.append(
            duplicates.selectExpr(*_DOCUMENT_KEYS, "start", "start + length AS end")
        )
        width = max(width // _BAND_SPLIT_FACTOR, 1)
        representatives = merged.select(
            "anchor", "lead", "text", inline(F.slice("places", 1, 1))
        )
        stretches = materialize(_split_into_bands(representatives, min_bytes, width))
    return reduce(DataFrame.unionByName, within_limit, stretches), duplicate_spans


def _split_into_bands(stretches: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Split stretches into bands of `width` windows, based on the anchor's offset within each window.

    All windows in a band share a core of `min_bytes - width + 1` bytes, which is hashed into their new anchor.
    """
    windows = stretches.withColumn("last", length("text") - min_bytes)
    bands = windows.selectExpr(
        "*", f"explode(sequence((lead - last) DIV {width}, lead DIV {width})) AS band"
    )
    bands = bands.withColumn("core", expr(f"int(lead - band * {width})"))
    bands = bands.withColumn("first", expr(f"greatest(core - {width} + 1, 0)"))
    return bands.selectExpr(
        f"xxhash64(anchor, band, substring(text, core + 1, {min_bytes - width + 1})) AS anchor",
        *_DOCUMENT_KEYS,
        "start + first AS start",
        "lead - first AS lead",
        f"substring(text, first + 1, least(core, last) - first + {min_bytes}) AS text",
    )


def _sort_buckets(buckets: pa.Array, min_bytes: int) -> Iterator[list]:
    """Suffix-sort a batch of buckets and yield the repeated spans."""
    stretches, offsets = flatten_lists(buckets)
    sizes = np.diff(
        lengths_to_offsets(pc.binary_length(stretches.field("text")).to_numpy())[
            offsets
        ]
    )
    for chunk in bounded_slices(sizes, 4 * _BATCH_BYTES):
        members, member_offsets = flatten_lists(buckets[chunk])
        doc_ids, text_hashes, starts, anchor_offsets, texts = members.flatten()
        bucket_ids = element_row_indices(member_offsets)
        # Deduplicate stretches within each bucket before sorting, keeping their occurrence counts.
        dedup_keys = bucket_ids << 32 | texts.dictionary_encode().indices.to_numpy()
        _, unique_idx, inverse_idx, occurrence_counts = np.unique(
            dedup_keys, return_index=True, return_inverse=True, return_counts=True
        )
        stretch_ids, run_starts, run_ends = _repeated_runs(
            texts.take(unique_idx),
            bucket_ids[unique_idx],
            anchor_offsets.to_numpy()[unique_idx],
            occurrence_counts,
            min_bytes,
        )
        runs = np.searchsorted(stretch_ids, np.arange(len(unique_idx) + 1))
        run_counts = np.diff(runs)[inverse_idx]
        rows = element_row_indices(lengths_to_offsets(run_counts))
        run_idx = concat_ranges(runs[inverse_idx], run_counts)
        base = starts.to_numpy()[rows]
        yield [
            doc_ids.take(rows),
            text_hashes.take(rows),
            base + run_starts[run_idx],
            base + run_ends[run_idx],
        ]


def _repeated_runs(
    texts: pa.Array,
    bucket_ids: np.ndarray,
    anchor_offsets: np.ndarray,
    occurrence_counts: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the stretches' suffixes and return the stretch index, start and end of each run of repeated windows."""
    data, offsets = flatten_bytes(texts)
    window_counts = np.diff(offsets) - min_bytes + 1
    stretch_ids = element_row_indices(lengths_to_offsets(window_counts))
    suffixes = concat_ranges(offsets[:-1], window_counts)
    # Equal windows also share the same anchor offset, so each bucket can be subdivided by it.
    group_keys = (bucket_ids * min_bytes + anchor_offsets + offsets[:-1])[
        stretch_ids
    ] - suffixes
    group_order = np.argsort(group_keys, kind="stable")
    group_offsets = run_offsets(group_keys[group_order])

    sorter = SuffixSorter(data, min_bytes)
    is_repeated = np.zeros(len(data), bool)
    for chunk in bounded_slices(np.diff(group_offsets), _SUFFIX_BATCH_SIZE):
        bounds = group_offsets[chunk.start : chunk.stop + 1]
        sorted_suffixes, equals_next = sorter.sort(
            suffixes[group_order[bounds[0] : bounds[-1]]], bounds - bounds[0]
        )
        is_repeated[sorted_suffixes[equals_next | np.roll(equals_next, 1)]] = True

    repeated_idx = np.flatnonzero(
        is_repeated[suffixes] | (occurrence_counts > 1)[stretch_ids]
    )
    runs = run_offsets(
        stretch_ids[repeated_idx], repeated_idx - np.arange(len(repeated_idx))
    )
    first_idx = repeated_idx[runs[:-1]]
    last_idx = repeated_idx[runs[1:] - 1]
    base = offsets[stretch_ids[first_idx]]
    return (
        stretch_ids[first_idx],
        suffixes[first_idx] - base,
        suffixes[last_idx] - base + min_bytes,
    )


def _remove_byte_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    is_retained, retained_offsets = _retained_byte_mask(offsets, removed)
    return to_binary(data[is_retained], retained_offsets)


def _remove_character_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    (is_retained, _), char_starts = _retained_byte_mask(
        offsets, removed
    ), np.flatnonzero(data >> 6 != 0b10)
    is_retained = np.repeat(
        np.logical_and.reduceat(is_retained, char_starts),
        np.diff(char_starts, append=len(data)),
    )
    return to_binary(data[is_retained], lengths_to_offsets(is_retained)[offsets]).cast(
        pa.string()
    )


def _retained_byte_mask(
    offsets: np.ndarray, removed: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the batch's bytes outside the `removed` spans, and the text offsets after filtering."""
    spans, span_offsets = flatten_lists(removed)
    starts, ends = (
        offsets[element_row_indices(span_offsets)] + column.to_numpy()
        for column in spans.flatten()
    )
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    is_retained = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return is_retained, offsets - lengths_to_offsets(ends - starts)[span_offsets]
