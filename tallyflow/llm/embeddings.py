"""Find near-duplicate embeddings with an exact cosine similarity join, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. A bounded sample of well-separated centres partitions each large label into
Voronoi cells. A vector is a *resident* of its nearest centre's cell (its home) and is replicated as a *visitor* to
cells whose boundary is within half the match radius. In any matching pair, at least one vector is that close to the
boundary between them; if both are, the match is counted only in the higher-numbered cell. Residents and visitors are
indexed in cover trees of bounded size, with several trees for a skewed cell, and a task traverses one pair of trees
at a time. It emits match counts and a spanning forest rather than all pairs. The sample affects only how the work is
partitioned, not the result.

Vectors within half the match radius of a centre form its *core*, a separate cell with a negative id. They all match
each other, so they only need to be counted, and a large cluster of near-duplicates takes linear time.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tallyflow.llm.batches import map_arrays, map_batches
from tallyflow.llm.joins import (
    bounded_sample,
    find_skewed_groups,
    salted_join,
    with_part_count,
)
from tallyflow.llm.kernels.cover_trees import (
    TOLERANCE,
    CoverTree,
    DualTraversal,
    chord_distance,
    assign_centres,
    to_unit_vectors,
)
from tallyflow.llm.kernels.forests import union_sets
from tallyflow.llm.kernels.ragged import (
    bounded_slices,
    flatten_lists,
    lengths_to_offsets,
    element_row_indices,
)
from tallyflow.operators.graphs import connected_components
from tallyflow.operators.joins import broadcast_if_fits, measure_broadcast_size
from tallyflow.session import shuffle_partitions
from tallyflow.workspace import materialize

DEFAULT_THRESHOLD = 0.98

# Upper bound on the total number of elements in the sampled centres, regardless of corpus size.
_MAX_CENTRE_ELEMENTS = 2**21
_COSINE_BATCH_SIZE = 2**19
_PAIR_BATCH_SIZE = 2**18
_CELL_KEYS = ("label", "dimensions", "cell")
_IS_CORE = "cell < 0 AND NOT is_visitor"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    tree_size: int = 2048,
    label_col: str = "label",
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each row of `vec_id` and `embedding`.

    Two rows match if they have the same label and their double-precision cosine similarity is at least `threshold`.
    `n_links` counts a row's direct matches, and `component_id` is the smallest id in its connected component.
    `tree_size` is the approximate maximum number of vectors per cover tree.

    A row has no matches if its label or id is null, or its vector is null, empty, all zeros or has a null or
    non-finite element. Vectors of different lengths never match, and identical ones always do. Duplicate rows
    are preserved in the output and match each other. Other columns are ignored. Empty input produces an empty
    result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1")
    rows = vectors.select(
        col("vec_id").cast("long"), "embedding", col(label_col).alias("label")
    )
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest = unhex(sha2(to_json(struct("label", "embedding")), 256))
    rows = materialize(rows.withColumn("digest", when(is_valid, digest)))
    valid = rows.filter("digest IS NOT NULL")

    aggs = [
        first("label").alias("label"),
        first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
    ]
    distinct = valid.groupBy("digest").agg(F.min("vec_id").alias("first_id"), *aggs)
    # Sort first so that the generated ids are deterministic across task retries.
    distinct = distinct.sortWithinPartitions("digest").withColumn(
        "node", monotonically_increasing_id()
    )
    distinct = materialize(distinct.withColumn("dimensions", size("embedding")))

    trees = _build_trees(
        _partition_into_cells(distinct, threshold, tree_size), tree_size
    )
    matches = materialize(
        _traverse_tree_pairs(trees, threshold).union(_link_cores(trees))
    )
    match_counts = matches.groupBy("node").agg((F.sum("reached") - 1).alias("n_links"))
    nodes = distinct.select("node", "digest", "first_id").join(match_counts, "node")
    nodes = nodes.join(
        connected_components(matches.select("node", "root")), "node", "left"
    )
    nodes = materialize(nodes.withColumn("component", coalesce("component", "node")))
    min_ids = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))

    clustered = salted_join(
        valid.select("vec_id", "digest"),
        salted_join(nodes, min_ids, ["component"]),
        ["digest"],
    )
    invalid = rows.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        clustered.select(*invalid.columns)
        .union(invalid)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _group_indices(groups: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(groups.to_numpy(), kind="stable")
    keys, starts = np.unique(groups.to_numpy()[order], return_index=True)
    return zip(keys.tolist(), np.split(order, starts[1:]))


def _partition_into_cells(
    vectors: DataFrame, threshold: float, tree_size: int
) -> DataFrame:
    """Emit each distinct vector once for its `home` cell, with its `cells` list, and once per cell it visits."""
    group_key = xxhash64("label", "dimensions")
    radius = float(chord_distance(threshold)) + TOLERANCE
    count, max_dimensions = vectors.agg(F.count("*"), F.max("dimensions")).first()
    sample_size = min(count // tree_size, _MAX_CENTRE_ELEMENTS // (max_dimensions or 1))
    sample = (
        bounded_sample(vectors, "digest", sample_size)
        .select(group_key, "embedding")
        .toArrow()
    )
    groups, embeddings = (column.combine_chunks() for column in sample.columns)
    sampled = (
        (key, to_unit_vectors(_to_matrix(embeddings.take(rows))))
        for key, rows in _group_indices(groups)
    )
    centres_by_group = {
        key: _select_centres(unit_vectors, radius) for key, unit_vectors in sampled
    }
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres_by_group)

    def list_cells(groups: pa.Array, embeddings: pa.Array) -> pa.Array:
        cells = [[0]] * len(groups)
        for key, rows in _group_indices(groups):
            if (centres := broadcast_centres.value.get(key)) is not None:
                for chunk in np.array_split(
                    rows,
                    min(len(rows), len(rows) * len(centres) // _COSINE_BATCH_SIZE + 1),
                ):
                    for row, cell_ids in zip(
                        chunk,
                        _assign_cells(
                            to_unit_vectors(_to_matrix(embeddings.take(chunk))),
                            centres,
                            radius,
                        ),
                    ):
                        cells[row] = cell_ids
        return pa.array(cells, pa.list_(pa.int32()))

    assigned = vectors.withColumn(
        "cells", map_arrays(list_cells, "array<int>", group_key, "embedding")
    )
    # A plain `explode` would add a filter on the arrays and evaluate the UDF twice.
    exploded = assigned.drop("digest", "first_id").selectExpr(
        "*", "cells[0] AS home", "explode_outer(cells) AS cell"
    )
    return exploded.withColumns(
        {
            "is_visitor": expr("cell <> home"),
            "cells": expr("if(cell = home, cells, NULL)"),
        }
    )


def _select_centres(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Select well-separated centres from a sample and move each to the normalised mean of its cluster."""
    centre_indices, assignments = np.unique(
        assign_centres(unit_vectors, 2 * radius), return_inverse=True
    )
    sums = np.zeros_like(unit_vectors[centre_indices])
    np.add.at(sums, assignments, unit_vectors)
    return to_unit_vectors(
        np.where(sums.any(axis=1, keepdims=True), sums, unit_vectors[centre_indices])
    )


def _assign_cells(
    unit_vectors: np.ndarray, centres: np.ndarray, radius: float
) -> list[list[int]]:
    """Return each vector's home cell, then the cells it visits. Core vectors visit only the cores of later centres."""
    cosines = unit_vectors @ centres.T
    indices = np.arange(len(centres))
    core_radius = radius / 2 - TOLERANCE
    nearest = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1, keepdims=True)
    in_core = chord_distance(max_cosine) <= core_radius
    is_other = indices != nearest[:, None]
    is_later = indices > nearest[:, None]
    near_boundary = max_cosine - cosines <= radius / 2 * (
        chord_distance(centres[nearest] @ centres.T) + TOLERANCE
    )
    near_core = chord_distance(cosines) <= core_radius + radius
    is_visited = np.hstack(
        [near_boundary & is_other & ~in_core, near_core & (is_later | ~in_core)]
    )
    cells = np.append(indices, ~indices)
    home_cells = np.where(in_core[:, 0], ~nearest, nearest)
    return [
        [home_cell, *cells[mask].tolist()]
        for home_cell, mask in zip(home_cells.tolist(), is_visited)
    ]


@dataclass(frozen=True)
class _Block:
    """A subset of a cell's vectors with their cover tree.

    Each vector represents `copies` input rows. `visits` is populated only for residents.
    """

    nodes: np.ndarray
    copies: np.ndarray
    homes: np.ndarray
    visits: np.ndarray
    vectors: np.ndarray
    tree: CoverTree

    @classmethod
    def build(cls, members: pa.StructArray) -> "_Block":
        *scalar_columns, cell_lists, embeddings = members.flatten()
        vectors, (cells, offsets) = _to_matrix(embeddings), flatten_lists(cell_lists)
        visits = (element_row_indices(offsets) << 32) + cells.to_numpy()
        return cls(
            *(column.to_numpy() for column in scalar_columns),
            visits,
            vectors,
            CoverTree.build(vectors),
        )

    def is_visiting(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return whether each resident in `points` is replicated to the corresponding cell in `cells`."""
        return np.isin((points << 32) + cells, self.visits)

    def rows_under(self) -> np.ndarray:
        """Return the number of input rows under each tree node."""
        offsets = lengths_to_offsets(self.copies[self.tree.order])
        return offsets[self.tree.starts + self.tree.sizes] - offsets[self.tree.starts]


def _build_trees(vectors: DataFrame, tree_size: int) -> DataFrame:
    """Build a `block`, with its `nodes` and `rows`, for each `part` of a cell's residents and of its visitors."""

    def build_blocks(members: pa.Array) -> pa.Array:
        return pa.array(
            [pickle.dumps(_Block.build(row.values)) for row in members], pa.binary()
        )

    vectors = vectors.withColumn("crowd", xxhash64(*_CELL_KEYS, "is_visitor"))
    vectors = with_part_count(
        vectors, find_skewed_groups(vectors, "crowd", tree_size), tree_size
    )
    keys = [*_CELL_KEYS, "is_visitor", "part"]
    parts = vectors.withColumn("part", pmod(F.hash("node"), "parts"))
    parts = parts.repartition(shuffle_partitions(vectors.sparkSession), *keys).groupBy(
        *keys
    )
    members = collect_list(struct("node", "copies", "home", "cells", "embedding"))
    parts = parts.agg(members.alias("members"), F.sum("copies").alias("rows"))
    block_columns = {
        "nodes": col("members.node"),
        "block": map_arrays(build_blocks, "binary", "members"),
    }
    return materialize(parts.withColumns(block_columns).drop("members"))


def _link_cores(trees: DataFrame) -> DataFrame:
    """Return each core `node` with its core's row count as `reached` and its core's smallest node as `root`."""
    cores = trees.filter(_IS_CORE)
    totals = cores.groupBy(*_CELL_KEYS).agg(
        F.sum("rows").alias("reached"), F.min(array_min("nodes")).alias("root")
    )
    joined = cores.join(
        broadcast_if_fits(totals, measure_broadcast_size(totals)[1]), list(_CELL_KEYS)
    )
    return joined.select(explode("nodes").alias("node"), "reached", "root")


def _traverse_tree_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    """For each tree pair, return every matched `node` with its match count (`reached`) and spanning forest `root`."""
    residents = trees.filter("NOT is_visitor").select(
        *_CELL_KEYS, "part", col("block").alias("host")
    )
    last_parts = residents.groupBy(*_CELL_KEYS).agg(F.max("part").alias("last_part"))
    query_blocks = (
        trees.filter(~expr(_IS_CORE))
        .join(last_parts, list(_CELL_KEYS))
        .selectExpr(
            *_CELL_KEYS,
            "explode(sequence(0, if(is_visitor, last_part, part))) AS part",
            "if(is_visitor, -1, part) AS own_part",
            "block AS guest",
        )
    )
    # Use a fixed partition count, since a tree pair's size in bytes is a poor predictor of its cost.
    join_keys = [*_CELL_KEYS, "part"]
    num_partitions = shuffle_partitions(trees.sparkSession)
    tree_pairs = query_blocks.repartition(num_partitions, *join_keys).join(
        residents, join_keys
    )
    tree_pairs = tree_pairs.selectExpr(
        "host", "if(part = own_part, NULL, guest) AS guest"
    )

    def match_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for ref, query in zip(*batch.columns):
            ref_block = pickle.loads(ref.as_py())
            yield _match_tree_pair(
                ref_block,
                pickle.loads(query.as_py()) if query.is_valid else ref_block,
                threshold,
            )

    return map_batches(tree_pairs, match_batch, "node long, reached long, root long")


def _match_tree_pair(ref: _Block, query: _Block, threshold: float) -> list[np.ndarray]:
    nodes, node_indices = np.unique(
        np.concatenate([ref.nodes, query.nodes]), return_inverse=True
    )
    ref_indices, query_indices = np.split(node_indices, [len(ref.nodes)])
    ref_row_counts = ref.rows_under()
    query_row_counts = query.rows_under()
    ref_matches = np.zeros_like(ref_row_counts)
    query_matches = np.zeros_like(query_row_counts)
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)

    for left, right in DualTraversal(
        (ref.tree, query.tree), (ref.vectors, query.vectors), threshold
    ).linked_nodes():
        np.add.at(ref_matches, left, query_row_counts[right])
        np.add.at(
            query_matches,
            right,
            ref_row_counts[left] * ((left != right) | (ref is not query)),
        )
        union_sets(
            roots,
            ref_indices[ref.tree.centres(left)],
            query_indices[query.tree.centres(right)],
        )
        for ref_points, query_points in _pairs_in_later_cell(ref, query, left, right):
            np.subtract.at(
                match_counts, ref_indices[ref_points], query.copies[query_points]
            )
            np.subtract.at(
                match_counts, query_indices[query_points], ref.copies[ref_points]
            )

    for tree, matches, indices in (
        (ref.tree, ref_matches, ref_indices),
        (query.tree, query_matches, query_indices),
    ):
        matched_nodes = np.flatnonzero(matches)
        points = indices[tree.points(matched_nodes)]
        sizes = tree.sizes[matched_nodes]
        np.add.at(match_counts, points, np.repeat(matches[matched_nodes], sizes))
        union_sets(
            roots, points, np.repeat(indices[tree.centres(matched_nodes)], sizes)
        )
    return [column[match_counts > 0] for column in (nodes, match_counts, nodes[roots])]


def _pairs_in_later_cell(
    ref: _Block, query: _Block, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield point pairs under the matched nodes that are also found in the query point's higher-numbered home cell."""
    cell = ref.homes[0]
    if not 0 <= cell < query.homes.max():
        return
    points = ref.tree.points(left)
    nodes = np.repeat(right, ref.tree.sizes[left])
    for chunk in bounded_slices(query.tree.sizes[nodes], _PAIR_BATCH_SIZE):
        ref_idx = np.repeat(points[chunk], query.tree.sizes[nodes[chunk]])
        query_idx = query.tree.points(nodes[chunk])
        is_duplicate = (query.homes[query_idx] > cell) & ref.is_visiting(
            ref_idx, query.homes[query_idx]
        )
        yield ref_idx[is_duplicate], query_idx[is_duplicate]
