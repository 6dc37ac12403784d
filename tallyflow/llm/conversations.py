"""Build a prefix trie over conversations to find shared prefixes and the tokens saved by caching them.

A node is a distinct prefix of turns, and its members are the conversations that start with that prefix. It is keyed
by its smallest member id, `conv_id`, and its `depth`. Turns are hashed before any shuffle, and a prefix is identified
by a 120-bit running sum of the digests, so a conversation is never collected into a single row or task.

Subtree sums are computed by centroid decomposition over the parent edges. A component's centroid is the node whose
removal leaves subcomponents of at most half its mass. The centroid's subtree total is added to each node on the path
from the centroid to the component's root (its top), and the subcomponents are processed recursively. Large components
are split with Spark jobs, and small ones are decomposed within a task. A node's mass is its member count, so a
subtree's mass is simply a turn count. The number of split rounds is therefore logarithmic, regardless of the trie's
depth or width.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    octet_length,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    substring,
    unhex,
    when,
)

from tallyflow.llm.batches import map_partitions, text_or_empty
from tallyflow.llm.joins import salted_join
from tallyflow.llm.kernels.centroids import subtree_sums
from tallyflow.llm.kernels.ragged import chunk_by_size, run_offsets
from tallyflow.operators.joins import fits_broadcast, estimate_row_bytes
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tallyflow.workspace import materialize

DEFAULT_COMPONENT_NODES = 2048

NODE = ("conv_id", "depth")
_TOP = ("top_conv_id", "top_depth")
_ANCESTOR = ("conv_id", "child_depth")
# Maps each subtree sum column to the column holding a node's own contribution.
_SUMS = {"n_leaves": "own_leaves", "saved_tokens": "own_saving"}
_WORD = r"[^\x20\x09-\x0D]+"
# Members that end at a node are bucketed into ranges of 2**_ID_BITS_PER_PIECE ids.
_ID_BITS_PER_PIECE = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames.

    Attributes:
        nodes: One row per `conv_id` and `depth`, with `parent_conv_id` (null for the root), `n_convs` (member count),
            `n_children`, `n_tokens` (word count of the last turn), `n_leaves` (leaf count of the subtree) and
            `saved_tokens` (words in the subtree that members after the first do not need to reprocess).
        paths: One row per conversation (`member`) and `depth` it reaches, with the `conv_id`, `parent_conv_id` and
            `n_tokens` of the node at that depth, and the number of remaining turns, `turns_left`.
    """

    nodes: DataFrame
    paths: DataFrame

    def ends(self) -> DataFrame:
        """Return the terminal node of each `member`. Identical conversations share a terminal node."""
        return self.paths.where("turns_left = 0").select("member", *NODE)

    def reuse(self) -> DataFrame:
        """Return the prefix cache savings per `member`, assuming conversations are processed in id order.

        Of its `n_turns` and `n_tokens`, the first `cached_turns` and `cached_tokens` match an earlier conversation.
        `cached_from` is the earliest conversation with that whole prefix, or null if nothing is cached. An empty
        conversation has zero counts. Summed over all members, `cached_tokens` equals the root's `saved_tokens`.
        """
        is_cached = (col("conv_id") != col("member")) & (col("depth") > 0)
        return self.paths.groupBy("member").agg(
            F.max("depth").alias("n_turns"),
            F.sum("n_tokens").alias("n_tokens"),
            count_if(is_cached).alias("cached_turns"),
            F.sum(when(is_cached, col("n_tokens")).otherwise(0)).alias("cached_tokens"),
            # A node's members are a subset of its parent's, so the deepest node has the largest `conv_id`.
            F.max(when(is_cached, col("conv_id"))).alias("cached_from"),
        )

    def end_digests(self) -> DataFrame:
        """Return `ends_sha256` per terminal node: the hash of the ascending, comma-separated ids that end there.

        Hashing is sequential, so the ids are serialised in parallel into bounded chunks. A single task then
        streams each node's chunks through the hash function without buffering them.
        """

        def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            rows = (
                row
                for batch in batches
                for row in zip(*(batch[name].to_pylist() for name in (*NODE, "ids")))
            )
            digests = (
                (*node, _list_digest(ids for *_, ids in grp))
                for node, grp in groupby(rows, itemgetter(0, 1))
            )
            return (
                list(zip(*chunk))
                for chunk in chunk_by_size(digests, lambda _: 1, _DIGESTS_PER_BATCH)
            )

        buckets = self.ends().groupBy(
            *NODE, shiftright("member", _ID_BITS_PER_PIECE).alias("piece")
        )
        ids = array_join(sort_array(collect_list("member")).cast("array<string>"), ",")
        sorted_chunks = (
            buckets.agg(ids.alias("ids"))
            .repartition(*NODE)
            .sortWithinPartitions(*NODE, "piece")
        )
        return map_partitions(
            sorted_chunks,
            compute_digests,
            "conv_id long, depth long, ends_sha256 string",
        )

    def with_turns(self, conversations: DataFrame) -> DataFrame:
        """Join each node to the `role` and `text` of its last turn. `conversations` must be the trie's input."""
        turns = conversations.where(isnotnull("conv_id")).select(
            *_turn_sort_columns(), *_role_and_text()
        )
        sequences = Sequences.of(
            turns.withColumn("is_turn", lit(1)), ["conv_id"], ["turn", "digest"]
        )
        turns_with_depth = sequences.with_running_sum("depth", "is_turn").rows()
        return self.nodes.join(
            turns_with_depth.select(*NODE, "role", "text"), list(NODE), "left"
        )


def prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    component_nodes: int = DEFAULT_COMPONENT_NODES,
) -> PrefixTrie:
    """Build a prefix trie from `conv_id`, `turn`, `role` and `text` rows. Turns match on role and full text.

    Turns are ordered by `turn`, nulls first, with ties broken by digest. A duplicate row counts as an additional
    turn. A null role or text is treated as empty. Rows with a null `conv_id` are dropped, and other columns are
    ignored. `conv_ids` may list additional conversations, which have no turns and end at the root. If there are no
    conversations, the trie has no nodes, not even a root.

    Components of up to `component_nodes` nodes are decomposed within a task. This setting does not affect the result.
    """
    if component_nodes < 1:
        raise ValueError("A component has at least one node")
    steps = _build_trie_paths(conversations, conv_ids)
    is_representative = col("member") == col("conv_id")
    nodes = steps.where(is_representative).selectExpr(
        *NODE,
        "parent_conv_id",
        "n_convs",
        "n_tokens",
        "mass",
        "bigint(mass = n_convs) AS own_leaves",
        "(n_convs - 1) * n_tokens AS own_saving",
    )
    by_parent = nodes.groupBy(
        col("parent_conv_id").alias("conv_id"), (col("depth") - 1).alias("depth")
    )
    # Nearly all nodes have at most one child, so only the counts of branching nodes need to be joined.
    branching_nodes = materialize(
        by_parent.agg(count("*").alias("n_children")).where("n_children > 1")
    )
    node_stats = _broadcast_or_salted_join(
        _with_subtree_sums(nodes, steps, component_nodes), branching_nodes, NODE
    )
    node_stats = node_stats.withColumn(
        "n_children", coalesce("n_children", 1 - col("own_leaves"))
    )
    columns = [*NODE, "parent_conv_id", "n_convs", "n_children", "n_tokens", *_SUMS]
    paths = steps.select("member", *NODE, "parent_conv_id", "n_tokens", "turns_left")
    return PrefixTrie(node_stats.select(*columns), paths)


def _list_digest(pieces: Iterator[str]) -> str:
    digest = hashlib.sha256(next(pieces).encode())
    for piece in pieces:
        digest.update(f",{piece}".encode())
    return digest.hexdigest()


def _role_and_text() -> list[Column]:
    return [text_or_empty(name).alias(name) for name in ("role", "text")]


def _turn_sort_columns() -> list[Column]:
    role, text = _role_and_text()
    digest = sha2(concat(octet_length(role).cast("string"), lit(":"), role, text), 256)
    return [
        col("conv_id").cast("long"),
        col("turn"),
        unhex(substring(digest, 1, 32)).alias("digest"),
    ]


def _build_prefixes(conversations: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per `member` and `depth` (from 0), with the prefix hash split into `high` and `low`."""
    n_tokens = (
        regexp_count(text_or_empty("text"), lit(_WORD)).cast("long").alias("n_tokens")
    )
    turns = materialize(
        conversations.select(*_turn_sort_columns(), n_tokens, lit(1).alias("is_turn"))
    )
    ids = (
        turns
        if conv_ids is None
        else turns.select("conv_id").union(conv_ids.select(col("conv_id").cast("long")))
    )
    root_rows = ids.selectExpr(
        "conv_id", "X'' AS digest", "0L AS n_tokens", "0 AS is_turn"
    ).distinct()
    rows = turns.unionByName(root_rows, allowMissingColumns=True).where(
        isnotnull("conv_id")
    )

    ordered = Sequences.of(
        rows,
        ["conv_id"],
        ["is_turn", "turn", "digest"],
        HotKeys.find(turns, ["conv_id"]),
    )
    ordered = ordered.with_running_sum("depth", "is_turn", total="turns")
    # Hash each turn with its depth so that the running sum depends on turn order.
    ordered = ordered.with_columns(
        placed=sha2(concat("digest", col("depth").cast("string").cast("binary")), 256)
    )
    for half, start in (("high", 1), ("low", 16)):
        ordered = ordered.with_running_sum(
            half, conv(substring("placed", start, 15), 16, 10).cast("decimal(28)")
        )
    hash_columns = (
        (col(half) % 2**60).cast("long").alias(half) for half in ("high", "low")
    )
    turns_left = (col("turns") - col("depth")).alias("turns_left")
    return ordered.rows().select(
        col("conv_id").alias("member"), "depth", "n_tokens", turns_left, *hash_columns
    )


def _build_trie_paths(
    conversations: DataFrame, conv_ids: DataFrame | None
) -> DataFrame:
    """Build the rows of `PrefixTrie.paths`, each with its node's `n_convs`, `n_tokens` and subtree `mass`."""
    prefixes = materialize(_build_prefixes(conversations, conv_ids))
    member_mass = col("turns_left") + 1
    nodes = prefixes.groupBy("high", "low").agg(
        F.min("member").alias("conv_id"),
        count("*").alias("n_convs"),
        F.sum(member_mass).alias("mass"),
    )
    defaults = {"conv_id": col("member"), "n_convs": lit(1), "mass": member_mass}
    paths = _broadcast_or_salted_join(
        prefixes, materialize(nodes.where("n_convs > 1")), ["high", "low"]
    ).drop("high", "low")
    paths = materialize(
        paths.withColumns(
            {name: coalesce(name, value) for name, value in defaults.items()}
        )
    )

    # Once a member has the smallest id in a node, it also does in every deeper node on its path.
    parents = paths.where("conv_id <> member").selectExpr(
        "member", "depth + 1 AS depth", "conv_id AS parent_conv_id"
    )
    parent_id = when(col("depth") > 0, coalesce("parent_conv_id", "member"))
    return materialize(
        _broadcast_or_salted_join(paths, parents, ["member", "depth"]).withColumn(
            "parent_conv_id", parent_id
        )
    )


def _with_subtree_sums(
    nodes: DataFrame, steps: DataFrame, component_nodes: int
) -> DataFrame:
    """Add subtree sums by splitting components until each has at most `component_nodes` nodes.

    From this point on, a node's `mass` covers only the part of its subtree within its component.
    """
    root_id = nodes.agg(F.min("conv_id")).first()[0]
    initial_state = {"top_conv_id": root_id, "top_depth": 0, **dict.fromkeys(_SUMS, 0)}
    # Materialize, or Spark would constant-fold these literals into the joins below and leave them without join keys.
    nodes = materialize(
        nodes.withColumns(
            {name: lit(value).cast("long") for name, value in initial_state.items()}
        )
    )
    small_components = []
    while True:
        sizes = nodes.groupBy(*_TOP).agg(
            count("*").alias("size"), F.max("mass").alias("component_mass")
        )
        large_components = materialize(
            sizes.where(col("size") > component_nodes).drop("size")
        )
        if large_components.isEmpty():
            return _decompose_small_components(
                reduce(DataFrame.unionByName, small_components, nodes)
            )
        joined = _broadcast_or_salted_join(nodes, large_components, _TOP)
        small_components.append(
            joined.where("component_mass IS NULL").drop("component_mass")
        )
        nodes = materialize(
            _split(joined.where("component_mass IS NOT NULL"), steps).select(
                *nodes.columns
            )
        )


def _split(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """Split each component at its centroid, which becomes a singleton component."""
    nodes = nodes.withColumn("on_path", 2 * col("mass") > col("component_mass"))
    deepest = max_by("conv_id", "depth").alias("centroid_conv_id"), F.max(
        "depth"
    ).alias("centroid_depth")
    centroids = materialize(
        nodes.where("on_path")
        .groupBy(*_TOP)
        .agg(*deepest, F.min("mass").alias("centroid_mass"))
    )
    nodes = _broadcast_or_salted_join(nodes, centroids, _TOP).withColumn(
        "child_depth", col("centroid_depth") + 1
    )

    # Any member's path contains all of a node's ancestors. The one just below the centroid identifies its subcomponent.
    ancestors = steps.select("member", "depth", "conv_id", "parent_conv_id").toDF(
        *_ANCESTOR, "child", "via"
    )
    nodes = salted_join(nodes, ancestors, _ANCESTOR, "left")
    side = expr(
        "CASE WHEN depth > centroid_depth AND via = centroid_conv_id THEN 'below' WHEN NOT on_path THEN 'aside' "
        "WHEN depth = centroid_depth THEN 'at' ELSE 'above' END"
    )
    nodes = materialize(nodes.withColumn("side", side))

    centroid_subtrees = nodes.where("side IN ('at', 'below')").groupBy(*_TOP)
    totals = materialize(
        centroid_subtrees.agg(
            *(F.sum(own).alias(f"moved_{name}") for name, own in _SUMS.items())
        )
    )
    # Exclude the centroid's own contribution. It is added later, when the small components are decomposed.
    sum_updates = {
        name: f"{name} + CASE side WHEN 'above' THEN moved_{name} WHEN 'at' THEN moved_{name} - {own} ELSE 0 END"
        for name, own in _SUMS.items()
    }
    updates = {
        **sum_updates,
        "mass": "if(side = 'above', mass - centroid_mass, mass)",
        "top_conv_id": "CASE side WHEN 'below' THEN child WHEN 'at' THEN conv_id ELSE top_conv_id END",
        "top_depth": "CASE side WHEN 'below' THEN child_depth WHEN 'at' THEN depth ELSE top_depth END",
    }
    return _broadcast_or_salted_join(nodes, totals, _TOP).withColumns(
        {name: expr(sql) for name, sql in updates.items()}
    )


def _decompose_small_components(nodes: DataFrame) -> DataFrame:
    """Decompose small components in batches and add their subtree sums to the totals from earlier splits."""

    def add_subtree_sums(rows: pa.RecordBatch) -> list:
        values = {
            name: rows[name].fill_null(0).to_numpy() for name in rows.schema.names
        }
        node_index = pd.MultiIndex.from_arrays([values["conv_id"], values["depth"]])
        parents = node_index.get_indexer(
            pd.MultiIndex.from_arrays([values["parent_conv_id"], values["depth"] - 1])
        )
        parents = np.where(
            values["depth"] == values["top_depth"], np.arange(len(rows)), parents
        )
        sums = subtree_sums(
            parents,
            values["mass"],
            np.column_stack([values[own] for own in _SUMS.values()]),
        )
        totals = {
            name: values[name] + local_sums for name, local_sums in zip(_SUMS, sums.T)
        }
        return [totals.get(name, rows[name]) for name in rows.schema.names]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_component_start = run_offsets(
                *(rows[name].to_numpy() for name in _TOP)
            )[-2]
            pending = [rows[last_component_start:]]
            if last_component_start:
                yield add_subtree_sums(rows[:last_component_start])
        yield from map(add_subtree_sums, pending)

    partitioned = nodes.repartition(*_TOP).sortWithinPartitions(*_TOP)
    return map_partitions(
        partitioned,
        process_partition,
        ", ".join(f"{name} long" for name in nodes.columns),
    )


def _broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a materialized numeric lookup table, broadcasting it if it fits and salting hot keys otherwise."""
    if fits_broadcast(
        rows.sparkSession, lookup.count() * estimate_row_bytes(len(lookup.columns))
    ):
        return rows.join(broadcast(lookup), list(keys), "left")
    return salted_join(rows, lookup, keys, "left")
