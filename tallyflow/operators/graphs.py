"""Join-based iterative graph algorithms. Each iteration is saved to shared storage to avoid recomputation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from tallyflow.operators.joins import (
    broadcast_if_fits,
    fits_broadcast,
    estimate_row_bytes,
)
from tallyflow.operators.skew import HotKeys
from tallyflow.workspace import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest id in its `component`.

    Component roots, and therefore isolated nodes, are omitted. This alternates the large-star and small-star
    steps of Kiveris et al. (2014), which converge in few iterations even on long paths.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    parent_edges = materialize(oriented_edges.filter("node <> parent").distinct())
    while True:
        max_degree, needs_iteration = _get_degree_stats(parent_edges)
        if not needs_iteration:
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = materialize(
            _small_star(_large_star(parent_edges, max_degree), max_degree)
        )


def _get_degree_stats(edges: DataFrame) -> tuple[int, bool]:
    """Return the maximum degree and whether any child node has more than one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    nodes = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.max("is_child").alias("is_child")
    )
    return tuple(
        nodes.agg(F.max("degree"), bool_or(expr("is_child = 1 AND degree > 1"))).first()
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    hot_keys = HotKeys.find(edges, ["parent"], at_most=max_degree)
    joined_df = hot_keys.join(
        edges, _find_min_parents(edges).withColumnRenamed("node", "parent"), "left"
    )
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = HotKeys.find(edges, ["node"], at_most=max_degree).join(
        edges, _find_min_parents(edges)
    )
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def weighted_page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank of each distinct `node` by power iteration over `(source, target, weight)` edges.

    Each iteration propagates damped scores along the edges and adds a uniform teleport term so that they sum
    to 1 again. A final score is thus the sum of all teleport terms, each weighted by the `mass` reaching the
    node through walks of the matching length. The walks are independent of the teleport terms, so each
    iteration is one join and one aggregation, with no global sum to wait for.
    """
    # Node labels may be long strings, so iterate on numeric surrogate keys.
    indexed_nodes = checkpoint(nodes.withColumn("id", monotonically_increasing_id()))
    count = indexed_nodes.count()
    walks = _propagate_mass(
        indexed_nodes.select("id"),
        _normalize_edge_weights(edges, indexed_nodes, count),
        count,
        iterations,
        damping,
    )
    mass_by_length = dict(walks.groupBy("length").sum("mass").collect())
    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass_by_length.get(length, 0.0) * term
            for length, term in enumerate(teleport_terms, 1)
        )
        teleport_terms.insert(0, (1 - propagated_mass) / max(count, 1))
    scores = walks.groupBy("id").agg(
        F.sum(col("mass") * get(lit(teleport_terms), "length")).alias("score")
    )
    return indexed_nodes.join(scores, "id").select("node", "score")


def _normalize_edge_weights(
    edges: DataFrame, indexed_nodes: DataFrame, count: int
) -> DataFrame:
    """Return edges as numeric `(id, target)` pairs, each with its `share` of the source's outgoing weight."""
    edges = checkpoint(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    id_lookups = {
        "source": indexed_nodes.selectExpr("node AS source", "id").join(
            out_weights, "source"
        ),
        "target": indexed_nodes.selectExpr("node AS target", "id AS target_id"),
    }
    indexed_edges = edges
    for join_key, lookup_df in id_lookups.items():
        indexed_edges = HotKeys.find(edges, [join_key], at_most=count).join(
            indexed_edges, lookup_df
        )
    return checkpoint(
        indexed_edges.selectExpr(
            "id", "target_id AS target", "weight / outgoing AS share"
        )
    )


def _propagate_mass(
    node_ids: DataFrame, edges: DataFrame, count: int, iterations: int, damping: float
) -> DataFrame:
    """Return the damped `mass` per node for each walk `length` from 0 to `iterations`, starting at 1 per node."""
    hot_keys = HotKeys.find(edges, ["id"], at_most=count)
    size_bytes = (count + len(hot_keys.hashes) * hot_keys.salts) * estimate_row_bytes(3)
    edges = hot_keys.salt(edges)
    if not fits_broadcast(node_ids.sparkSession, size_bytes):
        # Partition and sort the edges by join key once, so each iteration shuffles only the masses.
        edges = (
            edges.repartition(*hot_keys.salted_keys)
            .sortWithinPartitions(*hot_keys.salted_keys)
            .persist()
        )

    incoming_mass = damping * F.sum(col("mass") * col("share"))
    walks = [node_ids.withColumn("mass", lit(1.0))]
    try:
        for _ in range(iterations):
            contributions = edges.join(
                broadcast_if_fits(hot_keys.copy_per_salt(walks[-1]), size_bytes),
                hot_keys.salted_keys,
            )
            walks.append(
                checkpoint(
                    contributions.groupBy("target")
                    .agg(incoming_mass)
                    .toDF("id", "mass")
                )
            )
    finally:
        edges.unpersist()
    return reduce(
        DataFrame.union,
        (walk.withColumn("length", lit(length)) for length, walk in enumerate(walks)),
    )
