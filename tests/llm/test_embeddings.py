import numpy as np
import pytest

from tallyflow.llm.embeddings import find_near_duplicate_vectors
from tallyflow.llm.kernels.cover_trees import (
    CoverTree,
    DualTraversal,
    chord_distance,
    to_unit_vectors,
)
from tests.llm.corpora import sort_rows, min_component_ids
from tests.support.rows import INF, NAN, make_df, collect_sorted

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(
    seed: int, count: int, dimensions: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = to_unit_vectors(rng.normal(size=(12, dimensions)))
    cluster_ids = np.minimum(rng.integers(0, 18, count), 11)
    scales = rng.uniform(0.1, 10, (count, 1))
    return (
        (centres[cluster_ids] + noise * rng.normal(size=(count, dimensions))) * scales
    ).astype(np.float32)


def brute_force(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = to_unit_vectors(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = min_component_ids(range(len(unit_vectors)), np.argwhere(adjacency))
    return [
        (i, adjacency[i].sum() - 1, component_id, i == component_id)
        for i, component_id in enumerate(components)
    ]


@pytest.mark.parametrize(
    ("dimensions", "noise", "tree_size"),
    [(3, 0.3, 16), (16, 0.035, 32), (64, 0.018, 2048)],
)
def test_matches_brute_force(spark, dimensions, noise, tree_size):
    vectors = make_clustered_vectors(dimensions, 600, dimensions, noise)
    vectors[400:] = vectors[7]
    labels = (np.arange(600) % 5 == 0).astype(int)
    df = make_df(spark, zip(range(600), vectors.tolist(), labels.tolist()), SCHEMA)
    assert collect_sorted(
        find_near_duplicate_vectors(df, tree_size=tree_size)
    ) == brute_force(vectors, labels, 0.98)


@pytest.mark.usefixtures("as_if_large")
def test_transitive_matches_form_one_component_and_exact_duplicates_are_counted(spark):
    angles = np.concatenate([np.arange(20) * 0.15, np.zeros(300)])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    df = make_df(
        spark,
        ((vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())),
        SCHEMA,
    )
    assert collect_sorted(find_near_duplicate_vectors(df, tree_size=4)) == brute_force(
        vectors, np.ones(320), 0.98
    )


def test_dense_cluster_links_to_neighbouring_vectors(spark):
    rng = np.random.default_rng(3)
    noise = np.append(np.full(500, 0.01), rng.uniform(0.02, 0.12, 300))[:, None]
    vectors = (np.eye(8)[0] + noise * rng.normal(size=(800, 8))).astype(np.float32)
    df = make_df(
        spark,
        ((vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())),
        SCHEMA,
    )
    assert collect_sorted(find_near_duplicate_vectors(df, tree_size=32)) == brute_force(
        vectors, np.ones(800), 0.98
    )


def test_dense_cluster_avoids_pairwise_tree_traversals(spark):
    # Comparing these 1,000 trees pairwise would take half a million traversals.
    df = spark.range(8000).selectExpr(
        "id AS vec_id", "array(1D, sin(id) / 50, cos(id * 7) / 50) AS embedding"
    )
    result = find_near_duplicate_vectors(
        df.selectExpr("*", "'one' AS label"), tree_size=8
    )
    assert collect_sorted(result.groupBy("n_links", "component_id").count()) == [
        (7999, 0, 8000)
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (120, [3.0, 4.0], None),
        (121, [3.0, 4.0], None),
        (122, [3.0, 4.0], 2),
        (123, [3.0, 4.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    # The cosine similarity of the first two vectors is exactly the threshold.
    rows += [
        (1, [3.0, 4.0], 1),
        (2, [4.0, 3.0], 1),
        (3, [-1.0, 0.0], 1),
        (3, [-1.0, 0.0], 1),
        (None, [3.0, 4.0], 1),
    ]
    df = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS n_links", "'x' AS digest", "2 AS node"
    )
    linked = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (3, 1, 3, True),
        (None, 0, None, True),
    ]
    assert collect_sorted(find_near_duplicate_vectors(df, threshold=0.96)) == sort_rows(
        singletons + linked
    )


def test_empty_input(spark):
    assert collect_sorted(find_near_duplicate_vectors(make_df(spark, [], SCHEMA))) == []


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = make_clustered_vectors(1, 500, 4, 0.1)
    tree = CoverTree.build(vectors)
    unit_vectors = to_unit_vectors(vectors)
    for node in np.flatnonzero(tree.sizes > 1):
        children = tree.first_children[node] + np.arange(tree.child_counts[node])
        cover_radius = 2 ** np.floor(np.log2(tree.radii[node]))
        centres = unit_vectors[tree.centres(children)]
        assert tree.centres(children[0]) == tree.centres(node)
        assert sorted(tree.points(children)) == sorted(tree.points(np.array([node])))
        assert tree.radii[children].max() <= cover_radius
        assert (
            chord_distance(
                (centres @ centres.T)[np.triu_indices(len(children), 1)]
            ).min()
            > cover_radius
        )


def test_dual_traversal_links_dense_cluster_without_comparing_all_pairs():
    vectors = np.array([1e200, 1e200, 1e200]) * (
        1 + 0.001 * np.random.default_rng(1).normal(size=(500, 3))
    )
    tree = CoverTree.build(vectors)
    node_pairs = list(
        DualTraversal((tree, tree), (vectors, vectors), 0.98).linked_nodes()
    )
    assert (
        0 < sum(len(left) for left, _ in node_pairs) <= tree.child_counts[0] ** 2 < 500
    )
