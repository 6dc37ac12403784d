from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyflow.llm.kernels import bk_trees
from tallyflow.llm.queries import simhash_near_duplicates
from tallyflow.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    build_shard_masks,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    min_component_ids,
    edge_case_rows,
    random_text,
    read_stored_rows,
)
from tests.support.rows import make_df, collect_sorted


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(values: np.ndarray, radius: int) -> np.ndarray:
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    return list(
        zip(
            ids,
            fingerprints.view(np.int64).tolist(),
            min_component_ids(ids, close_pairs(fingerprints, 4)),
        )
    )


def random_walk(seed: int, count: int) -> np.ndarray:
    """Generate distinct 64-bit values by flipping a few random bits of previously generated values."""
    rng = np.random.default_rng(seed)
    values = [0, 2**64 - 1]
    for _ in range(count):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 8), replace=False)
        )
        values.append(values[rng.integers(len(values))] ^ flip_mask)
    return rng.permutation(np.unique(np.array(values, np.uint64)))


@pytest.mark.parametrize("radius", [0, 4, 9, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = random_walk(radius, 500)
    offsets = np.array([0, 1, 200, len(values)])
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))
    nodes, edges = bk_trees.build(values, offsets)
    actual = [
        pair
        for batch in bk_trees.search(nodes, edges, offsets, nodes, tree_ids, radius)
        for pair in zip(*batch)
    ]
    assert sorted(zip(tree_ids, nodes)) == sorted(zip(tree_ids, values))
    assert sorted(actual) == [
        (a, b) for a, b in close_pairs(nodes, radius) if tree_ids[a] == tree_ids[b]
    ]


@pytest.mark.parametrize(
    ("count", "shards"), [(10**3, 5), (10**8, 15), (10**10, 35), (10**18, 126)]
)
def test_values_within_radius_share_a_shard_at_any_scale(count, shards):
    masks = build_shard_masks(4, count)
    assert len(masks) == shards
    for flipped_bits in combinations(range(50, 64), 4):
        assert any(sum(1 << bit for bit in flipped_bits) & mask == 0 for mask in masks)


@pytest.mark.parametrize("is_large", [False, True])
def test_skewed_shards_preserve_connected_components(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    values = random_walk(1, 800)
    signed_values = values.view(np.int64).tolist()
    edges = (
        find_hamming_edges(
            make_df(spark, zip(signed_values), "fingerprint long"), 4, tree_size=32
        )
        .distinct()
        .collect()
    )
    actual = min_component_ids(
        signed_values,
        [(signed_values.index(a), signed_values.index(b)) for a, b in edges],
    )
    assert actual == min_component_ids(signed_values, close_pairs(values, 4))


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_heavy_duplication(spark):
    rows = edge_case_rows() + [
        (100 + n, f"{random_text(9, 300)} {random_text(n, n % 9)}") for n in range(100)
    ]
    rows += [
        (300 + n, random_text(10, 20).replace("ka", "KA" if n % 2 else "ka"))
        for n in range(100)
    ]
    assert collect_sorted(cluster_by_simhash(documents(spark, rows))) == sort_rows(
        brute_force(rows)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, edge_case_rows()))
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        -5,
        1,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
        2**62,
    ]
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert collect_sorted(drop_near_duplicates(documents(spark, []))) == []


def test_simhash_near_duplicates_matches_brute_force(spark, data_dir):
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_id)
        for doc_id, value, min_id in brute_force(read_stored_rows(data_dir))
    ]
    assert collect_sorted(simhash_near_duplicates(spark, data_dir)) == sort_rows(
        expected
    )
