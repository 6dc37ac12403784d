"""Validate the iterative operators against brute-force reference implementations."""

from random import Random

import numpy as np
import pytest

from tallyflow.operators.clipping import sigma_clip
from tallyflow.operators.effects import fit_additive_effects
from tallyflow.operators.graphs import connected_components, weighted_page_rank
from tallyflow.operators.nearest import find_nearest_sites
from tests.support.rows import make_df, collect_sorted


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = Random(1).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 1000) for node in [*range(1001, 1200), 2000]
    ]
    assert (
        collect_sorted(
            connected_components(make_df(spark, edges, "a BIGINT, b BIGINT"))
        )
        == expected
    )


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 3, 4)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.full(5, 0.2)
    for _ in range(4):
        expected = 0.15 / 5 + 0.85 * (adjacency / adjacency.sum(axis=0)) @ expected

    graph = spark.range(5).toDF("node"), make_df(
        spark, edges, "source BIGINT, target BIGINT, weight BIGINT"
    )
    assert [
        score for _, score in collect_sorted(weighted_page_rank(*graph, 4, 0.85))
    ] == pytest.approx(expected)


def test_additive_effects_converge_to_optimum_on_weakly_connected_design(spark):
    rng = Random(2)
    pages = [None, "", *"abcdefghij"]
    countries = [None, "", "x", "y"]
    pairs = [(page, countries[index % 4]) for index, page in enumerate(pages)] + [
        ("a", None),
        ("z", "unmeasured"),
    ]
    counts = [rng.choice([1, 30, 100_000]) for _ in pages] + [1, 0]
    cells = [
        (*pair, n, n * rng.uniform(-2, 2))
        for pair, n in zip(pairs, counts, strict=True)
    ]

    levels = [
        (factor, level)
        for factor in (0, 1)
        for level in {pair[factor] for pair in pairs}
    ]
    design = np.array(
        [[pair[factor] == level for factor, level in levels] for pair in pairs],
        dtype=float,
    )
    normal_matrix = design.T @ np.diag(counts) @ design + 10 * np.eye(len(levels))
    expected = design @ np.linalg.solve(
        normal_matrix, design.T @ [cell[3] for cell in cells]
    )

    cells_df = make_df(
        spark, cells, "page STRING, country STRING, n BIGINT, total DOUBLE"
    )
    effects = fit_additive_effects(cells_df, "page", "country", penalty=10)
    fitted = {(row.page, row.country): row.effect for row in effects.collect()}
    assert [fitted[pair] for pair in pairs] == pytest.approx(expected, abs=1e-9)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("passes", [2, 10])
def test_sigma_clip_matches_reference_for_hot_and_regular_keys(spark, passes):
    rng = Random(3)
    outliers = [10.0**power for power in range(1, 6)]
    groups = {
        1: [rng.gauss(0, 1) for _ in range(400)] + outliers,
        2: [rng.gauss(0, 1) for _ in range(40)] + outliers,
        3: [0.1] * 100,
        4: [0.1] * 7,
        5: [5.0],
    }
    expected = []
    for key, values in groups.items():
        inliers = np.array(values)
        for _ in range(passes):
            if inliers.min() < inliers.max():
                inliers = inliers[
                    np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
                ]
        expected += [(key, value) for value in sorted(inliers)]

    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key INT, value DOUBLE",
    )
    assert collect_sorted(sigma_clip(df, "key", "value", 3, passes)) == expected


def test_nearest_sites_in_dense_cells_near_pole_and_across_antimeridian(spark):
    rng = Random(4)

    def generate_coordinates(count):
        for _ in range(count):
            yield 32 + rng.gauss(0, 0.08), -115 + rng.gauss(0, 0.08)
            yield 32 + rng.gauss(0, 0.001), -115 + rng.gauss(0, 0.001)
            yield 90 - rng.uniform(0, 0.1), rng.uniform(-180, 180)
            yield rng.gauss(5, 0.3), rng.choice([-1, 1]) * rng.uniform(179.95, 180)

    probes = list(generate_coordinates(30))
    sites = list(generate_coordinates(25)) * 2
    site_lat, site_long = np.radians(sites).T
    expected = []
    for probe_id, (lat, long) in enumerate(np.radians(probes)):
        lat_term = np.sin((site_lat - lat) / 2)
        long_term = np.sin((site_long - long) / 2)
        distances = (
            2
            * 6371
            * np.arcsin(
                np.sqrt(lat_term**2 + np.cos(lat) * np.cos(site_lat) * long_term**2)
            )
        )
        if distances.min() <= 5:
            expected.append(
                (probe_id, distances.argmin(), pytest.approx(distances.min()))
            )

    def make_points_df(positions, id_column):
        rows = [(index, *position) for index, position in enumerate(positions)]
        return make_df(spark, rows, f"{id_column} INT, lat DOUBLE, long DOUBLE")

    actual = find_nearest_sites(
        make_points_df(probes, "probe_id"),
        make_points_df(sites, "site_id"),
        radius_km=5,
        cell_capacity=4,
    )
    assert 0 < len(expected) < len(probes)
    assert collect_sorted(actual) == expected
