from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyflow.llm import cli
from tallyflow.llm.kernels.eigen import pivoted_cholesky, principal_axes
from tallyflow.llm.whitening import (
    Moments,
    Whitening,
    fit_whitening,
    compute_vector_moments,
)
from tallyflow.session import session_settings
from tests.support.rows import INF, NAN, make_df, collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors):
    return make_df(spark, enumerate(vectors), VECTOR_SCHEMA)


@pytest.mark.parametrize(
    "rows, size", [(1, 1), (9, 2), (40, 7), (5, 12), (300, 64), (20, 64), (700, 225)]
)
def test_principal_axes_match_dense_eigensolver(rows, size):
    points = np.random.default_rng(size).normal(size=(rows, size))
    matrix, rank = points.T @ points, min(rows, size)
    eigenvalues, axes = principal_axes(matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:rank], rel=1e-11
    )
    assert axes @ axes.T == pytest.approx(np.eye(rank), abs=1e-13)
    assert matrix @ axes.T == pytest.approx(
        axes.T * eigenvalues, abs=1e-12 * eigenvalues[0]
    )


def test_cholesky_factor_is_triangular_in_pivot_order_with_decreasing_pivots():
    points = np.random.default_rng(1).normal(size=(30, 6)) * [1, 50, 3, 0.1, 9, 200]
    factor = pivoted_cholesky(points.T @ points)
    permuted = factor[:, np.argsort((factor != 0).sum(axis=0))]
    assert (
        np.array_equal(permuted, np.triu(permuted))
        and (np.diff(permuted.diagonal()) < 0).all()
    )
    assert factor.T @ factor == pytest.approx(points.T @ points)


def test_small_eigenvalues_retain_relative_accuracy():
    scales = np.array([1e-9, 1e9, 1, 1e-4])
    points = np.random.default_rng(2).normal(size=(50, 4))
    eigenvalues, _ = principal_axes((points * scales).T @ (points * scales))
    assert eigenvalues.prod() / scales.prod() ** 2 == pytest.approx(
        np.linalg.det(points.T @ points), rel=1e-12
    )


def test_repeated_eigenvalues_have_orthogonal_axes():
    eigenvalues, axes = principal_axes(np.eye(5) + 1)
    assert eigenvalues == pytest.approx(
        [6, 1, 1, 1, 1]
    ) and axes @ axes.T == pytest.approx(np.eye(5), abs=1e-14)


def test_whitening_matches_numpy_for_vectors_with_large_mean(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e7
    points[:130] = points[0]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        [1.0] * 7,
        *([value, *[1.0] * 5] for value in (None, NAN, INF, -INF)),
    ]
    df = (
        table(spark, [*points.tolist(), *invalid_vectors])
        .repartition(5)
        .withColumn("vector", lit("passes"))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        model = fit_whitening(df, components=4)
        whitened_df = model.apply(df.withColumn("whitened", lit("replaced")))
        actual = [
            vector for _, vector in collect_sorted(whitened_df, "vec_id", "whitened")
        ]

    centred = points - points.mean(axis=0)
    eigenvalues, axes = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / 400)
    )
    expected = centred @ axes[:, :4] / np.sqrt(eigenvalues[:4])
    assert actual[400:] == [None] * len(invalid_vectors)
    assert np.array(actual[:400]) == pytest.approx(
        expected * np.sign(expected[0] * actual[0]), abs=1e-6
    )
    assert model.explained == pytest.approx(
        eigenvalues[:4] / eigenvalues.sum(), rel=1e-9
    )
    assert compute_vector_moments(whitened_df, "whitened").identity_error() < 1e-10
    assert collect_sorted(whitened_df.select("vector").distinct()) == [("passes",)]


def test_drops_zero_variance_directions(spark):
    df = table(spark, [[x, 2.0 * x, 0.1] for x in (1.0, 3.0, 5.0)])
    model = fit_whitening(df)
    assert model.components == pytest.approx(np.array([[1, 2, 0]]) / np.sqrt(5))
    assert np.ravel(collect_sorted(model.apply(df), "whitened")) == pytest.approx(
        [-(1.5**0.5), 0, 1.5**0.5]
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None, [NAN]], [None, None]),
        ([[0.1, 0.7]], [[]]),
        ([[0.1, 0.7]] * 7, [[]] * 7),
    ],
)
def test_zero_variance_input_yields_no_components(spark, vectors, expected):
    df = table(spark, vectors)
    model = fit_whitening(df)
    assert not len(model.explained)
    assert [
        vector for (vector,) in collect_sorted(model.apply(df), "whitened")
    ] == expected


def compute_moments(points):
    centred = points - points.mean(axis=0)
    return Moments(len(points), points.sum(axis=0), centred.T @ centred)


def test_incremental_fit_of_saved_model_matches_full_fit(spark, tmp_path):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(90, 5)) @ rng.normal(size=(5, 5)) + 1e4
    # One dimension is constant, and another varies only between the old and new batches.
    points[:, 3], points[:, 4] = 0.1, np.arange(90) < 67
    for name, vectors in (
        ("old", points[:67].tolist()),
        ("new", [*points[67:].tolist(), None, *[[1.0]] * 30]),
    ):
        table(spark, vectors).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    cli.main(
        [
            "fit-whitening",
            f"--input={tmp_path}/old",
            f"--output={tmp_path}/first",
            "--components=1",
        ]
    )
    cli.main(
        [
            "fit-whitening",
            f"--input={tmp_path}/new",
            f"--output={tmp_path}/both",
            f"--extend={tmp_path}/first",
        ]
    )
    cli.main(
        [
            "whiten",
            f"--input={tmp_path}/new",
            f"--output={tmp_path}/white",
            f"--model={tmp_path}/both",
        ]
    )

    model = Whitening.load(spark, f"{tmp_path}/both")
    assert model.moments.count == 90
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[:0:-1], rel=1e-9
    )
    restored = collect_sorted(
        model.restore(spark.read.parquet(f"{tmp_path}/white")), "vec_id", "restored"
    )
    assert np.array([vector for _, vector in restored[:23]]) == pytest.approx(
        points[67:], abs=1e-9
    )
    assert [vector for _, vector in restored[23:]] == [None] * 31


@pytest.mark.parametrize("rows, width", [(20, 4), (1, 3), (1, 0)])
def test_save_load_round_trip_is_exact_even_without_components(
    spark, tmp_path, rows, width
):
    model = Whitening.of(
        compute_moments(np.random.default_rng(6).normal(size=(rows, width))),
        components=2,
    )
    model.save(spark, f"{tmp_path}/fit")
    np.testing.assert_equal(
        astuple(Whitening.load(spark, f"{tmp_path}/fit")), astuple(model)
    )


def test_adding_moments_ignores_empty_operand_and_rejects_dimension_mismatch():
    empty = Moments(0, np.zeros(0), np.zeros((0, 0)))
    moments = compute_moments(np.eye(3))
    assert empty + moments is moments and moments + empty is moments
    with pytest.raises(ValueError, match="width"):
        moments + compute_moments(np.eye(2))


def test_fit_raises_on_zero_components_or_overflow(spark):
    with pytest.raises(ValueError, match="component"):
        fit_whitening(table(spark, []), components=0)
    with pytest.raises(OverflowError):
        fit_whitening(table(spark, [[1e200], [-1e200]]))
