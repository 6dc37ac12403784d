"""Validate sketches and fitted models against exact results or held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tallyflow.functions.times import time_literal, week_start_date
from tallyflow.operators.keys import get_latest_per_key
from tallyflow.plans.assets.points import PointMap
from tallyflow.plans.assets.sql import WITH_ASSETS
from tallyflow.plans.clicks import sketches
from tallyflow.plans.clicks import queries as click_queries
from tallyflow.plans.clicks.journeys import is_tracked, filter_page_visits
from tallyflow.plans.clicks.pages import predict_time_spent
from tallyflow.plans.clicks.recommendations import recommend_pages
from tallyflow.plans.clicks.reports import build_page_report
from tallyflow.plans.clicks.store import flatten
from tallyflow.plans.readings import models
from tallyflow.plans.readings import queries as reading_queries
from tallyflow.plans.readings.faults import score_faults
from tallyflow.plans.readings.sql import METER_READINGS_WIDE
from tallyflow.sources.datasets import SCHEMAS, read_table, read_tables
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import INF, at, make_df, collect_sorted


def test_approx_report_is_exact_for_small_groups(spark, odd_dir):
    exact = build_page_report(read_table(spark, odd_dir, "page_views"))
    assert_same_rows(
        click_queries.approx_click_report(spark, odd_dir).toDF(*exact.columns), exact
    )


def test_approx_report_is_close_for_large_groups_and_zero_for_null_users(spark):
    user_expr = "if(id % 3 > 0, string(id % 50000), NULL)"
    views = spark.range(300_000, numPartitions=7).selectExpr(
        "string(id % 3)", "''", user_expr, "1D"
    )
    views = views.toDF("url", "country", "user_id", "time_spent")
    estimates = collect_sorted(
        sketches.estimate_page_report(views), "url", "approx_unique_users"
    )
    assert [users for _, users in estimates] == pytest.approx(
        [0, 50_000, 50_000], rel=0.05
    )


def test_weekly_sketches_count_returning_user_once(spark, odd_dir):
    tracked = flatten(read_table(spark, odd_dir, "click_store")).where(is_tracked())
    exact = tracked.groupBy("url", week_start_date("ts").alias("week_start")).agg(
        F.count("*").alias("num_clicks"),
        count_distinct(col("ts").cast("date")).cast("int").alias("active_days"),
        count_distinct("user_id").alias("approx_unique_users"),
    )
    assert_same_rows(click_queries.approx_weekly_page_users(spark, odd_dir), exact)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = """CASE WHEN id % 1000 < 5 THEN '' WHEN id % 1000 < 8 THEN 'light' WHEN id % 1000 < 108 THEN 'home'
        ELSE string(id) END AS url"""
    views = (
        spark.range(400_000, numPartitions=6)
        .selectExpr(url_expr)
        .union(make_df(spark, [(None,)], "url STRING"))
    )
    expected = [
        ("", pytest.approx(2_000, abs=400), 400_000),
        ("home", pytest.approx(40_000, abs=400), 400_000),
    ]
    assert collect_sorted(sketches.find_heavy_hitter_pages(views)) == expected
    assert sketches.find_heavy_hitter_pages(views.where("url = 'absent'")).isEmpty()


def test_heavy_hitters_match_exact_view_shares_within_tolerance(spark, data_dir):
    shares = (
        run_sql("SELECT url FROM page_views", data_dir)
        .to_pandas()
        .url.value_counts(normalize=True)
    )
    heavy_hitters = {
        url
        for (url,) in collect_sorted(
            click_queries.approx_heavy_pages(spark, data_dir), "url"
        )
    }
    assert (
        set(shares.index[shares >= 0.005])
        <= heavy_hitters
        <= set(shares.index[shares >= 0.004])
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    readings = (
        run_sql("SELECT * FROM point_history WHERE isfinite(value)", data_dir)
        .to_pandas()
        .groupby("point_id")
    )
    estimates = reading_queries.approx_reading_quantiles(spark, data_dir).collect()
    assert len(estimates) == readings.ngroups
    for point, count, high_count, *quantiles in estimates:
        values = readings.get_group(point).value
        assert (count, high_count) == (len(values), (values >= 10_000).sum())
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles, strict=True):
            ranks = np.arange((values < estimate).sum(), (values <= estimate).sum()) + 1
            assert np.abs(ranks - probability * count).min() <= 0.002 * count + 1


def test_time_spent_model_matches_closed_form_ridge_solution(spark, odd_dir):
    views = run_sql("SELECT * FROM page_views", odd_dir).to_pandas()
    design = pd.get_dummies(views[["url", "country"]], dummy_na=True).to_numpy(float)
    is_training = (views.time_spent >= 0).to_numpy()
    x_train = design[is_training]
    y_train = np.log1p(views.time_spent[is_training])
    effects = np.linalg.solve(
        x_train.T @ x_train + 10 * np.eye(design.shape[1]),
        x_train.T @ (y_train - y_train.mean()),
    )
    predictions = np.expm1(y_train.mean() + design @ effects)
    expected = {
        (view.url, view.country): predictions[view.Index] for view in views.itertuples()
    }

    fitted = click_queries.time_spent_model(spark, odd_dir).collect()
    assert {
        (row.url, row.country): row.predicted_time_spent for row in fitted
    } == pytest.approx(expected, rel=1e-9)
    assert sum(row.training_rows for row in fitted) == is_training.sum()


def test_time_spent_model_predicts_null_without_training_rows(spark):
    views = make_df(spark, [("/", None, "u1", -1.0)], SCHEMAS["page_views"])
    assert collect_sorted(predict_time_spent(views)) == [("/", None, 0, None)]


def test_recommendations_beat_popularity_baseline_on_held_out_clicks(
    spark, large_data_dir
):
    visits = filter_page_visits(
        flatten(read_table(spark, large_data_dir, "click_store"))
    )
    holdout_df = get_latest_per_key(visits, ["user_id"], ["ts", "click_id"])
    train_df = visits.join(holdout_df, "click_id", "left_anti")

    def count_hits(**options):
        return (
            recommend_pages(train_df, **options)
            .join(holdout_df, ["user_id", "url"])
            .count()
        )

    assert count_hits() > count_hits(popularity_votes=1e12) > 0


def test_flow_model_is_accurate_after_cutoff_without_target_leakage(spark, data_dir):
    holdout_sql = f"""
        SELECT container_id, timestamp, flow_rate FROM ({METER_READINGS_WIDE})
        WHERE differential_pressure > 0 AND static_pressure > 0 AND flow_rate > 0
        QUALIFY timestamp >= '2006-02-15'
            AND count_if(timestamp < '2006-02-15') OVER (PARTITION BY container_id) >= 20"""
    predicted = reading_queries.flow_rate_model(spark, data_dir).toArrow()
    assert_same_rows(
        predicted.drop_columns("predicted_flow_rate"), run_sql(holdout_sql, data_dir)
    )
    assert (
        predicted.to_pandas().eval("abs(predicted_flow_rate / flow_rate - 1)").median()
        < 0.025
    )

    meters, history = read_tables(spark, data_dir, "meters", "point_history")
    cutoff = reading_queries.FLOW_MODEL_CUTOFF
    flow_points = [point for (point,) in collect_sorted(meters, "flow_rate")]
    is_holdout_flow = col("point_id").isin(flow_points) & (
        col("capture_date") >= time_literal(cutoff)
    )
    masked_history = history.withColumn(
        "value", when(is_holdout_flow, 1.0).otherwise(col("value"))
    )
    masked_predictions = models.predict_flow(meters, masked_history, cutoff).toArrow()
    masked_predictions = masked_predictions.join(
        predicted, ["container_id", "timestamp"], join_type="left semi"
    )
    assert_same_rows(
        masked_predictions.drop_columns("flow_rate"),
        predicted.drop_columns("flow_rate"),
    )


def test_profile_clusters_are_compact_and_assign_meters_to_nearest_centroid(
    spark, data_dir
):
    medians_sql = """
        SELECT container_id, hour(capture_date) // 3 AS block, median(value) AS value
        FROM meters JOIN point_history ON point_id = flow_rate
        WHERE value > 0 AND value < 10000 AND capture_date IS NOT NULL GROUP BY ALL"""
    blocks = (
        run_sql(medians_sql, data_dir)
        .to_pandas()
        .pivot(index="container_id", columns="block", values="value")
    )
    profiles = blocks.div(blocks.mean(axis=1), axis=0).dropna()
    result = (
        reading_queries.meter_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("container_id")
        .sort_index()
    )
    assert result.index.equals(profiles.index)

    centroids = profiles.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(result.cluster)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-12)
    assert (result.distance**2).sum() < 0.25 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("shapes", [0, 1, 3])
def test_identical_profiles_share_cluster_with_fewer_distinct_profiles_than_clusters(
    spark, shapes
):
    rows = [(meter, [float(meter // 2)] * 8) for meter in range(2 * shapes)]
    clustered = collect_sorted(
        models.cluster_profiles(
            make_df(spark, rows, "container_id BIGINT, profile ARRAY<DOUBLE>")
        )
    )
    clusters = [cluster for _, cluster, _ in clustered]
    assert clusters[::2] == clusters[1::2] and sorted(clusters[::2]) == list(
        range(shapes)
    )
    assert all(distance == 0 for *_, distance in clustered)


def test_fault_scores_detect_injected_faults_even_within_normal_range(spark):
    rng = np.random.default_rng(8)
    values = (
        100 + 30 * np.sin(np.arange(600) / 10)[:, None] + rng.normal(0, 1, (600, 3))
    )
    # Slot 16 is at the cycle's peak, where a value typical of the trough is inconsistent with the other sensors.
    values[16, 0], values[200, 1], values[300, 2] = 75, 9000, -INF
    values[400, 1], values[500, :2] = 99999, (10000, -9999)
    times = [at("00:00") + slot * timedelta(minutes=15) for slot in range(601)]
    readings = [
        (point, times[slot], value)
        for (slot, point), value in np.ndenumerate(values)
        if (slot + point) % 11
    ]
    readings.append((2, times[600], 99999))
    schema = "container_id BIGINT, a BIGINT, b BIGINT, c BIGINT, unwired BIGINT"
    points = PointMap.of_assets(
        make_df(spark, [(1, 0, 1, 2, None), (2, 3, None, None, None)], schema)
    )

    scores = score_faults(make_df(spark, readings, SCHEMAS["point_history"]), points)
    expected = [
        (times[slot], metric)
        for slot, metric in zip((16, 200, 300, 400, 500, 600), "abcbac")
    ]
    assert (
        collect_sorted(scores.where("is_fault"), "timestamp", "suspect_metric")
        == expected
    )

    outlier = (3, times[300] + timedelta(days=365), 99999)
    scores_with_outlier = score_faults(
        make_df(spark, [*readings, outlier], SCHEMAS["point_history"]), points
    )
    assert_same_rows(scores_with_outlier.where("container_id = 1"), scores)
    assert collect_sorted(
        scores_with_outlier.where("container_id = 2"), "is_fault"
    ) == [(True,)]


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_fault_scores_cover_all_measured_slots_and_flag_error_codes(
    spark, request, folder
):
    slots_sql = f"""{WITH_ASSETS}
    SELECT container_id, timestamp, list(operation) FILTER (value >= 10000 OR isinf(value)) AS codes
    FROM uses JOIN (
        SELECT point_id, time_bucket(INTERVAL 15 MINUTE, capture_date) AS timestamp, avg(value) AS value
        FROM point_history WHERE capture_date IS NOT NULL AND NOT isnan(value) GROUP BY ALL) USING (point_id)
    GROUP BY ALL ORDER BY ALL"""
    expected = run_sql(slots_sql, request.getfixturevalue(folder)).to_pylist()
    scores = collect_sorted(
        reading_queries.sensor_fault_scores(spark, request.getfixturevalue(folder))
    )
    assert any(slot["codes"] for slot in expected)
    for (meter, time, score, suspect_metric, is_fault), slot in zip(
        scores, expected, strict=True
    ):
        assert (meter, time) == (
            slot["container_id"],
            slot["timestamp"],
        ) and 0 <= score < INF
        assert not slot["codes"] or (is_fault and suspect_metric in slot["codes"])


def test_flow_predictions_are_not_capped(spark):
    schema = "container_id BIGINT, differential_pressure BIGINT, static_pressure BIGINT, flow_rate BIGINT"
    examples = {"00:00": (1, 1, 5000), "01:00": (9, 9, 1)}
    readings = [
        (point, at(time), value)
        for time, row in examples.items()
        for point, value in enumerate(row, 1)
    ]
    meters = make_df(spark, [(1, 1, 2, 3)], schema)
    history = make_df(spark, readings, SCHEMAS["point_history"])
    predicted = models.predict_flow(meters, history, at("00:30"), min_examples=1)
    assert collect_sorted(predicted, "predicted_flow_rate") == [(45_000,)]
