"""Tests for the physical plan properties that matter most at scale."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from tallyflow import workspace
from tallyflow.operators import skew
from tallyflow.operators.grid import explode_slots
from tallyflow.operators.prefilters import BLOOM_SETTINGS, KeyFilter
from tallyflow.operators.sequences import Sequences
from tallyflow.plans.assets.points import join_wells
from tallyflow.plans.clicks.store import flatten, open_click_store
from tallyflow.plans.series.rows import CheckedAssets, build_window_rows
from tallyflow.plans.series.settings import LoadSettings
from tallyflow.plans.series.target import open_series
from tallyflow.registry import all_queries
from tallyflow.session import session_settings
from tallyflow.sources.datasets import read_table, read_tables
from tallyflow.sources.keyed_table import CounterTable, KeyedTable
from tests.support.clicks import make_stored_clicks
from tests.support.rows import at, make_df, collect_sorted


@pytest.fixture
def explain(capsys):
    def explain_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


@pytest.fixture
def plan(spark, small_data_dir, explain):
    return lambda name: explain(all_queries()[name].run(spark, small_data_dir))


@pytest.fixture
def load_plan(spark, small_data_dir, explain):
    meters, wells, history = read_tables(
        spark, small_data_dir, "meters", "wells", "point_history"
    )
    assets = CheckedAssets.of(join_wells(meters, wells))
    settings = LoadSettings()
    return explain(
        build_window_rows(assets, history, settings, settings.window_after(None))
    )


def steps(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_load_pushes_down_time_range_and_does_not_shuffle_grid(load_plan):
    assert "GreaterThanOrEqual(capture_date,2006-01-01T00:00)" in load_plan
    assert "LessThanOrEqual(capture_date,2006-01-31T00:14:59.999999)" in load_plan
    operators = steps(load_plan)
    assert operators.count("Exchange") == 2
    assert "Exchange" not in operators[operators.index("Generate") :]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", load_plan)


def test_load_applies_windows_to_grid_only_for_rolling_frames(spark, explain):
    assets = make_df(
        spark,
        [(1, 2, 3)],
        "container_id BIGINT, differential_pressure BIGINT, flow_today BIGINT",
    )
    history = make_df(
        spark,
        [(3, at("01:00"), 5)],
        "point_id BIGINT, capture_date TIMESTAMP_NTZ, value DOUBLE",
    )
    settings = LoadSettings(origin=at("00:00"))
    operators = steps(
        explain(
            build_window_rows(
                CheckedAssets.of(assets), history, settings, settings.window_after(None)
            )
        )
    )
    assert operators[operators.index("Generate") :].count("Window") == 2


@pytest.mark.usefixtures("as_if_large")
def test_load_does_not_broadcast_large_tables(load_plan):
    assert "Broadcast" not in load_plan


@pytest.mark.parametrize(
    "name",
    [
        "click_sessions",
        "click_time_spent",
        "page_time_quantiles",
        "series_custom_calcs",
        "series_rolling_reducers",
        "stuck_sensor_runs",
        "time_weighted_means",
        "topic_offset_audit",
        "user_click_bursts",
    ],
)
def test_non_skewed_keys_are_shuffled_once(plan, name):
    assert steps(plan(name)).count("Exchange") == 1


def test_chained_calculations_share_one_sort_and_prune_columns(plan):
    query_plan = plan("series_custom_calcs")
    assert steps(query_plan).count("Sort") == 1
    assert (
        "struct<container_id:bigint,casing_pressure:double,timestamp:timestamp_ntz>"
        in query_plan
    )


def test_unused_nested_fields_are_pruned(plan):
    assert "struct<click_data:struct<user_id:string,timestamp:string>>" in plan(
        "user_retention"
    )


@pytest.mark.parametrize(
    "name", ["series_latest_row", "top_pages_by_country", "click_store_changes"]
)
def test_top_n_limit_is_applied_before_and_after_shuffle(plan, name):
    assert steps(plan(name)).count("WindowGroupLimit") == 2


def test_time_range_prunes_partitions(spark, small_data_dir, explain, tmp_path):
    target = open_series(spark, str(tmp_path / "target"))
    target.create(read_table(spark, small_data_dir, "meter_series"))
    recent_df = target.read_between(datetime(2006, 1, 1), datetime(2006, 1, 2))
    assert re.search(
        r"PartitionFilters: .*series_month#\d+ >= 2006-01-01", explain(recent_df)
    )


@pytest.fixture
def logged_table(spark, tmp_path):
    schema = "meter BIGINT, time TIMESTAMP_NTZ, edition INT"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["time", "meter"], precedence=["edition"]
    )
    table.replace(make_df(spark, [(1, at("01:00"), 1), (2, at("01:00"), 1)], schema))
    table.upsert(make_df(spark, [(1, at("01:00"), 2)], schema), "change")
    return table


def operators_before_first_shuffle(plan: str, scan: str) -> list[str]:
    """Return operator details from the matching scan up to its first shuffle, or the plan root if there is none."""
    details = dict(re.findall(r"^\((\d+)\) (.*?)\n\n", plan, re.MULTILINE | re.DOTALL))
    tree = re.findall(
        r"^([ :+*-]*).*?\((\d+)\)$", plan.partition("\n\n")[0], re.MULTILINE
    )
    path, depth = [], None
    for indent, node_id in reversed(tree):
        if (
            len(indent) < depth
            if path
            else details[node_id].startswith("Scan") and scan in details[node_id]
        ):
            path.append(details[node_id])
            depth = len(indent)
            if path[-1].startswith("Exchange"):
                break
    return path


@pytest.mark.parametrize("is_large", [False, True])
def test_only_change_log_is_shuffled_regardless_of_size(
    request, logged_table, explain, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    plan = explain(logged_table.read())
    assert (steps(plan).count("Scan"), steps(plan).count("Exchange")) == (2, 1)
    assert operators_before_first_shuffle(plan, "Bucketed: true")[-1].startswith(
        "AdaptiveSparkPlan"
    )


def test_click_store_and_counter_snapshots_are_not_shuffled(spark, tmp_path, explain):
    store = open_click_store(spark, f"{tmp_path}/store")
    clicks = make_stored_clicks(spark, ("k1", "u1", None, None))
    counters = CounterTable(
        spark,
        f"{tmp_path}/counters",
        "click_id STRING, url STRING, n BIGINT",
        ["click_id", "url"],
    )
    for table in (store, counters):
        table.replace(clicks)
        table.upsert(clicks, "change")
    filtered_dfs = store.read().where("click_id > 'k'"), counters.read(
        lambda df: df.dropna(subset="url")
    )
    for df in (
        flatten(store.read()).select("url", "ts"),
        counters.read(),
        *filtered_dfs,
    ):
        assert operators_before_first_shuffle(explain(df), "Bucketed: true")[
            -1
        ].startswith("AdaptiveSparkPlan")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "load",
        "reading_downsample",
        "meter_readings_wide",
        "production_decline_forecast",
    ],
)
def test_bloom_filter_drops_unmapped_points_before_shuffle_when_not_broadcasting(
    request, plan, name
):
    query_plan = request.getfixturevalue("load_plan") if name == "load" else plan(name)
    operators = operators_before_first_shuffle(query_plan, "point_history")
    assert operators[-1].startswith("Exchange") and re.search(
        r"might_contain\(.*xxhash64\(point_id", operators[1]
    )


@pytest.mark.usefixtures("as_if_large")
def test_bloom_filter_size_scales_with_key_count(spark, explain):
    limits = (
        "expectedNumItems",
        "maxNumItems",
        "numBits",
        "maxNumBits",
        "creationSideThreshold",
    )
    df = workspace.materialize(spark.range(9000).selectExpr("nullif(id, 0) AS key"))
    with session_settings(spark, {f"{BLOOM_SETTINGS}.{name}": 100 for name in limits}):
        filtered_df = KeyFilter.of(
            df.where("key IS NULL OR key % 3 = 0"), ["key"], 9000
        )(df)
        assert re.search(r"bloom_filter_agg\(.*, 3000, 30000,", explain(filtered_df))
        assert filtered_df.count() == 3000


@pytest.mark.usefixtures("as_if_large")
def test_late_meter_filter_is_pushed_down_to_scans(spark, logged_table, explain):
    plan = explain(
        logged_table.read_since(
            make_df(spark, [(2, at("00:00"))], "meter BIGINT, time TIMESTAMP_NTZ")
        )
    )
    assert (
        len(re.findall(r"PushedFilters: .*EqualTo\(meter,2\)", plan))
        == steps(plan).count("Scan")
        == 2
    )


@pytest.mark.parametrize("dominant_rows", [0, 2000])
def test_only_hot_keys_are_split(spark, explain, monkeypatch, dominant_rows):
    monkeypatch.setattr(skew, "_DEFAULT_HOT_KEY_ROWS", 10)
    df = spark.range(-dominant_rows, 4000).selectExpr(
        "greatest(id DIV 100, 0) AS key", "id"
    )
    assert len(skew.HotKeys.find(df, ["key"]).hashes) == bool(dominant_rows)
    numbered_df = (
        Sequences.of(df, ["key"], ["id"]).with_running_sum("number", lit(1)).rows()
    )
    assert (steps(explain(numbered_df)).count("Exchange") == 1) == (not dominant_rows)
    assert [n for *_, n in collect_sorted(numbered_df)] == [
        *range(1, dominant_rows + 101),
        *[*range(1, 101)] * 39,
    ]


def test_long_gap_fill_is_distributed_across_partitions(spark):
    gap_df = make_df(
        spark,
        [(at("00:00"), at("00:00", day=2))],
        "first TIMESTAMP_NTZ, last TIMESTAMP_NTZ",
    )
    slots_df = explode_slots(
        gap_df, "first", "last", timedelta(seconds=1), "slot", spread=True
    )
    assert slots_df.count() == slots_df.distinct().count() == 86_401
    assert (
        max(
            row_count
            for _, row_count in slots_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 30_000
    )


def test_materialize_writes_to_shared_directory(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert workspace.shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(spark, "scratch")
