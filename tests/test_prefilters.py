"""Tests that key filters return exactly the matching rows, regardless of filtering strategy."""

import pytest

from tallyflow.operators.joins import BROADCAST_BYTES_SETTING
from tallyflow.operators.prefilters import KeyFilter, build_text_key_filter
from tallyflow.operators.skew import HotKeys
from tallyflow.session import session_settings
from tallyflow.sources.keyed_table import KeyedTable
from tests.support.rows import collect_sorted


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split evenly between one hot key, null keys and unique keys."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    # The second key is deliberately invalid UTF-8.
    edge_cases = (
        "WHEN 0 THEN NULL WHEN 1 THEN string(X'6BFF') WHEN 2 THEN repeat('k', 5000)"
    )
    key_expr = f"CASE id {edge_cases} ELSE 'k' || (1000 + id) END"
    table = KeyedTable(
        spark,
        f"{tmp_path_factory.mktemp('keyed')}/table",
        "key STRING, id BIGINT",
        ["key"],
    )
    table.replace(spark.range(2000).selectExpr(f"{key_expr} AS key", "id"))
    return table


def test_sketch_finds_same_hot_keys_as_exact_count(skewed, as_if_large):
    assert sorted(HotKeys.estimate(skewed, ["key"]).hashes) == sorted(
        HotKeys.find(skewed, ["key"]).hashes
    )
    assert not HotKeys.estimate(skewed, ["id"]) and not HotKeys.estimate(
        skewed.limit(0), ["key"]
    )


@pytest.mark.parametrize(
    "wanted, sizes",
    [("id % 3 = 1", [3000]), ("id < 2", [1, 3000]), ("id < 5", [2, 6000])],
)
def test_hot_keys_are_filtered_without_join(skewed, as_if_large, capsys, wanted, sizes):
    non_hot_df, *hot_dfs = (
        fn(skewed)
        for fn in KeyFilter.of(skewed.filter(wanted), ["key"], 9000).by_heat(skewed)
    )
    assert [df.count() for df in (non_hot_df, *hot_dfs)] == sizes
    assert not any("Exchange" in explain_plan(df, capsys) for df in hot_dfs)


def test_broadcast_depends_on_distinct_keys_not_row_count(spark, skewed):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: 1000}):
        assert KeyFilter.of(skewed.filter("id % 3 <> 1"), ["key"], 6000).is_broadcast
        assert not KeyFilter.of(skewed, ["key"], 9000).is_broadcast


@pytest.mark.parametrize(
    "ids, in_plan",
    [
        (range(7, 8), "EqualTo(key,k1007)"),
        (range(1500, 2000), "GreaterThanOrEqual(key,k2500)"),
        (range(0, 1), "LeftSemi"),
        (range(1, 2), "LeftSemi"),
        (range(2, 400), "LeftSemi"),
        (range(0), "LocalTableScan"),
    ],
)
def test_plain_string_keys_are_pushed_down_and_edge_case_keys_still_match(
    table, capsys, ids, in_plan
):
    keys_df = table.read().filter(f"id >= {ids.start} AND id < {ids.stop}")
    filtered_df = table.read(build_text_key_filter(keys_df, "key"))
    assert in_plan in explain_plan(filtered_df, capsys)
    assert collect_sorted(filtered_df, "id") == list(zip(ids))
