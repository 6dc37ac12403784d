"""Partition counts scale with row counts, keeping task sizes bounded without changing results."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyflow.operators.sequences import Sequences
from tallyflow.operators.sizing import TASK_ROWS_SETTING
from tallyflow.operators.skew import HOT_KEY_ROWS_SETTING
from tallyflow.registry import all_queries
from tallyflow.session import session_settings
from tallyflow.sources.datasets import SCHEMAS, table_path
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import arrow_table, at, collect_sorted


@pytest.fixture
def checked_plan(spark, tmp_path, capsys):
    """Return a function that validates a query against its reference SQL and returns the physical plan.

    The synthetic data has 20 points with 60 readings each and one point with 800.
    """
    readings = [
        (point, 60 * hour, point + hour // 30)
        for point in range(1, 21)
        for hour in range(60)
    ]
    readings += [(0, 5 * i, i // 500) for i in range(800)]
    tables = {
        "point_history": [
            (point, at("00:00") + timedelta(minutes=offset), value)
            for point, offset, value in readings
        ],
        "meters": [
            (meter, *[None] * 6, 1, meter, None, meter + 1, meter, None)
            for meter in range(21)
        ],
        "wells": [(1, None, None, None, 0, 2)],
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, SCHEMAS[name]), table_path(str(tmp_path), name)
        )

    def validate_and_explain(query_name: str) -> str:
        query = all_queries()[query_name]
        with session_settings(
            spark, {TASK_ROWS_SETTING: 100, HOT_KEY_ROWS_SETTING: 100}
        ):
            result_df = query.run(spark, str(tmp_path))
            result_df.explain()
            assert_same_rows(result_df, run_sql(query.sql, str(tmp_path)))
        return capsys.readouterr().out

    return validate_and_explain


def shuffle_partition_counts(plan: str, *keys: str) -> set[int]:
    """Return the partition counts of shuffles that hash-partition on the given keys."""
    columns_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return set(
        map(
            int,
            re.findall(rf"Exchange hashpartitioning\({columns_pattern}(\d+)\)", plan),
        )
    )


def test_run_detection_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("stuck_sensor_runs")
    assert 12 in shuffle_partition_counts(plan, "point_id")
    assert shuffle_partition_counts(plan, "point_id", "_group") == {8}


def test_weighted_mean_partitions_scale_for_regular_and_hot_keys(checked_plan):
    plan = checked_plan("time_weighted_means")
    assert 12 in shuffle_partition_counts(plan, "point_id")
    assert 8 in shuffle_partition_counts(plan, "point_id", "_slice")


def test_hot_key_aggregation_partitions_scale_with_row_count(spark):
    def count_duplicates(df):
        return (
            df.groupBy("key", "position")
            .count()
            .withColumn("task", spark_partition_id())
        )

    input_df = spark.range(4000).selectExpr(
        "id DIV 4000 AS key", "id DIV 2 AS position"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: 200, HOT_KEY_ROWS_SETTING: 1000}):
        aggregated_df = Sequences.of(
            input_df, ["key"], ["position"], condense=count_duplicates
        ).rows()
    assert collect_sorted(aggregated_df, "position", "count") == [
        (position, 2) for position in range(2000)
    ]
    assert (
        max(size for _, size in aggregated_df.groupBy("task").count().collect()) <= 200
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_bucketing_and_rollup_partitions_scale_with_row_count(checked_plan):
    plan = checked_plan("reading_resolutions")
    assert (
        shuffle_partition_counts(plan, "point_id"),
        shuffle_partition_counts(plan, "point_id", "week"),
    ) == ({12}, {20})


@pytest.mark.parametrize("is_large", [False, True])
def test_bucket_join_and_merge_partitions_scale_with_row_count(
    request, checked_plan, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    plan = checked_plan("meter_readings_wide")
    assert shuffle_partition_counts(plan, "container_id", "timestamp") == {20}
    if is_large:
        assert shuffle_partition_counts(plan, "point_id", "_salt") == {20}
        assert "might_contain" in plan


def test_streaming_series_fill_and_read_partitions_scale_with_slot_count(checked_plan):
    plan = checked_plan("stream_production_rate")
    # There are 5,007 time slots across all meters.
    assert min(shuffle_partition_counts(plan, "container_id"), default=0) > 50
