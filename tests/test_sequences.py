"""Ordered operators match plain window functions, whether or not a key is split into slices."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, lit

from tallyflow.operators.quantiles import aggregate_ranked, mean_capped_at, quantile
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tests.support.comparison import assert_same_rows
from tests.support.rows import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")

SIZES = {"hot": 700, None: 200, "quiet": 20, "single": 1}


def ordered_window():
    return Window.partitionBy("key").orderBy("position")


def make_rows():
    rng = Random(1)
    for key, size in SIZES.items():
        for position in range(size):
            # Include a run of nulls and a run of constant values that each span several slices.
            value = (
                None
                if 100 <= position < 350
                else 4.0 if 400 <= position < 650 else rng.choice([None, 1.0, 2.5])
            )
            yield key, position, value


ROWS = list(make_rows())


@pytest.fixture
def rows(spark):
    return make_df(
        spark, ROWS, "key STRING, position BIGINT, value DOUBLE"
    ).repartition(5)


@pytest.fixture
def sequences(rows):
    return Sequences.of(rows, ["key"], ["position"])


def test_hot_keys_are_split_into_small_slices(sequences):
    assert collect_sorted(sequences.whole.select("key").distinct()) == [
        ("quiet",),
        ("single",),
    ]
    assert (
        max(
            size
            for _, size in collect_sorted(sequences.sliced.groupBy("_slice").count())
        )
        <= 120
    )


def test_with_next_matches_lead(rows, sequences):
    expected = rows.withColumn("after", lead("value").over(ordered_window()))
    assert_same_rows(sequences.with_next(after="value").rows(), expected)


def test_running_sum(rows, sequences):
    sums = {
        "so_far": F.sum("position").over(ordered_window()),
        "total": F.sum("position").over(Window.partitionBy("key")),
    }
    assert_same_rows(
        sequences.with_running_sum("so_far", "position", total="total").rows(),
        rows.withColumns(sums),
    )


def test_forward_fill_crosses_all_null_slices_and_is_idempotent(rows, sequences):
    expected = rows.withColumn(
        "value", last("value", ignorenulls=True).over(ordered_window())
    )
    filled = sequences.carry_forward(["value"])
    assert_same_rows(filled.rows(), expected)
    assert_same_rows(filled.carry_forward(["value"]).rows(), expected)


@pytest.mark.parametrize("reach", [1, 150])
def test_window_frames_include_preceding_slices(rows, sequences, reach):
    def add_trailing_sum(df, window):
        return df.withColumn(
            "sum", F.sum("position").over(window.rowsBetween(-reach, 0))
        )

    assert_same_rows(
        sequences.look_back(add_trailing_sum, rows=reach).rows(),
        add_trailing_sum(rows, ordered_window()),
    )


def test_runs_are_merged_across_slices(spark, sequences):
    annotated = sequences.with_next(after="value").with_columns(length=lit(1))
    runs_df = annotated.runs(
        ~col("value").eqNullSafe(col("after")), position=F.min, length=F.sum
    )
    expected_runs = [
        list(run) for _, run in groupby(ROWS, key=lambda row: (row[0], row[2]))
    ]
    expected = [(*run[0][:2], len(run)) for run in expected_runs]
    assert_same_rows(
        runs_df, make_df(spark, expected, "key STRING, position BIGINT, length BIGINT")
    )


@pytest.mark.parametrize("fraction", [0, 0.37, 1])
def test_quantiles_are_exact(rows, fraction):
    scaled_df = rows.withColumn("value", col("value") * (col("position") % 97 + 1))
    for key, actual, capped_mean in aggregate_ranked(
        scaled_df, ["key"], "value", quantile(fraction), mean_capped_at(fraction)
    ).collect():
        group_values = [
            value * (position % 97 + 1)
            for row_key, position, value in ROWS
            if row_key == key and value is not None
        ]
        expected = np.quantile(group_values, fraction) if group_values else None
        assert actual == pytest.approx(expected)
        assert capped_mean == pytest.approx(
            np.minimum(group_values, expected).mean() if group_values else None
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(spark, rows, how):
    labels_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("quiet", 3), (None, 4)],
        "key STRING, label INT",
    )
    hot_keys = HotKeys.find(rows, ["key"])
    assert (
        max(
            size
            for *_, size in collect_sorted(
                hot_keys.salt(rows).groupBy(*hot_keys.salted_keys).count()
            )
        )
        <= 120
    )
    assert_same_rows(
        hot_keys.join(rows, labels_df, how), rows.join(labels_df, "key", how)
    )
