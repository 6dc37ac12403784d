from random import Random

import duckdb
import pytest

from tallyflow.operators.skew import HOT_KEY_ROWS_SETTING
from tallyflow.plans.clicks import interests
from tallyflow.plans.clicks.interests import recommend_by_interest
from tallyflow.plans.clicks.recommendations import recommend_pages
from tallyflow.plans.clicks.sql import INTEREST_RECOMMENDATIONS
from tallyflow.session import session_settings
from tallyflow.sources.datasets import read_table
from tallyflow.workspace import materialize
from tests.support.comparison import assert_same_rows
from tests.support.rows import arrow_table, at, make_df, collect_sorted

CLICK_SCHEMA = "user_id STRING, url STRING, ts TIMESTAMP_NTZ"


def test_scores_match_hand_computed_values(spark):
    # Pages per synthetic user, in first-visit order: u1: a b c, u2: a b, u3: d b, u4: a, and u5: e.
    rows = [
        *[("u1", url, at(f"0{hour}:00")) for hour, url in enumerate("abcaa")],
        *[("u2", url, at("01:00")) for url in "ba"],
        ("u3", "b", at("01:00")),
        ("u3", "d", None),
        ("u4", "a", at("01:00")),
        *[("u5", url, at("01:00")) for url in ("e", "", None)],
        *[(user, url, at("01:00")) for user in ("", None) for url in "ae"],
    ]
    clicks = make_df(spark, rows, CLICK_SCHEMA)
    assert collect_sorted(recommend_by_interest(clicks, reach=1)) == [
        ("u1", 1, "d", 0.333333),
        ("u2", 1, "c", 0.333333),
        ("u2", 2, "d", 0.333333),
        ("u3", 1, "a", 0.666666),
        ("u3", 2, "c", 0.333333),
        ("u4", 1, "b", 0.666666),
    ]
    assert collect_sorted(
        recommend_by_interest(clicks, places=1, reach=2, neighbours=2)
    ) == [
        ("u1", 1, "d", 0.333333),
        ("u2", 1, "c", 0.666666),
        ("u3", 1, "a", 0.666666),
        ("u4", 1, "b", 0.666666),
    ]


def test_summed_low_scores_outrank_higher_individual_scores(spark):
    # Synthetic pages x and y each co-occur with 20 pages of their own, ranked ahead of z. Three users visit each pair.
    pairs = [
        (hub, url)
        for hub in "xy"
        for url in [*(f"{hub}{i:02}" for i in range(20)), "z"]
    ] * 3
    rows = [
        (f"u{user}", url, at("01:00"))
        for user, pair in enumerate(pairs)
        for url in pair
    ]
    rows += [("both", url, at("01:00")) for url in "xy"]
    rows += [
        ("thorough", url, at("01:00"))
        for url in {url for pair in pairs for url in pair} - {"z"}
    ]
    recommendations = recommend_by_interest(
        make_df(spark, rows, CLICK_SCHEMA), places=1
    )
    assert collect_sorted(
        recommendations.filter("user_id IN ('both', 'thorough')")
    ) == [
        ("both", 1, "z", 0.092306),
        ("thorough", 1, "z", 0.092306),
    ]


def reference_recommendations(rows):
    with duckdb.connect() as connection:
        connection.register("click_history", arrow_table(rows, CLICK_SCHEMA))
        return connection.sql(INTEREST_RECOMMENDATIONS).to_arrow_table()


def test_tied_home_page_scores_do_not_produce_user_page_cross_product(
    spark, monkeypatch
):
    # Each synthetic user visits the home page and one page unique to that user.
    rows = [
        (f"u{user}", url, at("01:00"))
        for user in range(300)
        for url in ("/", f"/{user}")
    ]
    captured = []
    monkeypatch.setattr(
        interests,
        "materialize",
        lambda df: captured.append(materialize(df)) or captured[-1],
    )
    assert_same_rows(
        recommend_by_interest(make_df(spark, rows, CLICK_SCHEMA)),
        reference_recommendations(rows),
    )
    assert max(df.count() for df in captured) <= 300 * 20


@pytest.mark.parametrize("low_range, few_pages", [(16, 2000), (1, 0)])
def test_multi_pass_scoring_matches_reference_with_crawler_skew(
    spark, monkeypatch, low_range, few_pages
):
    monkeypatch.setattr(interests, "_LOW_RANGE", low_range)
    monkeypatch.setattr(interests, "_FEW_PAGES", few_pages)
    # Synthetic clicks, heavily skewed towards a few popular pages.
    rng = Random(1)
    urls = [f"/{i}" for i in range(200)]
    weights = [1 / rank for rank in range(1, 201)]
    visits = [
        (f"u{user}", url)
        for user in range(150)
        for url in rng.choices(urls, weights, k=1 + user % 9)
    ]
    visits += [("crawler", url) for url in urls[::2]]
    rows = [(*visit, at(f"0{rng.randrange(10)}:00")) for visit in visits]
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: 100}):
        assert_same_rows(
            recommend_by_interest(make_df(spark, rows, CLICK_SCHEMA), neighbours=13),
            reference_recommendations(rows),
        )


def test_empty_input_returns_no_recommendations(spark):
    assert collect_sorted(recommend_by_interest(make_df(spark, [], CLICK_SCHEMA))) == []


def test_hit_rate_on_two_week_holdout_exceeds_twice_popularity_baseline(
    spark, large_data_dir
):
    history = read_table(spark, large_data_dir, "click_history").withColumnRenamed(
        "click_no", "click_id"
    )
    train_df = history.filter("ts < '2024-01-22'")
    holdout_df = history.filter("ts >= '2024-01-22'")

    def count_users_with_hits(recommendations):
        return (
            recommendations.join(holdout_df, ["user_id", "url"])
            .select("user_id")
            .distinct()
            .count()
        )

    popularity_baseline = count_users_with_hits(
        recommend_pages(train_df, places=10, popularity_votes=1e12)
    )
    assert (
        count_users_with_hits(recommend_by_interest(train_df))
        > 2 * popularity_baseline
        > 0
    )
