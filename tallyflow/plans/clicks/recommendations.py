"""Recommend unseen pages based on other users' transitions from each user's most recent page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from tallyflow.functions.columns import has_text
from tallyflow.functions.times import epoch_micros
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.clicks.journeys import get_page_transitions
from tallyflow.workspace import checkpoint

# Sentinel for any previous page. It cannot collide with a real URL because clicks with an empty URL are filtered out.
_ANY_PAGE = ""


def recommend_pages(
    clicks: DataFrame, places: int = 5, popularity_votes: float = 50.0
) -> DataFrame:
    """Return the top `places` unseen pages for each identified user, ranked by `score` and then by URL.

    A page's score is the number of users who navigated to it from the user's latest page, plus a popularity prior:
    `popularity_votes` split across all pages in proportion to their unique users. Observed transitions dominate,
    with popularity as the fallback. Counting distinct users gives a crawler the same weight as any other user.

    The result is equivalent to scoring every page for every user. For a user who has seen `n` pages, the top
    unseen pages must be within the first `n + places` entries of a ranking, so only those are evaluated.
    """
    seen = clicks.filter(has_text("user_id") & has_text("url")).groupBy(
        "user_id", "url"
    )
    seen = checkpoint(seen.agg(F.max("ts").alias("ts")))
    candidate_ranks = checkpoint(_get_candidate_ranks(seen, places))
    rankings = _rank_candidate_pages(clicks, seen, popularity_votes)
    candidates = HotKeys.find(candidate_ranks, ["from_url", "rank"]).join(
        candidate_ranks, rankings
    )
    unseen = (
        candidates.groupBy("user_id", "url")
        .agg(F.max("score").alias("score"))
        .join(seen, ["user_id", "url"], "left_anti")
    )
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "url")
    )
    return unseen.select("user_id", rank.alias("place"), "url", "score").filter(
        col("place") <= places
    )


def _rank_candidate_pages(
    clicks: DataFrame, seen: DataFrame, popularity_votes: float
) -> DataFrame:
    """Rank the next pages for each `from_url`, and rank all pages by popularity under `_ANY_PAGE`."""
    popularity_score = count("*") * popularity_votes / seen.count()
    popularity = seen.groupBy("url").agg(popularity_score.alias("score"))
    transitions = get_page_transitions(clicks).groupBy(
        "from_url", col("to_url").alias("url")
    )
    transitions = checkpoint(transitions.agg(count_distinct("user_id").alias("users")))
    next_pages = HotKeys.find(transitions, ["url"]).join(transitions, popularity)
    scores = next_pages.select(
        "from_url", "url", (col("users") + col("score")).alias("score")
    )
    scores = scores.unionByName(popularity.withColumn("from_url", lit(_ANY_PAGE)))
    ordered = Sequences.of(
        checkpoint(scores.withColumn("lack", -col("score"))),
        ["from_url"],
        ["lack", "url"],
    )
    return ordered.with_running_sum("rank", lit(1)).rows().drop("lack")


def _get_candidate_ranks(seen: DataFrame, places: int) -> DataFrame:
    """Return each user's `(from_url, rank)` join keys. Each seen page adds one rank, avoiding skew from crawlers."""
    with_sort_keys = seen.withColumns(
        {"undated": isnull("ts"), "age": -epoch_micros("ts")}
    )
    is_latest = col("recency") == 1
    with_recency = (
        Sequences.of(with_sort_keys, ["user_id"], ["undated", "age", "url"])
        .with_running_sum("recency", lit(1))
        .with_columns(latest_url=when(is_latest, col("url")))
        .carry_forward(["latest_url"])
        .rows()
    )
    max_rank = col("recency") + places
    ranks = with_recency.withColumn(
        "rank", explode(sequence(when(is_latest, 1).otherwise(max_rank), max_rank))
    )
    return ranks.select(
        "user_id",
        "rank",
        explode(array("latest_url", lit(_ANY_PAGE))).alias("from_url"),
    )
