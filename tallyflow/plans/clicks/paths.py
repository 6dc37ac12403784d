"""Frequent navigation path mining over user sessions."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
)

from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.clicks.journeys import SESSION_GAP, filter_page_visits
from tallyflow.workspace import materialize

_START_KEY = ("user_id", "visit", "place")
_SUBPATH_COLUMNS = ("head", "tail", "shift")


def find_frequent_paths(
    clicks: DataFrame, min_users: int = 3, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Find all paths of three or more consecutive URLs that at least `min_users` users follow within a session.

    Every subpath of a frequent path is also frequent, so IDs are assigned to frequent paths of length 1, 2, 4, ...
    in turn. A path of up to twice the current length is keyed by the IDs of its overlapping head and tail and the
    offset between them. Only these keys are counted and joined, and only frequent paths are expanded into URLs.
    A session is never collected into a single row, since crawler sessions can be arbitrarily long.
    """
    candidates = materialize(_index_clicks(clicks, gap))
    key_cols = ["url"]
    length = 1
    results = []
    num_clicks = candidates.count()
    frequent = _assign_path_ids(
        _filter_by_support(candidates, key_cols, min_users).withColumn(
            "path", array("url")
        )
    )
    while True:
        results.append(
            frequent.select(
                "path", size("path").alias("path_length"), "users", "visits"
            )
        )
        longest = frequent.filter(size("path") == length)
        if longest.isEmpty():
            return reduce(DataFrame.union, results).filter("path_length >= 3")
        matched = HotKeys.find(longest, key_cols, "uses", at_most=num_clicks).join(
            candidates, longest.select(*key_cols, "number")
        )
        occurrences = materialize(matched.select(*_START_KEY, "number"))
        frequent_keys = _filter_by_support(
            _pair_subpaths(occurrences, sequence(lit(1), lit(length))),
            _SUBPATH_COLUMNS,
            min_users,
        )
        frequent = _assign_path_ids(
            _reconstruct_paths(frequent_keys, longest, num_clicks)
        )
        candidates = _pair_subpaths(occurrences, array(lit(length)))
        key_cols = _SUBPATH_COLUMNS
        length = 2 * length


def _index_clicks(clicks: DataFrame, gap: timedelta) -> DataFrame:
    """Return each click's URL, session number (`visit`) and position among the user's clicks (`place`)."""
    numbered = (
        Sequences.of(filter_page_visits(clicks), ["user_id"], ["ts", "click_id"])
        .with_next(next_ts="ts")
        .with_columns(ends=when(col("next_ts") - col("ts") < lit(gap), 0).otherwise(1))
        .with_running_sum("ends_so_far", "ends")
        .with_running_sum("place", lit(1))
        .rows()
    )
    return numbered.selectExpr("user_id", "ends_so_far - ends AS visit", "place", "url")


def _pair_subpaths(occurrences: DataFrame, shifts: Column) -> DataFrame:
    """Self-join path occurrences, pairing each `head` with every `tail` offset by one of `shifts` in its session."""
    heads = occurrences.select(
        *_START_KEY, col("number").alias("head"), explode(shifts).alias("shift")
    )
    tails = occurrences.selectExpr(
        "user_id", "visit", "place AS joint", "number AS tail"
    )
    return heads.withColumn("joint", col("place") + col("shift")).join(
        tails, ["user_id", "visit", "joint"]
    )


def _filter_by_support(
    candidates: DataFrame, key_cols: Sequence[str], min_users: int
) -> DataFrame:
    """Return the path keys with at least `min_users` users, along with their user, session and occurrence counts."""
    per_session = candidates.groupBy(*key_cols, "user_id", "visit").count()
    per_user = per_session.groupBy(*key_cols, "user_id").agg(
        count("*").alias("visits"), F.sum("count").alias("uses")
    )
    counts = (
        count("*").alias("users"),
        F.sum("visits").alias("visits"),
        F.sum("uses").alias("uses"),
    )
    return per_user.groupBy(*key_cols).agg(*counts).filter(col("users") >= min_users)


def _assign_path_ids(paths: DataFrame) -> DataFrame:
    """Assign each path a unique ID (`number`), materializing the result so task retries cannot assign a second one."""
    return materialize(paths.withColumn("number", monotonically_increasing_id()))


def _reconstruct_paths(
    paths: DataFrame, subpaths: DataFrame, num_clicks: int
) -> DataFrame:
    """Add the `path` column by concatenating the head's URLs with the last `shift` URLs of the tail."""
    for side in ("head", "tail"):
        urls = subpaths.selectExpr(f"number AS {side}", f"path AS {side}_urls", "uses")
        paths = HotKeys.find(urls, [side], "uses", at_most=num_clicks).join(
            paths, urls.drop("uses")
        )
    path = expr("head_urls || slice(tail_urls, -shift, shift)")
    return paths.withColumn("path", path).drop("head_urls", "tail_urls")
