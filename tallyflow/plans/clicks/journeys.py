"""User journey analytics: time spent, sessions, page transitions, funnels and peak activity.

All functions take flattened clicks with a parsed `ts`. A user's clicks are ordered by timestamp, then by click ID.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tallyflow.functions.columns import has_text
from tallyflow.functions.times import seconds_between
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tallyflow.workspace import checkpoint

# Inactivity of at least this duration ends a session.
SESSION_GAP = timedelta(minutes=30)

# URL substrings that identify the steps of the purchase funnel.
PURCHASE_FUNNEL = ("/product/", "/cart", "/checkout")

_CLICK_ORDER = ("ts", "click_id")


def is_tracked() -> Column:
    """Return whether a click has both a timestamp and a non-anonymous user."""
    return has_text("user_id") & isnotnull("ts")


def _find_hot_users(clicks: DataFrame) -> HotKeys:
    return HotKeys.find(clicks.filter(has_text("user_id")), ["user_id"])


def with_time_spent(clicks: DataFrame) -> DataFrame:
    """Add `next_click_id` and `time_spent`, the seconds until the user's next click, to every click.

    Both are null for a user's last click and for untracked clicks. Null timestamps sort first within each
    user, so those clicks never fall between two tracked clicks and need no separate pass.
    """
    with_next_click = (
        Sequences.of(clicks, ["user_id"], _CLICK_ORDER)
        .with_next(next_id="click_id", next_ts="ts")
        .rows()
    )
    return with_next_click.select(
        *clicks.columns,
        when(is_tracked(), col("next_id")).alias("next_click_id"),
        when(is_tracked(), seconds_between("ts", "next_ts")).alias("time_spent"),
    )


def sessionize(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its time range, click and page counts, and entry and exit URLs."""

    def aggregate_sessions(numbered: DataFrame) -> DataFrame:
        click = struct(*_CLICK_ORDER, "url")
        sessions = numbered.groupBy("user_id", col("ends_so_far") - col("ends")).agg(
            F.min(click).alias("entry"),
            F.max(click).alias("exit"),
            count("*").alias("num_clicks"),
            count_distinct("url").alias("distinct_pages"),
        )
        return sessions.select(
            "user_id",
            col("entry.ts").alias("session_start"),
            col("exit.ts").alias("session_end"),
            seconds_between("entry.ts", "exit.ts").alias("duration_seconds"),
            "num_clicks",
            "distinct_pages",
            col("entry.url").alias("entry_url"),
            col("exit.url").alias("exit_url"),
        )

    tracked = clicks.filter(is_tracked()).select("user_id", *_CLICK_ORDER, "url")
    return (
        Sequences.of(tracked, ["user_id"], _CLICK_ORDER, _find_hot_users(clicks))
        .with_next(next_ts="ts")
        .with_columns(ends=when(col("next_ts") - col("ts") < lit(gap), 0).otherwise(1))
        .with_running_sum("ends_so_far", "ends")
        .rows(aggregate_sessions)
    )


def filter_page_visits(clicks: DataFrame) -> DataFrame:
    """Return the tracked clicks that have a URL."""
    return clicks.filter(is_tracked() & has_text("url")).select(
        "user_id", *_CLICK_ORDER, "url"
    )


def get_page_transitions(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each user's pairs of consecutive page visits that are less than `gap` apart."""
    visits = Sequences.of(
        filter_page_visits(clicks), ["user_id"], _CLICK_ORDER, _find_hot_users(clicks)
    )
    pairs = visits.with_next(to_url="url", next_ts="ts").rows()
    return pairs.filter(col("next_ts") - col("ts") < lit(gap)).select(
        "user_id",
        col("url").alias("from_url"),
        "to_url",
        seconds_between("ts", "next_ts").alias("seconds"),
    )


def transitions(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the transition count, distinct users, transition probability and mean duration per page pair."""
    pairs = checkpoint(
        get_page_transitions(clicks, gap)
        .groupBy("from_url", "to_url")
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("users"),
            avg("seconds").alias("avg_seconds"),
        )
    )
    outgoing_totals = pairs.groupBy("from_url").agg(F.sum("moves").alias("departures"))
    probability = (col("moves") / col("departures")).alias("probability")
    joined = HotKeys.find(pairs, ["from_url"]).join(pairs, outgoing_totals)
    return joined.select(
        "from_url", "to_url", "moves", "users", probability, "avg_seconds"
    )


def compute_funnel(
    clicks: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the users who reach each step strictly after the previous one, with conversion rate and mean duration."""
    hot_users = _find_hot_users(clicks)
    step_clicks = [
        clicks.filter(col("url").contains(substring) & is_tracked()).select(
            "user_id", "ts"
        )
        for substring in steps
    ]
    step_users = [
        step_clicks[0]
        .groupBy("user_id")
        .agg(F.min("ts").alias("at"), lit(None).cast("double").alias("took"))
    ]
    for candidates in step_clicks[1:]:
        later_clicks = hot_users.join(
            candidates, step_users[-1].select("user_id", "at")
        ).filter(col("ts") > col("at"))
        elapsed = seconds_between(F.min("at"), F.min("ts"))
        step_users.append(
            later_clicks.groupBy("user_id").agg(
                F.min("ts").alias("at"), elapsed.alias("took")
            )
        )

    def summarize_step(step: int) -> Column:
        users = count_if(col("step") == step)
        previous_users = count_if(col("step") == step - 1)
        return struct(
            lit(step).alias("step"),
            users.alias("users"),
            try_divide(users, previous_users).alias("conversion"),
            avg(when(col("step") == step, col("took"))).alias("avg_seconds"),
        )

    completions = reduce(
        DataFrame.union,
        (
            users.withColumn("step", lit(step))
            for step, users in enumerate(step_users, 1)
        ),
    )
    return completions.agg(
        array(*map(summarize_step, range(1, len(steps) + 1))).alias("steps")
    ).select(inline("steps"))


def find_peak_periods(
    clicks: DataFrame, window_duration: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find each user's peak click count over a sliding window, and when it was first reached.

    Each click increments a running count and decrements it `window_duration` later. A range frame would recount
    the window for every click, which is quadratic for the high-volume users this is meant to find.
    """

    def aggregate_by_timestamp(deltas: DataFrame) -> DataFrame:
        click_count = count_if(col("change") > 0).alias("clicks")
        return deltas.groupBy("user_id", "ts").agg(
            F.sum("change").alias("change"), click_count
        )

    def aggregate_peaks(running_counts: DataFrame) -> DataFrame:
        return (
            running_counts.filter("clicks > 0")
            .groupBy("user_id")
            .agg(
                F.sum("clicks").alias("num_clicks"),
                F.max("burst").alias("peak_clicks"),
                min_by("ts", struct(-col("burst"), "ts")).alias("peak_time"),
            )
        )

    increment = struct("ts", lit(1).alias("change"))
    decrement = struct(
        (col("ts") + lit(window_duration)).alias("ts"), lit(-1).alias("change")
    )
    deltas = clicks.filter(is_tracked()).select(
        "user_id", inline(array(increment, decrement))
    )
    timeline = Sequences.of(
        deltas,
        ["user_id"],
        ["ts"],
        _find_hot_users(clicks),
        condense=aggregate_by_timestamp,
    )
    return timeline.with_running_sum("burst", "change").rows(aggregate_peaks)
