"""Incremental maintenance of the page and country report using additive totals.

A `changelog` holds clicks with a `sign` of 1 for an insert and -1 for a delete. An update is one of each.
The totals are integers, so rounding error does not accumulate as changes are applied.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    inline,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyflow.functions.times import MICROSECOND, date_of, steps_between
from tallyflow.operators.joins import fits_broadcast, estimate_row_bytes
from tallyflow.operators.prefilters import KeyFilter
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.clicks.journeys import is_tracked
from tallyflow.plans.clicks.reports import REPORT_KEY, click_and_user_counts
from tallyflow.sources.keyed_table import KeyedTable
from tallyflow.workspace import materialize

# Click columns required by the report.
REPORTED_FIELDS = ("user_id", "ts", "click_id", *REPORT_KEY)
TOTALS = ("num_clicks", "num_unique_users", "timed_clicks", "micros_spent")

_VISITOR_KEY = ("user_id", *REPORT_KEY)
_CLICK_ORDER = ("ts", "click_id")


def compute_totals(clicks: DataFrame) -> DataFrame:
    """Compute the totals per page and country from the full set of clicks."""
    with_next_ts = (
        Sequences.of(clicks, ["user_id"], _CLICK_ORDER).with_next(next_ts="ts").rows()
    )
    micros_spent = when(is_tracked(), _micros_to_next())
    totals = with_next_ts.groupBy(*REPORT_KEY).agg(
        *click_and_user_counts(), F.count(micros_spent), F.sum(micros_spent)
    )
    return totals.toDF(*REPORT_KEY, *TOTALS)


def totals_to_report(totals: DataFrame) -> DataFrame:
    """Convert totals to report rows, deriving the mean time spent from its sum and count."""
    mean = try_divide(col("micros_spent").cast("double") / 1e6, "timed_clicks")
    return totals.select(
        *REPORT_KEY, "num_clicks", "num_unique_users", mean.alias("avg_time_spent")
    )


def change_in_totals(changelog: DataFrame, clicks: KeyedTable) -> DataFrame:
    """Compute per-group deltas from a materialized `changelog` that has already been applied to `clicks`.

    Unaffected users' clicks are filtered out at the scan. Regardless of changelog size, the history of a user with
    a large share of all clicks (a hot key) is processed separately and reduced map-side.
    """
    count = changelog.count()
    deltas = [
        changelog.select(*REPORT_KEY, col("sign").alias("num_clicks")),
        _compute_user_deltas(changelog.dropna(subset="user_id"), clicks, count),
        _compute_time_deltas(changelog.filter(is_tracked()), clicks, count),
    ]
    return _sum_deltas(*deltas)


def diff_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Subtract the `old` totals from the `new` totals, keeping only groups that differ."""
    return _sum_deltas(new, old.withColumns({name: -col(name) for name in TOTALS}))


def _sum_deltas(*deltas: DataFrame) -> DataFrame:
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), deltas
    )
    summed = combined.groupBy(*REPORT_KEY).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in TOTALS)
    )
    return summed.filter(" OR ".join(f"{name} <> 0" for name in TOTALS))


def _compute_user_deltas(
    changelog: DataFrame, clicks: KeyedTable, count: int
) -> DataFrame:
    """Compute unique user deltas: +1 when a user's first click in a group is added, -1 when their last is removed."""
    filters = KeyFilter.of(changelog, _VISITOR_KEY, count).by_heat(clicks.read_files())
    user_clicks = reduce(DataFrame.union, map(clicks.read, filters))
    counts = user_clicks.selectExpr(*_VISITOR_KEY, "1 AS now", "0 AS gained").union(
        changelog.selectExpr(*_VISITOR_KEY, "0", "sign")
    )
    visitors = counts.dropna(subset="user_id").groupBy(*_VISITOR_KEY)
    return visitors.agg(
        expr("int(sum(now) > 0) - int(sum(now) > sum(gained)) AS num_unique_users")
    ).drop("user_id")


def _compute_time_deltas(
    changelog: DataFrame, clicks: KeyedTable, count: int
) -> DataFrame:
    """Compute time-spent deltas between the affected users' previous and current click sequences.

    Inserting or deleting a click also changes the time spent on the preceding click, which may be in any group.
    """
    filters = KeyFilter.of(changelog, ["user_id"], count).by_heat(clicks.read_files())
    changes_by_filter = (
        [key_filter(changelog) for key_filter in filters]
        if len(filters) > 1
        else [changelog]
    )
    subsets = (
        _select_clicks_near_changes(
            clicks.read(key_filter).filter(is_tracked()), changes, count
        )
        for key_filter, changes in zip(filters, changes_by_filter)
    )
    nearby_clicks = reduce(DataFrame.union, subsets)
    flagged = nearby_clicks.selectExpr(*REPORTED_FIELDS, "1 AS now", "1 AS before")
    flagged = flagged.union(
        changelog.selectExpr(*REPORTED_FIELDS, "0", "-sign")
    ).groupBy(*REPORTED_FIELDS)
    with_signs = flagged.agg(array(F.sum("now"), -F.sum("before")).alias("signs"))
    signed_clicks = materialize(
        with_signs.select(*REPORTED_FIELDS, explode("signs").alias("sign")).filter(
            "sign <> 0"
        )
    )
    with_next_ts = (
        Sequences.of(signed_clicks, ["user_id", "sign"], _CLICK_ORDER)
        .with_next(next_ts="ts")
        .rows()
        .dropna(subset="next_ts")
    )
    sign = col("sign")
    return with_next_ts.select(
        *REPORT_KEY,
        sign.alias("timed_clicks"),
        (sign * _micros_to_next()).alias("micros_spent"),
    )


def _select_clicks_near_changes(
    clicks: DataFrame, changelog: DataFrame, count: int
) -> DataFrame:
    """Select each user's clicks on changed days, plus the first and last click of each unchanged date range.

    Clicks in the interior of an unchanged range do not affect the deltas. They are dropped before the shuffle,
    so a crawler that appears in every batch does not have its full history shuffled each time.
    """
    user_hash = xxhash64("user_id").alias("user_hash")
    day = date_of("ts")
    changed_days = changelog.groupBy(user_hash).agg(collect_set(day).alias("days"))
    clicks = clicks.select("*", user_hash, day.alias("day"))
    if not fits_broadcast(changelog.sparkSession, count * estimate_row_bytes(5)):
        changed_days = materialize(changed_days)
        count = changed_days.agg(F.sum(size("days"))).first()[0] or 0
    if fits_broadcast(changelog.sparkSession, count * estimate_row_bytes(5)):
        clicks = clicks.join(broadcast(changed_days), "user_hash")
    else:
        clicks = HotKeys.find(clicks, ["user_hash"]).join(clicks, changed_days)
    range_index = size(F.filter("days", lambda changed_day: changed_day < col("day")))
    changed_day_click_key = when(array_contains("days", col("day")), struct("click_id"))
    click = struct(*REPORTED_FIELDS[1:])
    boundaries = clicks.groupBy("user_id", range_index, changed_day_click_key).agg(
        array(F.min(click), F.max(click)).alias("ends")
    )
    return boundaries.select("user_id", inline(array_distinct("ends")))


def _micros_to_next() -> Column:
    return steps_between("ts", "next_ts", MICROSECOND).cast("decimal(38)")
