"""Page recommendations from months of click history, using item-to-item co-occurrence."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyflow.functions.columns import has_text
from tallyflow.operators.joins import broadcast_if_fits, measure_broadcast_size
from tallyflow.operators.prefilters import KeyFilter
from tallyflow.operators.sequences import Sequences
from tallyflow.operators.sizing import repartition_for_rows, estimate_num_tasks
from tallyflow.operators.skew import HotKeys, get_hot_key_threshold
from tallyflow.workspace import materialize

# Votes are fixed-point integers (millionths), so scores and ties do not depend on summation order.
_FULL_VOTE = 1_000_000
# Maximum votes per ballot, a row of one page's vote arrays. A page that may exceed this is treated as popular.
_BALLOT_VOTES = 4096
# Number of vote array slots that count as one row when sizing tasks.
_VOTES_PER_ROW = 32
# Growth factor, per pass, of the number of votes read for each popular page.
_DEEPER = 16
# Limit on the ratio of slack to top-k cutoff for users with many popular pages. Values near 1 need far more lookups.
_SLACK_SHARE = 0.7
# Vote arrays encode a page ID as `high * _LOW_RANGE + low`, which takes three bytes for up to `_FEW_PAGES` pages.
_LOW_RANGE = 2**16
_FEW_PAGES = 127 * _LOW_RANGE
_BALLOT_ARRAYS = ("vote", "high", "low")
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def recommend_by_interest(
    clicks: DataFrame, places: int = 10, reach: int = 10, neighbours: int = 20
) -> DataFrame:
    """Recommend up to `places` unseen pages per user, ranked by `score` and then by URL.

    Each user's distinct pages are ordered by first click. Two pages co-occur for a user if they are at most `reach`
    positions apart. Each page votes for every co-occurring page, weighted by the fraction of its users for whom they
    co-occur. A score is the sum of the votes from all pages the user has seen. Every user, including a crawler,
    therefore counts once per page pair.

    The result is exact. `neighbours` only affects performance: it is the number of top votes read for each popular
    page in the first pass, which determines the users that need further passes.

    Clicks without a user or URL are ignored, and pages with no timestamped click sort first. Users with no unseen
    candidates are omitted.
    """
    if min(places, reach, neighbours) < 1:
        raise ValueError(
            "The places, the reach and the neighbours must each be at least 1"
        )
    seen = clicks.filter(has_text("user_id") & has_text("url")).groupBy(
        "user_id", "url"
    )
    seen = materialize(seen.agg(F.min("ts").alias("ts")))
    pages = _assign_page_ids(seen)
    history = materialize(
        HotKeys.find(pages, ["url"], "users").join(seen, pages).drop("url")
    )

    max_votes = 2 * reach * col("users")
    is_popular = max_votes > min(
        _BALLOT_VOTES, get_hot_key_threshold(clicks.sparkSession)
    )
    cooccurrences = _build_cooccurrences(history, reach)
    vote_arrays = materialize(
        _collect_vote_arrays(
            _compute_votes(
                repartition_for_rows(
                    cooccurrences.filter(~is_popular), history.count() * reach, "page"
                )
            )
        )
    )
    ranked_votes = _rank_votes(_compute_votes(cooccurrences.filter(is_popular)))

    history = history.select(
        "user_id", "page", when(~is_popular, max_votes).alias("most_votes")
    )
    pass_scores = _score_top_candidates(
        history,
        vote_arrays,
        ranked_votes,
        HotKeys.find(pages, ["page"], "users"),
        places,
        neighbours,
    )
    top_pages = materialize(
        _top_k_per_key(
            reduce(DataFrame.union, pass_scores), "user_id", "score", "page", places
        )
    )
    recommendations = HotKeys.find(top_pages, ["page"]).join(
        top_pages, pages.select("url", "page")
    )
    return recommendations.select("user_id", "place", "url", "score")


def _assign_page_ids(seen: DataFrame) -> DataFrame:
    """Count `users` per URL and assign a compact `page` ID in URL order, so votes need not carry long URLs."""
    pages = seen.groupBy("url").agg(count("*").alias("users")).orderBy("url")
    pages = materialize(pages.withColumn("page", monotonically_increasing_id()))
    partition_id = shiftright("page", _ROW_BITS).cast("int")
    partition_sizes = dict(pages.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
        ]
    )
    page_id = get(lit(offsets.tolist()), partition_id) + col("page") % 2**_ROW_BITS
    return pages.withColumn(
        "page", page_id.cast("int" if offsets[-1] <= _FEW_PAGES else "long")
    )


def _build_cooccurrences(history: DataFrame, reach: int) -> DataFrame:
    """Return one row per user and co-occurring (`page`, `other`) pair, in both orders, with the `users` of `page`."""

    def with_preceding_pages(df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = collect_list(struct("page", "users")).over(
            window.rowsBetween(-reach, -1)
        )
        return df.withColumn("earlier", preceding)

    windowed = (
        Sequences.of(history, ["user_id"], ["ts", "page"])
        .look_back(with_preceding_pages, rows=reach)
        .rows()
    )
    pairs = windowed.select(
        "page", "users", inline("earlier").alias("other", "other_users")
    )
    return pairs.selectExpr(
        "stack(2, page, users, other, other, other_users, page) AS (page, users, other)"
    )


def _compute_votes(cooccurrences: DataFrame) -> DataFrame:
    """Compute the `vote` from `page` to `other`: their co-occurrence count divided by the user count of `page`."""
    pair_counts = cooccurrences.groupBy("page", "users", "other").count()
    return pair_counts.selectExpr(
        "page", "other", f"int(count * {_FULL_VOTE} DIV users) AS vote"
    )


def _rank_votes(votes: DataFrame) -> DataFrame:
    """Add each vote's `rank` within its page, ordered by descending vote and then by `other`."""
    sorted_votes = Sequences.of(
        materialize(votes).withColumn("lack", -col("vote")), ["page"], ["lack", "other"]
    )
    return materialize(
        sorted_votes.with_running_sum("rank", lit(1)).rows().drop("lack")
    )


def _collect_vote_arrays(votes: DataFrame, *extra_keys: Column) -> DataFrame:
    """Collect each page's votes and target page IDs into arrays, sorted by vote for better compression."""
    high = floor(col("other") / _LOW_RANGE + 0.5).cast(
        "byte" if dict(votes.dtypes)["other"] == "int" else "int"
    )
    low = (col("other") - high.cast("long") * _LOW_RANGE).cast("short")
    entries = sort_array(
        collect_list(struct("vote", high.alias("high"), low.alias("low")))
    )
    packed = votes.groupBy("page", *extra_keys).agg(entries.alias("entries"))
    return packed.withColumns(
        {name: col("entries")[name] for name in _BALLOT_ARRAYS}
    ).drop("entries")


def _score_top_candidates(
    history: DataFrame,
    vote_arrays: DataFrame,
    ranked_votes: DataFrame,
    hot_pages: HotKeys,
    places: int,
    depth: int,
) -> Iterator[DataFrame]:
    """Yield the exact `score` of each unseen `page` that may be in a user's top `places`, one set of users per pass.

    Summing all votes would pair nearly every user with every page through the home page, so popular pages contribute
    only their top `depth` votes. This gives a lower bound on the user's top-k cutoff (`bar`) and an upper bound on
    what any page can still gain (`slack`, the sum of the last votes read from those pages). A user is settled once
    no page without votes so far can enter the top k. The remaining votes are then looked up for the candidates that
    still can. Unsettled users go through another pass with a greater depth.
    """
    hot_users = HotKeys.find(history, ["user_id"])
    active_arrays = vote_arrays
    is_settled = expr(
        f"(slack IS NULL OR slack < {_SLACK_SHARE} * bar OR "
        f"unfinished <= {_DEEPER} AND (slack < bar OR slack = bar AND bar_page <= ties_after)) IS TRUE"
    )
    while True:
        rank = col("rank")
        last_vote = when(rank == depth, col("vote")).alias("last_vote")
        top_arrays = _collect_vote_arrays(
            ranked_votes.filter(rank <= depth),
            floor(rank / _BALLOT_VOTES).alias("sheet"),
            last_vote,
        )
        combined_arrays = active_arrays.unionByName(
            top_arrays.drop("sheet"), allowMissingColumns=True
        )
        partial_scores = materialize(
            _sum_unseen_votes(history, combined_arrays, hot_pages, places, depth)
        )

        boundary_votes = ranked_votes.filter(rank == depth).selectExpr(
            "page", "vote AS last_vote", "other AS last_other"
        )
        truncated_pages = hot_pages.join(
            history.filter("most_votes IS NULL"), boundary_votes
        )
        user_slack = truncated_pages.groupBy("user_id").agg(
            count("*").alias("unfinished"),
            F.sum("last_vote").alias("slack"),
            # To gain the full slack, a page must tie with every boundary vote, so its URL sorts after their targets.
            F.max(when(col("last_vote") > 0, col("last_other"))).alias("ties_after"),
        )
        user_bounds = _get_top_k_cutoffs(partial_scores, places).join(
            user_slack, "user_id", "full"
        )
        min_score = zeroifnull("bar") - zeroifnull("slack")
        user_bounds = materialize(
            user_bounds.select(
                "user_id", min_score.alias("least"), is_settled.alias("is_settled")
            )
        )

        # A user with no cutoff and no slack already has exact scores, and all their candidates fit in the top k.
        settled_scores = hot_users.join(partial_scores, user_bounds, "left").filter(
            "is_settled IS NOT FALSE"
        )
        candidates = materialize(
            settled_scores.filter("vote >= zeroifnull(least)").select(
                *partial_scores.columns
            )
        )
        lookup_keys = hot_users.join(
            truncated_pages.select("user_id", "page"), candidates.drop("vote")
        )
        remaining_votes = HotKeys.find(lookup_keys, ["page", "other"]).join(
            lookup_keys, ranked_votes.filter(rank > depth)
        )
        all_votes = candidates.union(
            remaining_votes.select(*candidates.columns)
        ).withColumnRenamed("other", "page")
        yield all_votes.groupBy("user_id", "page").agg(
            (F.sum("vote") / _FULL_VOTE).alias("score")
        )

        if (
            unsettled_users := user_bounds.filter("NOT is_settled").select("user_id")
        ).isEmpty():
            return
        history = materialize(hot_users.join(history, unsettled_users))
        depth = depth * _DEEPER
        active_arrays = KeyFilter.of(history, ["page"], history.count())(vote_arrays)


def _sum_unseen_votes(
    history: DataFrame,
    vote_arrays: DataFrame,
    hot_pages: HotKeys,
    places: int,
    depth: int,
) -> DataFrame:
    """Sum `vote` per user and unseen `other` page. Pages that cannot reach the top `places` may be pruned.

    Vote arrays are shuffled intact and summed per user. They are exploded into rows only for users with too many
    votes for one task, such as crawlers.
    """
    spark = history.sparkSession
    load = F.sum(coalesce("most_votes", lit(depth))) / _VOTES_PER_ROW
    num_tasks = estimate_num_tasks(spark, int(history.agg(load).first()[0] or 0))
    hot_users = (
        history.groupBy("user_id")
        .agg(load.alias("load"))
        .filter(col("load") > get_hot_key_threshold(spark))
        .drop("load")
    )
    num_hot_users, broadcast_size = measure_broadcast_size(hot_users)

    def join_vote_arrays(user_pages: DataFrame) -> DataFrame:
        sides = hot_pages.salt(user_pages.drop("most_votes")), hot_pages.copy_per_salt(
            vote_arrays
        )
        salted_pages, replicated_arrays = (
            side.repartition(num_tasks, *hot_pages.salted_keys) for side in sides
        )
        return salted_pages.join(replicated_arrays.hint("merge"), hot_pages.salted_keys)

    def sum_candidate_votes(user_pages: DataFrame) -> DataFrame:
        # Users with the same most-visited non-popular page form small groups that share many vote arrays. Colocating
        # them in one partition lets the duplicate arrays compress to almost nothing.
        top_page = F.max(struct("most_votes", "page")).over(
            Window.partitionBy("user_id")
        )
        partition_key = when(
            isnotnull(top_page["most_votes"]), top_page["page"]
        ).otherwise(F.hash("user_id"))
        return _sum_and_prune_votes(
            join_vote_arrays(
                user_pages.withColumn("circle", partition_key)
            ).repartition(num_tasks, "circle"),
            places,
        )

    if not num_hot_users:
        return sum_candidate_votes(history)
    regular_history, hot_history = (
        history.join(broadcast_if_fits(hot_users, broadcast_size), "user_id", how)
        for how in ("anti", "semi")
    )
    votes = join_vote_arrays(hot_history).select(
        "user_id", inline(arrays_zip(*_BALLOT_ARRAYS))
    )
    # Restore the page ID type: hot pages are identified by hash, which depends on the data type.
    target_page = expr(f"bigint(high) * {_LOW_RANGE} + low").cast(
        history.schema["page"].dataType
    )
    votes = votes.select("user_id", target_page.alias("other"), "vote")
    grouped = votes.union(hot_history.selectExpr("user_id", "page", "NULL")).groupBy(
        "user_id", "other"
    )
    sums = grouped.agg(
        F.sum("vote").alias("vote"), bool_or(isnull("vote")).alias("is_known")
    )
    return sum_candidate_votes(regular_history).union(
        sums.filter("NOT is_known").drop("is_known")
    )


def _sum_and_prune_votes(user_votes: DataFrame, places: int) -> DataFrame:
    """Sum each user's vote arrays and keep the unseen pages that are within the slack of the top `places`."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            candidates = []
            for row_idx, (slack, *arrays) in enumerate(zip(*batch.columns[1:])):
                seen, votes, high, low = (array.values.to_numpy() for array in arrays)
                pages, inverse = np.unique(
                    high.astype(seen.dtype) * _LOW_RANGE + low, return_inverse=True
                )
                sums = np.bincount(inverse, votes).astype(np.int64)
                keep_idx = np.flatnonzero(~np.isin(pages, seen, kind="sort"))
                if len(keep_idx) > places:
                    keep_idx = keep_idx[
                        sums[keep_idx] + slack.as_py()
                        >= np.partition(sums[keep_idx], -places)[-places]
                    ]
                candidates.append(
                    (np.full(len(keep_idx), row_idx), pages[keep_idx], sums[keep_idx])
                )
            rows, pages, sums = map(np.concatenate, zip(*candidates))
            yield pa.record_batch(
                {"user_id": batch["user_id"].take(rows), "other": pages, "vote": sums}
            )

    per_user = user_votes.groupBy("circle", "user_id").agg(
        collect_list(struct("page", *_BALLOT_ARRAYS)).alias("ballots"),
        zeroifnull(F.sum("last_vote")).alias("slack"),
    )
    arrays = (flatten(f"ballots.{name}").alias(name) for name in _BALLOT_ARRAYS)
    flattened = per_user.select("user_id", "slack", "ballots.page", *arrays)
    return flattened.mapInArrow(
        aggregate_batches,
        user_votes.selectExpr(
            "user_id", "page AS other", "bigint(NULL) AS vote"
        ).schema,
    )


def _get_top_k_cutoffs(partial_scores: DataFrame, places: int) -> DataFrame:
    """Return each user's page at rank `places` and its vote total. Users with fewer candidates are omitted."""
    cutoffs = _top_k_per_key(partial_scores, "user_id", "vote", "other", places).filter(
        col("place") == places
    )
    return cutoffs.selectExpr("user_id", "vote AS bar", "other AS bar_page")


def _top_k_per_key(
    rows: DataFrame, key: str, score_col: str, tiebreak_col: str, places: int
) -> DataFrame:
    """Return the top `places` rows per key, with their rank as `place`.

    Spark also applies the limit before the shuffle, so hot keys shuffle few rows.
    """
    rank = row_number().over(
        Window.partitionBy(key).orderBy(desc(score_col), tiebreak_col)
    )
    return rows.withColumn("place", rank).filter(col("place") <= places)
