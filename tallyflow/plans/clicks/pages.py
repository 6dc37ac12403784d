"""Page-level metrics: time spent quantiles, time spent predictions and PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from tallyflow.functions.numbers import is_finite
from tallyflow.operators.effects import fit_additive_effects
from tallyflow.operators.graphs import weighted_page_rank
from tallyflow.operators.quantiles import (
    aggregate_ranked,
    mean_capped_at,
    quantile,
    value_count,
)
from tallyflow.plans.clicks.journeys import get_page_transitions, filter_page_visits
from tallyflow.plans.clicks.reports import REPORT_KEY
from tallyflow.workspace import checkpoint


def _has_valid_time_spent() -> Column:
    return is_finite("time_spent") & (col("time_spent") >= 0)


def compute_time_quantiles(views: DataFrame) -> DataFrame:
    """Compute exact quantiles of time spent per page, and the mean with values capped at the 99th percentile."""
    return aggregate_ranked(
        views.filter(_has_valid_time_spent()),
        ["url"],
        "time_spent",
        value_count().alias("timed_views"),
        quantile(0.5).alias("p50"),
        quantile(0.9).alias("p90"),
        quantile(0.99).alias("p99"),
        mean_capped_at(0.99).alias("capped_mean"),
    )


def predict_time_spent(views: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Predict time spent for each page and country pair in `views`, including pairs with no valid observations.

    The model is `ln(1 + time_spent) = overall mean + page effect + country effect`. The regularization `penalty`
    shrinks each effect towards zero with roughly the weight of that many observations.
    """
    target = when(_has_valid_time_spent(), log1p("time_spent"))
    group_stats = checkpoint(
        views.groupBy(*REPORT_KEY).agg(
            count(target).alias("n"), F.sum(target).alias("total")
        )
    )
    mean = lit(group_stats.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0]).cast(
        "double"
    )
    centred = group_stats.withColumn(
        "total", zeroifnull(col("total") - col("n") * mean)
    )
    return fit_additive_effects(
        centred, many="url", few="country", penalty=penalty
    ).select(
        *REPORT_KEY,
        col("n").alias("training_rows"),
        expm1(mean + col("effect")).alias("predicted_time_spent")
    )


def compute_page_rank(
    clicks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the page transition graph, weighted by transition count and excluding self-loops."""
    nodes = filter_page_visits(clicks).select(col("url").alias("node")).distinct()
    transitions = get_page_transitions(clicks).filter("from_url <> to_url")
    edges = (
        transitions.groupBy("from_url", "to_url")
        .count()
        .toDF("source", "target", "weight")
    )
    return weighted_page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "url"
    )
