"""Meter flow models. Per-meter models are fitted for all meters at once using aggregations."""

import sys
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    date_from_unix_date,
    exp,
    floor,
    hour,
    least,
    lit,
    log,
    regr_slope,
    sqrt,
    unix_date,
    when,
)

from tallyflow.functions.times import date_of, time_literal
from tallyflow.operators.quantiles import aggregate_ranked, quantile, value_count
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.assets.points import METER, PointMap
from tallyflow.plans.readings.buckets import (
    SERIES_KEY,
    compute_valid_buckets,
    build_measured_series,
)
from tallyflow.plans.readings.signals import filter_valid_readings
from tallyflow.workspace import checkpoint

_PROFILE_BLOCKS = 8


def predict_flow(
    meters: DataFrame,
    history: DataFrame,
    train_before: datetime,
    min_examples: int = 20,
) -> DataFrame:
    """Fit each meter's flow rate to its differential and static pressures, and predict from `train_before` onwards.

    Flow through an orifice is `coefficient * sqrt(differential * static)`. A meter's coefficient is the median of
    the coefficients implied by its training examples, which is robust to sensor faults, unlike a least-squares fit.
    """
    points = PointMap.of_metrics(
        meters, "differential_pressure", "static_pressure", "flow_rate"
    )
    examples = checkpoint(
        build_measured_series(history, points)
        .filter("differential_pressure > 0 AND static_pressure > 0 AND flow_rate > 0")
        .selectExpr(
            *SERIES_KEY,
            "flow_rate",
            "sqrt(differential_pressure) * sqrt(static_pressure) AS drive"
        )
    )
    hot_keys = HotKeys.find(examples, [METER])
    is_training = col("timestamp") < time_literal(train_before)
    training = examples.filter(is_training).withColumn(
        "implied", col("flow_rate") / col("drive")
    )
    fit_aggs = quantile(0.5).alias("coefficient"), value_count().alias("examples")
    model = aggregate_ranked(
        training, [METER], "implied", *fit_aggs, hot=hot_keys
    ).filter(col("examples") >= min_examples)

    # Clamp to the largest double, which only affects values that overflow.
    predicted = least(col("coefficient") * col("drive"), lit(sys.float_info.max)).alias(
        "predicted_flow_rate"
    )
    return hot_keys.join(examples.filter(~is_training), model).select(
        *SERIES_KEY, "flow_rate", predicted
    )


def forecast_decline(
    meters: DataFrame, history: DataFrame, days_ahead: int = 30, min_days: int = 7
) -> DataFrame:
    """Fit an exponential decline curve to each meter's daily median flow rate and extrapolate past its last day."""
    points = PointMap.of_metrics(meters, "flow_rate")
    positive_buckets = compute_valid_buckets(points.prefilter(history)).filter(
        "value > 0"
    )
    # The number of buckets per day is bounded, so the built-in median is safe here.
    daily_rates = positive_buckets.groupBy(
        "point_id", unix_date(date_of("timestamp")).alias("day")
    ).agg(log(F.median("value")).alias("log_rate"))
    slope = regr_slope("log_rate", "day")

    def predict_rate(day: Column) -> Column:
        return exp(avg("log_rate") + slope * (day - avg("day")))

    fits = daily_rates.groupBy("point_id").agg(
        date_from_unix_date(F.min("day")).alias("first_date"),
        count("*").cast("int").alias("days_used"),
        predict_rate(F.min("day")).alias("initial_rate"),
        (-slope).alias("daily_decline"),
        predict_rate(F.max("day") + days_ahead).alias("forecast_rate"),
    )
    return points.label(fits.filter(col("days_used") >= min_days)).select(
        METER, *fits.columns[1:]
    )


def build_daily_profiles(meters: DataFrame, history: DataFrame) -> DataFrame:
    """Build each meter's `profile`: its median flow in the day's eight three-hour blocks, normalised to mean 1."""
    points = PointMap.of_metrics(meters, "flow_rate")
    positive_readings = filter_valid_readings(points.prefilter(history)).filter(
        "value > 0"
    )
    blocks = positive_readings.withColumn(
        "block", floor(hour("capture_date") * _PROFILE_BLOCKS / 24)
    )
    medians = aggregate_ranked(
        blocks, ["point_id", "block"], "value", quantile(0.5).alias("median")
    )
    ordered_medians = (
        F.max(when(col("block") == block, col("median")))
        for block in range(_PROFILE_BLOCKS)
    )
    profile = array(*(median / avg("median") for median in ordered_medians))
    profiles = medians.groupBy("point_id").agg(
        profile.alias("profile"), count("*").alias("blocks")
    )
    return points.label(profiles.filter(col("blocks") == _PROFILE_BLOCKS)).select(
        METER, "profile"
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each meter to a k-means `cluster`, with its Euclidean `distance` from the cluster centroid."""
    profiles = checkpoint(profiles.withColumn("features", array_to_vector("profile")))
    if profiles.isEmpty():
        return profiles.select(
            METER, lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    # Unlike the default solver, the row solver handles fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=1e-9,
        solver="row",
        predictionCol="cluster",
    )
    assignments = k_means.fit(profiles).transform(profiles)
    components = [col("profile")[block] for block in range(_PROFILE_BLOCKS)]
    centroids = assignments.groupBy("cluster").agg(
        array(*map(avg, components)).alias("centre")
    )
    distance = sqrt(
        sum(
            (component - col("centre")[block]) ** 2
            for block, component in enumerate(components)
        )
    )
    return assignments.join(broadcast(centroids), "cluster").select(
        METER, "cluster", distance.alias("distance")
    )
