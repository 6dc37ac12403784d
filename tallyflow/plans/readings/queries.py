"""Entry points that run the sensor reading jobs against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.assets.points import PointMap
from tallyflow.plans.readings import (
    buckets,
    faults,
    filling,
    models,
    production,
    quality,
    signals,
)
from tallyflow.sources.datasets import read_table, read_tables

FLOW_MODEL_CUTOFF = datetime(2006, 2, 15)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_history")


def _read_point_map(spark: SparkSession, data_dir: str) -> PointMap:
    return PointMap.of_meters(*read_tables(spark, data_dir, "meters", "wells"))


def reading_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every point in use to 15-minute means, excluding outlier buckets."""
    return buckets.downsample(
        _read_history(spark, data_dir), _read_point_map(spark, data_dir)
    )


def outlier_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buckets dropped by the ceiling and buckets whose mean masks an outlier."""
    return buckets.find_outlier_buckets(_read_history(spark, data_dir))


def meter_readings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the history to one row per meter and measured slot, with one column per metric."""
    return buckets.build_measured_series(
        _read_history(spark, data_dir), _read_point_map(spark, data_dir)
    )


def reading_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each point's buckets by hour, day and week, for charting long periods."""
    return buckets.roll_up_buckets(_read_history(spark, data_dir))


def meter_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each meter's history into a regular time series and report the staleness of its values."""
    return filling.forward_fill_series(
        _read_history(spark, data_dir), _read_point_map(spark, data_dir)
    )


def flow_rate_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each meter's flow rate by linear interpolation."""
    return filling.interpolate_series(
        *read_tables(spark, data_dir, "meters", "point_history"), "flow_rate"
    )


def time_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted means, so bursts of readings do not outweigh sparsely sampled periods."""
    return signals.daily_weighted_means(_read_history(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of a day or more in which a point reports a constant value."""
    return signals.find_constant_runs(_read_history(spark, data_dir))


def well_pressure_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between each well's casing pressure and its latest tubing pressure as of each reading."""
    return signals.casing_with_latest_tubing(
        *read_tables(spark, data_dir, "wells", "point_history")
    )


def reading_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify key violations in the history as harmless duplicates, conflicting values or null keys."""
    return quality.find_reading_key_violations(_read_history(spark, data_dir))


def meter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of slots with actual readings per meter, metric and day."""
    return quality.daily_coverage(
        _read_history(spark, data_dir), _read_point_map(spark, data_dir)
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's typical range, to check whether the global ceiling suits it."""
    return quality.estimated_ranges(_read_history(spark, data_dir))


def reading_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's valid range by sigma clipping, which catches errors that the ceiling misses."""
    return quality.sigma_clipped_ranges(_read_history(spark, data_dir))


def daily_volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's closing counter with the volume that it reports the next day."""
    return production.reconcile_volumes(
        *read_tables(spark, data_dir, "meters", "point_history")
    )


def route_production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily and month-to-date production by location, route and field."""
    return production.compute_production_totals(
        *read_tables(spark, data_dir, "meters", "point_history")
    )


def meter_downtime_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's downtime periods and estimate lost production, using the preceding week as the baseline."""
    return production.estimate_downtime_losses(
        *read_tables(spark, data_dir, "meters", "point_history")
    )


def flow_rate_model(
    spark: SparkSession, data_dir: str, train_before: datetime = FLOW_MODEL_CUTOFF
) -> DataFrame:
    """Predict flow rates from pressures, as a fallback for a failed flow sensor."""
    return models.predict_flow(
        *read_tables(spark, data_dir, "meters", "point_history"), train_before
    )


def production_decline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's flow rate 30 days ahead from its exponential decline curve."""
    return models.forecast_decline(
        *read_tables(spark, data_dir, "meters", "point_history")
    )


def meter_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the meters into four clusters by their daily flow profile."""
    return models.cluster_profiles(
        models.build_daily_profiles(
            *read_tables(spark, data_dir, "meters", "point_history")
        )
    )


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every measured slot by its most anomalous value, given the meter's other metrics."""
    return faults.score_faults(
        _read_history(spark, data_dir), _read_point_map(spark, data_dir)
    )
