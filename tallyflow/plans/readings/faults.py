"""Sensor fault detection: scores each slot against the joint distribution of its meter's metrics."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyflow.operators.grid import merge_rows_by_key
from tallyflow.plans.assets.points import METER, PointMap
from tallyflow.plans.readings.buckets import CEILING, SERIES_KEY, build_metric_rows

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = f"{METER} BIGINT, timestamp TIMESTAMP_NTZ, fault_score DOUBLE, suspect_metric STRING"

# Lower bounds on a sensor's standard deviation (relative to its mean) and on the correlation matrix eigenvalues.
_MIN_RELATIVE_SCALE = 0.01
_MIN_EIGENVALUE = 0.02

# Replacement value for non-finite residuals.
_INFINITE_RESIDUAL = 1e6


def score_faults(
    history: DataFrame,
    points: PointMap,
    threshold: float = 6.0,
    ceiling: float = CEILING,
) -> DataFrame:
    """Score each meter's measured slots and identify the metric most likely to be faulty in each.

    Normal behaviour is modelled as a multivariate normal distribution, fitted without gross outliers. Each value is
    compared with its prediction from the other metrics measured in the same slot. `fault_score` is the largest
    residual in standard deviations, so a value can be anomalous even when it is within its own usual range.

    A bucket that is infinite or at or above `ceiling` is an error code and always a fault. It is scored by its own
    z-score, with a minimum of twice `threshold`, and affects neither the fit nor the other metrics' scores.
    Each meter has one model, fitted only on its own data, with one row per slot regardless of the reading count.
    """
    metrics = list(points.metrics)
    metric_rows = build_metric_rows(history, points, ceiling=None, shuffle_by=[METER])
    # Replace NaN means (e.g. from averaging +inf and -inf), which pandas would treat as missing.
    measured = merge_rows_by_key(metric_rows, SERIES_KEY).replace(
        float("nan"), float("inf"), metrics
    )
    scores = measured.groupBy(METER).applyInPandas(
        lambda pdf: _score_meter(pdf, metrics, ceiling, 2 * threshold), _SCHEMA
    )
    return scores.withColumn("is_fault", col("fault_score") > threshold)


def _score_meter(
    pdf: pd.DataFrame,
    metrics: Sequence[str],
    ceiling: float,
    min_error_code_score: float,
) -> pd.DataFrame:
    values = pdf[metrics].to_numpy(float)
    is_valid = np.isfinite(values) & (values < ceiling)
    is_error_code = ~np.isnan(values) & ~is_valid
    inliers = pd.DataFrame(
        np.apply_along_axis(_mask_gross_outliers, 0, np.where(is_valid, values, np.nan))
    )
    mean = inliers.mean().fillna(0).to_numpy()
    z_scores = (values - mean) / np.fmax(
        inliers.std().to_numpy(), _MIN_RELATIVE_SCALE * np.fmax(np.abs(mean), 1)
    )

    residuals = np.where(
        is_error_code, np.fmax(np.abs(z_scores), min_error_code_score), -1
    )
    _, first_indices, pattern_ids = np.unique(
        is_valid @ 2 ** np.arange(len(metrics)), return_index=True, return_inverse=True
    )
    for pattern_id, weights in enumerate(
        _compute_residual_weights(
            _estimate_correlations(inliers), is_valid[first_indices]
        )
    ):
        valid_metrics = is_valid[first_indices[pattern_id]]
        indexer = np.ix_(pattern_ids == pattern_id, valid_metrics)
        residuals[indexer] = np.abs(
            z_scores[indexer] @ weights[np.ix_(valid_metrics, valid_metrics)].T
        )
    residuals[~np.isfinite(residuals)] = _INFINITE_RESIDUAL

    suspect_indices = np.where(
        is_error_code | ~is_error_code.any(axis=1, keepdims=True), residuals, -1
    ).argmax(axis=1)
    return pdf[list(SERIES_KEY)].assign(
        fault_score=residuals.max(axis=1),
        suspect_metric=np.array(metrics, dtype=object)[suspect_indices],
    )


def _mask_gross_outliers(values: np.ndarray) -> np.ndarray:
    """Set values to NaN if they fall outside the 5th to 95th percentile range by more than its width."""
    finite = values[np.isfinite(values)]
    low, high = np.quantile(finite, [0.05, 0.95]) if finite.size else (np.nan, np.nan)
    return np.where(
        (values >= 2 * low - high) & (values <= 2 * high - low), values, np.nan
    )


def _estimate_correlations(inliers: pd.DataFrame) -> np.ndarray:
    """Estimate pairwise correlations, shrinking them towards zero for pairs with few joint observations."""
    observed = inliers.notna().to_numpy(float)
    pair_counts = observed.T @ observed
    return inliers.corr().fillna(0).to_numpy() * pair_counts / (pair_counts + 2)


def _compute_residual_weights(
    correlations: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Return the inverse correlation matrix for each pattern of present metrics, with rows scaled to unit variance."""
    both_present = patterns[:, :, None] & patterns[:, None, :]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.where(np.eye(len(correlations)), 1, correlations * both_present)
    )
    inverses = (
        eigenvectors / np.fmax(eigenvalues, _MIN_EIGENVALUE)[:, None, :]
    ) @ eigenvectors.swapaxes(1, 2)
    return inverses / np.sqrt(np.diagonal(inverses, axis1=1, axis2=2))[:, :, None]
