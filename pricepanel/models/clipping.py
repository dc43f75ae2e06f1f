"""Robust volatility estimates that exclude data errors and extreme returns by sigma clipping."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pricepanel.models.per_asset import fit_per_asset, collect_return_series


def clipped_volatility(returns: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each asset's mean return and volatility after sigma clipping has converged.

    Each round removes returns more than ``sigmas`` standard deviations from the current mean.
    All rounds run within the asset's task, so the data is read once however many are needed.
    """
    if sigmas < 1:
        raise ValueError(f"sigmas below 1 could remove every return, got {sigmas}")

    def sigma_clip(values: np.ndarray) -> tuple:
        inliers, n_rounds = values, 0
        while np.ptp(inliers) > 0:
            mean, stddev = inliers.mean(), inliers.std(ddof=1)
            # Allow for floating-point error so that a return exactly on the threshold is kept.
            is_outlier = np.abs(inliers - mean) > sigmas * stddev * (1 + 1e-12)
            if not is_outlier.any():
                return len(values), len(inliers), n_rounds, mean, stddev
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        return len(values), len(inliers), n_rounds, inliers[0], 0.0

    schema = (
        "n_returns bigint, n_kept bigint, n_rounds int, "
        "mean_return_pct double, volatility_pct double"
    )
    return fit_per_asset(
        collect_return_series(returns, min_returns=2), sigma_clip, schema
    )
