"""GARCH(1,1) with variance targeting (Bollerslev, 1986), fitted to each asset."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pricepanel.models.per_asset import fit_per_asset, collect_return_series

MAX_PERSISTENCE = 0.99

# Coarse-to-fine grid search: cover the full parameter space, then refine around the best pair.
_GRID_STEPS = (0.05, 0.0125, 0.003125)


def _relative_variances(
    shocks: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Return daily and next-day variances relative to the long-run variance, per parameter pair.

    The excess over 1 is alpha times a discounted sum of earlier shocks. That sum is independent of
    alpha and is computed with a prefix scan, in about a dozen array steps rather than one per day.
    """
    unique_betas, beta_idx = np.unique(beta, return_inverse=True)
    discounted_sums = np.tile(
        np.concatenate([[0.0], shocks - 1]), (len(unique_betas), 1)
    )
    lag = 1
    while lag < len(shocks):
        discounted_sums[:, lag:] += (
            unique_betas[:, None] ** lag * discounted_sums[:, :-lag]
        )
        lag *= 2
    return 1 + alpha[:, None] * discounted_sums[beta_idx]


def _fit_garch(values: np.ndarray) -> tuple:
    squared_residuals = (values - values.mean()) ** 2
    long_run_var = squared_residuals.mean()
    shocks = squared_residuals / long_run_var
    best_alpha = best_beta = 0.0
    offsets = np.arange(round(1 / _GRID_STEPS[0]))
    for step in _GRID_STEPS:
        alpha, beta = np.meshgrid(
            best_alpha + offsets * step, best_beta + offsets * step
        )
        alpha, beta = alpha.round(9), beta.round(9)
        is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        alpha = np.abs(alpha[is_feasible])
        beta = np.abs(beta[is_feasible])
        variances = _relative_variances(shocks, alpha, beta)
        losses = (np.log(variances[:, :-1]) + shocks / variances[:, :-1]).sum(axis=1)
        best_idx = losses.argmin()
        best_alpha = alpha[best_idx]
        best_beta = beta[best_idx]
        offsets = np.arange(-3, 4)
    log_likelihood = -(losses[best_idx] + len(values) * np.log(long_run_var)) / 2
    return (
        len(values),
        best_alpha,
        best_beta,
        log_likelihood,
        np.sqrt(variances[best_idx, -1] * long_run_var),
    )


def garch_volatility(returns: DataFrame, min_returns: int = 200) -> DataFrame:
    """Fit alpha and beta per asset by Gaussian maximum likelihood; forecast next-day volatility."""
    series = collect_return_series(returns, min_returns).filter(
        "array_min(values) < array_max(values)"
    )
    schema = (
        "n_returns bigint, alpha double, beta double, "
        "log_likelihood double, next_volatility_pct double"
    )
    return fit_per_asset(series, _fit_garch, schema)
