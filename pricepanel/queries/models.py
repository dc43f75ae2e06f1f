"""Model fitting and forecasting queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricepanel.models import (
    calendar_effects,
    clipping,
    garch,
    regimes,
    seasonal_clusters,
    seasonal_forecast,
    volatility_models,
)
from pricepanel.queries.inputs import load_bars, load_returns

# Forecasting models train on data available before this date and are evaluated from it onward.
TRAINING_CUTOFF = dt.date(2024, 7, 1)


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's volatility after iteratively removing outlier returns."""
    return clipping.clipped_volatility(load_returns(spark, data_dir, finite=True))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per asset and forecast next-day volatility."""
    return garch.garch_volatility(load_returns(spark, data_dir, finite=True))


def asset_adjusted_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate calendar month effects, controlling for the changing asset mix."""
    return calendar_effects.asset_adjusted_month_effects(
        load_returns(spark, data_dir, finite=True)
    )


def calendar_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress non-benchmark returns on month and weekday, controlling for the benchmark return."""
    return calendar_effects.calendar_regression(
        load_returns(spark, data_dir, finite=True)
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each asset's volatility over its next 30 returns, out of sample."""
    returns = load_returns(spark, data_dir, finite=True)
    return volatility_models.forecast_volatility(returns, TRAINING_CUTOFF)


def extreme_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the out-of-sample probability that an asset's next absolute return is >= 10%."""
    returns = load_returns(spark, data_dir, finite=True)
    return volatility_models.classify_extreme_moves(returns, TRAINING_CUTOFF)


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into six clusters by monthly seasonality profile."""
    profiles = seasonal_clusters.seasonal_profiles(
        load_returns(spark, data_dir, finite=True)
    )
    return seasonal_clusters.cluster_profiles(profiles)


def seasonal_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each asset's next 12 monthly returns, with intervals and buy/sell signals."""
    return seasonal_forecast.forecast_monthly_returns(
        load_bars(spark, data_dir, finite=True)
    )


def _load_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.label_regimes(load_returns(spark, data_dir, finite=True))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each return with its regime (calm, rally or crash), regime start and month effect."""
    return regimes.with_regime_seasonality(_load_regimes(spark, data_dir))


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's regime history, with one row per contiguous period in a regime."""
    return regimes.regime_spells(_load_regimes(spark, data_dir))


def regime_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonality per regime across all assets."""
    return regimes.regime_seasonality(_load_regimes(spark, data_dir))
