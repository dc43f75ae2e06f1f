"""Summary statistics and date coverage, per asset and for the whole panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.numeric import round_half_up
from pricepanel.operators.features import RETURN
from pricepanel.operators.ordering import rank_assets


def return_measures(scale: int | None = 2) -> list[Column]:
    """Build aggregates for the mean and sample standard deviation of non-null returns."""
    return [
        round_half_up(F.avg(RETURN), scale).alias("mean_return_pct"),
        round_half_up(F.stddev_samp(RETURN), scale).alias("volatility_pct"),
    ]


def asset_measures(returns: DataFrame, price_scale: int | None = 2) -> DataFrame:
    """Compute trading days, mean return, volatility and min/max close per asset.

    Increase ``price_scale`` for assets that trade below a cent.
    """
    return returns.groupBy("asset").agg(
        F.count("*").alias("trading_days"),
        *return_measures(),
        round_half_up(F.max("close"), price_scale).alias("max_close"),
        round_half_up(F.min("close"), price_scale).alias("min_close"),
    )


def asset_summary(returns: DataFrame, price_scale: int | None = 2) -> DataFrame:
    """Return :func:`asset_measures` sorted by descending volatility."""
    return rank_assets(asset_measures(returns, price_scale), "volatility_pct")


def _coverage(bars: DataFrame, *keys: str, weight: Column | int = 1) -> DataFrame:
    monthly_coverage = bars.groupBy(*keys, F.trunc("date", "month")).agg(
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.sum(F.lit(weight)).alias("n"),
    )
    return monthly_coverage.groupBy(*keys).agg(
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr("coalesce(sum(n), 0) AS n_rows"),
        F.expr("count(*) AS n_periods"),
    )


def panel_coverage(bars: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return one row with the first and last date, bar count and number of months with bars.

    Each input row counts as ``weight`` bars.
    """
    return _coverage(bars, weight=weight)


def asset_coverage(bars: DataFrame) -> DataFrame:
    """Compute :func:`panel_coverage` for each asset."""
    return _coverage(bars, "asset")


def latest_date(bars: DataFrame) -> Column:
    """Return the panel's latest date as a scalar subquery, which keeps the plan lazy."""
    return bars.select(F.max("date")).scalar()


def latest_slice(bars: DataFrame) -> DataFrame:
    """Return the bars on the panel's latest date. Assets that ended earlier are excluded."""
    return bars.filter(F.col("date") == latest_date(bars))


def yearly_coverage(bars: DataFrame) -> DataFrame:
    """Compute the row count, first and last date, and min/max close per asset and year."""
    return bars.groupBy("asset", F.year("date").alias("year")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr("min(close) AS min_close"),
        F.expr("max(close) AS max_close"),
    )
