"""Queries for extreme daily returns and multi-day momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import extremes, momentum
from pricepanel.queries.inputs import (
    WITH_FINITE_RETURNS,
    WITH_RETURNS,
    load_bars,
    load_returns,
)


def top_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest daily gains in the panel."""
    return extremes.top_gains(load_returns(spark, data_dir))


TOP_GAINS_SQL = f"""{WITH_RETURNS}
SELECT date, asset, close, r AS daily_change_pct FROM moves ORDER BY r DESC, asset, date LIMIT 20
"""


def top_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest daily losses in the panel."""
    return extremes.top_losses(load_returns(spark, data_dir))


TOP_LOSSES_SQL = f"""{WITH_RETURNS}
SELECT date, asset, close, r AS daily_change_pct FROM moves ORDER BY r, asset, date LIMIT 20
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each date."""
    return extremes.daily_top_movers(load_returns(spark, data_dir, finite=True))


DAILY_TOP_MOVERS_SQL = f"""{WITH_FINITE_RETURNS}
SELECT date, side,
    (row_number() OVER (PARTITION BY date, side ORDER BY if(side = 'gain', -r, r), asset))::INT
        AS position,
    asset, close, r AS daily_change_pct
FROM (SELECT *, unnest(['gain', 'loss']) AS side FROM moves) QUALIFY position <= 5
"""


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns with an absolute z-score above 4 against the asset's previous 30 bars."""
    return extremes.return_outliers(load_returns(spark, data_dir, finite=True))


RETURN_OUTLIERS_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, date, r AS daily_change_pct, avg(r) OVER baseline AS baseline_mean_pct,
    stddev_samp(r) OVER baseline AS baseline_volatility_pct,
    (r - baseline_mean_pct) / baseline_volatility_pct AS z_score
FROM returns
WINDOW baseline AS (PARTITION BY asset ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(r) OVER baseline >= 20 AND min(r) OVER baseline < max(r) OVER baseline
    AND abs(z_score) > 4
"""


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing 7-, 30- and 365-day returns."""
    return momentum.trailing_returns(load_bars(spark, data_dir, finite=True))


TRAILING_RETURNS_SQL = f"""{WITH_FINITE_RETURNS}
SELECT b.asset, b.date, b.close,
    (b.close - w.close) / nullif(w.close, 0) * 100 AS return_7d_pct,
    (b.close - m.close) / nullif(m.close, 0) * 100 AS return_30d_pct,
    (b.close - y.close) / nullif(y.close, 0) * 100 AS return_365d_pct
FROM bars b
ASOF LEFT JOIN bars w ON b.asset = w.asset AND b.date - 7 >= w.date
ASOF LEFT JOIN bars m ON b.asset = m.asset AND b.date - 30 >= m.date
ASOF LEFT JOIN bars y ON b.asset = y.asset AND b.date - 365 >= y.date
"""


def return_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive gains or losses."""
    return momentum.return_streaks(load_returns(spark, data_dir, finite=True))


RETURN_STREAKS_SQL = f"""{WITH_FINITE_RETURNS}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date)
        - row_number() OVER (PARTITION BY asset, sign(r) ORDER BY date) AS run
    FROM returns
)
SELECT asset, min(date) AS start_date, max(date) AS end_date, if(r > 0, 'up', 'down') AS direction,
    count(*)::INT AS n_bars,
    (arg_max(close, date) - arg_min(prev_close, date)) / arg_min(prev_close, date) * 100
        AS total_return_pct
FROM runs WHERE r != 0 GROUP BY asset, direction, run HAVING count(*) >= 5
"""


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's return autocorrelation at lags of 1, 7, 30 and 365 days."""
    return momentum.return_autocorrelation(load_returns(spark, data_dir, finite=True))


RETURN_AUTOCORRELATION_SQL = f"""{WITH_FINITE_RETURNS}
SELECT a.asset, lag_days, count(*) AS n_pairs,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS autocorrelation
FROM (SELECT *, unnest([1, 7, 30, 365]) AS lag_days FROM moves) a
JOIN moves b ON a.asset = b.asset AND a.date - lag_days = b.date
GROUP BY ALL HAVING count(*) >= 30
"""
