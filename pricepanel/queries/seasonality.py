"""Return seasonality queries, significance tests and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.functions.dates import MONTH_NAMES
from pricepanel.operators import resampling, seasonality, significance
from pricepanel.queries.inputs import (
    MEAN_RETURN,
    VOLATILITY,
    WITH_FINITE_RETURNS,
    WITH_RETURNS,
    load_bars,
    load_returns,
)


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily return and volatility per calendar month."""
    return seasonality.monthly_seasonality(load_returns(spark, data_dir))


MONTHLY_SEASONALITY_SQL = f"""{WITH_RETURNS}
SELECT month, month_name, {MEAN_RETURN}, {VOLATILITY}, count(*) AS n_rows FROM returns GROUP BY ALL
"""


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily return and volatility per weekday across all assets."""
    return seasonality.weekday_seasonality(load_returns(spark, data_dir))


WEEKDAY_SEASONALITY_SQL = f"""{WITH_RETURNS}
SELECT day_of_week, day_name, {MEAN_RETURN}, {VOLATILITY}, count(*) AS n_rows
FROM returns GROUP BY ALL
"""


def weekday_seasonality_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily return and volatility per weekday for the benchmark asset."""
    return seasonality.asset_weekday_seasonality(load_returns(spark, data_dir))


WEEKDAY_SEASONALITY_ASSET_SQL = f"""{WITH_RETURNS}
SELECT day_of_week, day_name, {MEAN_RETURN}, {VOLATILITY}
FROM returns WHERE asset = 'Bitcoin' GROUP BY ALL
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each calendar month as up, down or flat by the sign of its mean return."""
    monthly_stats = seasonality.with_trend(monthly_seasonality(spark, data_dir))
    return monthly_stats.select("month", "month_name", "mean_return_pct", "trend")


MONTHLY_TREND_SQL = f"""
SELECT month, month_name, mean_return_pct,
    ['down', 'flat', 'up'][sign(nullif(mean_return_pct, 'NaN')) + 2] AS trend
FROM ({MONTHLY_SEASONALITY_SQL})
"""


def asset_best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's best and worst calendar months by mean daily return."""
    return seasonality.best_and_worst_month(load_returns(spark, data_dir, finite=True))


ASSET_BEST_MONTH_SQL = f"""{WITH_FINITE_RETURNS}, months AS (
    SELECT asset, month, sum(round(r * 100)) / count(*) / 100 AS mean
    FROM moves GROUP BY ALL HAVING count(*) >= 20
)
SELECT asset, count(*)::INT AS n_months,
    first(month ORDER BY mean DESC, month) AS best_month, max(mean) AS best_mean_pct,
    first(month ORDER BY mean, month) AS worst_month, min(mean) AS worst_mean_pct
FROM months GROUP BY asset
"""


def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot month-end to month-end returns to one row per (asset, year), one column per month."""
    return resampling.monthly_return_matrix(load_bars(spark, data_dir, finite=True))


_MATRIX_CELLS = ", ".join(
    f"max(change) FILTER (month(period) = {month}) AS {name[:3].lower()}_pct"
    for month, name in enumerate(MONTH_NAMES["en"], start=1)
)
MONTHLY_RETURN_MATRIX_SQL = f"""{WITH_FINITE_RETURNS}, ends AS (
    SELECT asset, date_trunc('month', date) AS period, arg_max(close, date) AS price
    FROM bars GROUP BY ALL
), changes AS (
    SELECT a.asset, a.period, (a.price - b.price) / nullif(b.price, 0) * 100 AS change
    FROM ends a LEFT JOIN ends b ON a.asset = b.asset AND a.period = b.period + INTERVAL 1 MONTH
)
SELECT asset, year(period)::INT AS year, {_MATRIX_CELLS} FROM changes GROUP BY ALL
"""


def seasonality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return and volatility by year, month and weekday, with all cube subtotals."""
    return seasonality.seasonality_cube(load_returns(spark, data_dir, finite=True))


SEASONALITY_CUBE_SQL = f"""{WITH_FINITE_RETURNS}
SELECT coalesce(t.year, 0) AS year, coalesce(t.month, 0) AS month,
    coalesce(t.day_of_week, 0) AS day_of_week, count(*) AS n_rows,
    count(DISTINCT asset) AS n_assets, avg(r) AS mean_return_pct, stddev_samp(r) AS volatility_pct
FROM returns t GROUP BY CUBE (t.year, t.month, t.day_of_week) HAVING count(*) > 0
"""


def seasonality_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for each month, weekday and day of month against all other days."""
    return significance.calendar_t_tests(load_returns(spark, data_dir, finite=True))


SEASONALITY_SIGNIFICANCE_SQL = f"""{WITH_FINITE_RETURNS}, market AS (
    SELECT date, month, day_of_week, day, avg(r) AS m FROM moves GROUP BY ALL
), samples AS (
    SELECT m, unnest(['month', 'day_of_week', 'day']) AS dimension,
        unnest([month, day_of_week, day]) AS own
    FROM market
), sides AS (
    SELECT dimension, period, if(own = period, m, NULL) AS x, if(own != period, m, NULL) AS y
    FROM samples JOIN (SELECT DISTINCT dimension, own AS period FROM samples) USING (dimension)
)
SELECT dimension, period, count(x) AS n_days, avg(x) AS mean_pct, avg(y) AS other_mean_pct,
    (avg(x) - avg(y)) / nullif(sqrt(var_samp(x) / count(x) + var_samp(y) / count(y)), 0)
        AS t_statistic
FROM sides GROUP BY ALL
"""


def seasonality_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a nonparametric 95% confidence interval for each calendar month's mean return."""
    return significance.monthly_bootstrap(load_returns(spark, data_dir, finite=True))


def weekday_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently returns are positive across years, per asset and weekday."""
    return seasonality.weekday_consistency(load_returns(spark, data_dir, finite=True))


WEEKDAY_CONSISTENCY_SQL = f"""{WITH_FINITE_RETURNS}, years AS (
    SELECT asset, day_of_week, year, count(*) AS n, count(*) FILTER (r > 0) AS n_up,
        sum(r::DECIMAL(30, 2)) AS total
    FROM moves GROUP BY ALL
)
SELECT asset, day_of_week, sum(n)::BIGINT AS n_returns, sum(n_up) / sum(n) AS up_share,
    (count(*) FILTER (n >= 10))::INT AS n_years,
    (count(*) FILTER (n >= 10 AND total > 0))::INT AS n_up_years
FROM years GROUP BY ALL
"""


def excess_return_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute other assets' excess returns over the benchmark per calendar month."""
    return seasonality.excess_return_seasonality(
        load_returns(spark, data_dir, finite=True)
    )


EXCESS_RETURN_SEASONALITY_SQL = f"""{WITH_FINITE_RETURNS}, excesses AS (
    SELECT asset, month, r - benchmark_r AS excess, count(*) OVER (PARTITION BY asset, month) AS n
    FROM aligned WHERE r - benchmark_r IS NOT NULL
)
SELECT month, count(*) AS n_pairs, count(DISTINCT asset) AS n_assets,
    avg(excess) AS pooled_excess_pct, sum(excess / n) / n_assets AS equal_weight_excess_pct,
    avg((excess > 0)::INT) AS beat_share
FROM excesses GROUP BY month
"""


def seasonal_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether prior years predict the sign of a month's return, without look-ahead bias."""
    return seasonality.walk_forward(load_returns(spark, data_dir, finite=True))


SEASONAL_WALK_FORWARD_SQL = f"""{WITH_FINITE_RETURNS}, months AS (
    SELECT asset, year, month, sum(round(r * 100)) / count(*) / 100 AS mean FROM moves GROUP BY ALL
)
SELECT m.asset, m.year, m.month, count(*) AS n_past,
    sum(round(r * 100)) / count(*) / 100 AS past_mean_pct, m.mean AS realised_mean_pct,
    past_mean_pct > 0 AS expected_up, expected_up = (m.mean > 0) AS hit
FROM months m JOIN moves p ON p.asset = m.asset AND p.month = m.month AND p.year < m.year
GROUP BY m.asset, m.year, m.month, m.mean HAVING count(*) >= 20
"""


def seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each asset only in historically positive months against buy-and-hold."""
    return seasonality.seasonal_backtest(load_returns(spark, data_dir, finite=True))


SEASONAL_BACKTEST_SQL = f"""{WITH_FINITE_RETURNS}, steps AS (
    SELECT asset, year, month, close / lag(close) OVER (PARTITION BY asset ORDER BY date) AS ratio
    FROM returns WHERE close > 0
)
SELECT asset, count(DISTINCT (year, month)) AS n_months,
    count(DISTINCT (year, month)) FILTER (expected_up) AS n_months_held,
    (product(if(expected_up, coalesce(ratio, 1), 1)) - 1) * 100 AS seasonal_return_pct,
    (product(coalesce(ratio, 1)) - 1) * 100 AS holding_return_pct
FROM ({SEASONAL_WALK_FORWARD_SQL}) LEFT JOIN steps USING (asset, year, month) GROUP BY asset
"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of daily returns per calendar month."""
    return seasonality.monthly_quantiles(load_returns(spark, data_dir, finite=True))
