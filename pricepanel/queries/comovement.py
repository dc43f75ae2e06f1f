"""Queries for co-movement between assets and the benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import comovement
from pricepanel.queries.inputs import (
    MEAN_RETURN,
    WITH_FINITE_RETURNS,
    WITH_RETURNS,
    load_bars,
    load_returns,
    sql_round,
)


def split_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close with a role of ``benchmark`` or ``other``."""
    closes = load_bars(spark, data_dir).select("asset", "date", "close")
    benchmark, others = comovement.split_benchmark(closes)
    return benchmark.selectExpr("*", "'benchmark' AS role").union(
        others.selectExpr("*", "'other'")
    )


SPLIT_BENCHMARK_SQL = f"""{WITH_RETURNS}
SELECT asset, date, close, if(asset = 'Bitcoin', 'benchmark', 'other') AS role FROM bars
"""


def align_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each non-benchmark asset's daily return to the benchmark's return on the same date."""
    return comovement.align_to_benchmark(load_returns(spark, data_dir))


ALIGN_TO_BENCHMARK_SQL = f"""{WITH_RETURNS}
SELECT asset, date, r AS daily_change_pct, benchmark_r AS benchmark_change_pct FROM aligned
"""


def benchmark_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean product of each asset's and the benchmark's daily returns."""
    return comovement.benchmark_comovement(load_returns(spark, data_dir))


BENCHMARK_COMOVEMENT_SQL = f"""{WITH_RETURNS}
SELECT asset, {sql_round("avg(r * benchmark_r)", 4)} AS mean_cross_product, {MEAN_RETURN},
    {sql_round("avg(benchmark_r)")} AS benchmark_mean_return_pct
FROM aligned GROUP BY asset
"""


def benchmark_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of each asset's daily returns with the benchmark's."""
    return comovement.benchmark_correlation(load_returns(spark, data_dir))


BENCHMARK_CORRELATION_SQL = f"""{WITH_RETURNS}, moments AS (
    SELECT asset, count(r * benchmark_r) AS n_pairs, round(covar_samp(r, benchmark_r), 11) AS cov,
        corr(r, benchmark_r) FILTER (isfinite(r * benchmark_r)) AS pearson
    FROM aligned GROUP BY asset
)
SELECT asset, n_pairs, {sql_round("cov", 4)} AS covariance,
    {sql_round("if(isnan(cov), cov, nullif(pearson, 'NaN'))", 4)} AS correlation
FROM moments
"""


def rolling_benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling beta and correlation to the benchmark over 60 paired returns."""
    return comovement.rolling_beta(load_returns(spark, data_dir, finite=True))


ROLLING_BENCHMARK_BETA_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, date,
    covar_samp(r, benchmark_r) OVER recent / nullif(var_samp(benchmark_r) OVER recent, 0) AS beta,
    nullif(corr(r, benchmark_r) OVER recent, 'NaN') AS correlation
FROM aligned WHERE r * benchmark_r IS NOT NULL
WINDOW recent AS (PARTITION BY asset ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60
"""


def benchmark_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's cross-correlation with the benchmark at lags of -3 to +3 days."""
    return comovement.lead_lag(load_returns(spark, data_dir, finite=True))


BENCHMARK_LEAD_LAG_SQL = f"""{WITH_FINITE_RETURNS}, lags AS (
    SELECT a.asset, lag_days, count(*) AS n_pairs, nullif(corr(a.r, b.r), 'NaN') AS correlation
    FROM (SELECT *, unnest(range(-3, 4))::INT AS lag_days FROM moves WHERE asset != 'Bitcoin') a
    JOIN moves b ON b.asset = 'Bitcoin' AND b.date = a.date - lag_days
    GROUP BY ALL HAVING count(*) >= 30
)
SELECT *, correlation IS NOT NULL
    AND row_number() OVER (PARTITION BY asset ORDER BY abs(correlation) DESC, lag_days) = 1
    AS is_strongest
FROM lags
"""


def benchmark_crash_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of other assets' returns around the benchmark's 20 worst days."""
    return comovement.crash_response(load_returns(spark, data_dir, finite=True))


BENCHMARK_CRASH_RESPONSE_SQL = f"""{WITH_FINITE_RETURNS}, events AS (
    SELECT date AS event_date, unnest(range(-5, 11))::INT AS offset_days, r AS event_return_pct
    FROM (SELECT * FROM moves WHERE asset = 'Bitcoin' ORDER BY r, date LIMIT 20)
)
SELECT events.*, count(*) AS n_assets, avg(r) AS mean_return_pct, avg((r < 0)::INT) AS down_share
FROM events JOIN moves ON date = event_date + offset_days AND asset != 'Bitcoin' GROUP BY ALL
"""
