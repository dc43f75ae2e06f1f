"""Volatility and downside risk queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import cohorts, risk, volatility
from pricepanel.operators.cleaning import drop_invalid_bars
from pricepanel.operators.features import RETURN
from pricepanel.queries.inputs import (
    VOLATILITY,
    WITH_FINITE_RETURNS,
    WITH_RETURNS,
    load_bars,
    load_returns,
    sql_volatility,
)
from pricepanel.sources.tables import read_table

_CLASS = """
    CASE WHEN volatility_pct < 1 THEN 'stable' WHEN volatility_pct < 5 THEN 'moderate'
         WHEN volatility_pct < 8 THEN 'high' WHEN volatility_pct >= 8 THEN 'extreme' END"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the last 30 daily returns for each bar."""
    rolling = volatility.with_rolling_volatility(load_returns(spark, data_dir))
    return rolling.select(
        "asset", "date", "close", RETURN, volatility.ROLLING_VOLATILITY
    )


ROLLING_VOLATILITY_SQL = f"""{WITH_RETURNS}
SELECT asset, date, close, r AS daily_change_pct,
    {sql_volatility("OVER recent")} AS rolling_volatility_pct
FROM returns WINDOW recent AS (PARTITION BY asset ORDER BY date ROWS 29 PRECEDING)
"""


def latest_volatility_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most volatile assets on the panel's latest date."""
    return volatility.latest_volatility_top(load_returns(spark, data_dir))


LATEST_VOLATILITY_TOP_SQL = f"""
WITH rolling AS ({ROLLING_VOLATILITY_SQL})
SELECT asset, date, close, rolling_volatility_pct FROM rolling
WHERE date = (SELECT max(date) FROM rolling) AND rolling_volatility_pct IS NOT NULL
ORDER BY rolling_volatility_pct DESC, asset LIMIT 10
"""


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all assets by volatility over their full history."""
    return volatility.volatility_ranking(load_returns(spark, data_dir))


VOLATILITY_RANKING_SQL = (
    f"{WITH_RETURNS} SELECT asset, {VOLATILITY} FROM returns GROUP BY asset"
)


def volatility_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each asset's volatility as stable, moderate, high or extreme."""
    return volatility.classify_assets(load_returns(spark, data_dir))


VOLATILITY_CLASS_SQL = (
    f"SELECT *, {_CLASS} AS volatility_class FROM ({VOLATILITY_RANKING_SQL})"
)


def volatility_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month transition frequencies between volatility classes."""
    return volatility.class_transitions(load_returns(spark, data_dir, finite=True))


VOLATILITY_CLASS_TRANSITIONS_SQL = f"""{WITH_FINITE_RETURNS}, months AS (
    SELECT *, {_CLASS} AS label FROM (
        SELECT asset, year * 12 + month AS period, {VOLATILITY}
        FROM moves GROUP BY ALL HAVING count(*) >= 15)
)
SELECT a.label AS from_class, b.label AS to_class, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.label) AS share
FROM months a JOIN months b ON a.asset = b.asset AND a.period + 1 = b.period
GROUP BY a.label, b.label
"""


def calendar_window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over windows of 7, 30 and 365 calendar days."""
    rolling = volatility.calendar_window_volatility(
        load_returns(spark, data_dir, finite=True)
    )
    return rolling.select(
        "asset",
        "date",
        "n_returns_30d",
        "volatility_7d",
        "volatility_30d",
        "volatility_365d",
    )


CALENDAR_WINDOW_VOLATILITY_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, date, (count(r) OVER (series RANGE 29 PRECEDING))::INT AS n_returns_30d,
    stddev_samp(r) OVER (series RANGE 6 PRECEDING) AS volatility_7d,
    stddev_samp(r) OVER (series RANGE 29 PRECEDING) AS volatility_30d,
    stddev_samp(r) OVER (series RANGE 364 PRECEDING) AS volatility_365d
FROM returns WINDOW series AS (PARTITION BY asset ORDER BY date)
"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMA volatility, which responds to recent returns faster than a fixed window."""
    return volatility.ewma_volatility(load_returns(spark, data_dir, finite=True))


EWMA_VOLATILITY_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, date, r AS daily_change_pct,
    sqrt(list_reduce(squares, lambda v, square: 0.94 * v + 0.06 * square)) AS ewma_volatility_pct
FROM (SELECT *, list(r * r) OVER (PARTITION BY asset ORDER BY date) AS squares FROM moves)
"""


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Parkinson volatility per asset and month from daily high-low ranges."""
    return volatility.range_volatility(load_bars(spark, data_dir, finite=True))


RANGE_VOLATILITY_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, year, month, count(*) AS n_bars, avg((high - low) / low * 100) AS mean_range_pct,
    max((high - low) / low * 100) AS max_range_pct,
    100 * sqrt(avg(ln(high / low) ** 2) / (4 * ln(2))) AS parkinson_volatility_pct
FROM returns WHERE isfinite(high) AND high >= low AND low > 0 GROUP BY ALL
"""


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's historical value at risk and expected shortfall at 95% and 99%."""
    return risk.value_at_risk(load_returns(spark, data_dir, finite=True))


VALUE_AT_RISK_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, n AS n_returns, list_median(sorted) AS median_pct,
    sorted[ceil(n / 20)::INT] AS var_95_pct,
    list_avg(sorted[:ceil(n / 20)::INT]) AS shortfall_95_pct,
    sorted[ceil(n / 100)::INT] AS var_99_pct,
    list_avg(sorted[:ceil(n / 100)::INT]) AS shortfall_99_pct
FROM (SELECT asset, count(*) AS n, list(r ORDER BY r) AS sorted FROM moves GROUP BY asset)
WHERE n >= 100
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's maximum drawdown with its peak, trough and recovery dates."""
    return risk.max_drawdown(load_bars(spark, data_dir, finite=True))


_WITH_DRAWDOWNS = f"""{WITH_FINITE_RETURNS}, peaks AS (
    SELECT asset, date, close, max(close) OVER (PARTITION BY asset ORDER BY date) AS peak
    FROM bars WHERE close > 0
), drawdowns AS (
    SELECT asset, (close - peak) / peak * 100 AS drawdown_pct,
        max(if(close = peak, date, NULL)) OVER (PARTITION BY asset ORDER BY date) AS peak_date,
        date AS trough_date,
        min(if(close = peak, date, NULL)) OVER (PARTITION BY asset ORDER BY date DESC)
            AS recovery_date
    FROM peaks
)"""
MAX_DRAWDOWN_SQL = f"""{_WITH_DRAWDOWNS}
SELECT asset, drawdown_pct AS max_drawdown_pct, if(drawdown_pct < 0, COLUMNS('_date$'), NULL)
FROM drawdowns QUALIFY row_number() OVER (PARTITION BY asset ORDER BY drawdown_pct, trough_date) = 1
"""


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's bear markets, defined as drawdowns of 20% or more."""
    return risk.drawdown_episodes(load_bars(spark, data_dir, finite=True))


DRAWDOWN_EPISODES_SQL = f"""{_WITH_DRAWDOWNS}
SELECT * FROM drawdowns WHERE drawdown_pct <= -20
QUALIFY row_number() OVER (PARTITION BY asset, peak_date ORDER BY drawdown_pct, trough_date) = 1
"""


def asset_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for asset cohorts by first trading year."""
    raw_bars = read_table(spark, data_dir, "price_bars")
    return cohorts.asset_survival(drop_invalid_bars(raw_bars, finite=True))


ASSET_SURVIVAL_SQL = f"""{WITH_FINITE_RETURNS}, lives AS (
    SELECT year(min(date))::INT AS first_year, (max(date) - min(date) + 1)::INT AS life_days,
        max(date) + 30 <= (SELECT max(date) FROM bars) AS ended
    FROM bars GROUP BY asset
), steps AS (
    SELECT first_year, life_days,
        sum(count(*)) OVER (PARTITION BY first_year ORDER BY life_days DESC)::BIGINT AS n_at_risk,
        count(*) FILTER (ended) AS n_ended, count(*) FILTER (NOT ended) AS n_trading
    FROM lives GROUP BY first_year, life_days
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY first_year ORDER BY life_days)
    AS survival
FROM steps
"""


def volatility_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns for each month's volatility quintiles."""
    return cohorts.volatility_quintile_returns(
        load_returns(spark, data_dir, finite=True)
    )


VOLATILITY_QUINTILE_RETURNS_SQL = f"""{WITH_FINITE_RETURNS}, months AS (
    SELECT asset, year, month, count(r) AS n, {VOLATILITY}, arg_max(close, date) AS close
    FROM returns GROUP BY asset, year, month
), members AS (
    SELECT m.*, (later.close - m.close) / nullif(m.close, 0) * 100 AS outcome
    FROM months m LEFT JOIN months later
        ON later.asset = m.asset AND later.year * 12 + later.month = m.year * 12 + m.month + 1
    WHERE m.n >= 15
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY volatility_pct, asset) AS place,
        count(*) OVER (PARTITION BY year, month) AS n_members
    FROM members
)
SELECT year, month, (5 * (place - 1) // n_members + 1)::INT AS quintile, count(*) AS n_assets,
    avg(volatility_pct) AS mean_volatility_pct, count(outcome) AS n_outcomes,
    avg(outcome) AS mean_next_pct, median(outcome) AS median_next_pct
FROM placed GROUP BY ALL
"""
