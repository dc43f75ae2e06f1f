"""Summary and coverage queries for the price panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import resampling, summary
from pricepanel.operators.cleaning import drop_invalid_bars
from pricepanel.queries.inputs import (
    MEAN_RETURN,
    VOLATILITY,
    WITH_FINITE_RETURNS,
    WITH_RETURNS,
    load_bars,
    load_returns,
    sql_round,
)
from pricepanel.sources.schemas import MEASURES
from pricepanel.sources.tables import read_table


def asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's trading day count, mean return, volatility and min and max close."""
    return summary.asset_summary(load_returns(spark, data_dir))


ASSET_SUMMARY_SQL = f"""{WITH_RETURNS}
SELECT asset, count(*) AS trading_days, {MEAN_RETURN}, {VOLATILITY},
    {sql_round("max(close)")} AS max_close, {sql_round("min(close)")} AS min_close
FROM returns GROUP BY asset
"""


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, row count and distinct month count of the cleaned panel."""
    return summary.panel_coverage(load_bars(spark, data_dir))


PANEL_COVERAGE_SQL = f"""{WITH_RETURNS}
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
    count(DISTINCT date_trunc('month', date)) AS n_periods
FROM bars
"""


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly partitions that the curated table will have."""
    valid_bars = drop_invalid_bars(read_table(spark, data_dir, "price_bars"))
    return summary.panel_coverage(valid_bars).select("n_periods")


DISTINCT_PERIODS_SQL = f"SELECT n_periods FROM ({PANEL_COVERAGE_SQL})"


def latest_date_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars for the panel's latest date."""
    return summary.latest_slice(load_bars(spark, data_dir)).select(
        "asset", "date", *MEASURES
    )


LATEST_DATE_SLICE_SQL = f"""{WITH_RETURNS}
SELECT asset, date, {", ".join(MEASURES)} FROM bars WHERE date = (SELECT max(date) FROM bars)
"""


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to monthly bars."""
    return resampling.monthly_bars(load_bars(spark, data_dir, finite=True))


MONTHLY_BARS_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, year, month, count(*) AS n_bars, first(open ORDER BY date) AS open,
    max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
    last(close ORDER BY date) AS close,
    sum(volume) FILTER (isfinite(volume) AND volume >= 0) AS volume,
    last(marketcap ORDER BY date) FILTER (isfinite(marketcap)) AS marketcap
FROM returns GROUP BY asset, year, month
"""
