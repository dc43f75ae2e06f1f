"""Data quality queries: invalid rows, duplicates, gaps and source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import quality, resampling
from pricepanel.operators.cleaning import current_bars
from pricepanel.queries.features import COERCE_TYPES_SQL, coerce_types
from pricepanel.queries.inputs import WITH_FINITE_RETURNS, load_bars, load_returns
from pricepanel.sources.tables import read_table


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw bars that fail each data quality check, per asset."""
    return quality.quality_report(read_table(spark, data_dir, "price_bars"))


BAR_QUALITY_REPORT_SQL = """
SELECT asset, count(*) AS n_rows, count(*) FILTER (date IS NULL) AS no_date,
    count(*) FILTER (isfinite(c) IS NOT TRUE) AS no_close,
    count(*) FILTER (h <= 0 OR l <= 0 OR open <= 0 OR c <= 0) AS nonpositive_price,
    count(*) FILTER (h < l) AS high_below_low,
    count(*) FILTER (l <= h AND c NOT BETWEEN l AND h) AS close_outside_range,
    count(*) FILTER ((isfinite(volume) AND volume >= 0) IS NOT TRUE) AS bad_volume,
    count(*) FILTER (loaded_at::DATE - date > 1) AS late_rows
FROM (
    SELECT *, nullif(high, 'NaN') AS h, nullif(low, 'NaN') AS l, nullif(close, 'NaN') AS c
    FROM price_bars
) GROUP BY asset
"""


def repeated_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (asset, date) keys and the revisions to their close."""
    return quality.duplicate_bars(read_table(spark, data_dir, "price_bars"))


REPEATED_BAR_AUDIT_SQL = """
SELECT asset, date, count(*) AS n_rows, count(DISTINCT load_seq) AS n_deliveries,
    count(DISTINCT close) AS n_closes, arg_min(close, load_seq) AS first_close,
    arg_max(close, load_seq) AS last_close,
    (last_close - first_close) / nullif(first_close, 0) * 100 AS revision_pct
FROM price_bars WHERE date IS NOT NULL AND isfinite(close) GROUP BY asset, date HAVING count(*) > 1
"""


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's missing date ranges and the return across each gap."""
    return quality.calendar_gaps(load_returns(spark, data_dir, finite=True))


CALENDAR_GAPS_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, lag(date) OVER (PARTITION BY asset ORDER BY date) + 1 AS gap_start,
    date - 1 AS gap_end, (date - gap_start)::INT AS missing_days, r AS return_across_pct
FROM returns QUALIFY missing_days > 0
"""


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily frequency, forward-filling the close on missing days."""
    return resampling.fill_calendar_gaps(load_bars(spark, data_dir, finite=True))


FILL_CALENDAR_GAPS_SQL = f"""{WITH_FINITE_RETURNS}, days AS (
    SELECT asset, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM bars GROUP BY asset
)
SELECT d.asset, d.date, b.date AS source_date, close, if(d.date = b.date, volume, 0) AS volume,
    d.date != b.date AS is_filled
FROM days d ASOF JOIN bars b ON d.asset = b.asset AND d.date >= b.date
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price errors: closes more than double or less than half both adjacent closes."""
    return quality.price_spikes(load_bars(spark, data_dir, finite=True))


PRICE_SPIKES_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, date, prev_close, close,
    lead(close) OVER (PARTITION BY asset ORDER BY date) AS next_close
FROM returns
QUALIFY prev_close > 0 AND next_close > 0
    AND close NOT BETWEEN least(prev_close, next_close) / 2 AND greatest(prev_close, next_close) * 2
"""


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars in which an asset's close is unchanged."""
    return quality.stale_prices(load_bars(spark, data_dir, finite=True))


STALE_PRICE_RUNS_SQL = f"""{WITH_FINITE_RETURNS}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date)
        - row_number() OVER (PARTITION BY asset, close ORDER BY date) AS run
    FROM bars
)
SELECT asset, min(date) AS start_date, close, max(date) AS end_date, count(*) AS n_bars
FROM runs GROUP BY asset, close, run HAVING count(*) >= 5
"""


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's ticker symbols with their effective date ranges."""
    bars = current_bars(read_table(spark, data_dir, "price_bars"), finite=True)
    return quality.ticker_history(bars)


TICKER_HISTORY_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, symbol, date AS valid_from,
    lead(date) OVER (PARTITION BY asset ORDER BY date) - 1 AS valid_to
FROM (
    SELECT * FROM bars QUALIFY symbol IS NOT NULL
        AND symbol IS DISTINCT FROM lag(symbol IGNORE NULLS) OVER (PARTITION BY asset ORDER BY date)
)
"""


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the panel's closes against a second source, per asset."""
    return quality.reconcile(
        load_bars(spark, data_dir, finite=True), coerce_types(spark, data_dir)
    )


SOURCE_RECONCILIATION_SQL = f"""{WITH_FINITE_RETURNS}, quoted AS (
    SELECT asset, date, close AS quote FROM ({COERCE_TYPES_SQL})
    WHERE asset IS NOT NULL AND date IS NOT NULL AND isfinite(close)
), days AS (
    SELECT asset, date, bool_and(abs(quote - close) <= 0.001::DOUBLE * abs(close)) AS agree,
        count(close) AS n_bars, count(quote) AS n_quotes, max(abs(quote - close)) AS difference
    FROM bars FULL JOIN quoted USING (asset, date) GROUP BY ALL
)
SELECT asset, count(*) FILTER (agree) AS n_agree, count(*) FILTER (NOT agree) AS n_differ,
    count(*) FILTER (n_bars = 0) AS n_export_only, count(*) FILTER (n_quotes = 0) AS n_bars_only,
    max(difference) AS max_abs_diff
FROM days GROUP BY asset
"""
