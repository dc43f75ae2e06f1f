"""Market-wide aggregate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import market
from pricepanel.queries.inputs import WITH_FINITE_RETURNS, load_returns
from pricepanel.sources.storage import save_table, scratch_folder
from pricepanel.sources.tables import read_table


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advance/decline counts and cross-sectional return dispersion."""
    return market.market_breadth(load_returns(spark, data_dir, finite=True))


MARKET_BREADTH_SQL = f"""{WITH_FINITE_RETURNS}
SELECT *, (sum(n_up - n_down) OVER (ORDER BY date))::BIGINT AS advance_decline
FROM (
    SELECT date, count(*) FILTER (r > 0) AS n_up, count(*) FILTER (r < 0) AS n_down,
        count(*) FILTER (r = 0) AS n_flat, median(r) AS median_return_pct,
        stddev_samp(r) AS dispersion_pct
    FROM moves GROUP BY date
)
"""


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted index and the benchmark's weight in it."""
    return market.cap_weighted_index(load_returns(spark, data_dir, finite=True))


CAP_WEIGHTED_INDEX_SQL = f"""{WITH_FINITE_RETURNS}, days AS (
    SELECT m.date, count(*) AS n_members, sum(r * b.marketcap) / sum(b.marketcap) AS change,
        sum(if(m.asset = 'Bitcoin', b.marketcap, 0)) / sum(b.marketcap) AS benchmark_weight
    FROM moves m JOIN bars b ON b.asset = m.asset AND b.date = m.date - 1
    WHERE isfinite(b.marketcap) AND b.marketcap > 0 GROUP BY m.date
)
SELECT date, n_members, change AS index_return_pct,
    100 * product(1 + change / 100) OVER (ORDER BY date) AS index_level, benchmark_weight
FROM days
"""


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing-year and all-time active assets from saved monthly sketches."""
    sketches = market.activity_sketches(read_table(spark, data_dir, "price_bars"))
    return market.active_assets(save_table(sketches, scratch_folder(spark, "activity")))
