"""Streaming queries, backfilled by replaying historical data in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators.summary import yearly_coverage
from pricepanel.queries.inputs import (
    MEAN_RETURN,
    VOLATILITY,
    WITH_FINITE_RETURNS,
    WITH_LINES,
    sql_round,
)
from pricepanel.sources.archive import restore_files
from pricepanel.sources.raw_folder import RawFolder
from pricepanel.sources.storage import scratch_folder
from pricepanel.sources.tables import read_table
from pricepanel.streaming.alerts import ExtremeMovesJob
from pricepanel.streaming.bars import CurrentBarsJob
from pricepanel.streaming.benchmark import BenchmarkPricesJob
from pricepanel.streaming.feed import replay
from pricepanel.streaming.file_ingest import FileIngestJob
from pricepanel.streaming.job import StreamJob
from pricepanel.streaming.seasonality import MonthlySeasonalityJob
from pricepanel.streaming.volatility import LatestVolatilityJob
from pricepanel.streaming.weekly import WeeklyBarsJob

REPLAY_BATCHES = 3


def _backfill(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    job = job_type(spark, scratch_folder(spark, "stream"))
    history = read_table(spark, data_dir, "price_bars").select(*job.columns)
    return job.catch_up(replay(history, scratch_folder(spark, "feed"), REPLAY_BATCHES))


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file exactly once as it arrives and return coverage by asset and year."""
    landing_dir = scratch_folder(spark, "raw")
    folder = RawFolder(spark, landing_dir, read_table(spark, data_dir, "file_manifest"))
    job = FileIngestJob(spark, scratch_folder(spark, "stream"))
    files = read_table(spark, data_dir, "price_files")
    for batch in range(REPLAY_BATCHES):
        restore_files(
            files.filter(f"pmod(hash(file_name), {REPLAY_BATCHES}) = {batch}"),
            landing_dir,
        )
        job.start(folder).awaitTermination()
    return yearly_coverage(job.result())


STREAM_FILE_INGEST_SQL = f"""{WITH_LINES}
SELECT asset, year(date)::INT AS year, count(*) AS n_rows, min(date) AS first_date,
    max(date) AS last_date, min(close) AS min_close, max(close) AS max_close
FROM panel WHERE date IS NOT NULL AND close IS NOT NULL GROUP BY ALL
"""


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed records and return the current bars with their daily returns."""
    return _backfill(spark, data_dir, CurrentBarsJob)


STREAM_BAR_UPSERT_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, date, load_seq, close, prev_close, r AS daily_change_pct FROM returns
"""


def stream_monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonality incrementally, retracting values superseded by corrections."""
    return _backfill(spark, data_dir, MonthlySeasonalityJob)


STREAM_MONTHLY_SEASONALITY_SQL = f"""{WITH_FINITE_RETURNS}
SELECT month, {MEAN_RETURN}, {VOLATILITY}, count(*) AS n_rows FROM returns GROUP BY month
"""


def stream_latest_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's latest 30-bar volatility incrementally from the stream."""
    return _backfill(spark, data_dir, LatestVolatilityJob)


STREAM_LATEST_VOLATILITY_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, max(date) AS date, arg_max(close, date) AS close, count(r)::INT AS n_returns,
    {sql_round("stddev_samp(r)")} AS rolling_volatility_pct
FROM (SELECT * FROM returns QUALIFY row_number() OVER (PARTITION BY asset ORDER BY date DESC) <= 30)
GROUP BY asset
"""


def stream_extreme_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated alerts for open-to-close moves of 20% or more."""
    return _backfill(spark, data_dir, ExtremeMovesJob)


STREAM_EXTREME_MOVES_SQL = f"""
SELECT DISTINCT asset, date, open, close, {sql_round("(close - open) / open * 100")} AS move_pct,
    if(move_pct > 0, 'up', 'down') AS direction
FROM price_bars
WHERE date IS NOT NULL AND isfinite(close) AND isfinite(open) AND open > 0 AND abs(move_pct) >= 20
"""


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly bars with seven days of allowed lateness and count late-arriving rows."""
    return _backfill(spark, data_dir, WeeklyBarsJob)


STREAM_WEEKLY_BARS_SQL = """
WITH timed AS (
    SELECT *, date - dayofweek(date)::INT AS week_start, loaded_at >= week_start + 14 AS late
    FROM price_bars WHERE date IS NOT NULL AND isfinite(close)
), counted AS (
    SELECT * FROM timed
    QUALIFY late OR row_number() OVER (PARTITION BY asset, date, late ORDER BY load_seq DESC) = 1
)
SELECT asset, week_start, (count(*) FILTER (NOT late))::INT AS n_bars,
    arg_min(close, date) FILTER (NOT late) AS first_close,
    arg_max(close, date) FILTER (NOT late) AS last_close,
    min(close) FILTER (NOT late) AS min_close, max(close) FILTER (NOT late) AS max_close,
    count(DISTINCT load_seq) FILTER (late) AS n_late
FROM counted GROUP BY ALL
"""


def stream_benchmark_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed bars to the benchmark and price every other asset in benchmark units."""
    return _backfill(spark, data_dir, BenchmarkPricesJob)


STREAM_BENCHMARK_JOIN_SQL = f"""{WITH_FINITE_RETURNS}
SELECT asset, date, close, benchmark_close, close / nullif(benchmark_close, 0) AS price_in_benchmark
FROM aligned
"""
