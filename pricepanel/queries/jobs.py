"""Queries that run the batch jobs and maintain the curated table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators.features import RETURN
from pricepanel.operators.point_in_time import point_in_time_stats
from pricepanel.operators.summary import asset_coverage
from pricepanel.plans.compaction import compact, land_deliveries, landing_table
from pricepanel.plans.daily_job import JobPaths, run_daily_job
from pricepanel.plans.report import LOAD_AUDIT, long_report, report_sections
from pricepanel.plans.upsert import merge_updates
from pricepanel.queries import comovement, extremes, seasonality, summary, volatility
from pricepanel.queries.inputs import (
    CALENDAR,
    DAILY_CHANGE,
    DAILY_RANGE,
    WITH_LINES,
    WITH_RETURNS,
    load_features,
    load_returns,
    restore_raw_folder,
    sql_stddev,
)
from pricepanel.sources.archive import restore_files
from pricepanel.sources.monthly_table import MonthlyTable
from pricepanel.sources.storage import Location, materialize, save_table, scratch_folder
from pricepanel.sources.tables import read_table

# Example analyst query on the curated table. The filter prunes the scan to three partitions.
FOURTH_QUARTER = """
SELECT asset, year, month, count(*) AS n_rows, avg(daily_change_pct) AS mean_return_pct,
    min(close) AS min_close, max(close) AS max_close
FROM curated_prices
WHERE year = 2024 AND month BETWEEN 10 AND 12
GROUP BY asset, year, month
"""


def _write_curated_table(
    features: DataFrame, index: bool = False, gather: bool = True
) -> MonthlyTable:
    table = MonthlyTable(
        features.sparkSession, scratch_folder(features.sparkSession, "curated")
    )
    table.overwrite(features, index, gather)
    return table


def _prepare_job_paths(spark: SparkSession, data_dir: str) -> JobPaths:
    """Build job paths from source and target URIs and restore the raw files under the source."""
    source, target = (
        Location(spark, scratch_folder(spark, root)).with_scheme()
        for root in ("source", "target")
    )
    paths = JobPaths.between_roots(source, target)
    restore_files(read_table(spark, data_dir, "price_files"), paths.raw)
    return paths


def daily_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job on the raw files and return the output table."""
    folder = restore_raw_folder(spark, data_dir)
    paths = JobPaths.between_folders(
        folder.location.uri, scratch_folder(spark, "output")
    )
    return run_daily_job(spark, paths, folder.manifest).table.read()


DAILY_PRICE_JOB_SQL = f"""{WITH_LINES}, linked AS (
    SELECT *, {CALENDAR},
        lag(close) OVER (PARTITION BY asset ORDER BY date, sno NULLS LAST, close) AS prev_close
    FROM panel WHERE date IS NOT NULL AND close IS NOT NULL
)
SELECT *, {DAILY_CHANGE} AS daily_change_pct, {DAILY_RANGE} AS daily_range_pct FROM linked
"""


def storage_uri_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and write steps against storage URIs and return per-asset coverage."""
    paths = replace(_prepare_job_paths(spark, data_dir), reports=None)
    result = run_daily_job(spark, paths, read_table(spark, data_dir, "file_manifest"))
    return asset_coverage(result.table.read()).selectExpr(
        "asset", "n_rows", "first_date", "last_date", "n_periods AS n_partitions"
    )


STORAGE_URI_JOB_SQL = f"""{WITH_LINES}
SELECT asset, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date_trunc('month', date)) AS n_partitions
FROM panel WHERE date IS NOT NULL AND close IS NOT NULL GROUP BY asset
"""


def storage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job against storage URIs and return its analyses and load audit."""
    paths = _prepare_job_paths(spark, data_dir)
    result = run_daily_job(spark, paths, read_table(spark, data_dir, "file_manifest"))
    return long_report({**result.analyses, LOAD_AUDIT: result.audit})


def curated_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as partitioned Parquet and return per-partition statistics."""
    return _write_curated_table(load_features(spark, data_dir)).partition_report()


def curated_sql_query(
    spark: SparkSession, data_dir: str, sql: str = FOURTH_QUARTER
) -> DataFrame:
    """Write the feature table, register it as ``curated_prices`` and run ``sql``."""
    _write_curated_table(load_features(spark, data_dir)).register("curated_prices")
    return spark.sql(sql)


CURATED_SQL_QUERY_SQL = f"""{WITH_RETURNS},
curated_prices AS (SELECT *, r AS daily_change_pct FROM returns) {FOURTH_QUARTER}
"""


def curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, upsert ``bar_updates`` into it and return the result."""
    table = _write_curated_table(
        load_features(spark, data_dir, finite=True), index=True, gather=False
    )
    merge_updates(table, read_table(spark, data_dir, "bar_updates"))
    columns = [
        "asset",
        "date",
        "year",
        "month",
        "close",
        "volume",
        "prev_close",
        RETURN,
    ]
    return table.read().select(columns)


CURATED_UPSERT_SQL = f"""
WITH merged AS (
    SELECT * FROM (SELECT *, 0 AS newer FROM price_bars UNION ALL SELECT *, 1 FROM bar_updates)
    WHERE date IS NOT NULL AND isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY newer DESC, load_seq DESC) = 1
), linked AS (
    SELECT asset, date, year(date)::INT AS year, month(date)::INT AS month, close, volume,
        lag(close) OVER (PARTITION BY asset ORDER BY date) AS prev_close
    FROM merged
)
SELECT *, {DAILY_CHANGE} AS daily_change_pct FROM linked
"""


def curated_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw bars to a landing table as received, compact it and report results per month."""
    table = landing_table(spark, scratch_folder(spark, "landing"))
    land_deliveries(table, read_table(spark, data_dir, "price_bars"))
    return compact(table)


def point_in_time_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each asset's return and volatility as of each month-end; return the saved table."""
    history = point_in_time_stats(read_table(spark, data_dir, "price_bars"))
    return save_table(history, scratch_folder(spark, "history"))


POINT_IN_TIME_BACKFILL_SQL = f"""
WITH valid AS (
    SELECT *, last_day(loaded_at) AS loaded FROM price_bars
    WHERE date IS NOT NULL AND isfinite(close)
), known AS (
    SELECT asset, as_of, date, arg_max(close, load_seq) AS close
    FROM (SELECT DISTINCT asset, loaded AS as_of FROM valid) JOIN valid USING (asset)
    WHERE loaded <= as_of GROUP BY ALL
), compared AS (
    SELECT *, lag(close) OVER (PARTITION BY asset, as_of ORDER BY date) AS prev_close,
        lag(close) OVER (PARTITION BY asset, date ORDER BY as_of) AS old_close,
        max(date) OVER (PARTITION BY asset ORDER BY as_of
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS old_last
    FROM known
)
SELECT asset, as_of, count(*) AS n_bars, max(date) AS last_date, avg(r) AS mean_return_pct,
    {sql_stddev()} AS volatility_pct, count(*) FILTER (close != old_close) AS n_revised,
    count(*) FILTER (old_close IS NULL AND date < old_last) AS n_backfilled
FROM (SELECT *, {DAILY_CHANGE} AS r FROM compared) GROUP BY asset, as_of
"""


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all standard analyses on the same returns and combine them in a long-format table."""
    returns = load_returns(spark, data_dir).select("asset", "date", "close", RETURN)
    return long_report(report_sections(materialize(returns, "returns")))


def _section_sql(name: str, sql: str, order: str, measures: str, keys: str) -> str:
    structs = ", ".join(
        f"{{'measure': '{m}', 'value': {m}::DOUBLE}}" for m in measures.split()
    )
    return f"""
    SELECT '{name}' AS section, position, {keys}, unnest([{structs}], recursive := true)
    FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS position FROM ({sql}))"""


_SEASONAL = "mean_return_pct volatility_pct"
_SECTIONS = {
    "monthly_seasonality": (
        seasonality.MONTHLY_SEASONALITY_SQL,
        "month",
        f"{_SEASONAL} n_rows",
        "month AS period",
    ),
    "weekday_seasonality": (
        seasonality.WEEKDAY_SEASONALITY_SQL,
        "day_of_week",
        f"{_SEASONAL} n_rows",
        "day_of_week AS period",
    ),
    "weekday_seasonality_asset": (
        seasonality.WEEKDAY_SEASONALITY_ASSET_SQL,
        "day_of_week",
        _SEASONAL,
        "day_of_week AS period",
    ),
    "latest_volatility_top": (
        volatility.LATEST_VOLATILITY_TOP_SQL,
        "rolling_volatility_pct DESC, asset",
        "close rolling_volatility_pct",
        "asset, date",
    ),
    "top_gains": (
        extremes.TOP_GAINS_SQL,
        "daily_change_pct DESC, asset, date",
        "close daily_change_pct",
        "asset, date",
    ),
    "top_losses": (
        extremes.TOP_LOSSES_SQL,
        "daily_change_pct, asset, date",
        "close daily_change_pct",
        "asset, date",
    ),
    "benchmark_comovement": (
        comovement.BENCHMARK_COMOVEMENT_SQL,
        "mean_cross_product DESC, asset",
        "mean_cross_product mean_return_pct benchmark_mean_return_pct",
        "asset",
    ),
    "panel_coverage": (
        summary.PANEL_COVERAGE_SQL,
        "n_rows",
        "n_rows n_periods",
        "NULL AS asset",
    ),
    "asset_summary": (
        summary.ASSET_SUMMARY_SQL,
        "volatility_pct DESC, asset",
        f"trading_days {_SEASONAL} max_close min_close",
        "asset",
    ),
    "volatility_ranking": (
        volatility.VOLATILITY_RANKING_SQL,
        "volatility_pct DESC, asset",
        "volatility_pct",
        "asset",
    ),
}
ANALYSIS_REPORT_SQL = f"""
SELECT section, position, measure, asset, date, period, value
FROM ({" UNION ALL BY NAME ".join(_section_sql(name, *spec) for name, spec in _SECTIONS.items())})
"""
