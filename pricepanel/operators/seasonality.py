"""Return seasonality by calendar month and day of the week."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.dates import DEFAULT_LOCALE, month_label, weekday_label
from pricepanel.functions.numeric import basis_points, exact_mean
from pricepanel.functions.statistics import stddev_from_sums
from pricepanel.operators.comovement import BENCHMARK, BENCHMARK_RETURN, benchmark_pairs
from pricepanel.operators.features import RETURN, drop_null_returns, with_calendar
from pricepanel.operators.series import series_window
from pricepanel.operators.summary import return_measures

TAIL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def _aggregate_by_period(returns: DataFrame, period: str) -> DataFrame:
    return (
        with_calendar(returns)
        .groupBy(period)
        .agg(*return_measures(), F.count("*").alias("n_rows"))
    )


def monthly_seasonality(returns: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Compute mean return, volatility and bar count per calendar month across assets and years."""
    label = month_label("month", locale).alias("month_name")
    return (
        _aggregate_by_period(returns, "month")
        .select("month", label, "mean_return_pct", "volatility_pct", "n_rows")
        .orderBy("month")
    )


def weekday_seasonality(returns: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Compute mean return, volatility and bar count per weekday, starting with Sunday."""
    label = weekday_label("day_of_week", locale).alias("day_name")
    return (
        _aggregate_by_period(returns, "day_of_week")
        .select("day_of_week", label, "mean_return_pct", "volatility_pct", "n_rows")
        .orderBy("day_of_week")
    )


def asset_weekday_seasonality(
    returns: DataFrame, asset: str = BENCHMARK, locale: str = DEFAULT_LOCALE
) -> DataFrame:
    """Compute one asset's mean return and volatility per weekday; empty if the asset is missing."""
    return weekday_seasonality(returns.filter(F.col("asset") == asset), locale).drop(
        "n_rows"
    )


def with_trend(period_stats: DataFrame) -> DataFrame:
    """Add ``trend`` (up, down or flat) from the sign of ``mean_return_pct``; null for NaN."""
    trend = """
        CASE sign(mean_return_pct) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END
    """
    return period_stats.withColumn("trend", F.expr(trend))


def best_and_worst_month(returns: DataFrame, min_returns: int = 20) -> DataFrame:
    """Find each asset's calendar months with the highest and lowest mean return.

    Months with fewer than ``min_returns`` returns are excluded. Ties go to the earlier month.
    """
    monthly_stats = (
        with_calendar(returns)
        .groupBy("asset", "month")
        .agg(exact_mean(RETURN).alias("mean"), F.count(RETURN).alias("n"))
        .filter(F.col("n") >= min_returns)
    )
    return monthly_stats.groupBy("asset").agg(
        F.expr("int(count(*)) AS n_months"),
        F.expr("max_by(month, struct(mean, -month)) AS best_month"),
        F.expr("max(mean) AS best_mean_pct"),
        F.expr("min_by(month, struct(mean, month)) AS worst_month"),
        F.expr("min(mean) AS worst_mean_pct"),
    )


def seasonality_cube(returns: DataFrame) -> DataFrame:
    """Compute return statistics for all grouping sets of year, month and weekday; 0 means "all".

    The cube is pre-aggregated per asset, reusing the partitioning from the return calculation.
    The distinct asset count then becomes a plain count, and only a few hundred cells per task are
    shuffled, whereas ``cube`` with a distinct count would shuffle every asset's cells.
    """
    dimensions = ["year", "month", "day_of_week"]
    grouping_sets = ", ".join(
        f"struct({year} AS year, {month} AS month, {weekday} AS day_of_week)"
        for year, month, weekday in product(*((name, 0) for name in dimensions))
    )
    per_asset = (
        with_calendar(returns)
        .withColumn("points", basis_points(RETURN))
        .selectExpr("asset", "points", f"inline(array({grouping_sets}))")
        .groupBy("asset", *dimensions)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(points) AS n"),
            F.expr("sum(points) AS total"),
            F.expr("sum(points * points) AS squares"),
        )
    )
    stddev = stddev_from_sums(F.sum("n"), F.sum("total"), F.sum("squares"))
    return per_asset.groupBy(dimensions).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_assets"),
        F.expr("try_divide(sum(total), sum(n)) / 100 AS mean_return_pct"),
        (stddev / 100).alias("volatility_pct"),
    )


def _yearly_totals(returns: DataFrame, period: str, *extra_aggs: Column) -> DataFrame:
    """Count and sum returns (in basis points) per asset, period and year, dropping empty groups."""
    return (
        with_calendar(returns)
        .groupBy("asset", period, "year")
        .agg(
            F.count(RETURN).alias("n"),
            F.expr(f"count_if({RETURN} > 0) AS n_up"),
            F.sum(basis_points(RETURN)).alias("total"),
            *extra_aggs,
        )
        .filter("n > 0")
    )


def weekday_consistency(returns: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute the share of up days and the number of years with a net gain per asset and weekday.

    Year counts only include years with at least ``min_returns`` returns for that weekday.
    """
    has_min_returns = F.col("n") >= min_returns
    return (
        _yearly_totals(returns, "day_of_week")
        .groupBy("asset", "day_of_week")
        .agg(
            F.expr("sum(n) AS n_returns"),
            F.expr("sum(n_up) / sum(n) AS up_share"),
            F.count_if(has_min_returns).cast("int").alias("n_years"),
            F.count_if(has_min_returns & (F.col("total") > 0))
            .cast("int")
            .alias("n_up_years"),
        )
    )


def _with_prior_year_stats(
    returns: DataFrame, min_history: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate returns by month and add totals for the same calendar month in prior years.

    Months with fewer than ``min_history`` returns in those prior years are dropped.
    """
    prior_years = (
        Window.partitionBy("asset", "month")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _yearly_totals(returns, "month", *extra_aggs)
        .withColumns(
            {
                "n_past": F.sum("n").over(prior_years),
                "past": F.sum("total").over(prior_years),
            }
        )
        .filter(F.col("n_past") >= min_history)
    )


def walk_forward(returns: DataFrame, min_history: int = 20) -> DataFrame:
    """Predict each month's direction from the same month in prior years and score the result."""
    return _with_prior_year_stats(returns, min_history).selectExpr(
        "asset",
        "year",
        "month",
        "n_past",
        "past / n_past / 100 AS past_mean_pct",
        "total / n / 100 AS realised_mean_pct",
        "past > 0 AS expected_up",
        "(past > 0) = (total > 0) AS hit",
    )


def seasonal_backtest(returns: DataFrame, min_history: int = 20) -> DataFrame:
    """Backtest holding each asset only in months where :func:`walk_forward` predicts a gain.

    ``holding_return_pct`` is the buy-and-hold return over all months with a prediction. Trading
    costs are ignored. Growth uses unrounded log returns between consecutive positive closes, so an
    erroneous zero close does not cause a loss.
    """
    log_close = F.log("close")
    prior_bars = series_window().rowsBetween(Window.unboundedPreceding, -1)
    log_returns = returns.withColumn(
        "step", log_close - F.last(log_close, ignorenulls=True).over(prior_bars)
    )
    return (
        _with_prior_year_stats(
            log_returns, min_history, F.expr("zeroifnull(sum(step)) AS growth")
        )
        .groupBy("asset")
        .agg(
            F.expr("count(*) AS n_months"),
            F.expr("count_if(past > 0) AS n_months_held"),
            F.expr("100 * expm1(sum(if(past > 0, growth, 0))) AS seasonal_return_pct"),
            F.expr("100 * expm1(sum(growth)) AS holding_return_pct"),
        )
    )


def excess_return_seasonality(
    returns: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute pooled and equal-weighted excess returns over the benchmark per calendar month."""
    excess_bps = basis_points(RETURN) - basis_points(BENCHMARK_RETURN)
    per_asset = (
        with_calendar(benchmark_pairs(returns, benchmark))
        .groupBy("asset", "month")
        .agg(
            F.count("*").alias("n"),
            F.sum(excess_bps).alias("total"),
            F.count_if(excess_bps > 0).alias("n_ahead"),
        )
    )
    return per_asset.groupBy("month").agg(
        F.expr("sum(n) AS n_pairs"),
        F.expr("count(*) AS n_assets"),
        F.expr("sum(total) / sum(n) / 100 AS pooled_excess_pct"),
        F.expr("avg(total / n) / 100 AS equal_weight_excess_pct"),
        F.expr("sum(n_ahead) / sum(n) AS beat_share"),
    )


def monthly_quantiles(returns: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate median and tail return quantiles per calendar month using mergeable sketches.

    Each quantile is an observed return with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(RETURN, list(TAIL_QUANTILES.values()), accuracy)
    quantile_exprs = [
        f"quantiles[{i}] AS {name}" for i, name in enumerate(TAIL_QUANTILES)
    ]
    return (
        with_calendar(drop_null_returns(returns))
        .groupBy("month")
        .agg(F.count("*").alias("n_returns"), quantiles.alias("quantiles"))
        .selectExpr("month", "n_returns", *quantile_exprs)
    )
