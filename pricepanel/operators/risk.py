"""Tail risk and drawdown metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.numeric import percent_change
from pricepanel.operators.features import RETURN, drop_null_returns
from pricepanel.operators.series import history_window


def value_at_risk(
    returns: DataFrame,
    confidence_levels: Sequence[int] = (95, 99),
    min_returns: int = 100,
) -> DataFrame:
    """Compute each asset's median return, historical value at risk (VaR) and expected shortfall.

    For each confidence level, VaR is the highest return among the worst ``100 - level`` percent of
    days, and expected shortfall is their mean. Losses are reported as negative values.
    """
    by_return = Window.partitionBy("asset").orderBy(RETURN)
    full_window = by_return.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = drop_null_returns(returns).select(
        "asset",
        F.col(RETURN).alias("r"),
        F.row_number().over(by_return).alias("place"),
        F.count("*").over(full_window).alias("n_returns"),
    )
    metrics = [
        "avg(r) FILTER (WHERE 2 * place BETWEEN n_returns AND n_returns + 2) AS median_pct"
    ]
    for level in confidence_levels:
        in_tail = f"FILTER (WHERE 100L * (place - 1) < n_returns * {100 - level:d})"
        metrics.append(f"max(r) {in_tail} AS var_{level}_pct")
        metrics.append(
            f"least(avg(r) {in_tail}, max(r) {in_tail}) AS shortfall_{level}_pct"
        )
    return (
        ranked.filter(F.col("n_returns") >= min_returns)
        .groupBy("asset", "n_returns")
        .agg(*map(F.expr, metrics))
    )


def _peak_to_peak_periods(bars: DataFrame) -> DataFrame:
    """Return one row per close that equals the running maximum, with the subsequent drawdown."""
    expanding_window = history_window()
    date_if_peak = F.expr("if(close = peak, date, NULL)")
    next_peak_date = F.lead("peak_date").over(
        Window.partitionBy("asset").orderBy("peak_date")
    )
    return (
        bars.filter("close > 0")
        .withColumn("peak", F.max("close").over(expanding_window))
        .withColumn("peak_date", F.max(date_if_peak).over(expanding_window))
        .withColumn("drawdown", percent_change("close", "peak"))
        .groupBy("asset", "peak_date")
        .agg(F.expr("min(struct(drawdown, date)) AS trough"))
        .select(
            "asset",
            F.expr("trough.drawdown AS drawdown_pct"),
            "peak_date",
            F.expr("trough.date AS trough_date"),
            next_peak_date.alias("recovery_date"),
        )
    )


def drawdown_episodes(bars: DataFrame, min_depth_pct: float = 20.0) -> DataFrame:
    """Find drawdowns of at least ``min_depth_pct``, with their peak, trough and recovery dates.

    ``recovery_date`` is null while the asset is still below that peak.
    """
    return _peak_to_peak_periods(bars).filter(F.col("drawdown_pct") <= -min_depth_pct)


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Return each asset's maximum drawdown, choosing the earliest on ties.

    The dates are null if the asset has no drawdown.
    """
    date_cols = ["peak_date", "trough_date", "recovery_date"]
    return (
        _peak_to_peak_periods(bars)
        .groupBy("asset")
        .agg(F.min(F.struct("drawdown_pct", *date_cols)).alias("worst"))
        .selectExpr(
            "asset",
            "worst.drawdown_pct AS max_drawdown_pct",
            *(
                f"if(worst.drawdown_pct < 0, worst.{name}, NULL) AS {name}"
                for name in date_cols
            ),
        )
    )
