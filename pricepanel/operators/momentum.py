"""Momentum metrics: trailing returns, streaks and autocorrelation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.numeric import percent_change
from pricepanel.functions.statistics import correlation
from pricepanel.operators.features import RETURN, drop_null_returns
from pricepanel.operators.series import (
    trailing_days_frame,
    value_before_frame,
    with_run_start,
)


def trailing_returns(
    bars: DataFrame, lookback_days: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Compute each bar's return per lookback, from the latest close at least that many days old."""
    base_closes = bars.withColumns(
        {
            f"base_{days}": F.expr(
                value_before_frame("close", trailing_days_frame(days))
            )
            for days in lookback_days
        }
    )
    return_cols = [
        percent_change("close", f"base_{days}").alias(f"return_{days}d_pct")
        for days in lookback_days
    ]
    return base_closes.select("asset", "date", "close", *return_cols)


def return_streaks(returns: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find streaks of consecutive up or down bars. Flat bars end a streak; calendar gaps do not."""
    total_return = percent_change(
        F.max_by("close", "date"), F.min_by("prev_close", "date")
    )
    return (
        with_run_start(
            returns.withColumn("sign", F.signum(RETURN)), "start_date", "sign"
        )
        .filter("sign != 0")
        .groupBy("asset", "start_date")
        .agg(
            F.expr("max(date) AS end_date"),
            F.expr("if(max(sign) > 0, 'up', 'down') AS direction"),
            F.expr("int(count(*)) AS n_bars"),
            total_return.alias("total_return_pct"),
        )
        .filter(F.col("n_bars") >= min_bars)
    )


def return_autocorrelation(
    returns: DataFrame, lags: Sequence[int] = (1, 7, 30, 365), min_pairs: int = 30
) -> DataFrame:
    """Compute autocorrelation per asset and lag, pairing returns exactly that many days apart."""
    lag_exprs = [
        f"{value_before_frame(f'struct(date, {RETURN} AS r)', trailing_days_frame(lag))} AS earlier_{lag}"
        for lag in lags
    ]
    lag_structs = ", ".join(
        f"struct({lag:d} AS lag_days, earlier_{lag} AS earlier)" for lag in lags
    )
    return (
        drop_null_returns(returns)
        .selectExpr("asset", "date", RETURN, *lag_exprs)
        .selectExpr("asset", "date", RETURN, f"inline(array({lag_structs}))")
        .filter("datediff(date, earlier.date) = lag_days")
        .groupBy("asset", "lag_days")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation(RETURN, "earlier.r").alias("autocorrelation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )
