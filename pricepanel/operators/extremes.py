"""Find top gains, top losses and return outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.features import RETURN, drop_null_returns
from pricepanel.operators.series import series_window


def _top_moves(returns: DataFrame, sort_order: Column, k: int) -> DataFrame:
    valid_returns = drop_null_returns(returns).select("date", "asset", "close", RETURN)
    return valid_returns.orderBy(sort_order, "asset", "date", "close").limit(k)


def top_gains(returns: DataFrame, k: int = 20) -> DataFrame:
    """Select the panel's ``k`` highest returns, breaking ties by asset, date and close."""
    return _top_moves(returns, F.desc(RETURN), k)


def top_losses(returns: DataFrame, k: int = 20) -> DataFrame:
    """Select the panel's ``k`` lowest returns, breaking ties by asset, date and close."""
    return _top_moves(returns, F.asc(RETURN), k)


def daily_top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """Select each day's ``k`` highest returns (side ``gain``) and ``k`` lowest (side ``loss``).

    Spark applies the ``row_number`` limit within each task before the shuffle, so even a day with
    millions of assets shuffles only ``k`` rows per side and task.
    """
    sides = F.expr(
        f"explode(map('gain', -{RETURN}, 'loss', {RETURN})) AS (side, rank_by)"
    )
    rank_window = Window.partitionBy("date", "side").orderBy("rank_by", "asset")
    return (
        drop_null_returns(returns)
        .select("date", "asset", "close", RETURN, sides)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .select("date", "side", "position", "asset", "close", RETURN)
    )


def return_outliers(
    returns: DataFrame, threshold: float = 4.0, window: int = 30, min_returns: int = 20
) -> DataFrame:
    """Find returns whose absolute z-score against the prior ``window`` bars exceeds ``threshold``."""
    baseline_window = series_window().rowsBetween(-window, -1)
    z_score = F.expr(
        f"try_divide({RETURN} - baseline_mean_pct, baseline_volatility_pct)"
    )
    return (
        returns.select(
            "asset",
            "date",
            RETURN,
            F.count(RETURN).over(baseline_window).alias("n"),
            F.avg(RETURN).over(baseline_window).alias("baseline_mean_pct"),
            F.stddev_samp(RETURN)
            .over(baseline_window)
            .alias("baseline_volatility_pct"),
        )
        .withColumn("z_score", z_score)
        .filter((F.col("n") >= min_returns) & (F.abs("z_score") > threshold))
        .drop("n")
    )
