"""Cohort analyses of assets, grouped by first trading year or by volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.numeric import percent_change
from pricepanel.operators.features import RETURN
from pricepanel.operators.ordering import with_row_number
from pricepanel.sources.storage import materialize


def asset_survival(bars: DataFrame, grace_days: int = 30) -> DataFrame:
    """Compute Kaplan-Meier survival curves of asset trading lifetimes, by first trading year.

    An asset has ended if it has no bar in the panel's last ``grace_days``. All other assets are
    right-censored at their last bar. Duplicate bars do not affect the result.
    """
    date_ranges = bars.groupBy("asset").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    has_ended = (
        F.datediff(date_ranges.select(F.max("last")).scalar(), "last") >= grace_days
    )
    cohort_window = Window.partitionBy("first_year")
    at_risk = F.sum(F.expr("n_ended + n_trading")).over(
        cohort_window.orderBy(F.desc("life_days"))
    )
    survival = F.product(F.expr("1 - n_ended / n_at_risk")).over(
        cohort_window.orderBy("life_days")
    )
    return (
        date_ranges.withColumn("ended", has_ended)
        .selectExpr(
            "year(first) AS first_year",
            "datediff(last, first) + 1 AS life_days",
            "ended",
        )
        .groupBy("first_year", "life_days")
        .agg(
            F.expr("count_if(ended) AS n_ended"),
            F.expr("count_if(NOT ended) AS n_trading"),
        )
        .select(
            "first_year",
            "life_days",
            at_risk.alias("n_at_risk"),
            "n_ended",
            "n_trading",
        )
        .withColumn("survival", survival)
    )


def _monthly_asset_stats(returns: DataFrame, min_returns: int) -> DataFrame:
    """Compute ``volatility`` and the next month's return (``outcome``) per asset and ``period``."""
    asset_window = Window.partitionBy("asset").orderBy("period")
    next_close = F.lead("end").over(asset_window)
    has_next_month = F.lead("period").over(asset_window) == F.add_months("period", 1)
    return (
        returns.groupBy("asset", F.trunc("date", "month").alias("period"))
        .agg(
            F.count(RETURN).alias("n"),
            F.round(F.stddev_samp(RETURN), 2).alias("volatility"),
            F.max_by("close", "date").alias("end"),
        )
        .withColumn(
            "outcome", F.when(has_next_month, percent_change(next_close, "end"))
        )
        .filter(F.col("n") >= min_returns)
        .select("asset", "period", "volatility", "outcome")
    )


def volatility_quintile_returns(returns: DataFrame, min_returns: int = 15) -> DataFrame:
    """Group each month's assets into volatility quintiles and aggregate their next-month returns.

    Ranks and exact medians use range-partitioned sorts, so no task has to hold an entire month.
    """
    monthly_stats = materialize(_monthly_asset_stats(returns, min_returns), "members")
    # Both broadcast tables have at most five rows per calendar month.
    quintiles = (
        with_row_number(monthly_stats, "place", "period", ["volatility", "asset"])
        .join(F.broadcast(monthly_stats.groupBy("period").count()), "period")
        .selectExpr(
            "struct(period, int(5 * (place - 1) div count) + 1 AS quintile) AS group",
            "volatility",
            "outcome",
        )
    )
    quintiles = materialize(quintiles, "quintiles")
    outcome_counts = quintiles.groupBy("group").agg(F.count("outcome").alias("n"))
    return (
        with_row_number(quintiles, "place", "group", [F.asc_nulls_last("outcome")])
        .join(F.broadcast(outcome_counts), "group")
        .groupBy(
            F.year("group.period").alias("year"),
            F.month("group.period").alias("month"),
            F.col("group.quintile").alias("quintile"),
        )
        .agg(
            F.expr("count(*) AS n_assets"),
            F.expr("avg(volatility) AS mean_volatility_pct"),
            F.expr("count(outcome) AS n_outcomes"),
            F.expr("avg(outcome) AS mean_next_pct"),
            F.expr(
                "avg(outcome) FILTER (WHERE 2 * place BETWEEN n AND n + 2) AS median_next_pct"
            ),
        )
    )
