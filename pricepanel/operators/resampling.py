"""Resample daily bars to calendar-day or monthly frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.dates import MONTH_NAMES, month_number
from pricepanel.functions.numeric import finite_or_null, is_finite, percent_change
from pricepanel.operators.features import with_calendar
from pricepanel.operators.series import series_window


def fill_calendar_gaps(bars: DataFrame) -> DataFrame:
    """Return one row per day from each asset's first bar to its last, forward-filling the close."""
    days_covered = F.expr(
        "explode(sequence(date, coalesce(date_sub(next_date, 1), date))) AS day"
    )
    return (
        bars.withColumn("next_date", F.lead("date").over(series_window()))
        .select("asset", "date", "close", "volume", days_covered)
        .selectExpr(
            "asset",
            "day AS date",
            "date AS source_date",
            "close",
            "if(day > date, 0, volume) AS volume",
            "day > date AS is_filled",
        )
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per asset and month, ignoring non-finite values except for the open."""
    valid_volume = F.when(is_finite("volume") & (F.col("volume") >= 0), F.col("volume"))
    marketcap_date = F.when(is_finite("marketcap"), F.col("date"))
    return (
        with_calendar(bars)
        .groupBy("asset", "year", "month")
        .agg(
            F.count("*").alias("n_bars"),
            F.min_by("open", "date").alias("open"),
            F.max(finite_or_null("high")).alias("high"),
            F.min(finite_or_null("low")).alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum(valid_volume).alias("volume"),
            F.max_by("marketcap", marketcap_date).alias("marketcap"),
        )
    )


def month_end_returns(bars: DataFrame) -> DataFrame:
    """Compute month-over-month ``return_pct`` from each asset's last bar of every month.

    The return is null if the previous month has no bars or closed at zero.
    """
    by_date = series_window()
    has_prev_month = F.lag("period").over(by_date) == F.col("period") - 1
    return (
        bars.select("asset", "date", "close", month_number("date").alias("period"))
        .withColumn("next_period", F.lead("period").over(by_date))
        .filter("next_period IS DISTINCT FROM period")
        .withColumn("base", F.when(has_prev_month, F.lag("close").over(by_date)))
        .select(
            "asset",
            "date",
            "period",
            percent_change("close", "base").alias("return_pct"),
        )
    )


def monthly_return_matrix(bars: DataFrame) -> DataFrame:
    """Pivot returns for a seasonality heat map: one row per asset and year, a column per month."""
    month_cols = [
        F.expr(
            f"max(return_pct) FILTER (WHERE month = {month}) AS {name[:3].lower()}_pct"
        )
        for month, name in enumerate(MONTH_NAMES["en"], start=1)
    ]
    return (
        with_calendar(month_end_returns(bars)).groupBy("asset", "year").agg(*month_cols)
    )
