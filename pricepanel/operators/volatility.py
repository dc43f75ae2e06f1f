"""Rolling volatility, volatility rankings and classification. Values are not annualised."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.dates import month_number
from pricepanel.functions.numeric import (
    as_column,
    basis_points,
    is_finite,
    percent_change,
    round_half_up,
)
from pricepanel.functions.statistics import stddev_from_sums
from pricepanel.operators.features import RETURN, drop_null_returns, with_calendar
from pricepanel.operators.series import (
    trailing_days_frame,
    series_window,
    with_moving_sums,
)
from pricepanel.operators.summary import asset_summary, latest_date

ROLLING_VOLATILITY = "rolling_volatility_pct"

# Daily volatility classes, and the inclusive lower bound (percent) of each class after the first.
VOLATILITY_CLASSES = ("stable", "moderate", "high", "extreme")
CLASS_BOUNDS = (1.0, 5.0, 8.0)


def with_rolling_volatility(
    returns: DataFrame, window: int = 30, min_periods: int = 2, scale: int | None = 2
) -> DataFrame:
    """Add the standard deviation of returns over the current and ``window - 1`` preceding bars."""
    frame = series_window().rowsBetween(1 - window, Window.currentRow)
    volatility = round_half_up(F.stddev_samp(RETURN).over(frame), scale)
    if min_periods > 2:
        volatility = F.when(F.count(RETURN).over(frame) >= min_periods, volatility)
    return returns.withColumn(ROLLING_VOLATILITY, volatility)


def latest_volatility_top(
    returns: DataFrame,
    k: int = 10,
    window: int = 30,
    order: Sequence[Column | str] = ("date",),
) -> DataFrame:
    """Return the top ``k`` bars by rolling volatility on the panel's latest date.

    Spark keeps only an asset's last ``window`` dates in each task before the shuffle. If the panel
    has duplicate dates, add tie-breakers to ``order``; each row then counts as a bar.
    """
    asset_window = Window.partitionBy("asset")
    frame = asset_window.orderBy(*order).rowsBetween(1 - window, Window.currentRow)
    volatility = F.round(F.stddev_samp(RETURN).over(frame), 2)
    return (
        returns.withColumn(
            "age", F.dense_rank().over(asset_window.orderBy(F.desc("date")))
        )
        .filter(F.col("age") <= window)
        .select("asset", "date", "close", volatility.alias(ROLLING_VOLATILITY))
        .filter(
            (F.col("date") == latest_date(returns)) & F.isnotnull(ROLLING_VOLATILITY)
        )
        .orderBy(F.desc(ROLLING_VOLATILITY), "asset", "close")
        .limit(k)
    )


def volatility_ranking(returns: DataFrame) -> DataFrame:
    """Rank assets by full-history volatility, highest first."""
    return asset_summary(returns).select("asset", "volatility_pct")


def volatility_class(
    volatility: Column | str, bounds: Sequence[float] = CLASS_BOUNDS
) -> Column:
    """Classify a daily volatility given in percent. Null stays null, and NaN is ``extreme``."""
    if len(bounds) != len(CLASS_BOUNDS) or sorted(bounds) != list(bounds):
        raise ValueError(f"Expected {len(CLASS_BOUNDS)} ascending bounds, got {bounds}")
    class_index = sum((as_column(volatility) >= bound).cast("int") for bound in bounds)
    return F.get(F.lit(list(VOLATILITY_CLASSES)), class_index)


def classify_assets(
    returns: DataFrame, bounds: Sequence[float] = CLASS_BOUNDS
) -> DataFrame:
    """Compute and classify each asset's full-history volatility."""
    return (
        returns.groupBy("asset")
        .agg(F.round(F.stddev_samp(RETURN), 2).alias("volatility_pct"))
        .withColumn("volatility_class", volatility_class("volatility_pct", bounds))
    )


def class_transitions(
    returns: DataFrame, bounds: Sequence[float] = CLASS_BOUNDS, min_returns: int = 15
) -> DataFrame:
    """Compute month-to-month transition counts and probabilities between volatility classes."""
    monthly_classes = (
        returns.groupBy("asset", month_number("date").alias("period"))
        .agg(
            F.count(RETURN).alias("n"),
            F.round(F.stddev_samp(RETURN), 2).alias("volatility"),
        )
        .filter(F.col("n") >= min_returns)
        .withColumn("to_class", volatility_class("volatility", bounds))
    )
    asset_window = Window.partitionBy("asset").orderBy("period")
    from_class_total = F.sum("n_transitions").over(Window.partitionBy("from_class"))
    return (
        monthly_classes.withColumn("from_class", F.lag("to_class").over(asset_window))
        .withColumn("from_period", F.lag("period").over(asset_window))
        .filter("from_period = period - 1")
        .groupBy("from_class", "to_class")
        .agg(F.count("*").alias("n_transitions"))
        .withColumn("share", F.col("n_transitions") / from_class_total)
    )


def calendar_window_volatility(
    returns: DataFrame, days: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Compute each bar's return count and standard deviation over trailing calendar-day windows."""
    returns_bps = returns.select("asset", "date", basis_points(RETURN).alias("points"))
    terms = {
        "n": "int(points IS NOT NULL)",
        "total": "points",
        "squares": "points * points",
    }
    frames = {f"{n_days}d": trailing_days_frame(n_days) for n_days in days}
    measures = []
    for suffix in frames:
        stddev = stddev_from_sums(f"n_{suffix}", f"total_{suffix}", f"squares_{suffix}")
        measures.append(F.expr(f"int(n_{suffix}) AS n_returns_{suffix}"))
        measures.append((stddev / 100).alias(f"volatility_{suffix}"))
    return with_moving_sums(returns_bps, terms, frames).select(
        "asset", "date", *measures
    )


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted volatility at each non-null return, seeded with the first.

    The recurrence ``v = decay * v + (1 - decay) * r * r`` is unrolled into a running sum of
    squared returns scaled by inverse powers of ``decay``. The scale factor would overflow on a
    long history, so it resets on reaching 1e200, and the variance at that point is carried into
    the next segment. Contributions from two or more segments back have decayed below 1e-200 of
    their original size and are dropped, as they would be in any double-precision sum.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, got {decay}")
    segment_size = math.ceil(200 / -math.log10(decay))
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    segment_window = (
        Window.partitionBy("asset", "stretch")
        .orderBy("date")
        .rowsBetween(*running_frame)
    )
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    weight = F.when(F.col("index") == 0, 1.0).otherwise(1 - decay)
    scaled_square = weight * F.expr(f"{RETURN} * {RETURN} / fading")
    carryover = F.last(
        F.expr(f"if(index % {segment_size} = {segment_size - 1}, fresh, NULL)"),
        ignorenulls=True,
    )
    variance = (
        F.col("fresh")
        + F.zeroifnull(carryover.over(preceding_window)) * F.col("fading") * decay
    )
    return (
        drop_null_returns(returns)
        .withColumn("index", F.row_number().over(series_window()) - 1)
        .withColumn("stretch", F.expr(f"index div {segment_size}"))
        .withColumn("fading", F.pow(decay, F.col("index") % segment_size))
        .withColumn(
            "fresh", F.sum(scaled_square).over(segment_window) * F.col("fading")
        )
        .select("asset", "date", RETURN, F.sqrt(variance).alias("ewma_volatility_pct"))
    )


def range_volatility(bars: DataFrame) -> DataFrame:
    """Compute high-low range statistics and Parkinson (1980) volatility per asset and month."""
    range_pct = percent_change("high", "low")
    return (
        with_calendar(bars)
        .filter(is_finite("high") & F.expr("high >= low AND low > 0"))
        .groupBy("asset", "year", "month")
        .agg(
            F.count("*").alias("n_bars"),
            F.avg(range_pct).alias("mean_range_pct"),
            F.max(range_pct).alias("max_range_pct"),
            F.expr("100 * sqrt(avg(pow(ln(high / low), 2)) / (4 * ln(2)))").alias(
                "parkinson_volatility_pct"
            ),
        )
    )
