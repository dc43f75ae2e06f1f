"""Daily and monthly market-wide aggregates.

Running totals use an unpartitioned window. It is only applied to aggregated rows, one per day or
month, so its input does not grow with the number of assets or feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricepanel.functions.numeric import basis_points, exact_mean, is_finite
from pricepanel.functions.statistics import stddev_from_sums
from pricepanel.operators.comovement import BENCHMARK
from pricepanel.operators.features import RETURN, drop_null_returns, with_calendar
from pricepanel.operators.series import series_window


def _cumulative_window() -> WindowSpec:
    return Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute ``market_pct``, the mean of the non-null asset returns, for each date."""
    return (
        drop_null_returns(returns)
        .groupBy("date")
        .agg(exact_mean(RETURN).alias("market_pct"))
    )


def market_breadth(returns: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, median return, dispersion and the advance-decline line.

    Returns have two decimals, so each date is pre-aggregated into a histogram of distinct returns.
    This gives the exact median without shuffling all of a date's rows to one task.
    """
    by_return = Window.partitionBy("date").orderBy("points")
    full_window = by_return.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        drop_null_returns(returns)
        .groupBy("date", basis_points(RETURN).alias("points"))
        .agg(F.count("*").alias("n"))
        .withColumns(
            {"up_to": F.sum("n").over(by_return), "n_all": F.sum("n").over(full_window)}
        )
    )
    is_median_bin = "2 * up_to >= n_all AND 2 * (up_to - n) <= n_all"
    stddev = stddev_from_sums(
        F.sum("n"), F.expr("sum(n * points)"), F.expr("sum(n * points * points)")
    )
    return (
        histogram.groupBy("date")
        .agg(
            F.expr("sum(if(points > 0, n, 0)) AS n_up"),
            F.expr("sum(if(points < 0, n, 0)) AS n_down"),
            F.expr("sum(if(points = 0, n, 0)) AS n_flat"),
            F.expr(
                f"avg(points) FILTER (WHERE {is_median_bin}) / 100 AS median_return_pct"
            ),
            (stddev / 100).alias("dispersion_pct"),
        )
        .withColumn(
            "advance_decline", F.sum(F.expr("n_up - n_down")).over(_cumulative_window())
        )
    )


def cap_weighted_index(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Build a base-100 index that weights each return by the previous day's market cap."""
    by_date = series_window()
    constituents = returns.withColumns(
        {
            "weight": F.lag("marketcap").over(by_date),
            "valued_on": F.lag("date").over(by_date),
        }
    ).filter(
        is_finite("weight") & F.expr("weight > 0 AND datediff(date, valued_on) = 1")
    )
    benchmark_weight = F.when(F.col("asset") == benchmark, F.col("weight")).otherwise(
        0.0
    )
    growth_factor = F.product(F.expr("1 + index_return_pct / 100")).over(
        _cumulative_window()
    )
    return (
        drop_null_returns(constituents)
        .groupBy("date")
        .agg(
            F.count("*").alias("n_members"),
            F.expr(f"sum(weight * {RETURN}) / sum(weight) AS index_return_pct"),
            (F.sum(benchmark_weight) / F.sum("weight")).alias("benchmark_weight"),
        )
        .withColumn("index_level", growth_factor * 100)
        .select(
            "date", "n_members", "index_return_pct", "index_level", "benchmark_weight"
        )
    )


def activity_sketches(deliveries: DataFrame, precision: int = 14) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the assets traded in each month.

    The default sketch takes about 8 KB and has a standard error below 1%.
    """
    is_traded = is_finite("volume") & F.expr("volume > 0 AND date IS NOT NULL")
    return (
        with_calendar(deliveries.filter(is_traded))
        .groupBy("year", "month")
        .agg(F.hll_sketch_agg(F.xxhash64("asset"), precision).alias("sketch"))
    )


def active_assets(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct counts of active assets."""
    by_month = Window.orderBy(F.expr("year * 12 + month"))
    merged_sketch = F.hll_union_agg("sketch")
    frame_starts = {"active_12m": -11, "active_ever": Window.unboundedPreceding}
    return sketches.select(
        "year",
        "month",
        F.hll_sketch_estimate("sketch").alias("active_assets"),
        *(
            F.hll_sketch_estimate(
                merged_sketch.over(by_month.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def active_assets_between(
    sketches: DataFrame, start: tuple[int, int], end: tuple[int, int]
) -> DataFrame:
    """Estimate the distinct count of active assets in an inclusive ``(year, month)`` range."""
    in_range = F.expr("year * 12 + month").between(
        start[0] * 12 + start[1], end[0] * 12 + end[1]
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.filter(in_range).agg(estimate.alias("active_assets"))
