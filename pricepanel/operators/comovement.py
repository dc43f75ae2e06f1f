"""Measure comovement between each asset and the benchmark.

Every join here broadcasts a table with a fixed number of rows per calendar day, regardless of the
number of assets. The large side is never shuffled by date, so it stays partitioned by asset for
the downstream aggregation or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.numeric import basis_points, exact_mean, fraction_where
from pricepanel.functions.statistics import clip, correlation, covariance
from pricepanel.operators.features import RETURN, drop_null_returns
from pricepanel.operators.ordering import rank_assets
from pricepanel.operators.series import (
    trailing_rows_frame,
    series_window,
    with_moving_sums,
)

BENCHMARK = "Bitcoin"
BENCHMARK_RETURN = "benchmark_change_pct"


def split_benchmark(
    panel: DataFrame, benchmark: str = BENCHMARK
) -> tuple[DataFrame, DataFrame]:
    """Split into benchmark and non-benchmark rows. Matching is case- and whitespace-sensitive."""
    is_benchmark = F.col("asset") == benchmark
    return panel.filter(is_benchmark), panel.filter(~is_benchmark)


def align_to_benchmark(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Inner join the other assets' returns to the benchmark's returns on date."""
    benchmark_df, assets_df = split_benchmark(returns, benchmark)
    benchmark_returns = benchmark_df.select(
        "date", F.col(RETURN).alias(BENCHMARK_RETURN)
    )
    return assets_df.join(F.broadcast(benchmark_returns), "date").select(
        "asset", "date", RETURN, BENCHMARK_RETURN
    )


def benchmark_pairs(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the aligned rows where both the asset and benchmark returns are non-null."""
    return align_to_benchmark(drop_null_returns(returns), benchmark)


def comovement_measures(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute per-asset means of the asset return, the benchmark return and their product.

    The product is not centred, and each mean ignores nulls independently; see
    :func:`benchmark_correlation` for standard covariance and correlation.

    The panel may contain duplicate dates, as raw files do. The result then matches a many-to-many
    join on date, but is computed from the benchmark's daily totals to avoid the fan-out.
    """
    benchmark_df, assets_df = split_benchmark(
        returns.withColumnRenamed(RETURN, "r"), benchmark
    )
    daily_totals = benchmark_df.groupBy("date").agg(
        F.expr("count(*) AS copies"),
        F.expr("count(r) AS defined"),
        F.expr("sum(r) AS total"),
    )

    def weighted_mean(total: str, weight: str, scale: int) -> Column:
        return F.round(
            F.expr(f"try_divide(sum({total}), sum(double({weight})))"), scale
        )

    return (
        assets_df.join(F.broadcast(daily_totals), "date")
        .groupBy("asset")
        .agg(
            weighted_mean("r * total", "nvl2(r, defined, 0)", 4).alias(
                "mean_cross_product"
            ),
            weighted_mean("r * copies", "nvl2(r, copies, 0)", 2).alias(
                "mean_return_pct"
            ),
            weighted_mean("total", "defined", 2).alias("benchmark_mean_return_pct"),
        )
    )


def benchmark_comovement(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return :func:`comovement_measures` sorted by descending ``mean_cross_product``."""
    return rank_assets(comovement_measures(returns, benchmark), "mean_cross_product")


def benchmark_correlation(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute each asset's sample covariance and Pearson correlation with the benchmark's returns."""
    return (
        align_to_benchmark(returns, benchmark)
        .selectExpr(
            "asset",
            f"nvl2({BENCHMARK_RETURN}, {RETURN}, NULL) AS x",
            f"nvl2({RETURN}, {BENCHMARK_RETURN}, NULL) AS y",
        )
        .groupBy("asset")
        .agg(
            F.count("x").alias("n_pairs"),
            # Short series often hit exact rounding ties, so round off floating-point error first.
            F.round(F.round(covariance("x", "y"), 11), 4).alias("covariance"),
            F.round(correlation("x", "y"), 4).alias("correlation"),
        )
    )


def rolling_beta(
    returns: DataFrame, benchmark: str = BENCHMARK, window: int = 60
) -> DataFrame:
    """Compute beta and correlation over each asset's last ``window`` pairs, for full windows only."""
    pairs = benchmark_pairs(returns, benchmark).select(
        "asset",
        "date",
        basis_points(RETURN).alias("y"),
        basis_points(BENCHMARK_RETURN).alias("x"),
        F.row_number().over(series_window()).alias("pair_no"),
    )
    terms = {"x": "x", "y": "y", "xx": "x * x", "yy": "y * y", "xy": "x * y"}

    def scaled_cov(a: str, b: str) -> Column:
        return F.expr(f"{window:d} * {a}{b}_sum - {a}_sum * {b}_sum")

    denominator = F.sqrt(
        F.greatest(scaled_cov("x", "x") * scaled_cov("y", "y"), F.lit(0.0))
    )
    return (
        with_moving_sums(pairs, terms, {"sum": trailing_rows_frame(window)})
        .filter(F.col("pair_no") >= window)
        .select(
            "asset",
            "date",
            F.try_divide(scaled_cov("x", "y"), scaled_cov("x", "x")).alias("beta"),
            clip(F.try_divide(scaled_cov("x", "y"), denominator), -1.0, 1.0).alias(
                "correlation"
            ),
        )
    )


def lead_lag(
    returns: DataFrame,
    benchmark: str = BENCHMARK,
    max_lag: int = 3,
    min_pairs: int = 30,
) -> DataFrame:
    """Compute cross-correlation with the benchmark at lags from ``-max_lag`` to ``max_lag`` days.

    A positive lag means that the benchmark leads. ``is_strongest`` flags each asset's lag
    with the largest absolute correlation.
    """
    benchmark_df, assets_df = split_benchmark(drop_null_returns(returns), benchmark)
    lagged_benchmark = benchmark_df.withColumn(
        "lag_days", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    ).selectExpr(
        "date_add(date, lag_days) AS date",
        "lag_days",
        f"{RETURN} AS {BENCHMARK_RETURN}",
    )
    rank_window = Window.partitionBy("asset").orderBy(
        F.abs("correlation").desc(), "lag_days"
    )
    is_strongest = (F.row_number().over(rank_window) == 1) & F.isnotnull("correlation")
    return (
        assets_df.join(F.broadcast(lagged_benchmark), "date")
        .groupBy("asset", "lag_days")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation(RETURN, BENCHMARK_RETURN).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
        .withColumn("is_strongest", is_strongest)
    )


def crash_response(
    returns: DataFrame,
    benchmark: str = BENCHMARK,
    n_events: int = 20,
    days_before: int = 5,
    days_after: int = 10,
) -> DataFrame:
    """Run an event study of the other assets' returns around the benchmark's worst days."""
    benchmark_df, assets_df = split_benchmark(drop_null_returns(returns), benchmark)
    offsets = F.sequence(F.lit(-days_before), F.lit(days_after))
    event_days = (
        benchmark_df.orderBy(RETURN, "date")
        .limit(n_events)
        .selectExpr("date AS event_date", f"{RETURN} AS event_return_pct")
        .withColumn("offset_days", F.explode(offsets))
        .withColumn("date", F.date_add("event_date", "offset_days"))
    )
    return (
        assets_df.join(F.broadcast(event_days), "date")
        .groupBy("event_date", "offset_days", "event_return_pct")
        .agg(
            F.count("*").alias("n_assets"),
            exact_mean(RETURN).alias("mean_return_pct"),
            fraction_where(F.col(RETURN) < 0).alias("down_share"),
        )
    )
