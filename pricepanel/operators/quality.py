"""Data quality reports for invalid, duplicate, missing and mismatched bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.numeric import percent_change
from pricepanel.operators.cleaning import BAR_KEY, drop_invalid_bars
from pricepanel.operators.features import RETURN
from pricepanel.operators.series import series_window, with_run_start

# SQL predicates that flag suspect input rows. Spark orders NaN above every number, so the
# comparisons exclude it explicitly.
QUALITY_RULES = {
    "no_date": "date IS NULL",
    "no_close": "close IS NULL OR abs(close) >= double('inf')",
    "nonpositive_price": "least(high, low, open, close) <= 0",
    "high_below_low": "high < low AND NOT isnan(low)",
    "close_outside_range": (
        "low <= high AND (close < low OR close > high) AND NOT (isnan(high) OR isnan(close))"
    ),
    "bad_volume": "volume IS NULL OR volume < 0 OR volume >= double('inf')",
    "late_rows": "datediff(date(loaded_at), date) > 1",
}


def quality_report(deliveries: DataFrame) -> DataFrame:
    """Count delivered rows and violations of each rule in :data:`QUALITY_RULES` per asset."""
    violations = [
        F.expr(f"count_if({rule}) AS {name}") for name, rule in QUALITY_RULES.items()
    ]
    return deliveries.groupBy("asset").agg(F.count("*").alias("n_rows"), *violations)


def duplicate_bars(deliveries: DataFrame) -> DataFrame:
    """Report duplicate asset-date keys and how much their close was revised.

    A delivery has one close per key, so both distinct counts come from aggregating in stages: by
    delivery, by close, then by key. No stage shuffles all duplicates of a key to one task.
    """
    by_delivery = (
        drop_invalid_bars(deliveries, finite=True)
        .groupBy(*BAR_KEY, "close", "load_seq")
        .count()
    )
    by_close = by_delivery.groupBy(*BAR_KEY, "close").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("count(*) AS n_deliveries"),
        F.expr("min(load_seq) AS first_seq"),
        F.expr("max(load_seq) AS last_seq"),
    )
    return (
        by_close.groupBy(BAR_KEY)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_deliveries) AS n_deliveries"),
            F.expr("count(*) AS n_closes"),
            F.expr("min_by(close, first_seq) AS first_close"),
            F.expr("max_by(close, last_seq) AS last_close"),
        )
        .filter("n_rows > 1")
        .withColumn("revision_pct", percent_change("last_close", "first_close"))
    )


def calendar_gaps(returns: DataFrame) -> DataFrame:
    """Find missing date ranges within each series, with the return across each gap."""
    return (
        returns.withColumn("prev_date", F.lag("date").over(series_window()))
        .filter("datediff(date, prev_date) > 1")
        .selectExpr(
            "asset",
            "date_add(prev_date, 1) AS gap_start",
            "date_sub(date, 1) AS gap_end",
            "datediff(date, prev_date) - 1 AS missing_days",
            f"{RETURN} AS return_across_pct",
        )
    )


def price_spikes(bars: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find closes more than ``factor`` times above or below both adjacent closes.

    These are likely bad ticks. Each creates a spurious gain and loss that dominate the rankings of
    extreme moves.
    """
    by_date = series_window()
    adjacent_cols = ("prev_close", "next_close")
    is_spike_up = F.col("close") > F.greatest(*adjacent_cols) * factor
    is_spike_down = F.col("close") < F.least(*adjacent_cols) / factor
    return bars.select(
        *BAR_KEY,
        F.lag("close").over(by_date).alias("prev_close"),
        "close",
        F.lead("close").over(by_date).alias("next_close"),
    ).filter(
        F.expr("prev_close > 0 AND next_close > 0") & (is_spike_up | is_spike_down)
    )


def stale_prices(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with an unchanged close.

    These indicate a stale feed or a pegged asset, both of which lower measured volatility.
    """
    return (
        with_run_start(bars, "start_date", "close")
        .groupBy("asset", "start_date", "close")
        .agg(F.max("date").alias("end_date"), F.count("*").alias("n_bars"))
        .filter(F.col("n_bars") >= min_bars)
    )


def ticker_history(bars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's ticker, for joining sources keyed by ticker.

    Bars with a null ticker are ignored, and ``valid_to`` is null for the current record.
    """
    by_date = series_window()
    return (
        bars.filter("symbol IS NOT NULL")
        .withColumn("former", F.lag("symbol").over(by_date))
        .filter("symbol IS DISTINCT FROM former")
        .withColumn("valid_to", F.date_sub(F.lead("date").over(by_date), 1))
        .selectExpr("asset", "symbol", "date AS valid_from", "valid_to")
    )


def reconcile(
    bars: DataFrame, export: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Reconcile closes with a second source, counting matches, mismatches and gaps per asset.

    ``export`` must already be typed and may contain duplicate dates. A date matches if all its
    closes are within the relative ``tolerance`` of the bar's close, so only the minimum and
    maximum need checking.
    """
    export_bounds = (
        drop_invalid_bars(export.filter("asset IS NOT NULL"), finite=True)
        .groupBy(BAR_KEY)
        .agg(F.expr("min(close) AS lowest"), F.expr("max(close) AS highest"))
    )
    abs_diff = F.expr("greatest(abs(lowest - close), abs(highest - close))")
    within_tolerance = abs_diff <= F.abs("close") * tolerance
    return (
        bars.join(export_bounds, BAR_KEY, "full")
        .groupBy("asset")
        .agg(
            F.count_if(within_tolerance).alias("n_agree"),
            F.count_if(~within_tolerance).alias("n_differ"),
            F.expr("count_if(close IS NULL) AS n_export_only"),
            F.expr("count_if(lowest IS NULL) AS n_bars_only"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )
