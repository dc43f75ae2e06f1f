"""Monthly return forecasts from each asset's trend and seasonality.

The daily log return is modelled as the asset's trend plus a calendar-month effect plus noise.
A few years of prices give imprecise estimates, so shrinkage is applied: the trend towards 0, and
the asset's month effect towards the market's, which is itself shrunk towards 0. The noise is
shrunk towards that of a volatile asset. Prediction intervals account for the noise, uncertainty
in the trend and seasonal estimates, and data staleness.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.operators.series import series_window
from pricepanel.operators.summary import latest_date
from pricepanel.sources.storage import materialize

# Prior strength: the days of data at which an estimate and its prior have equal weight.
TREND_PRIOR_DAYS = 1460
SEASON_PRIOR_DAYS = 365
NOISE_PRIOR_DAYS = 5

# Assets with fewer returns than this are forecast almost entirely from market-wide estimates.
MIN_NOISE_OBSERVATIONS = 30
# Fallback daily noise when no asset has MIN_NOISE_OBSERVATIONS returns.
_DEFAULT_NOISE = 0.08


def _monthly_growth(bars: DataFrame) -> DataFrame:
    """Compute the detrended log return and day count per asset and month, with per-asset totals."""
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    log_close = F.log("close")
    price_date = F.expr("if(close > 0, date, NULL)")
    log_returns = bars.withColumns(
        {
            "days": F.datediff(
                price_date, F.last(price_date, ignorenulls=True).over(preceding_window)
            ),
            "growth": log_close
            - F.last(log_close, ignorenulls=True).over(preceding_window),
        }
    )
    over_asset = "OVER (PARTITION BY asset)"
    return (
        log_returns.groupBy("asset", F.trunc("date", "month").alias("period"))
        .agg(
            F.expr("count(growth) AS n"),
            F.expr("zeroifnull(sum(days)) AS days"),
            F.expr("zeroifnull(sum(growth)) AS growth"),
            F.expr("zeroifnull(sum(growth * growth / days)) AS squares"),
            F.max(price_date).alias("last_date"),
        )
        .selectExpr(
            "asset",
            "period",
            "days",
            f"growth - days * try_divide(sum(growth) {over_asset}, sum(days) {over_asset}) AS residual",
            f"sum(n) {over_asset} AS n_returns",
            f"sum(days) {over_asset} AS history_days",
            f"sum(growth) {over_asset} AS history_growth",
            f"sqrt(sum(squares) {over_asset} / greatest(sum(n) {over_asset}, 1)) AS noise",
            f"max(last_date) {over_asset} AS last_date",
        )
    )


def _with_shrunk_noise(asset_stats: DataFrame, monthly_stats: DataFrame) -> DataFrame:
    """Shrink each asset's noise towards the upper quartile among assets with enough history."""
    eligible_assets = monthly_stats.filter(
        f"n_returns >= {MIN_NOISE_OBSERVATIONS} AND period = trunc(last_date, 'month')"
    )
    upper_quartile = eligible_assets.select(F.percentile_approx("noise", 0.75)).scalar()
    weighted_prior = (
        NOISE_PRIOR_DAYS * F.coalesce(upper_quartile, F.lit(_DEFAULT_NOISE)) ** 2
    )
    n = F.col("n_returns")
    variance = (n * F.col("noise") ** 2 + weighted_prior) / (n + NOISE_PRIOR_DAYS)
    return asset_stats.withColumn("noise", F.sqrt(variance))


def _market_effects(monthly_stats: DataFrame) -> DataFrame:
    """Estimate each calendar month's daily market effect, in units of asset noise (at most 12 rows).

    Shocks are correlated across assets, so each year-month counts as one observation regardless
    of how many assets traded.
    """
    return (
        monthly_stats.filter("noise > 0 AND days > 0")
        .groupBy("period")
        .agg(F.expr("sum(residual / noise) / sum(days) AS effect"))
        .groupBy(F.month("period").alias("month"))
        .agg(
            F.expr(
                f"sum(effect) / (count(*) + {SEASON_PRIOR_DAYS} / 30) AS market_effect"
            )
        )
    )


def forecast_monthly_returns(
    bars: DataFrame, horizon: int = 12, confidence: float = 0.95, stale_days: int = 30
) -> DataFrame:
    """Forecast each asset's return for the ``horizon`` months after the panel's last month.

    ``forecast_pct`` is the median return, ``low_pct`` and ``high_pct`` bound the prediction
    interval at the given confidence, and ``cumulative_pct`` compounds the forecasts through that
    month. ``action`` is the signal at the start of the month: ``buy`` for the first month in a run
    of expected gains and ``hold`` for the rest; ``sell`` for the first month in a run without
    gains and ``wait`` for the rest.

    Every asset with a bar gets a forecast. ``basis`` is ``market`` rather than ``own`` if its
    history is short. ``last_date`` is the date of its last positive close. Assets with no positive
    close in the panel's last ``stale_days`` are flagged ``is_stale`` and have a null action. Each
    year of inactivity increases the forecast variance by its base value.
    """
    monthly_stats = materialize(_monthly_growth(bars), "monthly-growth")
    asset_columns = [
        "asset",
        "last_date",
        "noise",
        "n_returns",
        "history_days",
        "history_growth",
    ]
    asset_stats = (
        monthly_stats.groupBy(*asset_columns, F.month("period").alias("month"))
        .agg(F.expr("struct(sum(days) AS days, sum(residual) AS residual) AS own"))
        .groupBy(asset_columns)
        .agg(F.expr("map_from_entries(collect_list(struct(month, own))) AS by_month"))
    )
    forecasts = (
        _with_shrunk_noise(asset_stats, monthly_stats)
        .withColumn("idle_days", F.datediff(latest_date(bars), "last_date"))
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("target", F.last_day(F.add_months(latest_date(bars), "horizon")))
        .withColumn("month", F.month("target"))
        .join(F.broadcast(_market_effects(monthly_stats)), "month", "left")
        .selectExpr(
            "*",
            "day(target) AS length",
            f"history_days + {TREND_PRIOR_DAYS} AS trend_days",
            f"zeroifnull(by_month[month].days) + {SEASON_PRIOR_DAYS} AS season_days",
            f"zeroifnull(market_effect) * noise * {SEASON_PRIOR_DAYS} AS prior",
        )
        .selectExpr(
            "*",
            "length * history_growth / trend_days AS trend",
            "length * (zeroifnull(by_month[month].residual) + prior) / season_days AS season",
            "length + length * length * (1 / trend_days + 1 / season_days) AS spread",
            "noise * sqrt(spread * (1 + zeroifnull(idle_days) / 365)) AS error",
            f"coalesce(idle_days >= {stale_days:d}, true) AS is_stale",
        )
    )
    horizon_window = Window.partitionBy("asset").orderBy("horizon")
    is_gain = F.expr("trend + season > 0")
    same_direction = is_gain == F.lag(is_gain).over(horizon_window)
    trade_signal = F.when(is_gain, "buy").otherwise("sell")
    action = (
        F.when(same_direction & is_gain, "hold")
        .when(same_direction, "wait")
        .otherwise(trade_signal)
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    log_return_exprs = {
        "trend_pct": "trend",
        "seasonal_pct": "season",
        "forecast_pct": "trend + season",
        "low_pct": f"trend + season - {z}D * error",
        "high_pct": f"trend + season + {z}D * error",
        "cumulative_pct": "sum(trend + season) OVER (PARTITION BY asset ORDER BY horizon)",
    }
    return forecasts.select(
        "asset",
        "horizon",
        F.year("target").alias("year"),
        "month",
        *(
            F.expr(f"100 * expm1({expr}) AS {name}")
            for name, expr in log_return_exprs.items()
        ),
        F.when(~F.col("is_stale"), action).alias("action"),
        "last_date",
        "is_stale",
        F.expr(f"if(n_returns >= {MIN_NOISE_OBSERVATIONS}, 'own', 'market') AS basis"),
    )
