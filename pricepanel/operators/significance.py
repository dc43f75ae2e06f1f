"""Statistical significance tests for calendar effects.

Asset returns are cross-correlated, so returns on the same date are not independent samples. Both
tests therefore use the mean market return, with one observation per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.statistics import is_non_constant
from pricepanel.operators.features import with_calendar
from pricepanel.operators.market import market_returns

# The calendar dimensions and the number of periods in each.
_PERIODS = {"month": 12, "day_of_week": 7, "day": 31}


def calendar_t_tests(returns: DataFrame) -> DataFrame:
    """Compute Welch's t statistic for each month, weekday and day of month vs. all other dates."""
    stack_args = ", ".join(
        f"'{name}', {name}, {size}" for name, size in _PERIODS.items()
    )
    # Each date belongs to the sample of its own period and the complement of every other period.
    samples = (
        with_calendar(market_returns(returns))
        .selectExpr(
            "market_pct",
            f"stack({len(_PERIODS)}, {stack_args}) AS (dimension, own, size)",
        )
        .selectExpr("*", "explode(sequence(1, size)) AS period")
        .selectExpr(
            "dimension",
            "period",
            "if(own = period, market_pct, NULL) AS inside",
            "if(own = period, NULL, market_pct) AS outside",
        )
    )
    t_statistic = F.expr("""
        try_divide(
            avg(inside) - avg(outside),
            sqrt(try_divide(var_samp(inside), count(inside))
                + try_divide(var_samp(outside), count(outside))))
    """)
    return (
        samples.groupBy("dimension", "period")
        .agg(
            F.expr("count(inside) AS n_days"),
            F.expr("avg(inside) AS mean_pct"),
            F.expr("avg(outside) AS other_mean_pct"),
            F.when(
                is_non_constant("inside") | is_non_constant("outside"), t_statistic
            ).alias("t_statistic"),
        )
        .filter("n_days > 0")
    )


def monthly_bootstrap(
    returns: DataFrame,
    n_resamples: int = 4000,
    confidence: float = 0.95,
    min_days: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Compute a percentile bootstrap interval for each calendar month's mean market return.

    Sample indices are hashes of the seed, month, resample number and position, so reruns and task
    retries are deterministic. A month's sample has at most 31 values per year of history.
    """
    monthly_samples = (
        with_calendar(market_returns(returns))
        .groupBy("month")
        .agg(
            F.expr("sort_array(collect_list(market_pct)) AS sample"),
            F.expr("count(*) AS n_days"),
        )
        .filter(F.col("n_days") >= min_days)
        .selectExpr(
            "*", "aggregate(sample, 0D, (total, x) -> total + x) / n_days AS mean_pct"
        )
    )
    sampled_value = f"sample[int(pmod(xxhash64({seed:d}, month, draw, place), n_days))]"
    tail_prob = (1 - confidence) / 2
    group_cols = ["month", "n_days", "mean_pct"]
    return (
        monthly_samples.repartitionById(_PERIODS["month"], "month")
        .selectExpr("*", f"explode(sequence(1, {n_resamples:d})) AS draw")
        .selectExpr("*", "explode(sequence(1, n_days)) AS place")
        .groupBy(*group_cols, "draw")
        .agg(F.expr(f"avg({sampled_value}) AS resampled"))
        .groupBy(group_cols)
        .agg(F.percentile("resampled", [tail_prob, 1 - tail_prob]).alias("bounds"))
        .selectExpr(*group_cols, "bounds[0] AS low_pct", "bounds[1] AS high_pct")
    )
