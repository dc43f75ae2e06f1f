"""Least-squares estimates of calendar effects, controlling for other factors.

Spark aggregates the panel into sufficient statistics for the normal equations. The calendar bounds
their number to a few hundred, so only these are collected and the system is solved on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.numeric import exact_mean
from pricepanel.operators.comovement import BENCHMARK, BENCHMARK_RETURN, benchmark_pairs
from pricepanel.operators.features import RETURN, drop_null_returns, with_calendar


def _solve_month_effects(
    overlap: np.ndarray, excess: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve for effects with a weighted sum of 0 in each group of months connected by assets."""
    connected = np.linalg.matrix_power(overlap > 0, len(overlap))
    constraint = connected * counts
    return np.linalg.solve(np.diag(counts) - overlap + constraint, excess)


def asset_adjusted_month_effects(returns: DataFrame) -> DataFrame:
    """Estimate each calendar month's effect on returns, controlling for asset fixed effects.

    Pooled means confound a month's effect with the mix of assets traded in it. The asset fixed
    effects are eliminated exactly, which leaves a system of at most twelve equations.
    """
    per_asset = (
        with_calendar(drop_null_returns(returns))
        .groupBy("asset", "month")
        .agg(F.expr("count(*) AS n"), F.expr(f"sum({RETURN}) AS total"))
        .groupBy("asset")
        .agg(
            F.expr("collect_list(struct(month, n, total)) AS months"),
            F.expr("sum(total) / sum(n) AS level"),
            *(
                F.expr(f"sum(if(month = {m}, n, 0)) / sum(n) AS share_{m}")
                for m in range(1, 13)
            ),
        )
    )
    overlap_sql = ", ".join(f"sum(n * share_{month})" for month in range(1, 13))
    month_stats = (
        per_asset.select("*", F.inline("months"))
        .groupBy("month")
        .agg(
            F.expr("sum(n) AS n_returns"),
            F.expr("sum(total) / sum(n) AS pooled_mean_pct"),
            F.expr("sum(total - n * level) AS excess"),
            F.expr(f"array({overlap_sql}) AS overlap"),
        )
        .toArrow()
        .sort_by("month")
    )
    months, excess, counts = (
        np.asarray(month_stats[name]) for name in ("month", "excess", "n_returns")
    )
    overlap = np.reshape(month_stats["overlap"].to_pylist(), (-1, 12))[:, months - 1]
    effects = _solve_month_effects(overlap, excess, counts)
    result = month_stats.drop_columns(["excess", "overlap"]).append_column(
        "effect_pct", pa.array(effects)
    )
    return returns.sparkSession.createDataFrame(result)


def _fit_ols_from_moments(moments: pa.Table) -> list[tuple]:
    """Fit ordinary least squares from the moments of each (month, weekday) group.

    Each group acts as two weighted observations: its means and its within-group benchmark slope.
    """
    n, x, y, xx, xy, yy = (
        np.asarray(moments[name]) for name in ("n", "x", "y", "xx", "xy", "yy")
    )
    terms = {"intercept": np.ones(len(moments)), "benchmark": x}
    for prefix, column in (("month", "month"), ("weekday", "day_of_week")):
        levels = np.asarray(moments[column])
        terms |= {
            f"{prefix}_{level}": levels == level for level in np.unique(levels)[1:]
        }
    between = np.column_stack(list(terms.values())) * np.sqrt(n)[:, None]
    within = np.zeros_like(between)
    within[:, 1] = np.sqrt(xx)
    slope_target = np.divide(xy, np.sqrt(xx), out=np.zeros_like(xy), where=xx > 0)

    design = np.vstack([between, within])
    target = np.concatenate([y * np.sqrt(n), slope_target])
    # Normalize the columns so that only true collinearity falls below the rcond cutoff.
    norms = np.maximum(np.linalg.norm(design, axis=0), 1.0)
    coefficients = np.linalg.lstsq(design / norms, target, rcond=1e-11)[0] / norms
    ss_residual = ((target - design @ coefficients) ** 2).sum() + (
        yy - slope_target**2
    ).sum()
    ss_total = yy.sum() + (n * (y - np.average(y, weights=n)) ** 2).sum()
    is_constant = np.min(moments["lowest"]) == np.max(moments["highest"])
    r_squared = None if is_constant else float(1 - ss_residual / ss_total)
    return [
        (term, float(c), int(n.sum()), r_squared)
        for term, c in zip(terms, coefficients)
    ]


def calendar_regression(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Regress non-benchmark returns on benchmark returns and month and weekday indicators.

    The lowest month and weekday present are the reference categories and have no term.
    """
    moments = (
        with_calendar(benchmark_pairs(returns, benchmark))
        .withColumnsRenamed({BENCHMARK_RETURN: "b", RETURN: "r"})
        .groupBy("month", "day_of_week")
        .agg(
            F.expr("count(*) AS n"),
            exact_mean("b").alias("x"),
            exact_mean("r").alias("y"),
            F.expr("if(min(b) < max(b), var_pop(b) * count(*), 0) AS xx"),
            F.expr("covar_pop(b, r) * count(*) AS xy"),
            F.expr("var_pop(r) * count(*) AS yy"),
            F.expr("min(r) AS lowest"),
            F.expr("max(r) AS highest"),
        )
        .toArrow()
    )
    schema = "term string, coefficient double, n_examples bigint, r_squared double"
    return returns.sparkSession.createDataFrame(
        _fit_ols_from_moments(moments) if len(moments) else [], schema
    )
