"""Aggregates that safely handle the constant and very short series found in price panels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepanel.functions.numeric import as_column


def is_non_constant(value: Column | str) -> Column:
    """Aggregate function: check whether values differ, without the rounding error of a variance."""
    return F.min(value) < F.max(value)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to a range. Null and NaN pass through."""
    value = as_column(value)
    return (
        F.when(value < low, low)
        .when((value > high) & ~F.isnan(value), high)
        .otherwise(value)
    )


def covariance(x: str, y: str) -> Column:
    """Return the sample covariance of complete pairs, or exactly 0 if either column is constant."""
    cov = F.covar_samp(x, y)
    is_constant = (
        cov.isNotNull() & ~F.isnan(cov) & ~(is_non_constant(x) & is_non_constant(y))
    )
    return F.when(is_constant, 0.0).otherwise(cov)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of complete pairs, or null if either column is constant.

    Spark's ``corr`` fails on a constant column under ANSI mode, which any pegged asset triggers.
    """
    cov = F.covar_samp(x, y)
    corr = F.try_divide(cov, F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(F.isnan(cov), cov).when(
        is_non_constant(x) & is_non_constant(y), clip(corr, -1.0, 1.0)
    )


def stddev_from_sums(
    count: Column | str, total: Column | str, sum_squares: Column | str
) -> Column:
    """Compute the sample standard deviation from additive sums; null for fewer than two values.

    Intended for integer values such as basis points, where the subtraction loses no precision.
    """
    count, total = as_column(count), as_column(total)
    numerator = F.greatest(count * as_column(sum_squares) - total * total, F.lit(0.0))
    return F.when(count > 1, F.sqrt(F.try_divide(numerator, count * (count - 1.0))))
