"""Arithmetic on prices and returns that behaves the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and +/-infinity, and null for null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null, so that aggregates and comparisons skip them."""
    return F.when(is_finite(value), as_column(value))


def round_half_up(value: Column | str, scale: int | None) -> Column:
    """Round with ties away from zero; a scale of ``None`` keeps full precision."""
    return as_column(value) if scale is None else F.round(value, scale)


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if ``old`` is null or zero."""
    old = as_column(old)
    return F.try_divide(as_column(new) - old, old) * 100


def basis_points(percent: Column | str) -> Column:
    """Convert a two-decimal percentage to a whole number of basis points.

    Integer-valued doubles add without rounding error, so sums of basis points have the correct
    sign, compare exactly and do not depend on task completion order.
    """
    return F.rint(as_column(percent) * 100)


def exact_mean(percent: Column | str) -> Column:
    """Aggregate function: return the deterministic mean of two-decimal percentages."""
    return F.avg(basis_points(percent)) / 100


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows where a condition is true, ignoring nulls."""
    return F.avg(condition.cast("int"))
