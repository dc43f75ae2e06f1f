"""Window helpers for bars partitioned by asset and ordered by date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_SERIES_WINDOW_SQL = "PARTITION BY asset ORDER BY date"

# Summing 10,000 years of daily values below this bound does not overflow a 64-bit integer.
_SPLIT_BASE = 2**40


def series_window() -> WindowSpec:
    """Return the per-asset window ordered by date, shared so operators reuse a shuffle and sort."""
    return Window.partitionBy("asset").orderBy("date")


def history_window() -> WindowSpec:
    """Return an expanding window over an asset's bars, up to and including the current row."""
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_run_start(bars: DataFrame, output_col: str, value_col: str) -> DataFrame:
    """Add the start date of the current run of consecutive equal values in ``value_col``."""
    is_unchanged = F.struct(value_col) == F.lag(F.struct(value_col)).over(
        series_window()
    )
    run_starts = bars.withColumn(
        output_col, F.when(is_unchanged, None).otherwise(F.col("date"))
    )
    return run_starts.withColumn(output_col, F.max(output_col).over(history_window()))


def trailing_rows_frame(n_rows: int) -> str:
    """Return a :func:`with_moving_sums` frame for the ``n_rows`` bars ending at the current one.

    The SQL clause selects the rows before that trailing window.
    """
    return f"ROWS BETWEEN UNBOUNDED PRECEDING AND {n_rows:d} PRECEDING"


def trailing_days_frame(n_days: int) -> str:
    """Return a :func:`with_moving_sums` frame for the ``n_days`` calendar days ending at this bar.

    The SQL clause selects the rows before that trailing window.
    """
    return f"RANGE BETWEEN UNBOUNDED PRECEDING AND {n_days:d} PRECEDING"


def value_before_frame(expression: str, frame: str) -> str:
    """Build SQL for the last value before a trailing window: an as-of lookup without a join."""
    return f"last({expression}) OVER ({_SERIES_WINDOW_SQL} {frame})"


def _split_by_magnitude(expression: str) -> str:
    """Build SQL that splits a whole number into two exact integer parts and a high-order double.

    The result is null for non-finite values.
    """
    value = f"coalesce(double({expression}), 0)"
    return f"""CASE
        WHEN abs({value}) < {_SPLIT_BASE}D THEN struct(bigint({value}) AS low, 0L AS mid, 0D AS high)
        WHEN abs({value}) < 1e300 THEN struct(
            bigint({value} % {_SPLIT_BASE}D) AS low,
            bigint({value} % {_SPLIT_BASE**2}D / {_SPLIT_BASE}D) AS mid,
            {value} - {value} % {_SPLIT_BASE**2}D AS high)
    END"""


def with_moving_sums(
    bars: DataFrame, terms: Mapping[str, str], frames: Mapping[str, str]
) -> DataFrame:
    """Add a column ``<term>_<frame>`` with the moving sum of each term over each frame.

    ``terms`` are SQL expressions that evaluate to whole numbers. Nulls are treated as 0, and the
    sum is NaN for any frame containing a non-finite value.

    Spark recomputes a sliding frame for every row, so a one-year frame costs 365 steps per row.
    Subtracting two running totals instead makes the cost independent of frame size. The totals are
    split into exact parts so that a price outlier causes no rounding error in later frames.
    """
    over_clause = f"OVER ({_SERIES_WINDOW_SQL} ROWS UNBOUNDED PRECEDING)"
    totals = {}
    for name in terms:
        totals[f"{name}_spoilt"] = f"count_if(_{name} IS NULL)"
        totals |= {
            f"{name}_{part}": f"sum(_{name}.{part})" for part in ("low", "mid", "high")
        }
    # Non-nullable totals keep the generated code small enough for the JVM to compile.
    running_totals = ", ".join(
        f"coalesce({sql} {over_clause}, 0) AS {name}" for name, sql in totals.items()
    )
    zeros = ", ".join(f"0 AS {name}" for name in totals)
    totals_before_frame = [
        f"coalesce({value_before_frame('_totals', sql)}, struct({zeros})) AS _before_{frame}"
        for frame, sql in frames.items()
    ]

    def build_sum_sql(name: str, frame: str) -> str:
        n_non_finite, low, mid, high = (
            f"(_totals.{name}_{part} - _before_{frame}.{name}_{part})"
            for part in ("spoilt", "low", "mid", "high")
        )
        return f"if({n_non_finite} > 0, double('NaN'), {low} + {mid} * {_SPLIT_BASE}D + {high})"

    sums = [
        f"{build_sum_sql(name, frame)} AS {name}_{frame}"
        for frame in frames
        for name in terms
    ]
    return (
        bars.selectExpr(
            "*",
            *(f"{_split_by_magnitude(sql)} AS _{name}" for name, sql in terms.items()),
        )
        .selectExpr("*", f"struct({running_totals}) AS _totals")
        .selectExpr("*", *totals_before_frame)
        .selectExpr(*(f"`{name}`" for name in bars.columns), *sums)
    )
