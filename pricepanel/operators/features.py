"""Calendar and return features used by all downstream analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.dates import DEFAULT_LOCALE, month_label, weekday_label
from pricepanel.functions.numeric import percent_change, round_half_up
from pricepanel.operators.cleaning import (
    coerce_types,
    drop_invalid_bars,
    normalize_columns,
)
from pricepanel.operators.series import series_window
from pricepanel.sources.schemas import FEATURE_SCHEMA

RETURN = "daily_change_pct"


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day_of_week`` (Sunday is 1) and ``day``."""
    return df.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "day_of_week": F.dayofweek("date"),
            "day": F.dayofmonth("date"),
        }
    )


def with_labels(df: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Add localized ``day_name`` and ``month_name`` from ``day_of_week`` and ``month``."""
    return df.withColumns(
        {
            "day_name": weekday_label("day_of_week", locale),
            "month_name": month_label("month", locale),
        }
    )


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Add ``prev_close``, the close of the asset's previous bar, regardless of calendar gaps."""
    return bars.withColumn("prev_close", F.lag("close").over(series_window()))


def with_daily_change(df: DataFrame, scale: int | None = 2) -> DataFrame:
    """Add the percent change from ``prev_close`` to ``close``; null if ``prev_close`` is zero."""
    return df.withColumn(
        RETURN, round_half_up(percent_change("close", "prev_close"), scale)
    )


def with_returns(bars: DataFrame, scale: int | None = 2) -> DataFrame:
    """Add ``prev_close`` and ``daily_change_pct``."""
    return with_daily_change(with_previous_close(bars), scale)


def with_range(df: DataFrame, scale: int | None = 2) -> DataFrame:
    """Add ``daily_range_pct``, the percent change from low to high, if both columns exist."""
    if not {"high", "low"} <= set(df.columns):
        return df
    return df.withColumn(
        "daily_range_pct", round_half_up(percent_change("high", "low"), scale)
    )


def drop_null_returns(returns: DataFrame) -> DataFrame:
    """Drop bars with a null return: each asset's first bar and any bar after a zero close."""
    return returns.filter(f"{RETURN} IS NOT NULL")


def with_row_features(
    df: DataFrame, locale: str = DEFAULT_LOCALE, scale: int | None = 2
) -> DataFrame:
    """Add calendar, label, return and range features to rows that already have ``prev_close``.

    Columns in ``FEATURE_SCHEMA`` come first, in schema order.
    """
    df = with_range(
        with_daily_change(with_labels(with_calendar(df), locale), scale), scale
    )
    columns = df.columns
    schema_cols = [name for name in FEATURE_SCHEMA.names if name in columns]
    return df.select(
        *schema_cols, *(f"`{name}`" for name in columns if name not in schema_cols)
    )


def feature_table(
    panel: DataFrame, locale: str = DEFAULT_LOCALE, scale: int | None = 2
) -> DataFrame:
    """Normalize, cast and clean a panel with one row per asset and date, then add all features.

    Invalid rows are dropped first, so each return is relative to the previous valid close.
    """
    bars = drop_invalid_bars(coerce_types(normalize_columns(panel)))
    return with_row_features(with_previous_close(bars), locale, scale)
