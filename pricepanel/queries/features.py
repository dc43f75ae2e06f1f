"""Cleaning and feature engineering queries: the full pipeline and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators import cleaning, features
from pricepanel.queries.inputs import (
    DAILY_RANGE,
    WITH_RETURNS,
    load_bars,
    load_features,
    load_returns,
    sql_date,
    sql_number,
)
from pricepanel.sources.schemas import FEATURE_SCHEMA
from pricepanel.sources.tables import read_table


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its date parts, labels, previous close, daily return and range."""
    return load_features(spark, data_dir)


FEATURE_TABLE_SQL = f"""{WITH_RETURNS}
SELECT {", ".join(FEATURE_SCHEMA.names[:-2])}, r AS daily_change_pct, {DAILY_RANGE} AS daily_range_pct
FROM returns
"""


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the untyped export's date and numeric columns; unparseable values become null."""
    return cleaning.coerce_types(read_table(spark, data_dir, "export_bars"))


COERCE_TYPES_SQL = f"""
SELECT asset, {sql_date("date")} AS date, {sql_number("open")} AS open,
    {sql_number("close")} AS close, {sql_number("volume")} AS volume, adj_close
FROM export_bars
"""


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw bars and the typed export by column name."""
    raw_bars = read_table(spark, data_dir, "price_bars")
    return cleaning.union_panels(raw_bars, coerce_types(spark, data_dir))


UNION_PANELS_SQL = f"SELECT * FROM price_bars UNION ALL BY NAME {COERCE_TYPES_SQL}"


def drop_invalid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw bars with a null date or close, without deduplicating."""
    return cleaning.drop_invalid_bars(read_table(spark, data_dir, "price_bars"))


DROP_INVALID_BARS_SQL = (
    "SELECT * FROM price_bars WHERE date IS NOT NULL AND close IS NOT NULL"
)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day of week and day of month from each bar's date."""
    calendar_df = features.with_calendar(load_bars(spark, data_dir))
    return calendar_df.select("asset", "date", "year", "month", "day_of_week", "day")


CALENDAR_PARTS_SQL = f"""{WITH_RETURNS}
SELECT asset, date, year, month, day_of_week, day FROM returns
"""


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday number and name for each bar."""
    labelled_df = features.with_labels(calendar_parts(spark, data_dir))
    return labelled_df.select("asset", "date", "day_of_week", "day_name")


WEEKDAY_LABEL_SQL = (
    f"{WITH_RETURNS} SELECT asset, date, day_of_week, day_name FROM returns"
)


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month number and name for each bar."""
    labelled_df = features.with_labels(calendar_parts(spark, data_dir))
    return labelled_df.select("asset", "date", "month", "month_name")


MONTH_LABEL_SQL = f"{WITH_RETURNS} SELECT asset, date, month, month_name FROM returns"


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and the previous close for the same asset."""
    lagged_df = features.with_previous_close(load_bars(spark, data_dir))
    return lagged_df.select("asset", "date", "close", "prev_close")


PREVIOUS_CLOSE_SQL = (
    f"{WITH_RETURNS} SELECT asset, date, close, prev_close FROM returns"
)


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percentage return, which is null for an asset's first bar."""
    return load_returns(spark, data_dir).select(
        "date", "asset", "close", features.RETURN
    )


DAILY_RETURN_SQL = (
    f"{WITH_RETURNS} SELECT date, asset, close, r AS daily_change_pct FROM returns"
)


def defined_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with a non-null daily return."""
    return features.drop_null_returns(daily_return(spark, data_dir))


DEFINED_RETURNS_SQL = f"{DAILY_RETURN_SQL} WHERE r IS NOT NULL"


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low range as a percentage of the low."""
    ranges = features.with_range(load_bars(spark, data_dir))
    return ranges.select("asset", "date", "high", "low", "daily_range_pct")


DAILY_RANGE_SQL = f"""{WITH_RETURNS}
SELECT asset, date, high, low, {DAILY_RANGE} AS daily_range_pct FROM bars
"""
