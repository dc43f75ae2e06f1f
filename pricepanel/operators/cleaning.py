"""Clean and deduplicate raw deliveries into one typed bar per asset and date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from pricepanel.functions.numeric import is_finite
from pricepanel.functions.parsing import parse_cell, normalize_name
from pricepanel.sources.schemas import MEASURES, PRICE_FILE_SCHEMA

BAR_KEY = ["asset", "date"]

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampNTZType)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names, preserving values and column order."""
    return df.toDF(*map(normalize_name, df.columns))


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast ``date`` and any measure columns to their schema types. Invalid values become null."""
    casts = {}
    for field in df.schema:
        if field.name in ("date", *MEASURES):
            target_type = PRICE_FILE_SCHEMA[field.name].dataType
            if isinstance(field.dataType, StringType):
                casts[field.name] = parse_cell(field.name, target_type)
            elif field.dataType != target_type:
                casts[field.name] = F.col(field.name).try_cast(target_type)
    return df.withColumns(casts) if casts else df


def drop_invalid_bars(df: DataFrame, finite: bool = False) -> DataFrame:
    """Drop rows with a null date or close. ``finite`` also drops NaN and infinite closes."""
    valid_df = df.filter("date IS NOT NULL AND close IS NOT NULL")
    return valid_df.filter(is_finite("close")) if finite else valid_df


def latest_per_key(df: DataFrame, key_cols: list[str], *version_cols: str) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Ties must be exact duplicates.

    Both plans deduplicate within each task before the shuffle. The aggregate plan uses hash
    aggregation instead of sorting, but only when all non-key columns are fixed-width.
    """
    value_fields = [field for field in df.schema if field.name not in key_cols]
    value_cols = [f"`{field.name}`" for field in value_fields]
    if len(version_cols) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in value_fields
    ):
        latest_values = (
            F.expr(f"max_by({name}, `{version_cols[0]}`) AS {name}")
            for name in value_cols
        )
        return df.groupBy(key_cols).agg(*latest_values)
    version_window = Window.partitionBy(key_cols).orderBy(*map(F.desc, version_cols))
    ranked = df.withColumn("_age", F.row_number().over(version_window))
    return ranked.filter("_age = 1").select(*key_cols, *value_cols)


def current_bars(deliveries: DataFrame, finite: bool = False) -> DataFrame:
    """Deduplicate by asset and date, keeping the valid delivery with the highest ``load_seq``."""
    return latest_per_key(drop_invalid_bars(deliveries, finite), BAR_KEY, "load_seq")


def bars_after(valid_deliveries: DataFrame, cutoff: Column) -> DataFrame:
    """Return the current bars after ``cutoff``, plus each asset's last bar on or before it.

    The extra bar is needed to compute the first return. An asset's deliveries up to the cutoff
    share one deduplication key, so its full history is never shuffled.
    """
    keyed_deliveries = valid_deliveries.withColumn("slot", F.greatest("date", cutoff))
    return latest_per_key(keyed_deliveries, ["asset", "slot"], "date", "load_seq").drop(
        "slot"
    )


def union_panels(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union panels by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )
