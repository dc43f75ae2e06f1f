"""A small asset-month index used to prune reads during incremental updates.

An updated bar depends on the previous close and affects the next bar's return, and either bar can
be years away. The index stores the last bar per asset and month, which provides the close before
any month and identifies the month containing the next bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH_INDEX_SCHEMA = "asset string, period int, date date, close double"
ASSET_MONTH_KEY = ["asset", "period"]


def to_period(date_col: str = "date") -> Column:
    """Convert a date column to a YYYYMM integer, such as 202403."""
    return (F.year(date_col) * 100 + F.month(date_col)).alias("period")


def month_ends(bars: DataFrame) -> DataFrame:
    """Build the index from the ``date`` and ``close`` of the last bar per asset and ``period``."""
    return bars.groupBy("asset", to_period()).agg(
        F.expr("max(date) AS date"), F.expr("max_by(close, date) AS close")
    )


def find_affected_months(
    updates: DataFrame, index: DataFrame, version: str = "date"
) -> DataFrame:
    """Return index rows for the asset-months needed to apply ``updates``.

    Months flagged ``to_read`` contain a bar that may change, and have a ``date`` even if new.
    The others precede an updated month, so only their last bar from the index is needed.
    If the index has several rows for a month, the one with the highest ``version`` is used.
    """
    updated_months = updates.groupBy("asset", to_period()).agg(
        F.max("date").alias("updated")
    )
    indexed_months = index.join(updated_months.select("asset"), "asset", "left_semi")
    by_period = Window.partitionBy("asset").orderBy("period")
    prev_close_updated = F.lag(F.expr("updated >= coalesce(date, updated)")).over(
        by_period
    )
    return (
        indexed_months.unionByName(updated_months, allowMissingColumns=True)
        .repartition("asset")
        .groupBy(ASSET_MONTH_KEY)
        .agg(
            F.expr("max(date) AS date"),
            F.max_by("close", version).alias("close"),
            F.expr("max(updated) AS updated"),
        )
        .withColumn(
            "to_read", F.isnotnull("updated") | prev_close_updated.eqNullSafe(True)
        )
        .withColumn("precedes", F.isnotnull(F.lead("updated").over(by_period)))
        .filter("to_read OR precedes")
        .selectExpr(
            *ASSET_MONTH_KEY, "coalesce(date, updated) AS date", "close", "to_read"
        )
    )


def select_affected_bars(
    stored_bars: DataFrame, affected_months: DataFrame
) -> DataFrame:
    """Select stored bars in ``to_read`` months, plus the preceding bars flagged ``is_context``."""
    month_keys = affected_months.filter("to_read").select(ASSET_MONTH_KEY)
    affected_bars = stored_bars.withColumn("period", to_period()).join(
        month_keys, ASSET_MONTH_KEY, "left_semi"
    )
    context_bars = affected_months.filter("NOT to_read").selectExpr(
        "asset", "date", "close", "true AS is_context"
    )
    return (
        affected_bars.drop("period")
        .withColumn("is_context", F.lit(False))
        .unionByName(context_bars, allowMissingColumns=True)
    )
