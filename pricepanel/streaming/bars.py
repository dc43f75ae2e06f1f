"""Current bars and daily returns, updated as late and corrected deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators.cleaning import BAR_KEY, current_bars, union_panels
from pricepanel.operators.features import RETURN, with_returns
from pricepanel.operators.month_index import (
    ASSET_MONTH_KEY,
    MONTH_INDEX_SCHEMA,
    select_affected_bars,
    to_period,
    find_affected_months,
)
from pricepanel.operators.series import series_window
from pricepanel.sources.monthly_table import collect_distinct_months
from pricepanel.sources.storage import cached
from pricepanel.streaming.job import MergingJob

CLOSE_SCHEMA = "asset string, date date, load_seq bigint, close double"


def get_newer_deliveries(stored_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return each bar's latest delivery, unless the same or a newer version is already stored."""
    min_date = deliveries_df.select(F.min("date")).scalar()
    old_df = stored_df.filter(F.col("date") >= min_date).alias("old")
    is_stale = (
        "new.asset = old.asset AND new.date = old.date AND new.load_seq <= old.load_seq"
    )
    return (
        current_bars(deliveries_df)
        .alias("new")
        .join(old_df, F.expr(is_stale), "left_anti")
    )


def _changed_bars(versions_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    merged_df = (
        union_panels(
            versions_df.selectExpr("*", "load_seq AS stored_seq"),
            current_bars(deliveries_df),
        )
        .repartition("asset")
        .groupBy(BAR_KEY)
        .agg(
            F.expr("max(load_seq) AS load_seq"),
            F.expr("max_by(close, zeroifnull(load_seq)) AS close"),
            F.expr("bool_or(is_context) AS is_context"),
            F.expr("max(stored_seq) AS stored_seq"),
            F.expr("max_by(prev_close, batch_id) AS stored_prev"),
            F.expr(f"max_by({RETURN}, batch_id) AS replaced_pct"),
        )
    )
    return (
        with_returns(merged_df)
        .withColumn("period", to_period())
        .withColumn(
            "ends_month",
            F.col("period") != F.lead("period", 1, 0).over(series_window()),
        )
        .filter("is_context IS NOT TRUE")
        .filter("NOT (load_seq <=> stored_seq AND prev_close <=> stored_prev)")
        .withColumn("is_new", F.isnull("stored_seq"))
        .drop("is_context", "stored_seq", "stored_prev")
    )


class CurrentBarsJob(MergingJob):
    """Maintains one row per bar with its return. Changing a bar also updates the next bar's return.

    Each batch uses the month-end index to read only the affected months. Each stored row records
    the return it replaced, so downstream jobs can retract the old value.
    """

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        schema = f"{CLOSE_SCHEMA}, prev_close double, {RETURN} double, is_new boolean, replaced_pct double"
        self.bars = self.table("bars", schema, BAR_KEY, by_month=True)
        self.index = self.table("month_ends", MONTH_INDEX_SCHEMA, ASSET_MONTH_KEY)

    def merge(self, deliveries_df: DataFrame, batch_id: int) -> None:
        index_df = self.index.versions(before=batch_id)
        with cached(
            find_affected_months(deliveries_df, index_df, version="batch_id")
        ) as months_df:
            stored_df = self.bars.versions(
                batch_id, collect_distinct_months(months_df.filter("to_read"))
            )
            with cached(
                _changed_bars(select_affected_bars(stored_df, months_df), deliveries_df)
            ) as changed_df:
                self.bars.upsert(changed_df.drop("period", "ends_month"), batch_id)
                month_ends_df = changed_df.filter("ends_month").select(
                    *ASSET_MONTH_KEY, "date", "close"
                )
                self.index.upsert(month_ends_df, batch_id)

    def result(self) -> DataFrame:
        return self.bars.current().drop("is_new", "replaced_pct")
