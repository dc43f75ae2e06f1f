"""Alerts on extreme open-to-close moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.numeric import is_finite, percent_change
from pricepanel.sources.monthly_table import collect_distinct_months
from pricepanel.streaming.job import MergingJob

_ALERT_SCHEMA = "asset string, date date, open double, close double, move_pct double, direction string"
_ALERT_KEY = ["asset", "date", "open", "close"]


class ExtremeMovesJob(MergingJob):
    """Appends one alert per distinct extreme bar, deduplicating redeliveries no matter how late.

    A correction with different prices is re-evaluated, and earlier alerts are retained. The output
    table is the only state: each batch is deduplicated against the stored alerts for its months.
    """

    columns = (*MergingJob.columns, "open")

    def __init__(self, spark: SparkSession, uri: str, threshold_pct: float = 20.0):
        super().__init__(spark, uri)
        self.threshold_pct = threshold_pct
        self.alerts = self.table("alerts", _ALERT_SCHEMA, _ALERT_KEY, by_month=True)

    def merge(self, deliveries_df: DataFrame, batch_id: int) -> None:
        moves_df = (
            deliveries_df.filter(is_finite("open") & (F.col("open") > 0))
            .select(
                *_ALERT_KEY,
                F.round(percent_change("close", "open"), 2).alias("move_pct"),
            )
            .filter(F.abs("move_pct") >= self.threshold_pct)
            .selectExpr("*", "if(move_pct > 0, 'up', 'down') AS direction")
        )
        stored_alerts_df = self.alerts.versions(
            batch_id, collect_distinct_months(moves_df)
        )
        self.alerts.upsert(
            moves_df.distinct().join(stored_alerts_df, _ALERT_KEY, "left_anti"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.versions().drop("batch_id")
