"""Weekly bars that are finalized after a grace period for late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.dates import week_start
from pricepanel.streaming.bars import CLOSE_SCHEMA, get_newer_deliveries
from pricepanel.streaming.job import MergingJob

_WEEK_KEY = ["asset", "week_start"]


class WeeklyBarsJob(MergingJob):
    """Aggregates one bar per asset and week (Sunday to Saturday), storing late rows separately.

    A row is late if it was loaded more than ``grace_days`` after its week ended. Unlike a
    watermark, this rule does not depend on which other rows have arrived. Late rows are written to
    the ``late`` table, once per delivery, and are counted in their week without changing its prices.
    """

    columns = (*MergingJob.columns, "loaded_at")

    def __init__(self, spark: SparkSession, uri: str, grace_days: int = 7):
        super().__init__(spark, uri)
        self.grace_days = grace_days
        self.days = self.table(
            "days", f"{CLOSE_SCHEMA}, week_start date", [*_WEEK_KEY, "date"]
        )
        self.late = self.table(
            "late",
            f"{CLOSE_SCHEMA}, week_start date, loaded_at timestamp_ntz",
            [*_WEEK_KEY, "load_seq"],
        )
        schema = (
            "asset string, week_start date, n_bars int, "
            "first_close double, last_close double, min_close double, max_close double"
        )
        self.weeks = self.table("weeks", schema, _WEEK_KEY)

    def merge(self, deliveries: DataFrame, batch_id: int) -> None:
        batch_df = deliveries.withColumn("week_start", week_start("date"))
        is_late = F.expr("datediff(date(loaded_at), week_start)") >= 7 + self.grace_days
        self.late.upsert(batch_df.filter(is_late).distinct(), batch_id)
        on_time_df = batch_df.filter(~is_late).drop("loaded_at")
        self.days.upsert(
            get_newer_deliveries(self.days.versions(before=batch_id), on_time_df),
            batch_id,
        )

        # Only open weeks can change, so file statistics let the scan skip older batches.
        changed_keys = self.days.changes(batch_id).select(_WEEK_KEY)
        min_week_start = changed_keys.select(F.min("week_start")).scalar()
        weekly_bars = (
            self.days.current(before=batch_id + 1, matching=changed_keys)
            .filter(F.col("week_start") >= min_week_start)
            .groupBy(_WEEK_KEY)
            .agg(
                F.expr("int(count(*)) AS n_bars"),
                F.expr("min_by(close, date) AS first_close"),
                F.expr("max_by(close, date) AS last_close"),
                F.expr("min(close) AS min_close"),
                F.expr("max(close) AS max_close"),
            )
        )
        self.weeks.upsert(weekly_bars, batch_id)

    def result(self) -> DataFrame:
        late_counts = (
            self.late.current().groupBy(_WEEK_KEY).agg(F.count("*").alias("n_late"))
        )
        return (
            self.weeks.current()
            .join(late_counts, _WEEK_KEY, "full")
            .fillna(0, ["n_bars", "n_late"])
        )
