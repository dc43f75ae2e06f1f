"""Latest rolling volatility per asset, computed from a stream of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.operators.cleaning import current_bars
from pricepanel.operators.features import RETURN, with_daily_change
from pricepanel.operators.volatility import ROLLING_VOLATILITY
from pricepanel.streaming.job import MergingJob


class LatestVolatilityJob(MergingJob):
    """Upserts the latest bar and rolling volatility of each asset in a micro-batch.

    Bars can be corrected but never deleted, so only an asset's latest ``window + 1`` bars can
    affect the result. They are the job's only state and are stored in the asset's row.
    """

    def __init__(self, spark: SparkSession, uri: str, window: int = 30):
        super().__init__(spark, uri)
        self.window = window
        schema = (
            f"asset string, date date, close double, n_returns int, {ROLLING_VOLATILITY} double, "
            "recent array<struct<date: date, load_seq: bigint, close: double>>"
        )
        self.assets = self.table("assets", schema, ["asset"])

    def merge(self, deliveries: DataFrame, batch_id: int) -> None:
        previous_state = self.assets.current(
            before=batch_id, matching=deliveries.select("asset")
        )
        bars = current_bars(
            previous_state.select("asset", F.inline("recent")).unionByName(deliveries)
        )
        recency_window = Window.partitionBy("asset").orderBy(F.desc("date"))
        recent_bars = (
            bars.withColumn("age", F.row_number().over(recency_window))
            .filter(F.col("age") <= self.window + 1)
            .withColumn("prev_close", F.lead("close").over(recency_window))
        )
        updated_state = (
            with_daily_change(recent_bars)
            .groupBy("asset")
            .agg(
                F.expr("max(date) AS date"),
                F.expr("max_by(close, date) AS close"),
                F.expr(f"int(count({RETURN})) AS n_returns"),
                F.expr(f"round(stddev_samp({RETURN}), 2) AS {ROLLING_VOLATILITY}"),
                F.expr("collect_list(struct(date, load_seq, close)) AS recent"),
            )
        )
        self.assets.upsert(updated_state, batch_id)

    def result(self) -> DataFrame:
        return self.assets.current().drop("recent")
