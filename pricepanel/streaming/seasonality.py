"""Monthly seasonality, updated incrementally from a stream of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.numeric import basis_points
from pricepanel.functions.statistics import stddev_from_sums
from pricepanel.operators.cleaning import union_panels
from pricepanel.operators.features import RETURN
from pricepanel.streaming.bars import CurrentBarsJob


class MonthlySeasonalityJob(CurrentBarsJob):
    """Publishes mean return, volatility and bar count per calendar month after every batch.

    The state is a histogram of bar counts by month and distinct return. A correction decrements
    the old return's count and increments the new one's, so a corrected outlier of any size leaves
    no floating-point error, unlike with running sums of doubles. The statistics are computed from
    the histogram without scanning the bars.
    """

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        self.tally = self.table(
            "tally", "month int, points double, n bigint", ["month", "points"]
        )
        schema = (
            "month int, mean_return_pct double, volatility_pct double, n_rows bigint"
        )
        self.months = self.table("months", schema, ["month"])

    def merge(self, deliveries: DataFrame, batch_id: int) -> None:
        super().merge(deliveries, batch_id)
        deltas_expr = (
            f"stack(2, {RETURN}, 1, replaced_pct, if(is_new, 0, -1)) AS (r, change)"
        )
        count_deltas = (
            self.bars.changes(batch_id)
            .selectExpr("month(date) AS month", deltas_expr)
            .select("month", basis_points("r").alias("points"), "change")
        )
        counts = (
            union_panels(self.tally.current(before=batch_id), count_deltas)
            .groupBy("month", "points")
            .agg(
                F.expr("sum(coalesce(n, change)) AS n"), F.expr("sum(change) AS change")
            )
        )
        self.tally.upsert(counts.filter("change != 0").drop("change"), batch_id)
        self.months.upsert(
            self._statistics(self.tally.current(before=batch_id + 1)), batch_id
        )

    def result(self) -> DataFrame:
        return self.months.current().orderBy("month")

    @staticmethod
    def _statistics(histogram: DataFrame) -> DataFrame:
        count = F.expr("sum(nvl2(points, n, 0))")
        total = F.expr("sum(n * points)")
        stddev = stddev_from_sums(count, total, F.expr("sum(n * points * points)"))
        return (
            histogram.filter("n > 0")
            .groupBy("month")
            .agg(
                F.round(F.try_divide(total, count) / 100, 2).alias("mean_return_pct"),
                F.round(stddev / 100, 2).alias("volatility_pct"),
                F.sum("n").alias("n_rows"),
            )
        )
