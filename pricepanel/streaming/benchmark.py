"""Prices in units of the benchmark, regardless of whether the asset or benchmark bar arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators.cleaning import BAR_KEY, latest_per_key
from pricepanel.operators.comovement import BENCHMARK, split_benchmark
from pricepanel.sources.monthly_table import collect_distinct_months
from pricepanel.streaming.bars import CLOSE_SCHEMA, get_newer_deliveries
from pricepanel.streaming.job import MergingJob


class BenchmarkPricesJob(MergingJob):
    """Incrementally joins each non-benchmark bar to the benchmark bar for the same date.

    A stream-stream join is append-only and would match every pair of versions. Instead, each batch
    reprices only the changed bars and the dates on which the benchmark changed, and reads only the
    month partitions that its deliveries fall in.
    """

    def __init__(self, spark: SparkSession, uri: str, benchmark: str = BENCHMARK):
        super().__init__(spark, uri)
        self.benchmark = benchmark
        self.closes = self.table("closes", CLOSE_SCHEMA, BAR_KEY, by_month=True)
        schema = (
            "asset string, date date, close double, benchmark_close double, "
            "price_in_benchmark double"
        )
        self.prices = self.table("prices", schema, BAR_KEY, by_month=True)

    def merge(self, deliveries_df: DataFrame, batch_id: int) -> None:
        stored_df = self.closes.versions(
            batch_id, collect_distinct_months(deliveries_df)
        ).drop("batch_id")
        self.closes.upsert(get_newer_deliveries(stored_df, deliveries_df), batch_id)
        new_benchmark_df, new_bars_df = split_benchmark(
            self.closes.changes(batch_id), self.benchmark
        )
        stored_benchmark_df, stored_bars_df = split_benchmark(stored_df, self.benchmark)
        benchmark_df = latest_per_key(
            new_benchmark_df.unionByName(stored_benchmark_df), BAR_KEY, "load_seq"
        )

        # Both DataFrames are safe to broadcast: each has at most one row per calendar day.
        affected_df = stored_bars_df.join(
            F.broadcast(new_benchmark_df.select("date")), "date", "left_semi"
        )
        to_reprice_df = latest_per_key(
            new_bars_df.unionByName(affected_df), BAR_KEY, "load_seq"
        )
        benchmark_closes_df = F.broadcast(
            benchmark_df.selectExpr("date", "close AS benchmark_close")
        )
        prices_df = to_reprice_df.join(benchmark_closes_df, "date").selectExpr(
            *BAR_KEY,
            "close",
            "benchmark_close",
            "try_divide(close, benchmark_close) AS price_in_benchmark",
        )
        self.prices.upsert(prices_df, batch_id)

    def result(self) -> DataFrame:
        return self.prices.current()
