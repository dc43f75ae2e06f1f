"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricepanel.operators.cleaning import drop_invalid_bars
from pricepanel.sources.storage import join_path
from pricepanel.streaming.batch_table import BatchTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one shared directory."""

    # Delivery columns that this job requires from the input feed.
    columns = ("load_seq", "asset", "date", "close")

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_uri = join_path(self.uri, "checkpoint")
        return (
            self.writer(stream)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_uri)
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class MergingJob(StreamJob):
    """A job that merges each micro-batch of valid deliveries into stored tables."""

    @abstractmethod
    def merge(self, deliveries: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, as Spark may replay the last batch on restart."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_deliveries = drop_invalid_bars(stream, finite=True).select(*self.columns)
        return valid_deliveries.writeStream.foreachBatch(self.merge)

    def table(
        self, name: str, schema: str, key_columns: list[str], by_month: bool = False
    ) -> BatchTable:
        return BatchTable(
            self.spark,
            join_path(self.uri, name),
            schema,
            key_columns,
            by_month=by_month,
        )
