"""Streaming ingestion of price files from the raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pricepanel.operators.cleaning import drop_invalid_bars
from pricepanel.operators.features import with_calendar
from pricepanel.sources.monthly_table import MONTH_COLUMNS
from pricepanel.sources.price_csv import parse_lines
from pricepanel.sources.raw_folder import RawFolder
from pricepanel.sources.schemas import FEATURE_SCHEMA, PRICE_FILE_SCHEMA
from pricepanel.sources.storage import Location, cached, join_path
from pricepanel.sources.text_blocks import read_lines, with_file_sizes
from pricepanel.streaming.feed import ANY_FILE_AGE, FILES_PER_BATCH
from pricepanel.streaming.job import StreamJob

_INGESTED_SCHEMA = StructType(
    [*PRICE_FILE_SCHEMA, *(FEATURE_SCHEMA[name] for name in ("asset", *MONTH_COLUMNS))]
)
_ARRIVAL_SCHEMA = "file_name string, n_bytes bigint"


class FileIngestJob(StreamJob):
    """Appends the valid rows of each new file, exactly once, to a table partitioned by month.

    The input is a :class:`RawFolder`. Manifest files found there are registered in an arrivals
    table, which is the streaming source, so files outside the manifest are never opened. Files
    must be written atomically: each is read once, as soon as it is non-empty.
    """

    def __init__(
        self, spark: SparkSession, uri: str, files_per_batch: int = FILES_PER_BATCH
    ):
        super().__init__(spark, uri)
        self.files_per_batch = files_per_batch
        self.table_uri = join_path(self.uri, "lines")
        self.arrivals_uri = join_path(self.uri, "arrivals")

    def start(self, folder: RawFolder, every: str | None = None) -> StreamingQuery:
        """Ingest new files, polling at the interval ``every``, or only once if it is not set."""
        if every:
            ticks = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            poll_writer = ticks.writeStream.foreachBatch(
                lambda *_: self.catch_up(folder)
            )
            checkpoint_uri = join_path(self.uri, "ticks")
            return poll_writer.trigger(processingTime=every).start(
                checkpointLocation=checkpoint_uri
            )
        self._enter_arrivals(folder)
        arrivals = (
            self.spark.readStream.schema(_ARRIVAL_SCHEMA)
            .options(maxFileAge=ANY_FILE_AGE, maxFilesPerTrigger=1)
            .parquet(self.arrivals_uri)
        )
        n_tasks = self.spark.sparkContext.defaultParallelism
        return super().start(
            read_lines(arrivals, folder.location, n_tasks, folder.block_bytes)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_bars = with_calendar(drop_invalid_bars(parse_lines(stream))).select(
            _INGESTED_SCHEMA.names
        )
        return (
            valid_bars.hint("rebalance", *MONTH_COLUMNS)
            .writeStream.format("parquet")
            .partitionBy(MONTH_COLUMNS)
            .options(path=self.table_uri, compression="snappy")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_INGESTED_SCHEMA).parquet(self.table_uri)

    def _enter_arrivals(self, folder: RawFolder) -> None:
        """Register new files as arrivals. Safe to interrupt: the next call registers the rest."""
        Location(self.spark, self.arrivals_uri).make_folder()
        registered_files = self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            self.arrivals_uri
        )
        pending_files = folder.manifest.join(registered_files, "file_name", "left_anti")
        with cached(
            with_file_sizes(pending_files, folder.location).filter("n_bytes > 0")
        ) as new_files:
            if new_files.count():
                write_options = {"maxRecordsPerFile": self.files_per_batch}
                writer = new_files.hint("rebalance").write.options(**write_options)
                writer.parquet(self.arrivals_uri, mode="append")
