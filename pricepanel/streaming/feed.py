"""Deliveries as a stream of Parquet files in a feed folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.sources.schemas import DELIVERY_SCHEMA

# By default Spark ignores files over a week older than the newest, which can skip a copied backlog.
ANY_FILE_AGE = "36500d"

# Limit the files per micro-batch so that an interruption during a backlog loses little work.
FILES_PER_BATCH = 10_000


def read_feed(
    spark: SparkSession, uri: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files in a feed folder, oldest first, using the delivery schema."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    return reader.options(
        maxFileAge=ANY_FILE_AGE, maxFilesPerTrigger=files_per_batch
    ).parquet(uri)


def replay(deliveries_df: DataFrame, uri: str, batches: int = 3) -> DataFrame:
    """Write stored deliveries to a feed folder in arrival order and read them back as a stream.

    Use this to backfill a new job from history before it consumes the live feed.
    """
    probabilities = [i / batches for i in range(1, batches)]
    bounds = [
        int(bound)
        for bound in deliveries_df.approxQuantile("load_seq", probabilities, 0.01)
    ]
    for lower, upper in zip([None, *bounds], [*bounds, None]):
        batch_df = (
            deliveries_df
            if lower is None
            else deliveries_df.filter(F.col("load_seq") > lower)
        )
        batch_df = (
            batch_df if upper is None else batch_df.filter(F.col("load_seq") <= upper)
        )
        batch_df.write.parquet(uri, mode="append")
    spark = deliveries_df.sparkSession
    n_files = spark.read.format("binaryFile").load(uri).count()
    return read_feed(spark, uri, math.ceil(n_files / batches))
