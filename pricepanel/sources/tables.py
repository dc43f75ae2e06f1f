"""The input tables of a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources.schemas import DELIVERY_SCHEMA, text_schema
from pricepanel.sources.storage import join_path

TABLE_SCHEMAS = {
    # All rows delivered by the feeds, including duplicates and corrections.
    "price_bars": DELIVERY_SCHEMA,
    # Incremental deliveries received after those in price_bars.
    "bar_updates": DELIVERY_SCHEMA,
    # An export from a second source, with all columns as strings.
    "export_bars": text_schema("asset", "date", "open", "close", "volume", "adj_close"),
    # An archived download folder and the manifest of files to load from it.
    "price_files": text_schema("file_name", "content"),
    "file_manifest": text_schema("file_name"),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its schema from :data:`TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        join_path(data_dir, f"{table_name}.parquet")
    )
