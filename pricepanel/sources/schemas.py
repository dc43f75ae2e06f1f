"""Explicit schemas, which avoid an extra pass for schema inference and prevent schema drift."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The expected header of a price file, in column order.
PRICE_FILE_HEADER = "SNo,Name,Symbol,Date,High,Low,Open,Close,Volume,Marketcap"

# Cells containing commas are double-quoted, and embedded quotes are escaped by doubling.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# The price, volume and market cap columns of a bar.
MEASURES = ("high", "low", "open", "close", "volume", "marketcap")

PRICE_FILE_SCHEMA = StructType(
    [
        StructField("sno", DoubleType()),
        StructField("name", StringType()),
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        *(StructField(name, DoubleType()) for name in MEASURES),
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("load_seq", LongType()),
        StructField("asset", StringType()),
        *PRICE_FILE_SCHEMA,
        StructField("loaded_at", TimestampNTZType()),
    ]
)

FEATURE_SCHEMA = StructType(
    [
        *PRICE_FILE_SCHEMA,
        StructField("asset", StringType()),
        *(
            StructField(name, IntegerType())
            for name in ("year", "month", "day_of_week", "day")
        ),
        StructField("day_name", StringType()),
        StructField("month_name", StringType()),
        StructField("prev_close", DoubleType()),
        StructField("daily_change_pct", DoubleType()),
        StructField("daily_range_pct", DoubleType()),
    ]
)


def text_schema(*column_names: str) -> StructType:
    """Build a schema of string columns."""
    return StructType([StructField(name, StringType()) for name in column_names])
