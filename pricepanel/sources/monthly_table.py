"""Bars stored as plain Snappy Parquet, partitioned by ``year=Y/month=M`` and readable by any SQL engine."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from pricepanel.operators.month_index import MONTH_INDEX_SCHEMA, month_ends
from pricepanel.sources.schemas import FEATURE_SCHEMA
from pricepanel.sources.storage import Location, WorkFolder, join_path, materialize

MONTH_COLUMNS = ["year", "month"]
MAX_FILE_ROWS = 5000

# Readers skip names that start with an underscore, so these can be stored in the table directory.
_MONTH_END_INDEX = "_month_ends"
_PENDING = "_pending"
_READY = "_READY"
_APPLIED = "_APPLIED"
# Each staged file is a single row group of this many rows, so one task reads the whole file.
_PENDING_FILE_ROWS = 1_000_000
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**31 - 1,
    "parquet.block.row.count.limit": 2**31 - 1,
}


def _to_period_keys(months: Iterable[tuple[int, int]]) -> list[int]:
    return [year * 100 + month for year, month in months]


def collect_distinct_months(df: DataFrame) -> list[tuple[int, int]]:
    """Return the sorted distinct ``(year, month)`` pairs of ``date``, which are few enough to collect."""
    months_df = df.selectExpr("year(date)", "month(date)").distinct()
    return sorted(tuple(row) for row in months_df.collect())


class MonthlyTable:
    """A month-partitioned, single-writer table at a path or URI. Defaults to the feature schema."""

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType = FEATURE_SCHEMA,
        max_file_rows: int = MAX_FILE_ROWS,
    ):
        self.spark = spark
        self.uri = str(uri)
        self.schema = schema
        self.max_file_rows = max_file_rows
        self._index = Location(spark, join_path(self.uri, _MONTH_END_INDEX))

    def read(self, months: Iterable[tuple[int, int]] | None = None) -> DataFrame:
        """Read the table in schema column order, optionally filtered to ``months``. May be empty."""
        df = self.spark.read.schema(self.schema).parquet(self.uri)
        if months is not None:
            df = df.filter(F.expr("year * 100 + month").isin(_to_period_keys(months)))
        return df.select(self.schema.names)

    def month_ends(self) -> DataFrame:
        """Return the month-end index (:mod:`pricepanel.operators.month_index`), building it if missing."""
        if not self._has_index():
            self._save_index(month_ends(self.read()))
        return self.spark.read.schema(MONTH_INDEX_SCHEMA).parquet(
            join_path(self._index.uri, "*.parquet")
        )

    def register(self, view_name: str) -> None:
        """Register the table as a temporary view. Filters on year and month prune partitions."""
        self.read().createOrReplaceTempView(view_name)

    def file_report(self) -> DataFrame:
        """Return each month's row count, data file count and maximum rows per file."""
        file_counts_df = (
            self.read().groupBy(*MONTH_COLUMNS, "_metadata.file_name").count()
        )
        return file_counts_df.groupBy(MONTH_COLUMNS).agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(*) AS n_files"),
            F.expr("max(count) AS max_file_rows"),
        )

    def partition_report(self) -> DataFrame:
        """Return :meth:`file_report` plus each month's distinct asset count and date range."""
        stats_df = (
            self.read()
            .groupBy(MONTH_COLUMNS)
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count(DISTINCT asset) AS n_assets"),
                F.expr("min(date) AS first_date"),
                F.expr("max(date) AS last_date"),
            )
        )
        return stats_df.join(self.file_report().drop("n_rows"), MONTH_COLUMNS)

    def overwrite(
        self, df: DataFrame, index: bool = True, rebalance: bool = True
    ) -> None:
        """Overwrite the whole table, including months that are absent from ``df``.

        The ``index`` can be skipped for a table that is queried but never updated. ``rebalance``
        groups rows by month at the cost of a full shuffle. Without it, every partition of ``df``
        may write one small file per month, which matters little if the partitions are large.
        """
        # Rebalancing sends a small month to a single task and splits a large one across many.
        df = df.hint("rebalance", *MONTH_COLUMNS) if rebalance else df
        self._write(df, "overwrite", partitionOverwriteMode="static")
        if index:
            self._save_index(month_ends(self.read()))

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Each file contains rows from a single partition of ``df``."""
        self.finish_interrupted()
        self._write(df, "append")
        self._refresh_index(df)

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions in ``df``, using as few files as the row limit allows.

        ``df`` may be derived from this table. It is fully staged before any partition is modified,
        so an interruption loses no data: :meth:`finish_interrupted` completes the overwrite.
        """
        staging_dir = WorkFolder(self.spark, join_path(self.uri, _PENDING), "months")
        rows_per_file = max(_PENDING_FILE_ROWS, self.max_file_rows)
        self._writer(df).options(
            maxRecordsPerFile=rows_per_file, **_SINGLE_ROW_GROUP_OPTIONS
        ).parquet(staging_dir.uri, mode="append", compression="zstd")
        staging_dir.child(_READY).touch()
        self._apply(staging_dir)
        staging_dir.remove(_READY)

    def finish_interrupted(self) -> None:
        """Complete any interrupted :meth:`replace_months`. Call this before a read-modify-write."""
        staging_root = Location(self.spark, join_path(self.uri, _PENDING))
        for name in set(staging_root.folders_marked(_READY)) - set(
            staging_root.folders_marked(_APPLIED)
        ):
            self._apply(staging_root.child(name))

    def _apply(self, staging_dir: Location) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(staging_dir.uri)
        self._write(
            self._in_full_files(staged_df),
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
        self._refresh_index(staged_df)
        staging_dir.child(_APPLIED).touch()

    def _has_index(self) -> bool:
        return self._index.child(_READY).exists()

    def _save_index(self, index_df: DataFrame) -> None:
        index_df.write.parquet(self._index.uri, mode="overwrite")
        self._index.child(_READY).touch()

    def _refresh_index(self, written_df: DataFrame) -> None:
        if self._has_index():
            months = collect_distinct_months(written_df)
            unchanged_df = self.month_ends().filter(
                ~F.col("period").isin(_to_period_keys(months))
            )
            self._save_index(
                materialize(
                    unchanged_df.union(month_ends(self.read(months))), "month-ends"
                )
            )

    def _in_full_files(self, staged_df: DataFrame) -> DataFrame:
        """Partition staged rows so that each month has at most one file below the row limit.

        A month's rows are contiguous in each staged file, so row indexes and per-file counts can
        number them without a sort. Rows that fill complete files are written by the task that reads
        them, and only the remainder is shuffled. The counts, one per file and month, are broadcast.
        """
        row_limit = self.max_file_rows
        df = staged_df.selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
        )
        cumulative_remainder = F.sum("n_rest").over(
            Window.partitionBy(MONTH_COLUMNS).orderBy("_file")
        )
        offsets_df = (
            df.groupBy(*MONTH_COLUMNS, "_file")
            .agg(
                F.expr(f"count(*) % {row_limit:d} AS n_rest"),
                F.expr("max(_row) + 1 AS end"),
            )
            .withColumn("_shift", cumulative_remainder - F.col("end"))
            .selectExpr(*MONTH_COLUMNS, "_file", "_shift", "end - n_rest AS _rest_from")
        )
        df = df.join(F.broadcast(offsets_df), [*MONTH_COLUMNS, "_file"])
        file_number = F.expr(f"(_row + _shift) div {row_limit:d} AS _number")
        remainder_df = df.filter("_row >= _rest_from").select(
            *self.schema.names, file_number
        )
        full_files_df = df.filter("_row < _rest_from").select(self.schema.names)
        return full_files_df.union(
            remainder_df.repartition(*MONTH_COLUMNS, "_number").drop("_number")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Prices rarely repeat, so dictionary encoding only adds overhead.
        double_columns = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, DoubleType)
        ]
        options = {
            f"parquet.enable.dictionary#{name}": "false" for name in double_columns
        }
        sorted_df = df.select(self.schema.names).sortWithinPartitions(
            *MONTH_COLUMNS, "asset", "date"
        )
        return sorted_df.write.options(**options)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        self._writer(df).options(
            maxRecordsPerFile=self.max_file_rows, **options
        ).parquet(self.uri, mode=mode, partitionBy=MONTH_COLUMNS, compression="snappy")
