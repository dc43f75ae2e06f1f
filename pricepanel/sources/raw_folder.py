"""A folder of per-asset CSV files, optionally filtered by a manifest."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.parsing import is_blank
from pricepanel.sources.schemas import CSV_DIALECT, text_schema
from pricepanel.sources.storage import Location, materialize
from pricepanel.sources.text_blocks import (
    BLOCK_BYTES,
    list_files,
    read_lines,
    with_file_sizes,
)

log = logging.getLogger(__name__)

PRICE_FILE_PATTERN = "coin_*.csv"

# Maximum number of files to list in an error message.
MAX_REPORTED_FILES = 20


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out header lines and blank lines."""
    return lines_df.filter(~F.col("is_header") & ~is_blank("line"))


def data_cells(
    lines_df: DataFrame, column_names: list[str], *extra_columns: str
) -> DataFrame:
    """Parse each data line's leading cells as strings, keeping ``file_name`` and ``extra_columns``."""
    cells = F.from_csv("line", text_schema(*column_names).toDDL(), CSV_DIALECT)
    # Without the generator, Spark would copy the expression into each later filter and reparse the line.
    return data_lines(lines_df).select(
        "file_name", *extra_columns, F.inline(F.array(cells))
    )


def log_skipped_files(files_df: DataFrame) -> None:
    """Log each skipped ``file_name`` with its ``status``, followed by the count per status."""
    status_counts = Counter()
    for row in (
        files_df.select("file_name", "status").hint("rebalance").toLocalIterator()
    ):
        log.warning("Skipping %s file %r", row.status, row.file_name)
        status_counts[row.status] += 1
    for status, n_files in sorted(status_counts.items()):
        log.warning("Skipped %d %s files", n_files, status)


class RawFolder:
    """Price files under a path or URI, read in a single pass regardless of file count.

    A manifest lists the exact file names to read, which need not follow any pattern; unlisted files
    are never opened. Without a manifest, every ``coin_*.csv`` is read. The file listing is cached,
    so create a new instance when the files change.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        manifest: DataFrame | Iterable[str] | None = None,
        block_bytes: int = BLOCK_BYTES,
    ):
        self.spark = spark
        self.location = Location(spark, uri)
        self.block_bytes = block_bytes
        if not self.location.exists():
            raise FileNotFoundError(f"The raw folder {uri} does not exist")
        if manifest is None:
            manifest = list_files(self.location, PRICE_FILE_PATTERN)
        elif not isinstance(manifest, DataFrame):
            manifest = spark.createDataFrame(zip(manifest), text_schema("file_name"))
        self.manifest = manifest

    @cached_property
    def files(self) -> DataFrame:
        """Each distinct ``file_name`` to load, with its size in ``n_bytes`` (null for missing files)."""
        return materialize(with_file_sizes(self.manifest, self.location), "files")

    @cached_property
    def n_bytes(self) -> int | None:
        """The total size of the files to load, or None if none of them exist."""
        return self.files.agg(F.sum("n_bytes")).first()[0]

    def lines(self, file_metadata_df: DataFrame | None = None) -> DataFrame:
        """Read all lines of the files with :func:`pricepanel.sources.text_blocks.read_lines`.

        ``file_metadata_df`` has one row per ``file_name``, and its other columns are added to that
        file's lines. Pass it here rather than joining it to the result: Spark estimates the size of
        the lines from the file list, and would broadcast them all.
        """
        files_df, extra_columns = self.files, []
        if file_metadata_df is not None:
            files_df = files_df.join(file_metadata_df, "file_name", "left")
            extra_columns = file_metadata_df.drop("file_name").columns
        parallelism = self.spark.sparkContext.defaultParallelism
        n_partitions = max(parallelism, (self.n_bytes or 0) // BLOCK_BYTES)
        return read_lines(
            files_df, self.location, n_partitions, self.block_bytes, extra_columns
        )

    def require_files(
        self, on_missing: Literal["skip", "fail", "ignore"] = "skip"
    ) -> None:
        """Raise if none of the files exist. Otherwise log a warning for each missing or empty file.

        ``on_missing="fail"`` raises if any file is missing, and ``"ignore"`` suppresses the warnings.
        """
        uri = self.location.uri
        if self.n_bytes is None:
            raise FileNotFoundError(f"None of the expected price files is in {uri}")
        if on_missing == "fail":
            missing = (
                self.files.filter("n_bytes IS NULL")
                .orderBy("file_name")
                .take(MAX_REPORTED_FILES)
            )
            if missing:
                file_names = [row.file_name for row in missing]
                raise FileNotFoundError(f"Listed files are not in {uri}: {file_names}")
        if on_missing != "ignore":
            skipped_df = self.files.filter("zeroifnull(n_bytes) = 0")
            log_skipped_files(
                skipped_df.selectExpr(
                    "*", "nvl2(n_bytes, 'empty', 'missing') AS status"
                )
            )
