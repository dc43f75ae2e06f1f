"""Look up and read text files by name on the executors.

Spark's built-in readers are unsuitable for a manifest: they take a folder rather than a DataFrame of
file names, skip names that start with ``_`` or ``.``, and treat a lone carriage return as a line ending.
"""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricepanel.sources.storage import (
    Location,
    is_file_name,
    resolve_executor_filesystem,
)

BLOCK_BYTES = 32 << 20
_READ_BYTES = 4 << 20
# Metadata lookups are I/O-bound, so each task runs this many concurrently.
_MAX_CONCURRENT_LOOKUPS = 16
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)$"
_NON_BLANK_PATTERN = re.compile(rb"[^\x00-\x20]")
_LINE_SCHEMA = (
    "file_name string, block bigint, seq bigint, line string, is_header boolean"
)


def list_files(folder: Location, pattern: str) -> DataFrame:
    """Return the ``file_name`` of each file in a folder that matches a glob pattern (non-recursive)."""
    absolute_uri = folder.absolute_uri()

    def list_matching_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_executor_filesystem(absolute_uri)
        names = (
            info.base_name
            for info in fs.get_file_info(FileSelector(root))
            if info.is_file
        )
        matching_names = pa.array(
            [name for name in names if fnmatchcase(name, pattern)], pa.string()
        )
        yield pa.record_batch({"file_name": matching_names})

    return folder.spark.range(1, numPartitions=1).mapInArrow(
        list_matching_files, "file_name string"
    )


def with_file_sizes(files_df: DataFrame, folder: Location) -> DataFrame:
    """Return each distinct ``file_name`` with its ``n_bytes`` (null if missing), without opening it."""
    absolute_uri = folder.absolute_uri()

    def fetch_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_executor_filesystem(absolute_uri)

        def get_file_size(name: str | None) -> int | None:
            info = (
                fs.get_file_info(f"{root}/{name}")
                if name and is_file_name(name)
                else None
            )
            return info.size if info and info.is_file else None

        with ThreadPoolExecutor(_MAX_CONCURRENT_LOOKUPS) as pool:
            for batch in batches:
                sizes = pool.map(get_file_size, batch["file_name"].to_pylist())
                yield batch.append_column("n_bytes", pa.array(sizes, pa.int64()))

    n_partitions = folder.spark.sparkContext.defaultParallelism
    distinct_df = (
        files_df.select("file_name").repartition(n_partitions, "file_name").distinct()
    )
    return distinct_df.mapInArrow(fetch_file_sizes, "file_name string, n_bytes bigint")


def _read_chunks(fs: FileSystem, path: str, start: int, end: float) -> Iterator[bytes]:
    """Yield large chunks of the complete lines that begin in the byte range ``[start, end)``."""
    stream = fs.open_input_file(path) if start else fs.open_input_stream(path)
    with io.BufferedReader(stream) as file:
        offset = file.seek(start - 1) + len(file.readline()) if start else 0
        while offset < end and (chunk := file.read(min(end - offset, _READ_BYTES))):
            if not chunk.endswith(b"\n"):
                chunk += file.readline()
            yield chunk if offset else chunk.removeprefix(BOM_UTF8)
            offset += len(chunk)


def _read_block_lines(
    fs: FileSystem, root: str, file_name: str, block: int, end: int | None
) -> Iterator[pa.RecordBatch]:
    path, n_lines_read = f"{root}/{file_name}", 0
    header_seen = block > 0 and any(
        map(_NON_BLANK_PATTERN.search, _read_chunks(fs, path, 0, block))
    )
    for chunk in _read_chunks(fs, path, block, end or np.inf):
        lines = (
            chunk.decode(errors="replace")
            .replace("\r\n", "\n")
            .removesuffix("\n")
            .split("\n")
        )
        is_header = np.zeros(len(lines), bool)
        if not header_seen and (first_non_blank := _NON_BLANK_PATTERN.search(chunk)):
            is_header[chunk.count(b"\n", 0, first_non_blank.start())] = header_seen = (
                True
            )
        yield pa.record_batch(
            {
                "file_name": pa.repeat(file_name, len(lines)),
                "block": pa.repeat(block, len(lines)),
                "seq": np.arange(len(lines)) + n_lines_read,
                "line": lines,
                "is_header": is_header,
            }
        )
        n_lines_read += len(lines)


def read_lines(
    files_df: DataFrame,
    folder: Location,
    n_partitions: int,
    block_bytes: int = BLOCK_BYTES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read every ``line``, without its LF or CRLF, from a table or stream of file names and sizes.

    Large uncompressed files are split into blocks and read in parallel. Sort by ``block`` and then
    ``seq``, which starts at 0 in each block, to restore line order. ``is_header`` marks each file's
    first non-blank line. A file's ``extra_columns`` are copied to each of its lines. An unreadable
    file fails the job with an error that includes the file name.
    """
    absolute_uri = folder.absolute_uri()

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_executor_filesystem(absolute_uri)
        for batch in batches:
            for row_idx, block in enumerate(
                batch.drop_columns(extra_columns).to_pylist()
            ):
                try:
                    for lines in _read_block_lines(fs, root, **block):
                        extra_arrays = [
                            batch[name].take(np.full(len(lines), row_idx))
                            for name in extra_columns
                        ]
                        yield pa.record_batch(
                            lines.columns + extra_arrays,
                            [*lines.column_names, *extra_columns],
                        )
                except OSError as error:
                    raise OSError(
                        f"Cannot read {block['file_name']!r}: {error}"
                    ) from error

    is_splittable = ~F.col("file_name").rlike(_COMPRESSED_FILE_PATTERN)
    max_offset = F.when(is_splittable, F.col("n_bytes") - 1).otherwise(0)
    end = F.when(is_splittable, F.col("block") + block_bytes)
    schema = StructType(
        [
            *StructType.fromDDL(_LINE_SCHEMA),
            *(files_df.schema[name] for name in extra_columns),
        ]
    )
    return (
        files_df.filter("n_bytes > 0")
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), max_offset, F.lit(block_bytes)))
        )
        .select("file_name", "block", end.alias("end"), *extra_columns)
        .repartition(n_partitions, "file_name", "block")
        .mapInArrow(read_blocks, schema)
    )
