"""Helpers for download folders archived as a table of ``file_name`` and ``content``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.sources.storage import (
    Location,
    is_file_name,
    resolve_executor_filesystem,
)

# Object stores where an object only becomes visible once its upload is complete.
_ATOMIC_UPLOAD_FILESYSTEMS = ("s3", "gcs")


def restore_files(files: DataFrame, uri: str) -> int:
    """Write the archived files unchanged to the folder at ``uri`` and return the file count.

    Executors write in parallel. Each write is atomic and idempotent, so a stream can read the
    folder concurrently and task retries are safe.
    """
    folder = Location(files.sparkSession, uri)
    folder.make_folder()
    absolute_uri = folder.absolute_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_executor_filesystem(absolute_uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if not is_file_name(name):
                    raise ValueError(
                        f"{name!r} is not the name of a file in the folder"
                    )
                final_path = f"{root}/{name}"
                write_path = (
                    final_path
                    if fs.type_name in _ATOMIC_UPLOAD_FILESYSTEMS
                    else f"{root}/.{uuid.uuid4()}"
                )
                with fs.open_output_stream(write_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                if write_path != final_path:
                    fs.move(write_path, final_path)
            yield pa.record_batch({"n": [batch.num_rows]})

    file_counts = files.select("file_name", "content").mapInArrow(
        write_files, "n bigint"
    )
    return file_counts.agg(F.sum("n")).first()[0] or 0


def archived_headers(files: DataFrame) -> DataFrame:
    """Extract each archived file's first non-blank line as ``header``, skipping blank files."""
    header_pattern = r"(?md)^(?=[^\n]*[^\x00-\x20])([^\n]*?)\r?$"
    header = F.regexp_extract("content", header_pattern, 1)
    return files.select("file_name", header.alias("header")).filter("header != ''")
