"""Path utilities and shared scratch space on the session's configured file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def join_path(root: str, *parts: str) -> str:
    """Append path segments to a plain path or a URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def is_file_name(name: str) -> bool:
    """Return whether ``name`` is a valid file name with no directory component."""
    return (
        name not in ("", ".", "..")
        and not {"/", "\0"} & set(name)
        and len(name.encode()) < 256
    )


class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, *parts: str) -> Location:
        return Location(self.spark, join_path(self.uri, *parts))

    def with_scheme(self) -> str:
        """Return the fully qualified path, including its scheme, for Spark readers and writers."""
        return self._fs.makeQualified(self._path).toString()

    def absolute_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for :func:`resolve_executor_filesystem`."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file."""
        self._fs.create(self._path, True).close()

    def nested_names(
        self, folder_pattern: str, name_pattern: str
    ) -> list[tuple[str, str]]:
        """Return the sorted ``(subfolder, entry name)`` pairs that match the two glob patterns."""
        matches = (
            self._fs.globStatus(self.child(folder_pattern, name_pattern)._path) or []
        )
        return sorted(
            tuple(match.getPath().toString().split("/")[-2:]) for match in matches
        )

    def folders_marked(self, marker: str) -> list[str]:
        """Return the names of the subfolders that contain the given marker file."""
        return [folder for folder, _ in self.nested_names("*", marker)]


class WorkFolder(Location):
    """A newly created working folder. This is the only kind of location that is ever deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, label: str, unique: bool = True
    ):
        name = f"{label}-{uuid.uuid4().hex}" if unique else label
        super().__init__(spark, join_path(parent, name))
        if not unique and self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()

    def remove(self, marker: str) -> None:
        """Delete the marker and then the folder, so a partially deleted folder never looks complete."""
        self._fs.delete(self.child(marker)._path, False)
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def resolve_executor_filesystem(absolute_uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path in a Python task, where Hadoop is unavailable.

    Object store credentials come from the executor's environment.
    """
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", absolute_uri))


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricepanel-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the session's checkpoint directory that is deleted on application exit."""
    folder = WorkFolder(spark, _scratch_root(spark), label)
    folder.remove_on_exit()
    return folder.uri


def save_table(rows: DataFrame, uri: str) -> DataFrame:
    """Overwrite the Parquet table at ``uri`` with ``rows`` and read it back."""
    rows.write.parquet(uri, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(uri)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives downstream
    plans column pruning and accurate size statistics for choosing join strategies.
    """
    return save_table(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk until the context exits. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
