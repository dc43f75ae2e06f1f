"""Upserts on plain Parquet, for sinks that run once per micro-batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators.cleaning import latest_per_key
from pricepanel.operators.month_index import to_period
from pricepanel.sources.storage import Location, WorkFolder, join_path

Months = Collection[tuple[int, int]]

_COMMITTED = "_COMMITTED"
_CHANGES, _SNAPSHOT = "changes", "snapshot"
_PARTITION = "part"


def _folder_name(batch_id: int, commit_type: str) -> str:
    """Build a folder name that sorts by batch ID, with a batch's snapshot after its changes."""
    return f"{batch_id:010d}-{commit_type}"


class BatchTable:
    """A keyed merge-on-read table to which each micro-batch adds a folder of changed rows.

    The current row for a key is the one with the highest batch ID. Late bars can affect every month,
    so rewriting partitions would copy the whole table on each batch. Instead, a batch writes only
    its changes and never modifies the files it reads. With ``by_month``, each folder is partitioned
    by the month of ``date``, and readers open only the requested months. Every ``snapshot_every``
    batches, the changed partitions are compacted into a snapshot that supersedes their earlier
    versions. At the next snapshot, a running job deletes the superseded folders that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        key: list[str],
        snapshot_every: int = 24,
        by_month: bool = False,
    ):
        self.spark = spark
        self.location = Location(spark, uri)
        self.schema = f"{schema}, batch_id bigint"
        self.key = key
        self.snapshot_every = snapshot_every
        self.by_month = by_month
        self._written: dict[str, WorkFolder] = {}

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. Idempotent for each ``batch_id``."""
        self._commit(df, batch_id, _CHANGES)
        if (batch_id + 1) % self.snapshot_every == 0:
            live_folders = self._live_folders(before=batch_id + 1).items()
            changed_partitions = {
                part: names
                for part, names in live_folders
                if names[-1].endswith(_CHANGES)
            }
            snapshot_df = latest_per_key(
                self._read(changed_partitions), self.key, "batch_id"
            )
            self._commit(snapshot_df, batch_id, _SNAPSHOT)
            self._expire(before=batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        partition_dirs = self.location.nested_names(
            _folder_name(batch_id, _CHANGES), f"{_PARTITION}=*"
        )
        return self._read({part: [name] for name, part in partition_dirs}).drop(
            "batch_id"
        )

    def versions(
        self, before: int | None = None, months: Months | None = None
    ) -> DataFrame:
        """Return rows stored prior to batch ``before`` with their ``batch_id``, including superseded ones."""
        live_folders = self._live_folders(before)
        if months is not None and self.by_month:
            requested_partitions = {
                f"{_PARTITION}={year * 100 + month}" for year, month in months
            }
            live_folders = {
                part: names
                for part, names in live_folders.items()
                if part in requested_partitions
            }
        return self._read(live_folders)

    def current(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        months: Months | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally filtered to the full or partial keys in ``matching``."""
        versions_df = self.versions(before, months)
        if matching is not None:
            versions_df = versions_df.join(
                matching.distinct(), matching.columns, "left_semi"
            )
        return latest_per_key(versions_df, self.key, "batch_id").drop("batch_id")

    def _live_folders(self, before: int | None) -> dict[str, list[str]]:
        """Map each partition to its committed folders, starting from its latest snapshot."""
        committed_names = set(self.location.folders_marked(_COMMITTED))
        if before is not None:
            committed_names = {
                name
                for name in committed_names
                if name < _folder_name(before, _CHANGES)
            }
        live_folders = defaultdict(list)
        for name, part in self.location.nested_names("*", f"{_PARTITION}=*"):
            if name in committed_names:
                live_folders[part] = (
                    [name] if name.endswith(_SNAPSHOT) else [*live_folders[part], name]
                )
        return live_folders

    def _commit(self, df: DataFrame, batch_id: int, commit_type: str) -> None:
        name = _folder_name(batch_id, commit_type)
        folder = self.location.child(name)
        marker = self.location.child(name, _COMMITTED)
        if not folder.exists():
            self._written[name] = WorkFolder(
                self.spark, self.location.uri, name, unique=False
            )
        if not marker.exists():
            partition_expr = to_period() if self.by_month else F.lit("all")
            df = df.withColumns(
                {"batch_id": F.lit(batch_id).cast("bigint"), _PARTITION: partition_expr}
            )
            df = df.hint("rebalance", _PARTITION) if self.by_month else df
            df.write.parquet(folder.uri, mode="overwrite", partitionBy=_PARTITION)
            marker.touch()

    def _expire(self, before: int) -> None:
        """Delete folders written by this run that are no longer needed, even for a batch retry."""
        live_names = set().union(*self._live_folders(before).values())
        for name in self._written.keys() - live_names:
            if name < _folder_name(before, _CHANGES):
                self._written.pop(name).remove(_COMMITTED)

    def _read(self, folders_by_partition: dict[str, list[str]]) -> DataFrame:
        root = self.location.uri
        paths = [
            join_path(root, name, part)
            for part, names in folders_by_partition.items()
            for name in names
        ]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if paths else df.limit(0)
