"""A landing table that keeps every delivery, and the job that compacts it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricepanel.functions.dates import month_number
from pricepanel.operators.cleaning import BAR_KEY, drop_invalid_bars, latest_per_key
from pricepanel.operators.features import with_calendar
from pricepanel.sources.monthly_table import MAX_FILE_ROWS, MONTH_COLUMNS, MonthlyTable
from pricepanel.sources.schemas import DELIVERY_SCHEMA, FEATURE_SCHEMA
from pricepanel.sources.storage import materialize

LANDING_SCHEMA = StructType(
    [*DELIVERY_SCHEMA, *(FEATURE_SCHEMA[name] for name in MONTH_COLUMNS)]
)


def landing_table(
    spark: SparkSession, uri: str, max_file_rows: int = MAX_FILE_ROWS
) -> MonthlyTable:
    """Return the landing table for deliveries, partitioned by the month of the bar date."""
    return MonthlyTable(spark, uri, LANDING_SCHEMA, max_file_rows)


def land_deliveries(
    table: MonthlyTable, deliveries: DataFrame, task_rows: int = 500_000
) -> None:
    """Append valid deliveries without deduplicating. Each file holds a single arrival month.

    Each arrival month is written by dedicated tasks, one per ``task_rows`` rows.
    """
    valid_deliveries = with_calendar(
        drop_invalid_bars(deliveries, finite=True)
    ).withColumn("arrival", month_number("loaded_at"))
    allocations, total_tasks = [], 0
    for arrival_month, n_rows in valid_deliveries.groupBy("arrival").count().collect():
        n_tasks = -(-n_rows // task_rows)
        allocations.append((arrival_month, total_tasks, n_tasks))
        total_tasks += n_tasks
    task_ranges = table.spark.createDataFrame(
        allocations, "arrival int, first_task int, tasks int"
    )
    partition_id = F.expr("first_task + pmod(hash(load_seq, source), tasks)")
    table.append(
        valid_deliveries.withColumn("source", F.spark_partition_id())
        .join(F.broadcast(task_ranges), "arrival")
        .repartitionById(max(total_tasks, 1), partition_id)
    )


def compact(table: MonthlyTable) -> DataFrame:
    """Drop superseded deliveries and compact each monthly partition's files in place.

    Partitions that are already compact are not rewritten. An interruption loses no data, and a
    rerun finishes the work. Returns each month's row and file counts before and after compaction,
    as measured in storage.
    """
    table.finish_interrupted()
    bar_counts = (
        table.read()
        .groupBy(MONTH_COLUMNS)
        .agg(F.count_distinct(*BAR_KEY).alias("n_bars"))
    )
    stats_before = materialize(
        table.file_report().join(bar_counts, MONTH_COLUMNS), "before-compaction"
    )
    max_rows = table.max_file_rows
    partitions_to_compact = stats_before.filter(
        f"n_rows > n_bars OR n_files > ceil(n_bars / {max_rows:d}) OR max_file_rows > {max_rows:d}"
    )
    months = partitions_to_compact.select(MONTH_COLUMNS).collect()
    if months:
        table.replace_months(latest_per_key(table.read(months), BAR_KEY, "load_seq"))
    stats_after = table.file_report().selectExpr(
        *MONTH_COLUMNS, "n_rows AS rows_after", "n_files AS files_after"
    )
    return stats_before.join(stats_after, MONTH_COLUMNS).selectExpr(
        *MONTH_COLUMNS,
        "n_rows AS rows_before",
        "rows_after",
        "n_files AS files_before",
        "files_after",
    )
