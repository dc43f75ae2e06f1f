"""Sorting helpers, and distributed ``row_number`` and ``lag`` for groups too large for one task.

A window shuffles each group to a single task. These operators instead sort rows into evenly sized
range partitions, process each independently, and combine the results using a small table of
partition boundaries. The partitions are first materialized to a scratch table because their bounds
are sampled, so recomputing them could partition the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.sources.storage import materialize


def rank_assets(per_asset: DataFrame, metric_col: str) -> DataFrame:
    """Sort per-asset rows by ``metric_col`` descending with nulls last, breaking ties by asset."""
    # A sort evaluates its input twice, first to sample it. Repartitioning beforehand means only
    # the shuffle read is repeated, not the upstream windows over all bars.
    return per_asset.repartition(metric_col, "asset").orderBy(
        F.desc_nulls_last(metric_col), "asset"
    )


def _with_sorted_range_partitions(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize the rows, adding partition ID ``_range`` and sequence number ``_seq``.

    ``_seq`` increases in sort order and is consecutive within each partition.
    """
    # The last sort key lets rows with equal keys be split across partitions.
    sorted_df = df.withColumn("_source", F.spark_partition_id()).orderBy(
        group_col, *order_by, "_source"
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_seq": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.drop("_source").withColumns(id_cols), "sorted")


def with_row_number(
    df: DataFrame, output_col: str, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group. ``group_col`` must not contain nulls."""
    sorted_df = _with_sorted_range_partitions(df, group_col, order_by)
    cumulative_count = F.sum("n").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = (
        sorted_df.groupBy(group_col, "_range")
        .agg(F.count("*").alias("n"), F.max("_seq").alias("last_seq"))
        .select(
            group_col, "_range", (cumulative_count - F.col("last_seq")).alias("_shift")
        )
    )
    return sorted_df.join(offsets, [group_col, "_range"]).select(
        *df.columns, F.expr("_seq + _shift").alias(output_col)
    )


def with_lag(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the previous row's ``value_col`` in each group. ``group_col`` must not contain nulls."""
    sorted_df = _with_sorted_range_partitions(df, group_col, order_by)
    prev_range_value = F.lag("last_value").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    boundaries = (
        sorted_df.groupBy(group_col, "_range")
        .agg(F.max_by(value_col, "_seq").alias("last_value"))
        .select(group_col, "_range", prev_range_value.alias("_carried"))
    )
    range_window = Window.partitionBy(group_col, "_range").orderBy("_seq")
    is_first_row = F.row_number().over(range_window) == 1
    prev_value = F.when(is_first_row, F.col("_carried")).otherwise(
        F.lag(value_col).over(range_window)
    )
    return sorted_df.join(boundaries, [group_col, "_range"]).select(
        *df.columns, prev_value.alias(output_col)
    )
