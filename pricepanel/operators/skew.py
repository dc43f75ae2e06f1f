"""Skew-resistant joins and prefix sums for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The target size of a hot key's salt buckets is the average rows per task divided by this.
_BUCKETS_PER_TASK = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting by a hash of the ``spread`` columns.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. ``df`` is read twice and should be materialized or cheap to recompute.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread), get_shuffle_partitions(df))
    )
    replicated = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def hot_key_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    size: str = "count",
) -> DataFrame:
    """Join to a materialized lookup table with unique keys and each key's row count in ``size``.

    Only hot keys are salted, each in proportion to its row count, and ``df`` is read once. The hot
    keys are safe to broadcast: there are always fewer than four per shuffle partition.
    """
    total_rows = lookup.agg(F.sum(size)).first()[0] or 0
    bucket_size = 1 + total_rows // (_BUCKETS_PER_TASK * get_shuffle_partitions(df))
    n_salts = F.ceil(F.col(size) / bucket_size).cast("int")
    hot_keys = lookup.filter(F.col(size) > bucket_size).select(
        *on, n_salts.alias("_salt")
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(*spread), "_salt")).cast("int")
    salted = df.join(F.broadcast(hot_keys), list(on), "left").withColumn("_salt", salt)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def hash_range_bucket(df: DataFrame, hash_col: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits, giving a few order-preserving ranges per task."""
    return F.shiftright(hash_col, 62 - get_shuffle_partitions(df).bit_length())


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_col: str,
    range_bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows in each row's group.

    ``range_bucket`` splits a group into buckets and must be non-decreasing in ``order``. Buckets
    are summed in parallel, and only their totals are combined. Neither the group key nor the
    bucket may be null.
    """
    df = df.withColumns({"_range": range_bucket, "_weight": weight})

    def exclusive_sum(window: Window) -> Column:
        inclusive_sum = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return inclusive_sum - F.col("_weight")

    bucket_offsets = (
        df.groupBy(group_col, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            group_col,
            "_range",
            exclusive_sum(Window.partitionBy(group_col).orderBy("_range")).alias(
                "_base"
            ),
        )
    )
    bucket_prefix_sum = exclusive_sum(
        Window.partitionBy(group_col, "_range").orderBy(*order)
    )
    return (
        df.join(bucket_offsets, [group_col, "_range"])
        .withColumn(output_col, F.col("_base") + bucket_prefix_sum)
        .drop("_range", "_weight", "_base")
    )


def with_random_index(
    df: DataFrame, output_col: str, group_col: str, by: Sequence[str]
) -> DataFrame:
    """Add a contiguous zero-based index per group, ordered by a deterministic hash of ``by``."""
    row_hash = F.xxhash64(*by)
    return with_exclusive_prefix_sum(
        df,
        output_col,
        F.lit(1),
        group_col,
        hash_range_bucket(df, row_hash),
        [row_hash, *by],
    )
