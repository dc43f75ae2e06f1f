"""Assign documents to fixed-capacity shards using best-fit-decreasing bin packing.

A group's shard depends only on its size and its index among groups of that size. Packing therefore
runs on the histogram of group sizes, and Spark joins the placements back to the groups. The result
is identical to that of the sequential algorithm. Only the histogram is collected to the driver: a
corpus of T bytes has at most sqrt(2 T) distinct sizes, regardless of the document count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.corpus import DOC_KEY, to_keyed_texts, restore_doc_id
from pricepanel.llm.search_tree import SearchTree
from pricepanel.operators.skew import salted_join, with_random_index
from pricepanel.sources.storage import materialize

Histogram = Sequence[tuple[int, int]]

# Same-size groups are joined to their placements in blocks of this many to avoid hot join keys.
_BLOCK = 256


class Placement(NamedTuple):
    """Shard assignment for the groups of one size with indices ``first`` through ``last``."""

    group_size: int
    first: int
    last: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Pack (size, count) pairs into shards. A group larger than ``capacity`` gets its own shard."""
    open_shards = SearchTree()
    n_shards = 0
    placements = []
    for size, count in sorted(histogram, reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, shard = open_shards.pop_ceiling((size, 0)) or (
                capacity,
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            # This shard remains the best fit for as long as it has room for a group of this size.
            n_to_place = min(count - n_placed, max(free_space // size, 1))
            placements.append(
                Placement(size, n_placed, n_placed + n_to_place - 1, shard)
            )
            n_placed += n_to_place
            if free_space > n_to_place * size:
                open_shards.add((free_space - n_to_place * size, shard))
    return placements


def _pack_into_shards(histogram: Histogram, n_shards: int) -> list[Placement]:
    """Balance shards by packing at roughly the minimum capacity that needs at most ``n_shards``."""
    bytes_left = sum(size * count for size, count in histogram)
    shards_left = n_shards
    for size, count in sorted(histogram, reverse=True):
        if size * shards_left <= bytes_left:
            break
        bytes_left = bytes_left - size * count
        shards_left = shards_left - count
    target_size = -(-bytes_left // shards_left)
    slack = target_size // 100_000
    while True:
        placements = best_fit_decreasing(histogram, target_size + slack)
        if all(placement.shard < n_shards for placement in placements):
            return placements
        slack += slack // 2 + 1


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, co-locating equal ``group_by`` values.

    Pass either ``capacity`` in bytes, to keep the shard count low, or ``n_shards``, to get that
    many balanced shards (fewer if there are fewer groups). A row's ``size`` is its UTF-8 byte
    length plus one for a separator, and ``text_crc32`` is a checksum for readers. Slots are
    contiguous from 0, in a deterministic pseudo-random order that spreads out duplicates.

    Null and empty values form one group. A group that exceeds the capacity, such as one very long
    text, gets its own shard and is not split. Best-fit ties go to the lowest shard id. Duplicate
    rows each get their own slot. See :mod:`pricepanel.llm.corpus` for other edge cases.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    group_key = F.unhex(
        F.sha2(F.coalesce(F.col(group_by).cast("string"), F.lit("")), 256)
    )
    rows = to_keyed_texts(docs, group_key.alias("group")).selectExpr(
        *DOC_KEY,
        "group",
        "octet_length(text) + 1L AS size",
        "crc32(binary(text)) AS text_crc32",
    )
    rows = materialize(rows, "sizes")
    groups = materialize(
        rows.groupBy("group").agg(F.sum("size").alias("group_size")), "groups"
    )

    counts = groups.groupBy("group_size").count().toArrow()
    histogram = list(zip(counts["group_size"].to_pylist(), counts["count"].to_pylist()))
    plan = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else _pack_into_shards(histogram, n_shards)
    )
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    placements = docs.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(plan, pa.struct(schema)))
    ).withColumn(
        "block", F.expr(f"explode(sequence(first div {_BLOCK}, last div {_BLOCK}))")
    )

    shards = (
        with_random_index(groups, "number", "group_size", by=["group"])
        .withColumn("block", F.expr(f"number div {_BLOCK}"))
        .join(placements, ["group_size", "block"])
        .filter("number BETWEEN first AND last")
        .selectExpr("group", "int(shard) AS shard")
    )
    assignment = materialize(
        salted_join(rows, shards, ["group"], DOC_KEY).drop("group"), "shards"
    )
    return with_random_index(assignment, "slot", "shard", by=DOC_KEY).select(
        restore_doc_id(), "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, uri: str) -> None:
    """Write the texts to a new Parquet table, partitioned by shard and sorted by slot.

    ``assignment`` is the output of :func:`assign_shards`.
    """
    texts = to_keyed_texts(docs).select(
        restore_doc_id().alias("id"),
        F.crc32(F.col("text").cast("binary")).alias("crc"),
        "text",
    )
    (
        assignment.join(
            texts.dropDuplicates(["id", "crc"]),
            F.expr("doc_id <=> id AND text_crc32 = crc"),
        )
        .select("shard", "slot", "doc_id", "text")
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(uri)
    )
