"""Pack document pieces into training sequences with bounded-space online best-fit bin packing.

Implements the algorithm of Csirik and Johnson (2001). Pieces are hash-partitioned into lanes of
bounded size. Each lane streams through its own packer, which tracks only its open sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of sorted runs per lane. Each run is in descending length order, so that bins partly
# filled by long pieces are still open when the short pieces arrive.
_WAVES = 8


class OpenBins:
    """Best-fit packer that keeps at most ``limit`` bins open.

    A bitset indexes free space: bit ``f`` is set if an open bin has exactly ``f`` tokens free.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.n_open = self.n_bins = 0
        self._spaces = 0
        self._bins_with: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest bin that fits it, and return the bin id and offset.

        If no bin fits, open a new one, first closing the fullest if the limit would be exceeded.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(f"A piece of {length} tokens does not fit {self.capacity}")
        if self._spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take_fullest(0)
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        if free_space > length:
            self._bins_with.setdefault(free_space - length, []).append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        candidate_bits = self._spaces >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._spaces ^= 1 << free_space
        self.n_open -= 1
        return bin_id, free_space


def _pack_lanes(
    capacity: int, open_bins: int, n_lanes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_lane = bins = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for lane, length in zip(batch["lane"].to_pylist(), batch["length"].to_pylist()):
            if lane != current_lane:
                current_lane = lane
                bins = OpenBins(capacity, open_bins)
            bin_id, offset = bins.place(length)
            sequence_ids.append(bin_id * n_lanes + lane)
            offsets.append(offset)
        arrays = [
            batch["piece"],
            pa.array(sequence_ids, pa.int64()),
            pa.array(offsets, pa.int64()),
        ]
        yield pa.record_batch(arrays, ["piece", "sequence_id", "offset"])


def estimate_lane_count(docs: DataFrame, docs_per_lane: int = 16_384) -> int:
    """Estimate the lane count. Larger lanes pack more tightly; smaller ones add parallelism."""
    return 1 + docs.count() // docs_per_lane


def pack_pieces(
    pieces: DataFrame, n_lanes: int, capacity: int = 2048, open_bins: int = 1024
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as returned
    by :func:`pricepanel.llm.tokenizing.tokenize_into_pieces`. Other columns pass through, but
    existing ``sequence_id`` and ``offset`` columns are replaced. The processing order is
    deterministic, so input partitioning and task retries do not affect the result. Ties between
    equally full sequences go to the most recently used. Null ids and duplicate rows are packed
    normally.
    """
    input_df = pieces.drop("sequence_id", "offset")
    schema = input_df.select(
        F.struct("*").alias("piece"),
        F.expr("0L AS sequence_id"),
        F.expr("0L AS offset"),
    ).schema
    return (
        input_df.select(
            F.pmod(F.xxhash64("doc_id", "piece"), n_lanes).alias("lane"),
            F.pmod(F.xxhash64("piece", "doc_id"), _WAVES).alias("wave"),
            "length",
            F.struct("*").alias("piece"),
        )
        .repartitionById(n_lanes, F.col("lane").cast("int"))
        .sortWithinPartitions(
            "lane", "wave", F.desc("length"), "piece.doc_id", "piece.piece"
        )
        .mapInArrow(partial(_pack_lanes, capacity, open_bins, n_lanes), schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
