"""A size-bounded Bloom filter for dropping unmatched rows before a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limit the filter to 2**22 64-bit words (32 MiB).
_MAX_ADDRESS_BITS = 22
# Each key sets four bits in one word, each indexed by a six-bit slice of the key's low bits.
_SHIFTS = (0, 6, 12, 18)


class BloomFilter:
    """A broadcast Bloom filter over a column of 64-bit hashes. Building it scans the input twice.

    There are no false negatives. Beyond about 50 million keys the false positive rate rises, so
    the downstream join processes more unmatched rows but produces the same result.
    """

    def __init__(self, rows: DataFrame, key: Column):
        self._bits = min(rows.count().bit_length() + 1, _MAX_ADDRESS_BITS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _SHIFTS
        )
        nonzero_words = (
            rows.select(key.alias("key"))
            .groupBy(F.shiftrightunsigned("key", 64 - self._bits).alias("address"))
            .agg(F.expr(f"bit_or({mask_sql}) AS word"))
            .toArrow()
        )
        words = np.zeros(1 << self._bits, np.int64)
        words[nonzero_words["address"].to_numpy()] = nonzero_words["word"].to_numpy()
        self._words = rows.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        words = self._words.value[(keys >> (64 - self._bits)).view(np.int64)]
        matches = np.ones_like(words)
        for shift in _SHIFTS:
            matches &= words >> ((keys >> shift) & 63)
        return matches.astype(bool)


def might_contain(df: DataFrame, column: Column | str = "doc_id") -> Column:
    """Build a Bloom filter predicate for membership in ``column`` of a materialized DataFrame.

    The predicate has no false negatives and few false positives. Rows that fail it can be dropped
    before the shuffle for a join with ``df``.
    """
    bloom_filter = BloomFilter(df, F.xxhash64(column))

    @F.arrow_udf("boolean")
    def probe_filter(keys: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.may_hold(keys.to_numpy()))

    # Mark the UDF nondeterministic so Spark does not push the filter to the other side of the join.
    return probe_filter.asNondeterministic()(F.xxhash64(column))
