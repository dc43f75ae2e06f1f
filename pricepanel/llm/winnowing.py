"""Use winnowing to narrow the search for exact repeats to candidate spans of text.

Each window's anchor is the minimum hash of the shorter n-grams it contains (Schleimer et al.,
2003). Equal windows have equal anchors, so a window whose anchor occurs only once is unique.
Adjacent windows usually share an anchor, and each such run is stored as one row, an anchor span.
This prunes most of a corpus with a small shuffle and no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pricepanel.llm.arrays import (
    changes,
    merge_spans,
    to_struct_lists,
    find_segment_ids,
    find_run_bounds,
)
from pricepanel.llm.corpus import DOC_KEY, map_texts
from pricepanel.operators.bloom import might_contain
from pricepanel.operators.skew import hot_key_salted_join
from pricepanel.sources.storage import materialize

# Maximum number of windows per anchor span, even in highly repetitive text.
_MAX_ANCHOR_SPAN = 4096


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def compute_anchor_spans(
    ngram_hashes: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> pa.Array:
    """Return each text's runs of windows sharing an ``anchor``, as ``[start, end)`` spans.

    ``periodic`` flags spans that may contain the same window more than once.
    """
    min_hashes = _sliding_min(ngram_hashes, window - ngram_size + 1)
    text_starts = offsets[:-1]
    text_stops = offsets[1:] - window + 1
    is_run_start = changes(min_hashes)
    is_run_start[::_MAX_ANCHOR_SPAN] = True
    for bounds in (text_starts, text_stops):
        is_run_start[bounds[(bounds >= 0) & (bounds < len(is_run_start))]] = True
    first, last = find_run_bounds(is_run_start)
    row = find_segment_ids(offsets, first)
    # If two windows in a span are equal, the anchor re-enters the sliding window between them.
    periodic = np.logical_or.reduceat(
        (ngram_hashes[window - ngram_size :] == min_hashes) & ~is_run_start, first
    )
    in_bounds = first < text_stops[row]
    first = first[in_bounds]
    last = last[in_bounds]
    row = row[in_bounds]
    return to_struct_lists(
        np.searchsorted(row, np.arange(len(offsets))),
        anchor=min_hashes[first].view(np.int64),
        start=(first - offsets[row]).astype(np.int32),
        end=(last + window - offsets[row]).astype(np.int32),
        periodic=periodic[in_bounds],
    )


def find_duplicates_and_anchor_spans(
    texts: DataFrame, winnow: Callable[[list[bytes]], tuple[np.ndarray, pa.Array]]
) -> tuple[DataFrame, DataFrame]:
    """Return the exact-duplicate documents and the anchor spans of each distinct text.

    ``winnow`` returns each text's ``length`` and its spans from :func:`compute_anchor_spans`.
    Duplicates include ``first_id``, the smallest id with the same text. Only that document's spans
    are returned, so each text is searched once regardless of how many duplicates it has.
    """

    def fingerprint_texts(chunk: list[bytes], _: pa.RecordBatch) -> dict:
        length, anchor_spans = winnow(chunk)
        return {
            "digest": list(map(xxh3_128_digest, chunk)),
            "length": length,
            "stretches": anchor_spans,
        }

    schema = """digest binary, length int,
        stretches array<struct<anchor: long, start: int, end: int, periodic: boolean>>"""
    fingerprints = map_texts(texts, fingerprint_texts, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    fingerprints = materialize(fingerprints.filter("size(stretches) > 0"), "stretches")
    duplicate_digests = (
        fingerprints.groupBy("digest")
        .agg(F.count("*"), F.min(F.struct("doc_id", "row")), F.max("doc_id"))
        .toDF("digest", "count", "first", "last_id")
        .filter("count > 1")
    )
    matched = hot_key_salted_join(
        fingerprints,
        materialize(duplicate_digests, "digests"),
        ["digest"],
        spread=["row"],
    )
    matched = materialize(
        matched.select(*DOC_KEY, "row", "length", "first", "last_id"), "copies"
    )
    duplicates = matched.filter("first.doc_id < last_id").selectExpr(
        *DOC_KEY, "length", "first.doc_id AS first_id"
    )
    deduped = fingerprints.join(
        matched.filter("row != first.row").select("row"), "row", "anti"
    )
    return duplicates, deduped.select(*DOC_KEY, F.inline("stretches"))


def join_texts(texts: DataFrame, df: DataFrame) -> DataFrame:
    """Join texts to a materialized table with one row per document, prefiltering to cut shuffle."""
    return (
        texts.filter(might_contain(df))
        .repartition(*DOC_KEY)
        .distinct()
        .join(df, DOC_KEY)
    )


def iter_merged_spans(spans: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the merged ``start`` and ``end`` arrays for each list of spans."""
    starts, ends = (spans.values.field(name).to_numpy() for name in ("start", "end"))
    offsets = spans.offsets.to_pylist()
    for first, stop in zip(offsets, offsets[1:]):
        row_spans = starts[first:stop], ends[first:stop]
        yield merge_spans(*row_spans) if stop - first > 1 else row_spans


def gap_slices(starts: np.ndarray, ends: np.ndarray) -> list[slice]:
    """Return slices for the gaps before, between and after sorted spans."""
    return list(map(slice, [0, *ends.tolist()], [*starts.tolist(), None]))
