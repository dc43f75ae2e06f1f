"""Remove every occurrence of long repeated byte strings, using suffix arrays.

Follows the deduplication rule of Lee et al. (2022). Candidate spans are partitioned into small
shards by anchor, so equal strings are usually colocated. Repeats within a shard are found with a
suffix array and its LCP array. The spans of a hot anchor are salted across many shards; their
sorted suffixes are then merged across shards by binary search, in buckets of bounded size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.arrays import (
    changes,
    sliding_uint64_view,
    merge_spans,
    to_struct_lists,
    lengths_to_offsets,
    find_segment_ids,
    concat_ranges,
    find_run_bounds,
    window_hashes,
)
from pricepanel.llm.corpus import (
    DOC_KEY,
    to_keyed_texts,
    map_texts,
    restore_doc_id,
    left_join_sparse,
)
from pricepanel.llm.suffix_array import (
    build_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from pricepanel.llm.winnowing import (
    find_duplicates_and_anchor_spans,
    gap_slices,
    iter_merged_spans,
    compute_anchor_spans,
    join_texts,
)
from pricepanel.operators.bloom import might_contain
from pricepanel.operators.skew import hot_key_salted_join
from pricepanel.sources.storage import materialize

_SPAN_FIELDS = [*DOC_KEY, "start", "end"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
# A merge bucket holds whole strings and needs no suffix sorting, so it can be larger than a shard.
_SHARDS_PER_BUCKET = 8


def _winnow(length: int, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    sizes = np.array(list(map(len, texts)))
    ngram_size = max(length // 2, 9)
    ngram_hashes = window_hashes(
        sliding_uint64_view(b"".join(texts))[:-8].copy(), ngram_size, span=8
    )
    return sizes, compute_anchor_spans(
        ngram_hashes, lengths_to_offsets(sizes), length, ngram_size
    )


def _assign_span_shards(anchor_spans: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a ``shard`` to each candidate span and collect them per document as ``stretches``."""
    anchors = (
        anchor_spans.groupBy("anchor")
        .agg(
            F.expr("sum(1 + int(periodic)) AS n"), F.expr("sum(end - start) AS n_bytes")
        )
        .filter("n > 1")
    )
    anchors = materialize(anchors, "anchors")
    n_shards = 1 + (anchors.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes
    n_salts = F.expr(f"1 + 4 * n_bytes div {shard_bytes}")
    shard = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64(*DOC_KEY, "start"), n_salts)), n_shards
    )
    span = F.struct("start", "end", shard.alias("shard"), (n_salts > 1).alias("spread"))
    candidates = anchor_spans.filter(might_contain(anchors, "anchor"))
    matched = hot_key_salted_join(
        candidates, anchors, ["anchor"], spread=[*DOC_KEY, "start"], size="n"
    )
    return matched.groupBy(DOC_KEY).agg(F.collect_list(span).alias("stretches"))


def _extract_anchor_spans(texts: list[bytes], chunk: pa.RecordBatch) -> dict:
    row = pc.list_parent_indices(chunk["stretches"])
    spans = chunk["stretches"].flatten()
    start, end, shard, is_salted = spans.flatten()
    bounds = zip(row.to_pylist(), start.to_pylist(), end.to_pylist())
    data = [texts[i][span_start:span_end] for i, span_start, span_end in bounds]
    return {
        "row": row,
        "start": start,
        "shard": shard,
        "spread": is_salted,
        "data": data,
    }


def _search_shard(length: int, shard: pa.Table) -> pa.Table:
    """Return a shard's repeated spans and each cross-shard candidate ``string`` in sorted order."""
    # Deduplicate spans before sorting, then weight their suffixes by occurrence count.
    encoded = shard["data"].combine_chunks().dictionary_encode()
    segments = encoded.dictionary.to_pylist()
    segment_by_row = encoded.indices.to_numpy()
    n_copies = np.bincount(segment_by_row)
    rows_by_segment = np.argsort(segment_by_row)
    # A unique separator after each segment stops common prefixes from extending into the next.
    data = b"".join(
        segment + i.to_bytes(4, "little") for i, segment in enumerate(segments)
    )
    sizes = np.array(list(map(len, segments)))
    offsets = lengths_to_offsets(sizes + 4)
    is_valid_start = np.zeros(len(data), bool)
    is_valid_start[concat_ranges(offsets[:-1], sizes - length + 1)] = True

    suffix_array = build_suffix_array(data)
    lcp_interval = np.cumsum(build_lcp_array(data, suffix_array) < length)[
        is_valid_start[suffix_array]
    ]
    suffix_array = suffix_array[is_valid_start[suffix_array]]
    first, last = find_run_bounds(changes(lcp_interval))
    occurrences = np.add.reduceat(np.repeat(n_copies, sizes + 4)[suffix_array], first)

    def to_doc_spans(
        starts: np.ndarray, ends: np.ndarray, n_rows: np.ndarray, **extra_columns
    ) -> pa.Table:
        segment = find_segment_ids(offsets, starts)
        row = rows_by_segment[
            concat_ranges(lengths_to_offsets(n_copies)[segment], n_rows[segment])
        ]
        shift = shard["start"].to_numpy()[row] - offsets[segment_by_row[row]]
        start, end = (
            np.repeat(bound, n_rows[segment]) + shift for bound in (starts, ends)
        )
        keys = {name: shard[name].take(row) for name in [*DOC_KEY, "shard"]}
        return pa.table(keys | {"start": start, "end": end} | extra_columns)

    repeat_starts = np.sort(suffix_array[np.repeat(occurrences > 1, last - first + 1)])
    spans = to_doc_spans(*merge_spans(repeat_starts, repeat_starts + length), n_copies)

    is_salted = np.bincount(segment_by_row, shard["spread"].to_numpy()) > 0
    candidate_ranks = first[np.repeat(is_salted, sizes + 4)[suffix_array[first]]]
    starts = suffix_array[candidate_ranks]
    strings = sliding_window_view(np.frombuffer(data, np.uint8), length)[starts]
    strings = pa.Array.from_buffers(
        pa.binary(length), len(starts), [None, pa.py_buffer(strings)]
    )
    ones = np.ones_like(n_copies)
    strings = strings.cast(pa.binary())
    candidates = to_doc_spans(
        starts, starts + length, ones, rank=candidate_ranks, string=strings
    )
    return pa.concat_tables([candidates, spans], promote_options="default")


def _find_cross_shard_repeats(length: int, bucket: pa.Table) -> pa.Table:
    """Return the spans of the strings in a bucket that occur in more than one shard."""
    bucket = bucket.sort_by([("shard", "ascending"), ("rank", "ascending")])
    strings = np.array(bucket["string"].to_pylist(), f"S{length}")
    shard_starts = np.flatnonzero(changes(bucket["shard"].to_numpy()))
    merged = merge_sorted(strings, np.split(np.arange(len(bucket)), shard_starts[1:]))
    first, last = find_run_bounds(changes(strings[merged]))
    return bucket.select(_SPAN_FIELDS).take(
        merged[np.repeat(last > first, last - first + 1)]
    )


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    duplicates, anchor_spans = find_duplicates_and_anchor_spans(
        texts, partial(_winnow, length)
    )
    sharded_spans = materialize(_assign_span_shards(anchor_spans, shard_bytes), "dealt")
    schema = "start int, shard long, spread boolean, data binary"
    shard_results = (
        map_texts(join_texts(texts, sharded_spans), _extract_anchor_spans, schema)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(length, shard),
            f"{_SPAN_SCHEMA}, shard long, rank long, string binary",
        )
    )
    shard_results = materialize(shard_results, "suffixes")
    candidates = shard_results.filter("rank IS NOT NULL")
    n_buckets = 1 + candidates.count() * length // (_SHARDS_PER_BUCKET * shard_bytes)
    cross_shard_spans = candidates.groupBy(
        F.pmod(F.xxhash64("string"), n_buckets)
    ).applyInArrow(
        lambda bucket: _find_cross_shard_repeats(length, bucket), _SPAN_SCHEMA
    )
    local_spans = shard_results.filter("rank IS NULL").select(_SPAN_FIELDS)
    return local_spans.union(cross_shard_spans).union(
        duplicates.selectExpr(*DOC_KEY, "0", "length")
    )


def _remove_byte_spans(texts: list[bytes], chunk: pa.RecordBatch) -> dict:
    spans = list(iter_merged_spans(chunk["spans"]))
    deduped_texts = [
        b"".join(text[gap] for gap in gap_slices(*doc_spans))
        for text, doc_spans in zip(texts, spans)
    ]
    starts, ends = zip(*spans)
    return {
        "n_bytes": list(map(len, texts)),
        "removed": to_struct_lists(
            lengths_to_offsets(list(map(len, starts))),
            start=np.concatenate(starts),
            end=np.concatenate(ends),
        ),
        "kept": deduped_texts,
    }


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Return each row's ``n_bytes``, the maximal spans ``removed``, and the bytes ``kept``.

    A byte of the UTF-8 encoded text is removed if it is part of a ``length``-byte substring that
    also occurs elsewhere, including at an overlapping position in the same text. All occurrences
    are removed, including the first. Substrings never cross document boundaries and are matched
    against the original input. A removal can split a multibyte character, so ``kept`` is binary.
    ``shard_bytes`` only controls partitioning and never changes the result.

    Null, empty and short texts are kept in full. Duplicate input rows do not count as repeats of
    each other. See :mod:`pricepanel.llm.corpus` for other edge cases.
    """
    if length < 9:
        raise ValueError("Repeats must be at least 9 bytes long")
    texts = to_keyed_texts(docs)
    spans = _find_repeated_spans(texts, length, shard_bytes)
    spans = spans.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return map_texts(
        left_join_sparse(texts, materialize(spans, "spans")),
        _remove_byte_spans,
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        keep=["doc_id"],
    ).withColumn("doc_id", restore_doc_id())
