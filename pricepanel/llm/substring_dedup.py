"""Deduplicate passages that occur in an earlier document, using fixed-size blocks as anchors.

Reference text is indexed in non-overlapping blocks of half a window, so every window contains one
full block. Every sliding block-sized window probes that index, and each hit is extended word by
word in both directions. The index keeps only the earliest occurrence of a block, so a passage
shared by millions of documents costs one hit per document instead of one per pair. A window that
contains a hit but is not covered by its extension may still duplicate another occurrence. These
few unresolved windows are compared with each other, which makes the result exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.arrays import (
    changes,
    mix64,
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
from pricepanel.llm.winnowing import (
    find_duplicates_and_anchor_spans,
    gap_slices,
    iter_merged_spans,
    compute_anchor_spans,
    join_texts,
)
from pricepanel.llm.words import Words
from pricepanel.operators.bloom import might_contain
from pricepanel.operators.skew import hot_key_salted_join
from pricepanel.sources.storage import materialize

_REPEAT_COLUMNS = [*DOC_KEY, "start", "end", "source_doc_id"]
# Longer passages are split, with overlap, to bound the number of hits collected into one row.
_MAX_PASSAGE_WINDOWS = 8192


def _block_size(window: int) -> int:
    return (window + 1) // 2


def _winnow(window: int, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    words, ngram_size = Words(texts), 1 + window // 3
    return words.counts, compute_anchor_spans(
        window_hashes(words.hashes(), ngram_size), words.offsets, window, ngram_size
    )


def _extract_passages(window: int, texts: list[bytes], chunk: pa.RecordBatch) -> dict:
    passage_bounds = [
        (
            row,
            passage_start,
            min(passage_start + _MAX_PASSAGE_WINDOWS + window - 1, end),
        )
        for row, spans in enumerate(iter_merged_spans(chunk["spans"]))
        for start, end in zip(*spans)
        for passage_start in range(start, end - window + 1, _MAX_PASSAGE_WINDOWS)
    ]
    words, (row, start, end) = Words(texts), np.array(passage_bounds).T
    passages = words.slices(words.offsets[row] + start, words.offsets[row] + end)
    return {"row": row, "origin": start, "text": passages}


def _find_candidate_passages(
    texts: DataFrame, anchor_spans: DataFrame, window: int
) -> DataFrame:
    """Return the ``text`` and word offset (``origin``) of each possibly duplicated ``passage``."""
    anchors = anchor_spans.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS shared"), F.expr("count(*) AS count")
    )
    anchors = materialize(anchors.filter("shared").drop("shared"), "anchors")
    candidates = anchor_spans.filter(might_contain(anchors, "anchor"))
    spans_by_doc = (
        hot_key_salted_join(candidates, anchors, ["anchor"], spread=[*DOC_KEY, "start"])
        .groupBy(DOC_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    with_text = join_texts(texts, materialize(spans_by_doc, "wanted"))
    passages = map_texts(
        with_text, partial(_extract_passages, window), "origin long, text string"
    )
    return materialize(
        passages.withColumn("passage", F.monotonically_increasing_id()), "passages"
    )


def _extract_index_blocks(window: int, texts: list[bytes], _: pa.RecordBatch) -> dict:
    """Return each block with its enclosing windows as ``context``, from ``lead`` words earlier."""
    words = Words(texts)
    block_size = _block_size(window)
    row = np.repeat(np.arange(len(texts)), words.counts // block_size)
    start = words.offsets[row] + block_size * concat_ranges(
        0, words.counts // block_size
    )
    context_start = np.maximum(start + block_size - window, words.offsets[row])
    return {
        "row": row,
        "block": window_hashes(words.hashes(), block_size)[start].view(np.int64),
        "place": start - words.offsets[row],
        "lead": start - context_start,
        "context": words.slices(
            context_start, np.minimum(start + window, words.offsets[row + 1])
        ),
    }


def _extract_probes(window: int, texts: list[bytes], _: pa.RecordBatch) -> dict:
    words = Words(texts)
    block_size = _block_size(window)
    start = words.window_starts(block_size)
    row = words.rows()[start]
    hashes = window_hashes(words.hashes(), block_size)[start].view(np.int64)
    return {"row": row, "block": hashes, "place": start - words.offsets[row]}


def _find_block_hits(passages: DataFrame, window: int) -> DataFrame:
    """Return the indexed blocks found in each passage, with their word offsets (``places``)."""
    schema = "block long, place int, lead int, context binary"
    blocks = map_texts(
        passages,
        partial(_extract_index_blocks, window),
        schema,
        keep=["doc_id", "passage"],
    )
    source = F.struct("doc_id", "passage", "place")
    index = materialize(
        blocks.groupBy("block").agg(F.min(source).alias("source")), "blocks"
    )
    probes = map_texts(
        passages,
        partial(_extract_probes, window),
        "block long, place int",
        keep=["passage"],
    )
    # Materializing the index lets Spark split the probes of a hot block across many tasks.
    hits = (
        probes.join(index, "block")
        .filter("passage != source.passage OR place != source.place")
        .groupBy("passage", "source")
        .agg(F.collect_list("place").alias("places"))
    )
    hits = materialize(hits, "hits")
    # Contexts are the bulk of the data, so filter to blocks with a hit before shuffling them.
    contexts = blocks.select(source.alias("source"), "lead", "context")
    return (
        hits.join(contexts.filter(might_contain(hits, "source")), "source")
        .groupBy("passage")
        .agg(
            F.collect_list(F.struct("source.*", "lead", "context", "places")).alias(
                "hits"
            )
        )
    )


def _match_lengths(
    left: np.ndarray,
    right: np.ndarray,
    starts: list[np.ndarray],
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of start positions, up to ``max_lengths``."""
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        shift = direction * lengths[active]
        active = active[
            left[starts[0][active] + shift] == right[starts[1][active] + shift]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    starts, ends = starts[starts < ends], ends[starts < ends]
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _extend_hits(window: int, texts: list[bytes], chunk: pa.RecordBatch) -> dict:
    """Extend hits into maximal repeats and hash the windows that remain unresolved."""
    hits = chunk["hits"].flatten()
    block_size = _block_size(window)
    hit_idx = pc.list_parent_indices(hits.field("places")).to_numpy()
    row = pc.list_parent_indices(chunk["hits"]).to_numpy()[hit_idx]
    source_id, source_passage, source_pos, lead = (
        hits.field(name).to_numpy()[hit_idx]
        for name in ("doc_id", "passage", "place", "lead")
    )
    words = Words(texts)
    contexts = Words(hits.field("context").to_pylist())
    word_hashes = words.hashes()
    context_hashes = contexts.hashes()
    passage_start = words.offsets[row]
    passage_end = words.offsets[row + 1]
    hit_pos = passage_start + hits.field("places").flatten().to_numpy()
    context_pos = contexts.offsets[hit_idx] + lead
    max_lengths = np.minimum(hit_pos - passage_start, lead)
    start = hit_pos - _match_lengths(
        word_hashes, context_hashes, [hit_pos - 1, context_pos - 1], max_lengths, -1
    )
    max_lengths = np.minimum(passage_end - hit_pos, contexts.counts[hit_idx] - lead)
    end = hit_pos + _match_lengths(
        word_hashes, context_hashes, [hit_pos, context_pos], max_lengths, 1
    )

    first_window = np.maximum(hit_pos + block_size - window, passage_start)
    last_window = np.minimum(hit_pos, passage_end - window)
    needs_check = _coverage_mask(
        len(words), first_window, np.minimum(start, last_window + 1)
    )
    needs_check |= _coverage_mask(
        len(words), np.maximum(end - window + 1, first_window), last_window + 1
    )

    # Hits from the same repeat share an alignment diagonal, and their extensions overlap.
    is_repeat = (end - start >= window) & (source_id < chunk["doc_id"].to_numpy()[row])
    diagonal = (row, source_passage, hit_pos - source_pos)
    order = np.flatnonzero(is_repeat)[
        np.lexsort([key[is_repeat] for key in (hit_pos, *diagonal)])
    ]
    start, end = start[order], end[order]
    is_run_start = changes(*(key[order] for key in diagonal))
    is_run_start[1:] |= start[1:] > end[:-1]
    first, last = find_run_bounds(is_run_start)

    unresolved = np.flatnonzero(
        needs_check & ~_coverage_mask(len(words), start, end - window + 1)
    )
    starts = np.concatenate([start[first], unresolved])
    row = find_segment_ids(words.offsets, starts)
    shift = chunk["origin"].to_numpy()[row] - words.offsets[row]
    is_unresolved = np.arange(len(starts)) >= len(first)
    return {
        "row": row,
        "start": starts + shift,
        "end": np.concatenate([end[last], unresolved + window]) + shift,
        "source_doc_id": pa.array(
            np.append(source_id[order][first], unresolved), mask=is_unresolved
        ),
        "hash": pa.array(
            window_hashes(word_hashes, window)[starts].view(np.int64),
            mask=~is_unresolved,
        ),
        "check": window_hashes(mix64(word_hashes), window)[starts].astype(np.int32),
    }


def find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Find the word spans ``[start, end)`` in keyed texts that also occur in ``source_doc_id``."""
    duplicates, anchor_spans = find_duplicates_and_anchor_spans(
        texts, partial(_winnow, window)
    )
    passages = _find_candidate_passages(texts, anchor_spans, window)
    extended = map_texts(
        passages.join(_find_block_hits(passages, window), "passage"),
        partial(_extend_hits, window),
        "start long, end long, source_doc_id long, hash long, check int",
    )
    extended = materialize(extended, "extended")
    unresolved = extended.filter("hash IS NOT NULL").drop("source_doc_id")
    sources = (
        unresolved.groupBy("hash", "check")
        .agg(F.min("doc_id"), F.max("doc_id"), F.count("*"))
        .toDF("hash", "check", "source_doc_id", "last_id", "count")
        .filter("source_doc_id < last_id")
    )
    return (
        hot_key_salted_join(
            unresolved,
            materialize(sources, "sources"),
            ["hash", "check"],
            spread=DOC_KEY,
        )
        .select(_REPEAT_COLUMNS)
        .union(extended.select(_REPEAT_COLUMNS))
        .union(duplicates.selectExpr(*DOC_KEY, "0", "length", "first_id"))
        .filter("source_doc_id < doc_id")
    )


def _remove_word_spans(texts: list[bytes], chunk: pa.RecordBatch) -> dict:
    n_words, n_removed, deduped_texts = [], [], []
    for text, (starts, ends) in zip(texts, iter_merged_spans(chunk["repeats"])):
        words = text.split()
        n_words.append(len(words))
        n_removed.append((ends - starts).sum())
        deduped_texts.append(
            b" ".join(
                b" ".join(words[gap]) for gap in gap_slices(starts, ends) if words[gap]
            )
        )
    return {"n_words": n_words, "n_removed": n_removed, "text": deduped_texts}


def remove_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return each row's deduplicated ``text`` with ``n_words``, ``n_removed`` and ``repeats``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller id. The first document therefore keeps its passage, and repeats confined to one
    document are preserved. Words are split on ASCII whitespace and compared without normalization;
    windows are matched against the original input. The remaining words are joined with single
    spaces. Repeats from different sources may overlap.

    Null or blank text produces an empty string. Documents with the same id are never deduplicated
    against each other. See :mod:`pricepanel.llm.corpus` for other edge cases.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = to_keyed_texts(docs)
    repeats = F.sort_array(F.collect_set(F.struct("start", "end", "source_doc_id")))
    repeats_by_doc = (
        find_repeats(texts, window).groupBy(DOC_KEY).agg(repeats.alias("repeats"))
    )
    return map_texts(
        left_join_sparse(texts, materialize(repeats_by_doc, "repeats")),
        _remove_word_spans,
        "n_words long, n_removed long, text string",
        keep=["doc_id", "repeats"],
    ).select(
        restore_doc_id(),
        "n_words",
        "n_removed",
        F.coalesce("repeats", F.array()).alias("repeats"),
        "text",
    )
