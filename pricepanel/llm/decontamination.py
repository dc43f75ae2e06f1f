"""Benchmark decontamination using spaced seeds, which tolerate word substitutions.

A seed is the hash of the tokens that a fixed mask selects from a span of text. Training documents
are joined to benchmark items on the seed, and the tokens around each hit are compared. A site is a
seed together with its context tokens. Sites are deduplicated before the comparison, so each is
compared once regardless of how many documents, items or positions in a text share it.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    find_segment_ids,
    concat_ranges,
)
from pricepanel.llm.corpus import (
    DOC_KEY,
    to_keyed_rows,
    to_keyed_texts,
    map_texts,
    restore_doc_id,
    restore_rows,
    left_join_sparse,
)
from pricepanel.llm.words import WHITESPACE, Words
from pricepanel.operators.bloom import BloomFilter
from pricepanel.operators.skew import hot_key_salted_join, salted_join
from pricepanel.sources.storage import materialize

_SEPARATORS = WHITESPACE + string.punctuation.encode()
# No-break space, inverted marks, guillemets, the General Punctuation block, CJK space and stops.
_UNICODE_SEPARATORS = re.compile("[\xa0¡«»¿\u2000-\u206f\u3000-\u3002]")
_HASH_BASE = 0x9E3779B97F4A7C15
_SITE_KEY = ["site", "seed", "lead", "context"]
_SITE_SCHEMA = (
    "site long, seed long, lead int, context array<long>, positions array<long>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as ``window`` consecutive tokens with at most ``substitutions`` mismatches.

    In ``masks``, 1 selects a token and 0 skips it. The masks are rejected unless every such overlap
    leaves at least one of them intact, which guarantees no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "111010011")

    def __post_init__(self) -> None:
        if max(map(len, self.masks)) > self.window:
            raise ValueError("A mask cannot be longer than the window")
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"No mask survives substitutions at {substituted}")


def _tokenize(texts: list[bytes]) -> Words:
    normalized = [
        _UNICODE_SEPARATORS.sub(" ", text.decode().lower()).encode() for text in texts
    ]
    return Words(normalized, _SEPARATORS)


def _compute_seeds(
    words: Words, tokens: np.ndarray, mask_index: int, mask: str
) -> tuple[np.ndarray, ...]:
    """Return the seeds for one mask and the start token index of each."""
    seeds = np.full(max(len(tokens) - len(mask) + 1, 0), mask_index, np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds *= _HASH_BASE
        seeds += tokens[offset : offset + len(seeds)]
    starts = words.window_starts(len(mask))
    return mix64(seeds[starts]).view(np.int64), starts


def _extract_seed_sites(
    overlap: OverlapConfig,
    wanted: BloomFilter | None,
    texts: list[bytes],
    _: pa.RecordBatch,
) -> dict:
    """Return the distinct sites in each text, with the ``positions`` of their seed.

    ``context`` holds the tokens of all windows containing the seed, and ``lead`` is the number of
    context tokens before the seed.
    """
    words = _tokenize(texts)
    tokens, candidates = words.hashes(), []
    for mask_index, mask in enumerate(overlap.masks):
        seeds, starts = _compute_seeds(words, tokens, mask_index, mask)
        selected = wanted.may_hold(seeds) if wanted else slice(None)
        candidates.append(
            (
                seeds[selected],
                starts[selected],
                starts[selected] + len(mask) - overlap.window,
            )
        )

    seeds, starts, earliest_starts = map(np.concatenate, zip(*candidates))
    row_ids = find_segment_ids(words.offsets, starts)
    context_starts = np.maximum(earliest_starts, words.offsets[row_ids])
    context_lengths = (
        np.minimum(starts + overlap.window, words.offsets[row_ids + 1]) - context_starts
    )
    site_hashes = (seeds + starts - context_starts).view(np.uint64)
    for offset in range(context_lengths.max(initial=0)):
        in_context = offset < context_lengths
        site_hashes[in_context] = (
            mix64(site_hashes[in_context]) + tokens[context_starts[in_context] + offset]
        )

    order = np.lexsort((site_hashes, row_ids))
    group_starts = np.flatnonzero(changes(row_ids[order], site_hashes[order]))
    unique_idx = order[group_starts]
    positions = (starts - words.offsets[row_ids])[order]
    context = tokens[
        concat_ranges(context_starts[unique_idx], context_lengths[unique_idx])
    ].view(np.int64)
    return {
        "row": row_ids[unique_idx],
        "site": site_hashes[unique_idx].view(np.int64),
        "seed": seeds[unique_idx],
        "lead": (starts - context_starts)[unique_idx],
        "context": pa.ListArray.from_arrays(
            lengths_to_offsets(context_lengths[unique_idx]), context
        ),
        "positions": pa.ListArray.from_arrays(
            np.append(group_starts, len(order)), positions
        ),
    }


def _build_benchmark_sites(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the distinct benchmark sites, each with the ``item_ids`` that contain it."""
    items = benchmark.selectExpr("item_id", "make_valid_utf8(string(text)) AS text")
    items = items.filter("text IS NOT NULL")
    return (
        map_texts(
            items,
            partial(_extract_seed_sites, overlap, None),
            _SITE_SCHEMA,
            keep=["item_id"],
        )
        .groupBy(
            "seed",
            F.col("lead").alias("item_lead"),
            F.col("context").alias("item_context"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _collect_item_ids() -> Column:
    return F.expr(
        "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
    )


def _match_sites(
    sites: DataFrame, item_sites: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the sites with a window matching a benchmark item, and the extent of those windows."""
    # An item's context is shorter than the window only if the item itself is.
    width = F.least(F.size("item_context"), F.lit(overlap.window))
    max_mismatches = F.when(width < overlap.window, 0).otherwise(overlap.substitutions)
    # Each window is identified by `back`, the number of tokens between its start and the seed.
    matching_windows_sql = """filter(sequence(0, least(lead, item_lead)), back ->
        if(width - back <= least(size(context) - lead, size(item_context) - item_lead),
            size(filter(sequence(-back, width - back - 1),
                n -> context[lead + n] != item_context[item_lead + n])) <= allowed,
            false))"""
    return (
        salted_join(sites, item_sites, ["seed"], spread=["site"])
        .withColumns({"width": width, "allowed": max_mismatches})
        .withColumn("back", F.explode(F.expr(matching_windows_sql)))
        .groupBy("site", "count")
        .agg(
            F.expr("max(back) AS before"),
            F.expr("max(width - back) AS after"),
            _collect_item_ids(),
        )
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matched windows into spans, per site and then per document."""

    def boundary_positions_sql(direction: int) -> str:
        gap = f"abs(position - get(positions, n + {direction}))"
        return (
            f"filter(positions, (position, n) -> ({gap} <= before + after) IS NOT TRUE)"
        )

    span_sql = (
        "(head, tail) -> named_struct('start', head - before, 'end', tail + after)"
    )
    spans = hits.selectExpr(
        *DOC_KEY,
        "item_ids",
        f"inline(zip_with({boundary_positions_sql(-1)}, {boundary_positions_sql(1)}, {span_sql}))",
    )
    doc_window = Window.partitionBy(DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            _collect_item_ids(),
        )
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    item_sites = materialize(_build_benchmark_sites(benchmark, overlap), "item-sites")
    seed_filter = BloomFilter(item_sites, F.col("seed"))
    hits = map_texts(
        to_keyed_texts(docs),
        partial(_extract_seed_sites, overlap, seed_filter),
        _SITE_SCHEMA,
    )
    hits = materialize(hits, "hits")
    matched_sites = materialize(
        _match_sites(hits.groupBy(_SITE_KEY).count(), item_sites, overlap), "sites"
    )
    return _merge_hit_spans(
        hot_key_salted_join(hits, matched_sites, ["site"], spread=DOC_KEY)
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the maximal contaminated token spans ``[start, end)`` and the ``item_ids`` they match.

    Adjacent spans are merged, and duplicate rows yield their spans only once. See
    :func:`contamination_report` for the matching rules.
    """
    return _find_contaminated_spans(docs, benchmark, overlap).select(
        restore_doc_id(), "start", "end", "item_ids"
    )


def _summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    spans = _find_contaminated_spans(docs, benchmark, overlap)
    return spans.groupBy(DOC_KEY).agg(
        F.expr("sum(end - start) AS n_leaked_tokens"), _collect_item_ids()
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag, ``n_leaked_tokens`` and the matched ``item_ids`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tokens are lowercased words, split on
    whitespace and punctuation. An item shorter than the window must match exactly and in full. An
    item shorter than every mask, including a null or empty one, produces no seeds and never matches.
    An item with a null id still flags documents but is not listed; duplicate items count once.
    See :mod:`pricepanel.llm.corpus` for edge cases in the input documents.
    """
    return (
        to_keyed_texts(docs)
        .join(_summarize_contamination(docs, benchmark, overlap), DOC_KEY, "left")
        .select(
            restore_doc_id(),
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("n_leaked_tokens", F.lit(0)).alias("n_leaked_tokens"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated."""
    contaminated = materialize(
        _summarize_contamination(docs, benchmark, overlap).drop("item_ids"), "leaks"
    )
    return restore_rows(
        left_join_sparse(to_keyed_rows(docs), contaminated).filter(
            "n_leaked_tokens IS NULL"
        )
    )
