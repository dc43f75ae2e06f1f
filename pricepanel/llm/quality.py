"""Quality filters that reject short or repetitive texts and remove per-host boilerplate.

Menus, notices and footers appear as lines shared by many documents from the same host. These lines
are removed, and documents that consist mostly of them are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricepanel.llm.arrays import to_struct_lists, lengths_to_offsets, window_hashes
from pricepanel.llm.corpus import (
    DOC_KEY,
    to_keyed_rows,
    to_keyed_texts,
    map_texts,
    restore_doc_id,
    restore_rows_without_lines,
)
from pricepanel.llm.words import WHITESPACE, Words
from pricepanel.operators.skew import hot_key_salted_join, salted_join
from pricepanel.sources.storage import materialize

_SYMBOLS = b"#*$%&|<>"
_NON_WORD_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_REPEAT_WINDOW = 3
_PAGE_KEY = [*DOC_KEY, "host"]
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    lines array<struct<line_no: int, line_hash: long, line_words: int>>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`quality_report`."""

    # Base rules, evaluated before boilerplate removal.
    min_words: int = 50
    max_repeat_share: float = 0.5
    # A line is boilerplate if its per-host document frequency exceeds both this count and fraction.
    max_line_docs: int = 10
    max_line_share: float = 0.005
    # A document is flagged as depleted if more than this fraction of its words is boilerplate.
    max_removed_share: float = 0.5


def _count_repeat_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    row_idx = words.rows()
    hashes = window_hashes(words.hashes(), _REPEAT_WINDOW)[starts] + row_idx[
        starts
    ].view(np.uint64)
    repeated_starts = starts[pd.Index(hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(row_idx[is_repeated], minlength=len(words.counts))


def _compute_metrics(texts: list[bytes], _: pa.RecordBatch) -> dict:
    nonblank = [
        [(n, line) for n, line in enumerate(t.split(b"\n")) if line.strip()]
        for t in texts
    ]
    normalized = [
        line.decode().lower().encode().translate(_DIGITS_TO_ZERO).split()
        for lines in nonblank
        for _, line in lines
    ]
    line_hashes = np.array(
        [xxh3_64_intdigest(b" ".join(line)) for line in normalized], np.uint64
    )
    words = Words(texts)
    return {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [
            len(lines) - len({line for _, line in lines}) for lines in nonblank
        ],
        "n_repeat_words": _count_repeat_words(words),
        "lines": to_struct_lists(
            lengths_to_offsets(list(map(len, nonblank))),
            line_no=np.array([n for lines in nonblank for n, _ in lines], np.int32),
            line_hash=line_hashes.view(np.int64),
            line_words=np.array(list(map(len, normalized)), np.int32),
        ),
    }


def _host_hash(column: str | Column) -> Column:
    host = F.col(column) if isinstance(column, str) else column
    return F.xxhash64(F.coalesce(host.cast("string"), F.lit(""))).alias("host")


def _find_boilerplate(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``host``, ``line_hash`` and row ``count`` of each boilerplate line."""
    # Count duplicate texts once; otherwise a frequently mirrored page would lose all its lines.
    n_docs = F.count_distinct("text_hash")
    host_counts = metrics.groupBy("host").agg(n_docs.alias("host_docs"))
    frequent_lines = (
        metrics.select(
            *_PAGE_KEY,
            F.explode(F.array_distinct("lines.line_hash")).alias("line_hash"),
        )
        .groupBy("host", "line_hash")
        .agg(n_docs.alias("line_docs"), F.count("*").alias("count"))
        .where(F.col("line_docs") > rules.max_line_docs)
    )
    return (
        salted_join(
            materialize(frequent_lines, "lines"),
            host_counts,
            ["host"],
            spread=["line_hash"],
        )
        .where(F.col("line_docs") > F.col("host_docs") * rules.max_line_share)
        .select("host", "line_hash", "count")
    )


def _evaluate_rules(
    docs: DataFrame, host: str | Column, rules: QualityRules
) -> DataFrame:
    metrics = map_texts(
        to_keyed_texts(docs, _host_hash(host)),
        _compute_metrics,
        _METRICS_SCHEMA,
        keep=_PAGE_KEY,
    )
    metrics = materialize(metrics, "measures")
    lines = metrics.select(*_PAGE_KEY, F.inline("lines"))
    boilerplate = materialize(_find_boilerplate(metrics, rules), "boilerplate")
    removals = (
        hot_key_salted_join(lines, boilerplate, ["host", "line_hash"], spread=DOC_KEY)
        .groupBy(_PAGE_KEY)
        .agg(F.collect_set(F.struct("line_no", "line_words")).alias("removals"))
    )
    n_words = F.col("n_words")
    is_repetitive = F.col("n_repeat_words") > n_words * rules.max_repeat_share
    n_removed_words = F.expr(
        "coalesce(aggregate(removals.line_words, 0L, (a, b) -> a + b), 0)"
    )
    return (
        metrics.drop("lines")
        .join(removals, _PAGE_KEY, "left")
        .withColumns(
            {
                "base_failed": (n_words < rules.min_words) | is_repetitive,
                "removed_lines": F.sort_array("removals.line_no"),
                "n_removed_lines": F.expr("bigint(coalesce(array_size(removals), 0))"),
                "n_removed_words": n_removed_words,
                "depleted": n_removed_words > n_words * rules.max_removed_share,
            }
        )
        .withColumn("kept", F.expr("NOT base_failed AND NOT depleted"))
    )


def quality_report(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in trigrams repeated within the text. ``base_failed`` flags
    texts that are too short or too repetitive. ``n_removed_lines`` and ``n_removed_words`` count
    boilerplate, and ``depleted`` flags texts with too much of it. For boilerplate matching, lines
    are lowercased, whitespace is collapsed and digits are replaced with zero.

    A value exactly at a threshold passes. Null and empty texts fail the base rules. Null and empty
    hosts are treated as one host. Rows with the same text count as one document regardless of id,
    so exact duplicates are left to deduplication. See :mod:`pricepanel.llm.corpus` for other edge
    cases.
    """
    return _evaluate_rules(docs, host, rules).select(
        restore_doc_id(),
        *"n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"n_removed_lines n_removed_words depleted".split(),
    )


def filter_by_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`quality_report`, with boilerplate lines removed."""
    passing_docs = (
        _evaluate_rules(docs, host, rules)
        .where("kept")
        .select(*_PAGE_KEY, "removed_lines")
        .distinct()
    )
    return restore_rows_without_lines(
        to_keyed_rows(docs, _host_hash(host)).join(passing_docs, _PAGE_KEY),
        "removed_lines",
    )
