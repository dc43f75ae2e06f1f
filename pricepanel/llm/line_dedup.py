"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

The algorithm uses only DataFrame operations. A document is a sequence of line ids, and each line
starts a suffix. Prefix doubling (Manber and Myers, 1993) ranks the suffixes by their first 1, 2,
4, ... lines. A suffix's rank is the lowest suffix array index it can still occupy, so suffixes tied
at depth d form an interval of that array with a common prefix of at least d lines.
The earliest suffix in such an interval is the original, and the others are its duplicates. The
deepest interval in which a suffix is a duplicate gives its longest match, and overlapping matches
are merged into the maximal repeated runs that are removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.corpus import (
    DOC_KEY,
    to_keyed_rows,
    to_keyed_texts,
    restore_doc_id,
    restore_rows_without_lines,
)
from pricepanel.operators.skew import (
    hot_key_salted_join,
    hash_range_bucket,
    get_shuffle_partitions,
    with_exclusive_prefix_sum,
)
from pricepanel.sources.storage import materialize


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``line_id``, ``n_chars``, ``line_no`` and ``place`` for lines that occur more than once.

    ``line_no`` is the zero-based index among all lines of a text, and ``place`` is the index among
    its non-blank lines. Unique lines are omitted: they cannot be part of a repeated run and only
    terminate suffixes.
    """
    non_blank_lines_sql = r"""filter(
        transform(split(text, '\n'),
            (line, n) -> (n AS line_no, btrim(line, ' \t\u000B\u000C\r') AS line)),
        l -> l.line != '')"""
    lines = (
        to_keyed_texts(docs)
        .selectExpr(*DOC_KEY, f"posexplode({non_blank_lines_sql}) AS (place, l)")
        .selectExpr(
            *DOC_KEY,
            "place",
            "l.line_no",
            "xxhash64(l.line) AS line_id",
            "length(l.line) AS n_chars",
        )
    )
    lines = materialize(lines, "lines")
    line_key = ["line_id", "n_chars"]
    repeated_keys = materialize(
        lines.groupBy(line_key).count().filter("count > 1"), "line-ids"
    )
    repeated_lines = hot_key_salted_join(
        lines, repeated_keys, line_key, spread=[*DOC_KEY, "place"]
    )
    return repeated_lines.drop("count").dropDuplicates([*DOC_KEY, "place"])


def _refine_ranks(suffixes: DataFrame, range_bucket: Column) -> DataFrame:
    """Split each rank interval by ``next``, and record the ``original`` for suffixes still tied.

    Suffixes with a null ``next`` are already resolved. They pass through because other suffixes may
    still need their rank.
    """
    subintervals = (
        suffixes.filter("next IS NOT NULL")
        .groupBy("rank", "next")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(*DOC_KEY, "place", "line_no")).alias("first"),
        )
    )
    subintervals = with_exclusive_prefix_sum(
        subintervals, "before", F.col("n"), "rank", range_bucket, ["next"]
    )
    # The subintervals are reshuffled for this join, which lets Spark split a skewed interval.
    return suffixes.join(subintervals, ["rank", "next"], "left").selectExpr(
        *DOC_KEY,
        "place",
        "line_no",
        "n_chars",
        "rank + coalesce(before, 0) AS rank",
        "if(n > 1 AND goes_on, first, NULL) AS original",
    )


def _with_next_rank(ranked: DataFrame, step: int) -> DataFrame:
    """Set ``next`` on each tied suffix to the rank ``step`` lines ahead, or -1 if it ends earlier.

    ``goes_on`` is true if the suffix ahead is also tied. Otherwise the current suffix becomes unique
    or ends within the next depth.
    """
    doc_window = Window.partitionBy(DOC_KEY).orderBy("place")
    is_contiguous = F.lead("place", step).over(doc_window) == F.col("place") + step
    next_rank = F.when(is_contiguous, F.lead("rank", step).over(doc_window)).otherwise(
        -1
    )
    return ranked.withColumns(
        {
            "goes_on": is_contiguous
            & F.lead(F.isnotnull("original"), step).over(doc_window),
            "next": F.when(F.col("original").isNotNull(), next_rank),
            "unsettled": F.count("original").over(Window.partitionBy(DOC_KEY)) > 0,
        }
    )


def rank_suffixes(lines: DataFrame, min_lines: int = 1) -> DataFrame:
    """Return each suffix's ``rank`` at each ``depth``, with the ``original`` of each tied interval.

    A suffix's rank at its maximum depth is its suffix array index; identical suffixes share the
    lowest of their indices. A document is excluded from later iterations once all its suffixes are
    resolved. The depths include ``min_lines`` even if it is not a power of two.
    """
    bucket_width = 1 + lines.count() // (4 * get_shuffle_partitions(lines))
    suffixes = lines.selectExpr("*", "0L AS rank", "line_id AS next", "true AS goes_on")
    range_bucket = hash_range_bucket(lines, F.col("next"))
    depth = 1
    ranks_by_depth = []
    while True:
        step = min(depth, min_lines - depth) if depth < min_lines else depth
        ranked = materialize(
            _with_next_rank(_refine_ranks(suffixes, range_bucket), step), "ranks"
        )
        ranks_by_depth.append(ranked.withColumn("depth", F.lit(depth)))
        suffixes = ranked.filter("unsettled")
        if suffixes.isEmpty():
            return reduce(DataFrame.union, ranks_by_depth).drop(
                "goes_on", "next", "unsettled"
            )
        range_bucket = F.expr(f"(next + 1) div {bucket_width}")
        depth = depth + step


def _find_duplicate_runs(ranks: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the ``line_numbers`` of each duplicate run and the ``original`` of its first line."""
    matches = (
        ranks.filter(F.col("original") != F.struct(*DOC_KEY, "place", "line_no"))
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY, "place", "line_no", "n_chars")
        .agg(
            F.max("depth").alias("depth"),
            F.max_by("original", "depth").alias("original"),
        )
    )
    match_end = F.expr(
        f"place + if(depth >= {min_lines:d}, depth, int(n_chars >= {min_chars:d}))"
    )
    doc_window = Window.partitionBy(DOC_KEY).orderBy("place")
    is_run_start = F.col("place") >= F.lag("reach", 1, 0).over(doc_window)
    return (
        matches.withColumn("reach", F.max(match_end).over(doc_window))
        .withColumn("opens_run", is_run_start)
        .withColumn("run", F.count_if("opens_run").over(doc_window))
        .filter("place < reach")
        .groupBy(*DOC_KEY, "run")
        .agg(
            F.collect_list("line_no").alias("line_numbers"),
            F.min_by("original", "place").alias("original"),
        )
    )


def _find_lines_to_remove(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return ``copied_runs`` and the ``deleted`` line numbers for each document with duplicate runs."""
    ranks = rank_suffixes(
        materialize(find_repeated_lines(docs), "repeated-lines"), min_lines
    )
    run_struct = F.struct(
        F.array_min("line_numbers").alias("first_line"),
        F.size("line_numbers").alias("n_lines"),
        restore_doc_id("original.doc_id").alias("source_doc_id"),
        F.col("original.line_no").alias("source_line"),
    )
    return (
        _find_duplicate_runs(ranks, min_lines, min_chars)
        .groupBy(DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(run_struct)).alias("copied_runs"),
            F.flatten(F.collect_list("line_numbers")).alias("deleted"),
        )
    )


def dedup_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 50) -> DataFrame:
    """Return each row's deduplicated ``text``, with ``n_lines``, ``n_removed`` and ``copied_runs``.

    By default, every line with an earlier occurrence is removed, regardless of length. With a larger
    ``min_lines``, a line shorter than ``min_chars`` characters, such as a closing brace, is kept
    unless it is part of a run of ``min_lines`` lines that also occurs earlier. Occurrences are
    ordered by document id, then by text hash for documents sharing an id, then by line number. Each
    entry in ``copied_runs`` gives the run's first line, length and source; overlapping runs are merged.

    Lines are split on line feeds and compared by a 64-bit hash after trimming whitespace.
    Blank lines are preserved and do not break a run. A null text stays null and has no lines.
    See :mod:`pricepanel.llm.corpus` for other edge cases.
    """
    rows = to_keyed_rows(docs.select("doc_id", "text")).join(
        _find_lines_to_remove(docs, min_lines, min_chars), DOC_KEY, "left"
    )
    row_with_stats = F.struct(
        restore_doc_id(),
        "row.text",
        F.expr(
            "bigint(if(row.text != '', size(split(row.text, '\\n')), 0)) AS n_lines"
        ),
        F.expr("bigint(coalesce(array_size(deleted), 0)) AS n_removed"),
        F.coalesce("copied_runs", F.array()).alias("copied_runs"),
    )
    return restore_rows_without_lines(rows.withColumn("row", row_with_stats), "deleted")


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, dropping documents that lose every non-blank line."""
    rows = to_keyed_rows(docs).join(
        _find_lines_to_remove(docs, min_lines, min_chars), DOC_KEY, "left"
    )
    non_blank_count_sql = "regexp_count(row.text, '\\\\S[^\\n]*')"
    return restore_rows_without_lines(
        rows.filter(f"deleted IS NULL OR size(deleted) < {non_blank_count_sql}"),
        "deleted",
    )
