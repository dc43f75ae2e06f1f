"""Upsert new dates, corrections and new assets into the curated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.dates import DEFAULT_LOCALE
from pricepanel.operators.bloom import might_contain
from pricepanel.operators.cleaning import BAR_KEY, current_bars, union_panels
from pricepanel.operators.features import with_previous_close, with_row_features
from pricepanel.operators.month_index import select_affected_bars, find_affected_months
from pricepanel.sources.monthly_table import MonthlyTable, collect_distinct_months
from pricepanel.sources.schemas import FEATURE_SCHEMA, PRICE_FILE_SCHEMA
from pricepanel.sources.storage import materialize

_BAR_COLUMNS = [*PRICE_FILE_SCHEMA.names, "asset"]


def _candidate_key_filter(bars: DataFrame) -> Column:
    """Build a Bloom filter predicate on the (asset, date) keys of materialized ``bars``.

    False positives are rare and there are no false negatives, so rejected rows can skip the join.
    """
    key_cols = [F.col(name).cast(FEATURE_SCHEMA[name].dataType) for name in BAR_KEY]
    return might_contain(bars, F.struct(*key_cols))


def _get_effective_updates(table: MonthlyTable, updates: DataFrame) -> DataFrame:
    """Return the latest update per key, excluding updates identical to the stored bar."""
    latest_updates = materialize(
        current_bars(updates, finite=True).select(_BAR_COLUMNS), "updates"
    )
    existing = table.read(collect_distinct_months(latest_updates)).filter(
        _candidate_key_filter(latest_updates)
    )
    return latest_updates.subtract(
        existing.join(latest_updates, BAR_KEY, "left_semi").select(_BAR_COLUMNS)
    )


def _recompute_prev_close(table: MonthlyTable, upserts: DataFrame) -> DataFrame:
    """Compute the previous close for upserted bars and for stored bars where it changes."""
    affected_months = materialize(
        find_affected_months(upserts, table.month_ends()), "reach"
    )
    existing = table.read(collect_distinct_months(affected_months.filter("to_read")))
    existing = existing.selectExpr(*BAR_KEY, "close", "prev_close AS stored_prev")
    merged = union_panels(
        select_affected_bars(existing, affected_months).join(
            upserts, BAR_KEY, "left_anti"
        ),
        upserts.selectExpr(*BAR_KEY, "close", "true AS is_new"),
    )
    return (
        with_previous_close(merged)
        .filter(
            "is_new OR (NOT is_context AND prev_close IS DISTINCT FROM stored_prev)"
        )
        .selectExpr(*BAR_KEY, "prev_close AS new_prev", "true AS relinked")
    )


def merge_updates(
    table: MonthlyTable, updates: DataFrame, locale: str = DEFAULT_LOCALE
) -> list[tuple[int, int]]:
    """Upsert deliveries into a feature table and return the months that were rewritten.

    Each update inserts or fully replaces the bar for its asset and date. The next bar's return is
    recomputed, so the result matches a full rebuild. Only the partitions holding the updates and
    those next bars are read, and unchanged partitions are not rewritten. The merge is idempotent:
    reapplying the same updates writes nothing, and a rerun after an interruption completes the
    merge.
    """
    table.finish_interrupted()
    upserts = materialize(_get_effective_updates(table, updates), "new-bars")
    prev_close_updates = materialize(_recompute_prev_close(table, upserts), "links")
    months = collect_distinct_months(prev_close_updates)
    if months:
        existing = table.read(months)
        may_change = _candidate_key_filter(prev_close_updates)
        bars = union_panels(
            existing.filter(may_change).join(upserts, BAR_KEY, "left_anti"), upserts
        )
        prev_close = F.expr("if(relinked, new_prev, prev_close)")
        updated = bars.join(prev_close_updates, BAR_KEY, "left").withColumn(
            "prev_close", prev_close
        )
        merged = union_panels(existing.filter(~may_change), updated)
        table.replace_months(with_row_features(merged, locale))
    return months
