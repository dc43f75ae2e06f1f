"""Point-in-time return and risk statistics per asset, as of each month end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepanel.operators.cleaning import drop_invalid_bars, latest_per_key

_HISTORY_SCHEMA = """asset string, as_of date, n_bars bigint, last_date date, mean_return_pct double,
    volatility_pct double, n_revised bigint, n_backfilled bigint"""


def _returns_in_basis_points(closes: np.ndarray) -> np.ndarray:
    """Compute daily returns in basis points, skipping those that follow a zero close.

    Rounding matches Spark's ``round`` of the percent return to two decimals.
    """
    has_return = closes[:-1] != 0
    change_pct = np.diff(closes)[has_return] / closes[:-1][has_return] * 100
    floor_bps = np.floor(np.abs(change_pct) * 100)
    return np.copysign(
        floor_bps + (np.abs(change_pct) >= (floor_bps + 0.5) / 100), change_pct
    )


def _replay_deliveries(
    as_of: np.ndarray, dates: np.ndarray, load_seq: np.ndarray, closes: np.ndarray
) -> Iterator[tuple]:
    """Replay one asset's deliveries and yield its statistics after each month.

    Inputs must be sorted by ``as_of``, with unique dates within each ``as_of`` month.
    """
    unique_dates, date_idx = np.unique(dates, return_inverse=True)
    latest_rows = np.full(len(unique_dates), -1)
    max_date_idx = -1
    for month_rows in np.split(
        np.arange(len(as_of)), np.flatnonzero(as_of[1:] != as_of[:-1]) + 1
    ):
        prev_rows = latest_rows[date_idx[month_rows]]
        is_new = prev_rows < 0
        is_latest = is_new | (load_seq[month_rows] > load_seq[prev_rows])
        n_revised = (
            is_latest & ~is_new & (closes[month_rows] != closes[prev_rows])
        ).sum()
        n_backfilled = (is_new & (date_idx[month_rows] < max_date_idx)).sum()
        latest_rows[date_idx[month_rows[is_latest]]] = month_rows[is_latest]
        max_date_idx = max(max_date_idx, date_idx[month_rows].max())

        as_of_closes = closes[latest_rows[latest_rows >= 0]]
        with np.errstate(all="ignore"):
            returns_bps = _returns_in_basis_points(as_of_closes)
            mean = returns_bps.mean() / 100 if len(returns_bps) else None
            stddev = returns_bps.std(ddof=1) / 100 if len(returns_bps) > 1 else None
        coverage = (
            as_of[month_rows[0]].item(),
            len(as_of_closes),
            unique_dates[max_date_idx].item(),
        )
        yield *coverage, mean, stddev, n_revised, n_backfilled


def point_in_time_stats(deliveries: DataFrame) -> DataFrame:
    """Compute statistics per asset and delivery month from bars loaded by month end (``as_of``).

    ``n_revised`` counts the closes corrected that month, and ``n_backfilled`` the dates inserted
    before the latest previously known date. Later deliveries never change an earlier row.
    Duplicates are reduced before the first shuffle, and each asset's months are replayed in place
    rather than exploding its bars into one copy per month.
    """
    schema = StructType.fromDDL(_HISTORY_SCHEMA)
    record_type = pa.struct(to_arrow_schema(schema))

    def replay_assets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (asset, *row)
                for asset, versions in zip(
                    batch["asset"].to_pylist(), batch["versions"]
                )
                for row in _replay_deliveries(
                    *map(np.asarray, versions.values.flatten())
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))

    valid_bars = drop_invalid_bars(deliveries, finite=True).selectExpr(
        "asset", "last_day(date(loaded_at)) AS as_of", "date", "load_seq", "close"
    )
    return (
        latest_per_key(valid_bars, ["asset", "as_of", "date"], "load_seq")
        .groupBy("asset")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(as_of, date, load_seq, close))) AS versions"
            )
        )
        .mapInArrow(replay_assets, schema)
    )
