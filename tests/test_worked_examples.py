"""Tests for queries on small tables with hand-calculated expected values."""

import datetime as dt
import math
import statistics
from itertools import accumulate

import pytest

from pricepanel.queries.catalog import QUERIES
from tests.helpers import INF, NAN, assert_rows, day, rows
from tests.made_up import write_tables

# Day 0 is Friday, 1 January 2021.
FEBRUARY = 31
MARCH = 59
APRIL = 90
NEXT_YEAR = 365


def make_bar(asset, day_offset, close, delay=1, **overrides):
    loaded_at = dt.datetime.combine(day(day_offset or 0), dt.time()) + dt.timedelta(
        days=delay
    )
    date = None if day_offset is None else day(day_offset)
    return {
        "asset": asset,
        "date": date,
        "close": close,
        "loaded_at": loaded_at,
        **overrides,
    }


def make_series(asset, closes, start=0):
    daily_closes = (
        closes.items() if isinstance(closes, dict) else enumerate(closes, start)
    )
    return [make_bar(asset, day_offset, close) for day_offset, close in daily_closes]


def make_series_from_returns(asset, returns, start=0):
    """Build bars by compounding percentage returns from a close of 100 on day ``start``."""
    return make_series(
        asset, accumulate(returns, lambda c, r: c * (1 + r / 100), initial=100), start
    )


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, bars, **tables):
        sequenced_bars = [{"load_seq": 100 + n, **row} for n, row in enumerate(bars)]
        return QUERIES[name](
            spark, write_tables(tmp_path, price_bars=sequenced_bars, **tables)
        )

    return run_query


def assert_table_rows(df, *expected):
    double_mask = [dtype == "double" for _, dtype in df.dtypes]
    typed_rows = [
        tuple(
            float(v) if is_double and v is not None else v
            for v, is_double in zip(row, double_mask)
        )
        for row in expected
    ]
    assert_rows(rows(df), typed_rows)


def test_bar_quality_report(query):
    bars = [
        make_bar("A", 0, 5, high=5, low=5, volume=0, delay=1.9),
        make_bar("A", None, NAN, high=6, low=4, volume=NAN, delay=9),
        make_bar("A", 2, 5, high=3, low=4, open=0, volume=-1),
        make_bar("A", 3, 7, high=6, low=4, volume=1, delay=2),
    ]
    assert_table_rows(query("bar_quality_report", bars), ("A", 4, 1, 1, 1, 1, 1, 2, 1))


def test_repeated_bar_audit(query):
    bars = [make_bar("A", 0, 12, load_seq=9), *[make_bar("A", 0, 10, load_seq=1)] * 2]
    bars += [
        make_bar("A", 1, 0),
        make_bar("A", 1, 3),
        make_bar("A", 2, 3),
        make_bar("A", 2, INF),
    ]
    assert_table_rows(
        query("repeated_bar_audit", bars),
        ("A", day(0), 3, 2, 2, 10, 12, 20),
        ("A", day(1), 2, 2, 2, 0, 3, None),
    )


def test_calendar_gaps(query):
    gaps_df = query("calendar_gaps", make_series("A", {0: 10, 1: 8, 3: 0, 7: 5}))
    assert_table_rows(
        gaps_df, ("A", day(2), day(2), 1, -100), ("A", day(4), day(6), 3, None)
    )


def test_fill_calendar_gaps(query):
    assert_table_rows(
        query(
            "fill_calendar_gaps", [make_bar("A", 0, 10), make_bar("A", 2, 12, volume=7)]
        ),
        ("A", day(0), day(0), 10, None, False),
        ("A", day(1), day(0), 10, 0, True),
        ("A", day(2), day(2), 12, 7, False),
    )


def test_source_reconciliation(query):
    closes = [(0, " 1.001e3 "), (1, "1000"), (1, "1001.5"), (2, "$1000"), (9, "1")]
    export_bars = [
        {"asset": "A", "date": f"{day(n)} 23:59:59", "close": close}
        for n, close in closes
    ]
    bars = make_series("A", [1000] * 3) + make_series("B", [1])
    result_df = query("source_reconciliation", bars, export_bars=export_bars)
    assert_table_rows(result_df, ("A", 1, 1, 1, 1, 1.5), ("B", 0, 0, 0, 1, None))


def test_price_spikes(query):
    spikes_df = query(
        "price_spikes", make_series("A", [10, 20, 10, 10, 21, 10, 10, 4, 10, 50])
    )
    assert_table_rows(spikes_df, ("A", day(4), 10, 21, 10), ("A", day(7), 10, 4, 10))


def test_stale_price_runs(query):
    runs_df = query("stale_price_runs", make_series("A", [1] * 4 + [2] * 5 + [1]))
    assert_table_rows(runs_df, ("A", day(4), 2, day(8), 5))


def test_ticker_history(query):
    bars = [
        make_bar("A", 2 * n, 1, symbol=s)
        for n, s in enumerate(["X", None, "X", "Y", "X"])
    ]
    assert_table_rows(
        query("ticker_history", bars),
        ("A", "X", day(0), day(5)),
        ("A", "Y", day(6), day(7)),
        ("A", "X", day(8), None),
    )


def test_monthly_bars(query):
    bars = [
        make_bar("A", 0, 5, high=9, low=0, volume=3, marketcap=50),
        make_bar("A", 30, 6, open=5, high=INF, low=2, volume=-1, marketcap=NAN),
        make_bar("A", FEBRUARY, 7, open=6),
    ]
    assert_table_rows(
        query("monthly_bars", bars),
        ("A", 2021, 1, 2, None, 9, 0, 6, 3, 50),
        ("A", 2021, 2, 1, 6, None, None, 7, None, None),
    )


def test_monthly_return_matrix(query):
    bars = make_series("A", {-9: 10, 0: 99, 20: 15, FEBRUARY: 12, APRIL: 24})
    matrix_df = query("monthly_return_matrix", bars)
    assert_table_rows(
        matrix_df, ("A", 2020, *[None] * 12), ("A", 2021, 50, -20, *[None] * 10)
    )


def test_seasonality_cube(query):
    bars = make_series("A", {0: 100, 7: 110}) + make_series(
        "B", {0: 100, 7: 130, 8: 104}
    )
    weekday_stats = {
        0: (5, 2, 20 / 3, math.sqrt(1900 / 3)),
        6: (4, 2, 20, 200**0.5),
        7: (1, 1, -20, None),
    }
    expected = [
        (y, m, d, *stats)
        for y in (0, 2021)
        for m in (0, 1)
        for d, stats in weekday_stats.items()
    ]
    assert_table_rows(query("seasonality_cube", bars), *expected)


def test_seasonality_significance(query):
    # Market returns are 1% and 3% at the end of January, and 5% and 9% in February.
    bars = make_series_from_returns(
        "A", [1, 3, 5, 8], start=28
    ) + make_series_from_returns("B", [10], start=FEBRUARY)
    result_df = query("seasonality_significance", bars)
    assert_table_rows(
        result_df.filter("dimension = 'month' OR period = 30"),
        ("month", 1, 2, 2, 7, -math.sqrt(5)),
        ("month", 2, 2, 7, 2, math.sqrt(5)),
        ("day", 30, 1, 1, 17 / 3, None),
    )


def test_excess_return_seasonality(query):
    bars = (
        make_series_from_returns("Bitcoin", [1, 2, 3])
        + make_series_from_returns("A", [1, 4, 7, 50])
        + make_series_from_returns("B", [-9])
    )
    assert_table_rows(query("excess_return_seasonality", bars), (1, 4, 2, -1, -4, 0.5))


def test_seasonal_walk_forward_requires_20_prior_returns(query):
    bars = []
    for asset, n_prior in (("A", 20), ("B", 19)):
        bars += make_series(asset, [100] * n_prior + [110]) + make_series(
            asset, {NEXT_YEAR: 99}
        )
    assert_table_rows(
        query("seasonal_walk_forward", bars), ("A", 2022, 1, 20, 0.5, -10, True, False)
    )


def test_seasonal_backtest_handles_zero_close(query):
    bars = make_series("A", [90] * 20 + [110]) + make_series(
        "A", [100] * 20, start=FEBRUARY
    )
    bars += make_series("A", [0, 150], start=NEXT_YEAR) + make_series(
        "A", {NEXT_YEAR + FEBRUARY: 120}
    )
    assert_table_rows(query("seasonal_backtest", bars), ("A", 2, 1, 50, 20))


def test_volatility_class_transitions(query):
    # These 15 returns have a sample standard deviation of exactly `stddev`.
    def make_returns(stddev):
        return [stddev, -stddev] * 7 + [0]

    bars = make_series_from_returns(
        "A", make_returns(0.99) + make_returns(1), start=-16
    )
    bars += make_series_from_returns("B", make_returns(0) + make_returns(8), start=-16)
    bars += make_series_from_returns("C", make_returns(5) + make_returns(5), start=-16)
    bars += make_series_from_returns(
        "D", make_returns(5) + make_returns(5)[1:], start=-16
    )
    assert_table_rows(
        query("volatility_class_transitions", bars),
        ("stable", "moderate", 1, 0.5),
        ("stable", "extreme", 1, 0.5),
        ("high", "high", 1, 1),
    )


def test_range_volatility(query):
    price_ranges = [(20, 10), (10, 10), (9, 10), (5, 0), (INF, 1)]
    bars = [
        make_bar("A", n, 10, high=high, low=low)
        for n, (high, low) in enumerate(price_ranges)
    ]
    parkinson = 100 * math.sqrt(math.log(2) / 8)
    assert_table_rows(
        query("range_volatility", bars), ("A", 2021, 1, 2, 50, 100, parkinson)
    )


def test_value_at_risk_requires_100_returns(query):
    bars = [
        row
        for n in (99, 100, 101)
        for row in make_series_from_returns(f"A{n}", range(-50, n - 50))
    ]
    assert_table_rows(
        query("value_at_risk", bars),
        ("A100", 100, -0.5, -46, -48, -50, -50),
        ("A101", 101, 0, -45, -47.5, -49, -49.5),
    )


def test_drawdown_episodes(query):
    episodes_df = query(
        "drawdown_episodes", make_series("A", [100, 80, 100, 81, 200, 0, 50, 50, 199])
    )
    assert_table_rows(
        episodes_df,
        ("A", -20, day(0), day(1), day(2)),
        ("A", -75, day(4), day(6), None),
    )


def test_daily_top_movers(query):
    bars = [
        row
        for a, r in zip("abCDEF", [5, -2, 5, 1, 0, -2])
        for row in make_series_from_returns(a, [r])
    ]
    movers_df = query("daily_top_movers", bars).select("side", "position", "asset")
    rankings = {"gain": "CaDEF", "loss": "FbEDC"}
    assert_table_rows(
        movers_df,
        *(
            (side, *entry)
            for side in rankings
            for entry in enumerate(rankings[side], 1)
        ),
    )


def test_return_outliers(query):
    baseline = [1, -1] * 10
    stddev = math.sqrt(20 / 19)
    bars = make_series_from_returns(
        "Hit", [*baseline, 4.11]
    ) + make_series_from_returns("Mild", [*baseline, 4.1])
    bars += make_series_from_returns(
        "Short", [*baseline[1:], 50]
    ) + make_series_from_returns("Flat", [0] * 20 + [50])
    assert_table_rows(
        query("return_outliers", bars), ("Hit", day(21), 4.11, 0, stddev, 4.11 / stddev)
    )


def test_trailing_returns(query):
    assert_table_rows(
        query(
            "trailing_returns", make_series("A", {0: 10, 6: 0, 7: 20, 13: 25, 365: 50})
        ).drop("asset"),
        (day(0), 10, None, None, None),
        (day(6), 0, None, None, None),
        (day(7), 20, 100, None, None),
        (day(13), 25, None, None, None),
        (day(365), 50, 100, 100, 400),
    )


def test_return_autocorrelation_requires_30_pairs(query):
    returns = [2, -2] * 19
    bars = (
        make_series_from_returns("A", returns[:37])
        + make_series_from_returns("B", returns[:30])
        + make_series_from_returns("Flat", [0] * 31)
    )
    result_df = query("return_autocorrelation", bars)
    assert_table_rows(
        result_df, ("A", 1, 36, -1), ("A", 7, 30, -1), ("Flat", 1, 30, None)
    )


def test_benchmark_lead_lag(query):
    # Each series has one jump, two days apart. Misaligned jumps correlate at -1/29 over 30 pairs.
    jump_returns = [0] * 15 + [10] + [0] * 15
    bars = make_series_from_returns("Bitcoin", jump_returns) + make_series_from_returns(
        "A", jump_returns, start=2
    )
    assert_table_rows(
        query("benchmark_lead_lag", bars),
        ("A", 1, 30, -1 / 29, False),
        ("A", 2, 31, 1, True),
        ("A", 3, 30, -1 / 29, False),
    )


def test_benchmark_crash_response(query):
    bars = make_series_from_returns(
        "Bitcoin", [-30], start=9
    ) + make_series_from_returns("B", [0], start=9)
    bars += make_series("A", {3: 50, 4: 100, 5: 110, 10: 88, 20: 132, 21: 1})
    assert_table_rows(
        query("benchmark_crash_response", bars),
        (day(10), -5, -30, 1, 10, 0),
        (day(10), 0, -30, 2, -10, 0.5),
        (day(10), 10, -30, 1, 50, 0),
    )


def test_cap_weighted_index(query):
    bars = [
        make_bar("Bitcoin", 0, 100, marketcap=3),
        make_bar("Bitcoin", 1, 110, marketcap=0),
    ]
    bars += [make_bar("Bitcoin", 2, 500), make_bar("A", 4, 1)]
    bars += [
        make_bar("A", n, close, marketcap=1) for n, close in enumerate([100, 90, 108])
    ]
    assert_table_rows(
        query("cap_weighted_index", bars),
        (day(1), 2, 5, 105, 0.75),
        (day(2), 1, 20, 126, 0),
    )


def test_latest_date_slice(query):
    bars = [
        *make_series("A", [1, 2]),
        make_bar("A", 1, 3),
        make_bar("Ended", 0, 9),
        make_bar("Blank", 5, None),
    ]
    assert_table_rows(
        query("latest_date_slice", bars).select("asset", "date", "close"),
        ("A", day(1), 3),
    )


def test_row_loaded_exactly_14_days_after_sunday_is_late(query):
    bars = [
        make_bar("A", 2, 5),
        make_bar("A", 3, 9),
        make_bar("A", 3, 1, delay=12.99),
        make_bar("A", 8, 4),
    ]
    bars += [
        *[make_bar("A", 2, 99, delay=14, load_seq=999)] * 2,
        make_bar("A", 9, 7, delay=400),
    ]
    assert_table_rows(
        query("stream_weekly_bars", bars),
        ("A", day(2), 3, 5, 4, 1, 5, 1),
        ("A", day(9), 0, None, None, None, None, 1),
    )


def test_move_of_exactly_20_percent_alerts_once(query):
    closes = [(0, 120), (1, 119.99), (2, 80), (2, 100), (0, 120), (0, 150)]
    bars = [make_bar("A", n, close, open=100) for n, close in closes] + [
        make_bar("A", 3, 5, open=0)
    ]
    assert_table_rows(
        query("stream_extreme_moves", bars),
        ("A", day(0), 100, 120, 20, "up"),
        ("A", day(0), 100, 150, 50, "up"),
        ("A", day(2), 100, 80, -20, "down"),
    )


def test_stream_latest_volatility_uses_only_last_30_returns(query):
    bars = make_series("A", [1] + [100] * 30 + [130]) + make_series("B", [1, 2])
    stddev = round(statistics.stdev([0] * 29 + [30]), 2)
    result_df = query("stream_latest_volatility", bars[::-1])
    assert_table_rows(
        result_df, ("A", day(31), 130, 30, stddev), ("B", day(1), 2, 1, None)
    )


def test_stream_benchmark_join(query):
    bars = (
        make_series("A", [10, 20, 30])
        + make_series("Bitcoin", [2, 0])
        + make_series("Bitcoin", [4])
    )
    result_df = query("stream_benchmark_join", bars)
    assert_table_rows(result_df, ("A", day(0), 10, 4, 2.5), ("A", day(1), 20, 0, None))


def test_asset_survival(query):
    active_periods = {
        "A": (0, 9),
        "B": (90, 99),
        "C": (0, 69),
        "D": (0, 70),
        "Old": (-1, -1),
    }
    bars = [
        make_bar(asset, day_offset, 1)
        for asset, bounds in active_periods.items()
        for day_offset in bounds
    ]
    assert_table_rows(
        query("asset_survival", bars),
        (2020, 1, 1, 1, 0, 0),
        (2021, 10, 4, 1, 1, 0.75),
        (2021, 70, 2, 1, 0, 0.375),
        (2021, 71, 1, 0, 1, 0.375),
    )


def test_point_in_time_backfill(query):
    bars = [
        *make_series("A", {0: 100, 2: 110}),
        make_bar("A", 0, 1, delay=31, load_seq=1),
    ]
    bars += [
        make_bar("A", 1, 200, delay=60),
        make_bar("A", 2, 100, delay=60),
        make_bar("A", 3, 110, delay=60),
    ]
    assert_table_rows(
        query("point_in_time_backfill", bars),
        ("A", day(FEBRUARY - 1), 2, day(2), 10, None, 0, 0),
        ("A", day(MARCH - 1), 2, day(2), 10, None, 0, 0),
        ("A", day(APRIL - 1), 4, day(3), 20, math.sqrt(5700), 1, 1),
    )


def test_volatility_quintile_returns(query):
    bars = make_series_from_returns("Short", [1, -1] * 7)
    for stddev, forward_return in zip([1, 2, 3, 4, 5, 6], [10, 30, None, -5, 0, 50]):
        january_bars = make_series_from_returns(
            f"A{stddev}", [stddev, -stddev] * 7 + [0]
        )
        next_bar_day = MARCH if forward_return is None else FEBRUARY
        bars += [
            *january_bars,
            make_bar(
                f"A{stddev}",
                next_bar_day,
                january_bars[-1]["close"] * (1 + (forward_return or 0) / 100),
            ),
        ]
    assert_table_rows(
        query("volatility_quintile_returns", bars).drop("year", "month"),
        (1, 2, 1.5, 2, 20, 20),
        (2, 1, 3, 0, None, None),
        (3, 1, 4, 1, -5, -5),
        (4, 1, 5, 1, 0, 0),
        (5, 1, 6, 1, 50, 50),
    )
