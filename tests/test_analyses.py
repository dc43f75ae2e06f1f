"""Test the analyses against hand-computed results for a twelve-row panel, plus edge cases."""

import numpy as np
import pytest

from pricepanel.operators import (
    comovement,
    extremes,
    market,
    momentum,
    risk,
    seasonality,
    summary,
    volatility,
)
from pricepanel.operators.features import RETURN
from pricepanel.plans.report import sort_section, long_report, report_sections
from tests.helpers import (
    NAN,
    assert_rows,
    make_bars,
    day,
    make_returns,
    make_returns_from_closes,
    rows,
)

JAN_30, JAN_31, FEB_2 = day(29), day(30), day(32)


@pytest.fixture(scope="module")
def panel(spark):
    """Panel spanning a month end. Alpha has a gap; Stable is constant, starts late and ends early."""
    return make_returns_from_closes(
        spark,
        Bitcoin={28: 100, 29: 110, 30: 99, 31: 99, 32: 118.8},
        Alpha={28: 10, 29: 12, 30: 9, 32: 13.5},
        Stable={29: 1, 30: 1, 31: 1},
    )


def test_monthly_seasonality_counts_bars_with_null_returns(panel):
    assert rows(seasonality.with_trend(seasonality.monthly_seasonality(panel))) == [
        (1, "Janeiro", -1.0, 17.46, 8, "down"),
        (2, "Fevereiro", 17.5, 23.63, 4, "up"),
    ]


def test_weekday_seasonality_starts_on_sunday(panel):
    assert rows(seasonality.weekday_seasonality(panel)) == [
        (1, "Domingo", -11.67, 12.58, 3),
        (2, "Segunda", 0.0, 0.0, 2),
        (3, "Terça", 35.0, 21.21, 2),
        (6, "Sexta", None, None, 2),
        (7, "Sábado", 15.0, 7.07, 3),
    ]
    benchmark = seasonality.asset_weekday_seasonality(panel)
    assert rows(benchmark, "mean_return_pct") == [
        (-10.0,),
        (0.0,),
        (20.0,),
        (None,),
        (10.0,),
    ]


def test_trend_is_flat_for_zero_mean_and_null_for_undefined_mean(spark):
    means = spark.createDataFrame(
        [(0.0,), (-0.0,), (NAN,), (None,)], "mean_return_pct double"
    )
    assert (
        rows(seasonality.with_trend(means), "trend") == [("flat",)] * 2 + [(None,)] * 2
    )


def test_summary_and_coverage(panel):
    assert rows(summary.asset_summary(panel)) == [
        ("Alpha", 4, 15.0, 37.75, 13.5, 9.0),
        ("Bitcoin", 5, 5.0, 12.91, 118.8, 99.0),
        ("Stable", 3, 0.0, 0.0, 1.0, 1.0),
    ]
    assert rows(summary.panel_coverage(panel)) == [(day(28), FEB_2, 12, 2)]


def test_small_prices_round_to_zero_at_default_scale(spark):
    returns = make_returns_from_closes(spark, A=[0.004])
    assert rows(summary.asset_summary(returns), "min_close") == [(0.0,)]
    assert rows(summary.asset_summary(returns, price_scale=None), "min_close") == [
        (0.004,)
    ]


def test_rankings_put_nan_first_and_null_last(spark):
    returns = make_returns(spark, Short=[1], B=[1, 2], A=[2, 3], Spoilt=[1, NAN])
    assert rows(volatility.volatility_ranking(returns), "asset") == [
        ("Spoilt",),
        ("A",),
        ("B",),
        ("Short",),
    ]


def test_rolling_volatility_uses_row_window_and_respects_min_periods(panel):
    def get_benchmark_volatility(**options):
        rolling = volatility.with_rolling_volatility(
            panel.where("asset = 'Bitcoin'"), **options
        )
        return [
            row[volatility.ROLLING_VOLATILITY]
            for row in rolling.orderBy("date").collect()
        ]

    assert get_benchmark_volatility(window=3) == [None, None, 14.14, 10.0, 15.28]
    assert get_benchmark_volatility(window=3, min_periods=3) == [
        None,
        None,
        None,
        10.0,
        15.28,
    ]


def test_latest_volatility_top_excludes_stale_assets(panel):
    assert rows(volatility.latest_volatility_top(panel)) == [
        ("Alpha", FEB_2, 13.5, 37.75),
        ("Bitcoin", FEB_2, 118.8, 12.91),
    ]


def test_volatility_class_lower_bounds_are_inclusive(spark):
    expected = [(0.99, "stable"), (1.0, "moderate"), (5.0, "high"), (8.0, "extreme")]
    expected += [(NAN, "extreme"), (None, None)]
    values = spark.createDataFrame(expected, "value double, label string")
    assert_rows(rows(values, "value", volatility.volatility_class("value")), expected)
    with pytest.raises(ValueError, match="ascending"):
        volatility.volatility_class("value", bounds=(5, 1, 8))


def test_extreme_moves_break_ties_by_asset_name(panel):
    columns = ["asset", "date", RETURN]
    gains = extremes.top_gains(panel, k=2)
    losses = extremes.top_losses(panel, k=2)
    assert rows(gains, *columns) == [("Alpha", FEB_2, 50.0), ("Alpha", JAN_30, 20.0)]
    assert rows(losses, *columns) == [
        ("Alpha", JAN_31, -25.0),
        ("Bitcoin", JAN_31, -10.0),
    ]


def test_comovement_means_ignore_nulls_independently(panel):
    assert rows(comovement.benchmark_comovement(panel)) == [
        ("Alpha", 483.3333, 15.0, 6.67),
        ("Stable", 0.0, 0.0, 0.0),
    ]


def test_comovement_with_duplicate_dates_equals_mean_over_all_pairs(spark):
    first_batch = make_returns(spark, Bitcoin=[1, 2, None], A=[3, None, 5])
    second_batch = make_returns(spark, Bitcoin={0: 7, 1: None}, A={0: -4, 1: 6})
    returns = first_batch.union(second_batch)
    pairs = comovement.align_to_benchmark(returns).toDF("asset", "date", "a", "b")
    expected = pairs.selectExpr(
        "round(avg(a * b), 4)", "round(avg(a), 2)", "round(avg(b), 2)"
    )
    assert rows(comovement.benchmark_comovement(returns).drop("asset")) == rows(
        expected
    )


def test_correlation_is_null_for_constant_asset(panel):
    assert_rows(
        rows(comovement.benchmark_correlation(panel)),
        [("Alpha", 3, 575.0, 0.9972), ("Stable", 2, 0.0, None)],
    )


def test_beta_is_null_while_benchmark_is_constant(spark):
    returns = make_returns(
        spark, Bitcoin=[0.1, 0.1, 0.1, 1.1], Twice=[5, 1, 1, 3], Flat=[0.3] * 4
    )
    assert_rows(
        rows(comovement.rolling_beta(returns, window=3)),
        [
            ("Twice", day(2), None, None),
            ("Twice", day(3), 2.0, 1.0),
            ("Flat", day(2), None, None),
            ("Flat", day(3), 0.0, None),
        ],
    )


@pytest.mark.parametrize(
    "analysis",
    [
        seasonality.asset_weekday_seasonality,
        seasonality.excess_return_seasonality,
        comovement.benchmark_comovement,
        comovement.benchmark_correlation,
        comovement.lead_lag,
        comovement.crash_response,
    ],
)
def test_missing_benchmark_returns_no_rows(panel, analysis):
    assert analysis(panel, "bitcoin").isEmpty()


def test_long_report_preserves_row_order_within_sections(panel):
    sections = report_sections(panel)
    report = long_report(sections).orderBy("position").collect()
    standalone = {
        "monthly_seasonality": seasonality.monthly_seasonality,
        "weekday_seasonality": seasonality.weekday_seasonality,
        "weekday_seasonality_asset": seasonality.asset_weekday_seasonality,
        "latest_volatility_top": volatility.latest_volatility_top,
        "top_gains": extremes.top_gains,
        "top_losses": extremes.top_losses,
        "benchmark_comovement": comovement.benchmark_comovement,
        "panel_coverage": summary.panel_coverage,
        "asset_summary": summary.asset_summary,
        "volatility_ranking": volatility.volatility_ranking,
    }
    assert list(sections) == list(standalone)
    for name, analysis in standalone.items():
        section = analysis(panel)
        assert rows(sort_section(name, sections[name])) == rows(section)
        for measure, dtype in section.dtypes:
            report_values = [
                row.value
                for row in report
                if (row.section, row.measure) == (name, measure)
            ]
            if dtype in ("double", "bigint"):
                assert report_values == [row[measure] for row in section.collect()]
            else:
                assert not report_values


def test_returns_with_zero_decimal_sum_do_not_count_as_gain(spark):
    fridays = make_returns(spark, A={0: 0.1, 7: 0.2, 14: -0.3})
    consistency = seasonality.weekday_consistency(fridays, min_returns=3)
    assert rows(consistency, "n_years", "n_up_years") == [(1, 0)]


def test_best_and_worst_month_break_ties_by_earliest_month(spark):
    returns = make_returns(spark, A={0: 0.15, 1: 0.15, 31: 0.1, 32: 0.2})
    months = seasonality.best_and_worst_month(returns, min_returns=2)
    assert rows(months, "best_month", "worst_month") == [(1, 1)]


def test_drawdown_dates(spark):
    bars = make_bars(spark, Twice=[4, 4, 2, 2, 4, 2, 5], Down=[4, 0, 3], Up=[1, 1, 2])
    assert_rows(
        rows(risk.max_drawdown(bars)),
        [
            ("Twice", -50.0, day(1), day(2), day(4)),
            ("Down", -25.0, day(0), day(2), None),
            ("Up", 0.0, None, None, None),
        ],
    )


def test_streak_ends_on_zero_return_but_not_on_date_gap(spark):
    returns = make_returns_from_closes(
        spark, A={0: 1, 1: 2, 9: 4, 10: 4, 11: 5, 12: 4, 13: 1}
    )
    assert_rows(
        rows(momentum.return_streaks(returns, min_bars=2)),
        [
            ("A", day(1), day(9), "up", 2, 300.0),
            ("A", day(12), day(13), "down", 2, -80.0),
        ],
    )


def test_daily_median_is_exact_with_duplicate_returns(spark):
    returns = make_returns(spark, A=[1, 1, -2], B=[1, 1], C=[4, 1], D=[9, 9])
    breadth = market.market_breadth(returns).orderBy("date")
    assert rows(breadth, "median_return_pct", "advance_decline") == [
        (2.5, 4),
        (1.0, 8),
        (-2.0, 7),
    ]


def test_outliers_do_not_affect_later_windows(spark):
    values = [
        1.5,
        3e15,
        -100.0,
        0.01,
        0.02,
        NAN,
        1.0,
        25e3,
        -7e9,
        0.5,
        0.07,
        0.07,
        0.07,
    ]
    windows = volatility.calendar_window_volatility(
        make_returns(spark, A=values), days=[3]
    )
    actual = [row.volatility_3d for row in windows.orderBy("date").collect()]
    expected = [
        np.std(values[max(end - 3, 0) : end], ddof=1) for end in range(2, len(values))
    ]
    assert actual[1:-1] == pytest.approx(expected, rel=1e-12, nan_ok=True)
    assert (actual[0], actual[-1]) == (None, 0.0)


@pytest.mark.parametrize(("decay", "n_returns"), [(0.94, 16_000), (0.01, 350)])
def test_ewma_matches_recurrence_over_long_histories(spark, decay, n_returns):
    values = np.random.default_rng(1).normal(0, 5, n_returns).round(2)
    variances = [values[0] ** 2]
    for value in values[1:]:
        variances.append(decay * variances[-1] + (1 - decay) * value**2)
    actual = (
        volatility.ewma_volatility(make_returns(spark, A=values), decay)
        .orderBy("date")
        .toPandas()
    )
    np.testing.assert_allclose(
        actual.ewma_volatility_pct, np.sqrt(variances), rtol=1e-9
    )
