"""Tests that sketch and bootstrap estimates stay within their error bounds."""

import numpy as np
import pytest

from pricepanel.operators import market as market_operators
from pricepanel.operators.seasonality import TAIL_QUANTILES
from pricepanel.queries import market, seasonality
from tests.helpers import reference_returns, rows, run_sql


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, data_dir):
    by_month = dict(list(reference_returns(data_dir).groupby("month").r))
    result = seasonality.approx_return_quantiles(spark, data_dir).collect()
    assert {row.month: row.n_returns for row in result} == {
        m: len(r) for m, r in by_month.items()
    }
    for row in result:
        values = by_month[row.month]
        tolerance = 0.001 * row.n_returns + 1
        for column, quantile in TAIL_QUANTILES.items():
            min_rank = (values < row[column]).sum() + 1
            max_rank = (values <= row[column]).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.n_returns <= max_rank + tolerance
            )


def test_bootstrap_intervals_match_reference_and_are_deterministic(spark, data_dir):
    daily_means = reference_returns(data_dir).groupby(["month", "date"]).r.mean()
    result = sorted(rows(seasonality.seasonality_bootstrap(spark, data_dir)))
    assert result == sorted(rows(seasonality.seasonality_bootstrap(spark, data_dir)))
    assert len(result) == 12
    for month, n_days, mean, low, high in result:
        sample = daily_means[month].to_numpy()
        means = (
            np.random.default_rng(0).choice(sample, (20_000, len(sample))).mean(axis=1)
        )
        tolerance = 0.5 * sample.std(ddof=1) / np.sqrt(len(sample))
        assert (n_days, mean) == (len(sample), pytest.approx(sample.mean()))
        assert [low, high] == pytest.approx(
            np.quantile(means, [0.025, 0.975]), abs=tolerance
        )


def test_approx_active_assets_are_close_to_exact_counts(spark, data_dir):
    sql = """
        SELECT DISTINCT asset, year(date) * 12 + month(date) AS period FROM price_bars
        WHERE date IS NOT NULL AND isfinite(volume) AND volume > 0"""
    active = run_sql(data_dir, sql).to_pandas()
    result = rows(market.approx_active_assets(spark, data_dir))
    assert {year * 12 + month for year, month, *_ in result} == set(active.period)
    for year, month, *estimates in result:
        months_ago = year * 12 + month - active.period
        exact = [
            active.asset[months_ago.between(0, span)].nunique()
            for span in (0, 11, 9999)
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_merge_across_months(spark):
    deliveries = spark.range(300_000).selectExpr(
        "string(id % 100000 + 50000 * (id div 100000)) AS asset",
        "add_months(DATE '2020-12-01', int(id div 100000)) AS date",
        "1D AS volume",
    )
    sketches = market_operators.activity_sketches(deliveries)
    assert all(len(row.sketch) < 20_000 for row in sketches.collect())
    estimate = market_operators.active_assets_between(
        sketches, (2020, 12), (2021, 1)
    ).first()[0]
    assert estimate == pytest.approx(150_000, rel=0.05)
