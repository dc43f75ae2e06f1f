"""Tests comparing models with reference implementations and forecasts with held-out outcomes."""

import datetime as dt
import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricepanel.models import (
    calendar_effects,
    regimes,
    seasonal_clusters,
    volatility_models,
)
from pricepanel.models.seasonal_forecast import forecast_monthly_returns
from pricepanel.operators.features import RETURN, with_calendar
from pricepanel.operators.resampling import month_end_returns
from pricepanel.queries import models
from pricepanel.queries.inputs import load_bars, load_returns
from pricepanel.queries.models import TRAINING_CUTOFF
from tests.helpers import (
    assert_rows,
    make_bars,
    day,
    reference_returns,
    make_returns,
    rows,
)


def test_sigma_clipping_matches_reference_implementation(spark, data_dir):
    expected = []
    for asset, values in reference_returns(data_dir).groupby("asset").r:
        sample, n_passes = list(values), 0
        while len(sample) > 1:
            mean, stddev = statistics.mean(sample), statistics.stdev(sample)
            inliers = [value for value in sample if abs(value - mean) <= 3 * stddev]
            if inliers == sample:
                expected.append(
                    (asset, len(values), len(sample), n_passes, mean, stddev)
                )
                break
            sample, n_passes = inliers, n_passes + 1
    assert_rows(rows(models.clipped_volatility(spark, data_dir)), expected)


def reference_garch(values, alpha, beta):
    """Compute the GARCH(1,1) log-likelihood and next-day variance iteratively."""
    squared_residuals = (values - values.mean()) ** 2
    variance = long_run_var = squared_residuals.mean()
    log_likelihood = 0.0
    for squared_residual in squared_residuals:
        log_likelihood = (
            log_likelihood - (np.log(variance) + squared_residual / variance) / 2
        )
        variance = (
            (1 - alpha - beta) * long_run_var
            + alpha * squared_residual
            + beta * variance
        )
    return log_likelihood, variance


def test_garch_likelihood_matches_reference_and_is_no_worse_than_grid_search(
    spark, data_dir
):
    series = {
        asset: values.to_numpy()
        for asset, values in reference_returns(data_dir).groupby("asset").r
        if len(values) >= 200 and values.nunique() > 1
    }
    grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits = models.garch_volatility(spark, data_dir).collect()
    assert {fit.asset: fit.n_returns for fit in fits} == {
        a: len(r) for a, r in series.items()
    }
    for fit in fits:
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        log_likelihood, variance = reference_garch(
            series[fit.asset], fit.alpha, fit.beta
        )
        assert fit.log_likelihood == pytest.approx(log_likelihood, rel=1e-9)
        assert fit.next_volatility_pct == pytest.approx(math.sqrt(variance), rel=1e-9)
        assert (
            log_likelihood >= reference_garch(series[fit.asset], *grid)[0].max() - 1e-6
        )


def test_month_effects_match_dummy_variable_regression(spark, data_dir):
    returns = reference_returns(data_dir)
    design = np.hstack(
        [pd.get_dummies(returns.month), pd.get_dummies(returns.asset)]
    ).astype(float)
    effects = np.linalg.lstsq(design, returns.r)[0][:12]
    by_month = returns.groupby("month").r
    effects -= np.average(effects, weights=by_month.size())
    expected = list(zip(range(1, 13), by_month.size(), by_month.mean(), effects))
    assert_rows(rows(models.asset_adjusted_month_effects(spark, data_dir)), expected)


def test_month_effects_are_centred_per_connected_component(spark):
    returns = make_returns(
        spark, A={0: 1, 1: 1, 31: 4}, B={100: 10, 130: 20}, Alone={200: 7}
    )
    effects = calendar_effects.asset_adjusted_month_effects(returns)
    expected = [(1, -1.0), (2, 2.0), (4, -5.0), (5, 5.0), (7, 0.0)]
    assert_rows(rows(effects, "month", "effect_pct"), expected)


def test_calendar_regression_matches_row_level_least_squares(spark, data_dir):
    returns = reference_returns(data_dir)
    benchmark = (
        returns[returns.asset == "Bitcoin"].set_index("date").r.rename("benchmark")
    )
    examples = returns[returns.asset != "Bitcoin"].join(benchmark, "date", how="inner")
    terms = examples.assign(intercept=1.0, weekday=examples.day_of_week)
    terms = terms[["intercept", "benchmark", "month", "weekday"]]
    design = pd.get_dummies(
        terms, columns=["month", "weekday"], drop_first=True, dtype=float
    )
    coefficients, (sse,), *_ = np.linalg.lstsq(design, examples.r)
    r_squared = 1 - sse / (examples.r.var(ddof=0) * len(examples))
    expected = [
        (term, c, len(examples), r_squared) for term, c in zip(design, coefficients)
    ]
    assert_rows(
        rows(models.calendar_regression(spark, data_dir)), expected, tolerance=1e-7
    )


def test_calendar_regression_fits_constant_and_collinear_examples(spark):
    returns = make_returns(spark, Bitcoin={0: 2, 7: 2}, A={0: 0.1, 7: 0.1})
    fit = {
        row.term: row for row in calendar_effects.calendar_regression(returns).collect()
    }
    assert fit["intercept"].coefficient + 2 * fit[
        "benchmark"
    ].coefficient == pytest.approx(0.1)
    assert fit["intercept"].r_squared is None


def with_outcomes(df: pd.DataFrame) -> pd.DataFrame:
    by_asset = df.groupby("asset")
    rolling_std = [
        np.std(w, ddof=1) if len(w) == 30 else np.nan for w in by_asset.r.rolling(30)
    ]
    df = df.assign(
        past=rolling_std, next_r=by_asset.r.shift(-1), next_date=by_asset.date.shift(-1)
    )
    return df.assign(actual=df.groupby("asset").past.shift(-30)).dropna(subset="past")


def test_volatility_forecast_beats_trailing_volatility_baseline(spark, data_dir):
    examples = with_outcomes(reference_returns(data_dir)).dropna()
    held_out = examples[examples.date >= TRAINING_CUTOFF][
        ["asset", "date", "past", "actual"]
    ]
    result = models.volatility_forecast(spark, data_dir)
    assert_rows(
        rows(result.drop("forecast_pct")), list(held_out.itertuples(index=False))
    )
    preds = result.toPandas()
    assert np.isfinite(preds.forecast_pct).all() and (preds.forecast_pct >= 0).all()
    mae = preds[["forecast_pct", "past_pct"]].sub(preds.actual_pct, axis=0).abs().mean()
    assert mae.forecast_pct < mae.past_pct


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_classifier_meets_brier_score_and_auc_baselines(spark, data_dir):
    examples = with_outcomes(reference_returns(data_dir)).dropna(subset="next_r")
    examples["extreme"] = examples.next_r.abs() >= 10
    base_rate = examples[examples.next_date < TRAINING_CUTOFF].extreme.mean()
    held_out = examples[examples.date >= TRAINING_CUTOFF]
    preds = (
        models.extreme_move_classifier(spark, data_dir)
        .toPandas()
        .merge(held_out, how="outer")
    )
    assert (preds.label == preds.extreme).all() and preds.probability.between(
        0, 1
    ).all()
    assert ((preds.probability - preds.label) ** 2).mean() < (
        (base_rate - preds.label) ** 2
    ).mean()
    assert (
        roc_auc(preds.probability, preds.label)
        > roc_auc(preds.past, preds.label) - 0.03
    )


@pytest.mark.parametrize(
    "model",
    [volatility_models.forecast_volatility, volatility_models.classify_extreme_moves],
)
def test_predictions_have_no_lookahead_bias(spark, sample_dir, model):
    returns = load_returns(spark, sample_dir, finite=True)
    is_past = F.col("date") <= dt.date(2024, 8, 1)
    perturbed = returns.withColumn(
        RETURN, F.col(RETURN) * F.when(is_past, 1).otherwise(5)
    )
    before, after = (
        model(df, TRAINING_CUTOFF).where(is_past) for df in (returns, perturbed)
    )
    columns = ["asset", "date", before.columns[-1]]
    assert_rows(rows(after, *columns), rows(before, *columns), tolerance=1e-6)


def test_models_fall_back_to_baselines_without_training_data(spark):
    returns = make_returns(spark, A=range(61))
    forecasts = volatility_models.forecast_volatility(returns, day(0)).collect()
    assert (
        [row.forecast_pct for row in forecasts]
        == [row.past_pct for row in forecasts]
        != []
    )
    preds = volatility_models.classify_extreme_moves(returns, day(0))
    assert set(rows(preds, "probability")) == {(0.5,)}


def test_constant_returns_give_zero_volatility_forecast(spark):
    forecasts = volatility_models.forecast_volatility(
        make_returns(spark, A=[0] * 150), day(100)
    )
    assert_rows(rows(forecasts, "forecast_pct"), [(0.0,)] * 20)


def within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def reference_kmeans_sse(points: np.ndarray, k: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, k, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return within_cluster_sse(points, labels)


def test_seasonal_cluster_sse_is_close_to_best_kmeans_restart(spark, any_size_dir):
    profiles = {}
    for asset, returns in reference_returns(any_size_dir).groupby("asset"):
        by_month = returns.groupby("month").r
        means = by_month.mean()[by_month.size() >= 10]
        if len(means) >= 6 and returns.r.nunique() > 1:
            z_scores = (means - returns.r.mean()) / returns.r.std()
            profiles[asset] = z_scores.reindex(range(1, 13), fill_value=0)
    result = (
        models.seasonal_profile_clusters(spark, any_size_dir)
        .toPandas()
        .sort_values("asset")
    )
    points = np.vstack(result.profile)
    assert list(result.asset) == list(profiles)
    np.testing.assert_allclose(points, list(profiles.values()), atol=1e-9)
    assert list(result.cluster.unique()) == [1, 2, 3, 4, 5, 6]
    best_sse = min(reference_kmeans_sse(points, 6, seed) for seed in range(50))
    assert within_cluster_sse(points, result.cluster.to_numpy()) <= 1.25 * best_sse


def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark):
    records = [("C", [1.0, 0.0]), ("B", [0.0, 1.0]), ("A", [1.0, 0.0])]
    profiles = spark.createDataFrame(records, "asset string, profile array<double>")
    clusters = seasonal_clusters.cluster_profiles(profiles)
    assert_rows(rows(clusters, "asset", "cluster"), [("A", 1), ("B", 2), ("C", 1)])


def test_duplicate_profiles_do_not_cause_empty_clusters(spark):
    profiles = spark.range(20_000).selectExpr(
        "string(id) AS asset",
        "array(double(if(id < 5, id, 100 + id % 3 * 100))) AS profile",
    )
    clusters = seasonal_clusters.cluster_profiles(profiles).select("cluster").distinct()
    assert sorted(rows(clusters)) == [(cluster_id,) for cluster_id in range(1, 7)]


def test_recovers_synthetic_regimes_and_start_dates(spark):
    rng = np.random.default_rng(2)
    params = {"calm": (0, 1), "rally": (3, 2.5), "crash": (-4, 3)}
    segments = [
        ("calm", 150),
        ("rally", 50),
        ("calm", 120),
        ("crash", 40),
        ("calm", 140),
    ]
    expected = np.concatenate([[regime] * days for regime, days in segments])
    values = np.concatenate(
        [rng.normal(*params[regime], days) for regime, days in segments]
    )
    returns = make_returns(
        spark, A=values, Cut=values[:300] * 7, Flat=[0] * 70, Short=[4]
    )
    labelled = regimes.label_regimes(returns)

    actual = dict(list(labelled.orderBy("date").toPandas().groupby("asset").regime))
    assert set(actual) == {"A", "Cut", "Flat", "Short"}
    assert (actual["A"] == expected).mean() > 0.95
    assert (actual["Cut"] == expected[:300]).mean() > 0.95
    assert set(actual["Flat"]) == {"calm"}

    spells = regimes.regime_spells(labelled).where("asset = 'A' AND n_bars > 20")
    spells = spells.orderBy("start_date").collect()
    assert [spell.regime for spell in spells] == [regime for regime, _ in segments]
    start_offsets = [(spell.start_date - day(0)).days for spell in spells]
    assert start_offsets == pytest.approx([0, 150, 200, 320, 360], abs=5)


def test_regime_statistics_are_consistent_with_labels(spark, sample_dir):
    labelled = models.market_regimes(spark, sample_dir).toPandas()
    assert len(labelled) == len(reference_returns(sample_dir))
    returns = labelled.groupby("regime")[RETURN]
    assert returns.mean().crash < returns.mean().calm < returns.mean().rally
    assert returns.std().idxmin() == "calm"
    monthly_means = labelled.groupby(["asset", "regime", "month"])[RETURN].transform(
        "mean"
    )
    np.testing.assert_allclose(labelled.regime_month_mean_pct, monthly_means, atol=1e-9)

    pooled = models.regime_seasonality(spark, sample_dir).toPandas()
    assert pooled.n_returns.sum() == len(labelled)
    np.testing.assert_allclose(pooled.groupby("month").share_of_month.sum(), 1)


def test_forecast_and_trade_signals_follow_synthetic_seasonality(spark):
    days = range((dt.date(2028, 12, 31) - day(0)).days + 1)
    drift = [0.01 if day(offset).month in (10, 11) else -0.002 for offset in days]
    closes = np.exp(
        np.cumsum(drift + np.random.default_rng(4).normal(0, 0.005, len(days)))
    )
    forecasts = (
        forecast_monthly_returns(make_bars(spark, A=closes))
        .orderBy("horizon")
        .toPandas()
    )
    assert list(zip(forecasts.year, forecasts.month)) == [
        (2029, month) for month in range(1, 13)
    ]
    assert list(forecasts.action) == ["sell", *["wait"] * 8, "buy", "hold", "sell"]
    compounded = 100 * (np.cumprod(1 + forecasts.forecast_pct / 100) - 1)
    np.testing.assert_allclose(forecasts.cumulative_pct, compounded)


def test_forecast_intervals_cover_held_out_year(spark, test_data):
    bars = load_bars(spark, str(test_data / "sf0.1"), finite=True)
    forecasts = forecast_monthly_returns(bars.where("date < '2024-01-01'"))
    outcomes = with_calendar(month_end_returns(bars)).dropna()
    scored = forecasts.join(outcomes, ["asset", "year", "month"]).toPandas()
    assert len(scored) > 1000
    assert (
        0.92 < scored.return_pct.between(scored.low_pct, scored.high_pct).mean() < 0.98
    )
    valid = scored[scored.return_pct > -100]
    actual = np.log1p(valid.return_pct / 100)
    predicted = np.log1p(valid.forecast_pct / 100)
    assert (actual - predicted).abs().mean() < actual.abs().mean()


def test_stale_and_new_assets_get_forecasts_with_wider_intervals(spark):
    closes = np.exp(np.cumsum(np.random.default_rng(6).normal(0.01, 0.02, 365)))
    recent_closes = {730 + offset: close for offset, close in enumerate(closes)}
    bars = make_bars(
        spark, Dead=closes, Live=recent_closes, New={1093: 5, 1094: 5}, Void={1094: 0}
    )
    forecasts = forecast_monthly_returns(bars).toPandas()
    forecasts["width"] = np.log((100 + forecasts.high_pct) / (100 + forecasts.low_pct))
    by_asset = forecasts.groupby("asset")
    assert by_asset.action.count().to_dict() == {
        "Dead": 0,
        "Live": 12,
        "New": 12,
        "Void": 0,
    }
    assert by_asset.is_stale.sum().to_dict() == {
        "Dead": 12,
        "Live": 0,
        "New": 0,
        "Void": 12,
    }
    assert list(by_asset.basis.first()) == ["own", "own", "market", "market"]
    width = by_asset.width.mean()
    assert width.Dead == pytest.approx(width.Live * math.sqrt(3), rel=0.01)
    assert min(width.New, width.Void) > 0.9 * width.Live
