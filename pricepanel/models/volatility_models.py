"""Models that predict volatility and extreme moves from recent returns.

Both pool all assets and use the mean absolute return over a week, a month and half a year, as in
the heterogeneous autoregressive model (Corsi, 2009). They train on data available before a cutoff
date and predict from that date on, so their predictions are strictly out of sample.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.numeric import basis_points, is_finite
from pricepanel.functions.statistics import stddev_from_sums
from pricepanel.operators.features import RETURN, drop_null_returns
from pricepanel.operators.series import (
    trailing_rows_frame,
    series_window,
    with_moving_sums,
)
from pricepanel.sources.storage import materialize

WINDOW = 30

_SPANS = {"week": 7, "month": WINDOW, "half_year": 180}
_FEATURES = [f"size_{span}" for span in _SPANS]

# Cap absolute returns so that one bad price does not look like a month of high volatility.
_MOVE_CAP_PCT = 30.0
# Added before taking logarithms to avoid log(0) for assets with constant prices.
_FLOOR_PCT = 0.1
# The floor and cap bound the log-scale features, so each is quantized to one of 58 grid values.
_GRID_STEP = 0.1


def _with_trailing_features(returns: DataFrame) -> DataFrame:
    """Add trailing volatility (``past_pct``) and trailing features, keeping only full windows."""
    returns_bps = drop_null_returns(returns).withColumn("points", basis_points(RETURN))
    terms = {
        "n": "1",
        "total": "points",
        "squares": "points * points",
        "moved": f"least(abs(points), {_MOVE_CAP_PCT * 100}D)",
    }
    frames = {span: trailing_rows_frame(size) for span, size in _SPANS.items()}
    trailing_volatility = (
        stddev_from_sums("n_month", "total_month", "squares_month") / 100
    )
    features = [
        F.expr(f"ln(moved_{s} / n_{s} / 100 + {_FLOOR_PCT}D) AS size_{s}")
        for s in _SPANS
    ]
    return (
        with_moving_sums(returns_bps, terms, frames)
        .filter(F.col("n_month") == WINDOW)
        .select(
            "asset", "date", RETURN, trailing_volatility.alias("past_pct"), *features
        )
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(_FEATURES)))


def _train_test_split(
    examples: DataFrame, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (``known_on < cutoff``) and test set (``date >= cutoff``).

    Training features are quantized to a fine grid. Grouping by them reduces any number of examples
    to a bounded table of weighted bins, so fitting does not rescan the examples.
    """
    labelled = materialize(
        examples.filter("known_on IS NOT NULL").drop(RETURN), "examples"
    )
    quantized = {
        name: F.rint(F.col(name) / _GRID_STEP) * _GRID_STEP for name in _FEATURES
    }
    train_df = labelled.filter(
        (F.col("known_on") < cutoff) & is_finite(F.greatest(*_FEATURES))
    )
    return train_df.withColumns(quantized), labelled.filter(F.col("date") >= cutoff)


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def forecast_volatility(returns: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast the volatility of each bar's next 30 returns, with trailing and realized values.

    The regression is fitted in log space, so it targets the median and is less sensitive to
    outliers. Without training examples, the forecast falls back to trailing volatility.
    """
    asset_window = series_window()
    examples = _with_trailing_features(returns).withColumns(
        {
            "actual_pct": F.lead("past_pct", WINDOW).over(asset_window),
            "known_on": F.lead("date", WINDOW).over(asset_window),
        }
    )
    train_df, test_df = _train_test_split(examples, cutoff)
    train_df = train_df.filter(is_finite("actual_pct"))
    bins = train_df.groupBy(_FEATURES).agg(
        F.avg(F.ln(F.col("actual_pct") + _FLOOR_PCT)).alias("label"),
        # Errors are measured in percentage points, so weight by the asset's mean absolute return.
        F.sum(F.exp("size_half_year")).alias("weight"),
    )
    forecast = F.col("past_pct")
    if not train_df.isEmpty():
        estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
        model = estimator.fit(_assemble_features(materialize(bins, "cells")))
        forecast = F.greatest(F.exp(_linear_score(model)) - _FLOOR_PCT, F.lit(0.0))
    return test_df.select(
        "asset", "date", "past_pct", "actual_pct", forecast.alias("forecast_pct")
    )


def classify_extreme_moves(
    returns: DataFrame, cutoff: dt.date, threshold_pct: float = 10.0
) -> DataFrame:
    """Predict the probability that each bar's next absolute return is at least ``threshold_pct``.

    ``label`` holds the actual outcome. If the training set has fewer than two classes, the
    probability falls back to the Laplace-smoothed base rate.
    """
    asset_window = series_window()
    examples = _with_trailing_features(returns).withColumns(
        {
            "label": F.abs(F.lead(RETURN).over(asset_window)) >= threshold_pct,
            "known_on": F.lead("date").over(asset_window),
        }
    )
    train_df, test_df = _train_test_split(examples, cutoff)
    bin_counts = train_df.groupBy(*_FEATURES, F.expr("int(label) AS label")).count()
    bins = materialize(bin_counts, "cells")
    class_counts = dict(bins.groupBy("label").sum("count").collect())
    probability = F.lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    if len(class_counts) == 2:
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=25, tol=1e-4
        )
        probability = 1 / (
            1 + F.exp(-_linear_score(estimator.fit(_assemble_features(bins))))
        )
    return test_df.select("asset", "date", "label", probability.alias("probability"))
