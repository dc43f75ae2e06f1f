"""Detect calm, rally and crash regimes with a per-asset Gaussian hidden Markov model of returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.models.per_asset import collect_return_series
from pricepanel.operators.features import RETURN
from pricepanel.operators.series import series_window, with_run_start

REGIMES = ("calm", "rally", "crash")

# Regime priors, for returns scaled by the asset's robust standard deviation. They are weighted as
# _PRIOR_DAYS observations, which keeps the labels meaningful on short or flat histories.
_PRIOR_MEAN = np.array([[0.0], [0.7], [-0.7]])
_PRIOR_VARIANCE = np.array([[0.5], [2.0], [2.5]])
_PRIOR_TRANSITIONS = np.array(
    [[0.96, 0.02, 0.02], [0.07, 0.9, 0.03], [0.07, 0.03, 0.9]]
)
_PRIOR_DAYS = 30.0

# Clip scaled returns so that a regime cannot be fitted to a single bad price.
_MAX_MOVE = 6.0


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute scaled forward and backward messages for emissions of shape (day, regime, asset)."""
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    predicted = 1.0
    for day, likelihood in enumerate(emissions):
        joint = predicted * likelihood
        forward[day] = joint / joint.sum(axis=0)
        predicted = np.einsum("ia,ija->ja", forward[day], transitions)
    for day in range(len(emissions) - 1, 0, -1):
        message = np.einsum("ija,ja->ia", transitions, emissions[day] * backward[day])
        backward[day - 1] = message / message.sum(axis=0)
    return forward, backward


def _fit_posteriors(
    observations: np.ndarray, mask: np.ndarray, iterations: int
) -> np.ndarray:
    """Run vectorized Baum-Welch with separate parameters per asset and return regime posteriors.

    ``observations`` and ``mask`` have shape (day, asset). Shorter series are padded, and ``mask``
    is false for the padding.
    """
    observations = observations[:, None, :]
    mask = mask[:, None, :]
    mean, variance = _PRIOR_MEAN, _PRIOR_VARIANCE
    transitions = prior = np.repeat(
        _PRIOR_TRANSITIONS[:, :, None], observations.shape[2], axis=2
    )
    for _ in range(iterations):
        density = np.exp((observations - mean) ** 2 / (-2 * variance)) / np.sqrt(
            variance
        )
        emissions = np.where(mask, density + 1e-100, 1.0)
        forward, backward = _forward_backward(emissions, transitions)
        posterior = forward * backward
        posterior *= mask / posterior.sum(axis=1, keepdims=True)

        smoothing_ratio = posterior[1:] / np.einsum(
            "dia,ija->dja", forward[:-1], transitions
        )
        transition_counts = transitions * np.einsum(
            "dia,dja->ija", forward[:-1], smoothing_ratio
        )
        transition_counts += _PRIOR_DAYS * prior
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)

        regime_counts = posterior.sum(axis=0) + _PRIOR_DAYS
        mean = (
            (posterior * observations).sum(axis=0) + _PRIOR_DAYS * _PRIOR_MEAN
        ) / regime_counts
        mean[1], mean[2] = np.maximum(mean[1], 0), np.minimum(mean[2], 0)
        sum_of_squares = (posterior * (observations - mean) ** 2).sum(axis=0)
        variance = (sum_of_squares + _PRIOR_DAYS * _PRIOR_VARIANCE) / regime_counts
        variance = np.maximum(variance, variance[0])
    return posterior


def _label_batch(batch: pa.RecordBatch, iterations: int) -> pa.RecordBatch:
    """Flatten a batch of series to one row per return, labelled with its most probable regime."""
    lengths = np.asarray(pc.list_value_length(batch["values"]))
    values = pc.list_flatten(batch["values"])
    mask = np.arange(lengths.max()) < lengths[:, None]
    observations = np.zeros(mask.shape)
    observations[mask] = values
    for row in observations:
        if row.any():
            row /= np.median(np.abs(row[row != 0])) / 0.6745
    observations = np.ascontiguousarray(observations.clip(-_MAX_MOVE, _MAX_MOVE).T)
    posterior = _fit_posteriors(observations, np.ascontiguousarray(mask.T), iterations)
    posterior = posterior.transpose(2, 0, 1)[mask]
    return pa.record_batch(
        {
            "asset": batch["asset"].take(np.repeat(np.arange(len(batch)), lengths)),
            "date": pc.list_flatten(batch["dates"]),
            RETURN: values,
            "regime": pa.array(REGIMES).take(posterior.argmax(axis=1)),
            "probability": posterior.max(axis=1).clip(0, 1),
        }
    )


def label_regimes(returns: DataFrame, iterations: int = 10) -> DataFrame:
    """Label each return with its ``regime`` and that regime's ``probability`` and start date.

    Labels use an asset's full history, so they have look-ahead bias and are not a trading signal.
    Every asset with a return is labelled; on a short history the priors dominate.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Bucket series by length to reduce padding overhead.
            length_buckets = np.ceil(
                np.log2(np.asarray(pc.list_value_length(batch["values"])))
            )
            for bucket in np.unique(length_buckets):
                bucket_series = batch.filter(length_buckets == bucket)
                for start in range(0, len(bucket_series), 256):
                    yield _label_batch(bucket_series.slice(start, 256), iterations)

    schema = (
        f"asset string, date date, {RETURN} double, regime string, probability double"
    )
    labelled = collect_return_series(returns, min_returns=1).mapInArrow(
        label_batches, schema
    )
    regime_changed = F.col("regime") != F.lag("regime").over(series_window())
    flagged = labelled.withColumn("is_change", F.coalesce(regime_changed, F.lit(False)))
    return with_run_start(flagged, "regime_since", "regime")


def with_regime_seasonality(labelled: DataFrame) -> DataFrame:
    """Add each asset's mean return by regime, by regime and calendar month, and their difference."""
    regime_window = Window.partitionBy("asset", "regime")
    regime_month_window = Window.partitionBy("asset", "regime", "month")
    return (
        labelled.withColumn("month", F.month("date"))
        .withColumn("regime_month_mean_pct", F.avg(RETURN).over(regime_month_window))
        .withColumn("regime_mean_pct", F.avg(RETURN).over(regime_window))
        .withColumn(
            "month_effect_pct", F.expr("regime_month_mean_pct - regime_mean_pct")
        )
    )


def regime_spells(labelled: DataFrame) -> DataFrame:
    """Aggregate to one row per asset and run of consecutive bars in the same regime."""
    return labelled.groupBy(
        "asset", F.col("regime_since").alias("start_date"), "regime"
    ).agg(
        F.max("date").alias("end_date"),
        F.count("*").alias("n_bars"),
        F.avg(RETURN).alias("mean_return_pct"),
        F.stddev_samp(RETURN).alias("volatility_pct"),
        F.avg("probability").alias("confidence"),
    )


def regime_seasonality(labelled: DataFrame) -> DataFrame:
    """Aggregate all returns by regime and calendar month, with each regime's share of the month."""
    month_total = F.sum("n_returns").over(Window.partitionBy("month"))
    return (
        labelled.groupBy("regime", F.month("date").alias("month"))
        .agg(
            F.count("*").alias("n_returns"),
            F.avg(RETURN).alias("mean_return_pct"),
            F.stddev_samp(RETURN).alias("volatility_pct"),
        )
        .withColumn("share_of_month", F.col("n_returns") / month_total)
    )
