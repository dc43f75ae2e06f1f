"""Approximate nearest neighbour search over an inverted file (IVF) index of k-means cells.

The number of cells grows with the square root of the asset count. Each cell's mean and variance
are used to estimate how many of its members score higher than an asset's current neighbours. Cells
are probed in descending order of that estimate, over a few rounds with increasing probe limits,
until the total for the remaining cells falls to a threshold. Assets with highly correlated
neighbours therefore stop early, and only outliers probe many cells. Probes carry int8-quantized
sketches; full vectors are read again only to re-rank the selected neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.similarity.vectors import (
    from_sketches,
    approx_dot_products,
    to_matrix,
    to_sketches,
)
from pricepanel.sources.storage import materialize

_KMEANS_PASSES = 3
# Maximum cells probed per asset in each round after searching its own cell. None means no limit.
_PROBE_LIMITS = (4, None)
_CHUNK_ROWS = 256


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _CHUNK_ROWS)
            for start in range(0, len(batch), _CHUNK_ROWS)
        )


def _nearest_cells(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (matrix @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _cell_moments(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the count and per-day mean and variance of the vectors nearest to each centroid."""
    n_cells, n_days = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_cells, 1 + 2 * n_days))
        for chunk in _chunk_batches(batches):
            matrix = to_matrix(chunk["vector"])
            terms = np.hstack([np.ones((len(matrix), 1)), matrix, matrix**2])
            np.add.at(sums, _nearest_cells(matrix, centroids), terms)
        yield pa.record_batch({"slot": np.flatnonzero(sums), "total": sums[sums != 0]})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_sums, "slot bigint, total double"
    )
    flat_idx, totals = map(
        np.asarray, partials.groupBy("slot").sum("total").toArrow().columns
    )
    sums = np.zeros((n_cells, 1 + 2 * n_days))
    sums.flat[flat_idx] = totals
    means, mean_squares = np.hsplit(sums[:, 1:] / np.maximum(sums[:, :1], 1), 2)
    return sums[:, 0], means, np.maximum(mean_squares - means**2, 0)


def _build_index(
    vectors: DataFrame, n_vectors: int, seed: int
) -> tuple[DataFrame, tuple]:
    """Run k-means and return each asset's ``sketch`` and ``cell``, plus the per-cell moments."""
    sample = vectors.orderBy(F.xxhash64(F.lit(seed), "asset")).limit(
        math.isqrt(n_vectors) // 2 + 1
    )
    means = to_matrix(sample.toArrow()["vector"])
    for _ in range(_KMEANS_PASSES):
        centroids = means
        _, means, _ = moments = _cell_moments(vectors, centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            matrix = to_matrix(chunk["vector"])
            columns = [
                chunk["asset"],
                to_sketches(matrix),
                _nearest_cells(matrix, centroids),
            ]
            yield pa.record_batch(columns, ["asset", "sketch", "cell"])

    entries = vectors.mapInArrow(
        assign_cells, "asset string, sketch binary, cell bigint"
    )
    return materialize(entries, "index"), moments


def _next_probes(
    moments: Broadcast,
    misses: float,
    limit: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``limit`` unprobed cells per asset, ranked by expected better neighbours.

    Selection stops once the expected count in the remaining cells is at most ``misses``.
    """
    sizes, means, variances = moments.value
    for chunk in _chunk_batches(batches):
        queries = from_sketches(chunk["sketch"])
        thresholds = np.asarray(chunk["to_beat"])[:, None]
        z = (thresholds - queries @ means.T) / np.sqrt(queries**2 @ variances.T + 1e-12)
        # Page's approximation of the normal tail.
        expected = sizes * (1 - np.tanh(0.7979 * z * (1 + 0.044715 * z * z))) / 2
        probed = chunk["probed"]
        expected[
            np.asarray(probed.value_parent_indices()), np.asarray(probed.flatten())
        ] = 0
        ranked = np.argsort(-expected, axis=1)
        remaining = np.take_along_axis(expected, ranked, axis=1)[:, ::-1].cumsum(
            axis=1
        )[:, ::-1]
        asset_idx, rank = np.nonzero(remaining[:, :limit] > misses)
        probes = chunk.select(["asset", "sketch"]).take(asset_idx)
        yield probes.append_column("cell", pa.array(ranked[asset_idx, rank]))


def _search_cells(
    probes: DataFrame, entries: DataFrame, k: int, list_rows: int
) -> DataFrame:
    """Find each probe's top candidates in its cell, splitting large or hot cells across tasks."""

    def search_tile(tile_probes: pa.Table, tile_entries: pa.Table) -> pa.Table:
        n_top = min(k + 1, len(tile_entries))
        top_idx = np.zeros((len(tile_probes), n_top), int)
        scores = np.zeros((len(tile_probes), n_top))
        if top_idx.size:
            queries = from_sketches(tile_probes["sketch"])
            candidates = from_sketches(tile_entries["sketch"])
            for start, approx in approx_dot_products(queries, candidates):
                chunk = slice(start, start + len(approx))
                top_idx[chunk] = approx.argpartition(-n_top, axis=1)[:, -n_top:]
                scores[chunk] = np.take_along_axis(approx, top_idx[chunk], axis=1)
        return pa.table(
            {
                "asset": tile_probes["asset"].take(
                    np.repeat(np.arange(len(tile_probes)), n_top)
                ),
                "neighbour": tile_entries["asset"].take(top_idx.ravel()),
                "correlation": scores.ravel(),
            }
        )

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / list_rows).alias(name))

    def assign_tiles(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        # Both sides derive from the same table, so cogroup needs new aliases to disambiguate them.
        return df.join(bucket_counts, "cell").selectExpr(
            *(f"{name} AS {name}" for name in ("asset", "sketch", "cell")),
            f"pmod(xxhash64(asset), n_{bucket_col}) AS {bucket_col}",
            f"explode(sequence(0, n_{other_bucket_col} - 1)) AS {other_bucket_col}",
        )

    bucket_counts = count_buckets(probes, "n_asked").join(
        count_buckets(entries, "n_filed"), "cell"
    )
    tile_keys = ["cell", "asked", "filed"]
    return (
        assign_tiles(probes, "asked", "filed")
        .groupBy(tile_keys)
        .cogroup(assign_tiles(entries, "filed", "asked").groupBy(tile_keys))
        .applyInArrow(search_tile, "asset string, neighbour string, correlation double")
        .filter("asset != neighbour")
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("asset").orderBy(
        F.desc("correlation"), "neighbour"
    )
    return (
        candidates.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .select("asset", "position", "neighbour", "correlation")
    )


def _with_exact_correlation(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    dot = "aggregate(zip_with(vector, other, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    return (
        pairs.join(vectors.toDF("neighbour", "other"), "neighbour")
        .join(vectors, "asset")
        .selectExpr(
            "asset", "neighbour", f"greatest(-1D, least(1D, {dot})) AS correlation"
        )
    )


def nearest_assets(
    vectors: DataFrame,
    k: int = 5,
    tolerance: float = 0.05,
    misses: float = 0.2,
    list_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each asset's approximate ``k`` nearest neighbours with their exact correlations.

    The search for an asset stops once at most ``misses`` (a value below one) unseen candidates
    are expected to exceed its k-th highest correlation by more than ``tolerance``. ``list_rows``
    only controls task size. ``vectors`` is read many times, so materialize it first.
    """
    n_vectors = vectors.count()
    if not n_vectors:
        return _top_k_neighbours(
            vectors.selectExpr("asset", "asset AS neighbour", "1D AS correlation"), k
        )
    entries, moments = _build_index(vectors, n_vectors, seed)
    moments = vectors.sparkSession.sparkContext.broadcast(moments)
    probed = entries.select("asset", "cell")
    top_k = _top_k_neighbours(_search_cells(entries, entries, k, list_rows), k)
    for limit in _PROBE_LIMITS:
        top_k = materialize(top_k, "neighbours")
        probed_by_asset = probed.groupBy("asset").agg(
            F.collect_list("cell").alias("probed")
        )
        queries = (
            entries.join(probed_by_asset, "asset")
            .join(top_k.filter(F.col("position") == k), "asset", "left")
            .withColumn(
                "to_beat", F.coalesce(F.col("correlation") + tolerance, F.lit(-2.0))
            )
            .filter("to_beat < 1")
        )
        probes = queries.mapInArrow(
            partial(_next_probes, moments, misses, limit), entries.schema
        )
        probes = materialize(probes, "probes")
        probed = probed.union(probes.select("asset", "cell"))
        top_k = _top_k_neighbours(
            top_k.drop("position").union(_search_cells(probes, entries, k, list_rows)),
            k,
        )
    return _top_k_neighbours(_with_exact_correlation(top_k, vectors), k)
