"""Exact similarity search for highly correlated assets.

Two vectors with a correlation of 0.9 lie within 26 degrees of each other, so their angles to the
market direction differ by no more than that. Vectors are partitioned into blocks by that angle,
and each is compared only with blocks within its angular range. A pair of blocks forms a tile: one
matrix product of bounded size, from which the task emits only the matches.

Each tile is first prefiltered using quantized sketches one eighth the size of the vectors. The
quantization error stored with each sketch gives an upper bound on every correlation. A full vector
is then shuffled only to the tiles in which its sketch has a candidate match.

There are no false negatives, but the number of tiles still grows quadratically with the number of
assets in an angular band. :mod:`pricepanel.similarity.neighbours` trades recall for speed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricepanel.operators.components import connected_components
from pricepanel.operators.skew import salted_join
from pricepanel.similarity.factor import projection
from pricepanel.similarity.vectors import (
    FLOAT32_ERROR_BOUND,
    from_sketches,
    approx_dot_products,
    to_matrix,
    to_sketches,
)
from pricepanel.sources.storage import materialize

# The largest tile of 180-day vectors takes about 50 MB.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1024, 16_384


def _market_direction(vectors: DataFrame) -> np.ndarray:
    totals = vectors.select(F.posexplode("vector")).groupBy("pos").sum("col").collect()
    direction = np.array([total for _, total in sorted(totals)] or [0.0])
    return direction / (np.linalg.norm(direction) or 1.0)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        matrix = to_matrix(batch["vector"])
        sketches = to_sketches(matrix)
        error = np.linalg.norm(matrix - from_sketches(sketches), axis=1)
        columns = [batch["asset"], batch["degree"], sketches, error]
        yield pa.record_batch(columns, ["asset", "degree", "sketch", "error"])


def _group_sketches_by_tile(
    vectors: DataFrame, threshold: float, block_rows: int | None
) -> GroupedData:
    """Group the sketches so that each candidate pair is compared in exactly one tile."""
    # Larger blocks replicate each vector to fewer tiles, but small inputs still need several tiles.
    block_rows = block_rows or min(
        max(vectors.count() // 6, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    radius = math.floor(math.degrees(math.acos(threshold)) + 1e-3) + 1
    angle = F.floor(F.degrees(F.acos(projection(_market_direction(vectors)))))
    binned = vectors.withColumn("degree", angle)

    def count_up_to(offset: int) -> Column:
        frame = Window.orderBy("degree").rangeBetween(Window.unboundedPreceding, offset)
        return F.zeroifnull(F.sum("count").over(frame))

    # One row per whole degree from 0 to 180.
    bands = binned.groupBy("degree").count()
    bands = bands.withColumns(
        {
            "start": count_up_to(-1),
            "low": count_up_to(-radius - 1),
            "high": count_up_to(radius) - 1,
        }
    )
    return (
        binned.mapInArrow(
            _sketch_batches, "asset string, degree bigint, sketch binary, error double"
        )
        .join(F.broadcast(bands), "degree")
        .selectExpr(
            "asset",
            "sketch",
            "error",
            f"(start + pmod(xxhash64(asset), count)) div {block_rows:d} AS block",
            f"explode(sequence(low div {block_rows:d}, high div {block_rows:d})) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS first", "greatest(block, partner) AS second"
        )
        .groupBy("first", "second")
    )


def _group_vectors_by_tile(
    vectors: DataFrame, threshold: float, block_rows: int | None
) -> GroupedData:
    """Group full vectors by tile, keeping only assets that pass the tile's sketch prefilter."""

    def prefilter(tile: pa.Table) -> pa.Table:
        matrix = from_sketches(tile["sketch"])
        error = np.asarray(tile["error"])
        left, right = _tile_block_indices(tile)
        is_candidate = np.zeros(len(tile), bool)
        for start, approx in approx_dot_products(matrix[left], matrix[right]):
            chunk = left[start : start + len(approx)]
            mask = approx >= float(
                threshold - FLOAT32_ERROR_BOUND - error[chunk].max() - error.max()
            )
            if tile["first"][0] == tile["second"][0]:
                mask[np.arange(len(chunk)), chunk] = False
            is_candidate[chunk] |= mask.any(axis=1)
            is_candidate[right] |= mask.any(axis=0)
        return tile.select(["asset", "block", "first", "second"]).filter(is_candidate)

    schema = "asset string, block bigint, first bigint, second bigint"
    candidates = _group_sketches_by_tile(vectors, threshold, block_rows).applyInArrow(
        prefilter, schema
    )
    return candidates.join(vectors, "asset").groupBy("first", "second")


def _tile_block_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for diagonal tiles."""
    block = np.asarray(tile["block"])
    return [
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("first", "second")
    ]


def _find_tile_matches(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the left and right row indices and correlations of a tile's matches, in chunks."""
    matrix, (left, right) = to_matrix(tile["vector"]), _tile_block_indices(tile)
    first = tile["first"][0].as_py()
    second = tile["second"][0].as_py()
    for start, approx in approx_dot_products(matrix[left], matrix[right]):
        mask = approx >= threshold - FLOAT32_ERROR_BOUND
        if first == second:
            mask = np.triu(mask, start + 1)
        a = left[start + np.flatnonzero(mask.any(axis=1))]
        b = right[mask.any(axis=0)]
        exact = matrix[a] @ matrix[b].T
        i, j = np.nonzero((exact >= threshold) & ((first != second) | (a[:, None] < b)))
        yield a[i], b[j], np.minimum(exact[i, j], 1.0)


def correlated_pairs(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int | None = None
) -> DataFrame:
    """Return all asset pairs with correlation >= ``threshold``. Materialize ``vectors`` first."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        assets = tile["asset"].combine_chunks()
        for a, b, correlation in _find_tile_matches(tile, threshold):
            yield pa.record_batch(
                {"a": assets.take(a), "b": assets.take(b), "r": correlation}
            )

    return (
        _group_vectors_by_tile(vectors, threshold, block_rows)
        .applyInArrow(find_pairs, "a string, b string, r double")
        .selectExpr(
            "least(a, b) AS asset_a", "greatest(a, b) AS asset_b", "r AS correlation"
        )
    )


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to edges ``(a, b)``. ``roots`` maps each node to its component's minimum."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def comovement_groups(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int | None = None
) -> DataFrame:
    """Group assets into connected components, linking pairs with correlation >= ``threshold``.

    Each group is identified by its smallest asset name. A tile emits one row per linked asset
    rather than per pair, so a large group of near-duplicates does not produce quadratic output.
    """

    def find_tile_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("asset")
        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), dtype=np.int64)
        for a, b, _ in _find_tile_matches(tile, threshold):
            n_links += np.bincount(np.concatenate([a, b]), minlength=len(tile))
            roots = _merge_components(roots, a, b)
        assets = tile["asset"]
        groups = pa.table({"asset": assets, "hub": assets.take(roots), "n": n_links})
        return groups.filter(n_links > 0)

    tiles = _group_vectors_by_tile(vectors, threshold, block_rows)
    edges = tiles.applyInArrow(
        find_tile_components, "asset string, hub string, n bigint"
    )
    edges = materialize(edges, "links")
    non_roots = connected_components(edges.select("asset", "hub")).toDF(
        "asset", "group_asset"
    )
    members = (
        vectors.select("asset")
        .join(edges.groupBy("asset").agg(F.sum("n").alias("n")), "asset", "left")
        .join(non_roots, "asset", "left")
        .withColumn("group_asset", F.coalesce("group_asset", "asset"))
    )
    sizes = non_roots.groupBy("group_asset").count()
    return salted_join(
        members, sizes, ["group_asset"], spread=["asset"], how="left"
    ).selectExpr(
        "asset",
        "group_asset",
        "zeroifnull(count) + 1 AS group_size",
        "zeroifnull(n) AS n_links",
    )
