"""Market factor estimation using the first principal component of recent asset returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.similarity.vectors import to_matrix


def _compute_moment_matrix(vectors: DataFrame) -> np.ndarray:
    """Sum the outer products of the vectors, each augmented with a leading 1.

    The matrix size depends only on the number of days, not the number of assets. Each task
    contributes one partial sum.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        augmented = (
            np.insert(to_matrix(b["vector"]), 0, 1.0, axis=1) for b in batches if len(b)
        )
        total = sum(matrix.T @ matrix for matrix in augmented)
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "total": total.ravel()}
            )

    partials = vectors.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, total double"
    )
    cells = (
        partials.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    dim = int(np.sqrt(len(cells)))
    return np.asarray(cells["total"]).reshape(dim, dim)


def projection(direction: np.ndarray) -> Column:
    """Return the dot product of ``vector`` with a unit direction, clamped to [-1, 1]."""
    weights = ", ".join(f"{float(weight)!r}D" for weight in direction)
    products = f"zip_with(vector, array({weights}), (x, weight) -> x * weight)"
    return F.expr(
        f"greatest(-1D, least(1D, aggregate({products}, 0D, (total, x) -> total + x)))"
    )


def market_factor(vectors: DataFrame) -> DataFrame:
    """Return each asset's first principal component loading and the explained variance ratio.

    The asset-by-asset correlation matrix is never built, as the day-by-day Gram matrix has the
    same nonzero eigenvalues. ``vectors`` is read twice, so materialize it first.
    """
    moments = _compute_moment_matrix(vectors)
    if not moments.size:
        return vectors.selectExpr("asset", "0D AS loading", "0D AS explained_share")
    n_assets = moments[0, 0]
    vector_sum = moments[0, 1:]
    eigvals, eigvecs = np.linalg.eigh(moments[1:, 1:])
    factor = eigvecs[:, -1] if eigvecs[:, -1] @ vector_sum >= 0 else -eigvecs[:, -1]
    return vectors.select(
        "asset",
        projection(factor).alias("loading"),
        F.lit(min(float(eigvals[-1] / n_assets), 1.0)).alias("explained_share"),
    )
