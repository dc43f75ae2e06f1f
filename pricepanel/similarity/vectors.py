"""Encode recent asset returns as centred unit vectors whose dot products are correlations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.cleaning import bars_after, drop_invalid_bars
from pricepanel.operators.features import RETURN, drop_null_returns, with_returns
from pricepanel.operators.summary import latest_date

# Upper bound on float32 dot product error for unit vectors of up to 10,000 dimensions (days).
FLOAT32_ERROR_BOUND = 1e-3
_CHUNK_ROWS = 256


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_sketches(matrix: np.ndarray) -> pa.Array:
    """Quantize each row's direction to int8, one eighth of its float64 size."""
    quantized = np.rint(
        127 * matrix / np.abs(matrix).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return pa.array(map(np.ndarray.tobytes, quantized), pa.binary())


def from_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a non-empty column of int8 sketches into unit vectors."""
    quantized = np.frombuffer(b"".join(sketches.to_pylist()), np.int8).astype(
        np.float32
    )
    matrix = quantized.reshape(len(sketches), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def approx_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and pairwise float32 dot products for each chunk of ``left``.

    This is twice as fast as float64 and accurate to within :data:`FLOAT32_ERROR_BOUND`, which is
    enough to select the few candidates that need exact computation.
    """
    right_t = right.astype(np.float32).T
    for start in range(0, len(left), _CHUNK_ROWS):
        yield start, left[start : start + _CHUNK_ROWS].astype(np.float32) @ right_t


def return_vectors(
    raw_bars: DataFrame, days: int = 180, min_returns: int = 120
) -> DataFrame:
    """Build a centred, normalised return ``vector`` per ``asset`` over the panel's last ``days``.

    Missing returns are filled with 0. Assets with fewer than ``min_returns`` in the window, or
    with a constant vector, have no meaningful correlation and are excluded.
    """

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pc.list_flatten(batch["cells"])
            row_idx = np.asarray(pc.list_parent_indices(batch["cells"]))
            matrix = np.zeros((batch.num_rows, days))
            matrix[row_idx, np.asarray(cells.field("age"))] = np.asarray(
                cells.field(RETURN)
            )
            has_variance = np.ptp(matrix, axis=1) > 0
            centred = matrix[has_variance] - matrix[has_variance].mean(
                axis=1, keepdims=True
            )
            unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            yield pa.record_batch(
                {
                    "asset": batch["asset"].filter(has_variance),
                    "vector": from_matrix(unit_vectors),
                }
            )

    valid_bars = drop_invalid_bars(raw_bars, finite=True)
    last_date = latest_date(valid_bars)
    return (
        drop_null_returns(
            with_returns(bars_after(valid_bars, F.date_sub(last_date, days)))
        )
        .withColumn("age", F.datediff(last_date, "date"))
        .groupBy("asset")
        .agg(F.collect_list(F.struct("age", RETURN)).alias("cells"))
        .filter(F.size("cells") >= min_returns)
        .mapInArrow(densify, "asset string, vector array<double>")
    )
