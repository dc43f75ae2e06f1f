"""Fit a NumPy model to each asset's returns, for recursive models that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepanel.operators.features import RETURN, drop_null_returns


def collect_return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect each asset's non-null returns into ``dates`` and ``values`` arrays sorted by date.

    Assets with fewer than ``min_returns`` returns are dropped. The arrays have at most one entry
    per calendar day.
    """
    return (
        drop_null_returns(returns)
        .groupBy("asset")
        .agg(F.sort_array(F.collect_list(F.struct("date", RETURN))).alias("series"))
        .where(F.size("series") >= min_returns)
        .selectExpr("asset", "series.date AS dates", f"series.{RETURN} AS values")
    )


def fit_per_asset(
    series: DataFrame, fit_fn: Callable[[np.ndarray], tuple], result_ddl: str
) -> DataFrame:
    """Apply ``fit_fn`` to each asset's values, returning ``asset`` and the ``result_ddl`` columns."""
    schema = StructType.fromDDL(f"asset string, {result_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = [fit_fn(np.asarray(values.values)) for values in batch["values"]]
            yield pa.record_batch(
                [batch["asset"], *map(list, zip(*results))], schema=arrow_schema
            )

    return series.select("asset", "values").mapInArrow(fit_batches, schema)
