"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricepanel.queries import (
    comovement,
    extremes,
    features,
    ingestion,
    jobs,
    market,
    models,
    quality,
    seasonality,
    similarity,
    streams,
    summary,
    volatility,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    jobs,
    ingestion,
    features,
    summary,
    quality,
    seasonality,
    volatility,
    extremes,
    comovement,
    market,
    similarity,
    models,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}


def equivalent_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
