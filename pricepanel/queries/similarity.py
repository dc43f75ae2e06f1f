"""Asset similarity queries based on returns over the panel's last 180 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.queries.inputs import WITH_FINITE_RETURNS
from pricepanel.similarity import factor, neighbours, pairs
from pricepanel.similarity.vectors import return_vectors
from pricepanel.sources.storage import materialize
from pricepanel.sources.tables import read_table

_WITH_LINKS = f"""{WITH_FINITE_RETURNS}, recent AS (
    SELECT asset, map(list(age), list(r)) AS by_age
    FROM (SELECT *, (SELECT max(date) FROM bars) - date AS age FROM moves)
    WHERE age < 180 GROUP BY asset HAVING count(*) >= 120
), vectors AS (
    SELECT asset, [x - list_avg(v) FOR x IN v] AS v
    FROM (SELECT asset, [coalesce(by_age[age], 0) FOR age IN range(180)] AS v FROM recent)
    WHERE list_min(v) < list_max(v)
), links AS (
    SELECT a.asset AS asset_a, b.asset AS asset_b, list_cosine_similarity(a.v, b.v) AS correlation
    FROM vectors a JOIN vectors b ON a.asset != b.asset WHERE correlation >= 0.9
)"""


def _materialize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        return_vectors(read_table(spark, data_dir, "price_bars")), "vectors"
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all asset pairs whose recent returns are highly correlated."""
    return pairs.correlated_pairs(_materialize_vectors(spark, data_dir))


CORRELATED_PAIRS_SQL = f"{_WITH_LINKS} SELECT * FROM links WHERE asset_a < asset_b"


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of highly correlated assets, such as wrapped tokens and forks."""
    return pairs.comovement_groups(_materialize_vectors(spark, data_dir))


COMOVEMENT_GROUPS_SQL = f"""{_WITH_LINKS}, reach(asset, other) AS (
    SELECT asset, asset FROM vectors
    UNION SELECT asset, asset_b FROM reach JOIN links ON other = asset_a
)
SELECT asset, min(other) AS group_asset, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE asset_a = asset) AS n_links
FROM reach GROUP BY asset
"""


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant common factor of recent returns and each asset's factor loading."""
    return factor.market_factor(_materialize_vectors(spark, data_dir))


def approx_nearest_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's five approximate nearest neighbours by recent returns."""
    return neighbours.nearest_assets(_materialize_vectors(spark, data_dir))
