"""Cluster assets by their monthly seasonality profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.concurrency import map_concurrently
from pricepanel.functions.numeric import basis_points
from pricepanel.functions.statistics import stddev_from_sums
from pricepanel.operators.features import RETURN, drop_null_returns, with_calendar
from pricepanel.sources.storage import materialize


def seasonal_profiles(
    returns: DataFrame, min_returns: int = 10, min_months: int = 6
) -> DataFrame:
    """Build a profile of twelve standardized monthly mean returns for each asset.

    Each value is the month's mean minus the asset's overall mean, divided by the asset's standard
    deviation. Months with fewer than ``min_returns`` returns are set to 0. Assets with zero
    variance or fewer than ``min_months`` qualifying months are dropped.
    """
    monthly_sums = (
        with_calendar(drop_null_returns(returns))
        .withColumn("points", basis_points(RETURN))
        .groupBy("asset", "month")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(points) AS total"),
            F.expr("sum(points * points) AS squares"),
        )
    )
    monthly_means_sql = (
        f"collect_list(struct(month, total / n)) FILTER (WHERE n >= {min_returns:d})"
    )
    profile_sql = (
        "transform(sequence(1, 12), m -> zeroifnull((means[m] - mean) / deviation))"
    )
    return (
        monthly_sums.groupBy("asset")
        .agg(
            F.expr(f"map_from_entries({monthly_means_sql}) AS means"),
            F.expr("sum(total) / sum(n) AS mean"),
            stddev_from_sums(F.sum("n"), F.sum("total"), F.sum("squares")).alias(
                "deviation"
            ),
        )
        .filter(f"size(means) >= {min_months:d} AND deviation > 0")
        .selectExpr("asset", f"{profile_sql} AS profile")
    )


def _fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit k-means per seed and select the model with the most non-empty clusters, then lowest cost.

    Duplicate profiles are passed as one weighted point so they cannot dominate initialization.
    """

    def fit_with_seed(seed: int) -> KMeansModel:
        kmeans = KMeans(
            predictionCol="group", weightCol="count", k=k, seed=seed, tol=1e-3
        )
        return kmeans.fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return -sum(map(bool, model.summary.clusterSizes)), model.summary.trainingCost

    return min(
        map_concurrently(points.sparkSession, fit_with_seed, range(restarts)),
        key=selection_key,
    )


def cluster_profiles(profiles: DataFrame, k: int = 6, restarts: int = 12) -> DataFrame:
    """Add a ``cluster`` ID from the best of ``restarts`` k-means runs.

    Clusters are numbered from 1 in order of their minimum asset name. With ``k`` or fewer
    distinct profiles, each gets its own cluster.
    """
    profiles = materialize(profiles, "profiles")
    profile_counts = profiles.groupBy("profile").count()
    n_distinct = profile_counts.count()
    if n_distinct <= k:
        clustered = profiles.withColumn("group", F.col("profile"))
    else:
        features = array_to_vector(F.col("profile"))
        points = materialize(profile_counts, "distinct-profiles").withColumn(
            "features", features
        )
        model = _fit_best_kmeans(points, k, restarts)
        clustered = model.transform(profiles.withColumn("features", features))
    # At most k rows, so the unpartitioned window and the broadcast are safe.
    cluster_ids = (
        clustered.groupBy("group")
        .agg(F.min("asset").alias("smallest"))
        .select(
            "group", F.row_number().over(Window.orderBy("smallest")).alias("cluster")
        )
    )
    return clustered.join(F.broadcast(cluster_ids), "group").select(
        "asset", "profile", "cluster"
    )
