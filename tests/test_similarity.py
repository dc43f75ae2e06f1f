"""Tests that validate similarity search against the full correlation matrix."""

import numpy as np
import pyarrow as pa
import pytest

from pricepanel.operators.components import connected_components
from pricepanel.queries import similarity
from pricepanel.similarity import neighbours, pairs
from pricepanel.similarity.vectors import from_matrix
from pricepanel.sources.storage import materialize
from tests.helpers import assert_rows, reference_returns, rows


def name(number: int) -> str:
    return f"A{number:05d}"


def make_vectors(spark, matrix):
    """Materialize matrix rows as centred unit vectors; return them and their correlation matrix."""
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    normalized = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    table = pa.table(
        {"asset": map(name, range(len(normalized))), "vector": from_matrix(normalized)}
    )
    return (
        materialize(spark.createDataFrame(table), "vectors"),
        normalized @ normalized.T,
    )


def reference_correlations(data_dir):
    """Return the eligible assets and their correlation matrix over the last 180 days."""
    returns = reference_returns(data_dir)
    latest_date = returns.date.max()
    returns["age"] = [(latest_date - date).days for date in returns.date]
    recent = returns.pivot(index="asset", columns="age", values="r").reindex(
        columns=range(180)
    )
    recent = recent[recent.count(axis=1) >= 120].fillna(0)
    recent = recent[recent.nunique(axis=1) > 1]
    return list(recent.index), np.corrcoef(recent)


@pytest.fixture(scope="module")
def families(spark):
    """Build vectors from noisy market-driven series, many duplicates and an AR(1) chain."""
    rng = np.random.default_rng(3)
    market = rng.normal(size=40)
    market_driven = rng.uniform(-4, 4, (250, 1)) * market + rng.normal(size=(250, 40))
    duplicates = np.tile(rng.normal(size=40), (150, 1))
    chain = [rng.normal(size=40)]
    for _ in range(60):
        chain.append(0.96 * chain[-1] + 0.25 * rng.normal(size=40))
    return make_vectors(
        spark, rng.permutation(np.vstack([market_driven, duplicates, chain]))
    )


@pytest.mark.parametrize("threshold", [0.9, 0.6])
def test_tiled_search_finds_each_correlated_pair_once(families, threshold):
    vectors_df, corr_matrix = families
    matches = zip(*np.nonzero(np.triu(corr_matrix >= threshold, 1)))
    expected = [(name(a), name(b), corr_matrix[a, b]) for a, b in matches]
    assert_rows(
        rows(pairs.correlated_pairs(vectors_df, threshold, block_rows=32)), expected
    )


def test_comovement_groups_are_transitive_across_tiles(families):
    vectors_df, corr_matrix = families
    adjacency = corr_matrix >= 0.9
    reachable = np.linalg.matrix_power(adjacency, 512)
    expected = [
        (
            name(n),
            name(reachable[n].argmax()),
            reachable[n].sum(),
            adjacency[n].sum() - 1,
        )
        for n in range(len(corr_matrix))
    ]
    assert_rows(rows(pairs.comovement_groups(vectors_df, block_rows=32)), expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(100)]
    star = [(999, n) for n in range(900, 950)]
    edges_df = spark.createDataFrame([*chain, *star, *star, (500, 500)], "a int, b int")
    expected = [(n, 0) for n in range(1, 101)] + [
        (n, 900) for n in [*range(901, 950), 999]
    ]
    assert_rows(rows(connected_components(edges_df)), expected)


def assert_neighbour_recall(result_df, assets, corr_matrix):
    index_by_asset = {asset: i for i, asset in enumerate(assets)}
    k = min(5, len(assets) - 1)
    actual = result_df.toPandas().sort_values(["asset", "position"])
    assert list(actual.position) == [*range(1, k + 1)] * len(assets)
    assert not actual.duplicated(["asset", "neighbour"]).any()

    asset_idx = actual.asset.map(index_by_asset).to_numpy(int)
    neighbour_idx = actual.neighbour.map(index_by_asset).to_numpy(int)
    assert (asset_idx != neighbour_idx).all()
    np.testing.assert_allclose(
        actual.correlation, corr_matrix[asset_idx, neighbour_idx], atol=1e-9
    )
    assert (actual.groupby("asset").correlation.diff().dropna() <= 0).all()
    ranked_corr = -np.sort(3 * np.eye(len(assets)) - corr_matrix, axis=1)
    assert (
        actual.correlation >= ranked_corr[asset_idx, actual.position - 1] - 0.05
    ).sum() >= 0.9 * len(actual)


def test_approx_nearest_assets_meets_recall_target(spark, any_size_dir):
    result_df = similarity.approx_nearest_assets(spark, any_size_dir)
    assert_neighbour_recall(result_df, *reference_correlations(any_size_dir))


@pytest.mark.parametrize("n_assets", [1, 3])
def test_nearest_assets_returns_all_other_assets_for_small_panel(spark, n_assets):
    vectors_df, corr_matrix = make_vectors(
        spark, np.random.default_rng(0).normal(size=(n_assets, 9))
    )
    assets = [name(n) for n in range(n_assets)]
    assert_neighbour_recall(neighbours.nearest_assets(vectors_df), assets, corr_matrix)


def test_index_maintains_recall_with_sectors_noise_and_duplicates(spark):
    rng = np.random.default_rng(5)
    sectors = rng.normal(size=(30, 60))[rng.integers(30, size=1500)]
    noise = rng.normal(size=(1800, 60))
    duplicates = np.tile(rng.normal(size=60), (900, 1))
    vectors_df, corr_matrix = make_vectors(
        spark, np.vstack([sectors + noise[:1500], noise[1500:], duplicates])
    )
    result_df = neighbours.nearest_assets(vectors_df, list_rows=64)
    assert_neighbour_recall(
        result_df, [name(n) for n in range(len(corr_matrix))], corr_matrix
    )


def test_market_factor_matches_first_principal_component(spark, data_dir):
    assets, corr_matrix = reference_correlations(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
    loadings = (
        eigenvectors[:, -1]
        * np.sign(eigenvectors[:, -1].sum())
        * np.sqrt(eigenvalues[-1])
    )
    expected = [
        (a, loading, eigenvalues[-1] / len(assets))
        for a, loading in zip(assets, loadings)
    ]
    assert_rows(rows(similarity.market_factor(spark, data_dir)), expected)
