"""Test PCA, clustering, tiers and nearest neighbors against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import INCOME, PLACE_KEY, pairwise_distances
from tests.compare import run_duckdb_query, assert_rows, collect_rows
from townscope.models.components import fit_pca
from townscope.models.moments import rank_correlations
from townscope.operators.features import FeatureMatrix
from townscope.queries import models
from townscope.queries.inputs import z_scores
from townscope.sources.local import create_local_df

SIX_POINTS = [(0, 0, 5), (0, 1, 5), (4, 0, 5), (4, 1, 5), (10, 0, 5), (10, 1, 5)]


@pytest.fixture(scope="module")
def z(small_dir) -> pd.DataFrame:
    return brute_force.z_scores(brute_force.read_matrix(small_dir))


def make_feature_matrix(spark, vectors) -> FeatureMatrix:
    vectors = np.asarray(vectors, float)
    df = create_local_df(spark, enumerate(vectors), "id long, raw array<double>")
    return FeatureMatrix(df, ("id",), (INCOME, *map(str, range(1, vectors.shape[1]))))


def to_indexed_pandas(df, keys=PLACE_KEY) -> pd.DataFrame:
    return df.toPandas().set_index(keys).sort_index()


def pivot(sql: str, data_dir: str, keys: list[str]) -> pd.DataFrame:
    long_pdf = run_duckdb_query(sql, data_dir).to_pandas()
    return long_pdf.pivot_table("estimate", keys, "variable_id", aggfunc="max")


def converged_labels(
    z: pd.DataFrame, centroids: np.ndarray, cluster_sizes
) -> np.ndarray:
    labels = pairwise_distances(z.to_numpy(), centroids).argmin(axis=1)
    assert (
        np.bincount(labels).tolist() == list(cluster_sizes) and min(cluster_sizes) > 0
    )
    assert np.linalg.norm(z.groupby(labels).mean() - centroids, axis=1).max() <= 0.05
    return labels


def test_pca_matches_reference(spark, small_dir, z):
    axes, ratios = brute_force.principal_axes(z)
    assert np.allclose(
        to_indexed_pandas(models.pca_scores(spark, small_dir)), z @ axes.T, atol=1e-8
    )
    assert_rows(
        models.pca_variance(spark, small_dir),
        zip(range(1, 11), ratios, ratios.cumsum()),
    )
    assert_rows(
        models.pca_loadings(spark, small_dir),
        [
            (n + 1, z.columns[index], value)
            for (n, index), value in np.ndenumerate(axes)
        ],
    )
    top_loadings = [
        pd.Series(abs(axis), z.columns).nlargest(15).items() for axis in axes[:2]
    ]
    assert_rows(
        models.top_loadings(spark, small_dir),
        [
            (n, rank, *item)
            for n in (1, 2)
            for rank, item in enumerate(top_loadings[n - 1], start=1)
        ],
    )


@pytest.mark.parametrize("tile_features", [1, 2])
def test_constant_matrix_has_null_explained_variance_and_no_correlations(
    spark, tile_features
):
    matrix = make_feature_matrix(spark, [(0.1, 7)] * 3)
    variance_df = fit_pca(matrix, tile_features=tile_features).variance_table(spark)
    assert_rows(variance_df, [(1, None, None), (2, None, None)])
    assert rank_correlations(matrix, tile_features).isEmpty()


def test_saved_model_scores_other_releases(spark, odd_dir):
    matrix = brute_force.read_matrix(odd_dir)
    keys = ["dataset_id", "year_id", *PLACE_KEY]
    wide_estimates = pivot("FROM estimates WHERE place_fips IS NOT NULL", odd_dir, keys)
    axes, _ = brute_force.principal_axes(brute_force.z_scores(matrix))
    expected = (
        brute_force.z_scores(wide_estimates.reindex(columns=matrix.columns), matrix)
        @ axes[:2].T
    )
    actual = to_indexed_pandas(
        models.project_years_on_saved_model(spark, odd_dir), keys
    )
    assert actual.index.tolist() == expected.index.tolist()
    assert np.allclose(actual, expected, atol=1e-8)


def test_cluster_projection_is_consistent_with_centroids(spark, small_dir, z):
    centroids = to_indexed_pandas(
        models.kmeans_centroids(spark, small_dir), ["cluster", "feature"]
    ).unstack()
    assert centroids["value"][INCOME].is_monotonic_increasing
    labels = converged_labels(
        z, centroids["value"].to_numpy(), centroids["n_places"][INCOME]
    )

    projection = to_indexed_pandas(models.cluster_projection(spark, small_dir))
    assert projection.cluster.tolist() == labels.tolist()
    assert np.allclose(
        projection[["pc1", "pc2"]], z @ brute_force.principal_axes(z)[0][:2].T
    )
    assert projection.place_state_fips.tolist() == [
        f"{place}_{state}" for state, place in z.index
    ]


def test_elbow_sweep_inertia_matches_reference(spark, small_dir, z):
    sweep = to_indexed_pandas(models.elbow_sweep(spark, small_dir), ["k", "cluster"])
    assert sweep.inertia[1, 0] == pytest.approx(len(z) * (z.std() > 0).sum())
    for k in range(1, 11):
        centroids = np.stack(sweep.centre[k])
        labels = converged_labels(z, centroids, sweep.n_places[k])
        assert np.allclose(
            sweep.inertia[k], ((z.to_numpy() - centroids[labels]) ** 2).sum()
        )


@pytest.mark.parametrize(
    ("query", "error"),
    [(models.silhouette_sweep, 1e-7), (models.approx_silhouette, 0.02)],
)
def test_silhouette_sweep_scores_match_reference(spark, small_dir, z, query, error):
    sweep = to_indexed_pandas(query(spark, small_dir), ["k", "cluster"])
    distances = pairwise_distances(z.to_numpy(), z.to_numpy())
    for k in range(2, 11):
        labels = converged_labels(z, np.stack(sweep.centre[k]), sweep.n_places[k])
        expected = [brute_force.mean_silhouette(distances, labels)] * k
        assert sweep.score[k].tolist() == pytest.approx(expected, abs=error)


def test_approximate_nearest_neighbors_meet_recall_threshold(spark, small_dir, z):
    result_df = models.approx_similar_places(spark, small_dir)
    actual = to_indexed_pandas(result_df, [*PLACE_KEY, "position"])
    neighbor_indices = z.index.get_indexer(
        list(zip(actual.other_state_fips, actual.other_place_fips))
    )
    distances = pairwise_distances(z.to_numpy(), z.to_numpy())
    np.fill_diagonal(distances, np.inf)
    exact_distances = np.take_along_axis(
        distances, neighbor_indices.reshape(-1, 10), axis=1
    )
    assert np.allclose(actual.distance, exact_distances.ravel(), atol=1e-9)
    assert (np.diff(exact_distances, axis=1) >= -1e-6).all()
    assert all(len(set(row)) == 10 for row in neighbor_indices.reshape(-1, 10))
    assert (exact_distances <= np.sort(distances, axis=1)[:, 9:10]).mean() >= 0.8
    assert_rows(models.approx_similar_places(spark, small_dir), collect_rows(result_df))
