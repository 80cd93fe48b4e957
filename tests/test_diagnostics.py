"""Test per-place silhouettes, PCA residuals and per-state PCA against brute-force references."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import pairwise_distances
from tests.compare import assert_rows, assert_scalable
from tests.test_models import to_indexed_pandas, make_feature_matrix
from townscope import cli
from townscope.models.components import fit_pca
from townscope.models.regional import fit_pca_by_group
from townscope.operators.features import FeatureMatrix
from townscope.queries import models
from townscope.queries.inputs import read_wide_matrix
from townscope.sources.local import create_local_df
from townscope.sources.matrix_csv import export_matrix_csv


def reference_silhouettes(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Return each row's nearest other cluster, mean intra/inter-cluster distance and silhouette."""
    rows = []
    for distances, label in zip(pairwise_distances(vectors, vectors), labels):
        n_peers = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(n_peers, 1)
        b, nearest = min(
            (distances[labels == other].mean(), other)
            for other in set(labels) - {label}
        )
        rows.append(
            (int(nearest), float(a), float(b), float(n_peers and (b - a) / max(a, b)))
        )
    return rows


def reference_pca(
    rows: np.ndarray, n_components: int
) -> list[tuple[float, np.ndarray]]:
    """Return each top component's explained variance ratio and sign-normalized axis, using SVD."""
    has_variance = np.ptp(rows, axis=0) > 0
    z = (
        (rows - rows.mean(axis=0))
        * has_variance
        / np.where(has_variance, rows.std(axis=0), 1)
    )
    _, singular_values, axes = np.linalg.svd(z, full_matrices=False)
    return [
        (
            float(sigma**2 / (singular_values**2).sum()),
            axis * np.sign(axis[np.abs(axis).argmax()]),
        )
        for sigma, axis in zip(singular_values[:n_components], axes)
        if sigma > 1e-6
    ]


def test_leverage_and_reconstruction_error_match_reference(spark, small_dir):
    z = brute_force.z_scores(brute_force.read_matrix(small_dir))
    axes, _ = brute_force.principal_axes(z)
    scores = z.to_numpy() @ axes.T
    residuals = z - scores @ axes
    result_df = models.place_misfits(spark, small_dir)
    assert_scalable(result_df)
    actual = to_indexed_pandas(result_df)
    assert np.allclose(actual.leverage, (scores**2 / scores.var(axis=0)).sum(axis=1))
    assert np.allclose(actual.residual, np.linalg.norm(residuals, axis=1))
    assert np.allclose(actual.excess.abs(), residuals.abs().max(axis=1))
    assert np.allclose(
        actual.excess, [residuals.at[key, name] for key, name in actual.feature.items()]
    )


@pytest.mark.parametrize(
    ("step", "leverages"), [(0, (0.0, 0.0, 0.0)), (1, (1.5, 0.0, 1.5))]
)
def test_zero_variance_components_add_no_leverage(spark, step, leverages):
    matrix = make_feature_matrix(spark, [(step * n, 2 * step * n, 7) for n in range(3)])
    actual_df = fit_pca(matrix).misfits(matrix)["id", "leverage", "residual"]
    assert_rows(actual_df, [(n, leverage, 0.0) for n, leverage in enumerate(leverages)])


def test_pca_by_group_matches_reference_across_partitions_and_batches(spark, configure):
    rng = np.random.default_rng(6)
    sizes = {1: 400, 2: 30, None: 50, 3: 1}
    groups = {
        n: 1e3 + rng.normal(size=(size, 4)) @ rng.random((4, 4))
        for n, size in sizes.items()
    }
    groups[2][:, 1], groups[4] = 0.1, np.full((9, 4), 0.3)
    labeled_rows = [(label, row) for label, rows in groups.items() for row in rows]
    df = create_local_df(
        spark, labeled_rows, "state long, raw array<double>"
    ).repartition(5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    matrix = FeatureMatrix(df, ("state",), tuple("abcd"))
    expected = [
        (label, len(values), component, variance_ratio, feature, float(loading))
        for label, values in groups.items()
        for component, (variance_ratio, axis) in enumerate(
            reference_pca(values, 2), start=1
        )
        for feature, loading in zip("abcd", axis)
    ]
    assert_rows(fit_pca_by_group(matrix, "state", fan_in=2), expected)
    assert fit_pca_by_group(matrix.where("state = 99"), "state").isEmpty()


def test_state_components_explained_variance_matches_reference(spark, small_dir):
    result_df = models.state_components(spark, small_dir)
    assert_scalable(result_df)
    rates_by_state = brute_force.compute_rates(
        brute_force.read_matrix(small_dir)
    ).groupby("state_fips")
    expected = [
        (int(state), len(rows), component, variance_ratio)
        for state, rows in rates_by_state
        for component, (variance_ratio, _) in enumerate(
            reference_pca(rows.to_numpy(), 2), start=1
        )
    ]
    assert_rows(result_df.drop("feature", "loading").distinct(), expected)


def test_diagnose_command_covers_all_edge_case_places(
    spark, odd_dir, store, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    export_path = export_matrix_csv(
        read_wide_matrix(spark, odd_dir), f"{store.root}/export"
    )
    cli.main(
        ["diagnose", "--matrix", export_path, "--output", store.root, "--silhouettes"]
    )
    actual = to_indexed_pandas(store.read("place_misfits"))
    expected = to_indexed_pandas(models.place_misfits(spark, odd_dir))
    assert np.allclose(
        actual[["leverage", "residual"]], expected[["leverage", "residual"]]
    )
    assert to_indexed_pandas(store.read("place_silhouettes")).index.equals(
        expected.index
    )
    assert not store.read("state_components").isEmpty()
