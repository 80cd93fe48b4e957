"""Test co-moments, tiled correlations and subspace iteration against full-matrix NumPy results."""

from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import assert_rows, assert_scalable, get_physical_plan
from tests.test_models import to_indexed_pandas, pivot, make_feature_matrix
from townscope.models import moments
from townscope.models.components import fit_pca
from townscope.models.moments import Moments
from townscope.models.subspace import leading_axes
from townscope.queries import models

PANEL_SQL = """
    SELECT * REPLACE (concat_ws(' ', variable_id, dataset_id, year) AS variable_id)
    FROM estimates NATURAL JOIN (SELECT id AS year_id, dataset_id, year FROM survey_years)
    WHERE place_fips IS NOT NULL AND estimate >= 0
"""


def make_correlated_data(num_rows: int, num_features: int) -> np.ndarray:
    rng = np.random.default_rng(num_features)
    factors = rng.standard_normal((num_rows, 3)) @ rng.standard_normal(
        (3, num_features)
    )
    return factors + rng.lognormal(size=(num_rows, num_features))


def standardize(pdf: pd.DataFrame) -> pd.DataFrame:
    return ((pdf - pdf.mean()) / pdf.std(ddof=0).where(pdf.nunique() > 1)).fillna(0)


@given(st.lists(st.integers(0, 60), max_size=6))
def test_moments_merge_is_stable_for_any_split_with_large_mean(split_indices):
    values = make_correlated_data(60, 4) + 1e9
    partials = (
        Moments.of_rows(chunk, 4) for chunk in np.split(values, sorted(split_indices))
    )
    merged = reduce(Moments.merged, partials)
    assert merged.scaling().deviations == pytest.approx(values.std(axis=0), rel=1e-6)
    assert merged.correlations() == pytest.approx(np.corrcoef(values.T), abs=1e-6)


def test_tiled_correlations_are_merged_and_ranked_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(moments, "_FAN_IN", 2)
    values = make_correlated_data(200, 8)
    values[:, 4] = 0.1
    matrix = make_feature_matrix(spark, values)
    matrix = replace(matrix, rows=matrix.rows.coalesce(5))
    pdf = pd.DataFrame(values, columns=matrix.features)
    corr = pdf.loc[:, pdf.nunique() > 1].corr().stack().to_dict()

    actual_df = moments.correlations(matrix, tile_features=3)
    assert_scalable(actual_df)
    assert_rows(actual_df, [(a, b, corr.get((a, b))) for a in pdf for b in pdf])
    pairs = sorted(
        ((a, b) for a, b in corr if a != b), key=lambda p: (-round(abs(corr[p]), 9), p)
    )
    expected = [
        (rank, *pair, abs(corr[pair])) for rank, pair in enumerate(pairs, start=1)
    ]
    assert_rows(moments.rank_correlations(matrix, tile_features=3), expected)


def test_pca_scores_scan_once_to_fit_and_once_to_project(spark, tiny_dir, monkeypatch):
    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    df_class, plans = type(spark.range(1)), []
    for name in ("collect", "toArrow", "count"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    models.pca_scores(spark, tiny_dir).collect()
    assert "".join(plans).count("FileScan") == 2


def test_subspace_iteration_converges_with_close_eigenvalues(spark):
    values = make_correlated_data(400, 220)
    matrix = make_feature_matrix(spark, values)
    matrix = replace(matrix, rows=matrix.rows.coalesce(2)).materialized()
    axes, ratios = brute_force.principal_axes(standardize(pd.DataFrame(values)))
    model = fit_pca(matrix, tile_features=64)
    assert model.axes == pytest.approx(axes, abs=1e-7)
    assert model.variance_ratios == pytest.approx(ratios)
    with pytest.raises(RuntimeError, match="not settled"):
        leading_axes(matrix, 10, max_passes=1)


def test_panel_loadings_and_closest_features_match_brute_force(spark, tiny_dir):
    z = standardize(pivot(PANEL_SQL, tiny_dir, brute_force.PLACE_KEY).fillna(0))
    assert len(z.columns) > moments.TILE_FEATURES
    loadings = to_indexed_pandas(
        models.panel_loadings(spark, tiny_dir), ["component", "feature"]
    ).unstack()
    assert loadings.to_numpy() == pytest.approx(
        brute_force.principal_axes(z)[0], abs=1e-7
    )

    corr = z.loc[:, z.nunique() > 1].corr()
    closest = to_indexed_pandas(
        models.panel_closest_features(spark, tiny_dir), ["feature_a", "position"]
    )
    top_abs_corr = -np.sort(-corr.abs().to_numpy(), axis=1)[:, 1:6]
    assert closest.r.abs().to_numpy() == pytest.approx(top_abs_corr.ravel())
    expected_corr = [corr.at[a, b] for (a, _), b in closest.feature_b.items()]
    assert closest.r.to_numpy() == pytest.approx(expected_corr)
