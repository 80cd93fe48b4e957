"""Test feature matrix preprocessing, profiling, display names and CSV import/export."""

from math import inf, nan

import numpy as np
import pytest

from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from townscope.operators.features import FeatureMatrix
from townscope.operators.labels import build_display_names
from townscope.operators.profiles import profile_by_group
from townscope.queries import features, features_sql
from townscope.queries.inputs import read_wide_matrix, z_scores
from townscope.sources.local import create_local_df
from townscope.sources.matrix_csv import export_matrix_csv, read_matrix_csv
from townscope.tables import PLACE_KEY, PLACE_MATRIX, VARIABLES
from townscope.variables import FEATURE_SETS, MISSING_VALUE_SENTINEL


@pytest.fixture(scope="module")
def table(spark):
    return create_local_df(
        spark,
        [
            (1, 1, 1000.0, 100.0, 0.1, nan, None),
            (2, 1, 500.0, 150.0, 0.1, inf, None),
            (3, 1, 100.0, 10.0, 0.1, -inf, None),
            (4, 2, MISSING_VALUE_SENTINEL, 5.0, 0.1, -222222222.0, None),
            (5, 3, 2000.0, 300.0, 0.1, 0.1 + 0.2, None),
        ],
        "place_fips long, state_fips long, b01003_001e double, b17001_002e double,"
        " constant double, irregular double, unknown double",
    )


def assert_cells(matrix: FeatureMatrix, expected: dict[str, list[float]]) -> None:
    """Assert values in both long and wide formats, which apply the transformations differently."""
    long_pdf = (
        matrix.melt()
        .toPandas()
        .pivot(index="place_fips", columns="feature", values="value")
    )
    wide_pdf = matrix.to_wide(name_of=str).toPandas().sort_values("place_fips")
    for feature, values in expected.items():
        assert long_pdf[feature].tolist() == pytest.approx(values, abs=1e-6)
        assert wide_pdf[feature].tolist() == pytest.approx(values, abs=1e-6)


def test_clean_per_capita_and_standardize(table):
    rates = FeatureMatrix.from_wide(table, PLACE_KEY).clean().per_capita()
    assert_cells(
        rates,
        {
            "B17001_002E": [0.1, 0.3, 0.1, 0, 0.15],
            "IRREGULAR": [0, 0, 0, -222222222, 0.3],
        },
    )
    z = [-0.306186, 1.735055, -0.306186, -1.326807, 0.204124]
    assert_cells(
        rates.standardize(), {"B17001_002E": z, "CONSTANT": [0] * 5, "UNKNOWN": [0] * 5}
    )


def test_preprocessing_accepts_custom_parameters(table):
    matrix = FeatureMatrix.from_wide(table, PLACE_KEY).clean(
        sentinels=[-222222222.0], fill=-1.0
    )
    assert_cells(
        matrix.per_capita(["CONSTANT", "ABSENT"], population="ABSENT"),
        {"IRREGULAR": [-1, -1, -1, -1, 0.3], "CONSTANT": [0] * 5, "UNKNOWN": [-1] * 5},
    )


def test_to_wide_returns_expected_schema(spark, tiny_dir):
    stored_df = read_wide_matrix(spark, tiny_dir)
    matrix = FeatureMatrix.from_wide(stored_df, PLACE_MATRIX.key).clean()
    assert matrix.to_wide().dtypes == stored_df.dtypes
    assert len(matrix.to_wide(FEATURE_SETS["housing"]).columns) == 2 + 6


def test_melt_and_pivot_round_trip(spark, tiny_dir):
    matrix = FeatureMatrix.from_wide(read_wide_matrix(spark, tiny_dir), PLACE_KEY)
    long_df = (
        matrix.melt("estimate").withColumnRenamed("feature", "variable_id").dropna()
    )
    pivoted = FeatureMatrix.from_long(
        long_df.union(long_df), PLACE_KEY, matrix.features
    )
    assert_rows(pivoted.melt().dropna(), collect_rows(long_df))


def test_exact_profiles_match_sql_for_larger_states(spark, small_dir):
    profiles_df = features.state_profile(spark, small_dir)
    assert_matches_sql(profiles_df, features_sql.STATE_PROFILES, small_dir)


def test_profiles_histograms_and_wide_tables_use_no_python_udfs(spark, tiny_dir):
    matrix = z_scores(spark, tiny_dir)
    approx_plan = get_physical_plan(profile_by_group(matrix, exact=False))
    other_dfs = (
        profile_by_group(matrix),
        matrix.to_wide(),
        features.pair_histograms(spark, tiny_dir),
    )
    assert "percentile_approx" in approx_plan
    assert not any(
        "Arrow" in plan or "Python" in plan
        for plan in (approx_plan, *map(get_physical_plan, other_dfs))
    )


def test_failed_export_preserves_previous_version(spark, tmp_path):
    matrix_df = create_local_df(
        spark, [(1, 2, 3.0)], "place_fips long, state_fips long, a double"
    )
    export_matrix_csv(matrix_df, str(tmp_path))
    failing_df = spark.range(1).selectExpr(
        "id", "double(raise_error('disk full')) AS a"
    )
    with pytest.raises(Exception, match="disk full"):
        export_matrix_csv(failing_df, str(tmp_path))
    assert_rows(read_matrix_csv(spark, str(tmp_path)), [(1, 2, 3.0)])


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, small_dir):
    by_state = brute_force.z_scores(brute_force.read_matrix(small_dir)).groupby(
        "state_fips"
    )
    actual = (
        features.approx_state_profile(spark, small_dir)
        .toPandas()
        .sort_values("feature")
    )
    for state, z in by_state:
        sorted_z = np.sort(z, axis=0)
        n = len(z)
        rows = actual[actual.state_fips == state]
        assert rows.n_places.tolist() == [n] * z.shape[1]
        for column, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            low = max(1, int((q - 0.01) * n))
            high = min(n, int(np.ceil((q + 0.01) * n)) + 1)
            assert (
                rows[column]
                .between(sorted_z[low - 1] - 1e-6, sorted_z[high - 1] + 1e-6)
                .all()
            )


def test_colliding_labels_are_disambiguated():
    labels = {
        "A": "Total",
        "B": "total",
        "C": "State_FIPS",
        "D": "",
        "E": "d",
        "F": "Total (A)",
    }
    assert build_display_names(PLACE_KEY, "ABCDEFG", labels) == {
        "A": "Total (A)#2",
        "B": "total (B)",
        "C": "State_FIPS (C)",
        "D": "D",
        "E": "d (E)",
        "F": "Total (A)",
        "G": "G",
    }


def test_csv_round_trip_preserves_special_values(spark, table, tmp_path):
    reloaded_df = read_matrix_csv(spark, export_matrix_csv(table, str(tmp_path)))
    assert reloaded_df.dtypes == table.dtypes
    assert repr(sorted(collect_rows(reloaded_df))) == repr(collect_rows(table))


@pytest.mark.parametrize(
    "text", ["B,A\n1,1,2,3", "A\n1,1,2", "A,B,C\n1,1,2,3,4", "A,B\n1,1,2,x"]
)
def test_csv_with_mismatched_header_or_malformed_number_is_rejected(
    spark, tmp_path, text
):
    (tmp_path / "matrix.csv").write_text(f"place_fips,state_fips,{text}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_matrix_csv(spark, str(tmp_path), ["A", "B"]).collect()
