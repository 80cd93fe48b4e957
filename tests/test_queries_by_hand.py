"""Test queries on a synthetic dataset small enough to compute the expected rows by hand."""

from math import inf, nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DEFAULT_RELEASE,
    write_input_table,
    make_estimate,
    make_estimates_response,
    make_response,
)
from tests.compare import assert_rows
from townscope.operators.features import FeatureMatrix
from townscope.operators.profiles import pair_histograms
from townscope.plans import loads
from townscope.queries import features, ingest, reports
from townscope.queries.inputs import read_response_log, read_wide_matrix
from townscope.tables import (
    COUNTIES,
    DATASETS,
    ESTIMATES,
    GROUPS,
    INGEST_CHECKPOINTS,
    PLACE_KEY,
    PLACES,
    RESPONSES,
    STATES,
    VARIABLES,
    YEARS,
)
from townscope.variables import HIGH_SCHOOL_GRADUATES as GRADUATES
from townscope.variables import MEDIAN_HOME_VALUE as HOME
from townscope.variables import MEDIAN_RENT as RENT
from townscope.variables import POPULATION, MISSING_VALUE_SENTINEL

STATE_SCOPE = {**DEFAULT_RELEASE, "state_fips": 1}
NOW = ("acs5", 5)
THEN = ("acs5", 4)
RELEASE = ("acs5", 2019)

TABLES = {
    DATASETS: [{"id": f"acs{n}", "code": "acs", "frequency": n} for n in "15"],
    GROUPS: [
        {"id": name, "description": "d", **DEFAULT_RELEASE} for name in ("B01003", "A")
    ],
    YEARS: [{"id": 4 + n, "dataset_id": "acs5", "year": 2014 + 5 * n} for n in (0, 1)],
    INGEST_CHECKPOINTS: [
        dict(zip(INGEST_CHECKPOINTS.columns, ("acs5", 2014, True, True, True, True)))
    ],
    VARIABLES: [
        {"id": name, "group_id": name[:6], "description": "d", **DEFAULT_RELEASE}
        for name in (POPULATION, GRADUATES)
    ],
    STATES: [
        {**STATE_SCOPE, "state_name": "Alpha"},
        {**STATE_SCOPE, "state_name": "ALPHA", "year_id": 4},
    ],
    COUNTIES: [{**STATE_SCOPE, "county_fips": 7, "county_name": "North"}],
    PLACES: [
        {
            **STATE_SCOPE,
            "place_fips": place,
            "place_name": f"P{place}",
            "year_id": year_id,
        }
        for year_id, place in ((5, 1), (5, 2), (5, 3), (4, 1), (4, 2), (4, 9))
    ],
    ESTIMATES: [
        *[make_estimate(1, POPULATION, 100)] * 2,
        make_estimate(2, POPULATION, 300),
        make_estimate(3, POPULATION, MISSING_VALUE_SENTINEL),
        make_estimate(1, POPULATION, 80, year_id=4),
        make_estimate(2, POPULATION, 0, year_id=4),
        make_estimate(1, GRADUATES, 50),
        make_estimate(2, GRADUATES, 30),
        *(
            make_estimate(place, RENT, rent)
            for place, rent in ((1, 700), (2, 700), (3, 500))
        ),
        make_estimate(1, RENT, 900, state_fips=2),
        *(make_estimate(None, RENT, 800, county_fips=county) for county in (7, 8)),
        *(
            make_estimate(None, HOME, 10 * county, county_fips=county)
            for county in (7, 8)
        ),
    ],
    RESPONSES: [
        make_estimates_response(1, 3, [GRADUATES], status=503),
        *[make_estimates_response(2, 3, [GRADUATES], ["5"], call_id=1, attempt=3)] * 2,
        make_response(3, "groups", "{"),
        make_response(
            4,
            "statewide",
            [
                [],
                ["1", "01", "x"],
            ],
            year=2024,
            state_fips=1,
            variable_ids=[POPULATION],
        ),
    ],
}
# After cleaning, every feature except the last has z-scores of -1 and 1.
MATRIX = {
    "place_fips": [1, 2, 3, 4],
    "state_fips": [1, 1, 2, 3],
    "a": [None, MISSING_VALUE_SENTINEL, 2.0, 2.0],
    "b": [-inf, 4.0, nan, 4.0],
    "c": [5.0, 5.0, 5.0, 5.0],
}
Z_SCORES = {
    (1, 1): (-1.0, -1.0, 0.0),
    (1, 2): (-1.0, 1.0, 0.0),
    (2, 3): (1.0, -1.0, 0.0),
    (3, 4): (1.0, 1.0, 0.0),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by-hand")
    for table, rows in TABLES.items():
        write_input_table(path, table, rows)
    pq.write_table(pa.table(MATRIX), path / "place_matrix.parquet")
    return str(path)


def test_state_highlights_rank_largest_absolute_z_score_first(spark, folder):
    top_features_df = features.state_highlights(spark, folder).where("position = 1")
    assert_rows(
        top_features_df.select("state_fips", "feature", "mean_z"),
        [(1, "A", -1.0), (2, "A", 1.0), (3, "A", 1.0)],
    )


def test_features_are_mapped_to_feature_sets_and_latest_labels(spark, tmp_path):
    columns = ["place_fips", "state_fips", RENT.lower(), GRADUATES.lower(), "c"]
    pq.write_table(
        pa.table(MATRIX).rename_columns(columns), tmp_path / "place_matrix.parquet"
    )
    labels = {4: "Old", 5: "Estimate!!Rent:Median "}
    variables = [
        {**DEFAULT_RELEASE, "id": RENT, "description": labels[n], "year_id": n}
        for n in labels
    ]
    write_input_table(tmp_path, VARIABLES, variables)
    expected_labels, expected_sets = [], []
    for place, (rent, graduates, _) in Z_SCORES.items():
        expected_labels.append((*place, RENT, rent, labels[5], "Rent - Median"))
        expected_labels += [
            (*place, GRADUATES, graduates, None, None),
            (*place, "C", 0.0, None, None),
        ]
        expected_sets += [
            ("housing", *place, RENT, rent),
            ("education", *place, GRADUATES, graduates),
        ]
    assert_rows(features.melt_and_describe(spark, str(tmp_path)), expected_labels)
    assert_rows(features.select_feature_sets(spark, str(tmp_path)), expected_sets)


def test_current_figures_use_latest_valid_estimate_and_prefer_acs5(spark, tmp_path):
    releases = {
        1: ("acs5", 2014),
        2: ("acs1", 2019),
        3: ("acs5", 2019),
        4: ("rls5", 2024),
    }
    estimates_by_place = {
        1: [(1, 10, 1.0), (2, 20, 2.0), (3, 30, None), (3, 30, None)],
        2: [(1, 10, 1.0), (2, 20, 2.0), (3, MISSING_VALUE_SENTINEL, 3.0)],
        None: [(1, 0, 1.0), (4, 40, 4.0)],
        3: [(3, -1, None)],
    }
    rows = [
        make_estimate(
            place,
            RENT,
            value,
            margin_of_error=margin,
            dataset_id=releases[n][0],
            year_id=n,
        )
        for place, place_estimates in estimates_by_place.items()
        for n, value, margin in place_estimates
    ]
    write_input_table(
        tmp_path, ESTIMATES, [*rows, make_estimate(3, RENT, 1, year_id=2)]
    )
    write_input_table(
        tmp_path, YEARS, [dict(zip(YEARS.columns, (n, *releases[n]))) for n in releases]
    )
    assert_rows(
        reports.current_figures(spark, str(tmp_path)),
        [
            (1, None, 1, RENT, "acs5", 2019, 30.0, None),
            (1, None, 2, RENT, "acs1", 2019, 20.0, 2.0),
            (1, None, None, RENT, "acs5", 2014, 0.0, 1.0),
        ],
    )


def test_joint_histograms(spark, folder):
    matrix = FeatureMatrix.from_wide(read_wide_matrix(spark, folder), PLACE_KEY).clean()
    cells = [
        ("A", "A", 0, 0, 2),
        ("A", "A", 19, 19, 2),
        ("A", "C", 0, 0, 2),
        ("A", "C", 19, 0, 2),
    ]
    expected = [("set", *cell) for cell in (*cells, ("C", "C", 0, 0, 4))]
    assert_rows(pair_histograms(matrix, {"set": ["C", "A"]}), expected)


def test_exhausted_retries_and_rows_with_invalid_place_are_recorded(
    spark, folder, store
):
    responses_df = read_response_log(spark, folder)
    loads.replay_calls_with_retries(store, responses_df)
    assert_rows(
        store.read("exhausted_calls").select("call_id", "kind"), [(3, "groups")]
    )
    assert loads.load_estimates(store, responses_df, statewide=True).isEmpty()
    assert_rows(store.read(loads.REJECTED_ROWS), [(4, 1, ("1", "01", "x"))])
