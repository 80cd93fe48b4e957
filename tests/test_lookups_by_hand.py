"""Test the lookup routes on a synthetic store against hand-computed expected rows."""

import pytest

from tests.builders import (
    DEFAULT_RELEASE,
    write_input_table,
    make_estimate,
    make_estimates_response,
    make_lookup_request,
    make_response,
)
from tests.compare import assert_rows
from townscope import cli
from townscope.plans.lookups import validate_estimate_requests
from townscope.sources.store import Store
from townscope.tables import (
    BASE_TABLES,
    COUNTIES,
    DATASETS,
    ESTIMATES,
    GROUPS,
    LOOKUP_REQUESTS,
    PLACES,
    RESPONSES,
    STATES,
    VARIABLES,
    YEARS,
)

STATE_SCOPE = {**DEFAULT_RELEASE, "state_fips": 1}
NEW_DATASET = {"dataset_id": "new1"}
ASH_PLACE_KEY = {"state_fips": 1, "place_fips": 100}

TABLES = {
    DATASETS: [{"id": f"acs{n}", "code": "acs", "frequency": n} for n in "15"],
    YEARS: [
        {"id": 5, "dataset_id": "acs5", "year": 2019},
        {"id": 6, "dataset_id": "acs5", "year": 2020},
        {"id": 7, "dataset_id": "new1", "year": 2019},
    ],
    GROUPS: [{"id": "A", **DEFAULT_RELEASE}, {"id": "N", "year_id": 7, **NEW_DATASET}],
    VARIABLES: [
        {"id": name, "group_id": "A", **DEFAULT_RELEASE} for name in ("A_2E", "A_1E")
    ],
    STATES: [
        {"state_name": "Alpha", **STATE_SCOPE},
        {"state_name": "Alpha", **DEFAULT_RELEASE, "state_fips": 9},
    ],
    COUNTIES: [
        {"county_fips": code, "county_name": "North", **STATE_SCOPE} for code in (5, 3)
    ],
    PLACES: [{"place_fips": 100, "place_name": "Ash", **STATE_SCOPE}],
    ESTIMATES: [make_estimate(100, "A_1E", 10)] * 2,
    RESPONSES: [
        make_response(1, "years", "<h1>(2001-2002)</h1>", dataset_id="acs1"),
        make_response(2, "years", "<h1>(2005 - 2007)</h1>", dataset_id="acs1"),
        make_response(3, "years", "<h1>soon</h1>", dataset_id="acs1"),
        make_response(
            4,
            "groups",
            {"groups": [{"id": name, "purpose": "p"} for name in "CB"]},
            year=2020,
        ),
        make_response(
            5,
            "variables",
            {"variables": {name: {"label": "l"} for name in ("B_1E", "B_1M", "X_1E")}},
            year=2020,
            group_id="B",
        ),
        make_response(6, "states", [[], ["Beta", "02"], ["Bad", "x"]]),
        make_response(7, "counties", [[], ["South", "02", "007"]], state_fips=2),
        make_response(8, "places", [[], ["Birch", "01", "200"]], state_fips=1),
        make_estimates_response(9, 100, ["A_2E"], ["20"]),
        make_estimates_response(10, 100, ["A_2E"], ["21"]),
    ],
}

# Each case is (request, expected outcome, expected item count).
CASES = [
    (make_lookup_request(1, "groups", **NEW_DATASET), "unknown_dataset", 0),
    (make_lookup_request(2, "datasets", code="new", frequency="1"), "created", 0),
    (make_lookup_request(3, "groups", **NEW_DATASET), "stored", 1),
    (make_lookup_request(4, "states", **NEW_DATASET, year=1900), "unknown_year", 0),
    (make_lookup_request(5, "datasets", code="new", frequency="1"), "exists", 0),
    (make_lookup_request(6, "datasets", code="acs", frequency="3"), "invalid", 0),
    (make_lookup_request(10, "years"), "stored", 2),
    (make_lookup_request(11, "years", dataset_id="acs1"), "fetched", 3),
    (make_lookup_request(12, "years", dataset_id=None), "not_found", 0),
    (make_lookup_request(13, "groups", year=2020), "fetched", 2),
    (make_lookup_request(20, "variables", group_id="A"), "stored", 2),
    (make_lookup_request(21, "variables", group_id="B", year=2020), "fetched", 1),
    (make_lookup_request(22, "variables", group_id="C", year=2020), "not_found", 0),
    (make_lookup_request(23, "variables", group_id="a"), "unknown_group", 0),
    (make_lookup_request(30, "states"), "stored", 2),
    (make_lookup_request(31, "states", area_name="Beta"), "fetched", 1),
    (make_lookup_request(32, "states", area_name="Bad"), "not_found", 0),
    (make_lookup_request(40, "counties", state_text="Alpha"), "stored", 2),
    (make_lookup_request(41, "counties", state_text="Beta"), "fetched", 1),
    (make_lookup_request(42, "counties", state_text="alpha"), "unknown_state", 0),
    (
        make_lookup_request(43, "places", state_text="01", area_name="Birch"),
        "fetched",
        1,
    ),
    (make_lookup_request(44, "places", state_text="77"), "not_found", 0),
    (
        make_lookup_request(
            50, "estimates", **ASH_PLACE_KEY, variable_ids=["A_1E", "A_2E", "A_1E"]
        ),
        "stored",
        1,
    ),
    (
        make_lookup_request(
            51, "estimates", **ASH_PLACE_KEY, variable_ids=["A_2E", "Z_1E"]
        ),
        "fetched",
        1,
    ),
    (make_lookup_request(52, "estimates", variable_ids=[None]), "no_variables", 0),
    (make_lookup_request(53, "estimates", variable_ids=["A_1E"]), "no_geography", 0),
    (
        make_lookup_request(54, "estimates", place_fips=1, variable_ids=["A_1E"]),
        "state_required",
        0,
    ),
    (
        make_lookup_request(
            55, "estimates", **ASH_PLACE_KEY, county_fips=3, variable_ids=["A_1E"]
        ),
        "county_and_place",
        0,
    ),
    (make_lookup_request(60, "Years"), "unknown_route", 0),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Store:
    source_dir = tmp_path_factory.mktemp("lookups")
    for table, rows in {
        **TABLES,
        LOOKUP_REQUESTS: [case[0] for case in CASES] * 2,
    }.items():
        write_input_table(source_dir, table, rows)
    return Store(spark, str(source_dir))


@pytest.fixture(scope="module")
def output(spark, source, tmp_path_factory) -> Store:
    output_dir = tmp_path_factory.mktemp("answers")
    input_args = (
        f"--requests={source.root}/lookup_requests.parquet",
        f"--store={source.root}",
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        cli.main(
            ["lookups", *input_args, f"--log={source.root}", f"--output={output_dir}"]
        )
    return Store(spark, str(output_dir))


def test_writes_outcomes_rejected_requests_and_created_datasets(source, output):
    expected = [
        (request["request_id"], request["route"], *rest) for request, *rest in CASES
    ]
    assert_rows(output.read("request_outcomes"), expected)
    rejected_ids = {1, 4, 5, 6, 23, 42, 52, 53, 54, 55, 60}
    assert_rows(
        output.read("refused_requests"),
        [row[:3] for row in expected if row[0] in rejected_ids],
    )
    assert_rows(output.read(DATASETS).select("id"), [("acs1",), ("acs5",), ("new1",)])
    assert not any(source.versions(table) for table in BASE_TABLES)


EXPECTED_ANSWERS = {
    "years_answers": [
        (10, "stored", (2019, 2020)),
        (11, "fetched", (2005, 2006, 2007)),
        (12, "not_found", ()),
    ],
    "groups_answers": [
        (1, "unknown_dataset", (), 0),
        (3, "stored", ("N",), 1),
        (13, "fetched", ("B", "C"), 2),
    ],
    "variables_answers": [
        (20, "stored", ("A_1E", "A_2E"), 2),
        (21, "fetched", ("B_1E",), 1),
        (22, "not_found", (), 0),
        (23, "unknown_group", (), 0),
    ],
    "states_answers": [
        (4, "unknown_year", None, None),
        (30, "stored", 1, "Alpha"),
        (30, "stored", 9, "Alpha"),
        (31, "fetched", 2, "Beta"),
        (32, "not_found", None, None),
    ],
    "counties_answers": [
        (40, "stored", 1, 2, 3, "acs5", 2019, None),
        (41, "fetched", 2, 1, 7, "acs5", 2019, None),
        (42, "unknown_state", None, 0, None, "acs5", 2019, None),
    ],
    "matching_counties": [
        ("acs5", 2019, 1, None, "stored", 3, "North"),
        ("acs5", 2019, 1, None, "stored", 5, "North"),
        ("acs5", 2019, 2, None, "fetched", 7, "South"),
    ],
    "places_answers": [
        (43, "fetched", 1, 1, 200, "acs5", 2019, "Birch"),
        (44, "not_found", 77, 0, None, "acs5", 2019, None),
    ],
    "matching_places": [("acs5", 2019, 1, "Birch", "fetched", 200, "Birch")],
    "estimates_answers": [
        (50, "A_1E", "stored", 10.0),
        (50, "A_2E", "stored", None),
        (51, "A_2E", "fetched", 20.0),
        (51, "Z_1E", "fetched", None),
    ],
}


@pytest.mark.parametrize("table", EXPECTED_ANSWERS)
def test_result_table_matches_expected_rows(output, table):
    assert_rows(output.read(table), EXPECTED_ANSWERS[table])


def test_accepted_and_rejected_estimate_requests_are_written_to_separate_tables(
    source, store
):
    expected_errors = [
        (request["request_id"], outcome) for request, outcome, _ in CASES[-5:-1]
    ]
    actual_df = validate_estimate_requests(source, source.read(LOOKUP_REQUESTS), store)
    assert_rows(actual_df, [(50, None), (51, "unknown_group"), *expected_errors])
    assert_rows(store.read("accepted_requests").select("request_id"), [(50,)])
    assert store.read("refused_requests").count() == 5
