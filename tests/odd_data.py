"""Edge-case rows to append to a sample dataset. All are synthetic, including the corrupt bodies."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    DEFAULT_RELEASE,
    make_arrow_table,
    make_estimate,
    make_estimates_response,
    make_lookup_request,
    make_response,
)
from townscope import tables
from townscope.variables import (
    HIGH_SCHOOL_GRADUATES,
    MEDIAN_HOME_VALUE,
    MEDIAN_INCOME,
    MEDIAN_RENT,
    POPULATION,
    MISSING_VALUE_SENTINEL,
    build_variable_ids,
)

HUGE_INT = 10**17
PRE_EPOCH_TIME = datetime(1969, 1, 1, 0, 30, tzinfo=UTC)
EDGE_CASE_STATE = {"state_fips": 777}
# The dataset ID and the year ID both exist, but not as a pair.
MISMATCHED_RELEASE = {"dataset_id": "acs1", "year_id": 1}
VARIABLE_PAIR = [POPULATION, MEDIAN_INCOME]


def _catalog_rows() -> dict:
    def make_variable(
        variable_id: str, group_id: str, description: str = "Estimate!!Odd:"
    ) -> dict:
        return {
            "id": variable_id,
            "description": description,
            "group_id": group_id,
            **DEFAULT_RELEASE,
        }

    def make_place(place_fips: int, name: str) -> dict:
        return {
            "place_fips": place_fips,
            "place_name": name,
            **EDGE_CASE_STATE,
            **DEFAULT_RELEASE,
        }

    group_fields = {"description": "Odd", "variables_count": 3}
    return {
        tables.YEARS: [{"id": 40, "dataset_id": "gone5", "year": 2019}],
        tables.GROUPS: [
            {"id": "X1", **group_fields, **DEFAULT_RELEASE},
            {"id": "B01003", **group_fields, **MISMATCHED_RELEASE},
        ],
        tables.VARIABLES: [
            *(
                make_variable(variable_id, "X1")
                for variable_id in build_variable_ids("X1", range(1, 131))
            ),
            make_variable(POPULATION.lower(), "B01003"),
            make_variable("odd.`name`", "X1", "é" * 256),
            make_variable("state_fips", "X1"),
            make_variable(POPULATION, "B01003") | MISMATCHED_RELEASE,
        ],
        tables.STATES: [
            {**EDGE_CASE_STATE, "state_name": "Odd", **DEFAULT_RELEASE},
            {"state_fips": 778, "state_name": "Odd", **DEFAULT_RELEASE},
            {"state_fips": 779, "state_name": "", **DEFAULT_RELEASE},
            {**EDGE_CASE_STATE, "state_name": "odd ", **MISMATCHED_RELEASE},
        ],
        tables.COUNTIES: [
            {
                "county_fips": 12345,
                "county_name": "Long",
                **EDGE_CASE_STATE,
                **DEFAULT_RELEASE,
            }
        ],
        tables.PLACES: [
            make_place(1, "Twin's"),
            make_place(2, "Twin's"),
            make_place(0, ""),
            make_place(HUGE_INT, "Far"),
        ],
    }


def _estimate_rows() -> list[dict]:
    rows = [
        *[make_estimate(1, POPULATION, 100)] * 300,
        make_estimate(1, POPULATION, 40, county_fips=12345),
        make_estimate(1, POPULATION.lower(), 7, group_id="B01003"),
        make_estimate(1, "odd.`name`", 8, group_id="X1"),
        make_estimate(1, "state_fips", 9, group_id="X1"),
        make_estimate(1, "X1_064E", 1),
        make_estimate(1, MEDIAN_INCOME, 80_000, group_id="X1", margin_of_error=5.0),
        make_estimate(2, MEDIAN_INCOME, 80_000),
        make_estimate(2, POPULATION, 0),
        make_estimate(3, POPULATION, 55, **MISMATCHED_RELEASE),
        make_estimate(HUGE_INT, POPULATION, -999999999),
        make_estimate(None, POPULATION, 5000),
        *[
            make_estimate(
                None, MEDIAN_INCOME, MISSING_VALUE_SENTINEL, margin_of_error=1.0
            )
        ]
        * 2,
    ]
    for variable_id in (HIGH_SCHOOL_GRADUATES, MEDIAN_RENT, MEDIAN_HOME_VALUE):
        rows += [
            make_estimate(place_fips, variable_id, 20) for place_fips in (0, 1, 2, 4)
        ]
        rows.append(make_estimate(None, variable_id, 9e6, county_fips=12345))
    return [row | EDGE_CASE_STATE for row in rows]


def _response_rows() -> list[dict]:
    base_id = 9_000_000
    unloaded_release = {"dataset_id": "acs1", "year": 2022}
    places_body = [[], ["A", 0, 5], ["B", 0, "05"], [None, 0, 6], ["C", 0, -7]]
    rows = [
        make_estimates_response(-5, 0, VARIABLE_PAIR, [12, 1.50], ["13", "14"]),
        make_estimates_response(
            base_id + 1, 0, [POPULATION, None, POPULATION], ["x", "1", " +.5e1 "]
        ),
        make_estimates_response(
            base_id + 2, 1, VARIABLE_PAIR, ["100", "81000", "extra"]
        ),
        make_estimates_response(
            base_id + 3, HUGE_INT, ["X1_001E", "X1_002E"], ["1", "2"]
        ),
        make_estimates_response(
            base_id + 4, HUGE_INT, ["X1_002E", "X1_003E"], ["3", "4"]
        ),
        make_estimates_response(
            base_id + 5, HUGE_INT, ["X1_003E", "X1_004E"], ["5", "6"]
        ),
        make_estimates_response(
            base_id + 6, 2, ["NOUNDERSCORE", "X1_001E"], ["5."], []
        ),
        make_estimates_response(
            base_id + 7, 2, VARIABLE_PAIR, ["1", "2"], county_fips=12345
        ),
        make_estimates_response(base_id + 8, 2, VARIABLE_PAIR, ["1", True]),
        make_estimates_response(
            base_id + 9, 2, VARIABLE_PAIR, body='[["a"],["1","2"]] trailing'
        ),
        make_estimates_response(base_id + 10, 2, VARIABLE_PAIR, body="[]"),
        make_estimates_response(
            base_id + 11, 2, VARIABLE_PAIR, ["1", "2"], dataset_id=""
        ),
        make_estimates_response(base_id + 12, 2, [], ["1"], attempt=7),
        make_estimates_response(
            base_id + 13, 2, VARIABLE_PAIR, ["1", "2"], kind="other", year=1999
        ),
        make_estimates_response(
            base_id + 14, 2, VARIABLE_PAIR, ["1", "2"], variable_ids=None
        ),
        make_estimates_response(
            2**63 - 1, 0, [MEDIAN_INCOME], ["3"], fetched_at=PRE_EPOCH_TIME
        ),
        make_estimates_response(
            base_id + 15,
            1,
            ["B19013_001M", POPULATION, "X1_009M"],
            [6, 7, 8],
            kind="margins",
        ),
        make_estimates_response(
            base_id + 16, 1, ["B19013_001M"], ["-5"], kind="margins"
        ),
        make_estimates_response(
            base_id + 17,
            9,
            VARIABLE_PAIR,
            [1, 2, 0, 7],
            [3, 4, 0, "007"],
            [5],
            kind="statewide",
        ),
        make_response(base_id + 18, "places", places_body),
        make_response(base_id + 19, "counties", [[], [], ["9"], ["D", "1" * 19]]),
        make_response(
            base_id + 20,
            "states",
            [[], ["Odd", "0777"], ["Other", 777]],
            **unloaded_release,
        ),
        make_response(base_id + 21, "groups", {"groups": [{"name": "X1"}, 5]}),
        make_response(base_id + 22, "groups", {"groups": []}, year=2001),
        make_response(
            base_id + 23, "years", "<h1>(7-9)</h1>", dataset_id="rls5", year=None
        ),
    ]
    return [row | EDGE_CASE_STATE for row in rows] * 2


def _lookup_rows() -> list[dict]:
    unloaded_release = {"dataset_id": "acs1", "year": 2022}
    requests = [
        ("datasets", {"code": "", "frequency": "1"}),
        ("datasets", {"code": "é" * 254, "frequency": "5"}),
        ("datasets", {"code": "é" * 255, "frequency": "5"}),
        ("years", {"dataset_id": "gone5"}),
        ("groups", {"dataset_id": "gone5"}),
        ("variables", {"group_id": "X1"}),
        ("variables", {"group_id": None}),
        ("states", {"area_name": ""}),
        ("states", {"area_name": "Other", **unloaded_release}),
        ("counties", {"state_text": "Odd"}),
        ("counties", {"state_text": "Other", **unloaded_release}),
        ("counties", {"state_text": "777", "dataset_id": "gone5"}),
        ("places", {"state_text": "0777", "area_name": "Twin's"}),
        ("places", {"state_text": "777", "area_name": "B"}),
        ("places", {"state_text": "777\n"}),
        ("places", {"state_text": ""}),
        (
            "estimates",
            {
                **EDGE_CASE_STATE,
                "place_fips": 1,
                "variable_ids": [*VARIABLE_PAIR, *VARIABLE_PAIR, None, "Z"],
            },
        ),
        (
            "estimates",
            {**EDGE_CASE_STATE, "place_fips": 0, "variable_ids": VARIABLE_PAIR},
        ),
        ("estimates", {**EDGE_CASE_STATE, "variable_ids": VARIABLE_PAIR}),
        ("estimates", {**EDGE_CASE_STATE, "place_fips": 1, "variable_ids": [None]}),
    ]
    return [
        make_lookup_request(-n, route, **columns)
        for n, (route, columns) in enumerate(requests, 1)
    ] * 2


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy a data directory, appending the edge-case rows to its tables."""
    rows_by_table = _catalog_rows() | {
        tables.ESTIMATES: _estimate_rows(),
        tables.RESPONSES: _response_rows(),
        tables.LOOKUP_REQUESTS: _lookup_rows(),
        tables.DATASETS: [],
        tables.INGEST_CHECKPOINTS: [],
    }
    for table, rows in rows_by_table.items():
        edge_cases = make_arrow_table(table, rows)
        sample = pq.read_table(source_dir / f"{table.name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), target_dir / f"{table.name}.parquet"
        )

    matrix = pq.read_table(source_dir / "place_matrix.parquet")
    null_feature_rows = [
        {"place_fips": place_fips, **EDGE_CASE_STATE} for place_fips in range(14)
    ]
    combined = pa.concat_tables(
        [matrix, pa.Table.from_pylist(null_feature_rows, matrix.schema)]
    )
    pq.write_table(combined, target_dir / "place_matrix.parquet")
