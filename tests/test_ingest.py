"""Test ingest checkpoints, error tables and restarts on a synthetic response log of two places."""

from dataclasses import dataclass, field

import pytest

from tests.builders import make_estimates_response, make_df, make_response
from tests.compare import assert_rows, collect_rows
from townscope.operators.decode import parse_responses
from townscope.operators.geography import flatten_geography, nest_geography
from townscope.plans import loads
from townscope.plans.archive import ORIGINAL_RESPONSES, ArchivingService
from townscope.plans.ingest import (
    TABLES,
    IngestPipeline,
    mark_stage_complete,
    register_datasets,
    register_offered_years,
)
from townscope.sources.service import RecordedService, find_unanswered_requests
from townscope.sources.store import Store
from townscope.tables import (
    COUNTIES,
    ESTIMATES,
    INGEST_CHECKPOINTS,
    PLACES,
    RESPONSES,
    STATES,
    ESTIMATES_WITH_LINEAGE,
    YEARS,
)
from townscope.variables import POPULATION

RESPONSE_LOG = [
    make_response(
        1, "groups", {"groups": [{"id": "B01003", "purpose": "People"}, {"id": "B2"}]}
    ),
    make_response(
        2, "variables", {"variables": {POPULATION: {"label": "All"}}}, group_id="B01003"
    ),
    make_response(3, "states", [[], ["Alpha", "01"]]),
    make_response(4, "counties", [[], ["North", "01", "003"]], state_fips=1),
    make_response(
        5, "places", [[], ["Ash", "01", "100"], ["Birch", "01", "200"]], state_fips=1
    ),
    make_estimates_response(6, 100, [POPULATION], ["N/A"], ["1000"]),
    make_estimates_response(7, 200, [POPULATION], status=503),
    make_estimates_response(8, None, [POPULATION], ["9000"], county_fips=3),
]
RETRY_RESPONSE = make_estimates_response(
    9, 200, [POPULATION], ["500"], call_id=7, attempt=2
)


@dataclass(frozen=True)
class SpyService(RecordedService):
    """Test spy that records each request kind and raises ConnectionError for `fails_on`."""

    fails_on: str | None = None
    asked: list[str] = field(default_factory=list)

    def answer(self, kind, requests):
        if kind == self.fails_on:
            raise ConnectionError(kind)
        self.asked.append(kind)
        return super().answer(kind, requests)


def flags(store: Store) -> tuple:
    (row,) = collect_rows(store.read(INGEST_CHECKPOINTS))
    return row[2:]


def test_ingest_resumes_after_interruption_and_failed_call(spark, store):
    log_df = make_df(spark, RESPONSES, RESPONSE_LOG * 2)
    with pytest.raises(ConnectionError):
        IngestPipeline(store, SpyService(log_df, fails_on="places")).run(years=[2019])
    assert flags(store) == (True, True, False, False)
    assert store.read(COUNTIES).count() == 1

    service = SpyService(log_df)
    IngestPipeline(store, service).run(years=[2019])
    assert service.asked == ["states", "counties", "places", "estimates"]
    assert flags(store) == (True, True, True, False)

    service = SpyService(make_df(spark, RESPONSES, [*RESPONSE_LOG, RETRY_RESPONSE]))
    report_df = IngestPipeline(store, service, places_only=False).resume().report()
    assert_rows(
        report_df.where("NOT skipped"), [("acs5", 2019, "estimates", False, 1, 2)]
    )
    assert flags(store) == (True, True, True, True)

    IngestPipeline(store, service).resume()
    assert service.asked == ["estimates"]
    assert [store.read(table).count() for table in (YEARS, *TABLES.values())] == [
        1
    ] * 5 + [2, 3]
    assert_rows(
        store.read(ESTIMATES).select("county_fips", "place_fips", "estimate"),
        [(None, 100, 1000.0), (None, 200, 500.0), (3, None, 9000.0)],
    )
    assert_rows(store.read(loads.FAILED_CALLS).select("call_id", "status"), [(7, 503)])
    assert_rows(store.read(loads.INVALID_ENTRIES).select("id"), [("B2",)])
    assert_rows(
        store.read(loads.REJECTED_CELLS), [(6, 1, 1, POPULATION, "N/A", "not_numeric")]
    )


def test_unanswered_request_leaves_stage_incomplete(spark, store):
    partial_log = RESPONSE_LOG[:6]
    IngestPipeline(store, RecordedService(make_df(spark, RESPONSES, partial_log))).run(
        years=[2019]
    )
    assert flags(store) == (True, True, True, False)
    unanswered_request = ("estimates", "acs5", 2019, None, 1, None, 200, (POPULATION,))
    assert_rows(store.read(loads.UNANSWERED_REQUESTS), [unanswered_request])

    IngestPipeline(
        store,
        RecordedService(make_df(spark, RESPONSES, [*partial_log, RETRY_RESPONSE])),
    ).resume()
    assert flags(store) == (True, True, True, True)
    assert_rows(store.read(ESTIMATES).select("place_fips"), [(100,), (200,)])
    assert store.read(loads.UNANSWERED_REQUESTS).isEmpty()


def test_partially_answered_batch_reports_missing_variables(spark):
    requests_df = make_df(
        spark, RESPONSES, [make_estimates_response(1, 100, ["A", "B", "C"])]
    )
    log_df = make_df(
        spark,
        RESPONSES,
        [
            make_estimates_response(2, 100, ["B", "Z"]),
            make_estimates_response(3, 100, ["C"], status=500),
        ],
    )
    unanswered_df = find_unanswered_requests(
        "estimates", requests_df, parse_responses(log_df, "estimates")
    )
    assert_rows(unanswered_df.select("variable_ids"), [(("A", "C"),)])


def test_discover_picks_up_new_years_and_late_margins_and_archives_responses(
    spark, store
):
    def run_discovery(*extra_responses: dict) -> None:
        log_df = make_df(
            spark, RESPONSES, [*RESPONSE_LOG, RETRY_RESPONSE, *extra_responses] * 2
        )
        IngestPipeline(
            store, ArchivingService(RecordedService(log_df), store), margins=True
        ).discover()

    run_discovery(make_response(20, "years", "<h1>(2019-2019)</h1>"))
    assert flags(store) == (True, True, True, False)
    run_discovery(
        make_response(21, "years", "<h1>(2019-2020)</h1>"),
        make_estimates_response(22, 100, ["B01003_001M"], ["7"], kind="margins"),
        make_estimates_response(23, 200, ["B01003_001M"], ["-2"], kind="margins"),
    )
    assert_rows(
        store.read(INGEST_CHECKPOINTS),
        [("acs5", 2019, *[True] * 4), ("acs5", 2020, *[False] * 4)],
    )
    lineage_df = store.read(ESTIMATES_WITH_LINEAGE).select(
        "estimate", "margin_of_error", "response_id"
    )
    assert_rows(lineage_df, [(1000.0, 7.0, 6), (500.0, None, 9)])
    archived_df = (
        store.read(ORIGINAL_RESPONSES)
        .where("url LIKE 'https://%'")
        .select("response_id")
    )
    assert_rows(archived_df, [(n,) for n in (*range(1, 8), 9, *range(20, 24))])
    assert_rows(
        store.read(loads.REJECTED_CELLS).select("reason"),
        [("not_numeric",), ("negative",)],
    )


@pytest.mark.parametrize("kind", ["estimates", "statewide"])
def test_load_estimates_accepts_arbitrary_dataset_ids(spark, store, kind):
    dataset_ids = ["x" * 300, "", "a/b"]
    responses = [
        make_estimates_response(
            n, 1, ["A"], ["1", "01", "1"], kind=kind, dataset_id=dataset_ids[n]
        )
        for n in range(3)
    ]
    estimates_df = loads.load_estimates(
        store, make_df(spark, RESPONSES, responses), kind == "statewide"
    )
    assert_rows(estimates_df.select("dataset_id"), zip(dataset_ids))


def test_estimates_stage_stays_incomplete_while_geography_is_incomplete(spark, store):
    failed_response = make_response(10, "places", None, state_fips=1, status=None)
    service = RecordedService(
        make_df(spark, RESPONSES, [*RESPONSE_LOG, RETRY_RESPONSE, failed_response])
    )
    IngestPipeline(store, service).run(years=[2019])
    assert flags(store) == (True, True, False, False)
    assert store.read(ESTIMATES).count() == 2


def test_mark_stage_complete_accepts_only_known_stages(store):
    mark_stage_complete(store, "acs5", 2019, "geography")
    with pytest.raises(ValueError, match="unknown stage"):
        mark_stage_complete(store, "acs5", 2019, "margins")
    assert flags(store) == (False, False, True, False)


def test_register_datasets_rejects_unknown_frequency(store):
    with pytest.raises(ValueError, match="must end in"):
        register_datasets(store, ["acs3"])


def test_register_offered_years_is_idempotent(spark, store):
    register_datasets(store, ["acs5"])
    years_response = make_response(1, "years", "<h1>(2020-2021)</h1>")
    service = RecordedService(make_df(spark, RESPONSES, [years_response]))
    assert [register_offered_years(store, service).count() for _ in range(2)] == [2, 0]
    assert_rows(store.read(YEARS), [(1, "acs5", 2020), (2, "acs5", 2021)])


def test_reloading_one_year_preserves_other_years(spark, store):
    initial_responses = [
        make_estimates_response(1, 1, ["A"], ["1"]),
        make_estimates_response(2, 1, ["A", "B"], ["2", "3"], year=2024),
    ]
    loads.load_estimates(store, make_df(spark, RESPONSES, initial_responses))
    revised_df = make_df(
        spark, RESPONSES, [make_estimates_response(3, 1, ["A"], ["4"], year=2024)]
    )
    estimates_df = loads.load_estimates(store, revised_df)
    assert_rows(estimates_df.select("year", "estimate"), [(2019, 1.0), (2024, 4.0)])


def test_empty_variable_filter_keeps_all_groups(spark, store):
    groups_body = {
        "groups": [{"id": "B9", "purpose": "Other"}, {"id": "", "purpose": "No id"}]
    }
    log_df = make_df(spark, RESPONSES, [make_response(1, "groups", groups_body)])
    counts = [
        loads.load_catalog(store, log_df, variable_ids)[0].count()
        for variable_ids in ([POPULATION], [])
    ]
    assert counts == [0, 1]
    assert store.read(loads.INVALID_ENTRIES).count() == 1


@pytest.mark.parametrize("codes_per_page", [None, 8])
def test_nest_and_flatten_geography_round_trip(spark, odd_dir, codes_per_page):
    states_df, *child_dfs = map(Store(spark, odd_dir).read, (STATES, COUNTIES, PLACES))
    nested_df = nest_geography(states_df, *child_dfs, codes_per_page)
    for flat_df, stored_df in zip(
        flatten_geography(nested_df), (states_df, *child_dfs)
    ):
        expected_df = stored_df.join(states_df, list(STATES.key), "semi").select(
            flat_df.columns
        )
        assert_rows(flat_df, collect_rows(expected_df))
