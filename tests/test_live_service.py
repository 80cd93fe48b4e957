"""Test the live API client with stub transports. No test opens a network connection."""

import io
import json
import operator
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from urllib.error import HTTPError

from tests.builders import DEFAULT_RELEASE, NOON, write_input_table
from tests.compare import assert_rows
from townscope.operators.calls import RetryPolicy
from townscope.plans.ingest import IngestPipeline
from townscope.plans.requests import fetch_place_estimates
from townscope.sources import live
from townscope.sources.live import CALL_LOG, HttpTransport, LiveService
from townscope.tables import ESTIMATES, INGEST_CHECKPOINTS, PLACES, VARIABLES, YEARS
from townscope.variables import POPULATION

NO_WAIT_POLICY = RetryPolicy(tries=3, first_wait=0.0)


def make_place_list_requests(spark, n_states: int):
    columns = "'acs5' AS dataset_id", "2019 AS year", "id AS state_fips"
    return spark.range(n_states).selectExpr(*columns)


def test_retry_policy_uses_exponential_backoff():
    assert [RetryPolicy().wait_before(n) for n in range(1, 6)] == [0, 0.5, 1, 2, 4]
    assert RetryPolicy().total_wait(5) == 7.5


def test_retries_error_statuses_and_malformed_bodies_without_duplicate_calls(
    spark, store, tmp_path
):
    def transport(url):
        state = url[-2:]
        with open(tmp_path / state, "a") as counter_file:
            counter_file.write("x")
            attempts = counter_file.tell()
        if state == "02":
            return 503, None
        return 200, "[[" if state == "01" and attempts == 1 else "[[]]"

    responses_df = LiveService(store, transport, retry=NO_WAIT_POLICY).answer(
        "places", make_place_list_requests(spark, 3)
    )
    for _ in range(2):
        assert_rows(
            responses_df.groupBy("state_fips").max("attempt"), [(0, 1), (1, 2), (2, 3)]
        )
    assert [(tmp_path / state).read_text() for state in ("00", "01", "02")] == [
        "x",
        "xx",
        "xxx",
    ]
    assert_rows(store.read(CALL_LOG).select("response_id"), [(n,) for n in range(1, 7)])


def test_request_queue_drains_as_daily_quota_resets(store):
    write_input_table(
        store.root, YEARS, [{"id": 5, "dataset_id": "acs5", "year": 2019}]
    )
    write_input_table(
        store.root,
        VARIABLES,
        [{"id": POPULATION, "group_id": "B01003", **DEFAULT_RELEASE}],
    )
    write_input_table(
        store.root,
        PLACES,
        [{"place_fips": n, "state_fips": 1, **DEFAULT_RELEASE} for n in range(10)],
    )
    service = LiveService(
        store, lambda url: (200, "[[]]"), retry=NO_WAIT_POLICY, daily_quota=4
    )
    for hours, n_fetched in ((0, 4), (11, 4), (12, 8), (48, 10)):
        clock = partial(operator.add, NOON, timedelta(hours=hours))
        calls_df = fetch_place_estimates(store, replace(service, clock=clock))
        expected = [(1, "fetched")] * n_fetched + [(0, "waiting")] * (10 - n_fetched)
        assert_rows(calls_df.select("attempts", "outcome"), expected)


def test_ingest_by_state_completes_with_two_days_of_quota(spark, store):
    bodies_by_path = {
        "/groups": {"groups": [{"name": "B01003", "description": "People"}]},
        "/groups/B01003.json": {"variables": {POPULATION: {"label": "All"}}},
        "?get=NAME&for=state:*": [[], ["Alpha", "01"]],
        "?get=NAME&for=county:*&in=state:01": [[]],
        "?get=NAME&for=place:*&in=state:01": [[], ["Ash", "01", "00100"]],
        f"?get={POPULATION}&for=place:*&in=state:01": [
            [],
            [7, "01", "00100"],
            [8, "01", "00999"],
        ],
    }

    def transport(url):
        return 200, json.dumps(bodies_by_path[url.partition("acs5")[2]])

    for quota, is_complete in ((5, False), (10, True)):
        service = LiveService(store, transport, retry=NO_WAIT_POLICY, daily_quota=quota)
        IngestPipeline(store, service, by_state=True).run(years=[2019])
        assert_rows(
            store.read(INGEST_CHECKPOINTS),
            [("acs5", 2019, True, True, True, is_complete)],
        )
    assert_rows(store.read(ESTIMATES).select("place_fips", "estimate"), [(100, 7.0)])
    assert store.read(CALL_LOG).count() == len(bodies_by_path)


def test_respects_concurrency_limit(spark, store):
    def transport(url):
        start = time.time()
        time.sleep(0.1)
        return 200, f"[[{start},{time.time()}]]"

    responses_df = LiveService(store, transport, concurrency=3).answer(
        "places", make_place_list_requests(spark, 12)
    )
    intervals = [
        tuple(map(float, row.body.strip("[]").split(",")))
        for row in responses_df.collect()
    ]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 3
    )


def test_api_key_is_sent_but_redacted_from_response(monkeypatch):
    requested_urls = []

    class EchoResponse(io.BytesIO):
        status = 200

        def __init__(self, url, timeout):
            super().__init__(url.encode())
            requested_urls.append(url)

    # Dummy API key, used only in this test.
    monkeypatch.setenv("SURVEY_API_KEY", "not-a-real-key")
    monkeypatch.setattr(live, "urlopen", EchoResponse)
    assert HttpTransport()("u?get=A") == (200, "u?get=A&key=")
    assert requested_urls == ["u?get=A&key=not-a-real-key"]


def test_http_errors_and_timeouts_are_returned_as_statuses(monkeypatch):
    errors = [TimeoutError(), HTTPError("u", 429, "slow down", None, None)]

    def failing_urlopen(url, timeout):
        raise errors.pop()

    monkeypatch.setattr(live, "urlopen", failing_urlopen)
    assert [HttpTransport()("u") for _ in range(2)] == [(429, None), (None, None)]
