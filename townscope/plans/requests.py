"""Plan and send the requests that load estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.bodies import is_valid_response
from townscope.functions.columns import first_matching_label
from townscope.functions.urls import Endpoints
from townscope.operators import decode, requests
from townscope.operators.relational import spread
from townscope.operators.releases import with_year_id
from townscope.session import tune_partition_sizes
from townscope.sources.folders import materialize
from townscope.sources.service import SurveyService
from townscope.sources.store import Store
from townscope.tables import (
    COUNTIES,
    ESTIMATES,
    PLACE_KEY,
    PLACES,
    RELEASE_KEY,
    RELEASE_ID_KEY,
    VARIABLES,
    YEARS,
)


def plan_estimate_requests(
    store: Store,
    output: Store,
    places_only: bool = False,
    endpoints: Endpoints = Endpoints(),
) -> DataFrame:
    """Write and return one request URL per area (place or county) and variable batch."""
    counties = None if places_only else store.read(COUNTIES)
    areas = spread(requests.select_request_areas(store.read(PLACES), counties))
    plan = requests.build_estimate_requests(
        areas, store.read(VARIABLES), store.read(YEARS)
    ).select(
        *RELEASE_KEY,
        F.expr("if(place_fips IS NULL, 'county', 'place')").alias("level"),
        "state_fips",
        F.coalesce("place_fips", "county_fips").alias("fips"),
        *requests.BATCH_KEY,
        F.size("variable_ids").alias("n_variables"),
        endpoints.url("estimates").alias("url"),
    )
    return output.replace("estimate_requests", plan)


def plan_statewide_requests(
    store: Store, output: Store, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """Write and return one URL per state and batch, with the count of place requests it replaces."""
    states = (
        store.read(PLACES)
        .groupBy(*RELEASE_ID_KEY, "state_fips")
        .agg(F.count("*").alias("n_places"))
    )
    plan = requests.build_estimate_requests(
        states, store.read(VARIABLES), store.read(YEARS)
    ).select(
        *RELEASE_KEY,
        "state_fips",
        *requests.BATCH_KEY,
        F.size("variable_ids").alias("n_variables"),
        "n_places",
        endpoints.url("statewide").alias("url"),
    )
    return output.replace("statewide_requests", plan)


def _find_missing_batches(store: Store) -> DataFrame:
    places = spread(store.read(PLACES))
    return requests.build_backfill_requests(
        places, *map(store.read, (VARIABLES, YEARS, ESTIMATES))
    )


def plan_backfill(
    store: Store, output: Store, daily_quota: int = requests.REQUESTS_PER_DAY
) -> DataFrame:
    """Write and return requests for missing place estimates, scheduled within the daily quota."""
    plan = requests.schedule_by_daily_quota(_find_missing_batches(store), daily_quota)
    return output.replace("backfill_requests", plan)


def run_backfill(store: Store, service: SurveyService) -> DataFrame:
    """Request the estimates missing for stored places; append and return those received.

    Unlike an ingest, this also backfills releases that the ledger marks as complete.
    """
    batches = _find_missing_batches(store).withColumn(
        "county_fips", F.expr("bigint(NULL)")
    )
    # Force a sort-merge join: id arrays compress so well on disk that the planner would otherwise
    # broadcast millions of them.
    missing = materialize(batches).hint("merge")
    parsed = decode.parse_responses(service.answer("estimates", missing), "estimates")
    missing_keys = missing.select(
        *PLACE_KEY, *RELEASE_KEY, F.explode("variable_ids").alias("variable_id")
    )
    fetched = decode.decode_estimates(decode.explode_data_rows(parsed)).join(
        missing_keys, missing_keys.columns, "semi"
    )
    with tune_partition_sizes(
        store.spark,
        max(decode.estimate_cell_count(missing), decode.estimate_cell_count(parsed)),
    ):
        return store.append(ESTIMATES, with_year_id(fetched, store.read(YEARS)))


def fetch_place_estimates(store: Store, service: SurveyService) -> DataFrame:
    """Request estimates for every stored place and batch, and return each call's outcome.

    The outcome is `fetched`, `failed` (no valid response yet) or `waiting` (deferred by the daily
    quota).
    """
    areas = requests.select_request_areas(spread(store.read(PLACES)))
    plan = requests.build_estimate_requests(
        areas, store.read(VARIABLES), store.read(YEARS)
    )
    outcome = first_matching_label(
        {
            "fetched": F.bool_or(is_valid_response()),
            "failed": F.count("response_id") > 0,
        },
        otherwise="waiting",
    )
    return (
        service.answer("estimates", plan)
        .groupBy("call_id", *RELEASE_KEY, *PLACE_KEY, "variable_ids")
        .agg(F.count("response_id").alias("attempts"), outcome.alias("outcome"))
    )
