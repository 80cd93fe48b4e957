"""Queries that load survey service responses and plan further requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.operators import decode, geography
from townscope.operators.relational import flag_matches, union_all
from townscope.operators.releases import select_scopes, with_year
from townscope.plans import ingest, loads, requests
from townscope.plans.archive import ArchivingService
from townscope.queries.inputs import read_repartitioned_log, read_response_log
from townscope.sources.service import RecordedService
from townscope.sources.store import Store
from townscope.tables import (
    COUNTIES,
    ESTIMATES,
    PLACE_KEY,
    PLACES,
    RELEASE_KEY,
    RELEASE_ID_KEY,
    STATES,
    ESTIMATES_WITH_LINEAGE,
    VARIABLES,
    YEARS,
)
from townscope.variables import WANTED_VARIABLES


def ingest_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the default releases from the log into an empty store; return denormalized estimates."""
    store = Store.scratch(spark)
    ingest.IngestPipeline(
        store, RecordedService(read_response_log(spark, data_dir))
    ).run()
    variables = store.read(VARIABLES).selectExpr(
        *RELEASE_ID_KEY, "id AS variable_id", "description AS variable_description"
    )
    return (
        with_year(store.read(ESTIMATES), store.read(YEARS))
        .join(variables, [*RELEASE_ID_KEY, "variable_id"])
        .join(store.read(STATES), list(STATES.key))
        .join(store.read(PLACES), list(PLACES.key))
        .select(
            *RELEASE_KEY,
            "state_fips",
            "state_name",
            "place_fips",
            "place_name",
            "group_id",
            "variable_id",
            "variable_description",
            "estimate",
        )
    )


def ingest_offered_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available groups and years of both surveys; return estimates with their lineage."""
    store = Store.scratch(spark)
    service = ArchivingService(
        RecordedService(read_response_log(spark, data_dir)), store
    )
    ingest.IngestPipeline(store, service, wanted_variables=(), margins=True).discover(
        ["acs1", "acs5"]
    )
    variables = store.read_or_empty(VARIABLES).selectExpr(
        *RELEASE_ID_KEY, "id AS variable_id"
    )
    return (
        select_scopes(store.read(YEARS))
        .join(variables, list(RELEASE_ID_KEY), "left")
        .join(store.read_or_empty(ESTIMATES_WITH_LINEAGE), variables.columns, "left")
        .select(
            *RELEASE_KEY,
            "variable_id",
            *PLACE_KEY,
            "estimate",
            "margin_of_error",
            "response_id",
        )
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted ingest on a copy of the store; count the existing and added keys."""
    store = Store(spark, data_dir).writable_copy()
    return (
        ingest.IngestPipeline(
            store, RecordedService(read_response_log(spark, data_dir))
        )
        .resume()
        .report()
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the selected groups of every logged release; return each with its variables."""
    groups, variables = loads.load_catalog(
        Store.scratch(spark), read_response_log(spark, data_dir)
    )
    renamed_groups = groups.withColumnsRenamed(
        {"id": "group_id", "description": "group_description"}
    )
    renamed_variables = variables.withColumnsRenamed(
        {"id": "variable_id", "description": "variable_description"}
    )
    return renamed_groups.join(renamed_variables, [*RELEASE_KEY, "group_id"], "left")


def load_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the states, counties and places of every logged release; return their union."""
    tables = loads.load_geography(
        Store.scratch(spark), read_response_log(spark, data_dir)
    )
    return union_all(
        df.selectExpr(
            *RELEASE_KEY,
            f"'{level}' AS level",
            "state_fips",
            f"{level}_fips AS fips",
            f"{level}_name AS name",
        )
        for level, df in zip(decode.AREA_LEVELS.values(), tables)
    )


def load_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged place, county and state responses into the long-format estimates table."""
    return loads.load_estimates(
        Store.scratch(spark), read_repartitioned_log(spark, data_dir)
    )


def load_statewide_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load estimates from statewide responses, which cover all places in a state."""
    log = read_response_log(spark, data_dir)
    estimates = loads.load_estimates(Store.scratch(spark), log, statewide=True)
    return estimates.select(*RELEASE_KEY, *PLACE_KEY, "variable_id", "estimate")


def quarantine_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every estimate cell that a load rejects, with its raw text and the reason."""
    return loads.quarantine_cells(
        Store.scratch(spark), read_repartitioned_log(spark, data_dir)
    )


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged call with retries; return its final response and backoff time."""
    responses = loads.replay_calls_with_retries(
        Store.scratch(spark), read_response_log(spark, data_dir)
    )
    return responses.select(
        "call_id", "ok", "attempts", "response_id", "status", "body", "backoff_seconds"
    )


def extract_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the survey years from the heading of every fetched release page."""
    pages = decode.decode_release_pages(
        decode.parse_responses(read_response_log(spark, data_dir), "years")
    )
    return pages.selectExpr(
        "response_id", "outcome", "ifnull(years, array()) AS years"
    ).distinct()


def register_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the years listed on release pages; return the years table with an `added` flag."""
    store = Store(spark, data_dir).writable_copy()
    added = ingest.register_offered_years(
        store, RecordedService(read_response_log(spark, data_dir))
    )
    return flag_matches(store.read(YEARS), added.select("id"), "added")


def decode_group_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry of every group list, flagging the groups selected for ingest."""
    parsed = decode.parse_responses(read_response_log(spark, data_dir), "groups")
    entries = decode.explode_entries(parsed, "groups").select(
        *decode.ENTRY_KEY,
        *RELEASE_KEY,
        F.col("id").alias("group_id"),
        F.col("text").alias("description"),
        "variables_count",
        decode.is_wanted(F.col("id"), WANTED_VARIABLES).alias("wanted"),
    )
    return entries.distinct()


def nest_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored state with its counties and places as nested columns."""
    return geography.nest_geography(
        *map(Store(spark, data_dir).read, (STATES, COUNTIES, PLACES))
    )


def update_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the stages whose logged calls all succeeded; return each release's next stage."""
    store = Store(spark, data_dir).writable_copy()
    return ingest.update_ingest_checkpoints(store, read_response_log(spark, data_dir))


def build_estimate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one request per stored area (place or county) and variable batch."""
    return requests.plan_estimate_requests(Store(spark, data_dir), Store.scratch(spark))


def build_statewide_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the load of all places with one request per state and batch, to save quota."""
    return requests.plan_statewide_requests(
        Store(spark, data_dir), Store.scratch(spark)
    )


def schedule_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan requests for missing place estimates, scheduled within the daily quota."""
    return requests.plan_backfill(Store(spark, data_dir), Store.scratch(spark))


def run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store from the log; return the added estimates."""
    store = Store(spark, data_dir).writable_copy()
    return requests.run_backfill(
        store, RecordedService(read_response_log(spark, data_dir))
    )
