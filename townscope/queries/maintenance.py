"""Queries that audit, extract from and update the store. Writes go to a copy of the store."""

from pyspark.sql import DataFrame, SparkSession

from townscope.operators.relational import select_where
from townscope.plans import maintenance
from townscope.plans.writes import update_where
from townscope.queries.inputs import read_repartitioned_log, read_response_log
from townscope.sources.service import RecordedService
from townscope.sources.sql import run_sql
from townscope.sources.store import Store
from townscope.tables import ESTIMATES
from townscope.variables import MEDIAN_INCOME, MISSING_VALUE_SENTINEL

PLACES_ABOVE_THRESHOLD = """
    SELECT dataset_id, year_id, state_fips,
           count(*) AS n_places,
           count_if(contains(place_name, :mark)) AS n_marked,
           max(estimate) AS top_estimate
    FROM (
        SELECT dataset_id, year_id, state_fips, place_fips, max(estimate) AS estimate
        FROM estimates
        WHERE variable_id = :variable AND estimate >= :minimum
        GROUP BY ALL
    )
    JOIN geo_places USING (dataset_id, year_id, state_fips, place_fips)
    GROUP BY ALL
"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored key that violates a uniqueness, foreign key or length constraint."""
    return maintenance.audit_base_tables(Store(spark, data_dir), Store.scratch(spark))


def append_estimate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each response's estimates as an atomic batch; return each batch's outcome."""
    store = Store(spark, data_dir).writable_copy()
    return maintenance.append_batches(store, read_response_log(spark, data_dir))


def upsert_revised_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest fetched estimates into the store; return the inserted and updated rows."""
    store = Store(spark, data_dir).writable_copy()
    return maintenance.upsert_revisions(store, read_repartitioned_log(spark, data_dir))


def merge_margins_of_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetched margins of error into the stored estimates; return the matched estimates."""
    store = Store(spark, data_dir).writable_copy()
    return maintenance.merge_margins(store, read_response_log(spark, data_dir))


def fetch_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch missing margins of error for stored estimates; return the outcome for each margin."""
    store = Store(spark, data_dir).writable_copy()
    return maintenance.fetch_margins(
        store, RecordedService(read_response_log(spark, data_dir))
    )


def update_estimates_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set missing median incomes to zero in non-county rows; return the updated rows."""
    return update_where(
        Store(spark, data_dir).writable_copy(),
        ESTIMATES,
        conditions={
            "variable_id": MEDIAN_INCOME,
            "estimate": MISSING_VALUE_SENTINEL,
            "county_fips": None,
        },
        values={"estimate": 0.0, "margin_of_error": None},
    )


def select_estimates_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-year income brackets for all places and years, deduplicated and sorted."""
    return select_where(
        Store(spark, data_dir).read(ESTIMATES),
        filters={"dataset_id": "acs5", "group_id": "B19001", "county_fips": None},
        order_by=("year_id", "state_fips", "place_fips", "variable_id"),
    )


def run_parameterized_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-income places per state and release, and those with an apostrophe in the name."""
    parameters = {"variable": MEDIAN_INCOME, "minimum": 75000, "mark": "'"}
    return run_sql(Store(spark, data_dir), PLACES_ABOVE_THRESHOLD, parameters)
