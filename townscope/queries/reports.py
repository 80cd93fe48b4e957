"""Queries that report on population, education and housing, and compare areas and releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.operators import comparisons, reports
from townscope.operators.names import CASE_INSENSITIVE_COLLATION
from townscope.operators.star import read_place_facts
from townscope.plans import reports as report_job
from townscope.plans.reports import extract_variables
from townscope.plans.warehouse import write_snapshot
from townscope.sources.store import Store
from townscope.tables import COUNTIES, ESTIMATES, PLACES, STATES, YEARS
from townscope.variables import (
    HIGH_SCHOOL_GRADUATES,
    MEDIAN_HOME_VALUE,
    MEDIAN_RENT,
    POPULATION,
)


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_place_facts(Store(spark, data_dir).read)


def _read_named_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_place_facts(Store(spark, data_dir).read, place_names=True)


def _read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read(ESTIMATES)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized table and all six reports; return the union of their key metrics."""
    warehouse = Store.scratch(spark)
    write_snapshot(Store(spark, data_dir), warehouse)
    return report_job.summarize_reports(
        report_job.run_reports(warehouse, Store.scratch(spark))
    )


def places_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places with estimates in each state."""
    return reports.places_per_state(_read_facts(spark, data_dir))


def population_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the population of each state's places."""
    return reports.population_by_state(_read_facts(spark, data_dir))


def degree_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states by their share of people with a degree, highest first."""
    return reports.degree_share_by_state(_read_facts(spark, data_dir))


def rent_home_top25(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 25 places in ascending order of median rent and home value."""
    variable_filter = F.col("variable_id").isin(MEDIAN_RENT, MEDIAN_HOME_VALUE)
    return reports.rent_and_home_value(
        extract_variables(_read_named_facts(spark, data_dir), variable_filter)
    )


def hs_share_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-school graduates as a share of each place's population."""
    variable_filter = F.col("variable_id").isin(POPULATION, HIGH_SCHOOL_GRADUATES)
    facts = extract_variables(_read_named_facts(spark, data_dir), variable_filter)
    return reports.high_school_share_by_place(facts)


def hs_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states by their share of high-school graduates, lowest first."""
    return reports.high_school_share_by_state(_read_named_facts(spark, data_dir))


def hs_share_by_alike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states by high-school share, joining on names ignoring case and trailing spaces."""
    facts = _read_named_facts(spark, data_dir)
    filtered_facts = extract_variables(
        facts, F.col("variable_id").isin(POPULATION, HIGH_SCHOOL_GRADUATES)
    )
    return reports.high_school_share_by_state(
        filtered_facts, collation=CASE_INSENSITIVE_COLLATION
    )


def current_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid estimate for each area and variable."""
    latest_df = comparisons.current_figures(
        *map(Store(spark, data_dir).read, (ESTIMATES, YEARS))
    )
    return Store.scratch(spark).replace(comparisons.CURRENT_FIGURES, latest_df)


def costliest_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release's 25 counties with the highest median rent and home value."""
    return comparisons.most_expensive_counties(
        *map(Store(spark, data_dir).read, (ESTIMATES, COUNTIES))
    )


def counties_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the counties and places with estimates, by state and release."""
    return comparisons.counties_per_state(
        *map(Store(spark, data_dir).read, (ESTIMATES, STATES))
    )


def lowest_high_school_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release's 25 places with the lowest share of high-school graduates."""
    store = Store(spark, data_dir)
    return comparisons.lowest_high_school_shares(
        store.read(ESTIMATES), store.read(PLACES)
    )


def area_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return population, education and poverty metrics per place, county and state."""
    statistics = comparisons.area_statistics(_read_estimates(spark, data_dir))
    return Store.scratch(spark).replace("area_statistics", statistics)


def place_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every place within its state and nationally by median income, rent and home value."""
    return comparisons.rank_places(_read_estimates(spark, data_dir))


def city_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each release's 35 largest, 35 middle and 35 smallest places by population."""
    return comparisons.sample_places_by_population(_read_estimates(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each estimate between consecutive stored releases."""
    return comparisons.year_over_year_change(
        *map(Store(spark, data_dir).read, (ESTIMATES, YEARS))
    )


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables and areas that were added, removed or renamed between releases."""
    return comparisons.dimension_changes(Store(spark, data_dir).read)


def approx_variable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of places with a valid estimate per variable and release."""
    return comparisons.variable_coverage(_read_estimates(spark, data_dir))
