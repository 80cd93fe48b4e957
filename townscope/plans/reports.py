"""Produce all six standard reports in one run."""

from functools import partial

from pyspark.sql import Column, DataFrame

from townscope.operators import reports
from townscope.operators.relational import union_all
from townscope.operators.star import DENORMALIZED
from townscope.plans.parallel import run_concurrently
from townscope.sources.folders import materialize
from townscope.sources.store import Store
from townscope.tables import ESTIMATES

# Select expressions that map each report to the columns of the combined summary.
_REPORT_SUMMARY_EXPRS = {
    "places": ("state_name", "double(num_places) AS value"),
    "population": ("state_name", "total_population AS value"),
    "degrees": ("state_name", "proportion_bachelors AS value"),
    "housing": (
        *reports.NAME_JOIN_KEY,
        "median_gross_rent AS value",
        "median_home_value AS home_value",
    ),
    "school_places": ("hs_attainment_proportion AS value",),
    "school_states": ("state_name", "hs_attainment_proportion AS value"),
}


def extract_variables(facts: DataFrame, condition: Column) -> DataFrame:
    """Materialize the denormalized facts matching `condition` so reports avoid repeated scans."""
    return materialize(
        facts.where(condition).select(
            *ESTIMATES.key, *reports.NAME_JOIN_KEY, "estimate"
        )
    )


def write_reports(
    facts: DataFrame, output: Store, collation: str | None = None
) -> dict[str, DataFrame]:
    """Write one table per report from denormalized place facts, and return the reports by name.

    Each report scans for its own variables, which is cheap if the facts are sorted by variable.
    """
    builders = {
        "places": partial(reports.places_per_state, facts),
        "population": partial(reports.population_by_state, facts),
        "degrees": partial(reports.degree_share_by_state, facts),
        "housing": partial(reports.rent_and_home_value, facts, collation=collation),
        "school_places": partial(
            reports.high_school_share_by_place, facts, collation=collation
        ),
        "school_states": partial(
            reports.high_school_share_by_state, facts, collation=collation
        ),
    }

    def write_report(name: str) -> DataFrame:
        return output.replace(name, builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(
                output.spark, (partial(write_report, name) for name in builders)
            ),
        )
    )


def run_reports(
    warehouse: Store,
    output: Store,
    year_id: int | None = None,
    drop_negative: bool = False,
    collation: str | None = None,
) -> dict[str, DataFrame]:
    """Write all reports from a single snapshot of the warehouse's denormalized table."""
    facts = reports.filter_place_facts(
        warehouse.read(DENORMALIZED), year_id, drop_negative
    )
    return write_reports(facts, output, collation)


def summarize_reports(results: dict[str, DataFrame]) -> DataFrame:
    """Union the reports, with the report name as `report` and its main metric as `value`."""
    combined = union_all(
        df.selectExpr(f"'{name}' AS report", *_REPORT_SUMMARY_EXPRS[name])
        for name, df in results.items()
    )
    return combined.select("report", *reports.NAME_JOIN_KEY, "value", "home_value")
