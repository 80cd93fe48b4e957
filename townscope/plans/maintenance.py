"""Store maintenance between ingests: audit tables and merge batches, revisions and margins."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from townscope.functions.columns import matches_all
from townscope.functions.text import to_estimate_id
from townscope.functions.urls import Endpoints
from townscope.operators import revisions
from townscope.operators.constraints import find_all_violations, check_schema
from townscope.operators.decode import estimate_cell_count, parse_responses
from townscope.operators.relational import join_on, materialize_deduplicated
from townscope.operators.releases import with_year_id
from townscope.operators.requests import build_margin_requests
from townscope.plans.loads import UNANSWERED_REQUESTS, build_quarantine_writes
from townscope.plans.parallel import run_concurrently
from townscope.session import tune_partition_sizes
from townscope.sources.folders import materialize
from townscope.sources.service import SurveyService, find_unanswered_requests
from townscope.sources.store import Store
from townscope.tables import (
    AREA_KEY,
    BASE_TABLES,
    DOUBLE,
    ESTIMATES,
    RELEASE_ID_KEY,
    STRING,
    ESTIMATES_WITH_LINEAGE,
    YEARS,
    Table,
)


def audit_base_tables(store: Store, output: Store) -> DataFrame:
    """Validate the base tables' schemas, then write and return all constraint violations."""
    for table in BASE_TABLES:
        actual_schema = store.delivered_schema(table)
        if actual_schema is not None:
            check_schema(table, actual_schema)
    tables = {table: store.read(table) for table in BASE_TABLES}
    with tune_partition_sizes(store.spark, tables[ESTIMATES].count()):
        return output.replace("violations", find_all_violations(tables))


def append_batches(store: Store, log: DataFrame) -> DataFrame:
    """Append each valid place response as an all-or-nothing batch, and return the outcomes."""
    place_responses = log.where(
        "kind = 'estimates' AND place_fips IS NOT NULL AND status = 200"
    )
    parsed = parse_responses(
        with_year_id(place_responses, store.read(YEARS)), "estimates"
    )
    columns = (
        "response_id",
        *RELEASE_ID_KEY,
        *AREA_KEY,
        "variable_ids",
        "content",
        "good",
    )
    batches = materialize_deduplicated(parsed.select(*columns), ["response_id"]).where(
        "good"
    )

    outcomes = materialize(revisions.batch_outcomes(batches, store.read))
    accepted = batches.join(
        outcomes.where("outcome = 'appended'"), "response_id", "semi"
    )
    store.replace("refused_batches", outcomes.where("outcome != 'appended'"))
    store.append(ESTIMATES, revisions.extract_batch_cells(accepted))
    return outcomes


def _estimates_table_with_columns(**extra_columns: DataType) -> Table:
    """Return the estimates table definition with extra columns.

    The write returns the extra columns, but readers ignore them. Intended for merged rows, which
    are already partitioned by area.
    """
    return replace(
        ESTIMATES_WITH_LINEAGE,
        columns={**ESTIMATES_WITH_LINEAGE.columns, **extra_columns},
        dealt=True,
    )


def upsert_revisions(
    store: Store, log: DataFrame, logged_only: bool = False
) -> DataFrame:
    """Upsert new and revised estimates, keeping one row per key, and return the changes.

    With `logged_only`, releases without a successful response in the log are not rewritten, so they
    keep any duplicates. The cost then scales with the refetched releases, not the whole table.
    """
    existing = store.read(ESTIMATES_WITH_LINEAGE)
    years = store.read(YEARS)
    parsed = parse_responses(log, "estimates")
    table = _estimates_table_with_columns(action=STRING, old_estimate=DOUBLE)
    if logged_only:
        successful = with_year_id(parsed.where("status = 200"), years)
        conditions = (
            successful.agg(F.collect_set("year_id").alias("year_id")).first().asDict()
        )
        existing = existing.where(matches_all(conditions))
        write = partial(store.replace_where, where=[conditions])
    else:
        write = store.replace
    with tune_partition_sizes(
        store.spark, existing.count() + estimate_cell_count(parsed)
    ):
        written = write(table, revisions.upsert_estimates(existing, parsed, years))
    return written.where("action IS NOT NULL").selectExpr(
        *revisions.SCOPED_FIGURE_KEY,
        "action",
        "old_estimate",
        "estimate AS new_estimate"
    )


def update_margins(store: Store, margins: DataFrame) -> DataFrame:
    """Apply each non-null `margin` to its stored estimates, and return those estimates.

    Only the releases and variables present in `margins` are rewritten.
    """
    affected_ids = margins.agg(
        *(F.collect_set(name).alias(name) for name in ("year_id", "variable_id"))
    )
    conditions = affected_ids.first().asDict()
    existing = store.read(ESTIMATES_WITH_LINEAGE).where(matches_all(conditions))
    with tune_partition_sizes(store.spark, existing.count()):
        updated = revisions.apply_margins(existing, margins)
        written = store.replace_where(
            _estimates_table_with_columns(margin=DOUBLE), updated, [conditions]
        )
    return written.where("margin IS NOT NULL")


def merge_margins(store: Store, log: DataFrame) -> DataFrame:
    """Merge fetched margins of error into the stored estimates, and return the matched estimates.

    Margins without a matching estimate are written to `unmatched_margins`.
    """
    parsed = parse_responses(log, "margins")
    margins = materialize(revisions.decode_margins(parsed, store.read(YEARS)))
    matched = update_margins(store, margins)
    unmatched = join_on(
        margins, matched, revisions.SCOPED_FIGURE_KEY, "anti", ESTIMATES.optional
    )
    store.replace("unmatched_margins", unmatched)
    return matched.select(
        *revisions.SCOPED_FIGURE_KEY, "estimate", "margin_of_error"
    ).distinct()


def fill_requested_margins(
    store: Store, requests: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Fill in only the requested margins from the responses, and return each margin's outcome."""
    with tune_partition_sizes(store.spark, estimate_cell_count(requests)):
        outcomes = materialize(revisions.margin_outcomes(requests, parsed))
    filled = with_year_id(outcomes.where("outcome = 'filled'"), store.read(YEARS))
    keyed = filled.withColumn("variable_id", to_estimate_id(F.col("margin_id")))
    update_margins(
        store,
        keyed.selectExpr(*revisions.SCOPED_FIGURE_KEY, "margin_of_error AS margin"),
    )
    return outcomes


def fetch_margins(
    store: Store, service: SurveyService, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """Fetch and backfill the margins of error missing from stored estimates.

    Returns each margin's outcome. Also writes the request plan, unanswered requests and rejected
    cells.
    """
    plan = build_margin_requests(store.read(ESTIMATES), store.read(YEARS))
    plan = store.replace(
        "margin_requests", plan.withColumn("url", endpoints.url("margins"))
    )
    parsed = materialize(parse_responses(service.answer("margins", plan), "margins"))
    unanswered = find_unanswered_requests("margins", plan, parsed)
    writes = [
        partial(fill_requested_margins, store, plan, parsed),
        partial(
            store.replace_where, UNANSWERED_REQUESTS, unanswered, [{"kind": "margins"}]
        ),
        *build_quarantine_writes(store, {"margins": parsed}),
    ]
    return run_concurrently(store.spark, writes)[0]
