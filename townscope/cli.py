"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from townscope.functions.urls import Endpoints
from townscope.operators.comparisons import CURRENT_FIGURES, current_figures
from townscope.operators.names import CASE_INSENSITIVE_COLLATION
from townscope.operators.requests import REQUESTS_PER_DAY
from townscope.plans import increments, maintenance, requests, study, warehouse
from townscope.plans.archive import ArchivingService
from townscope.plans.full_load import BOTH_SURVEYS, full_load
from townscope.plans.ingest import DEFAULT_DATASETS, DEFAULT_YEARS, IngestPipeline
from townscope.plans.lookups import run_lookups
from townscope.plans.place_index import PlaceIndex
from townscope.plans.refresh import refresh_pipeline
from townscope.plans.reports import run_reports, summarize_reports
from townscope.plans.writes import validate_and_insert
from townscope.queries.index import discover_queries
from townscope.session import build_session
from townscope.sources.live import LiveService
from townscope.sources.matrix_csv import read_matrix_csv
from townscope.sources.service import RecordedService, SurveyService
from townscope.sources.sql import run_sql
from townscope.sources.store import Store
from townscope.streaming.jobs import STREAM_JOBS
from townscope.tables import (
    BASE_TABLES,
    ESTIMATES,
    LOOKUP_REQUESTS,
    RESPONSES,
    VARIABLES,
    YEARS,
)
from townscope.variables import WANTED_VARIABLES

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_TABLES_BY_NAME = {table.name: table for table in BASE_TABLES}
_MERGE_MODES = {
    "batches": maintenance.append_batches,
    "revisions": partial(maintenance.upsert_revisions, logged_only=True),
    "margins": maintenance.merge_margins,
}


def _build_endpoints(options: argparse.Namespace) -> Endpoints:
    return Endpoints(options.url or Endpoints.data, options.release_page)


def _build_service(spark: SparkSession, options: argparse.Namespace) -> SurveyService:
    log_store = Store(spark, options.log)
    if options.url:
        return LiveService(
            log_store,
            endpoints=_build_endpoints(options),
            daily_quota=options.daily_quota,
        )
    return RecordedService(log_store.read(RESPONSES))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load releases into a store, skipping completed stages."""
    store = Store(spark, options.store)
    service = _build_service(spark, options)
    if options.archive:
        service = ArchivingService(service, store, _build_endpoints(options))
    variables = () if options.all_groups else WANTED_VARIABLES
    pipeline = IngestPipeline(
        store,
        service,
        variables,
        not options.counties,
        options.by_state,
        options.margins,
    )
    if options.discover:
        return pipeline.discover(options.datasets).report()
    return (
        pipeline.resume()
        if options.resume
        else pipeline.run(options.datasets, options.years)
    ).report()


def _fetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch estimates for all stored places, or missing margins of error, within the quota."""
    store = Store(spark, options.store)
    service = _build_service(spark, options)
    if options.what == "margins":
        return maintenance.fetch_margins(store, service, _build_endpoints(options))
    return requests.fetch_place_estimates(store, service)


def _lookups(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Resolve a Parquet table of lookup requests from a store, falling back to the service."""
    requests_df = spark.read.schema(LOOKUP_REQUESTS.schema).parquet(options.requests)
    store = Store(spark, options.store)
    output = Store(spark, options.output)
    return run_lookups(
        store, requests_df, _build_service(spark, options), output, options.collation
    )


def _insert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append Parquet rows to a base table, rejecting the batch if any row fails validation."""
    df = spark.read.parquet(options.rows)
    return validate_and_insert(
        Store(spark, options.store), _TABLES_BY_NAME[options.table], df
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from a store, or incrementally load new dimension members and facts."""
    store = Store(spark, options.store)
    target = Store(spark, options.warehouse)
    if options.load_no is None:
        return warehouse.rebuild_warehouse(store, target)
    return increments.load_warehouse(target, store.read, options.load_no)


def _stale(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the warehouse facts whose source estimates have been revised since they were loaded."""
    target = Store(spark, options.warehouse)
    output = Store(spark, options.output)
    return increments.find_stale_facts(
        target, Store(spark, options.store).read(ESTIMATES), output
    )


def _matrix(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export a warehouse's place matrix, or a subset of its variables, as CSV."""
    path = warehouse.export_matrix(Store(spark, options.warehouse), options.variables)
    print(f"matrix exported to {path}")
    return read_matrix_csv(spark, path)


def _full_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load all available releases and groups, with margins, and build the warehouse matrix."""
    stores = Store(spark, options.store), Store(spark, options.warehouse)
    service = _build_service(spark, options)
    return full_load(
        service, *stores, options.datasets, _build_endpoints(options)
    ).cells()


def _index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the place index from the store's estimates, or append rows to it."""
    store = Store(spark, options.store)
    if options.rows:
        return PlaceIndex(store).append(spark.read.parquet(options.rows))
    return PlaceIndex(store).rebuild(store.read(ESTIMATES))


def _place(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up one place's estimates in the place index built by `index`."""
    filters = options.dataset, options.year_id, options.group, options.variable
    return PlaceIndex(Store(spark, options.store)).find(
        options.state, options.place, *filters
    )


def _current(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the latest usable estimate for each area and variable across both surveys."""
    current_df = current_figures(
        *map(Store(spark, options.store).read, (ESTIMATES, YEARS))
    )
    return Store(spark, options.output).replace(CURRENT_FIGURES, current_df)


def _reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the six standard reports from a warehouse."""
    source = Store(spark, options.warehouse)
    output = Store(spark, options.output)
    report_args = options.year_id, options.drop_negative, options.collation
    return summarize_reports(run_reports(source, output, *report_args))


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the socioeconomic tier study on a CSV matrix, with labels from a store."""
    matrix_df = read_matrix_csv(spark, options.matrix)
    variables_df = Store(spark, options.store).read(VARIABLES)
    return study.run_study(
        matrix_df, variables_df, Store(spark, options.output), options.sweeps
    )


def _diagnose(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the study's model fit diagnostics for each place and state in a CSV matrix."""
    matrix_df = read_matrix_csv(spark, options.matrix)
    return study.run_diagnostics(
        matrix_df, Store(spark, options.output), options.silhouettes
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run ingest, warehouse, reports and study, starting from the first stale stage."""
    releases = options.datasets, options.years
    return refresh_pipeline(
        spark,
        options.folder,
        _build_service(spark, options),
        *releases,
        options.by_state,
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write all violations of a store's key, foreign key and length constraints."""
    return maintenance.audit_base_tables(
        Store(spark, options.store), Store(spark, options.output)
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a daily request schedule to backfill a store's missing estimates."""
    return requests.plan_backfill(
        Store(spark, options.store), Store(spark, options.output)
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the response log into a store: append batches, upsert revisions or merge margins."""
    responses_df = Store(spark, options.log).read(RESPONSES)
    return _MERGE_MODES[options.what](Store(spark, options.store), responses_df)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table as files arrive in a directory."""
    store = Store(spark, options.store)
    output = Store(spark, options.output)
    return STREAM_JOBS[options.job].run(options.inbox, store, output, options.every)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the tables of a store."""
    return run_sql(Store(spark, options.store), options.statement, options.parameters)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a data directory."""
    return discover_queries()[options.name](spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "townscope", description="Household-survey analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_options: str, uses_service: bool = False
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="PATH")
        if uses_service:
            subparser.add_argument(
                "--log", required=True, metavar="PATH", help="the response log"
            )
            subparser.add_argument(
                "--url", help="call the service here instead of replaying the log"
            )
            subparser.add_argument("--daily-quota", type=int, default=REQUESTS_PER_DAY)
            subparser.add_argument(
                "--release-page",
                default=Endpoints.release_page,
                help="the page that lists a survey's years; %%s stands for its frequency",
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        return subparser

    ingest_parser = add_command("ingest", _ingest, "store", uses_service=True)
    ingest_parser.add_argument(
        "--counties", action="store_true", help="load county figures too"
    )
    ingest_parser.add_argument(
        "--resume", action="store_true", help="take every registered release"
    )
    ingest_parser.add_argument(
        "--discover", action="store_true", help="take every year on offer"
    )
    ingest_parser.add_argument(
        "--all-groups", action="store_true", help="not only the study's groups"
    )
    ingest_parser.add_argument(
        "--margins", action="store_true", help="load margins of error too"
    )
    ingest_parser.add_argument(
        "--archive", action="store_true", help="keep the responses in the store"
    )
    for load_parser in (
        ingest_parser,
        add_command("refresh", _refresh, "folder", uses_service=True),
    ):
        load_parser.add_argument(
            "--by-state", action="store_true", help="one call per state"
        )
        load_parser.add_argument("--datasets", nargs="+", default=DEFAULT_DATASETS)
        load_parser.add_argument("--years", nargs="+", type=int, default=DEFAULT_YEARS)
    fetch_parser = add_command("fetch", _fetch, "store", uses_service=True)
    fetch_parser.add_argument("what", choices=("estimates", "margins"))
    lookups_parser = add_command(
        "lookups", _lookups, "requests", "store", "output", uses_service=True
    )
    add_command("insert", _insert, "store", "rows").add_argument(
        "table", choices=_TABLES_BY_NAME
    )
    warehouse_parser = add_command("warehouse", _warehouse, "store", "warehouse")
    warehouse_parser.add_argument(
        "--load-no", type=int, help="add to the warehouse, as this load"
    )
    add_command("stale", _stale, "store", "warehouse", "output")
    add_command("matrix", _matrix, "warehouse").add_argument("--variables", nargs="+")
    full_load_parser = add_command(
        "full-load", _full_load, "store", "warehouse", uses_service=True
    )
    full_load_parser.add_argument("--datasets", nargs="+", default=BOTH_SURVEYS)
    add_command("index", _index, "store").add_argument(
        "--rows", metavar="PATH", help="Parquet rows to add"
    )
    place_parser = add_command("place", _place, "store")
    for name in ("state", "place", "--year-id"):
        place_parser.add_argument(name, type=int)
    for name in ("--dataset", "--group", "--variable"):
        place_parser.add_argument(name)
    add_command("current", _current, "store", "output")
    reports_parser = add_command("reports", _reports, "warehouse", "output")
    reports_parser.add_argument(
        "--year-id", type=int, help="report on one release only"
    )
    reports_parser.add_argument(
        "--drop-negative", action="store_true", help="skip missing-value codes"
    )
    for collation_parser in (lookups_parser, reports_parser):
        collation_parser.add_argument(
            "--collation",
            nargs="?",
            const=CASE_INSENSITIVE_COLLATION,
            help="compare names by a Spark collation; alone, ignore case and trailing spaces",
        )
    study_parser = add_command("study", _study, "matrix", "store", "output")
    study_parser.add_argument(
        "--sweeps", action="store_true", help="also score other values of k"
    )
    diagnose_parser = add_command("diagnose", _diagnose, "matrix", "output")
    diagnose_parser.add_argument(
        "--silhouettes", action="store_true", help="also score each place's tier"
    )
    add_command("audit", _audit, "store", "output")
    add_command("backfill", _backfill, "store", "output")
    add_command("merge", _merge, "store", "log").add_argument(
        "what", choices=_MERGE_MODES
    )
    stream_parser = add_command("stream", _stream, "inbox", "store", "output")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    sql_parser = add_command("sql", _sql, "store")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameters", type=json.loads, metavar="JSON", help="values for each :name"
    )
    query_parser = add_command("query", _query, "data")
    queries = discover_queries()
    query_parser.add_argument("name", choices=sorted(queries), metavar="name")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then show the first rows of its result or save it as Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("townscope").setLevel(logging.INFO)
    result_df = options.run(build_session(), options)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)
