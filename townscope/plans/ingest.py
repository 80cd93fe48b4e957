"""Resumable ingestion from the survey service into a store's base tables.

There are four stages, each run for all releases where it is pending. Groups and then variables run
concurrently with geography, and estimates run last. A stage builds its requests from data already
in the store, inserts only new keys, and is marked complete in the checkpoint table once every
planned request has a valid response. The job can therefore be safely restarted at any point.
"""

import logging
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from concurrent.futures import Future
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from townscope.functions.bodies import is_valid_response
from townscope.functions.columns import matches_any
from townscope.operators import constraints, decode, ledger
from townscope.operators.calls import failed_calls
from townscope.operators.relational import repartition_by_area, flag_matches, union_all
from townscope.operators.releases import (
    FREQUENCIES,
    build_new_year_rows,
    select_scopes,
    with_year,
    with_year_id,
)
from townscope.operators.requests import (
    build_estimate_requests,
    build_margin_requests,
    select_request_areas,
)
from townscope.plans.loads import UNANSWERED_REQUESTS, build_quarantine_writes
from townscope.plans.maintenance import fill_requested_margins
from townscope.plans.parallel import background_executor, run_concurrently
from townscope.plans.writes import insert_if_absent
from townscope.session import tune_partition_sizes
from townscope.sources.folders import materialize
from townscope.sources.local import create_local_df
from townscope.sources.service import SurveyService, find_unanswered_requests
from townscope.sources.store import Store
from townscope.tables import (
    COUNTIES,
    DATASETS,
    GROUPS,
    INGEST_CHECKPOINTS,
    PLACES,
    RELEASE_KEY,
    RELEASE_ID_KEY,
    STATES,
    ESTIMATES_WITH_LINEAGE,
    VARIABLES,
    YEARS,
    Table,
)
from townscope.variables import WANTED_VARIABLES

logger = logging.getLogger(__name__)

DEFAULT_DATASETS = ("acs5",)
DEFAULT_YEARS = (2019, 2024)

# The target table for each response kind.
TABLES = {
    "groups": GROUPS,
    "variables": VARIABLES,
    "states": STATES,
    "counties": COUNTIES,
    "places": PLACES,
    "estimates": ESTIMATES_WITH_LINEAGE,
}
# A stage builds requests from the output of its upstream stages, so they must complete first.
_STAGE_DEPENDENCIES = {
    "variables": ("groups",),
    "estimates": ("variables", "geography"),
}


def register_datasets(store: Store, dataset_ids: Iterable[str]) -> None:
    """Insert the datasets missing from the store. An id is a code plus a frequency, e.g. `acs5`."""
    rows = [
        (dataset_id, dataset_id[:-1], dataset_id[-1:])
        for dataset_id in dict.fromkeys(dataset_ids)
    ]
    for dataset_id, _, frequency in rows:
        if frequency not in FREQUENCIES:
            raise ValueError(
                f"dataset id {dataset_id!r} must end in one of {FREQUENCIES}"
            )
    insert_if_absent(
        store, DATASETS, create_local_df(store.spark, rows, DATASETS.schema)
    )


def register_years(store: Store, releases_df: DataFrame) -> DataFrame:
    """Insert the releases missing from the year table with new ids; return the inserted rows."""
    return store.append(
        YEARS, build_new_year_rows(releases_df, store.read_or_empty(YEARS))
    )


def register_offered_years(store: Store, service: SurveyService) -> DataFrame:
    """Register every year on the stored datasets' release pages; return the inserted rows."""
    requests_df = store.read(DATASETS).selectExpr("id AS dataset_id")
    parsed_df = decode.parse_responses(service.answer("years", requests_df), "years")
    unanswered_df = find_unanswered_requests("years", requests_df, parsed_df)
    write_unanswered = partial(
        store.replace_where, UNANSWERED_REQUESTS, unanswered_df, [{"kind": "years"}]
    )
    run_concurrently(
        store.spark,
        [write_unanswered, *build_quarantine_writes(store, {"years": parsed_df})],
    )
    pages_df = decode.decode_release_pages(parsed_df)
    available_df = pages_df.select("dataset_id", F.explode_outer("years").alias("year"))
    return register_years(store, available_df.where("year IS NOT NULL"))


def mark_stage_complete(store: Store, dataset_id: str, year: int, stage: str) -> None:
    """Manually mark a stage complete for one release, e.g. to accept permanently failing calls."""
    schema = f"dataset_id string, year int, {ledger.stage_flag_column(stage)} boolean"
    completed_df = create_local_df(store.spark, [(dataset_id, year, True)], schema)
    store.replace(
        INGEST_CHECKPOINTS,
        ledger.upsert_outcomes(store.read_or_empty(INGEST_CHECKPOINTS), completed_df),
    )


def update_ingest_checkpoints(store: Store, log_df: DataFrame) -> DataFrame:
    """Upsert checkpoints from a response log, and return them with `created` and `next_stage`.

    Every known release gets a row. A stage is marked complete if it has calls and all succeeded.
    """
    before_df = store.read_or_empty(INGEST_CHECKPOINTS)
    outcomes_df = ledger.stage_outcomes(
        log_df.withColumn("good", is_valid_response()), ledger.stage_of_kind()
    )
    updates_df = union_all([outcomes_df, store.read(YEARS).select(*RELEASE_KEY)])
    after_df = store.replace(
        INGEST_CHECKPOINTS, ledger.upsert_outcomes(before_df, updates_df)
    )
    return flag_matches(after_df, before_df.select(*RELEASE_KEY), "stored").select(
        *RELEASE_KEY,
        (~F.col("stored")).alias("created"),
        *map(ledger.stage_flag_column, ledger.STAGE_KINDS),
        ledger.next_stage().alias("next_stage"),
    )


@dataclass(frozen=True)
class IngestRun:
    """Snapshots of the checkpoints and tables at the start of a run, and the rows it inserted."""

    flags: DataFrame
    before: Mapping[str, DataFrame]
    added: Mapping[str, DataFrame]

    def report(self) -> DataFrame:
        """Return `skipped`, `keys_before` and `keys_added` for each release and table."""

        def tag_rows(df: DataFrame, kind: str, is_new: bool) -> DataFrame:
            return df.selectExpr(
                *RELEASE_ID_KEY, f"'{kind}' AS table_name", f"{is_new} AS is_new"
            )

        tagged_dfs = [tag_rows(df, kind, True) for kind, df in self.added.items()]
        for kind, df in self.before.items():
            table = TABLES[kind]
            deduped_df = (
                repartition_by_area(df.select(*table.key)).distinct()
                if table.has_copies
                else df
            )
            tagged_dfs.append(tag_rows(deduped_df, kind, False))
        counts_df = (
            union_all(tagged_dfs)
            .groupBy(*RELEASE_ID_KEY, "table_name")
            .agg(
                F.expr("count_if(NOT is_new) keys_before"),
                F.expr("count_if(is_new) keys_added"),
            )
        )
        with tune_partition_sizes(
            self.flags.sparkSession, self.before["estimates"].count()
        ):
            counts_df = materialize(counts_df)
        stack_args = ", ".join(
            f"'{kind}', {ledger.stage_flag_column(stage)}"
            for stage, kinds in ledger.STAGE_KINDS.items()
            for kind in kinds
        )
        return (
            self.flags.selectExpr(
                "*", f"stack({len(TABLES)}, {stack_args}) AS (table_name, skipped)"
            )
            .join(counts_df, [*RELEASE_ID_KEY, "table_name"], "left")
            .select(*RELEASE_KEY, "table_name", "skipped", "keys_before", "keys_added")
            .fillna(0)
        )


@dataclass(frozen=True)
class IngestPipeline:
    """Loads the groups containing `wanted_variables` for all places and, optionally, all counties.

    With `by_state`, one call fetches a batch for all places in a state, which saves API quota.
    With `margins`, the last stage also fetches each estimate's margin of error.
    """

    store: Store
    service: SurveyService
    wanted_variables: Sequence[str] = WANTED_VARIABLES
    places_only: bool = True
    by_state: bool = False
    margins: bool = False

    def __post_init__(self) -> None:
        if self.by_state and not self.places_only:
            raise ValueError("calls by state return places only")

    def run(
        self,
        datasets: Sequence[str] = DEFAULT_DATASETS,
        years: Sequence[int] = DEFAULT_YEARS,
    ) -> IngestRun:
        """Register and load the given datasets and years."""
        spark = self.store.spark
        releases = set(product(datasets, years))
        releases_df = create_local_df(spark, releases, "dataset_id string, year int")
        register_datasets(self.store, datasets)
        register_years(self.store, releases_df)
        return self.resume(releases)

    def discover(self, datasets: Sequence[str] = DEFAULT_DATASETS) -> IngestRun:
        """Register and load the given datasets for every year listed on their release pages."""
        register_datasets(self.store, datasets)
        register_offered_years(self.store, self.service)
        years_df = self.store.read(YEARS).where(F.col("dataset_id").isin(*datasets))
        return self.resume(set(map(tuple, years_df.select(*RELEASE_KEY).collect())))

    def resume(self, releases: Container[tuple[str, int]] | None = None) -> IngestRun:
        """Run pending stages for the given registered `(dataset_id, year)` pairs, or for all."""
        spark = self.store.spark
        # The year and checkpoint tables drive the job. With one row per dataset and year, both are
        # small enough to collect.
        year_rows = [
            row
            for row in self.store.read(YEARS).collect()
            if releases is None or (row.dataset_id, row.year) in releases
        ]
        years_df = create_local_df(spark, year_rows, YEARS.schema)
        checkpoints_df = self.store.replace(
            INGEST_CHECKPOINTS,
            ledger.upsert_outcomes(
                self.store.read_or_empty(INGEST_CHECKPOINTS), years_df
            ),
        )
        checkpoints = {
            (row.dataset_id, row.year): row for row in checkpoints_df.collect()
        }

        snapshots = {
            kind: self.store.read_or_empty(table) for kind, table in TABLES.items()
        }
        inserted: dict[str, DataFrame] = {}

        def run_stages(*stage_names: str) -> None:
            for name in stage_names:
                flag_column = ledger.stage_flag_column(name)
                pending = [
                    row
                    for row in year_rows
                    if not checkpoints[row.dataset_id, row.year][flag_column]
                ]
                logger.info(
                    "%s: %d of %d releases are open", name, len(pending), len(year_rows)
                )
                if pending:
                    stage = _IngestStage(self, name, pending)
                    inserted.update(stage.run(submit))

        # Stages share the checkpoint and quarantine tables, so writes to those run sequentially.
        with background_executor(spark) as submit:
            run_catalog_stages = partial(run_stages, "groups", "variables")
            run_concurrently(
                spark, [run_catalog_stages, partial(run_stages, "geography")]
            )
            run_stages("estimates")
        return IngestRun(
            select_scopes(years_df).join(checkpoints_df, list(RELEASE_KEY)),
            snapshots,
            inserted,
        )


def _collect_releases(df: DataFrame) -> set[Row]:
    return set(df.select(*RELEASE_KEY).distinct().collect())


class _IngestStage:
    """One ingest stage, run for the releases where it is still pending."""

    def __init__(
        self, pipeline: IngestPipeline, name: str, year_rows: Sequence[Row]
    ) -> None:
        self.ingest = pipeline
        self.store = pipeline.store
        self.name = name
        self.years = create_local_df(self.store.spark, year_rows, YEARS.schema)
        self.in_scope = F.col("year_id").isin([row.id for row in year_rows])
        self.releases = [
            {column: row[column] for column in RELEASE_KEY} for row in year_rows
        ]
        self.requests: dict[str, DataFrame] = {}
        self.parsed: dict[str, DataFrame] = {}

    def run(self, submit: Callable[[Callable], Future]) -> dict[str, DataFrame]:
        """Insert and return new rows for the stage's tables, and queue the checkpoint update."""
        inserted, futures = {}, []
        *_, last_table_name = table_names = ledger.STAGE_KINDS[self.name]
        for table_name in table_names:
            kind = (
                "statewide"
                if table_name == "estimates" and self.ingest.by_state
                else table_name
            )
            df = self._rows(kind, self._fetch(kind))
            if table_name == last_table_name:
                futures.append(submit(partial(self._record, list(self.parsed))))
            is_large = table_name == "estimates"
            with (
                tune_partition_sizes(self.store.spark, self._figure_count(kind))
                if is_large
                else nullcontext()
            ):
                inserted[table_name] = insert_if_absent(
                    self.store, TABLES[table_name], df, among=self.in_scope
                )
        if self.name == "estimates" and self.ingest.margins:
            parsed_df = self._fetch("margins")
            futures.append(submit(partial(self._record, ["margins"])))
            fill_requested_margins(self.store, self.requests["margins"], parsed_df)
        submit(
            lambda: self._flag(set().union(*(future.result() for future in futures)))
        )
        return inserted

    def _figure_count(self, kind: str) -> int:
        """Return the approximate total of fetched and stored rows in the estimates stage."""
        fetched_count = decode.estimate_cell_count(
            self.parsed[kind], statewide=kind == "statewide"
        )
        return fetched_count + self._stored(ESTIMATES_WITH_LINEAGE).count()

    def _fetch(self, kind: str) -> DataFrame:
        self.requests[kind] = self._requests(kind)
        responses_df = self.ingest.service.answer(kind, self.requests[kind])
        self.parsed[kind] = materialize(decode.parse_responses(responses_df, kind))
        return self.parsed[kind]

    def _record(self, kinds: list[str]) -> set[Row]:
        """Quarantine invalid data, and return the releases with unanswered or failed requests."""
        parsed_by_kind = {kind: self.parsed[kind] for kind in kinds}

        def record_unanswered() -> set[Row]:
            unanswered_df = union_all(
                find_unanswered_requests(
                    kind, self.requests[kind], parsed_by_kind[kind]
                )
                for kind in kinds
            )
            overwrite_filters = [release | {"kind": kinds} for release in self.releases]
            return _collect_releases(
                self.store.replace_where(
                    UNANSWERED_REQUESTS, unanswered_df, overwrite_filters
                )
            )

        def find_failed_releases() -> set[Row]:
            responses_df = union_all(
                parsed_df.drop("content") for parsed_df in parsed_by_kind.values()
            )
            return _collect_releases(failed_calls(responses_df))

        actions = [
            record_unanswered,
            find_failed_releases,
            *build_quarantine_writes(self.store, parsed_by_kind),
        ]
        unanswered_releases, failed_releases, *_ = run_concurrently(
            self.store.spark, actions
        )
        return unanswered_releases | failed_releases

    def _flag(self, incomplete: set[Row]) -> None:
        """Mark the stage complete for releases not in `incomplete`, if upstream stages are done."""
        completed = [
            release
            for release in self.releases
            if tuple(release.values()) not in incomplete
        ]
        if completed:
            checkpoints_df = self.store.read(INGEST_CHECKPOINTS)
            ready_df = checkpoints_df.where(matches_any(completed))
            for upstream_stage in _STAGE_DEPENDENCIES.get(self.name, ()):
                ready_df = ready_df.where(ledger.stage_flag_column(upstream_stage))
            completed_df = ready_df.withColumn(
                ledger.stage_flag_column(self.name), F.lit(True)
            )
            self.store.replace(
                INGEST_CHECKPOINTS, ledger.upsert_outcomes(checkpoints_df, completed_df)
            )

    def _stored(self, table: Table) -> DataFrame:
        return self.store.read_or_empty(table).where(self.in_scope)

    def _requests(self, kind: str) -> DataFrame:
        """Build the requests of one kind from the data already in the store."""
        if kind == "variables":
            return with_year(self._stored(GROUPS), self.years).withColumnRenamed(
                "id", "group_id"
            )
        if kind in ("counties", "places"):
            return with_year(self._stored(STATES), self.years)
        if kind == "estimates":
            counties_df = None if self.ingest.places_only else self._stored(COUNTIES)
            areas_df = select_request_areas(self._stored(PLACES), counties_df)
            return build_estimate_requests(
                areas_df, self._stored(VARIABLES), self.years
            )
        if kind == "statewide":
            states_df = self._stored(PLACES).select(*STATES.key).distinct()
            return build_estimate_requests(
                states_df, self._stored(VARIABLES), self.years
            )
        if kind == "margins":
            return materialize(
                build_margin_requests(self._stored(ESTIMATES_WITH_LINEAGE), self.years)
            )
        return self.years

    def _rows(self, kind: str, parsed_df: DataFrame) -> DataFrame:
        """Decode parsed responses of one kind into rows for the target table."""
        if kind == "estimates":
            return self._figures(
                decode.explode_data_rows(parsed_df), constraints.VARIABLE_FK
            )
        if kind == "statewide":
            df = decode.explode_statewide_rows(parsed_df)
            return self._figures(df, constraints.VARIABLE_FK, constraints.PLACE_FK)
        if kind == "groups":
            df = decode.decode_groups(parsed_df, self.ingest.wanted_variables)
        elif kind == "variables":
            df = decode.decode_variables(parsed_df, unique_in=RELEASE_KEY)
        else:
            df = decode.decode_areas(parsed_df, kind)
        return with_year_id(df, self.years)

    def _figures(
        self, data_rows_df: DataFrame, *foreign_keys: constraints.ForeignKey
    ) -> DataFrame:
        estimates_df = with_year_id(decode.decode_estimates(data_rows_df), self.years)
        return constraints.drop_orphans(estimates_df, foreign_keys, self._stored)
