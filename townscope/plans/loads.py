"""Decode a whole response log into tables keyed by release, one stage at a time.

These loads need no registered years and do not validate against a store, which makes them useful
for exploring a log. `townscope.plans.ingest` is the job that populates the base tables. Both write
rejected records to the same quarantine tables.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from townscope.functions.urls import Endpoints
from townscope.operators import decode
from townscope.operators.calls import RetryPolicy, failed_calls, replay_calls
from townscope.operators.relational import cached, union_all
from townscope.plans.parallel import run_concurrently
from townscope.plans.writes import insert_if_absent, get_partition_values
from townscope.session import tune_partition_sizes
from townscope.sources.store import Store
from townscope.tables import (
    AREA_COLUMNS,
    DOUBLE,
    INT,
    LONG,
    NULLABLE_FIPS_COLUMNS,
    RELEASE_KEY,
    RELEASE_COLUMNS,
    REQUEST_COLUMNS,
    RESPONSES,
    STRING,
    STRING_ARRAY,
    Table,
)
from townscope.variables import WANTED_VARIABLES

FAILED_CALLS = Table(
    "failed_calls",
    {
        name: dtype
        for name, dtype in RESPONSES.columns.items()
        if name not in ("fetched_at", "body")
    },
    key=("call_id",),
)
# Requests that got no valid response in the latest run for each release.
UNANSWERED_REQUESTS = Table(
    "unanswered_requests",
    {name: RESPONSES.columns[name] for name in REQUEST_COLUMNS},
    optional=RESPONSES.optional,
)
INVALID_ENTRIES = Table(
    "invalid_entries",
    {
        "response_id": LONG,
        "position": INT,
        "kind": STRING,
        **RELEASE_COLUMNS,
        "id": STRING,
        "text": STRING,
    },
    key=decode.ENTRY_KEY,
)
REJECTED_CELLS = Table(
    "rejected_cells",
    {
        "response_id": LONG,
        "row_no": INT,
        "position": INT,
        "variable_id": STRING,
        "raw": STRING,
        "reason": STRING,
    },
    key=decode.CELL_KEY,
)
REJECTED_ROWS = Table(
    "rejected_rows",
    {"response_id": LONG, "row_no": INT, "items": STRING_ARRAY},
    key=("response_id", "row_no"),
)

RELEASE_ESTIMATES = Table(
    "release_estimates",
    {
        **RELEASE_COLUMNS,
        **AREA_COLUMNS,
        "variable_id": STRING,
        "group_id": STRING,
        "estimate": DOUBLE,
    },
    key=decode.FIGURE_KEY,
    optional=NULLABLE_FIPS_COLUMNS,
    partition_by=RELEASE_KEY,
)
STATEWIDE_ESTIMATES = replace(RELEASE_ESTIMATES, name="statewide_estimates")


def build_quarantine_writes(
    store: Store, parsed_by_kind: Mapping[str, DataFrame]
) -> list[Callable[[], DataFrame]]:
    """Return callables that write the responses' rejected records to the quarantine tables."""
    rejected_by_table: dict[Table, list[DataFrame]] = defaultdict(list)
    for kind, parsed_df in parsed_by_kind.items():
        rejected_by_table[FAILED_CALLS].append(failed_calls(parsed_df))
        if kind == "statewide":
            rejected_by_table[REJECTED_ROWS].append(
                decode.find_rows_without_place(parsed_df)
            )
            rejected_by_table[REJECTED_CELLS].append(
                decode.find_rejected_cells(decode.explode_statewide_rows(parsed_df))
            )
        elif kind in ("estimates", "margins"):
            data_rows_df = decode.explode_data_rows(parsed_df)
            rejected_by_table[REJECTED_CELLS].append(
                decode.find_rejected_cells(data_rows_df, kind == "margins")
            )
        elif kind != "years":
            rejected_by_table[INVALID_ENTRIES].append(
                decode.find_invalid_entries(parsed_df, kind)
            )
    return [
        partial(insert_if_absent, store, table, union_all(rejected_by_table[table]))
        for table in rejected_by_table
    ]


def _write_tables(
    store: Store,
    parsed_by_kind: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
) -> list[DataFrame]:
    """Overwrite the given tables in order, writing the quarantine tables concurrently."""

    def write_in_order() -> list[DataFrame]:
        return [store.replace(f"release_{kind}", df) for kind, df in tables.items()]

    return run_concurrently(
        store.spark, [write_in_order, *build_quarantine_writes(store, parsed_by_kind)]
    )[0]


def load_catalog(
    store: Store, log_df: DataFrame, wanted_variables: Sequence[str] = WANTED_VARIABLES
) -> list[DataFrame]:
    """Write and return the groups containing `wanted_variables`, and all their variables."""
    parsed_by_kind = {
        kind: decode.parse_responses(log_df, kind) for kind in ("groups", "variables")
    }
    groups_df = decode.decode_groups(parsed_by_kind["groups"], wanted_variables)
    group_keys_df = groups_df.selectExpr(*RELEASE_KEY, "id AS group_id")
    variables_df = decode.decode_variables(parsed_by_kind["variables"]).join(
        group_keys_df, group_keys_df.columns, "semi"
    )
    return _write_tables(
        store, parsed_by_kind, {"groups": groups_df, "variables": variables_df}
    )


def load_geography(store: Store, log_df: DataFrame) -> list[DataFrame]:
    """Write and return the states, and the counties and places in those states."""
    parsed_by_kind = {
        kind: decode.parse_responses(log_df, kind) for kind in decode.AREA_LEVELS
    }
    areas_by_kind = {
        kind: decode.decode_areas(parsed_by_kind[kind], kind) for kind in parsed_by_kind
    }
    for kind in ("counties", "places"):
        areas_by_kind[kind] = areas_by_kind[kind].join(
            areas_by_kind["states"], decode.area_key("states"), "semi"
        )
    return _write_tables(store, parsed_by_kind, areas_by_kind)


def load_estimates(
    store: Store, log_df: DataFrame, statewide: bool = False
) -> DataFrame:
    """Load estimates from per-area or `statewide` responses, and return the target table.

    Each release with a valid response in the log is overwritten. Other partitions are left
    untouched, so filter the log to reload a single year.
    """
    kind, table, explode_rows = (
        ("statewide", STATEWIDE_ESTIMATES, decode.explode_statewide_rows)
        if statewide
        else ("estimates", RELEASE_ESTIMATES, decode.explode_data_rows)
    )
    parsed_df = decode.parse_responses(log_df, kind)
    with tune_partition_sizes(
        store.spark, decode.estimate_cell_count(parsed_df, statewide)
    ), cached(parsed_df):
        partitions = get_partition_values(table, parsed_df.where("good"))
        estimates_df = decode.decode_estimates(explode_rows(parsed_df))
        write_estimates = partial(store.replace_where, table, estimates_df, partitions)
        run_concurrently(
            store.spark,
            [write_estimates, *build_quarantine_writes(store, {kind: parsed_df})],
        )
    return store.read(table)


def quarantine_cells(store: Store, log_df: DataFrame) -> DataFrame:
    """Write and return every cell that would be rejected when loading the log's estimates."""
    data_rows_df = decode.explode_data_rows(decode.parse_responses(log_df, "estimates"))
    return store.replace("quarantined_cells", decode.find_rejected_cells(data_rows_df))


def replay_calls_with_retries(
    store: Store,
    log_df: DataFrame,
    endpoints: Endpoints = Endpoints(),
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Replay each logged call with retries; write and return its final response and URL."""
    replayed_df = replay_calls(log_df, policy).withColumn(
        "url", endpoints.url_of_any_kind()
    )
    responses_df = store.replace("final_responses", replayed_df)
    store.replace("exhausted_calls", responses_df.where("NOT ok").drop("body"))
    return responses_df
