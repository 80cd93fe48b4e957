"""Test that task sizes and shuffle counts stay bounded as tables grow."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import (
    DEFAULT_RELEASE,
    write_input_table,
    make_estimate,
    make_estimates_response,
    make_df,
    make_lookup_request,
)
from tests.compare import assert_rows, collect_rows
from townscope.models import components
from townscope.operators.features import FeatureMatrix
from townscope.plans import loads, maintenance
from townscope.plans.ingest import IngestPipeline, IngestRun
from townscope.plans.place_index import PlaceIndex
from townscope.plans.requests import run_backfill
from townscope.sources.service import RecordedService
from townscope.sources.store import Store
from townscope.tables import (
    BASE_TABLES,
    ESTIMATES,
    INGEST_CHECKPOINTS,
    LOOKUP_REQUESTS,
    RESPONSES,
)
from townscope.variables import POPULATION

PLACE_CODES = range(100)


def make_population_estimates() -> list[dict]:
    return [make_estimate(place, POPULATION, place) for place in PLACE_CODES]


def make_responses() -> list[dict]:
    return [
        make_estimates_response(place, place, [POPULATION], ["7"])
        for place in PLACE_CODES
    ]


def write_store_inputs(store: Store, estimates: list[dict]) -> None:
    """Write input tables for one release with one variable, state and county, and 100 places."""
    state_scope = {"state_fips": 1, **DEFAULT_RELEASE}
    group_id = POPULATION[:6]
    table_rows = [
        [{"id": "acs5", "code": "acs", "frequency": "5"}],
        [{"id": 5, "dataset_id": "acs5", "year": 2019}],
        [
            {
                "id": group_id,
                "description": "People",
                "variables_count": 1,
                **DEFAULT_RELEASE,
            }
        ],
        [
            {
                "id": POPULATION,
                "description": "Total",
                "group_id": group_id,
                **DEFAULT_RELEASE,
            }
        ],
        [{"state_name": "One", **state_scope}],
        [{"county_fips": 3, "county_name": "Vale", **state_scope}],
        [
            {"place_fips": n, "place_name": f"Town {n}", **state_scope}
            for n in PLACE_CODES
        ],
        estimates,
    ]
    for table, rows in zip(BASE_TABLES, table_rows, strict=True):
        write_input_table(store.root, table, rows)


def test_backfill_does_not_broadcast_missing_keys(
    spark, store, small_tasks, write_plans
):
    write_store_inputs(store, make_population_estimates()[:60])
    original_conf = spark.conf.getAll
    added_df = run_backfill(
        store, RecordedService(make_df(spark, RESPONSES, make_responses()))
    )
    assert_rows(
        added_df.select("place_fips", "estimate"), [(n, 7.0) for n in PLACE_CODES[60:]]
    )
    [plan] = write_plans("/estimates/")
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plan)) == {"SortMergeJoin"}
    assert spark.conf.getAll == original_conf


def get_shuffles(plan: str) -> list[tuple[str, int]]:
    """Return the first key and the number of partitions of each shuffle in a plan."""
    matches = re.findall(r"Exchange \w+\((\w+).*, (\d+)\), [A-Z_]+,", plan)
    return [(key, int(partitions)) for key, partitions in matches]


def ingest_estimates_only(store: Store, existing_estimates: list[dict]) -> IngestRun:
    completed_stages = {
        f"{stage}_ingested": True for stage in ("groups", "variables", "geography")
    }
    release = {"dataset_id": "acs5", "year": 2019, "estimates_ingested": False}
    write_store_inputs(store, existing_estimates)
    write_input_table(store.root, INGEST_CHECKPOINTS, [release | completed_stages])
    return IngestPipeline(
        store, RecordedService(make_df(store.spark, RESPONSES, make_responses()))
    ).resume()


def test_ingest_partitions_scale_with_cell_count(store, small_tasks, write_plans):
    assert ingest_estimates_only(store, []).added["estimates"].count() == 100
    [plan] = write_plans("/estimates/")
    assert ("area_hash", 20) in get_shuffles(plan)


def test_resumed_ingest_joins_and_counts_existing_keys_by_area_hash(
    store, small_tasks, write_plans
):
    report_df = ingest_estimates_only(
        store, make_population_estimates()[:25] * 2
    ).report()
    counts_df = report_df.where("table_name = 'estimates'").select(
        "keys_before", "keys_added"
    )
    assert_rows(counts_df, [(25, 75)])
    [plan] = write_plans("/estimates/")
    assert set(get_shuffles(plan)[1:]) == {("area_hash", 30)}
    assert ("area_hash", 10) in get_shuffles(write_plans("townscope-rows-")[-1])


def test_wide_rows_use_small_arrow_batches(spark, monkeypatch):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def raise_with_max_batch_size(z_scores, count):
        raise InterruptedError(
            max(collect_rows(z_scores.rows.mapInArrow(get_batch_sizes, "bytes long")))[
                0
            ]
        )

    monkeypatch.setattr(components, "leading_axes", raise_with_max_batch_size)
    df = spark.range(0, 2000, 1, 1).selectExpr(
        "id", "array_repeat(double(id), 600) AS raw"
    )
    with pytest.raises(InterruptedError) as exc_info:
        components.fit_pca(FeatureMatrix(df, ("id",), tuple(map(str, range(600)))))
    assert exc_info.value.args[0] < 5 << 20


def test_upsert_revisions_shuffles_once_by_area_hash(
    spark, store, small_tasks, write_plans
):
    write_store_inputs(store, make_population_estimates())
    changes_df = maintenance.upsert_revisions(
        store, make_df(spark, RESPONSES, make_responses()[:10])
    )
    assert_rows(changes_df.select("place_fips"), [(n,) for n in range(10) if n != 7])
    [plan] = write_plans("/estimates/")
    assert get_shuffles(plan) == [("area_hash", 22)]


def test_audit_partitions_scale_with_estimate_count(store, small_tasks, write_plans):
    write_store_inputs(
        store, make_population_estimates()[1:] + make_population_estimates()[-1:]
    )
    violations_df = maintenance.audit_base_tables(store, store)
    assert_rows(
        violations_df, [("estimates", "duplicate_key", f"99|1||{POPULATION}|acs5|5", 2)]
    )
    [plan] = write_plans("/violations/")
    assert {partitions for _, partitions in get_shuffles(plan)} == {20}


def test_load_estimates_partitions_scale_with_cell_count(
    spark, store, small_tasks, write_plans
):
    loaded_df = loads.load_estimates(store, make_df(spark, RESPONSES, make_responses()))
    assert_rows(
        loaded_df.select("place_fips", "estimate"), [(n, 7.0) for n in PLACE_CODES]
    )
    [plan] = write_plans("/release_estimates/")
    assert get_shuffles(plan) == [("area_hash", 20)]


def test_place_index_partitions_scale_with_estimate_count(
    spark, store, small_tasks, write_plans
):
    index = PlaceIndex(store)
    request = make_lookup_request(1, "estimates", state_fips=1, place_fips=42)
    index.rebuild(make_df(spark, ESTIMATES, make_population_estimates()))
    results_df = index.for_requests(make_df(spark, LOOKUP_REQUESTS, [request]))
    assert_rows(results_df.select("n_requests", "estimate"), [(1, 42.0)])
    for plan in (*write_plans("/place_figures/"), write_plans("townscope-rows-")[-1]):
        assert {partitions for _, partitions in get_shuffles(plan)} == {20}


def test_margins_are_joined_to_estimates_by_area_hash(
    spark, store, small_tasks, write_plans
):
    write_store_inputs(store, make_population_estimates())
    responses_df = make_df(
        spark,
        RESPONSES,
        [make_estimates_response(1, 42, ["B01003_001M"], ["3"], kind="margins")],
    )
    outcomes_df = maintenance.fetch_margins(store, RecordedService(responses_df))
    assert_rows(
        outcomes_df.groupBy("outcome").count(), [("filled", 1), ("unanswered", 99)]
    )
    assert_rows(
        store.read(ESTIMATES).select("place_fips", "margin_of_error").dropna(),
        [(42, 3.0)],
    )
    [plan] = write_plans("/estimates/")
    assert get_shuffles(plan) == [("area_hash", 20), ("area_hash", 20)]
