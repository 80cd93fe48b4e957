"""Test SQL-expressible queries against DuckDB, on sample data with edge-case rows added."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import (
    run_duckdb_query,
    assert_matches_sql,
    assert_scalable,
    collect_rows,
)
from townscope.operators.releases import list_catalog
from townscope.plans.requests import plan_estimate_requests
from townscope.queries import (
    features,
    ingest,
    ingest_sql,
    reports,
    reports_sql,
)
from townscope.sources.store import Store
from townscope.tables import DATASETS, GROUPS, PLACE_KEY, VARIABLES, YEARS


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every Parquet write, since most results only read that output back."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def test_plan_check_rejects_single_partition_write(spark, store, checked_writes):
    with pytest.raises(AssertionError, match="SinglePartition"):
        store.replace("gathered", spark.range(9).repartition(1))


@pytest.fixture(scope="module")
def started(spark, odd_dir, checked_writes, request):
    """Run the selected queries concurrently; a single query on tiny tables leaves cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.originalname == "test_query_agrees_with_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(query, spark, odd_dir) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


def test_approx_coverage_is_within_five_percent(spark, small_dir):
    approx_rows = sorted(
        collect_rows(reports.approx_variable_coverage(spark, small_dir))
    )
    exact_rows = sorted(
        collect_rows(run_duckdb_query(reports_sql.EXACT_VARIABLE_COVERAGE, small_dir))
    )
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, approx_count), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(approx_count - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    reports.population_by_state(spark, tiny_dir).explain("formatted")
    scan = capsys.readouterr().out.split("estimates.parquet")[1].split("\n\n")[0]
    assert "EqualTo(variable_id,B01003_001E)" in scan
    assert "margin_of_error" not in scan


def test_list_catalog_filters_by_dataset_id_or_code(spark, tiny_dir):
    tables = [
        Store(spark, tiny_dir).read(table)
        for table in (DATASETS, YEARS, GROUPS, VARIABLES)
    ]
    for dataset, expected in (("acs1", {"acs1"}), ("acs", {"acs1", "acs5"})):
        assert {
            row.dataset_id for row in list_catalog(*tables, dataset).collect()
        } == expected


def test_requests_can_be_planned_for_places_only(spark, tiny_dir, store):
    requests_df = plan_estimate_requests(
        Store(spark, tiny_dir), store, places_only=True
    )
    expected_sql = f"FROM ({ingest_sql.ESTIMATE_REQUESTS}) WHERE level = 'place'"
    assert_matches_sql(requests_df, expected_sql, tiny_dir)
