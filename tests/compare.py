"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) else value


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        (
            map(_normalize_value, column.to_pylist())
            if pa.types.is_nested(column.type) or pa.types.is_timestamp(column.type)
            else column.to_pylist()
        )
        for column in arrow_table.columns
    )
    return list(zip(*columns))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 12) + 0.0 for value in row if isinstance(value, float)]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that `actual` contains exactly the expected rows, ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = row == expected_row or all(
            _values_equal(*pair) for pair in zip(row, expected_row, strict=True)
        )
        assert is_equal, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the column names and rows match the result of a DuckDB query."""
    expected = run_duckdb_query(query, data_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_rows(expected))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or single-partition exchange."""
    plan = get_physical_plan(df)
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert operator not in plan, f"the plan has a {operator}"


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Execute a query and return the number of rows scanned from a table after data skipping."""

    def walk_plan(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk_plan(plan.plan())
        else:
            yield plan
            for i in range(plan.children().size()):
                yield from walk_plan(plan.children().apply(i))

    df.collect()
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith("Scan parquet")
        and f"/{table_name}/" in node.relation().location().rootPaths().mkString()
    )
