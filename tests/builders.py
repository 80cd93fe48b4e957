"""Builders for small test records. All data is synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from townscope.tables import Table

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
DEFAULT_RELEASE = {"dataset_id": "acs5", "year_id": 5}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the given table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_input_table(
    folder: Path | str, table: Table, rows: Iterable[Mapping]
) -> None:
    """Write rows as the table's input Parquet file."""
    Path(folder).mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), Path(folder, f"{table.name}.parquet"))


def make_estimate(place: int | None, variable: str, value: float, **columns) -> dict:
    """Build a stored estimate record for a place in state 1."""
    return {
        **DEFAULT_RELEASE,
        "state_fips": 1,
        "place_fips": place,
        "variable_id": variable,
        "group_id": variable.partition("_")[0],
        "estimate": float(value),
        **columns,
    }


def make_response(response_id: int, kind: str, body: object, **columns) -> dict:
    """Build a successful first-attempt response. Bodies other than str or None are serialized as JSON."""
    return {
        "response_id": response_id,
        "call_id": response_id,
        "attempt": 1,
        "fetched_at": NOON,
        "kind": kind,
        "dataset_id": "acs5",
        "year": 2019,
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_estimates_response(
    response_id: int, place: int | None, variables: list, *rows: list, **columns
) -> dict:
    """Build an estimates response for a place in state 1."""
    request = {"state_fips": 1, "place_fips": place, "variable_ids": variables}
    return (
        make_response(response_id, "estimates", [variables, *rows], **request) | columns
    )


def make_lookup_request(request_id: int, route: str, **columns) -> dict:
    """Build a lookup request record."""
    request = {"request_id": request_id, "requested_at": NOON, "route": route}
    return {**request, "dataset_id": "acs5", "year": 2019, **columns}
