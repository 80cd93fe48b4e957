"""Idempotent inserts and updates for stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import matches_all
from townscope.operators.constraints import check_schema, find_violations
from townscope.operators.relational import join_on, left_join_by_area, require_columns
from townscope.sources.folders import materialize
from townscope.sources.store import Store, conform_to_schema
from townscope.tables import AREA_KEY, Table


def get_partition_values(table: Table, rows: DataFrame) -> list[dict[str, object]]:
    """Return the distinct partition values of `rows`. An unpartitioned table is one partition."""
    return [
        row.asDict() for row in rows.select(*table.partition_by).distinct().collect()
    ]


def insert_if_absent(
    store: Store, table: Table, rows: DataFrame, among: Column | str = "true"
) -> DataFrame:
    """Append and return the rows whose key is not yet in the table. `rows` must be unique by key.

    `among` filters the existing rows to check, for callers that know no other rows can match.
    """
    if not store.has(table):
        return store.append(table, rows)
    existing = store.read(table).where(among)
    if table.cluster_by == AREA_KEY:
        # Use a left join and null filter: Spark would push an anti join below the shuffle by area.
        existing_keys = existing.select(*table.key, F.lit(True).alias("held"))
        rows = left_join_by_area(rows, existing_keys, table.key).where("held IS NULL")
    else:
        rows = join_on(
            rows,
            existing,
            table.key,
            "anti",
            table.optional,
            unique=not table.has_copies,
        )
    return store.append(table, rows)


def validate_and_insert(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Append a batch, or reject all of it if a row violates a constraint or has an existing key."""
    check_schema(table, rows.schema)
    batch = materialize(conform_to_schema(rows, table))
    conflicts = join_on(
        store.read_or_empty(table), batch, table.key, "semi", table.optional
    )
    sample_violations = find_violations(
        table, batch.unionByName(conflicts), store.read_or_empty
    ).take(5)
    if sample_violations:
        details = ", ".join(f"{row.rule} at {row.row_key}" for row in sample_violations)
        raise ValueError(f"batch refused by {table.name}: {details}")
    return store.append(table, batch)


def update_where(
    store: Store,
    table: Table,
    conditions: Mapping[str, object],
    values: Mapping[str, object],
) -> DataFrame:
    """Set `values` on the rows that match all `conditions`, and return the updated rows."""
    existing = store.read(table)
    require_columns(existing, [*conditions, *values])
    column_types = dict(existing.dtypes)
    new_values = {
        name: F.lit(value).cast(column_types[name]) for name, value in values.items()
    }
    updated = existing.where(matches_all(conditions)).withColumns(new_values)
    return store.replace_where(table, updated, [conditions])
