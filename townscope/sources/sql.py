"""Run user-supplied SQL against the tables of a store."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from townscope.sources.store import Store
from townscope.tables import BASE_TABLES, INGEST_CHECKPOINTS, Table


def run_sql(
    store: Store,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    tables: Iterable[Table] = (*BASE_TABLES, INGEST_CHECKPOINTS),
) -> DataFrame:
    """Register each table as a temporary view of the same name and run a Spark SQL statement.

    Each `:name` marker is bound as a named parameter, never interpolated into the SQL text.
    """
    for table in tables:
        store.read_or_empty(table).createOrReplaceTempView(table.name)
    return store.spark.sql(statement, args=dict(parameters or {}))
