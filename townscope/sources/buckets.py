"""Read and write bucketed tables so that joins avoid shuffling stored data.

Spark supports bucketing only through its catalog, which may not persist across sessions. Each
operation therefore registers a temporary external table and drops it afterwards, leaving the files
in place. The directory name records the bucket count and column. Other readers see plain Parquet.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.functions.columns import string_literal
from townscope.session import (
    COPARTITIONED_JOIN_CONF,
    override_sql_conf,
    get_shuffle_partitions,
)
from townscope.sources.folders import create_scratch_dir
from townscope.tables import Table

_BUCKET_DIR_PATTERN = re.compile(r".*/buckets=([0-9]+)-by-\w+((?:/\w+=-?[0-9]+)*)")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"townscope_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _match_bucket_dirs(stored: DataFrame) -> list[re.Match | None]:
    paths = {unquote(file).rpartition("/")[0] for file in stored.inputFiles()}
    return [_BUCKET_DIR_PATTERN.fullmatch(path) for path in sorted(paths)]


def with_bucket_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add any of the table's bucket and sort columns that are missing from `df`."""
    missing_cols = (name for name in table.bucket_by if name not in df.columns)
    return df.select(
        "*", *(F.expr(table.bucket_by[name]).alias(name) for name in missing_cols)
    )


def write_buckets(
    df: DataFrame,
    table: Table,
    partition_cols: Sequence[str],
    path: str,
    options: Mapping[str, object],
) -> None:
    """Write one sorted file per partition and bucket; default to a bucket per shuffle partition."""
    spark = df.sparkSession
    sort_cols = list(table.bucket_by)
    num_buckets = table.buckets or get_shuffle_partitions(spark)
    bucket_col = sort_cols[0]
    keyed_df = with_bucket_columns(df, table)
    writer = (
        keyed_df if table.dealt else keyed_df.repartition(num_buckets, bucket_col)
    ).write
    with _temp_table_name(spark) as table_name:
        writer.partitionBy(*partition_cols).bucketBy(num_buckets, bucket_col).sortBy(
            *sort_cols
        ).saveAsTable(
            table_name,
            "parquet",
            path=f"{path}/buckets={num_buckets}-by-{bucket_col}",
            **options,
        )


def get_bucket_count(stored: DataFrame) -> int | None:
    """Return the bucket count shared by all input files, or None if there is no common count."""
    bucket_counts = {match and int(match[1]) for match in _match_bucket_dirs(stored)}
    return bucket_counts.pop() if len(bucket_counts) == 1 else None


@contextmanager
def bucketed_scan(stored: DataFrame, table: Table) -> Iterator[DataFrame]:
    """Yield a table's `stored` rows with their bucket columns, using a bucketed scan if possible.

    The DataFrame is only valid inside the `with` block.
    """
    spark = stored.sparkSession
    num_buckets = get_bucket_count(stored)
    keyed_df = with_bucket_columns(stored, table)
    if num_buckets is None:
        yield keyed_df
        return
    partition_specs = (
        f"PARTITION (folder={index}{match[2].replace('/', ', ')}) "
        f"LOCATION {string_literal(match[0])}"
        for index, match in enumerate(_match_bucket_dirs(stored))
    )
    with _temp_table_name(spark) as table_name, override_sql_conf(
        spark, COPARTITIONED_JOIN_CONF
    ):
        spark.sql(f"""
            CREATE TABLE {table_name} ({keyed_df.schema.toNullable().toDDL()}, folder INT) USING parquet
            PARTITIONED BY ({", ".join(["folder", *table.partition_by])})
            CLUSTERED BY ({next(iter(table.bucket_by))}) INTO {num_buckets} BUCKETS
            LOCATION {string_literal(create_scratch_dir(spark, "catalog"))}
        """)
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield spark.table(table_name).drop("folder")
