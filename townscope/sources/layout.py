"""Write a table to Parquet with a file layout optimized for data skipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from townscope.sources.buckets import write_buckets
from townscope.tables import Table

# Estimates take only a few bytes each, so a default-sized row group would span an entire file.
ROW_GROUP_ROWS = 65_536

_ROW_GROUP_LIMIT_KEY = "parquet.block.row.count.limit"
_BLOOM_FILTER_NDV = 4_096


def _parquet_options(spark: SparkSession, table: Table) -> dict[str, object]:
    """Return the Parquet writer options. A row group limit set on the session takes precedence."""
    options = {"compression": table.codec} if table.codec else {}
    if table.sort_by or table.bucket_by:
        options[_ROW_GROUP_LIMIT_KEY] = spark.conf.get(
            _ROW_GROUP_LIMIT_KEY, str(ROW_GROUP_ROWS)
        )
    for name in table.bloom_by:
        # Parquet omits the Bloom filter for column chunks that are fully dictionary-encoded.
        options[f"parquet.enable.dictionary#{name}"] = False
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = _BLOOM_FILTER_NDV
    return options


def write_files(
    df: DataFrame, table: Table, partition_columns: Sequence[str], path: str
) -> None:
    """Write `df` to a new path in the table's layout, partitioned by `partition_columns`."""
    options = _parquet_options(df.sparkSession, table)
    if table.bucket_by:
        write_buckets(df, table, partition_columns, path, options)
        return
    if table.cluster_by and not table.dealt:
        # Unlike repartition, rebalance splits skewed partitions and coalesces small ones.
        df = df.hint("rebalance", *table.cluster_by)
    if table.sort_by:
        df = df.sortWithinPartitions(*partition_columns, *table.sort_by)
    df.write.options(**options).partitionBy(*partition_columns).parquet(path)
