"""Read incoming Parquet files as a stream and merge a stream into a stored table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from townscope.sources.store import Store
from townscope.tables import Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all files that land in a directory, regardless of age.

    Each file must contain all of the table's columns, as those of a store's response log do.
    """
    reader = spark.readStream.schema(table.schema)
    reader = reader.options(maxFileAge="36500d", recursiveFileLookup=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source rejects a path to a single file but accepts a glob that matches one.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is already configured.

    Late rows are never dropped, so state is never evicted and would outgrow the heap.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def run_streaming_merge(
    stream: DataFrame,
    store: Store,
    table: Table,
    merge_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch of a stream to `merge_batch`, which updates the target table.

    Without `trigger_interval`, the query processes all available data and stops; with an interval
    such as `1 minute`, it keeps running. Progress is checkpointed in the store, and a restart may
    replay the last micro-batch, so `merge_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", f"{store.root}/_progress/{table.name}")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
