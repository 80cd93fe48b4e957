"""SparkSession construction and configuration tuning for the jobs."""

import math
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Estimates compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # A job runs hundreds of small, similar stages: cache their generated code, and avoid rendering
    # a verbose plan description on every AQE update.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation in a task first zeroes a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Recording the Python call site of each column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of estimate rows a task can group, sort and join in a few hundred megabytes.
TASK_ROWS = 500_000
# Approximate shuffle size of TASK_ROWS rows.
_BYTES_PER_TASK = 8 << 20
# Python workers hold several copies of an Arrow batch while processing it.
_VALUES_PER_BATCH = 2**19
# Avoid reshuffling data that is already partitioned by a subset of the join keys.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `DEFAULT_SPARK_CONF` and any overrides; neither affects results."""
    builder = SparkSession.builder.appName("townscope").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_sql_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override the session's SQL settings for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if str(value) != original_conf[key]
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the currently configured initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(num_rows: int) -> int:
    """Return the number of tasks needed to hold `num_rows` estimate rows in memory."""
    return math.ceil(num_rows / TASK_ROWS)


def tune_partition_sizes(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Limit scan and shuffle partitions to roughly `TASK_ROWS` rows within a `with` block.

    Spark sizes partitions by compressed bytes, but an estimate row is about 50x larger in memory.
    Settings that already give smaller partitions are kept. Also applies `COPARTITIONED_JOIN_CONF`.
    """
    num_tasks = estimate_task_count(num_rows)
    settings = dict(COPARTITIONED_JOIN_CONF)
    if num_tasks > 1:
        min_partitions_key = "spark.sql.files.minPartitionNum"
        advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        parse_bytes = getattr(
            spark._jvm, "org.apache.spark.network.util.JavaUtils"
        ).byteStringAsBytes
        parallelism = str(spark.sparkContext.defaultParallelism)
        settings |= {
            "spark.sql.shuffle.partitions": max(
                num_tasks, get_shuffle_partitions(spark)
            ),
            min_partitions_key: max(
                num_tasks, int(spark.conf.get(min_partitions_key, parallelism))
            ),
            advisory_size_key: min(
                _BYTES_PER_TASK, parse_bytes(spark.conf.get(advisory_size_key, "64m"))
            ),
        }
    return override_sql_conf(spark, settings)


def limit_arrow_batch_size(
    spark: SparkSession, row_width: int
) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few megabytes, given `row_width` numbers per row."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    max_rows = max(_VALUES_PER_BATCH // row_width, 1)
    current_limit = int(spark.conf.get(key))
    return override_sql_conf(
        spark, {} if 0 < current_limit <= max_rows else {key: max_rows}
    )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each write in the block finishes, instead of waiting for GC."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is accessible to all executors.

    In local mode, a temporary directory is created if none is set. On a cluster, it must be
    configured explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="townscope-"))
    return sc.getCheckpointDir()
