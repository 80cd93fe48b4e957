"""Shared operator utilities: document keys, checkpointing, sampling and size-checked broadcasts."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.functions.columns import deduplicate_names
from townscope.sources.folders import Materializer, scratch_space

# `version` is a hash of the text, which distinguishes rows with the same ID but different texts.
DOCUMENT_KEY = ("doc_id", "version")
MAX_BROADCAST_ROWS = 1_000_000

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the executor and its Python worker hold an Arrow batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Return the `doc_id`, `version` and `text` of every row."""
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text")


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to documents by left-joining `findings`, which must be unique on `DOCUMENT_KEY`.

    `build_columns` receives the matching row as a struct, or null if the document has no findings.
    """
    *_, version_col, finding_col = deduplicate_names(
        [*docs.columns, "_version", "_found"]
    )
    finding_structs = findings.select(F.struct(*findings.columns).alias(finding_col))
    same_id = F.col("doc_id").eqNullSafe(F.col(finding_col)["doc_id"])
    same_text = F.col(version_col) == F.col(finding_col)["version"]
    joined = docs.withColumn(version_col, F.xxhash64("text")).join(
        finding_structs, same_id & same_text, "left"
    )
    return joined.withColumns(dict(build_columns(F.col(finding_col)))).drop(
        version_col, finding_col
    )


@contextmanager
def steps(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that checkpoints a job step by writing its rows to shared storage.

    After an executor failure, only the current step is recomputed. Shuffle files are cleaned up
    after each step and checkpoints when the context exits, so `materialize` any result that must
    outlive the context.
    """
    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    for name, value in _STEP_SPARK_CONF.items():
        spark.conf.set(name, value)
    try:
        with scratch_space(spark, purpose) as checkpoint:
            yield checkpoint
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a hash-based sample of at most `limit` distinct rows for model fitting."""
    row_hash = F.xxhash64(*df.columns)
    fraction = 4 * limit / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `max_rows` rows. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def filter_by_doc_ids(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join on `doc_id` with a materialized table. If it has few IDs, no text is shuffled."""
    ids = broadcast_if_small(lookup_df.selectExpr("doc_id AS _wanted").distinct())
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_wanted")), "semi")
