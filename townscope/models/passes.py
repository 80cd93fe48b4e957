"""Single-pass helpers for model fitting: fixed-size aggregation and deterministic sampling."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of partitions whose partial sums are collected directly to the driver.
_FEW_PARTITIONS = 64


def sum_over_rows(
    df: DataFrame,
    shape: Sequence[int],
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    cached: bool = False,
) -> np.ndarray:
    """Sum the arrays that `aggregate_batch` returns for each record batch, in a single pass.

    Partial sums are combined in a shuffle, so the driver receives one array regardless of the
    partition count. Repeated passes over a small number of `cached` partitions skip the shuffle.
    """
    size = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(aggregate_batch, batches), np.zeros(shape))
        yield pa.record_batch({"slot": np.arange(size), "value": total.ravel()})

    sums = df.mapInArrow(sum_partition, "slot bigint, value double")
    if not cached or df.rdd.getNumPartitions() > _FEW_PARTITIONS:
        sums = sums.groupBy("slot").agg(F.sum("value").alias("value"))
    table = sums.toArrow()
    total = np.bincount(table["slot"].to_numpy(), table["value"].to_numpy(), size)
    return total.astype(float).reshape(shape)


def deterministic_uniform(keys: Sequence[str], seed: int) -> Column:
    """Hash a row's key to a uniform value in [0, 1), stable across retries and repartitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
