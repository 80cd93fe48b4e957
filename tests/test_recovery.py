"""Test that results are unchanged when all executor state is lost between two jobs."""

import numpy as np

from tests.compare import assert_rows, collect_rows
from townscope.operators.numbering import number_rows


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    block_manager = spark_env.blockManager()
    for rdd_id in list(java_context.getPersistentRDDs()):
        block_manager.removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(block_manager.executorId())


def test_row_numbers_are_stable_after_executor_loss(spark, many_partitions):
    numbered_df = number_rows(spark.range(5000).repartition(7).distinct(), "number")
    expected = collect_rows(numbered_df)
    simulate_executor_loss(spark)
    assert_rows(numbered_df.select("*"), expected)
