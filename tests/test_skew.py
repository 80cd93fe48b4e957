"""Test that skew-handling operators return the same rows as their naive, single-task versions."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows, assert_scalable, get_physical_plan, collect_rows
from townscope.operators.numbering import number_rows, rank_descending
from townscope.operators.quantiles import with_quantized_values
from townscope.operators.relational import (
    join_on,
    top_per_key,
    materialize_deduplicated,
)
from townscope.operators.tiles import TILE_KEY, split_into_tiles


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where about half the rows share a group and a third share a value."""
    return spark.range(num_rows, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 7) AS group",
        "double(if(id % 3 = 0, 500000, pmod(xxhash64(id), 1000000))) AS value",
    )


def test_row_numbers_are_contiguous_across_empty_partitions(spark):
    df = spark.range(1000, numPartitions=10).where("id < 150 OR id > 700")
    numbers = [
        number for _, number in collect_rows(number_rows(df, "number", start=11))
    ]
    assert sorted(numbers) == list(range(11, 460))
    assert number_rows(df.limit(0), "number", ["id"]).count() == 0


def test_ranks_match_window_functions(spark, many_partitions):
    df = make_skewed_df(spark, 3000)
    window = Window.partitionBy("group")
    for share_ties, rank in (
        (True, F.rank().over(window.orderBy(F.desc("value")))),
        (False, F.row_number().over(window.orderBy(F.desc("value"), "id"))),
    ):
        ranked_df = rank_descending(df, ["group"], "value", ["id"], share_ties)
        assert_scalable(ranked_df)
        expected_df = df.select("id", rank, F.count("*").over(window))
        assert_rows(
            ranked_df.select("id", "rank", "group_size"), collect_rows(expected_df)
        )


def test_quantization_preserves_exact_quantiles_and_reduces_cardinality(spark):
    df = make_skewed_df(spark, 400_000)
    levels = [0.1, 0.25, 0.5, 0.75]
    quantized_df = with_quantized_values(
        df, ["group"], "value", levels, largest_group=230_000
    )
    stats_df = quantized_df.groupBy("group").agg(
        F.percentile("coarse", levels), F.count_distinct("coarse")
    )
    values = df.toPandas().groupby("group")["value"]
    for group, quantiles, distinct_count in stats_df.collect():
        assert np.allclose(
            quantiles, np.quantile(values.get_group(group), levels), rtol=1e-12
        )
        assert distinct_count < 0.1 * len(values.get_group(group))


def test_tiled_join_emits_each_pair_once_with_bounded_tile_size(spark):
    left = spark.range(90).selectExpr("id", "if(id < 80, 0, id) AS key")
    right = spark.range(30, 100).selectExpr("id", "if(id < 80, 0, id) AS key")
    tiled_dfs = split_into_tiles(
        left, right, ["key"], ["id"], left_rows=10, right_rows=25
    )
    pairs_df = tiled_dfs[0].join(
        tiled_dfs[1].withColumnRenamed("id", "other"), ["key", *TILE_KEY]
    )
    expected = [*product(range(80), range(30, 80)), *((n, n) for n in range(80, 90))]
    assert_rows(pairs_df.select("id", "other"), expected)
    assert (
        pairs_df.groupBy("key", *TILE_KEY).count().agg(F.max("count")).first()[0] < 750
    )


@pytest.mark.parametrize(("how", "count"), [("semi", 60_000), ("anti", 40_000)])
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    spark, configure, capsys, how, count
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    left = spark.range(100_000).selectExpr(
        "if(id < 50000, 0, id) AS key", "md5(string(id)) AS v"
    )
    right = spark.range(120_000).selectExpr("id div 2 AS key")
    joined_df = join_on(left, right, ["key"], how)
    assert len(joined_df.collect()) == count
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_nullable_join_keys_match_across_integer_types(spark):
    left = spark.sql("VALUES (1, NULL), (1, 2), (1, 3) AS rows(state, place)")
    right = spark.sql(
        "VALUES (1L, NULL), (1L, 2L), (1L, 99999999999L) AS rows(state, place)"
    )
    matched_df = join_on(left, right, ["state", "place"], "semi", optional=["place"])
    assert_rows(matched_df, [(1, None), (1, 2)])


def test_top_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    top_per_key(make_skewed_df(spark, 100), ["group"], ["value"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("few_copies", [True, False])
def test_deduplication_shuffles_only_when_duplicates_cannot_be_broadcast(
    spark, configure, few_copies
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m" if few_copies else "-1"})
    df = make_skewed_df(spark, 600).selectExpr(
        "group", "repeat('x', int(group)) AS body"
    )
    deduplicated_df = materialize_deduplicated(df, ["group"])
    assert ("hashpartitioning" not in get_physical_plan(deduplicated_df)) == few_copies
    assert_rows(deduplicated_df, [(group, "x" * group) for group in range(7)])
