"""Row numbering and ranking without moving a whole table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import array_literal
from townscope.operators.relational import aggregate_for_skew_join
from townscope.sources.folders import Materializer, materialize

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id in
# the remaining high bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`, optionally ordered by `order_by`.

    Rows are numbered within each partition, then offset by the row count of the preceding
    partitions. `materializer` writes the per-partition numbers first, so task recomputation cannot
    change them. End `order_by` with a unique key: tied rows cannot be split across partitions.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materializer(
        df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = array_literal(accumulate(preceding_sizes, initial=start), "bigint")
    return indexed_df.withColumn(
        output_col,
        offsets[partition_id] + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1),
    )


def next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum of `id_col` plus one, or 1 if the DataFrame is empty."""
    return (df.agg(F.max(id_col)).first()[0] or 0) + 1


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreak_cols: Sequence[str],
    share_ties: bool = False,
) -> DataFrame:
    """Add each row's `rank` within its group by descending `value_col`, and the `group_size`.

    Ties are broken by `tiebreak_cols`. With `share_ties`, tied rows all get their minimum rank
    instead. The group and value columns must not contain nulls.
    """
    numbered_df = number_rows(
        df, "_row", [*group_cols, F.desc(value_col), *tiebreak_cols]
    )
    group_aggs = F.min("_row").alias("_first"), F.count("*").alias("group_size")
    group_stats_df = aggregate_for_skew_join(numbered_df, group_cols, *group_aggs)
    if share_ties:
        ties_df = aggregate_for_skew_join(
            numbered_df, [*group_cols, value_col], F.min("_row").alias("_row")
        )
        numbered_df = numbered_df.drop("_row").join(ties_df, [*group_cols, value_col])
    joined_df = numbered_df.join(group_stats_df, list(group_cols))
    return joined_df.withColumn("rank", F.col("_row") - F.col("_first") + 1).drop(
        "_row", "_first"
    )
