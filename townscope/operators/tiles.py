"""Salting for many-to-many joins, where the same key can be skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ("_left_part", "_right_part")


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], count_column: str, max_rows: int
) -> DataFrame:
    """Return the keys with more than `max_rows` rows, and the number of salt buckets each needs."""
    bucket_counts_df = df.groupBy(*on).agg(
        F.ceil(F.count("*") / max_rows).cast("int").alias(count_column)
    )
    return bucket_counts_df.where(F.col(count_column) > 1)


def _row_salt(row_id: Sequence[str], parts: str) -> Column:
    return F.expr(f"int(pmod(xxhash64({', '.join(row_id)}), coalesce({parts}, 1)))")


def split_into_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    left_rows: int,
    right_rows: int,
    broadcast_hot_keys: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add the `TILE_KEY` salt columns, so that joining on them and `on` gives bounded groups.

    Each key's rows are hashed by `row_id` into salt buckets of about `left_rows` and `right_rows`
    rows, and each bucket is replicated once per bucket on the other side. A tile is one pair of
    buckets, so a left and a right row with the same key share exactly one tile. Keys that fit in a
    single tile are not replicated.

    Set `broadcast_hot_keys` when there are few hot keys, such as when the tile size is a fixed
    fraction of the row count. This avoids shuffling a key's rows to one partition before salting.
    """
    left_salt, right_salt = TILE_KEY
    hot_keys_df = _find_hot_keys(left_df, on, left_salt, left_rows).join(
        _find_hot_keys(right_df, on, right_salt, right_rows), list(on), "full"
    )
    if broadcast_hot_keys:
        hot_keys_df = F.broadcast(hot_keys_df)

    def salt_and_replicate(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        salted_df = df.join(hot_keys_df, list(on), "left").withColumn(
            own_salt, _row_salt(row_id, own_salt)
        )
        return salted_df.withColumn(
            other_salt, F.expr(f"explode(sequence(0, coalesce({other_salt}, 1) - 1))")
        )

    return salt_and_replicate(left_df, left_salt, right_salt), salt_and_replicate(
        right_df, right_salt, left_salt
    )
