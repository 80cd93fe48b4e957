"""Relational helpers: joins, deduplication, top-N per key and equality filters."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townscope.functions.columns import matches_all, quote_identifier, string_literal
from townscope.sources.folders import materialize
from townscope.tables import AREA_HASH, AREA_HASH_SQL, NULLABLE_FIPS_COLUMNS

# A runtime filter's IN list is limited to the table's row group count, estimated from this
# approximate row group size. The limit is then clamped to the range below.
_ROW_GROUP_BYTES = 256 << 10
_FILTER_VALUES, _MAX_FILTER_VALUES = 500, 20_000
# Long IN lists are cheap to plan and evaluate, but many OR-ed lists are not.
_MAX_FILTER_LISTS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan if it has too few partitions to use the available cores."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else scan_df
    )


def _estimated_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a stored DataFrame's estimated size is within the broadcast join threshold."""
    return (
        _estimated_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def aggregate_for_skew_join(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for the right side of a join whose left side may be skewed.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle.
    The extra grouping column stops the join from reusing the aggregation's partitioning, which
    would disable that optimization.
    """
    grouped = rows.groupBy(F.hash(*key).alias("_extra"), *key)
    return grouped.agg(F.count("*").alias("_extra"), *aggregates).drop("_extra")


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    optional: Sequence[str] = (),
    unique: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Join on shared columns, using null-safe equality for the `optional` ones.

    With a `collation`, the `optional` columns must be strings and are compared using it; the result
    keeps the left side's values. The right side of a semi or anti join is first deduplicated on the
    join key, unless it is already `unique`. Spark can split a skewed key on the left side of such a
    join, but not on the right.
    """
    nullable_cols = [name for name in on if name in optional]
    join_keys = [name for name in on if name not in optional]
    if nullable_cols:
        # Struct equality is null-safe per field and, unlike `<=>`, preserves the partitioning. The
        # leading hash key lets the sort resolve nearly all comparisons on a single number.
        dtypes = dict(left_df.dtypes)
        hash_cols = join_keys if collation else on
        hash_args = "".join(
            f", try_cast({quote_identifier(name)} AS {dtypes[name]})"
            for name in hash_cols
        )
        fields = (
            [F.collate(n, collation).alias(n) for n in nullable_cols]
            if collation
            else nullable_cols
        )
        helper_cols = {
            "_hash": F.expr(f"xxhash64(0{hash_args})"),
            "_nullable": F.struct(*fields),
        }
        left_df = left_df.withColumns(helper_cols)
        right_df = right_df.withColumns(helper_cols).drop(*nullable_cols)
        join_keys = [*helper_cols, *join_keys]
    if how in ("semi", "anti") and not unique:
        right_df = aggregate_for_skew_join(right_df, join_keys)
    return left_df.join(right_df, join_keys, how).drop("_hash", "_nullable")


def with_area_hash(rows: DataFrame) -> DataFrame:
    """Add the `AREA_HASH` column if it is missing."""
    return (
        rows
        if AREA_HASH in rows.columns
        else rows.withColumn(AREA_HASH, F.expr(AREA_HASH_SQL))
    )


def repartition_by_area(
    figures_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition figures by `AREA_HASH`, adding the column if it is missing.

    Rows of the same area share most of their key, so they compress much better when co-located.
    Aggregations that group by the hash need no further shuffle. The catalog size bounds the number
    of distinct rows per area; duplicates increase task time but not memory use.
    """
    hashed_df = with_area_hash(figures_df)
    if num_partitions is None:
        return hashed_df.repartition(AREA_HASH)
    return hashed_df.repartition(num_partitions, AREA_HASH)


def group_by_area(
    figures_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate figures by `key`, which must include the area, in a single shuffle by area."""
    return (
        repartition_by_area(figures_df)
        .groupBy(AREA_HASH, *key)
        .agg(*aggregates)
        .drop(AREA_HASH)
    )


def left_join_by_area(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join figures on a `key` that includes the area, treating null FIPS codes as equal.

    Inside a `tune_partition_sizes` block for these inputs, each side is shuffled only by
    `repartition_by_area`.
    """
    partitioned_dfs = repartition_by_area(left_df), repartition_by_area(right_df).hint(
        "merge"
    )
    return join_on(
        *partitioned_dfs, [AREA_HASH, *key], "left", NULLABLE_FIPS_COLUMNS
    ).drop(AREA_HASH)


def _collect_low_cardinality_values(
    keys: DataFrame, groups: Sequence[Sequence[str]], limit: int
) -> dict[int, list[list[str]]]:
    """Collect the distinct values, as strings, of each column group that has at most `limit`."""
    string_arrays = (
        F.array(*(F.col(quote_identifier(name)).cast("string") for name in group))
        for group in groups
    )
    values_df = keys.select(
        F.posexplode(F.array(*string_arrays)).alias("number", "value")
    ).distinct()
    low_cardinality_df = (
        values_df.groupBy("number").count().where(F.col("count") <= limit)
    )
    values_by_group = defaultdict(list)
    # Safe to broadcast: `low_cardinality_df` has at most one row per column group.
    for group_index, value in sorted(
        values_df.join(F.broadcast(low_cardinality_df), "number", "semi").collect()
    ):
        values_by_group[group_index].append(value)
    return values_by_group


def _build_balanced_or(predicates: Sequence[str]) -> str:
    """Combine predicates into a balanced OR tree; a long chain would overflow the planner stack."""
    mid = len(predicates) // 2
    return (
        f"({_build_balanced_or(predicates[:mid])} OR {_build_balanced_or(predicates[mid:])})"
        if mid
        else predicates[0]
    )


def _build_in_predicate(
    columns: Sequence[tuple[str, str]], values: Sequence[Sequence[str]]
) -> str:
    """Build a SQL predicate matching the value tuples, using only forms Parquet can push down."""
    (name, dtype), *remaining_cols = columns
    suffixes = defaultdict(list)
    for first, *rest in values:
        suffixes[f"CAST({string_literal(first)} AS {dtype})"].append(rest)
    if not remaining_cols:
        return f"{quote_identifier(name)} IN ({', '.join(suffixes)})"
    return _build_balanced_or(
        [
            f"({quote_identifier(name)} = {v} AND {_build_in_predicate(remaining_cols, suffixes[v])})"
            for v in suffixes
        ]
    )


def filter_limit(table: DataFrame) -> int:
    """Return the maximum IN list size worth using in a `runtime_filter` on a stored table."""
    return min(
        max(_estimated_size_bytes(table) // _ROW_GROUP_BYTES, _FILTER_VALUES),
        _MAX_FILTER_VALUES,
    )


def runtime_filter(
    keys: DataFrame, composite_key: Sequence[str] = (), limit: int = _FILTER_VALUES
) -> Column:
    """Build a Parquet pushdown predicate that holds for every row matching one of `keys`.

    Each key column with at most `limit` distinct values gets an IN list. Unlike a join, this lets
    the scan prune partitions and skip row groups using statistics, dictionaries and Bloom filters.
    The `composite_key` columns are also matched as tuples, so that a place code is not looked up in
    every other requested state. Keys containing a null match nothing.
    """
    non_null_keys_df = keys.dropna()
    dtypes = dict(keys.dtypes)
    column_groups = [[name] for name in keys.columns] + (
        [composite_key] if composite_key else []
    )
    predicates = [
        _build_in_predicate(
            [(name, dtypes[name]) for name in column_groups[group_index]], values
        )
        for group_index, values in _collect_low_cardinality_values(
            non_null_keys_df, column_groups, limit
        ).items()
        if len({tuple(value[:-1]) for value in values}) <= _MAX_FILTER_LISTS
    ]
    return (
        F.expr(" AND ".join(predicates))
        if predicates
        else F.lit(not non_null_keys_df.isEmpty())
    )


def semi_join_keys(
    table: DataFrame, keys: DataFrame, composite_key: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of a large table that match one of `keys`.

    The distinct keys are materialized first so the planner knows their actual size and can
    broadcast a small key set without first shuffling the table. A `runtime_filter` on the keys
    prunes the scan.
    """
    distinct_keys_df = materialize(keys.distinct())
    pruned_df = table.where(
        runtime_filter(distinct_keys_df, composite_key, filter_limit(table))
    )
    return pruned_df.join(distinct_keys_df, keys.columns, "semi")


def materialize_deduplicated(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize large rows and deduplicate by `key`, assuming rows with equal keys are identical.

    Duplicates are detected from the key columns alone. As long as there are few of them, the full
    rows are never shuffled.
    """
    indexed_df = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    id_ranges_df = aggregate_for_skew_join(
        indexed_df, key, F.min("_row").alias("_first"), F.max("_row").alias("_last")
    )
    duplicates_df = indexed_df.select(*key, "_row").join(
        id_ranges_df.where("_first != _last"), list(key)
    )
    ids_to_drop_df = materialize(duplicates_df.where("_row != _first").select("_row"))
    return indexed_df.join(ids_to_drop_df, "_row", "anti").drop("_row")


def flag_matches(
    rows: DataFrame, unique_keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row has a match in `unique_keys_df`."""
    joined_df = rows.join(
        unique_keys_df.withColumn(flag_col, F.lit(True)), unique_keys_df.columns, "left"
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order_by`. Skewed keys are reduced before the shuffle."""
    value_cols = [name for name in rows.columns if name not in key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
    return rows.groupBy(*key).agg(first_row.alias("_first")).select(*key, "_first.*")


def top_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Keep the first `count` rows per key and add their row number as `position`.

    For limits up to 1,000, Spark applies the limit within each input partition before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("position", position).where(F.col("position") <= count)


def require_columns(rows: DataFrame, column_names: Iterable[str]) -> None:
    """Raise `ValueError` if any of the columns is missing from the DataFrame."""
    missing_cols = sorted(set(column_names) - set(rows.columns))
    if missing_cols:
        raise ValueError(
            f"unknown columns {missing_cols}; the table has {rows.columns}"
        )


def select_where(
    rows: DataFrame,
    filters: Mapping[str, object],
    order_by: Sequence[str] = (),
    distinct: bool = True,
) -> DataFrame:
    """Return the rows that match all equality `filters`, where None matches null."""
    require_columns(rows, [*filters, *order_by])
    filtered_df = rows.where(matches_all(filters))
    if distinct:
        filtered_df = filtered_df.distinct()
    return (
        filtered_df.orderBy(*map(quote_identifier, order_by))
        if order_by
        else filtered_df
    )
