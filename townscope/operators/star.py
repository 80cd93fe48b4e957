"""The warehouse's star schema: seven dimensions, one fact table, and the joins between them."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.operators.constraints import (
    DATASET_FK,
    GROUP_FK,
    VARIABLE_FK,
    YEAR_FK,
    drop_orphans,
)
from townscope.operators.relational import fits_broadcast, union_all, with_area_hash
from townscope.sources.buckets import with_bucket_columns
from townscope.tables import (
    AREA_HASH,
    AREA_HASH_SQL,
    COUNTIES,
    DATASETS,
    DOUBLE,
    ESTIMATES,
    GROUPS,
    INT,
    LONG,
    IS_PLACE_ROW,
    PLACES,
    RELEASE_ID_KEY,
    STATES,
    STRING,
    VARIABLES,
    YEARS,
    TableReader,
    Table,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension built from a base table, with `id` renamed and a `load_no` column added."""

    name: str
    source: Table
    label: str

    @property
    def table(self) -> Table:
        """The dimension's table definition."""
        columns = {
            self._renamed(name): dtype for name, dtype in self.source.columns.items()
        }
        key = tuple(map(self._renamed, self.source.key))
        return Table(f"dim_{self.name}", {**columns, "load_no": INT}, key)

    def members(self, staged_df: DataFrame) -> DataFrame:
        """Return base table rows with the dimension's column names."""
        return staged_df.withColumnRenamed("id", self._renamed("id"))

    def _renamed(self, column: str) -> str:
        return f"{self.name}_id" if column == "id" else column


DIMENSIONS = {
    dimension.name: dimension
    for dimension in (
        Dimension("dataset", DATASETS, label="code"),
        Dimension("year", YEARS, label="year"),
        Dimension("group", GROUPS, label="description"),
        Dimension("variable", VARIABLES, label="description"),
        Dimension("state", STATES, label="state_name"),
        Dimension("county", COUNTIES, label="county_name"),
        Dimension("place", PLACES, label="place_name"),
    )
}

FACTS = replace(
    ESTIMATES,
    name="fact_estimate",
    columns={
        "fact_id": LONG,
        "place_fips": LONG,
        "county_fips": LONG,
        "state_fips": LONG,
        "dataset_id": STRING,
        "year_id": LONG,
        "group_id": STRING,
        "variable_id": STRING,
        "estimate": DOUBLE,
        "margin_of_error": DOUBLE,
        "load_no": INT,
    },
    cluster_by=(),
    sort_by=(),
    bloom_by=(),
    # Hashes are never null, so a plain equi-join on them finds every candidate match for a key.
    bucket_by={AREA_HASH: AREA_HASH_SQL, "variable_hash": "hash(variable_id)"},
    has_copies=False,
    codec="zstd",
)

# Reports query a few variables across all releases, so the table is not partitioned by release.
DENORMALIZED = Table(
    "full_estimate",
    {
        "fact_id": LONG,
        "dataset_id": STRING,
        "dataset_code": STRING,
        "year_id": LONG,
        "year": INT,
        "group_id": STRING,
        "group_description": STRING,
        "variable_id": STRING,
        "variable_description": STRING,
        "state_fips": LONG,
        "state_name": STRING,
        "county_fips": LONG,
        "county_name": STRING,
        "place_fips": LONG,
        "place_name": STRING,
        "estimate": DOUBLE,
        "margin_of_error": DOUBLE,
    },
    key=ESTIMATES.key,
    optional=(*ESTIMATES.optional, "county_name", "place_name"),
    sort_by=("variable_id", "state_fips"),
    codec="zstd",
)

# The label column that each dimension adds to the denormalized table, shorter labels first.
_LABEL_COLUMNS = {
    "county": "county_name",
    "place": "place_name",
    "dataset": "dataset_code",
    "year": "year",
    "state": "state_name",
    "group": "group_description",
    "variable": "variable_description",
}
_MEASURE_COLUMNS = ("estimate", "margin_of_error")


def _join_labels(df: DataFrame, labels_df: DataFrame, broadcast: bool) -> DataFrame:
    """Add the last column of `labels_df`, using its other columns as the join key."""
    *join_key, label_column = labels_df.columns
    how = "left" if label_column in DENORMALIZED.optional else "inner"
    return df.join(F.broadcast(labels_df) if broadcast else labels_df, join_key, how)


def _key_names_by_area_hash(facts_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add the `AREA_HASH` of the matching facts to the join key of place or county names."""
    *join_key, _ = names_df.columns
    if "place_fips" in join_key:
        hashed_df = with_area_hash(names_df.withColumn("county_fips", F.lit(None)))
    else:
        # A fact with both a place and a county is hashed by place, so take hashes from the facts.
        hashed_df = (
            facts_df.select(AREA_HASH, *join_key).distinct().join(names_df, join_key)
        )
    return hashed_df.select(AREA_HASH, *names_df.columns).hint("shuffle_hash")


def _with_large_labels(
    facts_df: DataFrame, read: TableReader
) -> tuple[DataFrame, list[DataFrame]]:
    """Join the labels that are too large to broadcast; return the result and the remaining labels.

    Area names are joined on `AREA_HASH`, so those joins do not shuffle facts partitioned by area.
    """
    small_label_dfs = []
    facts_df = with_area_hash(facts_df)
    df = facts_df
    for name, label_column in _LABEL_COLUMNS.items():
        dimension = DIMENSIONS[name]
        table = dimension.table
        labels_df = read(table).selectExpr(
            *table.key, f"{dimension.label} AS {label_column}"
        )
        if fits_broadcast(labels_df):
            small_label_dfs.append(labels_df)
        elif label_column in DENORMALIZED.optional:
            df = _join_labels(
                df, _key_names_by_area_hash(facts_df, labels_df), broadcast=False
            )
        else:
            df = _join_labels(df, labels_df, broadcast=False)
    return df, small_label_dfs


def denormalize_preserving_partitions(
    facts_df: DataFrame, read: TableReader
) -> DataFrame:
    """Join the same labels as `denormalize`, but keep the partitioning of the facts."""
    df, small_label_dfs = _with_large_labels(facts_df, read)
    for labels_df in small_label_dfs:
        df = _join_labels(df, labels_df, broadcast=True)
    return df


def denormalize(facts_df: DataFrame, read: TableReader) -> DataFrame:
    """Join facts to the dimension labels from `read` and range-partition by variable and state.

    Facts with an unknown dataset, year, group, variable or state are dropped. An unknown county or
    place gets a null name. Facts without an id are assigned unique, non-consecutive ones.

    Range partitioning follows all shuffle joins, so the sort order holds at any data size.
    Dimensions measured as small enough are broadcast afterwards, so their long labels are neither
    shuffled nor sorted. Area codes in the partition key split skewed variable and state ranges.
    """
    df, small_label_dfs = _with_large_labels(facts_df, read)
    df = df.repartitionByRange(*DENORMALIZED.sort_by, "place_fips", "county_fips")
    # Ids are assigned in the write task, so a recomputed shuffle cannot duplicate one. They depend
    # on row order, so Spark keeps this sort on narrow rows and drops the final sort as redundant.
    fact_id = F.coalesce("fact_id", F.monotonically_increasing_id())
    df = df.sortWithinPartitions(*DENORMALIZED.sort_by).withColumn("fact_id", fact_id)
    for labels_df in small_label_dfs:
        df = _join_labels(df, labels_df, broadcast=True)
    return df.select(*DENORMALIZED.columns).sortWithinPartitions(*DENORMALIZED.sort_by)


def _join_staged_to_facts(
    staged_df: DataFrame, facts_df: DataFrame, how: str
) -> DataFrame:
    """Deduplicate staged estimates and join them to facts on area, release, group and variable."""
    join_key = [*ESTIMATES.key, "group_id"]
    measures = (F.max(name).alias(name) for name in _MEASURE_COLUMNS)
    deduped_df = (
        with_bucket_columns(staged_df, FACTS)
        .groupBy(*FACTS.bucket_by, *join_key)
        .agg(*measures)
    )
    bucket_columns = (F.col(name).alias(f"held_{name}") for name in FACTS.bucket_by)
    fact = F.struct("fact_id", "load_no", *_MEASURE_COLUMNS).alias("fact")
    existing_df = facts_df.select(
        *bucket_columns, F.struct(*join_key).alias("held_key"), fact
    )
    same_bucket = [F.col(name) == F.col(f"held_{name}") for name in FACTS.bucket_by]
    # Spark only uses bucketing if it covers every equi-join key, so compare with a range predicate.
    same_key = F.struct(*join_key).between(F.col("held_key"), F.col("held_key"))
    return deduped_df.join(
        existing_df.hint("merge"), [*same_bucket, same_key], how
    ).drop(*FACTS.bucket_by)


def find_new_facts(staged_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return deduplicated staged estimates that match no fact on area, release, group and variable.

    `facts_df` must have the bucket columns. If it is a bucketed scan, only the staged rows are
    shuffled. That is avoided too if they come from `repartition_by_area` with as many partitions
    as there are buckets.
    """
    return _join_staged_to_facts(staged_df, facts_df, "anti")


def find_changed_facts(staged_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the facts whose staged estimate or margin differs, with the old and new values.

    Rows are matched as in `find_new_facts`. A margin going to or from null counts as a change.
    """
    matched_df = _join_staged_to_facts(staged_df, facts_df, "inner")
    unchanged_sql = " AND ".join(f"{name} <=> fact.{name}" for name in _MEASURE_COLUMNS)
    return matched_df.where(f"NOT ({unchanged_sql})").selectExpr(
        "fact.fact_id",
        "fact.load_no",
        *ESTIMATES.key,
        *(f"fact.{name} AS old_{name}" for name in _MEASURE_COLUMNS),
        *(f"{name} AS new_{name}" for name in _MEASURE_COLUMNS),
    )


def list_dimension_members(read: TableReader) -> DataFrame:
    """Return the members of all dimensions in one DataFrame, with their labels and load numbers."""

    def select_members(dimension: Dimension) -> DataFrame:
        table = dimension.table
        scope_columns = (
            name for name in (*RELEASE_ID_KEY, "state_fips") if name in table.columns
        )
        return read(table).selectExpr(
            f"'{dimension.name}' AS dimension",
            *scope_columns,
            f"string({table.key[0]}) AS member",
            f"string({dimension.label}) AS label",
            "load_no",
        )

    return union_all(map(select_members, DIMENSIONS.values())).select(
        "dimension", "dataset_id", "year_id", "state_fips", "member", "label", "load_no"
    )


def select_reportable_place_rows(
    estimates_df: DataFrame, read: TableReader
) -> DataFrame:
    """Return the place rows that the denormalized table would contain, with their `state_name`.

    This works directly on the base tables supplied by `read`.
    """
    # Estimates join to states within a release, so dataset and year are validated once per state.
    states_df = drop_orphans(read(STATES), [YEAR_FK, DATASET_FK], read)
    valid_df = drop_orphans(
        estimates_df.where(IS_PLACE_ROW), [VARIABLE_FK, GROUP_FK], read
    )
    return valid_df.join(states_df, list(STATES.key))


def read_place_facts(read: TableReader, place_names: bool = False) -> DataFrame:
    """Return a store's distinct reportable place rows, so reports can run without a warehouse."""
    reportable_df = select_reportable_place_rows(read(ESTIMATES), read)
    facts_df = reportable_df.select(*ESTIMATES.key, "estimate", "state_name").distinct()
    return (
        facts_df.join(read(PLACES), list(PLACES.key), "left")
        if place_names
        else facts_df
    )
