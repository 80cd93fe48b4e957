"""The six standard reports on population, education and housing.

Each report takes `facts`: distinct place-level rows with the state name and, for reports that join
two variables, the place name. By default, all releases are included, negative sentinel codes are
treated as values, and variables are joined by name, so joins fan out across years and places with
the same name. Use `filter_place_facts` and `on=CODE_JOIN_KEY` for stricter results. With a
`collation`, names that compare equal under it are matched and normalized to a single spelling.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.numbers import ratio_or_zero
from townscope.operators.names import canonicalize_names
from townscope.operators.relational import aggregate_for_skew_join, top_per_key
from townscope.operators.tiles import TILE_KEY, split_into_tiles
from townscope.tables import ESTIMATES, PLACE_KEY, IS_PLACE_ROW, RELEASE_ID_KEY
from townscope.variables import (
    HIGH_SCHOOL_GRADUATES,
    MEDIAN_HOME_VALUE,
    MEDIAN_RENT,
    POPULATION,
)

NAME_JOIN_KEY = ("state_name", "place_name")
CODE_JOIN_KEY = (*RELEASE_ID_KEY, *PLACE_KEY, *NAME_JOIN_KEY)

# Lines 020 and up of the educational attainment table: a year of college, and all degrees.
DEGREE_PATTERN = "B15003_02%"


def _is_variable(variable_id: str) -> Column:
    return F.col("variable_id") == variable_id


def _figures(
    facts: DataFrame, variable_id: str, output_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    return facts.where(_is_variable(variable_id)).select(
        *dict.fromkeys(keep_cols), F.col("estimate").alias(output_col)
    )


def _filter_variable_pair(
    facts: DataFrame, first_id: str, second_id: str, collation: str | None
) -> DataFrame:
    return canonicalize_names(
        facts.where(_is_variable(first_id) | _is_variable(second_id)),
        NAME_JOIN_KEY,
        collation,
    )


def filter_place_facts(
    facts: DataFrame, year_id: int | None = None, drop_negative: bool = False
) -> DataFrame:
    """Filter to place-level rows, optionally for one release and without negative sentinels."""
    facts = facts.where(IS_PLACE_ROW)
    if year_id is not None:
        facts = facts.where(F.col("year_id") == year_id)
    return facts.where("estimate >= 0") if drop_negative else facts


def places_per_state(facts: DataFrame) -> DataFrame:
    """Count the distinct place FIPS codes per state name."""
    counts_df = facts.groupBy("state_name").agg(
        F.count_distinct("place_fips").alias("num_places")
    )
    return counts_df.orderBy("state_name")


def population_by_state(facts: DataFrame) -> DataFrame:
    """Sum place populations by state."""
    totals_df = (
        facts.where(_is_variable(POPULATION))
        .groupBy("state_name")
        .agg(F.sum("estimate").alias("total_population"))
    )
    return totals_df.orderBy("state_name")


def degree_share_by_state(facts: DataFrame, pattern: str = DEGREE_PATTERN) -> DataFrame:
    """Rank states by the share of the population in variables matching a SQL LIKE `pattern`."""
    # Only the pattern's literal prefix can be pushed down to the scan.
    variable_id = F.col("variable_id")
    prefix = re.split(r"[_%\\]", pattern)[0]
    is_degree = variable_id.startswith(prefix) & variable_id.like(pattern)
    is_population = _is_variable(POPULATION)

    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("estimate")).otherwise(0.0))

    return (
        facts.where(is_degree | is_population)
        .groupBy("state_name")
        .agg(
            sum_if(is_degree).alias("bachelors_or_higher"),
            sum_if(is_population).alias("total_population"),
        )
        .withColumn(
            "proportion_bachelors",
            F.try_divide("bachelors_or_higher", "total_population"),
        )
        .orderBy(F.desc_nulls_last("proportion_bachelors"), "state_name")
    )


def rent_and_home_value(
    facts: DataFrame,
    count: int = 25,
    highest: bool = False,
    on: Sequence[str] = NAME_JOIN_KEY,
    collation: str | None = None,
) -> DataFrame:
    """Return the top `count` pairs of median rent and home value, lowest first unless `highest`.

    To avoid the full join, only candidates for the result are joined: the top `count` rents, ranked
    by their best pair, and the top `count` home values per join key.
    """
    rent_col = "median_gross_rent"
    home_value_col = "median_home_value"
    direction, best_agg = (F.desc, F.max) if highest else (F.asc, F.min)
    order_by = [
        direction(rent_col),
        direction(home_value_col),
        "place_name",
        "state_name",
    ]

    facts = _filter_variable_pair(facts, MEDIAN_RENT, MEDIAN_HOME_VALUE, collation)
    home_values_df = _figures(facts, MEDIAN_HOME_VALUE, home_value_col, on)
    best_home_values_df = aggregate_for_skew_join(
        home_values_df, on, best_agg(home_value_col).alias(home_value_col)
    )
    rents_df = _figures(facts, MEDIAN_RENT, rent_col, on)
    top_rents_df = (
        rents_df.join(best_home_values_df, list(on))
        .orderBy(*order_by)
        .limit(count)
        .drop(home_value_col)
    )
    pairs_df = top_rents_df.join(
        top_per_key(home_values_df, on, [direction(home_value_col)], count), list(on)
    )
    return (
        pairs_df.select(*NAME_JOIN_KEY, rent_col, home_value_col)
        .orderBy(*order_by)
        .limit(count)
    )


def high_school_share_by_place(
    facts: DataFrame,
    on: Sequence[str] = NAME_JOIN_KEY,
    with_names: bool = False,
    tile_rows: int = 1024,
    collation: str | None = None,
) -> DataFrame:
    """Join population to high school graduates and return each pair's ratio, highest first.

    Join keys with more than `tile_rows` facts are split across multiple tasks to handle skew.
    """
    facts = _filter_variable_pair(facts, POPULATION, HIGH_SCHOOL_GRADUATES, collation)
    keep_cols = [*on, *ESTIMATES.key]
    populations_df, graduates_df = split_into_tiles(
        _figures(facts, POPULATION, "total_population", keep_cols),
        _figures(facts, HIGH_SCHOOL_GRADUATES, "hs_attainment", keep_cols),
        on,
        row_id=ESTIMATES.key,
        left_rows=tile_rows,
        right_rows=tile_rows,
    )
    share = ratio_or_zero(F.col("hs_attainment"), F.col("total_population"))
    # A fixed partition count stops Spark from coalescing tiles with small input but large output.
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_key = [*on, *TILE_KEY]
    return (
        populations_df.repartition(num_partitions, *join_key)
        .join(graduates_df.select(*join_key, "hs_attainment"), join_key)
        .select(
            *(NAME_JOIN_KEY if with_names else ()),
            F.lit(POPULATION).alias("population_variable"),
            F.lit(HIGH_SCHOOL_GRADUATES).alias("hs_variable"),
            "hs_attainment",
            "total_population",
            share.alias("hs_attainment_proportion"),
        )
        .orderBy(F.desc("hs_attainment_proportion"))
    )


def high_school_share_by_state(
    facts: DataFrame, on: Sequence[str] = NAME_JOIN_KEY, collation: str | None = None
) -> DataFrame:
    """Rank states by high school graduates per resident over all matching pairs, lowest first.

    No join is needed: each fact is weighted by the other variable's row count for the same key.
    """
    estimate = F.col("estimate")

    def sum_over_pairs(variable_id: str, other_id: str) -> Column:
        return F.sum(F.when(_is_variable(variable_id), estimate)) * F.nullifzero(
            F.count_if(_is_variable(other_id))
        )

    key_totals_df = (
        _filter_variable_pair(facts, POPULATION, HIGH_SCHOOL_GRADUATES, collation)
        .where(" AND ".join(f"{name} IS NOT NULL" for name in on))
        .groupBy(*on)
        .agg(
            sum_over_pairs(HIGH_SCHOOL_GRADUATES, POPULATION).alias("graduates"),
            sum_over_pairs(POPULATION, HIGH_SCHOOL_GRADUATES).alias("population"),
        )
    )
    share = F.try_divide("hs_attainment_total", "population_total")
    return (
        key_totals_df.where("graduates IS NOT NULL")
        .groupBy("state_name")
        .agg(
            F.sum("graduates").alias("hs_attainment_total"),
            F.sum("population").alias("population_total"),
        )
        .withColumn("hs_attainment_proportion", share)
        .orderBy(F.asc_nulls_first("hs_attainment_proportion"), "state_name")
    )
