"""Match area names using a Spark collation instead of exact equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.text import parse_code
from townscope.operators.decode import AREA_LEVELS
from townscope.operators.relational import union_all
from townscope.operators.releases import with_year_id
from townscope.sources.folders import materialize
from townscope.tables import (
    AREA_TABLES,
    RELEASE_KEY,
    RELEASE_ID_KEY,
    STATES,
    YEARS,
    TableReader,
)

# Ignores case and trailing spaces. Accents, Unicode normalization and other whitespace still matter.
CASE_INSENSITIVE_COLLATION = "UTF8_LCASE_RTRIM"


def apply_collation(col_name: str, collation: str | None) -> Column:
    """Return a string column with `collation` applied, or unchanged if none is given."""
    return F.collate(col_name, collation) if collation else F.col(col_name)


def canonicalize_names(
    df: DataFrame, name_cols: Sequence[str], collation: str | None
) -> DataFrame:
    """Replace names that are equal under `collation` with their first spelling in code-point order.

    Each of `name_cols` is canonicalized within the preceding columns, e.g. place within state.
    Exact joins and groupings on the result then follow the collation, with deterministic spelling.
    """
    for level, name_col in enumerate(name_cols if collation else ()):
        collated_cols = {"_alike": apply_collation(name_col, collation)}
        join_key = [*name_cols[:level], "_alike"]
        # Grouping by collated keys requires a sort, so drop exact duplicates first.
        spellings = (
            df.select(*name_cols[: level + 1]).distinct().withColumns(collated_cols)
        )
        canonical_names = materialize(
            spellings.groupBy(*join_key)
            .agg(F.min(name_col).alias(name_col))
            .drop(*collated_cols)
        )
        joined = (
            df.withColumns(collated_cols)
            .drop(name_col)
            .join(canonical_names.withColumns(collated_cols), join_key, "left")
        )
        df = joined.select(*df.columns)
    return df


def match_area_names(
    log: DataFrame, read: TableReader, collation: str = CASE_INSENSITIVE_COLLATION
) -> DataFrame:
    """Resolve the `area_name` of each state, county and place request to all matching areas.

    Matches are limited to the request's release. Counties and places must also be in the requested
    state, given as a FIPS code or as a name that matches all states with that name. Each row has
    the match's `state_fips`, its own `fips`, its stored `name` and an `is_exact` flag. These are
    null for unmatched requests.
    """

    def read_areas(route: str) -> DataFrame:
        level = AREA_LEVELS[route]
        return read(AREA_TABLES[route]).selectExpr(
            *RELEASE_ID_KEY,
            f"'{route}' AS route",
            f"{'0L' if route == 'states' else 'state_fips'} AS within",
            "state_fips",
            f"{level}_fips AS fips",
            f"{level}_name AS name",
        )

    name_requests = log.where(
        F.col("route").isin(*AREA_TABLES) & F.col("area_name").isNotNull()
    )
    requests = name_requests.select(
        "request_id", "route", *RELEASE_KEY, "state_text", "area_name"
    ).distinct()
    parent_fips = F.when(F.col("route") == "states", 0).otherwise(
        parse_code(F.col("state_text"))
    )
    release_requests = with_year_id(requests, read(YEARS))
    state_name = apply_collation("state_name", collation).alias("alike")
    states = read(STATES).select(
        *RELEASE_ID_KEY, state_name, F.col("state_fips").alias("within")
    )
    state_name_requests = release_requests.where(parent_fips.isNull()).withColumn(
        "alike", apply_collation("state_text", collation)
    )
    resolved_by_name = state_name_requests.join(states, [*RELEASE_ID_KEY, "alike"])
    resolved = union_all(
        [release_requests.withColumn("within", parent_fips), resolved_by_name]
    )

    stored = union_all(map(read_areas, AREA_TABLES)).withColumn(
        "alike", apply_collation("name", collation)
    )
    matches = (
        resolved.withColumn("alike", apply_collation("area_name", collation))
        .join(stored, [*RELEASE_ID_KEY, "route", "within", "alike"])
        .selectExpr(
            "request_id", "state_fips", "fips", "name", "name = area_name AS is_exact"
        )
    )
    return requests.select("request_id", "route").join(matches, "request_id", "left")
