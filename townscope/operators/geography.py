"""Convert between flat state, county and place tables and nested per-state records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.operators.relational import union_all
from townscope.tables import RELEASE_ID_KEY

_STATE_KEY = (*RELEASE_ID_KEY, "state_fips")


def nest_geography(
    states: DataFrame,
    counties: DataFrame,
    places: DataFrame,
    codes_per_page: int | None = None,
) -> DataFrame:
    """Nest each state's `counties` and `places` as arrays sorted by FIPS code.

    By default there is one record per state. For states too large for one record, `codes_per_page`
    splits them into one record per `page` of that many consecutive codes; page 0 always exists.
    """

    def to_child_structs(areas: DataFrame, level: str) -> DataFrame:
        page_sql = f"{level}_fips div {codes_per_page}" if codes_per_page else "0L"
        struct_sql = f"struct({level}_fips, {level}_name) AS {level}"
        return areas.selectExpr(*_STATE_KEY, f"{page_sql} AS page", struct_sql)

    first_pages = states.selectExpr(*_STATE_KEY, "0L AS page")
    pages = (
        union_all(
            [
                first_pages,
                to_child_structs(counties, "county"),
                to_child_structs(places, "place"),
            ]
        )
        .groupBy(*_STATE_KEY, "page")
        .agg(
            F.sort_array(F.collect_list("county")).alias("counties"),
            F.sort_array(F.collect_list("place")).alias("places"),
        )
    )
    nested = states.join(pages, list(_STATE_KEY))
    return nested if codes_per_page else nested.drop("page")


def flatten_geography(nested: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flatten nested records into state, county and place DataFrames, each with the state key."""
    return (
        nested.select(*_STATE_KEY, "state_name").distinct(),
        nested.select(*_STATE_KEY, F.inline("counties")),
        nested.select(*_STATE_KEY, F.inline("places")),
    )
