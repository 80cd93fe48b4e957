"""Plan API requests for estimates: full loads, per-state loads and backfills of missing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.text import to_margin_id
from townscope.operators.numbering import number_rows
from townscope.operators.relational import union_all
from townscope.operators.releases import with_year
from townscope.tables import (
    AREA_KEY,
    COUNTY_KEY,
    PLACE_KEY,
    IS_PLACE_ROW,
    RELEASE_KEY,
    RELEASE_ID_KEY,
)

# Limits imposed by the API.
VARIABLES_PER_REQUEST = 50
REQUESTS_PER_DAY = 500

BATCH_KEY = ("group_id", "batch_no")
_MASK_BITS = 64


def _split_into_batches(
    df: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Split each non-empty `variable_ids` array into batches, numbered from 1."""
    batch_start = F.explode(
        F.expr(f"sequence(1, size(variable_ids), {batch_size})")
    ).alias("start")
    return df.select("*", batch_start).selectExpr(
        *key,
        f"int((start - 1) div {batch_size} + 1) AS batch_no",
        f"slice(variable_ids, start, {batch_size}) AS variable_ids",
    )


def batch_variable_ids(
    df: DataFrame,
    key: Sequence[str],
    variable_col: str,
    batch_size: int = VARIABLES_PER_REQUEST,
) -> DataFrame:
    """Split each key's sorted, distinct variable ids into batches of at most `batch_size`."""
    variable_ids_df = df.groupBy(*key).agg(
        F.sort_array(F.collect_set(variable_col)).alias("variable_ids")
    )
    return _split_into_batches(variable_ids_df, key, batch_size)


def batch_variables(
    variables_df: DataFrame, batch_size: int = VARIABLES_PER_REQUEST
) -> DataFrame:
    """Split the variable catalog into batches, each within a single release and group."""
    return batch_variable_ids(
        variables_df, [*RELEASE_ID_KEY, "group_id"], "id", batch_size
    )


def select_request_areas(
    places_df: DataFrame, counties_df: DataFrame | None = None
) -> DataFrame:
    """Return the release and area keys of each place and, if provided, each county."""
    area_dfs = [
        places_df.selectExpr(*RELEASE_ID_KEY, *PLACE_KEY, "bigint(NULL) AS county_fips")
    ]
    if counties_df is not None:
        area_dfs.append(counties_df.select(*RELEASE_ID_KEY, *COUNTY_KEY))
    return union_all(area_dfs)


def build_estimate_requests(
    areas_df: DataFrame,
    variables_df: DataFrame,
    years_df: DataFrame,
    batch_size: int = VARIABLES_PER_REQUEST,
) -> DataFrame:
    """Build one request per area and variable batch for each registered release."""
    return with_year(areas_df, years_df).join(
        batch_variables(variables_df, batch_size), list(RELEASE_ID_KEY)
    )


def build_margin_requests(estimates_df: DataFrame, years_df: DataFrame) -> DataFrame:
    """Build requests for missing margins of error, batched by area and group."""
    missing_df = estimates_df.where(
        "margin_of_error IS NULL AND endswith(variable_id, 'E')"
    )
    margin_ids_df = with_year(missing_df, years_df).withColumn(
        "margin_id", to_margin_id(F.col("variable_id"))
    )
    return batch_variable_ids(
        margin_ids_df, [*RELEASE_KEY, *AREA_KEY, "group_id"], "margin_id"
    )


def build_backfill_requests(
    places_df: DataFrame,
    variables_df: DataFrame,
    years_df: DataFrame,
    estimates_df: DataFrame,
    batch_size: int = VARIABLES_PER_REQUEST,
) -> DataFrame:
    """Build requests for only the missing place estimates, batched by place and group.

    Before the shuffle, each place's stored variables are aggregated into bitmasks, one per 64
    variables in a group. This avoids shuffling either the estimates or the cross product of places
    and variables.
    """
    bit_positions_df = batch_variables(variables_df, _MASK_BITS).select(
        *RELEASE_ID_KEY,
        *BATCH_KEY,
        F.posexplode("variable_ids").alias("bit", "variable_id"),
    )
    mask_key = [*PLACE_KEY, *RELEASE_ID_KEY, *BATCH_KEY]
    stored_masks_df = (
        estimates_df.where(IS_PLACE_ROW)
        .select(*RELEASE_ID_KEY, *PLACE_KEY, "variable_id")
        .join(bit_positions_df, [*RELEASE_ID_KEY, "variable_id"])
        .groupBy(*mask_key)
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("held"))
    )
    incomplete_df = (
        build_estimate_requests(
            select_request_areas(places_df), variables_df, years_df, _MASK_BITS
        )
        .join(stored_masks_df, mask_key, "left")
        .withColumn("held", F.coalesce("held", F.lit(0)))
        .where("bit_count(held) < size(variable_ids)")
    )
    missing_ids = F.expr("filter(variable_ids, (id, bit) -> getbit(held, bit) = 0)")
    key = [*RELEASE_KEY, *PLACE_KEY, "group_id"]
    missing_ids_df = incomplete_df.groupBy(*key).agg(
        F.sort_array(F.flatten(F.collect_list(missing_ids))).alias("variable_ids")
    )
    return _split_into_batches(missing_ids_df, key, batch_size)


def schedule_by_daily_quota(
    requests_df: DataFrame, daily_quota: int = REQUESTS_PER_DAY
) -> DataFrame:
    """Number place requests in key order and assign each to a day according to `daily_quota`."""
    key = [*RELEASE_KEY, *PLACE_KEY, *BATCH_KEY]
    return number_rows(requests_df, "request_no", key).selectExpr(
        "request_no",
        f"(request_no - 1) div {daily_quota} + 1 AS day_no",
        *key,
        "variable_ids",
    )
