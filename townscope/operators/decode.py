"""Decode logged survey service responses into list entries and data cells.

Response bodies are never shuffled. A log may contain duplicate rows and calls; for duplicate keys,
the lowest `response_id` takes precedence, followed by the earliest position in its body.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.bodies import content
from townscope.functions.columns import first_matching_label
from townscope.functions.numbers import all_plain_numbers, parse_number
from townscope.functions.pages import extract_headings, extract_years
from townscope.functions.text import extract_group_id, is_estimate_of, parse_code
from townscope.operators.relational import first_per_key, group_by_area
from townscope.tables import AREA_KEY, MAX_TEXT_LENGTH, RELEASE_KEY
from townscope.variables import get_group_ids

FIGURE_KEY = (*RELEASE_KEY, *AREA_KEY, "variable_id")
CELL_KEY = ("response_id", "row_no", "position")
ENTRY_KEY = ("response_id", "position")

AREA_LEVELS = {"states": "state", "counties": "county", "places": "place"}
# 1-based position of the area's FIPS code in a data row; -1 is the last item.
_CODE_ITEMS = {"states": 2, "counties": -1, "places": 3}


def parse_responses(log: DataFrame, kind: str) -> DataFrame:
    """Parse responses of one kind, adding the parsed body (`content`) and a `good` success flag."""
    parsed = log.where(F.col("kind") == kind).withColumn("content", content(kind))
    return parsed.withColumn("good", F.col("content").isNotNull()).drop("body")


def decode_release_pages(parsed: DataFrame) -> DataFrame:
    """Return each release page's `outcome` and available `years` (null if it has no year range)."""
    pages = parsed.withColumn("headings", extract_headings(F.col("content")))
    outcome = first_matching_label(
        {
            "failed": ~F.col("good"),
            "no_heading": F.size("headings") == 0,
            "no_range": F.col("years").isNull(),
        },
        otherwise="ok",
    )
    return pages.withColumn("years", extract_years(F.col("headings"))).select(
        "response_id", "dataset_id", outcome.alias("outcome"), "years"
    )


def _rows_after_header() -> Column:
    return F.expr("slice(content, 2, array_size(content))")


def explode_entries(parsed: DataFrame, kind: str) -> DataFrame:
    """Explode group, variable or area lists into rows of `position`, `id`, `text` and `valid`.

    A valid entry has a usable id (the FIPS code for an area) and text within `MAX_TEXT_LENGTH`.
    """
    if kind in _CODE_ITEMS:
        entries = F.transform(
            _rows_after_header(),
            lambda row: F.struct(
                F.try_element_at(row, F.lit(_CODE_ITEMS[kind])).alias("id"),
                F.get(row, 0).alias("text"),
            ),
        )
        has_id = parse_code(F.col("id")).isNotNull()
    else:
        # Exploding the column directly would make Spark infer a filter that re-parses each body.
        entries = F.coalesce("content", F.array())
        has_id = F.col("id") != ""
    request_cols = ["response_id", "kind", *RELEASE_KEY, "group_id", "state_fips"]
    return (
        parsed.select(*request_cols, F.posexplode(entries))
        .selectExpr(*request_cols, "pos + 1 AS position", "col.*")
        .withColumn(
            "valid", (has_id & (F.length("text") <= MAX_TEXT_LENGTH)).eqNullSafe(True)
        )
    )


def find_invalid_entries(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the distinct entries that fail validation and are never loaded."""
    invalid = explode_entries(parsed, kind).where("NOT valid")
    return invalid.select(*ENTRY_KEY, "kind", *RELEASE_KEY, "id", "text").distinct()


def is_wanted(group_id: Column, selected_variables: Sequence[str]) -> Column:
    """Return whether the group contains a selected variable. An empty selection matches all."""
    if not selected_variables:
        return F.lit(True)
    return group_id.isin(*get_group_ids(selected_variables)).eqNullSafe(True)


def decode_groups(
    parsed: DataFrame, selected_variables: Sequence[str] = ()
) -> DataFrame:
    """Return each release's selected groups as `(id, description, variables_count)`."""
    is_selected = F.col("valid") & is_wanted(F.col("id"), selected_variables)
    deduped = first_per_key(
        explode_entries(parsed, "groups").where(is_selected),
        [*RELEASE_KEY, "id"],
        ENTRY_KEY,
    )
    return deduped.selectExpr(
        *RELEASE_KEY, "id", "text AS description", "variables_count"
    )


def decode_variables(
    parsed: DataFrame, unique_in: Sequence[str] = (*RELEASE_KEY, "group_id")
) -> DataFrame:
    """Return each requested group's estimate variables, deduplicated by id within `unique_in`."""
    is_valid_estimate = F.col("valid") & is_estimate_of(F.col("id"), F.col("group_id"))
    deduped = first_per_key(
        explode_entries(parsed, "variables").where(is_valid_estimate),
        [*unique_in, "id"],
        ENTRY_KEY,
    )
    return deduped.selectExpr(*RELEASE_KEY, "group_id", "id", "text AS description")


def decode_area_entries(parsed: DataFrame, kind: str) -> DataFrame:
    """Return all valid area list entries, using the column names of the table for `kind`.

    Counties and places take their state from the request, ignoring the state in the response row.
    """
    level = AREA_LEVELS[kind]
    valid_entries = explode_entries(parsed, kind).where("valid")
    areas = valid_entries.withColumns(
        {f"{level}_fips": parse_code(F.col("id")), f"{level}_name": F.col("text")}
    )
    return areas.select(*ENTRY_KEY, *area_key(kind), f"{level}_name")


def area_key(kind: str) -> list[str]:
    """Return the key columns that identify a state, county or place of a release."""
    return list(
        dict.fromkeys([*RELEASE_KEY, "state_fips", f"{AREA_LEVELS[kind]}_fips"])
    )


def decode_areas(parsed: DataFrame, kind: str) -> DataFrame:
    """Return each release's states, counties or places, deduplicated by area key."""
    return first_per_key(
        decode_area_entries(parsed, kind), area_key(kind), ENTRY_KEY
    ).drop(*ENTRY_KEY)


def explode_data_rows(parsed: DataFrame) -> DataFrame:
    """Explode successfully parsed responses into `row_no` and `items`, keeping request columns."""
    rows = parsed.select(
        "*", F.posexplode(_rows_after_header()).alias("row_no", "items")
    )
    return rows.drop("content").withColumn("row_no", F.col("row_no") + 1)


def _with_row_place_code(parsed: DataFrame) -> DataFrame:
    """Explode statewide rows and parse `place_fips`, which follows the cells and the state code."""
    place_code = F.get("items", F.size("variable_ids") + 1)
    return explode_data_rows(parsed).withColumns(
        {
            "place_fips": parse_code(place_code),
            "county_fips": F.lit(None).cast("bigint"),
        }
    )


def explode_statewide_rows(parsed: DataFrame) -> DataFrame:
    """Return the statewide data rows that have a valid place code, parsed as `place_fips`."""
    return _with_row_place_code(parsed).where("place_fips IS NOT NULL")


def find_rows_without_place(parsed: DataFrame) -> DataFrame:
    """Return the distinct statewide data rows with a missing or invalid place code."""
    invalid_rows = _with_row_place_code(parsed).where("place_fips IS NULL")
    return invalid_rows.select("response_id", "row_no", "items").distinct()


def cells(rows: DataFrame) -> DataFrame:
    """Explode data rows into cells, matching items to requested variables by position.

    `raw` is the item's text and `estimate` is its parsed value, or null if it is not numeric.
    """
    # Use a generator to parse the text once; a filter on a plain column would parse it again.
    estimate = F.explode(F.array(parse_number(F.col("raw"))))
    return (
        rows.select(
            "*", F.posexplode_outer("variable_ids").alias("position", "variable_id")
        )
        .where("variable_id IS NOT NULL")
        .withColumns(
            {"raw": F.expr("get(items, position)"), "position": F.col("position") + 1}
        )
        .withColumn("estimate", estimate)
    )


def estimate_cell_count(calls: DataFrame, statewide: bool = False) -> int:
    """Estimate the cell count of requests or responses. Statewide input must already be parsed."""
    place_count = F.array_size("content") - 1 if statewide else F.lit(1)
    return (
        calls.agg(
            F.sum(F.array_size("variable_ids").cast("bigint") * place_count)
        ).first()[0]
        or 0
    )


def extract_numeric_cells(rows: DataFrame) -> DataFrame:
    """Return the numeric cells, including sentinel values."""
    return cells(rows).where("estimate IS NOT NULL")


def find_rejected_cells(rows: DataFrame, reject_negative: bool = False) -> DataFrame:
    """Return distinct non-numeric (and optionally negative) cells with their raw text and reason.

    Most data rows are complete and contain only plain numbers, so they are filtered out before
    exploding.
    """
    variable_count = F.array_size("variable_ids")
    is_plain_numeric = all_plain_numbers(
        F.slice("items", 1, variable_count), signed=not reject_negative
    )
    candidate_rows = rows.where(
        ~(is_plain_numeric & (F.array_size("items") >= variable_count))
    )
    estimate = F.col("estimate")
    reason = first_matching_label(
        {
            "short_row": F.col("position") > F.size("items"),
            "null_value": F.col("raw").isNull(),
            "negative": estimate < 0,
        },
        otherwise="not_numeric",
    )
    rejected = cells(candidate_rows).where(
        estimate.isNull() | ((estimate < 0) & reject_negative)
    )
    return rejected.select(
        *CELL_KEY, "variable_id", "raw", reason.alias("reason")
    ).distinct()


def cell_precedence(latest: bool = False) -> Column:
    """Return a sort key for duplicate cells: earliest (or `latest`) response, then earliest cell.

    The key is packed into one number because a struct would force a sort aggregate instead of a
    hash aggregate.
    """
    response_order = "~response_id" if latest else "response_id"
    return F.expr(
        f"CAST({response_order} AS decimal(19)) * {10**18} + (row_no * {10**9}L + position)"
    )


def deduplicate_figures(
    numeric_cells: DataFrame, *extra_aggs: Column, latest: bool = False
) -> DataFrame:
    """Deduplicate cells to one `estimate` per release, area and variable, plus any `extra_aggs`."""
    estimate_agg = F.min_by("estimate", cell_precedence(latest)).alias("estimate")
    return group_by_area(numeric_cells, FIGURE_KEY, estimate_agg, *extra_aggs)


def decode_estimates(rows: DataFrame) -> DataFrame:
    """Return the first numeric estimate for each key, with its `group_id` and `response_id`."""
    estimates = deduplicate_figures(
        extract_numeric_cells(rows), F.min("response_id").alias("response_id")
    )
    return estimates.withColumn("group_id", extract_group_id(F.col("variable_id")))
