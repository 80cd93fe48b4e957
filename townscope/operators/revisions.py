"""Reconcile fetched and stored figures: batch appends, upserts and margin of error updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import first_matching_label
from townscope.functions.text import to_estimate_id, extract_group_id
from townscope.operators import constraints
from townscope.operators.decode import (
    FIGURE_KEY,
    cells,
    explode_data_rows,
    extract_numeric_cells,
    cell_precedence,
    deduplicate_figures,
)
from townscope.operators.relational import (
    flag_matches,
    group_by_area,
    join_on,
    left_join_by_area,
    semi_join_keys,
    top_per_key,
    union_all,
)
from townscope.operators.releases import with_year_id
from townscope.sources.folders import materialize
from townscope.tables import (
    AREA_KEY,
    ESTIMATES,
    NULLABLE_FIPS_COLUMNS,
    PLACE_KEY,
    PLACES,
    RELEASE_KEY,
    RELEASE_ID_KEY,
    TableReader,
)

SCOPED_FIGURE_KEY = (*RELEASE_ID_KEY, *AREA_KEY, "variable_id")

# Iterates over an area's batches in `response_id` order, accepting each batch whose variables do
# not overlap with those of previously accepted batches.
_GREEDY_SELECTION_SQL = """
    aggregate(
        sort_array(collect_list(struct(response_id, variables))),
        struct(CAST(array() AS array<bigint>) AS winners, CAST(array() AS array<string>) AS taken),
        (so_far, batch) -> if(
            arrays_overlap(so_far.taken, batch.variables),
            so_far,
            struct(
                array_append(so_far.winners, batch.response_id) AS winners,
                concat(so_far.taken, batch.variables) AS taken)))
"""


def get_latest_figures(numeric_cells_df: DataFrame, years_df: DataFrame) -> DataFrame:
    """Return the most recently fetched value of each figure, for registered releases only."""
    return with_year_id(
        deduplicate_figures(numeric_cells_df, latest=True), years_df
    ).drop("year")


def upsert_estimates(
    estimates_df: DataFrame, parsed_df: DataFrame, years_df: DataFrame
) -> DataFrame:
    """Upsert the latest fetched figures into the estimates, returning one row per key.

    The result also includes `old_estimate` and `action` (inserted, updated or null). Changed rows
    take the `response_id` of their new value; unchanged rows keep theirs. Stored rows and fetched
    cells are merged in a single aggregation, which also deduplicates both inputs.
    """
    fetched_df = with_year_id(
        extract_numeric_cells(explode_data_rows(parsed_df)), years_df
    ).select(
        *SCOPED_FIGURE_KEY,
        F.col("estimate").alias("fetched"),
        F.col("response_id").alias("fetched_by"),
        cell_precedence(latest=True).alias("precedence"),
    )
    # Preserve the stored `group_id` in the rare case that it differs from the variable id's prefix.
    derived_group_id = extract_group_id(F.col("variable_id"))
    group_overrides_df = estimates_df.where(
        F.col("group_id") != derived_group_id
    ).select(*SCOPED_FIGURE_KEY, "group_id")
    fetched_df = join_on(
        fetched_df,
        materialize(group_overrides_df.distinct()),
        SCOPED_FIGURE_KEY,
        "left",
        NULLABLE_FIPS_COLUMNS,
    )
    merged_df = group_by_area(
        union_all(
            [
                estimates_df,
                fetched_df.withColumn(
                    "group_id", F.coalesce("group_id", derived_group_id)
                ),
            ]
        ),
        [*SCOPED_FIGURE_KEY, "group_id"],
        F.max("estimate").alias("old_estimate"),
        F.coalesce(F.min_by("fetched", "precedence"), F.max("estimate")).alias(
            "estimate"
        ),
        F.max("margin_of_error").alias("margin_of_error"),
        F.max("response_id").alias("response_id"),
        F.max("fetched_by").alias("fetched_by"),
    )
    old_estimate = F.col("old_estimate")
    action = first_matching_label(
        {
            "inserted": old_estimate.isNull(),
            "updated": old_estimate != F.col("estimate"),
        }
    )
    response_id = F.when(action.isNull(), F.col("response_id")).otherwise(
        F.col("fetched_by")
    )
    return merged_df.withColumns({"action": action, "response_id": response_id}).drop(
        "fetched_by"
    )


def decode_margins(parsed_df: DataFrame, years_df: DataFrame) -> DataFrame:
    """Return each figure's latest valid `margin`, keyed by the corresponding estimate."""
    margins_df = extract_numeric_cells(explode_data_rows(parsed_df)).where(
        "estimate >= 0 AND endswith(variable_id, 'M')"
    )
    rekeyed_df = margins_df.withColumn(
        "variable_id", to_estimate_id(F.col("variable_id"))
    )
    return get_latest_figures(rekeyed_df, years_df).withColumnRenamed(
        "estimate", "margin"
    )


def margin_outcomes(requests_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Classify each requested margin as `filled`, `rejected` or `unanswered`."""
    precedence_if_valid = F.when(F.col("estimate") >= 0, cell_precedence(latest=True))
    fetched_df = (
        cells(explode_data_rows(parsed_df))
        .groupBy(*FIGURE_KEY)
        .agg(
            F.min_by("estimate", precedence_if_valid).alias("margin_of_error"),
            F.count("*").alias("n_cells"),
        )
    )
    outcome = first_matching_label(
        {
            "filled": F.col("margin_of_error").isNotNull(),
            "rejected": F.col("n_cells").isNotNull(),
        },
        otherwise="unanswered",
    )
    requested_df = requests_df.withColumn("variable_id", F.explode("variable_ids"))
    return left_join_by_area(requested_df, fetched_df, FIGURE_KEY).select(
        *RELEASE_KEY,
        *AREA_KEY,
        "group_id",
        "batch_no",
        F.col("variable_id").alias("margin_id"),
        outcome.alias("outcome"),
        "margin_of_error",
    )


def apply_margins(estimates_df: DataFrame, margins_df: DataFrame) -> DataFrame:
    """Update `margin_of_error` on estimates with a new `margin`, leaving other rows unchanged."""
    joined_df = left_join_by_area(estimates_df, margins_df, SCOPED_FIGURE_KEY)
    return joined_df.withColumn(
        "margin_of_error", F.coalesce("margin", "margin_of_error")
    )


def extract_batch_cells(batches_df: DataFrame) -> DataFrame:
    """Extract numeric cells as estimate rows from deduplicated responses that have a `year_id`."""
    return extract_numeric_cells(explode_data_rows(batches_df)).select(
        "response_id",
        *SCOPED_FIGURE_KEY,
        extract_group_id(F.col("variable_id")).alias("group_id"),
        "estimate",
    )


def select_non_conflicting_batches(
    batches_df: DataFrame, batches_per_pass: int = 256
) -> DataFrame:
    """Greedily select the non-conflicting batches of each `area`, in `response_id` order.

    A batch is accepted unless its `variables` overlap with an earlier accepted batch. Batches with
    identical variables are first deduplicated, keeping the earliest. Each pass then resolves the
    first `batches_per_pass` batches per area and drops all that conflict with the accepted ones,
    which bounds the number of batches collected for any one area.
    """
    pending_df = batches_df.groupBy("area", "variables").agg(
        F.min("response_id").alias("response_id")
    )
    accepted_dfs = []
    while True:
        resolved_df = materialize(
            top_per_key(pending_df, ["area"], ["response_id"], batches_per_pass)
            .groupBy("area")
            .agg(
                F.expr(_GREEDY_SELECTION_SQL).alias("result"),
                F.count("*").alias("n_batches"),
            )
            .select("area", "result.*", "n_batches")
        )
        accepted_dfs.append(
            resolved_df.select(F.explode("winners").alias("response_id"))
        )
        unfinished_areas_df = resolved_df.where(
            F.col("n_batches") == batches_per_pass
        ).select("area", "taken")
        if unfinished_areas_df.isEmpty():
            return union_all(accepted_dfs)
        remaining_df = pending_df.join(unfinished_areas_df, "area").where(
            ~F.arrays_overlap("variables", "taken")
        )
        pending_df = materialize(remaining_df.drop("taken"))


def batch_outcomes(batches_df: DataFrame, read_table: TableReader) -> DataFrame:
    """Return `(response_id, n_cells, outcome)` as if the batches were appended sequentially.

    The outcome is `empty`, `missing_parent` (a foreign key violation), `duplicate_key` (within the
    batch, or against stored rows or an earlier appended batch) or `appended`. `read_table` loads
    the stored tables.
    """
    cells = extract_batch_cells(batches_df)
    foreign_keys = (
        constraints.GROUP_FK,
        constraints.VARIABLE_FK,
        constraints.STATE_FK,
        constraints.PLACE_FK,
    )
    flagged_df = cells
    for fk in foreign_keys:
        flagged_df = flag_matches(
            flagged_df, fk.keys(read_table(fk.table)), fk.table.name
        )
    summaries_df = flagged_df.groupBy(
        "response_id", F.struct(*RELEASE_ID_KEY, *AREA_KEY).alias("area")
    ).agg(
        F.count("*").alias("n_cells"),
        F.sort_array(F.collect_set("variable_id")).alias("variables"),
        F.bool_and(F.expr(" AND ".join(fk.table.name for fk in foreign_keys))).alias(
            "has_parents"
        ),
    )
    # Only stored estimates for the batches' places can conflict, so shuffle only those.
    candidates_df = semi_join_keys(
        read_table(ESTIMATES), batches_df.select(*PLACES.key), PLACE_KEY
    )
    stored_cells_df = join_on(
        cells, candidates_df, SCOPED_FIGURE_KEY, "semi", NULLABLE_FIPS_COLUMNS
    )
    summaries_df = flag_matches(
        summaries_df, stored_cells_df.select("response_id").distinct(), "stored"
    )
    rejection_reason = first_matching_label(
        {
            "empty": F.col("n_cells").isNull(),
            "missing_parent": ~F.col("has_parents"),
            "duplicate_key": F.col("stored") | (F.size("variables") < F.col("n_cells")),
        }
    )
    validated_df = materialize(
        batches_df.select("response_id")
        .join(summaries_df, "response_id", "left")
        .withColumn("refusal", rejection_reason)
    )
    accepted_df = select_non_conflicting_batches(validated_df.where("refusal IS NULL"))
    return flag_matches(validated_df, accepted_df, "wins").selectExpr(
        "response_id",
        "coalesce(n_cells, 0) AS n_cells",
        "coalesce(refusal, if(wins, 'appended', 'duplicate_key')) AS outcome",
    )
