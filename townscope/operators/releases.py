"""Dataset and year table operations: mapping releases to and from ids, and listing the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import first_matching_label
from townscope.operators.numbering import next_id, number_rows
from townscope.operators.relational import flag_matches, union_all
from townscope.tables import MAX_TEXT_LENGTH, RELEASE_KEY, RELEASE_ID_KEY

# Surveys cover either a 1-year or a 5-year period.
FREQUENCIES = ("1", "5")


def select_scopes(years_df: DataFrame) -> DataFrame:
    """Return the year table as `(dataset_id, year, year_id)`."""
    return years_df.selectExpr("dataset_id", "year", "id AS year_id")


def with_year_id(df: DataFrame, years_df: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `year_id` of each row's release. An inner join drops unregistered releases."""
    return df.join(select_scopes(years_df), list(RELEASE_KEY), how)


def with_year(df: DataFrame, years_df: DataFrame) -> DataFrame:
    """Add the `year` of each row's release, dropping rows of unregistered releases."""
    return df.join(select_scopes(years_df), list(RELEASE_ID_KEY))


def build_new_year_rows(releases_df: DataFrame, years_df: DataFrame) -> DataFrame:
    """Build year rows for unregistered releases, with ids starting after the current maximum."""
    new_releases_df = (
        releases_df.select(*RELEASE_KEY)
        .distinct()
        .join(years_df, list(RELEASE_KEY), "anti")
    )
    return number_rows(
        new_releases_df, "id", RELEASE_KEY, start=next_id(years_df, "id")
    )


def resolve_dataset_requests(
    requests_df: DataFrame, datasets_df: DataFrame
) -> DataFrame:
    """Add `new_id` and `outcome` to requests to create a dataset from a code and a frequency.

    The outcome is `invalid`, `exists`, or `created` for the first valid request for a new id.
    """
    new_id = F.concat("code", "frequency")
    is_valid = F.col("frequency").isin(*FREQUENCIES) & (
        F.length(new_id) <= MAX_TEXT_LENGTH
    )
    with_id_df = requests_df.withColumn("new_id", F.when(is_valid, new_id))
    new_datasets_df = (
        with_id_df.groupBy("new_id")
        .agg(F.min("request_id").alias("request_id"))
        .join(datasets_df.selectExpr("id AS new_id"), "new_id", "anti")
    )
    outcome = first_matching_label(
        {"invalid": F.col("new_id").isNull(), "created": F.col("creates")},
        otherwise="exists",
    )
    flagged_df = flag_matches(
        with_id_df, new_datasets_df.select("request_id"), "creates"
    )
    return flagged_df.withColumn("outcome", outcome).drop("creates")


def list_catalog(
    datasets_df: DataFrame,
    years_df: DataFrame,
    groups_df: DataFrame,
    variables_df: DataFrame,
    dataset: str | None = None,
) -> DataFrame:
    """List and count the years per dataset, groups per year and variables per group.

    If `dataset` is given, only datasets with that id or code are listed.
    """

    def build_level(
        name: str,
        parents_df: DataFrame,
        children_df: DataFrame,
        on: Sequence[str],
        member: Column,
    ) -> DataFrame:
        members_df = children_df.groupBy(*on).agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )
        return parents_df.join(members_df, list(on), "left").withColumn(
            "level", F.lit(name)
        )

    if dataset is not None:
        datasets_df = datasets_df.where(
            (F.col("id") == dataset) | (F.col("code") == dataset)
        )
    dataset_level_df = datasets_df.selectExpr("id AS dataset_id", "code")
    year_level_df = dataset_level_df.join(select_scopes(years_df), "dataset_id")
    group_level_df = year_level_df.join(
        groups_df.selectExpr(*RELEASE_ID_KEY, "id AS group_id"), list(RELEASE_ID_KEY)
    )
    level_dfs = [
        build_level(
            "dataset",
            dataset_level_df,
            years_df,
            ["dataset_id"],
            F.col("year").cast("string"),
        ),
        build_level("year", year_level_df, groups_df, RELEASE_ID_KEY, F.col("id")),
        build_level(
            "group",
            group_level_df,
            variables_df,
            [*RELEASE_ID_KEY, "group_id"],
            F.col("id"),
        ),
    ]
    catalog_df = union_all(level_dfs).select(
        "level", "dataset_id", "code", "year", "group_id", "members"
    )
    return with_list_size(catalog_df, "members", "n_members")


def with_list_size(df: DataFrame, array_col: str, size_col: str) -> DataFrame:
    """Replace nulls in `array_col` with empty arrays and add the array length as `size_col`."""
    filled_df = df.withColumn(array_col, F.coalesce(array_col, F.array()))
    return filled_df.withColumn(size_col, F.size(array_col).cast("bigint"))
