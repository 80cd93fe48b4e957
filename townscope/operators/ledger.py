"""The ingest ledger: one row per release, with a completion flag for each stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import first_matching_label
from townscope.tables import RELEASE_KEY

# Stages in execution order, mapped to the kinds of service call that each one makes.
STAGE_KINDS = {
    "groups": ("groups",),
    "variables": ("variables",),
    "geography": ("states", "counties", "places"),
    "estimates": ("estimates",),
}


def stage_flag_column(stage: str) -> str:
    """Return the name of a stage's flag column; raise `ValueError` for an unknown stage."""
    if stage not in STAGE_KINDS:
        raise ValueError(f"unknown stage {stage!r}; the stages are {list(STAGE_KINDS)}")
    return f"{stage}_ingested"


def next_stage() -> Column:
    """Return the first incomplete stage of a ledger row, or null if all are complete."""
    return first_matching_label(
        {stage: ~F.col(stage_flag_column(stage)) for stage in STAGE_KINDS}
    )


def stage_of_kind() -> Column:
    """Map a response's `kind` to its ingest stage, or null if it has none."""
    return first_matching_label(
        {stage: F.col("kind").isin(*kinds) for stage, kinds in STAGE_KINDS.items()}
    )


def stage_outcomes(validated_responses: DataFrame, stage: Column) -> DataFrame:
    """Flag each release and `stage` in the input `finished` if every call has a `good` response."""
    calls = (
        validated_responses.where("year IS NOT NULL")
        .groupBy(*RELEASE_KEY, stage.alias("stage"), "call_id")
        .agg(F.bool_or("good").alias("good"))
    )
    return calls.groupBy(*RELEASE_KEY, "stage").agg(
        F.bool_and("good").alias("finished")
    )


def upsert_outcomes(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Upsert `outcomes` into the ledger, adding new releases and flagging finished stages.

    Each outcome has a release key, optionally with `stage` and `finished` or with its own flag
    columns. A true flag is never reset to false.
    """
    existing = ledger.selectExpr(
        "*", "string(NULL) AS stage", "boolean(NULL) AS finished"
    )
    flags = (
        F.bool_or(
            F.col(stage_flag_column(stage))
            | (F.col("finished") & (F.col("stage") == stage))
        )
        .eqNullSafe(True)
        .alias(stage_flag_column(stage))
        for stage in STAGE_KINDS
    )
    return (
        existing.unionByName(outcomes, allowMissingColumns=True)
        .groupBy(*RELEASE_KEY)
        .agg(*flags)
    )
