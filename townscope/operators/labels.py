"""Build human-readable feature names from the catalog's variable descriptions."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import array_literal, deduplicate_names
from townscope.functions.text import short_label


def describe_features(features: Sequence[str], variables: DataFrame) -> DataFrame:
    """Return the latest `description` and its `short_label` for each `feature` in the catalog."""
    latest_description = F.max_by("description", F.struct("year_id", "dataset_id"))
    return (
        variables.where(
            F.array_contains(array_literal(features, "string"), F.col("id"))
        )
        .groupBy(F.col("id").alias("feature"))
        .agg(latest_description.alias("description"))
        .withColumn("short_label", short_label(F.col("description")))
    )


def with_descriptions(
    df: DataFrame, features: Sequence[str], variables: DataFrame
) -> DataFrame:
    """Left join `description` and `short_label` on `feature`; unknown features get nulls."""
    joined = df.join(describe_features(features, variables), "feature", "left")
    return joined.select(*df.columns, "description", "short_label")


def build_display_names(
    keys: Sequence[str], features: Sequence[str], labels: Mapping[str, str]
) -> dict[str, str]:
    """Map each feature to its label, falling back to its id.

    Labels are not unique, so the id is appended to any label that collides with another column
    name (case-insensitive).
    """
    base_names = {feature: labels.get(feature) or feature for feature in features}
    name_counts = Counter(name.lower() for name in (*keys, *base_names.values()))
    suffixed_names = {
        feature: f"{name} ({feature})"
        for feature, name in base_names.items()
        if labels.get(feature) and name_counts[name.lower()] > 1
    }
    # Put unchanged names first so they take priority during deduplication.
    candidate_names = {
        feature: base_names[feature]
        for feature in features
        if feature not in suffixed_names
    } | suffixed_names
    unique_names = dict(
        zip(
            candidate_names,
            deduplicate_names([*keys, *candidate_names.values()])[len(keys) :],
        )
    )
    return {feature: unique_names[feature] for feature in features}
