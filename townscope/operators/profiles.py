"""Feature matrix profiling: data quality counts, per-state statistics and joint histograms."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import array_literal, to_double_array
from townscope.functions.numbers import is_infinite
from townscope.operators.features import FeatureMatrix
from townscope.operators.quantiles import with_quantized_values
from townscope.operators.relational import top_per_key
from townscope.sources.local import create_local_df
from townscope.variables import FEATURE_SETS, MISSING_VALUE_SENTINEL

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Approximate quartiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000
_STATISTICS = ("mean", "std", "min", *QUARTILES, "max")


def count_irregular_values(
    df: DataFrame, sentinel: float = MISSING_VALUE_SENTINEL
) -> DataFrame:
    """Count the missing, sentinel and infinite values in every column of a numeric table."""
    value = F.col("value")
    counts_df = (
        df.select(F.posexplode(to_double_array(df.columns)).alias("index", "value"))
        .groupBy("index")
        .agg(
            F.count_if(value.isNull() | F.isnan(value)),
            F.count_if(value == sentinel),
            F.count_if(is_infinite(value)),
        )
    )
    counts = {index: column_counts for index, *column_counts in counts_df.collect()}
    any_infinite = any(n_infinite for _, _, n_infinite in counts.values())
    return create_local_df(
        df.sparkSession,
        [
            (name, *counts.get(i, (0, 0, 0)), any_infinite)
            for i, name in enumerate(df.columns)
        ],
        "column_name string, n_missing bigint, n_sentinel bigint, n_infinite bigint,"
        " any_infinite boolean",
    )


def rows_with_infinity(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of a wide matrix that have at least one infinite feature value."""
    features = to_double_array([name for name in df.columns if name not in key_cols])
    return df.where(F.exists(features, is_infinite))


def melt_feature_sets(
    matrix: FeatureMatrix,
    value_col: str,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Unpivot the features in `feature_sets` to long format, labeled with their set's name."""
    feature_to_set = {
        feature: name for name, features in feature_sets.items() for feature in features
    }
    set_names = array_literal(map(feature_to_set.get, matrix.features), "string")
    cells_df = matrix.cells().select(
        set_names[F.col("index")].alias("feature_set"),
        *matrix.keys,
        matrix.feature_name(),
        F.col("value").alias(value_col),
    )
    return cells_df.where("feature_set IS NOT NULL")


def profile_by_group(
    matrix: FeatureMatrix, group_col: str = "state_fips", exact: bool = True
) -> DataFrame:
    """Compute each feature's mean, sample standard deviation, min, max and quartiles by group.

    The matrix must be clean. No task holds all of a group's values: with `exact`, only values near
    a quartile are kept distinct; otherwise the quartiles are approximated with a sketch.
    """
    cells_df = matrix.cells()
    quantiles = list(QUARTILES.values())
    quartiles = F.percentile_approx("value", quantiles, _SKETCH_ACCURACY)
    if exact:
        cells_df = with_quantized_values(
            cells_df, [group_col, "index"], "value", quantiles, matrix.rows.count()
        )
        quartiles = F.percentile("coarse", quantiles)
    stats_df = cells_df.groupBy(group_col, "index").agg(
        F.count("*").alias("n_places"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("max"),
    )
    return stats_df.select(group_col, matrix.feature_name(), "n_places", *_STATISTICS)


def top_features_by_group(
    z_scores: FeatureMatrix, group_col: str = "state_fips", top_n: int = 5
) -> DataFrame:
    """Return the `top_n` features of each group by absolute mean z-score."""
    means_df = (
        z_scores.cells().groupBy(group_col, "index").agg(F.avg("value").alias("mean_z"))
    )
    # Round so that features differing only by floating-point error tie and are ordered by id.
    top_df = top_per_key(
        means_df, [group_col], [F.round(F.abs("mean_z"), 9).desc(), "index"], top_n
    )
    return top_df.select(group_col, "position", z_scores.feature_name(), "mean_z")


def pair_histograms(
    matrix: FeatureMatrix, feature_sets: Mapping[str, Sequence[str]], num_bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram with equal-width bins for each pair of features within a set.

    Each feature is also paired with itself, which gives its 1D histogram. The matrix must be clean.
    """
    ranges = (
        matrix.cells().groupBy("index").agg(F.min("value"), F.max("value")).collect()
    )
    min_values = array_literal((low for _, low, _ in sorted(ranges)), "double")
    spans = array_literal((high - low for _, low, high in sorted(ranges)), "double")

    def get_bin_index(value: Column, index: Column) -> Column:
        # The epsilon prevents a value on a bin's lower edge from rounding into the previous bin.
        bin_index = F.floor(
            F.try_divide(num_bins * (value - min_values[index]), spans[index]) + 1e-9
        )
        return F.least(F.coalesce(bin_index, F.lit(0)), F.lit(num_bins - 1)).cast("int")

    pairs = [
        {
            "feature_set": name,
            "a": matrix.features.index(a),
            "b": matrix.features.index(b),
        }
        for name, features in feature_sets.items()
        for a, b in combinations_with_replacement(sorted(features), 2)
    ]
    pair_array = array_literal(pairs, "struct<feature_set: string, a: int, b: int>")
    feature_names = array_literal(matrix.features, "string")
    return (
        matrix.arrays()
        .select(F.transform("vector", get_bin_index).alias("bins"))
        .select("bins", F.inline(pair_array))
        .groupBy(
            "feature_set",
            "a",
            "b",
            F.expr("bins[a] AS bin_a"),
            F.expr("bins[b] AS bin_b"),
        )
        .agg(F.count("*").alias("n_places"))
        .select(
            "feature_set",
            feature_names[F.col("a")].alias("feature_a"),
            feature_names[F.col("b")].alias("feature_b"),
            "bin_a",
            "bin_b",
            "n_places",
        )
    )
