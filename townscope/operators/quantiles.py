"""Exact quantiles for groups that are too large to fit in a single task's memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.sources.folders import materialize


def with_quantized_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    largest_group: int,
) -> DataFrame:
    """Add `coarse`, a low-cardinality column with the same exact `quantiles` as `value_col`.

    Spark's `percentile` keeps one counter per distinct value in a group. To limit that state, a
    sketch with bounded rank error first finds an interval around each quantile. Values inside an
    interval are kept and the rest are clamped to an interval bound, which preserves the ranks
    within each interval. The number of values in the sketch and in the intervals grows only with
    the square root of `largest_group`, the row count of the largest group.
    """
    accuracy = max(100, math.isqrt(largest_group))
    # Allow for the sketch's rank error, plus the two ranks a quantile is interpolated between.
    margin = 3 / accuracy
    bound_quantiles = [
        min(1.0, max(0.0, q + offset))
        for q in sorted(quantiles)
        for offset in (-margin, margin)
    ]
    approx_bounds = F.percentile_approx(value_col, bound_quantiles, accuracy)
    # Materialize the bounds because recomputing the sketch may produce different ones.
    bounds_df = materialize(
        df.groupBy(*group_cols).agg(
            F.when(F.count("*") > accuracy, approx_bounds).alias("_edges")
        )
    )

    value, bounds = F.col(value_col), F.col("_edges")
    quantized = F.when(bounds.isNull(), value)
    for lower_index in reversed(range(0, len(bound_quantiles), 2)):
        quantized = quantized.when(
            value >= bounds[lower_index], F.least(value, bounds[lower_index + 1])
        )
    joined_df = df.join(bounds_df, list(group_cols))
    return joined_df.withColumn("coarse", quantized.otherwise(bounds[0])).drop("_edges")
