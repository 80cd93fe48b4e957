"""Per-group PCA (for example, per state) in a single pass over the data.

Each task computes per-group co-moments for its partition, and Spark merges them by tree
aggregation. Input rows are never shuffled, so a heavily skewed group costs no more than any other.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import array_literal
from townscope.functions.vectors import to_matrix
from townscope.models.components import PrincipalComponents
from townscope.models.moments import TILE_FEATURES, Moments
from townscope.operators.features import FeatureMatrix

_PARTIAL_SCHEMA = "label string, source long, count long, height long, margins binary, products binary"
_AXIS_SCHEMA = "label string, n_rows long, component long, variance_ratio double, axis array<double>"
# Below this explained variance ratio, an axis is floating-point noise with an arbitrary direction.
_MIN_VARIANCE_RATIO = 1e-9


def _build_partial_batch(
    label: str | None, source_id: int, parts: Iterable[Moments]
) -> pa.RecordBatch:
    row = {"source": source_id, **reduce(Moments.merged, parts).as_row()}
    return pa.RecordBatch.from_pylist([row]).add_column(
        0, "label", pa.array([label], pa.string())
    )


def _merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (label, source_id), partials in groupby(rows, itemgetter("label", "source")):
        yield _build_partial_batch(label, source_id, map(Moments.from_row, partials))


def _compute_moments_by_group(
    matrix: FeatureMatrix, group_col: str, fan_in: int
) -> DataFrame:
    """Return one row of moments per value of `group_col`, which is cast to string as `label`."""
    preprocess = matrix.preparation()
    n_features = len(matrix.features)

    def iter_run_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str | None, Moments]]:
        for batch in filter(len, batches):
            values = preprocess(to_matrix(batch["raw"]))
            labels = pc.run_end_encode(batch["label"])
            run_bounds = pairwise([0, *labels.run_ends.to_pylist()])
            for label, (start, end) in zip(labels.values.to_pylist(), run_bounds):
                yield label, Moments.of_rows(values[start:end], n_features)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, parts in groupby(iter_run_moments(batches), itemgetter(0)):
            yield _build_partial_batch(
                label, TaskContext.get().partitionId(), map(itemgetter(1), parts)
            )

    labelled_df = matrix.rows.select(
        F.col(group_col).cast("string").alias("label"), "raw"
    )
    partials = labelled_df.sortWithinPartitions("label").mapInArrow(
        aggregate_partition, _PARTIAL_SCHEMA
    )
    n_partials = labelled_df.rdd.getNumPartitions()
    while (n_partials := math.ceil(n_partials / fan_in)) > 1:
        bucketed = partials.withColumn("source", F.expr(f"source div {fan_in}"))
        partials = bucketed.groupBy("label", "source").applyInArrow(
            _merge_partials, _PARTIAL_SCHEMA
        )
    return (
        partials.withColumn("source", F.lit(0))
        .groupBy("label")
        .applyInArrow(_merge_partials, _PARTIAL_SCHEMA)
    )


def fit_pca_by_group(
    matrix: FeatureMatrix, group_col: str, n_components: int = 2, fan_in: int = 64
) -> DataFrame:
    """Return the leading principal components for each value of the key column `group_col`.

    Output columns are `group_col`, `n_rows`, `component`, `variance_ratio`, `feature` and `loading`.
    Each group is standardized with its own means and standard deviations. Its number of components
    is limited by the rank of its centred data, so a single-row group has none. Null keys form their
    own group. `fan_in` caps the number of partial results per merge and does not affect the result.
    """
    features = matrix.features
    if not 0 < len(features) <= TILE_FEATURES:
        raise ValueError(f"components by group take 1 to {TILE_FEATURES} features")

    def compute_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            pca = PrincipalComponents.of_moments(
                features, Moments.from_row(row), n_components
            )
            for index in np.flatnonzero(pca.variance_ratios > _MIN_VARIANCE_RATIO):
                yield pa.record_batch(
                    {
                        "label": pa.array([row["label"]], pa.string()),
                        "n_rows": [row["count"]],
                        "component": [index + 1],
                        "variance_ratio": [pca.variance_ratios[index]],
                        "axis": [pca.axes[index]],
                    }
                )

    axes = _compute_moments_by_group(matrix, group_col, fan_in).mapInArrow(
        compute_components, _AXIS_SCHEMA
    )
    loadings = F.map_from_arrays(array_literal(features, "string"), "axis")
    return axes.select(
        F.col("label").cast(matrix.rows.schema[group_col].dataType).alias(group_col),
        "n_rows",
        F.col("component").cast("int"),
        "variance_ratio",
        F.explode(loadings).alias("feature", "loading"),
    )
