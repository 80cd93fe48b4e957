"""The feature matrix: pivoting, cleaning, per-capita rates and z-scores.

Each row stores its features in one array column, so plan size is independent of the feature count;
Spark disables whole-stage codegen for rows of more than 100 columns. Preprocessing steps are
recorded lazily and applied according to the output: as built-in expressions on each cell for
tables, or as NumPy operations for model input vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import (
    array_literal,
    to_double_array,
    quote_identifier,
    deduplicate_names,
)
from townscope.functions.numbers import is_finite, ratio_or_zero
from townscope.functions.vectors import to_list_array, map_vectors
from townscope.operators.relational import cached
from townscope.sources.folders import materialize
from townscope.sources.local import create_local_df
from townscope.variables import COUNT_FEATURES, POPULATION, MISSING_VALUE_SENTINEL

# Feature names and per-feature statistics are held on the driver, so the feature count is capped.
# `SparseMatrix` has no such limit.
MAX_FEATURES = 1_000_000

# Number of features per pivot chunk: small enough for codegen, and large enough to cut the row
# count by the same factor before the shuffle. `DataFrame.pivot` shuffles every cell.
_RUN = 16


@dataclass(frozen=True)
class PreprocessingStep:
    """A step in Spark and NumPy form: `on_cell(value, feature_index)` and `on_rows(matrix)`."""

    on_cell: Callable[[Column, Column], Column]
    on_rows: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ScalingStats:
    """Per-feature mean and population standard deviation (0 for a constant feature)."""

    means: Sequence[float]
    deviations: Sequence[float]


@dataclass(frozen=True)
class FeatureMatrix:
    """Keyed `rows` with the `features` in a `raw` array, plus pending preprocessing `steps`."""

    rows: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...]
    steps: tuple[PreprocessingStep, ...] = ()

    @classmethod
    def from_wide(
        cls, df: DataFrame, keys: Sequence[str], features: Sequence[str] | None = None
    ) -> FeatureMatrix:
        """Build a matrix with one feature per non-key column, sorted by feature id.

        Feature ids default to the uppercased column names unless `features` is given.
        """
        columns = [name for name in df.columns if name not in keys]
        feature_column_pairs = sorted(zip(features or map(str.upper, columns), columns))
        raw = to_double_array(column for _, column in feature_column_pairs).alias("raw")
        return cls(
            df.select(*keys, raw),
            tuple(keys),
            tuple(feature for feature, _ in feature_column_pairs),
        )

    @classmethod
    def from_long(
        cls,
        estimates: DataFrame,
        keys: Sequence[str],
        features: Sequence[str] | None = None,
    ) -> FeatureMatrix:
        """Pivot long-format estimates, taking the maximum per key and variable (null if missing).

        `features` defaults to all variable ids in the input, in ascending order.
        """
        features = (
            collect_variable_ids(estimates) if features is None else tuple(features)
        )
        slot_lookup = create_local_df(
            estimates.sparkSession,
            [(name, *divmod(index, _RUN)) for index, name in enumerate(features)],
            "variable_id string, run int, slot int",
        )
        max_per_slot_sql = ", ".join(
            f"max(if(slot = {slot}, estimate, NULL))" for slot in range(_RUN)
        )
        chunks = (
            estimates.join(slot_lookup, "variable_id", "left")
            .groupBy(*keys, "run")
            .agg(
                F.expr(
                    f"if(run IS NULL, NULL, struct(run, array({max_per_slot_sql}) AS cells)) AS filled"
                )
            )
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("filled")).alias("runs"))
        )
        gap_size_sql = f"(this.run - ifnull(get(runs, i - 1).run, -1) - 1) * {_RUN}"
        padded_chunks_sql = f"transform(runs, (this, i) -> array_repeat(double(NULL), {gap_size_sql}) || this.cells)"
        feature_count = len(features)
        raw_sql = f"slice(flatten({padded_chunks_sql}) || array_repeat(double(NULL), {feature_count}), 1, {feature_count}) AS raw"
        return cls(chunks.selectExpr(*keys, raw_sql), tuple(keys), features)

    def where(self, condition: Column) -> FeatureMatrix:
        """Filter rows by a condition on the key columns."""
        return replace(self, rows=self.rows.where(condition))

    def clean(
        self, sentinels: Sequence[float] = (MISSING_VALUE_SENTINEL,), fill: float = 0.0
    ) -> FeatureMatrix:
        """Replace null, NaN, infinite and sentinel values with `fill`."""

        def on_cell(value: Column, _: Column) -> Column:
            return F.when(
                is_finite(value) & ~value.isin(list(sentinels)), value
            ).otherwise(fill)

        def on_rows(values: np.ndarray) -> np.ndarray:
            return np.where(
                np.isfinite(values) & ~np.isin(values, sentinels), values, fill
            )

        return self._then(PreprocessingStep(on_cell, on_rows))

    def per_capita(
        self,
        count_features: Sequence[str] = COUNT_FEATURES,
        population: str = POPULATION,
    ) -> FeatureMatrix:
        """Divide any `count_features` present by the population; undefined rates become 0."""
        is_count = [name in count_features for name in self.features]
        is_population = [name == population for name in self.features]
        count_mask = array_literal(is_count, "boolean")

        def on_cell(value: Column, index: Column) -> Column:
            rate = F.try_divide(value, F.col("_population"))
            return (
                F.when(~count_mask[index], value)
                .when(is_finite(rate), rate)
                .otherwise(0.0)
            )

        def on_rows(values: np.ndarray) -> np.ndarray:
            with np.errstate(all="ignore"):
                rates = values / values[:, is_population].sum(axis=1, keepdims=True)
            return np.where(is_count, np.where(np.isfinite(rates), rates, 0.0), values)

        rows = self.rows.withColumn("_population", self.column(population))
        return replace(self, rows=rows)._then(PreprocessingStep(on_cell, on_rows))

    def scaling(self) -> ScalingStats:
        """Compute each feature's mean and standard deviation over all rows in a single pass."""
        moments_by_index = {row["index"]: row for row in self._moments().collect()}
        if not moments_by_index:
            return ScalingStats([0.0] * len(self.features), [0.0] * len(self.features))
        moments = [moments_by_index[index] for index in range(len(self.features))]
        return ScalingStats(
            [row.mean for row in moments], [row.deviation for row in moments]
        )

    def standardize(self, stats: ScalingStats | None = None) -> FeatureMatrix:
        """Convert values to z-scores using `stats`, or the matrix's own statistics by default."""
        stats = stats or self.scaling()
        means = list(stats.means)
        deviations = list(stats.deviations)
        on_cell = partial(
            _z_score,
            array_literal(means, "double"),
            array_literal(deviations, "double"),
        )

        def on_rows(values: np.ndarray) -> np.ndarray:
            has_variance = np.not_equal(deviations, 0.0)
            return np.divide(
                values - means,
                deviations,
                out=np.zeros_like(values),
                where=has_variance,
            )

        return self._then(PreprocessingStep(on_cell, on_rows))

    def standardize_within(self, group_cols: Sequence[str]) -> FeatureMatrix:
        """Convert values to z-scores within each group of the key columns `group_cols`."""
        sorted_moments = F.sort_array(
            F.collect_list(F.struct("index", "mean", "deviation"))
        )
        group_stats = (
            self._moments(group_cols)
            .groupBy(*group_cols)
            .agg(
                sorted_moments["mean"].alias("means"),
                sorted_moments["deviation"].alias("deviations"),
            )
        )
        raw = F.transform(
            "vector", partial(_z_score, F.col("means"), F.col("deviations"))
        )
        # Materialize the stats so Spark can broadcast them when small and avoid shuffling by group.
        rows = self.arrays().join(materialize(group_stats), list(group_cols))
        return FeatureMatrix(
            rows.select(*self.keys, raw.alias("raw")), self.keys, self.features
        )

    def z_scores(self) -> FeatureMatrix:
        """Apply the study's full preprocessing pipeline: clean, per capita, standardize."""
        return self.clean().per_capita().standardize()

    @contextmanager
    def cached(self) -> Iterator[FeatureMatrix]:
        """Apply the steps once and cache the result for repeated reads within a `with` block."""
        with cached(self.vectors().withColumnRenamed("vector", "raw")) as rows:
            yield replace(self, rows=rows, steps=())

    def materialized(self) -> FeatureMatrix:
        """Write the rows to scratch storage so that an expensive pivot is computed only once."""
        return replace(self, rows=materialize(self.rows))

    def column(self, feature: str) -> Column:
        """Return a preprocessed feature as an expression on `rows`, or 0 if it is absent."""
        if feature not in self.features:
            return F.lit(0.0)
        index = F.lit(self.features.index(feature))
        value = F.col("raw")[index]
        for step in self.steps:
            value = step.on_cell(value, index)
        return value

    def feature_name(self) -> Column:
        """Return a `feature` column that maps a cell's `index` to its feature name."""
        return array_literal(self.features, "string")[F.col("index")].alias("feature")

    def cells(self) -> DataFrame:
        """Return the keys, feature `index` and `value` of every cell, including nulls."""
        # The outer explode stops Spark from building the array a second time to check its size.
        cells = self.rows.select("*", F.posexplode_outer("raw").alias("index", "value"))
        for step in self.steps:
            cells = cells.withColumn(
                "value", step.on_cell(F.col("value"), F.col("index"))
            )
        return cells.where("index IS NOT NULL").select(*self.keys, "index", "value")

    def melt(self, value: str = "value") -> DataFrame:
        """Unpivot to long format, with one row per key and `feature` name."""
        return self.cells().select(
            *self.keys, self.feature_name(), F.col("value").alias(value)
        )

    def preparation(self) -> Callable[[np.ndarray], np.ndarray]:
        """Compose all steps into one function on a matrix of `raw` rows, for use on executors."""
        transforms = [step.on_rows for step in self.steps]
        return lambda raw: reduce(
            lambda values, transform: transform(values), transforms, raw
        )

    def arrays(self) -> DataFrame:
        """Return the keys and each row's preprocessed `vector`, using only built-in expressions."""
        vector = F.col("raw")
        for step in self.steps:
            vector = F.transform(vector, step.on_cell)
        return self.rows.select(*self.keys, vector.alias("vector"))

    def vectors(self, *extra_cols: Column) -> DataFrame:
        """Like `arrays`, but computed in NumPy for NumPy models, plus `extra_cols` from `rows`."""
        vector = F.col("raw")
        preprocess = self.preparation()
        if self.steps:
            vector = map_vectors(
                lambda raw: to_list_array(preprocess(raw)), "array<double>", "raw"
            )
        return self.rows.select(*self.keys, vector.alias("vector"), *extra_cols)

    def to_wide(
        self,
        features: Sequence[str] | None = None,
        name_of: Callable[[str], str] = str.lower,
    ) -> DataFrame:
        """Return the keys and one column per feature, optionally limited to `features`."""
        features = self.features if features is None else features
        indexes = {feature: index for index, feature in enumerate(self.features)}
        names = deduplicate_names([*self.keys, *map(name_of, features)])[
            len(self.keys) :
        ]
        columns = (
            f"vector[{indexes[f]}] AS {quote_identifier(name)}"
            for f, name in zip(features, names)
        )
        return self.arrays().selectExpr(*self.keys, *columns)

    def _then(self, step: PreprocessingStep) -> FeatureMatrix:
        return replace(self, steps=(*self.steps, step))

    def _moments(self, group_cols: Sequence[str] = ()) -> DataFrame:
        # Rounding error can give a constant feature a tiny nonzero stddev, so compare min and max.
        deviation = F.expr("if(min(value) = max(value), 0D, stddev_pop(value))").alias(
            "deviation"
        )
        return (
            self.cells()
            .groupBy(*group_cols, "index")
            .agg(F.avg("value").alias("mean"), deviation)
        )


def _z_score(means: Column, deviations: Column, value: Column, index: Column) -> Column:
    return ratio_or_zero(value - means[index], deviations[index])


def collect_variable_ids(
    estimates: DataFrame, max_features: int = MAX_FEATURES
) -> tuple[str, ...]:
    """Collect the sorted distinct variable ids; raise `ValueError` if more than `max_features`."""
    id_rows = (
        estimates.select("variable_id").distinct().limit(max_features + 1).collect()
    )
    if len(id_rows) > max_features:
        raise ValueError(
            f"more than {max_features} variables; allow more or select some groups"
        )
    return tuple(sorted(row.variable_id for row in id_rows))
