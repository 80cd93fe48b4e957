"""Principal component analysis (PCA) of a standardized feature matrix.

A narrow matrix needs a single pass to compute its co-moments. For a wide matrix the co-moments would
be too large, so the axes are found by subspace iteration instead. Both give the same components.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.functions.columns import array_literal
from townscope.functions.vectors import to_list_array, map_vectors
from townscope.models.distances import squared_norms
from townscope.models.moments import (
    RANK_DECIMALS,
    TILE_FEATURES,
    Moments,
    compute_moments,
)
from townscope.models.subspace import leading_axes
from townscope.operators.features import FeatureMatrix, ScalingStats
from townscope.session import limit_arrow_batch_size
from townscope.sources.local import create_local_df


def _argsort_descending(values: np.ndarray) -> np.ndarray:
    return np.argsort(-values.round(RANK_DECIMALS), kind="stable")


def _nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: feature `scaling`, unit `axes` as rows, and explained variance ratios."""

    features: tuple[str, ...]
    scaling: ScalingStats
    axes: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def of_axes(
        cls,
        features: tuple[str, ...],
        scaling: ScalingStats,
        variances: np.ndarray,
        axes: np.ndarray,
    ) -> PrincipalComponents:
        """Orient each axis so its largest loading is positive, and convert variances to ratios."""
        signs = np.array([np.sign(axis[np.abs(axis).argmax()]) for axis in axes])
        total_variance = np.count_nonzero(scaling.deviations) or np.nan
        return cls(
            features,
            scaling,
            axes * signs[:, None],
            variances.clip(0.0) / total_variance,
        )

    @classmethod
    def of_moments(
        cls, features: tuple[str, ...], moments: Moments, count: int
    ) -> PrincipalComponents:
        """Return the top `count` components of the correlation matrix given by `moments`."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.nan_to_num(moments.correlations())
        )
        top_eigenpairs = eigenvalues[::-1][:count], eigenvectors.T[::-1][:count]
        return cls.of_axes(features, moments.scaling(), *top_eigenpairs)

    def scores(self, matrix: FeatureMatrix) -> DataFrame:
        """Preprocess, standardize and project a matrix in one step; return its keys and scores."""
        preprocess = matrix.standardize(self.scaling).preparation()
        df = matrix.rows.select(*matrix.keys, F.col("raw").alias("vector"))
        return self.project(df, preprocess).drop("vector")

    def project(
        self, df: DataFrame, preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> DataFrame:
        """Add score columns `pc1`, `pc2`, etc. `vector` must hold z-scores after `preprocess`."""
        axes = self.axes
        scores = map_vectors(
            lambda vectors: to_list_array(preprocess(vectors) @ axes.T), "array<double>"
        )
        score_exprs = (
            f"scores[{index}] AS pc{index + 1}" for index in range(len(axes))
        )
        return df.withColumn("scores", scores).selectExpr(*df.columns, *score_exprs)

    def misfits(self, matrix: FeatureMatrix) -> DataFrame:
        """Return each row's keys and outlier scores, within and orthogonal to the PCA subspace.

        `leverage` is Hotelling's T squared: the sum of the squared scores, each divided by its
        component's variance, skipping zero-variance components. `residual` is the distance from the
        row to its projection. `feature` is the one with the largest reconstruction error (the first
        on a tie), and `excess` is its z-score minus the reconstructed value.
        """
        preprocess = matrix.standardize(self.scaling).preparation()
        axes = self.axes
        variances = np.nan_to_num(self.variance_ratios) * np.count_nonzero(
            self.scaling.deviations
        )
        inverse_variances = 1 / np.where(
            variances.round(RANK_DECIMALS) > 0, variances, np.inf
        )

        def compute_outlier_scores(raw: np.ndarray) -> pa.Array:
            z_scores = preprocess(raw)
            scores = z_scores @ axes.T
            errors = z_scores - scores @ axes
            max_error_idx = np.abs(errors).round(RANK_DECIMALS).argmax(axis=1)
            columns = {
                "leverage": scores**2 @ inverse_variances,
                "residual": np.sqrt(squared_norms(errors)),
                "worst": max_error_idx.astype(np.int32),
                "excess": errors[np.arange(len(errors)), max_error_idx],
            }
            return pa.record_batch(columns).to_struct_array()

        return_type = (
            "struct<leverage: double, residual: double, worst: int, excess: double>"
        )
        scored = matrix.rows.select(
            *matrix.keys,
            map_vectors(compute_outlier_scores, return_type, "raw").alias("fit"),
        )
        feature = array_literal(self.features, "string")[F.col("fit.worst")].alias(
            "feature"
        )
        return scored.select(
            *matrix.keys, "fit.leverage", "fit.residual", feature, "fit.excess"
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance ratio and the cumulative ratio."""
        cumulative_ratios = np.minimum(np.cumsum(self.variance_ratios), 1.0)
        rows = (
            (component, _nan_to_none(ratio), _nan_to_none(cumulative))
            for component, (ratio, cumulative) in enumerate(
                zip(self.variance_ratios, cumulative_ratios), start=1
            )
        )
        schema = "component int, variance_ratio double, cumulative_ratio double"
        return create_local_df(spark, rows, schema)

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return the loading of every feature on every component."""
        rows = (
            (component + 1, self.features[feature], loading)
            for (component, feature), loading in np.ndenumerate(self.axes)
        )
        return create_local_df(
            spark, rows, "component int, feature string, loading double"
        )

    def top_loadings(
        self, spark: SparkSession, components: int = 2, count: int = 15
    ) -> DataFrame:
        """Return the top `count` features by absolute loading for each of the first `components`."""
        rows = (
            (component, position, self.features[feature], abs_loadings[feature])
            for component, abs_loadings in enumerate(
                np.abs(self.axes[:components]), start=1
            )
            for position, feature in enumerate(
                _argsort_descending(abs_loadings)[:count], start=1
            )
        )
        schema = "component int, position int, feature string, abs_loading double"
        return create_local_df(spark, rows, schema)


def fit_pca(
    matrix: FeatureMatrix, count: int = 10, tile_features: int = TILE_FEATURES
) -> PrincipalComponents:
    """Standardize a matrix and fit its top components, each with its largest loading positive.

    The full correlation matrix is built only if there are at most `tile_features` features.
    """
    if len(matrix.features) <= tile_features:
        return PrincipalComponents.of_moments(
            matrix.features, compute_moments(matrix), count
        )
    scaling = matrix.scaling()
    spark = matrix.rows.sparkSession
    num_features = len(matrix.features)
    with limit_arrow_batch_size(spark, num_features), matrix.standardize(
        scaling
    ).cached() as z_scores:
        return PrincipalComponents.of_axes(
            matrix.features, scaling, *leading_axes(z_scores, count)
        )
