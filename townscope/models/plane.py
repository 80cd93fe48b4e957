"""A persisted PCA model that projects new releases onto the study's principal components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from townscope.models.components import PrincipalComponents, fit_pca
from townscope.operators.features import FeatureMatrix, ScalingStats
from townscope.sources.local import create_local_df
from townscope.sources.store import Store
from townscope.tables import (
    DOUBLE,
    PLACE_KEY,
    IS_PLACE_ROW,
    RELEASE_ID_KEY,
    STRING_ARRAY,
    Table,
)
from townscope.variables import COUNT_FEATURES

_DOUBLE_ARRAY = ArrayType(DOUBLE)

PLANE_MODEL = Table(
    "plane_model",
    {
        "features": STRING_ARRAY,
        "count_features": STRING_ARRAY,
        "means": _DOUBLE_ARRAY,
        "deviations": _DOUBLE_ARRAY,
        "axes": ArrayType(_DOUBLE_ARRAY),
        "variance_ratios": _DOUBLE_ARRAY,
    },
)


@dataclass(frozen=True)
class ProjectionModel:
    """Scoring parameters: features to convert to per-capita rates, scaling and principal axes."""

    count_features: tuple[str, ...]
    components: PrincipalComponents

    @classmethod
    def fit(cls, matrix: FeatureMatrix, n_components: int = 2) -> ProjectionModel:
        """Fit the model on a raw feature matrix."""
        rates = matrix.clean().per_capita(COUNT_FEATURES)
        return cls(COUNT_FEATURES, fit_pca(rates, n_components))

    def save(self, store: Store) -> None:
        """Write the model as a single-row table."""
        row = (
            self.components.features,
            self.count_features,
            self.components.scaling.means,
            self.components.scaling.deviations,
            self.components.axes.tolist(),
            self.components.variance_ratios.tolist(),
        )
        store.replace(
            PLANE_MODEL, create_local_df(store.spark, [row], PLANE_MODEL.schema)
        )

    @classmethod
    def load(cls, store: Store) -> ProjectionModel:
        """Load the saved model from `store`."""
        row = store.read(PLANE_MODEL).first()
        axes = np.array(row.axes)
        ratios = np.array(row.variance_ratios)
        scaling = ScalingStats(row.means, row.deviations)
        components = PrincipalComponents(tuple(row.features), scaling, axes, ratios)
        return cls(tuple(row.count_features), components)

    def score(self, estimates: DataFrame) -> DataFrame:
        """Return component scores per release and place, ignoring variables not in the model."""
        place_rows = estimates.where(IS_PLACE_ROW)
        matrix = FeatureMatrix.from_long(
            place_rows, [*RELEASE_ID_KEY, *PLACE_KEY], self.components.features
        )
        return self.components.scores(matrix.clean().per_capita(self.count_features))
