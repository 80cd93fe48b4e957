"""Single-pass means, standard deviations and correlations, computed in tiles of bounded size.

Each batch is centred on its own means, and partial results are merged with the formulas of Chan,
Golub and LeVeque (1979). This avoids catastrophic cancellation, so no separate scaling pass is
needed. The co-moment matrix is tiled by feature block. Each task aggregates one band of tiles and
Spark merges each tile independently, so no task holds the full pairwise matrix for wide inputs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import array_literal
from townscope.functions.vectors import to_matrix
from townscope.operators.features import FeatureMatrix, ScalingStats
from townscope.operators.numbering import number_rows
from townscope.operators.relational import top_per_key, union_all
from townscope.sources.folders import materialize

TILE_FEATURES = 256
# Round absolute correlations to this many decimals so floating-point noise cannot affect ranking.
RANK_DECIMALS = 9

# The tile's offset in the matrix, and the partition or group of partitions it aggregates.
_TILE_KEY = ("first_row", "first_column", "source")
_TILE_SCHEMA = (
    "first_row long, first_column long, source long, "
    "count long, height long, margins binary, products binary"
)
# Maximum number of partial results combined in a single merge.
_FAN_IN = 64


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics and co-moments over `count` rows.

    `margins` holds each feature's mean, sum of squared deviations, minimum and maximum. The rows
    of `products` correspond to the leading features in `margins`, its columns to the trailing ones.
    """

    count: int
    margins: np.ndarray
    products: np.ndarray

    @classmethod
    def of_rows(cls, values: np.ndarray, height: int) -> Moments:
        """Compute the moments of a batch, pairing the first `height` features with all features."""
        means = values.sum(axis=0) / max(len(values), 1)
        centred = values - means
        min_max = values.min(axis=0, initial=np.inf), values.max(
            axis=0, initial=-np.inf
        )
        margins = np.stack([means, np.einsum("ij,ij->j", centred, centred), *min_max])
        return cls(len(values), margins, centred[:, :height].T @ centred)

    @classmethod
    def from_row(cls, row: dict) -> Moments:
        """Deserialize a row produced by `as_row`."""
        products = np.frombuffer(row["products"]).reshape(row["height"], -1)
        return cls(row["count"], np.frombuffer(row["margins"]).reshape(4, -1), products)

    def as_row(self) -> dict:
        """Serialize the moments into columns that Spark can shuffle."""
        arrays = {
            "margins": self.margins.tobytes(),
            "products": self.products.tobytes(),
        }
        return {"count": self.count, "height": len(self.products), **arrays}

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        (means, sum_squares, mins, maxes), other_margins = self.margins, other.margins
        count = self.count + other.count
        delta = other_margins[0] - means
        weight = other.count / max(count, 1)
        margins = [
            means + weight * delta,
            sum_squares + other_margins[1] + self.count * weight * delta**2,
            np.minimum(mins, other_margins[2]),
            np.maximum(maxes, other_margins[3]),
        ]
        correction = self.count * weight * self._paired(delta)
        return Moments(
            count, np.stack(margins), self.products + other.products + correction
        )

    def scaling(self) -> ScalingStats:
        """Return the means and standard deviations.

        Constant features are detected by min and max, as rounding can make their variance nonzero.
        """
        means, sum_squares, mins, maxes = self.margins
        std_devs = np.where(
            mins < maxes, np.sqrt(sum_squares / max(self.count, 1)), 0.0
        )
        return ScalingStats(means.tolist(), std_devs.tolist())

    def correlations(self) -> np.ndarray:
        """Return Pearson's r for each cell of `products`; NaN where a feature is constant."""
        std_devs = np.array(self.scaling().deviations)
        scales = self._paired(np.where(std_devs > 0, std_devs, np.nan))
        return np.clip(self.products / (self.count * scales), -1.0, 1.0)

    def _paired(self, values: np.ndarray) -> np.ndarray:
        height, width = self.products.shape
        return np.outer(values[:height], values[len(values) - width :])


def _tile_to_batch(tile_key: Sequence[int], tile: Moments) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_TILE_KEY, tile_key)) | tile.as_row()])


def _merged(batches: Iterable[pa.RecordBatch]) -> tuple[Sequence[int], Moments]:
    """Merge one tile's partial results, returning the first row's tile key and the moments."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    first = next(rows)
    tile = reduce(Moments.merged, map(Moments.from_row, rows), Moments.from_row(first))
    return [first[name] for name in _TILE_KEY], tile


def _merge_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _tile_to_batch(*_merged(batches))


def _compute_partial_tiles(matrix: FeatureMatrix, tile_size: int) -> DataFrame:
    """Return at most `_FAN_IN` partial results for each tile on or above the diagonal."""
    preprocess = matrix.preparation()
    raw_df = matrix.rows.select("raw")
    n_features = len(matrix.features)

    def aggregate_band(
        offset: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        band = Moments.of_rows(np.empty((0, n_features - offset)), tile_size)
        for batch in filter(len, batches):
            band = band.merged(
                Moments.of_rows(
                    preprocess(to_matrix(batch["raw"]))[:, offset:], tile_size
                )
            )
        for start in range(0, n_features - offset, tile_size):
            columns = slice(start, start + tile_size)
            margins = np.hstack([band.margins[:, :tile_size], band.margins[:, columns]])
            tile = Moments(band.count, margins, band.products[:, columns])
            yield _tile_to_batch(
                (offset, offset + start, TaskContext.get().partitionId()), tile
            )

    offsets = range(0, max(n_features, 1), tile_size)
    tiles = union_all(
        raw_df.mapInArrow(partial(aggregate_band, offset), _TILE_SCHEMA)
        for offset in offsets
    )
    n_partials = raw_df.rdd.getNumPartitions()
    while n_partials > _FAN_IN:
        bucketed = tiles.withColumn("source", F.expr(f"source div {_FAN_IN}"))
        tiles = bucketed.groupBy(*_TILE_KEY).applyInArrow(_merge_tiles, _TILE_SCHEMA)
        n_partials = math.ceil(n_partials / _FAN_IN)
    return tiles


def compute_moments(matrix: FeatureMatrix) -> Moments:
    """Return the moments of a matrix that is narrow enough for a single tile."""
    n_features = len(matrix.features)
    partials = (
        _compute_partial_tiles(matrix, n_features).toArrow() if n_features else ()
    )
    if not len(partials):
        return Moments.of_rows(np.empty((0, n_features)), n_features)
    _, tile = _merged(partials.to_batches())
    return Moments(tile.count, tile.margins[:, :n_features], tile.products)


def _emit_correlation_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's correlations as (a, b) and (b, a), computing each once to ensure symmetry."""
    (first_row, first_column, _), tile = _merged(batches)
    r = tile.correlations()
    rows, columns = np.triu_indices(len(r), first_row - first_column, r.shape[1])
    a = rows + first_row
    b = columns + first_column
    values = r[rows, columns]
    values[(a == b) & ~np.isnan(values)] = 1.0
    nullable_r = pa.array(values, from_pandas=True)
    yield pa.record_batch({"a": a, "b": b, "r": nullable_r})
    yield pa.record_batch({"a": b, "b": a, "r": nullable_r}).filter(a != b)


def correlations(
    matrix: FeatureMatrix, tile_features: int = TILE_FEATURES
) -> DataFrame:
    """Return Pearson's `r` for every ordered pair of features; null where either is constant."""
    tiles = _compute_partial_tiles(matrix, tile_features).groupBy(
        "first_row", "first_column"
    )
    pairs = tiles.applyInArrow(_emit_correlation_pairs, "a long, b long, r double")
    names = array_literal(matrix.features, "string")
    return pairs.select(
        *(names[F.col(side)].alias(f"feature_{side}") for side in "ab"), "r"
    )


def _compute_correlations(matrix: FeatureMatrix, tile_features: int) -> DataFrame:
    pairs = correlations(matrix, tile_features).where(
        "feature_a != feature_b AND r IS NOT NULL"
    )
    return pairs.selectExpr(
        "*", "abs(r) AS abs_r", f"round(abs(r), {RANK_DECIMALS}) AS strength"
    )


def rank_correlations(
    matrix: FeatureMatrix, tile_features: int = TILE_FEATURES
) -> DataFrame:
    """Rank the ordered pairs of distinct, non-constant features by absolute correlation."""
    order = [F.desc("strength"), "feature_a", "feature_b"]
    ranked = number_rows(
        materialize(_compute_correlations(matrix, tile_features)), "position", order
    )
    return ranked.selectExpr(
        "int(position) AS position", "feature_a", "feature_b", "abs_r"
    )


def top_correlated_features(
    matrix: FeatureMatrix, count: int = 5, tile_features: int = TILE_FEATURES
) -> DataFrame:
    """Return the `count` most strongly correlated features for each non-constant feature."""
    order = [F.desc("strength"), "feature_b"]
    ranked = top_per_key(
        _compute_correlations(matrix, tile_features), ["feature_a"], order, count
    )
    return ranked.select("feature_a", "position", "feature_b", "r")
