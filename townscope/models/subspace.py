"""Leading principal axes of a wide matrix by subspace iteration, without forming its covariance.

Each pass multiplies a block of trial vectors by the covariance, as Z'(ZQ) / n, so a task holds only
a features-by-block array. Earlier blocks stay in the search subspace, and Rayleigh-Ritz extracts
the best axes from it. This converges in far fewer passes than plain power iteration when
eigenvalues are clustered, as they are for noisy features.
"""

import numpy as np
import pyarrow as pa

from townscope.functions.vectors import to_matrix
from townscope.models.passes import sum_over_rows
from townscope.operators.features import FeatureMatrix

_OVERSAMPLING_AXES = 22
_MAX_BASIS_BLOCKS = 6


def _multiply_by_covariance(
    z_scores: FeatureMatrix, block: np.ndarray, n_rows: int
) -> np.ndarray:
    preprocess = z_scores.preparation()

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = preprocess(to_matrix(batch["raw"]))
        return values.T @ (values @ block)

    return (
        sum_over_rows(
            z_scores.rows.select("raw"), block.shape, multiply_batch, cached=True
        )
        / n_rows
    )


def _orthonormalize_residuals(
    residuals: np.ndarray, basis: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return an orthonormal basis for the residual directions outside the search subspace."""
    directions, singular_values, _ = np.linalg.svd(residuals, full_matrices=False)
    directions = directions[:, singular_values > tolerance]
    return np.linalg.qr(directions - basis @ (basis.T @ directions)).Q


def leading_axes(
    z_scores: FeatureMatrix,
    n_components: int,
    tolerance: float = 1e-10,
    max_passes: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `n_components` variances of a cached, centred matrix, and their axes as rows.

    An axis has converged when its residual norm is at most `tolerance` times the largest variance.
    Raises `RuntimeError` if the fit does not converge within `max_passes`.
    """
    n_rows = max(z_scores.rows.count(), 1)
    n_features = len(z_scores.features)
    block_size = min(n_components + _OVERSAMPLING_AXES, n_features)
    block = np.linalg.qr(
        np.random.default_rng(0).standard_normal((n_features, block_size))
    ).Q
    basis = cov_basis = np.empty((n_features, 0))
    for _ in range(max_passes):
        basis = np.hstack([basis, block])
        cov_basis = np.hstack(
            [cov_basis, _multiply_by_covariance(z_scores, block, n_rows)]
        )
        variances, rotation = np.linalg.eigh(basis.T @ cov_basis)
        variances = variances[::-1]
        rotation = rotation[:, ::-1][:, : _MAX_BASIS_BLOCKS * block_size]
        basis = basis @ rotation
        cov_basis = cov_basis @ rotation
        residuals = (
            cov_basis[:, :block_size] - basis[:, :block_size] * variances[:block_size]
        )
        threshold = tolerance * variances[0]
        if np.linalg.norm(residuals[:, :n_components], axis=0).max() <= threshold:
            return variances[:n_components], basis[:, :n_components].T
        block = _orthonormalize_residuals(residuals, basis, threshold / 10)
    raise RuntimeError(f"the principal axes have not settled in {max_passes} passes")
