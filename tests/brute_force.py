"""Reference implementations of the study's calculations in pandas and NumPy."""

import numpy as np
import pandas as pd

PLACE_KEY = ["state_fips", "place_fips"]
INCOME = "B19013_001E"


def read_matrix(data_dir: str) -> pd.DataFrame:
    """Read the place matrix, indexed and sorted by place, with feature columns sorted by id."""
    matrix_df = pd.read_parquet(f"{data_dir}/place_matrix.parquet").set_index(PLACE_KEY)
    return matrix_df.rename(columns=str.upper).sort_index().sort_index(axis=1)


def compute_rates(raw_df: pd.DataFrame) -> pd.DataFrame:
    """Replace missing and invalid values with zero and convert counts to per-capita rates."""
    clean_df = raw_df.replace([np.inf, -np.inf, -666666666], 0).fillna(0)
    population = clean_df["B01003_001E"].replace(0, np.nan)
    counts_df = clean_df.filter(
        regex=r"^(B09010|B14006|B14007|B17001)_0([01]\d|2[0-8])E$"
    )
    clean_df[counts_df.columns] = counts_df.div(population, axis=0).fillna(0)
    return clean_df


def z_scores(
    raw_df: pd.DataFrame, reference_df: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Clean and standardize a matrix, using the means and standard deviations of `reference_df` if given."""
    fit_df = compute_rates(raw_df if reference_df is None else reference_df)
    return (
        (compute_rates(raw_df) - fit_df.mean())
        / fit_df.std(ddof=0).where(fit_df.nunique() > 1)
    ).fillna(0)


def principal_axes(scaled_df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ten sign-normalized principal axes and their explained variance ratios, via SVD."""
    _, singular_values, axes = np.linalg.svd(scaled_df.to_numpy(), full_matrices=False)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return (axes * signs[:, None])[:10], (
        singular_values**2 / (singular_values**2).sum()
    )[:10]


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of rows."""
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def mean_silhouette(distances: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean silhouette score from a full distance matrix."""
    scores = []
    for row, label in zip(distances, labels):
        n_other_members = (labels == label).sum() - 1
        a = row[labels == label].sum() / max(n_other_members, 1)
        b = min(row[labels == other].mean() for other in set(labels) - {label})
        scores.append((b - a) / max(a, b) if n_other_members else 0.0)
    return float(np.mean(scores))
