"""Euclidean distances between the rows of two small matrices, as tasks compute them."""

import math
from collections.abc import Sequence

import numpy as np

_DISTANCES_PER_CHUNK = 2**22
_BLOCK_GROWTH_THRESHOLD = 12
_MAX_BLOCK_GROWTH = 16


def choose_block_rows(total: int, block_rows: int) -> int:
    """Return the rows of a block, for comparing each block of `total` rows with every other.

    A row is shuffled once for each block. So past a dozen blocks, they grow in size and not in
    number, which keeps that traffic linear. Memory ends their growth at 16 times `block_rows`.
    """
    return min(
        max(block_rows, math.ceil(total / _BLOCK_GROWTH_THRESHOLD)),
        _MAX_BLOCK_GROWTH * block_rows,
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each row's squared length."""
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return all squared distances by one matrix product, exact to within `rounding_error`."""
    distances = (
        (-2.0 * left) @ right.T if len(left) < len(right) else left @ (-2.0 * right).T
    )
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.abs(distances, out=distances)


def rounding_error_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bound the error in each row of `squared_distances`."""
    relative = 4 * (left.shape[1] + 2) * np.finfo(float).eps
    return relative * (squared_norms(left) + squared_norms(right).max())


def split_like(
    values: np.ndarray, sets: Sequence[np.ndarray], axis: int = 0
) -> list[np.ndarray]:
    """Cut an array into one piece per set, each as long as its set."""
    return np.split(values, np.cumsum([len(each) for each in sets])[:-1], axis)


def nearest_centres_per_set(
    vectors: np.ndarray, centre_sets: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return for each set the rows' nearest centres, the lowest on a tie, and squared distances.

    Where rounding leaves the nearest in doubt, the distances are taken from the differences.
    """
    stacked = np.vstack(centre_sets)
    margin = 2 * rounding_error_bound(vectors, stacked)
    pieces = split_like(squared_distances(stacked, vectors), centre_sets)
    for centres, distances in zip(centre_sets, pieces):
        doubtful = np.flatnonzero(
            (distances <= distances.min(axis=0) + margin).sum(axis=0) > 1
        )
        if len(doubtful):
            distances[:, doubtful] = [
                squared_norms(vectors[doubtful] - each) for each in centres
            ]
    return [(distances.argmin(axis=0), distances.min(axis=0)) for distances in pieces]


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre, the lowest on a tie."""
    pieces = np.array_split(
        vectors, math.ceil(len(vectors) * len(centres) / _DISTANCES_PER_CHUNK)
    )
    return np.concatenate(
        [nearest_centres_per_set(piece, [centres])[0][0] for piece in pieces]
    )
