"""Test that the nearest-neighbour search limits shuffle volume without losing data."""

import numpy as np
import pytest

from tests.brute_force import pairwise_distances
from townscope.functions.vectors import pack_vectors, unpack_vectors


def nearest_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    distances = pairwise_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    return [
        (row, position, int(neighbour), distances[row, neighbour])
        for row, neighbours in enumerate(
            distances.argsort(axis=1, kind="stable")[:, :k]
        )
        for position, neighbour in enumerate(neighbours, start=1)
    ]


def test_vector_packing_round_trip_is_bit_exact():
    edge_cases = [np.nan, np.inf, -np.inf, -0.0, 5e-324, 1.7e308, -666666666.0, 0.1]
    vectors = np.vstack(
        [edge_cases, np.zeros(8), np.random.default_rng(0).normal(size=8)]
    )
    assert unpack_vectors(pack_vectors(vectors), 8).tobytes() == vectors.tobytes()
