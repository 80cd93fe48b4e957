"""Tests for learned partitioning and for nearest neighbour search against brute force."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows, count_scanned_rows
from tests.llm import brute_force
from townscope.llm import vector_search
from townscope.llm.graph_partition import partition_graph, build_knn_graph
from townscope.llm.probing import CalibrationQueries, should_probe
from townscope.llm.vector_search import build_index, load_index
from townscope.operators.tiles import split_into_tiles
from townscope.sources.local import create_local_df


def make_clustered_vectors(
    num_vectors: int, num_clusters: int, dim: int = 12
) -> np.ndarray:
    rng = np.random.default_rng(num_vectors)
    centroids = 3 * rng.standard_normal((num_clusters, dim))
    return centroids[
        rng.integers(num_clusters, size=num_vectors)
    ] + rng.standard_normal((num_vectors, dim))


def table(spark, rows):
    vectors_df = create_local_df(
        spark, list(rows), "vec_id long, embedding array<double>"
    )
    return vectors_df.selectExpr(
        "*", "'mine' AS part", "'mine' AS score", "'mine' AS query_id"
    )


def mean_probe_count(index, vectors: dict) -> float:
    _, log_probs = index.router.itineraries(np.unique(list(vectors.values()), axis=0))
    return should_probe(log_probs, index.probes, index.cutoff).sum(axis=1).mean()


def test_only_boundary_queries_probe_extra_partitions():
    log_probs = np.log([[0.98, 0.01, 0.01], [0.9, 0.06, 0.04], [0.4, 0.35, 0.25]])
    calibration = CalibrationQueries(
        log_probs, np.full((3, 3), 100), np.array([[10, 0, 0], [9, 1, 0], [4, 3, 3]])
    )
    assert calibration.fewest_probes(0.95) == 3
    plan = calibration.cheapest(0.95)
    assert plan == (1, np.log(0.25))
    assert (calibration.recall(*plan), calibration.rows_compared(*plan)) == (
        29 / 30,
        500,
    )
    assert replace(calibration, hits=0 * calibration.hits).cheapest(0.95) == (
        3,
        math.inf,
    )


@pytest.mark.parametrize("recall", [0.0, 0.5, 0.97, 1.0])
def test_miscalibrated_probabilities_meet_recall_without_extra_comparisons(recall):
    rng, shape = np.random.default_rng(4), (50, 30)
    log_probs = -np.sort(rng.integers(20, size=shape)).astype(np.float32)
    calibration = CalibrationQueries(
        log_probs, rng.integers(100, size=shape), rng.poisson(0.3, shape)
    )
    plan = calibration.cheapest(recall)
    probes = calibration.fewest_probes(recall)
    assert calibration.recall(*plan) >= recall
    assert probes == min(
        n for n in range(1, 31) if calibration.recall(n, math.inf) >= recall
    )
    assert calibration.rows_compared(*plan) <= calibration.rows_compared(
        probes, math.inf
    )


@pytest.mark.parametrize("parts", [1, 7, 16])
def test_partitions_are_balanced_with_small_edge_cut(parts):
    points = make_clustered_vectors(1600, 16)
    graph = build_knn_graph(points, 10)
    labels = partition_graph(points, graph, parts)
    assert np.ptp(np.bincount(labels, minlength=parts)) <= 1
    assert (labels[graph] != labels[:, None]).mean() < 0.25


def test_clustered_data_meets_recall_target_with_few_probes(spark, lost_executors):
    vectors = dict(enumerate(make_clustered_vectors(6000, 40).tolist()))
    vectors_df = table(spark, vectors.items())
    index = build_index(vectors_df, max_sample=1500)
    assert index.sizes.sum() == len(vectors)
    assert (
        index.probes <= mean_probe_count(index, vectors) <= 8 and index.recall >= 0.97
    )

    expected = brute_force.nearest_neighbours(vectors, range(0, len(vectors), 50))
    actual = collect_rows(index.search(vectors_df.where("vec_id % 50 = 0")))
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, neighbour_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )


@pytest.fixture(scope="module")
def two_levels(spark):
    """Return vectors (a third are duplicates of one), their DataFrame and a two-level index."""
    vectors = dict(enumerate(make_clustered_vectors(6000, 80).tolist()))
    vectors |= {6000 + n: vectors[1] for n in range(3000)}
    vectors_df = table(spark, vectors.items())
    return (
        vectors,
        vectors_df,
        build_index(vectors_df, parts=4, max_sample=1000, part_rows=100),
    )


def test_two_level_index_keeps_partitions_small_and_preserves_recall(
    two_levels, lost_executors
):
    vectors, vectors_df, index = two_levels
    assert len(index.router.branches) == 4 and 50 <= index.router.parts <= 75
    assert index.sizes.sum() == len(vectors) and np.sort(index.sizes)[-2] < 250
    assert index.probes <= mean_probe_count(index, vectors) <= 8

    expected = brute_force.nearest_neighbours(vectors, range(0, 6000, 50))
    actual = collect_rows(
        index.search(vectors_df.where("vec_id % 50 = 0 AND vec_id < 6000"))
    )
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    exact_df = replace(index, probes=index.router.parts).search(
        vectors_df.where("vec_id IN (2, 7000)")
    )
    assert_rows(exact_df, brute_force.nearest_neighbours(vectors, [2, 7000]))


def test_saved_index_returns_same_results_and_scans_only_probed_partitions(
    spark, two_levels, tmp_path, monkeypatch
):
    def record_scanned_rows(probes_df, indexed_df, *args):
        scan_counts.append(count_scanned_rows(indexed_df, "index"))
        return split_into_tiles(probes_df, indexed_df, *args)

    vectors, vectors_df, index = two_levels
    query_df = vectors_df.where("vec_id = 50")
    path = str(tmp_path / "index")
    scan_counts = []
    expected = collect_rows(index.search(query_df))
    index.save(path, group_rows=100)
    monkeypatch.setattr(vector_search, "split_into_tiles", record_scanned_rows)
    assert_rows(load_index(spark, path).search(query_df), expected)
    assert len(expected) == 10 and 0 < scan_counts[0] < 0.15 * len(vectors)


def test_extended_index_finds_out_of_distribution_vectors_with_more_probes(
    spark, two_levels
):
    vectors, _, index = two_levels
    new_vectors = dict(
        enumerate(make_clustered_vectors(1000, 10).tolist(), start=10_000)
    )
    new_df = table(
        spark,
        [*new_vectors.items(), (10_000, new_vectors[10_000]), (-1, None), (-2, [1.0])],
    )
    extended_index = index.extended(new_df)
    assert (
        extended_index.sizes.sum() == len(vectors) + len(new_vectors)
        and extended_index.probes > index.probes
    )

    expected = brute_force.nearest_neighbours(
        vectors | new_vectors, range(10_000, 11_000, 20)
    )
    actual = collect_rows(extended_index.search(new_df.where("vec_id % 20 = 0")))
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert index.extended(new_df.where("vec_id < 0")) is index


def test_exhaustive_search_is_exact_on_edge_cases(spark):
    rng = np.random.default_rng(1)
    # A coarse grid produces many distance ties, and this far from the origin a matrix product
    # lacks the precision to distinguish the points. A third of the rows duplicate one vector.
    vectors = dict(enumerate((1e9 + rng.integers(4, size=(200, 3))).tolist()))
    vectors |= {200 + n: vectors[7] for n in range(100)} | {-5: [1e30, 0.0, -1e-30]}
    invalid_vectors = [None, [], [0.0, -0.0, 0.0], [1.0, None, 1.0], [1.0, 2.0]]
    invalid_vectors += [[1.0, value, 1.0] for value in (math.nan, math.inf, -math.inf)]
    edge_case_rows = [
        *enumerate(invalid_vectors, start=1000),
        (None, vectors[0]),
        *[(3, vectors[3])] * 20,
    ]
    vectors_df = table(spark, [*vectors.items(), *edge_case_rows])
    index = build_index(vectors_df)
    result_df = replace(index, probes=index.router.parts).search(
        vectors_df, tile_rows=64
    )
    assert_rows(result_df, brute_force.nearest_neighbours(vectors, vectors))

    ranks_df = (
        replace(index, probes=1)
        .search(vectors_df.where("vec_id < 0"), count=150)
        .select("rank")
    )
    assert_rows(ranks_df, [(rank,) for rank in range(1, 151)])


@pytest.mark.parametrize("count", [1, 4])
def test_tiny_index_returns_all_other_rows(spark, count):
    vectors = {n: [1.0, float(n)] for n in range(count)}
    vectors_df = table(spark, vectors.items())
    assert_rows(
        build_index(vectors_df).search(vectors_df),
        brute_force.nearest_neighbours(vectors, vectors),
    )
