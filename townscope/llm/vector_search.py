"""Approximate nearest neighbours by learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier, the
router, generalizes that partitioning to the whole vector space. Each row is assigned to its most
probable partition. A query probes its top few partitions, and their rows are reranked by exact
distance. For large tables, the partitions are subdivided in the same way; see `router_tree`.

The number of probes needed depends on the data, so it is calibrated: held-out rows are searched by
brute force over the whole index, and `probing` finds the cheapest rule that meets the target recall.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.functions.vectors import (
    to_list_array,
    to_matrix,
    map_vectors,
    pack_vectors,
)
from townscope.llm.batches import expand_lengths, run_offsets
from townscope.llm.corpus import bounded_sample, steps
from townscope.llm.probing import CalibrationQueries, should_probe
from townscope.llm.router import Router
from townscope.llm.router_tree import RouterTree, fit_capped_router, build_router_tree
from townscope.models.distances import (
    rounding_error_bound,
    squared_distances,
    squared_norms,
)
from townscope.operators.relational import runtime_filter, top_per_key
from townscope.operators.tiles import TILE_KEY, split_into_tiles
from townscope.sources.folders import materialize
from townscope.sources.local import create_local_df

ArrowRows = pa.Table | pa.RecordBatch

_MATCH_SCHEMA = "query_id long, vec_id long, part int, score double"
_MODEL_SCHEMA = (
    "root binary, branches map<int, binary>, sizes array<long>, "
    "probes int, cutoff double, recall double"
)
_DISTANCES_PER_CHUNK = 1 << 21
_PAIRS_PER_CHUNK = 1 << 13


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Select the id and vector of rows with a non-null id and a finite, non-zero vector."""
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    # NaN sorts above all numbers, and array_contains returns null when it finds no match in an
    # array that has a null, so this also rejects NaN and null components.
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~F.array_contains("embedding", math.inf)
    )
    with_id = rows.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL"
    )
    return with_id.where(is_finite & ((min_value != 0) | (max_value != 0)))


def _embedding_matrix(rows: ArrowRows) -> np.ndarray:
    return to_matrix(rows["embedding"]).astype(float)


def _deduplicate_candidates(rows: ArrowRows, count: int) -> ArrowRows:
    """Drop duplicate rows and keep the lowest `count` + 1 ids per vector, as no others can match."""
    ids = rows["vec_id"].to_numpy()
    vector_codes = (
        pack_vectors(to_matrix(rows["embedding"]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort((ids, vector_codes))
    distinct = order[run_offsets(vector_codes[order], ids[order])[:-1]]
    _, ranks = expand_lengths(np.diff(run_offsets(vector_codes[distinct])))
    return rows.take(distinct[ranks <= count])


def _rerank(
    queries: ArrowRows, rows: ArrowRows, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `count` nearest rows, excluding rows with the query's own id.

    Candidates are shortlisted by a matrix product, with a margin for its rounding error. Their exact
    distances are then computed from the vector differences.
    """
    rows = _deduplicate_candidates(rows, count)
    ids = rows["vec_id"].to_numpy()
    parts = rows["part"].to_numpy()
    row_vectors = _embedding_matrix(rows)
    kth = min(count, len(rows)) - 1
    chunk_size = math.ceil(_DISTANCES_PER_CHUNK / len(rows))
    for chunk in (
        queries.slice(start, chunk_size) for start in range(0, len(queries), chunk_size)
    ):
        query_ids = chunk["vec_id"].to_numpy()
        query_vectors = _embedding_matrix(chunk)
        is_self_match = query_ids[:, None] == ids
        approx_distances = np.where(
            is_self_match, np.inf, squared_distances(query_vectors, row_vectors)
        )
        thresholds = np.partition(approx_distances, kth, axis=1)[
            :, kth
        ] + 2 * rounding_error_bound(query_vectors, row_vectors)
        query_idx, row_idx = np.nonzero(
            ~(is_self_match | (approx_distances > thresholds[:, None]))
        )
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_CHUNK):
            pairs = slice(start, start + _PAIRS_PER_CHUNK)
            scores[pairs] = np.sqrt(
                squared_norms(
                    query_vectors[query_idx[pairs]] - row_vectors[row_idx[pairs]]
                )
            )
        order = np.lexsort((ids[row_idx], scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < count
        ]
        columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            parts[row_idx[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "part", "score"])


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_per_key(matches, ["query_id"], ["score", "vec_id"], count)


def _compute_ground_truth(
    rows: DataFrame,
    router: RouterTree,
    sizes: np.ndarray,
    queries: pa.Table,
    count: int,
) -> CalibrationQueries:
    """Find each calibration query's true neighbours by brute force and count them per partition."""

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _rerank(queries, batch, count)

    ground_truth = _rank_matches(
        rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), count
    ).toArrow()
    query_vectors = (
        _embedding_matrix(queries) if len(queries) else np.zeros((1, router.width))
    )
    parts, log_probs = router.itineraries(query_vectors)
    hits = np.zeros(parts.shape, np.int64)
    query_idx = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    np.add.at(hits, (query_idx, ground_truth["part"].to_numpy()), 1)
    return CalibrationQueries(
        log_probs, sizes[parts], np.take_along_axis(hits, parts, axis=1)
    )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` with their partition (`part`), a probing rule and its measured `recall`.

    A query probes its top `probes` partitions, plus any with a log probability of at least `cutoff`.
    """

    rows: DataFrame
    router: RouterTree
    sizes: np.ndarray
    probes: int
    cutoff: float
    recall: float

    def search(
        self, queries: DataFrame, count: int = 10, tile_rows: int = 65_536
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `count` matches.

        Queries have the same columns and validation as indexed rows; for duplicate ids, the greatest
        vector is used. A query never matches its own id. The score is the exact Euclidean distance,
        and ranks start at 1, with ties broken by the smaller id. A query probes further partitions
        until they contain `count` other rows, so it gets fewer matches only if the index has no
        more. A task compares at most about `tile_rows` rows with as many queries, and heavily skewed
        partitions are split as well. If the queries probe few partitions, the rest are pruned from
        the scan.
        """
        router = self.router
        sizes = self.sizes
        probes = self.probes
        cutoff = self.cutoff

        def route(vectors: np.ndarray) -> pa.Array:
            num_chunks = math.ceil(len(vectors) * router.parts / _DISTANCES_PER_CHUNK)
            return pa.concat_arrays(
                [
                    select_partitions(chunk)
                    for chunk in np.array_split(vectors, num_chunks)
                ]
            )

        def select_partitions(vectors: np.ndarray) -> pa.Array:
            parts, log_probs = router.itineraries(vectors)
            rows_before = np.cumsum(sizes[parts], axis=1) - sizes[parts]
            is_selected = should_probe(log_probs, probes, cutoff) | (
                rows_before <= count
            )
            is_probed = is_selected & (sizes[parts] > 0)
            return to_list_array(
                parts[is_probed].astype(np.int32), is_probed.sum(axis=1)
            )

        def rerank_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
            fields = {
                "query_id": "int64",
                "vec_id": "int64",
                "part": "int32",
                "score": "double",
            }
            matches = (
                _rerank(query_tile, candidate_tile, count)
                if len(candidate_tile)
                else ()
            )
            return pa.Table.from_batches(matches, pa.schema(fields.items()))

        valid_queries = _filter_valid_vectors(queries).where(
            F.size("embedding") == router.width
        )
        deduped_queries = valid_queries.groupBy("vec_id").agg(
            F.max("embedding").alias("embedding")
        )
        with steps(queries.sparkSession, "search") as checkpoint:
            parts = map_vectors(route, "array<int>", "embedding")
            routed_queries = checkpoint(
                deduped_queries.withColumn("part", parts)
            ).withColumn("part", F.explode("part"))
            tile_limits = tile_rows, min(tile_rows, 2 * math.ceil(sizes.mean()) + 1)
            candidates = self.rows.where(runtime_filter(routed_queries.select("part")))
            tiled_sides = split_into_tiles(
                routed_queries, candidates, ["part"], ["vec_id"], *tile_limits
            )
            query_groups, candidate_groups = (
                side.groupBy("part", *TILE_KEY) for side in tiled_sides
            )
            ranked = _rank_matches(
                query_groups.cogroup(candidate_groups).applyInArrow(
                    rerank_tile, _MATCH_SCHEMA
                ),
                count,
            )
            return materialize(
                ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")
            )

    def extended(
        self,
        vectors: DataFrame,
        target_recall: float = 0.97,
        count: int = 10,
        max_calibration_queries: int = 256,
    ) -> "VectorIndex":
        """Return the index with `vectors` appended, validated and partitioned like existing rows.

        Routers are not retrained and existing rows are not rewritten. New rows may be out of
        distribution for the routers, so up to `max_calibration_queries` of them are used to
        recalibrate, and the number of probes is increased if needed.
        """
        router = self.router
        valid_vectors = _filter_valid_vectors(vectors).where(
            F.size("embedding") == router.width
        )
        with steps(vectors.sparkSession, "index"):
            new_rows = materialize(valid_vectors.withColumn("part", router.home()))
            queries = (
                bounded_sample(new_rows, max_calibration_queries)
                .toArrow()
                .sort_by("vec_id")
            )
            if not len(queries):
                return self
            rows = self.rows.unionByName(new_rows)
            sizes = _count_rows_per_part(rows, router)
            calibration = _compute_ground_truth(rows, router, sizes, queries, count)
        probes = max(self.probes, calibration.fewest_probes(target_recall, self.cutoff))
        cutoff = self.cutoff
        return VectorIndex(
            rows, router, sizes, probes, cutoff, calibration.recall(probes, cutoff)
        )

    def save(self, path: str, group_rows: int = 16_384) -> None:
        """Write the index to a new directory, sorted by `part`, in row groups of `group_rows`.

        The routers are written last, so a partially written index cannot be loaded.
        """
        sorted_rows = self.rows.repartitionByRange(
            "part", "vec_id"
        ).sortWithinPartitions("part")
        sorted_rows.write.option("parquet.block.row.count.limit", group_rows).parquet(
            f"{path}/rows"
        )
        branches = [
            (region, branch.to_bytes())
            for region, branch in self.router.branches.items()
        ]
        metadata = self.sizes, self.probes, self.cutoff, self.recall
        model = self.router.root.to_bytes(), branches, *metadata
        create_local_df(self.rows.sparkSession, [model], _MODEL_SCHEMA).write.parquet(
            f"{path}/model"
        )


def _count_rows_per_part(rows: DataFrame, router: RouterTree) -> np.ndarray:
    sizes = np.zeros(router.parts, np.int64)
    for part, size in rows.groupBy("part").agg(F.count_distinct("vec_id")).collect():
        sizes[part] = size
    return sizes


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by `VectorIndex.save`, from this or another Spark application."""
    model = spark.read.schema(_MODEL_SCHEMA).parquet(f"{path}/model").first()
    branches = {
        region: Router.from_bytes(serialized)
        for region, serialized in model.branches.items()
    }
    router = RouterTree(Router.from_bytes(model.root), branches)
    rows = spark.read.parquet(f"{path}/rows")
    cutoff = math.inf if model.cutoff is None else model.cutoff
    return VectorIndex(
        rows, router, np.array(model.sizes), model.probes, cutoff, model.recall
    )


def build_index(
    vectors: DataFrame,
    parts: int = 64,
    target_recall: float = 0.97,
    count: int = 10,
    max_sample: int = 8_192,
    max_calibration_queries: int = 256,
    part_rows: int = 16_384,
) -> VectorIndex:
    """Index rows with a `vec_id` and an `embedding`, tuned for `target_recall` at k = `count`.

    The router is trained on at most `max_sample` rows, and probing is calibrated on at most
    `max_calibration_queries` held-out rows, all sampled by hash. A small sample yields fewer than
    `parts` partitions. If partitions would average more than `part_rows` rows, each is subdivided,
    using its own sample, into at most `max_sample` / 16. The defaults keep partitions at that size
    for up to half a billion rows.

    A row is dropped if its id is null, if its vector is null, empty or zero or has a null or
    non-finite component, or if its dimension is not the most common one (the smallest on a tie).
    Duplicate rows count once, and other columns are ignored. An empty index returns no matches.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dim_col = F.size("embedding")
    dim_counts = (
        valid_vectors.groupBy(dim_col.alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
    )
    dim, num_rows = dim_counts.first() or (1, 0)
    valid_vectors = valid_vectors.where(dim_col == dim)
    with steps(vectors.sparkSession, "index") as checkpoint:
        sample = bounded_sample(
            valid_vectors, max_sample + max_calibration_queries
        ).toArrow()
        num_held_out = min(max_calibration_queries, len(sample) // 3)
        queries = sample[:num_held_out].sort_by("vec_id")
        train_sample = sample.slice(num_held_out, max_sample)
        train_vectors = (
            _embedding_matrix(train_sample) if len(train_sample) else np.zeros((1, dim))
        )
        root = fit_capped_router(train_vectors, parts, count)
        train_pool = valid_vectors.where(
            ~F.col("vec_id").isin(queries["vec_id"].to_pylist())
        )
        router = build_router_tree(
            root, train_pool, num_rows, part_rows, max_sample, count, checkpoint
        )
        rows = materialize(valid_vectors.withColumn("part", router.home()))
        sizes = _count_rows_per_part(rows, router)
        calibration = _compute_ground_truth(rows, router, sizes, queries, count)
    probes, cutoff = calibration.cheapest(target_recall)
    return VectorIndex(
        rows, router, sizes, probes, cutoff, calibration.recall(probes, cutoff)
    )
