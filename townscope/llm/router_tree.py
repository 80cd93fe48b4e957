"""A two-level router hierarchy that keeps index partition sizes stable as the table grows.

The root router splits a bounded sample into a few dozen *regions*. Each oversized region gets its
own branch router, fitted in a Spark task on a bounded sample of that region. A partition's
probability is its region's probability times its conditional probability within the region.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.vectors import to_matrix, map_vectors
from townscope.llm.batches import lengths_to_offsets
from townscope.llm.router import Router
from townscope.operators.relational import top_per_key
from townscope.sources.folders import Materializer

_MIN_SAMPLE_PER_PART = 16


def fit_capped_router(sample: np.ndarray, parts: int, num_neighbours: int) -> Router:
    """Fit a router with `parts` partitions, or fewer if the sample is too small for that many."""
    return Router.fit(
        sample,
        min(parts, math.ceil(len(sample) / _MIN_SAMPLE_PER_PART)),
        num_neighbours,
    )


def _log_probabilities(router: Router, vectors: np.ndarray) -> np.ndarray:
    logits = router.logits(vectors)
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class RouterTree:
    """A `root` router, plus `branches` for subdivided regions. Other regions are one partition."""

    root: Router
    branches: Mapping[int, Router] = field(default_factory=dict)

    @cached_property
    def _first_parts(self) -> np.ndarray:
        region_routers = (
            self.branches.get(region) for region in range(self.root.parts)
        )
        return lengths_to_offsets(
            [branch.parts if branch else 1 for branch in region_routers]
        )

    @property
    def parts(self) -> int:
        """The total number of partitions across all regions."""
        return int(self._first_parts[-1])

    @property
    def width(self) -> int:
        """The vector dimension."""
        return len(self.root.centre)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition of its most probable region."""
        regions = self.root.logits(vectors).argmax(axis=1)
        partition_ids = self._first_parts[regions]
        for region, branch in self.branches.items():
            partition_ids[regions == region] += branch.logits(
                vectors[regions == region]
            ).argmax(axis=1)
        return partition_ids

    def home(self) -> Column:
        """Return a column with the partition ID that `homes` assigns to each row's `embedding`."""
        return map_vectors(
            lambda vectors: pa.array(self.homes(vectors), pa.int32()),
            "int",
            "embedding",
        )

    def itineraries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all partition IDs and their log probabilities per vector, most probable first."""
        log_probs = np.repeat(
            _log_probabilities(self.root, vectors), np.diff(self._first_parts), axis=1
        )
        for region, branch in self.branches.items():
            log_probs[
                :, slice(*self._first_parts[region : region + 2])
            ] += _log_probabilities(branch, vectors)
        probe_order = np.argsort(-log_probs, axis=1, kind="stable")
        return probe_order, np.take_along_axis(log_probs, probe_order, axis=1)


def build_router_tree(
    root: Router,
    embeddings: DataFrame,
    total_rows: int,
    rows_per_partition: int,
    max_sample_size: int,
    num_neighbours: int,
    checkpoint: Materializer,
) -> RouterTree:
    """Subdivide the root's regions into partitions of about `rows_per_partition` distinct vectors.

    Vectors are sampled by hash and deduplicated, since no split could separate identical vectors.
    Each branch is fitted on at most `max_sample_size` of them.
    """
    if total_rows <= root.parts * rows_per_partition:
        return RouterTree(root)
    fraction = min(2 * max_sample_size * root.parts / total_rows, 1.0)
    vector_hash = F.xxhash64("embedding")
    sampled = (
        embeddings.select("embedding")
        .where(vector_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
    )
    assigned = checkpoint(sampled.withColumn("region", RouterTree(root).home()))
    region_sizes = assigned.groupBy("region").count().collect()
    partition_counts = {
        region: math.ceil(size / fraction / rows_per_partition)
        for region, size in region_sizes
    }

    def fit_branch(sample: pa.Table) -> pa.Table:
        region = sample["region"][0].as_py()
        vectors = sample.sort_by("position")["embedding"]
        router = fit_capped_router(
            to_matrix(vectors).astype(float), partition_counts[region], num_neighbours
        )
        return pa.table({"region": sample["region"][:1], "router": [router.to_bytes()]})

    oversized = assigned.where(
        F.col("region").isin([r for r in partition_counts if partition_counts[r] > 1])
    )
    # An explicit partition count stops Spark from coalescing these small but CPU-heavy tasks.
    samples = top_per_key(
        oversized, ["region"], [vector_hash], max_sample_size
    ).repartition(root.parts, "region")
    fitted = (
        samples.groupBy("region")
        .applyInArrow(fit_branch, "region int, router binary")
        .collect()
    )
    return RouterTree(
        root, {region: Router.from_bytes(router) for region, router in fitted}
    )
