"""Exact Jaccard similarity self-join on word shingles, using parity sketches. No false negatives.

1. Each shingle set is XOR-hashed into a sketch with more blocks than a matching set in its size
   band can differ in. By the pigeonhole principle, matching sets have an identical block.
2. The blocks are used as join keys. Prefix filtering drops as many of each set's most frequent keys
   as is safe, which are those produced by boilerplate. Identical sets are represented by their
   minimum id.
3. Documents that share a key are candidates. All keys with the same minimum document id form one
   group, so near-duplicates are compared a few times rather than once per key.
4. Groups are partitioned into tiles of bounded size, and each task verifies its tile by Hamming
   distance and then by exact intersection. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from townscope.llm.batches import add_columns, make_list_array, make_struct_array
from townscope.llm.components import connected_components
from townscope.llm.corpus import filter_by_doc_ids, steps
from townscope.llm.expressions import index_range
from townscope.llm.parity_sketches import ShingleSets, Signatures, SimilarityVerifier
from townscope.operators.relational import aggregate_for_skew_join
from townscope.sources.folders import Materializer, materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `width`-word shingles have Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace and compared with ASCII case folding. A document with fewer
    than `width` words has one shingle. A document with no words or a null id matches nothing. Rows
    that share an id are a single node, which can match through any of their texts. Other columns
    are ignored, and empty input returns no rows. `tile_shingles` bounds the memory per task and
    `tile_documents` the comparisons per task; neither affects the results.
    """

    width: int = 5
    threshold: float = 0.8
    tile_shingles: int = 800_000
    tile_documents: int = 256

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("width must be positive and threshold in (0, 1]")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum reachable id).

        Only pairs that are not already connected are verified. A group that spans several tiles is
        first connected within each tile. Only the members outside its largest component are then
        compared across tiles, so the cost of a huge near-duplicate cluster is roughly linear.
        """
        with steps(docs.sparkSession, "jaccard") as checkpoint:
            classes, members = self._candidates(docs, checkpoint)
            texts = checkpoint(
                filter_by_doc_ids(_select_texts(docs), members).distinct()
            )
            edges = self._span(_assign_single_tiles(members, self.tile_shingles), texts)
            components = connected_components(
                edges.union(classes.select("doc_id", "class_id")), checkpoint
            )
            large_groups = members.where(F.col("group_weight") > self.tile_shingles)
            if not large_groups.isEmpty():
                tiles = _assign_pairwise_tiles(
                    checkpoint(_mark_largest_component(large_groups, components)),
                    self.tile_shingles,
                )
                components = connected_components(
                    components.union(self._span(tiles, texts)), checkpoint
                )
            labelled = classes.join(
                components, F.col("doc_id") == F.col("node"), "left"
            )
            component_id = F.coalesce("component", "doc_id").alias("component_id")
            return materialize(labelled.select("doc_id", "n_shingles", component_id))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of equivalence classes, and each document's class.

        A class contains the documents with identical shingle sets. Pairs have `left_id` <
        `right_id` and `similarity`. Membership rows have `doc_id`, `n_shingles` and `class_id`, the
        minimum id with the same set.
        """
        width, threshold = self.width, self._fraction

        def verify_tile(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            verifier = SimilarityVerifier(
                ShingleSets.of(tile["text"].combine_chunks(), width), threshold
            )
            matches = [
                {"left_id": ids[left], "right_id": ids[right], "similarity": similarity}
                for left in range(len(ids))
                for right, similarity in verifier.partners(
                    left, np.flatnonzero(ids > ids[left])
                )
            ]
            column_types = {
                "left_id": pa.int64(),
                "right_id": pa.int64(),
                "similarity": pa.float64(),
            }
            return pa.Table.from_pylist(matches, pa.schema(column_types))

        with steps(docs.sparkSession, "jaccard") as checkpoint:
            classes, members = self._candidates(docs, checkpoint)
            tiles = _assign_pairwise_tiles(
                members.withColumn("settled", F.lit(False)), self.tile_shingles
            )
            schema = "left_id long, right_id long, similarity double"
            texts = filter_by_doc_ids(_select_texts(docs), members).distinct()
            matches = _group_texts_by_tile(tiles, texts).applyInArrow(
                verify_tile, schema
            )
            return materialize(matches.distinct()), materialize(classes)

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sketch(self, docs: DataFrame) -> DataFrame:
        width, threshold = self.width, self._fraction

        def sketch_batch(texts: pa.Array) -> list:
            sets = ShingleSets.of(texts, width)
            signatures = Signatures.of(sets, threshold)
            sketches = make_struct_array(
                band=signatures.bands,
                spare=signatures.spare,
                keys=make_list_array(signatures.offsets, signatures.keys),
            )
            offsets = np.searchsorted(signatures.owners, np.arange(len(texts) + 1))
            return [sets.sizes, *sets.digests(), make_list_array(offsets, sketches)]

        sketch_schema = (
            "n_shingles long, digest_high long, digest_low long, "
            "sketches array<struct<band: long, spare: long, keys: array<long>>>"
        )
        return add_columns(
            _select_texts(docs), "text", sketch_schema, sketch_batch, keep=["doc_id"]
        )

    def _candidates(
        self, docs: DataFrame, checkpoint: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return each row's class, and the classes in each candidate `group` with their weights."""
        with steps(docs.sparkSession, "sketches") as temp_checkpoint:
            sketched = temp_checkpoint(self._sketch(docs))
            classes = checkpoint(_assign_class_ids(sketched))
            min_weight = max(self.tile_shingles // self.tile_documents, 1)
            doc_keys = temp_checkpoint(
                _rare_shared_keys(sketched, classes, min_weight, temp_checkpoint)
            )
            id_bounds = F.min("doc_id").alias("group"), F.max("doc_id").alias("last")
            groups = aggregate_for_skew_join(doc_keys, ["key"], *id_bounds).where(
                F.col("group") != F.col("last")
            )
            members = doc_keys.join(groups, "key").select("group", "doc_id", "weight")
            members = temp_checkpoint(members.distinct())
            group_weights = aggregate_for_skew_join(
                members, ["group"], F.sum("weight").alias("group_weight")
            )
            return classes, checkpoint(members.join(group_weights, "group"))

    def _span(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges from each tile member to the minimum id reachable within that tile."""
        width, threshold = self.width, self._fraction

        def verify_tile(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            verifier = SimilarityVerifier(
                ShingleSets.of(tile["text"].combine_chunks(), width), threshold
            )
            roots = _label_connected_components(
                verifier, ids, tile["settled"].to_numpy()
            )
            return pa.table({"doc_id": ids, "root": roots}).filter(ids != roots)

        return _group_texts_by_tile(tiles, texts).applyInArrow(
            verify_tile, "doc_id long, root long"
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def _assign_class_ids(sketched: DataFrame) -> DataFrame:
    """Set `class_id` to the minimum id with the same shingle set. Empty sets keep their own id."""
    min_ids = aggregate_for_skew_join(
        sketched, _DIGEST_COLUMNS, F.min("doc_id").alias("least")
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    class_id = (
        F.when(is_matchable, F.col("least"))
        .otherwise(F.col("doc_id"))
        .alias("class_id")
    )
    return sketched.join(min_ids, _DIGEST_COLUMNS).select(
        "doc_id", "n_shingles", class_id
    )


def _rare_shared_keys(
    sketched: DataFrame, classes: DataFrame, min_weight: int, checkpoint: Materializer
) -> DataFrame:
    """Return each class's `weight` and the shared join keys that remain after prefix filtering."""
    sketches = sketched.select("doc_id", "digest_low", F.inline("sketches"))
    keys = sketches.withColumn("key", F.explode("keys")).drop("keys")
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("holders"),
        (F.min("digest_low") != F.max("digest_low")).alias("shared"),
    )
    shared_keys = checkpoint(key_stats.where("shared").drop("shared"))
    doc_keys = checkpoint(keys.drop("digest_low").join(shared_keys, "key"))

    weight = F.greatest(F.max("n_shingles"), F.lit(min_weight)).alias("weight")
    representatives = classes.where("doc_id = class_id").groupBy("doc_id").agg(weight)
    keys_by_frequency = F.sort_array(F.collect_set(F.struct("holders", "key")))[
        "key"
    ].alias("keys")
    grouped = doc_keys.join(representatives, "doc_id").groupBy(
        "doc_id", "weight", "band", "spare"
    )
    prefix_keys = F.slice(
        "keys", 1, F.greatest(F.size("keys") - F.col("spare"), F.lit(0)).cast("int")
    )
    return grouped.agg(keys_by_frequency).select(
        "doc_id", "weight", F.explode(prefix_keys).alias("key")
    )


def _hash_to_tile(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group"), n_tiles)


def _assign_single_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each group into tiles, replicating its minimum-id member to every tile."""
    n_tiles = F.ceil(F.col("group_weight") / tile_shingles)
    replicated_tiles = F.when(F.col("doc_id") == F.col("group"), index_range(n_tiles))
    tile = F.explode(replicated_tiles.otherwise(F.array(_hash_to_tile(n_tiles)))).alias(
        "tile"
    )
    return members.select("group", tile, "doc_id", F.lit(False).alias("settled"))


def _mark_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Flag the members of each group's largest component as `settled`."""
    joined = members.join(components, F.col("doc_id") == F.col("node"), "left")
    labelled = joined.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = labelled.groupBy("group", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    with_largest = labelled.join(
        aggregate_for_skew_join(component_sizes, ["group"], largest), "group"
    )
    return with_largest.selectExpr(
        "group", "doc_id", "weight", "component = largest AS settled"
    )


def _assign_pairwise_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tiles so that any two members of a group share one, unless both are `settled`.

    Members are hashed into buckets, with the unsettled buckets numbered first. Each tile is a pair
    of buckets.
    """
    settled = F.col("settled")
    n_unsettled_buckets = F.col("loose_parts")

    def count_buckets(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.col("weight") * condition.cast("int")) * 2 / tile_shingles
        )

    bucket_counts = count_buckets(~settled).alias("loose_parts"), count_buckets(
        settled
    ).alias("settled_parts")
    with_counts = members.join(
        aggregate_for_skew_join(members, ["group"], *bucket_counts), "group"
    )
    bucket = F.when(
        settled, n_unsettled_buckets + _hash_to_tile(F.col("settled_parts"))
    ).otherwise(_hash_to_tile(n_unsettled_buckets))
    other_buckets = index_range(
        F.when(settled, n_unsettled_buckets).otherwise(
            n_unsettled_buckets + F.col("settled_parts")
        )
    )
    bucket_pairs = with_counts.withColumn("own", bucket).withColumn(
        "other", F.explode(other_buckets)
    )
    tile = F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")
    return bucket_pairs.select("group", tile.alias("tile"), "doc_id", "settled")


def _group_texts_by_tile(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    return tiles.join(texts, "doc_id").groupBy("group", "tile")


def _label_connected_components(
    verifier: SimilarityVerifier, ids: np.ndarray, settled: np.ndarray
) -> np.ndarray:
    """Return each member's minimum reachable id, by BFS. `settled` members are already connected."""
    roots, unvisited = ids.copy(), ~settled
    component = np.flatnonzero(settled).tolist()
    while component or unvisited.any():
        if not component:
            component = [int(unvisited.argmax())]
            unvisited[component] = False
        for node in component:
            candidates = np.flatnonzero(unvisited)
            if not len(candidates):
                break
            neighbours = [
                neighbour for neighbour, _ in verifier.partners(node, candidates)
            ]
            unvisited[neighbours] = False
            component.extend(neighbours)
        roots[component] = ids[component].min()
        component = []
    return roots
