"""Group spelling variants by mapping words to a much more frequent form at edit distance 1.

Two distinct words are one edit apart if and only if their common prefix and common suffix lengths
sum to at least the longer word's length minus one. Tasks vectorize this check: words are padded
into code point matrices and compared block against block, one position at a time.

Bucketing limits comparisons to blocks that can contain a match. The edit falls in one half of the
longer word, so both words are identical outside that *window*, and words that agree outside a
window share a *bucket*. An oversized bucket's window is halved repeatedly until the bucket is small
enough or the window is a single position. Every matching pair is compared, and is counted only in
the window that contains its first difference. Pairs are never materialized as rows.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.llm.batches import expand_lengths, run_offsets, rebatch_by_group
from townscope.llm.corpus import steps
from townscope.llm.expressions import ascii_lower
from townscope.operators.relational import union_all
from townscope.sources.folders import Materializer, materialize

_LETTER = r"[A-Za-zÀ-ÿ]"
_BUCKET_COLUMNS = ("length", "bucket", "low", "high")
_NEIGHBOUR_SCHEMA = "word string, n long, n_near long, form string, form_n long"
_BLOCK_WORDS = 192


def extract_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` Latin-1 letters.

    Only A to Z are lowercased. Null texts yield no words, and duplicate rows are not removed.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"{_LETTER}{{{min_length},}}+"), 0)
    token = F.col("run")
    word = F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        ascii_lower(token)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def _halve_windows(entries: DataFrame) -> DataFrame:
    """Split each entry's window in two, and hash the text outside each half into a `bucket` key."""
    midpoint = "int((low + high) div 2)"
    halved = entries.selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    bucket_key = (
        "xxhash64(length, low, high, left(word, low), right(word, length - high))"
    )
    return halved.where("low < high").withColumn("bucket", F.expr(bucket_key))


def _assign_buckets(
    word_counts: DataFrame, bucket_words: int, checkpoint: Materializer
) -> DataFrame:
    """Assign words to buckets, splitting oversized buckets until they are small or unsplittable.

    Each word is bucketed as both the longer and the shorter word of a potential pair. `length` is
    the length of the pair's longer word.
    """
    lengths_expr = "explode(array(length(word), length(word) + 1)) AS length"
    full_windows = word_counts.selectExpr("*", lengths_expr).selectExpr(
        "*", "0 AS low", "length AS high"
    )
    entries = _halve_windows(full_windows)
    finalized = []
    while True:
        bucket_sizes = entries.where("high - low > 1").groupBy("bucket").count()
        oversized = checkpoint(
            bucket_sizes.where(F.col("count") > bucket_words).select("bucket")
        )
        if oversized.isEmpty():
            return union_all([*finalized, entries])
        finalized.append(entries.join(oversized, "bucket", "anti"))
        entries = checkpoint(_halve_windows(entries.join(oversized, "bucket", "semi")))


def _to_padded_code_points(words: list[str], length: int) -> np.ndarray:
    """Return a (position, word) matrix of code points, offset by 1 to reserve 0 for padding."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) + 1
    matrix = np.zeros(
        (length, len(words)), np.min_scalar_type(code_points.max(initial=0))
    )
    columns, positions = expand_lengths(np.array([len(word) for word in words]))
    matrix[positions, columns] = code_points
    return matrix


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise common prefix lengths, in code points, of two blocks of words."""
    first_word = left[:, :1]
    varying_positions = np.flatnonzero(
        (left != first_word).any(axis=1) | (right != first_word).any(axis=1)
    )
    strides = np.diff(varying_positions, prepend=0, append=len(left))
    is_matching = np.ones((left.shape[1], right.shape[1]), bool)
    lengths = np.full(is_matching.shape, strides[0], np.min_scalar_type(2 * len(left)))
    for position, stride in zip(varying_positions, strides[1:].astype(lengths.dtype)):
        is_matching &= left[position, :, None] == right[position]
        lengths += is_matching.view(np.uint8) * stride
    return lengths


def _find_single_edit_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of word pairs at edit distance 1, one pair of blocks at a time.

    The batch must contain complete buckets that all have the same `length`.
    """
    length = batch["length"][0].as_py()
    words = batch["word"].to_pylist()
    forward = _to_padded_code_points(words, length)
    backward = _to_padded_code_points([word[::-1] for word in words], length)
    low = batch["low"].to_numpy()
    high = batch["high"].to_numpy()
    is_longer = forward[-1] > 0
    bucket_offsets = run_offsets(batch["bucket"].to_numpy(), low, high)
    bucket_ids, _ = expand_lengths(np.diff(bucket_offsets))
    for left_start in range(0, len(words), _BLOCK_WORDS):
        left_block = slice(left_start, left_start + _BLOCK_WORDS)
        bucket_end = bucket_offsets[bucket_ids[left_block][-1] + 1]
        for right_start in range(left_start, bucket_end, _BLOCK_WORDS):
            right_block = slice(
                right_start, min(right_start + _BLOCK_WORDS, bucket_end)
            )
            prefix_lengths = _common_prefix_lengths(
                forward[:, left_block], forward[:, right_block]
            )
            suffix_lengths = _common_prefix_lengths(
                backward[:, left_block], backward[:, right_block]
            )
            a, b = np.divmod(
                np.flatnonzero(prefix_lengths + suffix_lengths >= length - 1),
                prefix_lengths.shape[1],
            )
            edit_positions = prefix_lengths[a, b]
            a = a + left_start
            b = b + right_start
            is_candidate = (
                (a < b)
                & (bucket_ids[a] == bucket_ids[b])
                & (is_longer[a] | is_longer[b])
            )
            is_match = (
                is_candidate & (low[a] <= edit_positions) & (edit_positions < high[a])
            )
            yield a[is_match], b[is_match]


def _summarize_neighbours(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the neighbour count and most frequent neighbour of each entry that has any."""
    frequency_order = pc.sort_indices(
        batch, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    neighbour_counts = np.zeros(len(batch), np.int64)
    best_ranks = np.full(len(batch), len(batch))
    for a, b in _find_single_edit_pairs(batch):
        words = np.concatenate([a, b])
        neighbours = np.concatenate([b, a])
        np.add.at(neighbour_counts, words, 1)
        np.minimum.at(best_ranks, words, ranks[neighbours])
    matched = np.flatnonzero(neighbour_counts)
    words = batch.take(matched)
    forms = batch.take(frequency_order[best_ranks[matched]])
    columns = [
        words["word"],
        words["n"],
        neighbour_counts[matched],
        forms["word"],
        forms["n"],
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "form", "form_n"])


def _compare_within_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket"):
        bucket_sizes = np.diff(run_offsets(batch["bucket"].to_numpy()))
        candidates = batch.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
        for start, end in pairwise(run_offsets(candidates["length"].to_numpy())):
            yield _summarize_neighbours(candidates.slice(start, end - start))


def _select_canonical_forms(
    word_counts: DataFrame, entries: DataFrame, min_ratio: int
) -> DataFrame:
    """Return each word's `n_near`, plus `form` and `form_n` if a neighbour is frequent enough."""
    partitioned = entries.repartition("bucket").sortWithinPartitions(*_BUCKET_COLUMNS)
    neighbour_stats = union_all(
        [
            partitioned.mapInArrow(_compare_within_buckets, _NEIGHBOUR_SCHEMA),
            word_counts,
        ]
    )
    meets_ratio = F.col("form_n") >= min_ratio * F.col("n")
    best_form = F.min(
        F.when(meets_ratio, F.struct((-F.col("form_n")).alias("rarity"), "form"))
    )
    totals = neighbour_stats.groupBy("word", "n").agg(
        F.sum("n_near").alias("near"), best_form.alias("best")
    )
    return totals.selectExpr(
        "word", "n", "ifnull(near, 0) AS n_near", "best.form", "-best.rarity AS form_n"
    )


def _resolve_roots(forms: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return the `root` of each word that has a form. Pointer jumping doubles the hops per pass."""
    links = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = checkpoint(
            links.join(links.toDF("root", "further"), "root", "left")
        )
        if next_hops.where("further IS NOT NULL").isEmpty():
            return links
        links = next_hops.selectExpr("word", "ifnull(further, root) AS root")


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    bucket_words: int = 384,
) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for the words of a corpus.

    Each input row is one occurrence of its `word`; nulls and other columns are ignored. A word is
    included if it has at least `min_length` code points and its count `n` is at least `min_count`.
    There is no maximum word length, and empty input produces empty output.

    `n_near` counts the word's neighbours: words that differ by one inserted, deleted or substituted
    code point. The most frequent neighbour, with ties broken by code point order, is the canonical
    `form` if it is at least `min_ratio` times as frequent; otherwise `form` and `form_n` are null.
    `root` is the end of the chain of forms, or the word itself if it has no form.

    Buckets with more than `bucket_words` words are split; this does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle")
    by_word = occurrences.where(F.length("word") >= min_length).groupBy("word")
    with steps(occurrences.sparkSession, "spelling") as checkpoint:
        word_counts = checkpoint(
            by_word.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
        )
        forms = checkpoint(
            _select_canonical_forms(
                word_counts,
                _assign_buckets(word_counts, bucket_words, checkpoint),
                min_ratio,
            )
        )
        with_roots = forms.join(_resolve_roots(forms, checkpoint), "word", "left")
        root = F.coalesce("root", "word").alias("root")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )
