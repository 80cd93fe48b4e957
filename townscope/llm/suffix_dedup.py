"""Remove byte substrings that also occur in an earlier document, using a distributed suffix sort.

Equal substrings are adjacent in a suffix array. Sorting every suffix would shuffle the corpus
dozens of times over, so suffixes are bucketed first. A suffix's *anchor* is its minimizer: among
the substrings of half the minimum length within its first `min_bytes` bytes, the one with the
smallest hash. Equal substrings therefore have equal anchors. Consecutive suffixes with the same
anchor are shuffled together as one *segment*.

1. Count anchors by hash. An anchor that occurs in only one text cannot be part of a duplicate.
2. Shuffle the remaining segments by anchor, and sort the suffixes of each bucket within a task.
3. Salt skewed anchors across several buckets. The earliest of the per-bucket first occurrences is
   found with a pre-aggregated minimum, so no single task has to collect them all.

Texts that are exact duplicates are sorted only once, represented by the earliest copy.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.llm.batches import (
    expand_lengths,
    flatten_bytes,
    split_batches,
    run_offsets,
    rebatch_by_group,
)
from townscope.llm.corpus import (
    DOCUMENT_KEY,
    join_findings,
    steps,
    select_versioned_texts,
)
from townscope.llm.expressions import evaluate_once, merge_spans, or_empty, span
from townscope.llm.hashing import HASH_BASE, PrefixHashes
from townscope.llm.suffix_sort import SuffixSorter
from townscope.operators.relational import aggregate_for_skew_join
from townscope.sources.folders import Materializer, materialize

_MAX_SEGMENT_SUFFIXES = 64


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _segment_by_anchor(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each segment's `anchor`, `start` and `length`. Texts need at least `min_bytes`."""
    window_size = min(max(min_bytes // 2, 1), _MAX_SEGMENT_SUFFIXES)

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            data, offsets = flatten_bytes(batch["text"])
            hashes = PrefixHashes(data).of_windows(min_bytes - window_size + 1)
            sort_keys = hashes * np.uint64(HASH_BASE)
            sort_keys &= np.uint64(0xFFFFFFFF00000000)
            sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
            minimizers = _sliding_minimum(sort_keys, window_size)
            run_bounds = run_offsets(minimizers)
            anchor_positions = (minimizers[run_bounds[:-1]] & 0xFFFFFFFF).view(np.int64)

            row_indices = np.searchsorted(offsets, anchor_positions, "right") - 1
            starts = np.maximum(run_bounds[:-1], offsets[row_indices])
            lengths = (
                np.minimum(run_bounds[1:] + min_bytes - 1, offsets[row_indices + 1])
                - starts
            )
            columns = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | {
                "anchor": hashes[anchor_positions].view(np.int64),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "length": lengths.astype(np.int32),
            }
            yield pa.record_batch(columns).filter(lengths >= min_bytes)

    return texts.mapInArrow(
        segment_batches, "doc_id long, version long, anchor long, start int, length int"
    )


def _locate_shared_segments(
    texts: DataFrame, min_bytes: int, bucket_rows: int, checkpoint: Materializer
) -> DataFrame:
    """Return, per `doc_id`, the locations (`places`) of segments whose anchor is in several texts."""
    segments = _segment_by_anchor(texts, min_bytes)
    with steps(texts.sparkSession, "anchors") as temp_checkpoint:
        anchor_stats = segments.groupBy("anchor").agg(
            F.ceil(F.count("*") / bucket_rows).alias("buckets"),
            (F.min("version") != F.max("version")).alias("shared"),
        )
        shared_anchors = temp_checkpoint(anchor_stats.where("shared").drop("shared"))
        shared_segments = temp_checkpoint(
            segments.drop("version").join(shared_anchors, "anchor")
        )
        salted_key = F.xxhash64(
            "anchor", F.pmod(F.xxhash64("doc_id", "start"), F.col("buckets"))
        )
        is_skewed = F.col("buckets") > 1
        location = F.struct(
            salted_key.alias("bucket"), is_skewed.alias("crowded"), "start", "length"
        )
        return checkpoint(
            shared_segments.groupBy("doc_id").agg(
                F.collect_set(location).alias("places")
            )
        )


def _extract_shared_segments(
    texts: DataFrame, min_bytes: int, bucket_rows: int, checkpoint: Materializer
) -> DataFrame:
    """Return each shared segment's `bucket`, `start`, `bytes` and anchor skew flag (`crowded`)."""

    def slice_segments(data: Column) -> Column:
        def with_bytes(location: Column) -> Column:
            return location.withField(
                "bytes", F.substr(data, location["start"] + 1, location["length"])
            )

        return F.transform("places", with_bytes)

    with steps(texts.sparkSession, "segments") as temp_checkpoint:
        locations = _locate_shared_segments(
            texts, min_bytes, bucket_rows, temp_checkpoint
        )
        segments = texts.join(locations, "doc_id").select(
            *DOCUMENT_KEY, F.inline(evaluate_once(_text_bytes(), slice_segments))
        )
        return checkpoint(segments.where(F.length("bytes") >= min_bytes).drop("length"))


def _occurs_in_earlier_doc(batch: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Return a (segment, suffix) mask of suffixes found in an earlier document in the bucket."""
    # Deduplicate segments before sorting, and skip buckets with only one distinct segment.
    doc_ids = batch["doc_id"].to_numpy()
    row_buckets, _ = expand_lengths(np.diff(run_offsets(batch["bucket"].to_numpy())))
    segment_keys = (
        row_buckets * len(batch) + batch["bytes"].dictionary_encode().indices.to_numpy()
    )
    _, unique_indices, inverse = np.unique(
        segment_keys, return_index=True, return_inverse=True
    )
    data, offsets = flatten_bytes(batch["bytes"].take(unique_indices))
    buckets = row_buckets[unique_indices]
    min_doc_ids = doc_ids[unique_indices]
    np.minimum.at(min_doc_ids, inverse, doc_ids)

    suffix_counts = np.diff(offsets) - min_bytes + 1
    bucket_sizes = np.diff(run_offsets(buckets))
    segment_ids, shifts = expand_lengths(
        suffix_counts * np.repeat(bucket_sizes > 1, bucket_sizes)
    )
    sorter = SuffixSorter(data, min_bytes)
    order, run_bounds = sorter.sort(
        offsets[segment_ids] + shifts, run_offsets(buckets[segment_ids])
    )
    suffix_doc_ids = min_doc_ids[segment_ids[order]]
    duplicates = order[
        suffix_doc_ids
        > np.repeat(
            np.minimum.reduceat(suffix_doc_ids, run_bounds[:-1]), np.diff(run_bounds)
        )
    ]
    is_valid = np.arange(suffix_counts.max()) < suffix_counts[:, None]
    is_duplicate = np.zeros_like(is_valid)
    is_duplicate[segment_ids[duplicates], shifts[duplicates]] = True
    return np.where(
        (doc_ids > min_doc_ids[inverse])[:, None],
        is_valid[inverse],
        is_duplicate[inverse],
    )


def _find_bucket_duplicates(
    batch: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's duplicate span, then the suffixes that need a cross-bucket check.

    Only the latter have non-null `bytes`.
    """
    is_duplicate = _occurs_in_earlier_doc(batch, min_bytes)
    starts = batch["start"].to_numpy()

    def build_spans(
        indices: np.ndarray,
        first_shift: np.ndarray,
        last_shift: np.ndarray,
        data: pa.Array,
    ):
        bounds = {
            "start": starts[indices] + first_shift,
            "end": starts[indices] + last_shift + min_bytes,
        }
        doc_keys = {name: batch[name].take(indices) for name in DOCUMENT_KEY}
        return pa.record_batch(doc_keys | bounds | {"bytes": data})

    # A segment's suffixes all overlap at their anchor, so its duplicates form one contiguous span.
    matched_rows = np.flatnonzero(is_duplicate.any(axis=1))
    last_shift = (
        is_duplicate.shape[1] - 1 - is_duplicate[matched_rows, ::-1].argmax(axis=1)
    )
    yield build_spans(
        matched_rows,
        is_duplicate[matched_rows].argmax(axis=1),
        last_shift,
        pa.nulls(len(matched_rows), batch["bytes"].type),
    )

    skewed_rows = np.flatnonzero(batch["crowded"].to_numpy(zero_copy_only=False))
    suffix_counts = (
        pc.binary_length(batch["bytes"]).to_numpy()[skewed_rows] - min_bytes + 1
    )
    for shift in np.arange(suffix_counts.max(initial=0)):
        unresolved_rows = skewed_rows[
            (shift < suffix_counts) & ~is_duplicate[skewed_rows, shift]
        ]
        substrings = pc.binary_slice(
            batch["bytes"].take(unresolved_rows), shift, shift + min_bytes
        )
        yield build_spans(unresolved_rows, np.int64(shift), np.int64(shift), substrings)


def _scan_buckets(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans to remove, plus each salted bucket's first occurrences with their `bytes`."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket"):
            yield pa.concat_batches(list(_find_bucket_duplicates(batch, min_bytes)))

    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        scan_partition, "doc_id long, version long, start long, end long, bytes binary"
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return a full-text `span` for each exact duplicate of an earlier document."""
    full_span = span(F.lit(0), F.octet_length("text")).alias("span")
    hashed = texts.select(
        *DOCUMENT_KEY, full_span, F.unhex(F.sha2("text", 256)).alias("digest")
    )
    first_ids = aggregate_for_skew_join(
        hashed, ["digest"], F.min("doc_id").alias("first_id")
    )
    return (
        hashed.join(first_ids, "digest")
        .where("doc_id > first_id")
        .select(*DOCUMENT_KEY, "span")
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, bucket_rows: int = 1_000
) -> DataFrame:
    """Return `removed_spans` for each document that has at least one duplicate span."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_versioned_texts(docs).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    texts = texts.where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    )
    with steps(docs.sparkSession, "suffixes") as checkpoint:
        segments = _extract_shared_segments(texts, min_bytes, bucket_rows, checkpoint)
        bucket_results = checkpoint(_scan_buckets(segments, min_bytes))
        candidates = bucket_results.where("bytes IS NOT NULL")
        first_ids = aggregate_for_skew_join(
            candidates, ["bytes"], F.min("doc_id").alias("first_id")
        )
        cross_bucket_duplicates = (
            candidates.join(first_ids, "bytes")
            .where("doc_id > first_id")
            .drop("first_id")
        )
        duplicates = bucket_results.where("bytes IS NULL").unionByName(
            cross_bucket_duplicates
        )
        duplicate_spans = duplicates.select(
            *DOCUMENT_KEY, span(F.col("start"), F.col("end")).alias("span")
        )
        spans_by_doc = duplicate_spans.union(_find_exact_duplicates(texts)).groupBy(
            *DOCUMENT_KEY
        )
        return materialize(
            spans_by_doc.agg(merge_spans(F.collect_set("span")).alias("removed_spans"))
        )


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, bucket_rows: int = 1_000
) -> DataFrame:
    """Add `removed_spans` (duplicate UTF-8 byte ranges) and `kept` (the remaining bytes).

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs in a document
    with a smaller ID. Substrings are matched against the original input and never cross document
    boundaries. Spans are maximal and end-exclusive; they may split a multi-byte character, so
    `kept` is binary. Rows with the same ID are not deduplicated against each other, and rows with
    a null ID are left intact and match nothing.

    Anchors with more than `bucket_rows` segments are salted; this does not affect the result.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        spans = or_empty(findings["removed_spans"])

        def remove_spans(data: Column) -> Column:
            starts = F.concat(F.array(F.lit(0)), spans["end"])
            ends = F.concat(spans["start"], F.array(F.length(data)))
            retained_chunks = F.zip_with(
                starts,
                ends,
                lambda start, end: F.substr(data, start + 1, end - start).cast(
                    "string"
                ),
            )
            return F.array_join(retained_chunks, "").cast("binary")

        return {
            "removed_spans": spans,
            "kept": evaluate_once(_text_bytes(), remove_spans),
        }

    return join_findings(
        docs, find_duplicate_spans(docs, min_bytes, bucket_rows), build_output_columns
    )
