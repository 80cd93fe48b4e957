"""Compute exact per-language counts of frequent phrases without shuffling the rare ones.

1. Tasks hash the n-grams of their texts, count them per batch, and hash-partition the counts as
   packed arrays of about five bytes per key.
2. Each partition merges its counts into one Misra-Gries summary with more counters than its total
   count (`mass`) divided by the threshold, so every frequent n-gram is retained as a candidate.
   Hash collisions can only increase a count.
3. The candidates are added to a Bloom filter of bounded size. A second pass counts the matching
   n-grams by their text. A false positive only costs an extra shuffled row.

A very large corpus has too many candidates for a single filter. In that case nothing is broadcast:
each batch of texts (identified by the `lot` column) looks up which of its keys are candidates and
builds its own filter from them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.llm.batches import (
    expand_lengths,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    token_bounds,
)
from townscope.llm.corpus import steps
from townscope.llm.hashing import PrefixHashes, mix64
from townscope.llm.misra_gries import MisraGriesSummary
from townscope.sources.folders import Materializer, materialize

UNKNOWN_LANGUAGE = "und"

# Segment delimiters, which a phrase never spans, and word delimiters.
_STOPS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_IS_STOP_BYTE = np.isin(np.arange(256), list(_STOPS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_STOPS + _BLANKS))

_COUNT_COLUMNS = ["lang", "phrase", "count"]
_COUNT_SCHEMA = "lang string, phrase string, count long"
_BATCH_KEYS_SCHEMA = "part int, keys binary, lot long"
_KEYS_PER_MERGE = 1 << 19
_BITS_PER_KEY = 4
# At this load, the Bloom filter's false positive rate is about 1 in 30.
_KEYS_PER_FILTER_BYTE = 1
# Most input splits share the same frequent phrases, so each counting task reads a large input and
# pre-aggregates its counts, buffering up to `_HELD_TALLIES` rows.
_COUNTING_TASK_BYTES = 256 << 20
_HELD_TALLIES = 1 << 20


def _hashes(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(strings)
    return PrefixHashes(data).of_tokens(offsets[:-1], offsets[1:])


class _TokenizedBatch:
    """A tokenized batch of texts. `numbers` holds token IDs into the per-batch `vocabulary`."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = flatten_bytes(pc.ascii_lower(batch["text"]))
        is_word_byte = _IS_WORD_BYTE[data]
        starts, ends = token_bounds(is_word_byte, offsets)
        buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
            data[is_word_byte]
        )
        words = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        self.vocabulary = words.dictionary
        self.numbers = words.indices.to_numpy()
        self.hashes = _hashes(self.vocabulary)[self.numbers]

        languages = batch["lang"].dictionary_encode()
        text_indices, _ = expand_lengths(np.diff(np.searchsorted(starts, offsets)))
        self.language_names = languages.dictionary
        self.languages = languages.indices.to_numpy()[text_indices].astype(np.int64)
        self.seeds = _hashes(self.language_names)[self.languages]

        boundaries = np.concatenate([np.flatnonzero(_IS_STOP_BYTE[data]), offsets])
        has_previous = np.ones(len(starts) + 1, bool)
        has_previous[np.searchsorted(starts, boundaries)] = False
        self.has_next = has_previous[1:]


def _partitioned_keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with its partition ID."""
    return ((hashes >> 32) * np.uint64(parts) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _partition_counts(
    batches: Iterable[pa.RecordBatch], max_words: int, min_count: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's packed counts by partition, then the total count of each partition."""
    column_names = ["part", "mass", "keys", "counts"]
    totals = np.zeros(parts, np.int64)
    for tokens in map(_TokenizedBatch, filter(len, batches)):
        last_indices = np.arange(len(tokens.seeds))
        hashes = tokens.seeds
        ngram_keys = []
        for _ in range(max_words):
            hashes = mix64(hashes + tokens.hashes[last_indices])
            ngram_keys.append(_partitioned_keys(hashes, parts))
            extendable = np.flatnonzero(tokens.has_next[last_indices])
            last_indices = last_indices[extendable] + 1
            hashes = hashes[extendable]
        sorted_keys = np.sort(np.concatenate(ngram_keys))
        key_offsets = run_offsets(sorted_keys)
        # Reaching the threshold is all that matters, so cap counts to limit the weight of hot keys.
        counts = np.minimum(np.diff(key_offsets), min_count).astype(
            np.min_scalar_type(min_count)
        )
        keys = sorted_keys[key_offsets[:-1]]
        partition_starts = run_offsets(keys >> 32)[:-1]
        partition_ids = (keys[partition_starts] >> 32).astype(np.int32)
        totals[partition_ids] += np.add.reduceat(
            counts, partition_starts, dtype=np.int64
        )
        packed = (
            pa.array(
                [chunk.tobytes() for chunk in np.split(values, partition_starts)[1:]],
                pa.binary(),
            )
            for values in (keys.astype(np.uint32), counts)
        )
        yield pa.record_batch(
            [partition_ids, np.zeros(len(partition_ids), np.int64), *packed],
            column_names,
        )
    partition_ids = np.flatnonzero(totals).astype(np.int32)
    empty_column = pa.array([b""] * len(partition_ids), pa.binary())
    yield pa.record_batch(
        [partition_ids, totals[partition_ids], empty_column, empty_column], column_names
    )


def _bloom_entries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's hash, whose low bits select a filter word, and its bitmask in that word."""
    hashes = mix64(keys)
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(64 - 6 * _BITS_PER_KEY, 64, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return hashes.view(np.int64), masks.view(np.int64)


def _select_candidate_keys(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the packed candidate `keys` of each `part`. Its `mass` rows must precede its counts."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for partition_id, group in groupby(rows, lambda row: row["part"]):
        total_count, summaries, num_pending = 0, [], 0
        for row in group:
            total_count += row["mass"]
            capacity = total_count // min_count + 1
            counts = np.frombuffer(row["counts"], np.min_scalar_type(min_count))
            summaries.append(
                MisraGriesSummary(np.frombuffer(row["keys"], np.uint32), counts)
            )
            num_pending += len(counts)
            if num_pending >= max(capacity, _KEYS_PER_MERGE):
                summaries = [MisraGriesSummary.merge(summaries, capacity)]
                num_pending = 0
        candidates = MisraGriesSummary.merge(summaries, capacity).reaching(min_count)
        packed = [candidates.astype(np.uint32).tobytes()]
        yield pa.record_batch(
            {"part": pa.array([partition_id], pa.int32()), "keys": packed}
        )


def _unpack_keys(rows: pa.RecordBatch) -> np.ndarray:
    """Rebuild the full 64-bit keys from the `part` and packed `keys` columns."""
    data, offsets = flatten_bytes(rows["keys"])
    partition_ids = np.repeat(
        rows["part"].to_numpy().astype(np.uint64), np.diff(offsets) // 4
    )
    return partition_ids << 32 | data.view(np.uint32)


def _empty_bloom_filter(max_filter_words: int) -> np.ndarray:
    return np.zeros(2 ** (max(max_filter_words, 1).bit_length() - 1), np.int64)


def _bloom_filter(survivors: DataFrame, max_filter_words: int) -> np.ndarray:
    """Build a Bloom filter of up to `max_filter_words` 64-bit words with a Spark aggregation."""

    def compute_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(_bloom_entries(_unpack_keys(batch))), ["code", "bits"]
            )

    bloom = _empty_bloom_filter(max_filter_words)
    entries_df = survivors.mapInArrow(compute_entries, "code long, bits long")
    slot = F.col("code").bitwiseAND(len(bloom) - 1).alias("slot")
    slot_masks = entries_df.groupBy(slot).agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom


def _count_candidates(
    batches: Iterable[pa.RecordBatch], max_words: int, parts: int, bloom: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count each batch's n-grams that match the filter, and all its words under the empty phrase.

    An n-gram's ID is derived from the IDs of its (n - 1)-word prefix and its last word, never from
    a hash, so collisions cannot affect the counts.
    """
    for tokens in map(_TokenizedBatch, filter(len, batches)):
        last_indices = np.arange(len(tokens.seeds))
        hashes = tokens.seeds
        ngram_ids = tokens.languages
        languages = tokens.language_names
        vocab_size = max(len(tokens.vocabulary), 1)
        phrases = pa.array([""] * len(languages), pa.large_string())
        yield _make_count_batch(languages, phrases, ngram_ids)
        for prefix_length in range(max_words):
            hashes = mix64(hashes + tokens.hashes[last_indices])
            bloom_hashes, masks = _bloom_entries(_partitioned_keys(hashes, parts))
            matches = np.flatnonzero(
                bloom[bloom_hashes & (len(bloom) - 1)] & masks == masks
            )
            last_indices = last_indices[matches]
            hashes = hashes[matches]
            ngrams = pa.array(
                ngram_ids[matches] * vocab_size + tokens.numbers[last_indices]
            ).dictionary_encode()
            prefix_ids, word_ids = np.divmod(ngrams.dictionary.to_numpy(), vocab_size)
            separator = pa.scalar(" " if prefix_length else "", pa.large_string())
            components = phrases.take(prefix_ids), tokens.vocabulary.take(word_ids)
            languages = languages.take(prefix_ids)
            phrases = pc.binary_join_element_wise(*components, separator)
            ngram_ids = ngrams.indices.to_numpy().astype(np.int64)
            yield _make_count_batch(languages, phrases, ngram_ids)
            # Apriori pruning: an n-gram is frequent only if both of its (n - 1)-grams are.
            extendable = np.flatnonzero(
                tokens.has_next[last_indices[:-1]] & (np.diff(last_indices) == 1)
            )
            last_indices = last_indices[extendable] + 1
            hashes = hashes[extendable]
            ngram_ids = ngram_ids[extendable]


def _make_count_batch(
    languages: pa.Array, phrases: pa.Array, phrase_ids: np.ndarray
) -> pa.RecordBatch:
    counts = np.bincount(phrase_ids, minlength=len(phrases))
    columns = [languages, phrases.cast(languages.type), counts]
    return pa.record_batch(columns, _COUNT_COLUMNS)


def _combine_counts(
    count_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts by phrase, flushing the buffer if it is still half full afterwards."""

    def sum_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer).group_by(
            ["lang", "phrase"], use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(_COUNT_COLUMNS)
            .to_batches()
        )

    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, count_batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _HELD_TALLIES:
            buffer = sum_counts(buffer)
            if 2 * sum(map(len, buffer)) >= _HELD_TALLIES:
                yield from buffer
                buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _with_batch_id(rows: pa.RecordBatch, batch_id: int) -> pa.RecordBatch:
    return rows.append_column("lot", pa.array(np.full(len(rows), batch_id, np.int64)))


def _assign_batch_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each Arrow batch a unique ID, so groups stay bounded in bytes despite duplicate texts."""
    for batch_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        yield _with_batch_id(batch, batch_id)


def _emit_key_lookups(
    batches: Iterable[pa.RecordBatch], deal: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield the keys to look up for each batch ID, partitioned and packed by `deal`."""
    for batch in filter(len, batches):
        batch_ids = batch["lot"].to_numpy()
        for start, end in pairwise(run_offsets(batch_ids)):
            partitioned, _ = deal([batch.slice(start, end - start)])
            yield _with_batch_id(partitioned.select(["part", "keys"]), batch_ids[start])


def _resolve_key_lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter lookups to candidate keys. A partition's candidates come first, with a null `lot`."""
    candidates = np.empty(0, np.uint32)
    for batch in batches:
        matched_rows = []
        for row in batch.to_pylist():
            keys = np.frombuffer(row["keys"], np.uint32)
            if row["lot"] is None:
                candidates = keys
            elif len(candidates):
                matched_keys = keys[
                    candidates.take(np.searchsorted(candidates, keys), mode="clip")
                    == keys
                ]
                matched_rows += (
                    [row | {"keys": matched_keys.tobytes()}]
                    if len(matched_keys)
                    else []
                )
        yield pa.RecordBatch.from_pylist(matched_rows, batch.schema)


def _count_by_lots(
    texts: DataFrame,
    survivors: DataFrame,
    parts: int,
    deal: Callable,
    count: Callable,
    keep: Materializer,
) -> DataFrame:
    """Return the second pass's partial counts, using a separate Bloom filter for each batch.

    No counting task holds more than one batch's candidates. Batch IDs are materialized first, so a
    recomputed task cannot pair a text with another batch's filter.
    """

    def count_batch(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        bloom = _empty_bloom_filter(candidates["keys"].nbytes // 4)
        for batch in filter(len, candidates.to_batches()):
            bloom_hashes, masks = _bloom_entries(_unpack_keys(batch))
            np.bitwise_or.at(bloom, bloom_hashes & (len(bloom) - 1), masks)
        return pa.Table.from_batches(count(rows.to_batches(), bloom))

    batched_df = keep(
        texts.mapInArrow(_assign_batch_ids, "lang string, text string, lot long")
    )
    lookups_df = batched_df.mapInArrow(
        partial(_emit_key_lookups, deal=deal), _BATCH_KEYS_SCHEMA
    )
    union_df = lookups_df.unionByName(
        survivors, allowMissingColumns=True
    ).repartitionById(parts, "part")
    matched_df = keep(
        union_df.sortWithinPartitions("part", "lot").mapInArrow(
            _resolve_key_lookups, _BATCH_KEYS_SCHEMA
        )
    )
    cogrouped = batched_df.groupBy("lot").cogroup(matched_df.groupBy("lot"))
    return cogrouped.applyInArrow(count_batch, _COUNT_SCHEMA)


def frequent_phrases(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    part_bytes: int = 32 << 20,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for phrases occurring at least `min_count` times.

    Texts are lowercased (ASCII only), split into segments at punctuation and line breaks, and
    tokenized on spaces and tabs. A phrase is up to `max_words` consecutive words of a segment,
    joined by single spaces; occurrences may overlap. The empty phrase holds the total word count
    of its language. A null `lang` becomes `UNKNOWN_LANGUAGE`, a null text is treated as empty, and
    rows are not deduplicated.

    One hash partition is used per `part_bytes` of text, which bounds the size of each summary.
    Candidate keys are broadcast only if they fit in a Bloom filter of `filter_bytes`; otherwise
    the texts and their keys each need one extra shuffle. Neither setting affects the result.
    """
    if min(max_words, min_count) < 1:
        raise ValueError("max_words and min_count must be positive")
    spark = docs.sparkSession
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts_df = docs.select(language.alias("lang"), "text")
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / part_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_counts = partial(
        _partition_counts,
        max_words=max_words,
        min_count=min_count,
        parts=num_partitions,
    )

    def count_phrases(
        batches: Iterable[pa.RecordBatch], bloom: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return _combine_counts(
            _count_candidates(batches, max_words, num_partitions, bloom)
        )

    def select_frequent(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        return materialize(totals_df.where(F.col("count") >= min_count))

    with steps(spark, "phrases") as checkpoint:
        packed_df = texts_df.mapInArrow(
            partition_counts, "part int, mass long, keys binary, counts binary"
        )
        sorted_df = packed_df.repartitionById(
            num_partitions, "part"
        ).sortWithinPartitions("part", F.desc("mass"))
        select_candidates = partial(_select_candidate_keys, min_count=min_count)
        candidates_df = checkpoint(
            sorted_df.mapInArrow(select_candidates, "part int, keys binary")
        )
        num_candidates = (
            candidates_df.agg(F.sum(F.length("keys"))).first()[0] or 0
        ) // 4
        if num_candidates > filter_bytes * _KEYS_PER_FILTER_BYTE:
            return select_frequent(
                _count_by_lots(
                    texts_df,
                    candidates_df,
                    num_partitions,
                    partition_counts,
                    count_phrases,
                    checkpoint,
                )
            )
        sc = spark.sparkContext
        bloom_broadcast = sc.broadcast(
            _bloom_filter(candidates_df, min(num_candidates, filter_bytes // 8))
        )
        num_tasks = max(
            math.ceil(total_bytes / _COUNTING_TASK_BYTES), sc.defaultParallelism
        )
        try:
            coalesced_df = texts_df.coalesce(num_tasks)
            counts_df = coalesced_df.mapInArrow(
                lambda rows: count_phrases(rows, bloom_broadcast.value), _COUNT_SCHEMA
            )
            return select_frequent(counts_df)
        finally:
            bloom_broadcast.destroy()
